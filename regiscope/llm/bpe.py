"""Byte-pair encoding and decoding of whole documents with a published vocabulary.

The vocabulary file is that of a lower-casing tokenizer whose words end in a
marked symbol; only the file is read here, the merging is this module's own.

A task collects the distinct words of a batch and lays their symbols out in one
array. An index maps each adjacent pair that has a merge rule to all places
where it stands. Rules are applied in ascending rank, each to all its places at
once, and only the pairs next to a merge are looked up anew. Each document is
then put together from its words. No data is shuffled.

Defined results: a null text is encoded as an empty one, and an empty text has
no tokens. Special tokens spelled out in a text become those tokens, as they do
in the vocabulary's own library. Characters that this Python's Unicode tables do not
know yet may be split otherwise than there.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces of text whose tokens a task remembers before it starts afresh; this bounds memory and changes no result.
REMEMBERED_PIECES = 300_000
#: Characters of text that a task takes apart at a time (or one longer text).
GROUP_CHARS = 2_000_000
_NONE = np.iinfo(np.int64).max


@dataclass
class Runs:
    """Runs of token ids, end to end in one array."""

    ids: np.ndarray
    sizes: np.ndarray

    def pick(self, chosen: np.ndarray) -> Runs:
        """The chosen runs, in that order."""
        starts, sizes = np.cumsum(self.sizes) - self.sizes, self.sizes[chosen]
        ahead = np.cumsum(sizes) - sizes
        return Runs(self.ids[np.arange(int(sizes.sum())) + np.repeat(starts[chosen] - ahead, sizes)], sizes)

    @classmethod
    def none(cls) -> Runs:
        return cls(np.zeros(0, np.int64), np.zeros(0, np.int64))

    def split(self) -> list[np.ndarray]:
        """The runs as separate arrays."""
        ends = np.cumsum(self.sizes).tolist()
        return [self.ids[a:b] for a, b in zip([0, *ends], ends)]

    def joined(self, counts: np.ndarray) -> Runs:
        """Longer runs, each made of the next ``counts`` runs."""
        ends = np.concatenate(([0], np.cumsum(self.sizes)))[np.concatenate(([0], np.cumsum(counts)))]
        return Runs(self.ids, np.diff(ends))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


@dataclass
class Vocabulary:
    """Tokens, merge rules and split patterns of a word-level byte-pair vocabulary."""

    tokens: list[str]
    special: dict[str, int]
    words: regex.Pattern
    inner: np.ndarray  # the symbol of each byte inside a word
    final: np.ndarray  # the symbol of each byte at the end of a word
    pairs: np.ndarray  # merge rules as left * size + right, sorted
    ranks: np.ndarray  # the rank of each of these
    rules: np.ndarray  # by rank: left, right, result

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a tokenizer's JSON file (on Spark's driver; tasks receive the parsed vocabulary)."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        ids = dict(model["vocab"])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = [""] * (max([*ids.values(), *special.values()]) + 1)
        for token, i in [*ids.items(), *special.items()]:
            tokens[i] = token
        rules = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], np.int64)
        made = np.full(len(tokens), -1)
        made[rules[:, 2]] = np.arange(len(rules))
        if len(np.unique(rules[:, 2])) < len(rules) or (made[rules[:, :2]].max(axis=1) >= np.arange(len(rules))).any():
            raise ValueError("a merge rule uses a token that only a later rule makes, or two rules make one token")
        pairs = rules[:, 0] * len(tokens) + rules[:, 1]
        order = np.argsort(pairs)
        splitter = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        symbols = _byte_symbols()
        return cls(
            tokens,
            special,
            regex.compile(splitter["pattern"]["Regex"]),
            np.array([ids[s] for s in symbols]),
            np.array([ids[s + suffix] for s in symbols]),
            pairs[order],
            order,
            rules,
        )

    def words_of(self, text: str) -> list[str]:
        """The normalised words of a text, in order; special tokens stay as they are."""
        if "<" not in text or not any(s in text for s in self.special):
            return self._plain_words(text)
        found = []
        for part in regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text):
            found += [part] if part in self.special else self._plain_words(part)
        return found

    def _plain_words(self, text: str) -> list[str]:
        # Each character is lowered on its own: a final capital sigma becomes a plain small one.
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.words.findall(lowered)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the rule for each pair of symbols, or ``_NONE``; negative symbols have no rule."""
        wanted = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.ranks[at], _NONE)

    def encode_words(self, words: list[str]) -> Runs:
        """The token ids of each word (not empty); a special token is a word of one token."""
        coded = [w.encode() if w not in self.special else b" " for w in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        # A gap (-1) before, between and behind the words keeps pairs from crossing them.
        starts = np.cumsum(sizes + 1) - sizes
        symbol = np.full(int(sizes.sum()) + len(words) + 2, -1, np.int64)
        place = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(words)), sizes) + 1
        text = np.frombuffer(b"".join(coded), np.uint8)
        symbol[place] = self.inner[text]
        ends = starts + sizes - 1
        symbol[ends] = self.final[text[np.cumsum(sizes) - 1]]
        for i in [i for i, size in enumerate(sizes) if size == 1 and words[i] in self.special]:
            symbol[ends[i]] = self.special[words[i]]
        after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(places: np.ndarray) -> None:
            """Enter the pairs that start at these places into the index."""
            rank = self._rank(symbol[places], symbol[after[places]])
            known = rank != _NONE
            places, rank = places[known], rank[known]
            order = np.argsort(rank, kind="stable")
            places, rank = places[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            for r, group in zip(rank[np.concatenate(([0], cuts))] if len(rank) else [], np.split(places, cuts)):
                if r not in index:
                    index[r] = []
                    heapq.heappush(active, int(r))
                index[r].append(group)

        note(place)
        while active:
            rank = heapq.heappop(active)
            left, right, result = self.rules[rank]
            at = _distinct(np.concatenate(index.pop(rank)))
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right and len(at):  # of overlapping places, every second one from the left merges
                first = np.concatenate(([True], after[at[:-1]] != at[1:]))
                run = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = result, -2
            after[at] = after[gone]
            before[after[gone]] = at
            note(np.concatenate((before[at], at)))
        alive = symbol >= 0
        counts = np.concatenate(([0], np.cumsum(alive)))
        return Runs(symbol[alive], counts[ends + 1] - counts[starts])

    def _encode_pieces(self, pieces: list[str]) -> Runs:
        """The tokens of pieces that blanks separate."""
        split = [self.words_of(piece) for piece in pieces]
        numbers: dict[str, int] = {}
        for words in split:
            for word in words:
                numbers.setdefault(word, len(numbers))
        runs = self.encode_words(list(numbers))
        chosen = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64)
        return runs.pick(chosen).joined(np.fromiter(map(len, split), np.int64, len(split)))

    def encode(self, texts: Iterable[str], known: dict[str, int], runs: Runs) -> tuple[Runs, Runs]:
        """The tokens of each text, and those of all pieces known by then.

        ``known`` numbers the pieces met so far, whose tokens are ``runs``.
        """
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = list(set(chain.from_iterable(split)) - known.keys())
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            more = self._encode_pieces(new)
            runs = Runs(np.concatenate((runs.ids, more.ids)), np.concatenate((runs.sizes, more.sizes)))
        chosen = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int64)
        return runs.pick(chosen).joined(np.fromiter(map(len, split), np.int64, len(split))), runs

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids`` joined by blanks: this vocabulary has no decoder of its own."""
        return " ".join([self.tokens[i] for i in ids])


def default_vocabulary() -> str:
    """The lower-case word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in groups of about ``GROUP_CHARS`` characters."""
    for batch in batches:
        group = batch["text"].map(len).cumsum() // GROUP_CHARS
        for _, rows in batch.groupby(group.to_numpy(), sort=False):
            yield rows


def encode(
    docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """One row per document: its id and token ``ids``; with ``decoded``, also the text read back from the ids."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, runs = {}, Runs.none()
        for batch in _groups(batches):
            if len(known) > REMEMBERED_PIECES:
                known, runs = {}, Runs.none()
            found, runs = vocabulary.encode(batch["text"], known, runs)
            out = pd.DataFrame({"id": batch["id"].to_numpy()})
            out["ids"] = found.split()
            if decoded:
                out["decoded"] = [vocabulary.decode(ids.tolist()) for ids in out["ids"]]
            yield out

    chosen = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = chosen.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, ids array<int>" + ", decoded string" * decoded
    return chosen.mapInPandas(work, schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """One row per document: its id and the ``text`` of its token ids; null ids give an empty text."""
    tokens = F.udf(lambda ids: vocabulary.decode(() if ids is None else ids), "string", useArrow=True)
    return encoded.select(id_col, tokens(F.col(ids_col)).alias("text"))
