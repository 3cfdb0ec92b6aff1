"""Remove passages that already occur in an earlier document, by suffix arrays in levels.

A byte goes if it lies in a string of ``least_bytes`` bytes that also starts in
a document with a smaller id. All texts are judged as they came in.

Every window of that length is filed under the smallest hash of the short
strings in it, so equal windows meet in the same group, and neighbouring
windows mostly travel together as one piece of text. Within a group, documents
come in batches in the order of their ids. A batch's windows are sorted into a
suffix array and merge-scanned against the levels built so far. It then becomes
a level itself, and levels of like size are merged, so that there are never
more than a logarithmic number of them.

A first pass over the hashes alone leaves out pieces whose hash occurs only
once. What it finds is kept in a bitmap of fixed size: with very large inputs
it fills up and lets more pieces through, which costs time but changes no
result.

Copies of a whole piece are settled without the index. Within one task's batch
that happens on the spot and only the first copy is sent on, so a passage that
very many documents share stays small. At such a passage's ends, the pieces differ
from document to document and would still crowd one group. Pieces whose hash
occurs all over the input are therefore cut into their single windows, each filed
under a hash of its own, which spreads them over all groups.

Defined results: a null text counts as an empty one. Documents without an id
keep all their bytes and are not compared. Ids must be unique integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Length of the short strings whose smallest hash files a window.
_SHORT = 20
#: Bytes of text that a task files at a time (or one longer text).
_BATCH_BYTES = 1_000_000
#: Bytes of pieces in a group when they are spread evenly.
_GROUP_BYTES = 8_000_000
#: Size of the bitmap of repeated hashes, which every task receives.
BITMAP_BYTES = 16_000_000
#: Size of the bitmap of crowded hashes. A hash that is in it by chance costs time but changes no result.
CROWDED_BITMAP_BYTES = 2_000_000
#: A hash is crowded if tasks report it more often than this (at most twice for each megabyte of text).
CROWDED_REPORTS = 4000
#: Windows in a batch of the index.
_INDEX_BATCH = 50_000
#: Places whose hashes are worked out at a time, so that all steps stay in the processor's cache.
_HASH_BLOCK = 1 << 15
_BASE = 0x9E3779B97F4A7C15


def _short_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each place, by doubling."""
    level, width, factor = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), 1, _BASE
    done, length = None, 0
    while True:
        if size & width:
            if done is None:
                done, length = level, width
            else:  # the part done so far, followed by this one
                n = len(level) - length
                done, length = done[:n] * np.uint64(factor) + level[length:], length + width
        if 2 * width > size:
            break
        level = level[:-width] * np.uint64(factor) + level[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    mixed = done ^ (done >> np.uint64(32))
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _by_block(text: np.ndarray, width: int, kind: type, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """What ``work`` makes of each ``width`` bytes of ``text``, a block of places at a time."""
    found = np.empty(max(0, len(text) - width + 1), kind)
    for at in range(0, len(found), _HASH_BLOCK):
        found[at : at + _HASH_BLOCK] = work(text[at : at + _HASH_BLOCK + width - 1])
    return found


def file_pieces(texts: list[bytes], least_bytes: int) -> pd.DataFrame:
    """The pieces of some texts: which text, where, how many bytes, and the hash they are filed under."""
    names = ["text", "start", "size", "filed"]
    flat = np.frombuffer(b"".join(texts), np.uint8)
    if len(flat) < least_bytes:
        return pd.DataFrame({name: np.zeros(0, np.uint64 if name == "filed" else np.int64) for name in names})
    short = min(_SHORT, least_bytes)
    smallest = lambda block: _sliding_minimum(_short_hashes(block, short), least_bytes - short + 1)
    least = _by_block(flat, least_bytes, np.uint64, smallest)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    past = begins + np.maximum(0, sizes - least_bytes + 1)  # the first place whose window leaves the text
    new = np.concatenate(([True], least[1:] != least[:-1]))
    for edges in (begins, past):
        new[edges[edges < len(new)]] = True
    at = np.flatnonzero(new)
    own = np.searchsorted(begins, at, side="right") - 1
    inside = at < past[own]
    windows = np.diff(np.append(at, len(least)))[inside]
    at, own = at[inside], own[inside]
    return pd.DataFrame({"text": own, "start": at - begins[own], "size": windows + least_bytes - 1, "filed": least[at]})


class SuffixLevels:
    """Sorted windows of the documents so far, in levels of geometrically growing size."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Enter a batch of whole documents with larger ids than all before; return which windows are repeats."""
        order = np.lexsort((docs, windows))
        keys, names = windows[order], docs[order]
        first = np.concatenate(([True], keys[1:] != keys[:-1]))
        firsts = np.flatnonzero(first)
        suffixes, group = keys[firsts], np.cumsum(first) - 1
        known = np.zeros(len(suffixes), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, suffixes), len(level) - 1)
            known |= level[at] == suffixes
        repeated = np.empty(len(windows), bool)
        repeated[order] = known[group] | (names != names[firsts][group])
        self.levels.append(suffixes[~known])
        while len(self.levels) > 1 and len(self.levels[-2]) <= 2 * len(self.levels[-1]):
            self.levels.append(np.sort(np.concatenate((self.levels.pop(), self.levels.pop())), kind="stable"))
        self.levels = [level for level in self.levels if len(level)]
        return repeated


def _copies(text: np.ndarray, begin: np.ndarray, end: np.ndarray, docs: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which of the pieces ``rows``, in the order of their documents, an earlier document has as a whole."""
    raw, first = text.tobytes(), {}
    places = zip(begin[rows].tolist(), end[rows].tolist(), docs[rows].tolist(), strict=True)
    return np.fromiter((first.setdefault(raw[a:b], doc) < doc for a, b, doc in places), bool, len(rows))


def _likely_repeats(text: np.ndarray, begin: np.ndarray, windows: np.ndarray, least_bytes: int) -> np.ndarray:
    """For each place of ``text``, whether its window may occur twice in the pieces at ``begin``; never false if it does."""
    marks = _by_block(text, least_bytes, np.uint32, lambda block: _short_hashes(block, least_bytes) >> np.uint64(32))
    edges = np.zeros(len(text) + 1, np.int8)
    edges[begin] += 1
    edges[begin + windows] -= 1
    own = np.sort(marks[np.cumsum(edges[: len(marks)], dtype=np.int8) > 0])
    twice = np.zeros(1 << 24, bool)
    twice[own[1:][own[1:] == own[:-1]] >> np.uint32(8)] = True
    return twice[marks >> np.uint32(8)]


def _repeats_of_group(pieces: pd.DataFrame, least_bytes: int) -> pd.DataFrame:
    """Repeated stretches (doc, start, stop) among packed pieces filed alike."""
    unpack = lambda name, kind: np.frombuffer(b"".join(pieces[name]), kind)
    docs, filed = unpack("docs", "i8"), unpack("filed", "u4")
    start, size = unpack("starts", "i4").astype(np.int64), unpack("sizes", "i4").astype(np.int64)
    if pieces["group"].iloc[0] < 0:  # settled before
        return pd.DataFrame({"doc": docs, "start": start, "stop": start + size})
    text, ends = unpack("bytes", "u1"), np.cumsum(size)
    # A piece whose hash no other piece has can't hold a repeat.
    _, place, count = np.unique(filed, return_inverse=True, return_counts=True)
    kept = np.flatnonzero(count[place] > 1)
    kept = kept[np.argsort(docs[kept], kind="stable")]
    copied = _copies(text, ends - size, ends, docs, kept)
    found = [(docs[some], start[some], start[some] + size[some]) for some in (kept[copied],)]
    kept, index, at = kept[~copied], SuffixLevels(), 0
    windows = size[kept] - least_bytes + 1
    total = np.cumsum(windows)
    if len(kept):
        view = np.lib.stride_tricks.sliding_window_view(text, least_bytes)
        likely = _likely_repeats(text, (ends - size)[kept], windows, least_bytes)
    while at < len(kept):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + _INDEX_BATCH)))
        stop = int(np.searchsorted(docs[kept], docs[kept[min(stop, len(kept)) - 1]], side="right"))  # whole documents
        some, n = kept[at:stop], windows[at:stop]
        inner = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
        places = np.repeat(ends[some] - size[some], n) + inner
        chosen = np.flatnonzero(likely[places])  # the index need not hold windows that occur once
        at = stop
        if not len(chosen):
            continue
        keys = np.ascontiguousarray(view[places[chosen]]).view(f"S{least_bytes}").ravel()
        names, where = np.repeat(docs[some], n)[chosen], (np.repeat(start[some], n) + inner)[chosen]
        repeated = index.add(keys, names)
        hit = np.flatnonzero(repeated)
        if len(hit):
            new = np.concatenate(([True], (np.diff(where[hit]) != 1) | (np.diff(names[hit]) != 0)))
            last = np.append(np.flatnonzero(new)[1:] - 1, len(hit) - 1)
            found.append((names[hit[new]], where[hit[new]], where[hit[last]] + least_bytes))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    return pd.DataFrame(dict(zip(("doc", "start", "stop"), columns, strict=True)))


def _batches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and texts in batches of about ``_BATCH_BYTES``, each in the order of the ids."""

    def ordered(docs: list[int], texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
        order = np.argsort(docs, kind="stable")
        return np.array(docs, np.int64)[order], [texts[i] for i in order]

    docs, held, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch["doc"], batch["bytes"], strict=True):
            docs.append(doc)
            held.append(text)
            size += len(text)
            if size >= _BATCH_BYTES:
                yield ordered(docs, held)
                docs, held, size = [], [], 0
    if docs:
        yield ordered(docs, held)


def _runs(values: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """``rows`` in groups of equal ``values``."""
    rows = rows[np.argsort(values[rows], kind="stable")]
    return [some for some in np.split(rows, np.flatnonzero(np.diff(values[rows])) + 1) if len(some)]


def _bitmap(numbers: np.ndarray, size: int) -> bytes:
    """A bitmap of ``size`` bytes with the bits of ``numbers`` set."""
    bits, own = numbers % (size * 8), np.zeros(size, np.uint8)
    np.bitwise_or.at(own, bits // 8, np.left_shift(1, bits % 8).astype(np.uint8))
    return own.tobytes()


class RepeatedHashes:
    """Bitmaps of the hashes that occur more than once and of the crowded ones, a slice for each group of hashes."""

    def __init__(self, groups: int, crowded_reports: int):
        self.groups, self.crowded_reports = groups, crowded_reports
        self.repeated, self.crowded = (
            np.zeros((groups, max(1, size // groups)), np.uint8) for size in (BITMAP_BYTES, CROWDED_BITMAP_BYTES)
        )

    def place(self, filed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each hash, and its 32-bit number within the group."""
        return (filed % np.uint64(self.groups)).astype(np.int64), (filed // np.uint64(self.groups)).astype(np.uint32)

    def slices_of(self, numbers: np.ndarray) -> tuple[bytes, bytes]:
        """One group's slice of both bitmaps, from all reports of its hashes."""
        numbers, reports = np.unique(numbers, return_counts=True)
        chosen = ((self.repeated, reports > 1), (self.crowded, reports > self.crowded_reports))
        repeated, crowded = (_bitmap(numbers[some], bitmap.shape[1]) for bitmap, some in chosen)
        return repeated, crowded

    def within(self, bitmap: np.ndarray, filed: np.ndarray) -> np.ndarray:
        """Whether each hash may be in one of the two bitmaps."""
        group, number = self.place(filed)
        bit = number % (bitmap.shape[1] * 8)
        return bitmap[group, bit // 8] >> (bit % 8).astype(np.uint8) & 1 == 1


def _single_windows(pieces: pd.DataFrame, texts: list[bytes], least_bytes: int) -> pd.DataFrame:
    """Every window of some pieces as a piece of its own, filed under the hash of its text."""
    hashes = _short_hashes(np.frombuffer(b"".join(texts), np.uint8), least_bytes)
    begins = np.cumsum([0, *map(len, texts)])
    windows = pieces["size"].to_numpy() - least_bytes + 1
    text = np.repeat(pieces["text"].to_numpy(), windows)
    inner = np.arange(int(windows.sum())) - np.repeat(np.cumsum(windows) - windows, windows)
    start = np.repeat(pieces["start"].to_numpy(), windows) + inner
    return pd.DataFrame({"text": text, "start": start, "size": least_bytes, "filed": hashes[begins[text] + start]})


def _packed(docs: np.ndarray, texts: list[bytes], least_bytes: int, repeated: RepeatedHashes) -> pd.DataFrame:
    """File some texts: a row of packed pieces for each group, and of repeats already settled (groups below zero)."""
    pieces = file_pieces(texts, least_bytes)
    pieces = pieces[repeated.within(repeated.repeated, pieces["filed"].to_numpy())]
    crowded = repeated.within(repeated.crowded, pieces["filed"].to_numpy())
    if crowded.any():
        pieces = pd.concat([pieces[~crowded], _single_windows(pieces[crowded], texts, least_bytes)])
    text, start, size, filed = (pieces[c].to_numpy() for c in pieces)
    cut = [texts[t][a : a + n] for t, a, n in zip(text.tolist(), start.tolist(), size.tolist(), strict=True)]
    first: dict[bytes, int] = {}
    owner = np.fromiter((first.setdefault(piece, t) for piece, t in zip(cut, text.tolist(), strict=True)), np.int64, len(cut))
    settled = docs[owner] < docs[text]
    group, number = repeated.place(filed)
    group[settled] = -1 - text[settled] % repeated.groups
    rows = []
    for some in _runs(group, np.arange(len(group))):
        known = bool(settled[some[0]])
        arrays = (
            docs[text[some]],
            start[some].astype(np.int32),
            size[some].astype(np.int32),
            number[some[:0] if known else some],
        )
        rows.append((int(group[some[0]]), *(values.tobytes() for values in arrays), b"" if known else b"".join([cut[i] for i in some.tolist()])))
    return pd.DataFrame(rows, columns=["group", "docs", "starts", "sizes", "filed", "bytes"])


def _repeated_hashes(texts: DataFrame, least_bytes: int, crowded_reports: int) -> RepeatedHashes:
    total = texts.agg(F.sum(F.length("bytes"))).first()[0] or 0
    found = RepeatedHashes(max(1, round(total / _GROUP_BYTES)), crowded_reports)

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, held in _batches(batches):
            filed, count = np.unique(file_pieces(held, least_bytes)["filed"].to_numpy(), return_counts=True)
            filed = np.concatenate((filed, filed[count > 1]))  # two reports say all that matters
            group, number = found.place(filed)
            runs = _runs(group, np.arange(len(group)))
            yield pd.DataFrame({"group": [int(group[r[0]]) for r in runs], "numbers": [number[r].tobytes() for r in runs]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        own = found.slices_of(np.frombuffer(b"".join(rows["numbers"]), "u4"))
        return pd.DataFrame([(rows["group"].iloc[0], *own)], columns=["group", "repeated", "crowded"])

    reports = texts.mapInPandas(collect, "group long, numbers binary")
    slices = reports.groupBy("group").applyInPandas(merge, "group long, repeated binary, crowded binary")
    for row in slices.toLocalIterator():
        found.repeated[row.group] = np.frombuffer(row.repeated, np.uint8)
        found.crowded[row.group] = np.frombuffer(row.crowded, np.uint8)
    return found


def repeated_stretches(texts: DataFrame, least_bytes: int = 50, crowded_reports: int = CROWDED_REPORTS) -> DataFrame:
    """Rows (doc, start, stop): bytes of a document that an earlier one has too. They may overlap.

    ``texts`` has the columns ``doc`` (unique, a long) and ``bytes`` (binary).
    """
    repeated = _repeated_hashes(texts, least_bytes, crowded_reports)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs, held in _batches(batches):
            yield _packed(docs, held, least_bytes, repeated)  # one frame, however many groups there are

    filed = texts.mapInPandas(file, "group long, docs binary, starts binary, sizes binary, filed binary, bytes binary")
    return filed.groupBy("group").applyInPandas(lambda rows: _repeats_of_group(rows, least_bytes), "doc long, start long, stop long")


def remove_repeats(
    docs: DataFrame, least_bytes: int = 50, id_col: str = "doc_id", text_col: str = "text", crowded_reports: int = CROWDED_REPORTS
) -> DataFrame:
    """One row per document: its id, the ``kept`` bytes, and n_bytes, n_removed and n_spans (removed runs).

    ``crowded_reports`` only decides how the work is spread.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("bytes"))
    stretches = repeated_stretches(texts.filter("doc is not null"), least_bytes, crowded_reports)
    spans = stretches.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts, stops in zip(batch["bytes"], batch["starts"], batch["stops"], strict=True):
                if starts is None or len(starts) == 0:
                    rows.append((text, len(text), 0, 0))
                    continue
                edge = np.zeros(len(text) + 1, np.int64)
                np.add.at(edge, starts, 1)
                np.add.at(edge, stops, -1)
                gone = np.cumsum(edge[:-1]) > 0
                runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), runs))
            out = pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])
            out.insert(0, "doc", batch["doc"].to_numpy())
            yield out

    joined = texts.join(spans, "doc", "left").select("doc", "bytes", "starts", "stops")
    return joined.mapInPandas(cut, "doc long, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("doc", id_col)
