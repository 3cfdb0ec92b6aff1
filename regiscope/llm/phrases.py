"""Find the phrases of two or three words that stand together more often than their parts would by chance.

Only the longest windows are counted: each word opens one window of three words,
padded where its piece of text ends sooner. A ROLLUP over the columns of the
windows then sums the shorter prefixes, which gives the counts of pairs, of single
words and of each language at once.

Most windows are rare and can't hold a phrase. A first pass therefore counts pairs and
triples of words by their hashes, and marks the frequent hashes in a filter of fixed
size. A window is padded from the first word on that makes it certainly too rare, so far
fewer distinct windows are shuffled. The filter never takes a frequent window for a rare
one, so results don't depend on it.

Defined results: a null text is an empty one, a null language is ``und``. Upper
case counts as lower case for A-Z only. Repeated documents all count.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiscope.sources.sinks import materialise

#: Bytes that end a piece of text. A full stop then stands for any of them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Words whose windows are counted at once; word numbers then fit into 21 bits.
SLICE_WORDS = 1 << 20
#: Characters of text that a task takes apart at a time (or one longer text).
GROUP_CHARS = 8_000_000
#: Bits of a hash that count: the first name a segment, which one task adds up, the others a place in it.
SEGMENT_BITS, PLACE_BITS = 14, 32
#: Tasks receive a filter of 2**28 bits, 32 MB in all.
FILTER_BITS = 28

_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + BREAKS, string.ascii_lowercase.encode() + b"." * len(BREAKS))


def _words(texts: pd.Series) -> pa.Array:
    """All words of the texts in order, with a full stop before, between and behind the pieces."""
    data = "\n".join(texts).encode().translate(_PLAIN).replace(b".", b" . ")
    return pc.ascii_split_whitespace(pa.array([b". " + data.strip() + b" . ."], pa.binary()).cast(pa.string())).values


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """Language, word numbers and dictionary of each slice; two more words follow, in which no window starts."""
    for batch in batches:
        rows = batch.to_pandas()
        group = rows["text"].map(len).cumsum() // GROUP_CHARS
        for (lang, _), texts in rows.groupby(["lang", group], sort=False)["text"]:
            words = _words(texts)
            for start in range(0, len(words) - 2, SLICE_WORDS):
                coded = words.slice(start, SLICE_WORDS + 2).dictionary_encode()
                yield lang, coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _hashes(lang: str, codes: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word with the next one, and for each word with the next two."""
    hashed = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)[codes]
    pairs = _mixed(hashed[:-1] ^ pd.util.hash_array(np.array([lang], object))[0], hashed[1:])
    unused = np.uint64(64 - SEGMENT_BITS - PLACE_BITS)
    return pairs >> unused, _mixed(pairs[:-1], hashed[2:]) >> unused


def _is_break(codes: np.ndarray, words: pa.Array) -> np.ndarray:
    return codes == words.index(".").as_py()


def frequent_windows(texts: DataFrame, least: int) -> np.ndarray:
    """The filter: bits are set where windows of two or three words fall that occur ``least`` times or more."""
    least = min(least, 255)  # counts travel as bytes; a lower bar only keeps more windows
    spare = PLACE_BITS + SEGMENT_BITS - FILTER_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, codes, words in _slices(batches):
            stops = _is_break(codes, words)
            within = ~(stops[:-2] | stops[1:-1])
            pairs, triples = _hashes(lang, codes, words)
            found, n = np.unique(np.concatenate((pairs[:-1][within], triples[within & ~stops[2:]])), return_counts=True)
            places, counts = found.astype(np.uint32), np.minimum(n, least).astype(np.uint8)
            segments, starts = np.unique(found >> np.uint64(PLACE_BITS), return_index=True)
            parts = list(pairwise([*starts, len(found)]))
            columns = [pa.array([kind[a:b].tobytes() for a, b in parts], pa.binary()) for kind in (places, counts)]
            yield pa.RecordBatch.from_arrays([pa.array(segments.astype(np.int32)), *columns], ["segment", "places", "counts"])

    def frequent(segment: int, places: list[bytes], counts: list[bytes]) -> pd.DataFrame:
        where = np.frombuffer(b"".join(places), np.uint32)
        order = np.argsort(where)
        where, n = where[order], np.frombuffer(b"".join(counts), np.uint8)[order]
        starts = np.flatnonzero(np.concatenate(([True], where[1:] != where[:-1])))
        often = np.add.reduceat(n, starts, dtype=np.int64) >= least
        bits = np.zeros(1 << (PLACE_BITS - spare), bool)
        bits[where[starts][often] >> spare] = True
        return pd.DataFrame({"segment": [segment], "bits": [np.packbits(bits).tobytes()]} if often.any() else {"segment": [], "bits": []})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, places, counts = None, [], []
        for batch in batches:
            for row in batch.itertuples():
                if row.segment != now:
                    if places:
                        yield frequent(now, places, counts)
                    now, places, counts = row.segment, [], []
                places.append(row.places)
                counts.append(row.counts)
        if places:
            yield frequent(now, places, counts)

    counted = texts.mapInArrow(count, "segment int, places binary, counts binary")
    added = counted.repartition("segment").sortWithinPartitions("segment").mapInPandas(add, "segment int, bits binary")
    bits = np.zeros((1 << SEGMENT_BITS, 1 << (PLACE_BITS - spare - 3)), np.uint8)
    for row in added.collect():  # 32 MB at most, whatever the input
        bits[row.segment] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def longest_windows(texts: DataFrame, least: int) -> DataFrame:
    """Counts ``n`` of windows ``w1, w2, w3`` by ``lang``, summed up within each task; padding is an empty word."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent_windows(texts, least))

    def often(hashes: np.ndarray) -> np.ndarray:
        places = (hashes >> np.uint64(SEGMENT_BITS + PLACE_BITS - FILTER_BITS)).astype(np.int64)
        return (shared.value[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 > 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, codes, words in _slices(batches):
            stops = _is_break(codes, words)
            pairs, triples = map(often, _hashes(lang, codes, words))
            pairs &= ~(stops[:-1] | stops[1:])
            second = np.where(pairs[:-1], codes[1:-1] + 1, 0)
            third = np.where(pairs[:-1] & pairs[1:] & triples, codes[2:] + 1, 0)
            keys, n = np.unique((codes[:-2] << 42 | second << 21 | third)[~stops[:-2]], return_counts=True)
            padded = pa.concat_arrays([pa.array([""]), words])
            columns = ((keys >> 42) + 1, keys >> 21 & (1 << 21) - 1, keys & (1 << 21) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(keys)), *(padded.take(pa.array(c)) for c in columns), pa.array(n)], ["lang", "w1", "w2", "w3", "n"]
            )

    return texts.mapInArrow(count, "lang string, w1 string, w2 string, w3 string, n long")


def phrase_counts(texts: DataFrame, least: int) -> DataFrame:
    """``lang, phrase, size, n`` of all phrases of up to three words that occur ``least`` times; size 0 counts all words."""
    columns = ["w1", "w2", "w3"]
    summed = longest_windows(texts, least).rollup("lang", *columns).agg(F.sum("n").alias("n"), F.grouping_id().alias("level"))
    # A column that was summed over is null; one that the window doesn't reach is empty.
    size = F.expr("CASE level WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 WHEN 7 THEN 0 END")
    whole = F.coalesce(*(F.col(c) for c in reversed(columns)), F.lit("-")) != ""
    kept = summed.withColumn("size", size).filter(whole & ((F.col("size") == 0) | (F.col("n") >= least)))
    return kept.select("lang", F.concat_ws(" ", *columns).alias("phrase"), "size", "n")


def mine_phrases(
    docs: DataFrame, least: int = 10, top: int = 2000, absorbed_percent: int = 50, lang_col: str = "lang", text_col: str = "text"
) -> DataFrame:
    """The ``top`` phrases of each language, by how much more often they occur than their parts suggest.

    A phrase that occurs ``a`` times is cut into two parts, found ``l`` and ``r`` times:
    its score is a million times a²/(l·r), rounded down, for the cut where that is lowest.
    A phrase is left out if a longer one holds it and accounts for ``absorbed_percent``
    of its occurrences. ``n`` is the number of words in the language.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = materialise(phrase_counts(texts, least))
    found = counts.filter("size >= 2").select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))
    part = lambda name: counts.filter("size > 0").select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))

    cuts = (
        found.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
        .withColumn("l_part", F.expr("array_join(slice(words, 1, k), ' ')"))
        .withColumn("r_part", F.expr("array_join(slice(words, k + 1, size(words)), ' ')"))
        .join(part("l"), ["lang", "l_part"])
        .join(part("r"), ["lang", "r_part"])
    )
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact["a"] * exact["a"]), exact["l"] * exact["r"])
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))")
    longer = found.filter(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("around"))
    absorbed = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    free = lowest.join(absorbed, ["lang", "phrase"], "left").filter(
        F.col("around").isNull() | (F.col("around") * 100 < F.col("cut.a") * absorbed_percent)
    )

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    totals = counts.filter("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score")
