"""Near-duplicate documents by SimHash fingerprints and the generalised pigeonhole principle.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
the text's word shingles. Two fingerprints within ``max_distance`` bits are
linked, and linked documents form a group.

To find the links without comparing all pairs, the 64 bits are split into
pieces. If the pieces' own thresholds add up to ``max_distance`` + 1 minus the
number of pieces, every linked pair agrees in some piece within its threshold.
Correlated bits go into the same piece, and dynamic programming gives each
piece the threshold that keeps the expected number of candidates low.
Fingerprints are then probed in every piece and verified on all 64 bits.

Copies collapse into one fingerprint first. A piece value that very many
fingerprints share is handled in pairs of bounded blocks, and a block returns a
spanning forest of its links, not all of them, so that large groups of near
copies stay cheap.

Defined results: a text without words (null and empty ones too) has
fingerprint zero and is linked like any other. A document without an id keeps
its fingerprint and has no group. Rows that repeat an id stay separate rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.llm.components import connected_components
from regiscope.sources.sinks import materialise

BITS = 64
HASH_SEED = 42
#: Fingerprints that share a piece value are compared in blocks of about this many.
BLOCK_ROWS = 2048
#: Buckets of up to this many are compared together, many buckets in one array operation.
SMALL_BUCKET = 16
# For each of the 8 bytes of a hash and each byte value, the bits that are set.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """The unsigned 64-bit SimHash of one UTF-8 text, folded to lower case in ASCII only."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, HASH_SEED)], np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-shingle_words])).tolist()
        stops = (ends[shingle_words - 1 :] - 1).tolist()
        digest, seed = xxhash.xxh64_intdigest, HASH_SEED
        hashes = np.fromiter(
            (digest(joined[a:b], seed) for a, b in zip(starts, stops, strict=True)), np.uint64, len(starts)
        )
    values = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
    seen = np.bincount(values.ravel(), minlength=2048).reshape(8, 256)
    majority = (2 * (seen @ _BYTE_BITS) > len(hashes)).ravel()
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(
    docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id and ``fingerprint`` (a signed long with the 64 bits)."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint_of(text, shingle_words) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": found.view(np.int64)})

    chosen = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    id_type = chosen.schema["id"].dataType.simpleString()
    return chosen.mapInPandas(measure, f"id {id_type}, fingerprint long").withColumnRenamed("id", id_col)


def hex_digits(fingerprint: Column | str) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _bit_moments(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have both bits of each pair set."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, size = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            size += len(values)
        yield pd.DataFrame({"pair": [*range(BITS * BITS), -1], "n": [*total.ravel().astype(np.int64), size]})

    rows = prints.select("fingerprint").mapInPandas(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS + 1)
    for row in rows.collect():
        both[row.pair] = row.n
    return int(both[-1]), both[:-1].reshape(BITS, BITS)


def group_bits(both: np.ndarray, total: int, pieces: int) -> list[list[int]]:
    """Split the bits into pieces of equal size, each grown by the bit most correlated with those it has."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    tied = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(tied, 0)
    left, groups = set(range(BITS)), []
    for k in range(pieces):
        size = len(left) // (pieces - k)
        rest = sorted(left)
        group = [max(rest, key=lambda b: (tied[b, rest].sum(), -b))]
        left.discard(group[0])
        while len(group) < size:
            best = max(sorted(left), key=lambda b: (tied[b, group].sum(), -b))
            group.append(best)
            left.discard(best)
        groups.append(sorted(group))
    return groups


def expected_cost(bits: Sequence[int], share: np.ndarray, total: int, threshold: int) -> float:
    """Probes plus candidate pairs that a piece brings at a threshold (-1: the piece is not searched)."""
    if threshold < 0:
        return 0.0
    differing = np.array([1.0])  # the distribution of the number of differing bits in a random pair
    for bit in bits:
        p = 2 * share[bit] * (1 - share[bit])
        differing = np.append(differing * (1 - p), 0) + np.append(0, differing * p)
    # A probe is shuffled, which takes about as long as comparing a hundred pairs. Each probe
    # pattern also costs planning, whatever the number of fingerprints.
    probes = 100 * (total + 1000) * sum(comb(len(bits), t) for t in range(threshold + 1))
    return probes + total * total / 2 * float(differing[: threshold + 1].sum())


def allocate_thresholds(costs: list[list[float]], budget: int) -> tuple[float, list[int]]:
    """The cheapest thresholds that add up to ``budget``; ``costs[i][t + 1]`` is piece i's cost at threshold t."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for t, value in enumerate(cost, start=-1):
                if used + t not in grown or so_far + value < grown[used + t][0]:
                    grown[used + t] = (so_far + value, [*chosen, t])
        best = grown
    return best[budget]


def plan_pieces(both: np.ndarray, total: int, max_distance: int) -> list[tuple[list[int], int]]:
    """The pieces to search with their thresholds, at the lowest expected cost over all numbers of pieces."""
    share, plans = np.diag(both) / max(total, 1), []
    for pieces in range(1, max_distance + 2):
        groups = group_bits(both, total, pieces)
        costs = [[expected_cost(g, share, total, t) for t in range(-1, max_distance + 1)] for g in groups]
        cost, chosen = allocate_thresholds(costs, max_distance + 1 - pieces)
        plans.append((cost, [(g, t) for g, t in zip(groups, chosen, strict=True) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _probe_masks(bits: Sequence[int], threshold: int) -> list[int]:
    flips = [sum(1 << b for b in some) for t in range(threshold + 1) for some in combinations(bits, t)]
    return [f - (1 << BITS) if f >> (BITS - 1) else f for f in flips]


def _links_of_block(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links among ``prints``, as positions."""
    left, ends = np.arange(len(prints)), []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_distance
            found, left = left[near], left[~near]
            front.extend(found.tolist())
            ends.append(np.stack([np.full(len(found), at), found]))
    both = np.concatenate(ends, axis=1) if ends else np.zeros((2, 0), np.int64)
    return both[0], both[1]


def _verified_links(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) within each row's array ``members`` of (fingerprint, node)."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = np.fromiter(map(len, batch["prints"]), np.int64, len(batch))
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                prints = np.stack([batch["prints"].iat[i] for i in rows]).view(np.uint64)
                nodes = np.stack([batch["nodes"].iat[i] for i in rows])
                if size <= SMALL_BUCKET:  # many small buckets at once, all pairs of positions in each
                    low, high = np.triu_indices(size, 1)
                    for at in range(0, len(rows), 4096):
                        some, names = prints[at : at + 4096], nodes[at : at + 4096]
                        near = np.bitwise_count(some[:, low] ^ some[:, high]) <= max_distance
                        yield pd.DataFrame({"a": names[:, low][near], "b": names[:, high][near]})
                    continue
                for some, names in zip(prints, nodes, strict=True):
                    a, b = _links_of_block(some, max_distance)
                    yield pd.DataFrame({"a": names[a], "b": names[b]})

    return buckets.select("prints", "nodes").mapInPandas(verify, "a long, b long")


def fingerprint_links(prints: DataFrame, max_distance: int = 4, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints are within ``max_distance`` bits.

    ``prints`` has one row per distinct ``fingerprint`` with its ``node`` (a
    long). Every link is real; of the links within one bucket, a spanning
    forest is returned, so components are those of the full graph.
    """
    total, both = _bit_moments(prints)
    probes = []
    for piece, (bits, threshold) in enumerate(plan_pieces(both, total, max_distance)):
        kept = sum(1 << b for b in bits)
        kept = kept - (1 << BITS) if kept >> (BITS - 1) else kept
        own = F.col("fingerprint").bitwiseAND(F.lit(kept))
        probes += [F.struct(F.lit(piece).alias("piece"), own.bitwiseXOR(F.lit(m)).alias("value")) for m in _probe_masks(bits, threshold)]
    keys = prints.select("fingerprint", "node", F.explode(F.array(*probes)).alias("key")).select(
        "fingerprint", "node", "key.piece", "key.value"
    )
    # A value shared by very many is dealt into blocks; each pair of blocks meets in one group.
    crowded = (
        keys.groupBy("piece", "value")
        .count()
        .filter(F.col("count") > block_rows)
        .select("piece", "value", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    )
    dealt = keys.join(crowded, ["piece", "value"], "left").withColumn(
        "own", F.when(F.col("blocks").isNull(), 0).otherwise(F.pmod(F.xxhash64("fingerprint"), F.col("blocks")))
    )
    others = F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)
    buckets = (
        dealt.select("*", F.explode(others).alias("other"))
        .groupBy("piece", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("node").alias("nodes"))
        .filter(F.size("prints") > 1)
    )
    return _verified_links(buckets, max_distance)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each document's id, ``fingerprint`` (long) and ``component_id`` (the smallest id of its group).

    Ids must be integers.
    """
    found = materialise(fingerprints(docs, shingle_words, id_col, text_col))
    prints = found.groupBy("fingerprint").agg(F.min(id_col).cast("long").alias("node")).dropna()
    groups = connected_components(fingerprint_links(prints, max_distance))
    named = prints.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("found"))
    return found.join(named, "fingerprint", "left").select(
        id_col, "fingerprint", F.when(F.col(id_col).isNotNull(), F.col("found")).alias("component_id")
    )
