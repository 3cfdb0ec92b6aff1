"""Approximate nearest neighbours by cross-polytope hashing.

A table turns all vectors by a random pseudo-rotation (sign flips and fast
Hadamard transforms) and files each under the signed axis it points to most. A
query looks into the ``probes`` axes it is closest to, in every table, and all
vectors found are ranked by their exact distance on the original values. A query
that has found too few looks into all axes of one table, and so at every vector.

Vectors and queries are dealt into blocks of bounded size, so that no bucket,
however crowded, lands in one task. Of identical vectors only the first few by
id can be among a query's nearest, so no more of them are filed.

Defined results: vectors that are null, empty or zero, or hold null or
non-finite components, take no part. A vector is compared with others of its
length only. Ties go to the smaller id; a query is never its own neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiscope.sources.sinks import materialise

#: Vectors and queries in a block when they are spread evenly.
BLOCK_ROWS = 4096


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row (a power of two long)."""
    size, step = rows.shape[1], 1
    while step < size:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(rows), size)
        step *= 2
    return rows / np.sqrt(size)


def axis_scores(vectors: np.ndarray, table: int, seed: int) -> np.ndarray:
    """How far each rotated vector points along every signed axis of a table (positive axes first)."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng((seed, table, size)).choice((-1.0, 1.0), (3, size))
    for flip in signs:
        turned = _hadamard(turned * flip)
    return np.concatenate((turned, -turned), axis=1)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows (id, vector of doubles) that take part."""
    values = F.col("vector")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .filter(F.col("id").isNotNull() & F.col("vector").isNotNull())
        .filter(finite & F.exists(values, lambda x: x != 0))
    )


def _filed(rows: DataFrame, tables: int, probes: int, seed: int) -> DataFrame:
    """Each row once for every table and each of its ``probes`` best axes."""

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["vector"].map(len)
            for size, some in batch.groupby(sizes.to_numpy()):
                vectors, ids = np.stack(some["vector"].to_list()), some["id"].to_numpy()
                packed = [v.tobytes() for v in vectors]
                for table in range(tables):
                    scores = axis_scores(vectors, table, seed)
                    width = min(probes, scores.shape[1])
                    axes = np.argpartition(-scores, width - 1, axis=1)[:, :width]
                    yield pd.DataFrame(
                        {
                            "size": size,
                            "bucket": table * scores.shape[1] + axes.ravel(),
                            "id": np.repeat(ids, width),
                            "vector": np.repeat(np.array(packed, object), width),
                        }
                    )

    return rows.mapInPandas(file, "size int, bucket int, id long, vector binary")


def _nearest(points: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest of ``points``, by exact distance."""
    unpack = lambda column: np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)
    found = {"query_id": [], "id": [], "score": []}
    if len(points) and len(asked):
        points = points.sort_values("id")
        ids, here = points["id"].to_numpy(), unpack(points["vector"])
        lengths = (here**2).sum(axis=1)
        for query, vector in zip(asked["id"], unpack(asked["vector"]), strict=True):
            rough = lengths - 2 * (here @ vector) + vector @ vector
            rough[ids == query] = np.inf
            # The rounding of this shortcut must not decide ties, so near ties stay in and are measured exactly.
            limit = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
            near = np.flatnonzero((rough <= limit + 1e-9 * (1 + lengths.max())) & (ids != query))
            exact = np.sqrt(((here[near] - vector) ** 2).sum(axis=1))
            best = np.argsort(exact, kind="stable")[:k]
            found["query_id"] += [query] * len(best)
            found["id"] += ids[near[best]].tolist()
            found["score"] += exact[best].tolist()
    return pd.DataFrame(found).astype({"query_id": "int64", "id": "int64", "score": "float64"})


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    tables: int = 12,
    probes: int = 12,
    seed: int = 7,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest vectors found for each row where ``is_query`` holds.

    Columns: query_id, rank (from 1), the neighbour's id under ``id_col``, and
    score, the Euclidean distance.
    """
    usable = _usable(vectors, id_col, vector_col).distinct()
    alike = Window.partitionBy("vector").orderBy("id")
    points = usable.withColumn("copy", F.row_number().over(alike)).filter(F.col("copy") <= k + 1).drop("copy")
    queries = _usable(vectors.filter(is_query), id_col, vector_col).distinct()
    blocks = max(1, round(usable.count() / BLOCK_ROWS / 8))
    query_blocks = max(1, round(queries.count() * probes / BLOCK_ROWS / 8))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    key = ["size", "bucket", "block", "part"]

    def search(queries: DataFrame, tables: int, probes: int) -> DataFrame:
        filed = _filed(points, tables, 1, seed).withColumn("block", deal(blocks)).withColumn("part", every(query_blocks))
        asked = _filed(queries, tables, probes, seed).withColumn("part", deal(query_blocks)).withColumn("block", every(blocks))
        return materialise(
            filed.groupBy(*key)
            .cogroup(asked.groupBy(*key))
            .applyInPandas(lambda a, b: _nearest(a, b, k), "query_id long, id long, score double")
        )

    found = search(queries, tables, probes)
    served = found.groupBy(F.col("query_id").alias("id")).agg(F.countDistinct("id").alias("n")).filter(F.col("n") >= k)
    short = materialise(queries.join(served, "id", "left_anti"))
    if not short.isEmpty():
        longest = short.agg(F.max(F.size("vector"))).first()[0]
        found = found.union(search(short, 1, 4 * longest))  # a table has at most four axes for each component
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
