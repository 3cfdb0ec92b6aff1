"""Yearly counts that stay right while files are delivered again with corrections.

A delivery is a version of a register file; its records arrive as a stream. For each
file, the stream's state holds the highest version so far and what it counts. When a
higher version arrives, the old counts are taken back; a lower one that comes late
changes nothing. What changed is added to a table of differences, so its sums are
always the counts of the versions that hold.

Each micro-batch writes its differences to a folder named by its number. A batch
that is run again after a stop finds its folder finished and leaves it alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from regiscope.sources import sinks

#: Records, records with a weight, and total weight: a count is null if a weight is missing.
_SUMS = ["n_rows", "n_weighted", "total"]
_DIFFERENCES = "APE string, ANNEE string, n_rows long, n_weighted long, total long"
_STATE = "version long, APE array<string>, ANNEE array<string>, n_rows array<long>, n_weighted array<long>, total array<long>"
_KEYS = ["APE", "ANNEE"]
#: Records that a task counts at once before they are sent to their file's state.
_COUNTED_AT_ONCE = 500_000


def _summed(parts: list[pd.DataFrame]) -> pd.DataFrame:
    """Differences added up by activity and year, without those that are zero throughout."""
    found = pd.concat(parts).groupby(_KEYS, dropna=False, as_index=False)[_SUMS].sum()
    return found[(found[_SUMS] != 0).any(axis=1)]


def count_within_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up rows of the same file, version, activity and year, so that counts are shuffled and not records."""

    def counted() -> list[pa.RecordBatch]:
        sums = pa.Table.from_batches(held).group_by(["source_file", "version", *_KEYS]).aggregate([(c, "sum") for c in _SUMS])
        return sums.select(["source_file", "version", *_KEYS, *(f"{c}_sum" for c in _SUMS)]).rename_columns(held[0].schema.names).to_batches()

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= _COUNTED_AT_ONCE:
            yield from counted()
            held, rows = [], 0
    if held:
        yield from counted()


def correct_counts(key: tuple[str], chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the counted records of one file change in the counts. They come in chunks, so a long file needs little memory."""
    version, *columns = state.get if state.exists else (None, *[[]] * 5)
    empty = pd.DataFrame(dict(zip([*_KEYS, *_SUMS], columns, strict=True))).astype(dict.fromkeys(_SUMS, "int64"))
    before = held = empty
    for chunk in chunks:
        newest = int(chunk["version"].max())
        if version is None or newest > version:
            version, held = newest, empty.iloc[:0]
        held = _summed([held, chunk.loc[chunk["version"] == version, [*_KEYS, *_SUMS]]])
    as_text = held[_KEYS].astype(object).where(held[_KEYS].notna(), None)
    state.update((version, *(as_text[c].tolist() for c in _KEYS), *(held[c].tolist() for c in _SUMS)))
    yield _summed([held, before.assign(**{c: -before[c] for c in _SUMS})])


def track_corrected_counts(deliveries: DataFrame, counts_path: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping counts below ``counts_path`` from a stream of normalised records with ``source_file`` and ``version``."""
    spark, root = deliveries.sparkSession, counts_path.rstrip("/")

    def write_batch(batch: DataFrame, number: int) -> None:
        path = sinks.attempt_path(spark, f"{root}/data/{number:09d}")
        if not sinks.is_complete(spark, path):
            batch.groupBy(*_KEYS).agg(*(F.sum(c).alias(c) for c in _SUMS)).write.parquet(path)

    sums = (F.lit(1), F.col("FREQ").isNotNull(), F.coalesce("FREQ", F.lit(0)))
    records = deliveries.select("source_file", F.col("version").cast("long"), *_KEYS, *(v.cast("long").alias(c) for v, c in zip(sums, _SUMS, strict=True)))
    counts = records.mapInArrow(count_within_tasks, f"source_file string, version long, {_DIFFERENCES}")
    changes = counts.groupBy("source_file").applyInPandasWithState(correct_counts, _DIFFERENCES, _STATE, "append", GroupStateTimeout.NoTimeout)
    writer = changes.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_corrected_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Establishments per activity and year, from the versions that hold now."""
    differences = sinks.read_batches(spark, counts_path.rstrip("/"), "data", T.StructType.fromDDL(_DIFFERENCES))
    sums = differences.groupBy(*_KEYS).agg(*(F.sum(c).alias(c) for c in _SUMS)).where("n_rows > 0")
    return sums.select(*_KEYS, F.when(F.col("n_weighted") == F.col("n_rows"), F.col("total")).alias("NOMBRE"))
