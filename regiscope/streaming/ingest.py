"""Load register files as they land, each exactly once, and keep counts current.

The landing folder is seen as a stream of listing rows (path, file_name,
size_bytes, modified_at, ...), one per landed file, oldest first. Each
micro-batch selects the data files among them ('.dbf', exact case), reads
only those files' records, cleans them exactly as the batch register build
does, and appends the result to a table folder.

Each micro-batch is written to a folder of its own: first the list of its
files, then their rows. It counts once Spark has marked the rows as wholly
written (``_SUCCESS``), and readers see only such batches. A file that a
finished batch lists is never loaded again, whatever checkpoint the stream
runs on; what a stopped batch left is ignored, and its files are loaded anew.
So a restart neither loses nor repeats a file, also with a new checkpoint. One
stream at a time may write to a table.

The layout tables are stored in parts, their data files. A stream notes once which
parts hold records of which register file, so that a batch reads only the parts it
needs and many small batches cost little more than a few large ones.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Callable
from functools import cache, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from regiscope.plans.quality import is_data_file
from regiscope.plans.register import REGISTER_WITH_SOURCE_SCHEMA, checked_lookups, clean_register
from regiscope.sources import sinks
from regiscope.sources.tables import RegisterSources

PATHS_SCHEMA = T.StructType([T.StructField("path", T.StringType())])
PARTS_SCHEMA = T.StructType([*PATHS_SCHEMA.fields, T.StructField("part", T.StringType())])

#: The data file that holds a record, as Spark names it.
STORED_PART = "_metadata.file_path"

SECTOR_YEAR_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("APE", T.StringType()),
        T.StructField("ANNEE", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_weighted", T.LongType()),
        T.StructField("total", T.LongType()),
    ]
)


def _has_parts(layout: DataFrame) -> bool:
    """Whether Spark knows which data file each record of ``layout`` is stored in."""
    try:
        return bool(layout.select(STORED_PART).columns)
    except AnalysisException:
        return False


def _parts_by_file(spark: SparkSession, layouts: tuple[DataFrame, ...]) -> DataFrame:
    """One row for each register file and each stored part with records of it. Reads one column."""
    pairs = [df.select(F.col("source_file").alias("path"), F.col(STORED_PART).alias("part")).distinct() for df in layouts if _has_parts(df)]
    return reduce(DataFrame.union, pairs, sinks.no_rows(spark, PARTS_SCHEMA))


def _where_stored(paths: DataFrame, parts: DataFrame) -> list[Row]:
    """The parts that hold records of the files in ``paths``, each with its first and last such file; a null part stands for files without records."""
    held = paths.dropna().join(parts, "path", "left").groupBy("part")
    return held.agg(F.min("path").alias("first"), F.max("path").alias("last")).collect()


def _records_of(sources: RegisterSources, paths: DataFrame, stored: list[Row]) -> RegisterSources:
    """The sources restricted to the records of the files in ``paths``, which are ``stored`` in some of their parts."""
    keys = paths.select(F.col("path").alias("source_file"))
    # Parts without any of the files are not opened, and the range lets Parquet skip row groups; the semi-join decides.
    needed = F.col(STORED_PART).isin([row.part for row in stored if row.part is not None])
    near = F.col("source_file").between(min(row.first for row in stored), max(row.last for row in stored))
    layouts = tuple((df.where(needed) if _has_parts(df) else df).where(near).join(keys, "source_file", "left_semi") for df in sources.layouts)
    return dataclasses.replace(sources, layouts=layouts)


def _batch_writer(
    spark: SparkSession,
    sources: RegisterSources,
    table_path: str,
    shape: Callable[[DataFrame], DataFrame],
):
    lookups = checked_lookups(sources, ["crosswalk_codes", "region_names"])
    root = table_path.rstrip("/")

    @cache
    def parts() -> DataFrame:
        path = f"{root}/parts/{uuid.uuid4().hex}"
        _parts_by_file(spark, sources.layouts).write.parquet(path)
        return spark.read.schema(PARTS_SCHEMA).parquet(path)

    def write_batch(batch: DataFrame, _: int) -> None:
        name = uuid.uuid4().hex
        landed = batch.where(is_data_file("file_name")).select("path").distinct()
        fresh = landed.join(sinks.read_batches(spark, root, "files", PATHS_SCHEMA), "path", "left_anti")
        fresh.write.parquet(f"{root}/files/{name}")
        paths = spark.read.schema(PATHS_SCHEMA).parquet(f"{root}/files/{name}")
        if stored := _where_stored(paths, parts()):
            rows = clean_register(_records_of(sources, paths, stored), lookups, keep_source_file=True)
            shape(rows).write.parquet(f"{root}/data/{name}")

    return write_batch


def _start(listing: DataFrame, write_batch, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = listing.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_register_files(
    spark: SparkSession,
    listing: DataFrame,
    sources: RegisterSources,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending the cleaned records of landed data files to the register table.

    ``listing`` is a streaming DataFrame of listing rows. Returns the
    running query; with ``available_now`` it stops once every landed file
    is processed.
    """
    return _start(listing, _batch_writer(spark, sources, table_path, lambda rows: rows), checkpoint_path, available_now)


def read_register_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of all finished batches of a register table written by ``ingest_register_files``."""
    return sinks.read_batches(spark, table_path.rstrip("/"), "data", REGISTER_WITH_SOURCE_SCHEMA)


def _sector_year_delta(rows: DataFrame) -> DataFrame:
    return rows.groupBy("APE", "ANNEE").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count("FREQ").cast("long").alias("n_weighted"),
        F.coalesce(F.sum("FREQ"), F.lit(0)).cast("long").alias("total"),
    )


def track_sector_year_counts(
    spark: SparkSession,
    listing: DataFrame,
    sources: RegisterSources,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping establishment counts per activity and year as files land.

    Each micro-batch appends the partial counts of its files (rows, rows
    with a weight, weight total per activity and year); a late file simply
    adds to the year it belongs to.
    """
    return _start(
        listing, _batch_writer(spark, sources, table_path, _sector_year_delta), checkpoint_path, available_now
    )


def read_sector_year_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Current counts per (APE, ANNEE): the partial counts of finished batches merged.

    NOMBRE is null when any record of the pair has no weight.
    """
    deltas = sinks.read_batches(spark, table_path.rstrip("/"), "data", SECTOR_YEAR_DELTA_SCHEMA)
    merged = deltas.groupBy("APE", "ANNEE").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_weighted").alias("n_weighted"), F.sum("total").alias("total")
    )
    return merged.select(
        "APE", "ANNEE", F.when(F.col("n_weighted") == F.col("n_rows"), F.col("total")).cast("long").alias("NOMBRE")
    )


__all__ = [
    "ingest_register_files",
    "read_register_table",
    "read_sector_year_counts",
    "track_sector_year_counts",
]
