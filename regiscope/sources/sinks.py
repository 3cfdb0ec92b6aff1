"""Writers for reports, the register export and the Parquet snapshot.

Reports are small (one row per code combination), so each is written as
one sorted CSV file. The register itself is written as a folder of part
files, one per task, and is never funnelled through a single task.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiscope.session import checkpoint_dir, setting

#: Files that a task may write at the same time.
OPEN_FILES = 20
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Keep spaces as they are: codes and labels must round-trip unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # A quote inside a quoted value is doubled.
    "escape": '"',
}


def write_csv(df: DataFrame, path: str, sep: str = ";", compression: str = "none") -> None:
    """Write ``df`` as a folder of delimited part files with a header line each."""
    df.write.options(**_CSV_OPTIONS).option("sep", sep).option("compression", compression).csv(path)


def write_report_csv(df: DataFrame, path: str, sep: str = ";", order: Sequence[str] = ()) -> None:
    """Write a small result as one CSV file, sorted by ``order``."""
    one = df.repartition(1)  # only the finished rows go through one task
    if order:
        one = one.sortWithinPartitions(*order)
    write_csv(one, path, sep)


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def export_report(df: DataFrame, path: str, sep: str = ";", order: Sequence[str] = ()) -> DataFrame:
    """Compute a report once, write it as CSV and return the computed rows."""
    done = materialise(df)
    write_report_csv(done, attempt_path(df.sparkSession, path), sep, order)
    return done


def write_counted_report(df: DataFrame, path: str, sep: str = ";", order: Sequence[str] = ()) -> int:
    """Write a small result as one CSV file in a single job and return its row count.

    The count is observed while the file is written, in the write's own
    result stage, so the report is computed exactly once.
    """
    rows = Observation(f"rows-{uuid.uuid4().hex}")
    write_report_csv(df.observe(rows, F.count(F.lit(1)).alias("rows")), path, sep, order)
    return int(rows.get["rows"])


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, in any store Spark can reach."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or ()]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a finished Spark write (its ``_SUCCESS`` marker exists)."""
    return bool(_matching(spark, path.rstrip("/") + "/_SUCCESS"))


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly below ``root`` that hold a finished Spark write."""
    return sorted(path.split("/")[-2] for path in _matching(spark, f"{root}/*/_SUCCESS"))


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that Spark leaves out of its plans, so that no task is started for it."""
    return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)).where(F.lit(False))


def read_batches(spark: SparkSession, table_path: str, part: str, schema: T.StructType) -> DataFrame:
    """The rows that a table's finished batches have under ``part`` (``files`` or ``data``).

    Each batch writes its list of files first and its data last, so it counts once its data are marked as whole.
    """
    done = finished_folders(spark, f"{table_path}/data")
    if not done:
        return no_rows(spark, schema)
    return spark.read.schema(schema).parquet(*(f"{table_path}/{part}/{batch}" for batch in done))


def attempt_path(spark: SparkSession, path: str) -> str:
    """Where an output is, or where to write it: ``path``, or ``path-2``, ``path-3``, ... past unfinished writes.

    What a stopped run left behind is never removed.
    """
    first, number = path.rstrip("/"), 1
    path = first
    while _matching(spark, path) and not is_complete(spark, path):
        number += 1
        path = f"{first}-{number}"
    return path


def claim_folder(spark: SparkSession, out_dir: str, parameters: dict[str, str]) -> None:
    """Note what the outputs in ``out_dir`` are made from; fail if it holds those of another run."""
    path, wanted = attempt_path(spark, f"{out_dir}/parameters"), json.dumps(parameters, sort_keys=True)
    if not is_complete(spark, path):
        spark.createDataFrame([(wanted,)], "value string").coalesce(1).write.text(path)
    elif (found := spark.read.text(path).first().value) != wanted:
        raise ValueError(f"{out_dir} holds the outputs of another run, made from {found} and not from {wanted}")


def written_report_rows(spark: SparkSession, path: str, sep: str = ";") -> int:
    """Row count of a report already written as CSV by ``write_report_csv``."""
    return spark.read.options(**_CSV_OPTIONS).option("sep", sep).csv(path).count()


def write_snapshot(df: DataFrame, path: str, partition: Sequence[str] = ("ANNEE",)) -> None:
    """Write a typed Parquet snapshot partitioned by ``partition`` (never overwriting).

    Each task keeps a file open for every partition it meets, so its rows needn't be
    sorted, which would spill them to disk; only a task that meets more partitions
    than ``OPEN_FILES`` sorts the rest.
    """
    with setting(df.sparkSession, OPEN_FILES_CONF, str(OPEN_FILES)):
        df.write.partitionBy(*partition).parquet(path)


def write_sorted(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write Parquet files that each hold a range of ``keys``, so that a filter on the first one skips most of them.

    Where many rows share the first key, the next ones divide them among tasks.
    """
    df.repartitionByRange(*keys).sortWithinPartitions(*keys).write.parquet(path)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot back with an explicit schema: partition values are not type-inferred."""
    return spark.read.schema(schema).parquet(path)
