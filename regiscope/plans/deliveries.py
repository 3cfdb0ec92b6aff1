"""A saved register that takes corrected files in place of the ones it has.

Each delivery is cleaned and added to the saved register together with the list
of its files. A file's rows are those of the last delivery that held it, so a
file that comes again replaces its old rows as a whole, also if none of its
records is left and the delivery lists it. Rows of other files aren't touched or rewritten.

A delivery counts once Spark has marked its data as wholly written. Until then
the register stays as it was, and after a stop the delivery is simply saved
again. Files are told apart by their full path.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiscope.plans.register import REGISTER_WITH_SOURCE_SCHEMA, checked_lookups, clean_register
from regiscope.sources import sinks
from regiscope.sources.tables import RegisterSources

_NUMBER = T.StructField("delivery", T.LongType())
_FILES_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), _NUMBER])
_ROWS_SCHEMA = T.StructType([*REGISTER_WITH_SOURCE_SCHEMA.fields, _NUMBER])


def save_delivery(spark: SparkSession, delivery: RegisterSources, register_path: str, files: DataFrame | None = None) -> None:
    """Clean the layouts of ``delivery`` and put their files in place of earlier versions. One writer at a time.

    ``files`` (source_file) lists the files delivered. Without it, they are taken
    from the records, and a file that now has none keeps its earlier version.
    """
    root, name = register_path.rstrip("/"), uuid.uuid4().hex
    last = sinks.read_batches(spark, root, "files", _FILES_SCHEMA).agg(F.max("delivery")).first()[0] or 0
    numbered = lambda df: df.withColumn("delivery", F.lit(last + 1).cast("long"))
    with_records = [df.select("source_file") for df in delivery.layouts]
    delivered = reduce(DataFrame.union, with_records if files is None else [*with_records, files.select("source_file")]).distinct()
    numbered(delivered).write.parquet(f"{root}/files/{name}")
    rows = clean_register(delivery, checked_lookups(delivery, ["crosswalk_codes", "region_names"]), keep_source_file=True)
    numbered(rows).write.parquet(f"{root}/data/{name}")


def read_saved_register(spark: SparkSession, register_path: str) -> DataFrame:
    """The register with the last version of every file; ``source_file`` tells where a row comes from."""
    root = register_path.rstrip("/")
    latest = sinks.read_batches(spark, root, "files", _FILES_SCHEMA).groupBy("source_file").agg(F.max("delivery").alias("delivery"))
    rows = sinks.read_batches(spark, root, "data", _ROWS_SCHEMA)
    return rows.join(latest, ["source_file", "delivery"], "left_semi").select(*REGISTER_WITH_SOURCE_SCHEMA.names)
