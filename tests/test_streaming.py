"""Landing-stream ingest: each data file once, late files, restart without loss or repeats."""

import dataclasses
import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import canonical_rows
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from regiscope.plans import register, sectors
from regiscope.sources.tables import REGISTER_FILES_SCHEMA, RegisterSources, read_table
from regiscope.streaming import ingest

ARROW_LISTING = pa.schema(
    [
        ("path", pa.string()),
        ("file_name", pa.string()),
        ("size_bytes", pa.int64()),
        ("modified_at", pa.timestamp("us", tz="UTC")),
        ("layout_fields", pa.list_(pa.string())),
        ("n_records", pa.int64()),
    ]
)


def _land(rows, landing, start, stop):
    os.makedirs(landing, exist_ok=True)
    for i, r in enumerate(rows[start:stop], start=start):
        target = os.path.join(landing, f"listing-{i:06d}.parquet")
        pq.write_table(pa.Table.from_pylist([r], schema=ARROW_LISTING), target)
        os.utime(target, (1_500_000_000 + i, 1_500_000_000 + i))


def _listing_rows(spark, folder):
    rows = [r.asDict() for r in read_table(spark, folder, "register_files").orderBy("modified_at", "path").collect()]
    # A late file: an older year landing after every newer one.
    late = rows.pop(0)
    late = dict(late, modified_at=datetime.datetime(2021, 1, 1, tzinfo=datetime.timezone.utc))
    return [*rows, late]


def _run(spark, folder, scratch, start_job, waves):
    rows = _listing_rows(spark, folder)
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "checkpoint"))
    sources = RegisterSources.from_folder(spark, folder)
    bounds = [0, *waves, len(rows)]
    for start, stop in zip(bounds, bounds[1:]):
        _land(rows, landing, start, stop)
        stream = spark.readStream.schema(REGISTER_FILES_SCHEMA).option("maxFilesPerTrigger", 2).parquet(landing)
        start_job(spark, stream, sources, table, ckpt).awaitTermination()
    return table


def test_ingest_with_restarts_equals_batch_register(spark, small_dir, scratch):
    table = _run(spark, small_dir, scratch, ingest.ingest_register_files, waves=[2, 5])
    got = ingest.read_register_table(spark, table)
    expected = register.register_with_lookups(spark, small_dir, keep_source_file=True)[0]
    assert canonical_rows(got.collect()) == canonical_rows(expected.collect())
    assert got.where(~F.col("source_file").endswith(".dbf")).count() == 0


def test_replayed_batch_is_not_appended_twice(spark, small_dir, scratch):
    sources = RegisterSources.from_folder(spark, small_dir)
    table = os.path.join(scratch, "table")
    write_batch = ingest._batch_writer(spark, sources, table, lambda rows: rows)
    batch = read_table(spark, small_dir, "register_files")
    write_batch(batch, 0)
    write_batch(batch, 0)
    write_batch(batch, 1)
    assert ingest.read_register_table(spark, table).count() == register.register(spark, small_dir).count()


def test_streamed_counts_equal_batch_counts(spark, small_dir, scratch):
    table = _run(spark, small_dir, scratch, ingest.track_sector_year_counts, waves=[3])
    got = ingest.read_sector_year_counts(spark, table)
    assert canonical_rows(got.collect()) == canonical_rows(sectors.sector_trend_all(spark, small_dir).collect())


def test_a_table_without_batches_is_read_without_any_task(spark, scratch):
    for read in (ingest.read_register_table, ingest.read_sector_year_counts):
        found = read(spark, scratch)
        assert "LocalRelation <empty>" in found._jdf.queryExecution().optimizedPlan().toString()
        assert found.collect() == []
    assert ingest.read_register_table(spark, scratch).schema == register.REGISTER_WITH_SOURCE_SCHEMA


def test_batch_lost_midway_is_invisible_and_redone(spark, small_dir, scratch):
    sources = RegisterSources.from_folder(spark, small_dir)
    table = os.path.join(scratch, "table")
    batch = read_table(spark, small_dir, "register_files")
    expected = register.register(spark, small_dir).count()

    def lose_midway(rows):
        return rows.withColumn("FREQ", F.raise_error(F.lit("executor lost")).cast("long"))

    try:
        ingest._batch_writer(spark, sources, table, lose_midway)(batch, 0)
    except PySparkException:
        pass
    assert ingest.read_register_table(spark, table).count() == 0
    ingest._batch_writer(spark, sources, table, lambda rows: rows)(batch, 0)
    assert ingest.read_register_table(spark, table).count() == expected


def test_new_checkpoint_loses_and_repeats_nothing(spark, small_dir, scratch):
    # Batch numbers start again with a new checkpoint; files already in the table land once more.
    sources = RegisterSources.from_folder(spark, small_dir)
    rows = _listing_rows(spark, small_dir)
    table = os.path.join(scratch, "table")
    for run, stop in enumerate((len(rows) // 2, len(rows))):
        landing = os.path.join(scratch, f"landing-{run}")
        _land(rows, landing, 0, stop)
        stream = spark.readStream.schema(REGISTER_FILES_SCHEMA).option("maxFilesPerTrigger", 3).parquet(landing)
        ingest.ingest_register_files(spark, stream, sources, table, os.path.join(scratch, f"checkpoint-{run}")).awaitTermination()
    expected = register.register_with_lookups(spark, small_dir, keep_source_file=True)[0]
    assert canonical_rows(ingest.read_register_table(spark, table).collect()) == canonical_rows(expected.collect())


def _in_parts(spark, folder, scratch):
    """The sources of ``folder`` with every register file in a stored part of its own, and those parts by register file."""
    sources, parts = RegisterSources.from_folder(spark, folder), {}
    layouts = []
    for number, layout in enumerate(sources.layouts):
        root = os.path.join(scratch, f"läyout {number}")
        for i, row in enumerate(layout.select("source_file").distinct().collect()):
            layout.where(F.col("source_file") == row.source_file).coalesce(1).write.mode("append").parquet(f"{root}/n={i}")
            parts[row.source_file] = f"{root}/n={i}"
        layouts.append(spark.read.schema(layout.schema).parquet(*(path for path in parts.values() if path.startswith(root))))
    return dataclasses.replace(sources, layouts=tuple(layouts)), parts


@pytest.mark.parametrize("stored", [True, False])
def test_a_batch_reads_only_the_parts_that_hold_its_files(spark, small_dir, scratch, stored):
    sources, parts = _in_parts(spark, small_dir, scratch)
    if not stored:  # records that are in no data file can be loaded too
        sources = dataclasses.replace(sources, layouts=tuple(df.union(df.limit(0)) for df in sources.layouts))
    table = os.path.join(scratch, "table")
    write_batch = ingest._batch_writer(spark, sources, table, lambda rows: rows)
    files = read_table(spark, small_dir, "register_files").where(F.col("path").isin(list(parts))).orderBy("path")
    first, *others = [row.path for row in files.collect()]
    write_batch(files.where(F.col("path") == first), 0)
    if stored:
        for name in os.listdir(parts[first]):
            with open(os.path.join(parts[first], name), "wb") as part:
                part.write(b"damaged for this test")
    for number, path in enumerate(others, start=1):
        write_batch(files.where(F.col("path") == path), number)
    expected = register.register_with_lookups(spark, small_dir, keep_source_file=True)[0]
    assert canonical_rows(ingest.read_register_table(spark, table).collect()) == canonical_rows(expected.collect())
