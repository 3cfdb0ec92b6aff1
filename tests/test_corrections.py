"""Counts after corrections in any order, compared with plain sums. All records are made up."""

import itertools

import pyarrow as pa
import pytest
from compare import canonical_rows

from regiscope.streaming import corrections

SCHEMA = "source_file string, version int, APE string, ANNEE string, FREQ long"
FIRST = [("a", 1, "1105Z", "2017", 2), ("a", 1, "0000Z", "2017", 9), ("a", 1, None, "2017", None)]
SECOND = [("a", 2, "1105Z", "2017", 2), ("a", 2, "1105Z", "2017", 3), ("a", 2, None, "2017", 4)]
THIRD = [("a", 3, "5610A", "2016", None)]
OTHER = [("b", 1, "1105Z", "2017", 10), ("b", 1, "5610A", "2016", 1)]


@pytest.mark.parametrize("order", [*itertools.permutations([FIRST, SECOND, OTHER]), (FIRST + SECOND, OTHER), (SECOND[:1], FIRST + OTHER, SECOND[1:])])
def test_the_highest_version_counts_in_any_order(spark, scratch, order):
    for delivery in order:
        spark.createDataFrame(delivery, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/landing")
        corrections.track_corrected_counts(stream, f"{scratch}/counts").awaitTermination()  # stops after each delivery
    found = corrections.read_corrected_counts(spark, f"{scratch}/counts")
    assert canonical_rows(found.collect()) == canonical_rows([("1105Z", "2017", 15), (None, "2017", 4), ("5610A", "2016", 1)])


def test_missing_weights_come_and_go(spark, scratch):
    expected = [[("1105Z", "2017", 2), ("0000Z", "2017", 9), (None, "2017", None)], [("5610A", "2016", None)]]
    for delivery, rows in zip((FIRST, THIRD), expected):
        spark.createDataFrame(delivery, SCHEMA).write.mode("append").parquet(f"{scratch}/landing")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/landing")
        corrections.track_corrected_counts(stream, f"{scratch}/counts").awaitTermination()
        assert canonical_rows(corrections.read_corrected_counts(spark, f"{scratch}/counts").collect()) == canonical_rows(rows)


def test_records_are_counted_before_they_are_shuffled():
    records = [{"source_file": f, "version": 1, "APE": a, "ANNEE": "2017", "n_rows": 1, "n_weighted": 1, "total": 2} for f in "ab" for a in ("1105Z", None)] * 50
    batches = pa.Table.from_pylist(records).to_batches(max_chunksize=30)
    found = pa.Table.from_batches(corrections.count_within_tasks(iter(batches))).to_pylist()
    assert len(found) == 4 and all((r["n_rows"], r["n_weighted"], r["total"]) == (50, 50, 100) for r in found)
