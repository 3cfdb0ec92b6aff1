"""Readers: dBase files, delimited lookups, folder listings; writers: reports and snapshots."""

import os

import pytest
from compare import canonical_rows
from dbf_files import write
from pyspark.sql import functions as F

from regiscope.plans import register
from regiscope.session import setting
from regiscope.sources import sinks
from regiscope.sources.dbf import PUSHDOWN_CONF, read_dbf

FIELDS = [("REGION", "C", 2, 0), ("DEP", "C", 3, 0), ("FREQ", "N", 10, 0), ("LIBAPE", "C", 30, 0), ("OK", "L", 1, 0)]
# Invented records; one is flagged deleted, one has blanks, one has accents.
ROWS = [
    ("53", "29", 2, "Brasserie artisanale", True),
    ("1", "971", None, "Fabrication de bière  ", False),
    ("", "2A", 3, None, None),
    ("84", "1", 7, "Crème brûlée œuvres", True),
]


def _files(folder, n_files=3):
    paths = []
    for i in range(n_files):
        sub = os.path.join(folder, f"f{i}")
        os.makedirs(sub, exist_ok=True)
        paths.append(write(os.path.join(sub, f"estab_rep_201{i + 3}.dbf"), FIELDS, ROWS, deleted={3}))
    return paths


def test_dbf_reads_live_records_with_types(spark, scratch):
    paths = _files(scratch, 1)
    df = read_dbf(spark, paths)
    assert df.columns == ["fichier", "REGION", "DEP", "FREQ", "LIBAPE", "OK"]
    assert dict(df.dtypes)["FREQ"] == "double" and dict(df.dtypes)["OK"] == "boolean"
    rows = [tuple(r) for r in df.collect()]
    assert rows == [
        ("estab_rep_2013", "53", "29", 2.0, "Brasserie artisanale", True),
        ("estab_rep_2013", "1", "971", None, "Fabrication de bière", False),
        ("estab_rep_2013", None, "2A", 3.0, None, None),
    ]


@pytest.mark.parametrize("per_partition", [1, 2, 3, 1000])
def test_dbf_split_size_never_changes_rows(spark, scratch, per_partition):
    paths = _files(scratch, 3)
    whole = canonical_rows(read_dbf(spark, paths).collect())
    split = read_dbf(spark, paths, records_per_partition=per_partition)
    assert canonical_rows(split.collect()) == whole
    assert len(whole) == 9


def test_dbf_tasks_are_filled_with_short_files_and_parts_of_long_ones(spark, scratch):
    paths = _files(scratch, 3)  # of four records each
    assert read_dbf(spark, paths, records_per_partition=1000).rdd.getNumPartitions() == 1
    assert read_dbf(spark, paths, records_per_partition=5).rdd.getNumPartitions() == 3


def test_dbf_numbers_and_text_with_odd_bytes(spark, scratch):
    # Made-up values: what isn't a number becomes null, and so does text of blanks alone.
    fields = [("N", "N", 6, 0), ("T", "C", 4, 0)]
    path = write(os.path.join(scratch, "odd.dbf"), fields, [("1.5", "é  "), ("x", "   "), (None, " a"), ("nan", "œ"), ("-2e1", "b\0")])
    plain = write(os.path.join(scratch, "plain.dbf"), fields, [(" 7 ", " a "), ("nan", None)])
    rows = [tuple(r)[1:] for r in read_dbf(spark, [path, plain]).collect()]
    assert rows == [(1.5, "é"), (None, None), (None, " a"), (None, "œ"), (-20.0, "b"), (7.0, " a"), (None, None)]


def _hidden(scratch):
    """A file with bytes that stand for no character, in a field and in a record that the tests don't ask for."""
    rows = [("53", "29", 2, "\x81", True), ("84", "29", 4, "\x81", True), ("\x81", "35", 1, "x", False), ("53 ", "2A", None, "y", None)]
    fields = [("REGION", "C", 3, 0), *FIELDS[1:]]
    return write(os.path.join(scratch, "estab_rep_2016.dbf"), fields, rows, deleted={1}, encoding="latin1")


def test_dbf_decodes_only_the_columns_and_records_asked_for(spark, scratch):
    path = _hidden(scratch)
    with pytest.raises(Exception, match="decode"):
        read_dbf(spark, [path], columns=["LIBAPE"]).collect()
    some = read_dbf(spark, [path], columns=["FREQ", "DEP", "REGION"])
    assert some.columns == ["fichier", "FREQ", "DEP", "REGION"]
    with pytest.raises(Exception, match="decode"):
        some.collect()
    assert [tuple(r)[1:] for r in some.where("REGION = '53'").orderBy("DEP").collect()] == [(2.0, "29", "53"), (None, "2A", "53")]
    with pytest.raises(Exception, match="no field"):
        read_dbf(spark, [path], columns=["APE"]).collect()


@pytest.mark.parametrize("condition", [
    "REGION = '53'", "REGION = '53 '", "REGION = ''", "REGION in ('53', '1', 'Ω')", "REGION = '53' AND DEP = '29'", "REGION is null",
    "DEP = '2A' OR REGION = '53'", "NOT REGION = '53'", "FREQ = 2 AND OK", "LIBAPE = 'Fabrication de bière'", "REGION = '53' AND REGION = '1'",
    "fichier = 'estab_rep_2014'", "fichier IN ('estab_rep_2013', 'estab_rep_2015') AND REGION = '1'", "fichier = '2013'",
])
def test_dbf_pushed_filters_change_no_result(spark, scratch, condition):
    paths = _files(scratch, 3)
    filtered = read_dbf(spark, paths, records_per_partition=2).where(condition)
    with setting(spark, PUSHDOWN_CONF, "false"):
        expected = canonical_rows(read_dbf(spark, paths).where(condition).collect())
    assert canonical_rows(filtered.collect()) == expected


def test_dbf_filter_on_the_file_name_opens_no_other_file(spark, scratch):
    paths = _files(scratch, 2)
    with open(paths[1], "wb") as f:
        f.write(b"not a table")
    assert read_dbf(spark, paths).where("fichier = 'estab_rep_2013'").count() == 3


def test_dbf_accented_text_round_trips(spark, scratch):
    path = write(os.path.join(scratch, "estab_rep_2017.dbf"), FIELDS, ROWS)
    got = [r.LIBAPE for r in read_dbf(spark, [path]).collect()]
    assert "Crème brûlée œuvres" in got


def test_dbf_empty_file_and_truncated_file(spark, scratch):
    empty = write(os.path.join(scratch, "empty.dbf"), FIELDS, [])
    assert read_dbf(spark, [empty]).count() == 0
    cut = write(os.path.join(scratch, "cut.dbf"), FIELDS, ROWS, truncate_to=32 + 32 * 5 + 1 + 47 * 2 + 10)
    with pytest.raises(Exception, match="announces"):
        read_dbf(spark, [cut]).collect()
    assert read_dbf(spark, [cut], allow_truncated=True).count() == 2


def test_dbf_rejects_mixed_layouts(spark, scratch):
    a = write(os.path.join(scratch, "a.dbf"), FIELDS, ROWS)
    b = write(os.path.join(scratch, "b.dbf"), [("reg", "C", 2, 0)], [("53",)])
    with pytest.raises(Exception, match="differs"):
        read_dbf(spark, [a, b]).collect()


def test_report_csv_keeps_spaces_and_order(spark, scratch):
    df = spark.createDataFrame([(" a ", 2), ("b", 1), (None, 3)], "k string, pos long")
    sinks.write_report_csv(df, f"{scratch}/r", ";", ["pos"])
    files = [f for f in os.listdir(f"{scratch}/r") if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(scratch, "r", files[0]), encoding="utf-8") as f:
        assert f.read().splitlines() == ["k;pos", "b;1", " a ;2", ";3"]


def test_snapshot_round_trip_keeps_codes_and_nulls(spark, small_dir, scratch):
    first = register.resume_from_snapshot(spark, small_dir, f"{scratch}/snap")
    again = register.resume_from_snapshot(spark, small_dir, f"{scratch}/snap")
    assert dict(first.dtypes)["ANNEE"] == "string" and dict(first.dtypes)["FREQ"] == "bigint"
    rows = canonical_rows(first.collect())
    assert rows == canonical_rows(again.collect())
    assert rows == canonical_rows(register.register(spark, small_dir).collect())
    assert first.where(F.col("DEP") == "01").count() > 0
