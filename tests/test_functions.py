"""Column expressions: padding, stems, strict sums and exact half-even rounding."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regiscope.functions.codes import file_stem, pad_code, year_from_stem
from regiscope.functions.measures import list_position, ratio_half_even, strict_sum


def half_even(num: int, den: int, scale: int, digits: int) -> float:
    """Brute force: round num*scale/den at ``digits`` decimals, ties to even, with fractions."""
    q = Fraction(num * scale * 10**digits, den)
    floor = q.numerator // q.denominator
    rest = q - floor
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and floor % 2 == 1):
        floor += 1
    return floor / 10**digits


def test_pad_code_keeps_longer_values_and_nulls(spark):
    df = spark.createDataFrame([("1",), ("01",), ("971",), ("2A",), (None,), ("",)], "c string")
    got = [r[0] for r in df.select(pad_code("c", 2)).collect()]
    assert got == ["01", "01", "971", "2A", None, "00"]
    twice = [r[0] for r in df.select(pad_code(pad_code("c", 2), 2)).collect()]
    assert twice == got


def test_commune_padding(spark):
    df = spark.createDataFrame([("1053",), ("2A004",), ("97105",)], "c string")
    assert [r[0] for r in df.select(pad_code("c", 5)).collect()] == ["01053", "2A004", "97105"]


def test_file_stem_and_year(spark):
    df = spark.createDataFrame(
        [("/landing/p1/estab_rep_2017.dbf",), ("estab_rep_2013.dbf",), ("/x/estab_rep_2015.dbf.bak",), ("/x/A.DBF",)],
        "p string",
    )
    rows = df.select(file_stem("p").alias("s")).select("s", year_from_stem("s").alias("y")).collect()
    assert [(r.s, r.y) for r in rows] == [
        ("estab_rep_2017", "2017"),
        ("estab_rep_2013", "2013"),
        ("estab_rep_2015.dbf.bak", "2015.dbf.bak"),
        ("A.DBF", ""),
    ]


def test_strict_sum_is_null_when_a_weight_is_missing(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("b", None), ("c", None)], "k string, w long")
    got = dict(df.groupBy("k").agg(strict_sum("w").alias("s")).collect())
    assert got == {"a": 3, "b": None, "c": None}


def test_ratio_half_even_ties_and_zero(spark):
    df = spark.createDataFrame([(625, 100), (635, 100), (1, 0), (None, 5), (3, None), (0, 7)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_even("n", "d", 1, 1)).collect()]
    assert got == [6.2, 6.4, None, None, None, 0.0]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 5000)), min_size=1, max_size=40))
def test_ratio_half_even_matches_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_even("n", "d", 100, 1)).collect()]
    assert got == [half_even(n, d, 100, 1) for n, d in pairs]


def test_ratio_half_even_two_digits_large_values(spark):
    pairs = [(4911, 1465859), (1, 8), (3, 8), (123456789, 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_even("n", "d", 100000, 2)).collect()]
    assert got == [half_even(n, d, 100000, 2) for n, d in pairs]


def test_list_position(spark):
    df = spark.createDataFrame([("b",), ("z",), (None,)], "c string")
    assert [r[0] for r in df.select(list_position(F.col("c"), ["a", "b"])).collect()] == [2, None, None]
