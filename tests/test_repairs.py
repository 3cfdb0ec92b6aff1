"""Settled crosswalks and repeated files, with expected rows worked out by hand. All records are made up."""

import dataclasses

import pytest
from compare import canonical_rows

from regiscope.plans import repairs
from regiscope.sources.tables import LAYOUT_A_SCHEMA, LAYOUT_C_SCHEMA, RegisterSources

CROSSWALK = "anciens_code string, anciens_nom string, nouveau_code string, nouveau_nom string"


def _a(year, region, dep, n=1, **other):
    row = dict(source_file=f"/p/estab_rep_{year}.dbf", REGION=region, DEP=dep, COM="1", APE="1105Z", TAILLE=None, ARTISAN="A", FREQ=1.0, LIBAPE=None)
    return [tuple((row | other | {"record_deleted": False}).values())] * n


@pytest.fixture()
def sources(spark, small_dir):
    def build(a, c=(), crosswalk=()):
        return dataclasses.replace(
            RegisterSources.from_folder(spark, small_dir, layouts=False),
            layouts=(spark.createDataFrame(a, LAYOUT_A_SCHEMA), spark.createDataFrame(list(c), LAYOUT_C_SCHEMA)),
            crosswalk=spark.createDataFrame([(old, "x", new, "y") for old, new in crosswalk], CROSSWALK),
        )

    return build


def test_votes_settle_ambiguous_codes(spark, sources, scratch):
    rows = [
        *_a("2017", "84", "69", 3), *_a("2017", "27", "69", 1),  # department 69 lies in 84
        *_a("2017", "27", "71", 2), *_a("2017", "11", "75", 1), *_a("2017", "93", "75", 1),  # 75: a tie goes to 11
        *_a("2013", "82", "69", 2), *_a("2014", "82", "71", 1), *_a("2014", "82", None, 9), *_a("2015", "82", "71", 9),  # 2 of 3 votes for 84
        *_a("2013", "26", "69", 1), *_a("2013", "26", "71", 1),  # a tie
        *_a("2013", "25", "75", 1), *_a("2013", "25", "99", 5),  # votes only for 11, which is no candidate; 99 has no region
    ]
    crosswalk = [("82", "84"), ("82", "11"), ("82", "11"), ("26", "27"), ("26", "84"), ("25", "27"), ("25", "84"), ("1", "1"), ("24", "24"), ("24", "11")]
    found = repairs.resolve_ambiguous_regions(sources(rows, crosswalk=crosswalk), scratch)
    assert canonical_rows(found.collect()) == canonical_rows(
        [("82", 2, "84", 2 / 3), ("26", 2, None, 0.5), ("25", 2, None, 0.0), ("01", 1, "01", None), ("24", 2, None, None)]
    )
    assert {r.ancien_code for r in spark.read.parquet(f"{scratch}/undecided").collect()} == {"26", "25", "24"}
    register = spark.read.parquet(f"{scratch}/register")
    assert register.count() == len(rows)
    assert {(r.REGION, r.REGION_OK) for r in register.where("REGION IN ('82', '26')").collect()} == {("82", "84"), ("26", "26")}


def test_the_odd_tables_give_one_row_per_old_code(spark, odd_dir, scratch):
    given = RegisterSources.from_folder(spark, odd_dir)
    found = {r.ancien_code: r for r in repairs.resolve_ambiguous_regions(given, scratch).collect()}
    assert {code for code, r in found.items() if r.n_candidates > 1} == {"11", "41"}
    assert found["11"].new_code == "11" and found["41"].new_code == "44"


def test_copies_are_found_in_any_order_and_nothing_else(spark, sources, scratch):
    one, two = _a("2013", "11", "75")[0], _a("2013", None, "75", COM="2")[0]
    named = lambda name, rows: [(name, *row[1:]) for row in rows]
    a = [
        *named("b", [one, one, two]), *named("a", [two, one, one]), *named("c", [one, two, two]), *named("d", [one, two]),
        *named("e", [one, one, (*two[:-1], True)]), *named("f", [("x", None, "11", *one[3:])]), *named("g", [("x", "11", None, *one[3:])]),
        *named("h", [("x", "11 ", None, *one[3:])]), *named("i", [("x", "11", None, *one[3:])]),
    ]
    c = [(name, *[None] * 8, False) for name in ("j", "k")]
    found = repairs.repeated_register_files(sources(a, c).layouts, scratch)
    assert canonical_rows(found.collect()) == canonical_rows(
        [("a", 3, None), ("b", 3, "a"), ("c", 3, None), ("d", 2, None), ("e", 3, None), ("f", 1, None), ("g", 1, None), ("h", 1, None), ("i", 1, "g"), ("j", 1, None), ("k", 1, "j")]
    )
    kept = spark.read.parquet(f"{scratch}/register")
    assert {r.source_file for r in kept.select("source_file").distinct().collect()} == set("acdefghj")
