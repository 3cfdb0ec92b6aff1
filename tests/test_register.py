"""Register cleaning on hand-written rows: layouts, padding, recoding, labels, lookups."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from regiscope.operators import layouts as layout_ops
from regiscope.operators import lookups as lookup_ops
from regiscope.operators import register as register_ops
from regiscope.plans import register as plan
from regiscope.plans import reports
from regiscope.session import setting
from regiscope.sources import sinks
from regiscope.sources.tables import (
    CROSSWALK_SCHEMA,
    DEP_POPULATION_SCHEMA,
    LAYOUT_A_SCHEMA,
    LAYOUT_B_SCHEMA,
    LAYOUT_C_SCHEMA,
    REGION_NAMES_SCHEMA,
    REGION_POPULATION_SCHEMA,
    SIZE_BANDS_SCHEMA,
    RegisterSources,
)

# Invented records, small enough to check by hand (not real statistics).
A_ROWS = [
    ("/in/a/estab_rep_2013.dbf", "53", "29", "29019", "1105Z", "0", "A", 2.0, "Brasserie", False),
    ("/in/a/estab_rep_2013.dbf", "82", "1", "1053", "1105Z", "1", "A", 1.0, "Brasserie ", False),
    ("/in/a/estab_rep_2013.dbf", "53", "35", "35238", "1071C", "2", "A", 9.0, None, False),
    ("/in/a/estab_rep_2013.dbf", "53", "35", "35238", "1105Z", "2", "A", 5.0, None, True),
    ("/in/a/estab_rep_2013.dbf", None, "22", "22001", "1105Z", "NN", None, 1.0, None, False),
]
B_ROWS = [
    ("/in/b/estab_rep_2015.dbf", "1", "971", "97105", "1105Z", "12", "N", 1.0, "0001", False),
    ("/in/b/estab_rep_2015.dbf", "94", "2A", "2A004", "1105Z", "0", "A", None, "0002", False),
]
C_ROWS = [
    ("/in/c/estab_rep_2017.dbf", "53", "29", "29019", "1105Z", "00", "A", 1, "0003", False),
    ("/in/c/estab_rep_2017.dbf", "53", "29", "29019", "1105Z", "21", "N", 3, "0003", False),
    ("/in/c/estab_rep_2017.dbf", "53", "29", "29019", "1105Z", "21", "N", 3, "0003", False),
    ("/in/c/estab_rep_2017.dbf", "52", "44", "44109", "1105Z", "01", "A", 11, "0004", False),
    ("/in/c/estab_rep_2017.dbf", "06", "976", "97611", "1105Z", "NN", "N", 1, "0005", False),
    ("/in/c/estab_rep_2017.dbf", "53", "35", "35238", "1105z", "00", "N", 4, "0006", False),
]
CROSSWALK = [("82", "Ancienne A", "84", "Nom provisoire"), ("82", "Autre nom", "84", "Nom provisoire"), ("53", "B", "53", "x")]
NAMES = [("53", "Bretagne"), ("52", "Pays de la Loire"), ("84", "Auvergne-Rhône-Alpes"), ("06", "Mayotte")]
BANDS = [("00", "0 salarié"), ("01", "1 ou 2 salariés"), ("02", "3 à 5 salariés"), ("12", "20 à 49 salariés"), ("21", "50 à 99 salariés")]
DEP_POP = [("29", "Finistère", 100000), ("44", "Loire-Atlantique", 200000), ("01", "Ain", 0), ("29", "Finistère", 100000)]
REG_POP = [("53", "Bretagne", 3000000), ("52", "Pays-de-la-Loire", 4000000)]


@pytest.fixture()
def sources(spark):
    return RegisterSources(
        layouts=(
            spark.createDataFrame(A_ROWS, LAYOUT_A_SCHEMA),
            spark.createDataFrame(B_ROWS, LAYOUT_B_SCHEMA),
            spark.createDataFrame(C_ROWS, LAYOUT_C_SCHEMA),
        ),
        crosswalk=spark.createDataFrame(CROSSWALK, CROSSWALK_SCHEMA),
        region_names=spark.createDataFrame(NAMES, REGION_NAMES_SCHEMA),
        size_bands=spark.createDataFrame(BANDS, SIZE_BANDS_SCHEMA),
        dep_population=spark.createDataFrame(DEP_POP, DEP_POPULATION_SCHEMA),
        region_population=spark.createDataFrame(REG_POP, REGION_POPULATION_SCHEMA),
    )


def _register(sources):
    lookups = plan.checked_lookups(
        sources, ["crosswalk_codes", "region_names", "size_bands", "dep_population", "region_population"]
    )
    return plan.clean_register(sources, lookups), lookups


def test_harmonise_keeps_codes_and_drops_deleted(sources):
    rows = layout_ops.harmonise_layouts(sources.layouts).collect()
    assert len(rows) == 12
    first = rows[1]
    assert (first.fichier, first.REGION, first.DEP, first.COM, first.TAILLE, first.FREQ) == (
        "estab_rep_2013", "82", "1", "1053", "1", 1,
    )
    assert {r.REGION for r in rows if r.fichier == "estab_rep_2015"} == {"1", "94"}


def test_register_pads_recodes_and_names(sources):
    reg, _ = _register(sources)
    rows = {(r.fichier, r.COM, r.TAILLE, r.ARTISAN): r for r in reg.collect()}
    ain = rows[("estab_rep_2013", "01053", "01", "A")]
    assert (ain.DEP, ain.REGION, ain.REGION_OK, ain.NOM_REGION, ain.ANNEE) == ("01", "82", "84", "Auvergne-Rhône-Alpes", "2013")
    overseas = rows[("estab_rep_2015", "97105", "12", "N")]
    assert (overseas.DEP, overseas.REGION, overseas.REGION_OK, overseas.NOM_REGION) == ("971", "01", "01", None)
    corsica = rows[("estab_rep_2015", "2A004", "00", "A")]
    assert (corsica.DEP, corsica.FREQ) == ("2A", None)
    assert reg.count() == 12


def test_register_keeps_row_count_and_weight(sources):
    reg, _ = _register(sources)
    harmonised = layout_ops.harmonise_layouts(sources.layouts)
    total = lambda df: df.agg({"FREQ": "sum"}).collect()[0][0]
    assert reg.count() == harmonised.count()
    assert total(reg) == total(harmonised)


def test_trend_national_null_when_weight_missing(spark, sources):
    reg, lookups = _register(sources)
    inputs = reports.SectorInputs(register_ops.extract_activity(reg, "1105Z"), lookups)
    got = {r.ANNEE: r.NOMBRE for r in reports.trend_national(spark, "", inputs=inputs).collect()}
    assert got == {"2013": 4, "2015": None, "2017": 19}


def test_activity_filter_is_case_sensitive(spark, sources):
    reg, _ = _register(sources)
    assert reg.where("APE = '1105Z'").count() == 10
    assert reg.where("APE = '1105z'").count() == 1


def test_towns_count_rows_not_distinct_communes(spark, sources):
    reg, lookups = _register(sources)
    inputs = reports.SectorInputs(register_ops.extract_activity(reg, "1105Z"), lookups)
    towns = {r.REGION_OK: r.NB_VILLES for r in reports.towns_by_region(spark, "", inputs=inputs).collect()}
    distinct = {r.REGION_OK: r.NB_COMMUNES for r in reports.distinct_towns_by_region(spark, "", inputs=inputs).collect()}
    assert towns["53"] == 3 and distinct["53"] == 1


def test_size_share_in_region_band_order_and_ties(spark, sources):
    reg, lookups = _register(sources)
    inputs = reports.SectorInputs(register_ops.extract_activity(reg, "1105Z"), lookups)
    rows = sorted(reports.size_share_in_region(spark, "", inputs=inputs).collect(), key=lambda r: r.pos)
    assert [(r.EFFECTIF, r.NOMBRE, r.PART, r.pos) for r in rows] == [
        ("0 salarié", 1, 14.3, 1),
        ("50 à 99 salariés", 6, 85.7, 2),
    ]


def test_size_share_trend_within_year(spark, sources):
    reg, lookups = _register(sources)
    inputs = reports.SectorInputs(register_ops.extract_activity(reg, "1105Z"), lookups)
    rows = sorted(reports.size_share_trend_in_region(spark, "", inputs=inputs).collect(), key=lambda r: r.pos)
    assert [(r.ANNEE, r.EFFECTIF, r.PART) for r in rows] == [
        ("2013", "0 salarié", 100.0),
        ("2017", "0 salarié", 14.3),
        ("2017", "50 à 99 salariés", 85.7),
    ]


def test_density_by_department_rates(spark, sources, scratch):
    reg, lookups = _register(sources)
    inputs = reports.SectorInputs(register_ops.extract_activity(reg, "1105Z"), lookups)
    rows = reports.density_by_department(spark, "", out_dir=scratch, inputs=inputs).collect()
    got = {r.DEP: (r.NOMBRE, r.pop2020, r.pour_100000hab, r.pos) for r in rows}
    assert got == {"29": (7, 100000, 7.0, 1), "44": (11, 200000, 5.5, 2), "976": (1, None, None, 3)}
    written = spark.read.option("header", "true").option("sep", ";").csv(f"{scratch}/density_by_department")
    assert written.count() == len(rows)


def test_density_by_region_missing_population_last(spark, sources, scratch):
    reg, lookups = _register(sources)
    inputs = reports.SectorInputs(register_ops.extract_activity(reg, "1105Z"), lookups)
    rows = sorted(reports.density_by_region(spark, "", out_dir=scratch, inputs=inputs).collect(), key=lambda r: r.pos)
    assert [(r.REGION_OK, r.rate_100000hab) for r in rows] == [("52", 0.28), ("53", 0.23), ("06", None)]


def test_crosswalk_conflict_is_rejected(spark):
    bad = spark.createDataFrame([("82", "a", "84", "n"), ("82", "a", "85", "n")], CROSSWALK_SCHEMA)
    with pytest.raises(Exception, match="maps to several rows for 82"):
        lookup_ops.prepare_crosswalk(bad).collect()


def test_prepare_crosswalk_collapses_old_names(spark, sources):
    rows = sorted(tuple(r) for r in lookup_ops.prepare_crosswalk(sources.crosswalk).collect())
    assert rows == [("53", "53", "x"), ("82", "84", "Nom provisoire")]


def test_null_region_matches_null_old_code(spark):
    facts = spark.createDataFrame([Row(REGION=None, FREQ=1), Row(REGION="1", FREQ=2)], "REGION string, FREQ long")
    xw = lookup_ops.check_lookups(
        [("xw", spark.createDataFrame([(None, "99"), ("01", "84")], "ancien_code string, new_code string"), "ancien_code")]
    )["xw"]
    got = [r.REGION_OK for r in register_ops.recode_regions(facts, xw, with_crosswalk_name=False).orderBy("FREQ").collect()]
    assert got == ["99", "1"]


def test_table_with_both_cases_of_a_column(spark):
    # One file whose header holds both DEP and dep: upper case wins, lower case fills gaps.
    df = spark.createDataFrame(
        [("/x/estab_rep_2016.dbf", "53", "29", None, False), ("/x/estab_rep_2016.dbf", "53", None, "35", False)],
        "source_file string, REGION string, DEP string, dep string, record_deleted boolean",
    ).toDF("source_file", "REGION", "DEP", "dep", "record_deleted")
    rows = layout_ops.harmonise_layout(df).collect()
    assert [r.DEP for r in rows] == ["29", "35"]


def test_integer_codes_become_text(spark):
    df = spark.createDataFrame(
        [("/x/estab_rep_2016.dbf", 1, 1.0, "3", False)], "source_file string, REG int, DEP double, FREQ string, record_deleted boolean"
    )
    row = layout_ops.harmonise_layout(df).collect()[0]
    assert (row.REGION, row.DEP, row.FREQ) == ("1", "1", 3)


def test_snapshot_by_activity_reads_few_rows(spark, small_dir, scratch):
    path = scratch + "/by-activity"
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):  # several files in spite of little data
        rows = plan.snapshot_by_activity(spark, small_dir, snapshot_path=path).count()
    files = [pq.ParquetFile(f) for f in glob.glob(path + "/*.parquet")]
    groups = [f.metadata.row_group(i) for f in files for i in range(f.num_row_groups)]
    column = files[0].schema_arrow.get_field_index("APE")
    holds = lambda s: s.min <= plan.BREWERIES <= s.max
    read = sum(g.num_rows for g in groups if g.column(column).statistics.has_min_max and holds(g.column(column).statistics))
    assert 0 < rows <= read < 0.3 * sum(g.num_rows for g in groups)


def test_snapshot_is_written_without_sorting_the_register(spark, scratch):
    rows = spark.range(100).selectExpr("id", "cast(2013 + id % 5 as string) AS ANNEE")
    sinks.write_snapshot(rows, f"{scratch}/snapshot")
    plans = spark._jsparkSession.sharedState().statusStore().executionsList()
    assert "Sort" not in plans.apply(plans.size() - 1).physicalPlanDescription()
    assert sinks.read_snapshot(spark, f"{scratch}/snapshot", rows.schema).count() == 100


def test_register_csv_is_compressed(spark, small_dir, scratch):
    plan.build_clean_register(spark, small_dir, f"{scratch}/out")
    parts = [name for name in os.listdir(f"{scratch}/out/register_csv") if name.startswith("part-")]
    assert parts and all(name.endswith(".csv.gz") for name in parts)
