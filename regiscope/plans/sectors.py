"""Reports over every activity at once.

These are the sector report's measures computed for all activity codes in
one pass over the register, instead of one job per activity. A single
activity code may hold a large share of the records; every measure here
starts with a partial aggregation, so such a code is reduced inside each
task before the shuffle, and windows only see aggregated rows (at most one
per commune, region or band for each activity).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiscope.operators import measures as M
from regiscope.operators import register as register_ops
from regiscope.plans.register import (
    HARMONISED_CTE,
    NORMALISED_CTE,
    REGISTER_CTES,
    checked_lookups,
    normalise_codes,
    rate_sql,
    register_with_lookups,
    resume_from_snapshot,
    strict_sum_sql,
)
from regiscope.plans.reports import YEAR, YEARS
from regiscope.session import setting
from regiscope.sources import sinks
from regiscope.sources.tables import RegisterSources

SKETCHES_CONF = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
SKETCHES_IN_MEMORY = "20000"

def _register(spark: SparkSession, folder: str, lookups: Sequence[str] = (), year: str | None = None):
    return register_with_lookups(spark, folder, lookups, year=year)


def _in_year(df: DataFrame, year: str) -> DataFrame:
    return df.where(F.col("ANNEE") == F.lit(year))


def sector_trend_all(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly number of establishments for every activity code."""
    reg, _ = _register(spark, folder)
    return M.weighted_count(reg, ["APE", "ANNEE"], "NOMBRE")


def sector_trend_wide(spark: SparkSession, folder: str, years: Sequence[str] = YEARS) -> DataFrame:
    """Activity-by-year cross-tab of counts; an empty cell is null, and a year beyond the usual ones an error."""
    reg, _ = _register(spark, folder)
    return M.cross_tab(reg, ["APE"], "ANNEE", years, complete=years is YEARS)


def sector_trend_by_region_wide(spark: SparkSession, folder: str, years: Sequence[str] | None = None) -> DataFrame:
    """Region-by-year cross-tab for every activity: one row per (activity, current region).

    One column per listed year, or per year in the data if none are listed; a
    cell with no record is null. Cells are
    aggregated per (activity, region, year) before the pivot, so a large
    activity is reduced inside each task.
    """
    reg, _ = _register(spark, folder)
    if years is None:
        years = [row.ANNEE for row in reg.select("ANNEE").where("ANNEE <> ''").distinct().orderBy("ANNEE").collect()]
    return M.cross_tab(reg, ["APE", "REGION_OK"], "ANNEE", years)


def sector_region_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly number per activity and current region, with region names."""
    reg, _ = _register(spark, folder)
    return M.weighted_count(reg, ["APE", "ANNEE", "REGION_OK", "NOM_REGION"], "NOMBRE")


def sector_department_density(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    """Establishments per 100,000 inhabitants for every activity and department in one year."""
    reg, lookups = _register(spark, folder, ["dep_population"], year=year)
    counts = M.weighted_count(_in_year(reg, year), ["APE", "DEP"], "NOMBRE")
    return M.per_capita(
        counts, lookups["dep_population"], "DEP", {"population_municipale": "pop2020"}, "pop2020", "rate", digits=1
    )


def sector_region_density(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    """Establishments per 100,000 inhabitants for every activity and current region in one year."""
    reg, lookups = _register(spark, folder, ["region_population"], year=year)
    counts = M.weighted_count(_in_year(reg, year), ["APE", "REGION_OK"], "NOMBRE")
    return M.per_capita(
        counts, lookups["region_population"], "REGION_OK", {"pop_reg": "pop_reg_2020"}, "pop_reg_2020", "rate", digits=2
    )


def rank_sectors_by_region(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    """Within each current region, every activity ranked by number in one year."""
    reg, _ = _register(spark, folder, year=year)
    counts = M.weighted_count(_in_year(reg, year), ["REGION_OK", "APE"], "NOMBRE")
    return M.ranked(counts, "NOMBRE", ["APE"], partition=["REGION_OK"])


def rank_communes_by_sector(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    """Within each activity, every commune ranked by number in one year."""
    reg, _ = _register(spark, folder, year=year)
    counts = M.weighted_count(_in_year(reg, year), ["APE", "COM"], "NOMBRE")
    return M.ranked(counts, "NOMBRE", ["COM"], partition=["APE"])


def sector_size_share(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    """For every activity, the share of its establishments in each size band in one year."""
    reg, lookups = _register(spark, folder, ["size_bands"], year=year)
    labelled = register_ops.attach_size_labels(_in_year(reg, year), lookups["size_bands"])
    counts = M.weighted_count(labelled, ["APE", "EFFECTIF"], "NOMBRE")
    return M.share_of_total(counts, "NOMBRE", "PART", partition=["APE"])


def sector_size_share_trend(spark: SparkSession, folder: str) -> DataFrame:
    """For every activity and year, the share of establishments in each size band."""
    reg, lookups = _register(spark, folder, ["size_bands"])
    labelled = register_ops.attach_size_labels(reg, lookups["size_bands"])
    counts = M.weighted_count(labelled, ["APE", "ANNEE", "EFFECTIF"], "NOMBRE")
    return M.share_of_total(counts, "NOMBRE", "PART", partition=["APE", "ANNEE"])


def sector_share_by_region(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    """Within each current region, the share of its establishments held by each activity."""
    reg, _ = _register(spark, folder, year=year)
    counts = M.weighted_count(_in_year(reg, year), ["REGION_OK", "APE"], "NOMBRE")
    return M.share_of_total(counts, "NOMBRE", "PART", partition=["REGION_OK"])


def sector_commune_presence(spark: SparkSession, folder: str) -> DataFrame:
    """For every activity and year, the number of distinct communes where it is present."""
    reg, _ = _register(spark, folder)
    return M.distinct_count(reg, ["APE", "ANNEE"], "COM", "NB_COMMUNES")


def towns_gained_and_lost(spark: SparkSession, folder: str) -> DataFrame:
    """For every activity and year, the communes where it is new, gone or still present since the year before."""
    present = normalise_codes(spark, folder).where("COM IS NOT NULL").select("APE", "COM", "ANNEE").distinct()
    # One row per year, so the window is small.
    in_order = Window.orderBy("ANNEE")
    years = present.select("ANNEE").distinct().select(
        F.col("ANNEE").alias("year"), F.lag("ANNEE").over(in_order).alias("earlier"), F.lead("ANNEE").over(in_order).alias("later")
    )
    seen = F.array(
        F.when(F.col("earlier").isNotNull(), F.struct(F.col("year").alias("ANNEE"), F.lit(True).alias("now"))),
        F.when(F.col("later").isNotNull(), F.struct(F.col("later").alias("ANNEE"), F.lit(False).alias("now"))),
    )
    towns = (
        present.join(years, F.col("ANNEE") == F.col("year"))
        .select("APE", "COM", F.inline(F.array_compact(seen)))
        .groupBy("APE", "COM", "ANNEE")
        .agg(F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before"))
    )
    return towns.groupBy("APE", "ANNEE").agg(
        F.count_if(F.expr("now AND NOT before")).alias("gained"),
        F.count_if(F.expr("before AND NOT now")).alias("lost"),
        F.count_if(F.expr("now AND before")).alias("kept"),
    )


def reports_from_saved_register(spark: SparkSession, folder: str, snapshot_path: str | None = None) -> DataFrame:
    """Yearly counts and rankings of every activity at every level, read from the saved register.

    Levels are the country, current regions, departments, communes and size
    bands. The register is saved first if ``snapshot_path`` holds none yet; after
    that, ``folder`` only provides the size bands' labels. Each level is counted
    from the few columns it needs, so tasks send on no more than one row for
    each of its codes.
    """
    saved = resume_from_snapshot(spark, folder, snapshot_path)
    bands = checked_lookups(RegisterSources.from_folder(spark, folder, layouts=False), ["size_bands"])["size_bands"]
    by_band = register_ops.attach_size_labels(M.weighted_count(saved, ["APE", "ANNEE", "TAILLE"], "FREQ"), bands)
    levels = {
        "national": (saved, F.lit(None).cast("string")),
        "region": (saved, F.col("REGION_OK")),
        "department": (saved, F.col("DEP")),
        "commune": (saved, F.col("COM")),
        "size": (by_band, F.col("EFFECTIF")),
    }

    def counted(level: str, rows: DataFrame, code: Column) -> DataFrame:
        counts = M.weighted_count(rows.select("APE", "ANNEE", code.alias("code"), "FREQ"), ["APE", "ANNEE", "code"])
        return counts.select("APE", "ANNEE", F.lit(level).alias("level"), "code", "NOMBRE")

    counts = reduce(DataFrame.union, (counted(level, *given) for level, given in levels.items()))
    return M.ranked(counts, "NOMBRE", ["code"], ["APE", "ANNEE", "level"])


def activity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """A name for every activity code: the label that most of its records carry.

    Only some yearly layouts have labels. ``n_labels`` counts an activity's
    different labels, so more than 1 marks a code to check.
    """

    def labelled(layout: DataFrame) -> DataFrame:
        label = F.nullif(F.trim("LIBAPE"), F.lit("")) if "LIBAPE" in layout.columns else F.lit(None).cast("string")
        return layout.where(F.col("record_deleted") == F.lit(False)).select(F.col("APE").alias("APE"), label.alias("label"))

    rows = reduce(DataFrame.union, map(labelled, RegisterSources.from_folder(spark, folder).layouts))
    counts = M.row_count(rows.where("APE IS NOT NULL"), ["APE", "label"], "n")
    order = F.when(F.col("label").isNotNull(), F.struct(-F.col("n"), F.col("label")))
    return counts.groupBy("APE").agg(F.min_by("label", order).alias("LIBELLE"), F.count("label").alias("n_labels"))


def sketched_towns_by_sector(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct communes per activity and year from mergeable sketches, built lazily."""
    reg, _ = _register(spark, folder)
    return M.approx_distinct_count(reg, ["APE", "ANNEE"], "COM", "NB_COMMUNES_APPROX", lg_config_k)


def approx_distinct_towns_by_sector(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct communes per activity and year, computed without sorting the records.

    Spark sorts all records once a task holds more than 128 sketches, which
    would cost more than counting exactly. The code list bounds the number of
    sketches (a few thousand of at most 8 KB), so here they all stay in memory.
    """
    with setting(spark, SKETCHES_CONF, SKETCHES_IN_MEMORY):
        return sinks.materialise(sketched_towns_by_sector(spark, folder, lg_config_k))


# SQL statements of the same results, for checking against an independent
# engine (views named after the tables).

_R = REGISTER_CTES
_SUM = strict_sum_sql()
_DEP_POP = "(SELECT DISTINCT code_departement, population_municipale FROM dep_population)"


def _share_sql(partition: str) -> str:
    over = f"OVER (PARTITION BY {partition})"
    total = f"CASE WHEN count(NOMBRE) {over} = count(*) {over} THEN sum(NOMBRE) {over} END"
    return rate_sql("NOMBRE", total, 100, 1)


SECTOR_TREND_ALL_SQL = f"{_R}\nSELECT APE, ANNEE, {_SUM} AS NOMBRE FROM register GROUP BY APE, ANNEE"

SECTOR_TREND_WIDE_SQL = f"""{_R},
c AS (SELECT APE, ANNEE, {_SUM} AS n FROM register GROUP BY APE, ANNEE)
SELECT APE,
       max(CASE WHEN ANNEE = '2013' THEN n END) AS "2013", max(CASE WHEN ANNEE = '2014' THEN n END) AS "2014",
       max(CASE WHEN ANNEE = '2015' THEN n END) AS "2015", max(CASE WHEN ANNEE = '2016' THEN n END) AS "2016",
       max(CASE WHEN ANNEE = '2017' THEN n END) AS "2017"
FROM c GROUP BY APE"""

SECTOR_TREND_BY_REGION_WIDE_SQL = f"""{_R},
c AS (SELECT APE, REGION_OK, ANNEE, {_SUM} AS n FROM register GROUP BY APE, REGION_OK, ANNEE)
SELECT APE, REGION_OK,
       max(CASE WHEN ANNEE = '2013' THEN n END) AS "2013", max(CASE WHEN ANNEE = '2014' THEN n END) AS "2014",
       max(CASE WHEN ANNEE = '2015' THEN n END) AS "2015", max(CASE WHEN ANNEE = '2016' THEN n END) AS "2016",
       max(CASE WHEN ANNEE = '2017' THEN n END) AS "2017"
FROM c GROUP BY APE, REGION_OK"""

SECTOR_REGION_YEAR_COUNTS_SQL = f"""{_R}
SELECT APE, ANNEE, REGION_OK, NOM_REGION, {_SUM} AS NOMBRE FROM register GROUP BY APE, ANNEE, REGION_OK, NOM_REGION"""

SECTOR_DEPARTMENT_DENSITY_SQL = f"""{_R},
c AS (SELECT APE, DEP, {_SUM} AS NOMBRE FROM register WHERE ANNEE = '2017' GROUP BY APE, DEP)
SELECT c.APE, c.DEP, c.NOMBRE, p.population_municipale AS pop2020,
       {rate_sql('c.NOMBRE', 'p.population_municipale', 100000, 1)} AS rate
FROM c LEFT JOIN {_DEP_POP} p ON p.code_departement = c.DEP"""

SECTOR_REGION_DENSITY_SQL = f"""{_R},
c AS (SELECT APE, REGION_OK, {_SUM} AS NOMBRE FROM register WHERE ANNEE = '2017' GROUP BY APE, REGION_OK)
SELECT c.APE, c.REGION_OK, c.NOMBRE, p.pop_reg AS pop_reg_2020, {rate_sql('c.NOMBRE', 'p.pop_reg', 100000, 2)} AS rate
FROM c LEFT JOIN region_population p ON p.code_reg = c.REGION_OK"""

RANK_SECTORS_BY_REGION_SQL = f"""{_R},
c AS (SELECT REGION_OK, APE, {_SUM} AS NOMBRE FROM register WHERE ANNEE = '2017' GROUP BY REGION_OK, APE)
SELECT *, row_number() OVER (PARTITION BY REGION_OK ORDER BY NOMBRE DESC NULLS LAST, APE ASC NULLS LAST) AS pos
FROM c"""

RANK_COMMUNES_BY_SECTOR_SQL = f"""{_R},
c AS (SELECT APE, COM, {_SUM} AS NOMBRE FROM register WHERE ANNEE = '2017' GROUP BY APE, COM)
SELECT *, row_number() OVER (PARTITION BY APE ORDER BY NOMBRE DESC NULLS LAST, COM ASC NULLS LAST) AS pos FROM c"""

SECTOR_SIZE_SHARE_SQL = f"""{_R},
c AS (SELECT r.APE, sb.effectif AS EFFECTIF, {_SUM} AS NOMBRE FROM register r
      LEFT JOIN size_bands sb ON sb.taille = r.TAILLE WHERE r.ANNEE = '2017' GROUP BY r.APE, sb.effectif)
SELECT APE, EFFECTIF, NOMBRE, {_share_sql('APE')} AS PART FROM c"""

SECTOR_SIZE_SHARE_TREND_SQL = f"""{_R},
c AS (SELECT r.APE, r.ANNEE, sb.effectif AS EFFECTIF, {_SUM} AS NOMBRE FROM register r
      LEFT JOIN size_bands sb ON sb.taille = r.TAILLE GROUP BY r.APE, r.ANNEE, sb.effectif)
SELECT APE, ANNEE, EFFECTIF, NOMBRE, {_share_sql('APE, ANNEE')} AS PART FROM c"""

SECTOR_SHARE_BY_REGION_SQL = f"""{_R},
c AS (SELECT REGION_OK, APE, {_SUM} AS NOMBRE FROM register WHERE ANNEE = '2017' GROUP BY REGION_OK, APE)
SELECT REGION_OK, APE, NOMBRE, {_share_sql('REGION_OK')} AS PART FROM c"""

SECTOR_COMMUNE_PRESENCE_SQL = (
    f"{_R}\nSELECT APE, ANNEE, count(DISTINCT COM) AS NB_COMMUNES FROM register GROUP BY APE, ANNEE"
)

TOWNS_GAINED_AND_LOST_SQL = f"""WITH {HARMONISED_CTE},
{NORMALISED_CTE},
p AS (SELECT DISTINCT APE, COM, ANNEE FROM normalised WHERE COM IS NOT NULL),
y AS (SELECT ANNEE, lag(ANNEE) OVER (ORDER BY ANNEE) AS earlier FROM (SELECT DISTINCT ANNEE FROM p)),
a AS (SELECT APE, COM, y.ANNEE, 1 AS now, 0 AS before FROM p JOIN y ON p.ANNEE = y.ANNEE WHERE earlier IS NOT NULL
      UNION ALL SELECT APE, COM, y.ANNEE, 0, 1 FROM p JOIN y ON p.ANNEE = y.earlier),
t AS (SELECT APE, COM, ANNEE, max(now) AS now, max(before) AS before FROM a GROUP BY APE, COM, ANNEE)
SELECT APE, ANNEE, count(*) FILTER (WHERE now > before) AS gained, count(*) FILTER (WHERE now < before) AS lost,
       count(*) FILTER (WHERE now = before) AS kept
FROM t GROUP BY APE, ANNEE"""

REPORTS_OF_ALL_LEVELS_SQL = f"""{_R},
l AS (SELECT APE, ANNEE, 'national' AS level, CAST(NULL AS VARCHAR) AS code, FREQ FROM register
      UNION ALL SELECT APE, ANNEE, 'region', REGION_OK, FREQ FROM register
      UNION ALL SELECT APE, ANNEE, 'department', DEP, FREQ FROM register
      UNION ALL SELECT APE, ANNEE, 'commune', COM, FREQ FROM register
      UNION ALL SELECT APE, ANNEE, 'size', effectif, FREQ FROM register r LEFT JOIN size_bands b ON b.taille = r.TAILLE),
c AS (SELECT APE, ANNEE, level, code, {_SUM} AS NOMBRE FROM l GROUP BY APE, ANNEE, level, code)
SELECT *, row_number() OVER (PARTITION BY APE, ANNEE, level ORDER BY NOMBRE DESC NULLS LAST, code ASC NULLS LAST) AS pos FROM c"""

ACTIVITY_LABELS_SQL = f"""WITH {HARMONISED_CTE},
l AS (SELECT APE, trim(LIBAPE, ' ') AS label, count(*) AS n FROM estab_layout_a
      WHERE record_deleted = false AND trim(LIBAPE, ' ') <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY APE ORDER BY n DESC, label) AS pos, count(*) OVER (PARTITION BY APE) AS n_labels FROM l)
SELECT a.APE, r.label AS LIBELLE, coalesce(r.n_labels, 0) AS n_labels
FROM (SELECT DISTINCT APE FROM harmonised WHERE APE IS NOT NULL) a LEFT JOIN r ON r.APE = a.APE AND r.pos = 1"""
