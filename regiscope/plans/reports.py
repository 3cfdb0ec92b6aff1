"""The sector report: trends, rankings, shares and per-capita rates for one activity.

Every report starts from the register rows of one activity code (breweries,
'1105Z', by default). Counts are sums of the weight FREQ, null when a weight
of the group is missing. Years, areas and the activity are parameters whose
defaults reproduce the original brewery study: year '2017', region '53',
department '44' and a five-department custom area.

Each report takes ``(spark, folder)`` and builds the register lazily from
the tables in ``folder``; passing ``inputs`` instead starts from a saved
register (see ``saved_inputs``) or from rows that were already extracted. Ranked reports carry a
1-based ``pos`` column that states the order, ties broken by the group keys
in binary order with nulls last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.functions.measures import ratio_half_even, strict_sum
from regiscope.operators import measures as M
from regiscope.operators import register as register_ops
from regiscope.operators.lookups import CheckedLookup
from regiscope.plans.register import (
    BREWERIES,
    BRITTANY,
    REGISTER_CTES,
    checked_lookups,
    rate_sql,
    read_register_snapshot,
    register_with_lookups,
    strict_sum_sql,
)
from regiscope.session import work_dir
from regiscope.sources import sinks
from regiscope.sources.tables import RegisterSources

YEAR = "2017"
YEARS = ("2013", "2014", "2015", "2016", "2017")
DEPARTMENT = "44"
# Departments of the custom area compared with the region: the four
# departments of region 53 and department 44.
CUSTOM_AREA = ("22", "29", "35", "44", "56")
# Size bands listed first, in this order, when shares are reported by band.
LEADING_BANDS = ("00", "01", "02", "03", "11", "12")


@dataclass(frozen=True)
class SectorInputs:
    """Register rows of one activity and the checked lookups the reports use."""

    rows: DataFrame
    lookups: dict[str, CheckedLookup]


def sector_inputs(
    spark: SparkSession, folder: str, activity: str = BREWERIES, lookups: Sequence[str] = (), year: str | None = None
) -> SectorInputs:
    """The activity's register rows of ``folder`` (of one year, if given) and the named checked lookups."""
    reg, checked = register_with_lookups(spark, folder, lookups, year=year)
    return SectorInputs(register_ops.extract_activity(reg, activity), checked)


def saved_inputs(spark: SparkSession, folder: str, snapshot_path: str, activity: str = BREWERIES) -> SectorInputs:
    """Inputs for every report from a saved register, with the lookups in ``folder``.

    The snapshot is partitioned by year, so a report on one year reads only that year.
    """
    lookups = ["size_bands", "dep_population", "region_population"]
    checked = checked_lookups(RegisterSources.from_folder(spark, folder, layouts=False), lookups)
    return SectorInputs(register_ops.extract_activity(read_register_snapshot(spark, snapshot_path), activity), checked)


def _inputs(spark, folder, activity, inputs, lookups=(), year=None) -> SectorInputs:
    return inputs if inputs is not None else sector_inputs(spark, folder, activity, lookups, year)


def _in_year(df: DataFrame, year: str) -> DataFrame:
    return df.where(F.col("ANNEE") == F.lit(year))


def _labelled(inp: SectorInputs, df: DataFrame) -> DataFrame:
    return register_ops.attach_size_labels(df, inp.lookups["size_bands"])


# Trends: one row per year (and area).


def trend_national(spark: SparkSession, folder: str, activity: str = BREWERIES, inputs: SectorInputs | None = None) -> DataFrame:
    """Yearly number of establishments of the activity nationwide."""
    inp = _inputs(spark, folder, activity, inputs)
    return M.weighted_count(inp.rows, ["ANNEE"], "NOMBRE")


def trend_by_region(spark: SparkSession, folder: str, activity: str = BREWERIES, inputs: SectorInputs | None = None) -> DataFrame:
    """Yearly number per current region, with the region's official name."""
    inp = _inputs(spark, folder, activity, inputs)
    return M.weighted_count(inp.rows, ["ANNEE", "REGION_OK", "NOM_REGION"], "NOMBRE_REG")


def trend_by_region_wide(
    spark: SparkSession,
    folder: str,
    activity: str = BREWERIES,
    years: Sequence[str] = YEARS,
    out_dir: str | None = None,
    inputs: SectorInputs | None = None,
) -> DataFrame:
    """Region-by-year cross-tab of counts, one column per year, exported as ';' CSV.

    A region without records in a year has a null cell, not 0. The usual years
    must be all there are; years named by the caller may be a choice.
    """
    inp = _inputs(spark, folder, activity, inputs)
    wide = M.cross_tab(inp.rows, ["REGION_OK"], "ANNEE", years, complete=years is YEARS)
    out = out_dir or work_dir(spark, "trend_by_region_wide")
    return sinks.export_report(wide, f"{out}/trend_by_region_wide", ";", ["REGION_OK"])


def craft_share_by_region(
    spark: SparkSession, folder: str, activity: str = BREWERIES, inputs: SectorInputs | None = None
) -> DataFrame:
    """Per year and current region, how many establishments there are and which share are craft businesses."""
    rows = _inputs(spark, folder, activity, inputs).rows
    craft = F.when(F.col("ARTISAN") == "A", F.col("FREQ"))
    unweighted = F.count_if((F.col("ARTISAN") == "A") & F.col("FREQ").isNull())
    counts = rows.groupBy("ANNEE", "REGION_OK", "NOM_REGION").agg(
        strict_sum("FREQ").alias("NOMBRE"),
        F.when(unweighted == 0, F.coalesce(F.sum(craft), F.lit(0))).cast("long").alias("NB_ARTISANS"),
    )
    return counts.withColumn("PART", ratio_half_even(F.col("NB_ARTISANS"), F.col("NOMBRE"), 100, 1))


def trend_one_region(
    spark: SparkSession, folder: str, region: str = BRITTANY, activity: str = BREWERIES, inputs: SectorInputs | None = None
) -> DataFrame:
    """Yearly number in one current region."""
    inp = _inputs(spark, folder, activity, inputs)
    return M.weighted_count(inp.rows.where(F.col("REGION_OK") == F.lit(region)), ["ANNEE"], "NOMBRE")


def trend_one_department(
    spark: SparkSession, folder: str, department: str = DEPARTMENT, activity: str = BREWERIES, inputs: SectorInputs | None = None
) -> DataFrame:
    """Yearly number in one department."""
    inp = _inputs(spark, folder, activity, inputs)
    return M.weighted_count(inp.rows.where(F.col("DEP") == F.lit(department)), ["ANNEE"], "NOMBRE")


def trend_custom_area(
    spark: SparkSession,
    folder: str,
    departments: Sequence[str] = CUSTOM_AREA,
    activity: str = BREWERIES,
    inputs: SectorInputs | None = None,
) -> DataFrame:
    """Yearly number in an area made of several departments."""
    inp = _inputs(spark, folder, activity, inputs)
    return M.weighted_count(inp.rows.where(F.col("DEP").isin(list(departments))), ["ANNEE"], "NOMBRE")


def trend_by_department(spark: SparkSession, folder: str, activity: str = BREWERIES, inputs: SectorInputs | None = None) -> DataFrame:
    """Yearly number in every department."""
    inp = _inputs(spark, folder, activity, inputs)
    return M.weighted_count(inp.rows, ["ANNEE", "DEP"], "NOMBRE")


# One year by area.


def count_by_region(
    spark: SparkSession, folder: str, year: str = YEAR, activity: str = BREWERIES, inputs: SectorInputs | None = None
) -> DataFrame:
    """Number per current region in one year, ordered by region code."""
    inp = _inputs(spark, folder, activity, inputs, year=year)
    counts = M.weighted_count(_in_year(inp.rows, year), ["REGION_OK", "NOM_REGION"], "NOMBRE")
    return M.add_position(counts, [F.asc_nulls_last("REGION_OK")])


def towns_by_region(
    spark: SparkSession, folder: str, year: str = YEAR, activity: str = BREWERIES, inputs: SectorInputs | None = None
) -> DataFrame:
    """Records per current region in one year (reported as towns: a town in two rows counts twice)."""
    inp = _inputs(spark, folder, activity, inputs, year=year)
    counts = M.row_count(_in_year(inp.rows, year), ["REGION_OK", "NOM_REGION"], "NB_VILLES")
    return M.ranked(counts, "NB_VILLES", ["REGION_OK"])


def distinct_towns_by_region(
    spark: SparkSession, folder: str, year: str = YEAR, activity: str = BREWERIES, inputs: SectorInputs | None = None
) -> DataFrame:
    """Distinct communes with at least one establishment, per current region, in one year."""
    inp = _inputs(spark, folder, activity, inputs, year=year)
    return M.distinct_count(_in_year(inp.rows, year), ["REGION_OK", "NOM_REGION"], "COM", "NB_COMMUNES")


def rank_departments(
    spark: SparkSession, folder: str, year: str = YEAR, activity: str = BREWERIES, inputs: SectorInputs | None = None
) -> DataFrame:
    """All departments ranked by number in one year."""
    inp = _inputs(spark, folder, activity, inputs, year=year)
    counts = M.weighted_count(_in_year(inp.rows, year), ["DEP"], "NOMBRE")
    return M.ranked(counts, "NOMBRE", ["DEP"])


def rank_departments_in_region(
    spark: SparkSession,
    folder: str,
    region: str = BRITTANY,
    year: str = YEAR,
    region_column: str = "REGION",
    activity: str = BREWERIES,
    inputs: SectorInputs | None = None,
) -> DataFrame:
    """Departments of one region ranked by number in one year.

    The region filter applies to the code as filed (``REGION``) by default,
    as in the original study; pass ``region_column='REGION_OK'`` for the
    current code.
    """
    inp = _inputs(spark, folder, activity, inputs, year=year)
    rows = _in_year(inp.rows, year).where(F.col(region_column) == F.lit(region))
    return M.ranked(M.weighted_count(rows, ["DEP"], "NOMBRE"), "NOMBRE", ["DEP"])


def towns_by_department(
    spark: SparkSession,
    folder: str,
    year: str = YEAR,
    activity: str = BREWERIES,
    out_dir: str | None = None,
    inputs: SectorInputs | None = None,
) -> DataFrame:
    """Records per department in one year (reported as towns), exported as ',' CSV."""
    inp = _inputs(spark, folder, activity, inputs, year=year)
    counts = M.ranked(M.row_count(_in_year(inp.rows, year), ["DEP"], "NB_VILLES"), "NB_VILLES", ["DEP"])
    out = out_dir or work_dir(spark, "towns_by_department")
    return sinks.export_report(counts, f"{out}/towns_by_department", ",", ["pos"])


def distinct_towns_by_department(
    spark: SparkSession, folder: str, year: str = YEAR, activity: str = BREWERIES, inputs: SectorInputs | None = None
) -> DataFrame:
    """Distinct communes with at least one establishment, per department, in one year."""
    inp = _inputs(spark, folder, activity, inputs, year=year)
    return M.distinct_count(_in_year(inp.rows, year), ["DEP"], "COM", "NB_COMMUNES")


def rank_communes(
    spark: SparkSession, folder: str, year: str = YEAR, activity: str = BREWERIES, inputs: SectorInputs | None = None
) -> DataFrame:
    """All communes ranked by number in one year."""
    inp = _inputs(spark, folder, activity, inputs, year=year)
    return M.ranked(M.weighted_count(_in_year(inp.rows, year), ["COM"], "NOMBRE"), "NOMBRE", ["COM"])


def rank_communes_in_region(
    spark: SparkSession,
    folder: str,
    region: str = BRITTANY,
    year: str = YEAR,
    activity: str = BREWERIES,
    inputs: SectorInputs | None = None,
) -> DataFrame:
    """Communes of one current region ranked by number in one year."""
    inp = _inputs(spark, folder, activity, inputs, year=year)
    rows = _in_year(inp.rows, year).where(F.col("REGION_OK") == F.lit(region))
    return M.ranked(M.weighted_count(rows, ["COM"], "NB"), "NB", ["COM"])


# Per-capita rates.


def _department_rates(inp: SectorInputs, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = M.weighted_count(rows, keys, "NOMBRE")
    return M.per_capita(
        counts,
        inp.lookups["dep_population"],
        "DEP",
        {"population_municipale": "pop2020"},
        "pop2020",
        "pour_100000hab",
        digits=1,
    )


def density_by_department(
    spark: SparkSession,
    folder: str,
    year: str = YEAR,
    activity: str = BREWERIES,
    out_dir: str | None = None,
    inputs: SectorInputs | None = None,
) -> DataFrame:
    """Establishments per 100,000 inhabitants by department in one year, ranked, exported as ';' CSV."""
    inp = _inputs(spark, folder, activity, inputs, ["dep_population"], year=year)
    rates = M.ranked(_department_rates(inp, _in_year(inp.rows, year), ["DEP"]), "pour_100000hab", ["DEP"])
    out = out_dir or work_dir(spark, "density_by_department")
    return sinks.export_report(rates, f"{out}/density_by_department", ";", ["pos"])


def density_trend_by_department(
    spark: SparkSession, folder: str, activity: str = BREWERIES, inputs: SectorInputs | None = None
) -> DataFrame:
    """Establishments per 100,000 inhabitants by department for every year, one fixed population."""
    inp = _inputs(spark, folder, activity, inputs, ["dep_population"])
    return _department_rates(inp, inp.rows, ["ANNEE", "DEP"])


def density_by_region(
    spark: SparkSession,
    folder: str,
    year: str = YEAR,
    activity: str = BREWERIES,
    out_dir: str | None = None,
    inputs: SectorInputs | None = None,
) -> DataFrame:
    """Establishments per 100,000 inhabitants by current region in one year, ranked, exported as ',' CSV.

    Regions are matched on codes only; the population table's own spelling
    of the name is kept beside the official one.
    """
    inp = _inputs(spark, folder, activity, inputs, ["region_population"], year=year)
    counts = M.weighted_count(_in_year(inp.rows, year), ["REGION_OK", "NOM_REGION"], "NOMBRE")
    rates = M.per_capita(
        counts,
        inp.lookups["region_population"],
        "REGION_OK",
        {"nom_reg": "nom_reg", "pop_reg": "pop_reg_2020"},
        "pop_reg_2020",
        "rate_100000hab",
        digits=2,
    )
    ranked_rates = M.ranked(rates, "rate_100000hab", ["REGION_OK"])
    out = out_dir or work_dir(spark, "density_by_region")
    return sinks.export_report(ranked_rates, f"{out}/density_by_region", ",", ["pos"])


# Workforce size bands.


def size_trend_national(spark: SparkSession, folder: str, activity: str = BREWERIES, inputs: SectorInputs | None = None) -> DataFrame:
    """Yearly number by workforce size band nationwide; unknown bands form the null group."""
    inp = _inputs(spark, folder, activity, inputs, ["size_bands"])
    return M.weighted_count(_labelled(inp, inp.rows), ["ANNEE", "EFFECTIF"], "NB")


def size_trend_in_region(
    spark: SparkSession,
    folder: str,
    region: str = BRITTANY,
    region_column: str = "REGION",
    activity: str = BREWERIES,
    inputs: SectorInputs | None = None,
) -> DataFrame:
    """Yearly number by size band in one region, filtering on the code as filed by default."""
    inp = _inputs(spark, folder, activity, inputs, ["size_bands"])
    rows = inp.rows.where(F.col(region_column) == F.lit(region))
    return M.weighted_count(_labelled(inp, rows), ["ANNEE", "EFFECTIF"], "NB")


def size_trend_by_commune(
    spark: SparkSession, folder: str, activity: str = BREWERIES, inputs: SectorInputs | None = None
) -> DataFrame:
    """Yearly number per commune and size band, to map where the larger establishments sit.

    One row per (year, commune, band label) that holds a record; unknown
    bands form the null label. The rows are aggregated per commune, band
    and year inside each task before they are shuffled.
    """
    inp = _inputs(spark, folder, activity, inputs, ["size_bands"])
    return M.weighted_count(_labelled(inp, inp.rows), ["ANNEE", "COM", "EFFECTIF"], "NB")


def size_share_national(
    spark: SparkSession, folder: str, year: str = YEAR, activity: str = BREWERIES, inputs: SectorInputs | None = None
) -> DataFrame:
    """Share of each size band nationwide in one year, ranked by share."""
    inp = _inputs(spark, folder, activity, inputs, ["size_bands"], year=year)
    counts = M.weighted_count(_labelled(inp, _in_year(inp.rows, year)), ["EFFECTIF"], "NOMBRE")
    return M.ranked(M.share_of_total(counts, "NOMBRE", "PART"), "PART", ["EFFECTIF"])


def size_share_trend_in_region(
    spark: SparkSession,
    folder: str,
    region: str = BRITTANY,
    bands: Sequence[str] = LEADING_BANDS,
    activity: str = BREWERIES,
    inputs: SectorInputs | None = None,
) -> DataFrame:
    """Share of each size band within each year, for one current region, in band order."""
    inp = _inputs(spark, folder, activity, inputs, ["size_bands"])
    rows = inp.rows.where(F.col("REGION_OK") == F.lit(region))
    counts = M.weighted_count(_labelled(inp, rows), ["ANNEE", "EFFECTIF"], "NOMBRE")
    shares = M.share_of_total(counts, "NOMBRE", "PART", partition=["ANNEE"])
    return M.order_by_bands(shares, inp.lookups["size_bands"], bands, partition=["ANNEE"])


def size_share_in_region(
    spark: SparkSession,
    folder: str,
    region: str = BRITTANY,
    year: str = YEAR,
    bands: Sequence[str] = LEADING_BANDS,
    activity: str = BREWERIES,
    inputs: SectorInputs | None = None,
) -> DataFrame:
    """Share of each size band in one current region and year, in band order."""
    inp = _inputs(spark, folder, activity, inputs, ["size_bands"], year=year)
    rows = _in_year(inp.rows, year).where(F.col("REGION_OK") == F.lit(region))
    counts = M.weighted_count(_labelled(inp, rows), ["EFFECTIF"], "NOMBRE")
    shares = M.share_of_total(counts, "NOMBRE", "PART")
    return M.order_by_bands(shares, inp.lookups["size_bands"], bands)


# SQL statements of the same results, for checking the reports against an
# independent engine (views named after the tables). Rates and shares round
# with the engine's half-to-even function on the double ratio.

_E = f"{REGISTER_CTES},\ne AS (SELECT * FROM register WHERE APE = '1105Z')"
_SUM = strict_sum_sql()
_BAND_LABEL = "LEFT JOIN size_bands sb ON sb.taille = e.TAILLE"
_BAND_RANK = (
    "LEFT JOIN (SELECT effectif AS lbl, min(CASE taille WHEN '00' THEN 1 WHEN '01' THEN 2 WHEN '02' THEN 3 "
    "WHEN '03' THEN 4 WHEN '11' THEN 5 WHEN '12' THEN 6 END) AS o FROM size_bands "
    "WHERE taille IN ('00', '01', '02', '03', '11', '12') GROUP BY effectif) bo ON bo.lbl = c.EFFECTIF"
)
_DEP_POP = "(SELECT DISTINCT code_departement, population_municipale FROM dep_population)"


def _strict_window_total(value: str, partition: str) -> str:
    over = f"OVER (PARTITION BY {partition})" if partition else "OVER ()"
    return f"CASE WHEN count({value}) {over} = count(*) {over} THEN sum({value}) {over} END"


TREND_NATIONAL_SQL = f"{_E}\nSELECT ANNEE, {_SUM} AS NOMBRE FROM e GROUP BY ANNEE"

TREND_BY_REGION_SQL = (
    f"{_E}\nSELECT ANNEE, REGION_OK, NOM_REGION, {_SUM} AS NOMBRE_REG FROM e GROUP BY ANNEE, REGION_OK, NOM_REGION"
)

TREND_BY_REGION_WIDE_SQL = f"""{_E},
c AS (SELECT REGION_OK, ANNEE, {_SUM} AS n FROM e GROUP BY REGION_OK, ANNEE)
SELECT REGION_OK,
       max(CASE WHEN ANNEE = '2013' THEN n END) AS "2013", max(CASE WHEN ANNEE = '2014' THEN n END) AS "2014",
       max(CASE WHEN ANNEE = '2015' THEN n END) AS "2015", max(CASE WHEN ANNEE = '2016' THEN n END) AS "2016",
       max(CASE WHEN ANNEE = '2017' THEN n END) AS "2017"
FROM c GROUP BY REGION_OK"""

TREND_ONE_REGION_SQL = f"{_E}\nSELECT ANNEE, {_SUM} AS NOMBRE FROM e WHERE REGION_OK = '53' GROUP BY ANNEE"

TREND_ONE_DEPARTMENT_SQL = f"{_E}\nSELECT ANNEE, {_SUM} AS NOMBRE FROM e WHERE DEP = '44' GROUP BY ANNEE"

TREND_CUSTOM_AREA_SQL = (
    f"{_E}\nSELECT ANNEE, {_SUM} AS NOMBRE FROM e WHERE DEP IN ('22', '29', '35', '44', '56') GROUP BY ANNEE"
)

TREND_BY_DEPARTMENT_SQL = f"{_E}\nSELECT ANNEE, DEP, {_SUM} AS NOMBRE FROM e GROUP BY ANNEE, DEP"

COUNT_BY_REGION_SQL = f"""{_E},
c AS (SELECT REGION_OK, NOM_REGION, {_SUM} AS NOMBRE FROM e WHERE ANNEE = '2017' GROUP BY REGION_OK, NOM_REGION)
SELECT *, row_number() OVER (ORDER BY REGION_OK ASC NULLS LAST) AS pos FROM c"""

TOWNS_BY_REGION_SQL = f"""{_E},
c AS (SELECT REGION_OK, NOM_REGION, count(*) AS NB_VILLES FROM e WHERE ANNEE = '2017' GROUP BY REGION_OK, NOM_REGION)
SELECT *, row_number() OVER (ORDER BY NB_VILLES DESC NULLS LAST, REGION_OK ASC NULLS LAST) AS pos FROM c"""

DISTINCT_TOWNS_BY_REGION_SQL = f"""{_E}
SELECT REGION_OK, NOM_REGION, count(DISTINCT COM) AS NB_COMMUNES FROM e WHERE ANNEE = '2017'
GROUP BY REGION_OK, NOM_REGION"""

RANK_DEPARTMENTS_SQL = f"""{_E},
c AS (SELECT DEP, {_SUM} AS NOMBRE FROM e WHERE ANNEE = '2017' GROUP BY DEP)
SELECT *, row_number() OVER (ORDER BY NOMBRE DESC NULLS LAST, DEP ASC NULLS LAST) AS pos FROM c"""

RANK_DEPARTMENTS_IN_REGION_SQL = f"""{_E},
c AS (SELECT DEP, {_SUM} AS NOMBRE FROM e WHERE ANNEE = '2017' AND REGION = '53' GROUP BY DEP)
SELECT *, row_number() OVER (ORDER BY NOMBRE DESC NULLS LAST, DEP ASC NULLS LAST) AS pos FROM c"""

TOWNS_BY_DEPARTMENT_SQL = f"""{_E},
c AS (SELECT DEP, count(*) AS NB_VILLES FROM e WHERE ANNEE = '2017' GROUP BY DEP)
SELECT *, row_number() OVER (ORDER BY NB_VILLES DESC NULLS LAST, DEP ASC NULLS LAST) AS pos FROM c"""

DISTINCT_TOWNS_BY_DEPARTMENT_SQL = (
    f"{_E}\nSELECT DEP, count(DISTINCT COM) AS NB_COMMUNES FROM e WHERE ANNEE = '2017' GROUP BY DEP"
)

RANK_COMMUNES_SQL = f"""{_E},
c AS (SELECT COM, {_SUM} AS NOMBRE FROM e WHERE ANNEE = '2017' GROUP BY COM)
SELECT *, row_number() OVER (ORDER BY NOMBRE DESC NULLS LAST, COM ASC NULLS LAST) AS pos FROM c"""

RANK_COMMUNES_IN_REGION_SQL = f"""{_E},
c AS (SELECT COM, {_SUM} AS NB FROM e WHERE ANNEE = '2017' AND REGION_OK = '53' GROUP BY COM)
SELECT *, row_number() OVER (ORDER BY NB DESC NULLS LAST, COM ASC NULLS LAST) AS pos FROM c"""

DENSITY_BY_DEPARTMENT_SQL = f"""{_E},
c AS (SELECT DEP, {_SUM} AS NOMBRE FROM e WHERE ANNEE = '2017' GROUP BY DEP),
r AS (SELECT c.DEP, c.NOMBRE, p.population_municipale AS pop2020,
             {rate_sql('c.NOMBRE', 'p.population_municipale', 100000, 1)} AS pour_100000hab
      FROM c LEFT JOIN {_DEP_POP} p ON p.code_departement = c.DEP)
SELECT *, row_number() OVER (ORDER BY pour_100000hab DESC NULLS LAST, DEP ASC NULLS LAST) AS pos FROM r"""

DENSITY_TREND_BY_DEPARTMENT_SQL = f"""{_E},
c AS (SELECT ANNEE, DEP, {_SUM} AS NOMBRE FROM e GROUP BY ANNEE, DEP)
SELECT c.ANNEE, c.DEP, c.NOMBRE, p.population_municipale AS pop2020,
       {rate_sql('c.NOMBRE', 'p.population_municipale', 100000, 1)} AS pour_100000hab
FROM c LEFT JOIN {_DEP_POP} p ON p.code_departement = c.DEP"""

DENSITY_BY_REGION_SQL = f"""{_E},
c AS (SELECT REGION_OK, NOM_REGION, {_SUM} AS NOMBRE FROM e WHERE ANNEE = '2017' GROUP BY REGION_OK, NOM_REGION),
r AS (SELECT c.*, p.nom_reg, p.pop_reg AS pop_reg_2020,
             {rate_sql('c.NOMBRE', 'p.pop_reg', 100000, 2)} AS rate_100000hab
      FROM c LEFT JOIN region_population p ON p.code_reg = c.REGION_OK)
SELECT *, row_number() OVER (ORDER BY rate_100000hab DESC NULLS LAST, REGION_OK ASC NULLS LAST) AS pos FROM r"""

SIZE_TREND_NATIONAL_SQL = f"""{_E}
SELECT e.ANNEE, sb.effectif AS EFFECTIF, {_SUM} AS NB FROM e {_BAND_LABEL} GROUP BY e.ANNEE, sb.effectif"""

SIZE_TREND_IN_REGION_SQL = f"""{_E}
SELECT e.ANNEE, sb.effectif AS EFFECTIF, {_SUM} AS NB FROM e {_BAND_LABEL} WHERE e.REGION = '53'
GROUP BY e.ANNEE, sb.effectif"""

SIZE_TREND_BY_COMMUNE_SQL = f"""{_E}
SELECT e.ANNEE, e.COM, sb.effectif AS EFFECTIF, {_SUM} AS NB FROM e {_BAND_LABEL} GROUP BY e.ANNEE, e.COM, sb.effectif"""

SIZE_SHARE_NATIONAL_SQL = f"""{_E},
c AS (SELECT sb.effectif AS EFFECTIF, {_SUM} AS NOMBRE FROM e {_BAND_LABEL} WHERE e.ANNEE = '2017' GROUP BY sb.effectif),
s AS (SELECT EFFECTIF, NOMBRE, {rate_sql('NOMBRE', _strict_window_total('NOMBRE', ''), 100, 1)} AS PART FROM c)
SELECT *, row_number() OVER (ORDER BY PART DESC NULLS LAST, EFFECTIF ASC NULLS LAST) AS pos FROM s"""

SIZE_SHARE_TREND_IN_REGION_SQL = f"""{_E},
c0 AS (SELECT e.ANNEE, sb.effectif AS EFFECTIF, {_SUM} AS NOMBRE FROM e {_BAND_LABEL} WHERE e.REGION_OK = '53'
       GROUP BY e.ANNEE, sb.effectif),
c AS (SELECT ANNEE, EFFECTIF, NOMBRE, {rate_sql('NOMBRE', _strict_window_total('NOMBRE', 'ANNEE'), 100, 1)} AS PART
      FROM c0)
SELECT c.ANNEE, c.EFFECTIF, c.NOMBRE, c.PART,
       row_number() OVER (ORDER BY c.ANNEE ASC NULLS LAST, bo.o ASC NULLS LAST, c.EFFECTIF ASC NULLS LAST) AS pos
FROM c {_BAND_RANK}"""

SIZE_SHARE_IN_REGION_SQL = f"""{_E},
c0 AS (SELECT sb.effectif AS EFFECTIF, {_SUM} AS NOMBRE FROM e {_BAND_LABEL}
       WHERE e.ANNEE = '2017' AND e.REGION_OK = '53' GROUP BY sb.effectif),
c AS (SELECT EFFECTIF, NOMBRE, {rate_sql('NOMBRE', _strict_window_total('NOMBRE', ''), 100, 1)} AS PART FROM c0)
SELECT c.EFFECTIF, c.NOMBRE, c.PART,
       row_number() OVER (ORDER BY bo.o ASC NULLS LAST, c.EFFECTIF ASC NULLS LAST) AS pos
FROM c {_BAND_RANK}"""

CRAFT_SHARE_BY_REGION_SQL = f"""{REGISTER_CTES},
c AS (SELECT ANNEE, REGION_OK, NOM_REGION, {strict_sum_sql()} AS NOMBRE,
             CASE WHEN count(*) FILTER (WHERE ARTISAN = 'A' AND FREQ IS NULL) = 0
                  THEN CAST(coalesce(sum(FREQ) FILTER (WHERE ARTISAN = 'A'), 0) AS BIGINT) END AS NB_ARTISANS
      FROM register WHERE APE = '1105Z' GROUP BY ANNEE, REGION_OK, NOM_REGION)
SELECT *, {rate_sql('NB_ARTISANS', 'NOMBRE', 100, 1)} AS PART FROM c"""
