"""What sets departments apart, and repairs of records that don't say where they belong.

The comparisons first reduce the records to one row per department and
activity, so everything after that is bounded by the code lists (about a
hundred departments and several hundred activities), however many records
there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiscope.functions.codes import COMMUNE_WIDTH, DEPARTMENT_WIDTH, REGION_WIDTH, pad_code
from regiscope.operators import layouts as layout_ops
from regiscope.operators import measures as M
from regiscope.operators import register as register_ops
from regiscope.operators.lookups import CheckedLookup
from regiscope.plans.register import HARMONISED_CTE, NORMALISED_CTE, REGISTER_CTES, REGISTER_SCHEMA, files_of_years, register_with_lookups
from regiscope.plans.reports import YEAR
from regiscope.session import work_dir
from regiscope.sources import sinks
from regiscope.sources.tables import RegisterSources

REPAIRED_SCHEMA = T.StructType([*REGISTER_SCHEMA.fields, T.StructField("repaired", T.BooleanType())])
CODES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("COM", "DEP", "REGION_OK")])


def _known_cells(spark: SparkSession, folder: str, *years: str) -> DataFrame:
    """Records of some years that have a department, an activity and a weight."""
    layouts = [files_of_years(df, *years) for df in RegisterSources.from_folder(spark, folder).layouts]
    rows = register_ops.normalise_codes(layout_ops.harmonise_layouts(layouts))
    return rows.where(F.col("ANNEE").isin(*years)).dropna(subset=["DEP", "APE", "FREQ"])


def growth_factors_by_department(spark: SparkSession, folder: str, first_year: str = "2013", last_year: str = YEAR) -> DataFrame:
    """Each department's growth, split into the national trend, its mix of activities and its own momentum.

    ``national`` is the growth at the country's overall rate, ``mix`` what
    growing or shrinking activities add to that, and ``local`` the rest. An
    activity that no department had in the first year is all local. The three
    are null if the country had no establishment in the first year.
    """
    in_year = lambda year: F.sum(F.when(F.col("ANNEE") == year, F.col("FREQ")).otherwise(0))
    cells = _known_cells(spark, folder, first_year, last_year).groupBy("DEP", "APE").agg(in_year(first_year).alias("a"), in_year(last_year).alias("b"))
    growth = lambda window: F.try_divide(F.sum("b").over(window), F.sum("a").over(window))
    rates = cells.withColumns({"own": growth(Window.partitionBy("APE")), "overall": growth(Window.partitionBy())})
    new = F.col("own").isNull()
    return rates.groupBy("DEP").agg(
        F.sum("a").alias("n_first"),
        F.sum("b").alias("n_last"),
        F.sum(F.when(new & F.col("overall").isNotNull(), 0.0).otherwise(F.expr("a * (overall - 1)"))).alias("national"),
        F.sum(F.when(new & F.col("overall").isNotNull(), 0.0).otherwise(F.expr("a * (own - overall)"))).alias("mix"),
        F.sum(F.when(F.col("overall").isNotNull(), F.coalesce(F.expr("b - a * own"), F.col("b").cast("double")))).alias("local"),
    )


def specialisation_by_department(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    """How much more common each activity is in a department than in the whole country (1: as common)."""
    cells = M.weighted_count(_known_cells(spark, folder, year), ["DEP", "APE"])
    total = lambda *keys: F.sum("NOMBRE").over(Window.partitionBy(*keys))
    here, everywhere = F.try_divide("NOMBRE", total("DEP")), F.try_divide(total("APE"), total())
    return cells.withColumn("quotient", F.try_divide(here, everywhere))


def similar_departments(spark: SparkSession, folder: str, year: str = YEAR, k: int = 5) -> DataFrame:
    """The ``k`` departments whose mix of activities is most like each department's, by cosine similarity."""
    cells = M.weighted_count(_known_cells(spark, folder, year), ["DEP", "APE"])
    length = F.sqrt(F.sum(F.col("NOMBRE").cast("double") ** 2).over(Window.partitionBy("DEP")))
    mix = cells.select("DEP", "APE", F.coalesce(F.try_divide("NOMBRE", length), F.lit(0.0)).alias("part"))
    # With a zero in one common place, departments that share no activity are compared too.
    mix = sinks.materialise(mix.union(mix.select("DEP", F.lit(""), F.lit(0.0)).distinct()))
    others = mix.select(F.col("DEP").alias("other"), "APE", F.col("part").alias("other_part"))
    pairs = (
        mix.join(others, "APE")
        .where("DEP < other")
        .groupBy("DEP", "other")
        .agg(F.round(F.sum(F.col("part") * F.col("other_part")), 6).alias("similarity"))
    )
    both_ways = pairs.union(pairs.select("other", "DEP", "similarity"))
    return M.ranked(both_ways, "similarity", ["other"], ["DEP"]).where(F.col("pos") <= k).select("DEP", "pos", "other", "similarity")


def _agreed(rows: DataFrame, key: str, value: str) -> DataFrame:
    """(known_key, found) for each ``key`` whose rows all carry the same ``value``, nulls aside."""
    return (
        rows.dropna(subset=[key, value])
        .groupBy(F.col(key).alias("known_key"))
        .agg(F.min(value).alias("found"), F.max(value).alias("last"))
        .where("found = last")
        .drop("last")
    )


def repair_territory(register: DataFrame, region_names: CheckedLookup, codes: DataFrame | None = None) -> DataFrame:
    """Fill missing departments from the commune, then missing regions from the department.

    A code is filled only if all other rows of the commune (or department)
    agree on it; filled codes are no evidence for others. ``repaired`` marks
    the rows that changed. ``codes`` are the register's distinct territorial
    codes, if they are at hand: being few, they let Spark broadcast the
    evidence and read the register once.
    """
    evidence = register.select("COM", "DEP", "REGION_OK").distinct() if codes is None else codes

    def fill(rows: DataFrame, key: str, value: str) -> DataFrame:
        joined = rows.join(_agreed(evidence, key, value), F.col(key) == F.col("known_key"), "left")
        filled = F.col(value).isNull() & F.col("found").isNotNull()
        return joined.withColumns({value: F.coalesce(value, "found"), "repaired": F.col("repaired") | filled}).drop("known_key", "found")

    filled = fill(fill(register.withColumn("repaired", F.lit(False)), "COM", "DEP"), "DEP", "REGION_OK")
    return register_ops.attach_region_names(filled, region_names).select(*register.columns, "repaired")


def territorial_codes(sources: RegisterSources, crosswalk_codes: CheckedLookup) -> DataFrame:
    """The combinations of commune, department and current region that the register of ``sources`` has.

    Codes are padded and mapped only once the records are reduced to the combinations filed.
    """
    filed = layout_ops.harmonise_layouts(sources.layouts).select("REGION", "DEP", "COM").distinct()
    padded = filed.select(pad_code("REGION", REGION_WIDTH).alias("REGION"), pad_code("DEP", DEPARTMENT_WIDTH).alias("DEP"), pad_code("COM", COMMUNE_WIDTH).alias("COM"))
    return register_ops.recode_regions(padded, crosswalk_codes, with_crosswalk_name=False).select("COM", "DEP", "REGION_OK").distinct()


def repair_missing_territory(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The register with missing departments and regions filled where other rows settle them.

    Writes it to ``repaired/`` below ``out_dir``, the rows that still lack a
    department or region to ``quarantine/`` too, and the territorial codes that
    occur to ``codes/``.
    """
    out = out_dir or work_dir(spark, "territory")
    register, lookups = register_with_lookups(spark, folder)
    territorial_codes(RegisterSources.from_folder(spark, folder), lookups["crosswalk_codes"]).write.parquet(f"{out}/codes")
    codes = spark.read.schema(CODES_SCHEMA).parquet(f"{out}/codes")
    repair_territory(register, lookups["region_names"], codes).write.parquet(f"{out}/repaired")
    repaired = spark.read.schema(REPAIRED_SCHEMA).parquet(f"{out}/repaired")
    repaired.where("DEP IS NULL OR REGION_OK IS NULL").write.parquet(f"{out}/quarantine")
    return repaired


# SQL statements of the same results, for checking against an independent
# engine (views named after the tables).

_CELLS = f"""WITH {HARMONISED_CTE},
{NORMALISED_CTE},
known AS (SELECT * FROM normalised WHERE DEP IS NOT NULL AND APE IS NOT NULL AND FREQ IS NOT NULL)"""

GROWTH_FACTORS_BY_DEPARTMENT_SQL = f"""{_CELLS},
c AS (SELECT DEP, APE, CAST(coalesce(sum(FREQ) FILTER (WHERE ANNEE = '2013'), 0) AS BIGINT) AS a,
             CAST(coalesce(sum(FREQ) FILTER (WHERE ANNEE = '2017'), 0) AS BIGINT) AS b
      FROM known WHERE ANNEE IN ('2013', '2017') GROUP BY DEP, APE),
i AS (SELECT APE, CAST(sum(a) AS DOUBLE) AS ai, CAST(sum(b) AS DOUBLE) AS bi FROM c GROUP BY APE),
t AS (SELECT CAST(sum(a) AS DOUBLE) AS ta, CAST(sum(b) AS DOUBLE) AS tb FROM c)
SELECT DEP, CAST(sum(a) AS BIGINT) AS n_first, CAST(sum(b) AS BIGINT) AS n_last,
       CASE WHEN any_value(ta) <> 0 THEN sum(CASE WHEN ai = 0 THEN 0 ELSE a * (tb / ta - 1) END) END AS national,
       CASE WHEN any_value(ta) <> 0 THEN sum(CASE WHEN ai = 0 THEN 0 ELSE a * (bi / ai - tb / ta) END) END AS mix,
       CASE WHEN any_value(ta) <> 0 THEN sum(CASE WHEN ai = 0 THEN b ELSE b - a * bi / ai END) END AS "local"
FROM c JOIN i USING (APE) CROSS JOIN t GROUP BY DEP"""

SPECIALISATION_BY_DEPARTMENT_SQL = f"""{_CELLS},
c AS (SELECT DEP, APE, CAST(sum(FREQ) AS BIGINT) AS NOMBRE FROM known WHERE ANNEE = '2017' GROUP BY DEP, APE),
d AS (SELECT DEP, sum(NOMBRE) AS n FROM c GROUP BY DEP),
i AS (SELECT APE, sum(NOMBRE) AS n FROM c GROUP BY APE)
SELECT c.DEP, c.APE, NOMBRE, (NOMBRE / nullif(d.n, 0)) / nullif(i.n / nullif((SELECT sum(n) FROM d), 0), 0) AS quotient
FROM c JOIN d USING (DEP) JOIN i USING (APE)"""

SIMILAR_DEPARTMENTS_SQL = f"""{_CELLS},
c AS (SELECT DEP, APE, CAST(sum(FREQ) AS DOUBLE) AS n FROM known WHERE ANNEE = '2017' GROUP BY DEP, APE),
d AS (SELECT DEP, sqrt(sum(n * n)) AS size FROM c GROUP BY DEP),
p AS (SELECT x.DEP, y.DEP AS other, sum(x.n * y.n) AS dot FROM c x JOIN c y USING (APE) GROUP BY x.DEP, y.DEP),
s AS (SELECT x.DEP, y.DEP AS other, round(coalesce(dot / nullif(x.size * y.size, 0), 0), 6) AS similarity
      FROM d x JOIN d y ON x.DEP <> y.DEP LEFT JOIN p ON p.DEP = x.DEP AND p.other = y.DEP),
r AS (SELECT DEP, row_number() OVER (PARTITION BY DEP ORDER BY similarity DESC, other) AS pos, other, similarity FROM s)
SELECT * FROM r WHERE pos <= 5"""

REPAIRED_TERRITORY_SQL = f"""{REGISTER_CTES},
d AS (SELECT COM, min(DEP) AS dep FROM register WHERE COM IS NOT NULL GROUP BY COM HAVING count(DISTINCT DEP) = 1),
g AS (SELECT DEP, min(REGION_OK) AS region FROM register WHERE DEP IS NOT NULL GROUP BY DEP HAVING count(DISTINCT REGION_OK) = 1),
f AS (SELECT r.*, coalesce(r.DEP, d.dep) AS new_dep FROM register r LEFT JOIN d ON d.COM = r.COM),
h AS (SELECT f.*, coalesce(f.REGION_OK, g.region) AS new_region FROM f LEFT JOIN g ON g.DEP = f.new_dep)
SELECT fichier, REGION, new_dep AS DEP, COM, APE, TAILLE, ARTISAN, FREQ, ANNEE, new_region AS REGION_OK, n.nom AS NOM_REGION,
       (DEP IS NULL AND new_dep IS NOT NULL) OR (REGION_OK IS NULL AND new_region IS NOT NULL) AS repaired
FROM h LEFT JOIN region_names n ON n.code = new_region"""
