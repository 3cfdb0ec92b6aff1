"""Statistics per activity that allow for chance and for small numbers.

All of them first add up the records by activity, place and year. What follows
works on these sums, whose number the code lists bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiscope.operators import layouts as layout_ops
from regiscope.operators import measures as M
from regiscope.operators import register as register_ops
from regiscope.plans.register import HARMONISED_CTE, NORMALISED_CTE, files_of_years
from regiscope.plans.reports import YEAR
from regiscope.sources import sinks
from regiscope.sources.tables import RegisterSources, read_table

#: Scales the median deviation so that it equals the standard deviation of normal values.
NORMAL_DEVIATION = 1.4826


def _positive_counts(spark: SparkSession, folder: str, place: str, year: str | None = None) -> DataFrame:
    """Establishments by activity, ``place`` and year, from records that have a weight above 0."""
    layouts = RegisterSources.from_folder(spark, folder).layouts
    if year is not None:
        layouts = [files_of_years(df, year) for df in layouts]
    rows = register_ops.normalise_codes(layout_ops.harmonise_layouts(layouts)).dropna(subset=["APE", place]).where("FREQ > 0")
    return M.weighted_count(rows if year is None else rows.where(F.col("ANNEE") == year), ["APE", place, "ANNEE"])


def unusual_yearly_changes(spark: SparkSession, folder: str, limit: float = 3.5) -> DataFrame:
    """Changes of each activity in each department since the year before, with a robust outlier score.

    Square roots are compared, as their spread doesn't grow with the number.
    The activity's national growth is taken out first, so the same growth
    everywhere is never unusual.
    """
    cells = sinks.materialise(_positive_counts(spark, folder, "DEP"))
    years = cells.select("ANNEE").distinct().withColumn("before", F.lag("ANNEE").over(Window.orderBy("ANNEE"))).dropna()
    now = cells.join(years, "ANNEE").select("APE", "DEP", "ANNEE", F.lit(0).cast("long").alias("n_before"), F.col("NOMBRE").alias("n"))
    earlier = cells.withColumnRenamed("ANNEE", "before").join(years, "before")
    then = earlier.select("APE", "DEP", "ANNEE", F.col("NOMBRE").alias("n_before"), F.lit(0).cast("long").alias("n"))
    pairs = now.union(then).groupBy("APE", "DEP", "ANNEE").agg(F.sum("n_before").alias("n_before"), F.sum("n").alias("n"))

    everywhere = Window.partitionBy("APE", "ANNEE")
    growth = F.try_divide(F.sum("n").over(everywhere), F.sum("n_before").over(everywhere))
    changes = pairs.withColumn("growth", growth).withColumn("change", F.round(F.sqrt("n") - F.sqrt(F.col("n_before") * F.col("growth")), 6))
    off = changes.withColumn("off", F.col("change") - F.median("change").over(everywhere))
    score = F.try_divide("off", NORMAL_DEVIATION * F.median(F.abs("off")).over(everywhere))
    return off.select("APE", "DEP", "ANNEE", "n_before", "n", score.alias("score")).withColumn(
        "unusual", F.coalesce(F.abs("score") > limit, F.lit(False))
    )


def smoothed_density(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    """Establishments per 100,000 inhabitants by activity and department, drawn towards the national rate.

    A gamma prior is fitted to each activity by its moments. The smaller a
    department, the closer its rate moves to the country's. Departments without
    establishments count too; without one certain population they have no rate.
    """
    cells = sinks.materialise(_positive_counts(spark, folder, "DEP", year))
    people = F.col("population_municipale")
    known = (
        read_table(spark, folder, "dep_population")
        .groupBy(F.col("code_departement").alias("DEP"))
        .agg(F.when((F.min(people) == F.max(people)) & (F.min(people) > 0), F.min(people)).alias("p"))
    )
    # Every activity in every department is what is asked for; both lists are short.
    every = cells.select("APE").distinct().crossJoin(cells.select("DEP").distinct())
    rows = every.join(cells, ["APE", "DEP"], "left").join(known, "DEP", "left").select("APE", "DEP", F.coalesce("NOMBRE", F.lit(0)).alias("NOMBRE"), "p")

    of_activity = Window.partitionBy("APE")
    total = lambda value: F.sum(F.when(F.col("p").isNotNull(), value)).over(of_activity)
    rated = rows.withColumns({"m": total(F.col("NOMBRE")) / total(F.col("p")), "r": F.col("NOMBRE") / F.col("p")})
    spread = total(F.col("p") * (F.col("r") - F.col("m")) ** 2) / total(F.col("p")) - F.col("m") * total(F.lit(1)) / total(F.col("p"))
    own_weight = F.col("v") / (F.col("v") + F.col("m") / F.col("p"))
    rate = F.when(F.col("p").isNull(), None).when(F.col("m") == 0, 0.0).otherwise(100_000 * (F.col("m") + (F.col("r") - F.col("m")) * own_weight))
    return rated.withColumn("v", F.greatest(spread, F.lit(0.0))).select("APE", "DEP", "NOMBRE", rate.alias("rate"))


def concentration_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """How far each activity gathers in few towns: a Gini index over all towns, and the fewest towns with half of it.

    Towns with equal numbers are counted together before any ordering, so an
    activity found in every town is ordered by some hundred values.
    """
    cells = sinks.materialise(_positive_counts(spark, folder, "COM"))
    towns = cells.groupBy("ANNEE").agg(F.countDistinct("COM").alias("towns"))
    levels = cells.groupBy("APE", "ANNEE", F.col("NOMBRE").alias("x")).agg(F.count(F.lit(1)).alias("c"))
    of_activity = Window.partitionBy("APE", "ANNEE")
    before = lambda order: of_activity.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    running = lambda value, order: F.coalesce(F.sum(value).over(before(order)), F.lit(0))
    placed = levels.withColumns(
        {
            "total": F.sum(F.expr("x * c")).over(of_activity),
            "active": F.sum("c").over(of_activity),
            "smaller": running("c", F.asc("x")),
            "larger": running("c", F.desc("x")),
            "held": running(F.expr("x * c"), F.desc("x")),
        }
    ).join(towns, "ANNEE")
    # In ascending order, the i-th of t towns counts 2i - t - 1 times; towns without establishments come first.
    ranks = F.expr("double(x) * c * (towns - 2 * active + 2 * smaller + c)")
    needed = F.when(F.expr("2 * held < total AND 2 * (held + x * c) >= total"), F.expr("larger + (total - 2 * held + 2 * x - 1) div (2 * x)"))
    found = placed.groupBy("APE", "ANNEE").agg(
        F.round(F.sum(ranks) / F.first("towns") / F.first("total"), 6).alias("gini"), F.max(needed).alias("towns_for_half")
    )
    return found.select("APE", "ANNEE", "gini", "towns_for_half")


def shares_that_add_up(spark: SparkSession, folder: str, year: str = YEAR) -> DataFrame:
    """Percentage of each activity's establishments in every workforce band, to one decimal and 100.0 in all."""
    cells = _positive_counts(spark, folder, "TAILLE", year).drop("ANNEE")
    return M.whole_shares(cells, ["APE"], ["TAILLE"], "NOMBRE", "PART")


# SQL statements of the same results, for checking against an independent engine.

_ROWS = f"""WITH {HARMONISED_CTE},
{NORMALISED_CTE},
r AS (SELECT * FROM normalised WHERE APE IS NOT NULL AND FREQ > 0)"""

UNUSUAL_YEARLY_CHANGES_SQL = f"""{_ROWS},
c AS (SELECT APE, DEP, ANNEE, sum(FREQ) AS n FROM r WHERE DEP IS NOT NULL GROUP BY ALL),
y AS (SELECT ANNEE, lag(ANNEE) OVER (ORDER BY ANNEE) AS before FROM (SELECT DISTINCT ANNEE FROM c)),
k AS (SELECT DISTINCT APE, DEP, y.ANNEE, y.before FROM c JOIN y ON c.ANNEE IN (y.ANNEE, y.before) WHERE y.before IS NOT NULL),
p AS (SELECT k.APE, k.DEP, k.ANNEE, coalesce(b.n, 0)::BIGINT AS n_before, coalesce(a.n, 0)::BIGINT AS n FROM k
      LEFT JOIN c a ON (a.APE, a.DEP, a.ANNEE) = (k.APE, k.DEP, k.ANNEE) LEFT JOIN c b ON (b.APE, b.DEP, b.ANNEE) = (k.APE, k.DEP, k.before)),
g AS (SELECT APE, ANNEE, sum(n) / nullif(sum(n_before), 0) AS g FROM p GROUP BY ALL),
d AS (SELECT p.*, round(sqrt(n) - sqrt(n_before * g), 6) AS change FROM p JOIN g USING (APE, ANNEE)),
m AS (SELECT APE, ANNEE, median(change) AS m FROM d GROUP BY ALL),
s AS (SELECT APE, ANNEE, median(abs(change - m)) AS s FROM d JOIN m USING (APE, ANNEE) GROUP BY ALL)
SELECT APE, DEP, ANNEE, n_before, n, (change - m) / nullif(1.4826::DOUBLE * s, 0) AS score,
       coalesce(abs((change - m) / nullif(1.4826::DOUBLE * s, 0)) > 3.5, false) AS unusual
FROM d JOIN m USING (APE, ANNEE) JOIN s USING (APE, ANNEE)"""

SMOOTHED_DENSITY_SQL = f"""{_ROWS},
c AS (SELECT APE, DEP, sum(FREQ) AS n FROM r WHERE DEP IS NOT NULL AND ANNEE = '2017' GROUP BY ALL),
q AS (SELECT code_departement AS DEP, min(population_municipale)::DOUBLE AS p FROM dep_population GROUP BY ALL
      HAVING count(DISTINCT population_municipale) = 1 AND min(population_municipale) > 0),
e AS (SELECT a.APE, d.DEP, coalesce(c.n, 0)::BIGINT AS n, q.p FROM (SELECT DISTINCT APE FROM c) a CROSS JOIN (SELECT DISTINCT DEP FROM c) d
      LEFT JOIN c ON c.APE = a.APE AND c.DEP = d.DEP LEFT JOIN q ON q.DEP = d.DEP),
m AS (SELECT APE, sum(n) / sum(p) AS m, sum(p) AS people, count(*) AS k FROM e WHERE p IS NOT NULL GROUP BY APE),
v AS (SELECT APE, greatest(0, sum(p * (n / p - m) ** 2) / any_value(people) - any_value(m * k / people)) AS v FROM e JOIN m USING (APE) WHERE p IS NOT NULL GROUP BY APE)
SELECT APE, DEP, n AS NOMBRE, CASE WHEN p IS NULL THEN NULL WHEN m = 0 THEN 0 ELSE 100000 * (m + (n / p - m) * v / (v + m / p)) END AS rate
FROM e LEFT JOIN m USING (APE) LEFT JOIN v USING (APE)"""

CONCENTRATION_BY_ACTIVITY_SQL = f"""{_ROWS},
c AS (SELECT APE, ANNEE, COM, sum(FREQ) AS n FROM r WHERE COM IS NOT NULL GROUP BY ALL),
t AS (SELECT ANNEE, count(DISTINCT COM) AS towns FROM c GROUP BY ANNEE),
s AS (SELECT APE, ANNEE, sum(n) AS total, count(*) AS active FROM c GROUP BY ALL),
o AS (SELECT c.*, row_number() OVER (PARTITION BY APE, ANNEE ORDER BY n) AS i, sum(n) OVER (PARTITION BY APE, ANNEE ORDER BY n DESC, COM) AS held FROM c)
SELECT APE, ANNEE, round(sum(n * (2 * (towns - active + i) - towns - 1))::DOUBLE / any_value(towns) / any_value(total), 6) AS gini,
       count(*) FILTER (WHERE 2 * (held - n) < total) AS towns_for_half
FROM o JOIN t USING (ANNEE) JOIN s USING (APE, ANNEE) GROUP BY ALL"""

SHARES_THAT_ADD_UP_SQL = f"""{_ROWS},
c AS (SELECT APE, TAILLE, sum(FREQ)::BIGINT AS n FROM r WHERE TAILLE IS NOT NULL AND ANNEE = '2017' GROUP BY ALL),
s AS (SELECT *, sum(n) OVER (PARTITION BY APE) AS total FROM c),
u AS (SELECT *, 1000 * n // total AS units, 1000 * n % total AS rest FROM s)
SELECT APE, TAILLE, n AS NOMBRE,
       (units + (row_number() OVER (PARTITION BY APE ORDER BY rest DESC, TAILLE) <= 1000 - sum(units) OVER (PARTITION BY APE))::INT) / 10 AS PART
FROM u"""
