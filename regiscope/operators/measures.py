"""Generic measures over the register: counts, cross-tabs, shares, rates, ranks.

Every measure aggregates first and only then joins, divides or ranks, so the
wide fact rows are reduced by a partial (map-side) aggregation before any
shuffle. What is left after aggregation is one row per code combination:
its size is bounded by the code lists (communes, activities, regions, size
bands, years), not by the number of records. Windows and rankings only ever
run on such aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiscope.functions.measures import ratio_half_even, strict_sum, strict_window_sum
from regiscope.operators.lookups import CheckedLookup, join_lookup

WEIGHT = "FREQ"


def weighted_count(df: DataFrame, keys: Sequence[str], out: str = "NOMBRE", weight: str = WEIGHT) -> DataFrame:
    """Number of establishments per group: the sum of the weight, null if any weight is null.

    A null key is a group of its own. Repeated records all count.
    """
    return df.groupBy(*keys).agg(strict_sum(weight).cast("long").alias(out))


def whole_shares(df: DataFrame, group: Sequence[str], order: Sequence[str], count: str, out: str, digits: int = 1) -> DataFrame:
    """Add each row's percentage of its group, rounded so that every group adds up to exactly 100.

    Shares are rounded down, and the missing last digits go to the rows with the
    largest remainders, ties in ``order``. ``count`` is a whole number above 0.
    """
    units, of_group = 100 * 10**digits, Window.partitionBy(*group)
    scaled = df.withColumns({"__total": F.sum(count).over(of_group).cast("decimal(38,0)"), "__scaled": F.col(count).cast("decimal(19,0)") * units})
    parts = scaled.withColumns({"__units": F.expr("__scaled div __total"), "__rest": F.expr("__scaled % __total")})
    by_rest = of_group.orderBy(F.desc("__rest"), *order)
    missing = units - F.sum("__units").over(of_group)
    share = (F.col("__units") + (F.row_number().over(by_rest) <= missing).cast("int")) / 10**digits
    return parts.withColumn(out, share).select(*df.columns, out)


def row_count(df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Number of records per group, ignoring the weight."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias(out))


def distinct_count(df: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    """Number of distinct non-null values of ``col`` per group.

    Spark runs this as an aggregation on ``keys + [col]`` followed by a
    count, so a group that holds a large share of the records is spread
    over many tasks by the values of ``col``.
    """
    return df.groupBy(*keys).agg(F.count_distinct(F.col(col)).cast("long").alias(out))


def approx_distinct_count(df: DataFrame, keys: Sequence[str], col: str, out: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values of ``col`` per group, from HLL sketches.

    Sketches (Apache DataSketches HLL, 2^lg_config_k buckets) merge on the
    map side, so the shuffle carries one small sketch per group and task
    instead of the values. Small groups keep an exact list of hashed
    values, so their estimate is exact; large groups have a relative
    standard error of about 1.04 / sqrt(2^lg_config_k), 0.8% at the
    default. An empty group estimates 0.
    """
    sketch = F.hll_sketch_agg(F.col(col), lg_config_k)
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(sketch).cast("double").alias(out))


def add_position(
    df: DataFrame, order: Sequence[Column], partition: Sequence[str] = (), name: str = "pos"
) -> DataFrame:
    """1-based position in the given order, within ``partition`` groups or overall.

    Used on aggregated rows only. The order must be total (end it with the
    group keys) so that positions are reproducible.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def ranked(df: DataFrame, measure: str, keys: Sequence[str], partition: Sequence[str] = (), name: str = "pos") -> DataFrame:
    """Position by ``measure`` descending (nulls last), ties by ``keys`` ascending, nulls last."""
    order = [F.desc_nulls_last(measure), *[F.asc_nulls_last(k) for k in keys]]
    return add_position(df, order, partition, name)


def share_of_total(
    df: DataFrame, value: str, out: str, partition: Sequence[str] = (), digits: int = 1
) -> DataFrame:
    """Percentage of ``value`` in the total of its ``partition`` (all rows when empty).

    The total is null when any value of the partition is null; the share is
    rounded half to even on the exact ratio, and null for a total of 0.
    """
    w = Window.partitionBy(*partition)
    total = strict_window_sum(value, w)
    return df.withColumn(out, ratio_half_even(F.col(value), total, 100, digits))


def per_capita(
    counts: DataFrame,
    population: CheckedLookup,
    key: str,
    take: dict[str, str],
    population_out: str,
    rate_out: str,
    value: str = "NOMBRE",
    per: int = 100_000,
    digits: int = 1,
) -> DataFrame:
    """Join a population to aggregated counts and add the rate per ``per`` inhabitants.

    ``take`` maps population columns to output names and must map the
    population count to ``population_out``. An area without population gets
    a null rate, as does a population of 0.
    """
    joined = join_lookup(counts, population, key, take)
    return joined.withColumn(rate_out, ratio_half_even(F.col(value), F.col(population_out), per, digits))


def cross_tab(
    df: DataFrame, row_keys: Sequence[str], column_key: str, columns: Sequence[str], weight: str = WEIGHT, complete: bool = False
) -> DataFrame:
    """One row per ``row_keys`` value, one column per listed ``column_key`` value.

    Cells are strict weighted counts; a cell with no record is null, not 0.
    The counts are aggregated per cell first, so the pivot itself only sees
    one row per cell, and the column list is given so no extra job is run
    to discover it. With ``complete``, a record of an unlisted column is an error.
    """
    cells = weighted_count(df, [*row_keys, column_key], out="__cell", weight=weight)
    if complete:
        unlisted = F.raise_error(F.concat(F.lit(f"no column for {column_key} "), F.col(column_key)))
        cells = cells.where(F.when(F.coalesce(F.col(column_key).isin(*columns), F.lit(True)), True).otherwise(unlisted.cast("boolean")))
    return cells.groupBy(*row_keys).pivot(column_key, list(columns)).agg(F.first("__cell"))


def band_order(size_bands: CheckedLookup, leading: Sequence[str]) -> DataFrame:
    """(label, order) for the labels of the ``leading`` band codes, in that order."""
    index = F.array_position(F.array(*[F.lit(b) for b in leading]), F.col("taille"))
    return (
        size_bands.frame.where(index > 0)
        .groupBy(F.col("effectif").alias("__band_label"))
        .agg(F.min(index).cast("long").alias("__band_order"))
    )


def order_by_bands(
    df: DataFrame,
    size_bands: CheckedLookup,
    leading: Sequence[str],
    partition: Sequence[str] = (),
    label: str = "EFFECTIF",
    name: str = "pos",
) -> DataFrame:
    """Position: ``partition`` keys ascending, then the leading bands in list order,
    then other labels ascending, then the null label."""
    order_table = band_order(size_bands, leading)
    joined = df.join(order_table, F.col(label) == F.col("__band_label"), "left")
    order = [
        *[F.asc_nulls_last(k) for k in partition],
        F.asc_nulls_last("__band_order"),
        F.asc_nulls_last(label),
    ]
    # Partition keys lead the order, so one overall window gives the same
    # positions as sorting by them; the rows here are a handful per year.
    positioned = add_position(joined, order, (), name)
    return positioned.drop("__band_label", "__band_order")
