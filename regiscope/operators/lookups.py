"""Small reference tables: cleaning, key checks and joins.

A lookup is joined to every fact row, so it must never multiply rows: each
lookup is deduplicated on whole rows and then grouped by its key. A key that
still holds two rows makes the job fail with an error naming the key; the
check is part of the query plan, evaluated where the lookup is read, so it
costs no separate job.

Joins leave the strategy to Spark: a lookup whose estimated size is below
``spark.sql.autoBroadcastJoinThreshold`` is broadcast to every task, so the
fact rows are never shuffled; a larger one is joined by sort-merge, and
adaptive execution re-plans with the sizes measured at run time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiscope.functions.codes import REGION_WIDTH, pad_code


@dataclass(frozen=True)
class CheckedLookup:
    """A deduplicated lookup, one row per key, that fails when read if a key repeats."""

    name: str
    frame: DataFrame
    key: str


def checked_lookup(name: str, df: DataFrame, key: str) -> CheckedLookup:
    """``df`` without repeated rows, grouped by ``key`` (null is a key of its own).

    A key that kept two distinct rows raises an error wherever the lookup is
    read, also by jobs that use none of its other columns.
    """
    others = [c for c in df.columns if c != key]
    deduped = df.distinct()
    if not others:
        return CheckedLookup(name, deduped, key)
    rows = F.count(F.lit(1))
    message = F.concat(
        F.lit(f"lookup {name!r}: key {key!r} maps to several rows for "),
        F.coalesce(F.col(key).cast("string"), F.lit("null")),
    )
    grouped = deduped.groupBy(key).agg(rows.alias("__rows"), *(F.first(c).alias(c) for c in others))
    unique = F.when(F.col("__rows") > 1, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return CheckedLookup(name, grouped.where(unique).drop("__rows"), key)


def check_lookups(lookups: Sequence[tuple[str, DataFrame, str]]) -> dict[str, CheckedLookup]:
    """``checked_lookup`` for each ``(name, frame, key)``, by name."""
    return {name: checked_lookup(name, df, key) for name, df, key in lookups}


def crosswalk_codes(crosswalk: DataFrame) -> DataFrame:
    """Old-to-new region codes of the delivered crosswalk, padded, one row per pair."""
    return crosswalk.select(
        pad_code("anciens_code", REGION_WIDTH).alias("ancien_code"),
        pad_code("nouveau_code", REGION_WIDTH).alias("new_code"),
    )


def crosswalk_with_names(crosswalk: DataFrame) -> DataFrame:
    """Crosswalk as (ancien_code, new_code, nom): padded codes and the new region's name."""
    return crosswalk.select(
        pad_code("anciens_code", REGION_WIDTH).alias("ancien_code"),
        pad_code("nouveau_code", REGION_WIDTH).alias("new_code"),
        F.col("nouveau_nom").alias("nom"),
    )


def prepare_crosswalk(crosswalk: DataFrame) -> DataFrame:
    """Clean old-to-new region lookup: padded, deduplicated, one row per old code.

    Lines that differ only in the old region's name collapse; reading an
    old code that still has two rows raises an error.
    """
    return checked_lookup("region_crosswalk", crosswalk_with_names(crosswalk), "ancien_code").frame


def tolerant_crosswalk(crosswalk: DataFrame) -> CheckedLookup:
    """Old-to-new region codes in which an old code may have several new ones: ``new_code`` is then null and ``undecided`` true."""
    codes = crosswalk_codes(crosswalk).distinct().groupBy("ancien_code")
    several = F.count(F.lit(1)) > 1
    return CheckedLookup("crosswalk_codes", codes.agg(F.when(~several, F.first("new_code")).alias("new_code"), several.alias("undecided")), "ancien_code")


def join_lookup(
    facts: DataFrame,
    lookup: CheckedLookup,
    fact_key: str | Column,
    take: dict[str, str],
    null_safe: bool = False,
) -> DataFrame:
    """Left-join ``facts`` to a checked lookup and add the columns of ``take``.

    ``take`` maps lookup column names to output names. Lookup columns are
    given private names before the join, so they never clash with fact
    columns that differ only by case (``taille`` and ``TAILLE``). A fact row
    without a match gets nulls; no row is added or lost, as keys are unique.
    With ``null_safe`` a null fact key matches a null lookup key.
    """
    prefix = f"__{lookup.name}_"
    renamed = lookup.frame.select(
        F.col(lookup.key).alias(prefix + "key"), *[F.col(c).alias(prefix + c) for c in take]
    )
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    rk = renamed[prefix + "key"]
    cond = fk.eqNullSafe(rk) if null_safe else fk == rk
    joined = facts.join(renamed, cond, "left")
    return joined.select(
        *[F.col(c) for c in facts.columns],
        *[F.col(prefix + c).alias(out) for c, out in take.items()],
    )
