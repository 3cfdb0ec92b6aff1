"""Cleaning steps from the harmonised table to the checked register.

Each step is a DataFrame-to-DataFrame function, usable with ``df.transform``.
The facts are never shuffled here: lookups are joined by broadcast and
codes are rewritten by column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.functions.codes import (
    COMMUNE_WIDTH,
    DEPARTMENT_WIDTH,
    REGION_WIDTH,
    SIZE_BAND_WIDTH,
    YEAR_OFFSET,
    pad_code,
    year_from_stem,
)
from regiscope.operators.lookups import CheckedLookup, join_lookup

REGISTER_COLUMNS = (
    "fichier",
    "REGION",
    "DEP",
    "COM",
    "APE",
    "TAILLE",
    "ARTISAN",
    "FREQ",
    "ANNEE",
    "REGION_OK",
    "NOM_REGION",
)


def normalise_codes(df: DataFrame, year_offset: int = YEAR_OFFSET) -> DataFrame:
    """Pad department, region, commune and size-band codes; derive ANNEE from the stem."""
    return df.withColumns(
        {
            "REGION": pad_code("REGION", REGION_WIDTH),
            "DEP": pad_code("DEP", DEPARTMENT_WIDTH),
            "COM": pad_code("COM", COMMUNE_WIDTH),
            "TAILLE": pad_code("TAILLE", SIZE_BAND_WIDTH),
            "ANNEE": year_from_stem("fichier", year_offset),
        }
    )


def recode_regions(df: DataFrame, crosswalk: CheckedLookup, with_crosswalk_name: bool = True) -> DataFrame:
    """Map REGION to the current code in REGION_OK, for every year.

    ``crosswalk`` is keyed by ``ancien_code`` and holds ``new_code`` (and
    ``nom`` when ``with_crosswalk_name``). A null REGION matches a null old
    code. A code without a mapping is kept as it is. With
    ``with_crosswalk_name`` the crosswalk's name of the new region is kept
    in NOM_REGION.
    """
    take = {"new_code": "__new_code"}
    if with_crosswalk_name:
        take["nom"] = "NOM_REGION"
    joined = join_lookup(df, crosswalk, "REGION", take, null_safe=True)
    return joined.withColumn("REGION_OK", F.coalesce(F.col("__new_code"), F.col("REGION"))).drop("__new_code")


def recode_unambiguous_regions(df: DataFrame, crosswalk: CheckedLookup) -> DataFrame:
    """``recode_regions`` with a tolerant crosswalk: REGION_OK is null where an old code has several new ones."""
    joined = join_lookup(df, crosswalk, "REGION", {"new_code": "REGION_OK", "undecided": "__undecided"}, null_safe=True)
    kept = F.when(F.col("__undecided"), F.lit(None)).otherwise(F.coalesce("REGION_OK", "REGION"))
    return joined.withColumn("REGION_OK", kept).drop("__undecided")


def attach_region_names(df: DataFrame, region_names: CheckedLookup) -> DataFrame:
    """Set NOM_REGION to the official name of REGION_OK, null for an unknown code."""
    base = df.drop("NOM_REGION") if "NOM_REGION" in df.columns else df
    return join_lookup(base, region_names, "REGION_OK", {"nom": "NOM_REGION"})


def attach_size_labels(df: DataFrame, size_bands: CheckedLookup) -> DataFrame:
    """Add EFFECTIF, the label of the TAILLE band; unknown bands and nulls get null."""
    return join_lookup(df, size_bands, "TAILLE", {"effectif": "EFFECTIF"})


def select_register(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Keep the register's eleven columns in order, plus any ``extra`` ones."""
    return df.select(*REGISTER_COLUMNS, *extra)


def extract_activity(df: DataFrame, activity: str) -> DataFrame:
    """Rows of one activity code, compared exactly (case matters)."""
    return df.where(F.col("APE") == F.lit(activity))
