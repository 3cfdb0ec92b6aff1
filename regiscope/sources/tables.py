"""Explicit schemas and readers for the decoded register tables and lookups.

The yearly establishment records arrive in three column layouts. Each is
read with its own explicit schema: codes are never type-inferred, so a
department '01' can never turn into the number 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

# Layout A: files of 2013 and 2014, upper-case names, region column REGION.
LAYOUT_A_SCHEMA = T.StructType(
    [
        T.StructField("source_file", S),
        T.StructField("REGION", S),
        T.StructField("DEP", S),
        T.StructField("COM", S),
        T.StructField("APE", S),
        T.StructField("TAILLE", S),
        T.StructField("ARTISAN", S),
        T.StructField("FREQ", T.DoubleType()),
        T.StructField("LIBAPE", S),
        T.StructField("record_deleted", T.BooleanType()),
    ]
)

# Layout B: files of 2015, region column REG and an employment-zone column.
LAYOUT_B_SCHEMA = T.StructType(
    [
        T.StructField("source_file", S),
        T.StructField("REG", S),
        T.StructField("DEP", S),
        T.StructField("COM", S),
        T.StructField("APE", S),
        T.StructField("TAILLE", S),
        T.StructField("ARTISAN", S),
        T.StructField("FREQ", T.DoubleType()),
        T.StructField("ZEMPLOI", S),
        T.StructField("record_deleted", T.BooleanType()),
    ]
)

# Layout C: files of 2016 and 2017, lower-case names, padded codes, integral weight.
LAYOUT_C_SCHEMA = T.StructType(
    [
        T.StructField("source_file", S),
        T.StructField("reg", S),
        T.StructField("dep", S),
        T.StructField("com", S),
        T.StructField("ape", S),
        T.StructField("taille", S),
        T.StructField("artisan", S),
        T.StructField("freq", T.LongType()),
        T.StructField("zemploi", S),
        T.StructField("record_deleted", T.BooleanType()),
    ]
)

CROSSWALK_SCHEMA = T.StructType(
    [
        T.StructField("anciens_code", S),
        T.StructField("anciens_nom", S),
        T.StructField("nouveau_code", S),
        T.StructField("nouveau_nom", S),
    ]
)

DEP_POPULATION_SCHEMA = T.StructType(
    [
        T.StructField("code_departement", S),
        T.StructField("nom_departement", S),
        T.StructField("population_municipale", T.LongType()),
    ]
)

REGION_NAMES_SCHEMA = T.StructType([T.StructField("code", S), T.StructField("nom", S)])

SIZE_BANDS_SCHEMA = T.StructType([T.StructField("taille", S), T.StructField("effectif", S)])

REGION_POPULATION_SCHEMA = T.StructType(
    [
        T.StructField("code_reg", S),
        T.StructField("nom_reg", S),
        T.StructField("pop_reg", T.LongType()),
    ]
)

REGISTER_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", S),
        T.StructField("file_name", S),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("layout_fields", T.ArrayType(S)),
        T.StructField("n_records", T.LongType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "estab_layout_a": LAYOUT_A_SCHEMA,
    "estab_layout_b": LAYOUT_B_SCHEMA,
    "estab_layout_c": LAYOUT_C_SCHEMA,
    "region_crosswalk": CROSSWALK_SCHEMA,
    "dep_population": DEP_POPULATION_SCHEMA,
    "region_names": REGION_NAMES_SCHEMA,
    "size_bands": SIZE_BANDS_SCHEMA,
    "region_population": REGION_POPULATION_SCHEMA,
    "register_files": REGISTER_FILES_SCHEMA,
}

LAYOUT_TABLES = ("estab_layout_a", "estab_layout_b", "estab_layout_c")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the register's Parquet tables from ``folder`` with its explicit schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class RegisterSources:
    """The raw inputs of one register build: the three layouts and the lookups."""

    layouts: tuple[DataFrame, ...]
    crosswalk: DataFrame
    region_names: DataFrame
    size_bands: DataFrame
    dep_population: DataFrame
    region_population: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, layouts: bool = True) -> RegisterSources:
        """Tables of ``folder``; with ``layouts=False`` only the lookups are read."""
        return cls(
            layouts=tuple(read_table(spark, folder, t) for t in LAYOUT_TABLES) if layouts else (),
            crosswalk=read_table(spark, folder, "region_crosswalk"),
            region_names=read_table(spark, folder, "region_names"),
            size_bands=read_table(spark, folder, "size_bands"),
            dep_population=read_table(spark, folder, "dep_population"),
            region_population=read_table(spark, folder, "region_population"),
        )
