"""Fold the yearly file layouts into one table of eight columns.

Layouts differ in column names (upper or lower case, REGION or REG or reg)
and in types (a weight stored as double or as bigint). Columns are resolved
by exact name on each input before the union: Spark compares names without
case, so a table that holds both ``DEP`` and ``dep`` is first given
positional names and each field is then picked by its exact original name.
Codes become text without any other change; padding is a separate step.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiscope.functions.codes import as_code, as_whole_number, file_stem

# Where each harmonised column comes from, in order of precedence: the first
# non-null value among the listed source columns present in a file.
REGION_SOURCES = ("REGION", "REG", "reg")
FIELD_SOURCES: dict[str, tuple[str, ...]] = {
    "DEP": ("DEP", "dep"),
    "COM": ("COM", "com"),
    "APE": ("APE", "ape"),
    "TAILLE": ("TAILLE", "taille"),
    "ARTISAN": ("ARTISAN", "artisan"),
}
WEIGHT_SOURCES = ("FREQ", "freq")

HARMONISED_COLUMNS = ("fichier", "REGION", "DEP", "COM", "APE", "TAILLE", "ARTISAN", "FREQ")

SOURCE_FILE = "source_file"
DELETED_FLAG = "record_deleted"


def _pick(
    index: dict[str, tuple[str, T.DataType]],
    names: Sequence[str],
    convert,
    empty_type: str,
) -> Column:
    cols = [convert(F.col(index[n][0]), index[n][1]) for n in names if n in index]
    if not cols:
        return F.lit(None).cast(empty_type)
    return cols[0] if len(cols) == 1 else F.coalesce(*cols)


def harmonise_layout(df: DataFrame, keep_source_file: bool = False) -> DataFrame:
    """One layout table to the eight harmonised columns, live records only.

    Records flagged deleted are dropped; the filter is an equality on the
    flag, which Spark pushes into the Parquet scan. With
    ``keep_source_file`` the full source path is kept as a ninth column for
    provenance and per-file checks.
    """
    fields = df.schema.fields
    positional = [f"_c{i}" for i in range(len(fields))]
    index = {f.name: (positional[i], f.dataType) for i, f in enumerate(fields)}
    renamed = df.toDF(*positional)
    if DELETED_FLAG in index:
        renamed = renamed.where(F.col(index[DELETED_FLAG][0]) == F.lit(False))
    if SOURCE_FILE not in index:
        raise ValueError(f"layout table has no {SOURCE_FILE!r} column: {df.columns}")
    source = F.col(index[SOURCE_FILE][0])
    cols = [
        file_stem(source).alias("fichier"),
        _pick(index, REGION_SOURCES, as_code, "string").alias("REGION"),
    ]
    cols += [_pick(index, names, as_code, "string").alias(out) for out, names in FIELD_SOURCES.items()]
    cols.append(_pick(index, WEIGHT_SOURCES, as_whole_number, "bigint").alias("FREQ"))
    if keep_source_file:
        cols.append(source.alias(SOURCE_FILE))
    return renamed.select(*cols)


def harmonise_layouts(layouts: Iterable[DataFrame], keep_source_file: bool = False) -> DataFrame:
    """Stack any number of layout tables into one harmonised table, repeats kept."""
    parts = [harmonise_layout(df, keep_source_file) for df in layouts]
    if not parts:
        raise ValueError("no layout table given")
    return reduce(DataFrame.unionByName, parts)
