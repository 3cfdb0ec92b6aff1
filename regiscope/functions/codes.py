"""Column expressions for the register's codes and file names.

Every function maps Columns to a Column, so the work stays inside Spark's
generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Widths that codes are left-padded to with '0'.
REGION_WIDTH = 2
DEPARTMENT_WIDTH = 2
COMMUNE_WIDTH = 5
SIZE_BAND_WIDTH = 2

# A file stem is a fixed ten-character prefix followed by the year, so the
# year starts at this 1-based character position.
YEAR_OFFSET = 11


def pad_code(col: Column | str, width: int) -> Column:
    """Left-pad a text code with '0' up to ``width`` characters.

    A value that is already ``width`` characters or longer is returned as
    it is ('971' stays '971' for width 2), so padding never merges codes.
    Null stays null, and padding twice equals padding once.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def file_name(path: Column | str) -> Column:
    """The last segment of a '/'-separated path."""
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def file_stem(path: Column | str, extension: str = ".dbf") -> Column:
    """The file name of ``path`` without a final ``extension`` (exact case)."""
    name = file_name(path)
    return F.when(name.endswith(extension), F.left(name, F.length(name) - len(extension))).otherwise(name)


def year_from_stem(stem: Column | str, offset: int = YEAR_OFFSET) -> Column:
    """The stem from its ``offset``-th character on ('estab_rep_2017' gives '2017')."""
    c = F.col(stem) if isinstance(stem, str) else stem
    return F.substr(c, F.lit(offset))


def as_code(col: Column, source_type: T.DataType) -> Column:
    """Turn a code column of any source type into text without reformatting it.

    Integral numbers print without a decimal part; a fractional type goes
    through a whole number first so that 1.0 becomes '1', not '1.0'.
    """
    if isinstance(source_type, T.StringType):
        return col
    if isinstance(source_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return col.try_cast("long").cast("string")
    return col.cast("string")


def as_whole_number(col: Column, source_type: T.DataType) -> Column:
    """Turn a weight of any source type into a bigint, truncating decimals.

    Text goes through double first so that '3.0' gives 3; text that is not
    a number becomes null, as does a null.
    """
    if isinstance(source_type, T.StringType):
        return col.try_cast("double").try_cast("long")
    if isinstance(source_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return col.cast("long")
    return col.try_cast("long")
