"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "estab_layout_a",
    "estab_layout_b",
    "estab_layout_c",
    "register_files",
    "region_crosswalk",
    "dep_population",
    "region_names",
    "size_bands",
    "region_population",
)


def data_dir(scale: str) -> str:
    """The folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def canonical_rows(rows) -> list[tuple]:
    """Rows as sorted tuples with nulls normalised, for order-free comparison."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, canonical_rows([tuple(r) for r in df.collect()])


def oracle_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = duckdb_rows(folder, sql)
    rows = [tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NA or v is pd.NaT else v for v in r)
            for r in pdf.astype(object).itertuples(index=False, name=None)]
    return list(pdf.columns), canonical_rows(rows)
