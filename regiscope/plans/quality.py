"""Checks a caller can assert on: missing keys, row balance, lookup keys, files.

Each check returns a table rather than printing or raising, so a pipeline
can fail on it, log it or store it. All checks run as aggregations: no
record is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiscope.functions.codes import REGION_WIDTH, file_stem, pad_code
from regiscope.operators import layouts as layout_ops
from regiscope.plans.register import HARMONISED_CTE, REGISTER_CTES, register_with_lookups
from regiscope.session import work_dir
from regiscope.sources import sinks
from regiscope.sources.tables import RegisterSources, read_table


def audit_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonised rows whose region is missing in every region column."""
    harmonised = layout_ops.harmonise_layouts(RegisterSources.from_folder(spark, folder).layouts)
    return harmonised.where(F.col("REGION").isNull())


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: live and deleted input records, register rows, rows without region, balance.

    Input and output rows are tagged and counted in one aggregation over
    their union, so both sides are read in a single job.
    """
    sources = RegisterSources.from_folder(spark, folder)
    reg, _ = register_with_lookups(spark, folder)
    inputs = reduce(
        DataFrame.unionByName,
        [
            df.select(F.lit(True).alias("is_input"), F.col("record_deleted"), F.lit(False).alias("no_region"))
            for df in sources.layouts
        ],
    )
    outputs = reg.select(
        F.lit(False).alias("is_input"), F.lit(False).alias("record_deleted"), F.col("REGION").isNull().alias("no_region")
    )
    counts = inputs.unionByName(outputs).agg(
        F.count_if(F.col("is_input") & ~F.col("record_deleted")).cast("long").alias("rows_in"),
        F.count_if(F.col("is_input") & F.col("record_deleted")).cast("long").alias("deleted"),
        F.count_if(~F.col("is_input")).cast("long").alias("rows_out"),
        F.count_if(~F.col("is_input") & F.col("no_region")).cast("long").alias("rows_no_region"),
    )
    return counts.withColumn("balanced", F.col("rows_in") == F.col("rows_out"))


def _lookup_key_report(name: str, df: DataFrame, key: str) -> DataFrame:
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct_rows.groupBy(key).agg(F.sum("n").alias("rows_k"), F.count(F.lit(1)).alias("distinct_k"))
    return per_key.agg(
        F.lit(name).alias("lookup"),
        F.coalesce(F.sum("rows_k"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum("distinct_k"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.count_if(F.col("distinct_k") > 1).cast("long").alias("repeated_keys"),
    ).withColumn("usable", F.col("repeated_keys") == 0)


def check_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per lookup: rows, rows left without repeats, keys that keep two rows, usable or not."""
    xw = read_table(spark, folder, "region_crosswalk").select(
        pad_code("anciens_code", REGION_WIDTH).alias("anciens_code"),
        pad_code("nouveau_code", REGION_WIDTH).alias("nouveau_code"),
        F.col("nouveau_nom"),
    )
    parts = [
        ("region_crosswalk", xw, "anciens_code"),
        ("dep_population", read_table(spark, folder, "dep_population"), "code_departement"),
        ("region_names", read_table(spark, folder, "region_names"), "code"),
        ("size_bands", read_table(spark, folder, "size_bands"), "taille"),
        ("region_population", read_table(spark, folder, "region_population"), "code_reg"),
    ]
    return reduce(DataFrame.unionByName, [_lookup_key_report(*p) for p in parts])


def region_code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per current region code of the register: rows, and whether it has a name and a population."""
    reg, _ = register_with_lookups(spark, folder)
    counts = reg.groupBy("REGION_OK").agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    names = read_table(spark, folder, "region_names").select(F.col("code").alias("__named")).distinct()
    pops = read_table(spark, folder, "region_population").select(F.col("code_reg").alias("__pop")).distinct()
    joined = counts.join(names, F.col("REGION_OK") == F.col("__named"), "left").join(
        pops, F.col("REGION_OK") == F.col("__pop"), "left"
    )
    return joined.select(
        "REGION_OK",
        "n_rows",
        F.col("__named").isNotNull().alias("has_name"),
        F.col("__pop").isNotNull().alias("has_population"),
    )


def is_data_file(file_name: Column | str, extension: str = ".dbf") -> Column:
    """True for a data file name: ends with ``extension``, case included."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return c.endswith(F.lit(extension))


def data_files(listing: DataFrame) -> DataFrame:
    """Data files of a landing-folder listing (path, file_name, ...) with their stem ``fichier``."""
    return listing.where(is_data_file("file_name")).withColumn("fichier", file_stem(F.col("file_name")))


def list_register_files(spark: SparkSession, folder: str) -> DataFrame:
    """The data files of the landing folder, each named by its stem; stems may repeat."""
    return data_files(read_table(spark, folder, "register_files")).select("path", "fichier")


def layout_of(fields: Column | str) -> Column:
    """'A', 'B' or 'C' from a file's field names (by its region column), else null."""
    c = F.col(fields) if isinstance(fields, str) else fields
    return (
        F.when(F.array_contains(c, "REGION"), "A")
        .when(F.array_contains(c, "REG"), "B")
        .when(F.array_contains(c, "reg"), "C")
    )


def validate_register_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per landed data file: its layout, header record count, decoded and deleted records.

    ``matches`` is true when the header's count equals the decoded records,
    deleted ones included. A truncated file shows fewer decoded records than
    its header announces. The files that don't match are also written as CSV, to
    ``mismatched_files`` under ``out_dir``.
    """
    files = data_files(read_table(spark, folder, "register_files"))
    sources = RegisterSources.from_folder(spark, folder)
    stacked = reduce(
        DataFrame.unionByName, [df.select("source_file", "record_deleted") for df in sources.layouts]
    )
    decoded = stacked.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("long").alias("decoded_records"),
        F.count_if(F.col("record_deleted")).cast("long").alias("deleted_records"),
    )
    joined = files.join(decoded, files["path"] == decoded["source_file"], "left")
    report = joined.select(
        "path",
        "fichier",
        layout_of("layout_fields").alias("layout"),
        F.col("n_records").alias("header_records"),
        F.coalesce("decoded_records", F.lit(0)).cast("long").alias("decoded_records"),
        F.coalesce("deleted_records", F.lit(0)).cast("long").alias("deleted_records"),
        F.coalesce(F.col("n_records") == F.coalesce("decoded_records", F.lit(0)), F.lit(False)).alias("matches"),
    )
    done = sinks.materialise(report)
    out = out_dir or work_dir(spark, "file-validation")
    sinks.write_report_csv(mismatched_files(done), sinks.attempt_path(spark, f"{out}/mismatched_files"), order=["path"])
    return done


def mismatched_files(report: DataFrame) -> DataFrame:
    """Rows of a ``validate_register_files`` report whose counts disagree."""
    return report.where(~F.col("matches"))


# SQL statements of the same results, for checking against an independent
# engine (views named after the tables).

AUDIT_MISSING_KEYS_SQL = (
    f"WITH {HARMONISED_CTE}\n"
    "SELECT fichier, REGION, DEP, COM, APE, TAILLE, ARTISAN, FREQ FROM harmonised WHERE REGION IS NULL"
)

RECONCILE_ROW_COUNTS_SQL = f"""{REGISTER_CTES},
i AS (SELECT record_deleted FROM estab_layout_a UNION ALL SELECT record_deleted FROM estab_layout_b
      UNION ALL SELECT record_deleted FROM estab_layout_c),
a AS (SELECT count(*) FILTER (WHERE NOT record_deleted) AS rows_in, count(*) FILTER (WHERE record_deleted) AS deleted
      FROM i),
b AS (SELECT count(*) AS rows_out, count(*) FILTER (WHERE REGION IS NULL) AS rows_no_region FROM register)
SELECT a.rows_in, a.deleted, b.rows_out, b.rows_no_region, a.rows_in = b.rows_out AS balanced FROM a, b"""


def _lookup_check_sql(name: str, source: str, key: str) -> str:
    return f"""SELECT '{name}' AS lookup, (SELECT count(*) FROM {source}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {source})) AS distinct_rows,
       (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {source}) GROUP BY {key}
                              HAVING count(*) > 1)) AS repeated_keys"""


_XW_PADDED = (
    "(SELECT CASE WHEN length(anciens_code) < 2 THEN lpad(anciens_code, 2, '0') ELSE anciens_code END AS anciens_code, "
    "CASE WHEN length(nouveau_code) < 2 THEN lpad(nouveau_code, 2, '0') ELSE nouveau_code END AS nouveau_code, "
    "nouveau_nom FROM region_crosswalk)"
)

CHECK_LOOKUP_KEYS_SQL = "SELECT *, repeated_keys = 0 AS usable FROM (\n" + "\nUNION ALL\n".join(
    [
        _lookup_check_sql("region_crosswalk", _XW_PADDED, "anciens_code"),
        _lookup_check_sql("dep_population", "dep_population", "code_departement"),
        _lookup_check_sql("region_names", "region_names", "code"),
        _lookup_check_sql("size_bands", "size_bands", "taille"),
        _lookup_check_sql("region_population", "region_population", "code_reg"),
    ]
) + "\n)"

REGION_CODE_COVERAGE_SQL = f"""{REGISTER_CTES}
SELECT REGION_OK, count(*) AS n_rows,
       coalesce(REGION_OK IN (SELECT code FROM region_names), false) AS has_name,
       coalesce(REGION_OK IN (SELECT code_reg FROM region_population), false) AS has_population
FROM register GROUP BY REGION_OK"""

LIST_REGISTER_FILES_SQL = (
    "SELECT path, regexp_replace(file_name, '\\.dbf$', '') AS fichier FROM register_files "
    "WHERE file_name LIKE '%.dbf'"
)

VALIDATE_REGISTER_FILES_SQL = """WITH d AS (
  SELECT source_file, count(*) AS n, count(*) FILTER (WHERE record_deleted) AS del FROM (
    SELECT source_file, record_deleted FROM estab_layout_a UNION ALL
    SELECT source_file, record_deleted FROM estab_layout_b UNION ALL
    SELECT source_file, record_deleted FROM estab_layout_c) GROUP BY source_file)
SELECT f.path, regexp_replace(f.file_name, '\\.dbf$', '') AS fichier,
       CASE WHEN list_contains(f.layout_fields, 'REGION') THEN 'A' WHEN list_contains(f.layout_fields, 'REG') THEN 'B'
            WHEN list_contains(f.layout_fields, 'reg') THEN 'C' END AS layout,
       f.n_records AS header_records, coalesce(d.n, 0) AS decoded_records, coalesce(d.del, 0) AS deleted_records,
       coalesce(f.n_records = coalesce(d.n, 0), false) AS matches
FROM register_files f LEFT JOIN d ON d.source_file = f.path WHERE f.file_name LIKE '%.dbf'"""
