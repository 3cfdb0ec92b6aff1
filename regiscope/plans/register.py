"""Jobs that turn the yearly layout tables into the checked register.

The register has one row per live record of every layout table, with padded
codes, the year, the current region code and the official region name. It
is built lazily: every analysis composes on it, so Spark pushes the
activity filter down to the Parquet scans of the three layout tables, and
only the columns used are read. A year is passed on as a filter on the
files' names, as it is not a column of the tables. Lookups lose repeated
rows and fail the job if a key still repeats; being small, they are
broadcast, so the fact rows are never shuffled while cleaning.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiscope.operators import layouts as layout_ops
from regiscope.operators import lookups as lookup_ops
from regiscope.operators import register as register_ops
from regiscope.operators.lookups import CheckedLookup
from regiscope.session import work_dir
from regiscope.sources import dbf, sinks
from regiscope.sources.tables import RegisterSources

BREWERIES = "1105Z"
BRITTANY = "53"

S = T.StringType()
REGISTER_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "FREQ" else S) for c in register_ops.REGISTER_COLUMNS]
)
REGISTER_WITH_SOURCE_SCHEMA = T.StructType([*REGISTER_SCHEMA.fields, T.StructField("source_file", S)])


def lookup_definitions(sources: RegisterSources) -> dict[str, tuple[DataFrame, str]]:
    """Each lookup as the columns the jobs use and its key column."""
    return {
        "crosswalk_codes": (lookup_ops.crosswalk_codes(sources.crosswalk), "ancien_code"),
        "crosswalk": (lookup_ops.crosswalk_with_names(sources.crosswalk), "ancien_code"),
        "region_names": (sources.region_names.select("code", "nom"), "code"),
        "size_bands": (sources.size_bands.select("taille", "effectif"), "taille"),
        "dep_population": (
            sources.dep_population.select("code_departement", "population_municipale"),
            "code_departement",
        ),
        "region_population": (sources.region_population.select("code_reg", "nom_reg", "pop_reg"), "code_reg"),
    }


def checked_lookups(sources: RegisterSources, names: Sequence[str]) -> dict[str, CheckedLookup]:
    """The named lookups, deduplicated and key-checked (see ``checked_lookup``)."""
    defs = lookup_definitions(sources)
    return lookup_ops.check_lookups([(n, *defs[n]) for n in names])


def clean_register(
    sources: RegisterSources, lookups: dict[str, CheckedLookup], keep_source_file: bool = False
) -> DataFrame:
    """The register from raw layouts and checked ``crosswalk_codes`` and ``region_names``."""
    extra = ("source_file",) if keep_source_file else ()
    facts = layout_ops.harmonise_layouts(sources.layouts, keep_source_file)
    facts = register_ops.normalise_codes(facts)
    facts = register_ops.recode_regions(facts, lookups["crosswalk_codes"], with_crosswalk_name=False)
    facts = register_ops.attach_region_names(facts, lookups["region_names"])
    return register_ops.select_register(facts, extra)


def files_of_years(layout: DataFrame, *years: str) -> DataFrame:
    """Records of files whose name ends with one of ``years``, which all records of those years have."""
    path = F.col("source_file")
    return layout.where(reduce(or_, (path.endswith(f"{year}.dbf") | path.endswith(year) for year in years)))


def register_with_lookups(
    spark: SparkSession,
    folder: str,
    more_lookups: Sequence[str] = (),
    keep_source_file: bool = False,
    year: str | None = None,
) -> tuple[DataFrame, dict[str, CheckedLookup]]:
    """The lazily built register of ``folder`` and the checked lookups it used.

    With ``year``, only files that can hold records of that year are read.
    """
    sources = RegisterSources.from_folder(spark, folder)
    if year is not None:
        sources = dataclasses.replace(sources, layouts=tuple(files_of_years(df, year) for df in sources.layouts))
    lookups = checked_lookups(sources, ["crosswalk_codes", "region_names", *more_lookups])
    return clean_register(sources, lookups, keep_source_file), lookups


def register(spark: SparkSession, folder: str) -> DataFrame:
    """The checked register of the tables in ``folder``, built lazily."""
    return register_with_lookups(spark, folder)[0]


def sector(spark: SparkSession, folder: str, activity: str = BREWERIES) -> DataFrame:
    """Register rows of one activity code (exact match)."""
    return register_ops.extract_activity(register(spark, folder), activity)


# Jobs, one per preparation step.


def harmonise_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """The three layouts folded into eight columns, codes unchanged, live records only."""
    return layout_ops.harmonise_layouts(RegisterSources.from_folder(spark, folder).layouts)


def normalise_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Harmonised rows with padded codes and the year taken from the file stem."""
    return register_ops.normalise_codes(harmonise_layouts(spark, folder))


def prepare_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered crosswalk as a clean (ancien_code, new_code, nom) lookup."""
    return lookup_ops.prepare_crosswalk(RegisterSources.from_folder(spark, folder).crosswalk)


def recode_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised rows with REGION_OK and the crosswalk's region name."""
    sources = RegisterSources.from_folder(spark, folder)
    lookups = checked_lookups(sources, ["crosswalk"])
    facts = register_ops.normalise_codes(layout_ops.harmonise_layouts(sources.layouts))
    return register_ops.recode_regions(facts, lookups["crosswalk"]).select(*register_ops.REGISTER_COLUMNS)


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Recoded rows with the official region name and the size-band label."""
    sources = RegisterSources.from_folder(spark, folder)
    lookups = checked_lookups(sources, ["crosswalk", "region_names", "size_bands"])
    facts = register_ops.normalise_codes(layout_ops.harmonise_layouts(sources.layouts))
    facts = register_ops.recode_regions(facts, lookups["crosswalk"])
    facts = register_ops.attach_region_names(facts, lookups["region_names"])
    facts = register_ops.attach_size_labels(facts, lookups["size_bands"])
    return facts.select(*register_ops.REGISTER_COLUMNS, "EFFECTIF")


def per_file_reconciliation(layouts: Sequence[DataFrame], register_rows: DataFrame) -> DataFrame:
    """Per source file: records in, deleted records, register rows out, and whether they agree.

    ``register_rows`` must carry ``source_file``. Both sides are reduced to
    one row per file before they are joined.
    """
    inputs = [df.select(F.col("source_file"), F.col("record_deleted")) for df in layouts]
    stacked = inputs[0]
    for more in inputs[1:]:
        stacked = stacked.unionByName(more)
    counted_in = stacked.groupBy("source_file").agg(
        F.count_if(~F.col("record_deleted")).cast("long").alias("rows_in"),
        F.count_if(F.col("record_deleted")).cast("long").alias("deleted"),
    )
    counted_out = register_rows.groupBy("source_file").agg(F.count(F.lit(1)).cast("long").alias("rows_out"))
    joined = counted_in.join(counted_out, "source_file", "full")
    return joined.select(
        "source_file",
        F.coalesce("rows_in", F.lit(0)).alias("rows_in"),
        F.coalesce("deleted", F.lit(0)).alias("deleted"),
        F.coalesce("rows_out", F.lit(0)).alias("rows_out"),
    ).withColumn("balanced", F.col("rows_in") == F.col("rows_out"))


def build_clean_register(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build the register once and write everything a later run needs.

    Writes under ``out_dir`` (a new folder under the session's work folder
    when not given):

    - ``snapshot/``: the register as Parquet partitioned by ANNEE, with each
      row's ``source_file`` for provenance;
    - ``register_csv/``: the register's eleven columns as ';'-separated CSV, in
      gzip files, as plain ones take several times the room of all other outputs;
    - ``missing_region/``: the rows whose region is missing in every column;
    - ``file_reconciliation/``: records in, deleted and out per source file.

    Returns the register read back from the snapshot, so later actions reuse
    the written rows instead of recomputing them.

    Run again with the same ``out_dir`` after a stop, it keeps every output
    that was finished and writes only the others (next to what an unfinished
    write left, see ``attempt_path``). A folder with the outputs of other
    tables is refused. Outputs that do not
    depend on each other are written by concurrent jobs: the snapshot with
    the audit, then the CSV with the reconciliation.
    """
    out = out_dir or work_dir(spark, "register")
    sinks.claim_folder(spark, out, {"tables": folder.rstrip("/")})
    snapshot_path, missing_path, csv_path, files_path = (
        sinks.attempt_path(spark, f"{out}/{name}")
        for name in ("snapshot", "missing_region", "register_csv", "file_reconciliation")
    )
    sources = RegisterSources.from_folder(spark, folder)
    lookups = checked_lookups(sources, ["crosswalk_codes", "region_names"])

    def snapshot():
        sinks.write_snapshot(clean_register(sources, lookups, keep_source_file=True), snapshot_path)

    def audit():
        missing = layout_ops.harmonise_layouts(sources.layouts).where(F.col("REGION").isNull())
        missing.write.parquet(missing_path)

    _write_missing(spark, {snapshot_path: snapshot, missing_path: audit})
    snap = _read_snapshot(spark, snapshot_path)
    registered = snap.select(*register_ops.REGISTER_COLUMNS)
    _write_missing(
        spark,
        {
            csv_path: lambda: sinks.write_csv(registered, csv_path, sep=";", compression="gzip"),
            files_path: lambda: per_file_reconciliation(sources.layouts, snap).write.parquet(files_path),
        },
    )
    return registered


def _write_missing(spark: SparkSession, writes: dict[str, Callable[[], None]]) -> None:
    """Run the writes whose output path holds no finished write yet, as concurrent jobs."""
    todo = [write for path, write in writes.items() if not sinks.is_complete(spark, path)]
    with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
        for done in [pool.submit(write) for write in todo]:
            done.result()


def _read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The register with each row's source file. Filters on ANNEE choose the folders that are read."""
    rows = sinks.read_snapshot(spark, path, REGISTER_WITH_SOURCE_SCHEMA)
    # An empty year comes back as null from a partitioned table; only records without a file name have none.
    unnamed = rows.where("ANNEE IS NULL").withColumn("ANNEE", F.when(F.col("fichier").isNotNull(), ""))
    return rows.where("ANNEE IS NOT NULL").unionByName(unnamed)


def write_register_snapshot(spark: SparkSession, folder: str, path: str) -> None:
    """Write the register of ``folder`` once as a Parquet snapshot partitioned by ANNEE."""
    built, _ = register_with_lookups(spark, folder, keep_source_file=True)
    sinks.write_snapshot(built, path)


def read_register_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The register read back from its snapshot with an explicit schema."""
    return _read_snapshot(spark, path).select(*register_ops.REGISTER_COLUMNS)


def resume_from_snapshot(spark: SparkSession, folder: str, snapshot_path: str | None = None) -> DataFrame:
    """Restart from the register's snapshot instead of rebuilding it from the raw files.

    When ``snapshot_path`` holds no finished snapshot yet, it is written
    once from the tables of ``folder``; the register is then read back.
    """
    path = sinks.attempt_path(spark, snapshot_path or work_dir(spark, "snapshot"))
    if not sinks.is_complete(spark, path):
        write_register_snapshot(spark, folder, path)
    return read_register_snapshot(spark, path)


def snapshot_by_activity(
    spark: SparkSession, folder: str, activity: str = BREWERIES, snapshot_path: str | None = None
) -> DataFrame:
    """The register rows of one activity, read from a snapshot in which activities lie together.

    The snapshot is written once, if ``snapshot_path`` holds none yet. It suits
    studies of single activities over all years: Parquet's statistics name the
    few files and row groups that hold an activity.
    """
    path = sinks.attempt_path(spark, snapshot_path or work_dir(spark, "by-activity"))
    if not sinks.is_complete(spark, path):
        sinks.write_sorted(register(spark, folder), path, ["APE", "ANNEE", "COM"])
    return register_ops.extract_activity(spark.read.schema(REGISTER_SCHEMA).parquet(path), activity)


def extract_sector(
    spark: SparkSession, folder: str, activity: str = BREWERIES, out_dir: str | None = None
) -> DataFrame:
    """All register rows of one activity, written as ';'-separated CSV and as Parquet.

    The Parquet copy is what later analyses of the sector read; the rows
    returned are read back from it.
    """
    out = out_dir or work_dir(spark, f"extract-{activity}")
    rows = sector(spark, folder, activity)
    rows.write.parquet(f"{out}/extract")
    kept = spark.read.schema(REGISTER_SCHEMA).parquet(f"{out}/extract")
    sinks.write_csv(kept, f"{out}/extract_csv", sep=";")
    return kept


def extract_sector_in_region(
    spark: SparkSession,
    folder: str,
    activity: str = BREWERIES,
    region: str = BRITTANY,
    out_dir: str | None = None,
) -> DataFrame:
    """Register rows of one activity in one current region, written as ';'-separated CSV."""
    out = out_dir or work_dir(spark, f"extract-{activity}-{region}")
    rows = sector(spark, folder, activity).where(F.col("REGION_OK") == F.lit(region))
    rows.write.parquet(f"{out}/extract")
    kept = spark.read.schema(REGISTER_SCHEMA).parquet(f"{out}/extract")
    sinks.write_csv(kept, f"{out}/extract_csv", sep=";")
    return kept


def register_from_dbf(
    spark: SparkSession,
    dbf_paths: Sequence[str],
    lookup_folder: str,
    encoding: str = dbf.DEFAULT_ENCODING,
    records_per_partition: int = dbf.DEFAULT_RECORDS_PER_PARTITION,
) -> DataFrame:
    """The register built straight from dBase files of any mix of layouts.

    Files are grouped by their field list; each group is read in one
    distributed scan (deleted records skipped, each row tagged with its
    path), and the groups are then folded and cleaned like the decoded
    tables. Lookups are read from ``lookup_folder``.
    """
    groups = dbf.group_by_layout(dbf_paths)
    if not groups:
        raise ValueError("no dBase file given")
    scans = tuple(
        dbf.read_dbf(spark, paths, encoding, records_per_partition, with_path=True) for paths in groups.values()
    )
    sources = dataclasses.replace(RegisterSources.from_folder(spark, lookup_folder, layouts=False), layouts=scans)
    lookups = checked_lookups(sources, ["crosswalk_codes", "region_names"])
    return clean_register(sources, lookups)


# SQL statements of the same results, for checking the jobs against an
# independent engine. They read the tables as views named after them.


def _pad_sql(expr: str, width: int) -> str:
    return f"CASE WHEN length({expr}) < {width} THEN lpad({expr}, {width}, '0') ELSE {expr} END"


_STEM_SQL = "regexp_replace(regexp_replace(source_file, '^.*/', ''), '\\.dbf$', '')"

HARMONISED_CTE = f"""harmonised AS (
  SELECT {_STEM_SQL} AS fichier, REGION AS REGION, DEP AS DEP, COM AS COM, APE AS APE,
         TAILLE AS TAILLE, ARTISAN AS ARTISAN, CAST(trunc(FREQ) AS BIGINT) AS FREQ, source_file
  FROM estab_layout_a WHERE record_deleted = false
  UNION ALL
  SELECT {_STEM_SQL}, REG, DEP, COM, APE, TAILLE, ARTISAN, CAST(trunc(FREQ) AS BIGINT), source_file
  FROM estab_layout_b WHERE record_deleted = false
  UNION ALL
  SELECT {_STEM_SQL}, reg, dep, com, ape, taille, artisan, CAST(freq AS BIGINT), source_file
  FROM estab_layout_c WHERE record_deleted = false
)"""

NORMALISED_CTE = f"""normalised AS (
  SELECT fichier, {_pad_sql('REGION', 2)} AS REGION, {_pad_sql('DEP', 2)} AS DEP,
         {_pad_sql('COM', 5)} AS COM, APE, {_pad_sql('TAILLE', 2)} AS TAILLE, ARTISAN, FREQ,
         substr(fichier, 11) AS ANNEE, source_file
  FROM harmonised
)"""

CROSSWALK_CTE = f"""xw AS (
  SELECT DISTINCT {_pad_sql('anciens_code', 2)} AS ancien_code, {_pad_sql('nouveau_code', 2)} AS new_code,
         nouveau_nom AS nom
  FROM region_crosswalk
)"""

REGISTER_CTE = """register AS (
  SELECT n.fichier, n.REGION, n.DEP, n.COM, n.APE, n.TAILLE, n.ARTISAN, n.FREQ, n.ANNEE,
         coalesce(x.new_code, n.REGION) AS REGION_OK, rn.nom AS NOM_REGION, n.source_file
  FROM normalised n
  LEFT JOIN (SELECT DISTINCT ancien_code, new_code FROM xw) x ON n.REGION IS NOT DISTINCT FROM x.ancien_code
  LEFT JOIN region_names rn ON rn.code = coalesce(x.new_code, n.REGION)
)"""

REGISTER_CTES = f"WITH {HARMONISED_CTE},\n{NORMALISED_CTE},\n{CROSSWALK_CTE},\n{REGISTER_CTE}"

REGISTER_SELECT = "fichier, REGION, DEP, COM, APE, TAILLE, ARTISAN, FREQ, ANNEE, REGION_OK, NOM_REGION"

HARMONISED_ROWS_SQL = f"WITH {HARMONISED_CTE}\nSELECT fichier, REGION, DEP, COM, APE, TAILLE, ARTISAN, FREQ FROM harmonised"

NORMALISED_ROWS_SQL = (
    f"WITH {HARMONISED_CTE},\n{NORMALISED_CTE}\n"
    "SELECT fichier, REGION, DEP, COM, APE, TAILLE, ARTISAN, FREQ, ANNEE FROM normalised"
)

CLEAN_CROSSWALK_SQL = f"WITH {CROSSWALK_CTE}\nSELECT ancien_code, new_code, nom FROM xw"

RECODED_ROWS_SQL = f"""WITH {HARMONISED_CTE},
{NORMALISED_CTE},
{CROSSWALK_CTE}
SELECT n.fichier, n.REGION, n.DEP, n.COM, n.APE, n.TAILLE, n.ARTISAN, n.FREQ, n.ANNEE,
       coalesce(x.new_code, n.REGION) AS REGION_OK, x.nom AS NOM_REGION
FROM normalised n LEFT JOIN xw x ON n.REGION IS NOT DISTINCT FROM x.ancien_code"""

LABELLED_ROWS_SQL = f"""{REGISTER_CTES}
SELECT r.fichier, r.REGION, r.DEP, r.COM, r.APE, r.TAILLE, r.ARTISAN, r.FREQ, r.ANNEE, r.REGION_OK,
       r.NOM_REGION, sb.effectif AS EFFECTIF
FROM register r LEFT JOIN size_bands sb ON sb.taille = r.TAILLE"""

CLEAN_REGISTER_SQL = f"{REGISTER_CTES}\nSELECT {REGISTER_SELECT} FROM register"

REGISTER_WITH_SOURCE_SQL = f"{REGISTER_CTES}\nSELECT {REGISTER_SELECT}, source_file FROM register"

SECTOR_ROWS_SQL = f"{REGISTER_CTES}\nSELECT {REGISTER_SELECT} FROM register WHERE APE = '1105Z'"

SECTOR_IN_REGION_ROWS_SQL = (
    f"{REGISTER_CTES}\nSELECT {REGISTER_SELECT} FROM register WHERE APE = '1105Z' AND REGION_OK = '53'"
)


def strict_sum_sql(expr: str = "FREQ") -> str:
    """SQL of a sum that is null when any summed value of the group is null."""
    return f"CASE WHEN count({expr}) = count(*) THEN CAST(sum({expr}) AS BIGINT) END"


def rate_sql(num: str, den: str, scale: int, digits: int) -> str:
    """SQL of num * scale / den rounded half to even at ``digits`` decimals; null for 0 or null."""
    factor = scale * 10**digits
    return (
        f"CASE WHEN {den} <> 0 THEN round_even(CAST({num} AS DOUBLE) * {factor} / {den}, 0) / {10**digits} END"
    )
