"""The whole sector report in one run.

The activity's rows are extracted straight from the raw layouts (the activity
filter reaches the Parquet scans) and written once as a table, so every
report of the run reads that small extract instead of rebuilding the
register. Each report is written as CSV under the run's folder, with the
separator its readers expect; the run returns one row per report with its
path and row count.

The reports are independent small jobs over the extract, so they are
submitted from a few driver threads at once: Spark's scheduler then runs
their tasks side by side instead of leaving the cluster idle between jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from regiscope.operators import register as register_ops
from regiscope.plans import reports
from regiscope.plans.register import BREWERIES, REGISTER_SCHEMA, checked_lookups, clean_register
from regiscope.plans.reports import SectorInputs
from regiscope.session import work_dir
from regiscope.sources import sinks
from regiscope.sources.tables import RegisterSources

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)

# Reports of the run: name, function, CSV separator. The four reports that
# are always exported with a fixed separator write their own file.
_REPORTS = (
    ("trend_national", reports.trend_national, ";"),
    ("trend_by_region", reports.trend_by_region, ";"),
    ("trend_one_region", reports.trend_one_region, ";"),
    ("trend_one_department", reports.trend_one_department, ";"),
    ("trend_custom_area", reports.trend_custom_area, ";"),
    ("trend_by_department", reports.trend_by_department, ";"),
    ("count_by_region", reports.count_by_region, ";"),
    ("towns_by_region", reports.towns_by_region, ";"),
    ("distinct_towns_by_region", reports.distinct_towns_by_region, ";"),
    ("rank_departments", reports.rank_departments, ";"),
    ("rank_departments_in_region", reports.rank_departments_in_region, ";"),
    ("distinct_towns_by_department", reports.distinct_towns_by_department, ";"),
    ("rank_communes", reports.rank_communes, ";"),
    ("rank_communes_in_region", reports.rank_communes_in_region, ";"),
    ("density_trend_by_department", reports.density_trend_by_department, ";"),
    ("size_trend_national", reports.size_trend_national, ";"),
    ("size_trend_in_region", reports.size_trend_in_region, ";"),
    ("size_trend_by_commune", reports.size_trend_by_commune, ";"),
    ("size_share_national", reports.size_share_national, ";"),
    ("size_share_trend_in_region", reports.size_share_trend_in_region, ";"),
    ("size_share_in_region", reports.size_share_in_region, ";"),
)
_SELF_EXPORTED = (
    ("trend_by_region_wide", reports.trend_by_region_wide, ";"),
    ("towns_by_department", reports.towns_by_department, ","),
    ("density_by_department", reports.density_by_department, ";"),
    ("density_by_region", reports.density_by_region, ","),
)


def run_sector_report(
    spark: SparkSession,
    folder: str,
    activity: str = BREWERIES,
    out_dir: str | None = None,
    concurrent_reports: int = 4,
) -> DataFrame:
    """Extract one activity and write every report of it.

    ``concurrent_reports`` bounds how many report jobs run at once.
    Returns (report, path, rows), one row per report written.

    Run again with the same ``out_dir`` after a stop, it keeps every output
    that was finished (counting a finished report from its file) and writes
    only the others. A folder with the outputs of another activity or of other tables
    is refused.
    """
    out = out_dir or work_dir(spark, f"sector-report-{activity}")
    sinks.claim_folder(spark, out, {"activity": activity, "tables": folder.rstrip("/")})
    sources = RegisterSources.from_folder(spark, folder)
    lookups = checked_lookups(
        sources, ["crosswalk_codes", "region_names", "size_bands", "dep_population", "region_population"]
    )
    extract_path, csv_path = (sinks.attempt_path(spark, f"{out}/{name}") for name in ("extract", "extract_csv"))
    if not sinks.is_complete(spark, extract_path):
        register_ops.extract_activity(clean_register(sources, lookups), activity).write.parquet(extract_path)
    extract = spark.read.schema(REGISTER_SCHEMA).parquet(extract_path)
    if not sinks.is_complete(spark, csv_path):
        sinks.write_csv(extract, csv_path, sep=";")
    inputs = SectorInputs(extract, lookups)

    paths = {name: sinks.attempt_path(spark, f"{out}/{name}") for name, _, _ in (*_REPORTS, *_SELF_EXPORTED)}

    def write_one(name, job, sep):
        path = paths[name]
        if sinks.is_complete(spark, path):
            return sinks.written_report_rows(spark, path, sep)
        return sinks.write_counted_report(job(spark, folder, inputs=inputs), path, sep)

    def export_one(name, job, sep):
        path = paths[name]
        if sinks.is_complete(spark, path):
            return sinks.written_report_rows(spark, path, sep)
        return job(spark, folder, out_dir=out, inputs=inputs).count()

    with ThreadPoolExecutor(max_workers=max(1, concurrent_reports)) as pool:
        written = [(name, pool.submit(write_one, name, job, sep)) for name, job, sep in _REPORTS]
        written += [(name, pool.submit(export_one, name, job, sep)) for name, job, sep in _SELF_EXPORTED]
        summary = [(name, paths[name], done.result()) for name, done in written]
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
