"""Physical plans: filters reach the scans, lookups are broadcast, no Python runs per row."""

import os

import pytest
from compare import oracle_rows, spark_rows

from regiscope.plans import quality, register, reports, sectors


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


_AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _walk(node):
    yield node
    for kid in _children(node):
        yield from _walk(kid)


def _fact_rows_reach(node) -> bool:
    """Whether some path down from ``node`` reaches a layout-table scan without an aggregate."""
    if node.nodeName() in _AGGREGATES:
        return False
    if node.nodeName().startswith("Scan") and "estab_layout" in node.simpleString(1000):
        return True
    return any(_fact_rows_reach(kid) for kid in _children(node))


def _unaggregated_shuffles(df) -> tuple[int, int]:
    """(shuffles over fact-derived rows, those among them fed by rows not yet aggregated)."""
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    over_facts = bad = 0
    for node in _walk(plan):
        if node.nodeName() != "Exchange":
            continue
        if not any(n.nodeName().startswith("Scan") and "estab_layout" in n.simpleString(1000) for n in _walk(node)):
            continue
        over_facts += 1
        bad += _fact_rows_reach(node)
    return over_facts, bad


def test_activity_filter_and_pruning_reach_the_scans(spark, small_dir):
    plan = _plan(reports.trend_national(spark, small_dir))
    assert plan.count("EqualTo(APE,1105Z)") + plan.count("EqualTo(ape,1105Z)") == 3
    assert "LIBAPE" not in plan and "zemploi" not in plan.lower()
    assert "EqualTo(record_deleted,false)" in plan or "Not(EqualTo(record_deleted,true))" in plan


def test_lookups_are_broadcast_and_facts_not_shuffled_for_joins(spark, small_dir):
    for df in (register.register(spark, small_dir), reports.density_trend_by_department(spark, small_dir)):
        plan = _plan(df)
        assert "BroadcastHashJoin" in plan
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [
        sectors.sector_trend_all,
        sectors.sector_trend_wide,
        sectors.sector_trend_by_region_wide,
        sectors.sector_region_year_counts,
        sectors.sector_department_density,
        sectors.sector_region_density,
        sectors.rank_sectors_by_region,
        sectors.rank_communes_by_sector,
        sectors.sector_size_share,
        sectors.sector_size_share_trend,
        sectors.sector_share_by_region,
        sectors.sector_commune_presence,
        sectors.sketched_towns_by_sector,  # what approx_distinct_towns_by_sector computes
        reports.trend_by_region,
        reports.rank_communes,
        reports.distinct_towns_by_region,
        reports.size_share_trend_in_region,
        reports.size_trend_by_commune,
    ],
    ids=lambda job: job.__name__,
)
def test_fact_rows_are_aggregated_before_every_shuffle(spark, small_dir, job):
    # A single activity code may hold a large share of all records; a
    # partial aggregation inside each task keeps it from reaching one task.
    over_facts, bad = _unaggregated_shuffles(job(spark, small_dir))
    assert over_facts >= 1
    assert bad == 0


def test_no_python_evaluation_in_reports(spark, small_dir):
    for df in (
        reports.size_share_trend_in_region(spark, small_dir),
        sectors.rank_communes_by_sector(spark, small_dir),
        sectors.sketched_towns_by_sector(spark, small_dir),
        reports.trend_by_region(spark, small_dir),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_unused_lookup_join_is_removed(spark, small_dir):
    plan = _plan(sectors.sector_trend_all(spark, small_dir))
    assert "region_names" not in plan


def test_conflicting_crosswalk_stops_the_register(spark, odd_dir):
    with pytest.raises(Exception, match="maps to several rows"):
        register.register(spark, odd_dir).collect()


def test_lookup_report_flags_the_conflicts(spark, odd_dir):
    rows = {r.lookup: r for r in quality.check_lookup_keys(spark, odd_dir).collect()}
    assert not rows["region_crosswalk"].usable
    assert not rows["dep_population"].usable
    assert rows["region_names"].usable and rows["size_bands"].usable


@pytest.mark.parametrize(
    "job,sql",
    [
        (quality.audit_missing_keys, quality.AUDIT_MISSING_KEYS_SQL),
        (quality.validate_register_files, quality.VALIDATE_REGISTER_FILES_SQL),
        (quality.list_register_files, quality.LIST_REGISTER_FILES_SQL),
        (register.normalise_codes, register.NORMALISED_ROWS_SQL),
    ],
    ids=["audit", "validate", "list", "normalise"],
)
def test_odd_tables_match_sql(spark, odd_dir, job, sql):
    assert spark_rows(job(spark, odd_dir)) == oracle_rows(odd_dir, sql)


def test_sector_report_run_writes_each_report_whole(spark, small_dir, scratch):
    from compare import duckdb_rows

    from regiscope.plans import reports, sector_report

    out = f"{scratch}/report"
    summary = {r.report: r for r in sector_report.run_sector_report(spark, small_dir, out_dir=out).collect()}
    names = [n for n, _, _ in sector_report._REPORTS] + [n for n, _, _ in sector_report._SELF_EXPORTED]
    assert list(summary) == names
    for name in names:
        expected = len(duckdb_rows(small_dir, getattr(reports, f"{name.upper()}_SQL")))
        assert summary[name].rows == expected, name
        written = spark.read.option("header", "true").option("sep", ";").csv(summary[name].path)
        if name in ("towns_by_department", "density_by_region"):
            written = spark.read.option("header", "true").csv(summary[name].path)
        assert written.count() == expected, name
    trend = spark.read.option("header", "true").option("sep", ";").csv(summary["trend_national"].path)
    want = duckdb_rows(small_dir, reports.TREND_NATIONAL_SQL)
    assert sorted((r.ANNEE, int(r.NOMBRE)) for r in trend.collect()) == sorted(
        (str(a), int(n)) for a, n in zip(want["ANNEE"], want["NOMBRE"])
    )


def test_sector_report_run_resumes_in_its_folder(spark, small_dir, scratch):
    from regiscope.plans import sector_report

    out = f"{scratch}/report"
    first = [tuple(r) for r in sector_report.run_sector_report(spark, small_dir, out_dir=out).collect()]
    again = [tuple(r) for r in sector_report.run_sector_report(spark, small_dir, out_dir=out).collect()]
    assert again == first


def test_register_build_finishes_a_stopped_run(spark, small_dir, scratch):
    out = f"{scratch}/register"
    # A run stopped after its first output: only the snapshot was written.
    register.write_register_snapshot(spark, small_dir, f"{out}/snapshot")
    rows = register.build_clean_register(spark, small_dir, out_dir=out)
    assert spark_rows(rows) == oracle_rows(small_dir, register.CLEAN_REGISTER_SQL)
    for part in ("register_csv", "missing_region", "file_reconciliation"):
        assert os.path.exists(f"{out}/{part}/_SUCCESS"), part


def _leave_unfinished(path):
    """What a write leaves that was stopped midway: a folder without Spark's marker."""
    os.makedirs(f"{path}/_temporary")


def test_stopped_runs_finish_past_half_written_outputs(spark, small_dir, scratch):
    from regiscope.plans import sector_report

    for name in ("snapshot", "register_csv"):
        _leave_unfinished(f"{scratch}/register/{name}")
    rows = register.build_clean_register(spark, small_dir, out_dir=f"{scratch}/register")
    expected = oracle_rows(small_dir, register.CLEAN_REGISTER_SQL)
    assert spark_rows(rows) == expected
    _leave_unfinished(f"{scratch}/saved")
    assert spark_rows(register.resume_from_snapshot(spark, small_dir, f"{scratch}/saved")) == expected
    for name in ("extract", "trend_national", "density_by_region"):
        _leave_unfinished(f"{scratch}/report/{name}")
    report = {r.report: r for r in sector_report.run_sector_report(spark, small_dir, out_dir=f"{scratch}/report").collect()}
    assert report["trend_national"].rows == 5 and os.path.exists(f"{report['density_by_region'].path}/_SUCCESS")
    with pytest.raises(ValueError, match="another run"):
        sector_report.run_sector_report(spark, small_dir, activity="5610A", out_dir=f"{scratch}/report")
    with pytest.raises(ValueError, match="another run"):
        register.build_clean_register(spark, small_dir + "/../sf0.01", out_dir=f"{scratch}/register")


def test_register_jobs_refuse_a_conflicting_crosswalk(spark, odd_dir):
    from pyspark.errors import PySparkException

    from regiscope.plans import reports, sectors

    names = "national one_department custom_area by_department".split()
    jobs = [getattr(reports, f"trend_{name}") for name in names]
    jobs += [reports.rank_departments, reports.rank_communes, reports.size_trend_national, reports.size_share_national]
    jobs += [reports.towns_by_department, reports.size_trend_by_commune, sectors.approx_distinct_towns_by_sector]
    jobs += [sectors.sector_trend_all, sectors.sector_trend_wide, sectors.rank_communes_by_sector, sectors.sector_size_share]
    jobs += [sectors.sector_size_share_trend, quality.reconcile_row_counts, register.register]
    for job in jobs:
        with pytest.raises(PySparkException, match="maps to several rows for"):
            job(spark, odd_dir).collect()


def test_reports_from_a_saved_register(spark, small_dir, scratch):
    from regiscope.plans import reports

    register.write_register_snapshot(spark, small_dir, f"{scratch}/saved")
    inputs = reports.saved_inputs(spark, small_dir, f"{scratch}/saved")
    for job in (reports.rank_communes, reports.size_share_national, reports.density_by_region):
        assert spark_rows(job(spark, small_dir, inputs=inputs)) == spark_rows(job(spark, small_dir))


def test_mismatching_files_are_reported(spark, small_dir, scratch):
    found = quality.validate_register_files(spark, small_dir, out_dir=scratch)
    written = spark.read.option("header", "true").option("sep", ";").csv(f"{scratch}/mismatched_files")
    assert sorted(r.path for r in written.collect()) == sorted(r.path for r in found.collect() if not r.matches)


def test_empty_years_survive_the_snapshot(spark, scratch):
    from regiscope.sources import sinks

    rows = [("short", ""), ("estab_rep_2016", "2016"), (None, None)]
    columns = [c for c in register.REGISTER_WITH_SOURCE_SCHEMA.fieldNames() if c not in ("fichier", "ANNEE")]
    frame = spark.createDataFrame(rows, "fichier string, ANNEE string").selectExpr("*", *(f"null AS {c}" for c in columns))
    typed = frame.selectExpr(*(f"cast({f.name} as {f.dataType.simpleString()}) {f.name}" for f in register.REGISTER_WITH_SOURCE_SCHEMA))
    sinks.write_snapshot(typed, f"{scratch}/saved")
    found = register.read_register_snapshot(spark, f"{scratch}/saved")
    assert {(r.fichier, r.ANNEE) for r in found.collect()} == set(rows)
    assert found.where("ANNEE = ''").count() == 1


def test_reports_of_all_levels_multiply_no_rows(spark, small_dir, scratch):
    # Each level is counted from the saved records, so no record is sent on once for every level.
    plan = sectors.reports_from_saved_register(spark, small_dir, f"{scratch}/saved")._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Expand" not in plan
