"""Each job against its SQL statement, run by DuckDB over the same Parquet tables."""

import pytest
from compare import oracle_rows, spark_rows

from regiscope.plans import quality, register, reports, sectors, statistics, territory

CASES = [
    (register.build_clean_register, register.CLEAN_REGISTER_SQL),
    (register.harmonise_layouts, register.HARMONISED_ROWS_SQL),
    (register.normalise_codes, register.NORMALISED_ROWS_SQL),
    (register.prepare_crosswalk, register.CLEAN_CROSSWALK_SQL),
    (register.recode_regions, register.RECODED_ROWS_SQL),
    (register.attach_labels, register.LABELLED_ROWS_SQL),
    (register.extract_sector, register.SECTOR_ROWS_SQL),
    (register.extract_sector_in_region, register.SECTOR_IN_REGION_ROWS_SQL),
    (register.resume_from_snapshot, register.CLEAN_REGISTER_SQL),
    (reports.trend_national, reports.TREND_NATIONAL_SQL),
    (reports.trend_by_region, reports.TREND_BY_REGION_SQL),
    (reports.trend_by_region_wide, reports.TREND_BY_REGION_WIDE_SQL),
    (reports.trend_one_region, reports.TREND_ONE_REGION_SQL),
    (reports.trend_one_department, reports.TREND_ONE_DEPARTMENT_SQL),
    (reports.trend_custom_area, reports.TREND_CUSTOM_AREA_SQL),
    (reports.trend_by_department, reports.TREND_BY_DEPARTMENT_SQL),
    (reports.count_by_region, reports.COUNT_BY_REGION_SQL),
    (reports.towns_by_region, reports.TOWNS_BY_REGION_SQL),
    (reports.distinct_towns_by_region, reports.DISTINCT_TOWNS_BY_REGION_SQL),
    (reports.rank_departments, reports.RANK_DEPARTMENTS_SQL),
    (reports.rank_departments_in_region, reports.RANK_DEPARTMENTS_IN_REGION_SQL),
    (reports.density_by_department, reports.DENSITY_BY_DEPARTMENT_SQL),
    (reports.density_trend_by_department, reports.DENSITY_TREND_BY_DEPARTMENT_SQL),
    (reports.towns_by_department, reports.TOWNS_BY_DEPARTMENT_SQL),
    (reports.distinct_towns_by_department, reports.DISTINCT_TOWNS_BY_DEPARTMENT_SQL),
    (reports.rank_communes, reports.RANK_COMMUNES_SQL),
    (reports.rank_communes_in_region, reports.RANK_COMMUNES_IN_REGION_SQL),
    (reports.size_trend_national, reports.SIZE_TREND_NATIONAL_SQL),
    (reports.size_trend_in_region, reports.SIZE_TREND_IN_REGION_SQL),
    (reports.size_trend_by_commune, reports.SIZE_TREND_BY_COMMUNE_SQL),
    (reports.size_share_national, reports.SIZE_SHARE_NATIONAL_SQL),
    (reports.size_share_trend_in_region, reports.SIZE_SHARE_TREND_IN_REGION_SQL),
    (reports.size_share_in_region, reports.SIZE_SHARE_IN_REGION_SQL),
    (reports.density_by_region, reports.DENSITY_BY_REGION_SQL),
    (sectors.sector_trend_all, sectors.SECTOR_TREND_ALL_SQL),
    (sectors.sector_trend_wide, sectors.SECTOR_TREND_WIDE_SQL),
    (sectors.sector_trend_by_region_wide, sectors.SECTOR_TREND_BY_REGION_WIDE_SQL),
    (sectors.sector_region_year_counts, sectors.SECTOR_REGION_YEAR_COUNTS_SQL),
    (sectors.sector_department_density, sectors.SECTOR_DEPARTMENT_DENSITY_SQL),
    (sectors.sector_region_density, sectors.SECTOR_REGION_DENSITY_SQL),
    (sectors.rank_sectors_by_region, sectors.RANK_SECTORS_BY_REGION_SQL),
    (sectors.rank_communes_by_sector, sectors.RANK_COMMUNES_BY_SECTOR_SQL),
    (sectors.sector_size_share, sectors.SECTOR_SIZE_SHARE_SQL),
    (sectors.sector_size_share_trend, sectors.SECTOR_SIZE_SHARE_TREND_SQL),
    (sectors.sector_share_by_region, sectors.SECTOR_SHARE_BY_REGION_SQL),
    (sectors.sector_commune_presence, sectors.SECTOR_COMMUNE_PRESENCE_SQL),
    (reports.craft_share_by_region, reports.CRAFT_SHARE_BY_REGION_SQL),
    (sectors.towns_gained_and_lost, sectors.TOWNS_GAINED_AND_LOST_SQL),
    (sectors.reports_from_saved_register, sectors.REPORTS_OF_ALL_LEVELS_SQL),
    (sectors.activity_labels, sectors.ACTIVITY_LABELS_SQL),
    (territory.growth_factors_by_department, territory.GROWTH_FACTORS_BY_DEPARTMENT_SQL),
    (territory.specialisation_by_department, territory.SPECIALISATION_BY_DEPARTMENT_SQL),
    (territory.similar_departments, territory.SIMILAR_DEPARTMENTS_SQL),
    (territory.repair_missing_territory, territory.REPAIRED_TERRITORY_SQL),
    (statistics.unusual_yearly_changes, statistics.UNUSUAL_YEARLY_CHANGES_SQL),
    (statistics.smoothed_density, statistics.SMOOTHED_DENSITY_SQL),
    (statistics.concentration_by_activity, statistics.CONCENTRATION_BY_ACTIVITY_SQL),
    (statistics.shares_that_add_up, statistics.SHARES_THAT_ADD_UP_SQL),
    (register.snapshot_by_activity, register.SECTOR_ROWS_SQL),
    (quality.audit_missing_keys, quality.AUDIT_MISSING_KEYS_SQL),
    (quality.reconcile_row_counts, quality.RECONCILE_ROW_COUNTS_SQL),
    (quality.check_lookup_keys, quality.CHECK_LOOKUP_KEYS_SQL),
    (quality.region_code_coverage, quality.REGION_CODE_COVERAGE_SQL),
    (quality.list_register_files, quality.LIST_REGISTER_FILES_SQL),
    (quality.validate_register_files, quality.VALIDATE_REGISTER_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, job, sql):
    cols, got = spark_rows(job(spark, small_dir))
    ocols, expected = oracle_rows(small_dir, sql)
    assert cols == ocols
    assert got == expected


def test_approx_distinct_within_tolerance(spark, small_dir):
    exact = {(r.APE, r.ANNEE): r.NB_COMMUNES for r in sectors.sector_commune_presence(spark, small_dir).collect()}
    approx = {
        (r.APE, r.ANNEE): r.NB_COMMUNES_APPROX for r in sectors.approx_distinct_towns_by_sector(spark, small_dir).collect()
    }
    assert approx.keys() == exact.keys()
    assert spark.conf.get(sectors.SKETCHES_CONF) == "128"  # put back as it was
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_oracle_checks_odd_tables_where_lookups_are_clean(spark, odd_dir):
    for job, sql in [(register.harmonise_layouts, register.HARMONISED_ROWS_SQL), (quality.check_lookup_keys, quality.CHECK_LOOKUP_KEYS_SQL)]:
        cols, got = spark_rows(job(spark, odd_dir))
        ocols, expected = oracle_rows(odd_dir, sql)
        assert (cols, got) == (ocols, expected)
