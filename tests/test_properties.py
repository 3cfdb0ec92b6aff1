"""Reports agree with each other: finer breakdowns add up to coarser ones, shares to 100.

Totals follow the reports' own rule: a sum over parts is null as soon as one
part is null.
"""

from collections import defaultdict

import pytest
from compare import data_dir

from regiscope.plans import reports, sectors


def _strict_totals(pairs):
    totals = defaultdict(int)
    for key, n in pairs:
        totals[key] = None if totals[key] is None or n is None else totals[key] + n
    return dict(totals)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_regions_add_up_to_the_national_trend(spark, folder):
    national = {r.ANNEE: r.NOMBRE for r in reports.trend_national(spark, folder).collect()}
    by_region = _strict_totals((r.ANNEE, r.NOMBRE_REG) for r in reports.trend_by_region(spark, folder).collect())
    assert by_region == national


def test_region_department_and_commune_rankings_share_one_total(spark, folder):
    def total(rows, col):
        return _strict_totals((None, getattr(r, col)) for r in rows)[None]

    regions = total(reports.count_by_region(spark, folder).collect(), "NOMBRE")
    departments = total(reports.rank_departments(spark, folder).collect(), "NOMBRE")
    communes = total(reports.rank_communes(spark, folder).collect(), "NOMBRE")
    assert regions == departments == communes
    assert regions is not None and regions > 0


def test_shares_sum_to_100_within_rounding(spark, folder):
    parts = defaultdict(list)
    for r in reports.size_share_trend_in_region(spark, folder).collect():
        parts[r.ANNEE].append(r.PART)
    assert parts
    for year, shares in parts.items():
        assert None not in shares, year
        # Each share is rounded to one decimal, so the sum may miss 100 by 0.05 per band.
        assert abs(sum(shares) - 100) <= 0.05 * len(shares) + 1e-9, year


def test_commune_size_bands_add_up_to_the_national_size_trend(spark, folder):
    national = {(r.ANNEE, r.EFFECTIF): r.NB for r in reports.size_trend_national(spark, folder).collect()}
    by_commune = _strict_totals(
        ((r.ANNEE, r.EFFECTIF), r.NB) for r in reports.size_trend_by_commune(spark, folder).collect()
    )
    assert by_commune == national


def test_region_cross_tab_adds_up_to_each_activity_trend(spark, folder):
    years = reports.YEARS
    trend = {(r.APE, r.ANNEE): r.NOMBRE for r in sectors.sector_trend_all(spark, folder).collect()}
    cells = []
    for r in sectors.sector_trend_by_region_wide(spark, folder).collect():
        row = r.asDict()
        cells += [((row["APE"], y), row[y]) for y in years if (row["APE"], y) in trend]
    # An empty cell (null) means no record in that region and year; it adds nothing.
    present = defaultdict(list)
    for key, n in cells:
        present[key].append(n)
    for key, n in trend.items():
        if key[1] not in years:
            continue
        filled = [v for v in present[key] if v is not None]
        assert sum(filled) == n or (n is None and len(filled) < len(present[key])), key
