"""Statistics on made-up registers whose results can be worked out by hand."""

import math

import pytest
from register_tables import write_tables

from regiscope.plans import sectors, statistics


def _record(year, dep, activity, n, town="01001"):
    return year, "84", dep, town, activity, "00", "A", n


def test_only_a_planted_jump_is_unusual(spark, scratch):
    # Everything doubles; in one department beer grows from 100 to 900. Numbers differ a little, as a median needs.
    deps = [f"{d:02d}" for d in range(1, 12)]
    rows = [_record("2016", d, "1105Z", 100 + i) for i, d in enumerate(deps)]
    rows += [_record("2018", d, "1105Z", 900 if d == "05" else 200 + 3 * i) for i, d in enumerate(deps)]
    rows += [_record(y, d, "5610A", n) for y, n in (("2016", 50), ("2018", 100)) for d in deps]
    rows += [_record("2018", "01", "NEW", 5), _record("2016", "01", "OLD", 5), _record("2016", "01", "1105Z", None), _record("2016", "01", "1105Z", -3)]
    found = {(r.APE, r.DEP): r for r in statistics.unusual_yearly_changes(spark, write_tables(spark, scratch, rows)).collect()}
    assert {k for k, r in found.items() if r.unusual} == {("1105Z", "05")}
    assert {r.ANNEE for r in found.values()} == {"2018"} and len(found) == 24
    assert (found["NEW", "01"].n_before, found["NEW", "01"].n, found["NEW", "01"].score) == (0, 5, None)
    assert (found["OLD", "01"].n_before, found["OLD", "01"].n) == (5, 0)
    assert found["1105Z", "01"].n_before == 100 and found["5610A", "01"].score is None


def test_smoothed_rates_lie_between_own_and_national_rate(spark, scratch):
    people = {"01": 1_000_000, "02": 1_000, "03": 500_000, "04": 2_000_000}
    counts = {"01": 40, "02": 1, "03": 90, "04": 60}
    rows = [_record("2017", d, "1105Z", n) for d, n in counts.items()] + [_record("2017", "05", "1105Z", 7), _record("2017", "06", "5610A", 1)]
    lines = [(d, "x", p) for d, p in people.items()] + [("01", "again", 1_000_000), ("05", "x", 10), ("05", "x", 20)]
    found = statistics.smoothed_density(spark, write_tables(spark, scratch, rows, dep_population=lines)).collect()
    rates = {(r.APE, r.DEP): r.rate for r in found}
    assert len(rates) == 12 and rates["1105Z", "05"] is None and rates["5610A", "01"] == 0
    total = sum(people.values())
    m = sum(counts.values()) / total
    v = sum(p * (counts[d] / p - m) ** 2 for d, p in people.items()) / total - m * 4 / total
    for d, p in people.items():
        own = counts[d] / p
        assert math.isclose(rates["1105Z", d], 1e5 * (m + (own - m) * v / (v + m / p)))
        assert min(own, m) <= rates["1105Z", d] / 1e5 <= max(own, m)
    assert rates["1105Z", "02"] < 20  # its own rate, from a single establishment, is 100


def test_concentration_of_known_distributions(spark, scratch):
    towns = [f"0100{i}" for i in range(5)]
    rows = [_record("2017", "01", "EVEN", 3, t) for t in towns] + [_record("2017", "01", "ONE", 9, towns[0])]
    rows += [_record("2017", "01", "SOME", n, t) for n, t in zip((1, 2, 2, 5), towns)] + [_record("2016", "01", "ONE", 1, towns[0])]
    found = {(r.APE, r.ANNEE): (r.gini, r.towns_for_half) for r in statistics.concentration_by_activity(spark, write_tables(spark, scratch, rows)).collect()}
    # Of 0, 1, 2, 2 and 5, all ordered pairs differ by 44 in all: 44 / (2 * 5 * 10).
    assert found == {("EVEN", "2017"): (0.0, 3), ("ONE", "2017"): (0.8, 1), ("SOME", "2017"): (0.44, 1), ("ONE", "2016"): (0.0, 1)}


def test_shares_add_up_to_a_hundred(spark, scratch):
    rows = [("2017", "84", "01", "01001", activity, band, "A", n) for activity, bands in {
        "THIRDS": {"00": 1, "01": 1, "02": 1}, "SEVENTHS": {"00": 3, "01": 3, "02": 1}, "WHOLE": {"00": 5}, "SMALL": {"00": 99_999, "01": 1},
    }.items() for band, n in bands.items()]
    found = statistics.shares_that_add_up(spark, write_tables(spark, scratch, rows)).orderBy("APE", "TAILLE").collect()
    shares = {}
    for r in found:
        shares.setdefault(r.APE, []).append(float(r.PART))
    assert shares == {"SEVENTHS": [42.9, 42.8, 14.3], "SMALL": [100.0, 0.0], "THIRDS": [33.4, 33.3, 33.3], "WHOLE": [100.0]}


def test_wide_reports_refuse_a_year_without_a_column(spark, scratch):
    folder = write_tables(spark, scratch, [_record("2017", "01", "1105Z", 2), _record("2018", "01", "1105Z", 3)])
    with pytest.raises(Exception, match="no column for ANNEE 2018"):
        sectors.sector_trend_wide(spark, folder).collect()
    assert [tuple(r) for r in sectors.sector_trend_wide(spark, folder, years=["2018"]).collect()] == [("1105Z", 3)]
    assert [tuple(r)[1:] for r in sectors.sector_trend_by_region_wide(spark, folder).collect()] == [("84", 2, 3)]
