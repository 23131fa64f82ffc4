"""Test ties, thresholds and null handling in the built-in queries against hand-computed results."""

from datetime import date, datetime, time, timedelta

import pytest

from epitally.queries import (
    comparisons,
    geography,
    history,
    models,
    quality,
    totals,
    trends,
)
from tests import odd_tables
from tests.support import assert_same_rows, day, make_report, make_revision

MARCH, APRIL = date(2020, 3, 1), date(2020, 4, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, odd_tables.write(tmp_path, tables))


def areas(*populations: int | None) -> list[dict]:
    return [
        {"area_id": n, "population": population}
        for n, population in enumerate(populations, 1)
    ]


def late(report_id: int, report_date: date, delay_days: int, **columns) -> dict:
    load_ts = datetime.combine(report_date + timedelta(delay_days), time(23, 59))
    return make_report(report_id, date_rep=report_date, load_ts=load_ts, **columns)


# Report 1 changes from null to 0 and back, and report 2 is withdrawn and then re-added. There is
# no snapshot for day 2.
SNAPSHOTS = [
    make_report(report_id, cases=cases, snapshot_date=day(snapshot_day))
    for report_id, snapshot_day, cases in [
        *[(1, 0, None), (1, 1, 0), (1, 3, 0), (1, 4, None)],
        *[(2, 0, 5), (2, 0, 5), (2, 3, 5), (2, 4, 5)],
    ]
]


def test_snapshot_changes(run):
    expected = [
        (day(1), 1, "changed", None, 0, 0, 0),
        (day(1), 2, "withdrawn", 5, 0, None, None),
        (day(3), 2, "added", None, None, 5, 0),
        (day(4), 1, "changed", 0, 0, None, 0),
    ]
    assert_same_rows(run(history.snapshot_changes, case_snapshots=SNAPSHOTS), expected)


def test_report_version_history(run):
    versions_df = run(history.report_version_history, case_snapshots=SNAPSHOTS)
    expected = [
        *[(1, day(0), day(1), None), (1, day(1), day(4), 0), (1, day(4), None, None)],
        *[(2, day(0), day(1), 5), (2, day(3), None, 5)],
    ]
    assert_same_rows(
        versions_df.select("report_id", "valid_from", "valid_to", "cases"), expected
    )


def test_keeps_latest_loaded_report_and_only_drops_duplicates_for_null_area(run):
    reports = [late(9, day(0), 1), late(9, day(0), 1), late(1, day(0), 2)]
    reports += [late(2, day(0), 2, cases=None), late(3, day(1), 0)]
    reports += [
        make_report(4, area_id=None),
        make_report(4, area_id=None),
        make_report(5, area_id=None),
    ]
    latest_df = run(quality.latest_report_per_area_day, case_reports=reports)
    expected = [(2, None, 3), (3, 1, 0), (4, 1, 1), (5, 1, 0)]
    assert_same_rows(latest_df.select("report_id", "cases", "n_dropped"), expected)


def test_top_areas_break_ties_by_lowest_id_and_share_requires_positive_total(run):
    reports = [
        make_report(n, area_id=n, cases=c) for n, c in {4: 2, 3: 2, 2: 2, 5: 4}.items()
    ]
    reports += [
        make_report(6, area_id=None),
        make_report(7, "NLD", cases=None),
        make_report(8, ""),
    ]
    expected = [
        *[
            ("GBR", MARCH, 1, 5, 4, 0.4),
            ("GBR", MARCH, 2, 2, 2, 0.2),
            ("GBR", MARCH, 3, 3, 2, 0.2),
        ],
        ("NLD", MARCH, 1, 1, 0, None),
    ]
    assert_same_rows(run(trends.top_areas_by_month, case_reports=reports), expected)


def test_surge_starts_at_threshold_and_ends_on_low_or_missing_week(run):
    weekly_cases = {0: 10, 1: 12, 2: 12, 3: 9, 4: 10, 6: 30}
    reports = [
        make_report(n, date_rep=day(7 * n + 6), cases=cases)
        for n, cases in weekly_cases.items()
    ]
    reports.append(make_report(9, area_id=2, cases=99))
    expected = [
        (1, day(0), day(14), 3, 34, day(7), 12),
        (1, day(28), day(28), 1, 10, day(28), 10),
        (1, day(42), day(42), 1, 30, day(42), 30),
    ]
    surges_df = run(
        trends.area_surge_periods,
        case_reports=reports,
        reporting_areas=areas(10_000, 0),
    )
    assert_same_rows(surges_df, expected)


def test_spike_requires_fifty_cases_and_over_five_times_median_of_prior_seven_reports(
    run,
):
    series = {1: [10] * 7 + [50, 51], 2: [None] * 7 + [49, 50], 3: [1] * 6 + [900]}
    reports = [
        make_report(
            100 * area_id + n, area_id=area_id, date_rep=day(n * n), cases=cases
        )
        for area_id, counts in series.items()
        for n, cases in enumerate(counts)
    ]
    expected = [(1, day(64), 51, 10), (2, day(64), 50, 0)]
    assert_same_rows(run(trends.flag_backlog_spikes, case_reports=reports), expected)


def test_fatality_ratio_lags_cases_by_fourteen_days(run):
    counts = {
        date(2020, 3, 17): (10, 1),
        date(2020, 3, 18): (4, None),
        APRIL: (None, 6),
    }
    reports = [
        make_report(dt.day, date_rep=dt, cases=c, deaths=d)
        for dt, (c, d) in counts.items()
    ]
    reports.append(make_report(9, "NLD", cases=-3, deaths=2))
    expected = [
        ("GBR", MARCH, 1, 10, 0.1),
        ("GBR", APRIL, 6, 4, 1.5),
        ("NLD", MARCH, 2, -3, None),
    ]
    assert_same_rows(run(trends.lagged_fatality_ratio, case_reports=reports), expected)


def test_nowcast_scales_by_reporting_completeness_at_same_lag(run):
    historical = date(2020, 12, 31)
    recent = date(2021, 1, 29)
    latest = date(2021, 1, 31)
    reports = [
        late(1, historical, 1, cases=10),
        *[late(2, historical, 2, cases=10)] * 2,
        late(3, historical, 3, cases=60),
    ]
    reports += [
        late(4, recent, 1, cases=5),
        late(5, recent, 3),
        late(6, latest, 0),
        late(7, latest, 0, code="NLD"),
    ]
    expected = [
        ("GBR", recent, 5, 0.25, 20.0),
        ("GBR", latest, 1, 0.0, None),
        ("NLD", latest, 1, None, None),
    ]
    assert_same_rows(run(models.nowcast_late_reports, case_reports=reports), expected)


def test_reconciliation_assigns_first_matching_outcome(run):
    reports = [
        make_report(1, None, continent_exp=""),
        make_report(2, None, continent_exp="europe", cases=2),
        make_report(3, "", cases=None, deaths=3),
        make_report(4, "gbr", cases=-4),
        *[make_report(5, "GBR", month="03"), make_report(6, "NLD", month="3")],
        *[
            make_report(7, "GBR", year=None, month=""),
            make_report(8, "NLD", year=0, month=None, cases=8),
        ],
    ]
    expected = [
        *[
            ("no_continent", 1, 1, 0),
            ("other_continent", 1, 2, 0),
            ("no_country", 1, 0, 3),
        ],
        *[
            ("other_country", 1, -4, 0),
            ("unpaired_period", 2, 2, 0),
            ("compared", 2, 9, 0),
        ],
    ]
    assert_same_rows(
        run(quality.reconcile_stage_losses, case_reports=reports), expected
    )


TERRITORIES = [
    {"country_territory_code": code, "continent": continent}
    for code, continent in {"GBR": "Europe", "NLD": "Europe", "QAA": None}.items()
]


def test_keys_are_repaired_only_from_known_codes_and_non_null_dates(run):
    reports = [
        make_report(1),
        make_report(2, " gbr ", continent_exp="Asia", cases=None),
        make_report(3, "qaa", continent_exp=""),
        make_report(4, "gbr\t", date_rep=None, year=None, month="Mar"),
        make_report(5, None, year=20, month="03"),
    ]
    expected = [
        (1, 2020, "3", "GBR", "Europe", 1, 0, False),
        (2, 2020, "3", "GBR", "Europe", None, 0, True),
        (3, 2020, "3", "QAA", "", 1, 0, True),
        (4, None, "Mar", "gbr\t", "Europe", 1, 0, False),
        (5, 2020, "3", None, "Europe", 1, 0, True),
    ]
    repaired_df = run(
        quality.repair_report_keys, case_reports=reports, territories=TERRITORIES
    )
    assert_same_rows(repaired_df, expected)


def test_delays_over_seven_days_are_late_and_percentiles_are_discrete(run):
    reports = [late(delay, MARCH, delay) for delay in (-1, 0, 7, 8, 8)]
    reports += [
        late(20, MARCH, 2, code=""),
        late(21, MARCH, 4, code=None),
        make_report(22, date_rep=None),
    ]
    expected = [("GBR", 4, 1, 1, 0, 8, 8), (None, 2, 0, 0, 2, 4, 4)]
    assert_same_rows(
        run(quality.reporting_delay_by_country, case_reports=reports), expected
    )


def test_revision_does_not_restore_superseded_report(run):
    revision_ts = datetime(2020, 6, 1)
    reports = [
        *[late(1, day(0), 1, cases=1), late(2, day(0), 2, cases=20)],
        *[late(3, day(1), 1, cases=300), late(4, day(1), 2, cases=4)],
        *[late(5, day(2), 1, cases=5), late(6, day(2), 2, code="QAA", area_id=7)],
        late(7, day(0), 1, code="NLD", area_id=2, cases=7),
    ]
    revisions = [
        make_revision(1, 1, "upsert", revision_ts, cases=9),
        make_revision(2, 4, "delete", revision_ts),
        make_revision(
            3, 6, "upsert", datetime(2020, 1, 1), code="QAA", date_rep=day(2)
        ),
        make_revision(4, 8, "upsert", revision_ts, code="nld ", area_id=2, cases=8000),
    ]
    tables = {
        "case_reports": reports,
        "case_revisions": revisions,
        "territories": TERRITORIES,
    }
    assert_same_rows(
        run(comparisons.compare_gb_nl_corrected, **tables),
        [(2020, "3", 320, 0, 8000, 0)],
    )


def test_comparison_starts_in_first_month_with_both_countries_loaded(run):
    reports = [late(1, MARCH, 30, cases=5), late(2, MARCH, 31, code="NLD", cases=None)]
    reports.append(late(3, MARCH, 95, cases=-2, deaths=1))
    expected = [
        (2020, "3", APRIL, 5, 0, 0, 0),
        (2020, "3", date(2020, 6, 1), 3, 1, 0, 0),
    ]
    assert_same_rows(
        run(comparisons.compare_gb_nl_as_loaded, case_reports=reports), expected
    )


def test_neighbors_are_deduplicated_and_require_population_and_reports(run):
    reports = [
        make_report(n, area_id=n, cases=c)
        for n, c in {1: 1, 2: 8, 3: None, 4: 9, 6: 2}.items()
    ]
    borders = [(1, 2), (2, 1), (3, 1), (1, 1), (1, 4), (1, 5), (1, None)]
    rates_df = run(
        geography.area_neighborhood_rates,
        case_reports=reports,
        reporting_areas=areas(1000, 1000, 3000, 0, 1000, 1000),
        area_borders=[{"area_id": a, "neighbor_area_id": b} for a, b in borders],
    )
    expected = [
        (1, 100.0, 2, 200.0),
        (2, 800.0, 1, 100.0),
        (3, 0.0, 1, 100.0),
        (6, 200.0, 0, None),
    ]
    assert_same_rows(rates_df.drop("month_start"), expected)


def test_constant_incidence_shows_no_growth_with_partial_weeks(run):
    reports = [make_report(n, date_rep=day(n), cases=100) for n in range(4, 38)]
    reports += [
        make_report(100 + n, "NLD", date_rep=day(n), cases=700) for n in range(2, 20, 7)
    ]
    rates_df = run(trends.country_growth_rates, case_reports=reports).drop(
        "cases", "covered_days"
    )
    expected = [("GBR", day(n), 1.0, None, n == 35) for n in (14, 21, 28, 35)]
    assert_same_rows(rates_df, [*expected, ("NLD", day(14), 1.0, None, False)])


def test_slow_growth_has_doubling_time_over_one_year(run):
    reports = [
        make_report(n, date_rep=day(7 * n), cases=c)
        for n, c in enumerate([10_000, 10_100, 10_201])
    ]
    (row,) = run(trends.country_growth_rates, case_reports=reports).collect()
    assert (round(row.weekly_factor, 9), round(row.doubling_days)) == (1.01, 488)


def test_percentiles_return_observed_values_beyond_double_precision(run):
    reports = [make_report(n, cases=2**60 + n) for n in (1, 3, 5)]
    expected = [("GBR", 2020, 3, 2**60 + 3, 2**60 + 5, 2**60 + 5)]
    assert_same_rows(
        run(totals.approx_report_size_quantiles, case_reports=reports), expected
    )


def test_expires_all_but_latest_two_loads(run):
    loads = sorted(
        run(history.expire_superseded_loads, case_snapshots=SNAPSHOTS).collect()
    )
    assert [(*row[:-1], row.bytes_freed > 0) for row in loads] == [
        (day(0), "expired", 3, 0, True),
        (day(1), "expired", 1, 0, True),
        (day(3), "retained", 2, 2, False),
        (day(4), "current", 2, 2, False),
    ]
