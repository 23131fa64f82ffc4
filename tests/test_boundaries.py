"""Tests for boundary conditions that generated data rarely covers, with hand-computed results."""

from epitally.models.fatality import fit_death_lines
from epitally.plans.area_trends import redistribute_negative_corrections
from epitally.plans.comparison import compare_per_capita
from epitally.plans.country_trends import (
    compute_growth_rates,
    compute_lagged_correlations,
)
from epitally.plans.timeliness import detect_reporting_gaps
from tests.support import (
    to_dataframe,
    assert_same_rows,
    day,
    create_df_from_ddl,
    make_report,
)

AREAS_DDL = "area_id long, country_territory_code string, population long"


def make_weekly_reports(cases, deaths=None, **columns) -> list[dict]:
    """Build one report per week with the given case and death counts."""
    counts = enumerate(zip(cases, deaths or [0] * len(cases)))
    return [
        make_report(n, date_rep=day(7 * n), cases=c, deaths=d, **columns)
        for n, (c, d) in counts
    ]


def test_reporting_gaps_are_measured_up_to_global_max_report_date(spark):
    reports = [make_report(n, date_rep=day(n)) for n in (0, 14, 29)]
    reports += [
        make_report(50, area_id=None, date_rep=day(44)),
        make_report(51, area_id=2, date_rep=None),
    ]
    areas = create_df_from_ddl(spark, AREAS_DDL, [(1, None, None), (2, None, None)])
    expected = [
        (1, day(14), day(29), 15),
        (1, day(29), None, 15),
        (2, None, None, None),
    ]
    assert_same_rows(
        detect_reporting_gaps(to_dataframe(spark, reports), areas), expected
    )


def test_per_capita_rates_ignore_non_positive_populations(spark):
    reports = to_dataframe(
        spark, [make_report(1, "GBR", cases=3), make_report(2, "NLD")]
    )
    areas = create_df_from_ddl(
        spark, AREAS_DDL, [(1, "GBR", 1000), (2, "GBR", -500), (3, "NLD", 0)]
    )
    assert_same_rows(
        compare_per_capita(reports, areas), [(2020, "3", 300.0, 0.0, None, None)]
    )


def test_regression_requires_ten_observations_and_two_distinct_case_counts(spark):
    rising = list(range(12))
    reports = [
        *make_weekly_reports(rising, [3 * n for n in rising], area_id=1),
        *make_weekly_reports(rising, [4] * 12, area_id=2),
        *make_weekly_reports(rising[:11], rising, area_id=3),
        *make_weekly_reports([5] * 12, rising, area_id=4),
    ]
    names = ["exact", "flat deaths", "too short", "flat cases"]
    areas = create_df_from_ddl(
        spark, AREAS_DDL, [(n, name, None) for n, name in enumerate(names, start=1)]
    )
    expected = [("exact", 10, 3.0, 6.0, 1.0), ("flat deaths", 10, 0.0, 4.0, None)]
    assert_same_rows(fit_death_lines(to_dataframe(spark, reports), areas), expected)


def test_series_shifted_two_weeks_is_perfectly_correlated_at_lag_two(spark):
    cases = [1, 5, 9, 30, 12, 7, 2, 8, 3, 0]
    reports = [
        *make_weekly_reports(cases),
        *make_weekly_reports([0, 0, *cases], code="NLD"),
        *make_weekly_reports([4] * 12, code="QAA"),
    ]
    correlations = compute_lagged_correlations(
        to_dataframe(spark, reports), "GBR"
    ).filter("lag_weeks >= 2")
    assert_same_rows(correlations, [("NLD", 2, 10, 1.0), ("QAA", 2, 10, None)])


def test_weekly_doubling_gives_seven_day_doubling_time(spark):
    rates = compute_growth_rates(
        to_dataframe(spark, make_weekly_reports([10, 0, 40, 80]))
    )
    assert_same_rows(rates, [("GBR", day(21), 80, 2.0, 7.0, 7, False)])


def test_negative_correction_is_deducted_from_most_recent_prior_days_then_later_days(
    spark,
):
    reports = [
        *make_weekly_reports([5, 3, 2, -4, 1], area_id=1),
        *make_weekly_reports([2, -5, 10], area_id=2),
    ]
    adjusted_df = redistribute_negative_corrections(
        to_dataframe(spark, reports)
    ).orderBy("area_id", "date_rep")
    assert [row.adjusted_cases for row in adjusted_df.collect()] == [
        5,
        1,
        0,
        0,
        1,
        0,
        0,
        7,
    ]
