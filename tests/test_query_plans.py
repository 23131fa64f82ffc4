"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from epitally.operators.joins import broadcast_if_small
from epitally.operators.partitions import TASK_ROWS_SETTING
from epitally.plans.comparison import compare_monthly
from epitally.plans.quality import get_latest_per_area_day
from epitally.queries import (
    comparisons,
    geography,
    models,
    quality,
    steps,
    totals,
    trends,
)
from epitally.queries.common import case_reports, filter_european_reports
from epitally.session import scoped_settings
from tests.support import assert_same_rows, get_query_plan

# Maximum shuffles allowed per query. Each query must also scan the main feed exactly once.
MAX_SHUFFLES = {
    totals.clean_case_records: 0,
    steps.compared_records: 0,
    quality.repair_report_keys: 0,
    totals.monthly_country_totals: 1,
    totals.totals_across_layouts: 1,
    totals.approx_report_size_quantiles: 1,
    comparisons.compare_gb_nl_weekly: 1,
    comparisons.cogroup_gb_nl_by_month: 2,
    comparisons.compare_gb_nl_as_loaded: 2,
    totals.rollup_case_totals: 2,
    trends.country_running_totals: 2,
    trends.country_growth_rates: 2,
    trends.lagged_fatality_ratio: 2,
    trends.area_incidence_14_day: 2,
    trends.area_surge_periods: 2,
    trends.flag_backlog_spikes: 2,
    trends.absorb_negative_corrections: 2,
    quality.reconcile_stage_losses: 3,
    quality.reporting_delay_by_country: 3,
    models.fit_deaths_on_cases: 3,
    models.nowcast_late_reports: 3,
    geography.area_neighborhood_rates: 3,
}


def test_comparison_pushes_down_both_filters_and_shuffles_once(spark, sample_dir):
    plan = get_query_plan(
        compare_monthly(filter_european_reports(case_reports(spark, sample_dir)))
    )
    assert "EqualTo(continent_exp,Europe)" in plan
    assert "In(country_territory_code, [GBR,NLD])" in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 6
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize("query", MAX_SHUFFLES, ids=lambda query: query.__name__)
def test_reports_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, sample_dir, query
):
    plan = get_query_plan(query(spark, sample_dir))
    assert plan.count("case_reports.parquet") == 1
    assert plan.count("- Exchange") <= MAX_SHUFFLES[query]
    assert not re.search("Python|MapIn|Cartesian|NestedLoop|SinglePartition", plan)
    plan_above_scan = plan[: plan.index("case_reports.parquet")]
    if "- Exchange" in plan_above_scan:
        assert "Aggregate" in plan_above_scan.rpartition("- Exchange")[2]


def test_top_areas_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_query_plan(trends.top_areas_by_month(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


def test_areas_are_not_broadcast_above_auto_broadcast_threshold(spark, sample_dir):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in get_query_plan(
            trends.area_incidence_14_day(spark, sample_dir)
        )


@pytest.mark.parametrize(("n_rows", "is_broadcast"), [(10, True), (11, False)])
def test_broadcast_hint_depends_on_row_count(spark, n_rows, is_broadcast):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(n_rows), max_rows=10), "id"
        )
        assert ("Broadcast" in get_query_plan(joined_df)) == is_broadcast


def test_latest_per_area_day_sorts_only_rows_with_duplicate_keys(spark, sample_dir):
    plan = get_query_plan(get_latest_per_area_day(case_reports(spark, sample_dir)))
    unique_keys_plan, _, duplicate_keys_plan = plan.partition("SortAggregate")
    assert "BroadcastHashJoin" in unique_keys_plan and not re.search(
        "Sort|- Exchange", unique_keys_plan
    )
    assert "BroadcastHashJoin" in duplicate_keys_plan.rpartition("Sort ")[2]


def test_incremental_totals_prunes_partitions_for_each_load(
    spark, sample_dir, monkeypatch
):
    original_add_load = totals.totals.add_load_to_totals
    plans = []

    def add_load_spy(table, reports_df, load_number):
        plans.append(get_query_plan(reports_df))
        original_add_load(table, reports_df, load_number)

    monkeypatch.setattr(totals.totals, "add_load_to_totals", add_load_spy)
    totals.incremental_monthly_totals(spark, sample_dir)
    assert plans and all(
        re.search(r"PartitionFilters: \[[^]]*load#\d+ = \d", plan) for plan in plans
    )


def test_reproduction_number_partition_count_scales_with_area_days(spark, sample_dir):
    area_days_df = (
        case_reports(spark, sample_dir)
        .select("area_id", "date_rep")
        .dropna()
        .distinct()
    )
    with scoped_settings(spark, {TASK_ROWS_SETTING: str(area_days_df.count() // 30)}):
        weekly_estimates_df = models.estimate_reproduction_number(spark, sample_dir)
    (n_partitions,) = re.findall(
        r"- Exchange hashpartitioning\(.*, (\d+)\)", get_query_plan(weekly_estimates_df)
    )
    assert int(n_partitions) >= 30
    assert_same_rows(
        weekly_estimates_df, models.estimate_reproduction_number(spark, sample_dir)
    )
