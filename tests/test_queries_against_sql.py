"""Tests that queries with a SQL equivalent return the same columns, types and rows as DuckDB."""

import pytest

from epitally.queries import (
    common,
    comparisons,
    geography,
    history,
    jobs,
    models,
    quality,
    steps,
    streams,
    totals,
    trends,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    jobs.ingest_remote_cases: jobs.ALL_REPORTS_SQL,
    jobs.filter_europe_cases: common.EUROPEAN_REPORTS_SQL,
    jobs.aggregate_gb_nl_monthly: jobs.MONTHLY_COMPARISON_SQL,
    jobs.ingest_filter_aggregate: jobs.EUROPEAN_COMPARISON_SQL,
    jobs.daily_append_runs: jobs.TWO_APPENDED_COMPARISONS_SQL,
    jobs.dump_rows_as_text: jobs.ALL_REPORTS_SQL,
    jobs.filter_nested_reports: jobs.EUROPEAN_DETAILED_REPORTS_SQL,
    comparisons.cogroup_gb_nl_by_month: comparisons.DAILY_LISTS_BY_MONTH_SQL,
    comparisons.compare_country_pairs: comparisons.COUNTRY_PAIRS_SQL,
    comparisons.compare_gb_nl_integer_months: comparisons.LEGACY_COMPARISON_SQL,
    comparisons.compare_gb_nl_weekly: comparisons.WEEKLY_COMPARISON_SQL,
    comparisons.compare_gb_nl_per_capita: comparisons.PER_CAPITA_COMPARISON_SQL,
    comparisons.compare_gb_nl_by_snapshot: comparisons.COMPARISON_PER_SNAPSHOT_SQL,
    totals.clean_case_records: totals.CLEAN_RECORDS_SQL,
    totals.monthly_country_totals: totals.MONTHLY_TOTALS_SQL,
    totals.totals_across_layouts: totals.TOTALS_ACROSS_FEEDS_SQL,
    totals.rollup_case_totals: totals.ROLLUP_TOTALS_SQL,
    totals.age_band_totals: totals.AGE_BAND_TOTALS_SQL,
    totals.incremental_monthly_totals: totals.TOTALS_WITH_LAST_LOAD_SQL,
    quality.validate_and_quarantine: quality.QUARANTINE_REASONS_SQL,
    quality.reconcile_stage_losses: quality.STAGE_LOSSES_SQL,
    quality.repair_report_keys: quality.REPAIRED_KEYS_SQL,
    quality.profile_report_columns: quality.COLUMN_PROFILE_SQL,
    quality.latest_report_per_area_day: quality.LATEST_PER_AREA_DAY_SQL,
    quality.reporting_gaps: quality.REPORTING_GAPS_SQL,
    quality.reporting_delay_by_country: quality.DELAYS_BY_COUNTRY_SQL,
    history.refresh_latest_snapshot: history.LATEST_SNAPSHOT_SQL,
    history.load_snapshot_history: history.TOTALS_PER_SNAPSHOT_SQL,
    history.snapshot_changes: history.SNAPSHOT_CHANGES_SQL,
    history.report_version_history: history.REPORT_VERSIONS_SQL,
    history.merge_report_revisions: history.REVISED_REPORTS_SQL,
    trends.country_running_totals: trends.RUNNING_TOTALS_SQL,
    trends.lagged_fatality_ratio: trends.FATALITY_RATIOS_SQL,
    trends.top_areas_by_month: trends.TOP_AREAS_SQL,
    trends.lead_lag_against_gb: trends.LAGGED_CORRELATIONS_SQL,
    trends.area_incidence_14_day: trends.TWO_WEEK_INCIDENCE_SQL,
    trends.area_surge_periods: trends.SURGES_SQL,
    trends.flag_backlog_spikes: trends.BACKLOG_SPIKES_SQL,
    trends.absorb_negative_corrections: trends.REDISTRIBUTED_CORRECTIONS_SQL,
    geography.area_hierarchy_totals: geography.AREA_HIERARCHY_TOTALS_SQL,
    geography.outbreak_clusters: geography.OUTBREAKS_SQL,
    models.fit_deaths_on_cases: models.DEATH_REGRESSION_SQL,
    models.nowcast_late_reports: models.NOWCAST_SQL,
    streams.stream_filter_europe: common.EUROPEAN_REPORTS_SQL,
    streams.stream_compare_gb_nl: jobs.EUROPEAN_COMPARISON_SQL,
    streams.stream_drop_repeats: streams.DISTINCT_REPORTS_SQL,
    streams.stream_weekly_late_split: streams.WEEKLY_LATE_SPLIT_SQL,
    streams.stream_revised_totals: streams.REVISED_TOTALS_SQL,
    streams.stream_incidence_alerts: streams.INCIDENCE_ALERTS_SQL,
    streams.stream_match_quick_revisions: streams.QUICK_REVISIONS_SQL,
    steps.compared_records: steps.COMPARED_RECORDS_SQL,
    steps.totals_of_each_side: steps.TAGGED_TOTALS_SQL,
    steps.totals_keyed_by_period: steps.KEYED_TOTALS_SQL,
    steps.comparison_by_join: jobs.EUROPEAN_COMPARISON_SQL,
    steps.continents_seen_by_filter: steps.FEED_CONTINENTS_SQL,
    steps.feeds_side_by_side: steps.FEED_DAYS_SQL,
    comparisons.compare_gb_nl_as_loaded: comparisons.COMPARISON_AS_LOADED_SQL,
    comparisons.compare_gb_nl_corrected: comparisons.CORRECTED_COMPARISON_SQL,
    trends.country_growth_rates: trends.GROWTH_RATES_SQL,
    geography.area_neighborhood_rates: geography.NEIGHBORHOOD_RATES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
