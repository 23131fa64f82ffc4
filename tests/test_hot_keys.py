"""Test that salting spreads a hot key (a third of all rows) across tasks without changing results."""

import pytest
from pyspark.sql import functions as F

from epitally.operators.skew import (
    HOT_ROWS_SETTING,
    flag_unmatched_keys,
    join_salted,
    with_group_aggregates,
)
from epitally.queries import comparisons, geography, quality, streams
from epitally.session import scoped_settings
from tests.support import assert_matches_sql, assert_same_rows
from tests.test_queries_against_sql import SQL_BY_QUERY

N_ROWS = 6000


@pytest.fixture
def as_if_large(spark):
    """Simulate a large dataset by forcing every join to shuffle into many partitions."""
    settings = {
        HOT_ROWS_SETTING: "100",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with scoped_settings(spark, settings):
        yield


@pytest.fixture(params=[4, 5, None], ids=["listed key", "unlisted key", "null key"])
def rows(spark, as_if_large, request):
    """Return a skewed DataFrame in which every third row has the same key `k`."""
    key = F.when(F.col("id") % 3 == 0, F.lit(request.param)).otherwise(
        F.col("id") % 1001
    )
    return spark.range(N_ROWS, numPartitions=32).withColumn("k", key)


@pytest.fixture
def even_keys(spark):
    return spark.range(0, 1001, 2).toDF("k")


def assert_balanced_partitions(df) -> None:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 7


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(rows, even_keys, how):
    lookup_df = even_keys.withColumn("answer", F.explode(F.lit(["a", "b"])))
    joined_df = join_salted(rows, lookup_df, ["k"], how)
    assert_same_rows(joined_df, rows.join(lookup_df, "k", how))
    assert_balanced_partitions(joined_df)


def test_flag_unmatched_keys_balances_duplicate_rows_across_partitions(rows, even_keys):
    flagged_df = flag_unmatched_keys(rows.select("k"), even_keys, "k", "odd")
    assert_same_rows(flagged_df, rows.selectExpr("k", "coalesce(k % 2 = 1, true)"))
    assert_balanced_partitions(flagged_df)


def test_group_aggregates_match_unbounded_window(rows):
    salted_df = with_group_aggregates(
        rows, ["k"], "id", {"all": (F.sum, "id"), "least": (F.min, "id")}
    )
    window_exprs = (f"{name}(id) OVER (PARTITION BY k)" for name in ("sum", "min"))
    assert_same_rows(salted_df, rows.selectExpr("*", *window_exprs))
    assert_balanced_partitions(salted_df)


@pytest.mark.parametrize(
    "query",
    [
        geography.area_hierarchy_totals,
        geography.outbreak_clusters,
        geography.area_neighborhood_rates,
        quality.validate_and_quarantine,
        streams.stream_match_quick_revisions,
    ],
    ids=lambda query: query.__name__,
)
def test_results_match_sql_when_nearly_all_keys_are_hot(spark, odd_dir, query):
    with scoped_settings(spark, {HOT_ROWS_SETTING: "1"}):
        assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)


@pytest.mark.parametrize(
    "query",
    [quality.latest_report_per_area_day, comparisons.compare_gb_nl_corrected],
    ids=lambda query: query.__name__,
)
def test_duplicate_area_days_above_broadcast_limit_use_salted_join(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr("epitally.plans.quality._BROADCAST_CONTESTS", 0)
    with scoped_settings(spark, {HOT_ROWS_SETTING: "2"}):
        assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)
