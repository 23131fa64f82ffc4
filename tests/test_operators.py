"""Tests for the filter, aggregate and join operators."""

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from epitally.operators.aggregates import group_sum, latest_per_key
from epitally.operators.filters import (
    filter_equal,
    filter_non_empty,
    filter_in,
    filter_by_key_ranges,
)
from epitally.operators.joins import cogroup, join_null_safe, key_by
from epitally.operators.partitions import TASK_ROWS_SETTING
from epitally.operators.spans import partition_by_range, compute_value_spans
from epitally.session import scoped_settings
from tests.support import assert_same_rows, create_df_from_ddl, get_query_plan


@pytest.fixture
def left(spark):
    return create_df_from_ddl(
        spark, "k string, a int", [("x", 1), ("x", 2), (None, 3), ("", None)]
    )


@pytest.fixture
def right(spark):
    return create_df_from_ddl(spark, "k string, b int", [("x", 7), (None, 8), ("X", 9)])


def test_filters_match_exactly_and_exclude_nulls(left, right):
    assert_same_rows(filter_in(right, "k", ["x", None]), [("x", 7)])
    assert_same_rows(filter_equal(left, "k", ""), [("", None)])
    assert_same_rows(filter_non_empty(left, "k", "a"), [("x", 1), ("x", 2)])


@pytest.mark.parametrize(
    ("column", "value"), [("K", "x"), ("absent", ""), ("a", "x"), ("k", 1)]
)
def test_filter_equal_returns_no_rows_on_missing_column_or_type_mismatch(
    left, column, value
):
    filtered_df = filter_equal(left, column, value)
    assert filtered_df.columns == left.columns
    assert filtered_df.isEmpty()


def test_range_filter_is_inclusive_and_returns_no_rows_for_empty_keys(left):
    assert_same_rows(
        filter_by_key_ranges(left, left.filter("a > 1"), "a"), [("x", 2), (None, 3)]
    )
    assert filter_by_key_ranges(left, left.limit(0), "a").isEmpty()


@pytest.mark.parametrize("offset", [0, -3000, 10**15])
def test_range_filter_excludes_gap_between_outlier_and_other_keys(spark, offset):
    expected = [(offset + n,) for n in (*range(5000, 5200), 7)]
    keys_df = create_df_from_ddl(spark, "id long", [(None,), *expected, *expected])
    assert_same_rows(
        filter_by_key_ranges(spark.range(offset, offset + 6000), keys_df, "id"),
        expected,
    )


def test_range_filter_keeps_all_sparse_and_extreme_keys(spark):
    values = [
        (n,)
        for n in (*(n**7 for n in range(-300, 300)), -(2**63), 2**63 - 2, 2**63 - 1)
    ]
    df = create_df_from_ddl(spark, "id long", values)
    assert_same_rows(filter_by_key_ranges(df, df, "id"), values)


def test_range_filter_with_precomputed_spans_does_not_rescan_keys(spark):
    spans = compute_value_spans(spark.range(3, 5), "id")
    unreadable_df = spark.range(3, 5).filter(F.raise_error("read again").isNull())
    assert_same_rows(
        filter_by_key_ranges(spark.range(9), unreadable_df, "id", spans), [(3,), (4,)]
    )


@pytest.mark.parametrize("n_rows", [3000, 30_000])
def test_range_partitions_are_disjoint_and_size_bounded_without_sampling(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id * id - 500 AS id")
    with scoped_settings(spark, {TASK_ROWS_SETTING: "1000"}):
        partitioned_df = partition_by_range(df, ["id"], compute_value_spans(df, "id"))
    assert "rangepartitioning" not in get_query_plan(partitioned_df)
    stats_df = partitioned_df.groupBy(F.spark_partition_id()).agg(
        F.min("id"), F.max("id"), F.count("*")
    )
    partition_stats = sorted(row[1:] for row in stats_df.collect())
    assert all(
        previous[1] < current[0] for previous, current in pairwise(partition_stats)
    )
    assert (
        sum(n for *_, n in partition_stats) == n_rows
        and max(n for *_, n in partition_stats) <= 1000
    )


def test_range_partitioning_splits_skewed_span_by_secondary_key(spark):
    df = spark.range(300_000).selectExpr("if(id % 2 = 0, 7, id) AS k", "id")
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partitioned_df = partition_by_range(
            df, ["k", "id"], compute_value_spans(df, "k")
        )
        assert (
            max(
                n
                for _, n in partitioned_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 75_000
        )


def test_group_sum_returns_zero_for_all_null_group(left):
    assert_same_rows(group_sum(left, ["k"], ["a"]), [("x", 3), (None, 3), ("", 0)])


def test_latest_per_key_keeps_row_with_null_ordering_value(left):
    latest_df = latest_per_key(left, ["k"], ["a"], count_as="n")
    assert_same_rows(latest_df, [("x", 2, 2), (None, 3, 1), ("", None, 1)])


def test_null_safe_join_matches_null_keys(left, right):
    matched = [("x", 1, 7), ("x", 2, 7), (None, 3, 8)]
    assert_same_rows(join_null_safe(left, right, ["k"]), matched)
    assert_same_rows(join_null_safe(left.hint("merge"), right, ["k"]), matched)
    unmatched = [("", None, None), ("X", None, 9)]
    assert_same_rows(join_null_safe(left, right, ["k"], "full"), matched + unmatched)


def test_key_by_preserves_all_columns(right):
    assert_same_rows(
        key_by(right.filter("b = 8"), ["k"]), [({"k": None}, {"k": None, "b": 8})]
    )


def test_cogroup_returns_all_keys_with_empty_arrays_for_unmatched_sides(left, right):
    grouped_df = cogroup(
        {"left": left, "right": right.withColumnRenamed("b", "a")}, ["k"]
    )
    assert_same_rows(
        grouped_df.select(
            "k", F.col("left.a").alias("left"), F.col("right.a").alias("right")
        ),
        [("x", [1, 2], [7]), (None, [3], [8]), ("", [None], []), ("X", [], [9])],
    )
