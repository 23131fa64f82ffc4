"""Edge-case tests for column expressions."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from epitally.functions.blocks import CalendarBlocks
from epitally.functions.dates import time_bucket_number, trailing_sum, week_start
from epitally.functions.defaults import column_or_default, month_as_text, null_if_blank
from epitally.functions.measures import meets_rate_threshold, share
from epitally.functions.statistics import correlation, gamma_quantile
from epitally.functions.text import ascii_upper
from tests.support import assert_same_rows, day, create_df_from_ddl, to_tuples


def evaluate_expression(spark, data_type: str, values: list, expression) -> list:
    df = create_df_from_ddl(spark, f"x {data_type}", [(value,) for value in values])
    return [value for (value,) in to_tuples(df.select(expression))]


def test_only_empty_string_and_numeric_zero_are_blank(spark):
    assert evaluate_expression(spark, "string", ["", " ", "0"], null_if_blank("x")) == [
        None,
        " ",
        "0",
    ]
    assert evaluate_expression(
        spark, "int", [0, -1], null_if_blank("x", IntegerType())
    ) == [None, -1]
    month_expr = month_as_text("x", IntegerType())
    assert evaluate_expression(spark, "int", [0, 3, None], month_expr) == [
        None,
        "3",
        None,
    ]


def test_default_replaces_missing_column_but_not_null_value(spark):
    df = create_df_from_ddl(spark, "x string", [(None,)])
    columns = (column_or_default(df, name, "none") for name in ("x", "X", "y"))
    assert tuple(df.select(*columns).first()) == (None, "none", "none")


def test_weeks_start_on_monday_across_year_and_epoch_boundaries(spark):
    dates = [date(2021, 1, 3), date(2021, 1, 4), date(1970, 1, 1)]
    mondays = [date(2020, 12, 28), date(2021, 1, 4), date(1969, 12, 29)]
    assert evaluate_expression(spark, "date", dates, week_start("x")) == mondays


def test_timestamp_at_cutoff_falls_in_later_bucket(spark):
    cutoff = datetime(2020, 7, 1)
    timestamps = [cutoff - datetime.resolution, cutoff, datetime(2030, 1, 1)]
    bucket = time_bucket_number("x", [date(2020, 7, 1), date(2021, 1, 1)])
    assert evaluate_expression(spark, "timestamp_ntz", [*timestamps, None], bucket) == [
        1,
        2,
        3,
        1,
    ]


def test_trailing_sum_window_spans_days_not_rows(spark):
    rows = [
        (1, day(0), 1),
        (1, day(6), 10),
        (1, day(7), 100),
        (1, day(30), 1000),
        (2, day(7), 5),
    ]
    df = create_df_from_ddl(spark, "area int, day date, n int", rows)
    sums_df = df.select(trailing_sum("n", "area", "day", 7))
    assert_same_rows(sums_df, [(1,), (11,), (110,), (1000,), (5,)])


def test_weekly_blocks_start_on_monday_and_distinguish_missing_from_zero(spark):
    monday = date(1969, 12, 15)
    blocks = CalendarBlocks(period_days=7, n_periods=3)
    rows = [(monday, 1), (monday + timedelta(6), 2), (monday + timedelta(20), None)]
    df = create_df_from_ddl(spark, "day date, n int", rows)
    block_sums_df = df.groupBy(blocks.start("day")).agg(blocks.sums("n", "day"))
    assert_same_rows(block_sums_df, [(monday, [3, None, 0])])


def test_share_is_null_unless_denominator_is_positive(spark):
    assert evaluate_expression(
        spark, "int", [4, 0, -4, None], share(F.lit(1), "x")
    ) == [0.25, None, None, None]


def test_rate_threshold_is_exact_beyond_double_precision(spark):
    condition = meets_rate_threshold("x", F.lit(9 * 10**18), per_100k=500)
    assert evaluate_expression(
        spark, "long", [45 * 10**15, 45 * 10**15 - 1], condition
    ) == [True, False]


def test_ascii_upper_changes_only_ascii_letters(spark):
    assert evaluate_expression(
        spark, "string", ["gbr", "ıßｇé"], ascii_upper(F.col("x"))
    ) == ["GBR", "ıßｇé"]


def test_correlation_with_constant_column_is_null(spark):
    df = create_df_from_ddl(
        spark, "x int, y int, flat int", [(1, 6, 5), (2, 4, 5), (3, 2, 5)]
    )
    assert_same_rows(
        df.agg(correlation("x", "y"), correlation("x", "flat")), [(-1.0, None)]
    )


@pytest.mark.parametrize("probability", [0.025, 0.975])
def test_gamma_quantiles_approximate_empirical_quantiles(spark, probability):
    shapes = [1.0, 3.5, 13.0, 500.0]
    quantile = gamma_quantile(F.col("x"), F.lit(2.0), probability)
    estimates = evaluate_expression(spark, "double", shapes, quantile)
    for shape, estimate in zip(shapes, estimates):
        sample = np.random.default_rng(0).gamma(shape, 1 / 2.0, 2_000_000)
        assert math.isclose(
            estimate, np.quantile(sample, probability), abs_tol=0.03 * shape / 2.0
        )
