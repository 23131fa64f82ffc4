"""Sums, ratios and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnLike, as_column
from epitally.functions.defaults import zero_if_null

RATE_BASE = 100_000


def total(column: ColumnLike) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(column))


def checked_sum(column: ColumnLike, name: str) -> Column:
    """Sum a column, raising on 64-bit overflow even without ANSI mode. All-null input gives null."""
    overflow_error = F.raise_error(
        F.lit(f"overflow: the sum of {name} needs more than 64 bits")
    )
    return F.when(F.count(column) > 0, F.coalesce(F.try_sum(column), overflow_error))


def report_totals(count_alias: str = "n_rows") -> list[Column]:
    """Return the standard report aggregates: row count, total cases and total deaths."""
    return [
        F.count("*").alias(count_alias),
        total("cases").alias("sum_cases"),
        total("deaths").alias("sum_deaths"),
    ]


def share(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return as_column(numerator) / F.when(denominator > 0, denominator)


def rate_per_100k(count: ColumnLike, population: ColumnLike) -> Column:
    """Return the rate per 100,000 people, or null if the population is not positive."""
    return share(as_column(count).cast("double") * RATE_BASE, population)


def meets_rate_threshold(
    count: ColumnLike, population: ColumnLike, per_100k: int
) -> Column:
    """Check whether the rate per 100,000 people is at least `per_100k`, using exact arithmetic."""
    count, population = (
        as_column(c).cast("decimal(19,0)") for c in (count, population)
    )
    return count * RATE_BASE >= population * per_100k
