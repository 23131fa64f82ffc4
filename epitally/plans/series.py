"""Aggregate reports into time series.

Every window in the library runs over such a series, never over raw reports. Series length is
bounded by the date range, so high-volume areas or countries do not skew window partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.blocks import CalendarBlocks
from epitally.functions.dates import month_start, week_start
from epitally.functions.measures import total
from epitally.operators.filters import filter_non_empty


def daily(
    reports: DataFrame, *keys: str, counts: Sequence[str] = ("cases",)
) -> DataFrame:
    """Sum `counts` by `keys` and `date_rep`, excluding reports with a missing key or date."""
    return _aggregate_series(reports, keys, F.col("date_rep"), counts)


def aggregate_weekly(
    reports: DataFrame, *keys: str, counts: Sequence[str] = ("cases",)
) -> DataFrame:
    """Sum `counts` by `keys` and `week_start`, excluding reports with a missing key or date."""
    return _aggregate_series(
        reports, keys, week_start("date_rep").alias("week_start"), counts
    )


def aggregate_monthly(
    reports: DataFrame, *keys: str, counts: Sequence[str] = ("cases",)
) -> DataFrame:
    """Sum `counts` by `keys` and `month_start`, excluding reports with a missing key or date."""
    return _aggregate_series(
        reports, keys, month_start("date_rep").alias("month_start"), counts
    )


def aggregate_daily_by_area(reports: DataFrame) -> DataFrame:
    """Sum cases by area and day, partitioned by area for downstream window functions."""
    return _aggregate_area_series(
        reports, CalendarBlocks(period_days=1, n_periods=16), "date_rep", ["cases"]
    )


def aggregate_weekly_by_area(
    reports: DataFrame, counts: Sequence[str] = ("cases",)
) -> DataFrame:
    """Sum `counts` by area and `week_start`, partitioned as in `aggregate_daily_by_area`."""
    return _aggregate_area_series(
        reports, CalendarBlocks(period_days=7, n_periods=8), "week_start", counts
    )


def get_populated_areas(areas: DataFrame) -> DataFrame:
    """Return the ID and population of areas with a positive population."""
    return areas.filter(F.col("population") > 0).select("area_id", "population")


def _aggregate_series(
    reports: DataFrame, keys: Sequence[str], period: Column, counts: Sequence[str]
) -> DataFrame:
    sums = (total(name).alias(name) for name in counts)
    return (
        filter_non_empty(reports, "date_rep", *keys).groupBy(*keys, period).agg(*sums)
    )


def _aggregate_area_series(
    reports: DataFrame, blocks: CalendarBlocks, period: str, counts: Sequence[str]
) -> DataFrame:
    """Sum `counts` by area and period.

    Aggregating at this grain barely reduces the row count, so periods are packed into array
    blocks for both shuffles.
    """
    return (
        filter_non_empty(reports, "date_rep", "area_id")
        .groupBy("area_id", blocks.start("date_rep").alias("block_start"))
        .agg(*(blocks.sums(name, "date_rep").alias(name) for name in counts))
        .repartition("area_id")
        .withColumn(
            "index", F.explode(F.sequence(F.lit(0), F.lit(blocks.n_periods - 1)))
        )
        .select(
            "area_id",
            blocks.period_start("block_start", "index").alias(period),
            *(F.get(name, "index").alias(name) for name in counts),
        )
        .filter(F.col(counts[0]).isNotNull())
    )
