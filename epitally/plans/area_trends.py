"""Epidemic trends by area. Reports without a date or an area are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitally.functions.dates import day_ordered_window, trailing_sum
from epitally.functions.measures import rate_per_100k, meets_rate_threshold
from epitally.plans import series


def compute_incidence(
    reports: DataFrame, areas: DataFrame, n_days: int = 14
) -> DataFrame:
    """Compute the trailing `n_days` case count and rate per known area and reporting day."""
    trailing_cases = trailing_sum("cases", "area_id", "date_rep", n_days)
    daily_totals = series.aggregate_daily_by_area(reports).join(
        areas.select("area_id", "population"), "area_id"
    )
    return daily_totals.withColumn("cases", trailing_cases).select(
        "area_id",
        "date_rep",
        F.col("cases").alias(f"cases_{n_days}d"),
        rate_per_100k("cases", "population").alias(f"rate_{n_days}d"),
    )


def detect_surges(
    reports: DataFrame, areas: DataFrame, min_rate_per_100k: int = 100
) -> DataFrame:
    """Find each area's runs of consecutive weeks meeting the rate threshold, with earliest peaks."""
    surge_weeks = (
        series.aggregate_weekly_by_area(reports)
        .join(series.get_populated_areas(areas), "area_id")
        .filter(meets_rate_threshold("cases", "population", min_rate_per_100k))
    )
    # Gaps and islands: date minus 7 * row number is constant across consecutive weeks.
    epoch_day = F.unix_date("week_start")
    island_id = epoch_day - 7 * F.row_number().over(
        day_ordered_window("area_id", "week_start")
    )
    return (
        surge_weeks.withColumn("run", island_id)
        .groupBy("area_id", "run")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").cast("int").alias("n_weeks"),
            F.sum("cases").alias("total_cases"),
            F.max_by("week_start", F.struct("cases", -epoch_day)).alias("peak_week"),
            F.max("cases").alias("peak_cases"),
        )
        .drop("run")
    )


def detect_backlog_spikes(
    reports: DataFrame, min_cases: int = 50, factor: int = 5, n_earlier: int = 7
) -> DataFrame:
    """Find days with at least `min_cases` and more than `factor` times the area's `baseline`.

    The baseline is the median of the area's previous `n_earlier` reporting days, where `n_earlier`
    must be odd. Days with less history are skipped.
    """
    if n_earlier % 2 == 0:
        raise ValueError("n_earlier must be odd, so that the median is a count")
    area_window = day_ordered_window("area_id", "date_rep")
    lag_cols = {
        f"back_{k}": F.lag("cases", k).over(area_window)
        for k in range(1, n_earlier + 1)
    }
    baseline = F.sort_array(F.array(*lag_cols))[n_earlier // 2]
    return (
        series.aggregate_daily_by_area(reports)
        .withColumns(lag_cols)
        .filter((F.col("cases") >= min_cases) & F.col(f"back_{n_earlier}").isNotNull())
        .select("area_id", "date_rep", "cases", baseline.alias("baseline"))
        .filter(F.col("cases") > factor * F.col("baseline").cast("decimal(19,0)"))
    )


def redistribute_negative_corrections(reports: DataFrame) -> DataFrame:
    """Adjust each area's daily cases by deducting negative corrections from the latest prior days.

    `adjusted_total` is the minimum running total from that day onward, floored at 0. Its daily
    increase, `adjusted_cases`, is therefore never negative.
    """
    # Descending date order turns this into a running minimum, which takes one sort and linear time.
    desc_window = Window.partitionBy("area_id").orderBy(F.desc("date_rep"))
    current_and_later = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    prior_total = F.sum("cases").over(full_window) - F.sum("cases").over(
        current_and_later
    )
    min_running_total = F.min(F.col("before") + F.col("cases")).over(current_and_later)
    adjusted_total = F.greatest("lowest", F.lit(0))
    adjusted_prior_total = F.greatest(F.least("lowest", "before"), F.lit(0))
    return (
        series.aggregate_daily_by_area(reports)
        .withColumn("before", prior_total)
        .withColumn("lowest", min_running_total)
        .select(
            "area_id",
            "date_rep",
            F.col("cases").alias("raw_cases"),
            (adjusted_total - adjusted_prior_total).alias("adjusted_cases"),
            adjusted_total.alias("adjusted_total"),
        )
    )
