"""Detect reporting gaps and measure load delays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.functions.dates import day_ordered_window, load_delay_days
from epitally.functions.defaults import null_if_blank
from epitally.functions.measures import total
from epitally.operators.filters import filter_non_empty
from epitally.schemas import COUNTRY


def detect_reporting_gaps(
    reports: DataFrame, areas: DataFrame, max_days: int = 14
) -> DataFrame:
    """Find gaps longer than `max_days` between an area's consecutive report dates.

    If an area has stopped reporting, `next_report` is null and the gap extends to the latest date
    across all reports. An area with no dated reports gets a single row with null gap columns.
    """
    dated_reports = filter_non_empty(reports, "date_rep")
    # No gap fits within a block of max_days + 1 days, so only a block's first and last day matter.
    block = F.floor(F.unix_date("date_rep") / (max_days + 1))
    blocks = (
        filter_non_empty(dated_reports, "area_id")
        .groupBy("area_id", block)
        .agg(
            F.min("date_rep").alias("first_report"),
            F.max("date_rep").alias("last_report"),
        )
    )
    next_report = F.lead("first_report").over(
        day_ordered_window("area_id", "last_report")
    )
    latest_date = dated_reports.agg(F.max("date_rep")).scalar()
    return (
        areas.select("area_id")
        .join(blocks, "area_id", "left")
        .select("area_id", "last_report", next_report.alias("next_report"))
        .withColumn(
            "gap_days",
            F.datediff(F.coalesce("next_report", latest_date), "last_report"),
        )
        .filter((F.col("gap_days") > max_days) | F.col("last_report").isNull())
    )


def summarize_delays_by_country(reports: DataFrame, late_days: int = 7) -> DataFrame:
    """Count late and early reports and compute exact delay percentiles per country.

    Duplicate reports are counted once. Percentiles are computed from a histogram of delays in
    days, which avoids sorting each country's reports.
    """
    delay, n_reports = F.col("delay"), F.col("count")
    histogram = (
        filter_non_empty(reports, "date_rep")
        .withColumns({COUNTRY: null_if_blank(COUNTRY), "delay": load_delay_days()})
        .select("report_id", COUNTRY, "delay")
        .distinct()
        .groupBy(COUNTRY, "delay")
        .count()
    )
    country_window = Window.partitionBy(COUNTRY)
    cumulative_counts = histogram.withColumns(
        {
            "n_within": F.sum(n_reports).over(country_window.orderBy(delay)),
            "n_all": F.sum(n_reports).over(country_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(F.when(F.col("n_within") * 100 >= F.col("n_all") * percent, delay))

    return cumulative_counts.groupBy(COUNTRY).agg(
        total(n_reports).alias("n_reports"),
        total(F.when(delay > late_days, n_reports)).alias("n_late"),
        total(F.when(delay < 0, n_reports)).alias("n_early"),
        compute_percentile(50).alias("median_days"),
        compute_percentile(95).alias("p95_days"),
        F.max(delay).alias("max_days"),
    )
