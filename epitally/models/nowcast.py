"""Nowcasting of recent daily case totals, adjusted for late-arriving reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitally.functions.dates import load_delay_days, timestamp_ntz_literal
from epitally.functions.measures import share, total
from epitally.operators.filters import filter_non_empty
from epitally.schemas import COUNTRY


def nowcast(
    reports: DataFrame, today: date, train_before: date, n_days: int = 14
) -> DataFrame:
    """Return each country's daily `known_cases` and `expected_cases` for `n_days` ending `today`.

    Uses only deduplicated reports with positive cases that were loaded by the end of `today`.
    For a day that is d days old, `completeness` is the share of the country's cases dated before
    `train_before` that were loaded within d days.
    """
    first_day = today - timedelta(n_days - 1)
    if train_before > first_day:
        raise ValueError("the training days must end before the estimated days begin")
    report_date = F.col("date_rep")
    cases = F.col("cases")
    is_training = report_date < train_before
    # Load delays and ages share one column, so a cumulative sum gives the completeness at each age.
    days = F.when(is_training, load_delay_days()).otherwise(
        F.datediff(F.lit(today), report_date)
    )
    cases_by_delay = (
        filter_non_empty(reports, COUNTRY)
        .filter(
            (F.col("load_ts") < timestamp_ntz_literal(today + timedelta(1)))
            & (cases > 0)
        )
        .filter(is_training | report_date.between(first_day, today))
        .select(
            "report_id",
            COUNTRY,
            cases,
            is_training.alias("training"),
            days.alias("days"),
        )
        .distinct()
        .groupBy(COUNTRY, "days")
        .agg(
            total(F.when(F.col("training"), cases)).alias("arrived"),
            F.sum(F.when(~F.col("training"), cases)).alias("known_cases"),
        )
    )
    country_window = Window.partitionBy(COUNTRY)
    arrived = F.sum("arrived")
    completeness = share(
        arrived.over(country_window.orderBy("days")), arrived.over(country_window)
    )
    return (
        cases_by_delay.withColumn("completeness", completeness)
        .filter(F.col("known_cases").isNotNull())
        .select(
            COUNTRY,
            F.date_sub(F.lit(today), "days").alias("date_rep"),
            "known_cases",
            "completeness",
            share("known_cases", "completeness").alias("expected_cases"),
        )
    )
