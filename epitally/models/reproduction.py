"""Estimation of the effective reproduction number R per area and week.

Follows Cori, Ferguson, Fraser and Cauchemez (2013). Daily cases are Poisson distributed with mean
R times the infection pressure: the sum of earlier cases, weighted by the serial interval
distribution. With R constant over a week and a gamma prior, the posterior is also gamma, with the
week's cases added to its shape and the week's pressure to its rate.
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.functions.dates import (
    day_ordered_window,
    day_lag_window,
    trailing_days_window,
    week_start,
)
from epitally.functions.measures import total
from epitally.functions.statistics import gamma_quantile
from epitally.operators.aggregates import latest_per_key
from epitally.operators.filters import filter_non_empty
from epitally.operators.partitions import bounded_tasks, get_task_count
from epitally.schemas import COUNTRY
from epitally.session import Batches, map_batches
from epitally.storage.scratch import materialize_counted

# A weak prior that is centred on a steady epidemic: mean 1, standard deviation 1.
PRIOR_SHAPE = PRIOR_RATE = 1.0
# With this many cases in a week, the posterior's coefficient of variation is under 30%.
RELIABLE_CASES = 12
# Case dates are too imprecise to be reliable when a report covers more days than this.
RELIABLE_COVERED_DAYS = 14
# A day is included in the estimate only if the preceding days with known counts account for at
# least this share of the serial interval's weight.
MIN_KNOWN_WEIGHT = 0.5


def serial_interval(
    mean: float = 4.7, sd: float = 2.9, n_days: int = 14
) -> list[float]:
    """Return the discretised serial interval probabilities for days 1 to `n_days`.

    The distribution is log-normal; the defaults are those of Nishiura et al. (2020) for COVID-19.
    """
    variance = math.log1p((sd / mean) ** 2)
    log_dist = NormalDist(math.log(mean) - variance / 2, math.sqrt(variance))
    cdf = [0.0, *(log_dist.cdf(math.log(day + 0.5)) for day in range(1, n_days + 1))]
    return [(high - low) / cdf[-1] for low, high in pairwise(cdf)]


def reproduction_numbers(
    reports: DataFrame,
    areas: DataFrame,
    interval_pmf: Sequence[float] = tuple(serial_interval()),
    credible_level: float = 0.95,
    reliable_covered_days: int = RELIABLE_COVERED_DAYS,
) -> DataFrame:
    """Estimate `r_mean`, `r_low` and `r_high` for each known area and week its reports cover.

    `n_days` counts the days included in the estimate, and `cases` and `pressure` are summed over
    them. Estimates are null when pressure is 0. The credible interval reflects only sampling noise
    in the counts, not backlogs, imported cases or a misspecified `interval_pmf`.

    `unjudged_cases` holds the excluded cases: first reports, corrections, and days with too little
    history. Together with `cases` it sums to the total of the latest daily reports. A week is not
    `reliable` if it or its pressure depends on a report covering more than `reliable_covered_days`.
    """
    known_areas = areas.select("area_id", COUNTRY)
    weeks = _daily_cases_by_week(reports).join(known_areas, "area_id")
    weekly_totals = _cases_and_pressure(weeks, interval_pmf)

    shape = PRIOR_SHAPE + F.col("cases")
    rate = F.when(F.col("pressure") > 0, PRIOR_RATE + F.col("pressure"))
    return weekly_totals.withColumns(
        {
            "r_mean": shape / rate,
            "r_low": gamma_quantile(shape, rate, (1 - credible_level) / 2),
            "r_high": gamma_quantile(shape, rate, (1 + credible_level) / 2),
            "reliable": rate.isNotNull()
            & (F.col("cases") >= RELIABLE_CASES)
            & (F.col("longest_gap") <= reliable_covered_days),
        }
    )


def _latest_by_area(reports: DataFrame) -> DataFrame:
    """Return the latest `cases` per area and day, partitioned by area into bounded-size tasks.

    Rows per area are bounded by the number of calendar days. Later steps reuse this partitioning.
    """
    spark = reports.sparkSession
    keys = ["area_id", "date_rep"]
    valid_df = filter_non_empty(reports, *keys).select(
        *keys, "load_ts", "report_id", "cases"
    )
    with bounded_tasks(spark, reports.count()):
        latest = latest_per_key(valid_df, keys, ["load_ts", "report_id"]).select(
            *keys, "cases"
        )
        latest, n_rows = materialize_counted(latest, "latest-cases")
    return latest.repartition(get_task_count(spark, n_rows), "area_id")


def _daily_cases_by_week(reports: DataFrame) -> DataFrame:
    """Build a `days` array of seven daily case counts per area and week, null where unknown.

    Each day's latest report is spread evenly over the days since the area's previous report.
    First reports, null counts and negative corrections carry no information on new cases, so they
    are summed as `undated`.
    """
    latest = _latest_by_area(reports)
    gap = F.datediff(
        "date_rep", F.lag("date_rep").over(day_ordered_window("area_id", "date_rep"))
    )
    is_datable = F.col("gap").isNotNull() & (F.col("cases") >= 0)
    spans = latest.withColumn("gap", gap).select(
        "area_id",
        F.date_sub("date_rep", F.when(is_datable, F.col("gap") - 1).otherwise(0)).alias(
            "first_day"
        ),
        F.col("date_rep").alias("last_day"),
        F.when(is_datable, F.col("cases") / F.col("gap")).alias("per_day"),
        F.when(is_datable, F.col("gap")).otherwise(0).alias("gap"),
        F.when(is_datable, 0).otherwise(F.col("cases")).cast("double").alias("undated"),
    )
    mondays = F.sequence(
        F.unix_date(week_start("first_day")), F.unix_date("last_day"), F.lit(7)
    )

    def get_weekday_cases(weekday: int) -> Column:
        in_span = F.date_add("week_start", weekday).between(
            F.col("first_day"), F.col("last_day")
        )
        return F.max(F.when(in_span, F.col("per_day")))

    return (
        spans.withColumn("monday", F.explode(mondays))
        .withColumn("week_start", F.date_from_unix_date("monday"))
        .groupBy("area_id", "week_start")
        .agg(
            F.array(*map(get_weekday_cases, range(7))).alias("days"),
            F.max("gap").alias("gap"),
            total("undated").alias("undated"),
        )
    )


def _cases_and_pressure(weeks: DataFrame, interval_pmf: Sequence[float]) -> DataFrame:
    """Count each week's included days as `n_days` and sum their `cases` and infection `pressure`."""
    n_lookback_weeks = math.ceil(len(interval_pmf) / 7)
    null_week = F.array_repeat(F.lit(None).cast("double"), 7)

    def get_lagged_days(lag_weeks: int) -> Column:
        lag_window = day_lag_window("area_id", "week_start", 7 * lag_weeks)
        return F.coalesce(F.first("days").over(lag_window), null_week)

    keys = ["area_id", COUNTRY, "week_start", "longest_gap"]
    longest_gap = F.max("gap").over(
        trailing_days_window("area_id", "week_start", 7 * n_lookback_weeks + 1)
    )
    history = F.concat(*map(get_lagged_days, range(n_lookback_weeks, 0, -1)), "days")
    histories = weeks.withColumns({"longest_gap": longest_gap, "history": history})
    histories = histories.select(*keys, "undated", "history")

    # weights[i, j] is the weight of history day i in the infection pressure on weekday j.
    weights = np.zeros((7 * (n_lookback_weeks + 1), 7))
    for weekday in range(7):
        day = 7 * n_lookback_weeks + weekday
        weights[day - len(interval_pmf) : day, weekday] = interval_pmf[::-1]

    def compute_totals(batches: Batches) -> Batches:
        for batch in batches:
            days = batch["history"].flatten().to_numpy(zero_copy_only=False)
            days = days.reshape(batch.num_rows, len(weights))
            known = ~np.isnan(days)
            cases = np.nan_to_num(days)
            known_weight = np.einsum("ri,ij->rj", known, weights)
            included = known[:, -7:] & (known_weight >= MIN_KNOWN_WEIGHT)
            # Renormalising imputes missing days with the weighted mean of the known ones.
            pressure = np.einsum("ri,ij->rj", cases, weights) / np.where(
                included, known_weight, 1
            )
            excluded_cases = cases[:, -7:].sum(axis=1, where=~included)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in keys},
                    "n_days": included.sum(axis=1),
                    "cases": cases[:, -7:].sum(axis=1, where=included),
                    "pressure": pressure.sum(axis=1, where=included),
                    "unjudged_cases": batch["undated"].to_numpy() + excluded_cases,
                }
            )

    totals_schema = StructType.fromDDL(
        "n_days bigint, cases double, pressure double, unjudged_cases double"
    )
    return map_batches(
        histories,
        compute_totals,
        StructType([*histories.schema[: len(keys)], *totals_schema]),
    )
