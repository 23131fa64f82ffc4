"""Linear regression of deaths on lagged cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.dates import day_lag_window
from epitally.functions.statistics import correlation, has_multiple_values
from epitally.operators.filters import filter_non_empty
from epitally.plans import series
from epitally.schemas import COUNTRY, COUNT_COLUMNS


def fit_death_lines(
    reports: DataFrame, areas: DataFrame, lag_weeks: int = 2, min_observations: int = 10
) -> DataFrame:
    """Fit a per-country OLS regression of areas' weekly deaths on cases `lag_weeks` earlier.

    Both weeks must have reports, and an area's country is taken from `areas`. A country needs at
    least `min_observations` such pairs and two distinct case counts. Coefficients are computed from
    running moments, so all countries are fitted in one aggregation.
    """
    lag_window = day_lag_window("area_id", "week_start", 7 * lag_weeks)
    observations = (
        series.aggregate_weekly_by_area(reports, COUNT_COLUMNS)
        .join(filter_non_empty(areas, COUNTRY).select("area_id", COUNTRY), "area_id")
        .select(
            COUNTRY,
            F.max("cases").over(lag_window).alias("x"),
            F.col("deaths").alias("y"),
        )
        .filter(F.col("x").isNotNull())
    )
    slope = F.when(
        has_multiple_values("y"), F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))
    ).otherwise(0.0)
    return (
        observations.groupBy(COUNTRY)
        .agg(
            F.count("*").alias("n_obs"),
            slope.alias("slope"),
            (F.avg("y") - slope * F.avg("x")).alias("intercept"),
            F.pow(correlation("x", "y"), 2).alias("r_squared"),
            has_multiple_values("x").alias("determined"),
        )
        .filter((F.col("n_obs") >= min_observations) & F.col("determined"))
        .drop("determined")
    )
