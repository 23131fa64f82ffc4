"""Epidemic trends by country. Reports without a date or a country are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.functions.dates import (
    day_ordered_window,
    month_start,
    trailing_days_window,
    trailing_sum,
    week_start,
)
from epitally.functions.measures import share, total
from epitally.functions.statistics import correlation
from epitally.plans import series
from epitally.schemas import COUNTRY, COUNT_COLUMNS
from epitally.storage.scratch import materialize

# Slopes up to this value are treated as floating-point noise rather than growth.
_FLOAT_TOLERANCE = 1e-12


def compute_running_totals(reports: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each country's daily counts, running totals and moving average of cases."""
    cumulative_window = day_ordered_window(COUNTRY, "date_rep")
    trailing_cases = trailing_sum("cases", COUNTRY, "date_rep", window_days)
    return series.daily(reports, COUNTRY, counts=COUNT_COLUMNS).withColumns(
        {
            **{
                f"total_{name}": F.sum(name).over(cumulative_window)
                for name in COUNT_COLUMNS
            },
            f"avg_cases_{window_days}d": trailing_cases / window_days,
        }
    )


def compute_fatality_ratios(reports: DataFrame, lag_days: int = 14) -> DataFrame:
    """Compute each country's monthly case fatality ratio, with cases lagged by `lag_days`."""

    def build_month_struct(day: Column, is_report_month: bool) -> Column:
        return F.struct(
            month_start(day).alias("month_start"), F.lit(is_report_month).alias("own")
        )

    # Attribute deaths to the month of the report date, and cases to the month `lag_days` later.
    months = F.array(
        build_month_struct(F.col("date_rep"), True),
        build_month_struct(F.date_add("date_rep", lag_days), False),
    )
    is_unshifted = F.col("own")
    return (
        series.daily(reports, COUNTRY, counts=COUNT_COLUMNS)
        .select(COUNTRY, *COUNT_COLUMNS, F.inline(months))
        .groupBy(COUNTRY, "month_start")
        .agg(
            F.sum(F.when(is_unshifted, F.col("deaths"))).alias("deaths"),
            total(F.when(~is_unshifted, F.col("cases"))).alias("earlier_cases"),
        )
        .filter(F.col("deaths").isNotNull())
        .withColumn("fatality_ratio", share("deaths", "earlier_cases"))
    )


def get_top_areas(reports: DataFrame, n_areas: int = 3) -> DataFrame:
    """Return the top areas by cases for each country and month, with their `share` of its total.

    Ties are broken by the smaller id. Totals are computed separately from the ranking so that Spark
    can apply the top-N limit within each task before the shuffle.
    """
    group_keys = [COUNTRY, "month_start"]
    area_totals = series.aggregate_monthly(reports, COUNTRY, "area_id")
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("cases"), "area_id")
    )
    top_areas = area_totals.withColumn("place", rank).filter(F.col("place") <= n_areas)
    country_totals = area_totals.groupBy(*group_keys).agg(
        F.sum("cases").alias("all_cases")
    )
    return top_areas.join(country_totals, group_keys).select(
        *group_keys,
        "place",
        "area_id",
        "cases",
        share("cases", "all_cases").alias("share"),
    )


def compute_lagged_correlations(
    reports: DataFrame, against: str, max_lag_weeks: int = 8, min_weeks: int = 10
) -> DataFrame:
    """Correlate each country's weekly cases with the baseline country `against` at each lag.

    A positive `lag_weeks` means that the country lags the baseline. Missing weeks are not filled,
    and each lag requires at least `min_weeks` paired observations.
    """
    # Both sides of the join use this small aggregate, so materialize it to avoid a second scan.
    weekly_totals = materialize(
        series.aggregate_weekly(reports, COUNTRY), "country-weeks"
    )
    lags = F.sequence(F.lit(-max_lag_weeks), F.lit(max_lag_weeks))
    shifted_baseline = (
        weekly_totals.filter(F.col(COUNTRY) == against)
        .withColumn("lag_weeks", F.explode(lags))
        .select(
            "lag_weeks",
            F.date_add("week_start", 7 * F.col("lag_weeks")).alias("week_start"),
            F.col("cases").alias("baseline"),
        )
    )
    return (
        weekly_totals.filter(F.col(COUNTRY) != against)
        .join(shifted_baseline, "week_start")
        .groupBy(COUNTRY, "lag_weeks")
        .agg(
            F.count("*").alias("n_weeks"),
            correlation("baseline", "cases").alias("correlation"),
        )
        .filter(F.col("n_weeks") >= min_weeks)
    )


def compute_growth_rates(
    reports: DataFrame, n_weeks: int = 4, min_weeks: int = 3
) -> DataFrame:
    """Estimate growth in each country's daily cases with a log-linear fit over trailing `n_weeks`.

    Each reporting day covers the interval since the previous one; the first uses the same interval
    as the second. A week's `covered_days` sums these intervals, and it is `partial` if below seven.
    The fit uses only weeks with positive cases and requires `min_weeks` of them. `weekly_factor` is
    1 when cases are flat, and `doubling_days` is null unless cases are growing.
    """
    country_window = day_ordered_window(COUNTRY, "date_rep")
    epoch_day = F.unix_date("date_rep")
    days_since_prev = epoch_day - F.lag(epoch_day).over(country_window)
    days_until_next = F.lead(epoch_day).over(country_window) - epoch_day
    weekly_totals = (
        series.daily(reports, COUNTRY)
        .withColumn(
            "covered_days", F.coalesce(days_since_prev, days_until_next, F.lit(1))
        )
        .groupBy(COUNTRY, week_start("date_rep").alias("week_start"))
        .agg(
            total("cases").alias("cases"),
            total("covered_days").alias("covered_days"),
            (F.max(epoch_day) - F.sum("covered_days") / 2).alias("middle"),
        )
    )
    fit_window = trailing_days_window(COUNTRY, "week_start", 7 * n_weeks)
    log_daily_cases = F.log(F.col("cases") / F.col("covered_days"))
    slope = F.try_divide(
        F.covar_pop("middle", log_daily_cases).over(fit_window),
        F.var_pop("middle").over(fit_window),
    )
    is_growing = F.col("slope") > _FLOAT_TOLERANCE
    return (
        weekly_totals.filter(F.col("cases") > 0)
        .withColumns({"n_weeks": F.count("*").over(fit_window), "slope": slope})
        .filter(F.col("n_weeks") >= min_weeks)
        .select(
            COUNTRY,
            "week_start",
            "cases",
            F.exp(7 * F.col("slope")).alias("weekly_factor"),
            F.when(is_growing, F.log(F.lit(2.0)) / F.col("slope")).alias(
                "doubling_days"
            ),
            "covered_days",
            (F.col("covered_days") < 7).alias("partial"),
        )
    )
