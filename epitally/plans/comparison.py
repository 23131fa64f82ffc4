"""Country comparisons. `countries` maps each tag (an output column prefix) to a country code."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitally.functions.dates import load_date, month_start, week_start
from epitally.functions.measures import rate_per_100k, total
from epitally.operators.aggregates import pivot_sums
from epitally.operators.cleaning import clean_records
from epitally.operators.filters import filter_non_empty, filter_in
from epitally.operators.joins import cogroup_by_value, join_null_safe
from epitally.plans.totals import monthly_totals
from epitally.schemas import (
    COUNTRY,
    COUNT_COLUMNS,
    DEFAULT_COUNTRIES,
    PERIOD_COLUMNS,
    RECORD_COLUMNS,
)

# Output column suffix for each count column, as in `gb_cases` and `gb_death`.
COUNT_LABELS = {"cases": "cases", "deaths": "death"}


def compare_monthly(
    reports: DataFrame,
    countries: Mapping[str, str] = DEFAULT_COUNTRIES,
    per: Sequence[str] = (),
) -> DataFrame:
    """Pivot cases and deaths by country for each stated year and month that all countries report.

    Null months match each other. `per` lists optional additional grouping columns.
    `reports` may be a streaming DataFrame.
    """
    records = clean_records(_filter_countries(reports, countries), carry=per)
    return pivot_sums(
        records, [*per, *PERIOD_COLUMNS], COUNTRY, countries, COUNT_LABELS
    )


def compare_tagged_totals(totals_by_tag: Mapping[str, DataFrame]) -> DataFrame:
    """Build the monthly comparison from per-tag monthly totals, e.g. those of separate teams."""
    prefixed_dfs = [
        df.select(
            *PERIOD_COLUMNS,
            *(
                F.col(f"sum_{name}").alias(f"{tag}_{label}")
                for name, label in COUNT_LABELS.items()
            ),
        )
        for tag, df in totals_by_tag.items()
    ]
    return reduce(partial(join_null_safe, keys=PERIOD_COLUMNS), prefixed_dfs)


def compare_weekly(
    reports: DataFrame, countries: Mapping[str, str] = DEFAULT_COUNTRIES
) -> DataFrame:
    """Compare two countries by calendar week of `date_rep`, with nulls where one has no report.

    `cases_gap` is the first country's cases minus the second's.
    """
    first_tag, second_tag = countries
    dated_reports = filter_non_empty(_filter_countries(reports, countries), "date_rep")
    week = week_start("date_rep").alias("week_start")
    weekly_totals = pivot_sums(
        dated_reports, [week], COUNTRY, countries, COUNT_LABELS, paired_only=False
    )
    return weekly_totals.withColumn(
        "cases_gap", F.col(f"{first_tag}_cases") - F.col(f"{second_tag}_cases")
    )


def compare_per_capita(
    reports: DataFrame,
    areas: DataFrame,
    countries: Mapping[str, str] = DEFAULT_COUNTRIES,
) -> DataFrame:
    """Compare monthly rates per 100,000 people, based on all of a country's populated areas."""
    populated_areas = _filter_countries(areas, countries).filter(
        F.col("population") > 0
    )
    population_sums = [
        F.sum(F.when(F.col(COUNTRY) == code, F.col("population"))).alias(tag)
        for tag, code in countries.items()
    ]
    population = populated_areas.agg(F.struct(*population_sums)).scalar()
    rate_cols = [
        rate_per_100k(f"{tag}_{label}", f"population.{tag}").alias(
            f"{tag}_{rate_label}"
        )
        for tag in countries
        for label, rate_label in zip(COUNT_LABELS.values(), ("case_rate", "death_rate"))
    ]
    comparison = compare_monthly(reports, countries).withColumn(
        "population", population
    )
    return comparison.select(*PERIOD_COLUMNS, *rate_cols)


def compare_per_snapshot(
    snapshots: DataFrame, countries: Mapping[str, str] = DEFAULT_COUNTRIES
) -> DataFrame:
    """Build the monthly comparison for each `snapshot_date` from its deduplicated reports."""
    required_cols = ("snapshot_date", "report_id", *RECORD_COLUMNS)
    deduplicated = (
        _filter_countries(snapshots, countries).select(*required_cols).distinct()
    )
    return compare_monthly(deduplicated, countries, per=["snapshot_date"])


def compare_as_of_load_month(
    reports: DataFrame, countries: Mapping[str, str] = DEFAULT_COUNTRIES
) -> DataFrame:
    """Build each month's comparison as of the end of each `load_month` that contributed to it.

    This shows how long late-arriving reports keep changing already published figures.
    """
    loaded = _filter_countries(reports, countries).withColumn(
        "load_month", month_start(load_date())
    )
    records = clean_records(loaded, ["load_month"])
    keys = [*PERIOD_COLUMNS, "load_month"]
    increments = pivot_sums(
        records, keys, COUNTRY, countries, COUNT_LABELS, paired_only=False
    )
    metric_cols = increments.columns[len(keys) :]
    cumulative_window = Window.partitionBy(*PERIOD_COLUMNS).orderBy("load_month")
    running_totals = increments.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in metric_cols}
    )
    return running_totals.dropna(subset=metric_cols)


def collect_daily_totals_by_month(
    reports: DataFrame, countries: Mapping[str, str] = DEFAULT_COUNTRIES
) -> DataFrame:
    """Collect daily totals into `<tag>_days` arrays for each stated month that any country reports.

    Reports are aggregated by day first, so array size is bounded by days rather than report count.
    """
    records = clean_records(_filter_countries(reports, countries), carry=["date_rep"])
    daily_totals = records.groupBy(*PERIOD_COLUMNS, COUNTRY, "date_rep").agg(
        *(total(c).alias(c) for c in COUNT_COLUMNS)
    )
    codes_by_column = {f"{tag}_days": code for tag, code in countries.items()}
    return cogroup_by_value(daily_totals, PERIOD_COLUMNS, COUNTRY, codes_by_column)


def compare_within_continents(reports: DataFrame, territories: DataFrame) -> DataFrame:
    """Compare monthly totals for every pair of countries in `territories` that share a continent.

    The self-join runs on monthly totals, so the pairs per month are bounded by the number of
    territories and do not grow with the number of reports.
    """
    continent_lookup = territories.filter(F.col("continent").isNotNull()).select(
        COUNTRY, "continent"
    )
    # Cleaning converts blank codes to null, but `territories` may also contain a blank code.
    reports_with_country = reports.filter(F.col(COUNTRY).isNotNull())
    totals = (
        monthly_totals(reports_with_country)
        .fillna("", [COUNTRY])
        .join(continent_lookup, COUNTRY)
    )

    def build_join_side(side: str) -> DataFrame:
        metric_cols = (
            F.col(f"sum_{metric}").alias(f"{side}_{metric}") for metric in COUNT_COLUMNS
        )
        return totals.select(
            *PERIOD_COLUMNS,
            "continent",
            F.col(COUNTRY).alias(f"code_{side}"),
            *metric_cols,
        )

    pairs = join_null_safe(
        build_join_side("a"), build_join_side("b"), [*PERIOD_COLUMNS, "continent"]
    )
    return pairs.filter(F.col("code_a") < F.col("code_b")).select(
        *PERIOD_COLUMNS,
        "code_a",
        "code_b",
        "continent",
        "a_cases",
        "a_deaths",
        "b_cases",
        "b_deaths",
    )


def _filter_countries(df: DataFrame, countries: Mapping[str, str]) -> DataFrame:
    return filter_in(df, COUNTRY, countries.values())
