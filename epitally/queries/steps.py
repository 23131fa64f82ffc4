"""Intermediate steps of the monthly comparison, for debugging unexpected results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.dates import month_start
from epitally.functions.defaults import column_or_default
from epitally.functions.measures import report_totals
from epitally.operators.cleaning import clean_records
from epitally.operators.filters import filter_in, split_by_value
from epitally.operators.joins import cogroup, key_by
from epitally.plans import series
from epitally.plans.comparison import compare_tagged_totals
from epitally.plans.totals import monthly_totals
from epitally.queries.common import (
    EUROPEAN_REPORTS_SQL,
    RECORD_COLUMNS_SQL,
    ROWS_AND_SUMS_SQL,
    case_reports,
    filter_european_reports,
    monthly_totals_sql,
)
from epitally.schemas import (
    CONTINENT,
    COUNTRY,
    COUNT_COLUMNS,
    DEFAULT_COUNTRIES,
    PERIOD_COLUMNS,
)
from epitally.sources.tables import read_table

COMPARED_RECORDS_SQL = f"""
SELECT {RECORD_COLUMNS_SQL}
FROM ({EUROPEAN_REPORTS_SQL} AND country_territory_code IN ('GBR', 'NLD'))"""


def compared_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned European GBR and NLD records used as input to the comparison."""
    return clean_records(_read_comparison_reports(spark, data_dir))


TAGGED_TOTALS_SQL = f"""
SELECT CASE country_territory_code WHEN 'GBR' THEN 'gb' ELSE 'nl' END AS tag, *
FROM ({monthly_totals_sql(COMPARED_RECORDS_SQL)})"""


def totals_of_each_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals tagged by country, including months with only one country."""
    country_totals = _compute_totals_by_tag(spark, data_dir).items()
    tagged_dfs = (
        totals.select(F.lit(tag).alias("tag"), "*") for tag, totals in country_totals
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


KEYED_TOTALS_SQL = f"""
SELECT struct_pack(year, month) AS key, totals AS value
FROM ({monthly_totals_sql(COMPARED_RECORDS_SQL)}) totals"""


def totals_keyed_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both countries' monthly totals with their (year, month) join key."""
    return key_by(
        monthly_totals(_read_comparison_reports(spark, data_dir)), PERIOD_COLUMNS
    )


def comparison_by_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly comparison with a null-safe join of the two countries' totals."""
    return compare_tagged_totals(_compute_totals_by_tag(spark, data_dir))


FEED_CONTINENTS_SQL = f"""
SELECT feed, continent_exp, {ROWS_AND_SUMS_SQL}
FROM (SELECT 'main' AS feed, continent_exp, cases, deaths FROM case_reports
    UNION ALL SELECT 'legacy', '', cases, deaths FROM legacy_reports)
GROUP BY ALL"""


def continents_seen_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by feed and continent, defaulting the legacy feed's missing column to blank."""
    tagged_dfs = (
        feed.select(
            F.lit(tag).alias("feed"),
            column_or_default(feed, CONTINENT, "").alias(CONTINENT),
            *COUNT_COLUMNS,
        )
        for tag, feed in _read_feeds(spark, data_dir).items()
    )
    combined_df = reduce(DataFrame.unionByName, tagged_dfs)
    return combined_df.groupBy("feed", CONTINENT).agg(*report_totals())


FEED_DAYS_SQL = """
WITH days AS (
    SELECT feed, country_territory_code, date_rep,
        coalesce(sum(cases), 0)::BIGINT AS cases, coalesce(sum(deaths), 0)::BIGINT AS deaths
    FROM (SELECT 'main' AS feed, country_territory_code, date_rep, cases, deaths FROM case_reports
        UNION ALL
        SELECT 'legacy', country_territory_code, date_rep, cases, deaths FROM legacy_reports)
    WHERE date_rep IS NOT NULL AND country_territory_code <> '' GROUP BY ALL)
SELECT country_territory_code, date_trunc('month', date_rep)::DATE AS month_start,
    coalesce(list(struct_pack(date_rep, cases, deaths) ORDER BY date_rep)
        FILTER (feed = 'main'), []) AS main_days,
    coalesce(list(struct_pack(date_rep, cases, deaths) ORDER BY date_rep)
        FILTER (feed = 'legacy'), []) AS legacy_days
FROM days GROUP BY ALL"""


def feeds_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup the daily totals of the main and legacy feeds by country and month."""
    month = month_start("date_rep")
    daily_totals = {
        f"{tag}_days": series.daily(feed, COUNTRY, counts=COUNT_COLUMNS).withColumn(
            "month_start", month
        )
        for tag, feed in _read_feeds(spark, data_dir).items()
    }
    return cogroup(daily_totals, [COUNTRY, "month_start"])


def _read_comparison_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_in(
        filter_european_reports(case_reports(spark, data_dir)),
        COUNTRY,
        DEFAULT_COUNTRIES.values(),
    )


def _compute_totals_by_tag(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    reports_by_tag = split_by_value(
        filter_european_reports(case_reports(spark, data_dir)),
        COUNTRY,
        DEFAULT_COUNTRIES,
    )
    return {tag: monthly_totals(reports) for tag, reports in reports_by_tag.items()}


def _read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    legacy = read_table(spark, data_dir, "legacy_reports")
    return {"main": case_reports(spark, data_dir), "legacy": legacy}
