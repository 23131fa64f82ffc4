"""Queries that aggregate case reports across all countries, exactly or from sketches."""

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.dates import time_bucket_number
from epitally.operators.cleaning import clean_records
from epitally.plans import sketches, totals
from epitally.queries.common import (
    LOAD_CUTOFFS,
    RECORD_COLUMNS_SQL,
    ROWS_AND_SUMS_SQL,
    case_reports,
    monthly_totals_sql,
    new_scratch_folder,
    write_and_read_back,
)
from epitally.schemas import RECORD_COLUMNS
from epitally.sinks.parquet import append_files
from epitally.sources.tables import read_table
from epitally.storage.published import PublishedTable

CLEAN_RECORDS_SQL = f"SELECT {RECORD_COLUMNS_SQL} FROM case_reports"


def clean_case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report as a five-column record with the aggregate job's defaults applied."""
    return clean_records(case_reports(spark, data_dir))


MONTHLY_TOTALS_SQL = monthly_totals_sql("FROM case_reports")


def monthly_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases and deaths by year, country and month."""
    return totals.monthly_totals(case_reports(spark, data_dir))


TOTALS_ACROSS_FEEDS_SQL = f"""
SELECT year, country_territory_code, month, count(*) AS n_rows,
    count(DISTINCT feed)::INT AS n_feeds,
    sum(cases)::BIGINT AS sum_cases, sum(deaths)::BIGINT AS sum_deaths
FROM (SELECT 'main' AS feed, {RECORD_COLUMNS_SQL} FROM case_reports
    UNION ALL SELECT 'detailed', {RECORD_COLUMNS_SQL} FROM detailed_reports
    UNION ALL SELECT 'legacy', {RECORD_COLUMNS_SQL}
        FROM (SELECT * REPLACE (nullif(month, 0)::VARCHAR AS month) FROM legacy_reports))
GROUP BY ALL"""


def totals_across_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly country totals over the union of the main, legacy and detailed feeds."""
    feeds = ("case_reports", "legacy_reports", "detailed_reports")
    return totals.aggregate_across_feeds(
        [read_table(spark, data_dir, name) for name in feeds]
    )


ROLLUP_TOTALS_SQL = f"""
SELECT (4 - bit_count(grouping(continent_exp, country_territory_code, year, month)))::INT AS depth,
    continent_exp, country_territory_code, year, month, {ROWS_AND_SUMS_SQL}
FROM (SELECT nullif(continent_exp, '') AS continent_exp, {RECORD_COLUMNS_SQL} FROM case_reports)
GROUP BY ROLLUP (continent_exp, country_territory_code, year, month) HAVING count(*) > 0"""


def rollup_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals by continent, country, year and month, including the grand total."""
    return totals.roll_up_totals(case_reports(spark, data_dir))


AGE_BAND_TOTALS_SQL = """
WITH bands AS (
    SELECT nullif(country_territory_code, '') AS country_territory_code,
        nullif(entry.band, '') AS band, coalesce(sum(entry.cases), 0)::BIGINT AS sum_cases,
        coalesce(sum(entry.deaths), 0)::BIGINT AS sum_deaths
    FROM (SELECT country_territory_code, unnest(age_bands) AS entry FROM detailed_reports)
    WHERE entry IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN sum(sum_cases) OVER country > 0
    THEN sum_cases / sum(sum_cases) OVER country END AS case_share
FROM bands WINDOW country AS (PARTITION BY country_territory_code)"""


def age_band_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases and deaths by country and age band from the detailed feed's nested breakdown."""
    return totals.aggregate_by_age_band(read_table(spark, data_dir, "detailed_reports"))


TOTALS_WITH_LAST_LOAD_SQL = f"""
SELECT year, country_territory_code, month,
    sum(cases)::BIGINT AS sum_cases, sum(deaths)::BIGINT AS sum_deaths,
    max(CASE WHEN load_ts < TIMESTAMP '2020-07-01' THEN 1
        WHEN load_ts < TIMESTAMP '2021-01-01' THEN 2 ELSE 3 END) AS last_load
FROM (SELECT load_ts, {RECORD_COLUMNS_SQL} FROM case_reports) GROUP BY ALL"""


def incremental_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly totals after three incremental loads and a replay of the second."""
    load_col = time_bucket_number("load_ts", LOAD_CUTOFFS).alias("load")
    reports_df = case_reports(spark, data_dir).select(*RECORD_COLUMNS, load_col)
    loads_df = append_files(
        reports_df, new_scratch_folder(spark, "loads"), partition_by=["load"]
    ).rows
    table = PublishedTable(spark, new_scratch_folder(spark, "monthly_totals"))
    for load_id in (1, 2, 3, 2):
        totals.add_load_to_totals(
            table, loads_df.filter(loads_df["load"] == load_id), load_id
        )
    return table.read()


def approx_reporting_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting areas by country and month, and overall, from stored sketches."""
    sketches_df = write_and_read_back(
        sketches.area_sketches(case_reports(spark, data_dir)), "area_sketches"
    )
    return sketches.estimate_area_counts(sketches_df)


def approx_report_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of cases per report by country and year."""
    return sketches.estimate_report_size_percentiles(case_reports(spark, data_dir))
