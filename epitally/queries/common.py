"""Parameters, helpers and SQL fragments shared across query modules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitally.operators.filters import filter_equal
from epitally.schemas import CONTINENT, DEFAULT_CONTINENT
from epitally.sinks.parquet import append_files
from epitally.sources.remote import path_to_url
from epitally.sources.tables import read_table, get_table_path
from epitally.storage.filesystem import join_path
from epitally.storage.scratch import scratch_folder

# Cutoff dates that split the history for queries that simulate three incremental loads.
LOAD_CUTOFFS = (date(2020, 7, 1), date(2021, 1, 1))


def case_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main feed, the `case_reports` table."""
    return read_table(spark, data_dir, "case_reports")


def reporting_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `reporting_areas` table."""
    return read_table(spark, data_dir, "reporting_areas")


def filter_european_reports(reports: DataFrame) -> DataFrame:
    """Filter reports to Europe, the filter job's default continent."""
    return filter_equal(reports, CONTINENT, DEFAULT_CONTINENT)


def get_table_url(
    spark: SparkSession, data_dir: str, name: str = "case_reports"
) -> str:
    """Return the URL from which a table can be ingested."""
    return path_to_url(spark, get_table_path(data_dir, name))


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return the path of folder `name` in a new, empty scratch bucket."""
    return join_path(scratch_folder(spark, "bucket"), name)


def write_and_read_back(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new scratch folder called `name` and read it back."""
    return append_files(df, new_scratch_folder(df.sparkSession, name)).rows


EUROPEAN_REPORTS_SQL = "SELECT * FROM case_reports WHERE continent_exp = 'Europe'"

ROWS_AND_SUMS_SQL = """count(*) AS n_rows,
    coalesce(sum(cases), 0)::BIGINT AS sum_cases, coalesce(sum(deaths), 0)::BIGINT AS sum_deaths"""

RECORD_COLUMNS_SQL = """coalesce(year, 0)::BIGINT AS year, nullif(month, '') AS month,
    nullif(country_territory_code, '') AS country_territory_code,
    coalesce(cases, 0)::BIGINT AS cases, coalesce(deaths, 0)::BIGINT AS deaths"""


def monthly_totals_sql(reports_sql: str) -> str:
    """Build SQL that totals the `reports_sql` subquery by year, country and month."""
    return f"""
SELECT year, country_territory_code, month,
    sum(cases)::BIGINT AS sum_cases, sum(deaths)::BIGINT AS sum_deaths
FROM (SELECT {RECORD_COLUMNS_SQL} FROM ({reports_sql}))
GROUP BY ALL"""


def comparison_sql(reports_sql: str) -> str:
    """Build SQL for the monthly comparison of GBR and NLD over the `reports_sql` subquery."""
    return f"""
WITH monthly AS ({monthly_totals_sql(reports_sql)})
SELECT gb.year, gb.month, gb.sum_cases AS gb_cases, gb.sum_deaths AS gb_death,
    nl.sum_cases AS nl_cases, nl.sum_deaths AS nl_death
FROM monthly gb JOIN monthly nl ON gb.year = nl.year AND gb.month IS NOT DISTINCT FROM nl.month
WHERE gb.country_territory_code = 'GBR' AND nl.country_territory_code = 'NLD'"""


def series_sql(key: str, unit: str) -> str:
    """Build SQL summing cases and deaths by `key` and `period` (`date_rep` day, week or month)."""
    return f"""
SELECT {key}, date_trunc('{unit}', date_rep)::DATE AS period,
    coalesce(sum(cases), 0)::BIGINT AS cases, coalesce(sum(deaths), 0)::BIGINT AS deaths
FROM case_reports WHERE date_rep IS NOT NULL AND {key}::VARCHAR <> ''
GROUP BY ALL"""
