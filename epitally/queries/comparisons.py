"""Queries that compare cases and deaths between countries."""

from pyspark.sql import DataFrame, SparkSession

from epitally.plans import comparison, quality
from epitally.queries.common import (
    EUROPEAN_REPORTS_SQL,
    RECORD_COLUMNS_SQL,
    case_reports,
    comparison_sql,
    filter_european_reports,
    reporting_areas,
    series_sql,
)
from epitally.queries.history import LATEST_REVISIONS_SQL
from epitally.queries.quality import latest_per_area_day_sql, repaired_keys_sql
from epitally.schemas import DEFAULT_COUNTRIES
from epitally.sources.tables import read_table

DAILY_LISTS_BY_MONTH_SQL = f"""
WITH days AS (
    SELECT year, month, country_territory_code AS code, date_rep,
        sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths
    FROM (SELECT date_rep, {RECORD_COLUMNS_SQL} FROM case_reports)
    WHERE country_territory_code IN ('GBR', 'NLD') GROUP BY ALL)
SELECT year, month,
    coalesce(list(struct_pack(date_rep, cases, deaths) ORDER BY date_rep NULLS FIRST)
        FILTER (code = 'GBR'), []) AS gb_days,
    coalesce(list(struct_pack(date_rep, cases, deaths) ORDER BY date_rep NULLS FIRST)
        FILTER (code = 'NLD'), []) AS nl_days
FROM days GROUP BY year, month"""


def cogroup_gb_nl_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup GBR and NLD daily totals by month, including months with only one country."""
    return comparison.collect_daily_totals_by_month(case_reports(spark, data_dir))


COUNTRY_PAIRS_SQL = """
WITH totals AS (
    SELECT coalesce(year, 0) AS year, nullif(month, '') AS month, country_territory_code AS code,
        continent, coalesce(sum(cases), 0)::BIGINT AS cases,
        coalesce(sum(deaths), 0)::BIGINT AS deaths
    FROM case_reports JOIN territories USING (country_territory_code) GROUP BY ALL)
SELECT a.year, a.month, a.code AS code_a, b.code AS code_b, a.continent,
    a.cases AS a_cases, a.deaths AS a_deaths, b.cases AS b_cases, b.deaths AS b_deaths
FROM totals a JOIN totals b ON a.year = b.year AND a.month IS NOT DISTINCT FROM b.month
    AND a.continent = b.continent AND a.code < b.code"""


def compare_country_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly totals for every pair of countries on the same continent."""
    territories = read_table(spark, data_dir, "territories")
    return comparison.compare_within_continents(
        case_reports(spark, data_dir), territories
    )


LEGACY_COMPARISON_SQL = """
WITH totals AS (
    SELECT coalesce(year, 0)::BIGINT AS year, nullif(month, 0)::SMALLINT AS month,
        country_territory_code AS code, coalesce(sum(cases), 0)::BIGINT AS cases,
        coalesce(sum(deaths), 0)::BIGINT AS deaths
    FROM legacy_reports GROUP BY ALL)
SELECT gb.year, gb.month, gb.cases AS gb_cases, gb.deaths AS gb_death,
    nl.cases AS nl_cases, nl.deaths AS nl_death
FROM totals gb JOIN totals nl ON gb.year = nl.year AND gb.month IS NOT DISTINCT FROM nl.month
WHERE gb.code = 'GBR' AND nl.code = 'NLD'"""


def compare_gb_nl_integer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly comparison on the older feed, with its integer months and 16-bit counts."""
    return comparison.compare_monthly(read_table(spark, data_dir, "legacy_reports"))


WEEKLY_COMPARISON_SQL = f"""
WITH weeks AS ({series_sql("country_territory_code", "week")})
SELECT period AS week_start, gb.cases AS gb_cases, gb.deaths AS gb_death,
    nl.cases AS nl_cases, nl.deaths AS nl_death, gb.cases - nl.cases AS cases_gap
FROM (FROM weeks WHERE country_territory_code = 'GBR') gb
FULL JOIN (FROM weeks WHERE country_territory_code = 'NLD') nl USING (period)"""


def compare_gb_nl_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare GBR and NLD by calendar week, including weeks with only one country."""
    return comparison.compare_weekly(case_reports(spark, data_dir))


PER_CAPITA_COMPARISON_SQL = f"""
WITH people AS (
    SELECT country_territory_code AS code, sum(population) AS n
    FROM reporting_areas WHERE population > 0 GROUP BY ALL)
SELECT year, month,
    gb_cases::DOUBLE * 100000 / (SELECT n FROM people WHERE code = 'GBR') AS gb_case_rate,
    gb_death::DOUBLE * 100000 / (SELECT n FROM people WHERE code = 'GBR') AS gb_death_rate,
    nl_cases::DOUBLE * 100000 / (SELECT n FROM people WHERE code = 'NLD') AS nl_case_rate,
    nl_death::DOUBLE * 100000 / (SELECT n FROM people WHERE code = 'NLD') AS nl_death_rate
FROM ({comparison_sql(EUROPEAN_REPORTS_SQL)})"""


def compare_gb_nl_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly comparison of European reports as rates per 100,000 people."""
    reports = filter_european_reports(case_reports(spark, data_dir))
    return comparison.compare_per_capita(reports, reporting_areas(spark, data_dir))


COMPARISON_PER_SNAPSHOT_SQL = f"""
WITH totals AS (
    SELECT snapshot_date, year, month, country_territory_code AS code,
        sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths
    FROM (SELECT DISTINCT snapshot_date, report_id, {RECORD_COLUMNS_SQL}
        FROM case_snapshots WHERE continent_exp = 'Europe')
    GROUP BY ALL)
SELECT gb.snapshot_date, gb.year, gb.month, gb.cases AS gb_cases, gb.deaths AS gb_death,
    nl.cases AS nl_cases, nl.deaths AS nl_death
FROM totals gb JOIN totals nl ON gb.snapshot_date = nl.snapshot_date AND gb.year = nl.year
    AND gb.month IS NOT DISTINCT FROM nl.month
WHERE gb.code = 'GBR' AND nl.code = 'NLD'"""


def compare_gb_nl_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly comparison of European reports for each daily snapshot."""
    snapshots = read_table(spark, data_dir, "case_snapshots")
    return comparison.compare_per_snapshot(filter_european_reports(snapshots))


COMPARISON_AS_LOADED_SQL = f"""
WITH loads AS (
    SELECT year, month, date_trunc('month', load_ts)::DATE AS load_month,
        country_territory_code AS code, sum(cases) AS cases, sum(deaths) AS deaths
    FROM (SELECT load_ts, {RECORD_COLUMNS_SQL} FROM case_reports)
    WHERE country_territory_code IN ('GBR', 'NLD') GROUP BY ALL)
SELECT state.year, state.month, state.load_month,
    (sum(cases) FILTER (code = 'GBR'))::BIGINT AS gb_cases,
    (sum(deaths) FILTER (code = 'GBR'))::BIGINT AS gb_death,
    (sum(cases) FILTER (code = 'NLD'))::BIGINT AS nl_cases,
    (sum(deaths) FILTER (code = 'NLD'))::BIGINT AS nl_death
FROM (SELECT DISTINCT year, month, load_month FROM loads) state
JOIN loads ON loads.year = state.year AND loads.month IS NOT DISTINCT FROM state.month
    AND loads.load_month <= state.load_month
GROUP BY ALL HAVING count(DISTINCT code) = 2"""


def compare_gb_nl_as_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reporting month's comparison as of every month its reports were loaded in."""
    return comparison.compare_as_of_load_month(case_reports(spark, data_dir))


_REVISED_FEED_SQL = f"""
WITH winners AS ({LATEST_REVISIONS_SQL})
SELECT * FROM case_reports ANTI JOIN winners USING (report_id)
UNION ALL BY NAME
SELECT winners.*, coalesce(load_ts, revised_ts) AS load_ts
FROM winners LEFT JOIN (SELECT DISTINCT report_id, load_ts FROM case_reports) USING (report_id)
WHERE change_type = 'upsert'"""

CORRECTED_COMPARISON_SQL = comparison_sql(
    f"FROM ({repaired_keys_sql(latest_per_area_day_sql(_REVISED_FEED_SQL))})"
    " WHERE continent_exp = 'Europe'"
)


def compare_gb_nl_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the European monthly comparison after revisions, deduplication and key repair."""
    table_names = ("case_reports", "case_revisions", "territories")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    corrected = quality.corrected_reports(*tables, DEFAULT_COUNTRIES.values())
    return comparison.compare_monthly(filter_european_reports(corrected))
