"""Queries on the data quality and timeliness of reports."""

from pyspark.sql import DataFrame, SparkSession

from epitally.plans import quality, timeliness
from epitally.queries.common import (
    RECORD_COLUMNS_SQL,
    ROWS_AND_SUMS_SQL,
    case_reports,
    new_scratch_folder,
    reporting_areas,
    write_and_read_back,
)
from epitally.schemas import CONTINENT, COUNTRY, COUNT_COLUMNS, JOB_COLUMNS
from epitally.sources.tables import read_table

QUARANTINE_REASONS_SQL = """
SELECT * FROM (
    SELECT r.report_id, CASE
        WHEN r.date_rep IS NULL THEN 'no_date'
        WHEN r.year IS DISTINCT FROM year(r.date_rep)
            OR r.month IS DISTINCT FROM month(r.date_rep)::VARCHAR THEN 'bad_period'
        WHEN t.country_territory_code IS NULL THEN 'unknown_country'
        WHEN t.continent IS NOT NULL AND r.continent_exp IS DISTINCT FROM t.continent
            THEN 'wrong_continent'
        WHEN a.area_id IS NULL THEN 'unknown_area'
        WHEN r.cases IS NULL OR r.deaths IS NULL THEN 'no_count' END AS reason
    FROM case_reports r
    LEFT JOIN territories t ON r.country_territory_code = t.country_territory_code
    LEFT JOIN reporting_areas a ON r.area_id = a.area_id)
WHERE reason IS NOT NULL"""


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid reports separately and return the quarantined report IDs and failure reasons."""
    validation = quality.validate_reports(
        case_reports(spark, data_dir),
        read_table(spark, data_dir, "territories"),
        reporting_areas(spark, data_dir),
        new_scratch_folder(spark, "validated"),
    )
    return validation.quarantine.select("report_id", "reason")


STAGE_LOSSES_SQL = f"""
WITH filtered AS (
    SELECT *, CASE WHEN coalesce(continent_exp, '') = '' THEN 'no_continent'
        WHEN continent_exp <> 'Europe' THEN 'other_continent'
        WHEN country_territory_code IS NULL THEN 'no_country'
        WHEN country_territory_code NOT IN ('GBR', 'NLD') THEN 'other_country' END AS lost
    FROM (SELECT continent_exp, {RECORD_COLUMNS_SQL} FROM case_reports)),
fated AS (
    SELECT *, CASE WHEN lost IS NOT NULL THEN lost
        WHEN min(country_territory_code) OVER period = max(country_territory_code) OVER period
            THEN 'unpaired_period' ELSE 'compared' END AS fate
    FROM filtered WINDOW period AS (PARTITION BY lost, year, month))
SELECT fate, {ROWS_AND_SUMS_SQL} FROM fated GROUP BY fate"""


def reconcile_stage_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, cases and deaths included in the monthly comparison or dropped at each stage."""
    return quality.compute_stage_losses(case_reports(spark, data_dir))


def repaired_keys_sql(reports_sql: str) -> str:
    """Build SQL that repairs the key columns of the `reports_sql` subquery."""
    return f"""
WITH mended AS (
    SELECT r.*, coalesce(year(date_rep), r.year) AS new_year,
        coalesce(month(date_rep)::VARCHAR, r.month) AS new_month,
        coalesce(t.country_territory_code, r.country_territory_code) AS new_code,
        coalesce(t.continent, r.continent_exp) AS new_continent
    FROM ({reports_sql}) r LEFT JOIN territories t ON t.country_territory_code = translate(
        trim(r.country_territory_code, ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))
SELECT report_id, new_year AS year, new_month AS month, new_code AS country_territory_code,
    new_continent AS continent_exp, cases, deaths,
    new_year IS DISTINCT FROM m.year OR new_month IS DISTINCT FROM m.month
        OR new_code IS DISTINCT FROM m.country_territory_code
        OR new_continent IS DISTINCT FROM m.continent_exp AS repaired
FROM mended m"""


REPAIRED_KEYS_SQL = repaired_keys_sql("FROM case_reports")


def repair_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports with country, continent, year and month repaired where possible."""
    territories = read_table(spark, data_dir, "territories")
    repaired = quality.repair_keys(case_reports(spark, data_dir), territories)
    return repaired.select("report_id", *JOB_COLUMNS, "repaired")


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
    count(*) FILTER ({blank}) AS n_blank, count(*) FILTER ({negative}) AS n_negative,
    count(DISTINCT {name}) AS n_distinct
FROM case_reports"""
    for name, blank, negative in [
        *((name, f"{name} = 0", f"{name} < 0") for name in ("year", *COUNT_COLUMNS)),
        *((name, f"{name} = ''", "false") for name in ("month", COUNTRY, CONTINENT)),
    ]
)


def profile_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, negative and distinct values in the six columns the jobs depend on."""
    return quality.profile_columns(case_reports(spark, data_dir))


def latest_per_area_day_sql(reports_sql: str) -> str:
    """Build SQL that selects the latest report per area and day from the `reports_sql` subquery."""
    return f"""
SELECT *, count(*) OVER contest - 1 AS n_dropped FROM ({reports_sql})
WINDOW contest AS (PARTITION BY area_id, date_rep,
    CASE WHEN area_id IS NULL OR date_rep IS NULL THEN report_id END)
QUALIFY row_number() OVER (contest ORDER BY load_ts DESC, report_id DESC) = 1"""


LATEST_PER_AREA_DAY_SQL = latest_per_area_day_sql("FROM case_reports")


def latest_report_per_area_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest report per area and day, then write and return the result."""
    return write_and_read_back(
        quality.get_latest_per_area_day(case_reports(spark, data_dir)), "latest_reports"
    )


REPORTING_GAPS_SQL = """
WITH days AS (
    SELECT area_id, date_rep AS last_report,
        lead(date_rep) OVER (PARTITION BY area_id ORDER BY date_rep) AS next_report
    FROM (SELECT DISTINCT area_id, date_rep FROM case_reports WHERE date_rep IS NOT NULL))
SELECT area_id, last_report, next_report,
    (coalesce(next_report, (SELECT max(date_rep) FROM case_reports)) - last_report)::INT AS gap_days
FROM reporting_areas LEFT JOIN days USING (area_id)
WHERE last_report IS NULL
    OR coalesce(next_report, (SELECT max(date_rep) FROM case_reports)) - last_report > 14"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than two weeks for each area."""
    areas = reporting_areas(spark, data_dir)
    return timeliness.detect_reporting_gaps(case_reports(spark, data_dir), areas)


DELAYS_BY_COUNTRY_SQL = """
WITH delays AS (
    SELECT DISTINCT report_id, nullif(country_territory_code, '') AS code,
        (load_ts::DATE - date_rep)::INT AS delay
    FROM case_reports WHERE date_rep IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY delay) AS place,
        count(*) OVER (PARTITION BY code) AS n
    FROM delays)
SELECT code AS country_territory_code, count(*) AS n_reports,
    count(*) FILTER (delay > 7) AS n_late, count(*) FILTER (delay < 0) AS n_early,
    min(delay) FILTER (place * 100 >= n * 50) AS median_days,
    min(delay) FILTER (place * 100 >= n * 95) AS p95_days, max(delay) AS max_days
FROM ranked GROUP BY code"""


def reporting_delay_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reporting delays by country, including the number of reports over a week late."""
    return timeliness.summarize_delays_by_country(case_reports(spark, data_dir))
