"""Time-series queries for epidemic trends by country and reporting area."""

from pyspark.sql import DataFrame, SparkSession

from epitally.plans import area_trends, country_trends
from epitally.queries.common import case_reports, reporting_areas, series_sql

_COUNTRY_DAILY_SQL = series_sql("country_territory_code", "day")
_AREA_DAILY_SQL = series_sql("area_id", "day")

RUNNING_TOTALS_SQL = f"""
SELECT country_territory_code, period AS date_rep, cases, deaths,
    (sum(cases) OVER country)::BIGINT AS total_cases,
    (sum(deaths) OVER country)::BIGINT AS total_deaths,
    sum(cases) OVER (country RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS avg_cases_7d
FROM ({_COUNTRY_DAILY_SQL})
WINDOW country AS (PARTITION BY country_territory_code ORDER BY period)"""


def country_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's daily counts, running totals and seven-day moving average."""
    return country_trends.compute_running_totals(case_reports(spark, data_dir))


FATALITY_RATIOS_SQL = f"""
WITH due AS (
    SELECT country_territory_code, date_trunc('month', period + 14)::DATE AS period,
        sum(cases)::BIGINT AS due_cases
    FROM ({_COUNTRY_DAILY_SQL}) GROUP BY ALL)
SELECT country_territory_code, period AS month_start, deaths,
    coalesce(due_cases, 0) AS earlier_cases,
    CASE WHEN due_cases > 0 THEN deaths / due_cases END AS fatality_ratio
FROM ({series_sql("country_territory_code", "month")})
LEFT JOIN due USING (country_territory_code, period)"""


def lagged_fatality_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's monthly case fatality ratio, with cases lagged by two weeks."""
    return country_trends.compute_fatality_ratios(case_reports(spark, data_dir))


TOP_AREAS_SQL = """
WITH areas AS (
    SELECT country_territory_code, date_trunc('month', date_rep)::DATE AS month_start, area_id,
        coalesce(sum(cases), 0)::BIGINT AS cases
    FROM case_reports
    WHERE area_id IS NOT NULL AND date_rep IS NOT NULL AND country_territory_code <> ''
    GROUP BY ALL)
SELECT country_territory_code, month_start,
    (row_number() OVER (country ORDER BY cases DESC, area_id))::INT AS place, area_id, cases,
    CASE WHEN sum(cases) OVER country > 0 THEN cases / sum(cases) OVER country END AS share
FROM areas WINDOW country AS (PARTITION BY country_territory_code, month_start)
QUALIFY place <= 3"""


def top_areas_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three areas by case count for each country and month."""
    return country_trends.get_top_areas(case_reports(spark, data_dir))


LAGGED_CORRELATIONS_SQL = f"""
WITH weeks AS ({series_sql("country_territory_code", "week")}),
gb AS (SELECT *, unnest(range(-8, 9))::INT AS lag_weeks FROM weeks
    WHERE country_territory_code = 'GBR')
SELECT other.country_territory_code, lag_weeks, count(*) AS n_weeks,
    CASE WHEN min(gb.cases) < max(gb.cases) AND min(other.cases) < max(other.cases)
        THEN corr(gb.cases, other.cases) END AS correlation
FROM gb JOIN weeks other ON other.period = gb.period + 7 * lag_weeks
WHERE other.country_territory_code <> 'GBR' GROUP BY ALL HAVING count(*) >= 10"""


def lead_lag_against_gb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each country's weekly cases with GBR's at leads and lags of up to eight weeks."""
    return country_trends.compute_lagged_correlations(
        case_reports(spark, data_dir), against="GBR"
    )


GROWTH_RATES_SQL = f"""
WITH days AS (
    SELECT *, coalesce(period - lag(period) OVER own, lead(period) OVER own - period, 1) AS covered
    FROM ({series_sql("country_territory_code", "day")})
    WINDOW own AS (PARTITION BY country_territory_code ORDER BY period)),
weeks AS (
    SELECT country_territory_code, date_trunc('week', period)::DATE AS week_start,
        sum(cases)::BIGINT AS cases, sum(covered)::BIGINT AS covered_days,
        (max(period) - DATE '1970-01-01') - sum(covered) / 2 AS middle
    FROM days GROUP BY ALL),
fits AS (
    SELECT *, regr_slope(ln(cases / covered_days), middle) OVER lately AS slope
    FROM weeks WHERE cases > 0
    WINDOW lately AS (
        PARTITION BY country_territory_code ORDER BY week_start RANGE INTERVAL 21 DAYS PRECEDING)
    QUALIFY count(*) OVER lately >= 3)
SELECT country_territory_code, week_start, cases, exp(7 * slope) AS weekly_factor,
    CASE WHEN slope > 1e-12 THEN ln(2) / slope END AS doubling_days,
    covered_days, covered_days < 7 AS partial
FROM fits"""


def country_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's weekly case growth factor and doubling time."""
    return country_trends.compute_growth_rates(case_reports(spark, data_dir))


TWO_WEEK_INCIDENCE_SQL = f"""
SELECT area_id, period AS date_rep, (sum(cases) OVER lately)::BIGINT AS cases_14d,
    CASE WHEN population > 0 THEN sum(cases) OVER lately * 100000 / population END AS rate_14d
FROM ({_AREA_DAILY_SQL}) JOIN reporting_areas USING (area_id)
WINDOW lately AS (PARTITION BY area_id ORDER BY period RANGE INTERVAL 13 DAYS PRECEDING)"""


def area_incidence_14_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day incidence per 100,000 people for each area and report date."""
    return area_trends.compute_incidence(
        case_reports(spark, data_dir), reporting_areas(spark, data_dir)
    )


SURGES_SQL = f"""
WITH high AS (
    SELECT area_id, period, cases,
        period - 7 * (row_number() OVER (PARTITION BY area_id ORDER BY period))::INT AS run
    FROM ({series_sql("area_id", "week")}) JOIN reporting_areas USING (area_id)
    WHERE population > 0 AND cases::HUGEINT * 100000 >= population::HUGEINT * 100)
SELECT area_id, min(period) AS first_week, max(period) AS last_week, count(*)::INT AS n_weeks,
    sum(cases)::BIGINT AS total_cases, first(period ORDER BY cases DESC, period) AS peak_week,
    max(cases) AS peak_cases
FROM high GROUP BY area_id, run"""


def area_surge_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each area's surges: consecutive weeks with at least 100 cases per 100,000 people."""
    return area_trends.detect_surges(
        case_reports(spark, data_dir), reporting_areas(spark, data_dir)
    )


BACKLOG_SPIKES_SQL = f"""
SELECT area_id, period AS date_rep, cases, quantile_disc(cases, 0.5) OVER earlier AS baseline
FROM ({_AREA_DAILY_SQL})
WINDOW earlier AS (PARTITION BY area_id ORDER BY period ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 7 AND cases >= 50 AND cases > 5 * baseline::HUGEINT"""


def flag_backlog_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an area's case count far exceeds its trailing median."""
    return area_trends.detect_backlog_spikes(case_reports(spark, data_dir))


REDISTRIBUTED_CORRECTIONS_SQL = f"""
WITH running AS (
    SELECT *, sum(cases) OVER (PARTITION BY area_id ORDER BY period) AS so_far
    FROM ({_AREA_DAILY_SQL})),
adjusted AS (
    SELECT *, greatest(0, min(so_far) OVER (PARTITION BY area_id ORDER BY period DESC))::BIGINT
        AS adjusted_total
    FROM running)
SELECT area_id, period AS date_rep, cases AS raw_cases,
    adjusted_total - lag(adjusted_total, 1, 0) OVER (PARTITION BY area_id ORDER BY period)
        AS adjusted_cases,
    adjusted_total
FROM adjusted"""


def absorb_negative_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make each area's daily cases non-negative by deducting corrections from earlier days."""
    return area_trends.redistribute_negative_corrections(case_reports(spark, data_dir))
