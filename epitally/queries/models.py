"""Queries that fit a model to the reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from epitally.models.curves import cluster_curves
from epitally.models.fatality import fit_death_lines
from epitally.models.forecast import backtest
from epitally.models.nowcast import nowcast
from epitally.models.reproduction import reproduction_numbers
from epitally.queries.common import (
    case_reports,
    new_scratch_folder,
    reporting_areas,
    series_sql,
    write_and_read_back,
)


def cluster_area_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign areas to five clusters by monthly curve shape and save the centroids."""
    clusters = cluster_curves(
        case_reports(spark, data_dir), reporting_areas(spark, data_dir)
    )
    write_and_read_back(clusters.centres, "curve_centres")
    return clusters.members


DEATH_REGRESSION_SQL = f"""
WITH weeks AS ({series_sql("area_id", "week")}),
pairs AS (
    SELECT country_territory_code, earlier.cases AS x, later.deaths AS y
    FROM weeks later
    JOIN weeks earlier ON earlier.area_id = later.area_id AND earlier.period = later.period - 14
    JOIN reporting_areas areas ON areas.area_id = later.area_id
    WHERE country_territory_code <> '')
SELECT country_territory_code, count(*) AS n_obs, regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept,
    CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM pairs GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT x) >= 2"""


def fit_deaths_on_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-country linear regression of weekly area deaths on cases lagged by two weeks."""
    return fit_death_lines(
        case_reports(spark, data_dir), reporting_areas(spark, data_dir)
    )


def forecast_area_weekly_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-week-ahead forecasts from February 2021 onward; save the model and its error."""
    backtest_result = backtest(
        case_reports(spark, data_dir), test_from=date(2021, 2, 1)
    )
    backtest_result.save(new_scratch_folder(spark, "forecast"))
    return backtest_result.forecasts


NOWCAST_SQL = """
WITH known AS (
    SELECT DISTINCT report_id, country_territory_code, date_rep, cases,
        load_ts::DATE - date_rep AS delay
    FROM case_reports
    WHERE load_ts < TIMESTAMP '2021-02-01' AND cases > 0 AND country_territory_code <> ''),
days AS (
    SELECT country_territory_code, date_rep, sum(cases)::BIGINT AS known_cases FROM known
    WHERE date_rep BETWEEN DATE '2021-01-18' AND DATE '2021-01-31' GROUP BY ALL),
training AS (
    SELECT country_territory_code, delay, sum(cases) AS cases FROM known
    WHERE date_rep < DATE '2021-01-01' GROUP BY ALL)
SELECT country_territory_code, date_rep, known_cases,
    coalesce(sum(cases) FILTER (delay <= DATE '2021-01-31' - date_rep), 0) / sum(cases)
        AS completeness,
    known_cases / nullif(completeness, 0) AS expected_cases
FROM days LEFT JOIN training USING (country_territory_code)
GROUP BY country_territory_code, date_rep, known_cases"""


def nowcast_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast daily cases for the last two weeks of January 2021, as of January 31."""
    reports = case_reports(spark, data_dir)
    return nowcast(reports, today=date(2021, 1, 31), train_before=date(2021, 1, 1))


def estimate_reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reproduction number per area and week, with a 95% credible interval."""
    return reproduction_numbers(
        case_reports(spark, data_dir), reporting_areas(spark, data_dir)
    )
