"""Tests for sketches and models: error bounds, accuracy on ground truth, and no data leakage."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from epitally.models import forecast
from epitally.models.curves import cluster_curves
from epitally.models.reproduction import reproduction_numbers, serial_interval
from epitally.plans import sketches
from epitally.queries import models, totals
from epitally.queries.common import case_reports, series_sql
from tests.support import (
    to_dataframe,
    assert_same_rows,
    day,
    create_df_from_ddl,
    make_report,
    run_sql,
    to_tuples,
)

TEST_START_DATE = date(2021, 2, 1)


def create_areas_df(spark, n_areas: int):
    rows = [(area_id, "GBR") for area_id in range(n_areas)]
    return create_df_from_ddl(
        spark, "area_id long, country_territory_code string", rows
    )


def test_approx_area_counts_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT country_territory_code, date_trunc('month', date_rep)::DATE AS period,
            count(*), count(DISTINCT area_id)
        FROM case_reports
        WHERE area_id IS NOT NULL AND date_rep IS NOT NULL AND country_territory_code <> ''
        GROUP BY country_territory_code, ROLLUP (period)"""
    exact_counts = {row[:2]: row[2:] for row in to_tuples(run_sql(sql, data_dir))}
    for code, month, n_rows, estimate in to_tuples(
        totals.approx_reporting_areas(spark, data_dir)
    ):
        exact_rows, exact_areas = exact_counts.pop((code, month))
        assert n_rows == exact_rows
        assert estimate >= 1 and abs(estimate - exact_areas) <= max(
            2, 0.05 * exact_areas
        )
    assert not exact_counts


def test_sketches_of_overlapping_loads_merge_without_double_counting_areas(spark):
    def build_sketches(start_id: int):
        literal_columns = F.lit("GBR").alias("country_territory_code"), F.lit(
            day(0)
        ).alias("date_rep")
        areas_df = spark.range(start_id, start_id + 200_000).toDF("area_id")
        return sketches.area_sketches(areas_df.select("*", *literal_columns))

    for row in sketches.estimate_area_counts(
        build_sketches(0).union(build_sketches(100_000))
    ).collect():
        assert row.n_rows == 400_000 and row.approx_areas == pytest.approx(
            300_000, rel=0.05
        )


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    sql = """
        SELECT nullif(country_territory_code, ''), coalesce(year, 0), list(cases ORDER BY cases)
        FROM case_reports WHERE cases IS NOT NULL GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in to_tuples(run_sql(sql, data_dir))}
    for code, year, n, *estimates in to_tuples(
        totals.approx_report_size_quantiles(spark, data_dir)
    ):
        values = groups.pop((code, year))
        assert n == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(abs(rank - quantile * n) <= 0.005 * n + 1 for rank in ranks)
    assert not groups


def test_curve_clustering_converges(spark, data_dir):
    sql = f"""
        SELECT area_id, period, cases FROM ({series_sql("area_id", "month")})
        SEMI JOIN reporting_areas USING (area_id) WHERE cases > 0"""
    cases_by_area = defaultdict(dict)
    for area_id, month, count in to_tuples(run_sql(sql, data_dir)):
        cases_by_area[area_id][month] = count
    members = to_tuples(models.cluster_area_curves(spark, data_dir))
    assert_same_rows(
        (m[:2] for m in members),
        [(a, sum(c.values())) for a, c in cases_by_area.items()],
    )
    if not members:
        return

    months = set().union(*cases_by_area.values())
    curves = np.array(
        [
            [cases_by_area[a].get(m, 0) / total for m in months]
            for a, total, *_ in members
        ]
    )
    labels, distances = (
        np.array([member[index] for member in members]) for index in (2, 3)
    )
    assert set(labels) == set(range(5))
    centroids = np.array([curves[labels == label].mean(axis=0) for label in range(5)])
    centroid_distances = np.linalg.norm(curves[:, None] - centroids, axis=2)
    assert np.allclose(
        centroid_distances[np.arange(len(curves)), labels], distances, atol=1e-9
    )
    assert np.all(distances <= centroid_distances.min(axis=1) + 0.001)


@pytest.mark.parametrize("n_shapes", [1, 3, 5])
def test_each_distinct_curve_gets_its_own_cluster_even_if_rare(spark, n_shapes):
    shapes = [0] * 300 + list(range(n_shapes))
    reports = [
        make_report(
            area_id,
            area_id=area_id,
            date_rep=date(2020, month, 1),
            cases=cases * (1 + area_id % 3),
        )
        for area_id, shape in enumerate(shapes)
        for month, cases in ((1, 10**9), (2, 10**9 + shape))
    ]
    clusters = cluster_curves(
        to_dataframe(spark, reports), create_areas_df(spark, len(shapes))
    )
    assignments = {
        (shapes[row.area_id], row.cluster_no) for row in clusters.members.collect()
    }
    assert len(assignments) == len({label for _, label in assignments}) == n_shapes
    assert clusters.centres.count() == 2 * n_shapes


def test_forecasts_every_reported_week_with_prior_week_data(spark, data_dir):
    sql = f"""
        WITH weeks AS ({series_sql("area_id", "week")})
        SELECT w.area_id, w.period, greatest(w.cases, 0), greatest(earlier.cases, 0)
        FROM weeks w
        JOIN weeks earlier ON earlier.area_id = w.area_id AND earlier.period = w.period - 7
        WHERE w.period >= DATE '{TEST_START_DATE}'"""
    forecasts = to_tuples(models.forecast_area_weekly_cases(spark, data_dir))
    assert_same_rows((row[:4] for row in forecasts), run_sql(sql, data_dir))
    assert all(0 <= row[4] < math.inf for row in forecasts)


def test_saved_model_beats_naive_baseline(spark, sample_dir, tmp_path):
    reports_df = case_reports(spark, sample_dir)
    backtest_result = forecast.backtest(reports_df, TEST_START_DATE)
    backtest_result.save(str(tmp_path))
    metrics = spark.read.parquet(str(tmp_path / "errors")).first()
    assert (
        metrics.n_forecasts >= 2000 and metrics.model_error < 0.9 * metrics.repeat_error
    )

    test_df = (
        forecast.build_weekly_features(reports_df)
        .filter(F.col("week_start") >= TEST_START_DATE)
        .dropna()
    )
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert_same_rows(forecast.predict(loaded_model, test_df), backtest_result.forecasts)


def test_forecast_has_no_leakage_from_target_week_or_later(spark, sample_dir):
    def forecast_first_week(df):
        forecasts_df = forecast.backtest(df, TEST_START_DATE).forecasts
        return forecasts_df.filter(F.col("week_start") == TEST_START_DATE).drop(
            "actual_cases"
        )

    reports_df = case_reports(spark, sample_dir)
    cases = F.col("cases")
    perturbed_cases = F.when(
        F.col("date_rep") >= TEST_START_DATE, cases * 50 + 1
    ).otherwise(cases)
    perturbed_df = reports_df.withColumn("cases", perturbed_cases)
    assert_same_rows(forecast_first_week(perturbed_df), forecast_first_week(reports_df))


def simulate_epidemic(r: float, n_days: int, rng: np.random.Generator) -> list[int]:
    """Simulate daily case counts with a constant reproduction number `r`."""
    cases, interval = [60] * 14, serial_interval()
    while len(cases) < n_days:
        cases.append(int(rng.poisson(r * np.dot(interval, cases[:-15:-1]))))
    return cases


def test_reproduction_number_intervals_have_nominal_coverage(spark):
    rng = np.random.default_rng(0)
    true_r = [0.8, 1.0, 1.3] * 40
    reports = [
        make_report(
            area_id * 100 + offset, area_id=area_id, date_rep=day(offset), cases=cases
        )
        for area_id, r in enumerate(true_r)
        for offset, cases in enumerate(simulate_epidemic(r, 56, rng))
    ]
    weekly_df = reproduction_numbers(
        to_dataframe(spark, reports), create_areas_df(spark, len(true_r))
    )
    rows = weekly_df.filter(F.col("week_start") >= day(21)).collect()
    assert len(rows) == 5 * len(true_r)
    assert (
        0.92
        <= np.mean([row.r_low <= true_r[row.area_id] <= row.r_high for row in rows])
        <= 0.98
    )
    assert abs(np.mean([row.r_mean - true_r[row.area_id] for row in rows])) < 0.01


def test_reproduction_number_is_robust_to_weekly_reports_duplicates_corrections_and_outages(
    spark,
):
    def make_constant_reports(area_id: int, days, cases_per_report: int) -> list[dict]:
        columns = {"area_id": area_id, "cases": cases_per_report}
        return [
            make_report(area_id * 1000 + n, date_rep=day(n), **columns) for n in days
        ]

    reports = [
        *make_constant_reports(0, range(2, 60, 7), 700),
        *make_constant_reports(1, [*range(60), 30, 31], 100),
        make_report(1999, area_id=1, date_rep=day(40), cases=-500),
        *make_constant_reports(2, [*range(20), *range(51, 70)], 100),
        make_report(2999, area_id=2, date_rep=day(50), cases=3100),
    ]
    weekly_df = reproduction_numbers(
        to_dataframe(spark, reports), create_areas_df(spark, 3)
    )
    reliable_rows = weekly_df.filter("reliable").collect()
    assert {row.area_id for row in reliable_rows} == {0, 1, 2}
    assert all(row.r_mean == pytest.approx(1) for row in reliable_rows)

    totals_df = weekly_df.groupBy("area_id").agg(
        F.sum(F.col("cases") + F.col("unjudged_cases"))
    )
    assert_same_rows(totals_df, [(0, 6300.0), (1, 5400.0), (2, 7000.0)])
    outage_df = weekly_df.filter(
        (F.col("area_id") == 2) & (F.col("week_start") == day(35))
    )
    assert_same_rows(
        outage_df.select("cases", "longest_gap", "reliable"), [(700.0, 31, False)]
    )


def test_every_reported_week_gets_one_consistent_reproduction_row(spark, data_dir):
    sql = f"""
        SELECT area_id, period FROM ({series_sql("area_id", "week")})
        SEMI JOIN reporting_areas USING (area_id)"""
    rows = models.estimate_reproduction_number(spark, data_dir).collect()
    area_weeks = {(row.area_id, row.week_start) for row in rows}
    assert len(area_weeks) == len(rows) and area_weeks >= set(
        to_tuples(run_sql(sql, data_dir))
    )
    for row in rows:
        assert (
            0 <= row.r_low < row.r_mean < row.r_high
            if row.pressure
            else row.r_mean is None
        )
