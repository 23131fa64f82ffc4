"""One-week-ahead case forecasts for each area.

A single linear model for all areas predicts the week-over-week change in ln(1 + cases). With
all weights at 0 it reduces to the naive baseline it has to beat: repeating the previous week.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.dates import (
    day_ordered_window,
    trailing_days_window,
    week_start,
)
from epitally.functions.measures import total
from epitally.operators.filters import filter_non_empty
from epitally.sinks.parquet import append_files
from epitally.storage.filesystem import join_path
from epitally.storage.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = (
    "level",
    "to_last_week",
    "to_recent_level",
    "to_full_week",
    "pace_trend",
    "days_owed",
)

# Upper bound for log-scale forecasts: ln(1 + x) of the largest 64-bit count.
_MAX_LEVEL = 43.7


@dataclass(frozen=True)
class BacktestResult:
    """A trained `model` and its `forecasts` for the held-out weeks."""

    model: PipelineModel
    forecasts: DataFrame

    def errors(self) -> DataFrame:
        """Return one row with the summed squared log errors of the model and the naive baseline."""

        def sum_squared_log_error(forecast_col: str) -> Column:
            return F.sum(F.pow(F.log1p(forecast_col) - F.log1p("actual_cases"), 2))

        return self.forecasts.agg(
            F.count("*").alias("n_forecasts"),
            sum_squared_log_error("predicted_cases").alias("model_error"),
            sum_squared_log_error("previous_cases").alias("repeat_error"),
        )

    def save(self, output_dir: str) -> None:
        """Write the model and its error metrics to `model` and `errors` in a new directory."""
        self.model.save(join_path(output_dir, "model"))
        errors = append_files(
            self.errors(), join_path(output_dir, "errors")
        ).rows.first()
        log.info(
            "Over %d forecasts the model's error is %s; repeating the week gives %s",
            *errors
        )


def backtest(reports: DataFrame, test_from: date) -> BacktestResult:
    """Train on the weeks that start before `test_from` and forecast the remaining reported weeks."""
    weeks = materialize(
        build_weekly_features(reports).dropna(subset=["actual_cases"]), "weeks"
    )
    is_test = F.col("week_start") >= test_from
    model = train(weeks.filter(~is_test))
    return BacktestResult(model, predict(model, weeks.filter(is_test)))


def build_weekly_features(reports: DataFrame) -> DataFrame:
    """Build per-area features for the week after each reported week, using only earlier data.

    `actual_cases` is null if the target week has no reports. Negative weekly sums count as 0.
    """
    weeks = (
        filter_non_empty(reports, "area_id", "date_rep")
        .groupBy("area_id", week_start("date_rep").alias("week"))
        .agg(
            F.greatest(total("cases"), F.lit(0)).alias("cases"),
            F.max("date_rep").alias("last_day"),
        )
    )
    area_window = day_ordered_window("area_id", "week")
    trailing_window = trailing_days_window("area_id", "week", 28)
    # Counts are increments since the last report, so a weekly sum may not cover exactly seven days.
    covered_days = F.coalesce(
        F.datediff("last_day", F.lag("last_day").over(area_window)), F.lit(7)
    )
    weeks = weeks.withColumns(
        {"level": F.log1p("cases"), "pace": F.log1p(F.col("cases") / covered_days * 7)}
    )

    level = F.col("level")
    pace = F.col("pace")
    next_week = F.date_add("week", 7)
    has_next_week = F.lead("week").over(area_window) == next_week
    return weeks.select(
        "area_id",
        next_week.alias("week_start"),
        F.when(has_next_week, F.lead("cases").over(area_window)).alias("actual_cases"),
        F.col("cases").alias("previous_cases"),
        level,
        (F.coalesce(F.lag(level).over(area_window), level) - level).alias(
            "to_last_week"
        ),
        (F.avg(level).over(trailing_window) - level).alias("to_recent_level"),
        (pace - level).alias("to_full_week"),
        (pace - F.avg(pace).over(trailing_window)).alias("pace_trend"),
        (F.datediff(next_week, "last_day") - 1.0).alias("days_owed"),
    )


def train(weeks: DataFrame) -> PipelineModel:
    """Fit the model on labelled weeks. Empty input yields the naive baseline."""
    train_df = weeks.select(
        *FEATURES, (F.log1p("actual_cases") - F.col("level")).alias("label")
    )
    if train_df.isEmpty():
        zeros = (F.lit(0.0).alias(name) for name in train_df.columns)
        train_df = weeks.sparkSession.range(1).select(*zeros)
    # The normal equations take one pass. A small L2 penalty keeps them solvable on degenerate input.
    regression = LinearRegression(
        solver="normal", regParam=1e-3, predictionCol="change"
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(train_df)


def predict(model: PipelineModel, weeks: DataFrame) -> DataFrame:
    """Return `predicted_cases` per area and week, clamped to be finite and non-negative."""
    level = F.least(
        F.greatest(F.col("level") + F.col("change"), F.lit(0.0)), F.lit(_MAX_LEVEL)
    )
    return model.transform(weeks).select(
        "area_id",
        "week_start",
        "actual_cases",
        "previous_cases",
        F.expm1(level).alias("predicted_cases"),
    )
