"""Streaming aggregations backed by Spark's state store.

There is no watermark, because late reports must always be counted. The jobs write complete
totals rather than increments, so replaying a micro-batch after a restart is idempotent.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from epitally.functions.dates import load_delay_days, week_start
from epitally.functions.defaults import null_if_blank
from epitally.functions.measures import total
from epitally.operators.filters import filter_equal, filter_non_empty
from epitally.plans.comparison import compare_monthly
from epitally.schemas import (
    CASE_REPORT_SCHEMA,
    CONTINENT,
    COUNTRY,
    DEFAULT_CONTINENT,
    DEFAULT_COUNTRIES,
    JOB_SCHEMA,
)
from epitally.storage.filesystem import join_path
from epitally.storage.published import PublishedTable
from epitally.streaming.job import StreamingJob, batch_label

# State has one row per country and period, and tasks partially aggregate before the shuffle, so a
# few partitions are enough for any input volume. Each partition writes one file per micro-batch.
_STATE_STORE_PARTITIONS = 4


class LiveComparison(StreamingJob):
    """Maintains the monthly comparison of countries on one continent."""

    schema = JOB_SCHEMA
    state_partitions = _STATE_STORE_PARTITIONS

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        work_dir: str,
        continent: str = DEFAULT_CONTINENT,
        countries: Mapping[str, str] = DEFAULT_COUNTRIES,
    ):
        super().__init__(spark, inbox_dir, work_dir)
        self.continent = continent
        self.countries = countries

    def result(self) -> DataFrame:
        return self._table("comparison").read(self._comparison().schema)

    def _writers(self) -> Mapping[str, DataStreamWriter]:
        return {
            "comparison": _build_complete_mode_writer(
                self._comparison(), self._table("comparison")
            )
        }

    def _comparison(self) -> DataFrame:
        reports_df = filter_equal(self._arrivals(), CONTINENT, self.continent)
        return compare_monthly(reports_df, self.countries)


class WeeklyTotals(StreamingJob):
    """Maintains weekly country totals, counting reports that miss the weekly deadline separately.

    The deadline is 00:00, `deadline_days` days after the week's Monday. Lateness is based on the
    report's `load_ts`, never on processing time. Late and undated reports are also written in
    full to a side output.
    """

    schema = CASE_REPORT_SCHEMA
    state_partitions = _STATE_STORE_PARTITIONS

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        work_dir: str,
        deadline_days: int = 14,
    ):
        super().__init__(spark, inbox_dir, work_dir)
        self.deadline_days = deadline_days
        self.side_folder = join_path(work_dir, "late_or_undated")

    def result(self) -> DataFrame:
        return self._table("weekly_totals").read(self._totals().schema)

    def late_or_undated(self) -> DataFrame:
        """Read the late and undated reports from the side output."""
        return self.spark.read.schema(self.schema).parquet(self.side_folder)

    def _writers(self) -> Mapping[str, DataStreamWriter]:
        side_output_df = self._arrivals().filter(
            F.col("date_rep").isNull() | self._is_late()
        )
        return {
            "weekly_totals": _build_complete_mode_writer(
                self._totals(), self._table("weekly_totals")
            ),
            "late_or_undated": side_output_df.writeStream.format("parquet").option(
                "path", self.side_folder
            ),
        }

    def _is_late(self) -> Column:
        return load_delay_days(week_start("date_rep")) >= self.deadline_days

    def _totals(self) -> DataFrame:
        is_late, cases = F.col("late"), F.col("cases")
        return (
            filter_non_empty(self._arrivals(), "date_rep")
            .withColumns({"late": self._is_late(), COUNTRY: null_if_blank(COUNTRY)})
            .groupBy(week_start("date_rep").alias("week_start"), COUNTRY)
            .agg(
                F.count_if(~is_late).alias("n_rows"),
                total(F.when(~is_late, cases)).alias("sum_cases"),
                total(F.when(~is_late, F.col("deaths"))).alias("sum_deaths"),
                F.count_if(is_late).alias("n_late"),
                total(F.when(is_late, cases)).alias("late_cases"),
            )
        )


def _build_complete_mode_writer(
    agg_df: DataFrame, table: PublishedTable
) -> DataStreamWriter:
    """Build a complete-mode writer that overwrites `table` with a small aggregate on each batch."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(batch_df, batch_label(batch_id))

    return agg_df.writeStream.outputMode("complete").foreachBatch(write_batch)
