"""Streaming alerts for areas whose two-week case rate reaches a threshold."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from epitally.functions.blocks import CalendarBlocks
from epitally.functions.measures import rate_per_100k, meets_rate_threshold, total
from epitally.operators.aggregates import latest_per_key
from epitally.operators.filters import filter_non_empty
from epitally.plans.series import get_populated_areas
from epitally.schemas import build_schema
from epitally.streaming.job import StreamingJob, batch_label

# An area's consecutive windows share one state store entry, which avoids most state lookups.
_WINDOW_BLOCKS = CalendarBlocks(period_days=7, n_periods=8)


class IncidenceAlerts(StreamingJob):
    """Maintains a table of areas and two-week windows with at least `per_100k` cases per 100,000.

    A sliding window starts every Monday, so each report falls into two. There is no watermark,
    because late reports must always be counted. Each micro-batch appends the alerts it raises,
    updates or retracts, so its cost does not grow with the table; the latest record per area and
    window takes precedence. Every `batches_per_rewrite` batches, the table is compacted to only
    the active alerts.

    State size grows with the number of areas. `state_partitions` is fixed on the first run and
    defaults to the session's shuffle partitions. Changing the threshold or the populations requires
    a new working directory, since a window is only re-evaluated when a report changes it.
    """

    schema = build_schema("area_id", "date_rep", "cases")
    batches_per_rewrite = 30
    # Keep state off-heap in RocksDB and checkpoint only its changelog.
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        work_dir: str,
        areas: DataFrame,
        per_100k: int = 500,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, inbox_dir, work_dir)
        self.areas = areas
        self.per_100k = per_100k
        self.state_partitions = state_partitions
        self.alerts = self._table("alerts")

    def result(self) -> DataFrame:
        return self._standing().drop("active", "batch_id")

    def _writers(self) -> Mapping[str, DataStreamWriter]:
        writer = self._blocks().writeStream.outputMode("update")
        return {"alerts": writer.foreachBatch(self._revise_alerts)}

    def _blocks(self) -> DataFrame:
        """Sum each window's cases and the downward `corrections`, per area and block."""
        # Windows are keyed by their first week, so a report maps to its own week and the prior one.
        window_dates = F.array("date_rep", F.date_sub("date_rep", 7))
        return (
            filter_non_empty(self._arrivals(), "area_id", "date_rep")
            .withColumn("day", F.explode(window_dates))
            .groupBy("area_id", _WINDOW_BLOCKS.start("day").alias("block_start"))
            .agg(
                _WINDOW_BLOCKS.sums("cases", "day").alias("sums"),
                total(-F.least("cases", F.lit(0))).alias("corrections"),
            )
        )

    def _entries(self, blocks_df: DataFrame, batch_id: int) -> DataFrame:
        """Return windows that meet, or may once have met, the threshold, with an `active` flag."""
        cases_upper_bound = F.col("cases") + F.col("corrections")
        return (
            blocks_df.join(get_populated_areas(self.areas), "area_id")
            .select("*", F.posexplode("sums").alias("window", "cases"))
            .filter(
                meets_rate_threshold(cases_upper_bound, "population", self.per_100k)
            )
            .select(
                "area_id",
                _WINDOW_BLOCKS.period_start("block_start", "window").alias(
                    "window_start"
                ),
                "cases",
                rate_per_100k("cases", "population").alias("rate"),
                meets_rate_threshold("cases", "population", self.per_100k).alias(
                    "active"
                ),
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
        )

    def _standing(self) -> DataFrame:
        alerts_df = self.alerts.read(if_absent=self._entries(self._blocks(), 0).schema)
        return latest_per_key(
            alerts_df, ["area_id", "window_start"], ["batch_id"]
        ).filter("active")

    def _revise_alerts(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch updates the state, so even a replayed batch is fully evaluated once.
        batch_df.persist().count()
        try:
            if not self.alerts.has_load(batch_label(batch_id)):
                self.alerts.append(
                    self._entries(batch_df, batch_id), batch_label(batch_id)
                )
        finally:
            batch_df.unpersist()
        if (batch_id + 1) % self.batches_per_rewrite == 0:
            self.alerts.replace(self._standing())
