"""Streaming jobs that consume the change feed of report updates and deletes.

These jobs retain state for every report indefinitely. Because of its size, that state lives in
append-only Parquet ledgers instead of a state store, and each micro-batch is joined against them.
Unlike a stateful operator, a batch join can broadcast a small batch and split a skewed report
with many revisions.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from epitally.functions.defaults import zero_if_null
from epitally.operators.cleaning import clean_records
from epitally.operators.filters import filter_by_key_ranges
from epitally.operators.skew import join_salted
from epitally.operators.spans import compute_value_spans
from epitally.plans.revisions import (
    UPSERT,
    VERSION_ORDER,
    is_valid_change_type,
    get_original_versions,
    get_revised_versions,
)
from epitally.schemas import COUNTRY_MONTH_KEYS, RECORD_COLUMNS, build_schema
from epitally.storage.filesystem import join_path
from epitally.streaming.job import StreamingJob, batch_label, read_inbox
from epitally.streaming.ledger import Ledger

_REVISION_METADATA_COLUMNS = ("revision_id", "report_id", "change_type", "revised_ts")
_ORIGINALS = "originals"
_MATCH_SCHEMA = build_schema(
    "revision_id", "report_id", "change_type", "load_ts", "revised_ts"
).add("cases_change", "long")


class RevisedTotals(StreamingJob):
    """Incrementally maintains monthly country totals as revisions of `reports` arrive in any order.

    The ledger gets an entry with `sign` 1 when a report version becomes current, and a retraction
    with -1 when it is superseded. Each micro-batch appends its entries to the ledger, then adds
    their sums to the totals. Both tables record the batch, so a failure between the two writes
    loses no data.
    """

    schema = build_schema(*_REVISION_METADATA_COLUMNS, *RECORD_COLUMNS)

    def __init__(
        self, spark: SparkSession, inbox_dir: str, work_dir: str, reports: DataFrame
    ):
        super().__init__(spark, inbox_dir, work_dir)
        self.reports = reports
        self.ledger, self.totals = Ledger(
            spark, join_path(work_dir, "ledger")
        ), self._table("totals")

    def result(self) -> DataFrame:
        return self.totals.read()

    def start(self, **trigger) -> list[StreamingQuery]:
        """Load the original reports if not already loaded, then start the revision stream."""
        originals_df = get_original_versions(self.reports, RECORD_COLUMNS)
        self._book(originals_df.withColumn("sign", F.lit(1)), _ORIGINALS)
        return super().start(**trigger)

    def _writers(self) -> Mapping[str, DataStreamWriter]:
        versions_df = get_revised_versions(self._arrivals(), RECORD_COLUMNS)
        return {"totals": versions_df.writeStream.foreachBatch(self._apply)}

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._book(self._entries_for(batch_df), batch_label(batch_id))

    def _entries_for(self, batch_df: DataFrame) -> DataFrame:
        """Build ledger entries for incoming versions that supersede the current ones."""
        ledger_df = self.ledger.near(batch_df)
        stored_df = ledger_df.join(
            batch_df.select("report_id").distinct(), "report_id", "left_semi"
        )
        # Structs compare field by field, so the maximum is the current version.
        version = F.struct(*VERSION_ORDER, "deleted", *RECORD_COLUMNS)
        changes_df = (
            stored_df.unionByName(batch_df, allowMissingColumns=True)
            .groupBy("report_id")
            .agg(
                F.max(F.when(F.col("sign").isNotNull(), version)).alias("before"),
                F.max(version).alias("after"),
            )
            .filter(~F.col("after").eqNullSafe(F.col("before")))
        )
        version_by_sign = F.create_map(F.lit(-1), "before", F.lit(1), "after")
        return (
            changes_df.select(
                "report_id", F.explode(version_by_sign).alias("sign", "version")
            )
            .filter(F.col("version").isNotNull())
            .select("report_id", "sign", "version.*")
            .select(*ledger_df.columns)
        )

    def _book(self, entries_df: DataFrame, label: str) -> None:
        self.ledger.add(entries_df, label)
        if self.totals.has_load(label):
            return
        sign = F.col("sign").cast("bigint")
        non_deleted_df = self.ledger.read_load(label).filter(~F.col("deleted"))
        deltas_df = clean_records(non_deleted_df, ["sign"]).select(
            *COUNTRY_MONTH_KEYS,
            sign.alias("n_reports"),
            (sign * F.col("cases")).alias("sum_cases"),
            (sign * F.col("deaths")).alias("sum_deaths"),
        )
        sums = (
            F.sum(name).alias(name)
            for name in deltas_df.columns[len(COUNTRY_MONTH_KEYS) :]
        )
        stored_df = self.totals.read(if_absent=deltas_df.schema)
        totals_df = (
            stored_df.unionByName(deltas_df).groupBy(*COUNTRY_MONTH_KEYS).agg(*sums)
        )
        self.totals.replace(totals_df.filter(F.col("n_reports") > 0), label)


class QuickRevisions(StreamingJob):
    """Joins incoming reports to the revisions made within `max_delay` after their load time.

    Reports arrive in `inbox_dir` and revisions in `revision_inbox_dir`, in either order and
    possibly duplicated. Each micro-batch is joined only to stored rows with the same report IDs,
    so its cost scales with the batch size rather than the accumulated history.
    """

    schema = build_schema("report_id", "load_ts", "cases")
    revision_schema = build_schema(*_REVISION_METADATA_COLUMNS, "cases")

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        revision_inbox_dir: str,
        work_dir: str,
        max_delay: timedelta = timedelta(hours=168),
    ):
        super().__init__(spark, inbox_dir, work_dir)
        self.revision_inbox = revision_inbox_dir
        self.within = max_delay
        self.ledger = Ledger(spark, join_path(work_dir, "ledger"))
        self.matches = Ledger(spark, join_path(work_dir, "matches"))

    def result(self) -> DataFrame:
        return self.matches.read(if_absent=_MATCH_SCHEMA).select(*_MATCH_SCHEMA.names)

    def _writers(self) -> Mapping[str, DataStreamWriter]:
        return {"matches": self._events().writeStream.foreachBatch(self._match)}

    def _events(self) -> DataFrame:
        """Union both streams, with the event time in `at`. Only revisions have a `revision_id`."""
        reports_df = self._arrivals().withColumnRenamed("load_ts", "at")
        revisions_df = (
            read_inbox(self.spark, self.revision_inbox, self.revision_schema)
            .filter(is_valid_change_type())
            .withColumnRenamed("revised_ts", "at")
        )
        return revisions_df.unionByName(reports_df, allowMissingColumns=True)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        # After a restart this may already contain the batch, which only produces duplicate pairs.
        history_df = self.ledger.read() if self.ledger.exists() else None
        self.ledger.add(batch_df.distinct(), label)
        if not self.matches.has_load(label):
            self.matches.add(
                self._new_matches(self.ledger.read_load(label), history_df), label
            )

    def _new_matches(
        self, new_df: DataFrame, history_df: DataFrame | None
    ) -> DataFrame:
        """Join new reports to all their revisions, and earlier reports to new revisions only."""
        if history_df is None:
            return _deduplicate_pairs(self._pairs(new_df, new_df))
        spans = compute_value_spans(new_df, "report_id")
        stored_df = self.ledger.near(new_df, spans)
        history_df = filter_by_key_ranges(history_df, new_df, "report_id", spans)
        max_rows_per_key = max((span.n_rows for span in spans), default=0)
        pairs_df = self._pairs(new_df, stored_df).union(
            self._pairs(history_df, new_df, max_rows_per_key)
        )
        matches_df = _deduplicate_pairs(pairs_df)
        if self.matches.exists():
            matches_df = matches_df.join(
                self.matches.near(new_df, spans), "revision_id", "left_anti"
            )
        return matches_df

    def _pairs(
        self,
        report_source: DataFrame,
        revision_source: DataFrame,
        max_rows_per_key: int | None = None,
    ) -> DataFrame:
        is_report = F.col("revision_id").isNull()
        reports_df = report_source.filter(is_report).select(
            "report_id",
            F.col("at").alias("load_ts"),
            zero_if_null("cases").alias("old_cases"),
        )
        revisions_df = revision_source.filter(~is_report).withColumnRenamed(
            "at", "revised_ts"
        )
        new_cases = zero_if_null(F.when(F.col("change_type") == UPSERT, F.col("cases")))
        return (
            join_salted(
                revisions_df, reports_df, ["report_id"], n_rows=max_rows_per_key
            )
            .filter(
                F.col("revised_ts").between(
                    F.col("load_ts"), F.col("load_ts") + self.within
                )
            )
            .withColumn("cases_change", new_cases - F.col("old_cases"))
            .select(*_MATCH_SCHEMA.names)
        )


def _deduplicate_pairs(pairs_df: DataFrame) -> DataFrame:
    # The later join on revision_id reuses this shuffle. Range partitioning also samples its output
    # when writing the matches, instead of recomputing the joins behind `pairs_df`.
    return pairs_df.repartition("revision_id").distinct()
