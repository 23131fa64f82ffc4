"""Apply a change feed of upserts and deletes to stored reports."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.operators.aggregates import latest_per_key
from epitally.schemas import REPORT_COLUMNS
from epitally.storage.filesystem import join_path
from epitally.storage.published import PublishedTable
from epitally.storage.scratch import materialize

UPSERT, DELETE = "upsert", "delete"

# The version that sorts highest by these columns is current. Both are null for original reports.
VERSION_ORDER = ("revised_ts", "revision_id")


def is_valid_change_type() -> Column:
    """Check whether `change_type` is exactly `upsert` or `delete`."""
    return F.coalesce(F.col("change_type").isin(UPSERT, DELETE), F.lit(False))


def get_original_versions(
    reports: DataFrame, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Deduplicate reports by ID into base versions that any revision supersedes.

    Rows with the same ID are assumed to be identical. Partitions are sorted by ID so that lookups
    can skip most of the stored data.
    """
    deduplicated = reports.select("report_id", *columns).dropDuplicates(["report_id"])
    return deduplicated.sortWithinPartitions("report_id").withColumns(
        {
            "revision_id": F.lit(None).cast("bigint"),
            "revised_ts": F.lit(None).cast("timestamp_ntz"),
            "deleted": F.lit(False),
        }
    )


def get_revised_versions(
    revisions: DataFrame, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Convert revisions with a valid change type to report versions."""
    is_deleted = (F.col("change_type") == DELETE).alias("deleted")
    valid_revisions = revisions.filter(is_valid_change_type())
    return valid_revisions.select(
        "report_id", *columns, "revision_id", "revised_ts", is_deleted
    )


def merge_revisions(
    reports: DataFrame,
    revisions: DataFrame,
    row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply the latest revisions and return one row per remaining report.

    Updated reports keep their `load_ts`, so correcting a superseded report does not make it the
    latest again. Inserted reports use their latest revision's timestamp as `load_ts`. `row_filter`
    filters the result on report columns and is applied before the reports are shuffled.
    """
    columns = ["report_id", *REPORT_COLUMNS]
    latest = latest_per_key(
        get_revised_versions(revisions), ["report_id"], VERSION_ORDER
    )
    latest = materialize(latest, "winners")
    originals = row_filter(reports).select(*columns, "load_ts").distinct()
    load_times = reports.groupBy("report_id").agg(F.max("load_ts").alias("load_ts"))
    revised = row_filter(latest.filter(~F.col("deleted"))).join(
        load_times, "report_id", "left"
    )
    return originals.join(latest, "report_id", "left_anti").unionByName(
        revised.select(*columns, F.coalesce("load_ts", "revised_ts").alias("load_ts"))
    )


class RevisedReports:
    """A persisted table with the current version of each report.

    Deletes leave a tombstone, so an older upsert arriving in a later feed cannot restore the
    report. Merges are therefore idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.versions = PublishedTable(spark, join_path(root, "versions"))
        self.set_aside = PublishedTable(spark, join_path(root, "set_aside"))

    def start_from(self, reports: DataFrame) -> None:
        """Initialize the table from deduplicated `reports`, replacing any existing versions."""
        self.versions.replace(get_original_versions(reports))

    def merge(self, revisions: DataFrame, rewrite: bool = True) -> None:
        """Apply upserts and deletes, and quarantine other change types in `set_aside`.

        With `rewrite=False`, only the feed's latest revision per report is appended, and versions
        are merged on read until the next rewrite. This suits small, frequent feeds into a large
        table.
        """
        invalid = revisions.filter(~is_valid_change_type())
        self.set_aside.replace(
            self.set_aside.read(invalid.schema).unionByName(invalid).distinct()
        )
        incoming = get_revised_versions(revisions)
        if rewrite:
            self.versions.replace(
                _get_current_versions(self.versions.read().unionByName(incoming))
            )
        else:
            self.versions.append(latest_per_key(incoming, ["report_id"], VERSION_ORDER))

    def read(self) -> DataFrame:
        """Return non-deleted reports, each with the `revision_id` that last changed it, if any."""
        stored = self.versions.read()
        current = (
            stored if self.versions.sole_folder() else _get_current_versions(stored)
        )
        return current.filter(~F.col("deleted")).drop("revised_ts", "deleted")


def _get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each report.

    Only revised reports are ranked. The rest pass through an anti-join, which avoids shuffling
    them as long as the set of revised IDs is small enough to broadcast.
    """
    is_original = F.col("revision_id").isNull()
    # Materialize the latest revisions so the planner has an accurate size estimate.
    latest = latest_per_key(versions.filter(~is_original), ["report_id"], VERSION_ORDER)
    latest = materialize(latest, "winners")
    return (
        versions.filter(is_original)
        .join(latest, "report_id", "left_anti")
        .unionByName(latest)
    )
