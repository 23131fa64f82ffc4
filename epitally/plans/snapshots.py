"""Load and compare daily full snapshots, each identified by its `snapshot_date`.

Rows with the same report ID and snapshot date are exact duplicates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epitally.schemas import COUNT_COLUMNS, REPORT_COLUMNS
from epitally.storage.published import PublishedTable


def list_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the sorted snapshot dates, collecting at most one row per calendar day."""
    return sorted(
        day for (day,) in snapshots.select("snapshot_date").distinct().collect()
    )


def overwrite_with_snapshot(
    table: PublishedTable, snapshots: DataFrame, day: date
) -> None:
    """Atomically overwrite the table with one day's snapshot, including any duplicates."""
    table.replace(snapshots.filter(F.col("snapshot_date") == day), load=day.isoformat())


def load_into_history(history: PublishedTable, snapshots: DataFrame) -> None:
    """Deduplicate `snapshots` and overwrite only the matching date partitions of `history`."""
    history.replace_partitions(snapshots.distinct(), "snapshot_date")


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the reports added, changed or withdrawn in each snapshot, with old and new counts."""
    values = F.col("values")
    null_values = F.when(F.lit(False), F.col("values"))

    def build_change(
        date_column: str, kind: Column, old: Column, new: Column
    ) -> Column:
        counts = [
            version[name].alias(f"{prefix}_{name}")
            for prefix, version in (("old", old), ("new", new))
            for name in COUNT_COLUMNS
        ]
        return F.struct(
            F.col(date_column).alias("snapshot_date"),
            kind.alias("change_kind"),
            *counts,
        )

    previous_values = F.col("values_before")
    is_new = previous_values.isNull() & (F.col("issue") > 0)
    upsert_kind = F.when(is_new, "added").when(previous_values != values, "changed")
    delete_kind = F.when(
        F.col("values_after").isNull() & F.col("next_date").isNotNull(), "withdrawn"
    )
    candidate_changes = F.array(
        build_change("snapshot_date", upsert_kind, previous_values, values),
        build_change("next_date", delete_kind, values, null_values),
    )
    changes = (
        _with_adjacent_snapshot_values(snapshots)
        .filter(upsert_kind.isNotNull() | delete_kind.isNotNull())
        .select("report_id", F.inline(candidate_changes))
        .filter(F.col("change_kind").isNotNull())
    )
    return changes.select("snapshot_date", "report_id", *changes.columns[2:])


def report_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of snapshots where a report is unchanged.

    `valid_from` is the run's first snapshot date and `valid_to` is the first one after it, if any.
    A withdrawal ends a run, but a day without a snapshot does not.
    """
    boundaries = (
        _with_adjacent_snapshot_values(snapshots)
        .withColumn("opens", ~F.col("values").eqNullSafe(F.col("values_before")))
        .withColumn("closes", ~F.col("values").eqNullSafe(F.col("values_after")))
        .filter(F.col("opens") | F.col("closes"))
    )
    run_end_date = F.lead("next_date").over(_report_history_window())
    valid_to = F.when(F.col("closes"), F.col("next_date")).otherwise(run_end_date)
    return (
        boundaries.withColumn("valid_to", valid_to)
        .filter("opens")
        .select(
            "report_id",
            F.col("snapshot_date").alias("valid_from"),
            "valid_to",
            "values.*",
        )
    )


def _with_adjacent_snapshot_values(snapshots: DataFrame) -> DataFrame:
    """Return each report's `values` per snapshot, with those of the previous and next snapshots.

    Duplicates are dropped first, so a report has at most one row per snapshot in its window.
    """

    def get_values_at_offset(offset: int) -> Column:
        is_adjacent = (
            F.lead("issue", offset).over(_report_history_window())
            == F.col("issue") + offset
        )
        return F.when(
            is_adjacent, F.lead("values", offset).over(_report_history_window())
        )

    return (
        snapshots.select("report_id", "snapshot_date", *REPORT_COLUMNS)
        .distinct()
        .select("report_id", "snapshot_date", F.struct(*REPORT_COLUMNS).alias("values"))
        .join(F.broadcast(_build_snapshot_calendar(snapshots)), "snapshot_date")
        .withColumns(
            {
                "values_before": get_values_at_offset(-1),
                "values_after": get_values_at_offset(1),
            }
        )
    )


def _build_snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's index (`issue`) and `next_date`, at most one row per calendar day."""
    dates = snapshots.select("snapshot_date").distinct()
    sorted_dates = dates.agg(
        F.sort_array(F.collect_list("snapshot_date")).alias("dates")
    )
    indexed_dates = sorted_dates.select(
        "dates", F.posexplode("dates").alias("issue", "snapshot_date")
    )
    return indexed_dates.withColumn(
        "next_date", F.get("dates", F.col("issue") + 1)
    ).drop("dates")


def _report_history_window() -> WindowSpec:
    return Window.partitionBy("report_id").orderBy("issue")
