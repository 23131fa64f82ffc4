"""Queries that track report changes across daily snapshots and the revision feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.functions.measures import report_totals
from epitally.plans import snapshots
from epitally.plans.revisions import RevisedReports
from epitally.queries.common import (
    case_reports,
    new_scratch_folder,
    write_and_read_back,
)
from epitally.session import create_literal_df
from epitally.sources.tables import read_table
from epitally.storage.filesystem import create_text, join_path
from epitally.storage.published import PublishedTable

_VALUE_COLUMNS_SQL = "area_id, date_rep, year, month, country_territory_code, continent_exp, cases, deaths"

_SNAPSHOT_CTES_SQL = f"""
calendar AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS issue
    FROM (SELECT DISTINCT snapshot_date FROM case_snapshots)),
stated AS (
    SELECT DISTINCT issue, report_id, struct_pack({_VALUE_COLUMNS_SQL}) AS v
    FROM case_snapshots JOIN calendar USING (snapshot_date))"""

LATEST_SNAPSHOT_SQL = """
SELECT * FROM case_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM case_snapshots)"""


def refresh_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw table with each snapshot, retry the last load, and return the result."""
    feed = _read_snapshots(spark, data_dir)
    table = PublishedTable(spark, new_scratch_folder(spark, "data"))
    dates = snapshots.list_snapshot_dates(feed)
    for snapshot_date in dates + dates[-1:]:
        snapshots.overwrite_with_snapshot(table, feed, snapshot_date)
    return table.read(if_absent=feed.schema)


TOTALS_PER_SNAPSHOT_SQL = """
SELECT snapshot_date, count(*) AS n_reports,
    coalesce(sum(cases), 0)::BIGINT AS sum_cases, coalesce(sum(deaths), 0)::BIGINT AS sum_deaths
FROM (SELECT DISTINCT * FROM case_snapshots) GROUP BY ALL"""


def load_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history table totals per snapshot after initial, incremental and backfill loads."""
    feed = _read_snapshots(spark, data_dir)
    date_col = F.col("snapshot_date")
    history = PublishedTable(spark, new_scratch_folder(spark, "history"))
    dates = snapshots.list_snapshot_dates(feed)
    for batch_dates in (dates[:-1], dates[-1:], dates[:1]):
        snapshots.load_into_history(history, feed.filter(date_col.isin(batch_dates)))
    return history.read().groupBy(date_col).agg(*report_totals("n_reports"))


SNAPSHOT_CHANGES_SQL = f"""
WITH {_SNAPSHOT_CTES_SQL}
SELECT snapshot_date, report_id,
    CASE WHEN older.v IS NULL THEN 'added' WHEN newer.v IS NULL THEN 'withdrawn'
        ELSE 'changed' END AS change_kind,
    older.v.cases AS old_cases, older.v.deaths AS old_deaths,
    newer.v.cases AS new_cases, newer.v.deaths AS new_deaths
FROM stated newer
FULL JOIN (SELECT * REPLACE (issue + 1 AS issue) FROM stated) older USING (issue, report_id)
JOIN calendar USING (issue)
WHERE issue > 1 AND older.v IS DISTINCT FROM newer.v"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports added, changed or withdrawn between consecutive snapshots."""
    return snapshots.diff_snapshots(_read_snapshots(spark, data_dir))


REPORT_VERSIONS_SQL = f"""
WITH {_SNAPSHOT_CTES_SQL},
runs AS (
    SELECT report_id, v, min(issue) AS first_issue, max(issue) AS last_issue
    FROM (SELECT *, issue - row_number() OVER (PARTITION BY report_id, v ORDER BY issue) AS run
        FROM stated)
    GROUP BY report_id, v, run)
SELECT report_id, opened.snapshot_date AS valid_from, closed.snapshot_date AS valid_to, v.*
FROM runs JOIN calendar opened ON opened.issue = first_issue
LEFT JOIN calendar closed ON closed.issue = last_issue + 1"""


def report_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each report's versions with their validity ranges (SCD Type 2)."""
    return write_and_read_back(
        snapshots.report_versions(_read_snapshots(spark, data_dir)), "report_versions"
    )


LATEST_REVISIONS_SQL = """
SELECT * FROM case_revisions WHERE change_type IN ('upsert', 'delete')
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY revised_ts DESC, revision_id DESC) = 1"""

REVISED_REPORTS_SQL = f"""
WITH winners AS ({LATEST_REVISIONS_SQL})
SELECT report_id, {_VALUE_COLUMNS_SQL}, revision_id FROM winners WHERE change_type = 'upsert'
UNION ALL
SELECT DISTINCT report_id, {_VALUE_COLUMNS_SQL}, NULL::BIGINT
FROM case_reports ANTI JOIN winners USING (report_id)"""


def merge_report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports table after merging upserts and deletes from the revision feed."""
    table = RevisedReports(spark, new_scratch_folder(spark, "reports"))
    table.start_from(case_reports(spark, data_dir))
    table.merge(read_table(spark, data_dir, "case_revisions"))
    return table.read()


def expire_superseded_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire all but the latest two snapshot loads and return each load's retention status."""
    feed = _read_snapshots(spark, data_dir)
    table = PublishedTable(spark, new_scratch_folder(spark, "reports"))
    snapshot_counts = sorted(feed.groupBy("snapshot_date").count().collect())
    for snapshot_date, _ in snapshot_counts:
        snapshots.overwrite_with_snapshot(table, feed, snapshot_date)
    create_text(
        spark, join_path(table.root, "README.txt"), "_commits names the current load.\n"
    )
    bytes_freed = table.expire(keep_loads=2)

    def summarize_load(snapshot_date: date, n_loaded: int) -> tuple:
        load_id = snapshot_date.isoformat()
        if (folder := table.load_folder(load_id)) in bytes_freed:
            return snapshot_date, "expired", n_loaded, 0, bytes_freed[folder]
        state = "current" if folder in table.current_folders() else "retained"
        return snapshot_date, state, n_loaded, table.read_load(load_id).count(), 0

    schema_ddl = (
        "snapshot_date date, state string, n_loaded long, n_left long, bytes_freed long"
    )
    return create_literal_df(
        spark,
        [summarize_load(*row) for row in snapshot_counts],
        StructType.fromDDL(schema_ddl),
    )


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_snapshots")
