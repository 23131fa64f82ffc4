"""Queries that replay the stored feeds through the streaming jobs.

Historical data is delivered in three batches, and the job is stopped and restarted after each.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.functions.defaults import column_or_default
from epitally.plans.archives import restore_prefix
from epitally.plans.daily import RAW
from epitally.queries.common import (
    LOAD_CUTOFFS,
    RECORD_COLUMNS_SQL,
    case_reports,
    reporting_areas,
    series_sql,
)
from epitally.queries.history import REVISED_REPORTS_SQL
from epitally.schemas import REPORT_FILE_SCHEMA
from epitally.sources.tables import read_table
from epitally.storage.filesystem import join_path
from epitally.storage.scratch import scratch_folder
from epitally.streaming.alerts import IncidenceAlerts
from epitally.streaming.forwarding import (
    ContinentFilter,
    SchemaDriftFilter,
    ReportDeduplicator,
)
from epitally.streaming.job import StreamingJob
from epitally.streaming.replay import ReplayBatch, prepare_replay_batches, replay
from epitally.streaming.revisions import QuickRevisions, RevisedTotals
from epitally.streaming.totals import LiveComparison, WeeklyTotals

# The state partition count cannot be changed later, so size it by data volume, not cluster size.
_LEAST_STORES, _AREAS_PER_STORE = 8, 20_000


def stream_filter_europe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter a file stream to European reports, ending with an extra run that has no new input."""
    job = ContinentFilter(spark, *_new_stream_folders(spark))
    _replay_reports(job, data_dir)
    job.catch_up()
    return job.result()


def stream_carry_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream European reports from raw files, keeping the `channel` column added in later files."""
    bucket, work_dir = _new_stream_folders(spark)
    input_dir = join_path(bucket, RAW)
    optional_schema = StructType.fromDDL("channel string")
    job = SchemaDriftFilter(
        spark,
        input_dir,
        work_dir,
        schema=REPORT_FILE_SCHEMA,
        if_present=optional_schema,
    )
    objects = read_table(spark, data_dir, "stored_objects")
    hash_bucket = F.pmod(F.xxhash64("object_key"), F.lit(3))
    has_channel = F.col("body").contains(F.lit(b"channel"))
    assigned_batch = F.when(has_channel, F.greatest(hash_bucket, F.lit(1))).otherwise(
        hash_bucket
    )
    for batch_index in range(3):
        restore_prefix(objects, RAW, bucket, only=assigned_batch == batch_index)
        job.catch_up()
    result_df = job.result()
    channel = (
        column_or_default(result_df, "channel", None).cast("string").alias("channel")
    )
    return result_df.select(*REPORT_FILE_SCHEMA.names, channel)


def stream_compare_gb_nl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming monthly comparison after replaying all reports."""
    return _replay_reports(LiveComparison(spark, *_new_stream_folders(spark)), data_dir)


DISTINCT_REPORTS_SQL = "SELECT DISTINCT * FROM case_reports"


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the report stream, keeping the first occurrence of each report."""
    return _replay_reports(
        ReportDeduplicator(spark, *_new_stream_folders(spark)), data_dir
    )


WEEKLY_LATE_SPLIT_SQL = """
SELECT week_start, nullif(country_territory_code, '') AS country_territory_code,
    count(*) FILTER (NOT late) AS n_rows,
    coalesce(sum(cases) FILTER (NOT late), 0)::BIGINT AS sum_cases,
    coalesce(sum(deaths) FILTER (NOT late), 0)::BIGINT AS sum_deaths,
    count(*) FILTER (late) AS n_late, coalesce(sum(cases) FILTER (late), 0)::BIGINT AS late_cases
FROM (SELECT *, date_trunc('week', date_rep)::DATE AS week_start,
        load_ts >= week_start + INTERVAL 14 DAYS AS late
    FROM case_reports WHERE date_rep IS NOT NULL)
GROUP BY ALL"""


def stream_weekly_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly country totals, counting late-arriving reports separately."""
    return _replay_reports(WeeklyTotals(spark, *_new_stream_folders(spark)), data_dir)


REVISED_TOTALS_SQL = f"""
SELECT year, country_territory_code, month, count(*) AS n_reports,
    sum(cases)::BIGINT AS sum_cases, sum(deaths)::BIGINT AS sum_deaths
FROM (SELECT {RECORD_COLUMNS_SQL} FROM ({REVISED_REPORTS_SQL})) GROUP BY ALL"""


def stream_revised_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly country totals after replaying all revisions out of order."""
    job = RevisedTotals(
        spark, *_new_stream_folders(spark), case_reports(spark, data_dir)
    )
    return replay(
        job, _prepare_revision_batches(spark, data_dir, job.inbox, job.schema)
    )


INCIDENCE_ALERTS_SQL = f"""
SELECT area_id, window_start, sum(cases)::BIGINT AS cases, sum(cases) * 100000 / population AS rate
FROM (SELECT *, unnest([period, period - 7]) AS window_start FROM ({series_sql("area_id", "week")}))
JOIN reporting_areas USING (area_id) WHERE population > 0
GROUP BY area_id, window_start, population
HAVING sum(cases) * 100000 >= population::HUGEINT * 500"""


def stream_incidence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return areas and two-week windows with a final incidence of at least 500 per 100,000."""
    areas = reporting_areas(spark, data_dir)
    n_partitions = max(_LEAST_STORES, areas.count() // _AREAS_PER_STORE)
    job = IncidenceAlerts(
        spark, *_new_stream_folders(spark), areas, state_partitions=n_partitions
    )
    return _replay_reports(job, data_dir)


QUICK_REVISIONS_SQL = """
SELECT DISTINCT revision_id, report_id, change_type, load_ts, revised_ts,
    CASE change_type WHEN 'upsert' THEN coalesce(v.cases, 0) ELSE 0 END - coalesce(r.cases, 0)
        AS cases_change
FROM case_revisions v
JOIN (SELECT DISTINCT report_id, load_ts, cases FROM case_reports) r USING (report_id)
WHERE change_type IN ('upsert', 'delete')
    AND revised_ts BETWEEN load_ts AND load_ts + INTERVAL 168 HOURS"""


def stream_match_quick_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revisions made within a week of the report's load time, with the change in cases."""
    input_dir, work_dir = _new_stream_folders(spark)
    job = QuickRevisions(
        spark, input_dir, scratch_folder(spark, "revision-inbox"), work_dir
    )
    report_batches = _prepare_report_batches(job, data_dir)
    revision_batches = _prepare_revision_batches(
        spark, data_dir, job.revision_inbox, job.revision_schema
    )
    for report_batch, revision_batch in zip(report_batches, revision_batches):
        report_batch.deliver()
        revision_batch.deliver()
        job.catch_up()
    return job.result()


def _new_stream_folders(spark: SparkSession) -> tuple[str, str]:
    return scratch_folder(spark, "inbox"), scratch_folder(spark, "stream")


def _replay_reports(job: StreamingJob, data_dir: str) -> DataFrame:
    return replay(job, _prepare_report_batches(job, data_dir))


def _prepare_report_batches(job: StreamingJob, data_dir: str) -> list[ReplayBatch]:
    reports = case_reports(job.spark, data_dir)
    return prepare_replay_batches(
        reports, job.inbox, job.schema, "load_ts", LOAD_CUTOFFS
    )


def _prepare_revision_batches(
    spark: SparkSession, data_dir: str, input_dir: str, schema: StructType
) -> list[ReplayBatch]:
    """Prepare out-of-order batches: newer revisions precede their reports; the oldest come last."""
    revisions = read_table(spark, data_dir, "case_revisions")
    oldest, *newer = prepare_replay_batches(
        revisions, input_dir, schema, "revised_ts", LOAD_CUTOFFS
    )
    return [*newer, oldest]
