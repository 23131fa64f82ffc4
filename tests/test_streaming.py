"""Tests for streaming jobs across micro-batches, including recovery from a mid-batch crash."""

import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from epitally.errors import NoInputError
from epitally.operators.skew import join_salted
from epitally.plans import jobs
from epitally.session import scoped_settings, get_task_slots
from epitally.storage import published
from epitally.streaming.alerts import IncidenceAlerts
from epitally.streaming.forwarding import (
    ContinentFilter,
    SchemaDriftFilter,
    ReportDeduplicator,
)
from epitally.streaming.ledger import Ledger
from epitally.streaming.revisions import QuickRevisions, RevisedTotals
from epitally.streaming.totals import LiveComparison, WeeklyTotals
from tests.support import (
    REPORT_ARROW_SCHEMA,
    REVISION_ARROW_SCHEMA,
    to_dataframe,
    to_arrow_table,
    assert_same_rows,
    day,
    fingerprint,
    create_df_from_ddl,
    get_query_plan,
    write_file,
    make_report,
    make_revision,
)

LOAD_TIMESTAMP = datetime(2020, 3, 3)


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "inbox"), str(tmp_path / "work")


def write_input_file(input_dir: str, *rows: dict) -> None:
    schema = REVISION_ARROW_SCHEMA if "revision_id" in rows[0] else REPORT_ARROW_SCHEMA
    write_file(Path(input_dir, f"{uuid.uuid4()}.parquet"), to_arrow_table(rows, schema))


def process_batch(job, *rows: dict):
    write_input_file(job.inbox, *rows)
    job.catch_up()
    return job.result()


def crash_and_restart(job, n_commits: int = 1):
    """Crash the job after `n_commits` commits, before Spark checkpoints the batch, then restart."""
    create_text, commits = published.create_text, []

    def commit_then_crash(*args):
        create_text(*args)
        commits.append(args)
        if len(commits) == n_commits:
            raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(published, "create_text", commit_then_crash)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job.catch_up()
    job.catch_up()
    return job.result()


def test_continent_filter_processes_each_file_once(spark, folders):
    process_batch(
        ContinentFilter(spark, *folders),
        make_report(1),
        make_report(1),
        make_report(2, continent_exp="Asia"),
    )
    job = ContinentFilter(spark, *folders)
    fingerprint_before = fingerprint(Path(job.output))
    job.catch_up()
    assert fingerprint(Path(job.output)) == fingerprint_before
    assert_same_rows(
        process_batch(job, make_report(3)).select("report_id"), [(1,), (1,), (3,)]
    )


def test_continent_filter_column_name_is_case_sensitive(spark, folders):
    job = ContinentFilter(spark, *folders)
    wrong_case_table = to_arrow_table([make_report(1)]).rename_columns(
        {"continent_exp": "Continent_Exp"}
    )
    write_file(Path(job.inbox, "miscased.parquet"), wrong_case_table)
    assert_same_rows(process_batch(job, make_report(2)).select("report_id"), [(2,)])


def test_deduplicator_drops_duplicates_across_batches_and_keeps_late_new_reports(
    spark, folders
):
    process_batch(
        ReportDeduplicator(spark, *folders),
        make_report(5),
        make_report(5),
        make_report(9),
    )
    job = ReportDeduplicator(spark, *folders)
    write_input_file(
        job.inbox, make_report(5), make_report(1, load_ts=datetime(1999, 1, 1))
    )
    assert_same_rows(crash_and_restart(job).select("report_id"), [(1,), (5,), (9,)])


def test_subsequent_batch_is_scanned_twice_and_deduplicated_once(
    spark, folders, monkeypatch
):
    job = ReportDeduplicator(spark, *folders)
    process_batch(job, make_report(0))
    report_ids = [*range(50_000), *[7] * 150_000]
    plans = []
    original_append = Ledger.append
    write_file(Path(job.inbox, "rerun.parquet"), pa.table({"report_id": report_ids}))

    def spy_append(ledger, df, load_id):
        plans.append(get_query_plan(df))
        original_append(ledger, df, load_id)

    monkeypatch.setattr(Ledger, "append", spy_append)
    (query,) = job.start(availableNow=True)
    query.awaitTermination()
    assert job.result().count() == 50_000
    assert sum(progress.numInputRows for progress in query.recentProgress) < 2.5 * len(
        report_ids
    )
    assert "rangepartitioning" not in plans[0]


def test_deduplicator_preserves_nulls_and_handles_empty_batch(spark, folders):
    job = ReportDeduplicator(spark, *folders)
    id_only_report = {"report_id": 2}
    null_id_report = make_report(None)
    process_batch(job, make_report(1), null_id_report, null_id_report)
    write_file(Path(job.inbox, "empty.parquet"), to_arrow_table([]))
    job.catch_up()
    process_batch(job, null_id_report, null_id_report)
    expected = to_arrow_table(
        [make_report(1), id_only_report, null_id_report, null_id_report]
    )
    assert_same_rows(
        process_batch(job, id_only_report, make_report(1), id_only_report), expected
    )


def test_comparison_includes_period_only_after_both_countries_report(spark, folders):
    job = LiveComparison(spark, *folders)
    assert process_batch(job, make_report(1, "GBR", month=None, cases=4)).isEmpty()
    write_input_file(
        job.inbox, make_report(2, "NLD", month=""), make_report(3, "GBR", month="")
    )
    assert_same_rows(crash_and_restart(job), [(2020, None, 5, 0, 1, 0)])
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_report_loaded_exactly_at_deadline_is_late(spark, folders):
    deadline = datetime(2020, 3, 16)
    job = WeeklyTotals(spark, *folders)
    process_batch(
        job, make_report(1, load_ts=deadline, cases=10), make_report(2, date_rep=None)
    )
    write_input_file(
        job.inbox,
        make_report(3, date_rep=day(6), load_ts=deadline - timedelta(microseconds=1)),
    )
    assert_same_rows(crash_and_restart(job), [(day(0), "GBR", 1, 1, 0, 1, 10)])
    assert_same_rows(job.late_or_undated().select("report_id"), [(1,), (2,)])


@pytest.mark.parametrize("batches_per_rewrite", [2, 30])
def test_alerts_are_raised_updated_and_retracted(spark, folders, batches_per_rewrite):
    areas_df = create_df_from_ddl(
        spark, "area_id long, population long", [(1, 1000), (2, 1000)]
    )
    job = IncidenceAlerts(spark, *folders, areas_df)
    job.batches_per_rewrite = batches_per_rewrite
    baseline_alerts = [(2, day(-7), 5, 500.0), (2, day(0), 5, 500.0)]
    assert_same_rows(
        process_batch(job, make_report(1, cases=4), make_report(2, area_id=2, cases=5)),
        baseline_alerts,
    )

    write_input_file(job.inbox, make_report(3, date_rep=day(13), cases=2))
    assert_same_rows(crash_and_restart(job), [*baseline_alerts, (1, day(0), 6, 600.0)])
    assert_same_rows(
        process_batch(job, make_report(4, cases=-1)),
        [*baseline_alerts, (1, day(0), 5, 500.0)],
    )
    assert_same_rows(process_batch(job, make_report(5, cases=-1)), baseline_alerts)


@pytest.mark.parametrize(
    "n_commits", [1, 2], ids=["after the ledger", "after the totals"]
)
def test_stale_revision_does_not_override_newer_upsert_or_delete(
    spark, folders, n_commits
):
    older_ts = LOAD_TIMESTAMP - timedelta(9)
    newer_ts = LOAD_TIMESTAMP + timedelta(9)
    job = RevisedTotals(
        spark,
        *folders,
        to_dataframe(spark, [make_report(1), make_report(1), make_report(2)]),
    )
    job.catch_up()
    assert_same_rows(job.result(), [(2020, "GBR", "3", 2, 2, 0)])

    write_input_file(
        job.inbox,
        make_revision(1, 1, "delete", newer_ts),
        make_revision(2, 2, "upsert", newer_ts, month="4"),
    )
    assert_same_rows(crash_and_restart(job, n_commits), [(2020, "GBR", "4", 1, 1, 0)])
    older_revisions = [
        make_revision(10 + n, n, "upsert", older_ts, month="4", cases=50)
        for n in (1, 2, 3)
    ]
    assert_same_rows(
        process_batch(job, *older_revisions), [(2020, "GBR", "4", 2, 51, 0)]
    )


@pytest.mark.parametrize(
    "n_commits", [1, 2], ids=["after the ledger", "after the matches"]
)
def test_revision_arriving_before_its_report_is_matched_exactly_once(
    spark, folders, tmp_path, n_commits
):
    input_dir, work_dir = folders
    job = QuickRevisions(spark, input_dir, str(tmp_path / "revisions"), work_dir)
    window_end = LOAD_TIMESTAMP + timedelta(hours=168)
    boundary_revision = make_revision(1, 7, "upsert", window_end, cases=4)
    write_input_file(
        job.revision_inbox,
        boundary_revision,
        make_revision(2, 7, "upsert", window_end + timedelta.resolution),
    )
    assert process_batch(job, make_report(8, load_ts=datetime(2030, 1, 1))).isEmpty()

    write_input_file(job.inbox, make_report(7, cases=10))
    assert_same_rows(
        crash_and_restart(job, n_commits),
        [(1, 7, "upsert", LOAD_TIMESTAMP, window_end, -6)],
    )
    write_input_file(
        job.revision_inbox,
        boundary_revision,
        make_revision(3, 7, "delete", LOAD_TIMESTAMP, cases=99),
    )
    matches_df = process_batch(job, make_report(7, cases=10))
    assert_same_rows(
        matches_df.select("revision_id", "cases_change"), [(1, -6), (3, -10)]
    )


def test_revision_matching_joins_each_report_once_per_batch(
    spark, folders, tmp_path, monkeypatch
):
    input_dir, work_dir = folders
    job = QuickRevisions(spark, input_dir, str(tmp_path / "revisions"), work_dir)
    joined_report_ids = []
    write_input_file(job.revision_inbox, make_revision(1, 8, "upsert", LOAD_TIMESTAMP))
    process_batch(job, make_report(7))

    def spy_join_salted(revisions_df, reports_df, *args, **kwargs):
        joined_report_ids.extend(row.report_id for row in reports_df.collect())
        return join_salted(revisions_df, reports_df, *args, **kwargs)

    monkeypatch.setattr("epitally.streaming.revisions.join_salted", spy_join_salted)
    write_input_file(
        job.revision_inbox,
        make_revision(2, 7, "delete", LOAD_TIMESTAMP),
        make_revision(3, 8, "delete", LOAD_TIMESTAMP),
    )
    assert_same_rows(
        process_batch(job, make_report(8)).select("revision_id"), [(1,), (2,), (3,)]
    )
    assert sorted(joined_report_ids) == [7, 8]


def test_revision_matching_handles_nulls_duplicates_and_empty_batch(
    spark, folders, tmp_path
):
    input_dir, work_dir = folders
    job = QuickRevisions(spark, input_dir, str(tmp_path / "revisions"), work_dir)
    reports = [
        make_report(7, cases=None),
        make_report(8, load_ts=None),
        make_report(9, cases=5),
    ] * 2
    revisions = [
        make_revision(1, 7, "upsert", LOAD_TIMESTAMP, cases=3),
        make_revision(2, 8, "upsert", LOAD_TIMESTAMP),
        make_revision(3, 9, "upsert", LOAD_TIMESTAMP, cases=None),
    ] * 2
    expected = [
        (1, 7, "upsert", LOAD_TIMESTAMP, LOAD_TIMESTAMP, 3),
        (3, 9, "upsert", LOAD_TIMESTAMP, LOAD_TIMESTAMP, -5),
    ]
    write_input_file(job.revision_inbox, *revisions)
    write_input_file(job.inbox, *reports)
    assert_same_rows(crash_and_restart(job), expected)

    write_input_file(job.revision_inbox, make_revision(4, 9, None, LOAD_TIMESTAMP))
    job.catch_up()
    write_input_file(job.revision_inbox, *revisions)
    assert_same_rows(process_batch(job, *reports), expected)


@pytest.mark.parametrize("kind", [ContinentFilter, SchemaDriftFilter])
def test_streaming_and_batch_filters_skip_subdirectories(
    spark, folders, tmp_path, kind
):
    relative_paths = [
        "a.parquet",
        "sub/b.parquet",
        "k=v/c.parquet",
        "d.parquet/e.parquet",
        "_f.parquet",
    ]
    for report_id, relative_path in enumerate(relative_paths):
        write_file(
            Path(folders[0], relative_path),
            to_arrow_table(
                [make_report(report_id, continent_exp="Asia"), make_report(9)]
            ),
        )
    write_file(Path(folders[0], "sub/broken.parquet"), b"not a table")
    job = kind(spark, *folders, continent="Asia")
    job.catch_up()
    batch_df = jobs.filter_continent(
        spark, job.inbox, str(tmp_path / "batch"), continent="Asia"
    ).rows
    for result_df in (batch_df, job.result()):
        assert_same_rows(result_df.select("report_id"), [(0,)])


def test_published_table_is_rejected_as_streaming_source(spark, folders):
    published.PublishedTable(spark, folders[0]).replace(
        to_dataframe(spark, [make_report(1)])
    )
    with pytest.raises(NoInputError, match="published table"):
        ContinentFilter(spark, *folders).catch_up()


def test_schema_evolution_widens_types_and_preserves_column_names_across_restarts(
    spark, folders
):
    def write_input_and_create_job(file_stem: str, **columns) -> SchemaDriftFilter:
        write_file(
            Path(folders[0], f"{file_stem}.parquet"),
            pa.table({"continent_exp": ["Europe"], **columns}),
        )
        return SchemaDriftFilter(spark, *folders)

    write_input_and_create_job("a", cases=[1], x=pa.nulls(1)).catch_up()
    crash_and_restart(
        write_input_and_create_job("b", cases=[2], x=pa.array([7], pa.int16()))
    )
    write_input_and_create_job("c", cases=[3], x=["text"]).catch_up()
    write_input_and_create_job("unfit", cases=["many"])
    write_input_and_create_job("d", cases=[4], x=["more"])
    job = write_input_and_create_job("e", cases=[5], x=[2**40])
    job.catch_up()
    expected = [
        (1, None, None),
        (2, 7, None),
        (3, None, "text"),
        (4, None, "more"),
        (5, 2**40, None),
    ]
    assert_same_rows(job.result().select("cases", "x", "x__2"), expected)
    assert_same_rows(job.set_aside.read().select("name"), [("unfit.parquet",)])


def test_small_input_files_do_not_create_one_task_per_file(spark, folders, monkeypatch):
    n_files = 40 * get_task_slots(spark)
    for file_index in range(n_files):
        table = pa.table({"continent_exp": ["Europe"], "cases": [file_index]})
        write_file(Path(folders[0], f"{file_index}.parquet"), table)
    job = SchemaDriftFilter(spark, *folders)
    queries = []
    original_start = job.start

    def spy_start(**trigger):
        queries.extend(original_start(**trigger))
        return queries

    monkeypatch.setattr(job, "start", spy_start)
    job.catch_up()
    tracker = spark.sparkContext.statusTracker()
    job_infos = map(
        tracker.getJobInfo, tracker.getJobIdsForGroup(str(queries[0].runId))
    )
    stages = (
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) <= n_files / 4
    assert_same_rows(job.result().select("cases"), [(n,) for n in range(n_files)])


def test_ledger_auto_compacts_and_reads_only_batch_key_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Ledger, "max_loads", 2)
    ledger = Ledger(spark, str(tmp_path))
    for load_id in (0, 1, 2, 1):
        ledger.add(
            spark.range(1000 * load_id, 1000 * load_id + 1000).toDF("report_id"),
            str(load_id),
        )
    assert len(ledger.current_folders()) == 1 and ledger.read().count() == 3000
    pruned_df = ledger.near(
        create_df_from_ddl(spark, "report_id long", [(3,), (2998,), (2999,)])
    )
    assert "LessThanOrEqual(report_id,3)" in get_query_plan(pruned_df)
    assert_same_rows(pruned_df, [(3,), (2998,), (2999,)])


def test_ledger_revision_scan_skips_most_report_rows(spark, tmp_path):
    n_rows = 200_000
    ledger = Ledger(spark, str(tmp_path))
    entries_df = spark.range(n_rows).selectExpr(
        "id report_id", "if(id % 100 = 0, id, NULL) revision_id"
    )
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        ledger.add(entries_df, "load")
    revisions_df = ledger.read().filter("revision_id IS NOT NULL")
    assert len(revisions_df.collect()) == n_rows / 100
    scan = revisions_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < n_rows / 4
