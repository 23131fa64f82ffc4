"""Tests for published tables, the jobs that maintain them, and scratch space."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from epitally.errors import EpitallyError, NoInputError, PublishError
from epitally.plans import snapshots
from epitally.plans.revisions import RevisedReports
from epitally.plans.totals import add_load_to_totals
from epitally.sources.tables import read_table
from epitally.storage.published import PublishedTable
from epitally.storage.scratch import scratch_folder
from tests.support import (
    REVISION_ARROW_SCHEMA,
    to_dataframe,
    assert_same_rows,
    fingerprint,
    make_report,
    make_revision,
)


@pytest.fixture
def table(spark, tmp_path) -> PublishedTable:
    return PublishedTable(spark, str(tmp_path / "a table [1]"))


def inject_write_failure(df):
    """Return `df` with a lazily evaluated assertion that fails when its rows are written."""
    return df.repartition(2).filter(F.assert_true(F.spark_partition_id() < 0).isNull())


def test_reading_missing_table_requires_fallback_schema(spark, table):
    assert table.read(if_absent=spark.range(0).schema).isEmpty()
    with pytest.raises(NoInputError):
        table.read()


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, table):
    table.replace(spark.range(2), "first")
    snapshot_df = table.read()
    table.replace(snapshot_df.select((F.col("id") + 10).alias("id")))
    table.append(spark.range(1), "more")
    assert_same_rows(table.read(), [(10,), (11,), (0,)])
    assert_same_rows(table.read_load("more"), [(0,)])
    assert_same_rows(snapshot_df, [(0,), (1,)])
    assert table.superseded_folders() == [table.load_folder("first")]


def test_failed_load_preserves_last_published_version(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="is not true"):
        table.replace(inject_write_failure(spark.range(5)), "broken")
    assert not table.has_load("broken")
    assert_same_rows(table.read(), [(0,), (1,)])


def test_publish_fails_on_concurrent_write_conflict(spark, table):
    def write_after_concurrent_commit(folder: str):
        table.replace(spark.range(1))
        spark.range(5).write.parquet(folder)
        return spark.range(5).schema

    with pytest.raises(PublishError):
        table.replace_with(write_after_concurrent_commit)
    assert_same_rows(table.read(), [(0,)])


def test_reloading_snapshot_date_leaves_other_partitions_unchanged(
    spark, table, odd_dir
):
    snapshots_df = read_table(spark, odd_dir, "case_snapshots")
    first_date, *other_dates = snapshots.list_snapshot_dates(snapshots_df)
    snapshots.load_into_history(table, snapshots_df)
    original_fingerprints = {
        day: fingerprint(Path(table.root, f"snapshot_date={day}"))
        for day in other_dates
    }

    is_first_date = F.col("snapshot_date") == first_date
    is_retained = F.col("report_id") < 5
    snapshots.load_into_history(table, snapshots_df.filter(is_first_date & is_retained))
    assert_same_rows(
        table.read(), snapshots_df.filter(~is_first_date | is_retained).distinct()
    )
    for day, files in original_fingerprints.items():
        assert files and files == fingerprint(Path(table.root, f"snapshot_date={day}"))


def test_load_is_applied_exactly_once_when_retried_after_failure_or_success(
    spark, table
):
    load_df = to_dataframe(spark, [make_report(1, None, month=None, cases=5)])
    assert add_load_to_totals(table, load_df, 2)
    with pytest.raises(Exception, match="is not true"):
        add_load_to_totals(table, inject_write_failure(load_df), 1)
    assert add_load_to_totals(table, load_df, 1)
    assert not add_load_to_totals(table, load_df, 1)
    assert_same_rows(table.read(), [(2020, None, None, 10, 0, 2)])


@pytest.mark.parametrize(
    "rewrites", [(True, True, True), (False, True, False), (False,) * 3]
)
def test_revision_merge_is_order_independent_and_idempotent(spark, tmp_path, rewrites):
    older_ts = datetime(2020, 1, 1)
    newer_ts = datetime(2020, 6, 1)
    newer_batch = [
        make_revision(11, 1, "delete", newer_ts),
        make_revision(12, 2, "upsert", newer_ts, cases=None),
    ]
    older_batch = [
        make_revision(n + 20, n, "upsert", older_ts, cases=9) for n in (1, 2, 4)
    ]
    older_batch.append(make_revision(30, 3, "DELETE", newer_ts))

    revised_reports = RevisedReports(spark, str(tmp_path))
    revised_reports.start_from(
        to_dataframe(
            spark, [make_report(1), make_report(2), make_report(3), make_report(3)]
        )
    )
    for batch, rewrite in zip((newer_batch, older_batch, older_batch), rewrites):
        revised_reports.merge(
            to_dataframe(spark, batch, REVISION_ARROW_SCHEMA), rewrite
        )
    with pytest.raises(Exception, match="is not true"):
        revised_reports.merge(
            inject_write_failure(
                to_dataframe(spark, newer_batch, REVISION_ARROW_SCHEMA)
            )
        )

    current_df = revised_reports.read().select("report_id", "cases", "revision_id")
    assert_same_rows(current_df, [(2, None, 12), (3, 1, None), (4, 9, 24)])
    assert_same_rows(revised_reports.set_aside.read().select("revision_id"), [(30,)])


def test_expire_removes_only_superseded_loads_from_same_writer(spark, table):
    PublishedTable(spark, table.root).replace(spark.range(9), "of another run")
    for load_number in (1, 2, 3):
        table.replace(spark.range(load_number), str(load_number))
    unmanaged_file = Path(table.root, "load-notes.txt")
    unmanaged_file.write_text("kept by someone else")

    assert list(table.expire(keep_loads=2)) == [table.load_folder("1")]
    assert (
        not Path(table.load_folder("1")).exists() and table.expire(keep_loads=2) == {}
    )
    assert [
        table.read_load(load_id).count() for load_id in ("of another run", "2", "3")
    ] == [9, 2, 3]
    assert unmanaged_file.read_text() == "kept by someone else"
    with pytest.raises(ValueError):
        table.expire(keep_loads=0)


def make_fake_session(master: str, shared_dir: str | None) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": shared_dir}, sparkContext=context
    )


def test_scratch_folders_are_unique_and_under_shared_checkpoint_dir():
    spark = make_fake_session("yarn", "hdfs://nameservice/shared")
    assert scratch_folder(spark, "test").startswith("hdfs://nameservice/shared/")
    assert scratch_folder(spark, "test") != scratch_folder(spark, "test")


def test_scratch_folder_falls_back_to_local_dir_only_in_local_mode():
    assert (
        Path(scratch_folder(make_fake_session("local[2]", None), "test"))
        .parents[1]
        .is_dir()
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(EpitallyError, match="spark.checkpoint.dir"):
            scratch_folder(make_fake_session(master, None), "test")
