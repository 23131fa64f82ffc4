"""Tests for the ingest, filter, aggregate and dump jobs, individually and as the daily pipeline."""

import gzip
import json
import time
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epitally.errors import (
    FetchError,
    MissingColumnsError,
    NoInputError,
    TimeLimitError,
    UnusableFileError,
)
from epitally.plans import jobs
from epitally.plans.daily import (
    build_daily_stages,
    run_in_append_mode,
    run_in_overwrite_mode,
)
from epitally.plans.tracing import filter_with_lineage
from epitally.session import time_limit
from epitally.sinks.parquet import append_files
from epitally.storage.published import PublishedTable
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    get_file_row_counts,
    fingerprint,
    write_file,
    make_report,
)

REPORTS = to_arrow_table(
    [
        make_report(1, "GBR", cases=10),
        make_report(2, "NLD", cases=7, deaths=None),
        make_report(3, "NLD", cases=100, continent_exp="Asia", note='"a"\n\\b\r é😀'),
    ]
)
EUROPEAN_REPORTS = REPORTS.slice(0, 2)
EXPECTED_COMPARISON = [(2020, "3", 10, 0, 7, 0)]


@pytest.fixture
def url(tmp_path) -> str:
    return write_file(
        tmp_path / "published" / "all cases [1].parquet", REPORTS
    ).as_uri()


@pytest.fixture
def raw(tmp_path) -> Path:
    return write_file(tmp_path / "raw" / "a.parquet", REPORTS).parent


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def test_ingest_appends_exact_copy_on_each_run(spark, url, target):
    jobs.ingest(spark, url, target)
    first_run_files = fingerprint(Path(target))
    second_result = jobs.ingest(spark, url, target)
    assert_same_rows(second_result.rows, REPORTS)
    assert_same_rows(second_result.whole_folder(), pa.concat_tables([REPORTS, REPORTS]))
    assert first_run_files.items() < fingerprint(Path(target)).items()


def test_ingest_writes_nothing_when_source_is_missing(spark, url, target):
    with pytest.raises(FetchError):
        jobs.ingest(spark, url + ".gone", target)
    assert not Path(target).exists()


def test_time_limit_cancels_job_and_keeps_session_usable(spark):
    start_time = time.monotonic()
    with pytest.raises(TimeLimitError), time_limit(spark, 0.5):
        spark.range(10**15).agg(F.bit_xor(F.xxhash64("id"))).collect()
    assert time.monotonic() - start_time < 30
    assert spark.range(3).count() == 3


def test_filter_reads_only_top_level_parquet_files(spark, raw, target):
    ignored_paths = [
        "sub/b.parquet",
        "k=v/c.parquet",
        "d.parquet/e.parquet",
        "_f.parquet",
        "g.PARQUET",
    ]
    for path in ignored_paths:
        write_file(raw / path, REPORTS)
    assert_same_rows(
        jobs.filter_continent(spark, str(raw), target).rows, EUROPEAN_REPORTS
    )


def test_filter_is_idempotent(spark, raw, target):
    write_file(raw / "notes.txt", b"not a table")
    jobs.filter_continent(spark, str(raw), target)
    assert_same_rows(
        jobs.filter_continent(spark, target, target + "2").rows, EUROPEAN_REPORTS
    )


@pytest.mark.parametrize("job", [jobs.filter_continent, jobs.aggregate])
@pytest.mark.parametrize("strict", [True, False])
def test_job_raises_when_prefix_has_no_input_files(
    spark, tmp_path, target, job, strict
):
    write_file(tmp_path / "raw" / "notes.txt", b"not a table")
    for prefix in ("raw", "absent"):
        with pytest.raises(NoInputError):
            job(spark, str(tmp_path / prefix), target, strict=strict)


def test_missing_continent_column_produces_empty_readable_output(
    spark, tmp_path, target
):
    source = write_file(
        tmp_path / "a.parquet",
        REPORTS.rename_columns({"continent_exp": "Continent_Exp"}),
    )
    jobs.filter_continent(spark, str(source), target)
    assert get_file_row_counts(Path(target)) == [0]
    assert jobs.aggregate(spark, target, target + "2").rows.isEmpty()


def test_filter_resolves_columns_per_file(spark, raw, target):
    write_file(
        raw / "b.parquet", REPORTS.rename_columns({"continent_exp": "Continent_Exp"})
    )
    write_file(
        raw / "c.parquet", REPORTS.append_column("channel", pa.array(["fax"] * 3))
    )
    filtered_df = jobs.filter_continent(spark, str(raw), target).rows
    expected = [(1, None), (2, None), (1, "fax"), (2, "fax")]
    assert_same_rows(filtered_df.select("report_id", "channel"), expected)


@pytest.mark.parametrize(
    "name", ["a.parquet", "b.parquet"], ids=["every file", "one file"]
)
def test_aggregate_error_names_missing_column(spark, raw, target, name):
    write_file(raw / name, REPORTS.drop_columns("deaths"))
    with pytest.raises(
        MissingColumnsError, match=f"{name} lacks the required columns: deaths"
    ):
        jobs.aggregate(spark, str(raw), target)
    assert not Path(target).exists()


@pytest.mark.parametrize("job", [jobs.filter_continent, jobs.aggregate])
def test_strict_job_fails_on_unreadable_file(spark, raw, target, job):
    write_file(raw / "empty.parquet", b"")
    with pytest.raises(UnusableFileError, match="empty.parquet is unreadable"):
        job(spark, str(raw), target)


def test_non_strict_job_records_rejected_files(spark, raw, target):
    write_file(raw / "b.parquet", REPORTS.drop_columns(["deaths", "year"]))
    write_file(raw / "empty.parquet", b"")
    result = jobs.aggregate(spark, str(raw), target, strict=False)
    assert_same_rows(result.rows, [(2020, "3", 10, 0, 107, 0)])
    rejection_reasons = dict(
        spark.read.parquet(jobs.get_rejected_files_folder(target))
        .drop("n_bytes")
        .collect()
    )
    assert rejection_reasons.pop("empty.parquet").startswith("is unreadable")
    assert rejection_reasons == {
        "b.parquet": "lacks the required columns: year, deaths"
    }


def test_dump_writes_one_json_line_per_row_with_all_columns(spark, tmp_path, target):
    timestamp = datetime(2020, 3, 8, 2, 30, 0, 123456)
    table = REPORTS.append_column("wall", [[timestamp] * 3])
    table = table.append_column("instant", [[timestamp.replace(tzinfo=UTC)] * 3])
    assert_same_rows(
        jobs.dump(spark, str(write_file(tmp_path / "a.parquet", table)), target), table
    )
    json_bytes = b"".join(path.read_bytes() for path in Path(target).glob("part-*"))
    assert [list(json.loads(line)) for line in json_bytes.splitlines()] == [
        table.column_names
    ] * 3


def test_append_mode_accumulates_rows_across_runs(spark, url, target):
    run_in_append_mode(spark, url, target)
    first_run_files = fingerprint(Path(target))
    stage_outputs = {
        name: result.whole_folder()
        for name, result in run_in_append_mode(spark, url, target).items()
    }
    assert (stage_outputs["data"].count(), stage_outputs["filtered"].count()) == (
        2 * 3,
        3 * 2,
    )
    assert_same_rows(
        stage_outputs["aggregated"], [*EXPECTED_COMPARISON, (2020, "3", 30, 0, 21, 0)]
    )
    assert first_run_files.items() < fingerprint(Path(target)).items()


def assert_tables_unchanged(tables) -> None:
    assert_same_rows(tables["data"].read(), REPORTS)
    assert_same_rows(tables["filtered"].read(), EUROPEAN_REPORTS)
    assert_same_rows(tables["aggregated"].read(), EXPECTED_COMPARISON)


def test_overwrite_mode_is_idempotent_and_preserves_rows_on_failure(spark, url, target):
    run_in_overwrite_mode(spark, url, target)
    tables = run_in_overwrite_mode(spark, url, target)
    with pytest.raises(FetchError):
        run_in_overwrite_mode(spark, url + ".gone", target)
    assert_tables_unchanged(tables)


def test_standalone_job_reads_current_version_of_overwritten_table(spark, url, target):
    run_in_overwrite_mode(spark, url, target)
    raw_table = run_in_overwrite_mode(spark, url, target)["data"]
    assert_same_rows(
        jobs.filter_continent(spark, raw_table.root, target + "2").rows,
        EUROPEAN_REPORTS,
    )


def test_run_resumes_after_partial_write_without_refetching_source(spark, url, target):
    def failing_filter(spark, source, folder):
        df = spark.read.parquet(source)
        append_files(df, folder)
        append_files(df.filter(F.assert_true(F.col("report_id") < 3).isNull()), folder)

    run_id = "scheduled 2021-03-01T00:00:00+00:00"
    stages = build_daily_stages() | {"filtered": failing_filter}
    with pytest.raises(Exception, match="is not true"):
        run_in_overwrite_mode(spark, url, target, stages, run_id=run_id)
    assert_tables_unchanged(
        run_in_overwrite_mode(spark, url + ".gone", target, run_id=run_id)
    )


def test_failing_stage_respects_retry_limit(spark, url, target):
    attempts = []

    def failing_stage(*args):
        attempts.append(args)
        raise OSError("the store is down")

    with pytest.raises(OSError):
        run_in_overwrite_mode(spark, url, target, {"data": failing_stage}, retries=1)
    assert len(attempts) == 2


@pytest.mark.parametrize("n_files", [1, 32, 33])
def test_matching_schemas_are_accepted_regardless_of_file_count_and_types(
    spark, tmp_path, target, n_files
):
    float_cases_table = REPORTS.drop_columns("cases").append_column(
        "cases", [[1.5, 2.0, 4.0]]
    )
    for file_index in range(n_files):
        write_file(tmp_path / "raw" / f"{file_index}.parquet", float_cases_table)
    assert (
        jobs.filter_continent(spark, str(tmp_path / "raw"), target).rows.count()
        == 2 * n_files
    )
    comparison_df = jobs.aggregate(spark, str(tmp_path / "raw"), target + "2").rows
    assert_same_rows(comparison_df, [(2020, "3", 1.5 * n_files, 0, 6.0 * n_files, 0)])


@pytest.mark.parametrize("strict", [True, False])
def test_filter_reads_all_rows_of_appended_and_partitioned_tables(
    spark, raw, tmp_path, target, strict
):
    reports_df = spark.read.parquet(str(raw))
    appended_table, partitioned_table = (
        PublishedTable(spark, str(tmp_path / name)) for name in "ab"
    )
    appended_table.append(reports_df.filter("report_id = 1"))
    appended_table.append(reports_df.filter("report_id > 1"))
    partitioned_table.replace_partitions(reports_df, "continent_exp")
    for table in (appended_table, partitioned_table):
        assert_same_rows(
            jobs.filter_continent(spark, table.root, target, strict=strict).rows,
            EUROPEAN_REPORTS,
        )


def test_selective_filter_sizes_files_by_output_row_count(spark, tmp_path, target):
    mostly_asian_reports = pa.concat_tables([REPORTS, *[REPORTS.slice(2)] * 30])
    for file_index in range(12):
        write_file(tmp_path / "raw" / f"{file_index}.parquet", mostly_asian_reports)
    jobs.filter_continent(spark, str(tmp_path / "raw"), target, batch_size=20)
    assert get_file_row_counts(Path(target)) == [24]


def test_filter_lists_files_with_missing_record_columns(spark, raw, target):
    write_file(raw / "b.parquet", REPORTS.drop_columns(["year", "deaths"]))
    jobs.filter_continent(spark, str(raw), target)
    incomplete_files_df = spark.read.parquet(jobs.get_incomplete_files_folder(target))
    assert_same_rows(incomplete_files_df, [("b.parquet", "deaths,year")])


def test_strict_lineage_filter_fails_on_missing_source_column(spark, raw, target):
    write_file(raw / "b.parquet", REPORTS.drop_columns("deaths"))
    with pytest.raises(
        MissingColumnsError, match="b.parquet lacks the required columns: deaths"
    ):
        filter_with_lineage(spark, str(raw), target, target + "2", strict=True)
    assert not Path(target + "2").exists()


def test_current_folder_is_logged_and_readable_as_plain_parquet(
    spark, url, target, caplog
):
    run_in_overwrite_mode(spark, url, target)
    with caplog.at_level("INFO", "epitally.plans.daily"):
        (folder,) = run_in_overwrite_mode(spark, url, target)[
            "filtered"
        ].current_folders()
    assert folder in caplog.text
    assert_same_rows(spark.read.parquet(f"{folder}/*.parquet"), EUROPEAN_REPORTS)


def test_gzip_dump_matches_uncompressed_dump_and_is_smaller(spark, tmp_path):
    table = to_arrow_table(make_report(report_id) for report_id in range(2000))
    source = str(write_file(tmp_path / "a.parquet", table))
    plain_dir = tmp_path / "p"
    gzip_dir = tmp_path / "z"
    jobs.dump(spark, source, str(plain_dir))
    assert_same_rows(jobs.dump(spark, source, str(gzip_dir), compression="gzip"), table)
    json_bytes = b"".join(
        path.read_bytes() for path in sorted(plain_dir.glob("part-*.json"))
    )
    gzip_bytes = b"".join(
        path.read_bytes() for path in sorted(gzip_dir.glob("part-*.json.gz"))
    )
    assert gzip.decompress(gzip_bytes) == json_bytes and 5 * len(gzip_bytes) < len(
        json_bytes
    )
