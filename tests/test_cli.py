"""Tests for the CLI commands against local directories and an object store bucket."""

import logging
import pickle
import re
import subprocess
import sys
import uuid
from contextlib import nullcontext
from pathlib import Path

import pytest

from epitally import cli
from epitally.plans import jobs
from epitally.queries.jobs import object_store_access
from epitally.session import scoped_settings
from epitally.storage import object_store
from epitally.storage.object_store import ObjectStore, get_arrow_s3_options
from epitally.storage.published import PublishedTable
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    get_file_row_counts,
    write_file,
    make_report,
)

PROJECT_ROOT = Path(__file__).parent.parent

# Dummy credentials for the tests.
ACCESS_KEY = "made-up-access-key"
SECRET_KEY = "made-up-secret-key"

REPORTS = to_arrow_table(
    [
        make_report(1, "GBR"),
        make_report(2, "NLD"),
        make_report(3, "QAA", continent_exp="Asia"),
    ]
)


@pytest.fixture
def url(tmp_path) -> str:
    return write_file(tmp_path / "cases.parquet", REPORTS).as_uri()


@pytest.fixture
def mounted_bucket(spark, tmp_path):
    """Yield the name of a bucket whose s3a:// paths Hadoop maps to a local directory."""
    name = f"bucket-{uuid.uuid4().hex}"
    (tmp_path / "store").mkdir()
    mount_settings = {
        "fs.s3a.impl": "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme",
        f"fs.viewfs.mounttable.{name}.linkFallback": (tmp_path / "store").as_uri(),
    }
    with scoped_settings(spark, mount_settings):
        yield name


def test_jobs_run_against_bucket_without_logging_credentials(
    spark, url, mounted_bucket, tmp_path, caplog
):
    store_flags = [
        "--bucket",
        mounted_bucket,
        "--endpoint",
        "store.invalid:9000",
        "--no-tls",
    ]
    store_flags += ["--access-key", ACCESS_KEY, "--secret-key", SECRET_KEY]
    with caplog.at_level(logging.INFO, logger="epitally"):
        assert cli.ingest_main(["--url", url, *store_flags], spark) == 0
        assert cli.filter_main(store_flags, spark) == 0
        assert cli.aggregate_main(store_flags, spark) == 0

    comparison_df = spark.read.parquet(f"s3a://{mounted_bucket}/aggregated")
    assert_same_rows(comparison_df, [(2020, "3", 1, 0, 1, 0)])
    assert (
        "batch_size=100000" in caplog.text
        and "endpoint=store.invalid:9000" in caplog.text
    )
    assert caplog.text.count("completed") == 3
    assert all(
        path.name in caplog.text for path in (tmp_path / "store").rglob("part-*")
    )
    assert ACCESS_KEY not in caplog.text and SECRET_KEY not in caplog.text


def test_bucket_can_be_set_in_session_config(spark, mounted_bucket, odd_dir):
    with scoped_settings(spark, {"spark.epitally.store.bucket": mounted_bucket}):
        assert {
            row.scheme for row in object_store_access(spark, odd_dir).collect()
        } == {"s3a"}


@pytest.mark.parametrize(("tls", "scheme"), [(True, "https"), (False, "http")])
def test_spark_and_arrow_get_the_same_store_settings(spark, tls, scheme):
    store = ObjectStore("reports", "store.invalid:9000", ACCESS_KEY, SECRET_KEY, tls)
    assert store.settings() == {
        "fs.s3a.bucket.reports.endpoint": f"{scheme}://store.invalid:9000",
        "fs.s3a.bucket.reports.connection.ssl.enabled": str(tls).lower(),
        "fs.s3a.bucket.reports.path.style.access": "true",
        "fs.s3a.bucket.reports.access.key": ACCESS_KEY,
        "fs.s3a.bucket.reports.secret.key": SECRET_KEY,
    }
    assert store.connect(spark) == "s3a://reports"
    assert get_arrow_s3_options(spark, "reports") == {
        "endpoint_override": "store.invalid:9000",
        "scheme": scheme,
        "access_key": ACCESS_KEY,
        "secret_key": SECRET_KEY,
    }
    assert get_arrow_s3_options(spark, "another") == {"scheme": "https"}
    assert SECRET_KEY not in repr(store)


@pytest.mark.parametrize(
    "wrong",
    [
        {"bucket": "a/b"},
        {"endpoint": "http://store.invalid"},
        {"access_key": ACCESS_KEY},
    ],
)
def test_invalid_store_config_is_rejected(wrong):
    with pytest.raises(ValueError):
        ObjectStore(**({"bucket": "reports"} | wrong))


def test_failures_return_nonzero_exit_code(spark, tmp_path):
    assert cli.filter_main(["--bucket", str(tmp_path)], spark) == 1
    assert cli.ingest_main(["--bucket", str(tmp_path)], spark) == 2


def test_daily_command_accepts_custom_continent_and_countries(spark, url, tmp_path):
    flags = ["--bucket", str(tmp_path), "--continent", "Asia", "--countries", "qa=QAA"]
    assert cli.main(["daily", "--url", url, *flags], spark) == 0
    comparison_df = PublishedTable(spark, str(tmp_path / "daily" / "aggregated")).read()
    assert comparison_df.first().asDict() == {
        "year": 2020,
        "month": "3",
        "qa_cases": 1,
        "qa_death": 0,
    }


def test_maintenance_commands(spark, tmp_path, capsys):
    for name in ("a", "b"):
        write_file(tmp_path / "data" / f"{name}.parquet", REPORTS)
    for command in (
        "dump",
        "audit",
        "compact",
        "preview --key data/a.parquet --rows 2",
    ):
        assert cli.main([*command.split(), "--bucket", str(tmp_path)], spark) == 0
    assert spark.read.text(str(tmp_path / "dump")).count() == 6
    assert get_file_row_counts(tmp_path / "audit") == [2]
    assert get_file_row_counts(tmp_path / "compacted") == [6]
    stdout = capsys.readouterr().out
    assert "NLD" in stdout and "QAA" not in stdout


def test_stream_command_processes_each_ingested_file_exactly_once(spark, url, tmp_path):
    for command in (["ingest", "--url", url], ["stream"], ["stream"]) * 2:
        assert cli.main([*command, "--bucket", str(tmp_path)], spark) == 0
    assert (
        PublishedTable(spark, str(tmp_path / "streams/filter/filtered")).read().count()
        == 2 * 2
    )


def test_stream_command_accepts_schema_and_continent(spark, tmp_path):
    write_file(
        tmp_path / "data" / "a.parquet",
        to_arrow_table([make_report(1), make_report(2, continent_exp="Africa")]),
    )
    flags = [
        "--continent",
        "Africa",
        "--schema",
        "report_id long, continent_exp string",
    ]
    assert (
        cli.main(
            ["stream", "--kind", "fixed-filter", *flags, "--bucket", str(tmp_path)],
            spark,
        )
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "streams/fixed-filter/filtered"))
    assert_same_rows(output_df, [(2, "Africa")])


def test_folders_command_prints_current_and_superseded_loads(spark, tmp_path, capsys):
    table = PublishedTable(spark, str(tmp_path / "daily" / "aggregated"))
    for load_id in ("old", "new"):
        table.replace(spark.range(1), load_id)
    for load_id, flags in (("new", []), ("old", ["--superseded"])):
        assert cli.main(["folders", *flags, "--bucket", str(tmp_path)], spark) == 0
        assert capsys.readouterr().out.splitlines() == [table.load_folder(load_id)]


def test_daily_command_forwards_time_limit(spark, url, tmp_path, monkeypatch):
    limits = []
    monkeypatch.setattr(
        jobs, "time_limit", lambda _, seconds: nullcontext(limits.append(seconds))
    )
    assert (
        cli.main(
            ["daily", "--url", url, "--time-limit", "inf", "--bucket", str(tmp_path)],
            spark,
        )
        == 0
    )
    assert limits == [float("inf")]


def test_s3_client_pickled_for_tasks_keeps_endpoint_and_credentials(spark, monkeypatch):
    store = ObjectStore(
        "reports", "store.invalid:9000", ACCESS_KEY, SECRET_KEY, tls=False
    )
    monkeypatch.setattr(object_store, "resolve", lambda _, path: path)
    monkeypatch.setenv("AWS_EC2_METADATA_DISABLED", "true")
    with scoped_settings(spark, store.settings()):
        client, location = object_store.resolve_arrow_location(
            spark, "s3a://reports/data/a b.parquet"
        )
    (options,) = pickle.loads(pickle.dumps(client)).__reduce__()[1]
    assert location == "reports/data/a b.parquet"
    assert (options["scheme"], options["endpoint_override"]) == (
        "http",
        "store.invalid:9000",
    )
    assert (options["access_key"], options["secret_key"]) == (ACCESS_KEY, SECRET_KEY)


def test_query_command_replaces_previous_result(spark, tmp_path):
    write_file(tmp_path / "tables" / "case_reports.parquet", REPORTS)
    for name, exit_code in (
        ("clean_case_records", 0),
        ("clean_case_records", 0),
        ("unknown", 2),
    ):
        assert (
            cli.main(["query", "--name", name, "--bucket", str(tmp_path)], spark)
            == exit_code
        )
    result = PublishedTable(spark, str(tmp_path / "results" / "clean_case_records"))
    assert result.read().count() == 3


def test_job_runs_in_subprocess(url, tmp_path):
    command = [
        sys.executable,
        "-m",
        "epitally",
        "ingest",
        "--url",
        url,
        "--bucket",
        str(tmp_path),
    ]
    result = subprocess.run(
        command, cwd=PROJECT_ROOT, capture_output=True, text=True, timeout=180
    )
    assert result.returncode == 0 and "Job ingest completed" in result.stdout
    assert get_file_row_counts(tmp_path / "data") == [3]
