"""Tests for HTTP downloads. `urlopen` is stubbed, so no network requests are made."""

import io
import re
import time
from email.message import Message
from http.client import HTTPResponse
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from epitally.errors import FetchError, TimeLimitError, UnusableFileError
from epitally.plans import jobs
from epitally.plans.downloads import ingest_url_list
from epitally.session import scoped_settings
from epitally.sources.remote import NetworkTransport, fetch_all, read_url, redact_url
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    create_df_from_ddl,
    to_parquet_bytes,
    write_file,
    make_report,
)

URL = "https://feed.invalid/cases.parquet"
REPORTS = to_arrow_table(make_report(report_id, cases=2) for report_id in range(400))
BODY = to_parquet_bytes(REPORTS, row_group_size=20)
SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "8k"}


def make_fake_server(
    body: bytes = BODY, status: int = 200, versions: tuple[str, ...] = ()
) -> NetworkTransport:
    """Return a transport that simulates an HTTP server.

    Range requests are supported only if `versions` is set. It holds two ETags: the one sent in
    responses and the one that `If-Match` is checked against.
    """

    def open_url(request, timeout):
        assert timeout > 0
        headers = Message()
        range_header = request.get_header("Range")
        if status >= 400:
            raise HTTPError(
                request.full_url, status, "refused", headers, io.BytesIO(body)
            )
        if not (range_header and versions):
            return addinfourl(io.BytesIO(body), headers, request.full_url, status)
        if request.get_header("If-match", versions[1]) != versions[1]:
            raise HTTPError(request.full_url, 412, "changed", headers, io.BytesIO())
        start, end = map(int, re.findall(r"\d+", range_header))
        headers["Content-Range"], headers["ETag"] = (
            f"bytes {start}-{end}/{len(body)}",
            versions[0],
        )
        return addinfourl(
            io.BytesIO(body[start : end + 1]), headers, request.full_url, 206
        )

    return NetworkTransport(open_url=open_url)


def entries(spark, *urls: str):
    return create_df_from_ddl(spark, "file_id long, url string", enumerate(urls))


def test_full_file_is_streamed_when_server_lacks_range_support(spark, tmp_path):
    assert_same_rows(
        jobs.ingest(spark, URL, str(tmp_path), network=make_fake_server()).rows, REPORTS
    )


def test_large_file_is_read_with_parallel_range_requests(spark):
    with scoped_settings(spark, SMALL_PARTITION_CONF):
        df = read_url(spark, URL, make_fake_server(versions=('"1"', '"1"'))).rows
        assert df.selectExpr("spark_partition_id()").distinct().count() > 1
        assert len(df.inputFiles()) > 1
        assert_same_rows(df, REPORTS)


def test_read_fails_when_etag_changes_during_download(spark):
    with scoped_settings(spark, SMALL_PARTITION_CONF), pytest.raises(
        Exception, match="cannot reach.*412"
    ):
        read_url(spark, URL, make_fake_server(versions=('"1"', '"2"')))


@pytest.mark.parametrize(
    ("network", "error"),
    [
        (make_fake_server(status=404), FetchError),
        (make_fake_server(b"<html>"), UnusableFileError),
        # Corrupt the data but leave the Parquet header and footer intact.
        (make_fake_server(BODY[:4] + b"\xff" * 90 + BODY[94:]), UnusableFileError),
    ],
    ids=["error status", "error page", "damaged file"],
)
def test_failed_fetch_writes_nothing_to_target(spark, tmp_path, network, error):
    target = tmp_path / "data"
    with pytest.raises(error):
        jobs.ingest(spark, URL, str(target), network=network)
    with pytest.raises(error):
        ingest_url_list(entries(spark, URL), str(target), network, strict=True)
    assert not target.exists()


def test_timeout_and_invalid_url_are_reported_as_no_answer(spark, tmp_path):
    def raise_timeout(request, timeout):
        raise TimeoutError

    urls_df = entries(spark, URL, "no url")
    status_df = ingest_url_list(
        urls_df, str(tmp_path), NetworkTransport(open_url=raise_timeout)
    )
    assert_same_rows(status_df, [(0, "no_answer", 0, 0), (1, "no_answer", 0, 0)])


def test_download_exceeding_time_limit_fails_non_strict_job(spark, tmp_path):
    with pytest.raises(TimeLimitError, match="entry 0"):
        ingest_url_list(
            entries(spark, URL),
            str(tmp_path / "data"),
            make_fake_server(),
            seconds_each=0,
        )
    assert not (tmp_path / "data").exists()


def test_server_error_is_retried_with_backoff(spark, tmp_path):
    marker = tmp_path / "refused"
    failing_server = make_fake_server(status=503)
    healthy_server = make_fake_server()

    def flaky_open_url(request, timeout):
        if not marker.exists():
            marker.write_text(str(time.time()))
        has_recovered = time.time() - float(marker.read_text()) > 0.3
        return (healthy_server if has_recovered else failing_server).open_url(
            request, timeout
        )

    assert_same_rows(
        read_url(spark, URL, NetworkTransport(open_url=flaky_open_url)).rows, REPORTS
    )


def test_corrupt_file_is_rejected_when_read_with_range_requests(spark):
    # Corrupt the data but leave the Parquet header and footer intact.
    corrupt_file_server = make_fake_server(
        BODY[:4] + b"\xff" * 90 + BODY[94:], versions=('"1"', '"1"')
    )
    with scoped_settings(spark, SMALL_PARTITION_CONF), pytest.raises(UnusableFileError):
        read_url(spark, URL, corrupt_file_server)


def test_truncated_download_is_retried_without_duplicating_rows(spark, tmp_path):
    marker, body = str(tmp_path / "tried"), BODY

    def flaky_open_url(request, timeout) -> HTTPResponse:
        payload = body if Path(marker).exists() else body[:100]
        Path(marker).touch()
        raw_response = io.BytesIO(
            b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(body) + payload
        )
        response = HTTPResponse(SimpleNamespace(makefile=lambda mode: raw_response))
        response.begin()
        return response

    status_df = ingest_url_list(
        entries(spark, URL),
        str(tmp_path / "data"),
        NetworkTransport(open_url=flaky_open_url),
    )
    assert_same_rows(status_df, [(0, "loaded", 400, 800)])
    assert spark.read.parquet(str(tmp_path / "data")).count() == 400


def test_url_list_loads_local_files_only_when_file_scheme_is_allowed(spark, tmp_path):
    urls_df = entries(
        spark, *[write_file(tmp_path / "cases.parquet", BODY).as_uri()] * 2
    )
    assert fetch_all(urls_df).fetched.n_files == 0
    status_df = ingest_url_list(
        urls_df, str(tmp_path / "data"), NetworkTransport(schemes=["file"])
    )
    assert_same_rows(status_df, [(0, "loaded", 400, 800), (1, "loaded", 400, 800)])


def test_redact_url_removes_credentials_and_query_string():
    # The password and token are dummy values.
    assert redact_url("https://ann:pw@feed.invalid/cases.parquet?token=abc") == URL
