"""Read Parquet data from URLs. All downloads run on the executors."""

import io
import math
import re
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from typing import BinaryIO, NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, unquote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from epitally.errors import FetchError, NoInputError, TimeLimitError, UnusableFileError
from epitally.session import Batches, create_literal_df, map_batches, get_task_slots
from epitally.sources.files import (
    FileSet,
    FileListing,
    StoredFile,
    open_parquet,
    make_range_reader,
    get_split_row_groups,
)
from epitally.sources.inventory import (
    FILE_READ_ERRORS,
    validate_footer,
    iter_validated_batches,
)
from epitally.sources.prefix import FileRules, Scan, scan_prefix, build_inventory
from epitally.storage.filesystem import make_folder, resolve
from epitally.storage.object_store import resolve_arrow_location
from epitally.storage.scratch import materialize, scratch_folder

NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"
UNREADABLE = "unreadable"
_TOO_SLOW = "too_slow"

WEB_SCHEMES = ("http", "https")
# Backoff delay before each retry, in seconds.
RETRY_WAITS = (0.5, 2.0)

_CHUNK_BYTES = 1 << 18
_NETWORK_ERRORS = (OSError, HTTPException, ValueError)

_ENTRIES_SCHEMA = StructType(
    [StructField("file_id", LongType()), StructField("url", StringType())]
)
_STAGED_FILES_SCHEMA = (
    StructType()
    .add("name", StringType())
    .add("n_bytes", LongType())
    .add("error", StringType())
)
_DOWNLOAD_LOG_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("status", IntegerType()),
        StructField("failure", StringType()),
        StructField("name", StringType()),
        StructField("n_bytes", LongType()),
    ]
)


class Response(NamedTuple):
    """An HTTP status code (None if no response was received) and the response body stream."""

    status: int | None
    body: BinaryIO


# Takes one entry of a URL list, as a dict of its columns, and returns the response.
Transport = Callable[[Mapping], Response]


@dataclass(frozen=True)
class NetworkTransport:
    """A transport that sends network requests with a socket timeout of `timeout` seconds.

    Only HTTP(S) is allowed by default, so a URL list cannot access local files on the executors.
    `open_url` has the signature of `urlopen`; replace it to add proxies or authentication.
    """

    timeout: float = 60.0
    schemes: Collection[str] = WEB_SCHEMES
    open_url: Callable = urlopen

    def __call__(self, entry: Mapping) -> Response:
        try:
            response = self.get(entry["url"])
        except HTTPError as error:
            return Response(error.code, error)
        except _NETWORK_ERRORS:
            return Response(None, io.BytesIO())
        return Response(response.status or HTTPStatus.OK.value, response)

    def get(self, url: str, headers: Mapping[str, str] | None = None):
        """Send a GET request, raising `HTTPError` on an error status."""
        if urlsplit(url).scheme not in self.schemes:
            raise ValueError(
                f"{redact_url(url)} has none of the schemes {self.schemes}"
            )
        return self.open_url(Request(url, headers=headers or {}), timeout=self.timeout)


def recorded_transport(entry: Mapping) -> Response:
    """Replay the response recorded in the entry's `http_status` and `body` columns."""
    return Response(entry["http_status"], io.BytesIO(entry["body"] or b""))


@dataclass(frozen=True)
class Downloads:
    """Download results for a URL list: the `fetched` files and the `failed` entries.

    Both include each entry's `file_id`; `failed` also has `status` and `failure` columns.
    """

    fetched: FileSet
    failed: DataFrame


def fetch_all(
    entries_df: DataFrame,
    transport: Transport = NetworkTransport(),
    *,
    strict: bool = False,
    retry_waits: Sequence[float] = RETRY_WAITS,
    seconds_each: float = math.inf,
) -> Downloads:
    """Stream each URL in `entries_df(file_id, url, ...)` to shared scratch storage.

    Retries on no response, rate limiting, a server error or a truncated body. Each attempt writes
    to a unique file, and only the file in the materialized download log is read, so neither these
    retries nor Spark task retries create duplicate rows. With `strict`, any failed entry raises.

    By default, a download has no time limit while it makes progress. Exceeding `seconds_each`
    raises `TimeLimitError` even in non-strict mode, since a timeout does not imply a bad file.
    """
    spark = entries_df.sparkSession
    staging_dir = scratch_folder(spark, "downloads")
    make_folder(spark, staging_dir)
    filesystem, arrow_dir = resolve_arrow_location(spark, staging_dir)
    log_schema = to_arrow_schema(_DOWNLOAD_LOG_SCHEMA)

    def fetch_entry(entry: dict) -> dict:
        for _ in _iter_attempts(retry_waits):
            path = f"{arrow_dir}/{entry['file_id']}_{uuid.uuid4().hex}.parquet"
            result = _download(transport(entry), filesystem, path, seconds_each)
            if result.get("failure") != UNREADABLE and not _is_retryable(
                result["status"]
            ):
                break
        return {"file_id": entry["file_id"], **result}

    def fetch_partition(batches: Batches) -> Batches:
        for batch in batches:
            results = [fetch_entry(entry) for entry in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(results, log_schema)

    # The URL list is tiny relative to the downloads, so it may have too few partitions.
    # Partitioning by file_id also avoids skew from frequently repeated URLs.
    if entries_df.rdd.getNumPartitions() < get_task_slots(spark):
        entries_df = entries_df.repartition(get_task_slots(spark), "file_id")
    observation = Observation()
    log_df = map_batches(entries_df, fetch_partition, _DOWNLOAD_LOG_SCHEMA).observe(
        observation,
        F.count("name").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
        F.count("failure").alias("n_failed"),
        F.min(F.when(F.col("failure") == _TOO_SLOW, F.col("file_id"))).alias(
            "too_slow"
        ),
    )
    log_df = materialize(log_df, "ledger")
    metrics = observation.get
    if metrics["too_slow"] is not None:
        raise TimeLimitError(
            f"entry {metrics['too_slow']} took over {seconds_each:g} seconds"
        )

    failed_df = log_df.where(F.col("failure").isNotNull()).select(
        "file_id", "status", "failure"
    )
    if strict and metrics["n_failed"]:
        file_id, status, failure = failed_df.orderBy("file_id").first()
        raise FetchError(
            f"{metrics['n_failed']} downloads failed; entry {file_id}: {failure}, status {status}"
        )
    files_df = log_df.where(F.col("failure").isNull()).select(
        "file_id", "name", "n_bytes"
    )
    read_range = make_range_reader(filesystem, arrow_dir)
    fetched_files = FileSet(
        files_df, read_range, metrics["n_files"], metrics["n_bytes"] or 0, staging_dir
    )
    return Downloads(fetched_files, failed_df)


def extract_file_id(file_name_col: str) -> Column:
    """Extract the entry's `file_id` from a column of downloaded file names."""
    return F.substring_index(file_name_col, "_", 1).cast("bigint")


def read_url(
    spark: SparkSession,
    url: str,
    transport: NetworkTransport = NetworkTransport(),
    seconds: float = math.inf,
) -> Scan:
    """Read the Parquet data at `url`, preserving the source schema.

    Data on a file system is read in place. HTTP(S) files are first staged in scratch storage: in
    parallel if the server supports range requests, otherwise as a single stream with a time limit
    of `seconds`. The staged copy is checked for corruption before use, regardless of its size.
    """
    if urlsplit(url).scheme not in WEB_SCHEMES:
        try:
            return scan_prefix(spark, unquote(url))
        except NoInputError as error:
            raise FetchError(str(error)) from error

    if listing := _get_range_readable_listing(url, transport):
        staged_files = _stage_splits(listing.file_set(spark))
    else:
        entry_df = create_literal_df(spark, [(0, url)], _ENTRIES_SCHEMA)
        staged_files = fetch_all(
            entry_df, transport, strict=True, seconds_each=seconds
        ).fetched
    inventory = build_inventory(staged_files, FileRules(verify=True))
    return Scan(inventory.read(), inventory.n_rows, inventory)


def path_to_url(spark: SparkSession, path: str) -> str:
    """Convert an existing path to a percent-encoded URL."""
    return re.sub("^file:/+", "file:///", quote(resolve(spark, path), safe="/:@"))


def redact_url(url: str) -> str:
    """Strip the credentials, query and fragment from a URL to keep access tokens out of logs."""
    parts = urlsplit(url)
    return parts._replace(
        netloc=parts.netloc.rpartition("@")[2], query="", fragment=""
    ).geturl()


def _iter_attempts(retry_waits: Sequence[float]) -> Iterator[None]:
    """Yield immediately for the first attempt, then once after each delay in `retry_waits`."""
    for seconds in (0, *retry_waits):
        time.sleep(seconds)
        yield


def _is_retryable(status: int | None) -> bool:
    """Return whether `status` indicates a transient failure: no response, 429 or 5xx."""
    return status in (None, HTTPStatus.TOO_MANY_REQUESTS) or status in range(500, 600)


def _download(
    response: Response, filesystem: arrow_fs.FileSystem, path: str, seconds: float
) -> dict:
    """Write the response body to `path` and return its download log record."""
    status = response.status
    with response.body as body:
        if status is None or status in range(400, 600):
            return {
                "status": status,
                "failure": NO_ANSWER if status is None else HTTP_ERROR,
            }
        with filesystem.open_output_stream(path) as output:
            if failure := _copy_body(body, output, time.monotonic() + seconds):
                return {"status": status, "failure": failure}
            return {
                "status": status,
                "name": path.rpartition("/")[2],
                "n_bytes": output.tell(),
            }


def _copy_body(body: BinaryIO, output: BinaryIO, deadline: float) -> str | None:
    """Copy `body` to `output` and return the failure reason, if any. Only storage errors raise."""
    while time.monotonic() < deadline:
        try:
            chunk = body.read(_CHUNK_BYTES)
        except _NETWORK_ERRORS:
            return UNREADABLE
        if not chunk:
            # A prematurely closed connection does not raise, but leaves a nonzero `length`.
            return UNREADABLE if getattr(body, "length", None) else None
        output.write(chunk)
    return _TOO_SLOW


def _stage_splits(remote_files: FileSet) -> FileSet:
    """Copy the splits of a remote file to separate files in scratch storage, in parallel."""
    spark = remote_files.files.sparkSession
    read_range = remote_files.read_range
    staging_dir = scratch_folder(spark, "downloads")
    make_folder(spark, staging_dir)
    filesystem, arrow_dir = resolve_arrow_location(spark, staging_dir)

    def stage_split(split: dict) -> dict:
        name = f"{uuid.uuid4().hex}.parquet"
        sink = pa.BufferOutputStream()
        try:
            parquet_file = open_parquet(read_range, split["name"], split["n_bytes"])
            validate_footer(parquet_file)
            row_groups = get_split_row_groups(
                parquet_file, split["piece"], split["n_pieces"]
            )
            has_int96 = any(
                column.physical_type == "INT96" for column in parquet_file.schema
            )
            schema = parquet_file.schema_arrow
            with pq.ParquetWriter(
                sink, schema, use_deprecated_int96_timestamps=has_int96
            ) as writer:
                for batch in iter_validated_batches(parquet_file, row_groups):
                    writer.write_batch(batch)
        except FILE_READ_ERRORS as error:
            return {"error": f"{split['name']} is unreadable: {error}"}
        with filesystem.open_output_stream(f"{arrow_dir}/{name}") as output:
            return {"name": name, "n_bytes": output.write(sink.getvalue())}

    def stage_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(stage_split, batch.to_pylist())), result_schema
            )

    result_schema = to_arrow_schema(_STAGED_FILES_SCHEMA)
    results = map_batches(
        remote_files.pieces(), stage_partition, _STAGED_FILES_SCHEMA
    ).collect()
    if errors := [row.error for row in results if row.error]:
        raise UnusableFileError(errors[0])
    files = [StoredFile(row.name, row.n_bytes) for row in results]
    return FileListing(
        files, make_range_reader(filesystem, arrow_dir), staging_dir
    ).file_set(spark)


def _probe_first_byte(
    url: str, transport: NetworkTransport
) -> tuple[int, Mapping[str, str]]:
    """Send a range request for the first byte and return the response status and headers."""
    for _ in _iter_attempts(RETRY_WAITS):
        try:
            with transport.get(url, {"Range": "bytes=0-0"}) as response:
                return response.status, response.headers
        except _NETWORK_ERRORS as error:
            last_error = error
            if not _is_retryable(getattr(error, "code", None)):
                break
    raise FetchError(f"cannot fetch {redact_url(url)}: {last_error}") from last_error


def _get_range_readable_listing(
    url: str, transport: NetworkTransport
) -> FileListing | None:
    """Return a listing that reads `url` with range requests, or None if not safely supported."""
    status, headers = _probe_first_byte(url, transport)
    size_match = re.fullmatch(r"bytes 0-0/(\d+)", headers.get("Content-Range", ""))
    # With a strong ETag, requests fail instead of mixing versions if the file changes mid-read.
    etag = headers.get("ETag", "")
    if (
        status != HTTPStatus.PARTIAL_CONTENT
        or not size_match
        or not etag.startswith('"')
    ):
        return None

    def read_range(name: str, offset: int, length: int) -> bytes:
        request_headers = {
            "Range": f"bytes={offset}-{offset + length - 1}",
            "If-Match": etag,
        }
        with transport.get(url, request_headers) as response:
            if response.status != HTTPStatus.PARTIAL_CONTENT:
                raise OSError(f"status {response.status} in answer to a range request")
            return response.read()

    return FileListing([StoredFile(redact_url(url), int(size_match[1]))], read_range)
