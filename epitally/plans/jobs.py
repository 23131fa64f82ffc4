"""Standalone batch jobs: ingest, filter, aggregate and dump.

Each job reads its entire source and appends to its target, so rerunning it duplicates its
output. `epitally.plans.daily` chains them into an idempotent pipeline.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epitally.plans.comparison import compare_monthly
from epitally.schemas import (
    CONTINENT,
    COUNTRY,
    DEFAULT_CONTINENT,
    DEFAULT_COUNTRIES,
    JOB_SCHEMA,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
)
from epitally.session import create_literal_df, time_limit
from epitally.sinks.parquet import WrittenFiles, append_files
from epitally.sinks.sizing import DEFAULT_BATCH_SIZE, partition_for_write
from epitally.sinks.text import append_json_lines, read_json_lines
from epitally.sources.conformed import InFilter
from epitally.sources.prefix import FileRules, Inventory, scan_prefix
from epitally.sources.remote import NetworkTransport, read_url

log = logging.getLogger(__name__)

INGEST_TIMEOUT_SECONDS = 6 * 3600.0


def ingest(
    spark: SparkSession,
    url: str,
    target: str,
    *,
    batch_size: int = DEFAULT_BATCH_SIZE,
    seconds: float = INGEST_TIMEOUT_SECONDS,
    network: NetworkTransport = NetworkTransport(),
) -> WrittenFiles:
    """Copy the Parquet data at `url`, unchanged, into size-bounded files under `target`.

    The job fails without appending on an error status, a missing file or a timeout after `seconds`.
    """
    with time_limit(spark, seconds):
        scan = read_url(spark, url, network, seconds)
        return append_files(
            partition_for_write(scan.rows, batch_size, scan.n_rows), target, batch_size
        )


def filter_continent(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    continent: str = DEFAULT_CONTINENT,
    declared: StructType = JOB_SCHEMA,
    batch_size: int = DEFAULT_BATCH_SIZE,
    strict: bool = True,
    allow_empty: bool = False,
) -> WrittenFiles:
    """Append the reports that exactly match `continent` to `target`, keeping all columns.

    Files without the continent column yield no rows. Files with differing schemas are read with the
    `declared` columns plus any extras. An unreadable or type-incompatible file fails the job in
    `strict` mode; otherwise it is skipped and listed in `get_rejected_files_folder(target)`.
    A source without files is an error unless `allow_empty` is set. Files missing a column needed by
    `aggregate` are listed in `get_incomplete_files_folder(target)`, as it may be null downstream.
    """
    rules = FileRules(declared, strict=strict)
    scan = scan_prefix(
        spark, source, rules, InFilter(CONTINENT, [continent]), allow_empty
    )
    report_rejected_files(scan.inventory, target)
    written = append_files(
        partition_for_write(scan.rows, batch_size), target, batch_size
    )
    if scan.inventory and scan.inventory.lacking(RECORD_COLUMNS):
        append_files(
            find_incomplete_files(scan.inventory).coalesce(1),
            get_incomplete_files_folder(target),
        )
    return written


def aggregate(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    countries: Mapping[str, str] = DEFAULT_COUNTRIES,
    batch_size: int = DEFAULT_BATCH_SIZE,
    strict: bool = True,
    allow_empty: bool = False,
) -> WrittenFiles:
    """Append monthly cases and deaths, pivoted by country, to `target`.

    A file that is unusable or missing one of the five record columns fails the job in `strict`
    mode; otherwise it is skipped and listed in `get_rejected_files_folder(target)`.
    A source without files is an error unless `allow_empty` is set.
    """
    rules = FileRules(RECORD_SCHEMA, RECORD_COLUMNS, extras=False, strict=strict)
    scan = scan_prefix(
        spark, source, rules, InFilter(COUNTRY, list(countries.values())), allow_empty
    )
    report_rejected_files(scan.inventory, target)
    return append_files(compare_monthly(scan.rows, countries), target, batch_size)


def dump(
    spark: SparkSession, source: str, target: str, *, compression: str | None = None
) -> DataFrame:
    """Append all rows under `source` to `target` as JSON Lines and return the parsed output.

    Files are uncompressed unless a `compression` codec such as "gzip" is specified.
    """
    df = scan_prefix(spark, source, FileRules(JOB_SCHEMA, keep_clashes=True)).rows
    append_json_lines(df, target, compression)
    return read_json_lines(spark, target, df.schema)


def get_rejected_files_folder(target: str) -> str:
    """Return the folder that holds the rejected files report for `target`."""
    return f"{target.rstrip('/')}_set_aside"


def report_rejected_files(inventory: Inventory | None, target: str) -> None:
    """Append any rejected files and their rejection reasons to the report next to `target`."""
    if inventory and inventory.n_set_aside:
        append_files(inventory.set_aside.coalesce(1), get_rejected_files_folder(target))


def get_incomplete_files_folder(target: str) -> str:
    """Return the folder where the filter job for `target` lists files missing a record column."""
    return f"{target.rstrip('/')}_incomplete"


def find_incomplete_files(inventory: Inventory) -> DataFrame:
    """Return the `name` and `missing_columns` of each usable file missing a record column."""
    missing_by_file = inventory.lacking(sorted(RECORD_COLUMNS))
    rows = [
        (name, ",".join(missing_cols)) for name, missing_cols in missing_by_file.items()
    ]
    schema = StructType().add("name", "string").add("missing_columns", "string")
    return create_literal_df(inventory.file_set.files.sparkSession, rows, schema)


def report_type_conflicts(inventory: Inventory, target: str) -> None:
    """List files whose values conflict with a declared column type in `<target>_kept_apart`."""
    if (conflicting_files := inventory.kept_apart) is not None:
        folder = f"{target.rstrip('/')}_kept_apart"
        log.warning(
            "Some values went to extra columns; their files are listed in %s", folder
        )
        append_files(conflicting_files.coalesce(1), folder)
