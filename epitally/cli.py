"""CLI for running jobs from a scheduler or a shell: `python -m epitally <job> --help`.

Every entry point returns an exit code: 0 on success, 1 if the job failed, 2 for invalid arguments.
"""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from epitally.errors import NoInputError
from epitally.plans import daily, housekeeping, jobs
from epitally.plans.daily import AGGREGATED, FILTERED, RAW
from epitally.queries.index import discover_queries
from epitally.schemas import DEFAULT_CONTINENT, DEFAULT_COUNTRIES
from epitally.session import build_session
from epitally.sinks.parquet import append_files
from epitally.sinks.sizing import DEFAULT_BATCH_SIZE
from epitally.sources.remote import redact_url
from epitally.storage.filesystem import join_path
from epitally.storage.object_store import resolve_bucket_root
from epitally.storage.published import PublishedTable
from epitally.streaming.forwarding import (
    ContinentFilter,
    SchemaDriftFilter,
    ReportDeduplicator,
)
from epitally.streaming.totals import LiveComparison, WeeklyTotals

log = logging.getLogger(__name__)

_UNLOGGED_FLAGS = ("job", "access_key", "secret_key")

Arguments = Sequence[str] | None


def main(arguments: Arguments = None, spark: SparkSession | None = None) -> int:
    """Run the job named by the first argument, creating a session if `spark` is not provided."""
    try:
        flags = _build_parser().parse_args(arguments)
    except SystemExit as exc:
        return exc.code
    if spark:
        return _run_job(flags, spark)

    logging.basicConfig(
        stream=sys.stdout, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("epitally").setLevel(logging.INFO)
    with build_session(f"epitally {flags.job}") as session:
        return _run_job(flags, session)


def ingest_main(arguments: Arguments = None, spark: SparkSession | None = None) -> int:
    """Entry point for the ingest job."""
    return _run_entry_point("ingest", arguments, spark)


def filter_main(arguments: Arguments = None, spark: SparkSession | None = None) -> int:
    """Entry point for the filter job."""
    return _run_entry_point("filter", arguments, spark)


def aggregate_main(
    arguments: Arguments = None, spark: SparkSession | None = None
) -> int:
    """Entry point for the aggregate job."""
    return _run_entry_point("aggregate", arguments, spark)


def _run_entry_point(
    job_name: str, arguments: Arguments, spark: SparkSession | None
) -> int:
    return main([job_name, *(sys.argv[1:] if arguments is None else arguments)], spark)


def _run_job(flags: argparse.Namespace, spark: SparkSession) -> int:
    logged_flags = {
        name: value
        for name, value in vars(flags).items()
        if name not in _UNLOGGED_FLAGS
    }
    if "url" in logged_flags:
        logged_flags["url"] = redact_url(flags.url)
    log.info(
        "Starting %s with %s",
        flags.job,
        ", ".join(f"{k}={v}" for k, v in logged_flags.items()),
    )
    try:
        root = resolve_bucket_root(
            spark,
            flags.bucket,
            flags.endpoint,
            flags.access_key,
            flags.secret_key,
            flags.tls,
        )
        _COMMANDS[flags.job].run(spark, root, flags)
    except Exception:
        log.exception("Job %s failed", flags.job)
        return 1
    log.info("Job %s completed", flags.job)
    return 0


def _ingest(spark: SparkSession, root: str, flags: argparse.Namespace) -> None:
    """Copy the Parquet file at a URL into a prefix."""
    output_path = join_path(root, flags.output_prefix)
    jobs.ingest(
        spark,
        flags.url,
        output_path,
        batch_size=flags.batch_size,
        seconds=flags.time_limit,
    )


def _filter(spark: SparkSession, root: str, flags: argparse.Namespace) -> None:
    """Append one continent's reports to another prefix."""
    jobs.filter_continent(
        spark,
        *_resolve_io_paths(root, flags),
        continent=flags.continent,
        batch_size=flags.batch_size,
        strict=flags.strict,
    )


def _aggregate(spark: SparkSession, root: str, flags: argparse.Namespace) -> None:
    """Append the monthly comparison of some countries to another prefix."""
    jobs.aggregate(
        spark,
        *_resolve_io_paths(root, flags),
        countries=flags.countries,
        batch_size=flags.batch_size,
        strict=flags.strict,
    )


def _daily(spark: SparkSession, root: str, flags: argparse.Namespace) -> None:
    """Ingest, filter and aggregate, each replacing its table; safe to retry."""
    daily.run_in_overwrite_mode(
        spark,
        flags.url,
        join_path(root, flags.output_prefix),
        daily.build_daily_stages(
            flags.continent, flags.countries, flags.batch_size, flags.time_limit
        ),
        run_id=flags.run_id,
        retries=flags.retries,
        retry_seconds=flags.retry_delay,
    )


def _print_folders(spark: SparkSession, root: str, flags: argparse.Namespace) -> None:
    """Print the folders in which any Parquet reader finds a published table."""
    table = PublishedTable(spark, join_path(root, flags.input_prefix))
    if not table.exists():
        raise NoInputError(f"nothing has been published under {table.root}")
    for folder in (
        table.superseded_folders() if flags.superseded else table.current_folders()
    ):
        print(folder)


def _dump(spark: SparkSession, root: str, flags: argparse.Namespace) -> None:
    """Write every row under a prefix as a line of JSON."""
    jobs.dump(spark, *_resolve_io_paths(root, flags))


def _audit(spark: SparkSession, root: str, flags: argparse.Namespace) -> None:
    """Write a table that says which files under a prefix the jobs can use."""
    input_path, output_path = _resolve_io_paths(root, flags)
    append_files(housekeeping.audit_files(spark, input_path), output_path)


def _compact(spark: SparkSession, root: str, flags: argparse.Namespace) -> None:
    """Rewrite the files under a prefix as few large ones with one schema."""
    housekeeping.compact(spark, *_resolve_io_paths(root, flags), flags.batch_size)


def _preview(spark: SparkSession, root: str, flags: argparse.Namespace) -> None:
    """Print the first rows of one object."""
    housekeeping.preview_file(spark, join_path(root, flags.key), flags.rows).show(
        flags.rows
    )


def _stream(spark: SparkSession, root: str, flags: argparse.Namespace) -> None:
    """Let a streaming job process the files that are new under a prefix."""
    input_path, work_dir = _resolve_io_paths(root, flags)
    job_class, option_names = _STREAMING_JOBS[flags.kind]
    flag_values = vars(flags) | {
        "schema": flags.schema and StructType.fromDDL(flags.schema)
    }
    options = {name: flag_values[name] for name in option_names if flag_values[name]}
    job_class(spark, input_path, join_path(work_dir, flags.kind), **options).catch_up()


def _query(spark: SparkSession, root: str, flags: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables, and publish its result."""
    input_path, output_path = _resolve_io_paths(root, flags)
    result_df = discover_queries()[flags.name](spark, input_path)
    PublishedTable(spark, join_path(output_path, flags.name)).replace(result_df)


def _resolve_io_paths(root: str, flags: argparse.Namespace) -> tuple[str, str]:
    return join_path(root, flags.input_prefix), join_path(root, flags.output_prefix)


def _parse_country_tags(text: str) -> dict[str, str]:
    return dict(pair.split("=") for pair in text.split(","))


def _validate_query_name(text: str) -> str:
    if text not in discover_queries():
        raise argparse.ArgumentTypeError(f"choose from {', '.join(discover_queries())}")
    return text


# Maps each `--kind` to its streaming job class and supported flags.
_STREAMING_JOBS = {
    "filter": (SchemaDriftFilter, ["continent", "schema"]),
    "fixed-filter": (ContinentFilter, ["continent", "schema"]),
    "drop-repeats": (ReportDeduplicator, ["schema"]),
    "comparison": (LiveComparison, ["continent", "countries"]),
    "weekly-totals": (WeeklyTotals, []),
}

_BOOLEAN_ACTION = argparse.BooleanOptionalAction

_FLAGS = {
    "--url": dict(required=True, help="where the Parquet data is published"),
    "--time-limit": dict(
        type=float, default=jobs.INGEST_TIMEOUT_SECONDS, help="seconds for the ingest"
    ),
    "--continent": dict(default=DEFAULT_CONTINENT, help="the continent to keep"),
    "--countries": dict(
        type=_parse_country_tags, default=DEFAULT_COUNTRIES, help="as gb=GBR,nl=NLD"
    ),
    "--strict": dict(
        action=_BOOLEAN_ACTION, default=True, help="fail on an unusable file"
    ),
    "--batch-size": dict(
        type=int,
        default=DEFAULT_BATCH_SIZE,
        help="files aim at this many rows or more, and hold at most 100 times as many",
    ),
    "--run-id": dict(
        help="names the run, such as by its date; the same name resumes it"
    ),
    "--retries": dict(
        type=int, default=1, help="how often a failed stage is tried again"
    ),
    "--retry-delay": dict(
        type=float, default=300.0, help="seconds to wait before that"
    ),
    "--superseded": dict(
        action="store_true", help="print the folders no longer in use instead"
    ),
    "--key": dict(required=True, help="the object's path within the bucket"),
    "--rows": dict(type=int, default=5, help="how many rows to print"),
    "--kind": dict(
        choices=_STREAMING_JOBS, default="filter", help="which streaming job"
    ),
    "--schema": dict(
        help="the declared columns, as in 'report_id bigint, cases bigint'"
    ),
    "--name": dict(type=_validate_query_name, required=True, help="which query"),
}

_BUCKET_FLAGS = {
    "--bucket": dict(
        default="input", help="a bucket's name, or the path of any folder"
    ),
    "--endpoint": dict(
        help="host[:port] of an S3-compatible store other than Amazon's"
    ),
    "--access-key": dict(
        help="with --secret-key; without both, the cluster's credentials apply"
    ),
    "--secret-key": dict(help="with --access-key"),
    "--tls": dict(action=_BOOLEAN_ACTION, default=True, help="encrypt in transit"),
}


class _Command(NamedTuple):
    """A subcommand's handler, default input and output prefixes (if any), and additional flags."""

    run: Callable[[SparkSession, str, argparse.Namespace], None]
    input_prefix: str | None
    output_prefix: str | None
    flags: Sequence[str] = ()


_DAILY_FLAGS = [
    "--url",
    "--continent",
    "--countries",
    "--run-id",
    "--retries",
    "--retry-delay",
]

_COMMANDS = {
    "ingest": _Command(_ingest, None, RAW, ["--url", "--time-limit", "--batch-size"]),
    "filter": _Command(
        _filter, RAW, FILTERED, ["--continent", "--strict", "--batch-size"]
    ),
    "aggregate": _Command(
        _aggregate, FILTERED, AGGREGATED, ["--countries", "--strict", "--batch-size"]
    ),
    "daily": _Command(
        _daily, None, "daily", [*_DAILY_FLAGS, "--time-limit", "--batch-size"]
    ),
    "folders": _Command(_print_folders, f"daily/{AGGREGATED}", None, ["--superseded"]),
    "dump": _Command(_dump, RAW, "dump"),
    "audit": _Command(_audit, RAW, "audit"),
    "compact": _Command(_compact, RAW, "compacted", ["--batch-size"]),
    "preview": _Command(_preview, None, None, ["--key", "--rows"]),
    "stream": _Command(
        _stream, RAW, "streams", ["--kind", "--schema", "--continent", "--countries"]
    ),
    "query": _Command(_query, "tables", "results", ["--name"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="epitally", description="Jobs on case reports."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, command in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.run.__doc__,
            description=command.run.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        if command.input_prefix:
            subparser.add_argument(
                "--input-prefix", default=command.input_prefix, help="read here"
            )
        if command.output_prefix:
            subparser.add_argument(
                "--output-prefix", default=command.output_prefix, help="write here"
            )
        for flag in command.flags:
            subparser.add_argument(flag, **_FLAGS[flag])
        for flag, options in _BUCKET_FLAGS.items():
            subparser.add_argument(flag, **options)
    return parser
