"""Queries that run the ingest, filter and aggregate jobs individually or as a pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally import cli
from epitally.errors import EpitallyError
from epitally.functions.defaults import zero_if_null
from epitally.functions.measures import total
from epitally.plans import jobs
from epitally.plans.daily import (
    AGGREGATED,
    FILTERED,
    RAW,
    run_in_append_mode,
    run_in_overwrite_mode,
)
from epitally.queries.common import (
    EUROPEAN_REPORTS_SQL,
    comparison_sql,
    new_scratch_folder,
    get_table_url,
)
from epitally.sources.files import list_parquet_files
from epitally.sources.inventory import inspect_files
from epitally.sources.tables import get_table_path
from epitally.storage.filesystem import join_path
from epitally.storage.object_store import ObjectStore
from epitally.storage.scratch import scratch_folder, unique_name

ALL_REPORTS_SQL = "SELECT * FROM case_reports"


def ingest_remote_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the case file from its URL and return the raw output."""
    return jobs.ingest(
        spark, get_table_url(spark, data_dir), new_scratch_folder(spark, RAW)
    ).rows


def filter_europe_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the filter job and return the European reports it writes."""
    source = get_table_path(data_dir, "case_reports")
    return jobs.filter_continent(
        spark, source, new_scratch_folder(spark, FILTERED)
    ).rows


MONTHLY_COMPARISON_SQL = comparison_sql(ALL_REPORTS_SQL)


def aggregate_gb_nl_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the aggregate job on all reports and return the monthly GBR and NLD comparison."""
    source = get_table_path(data_dir, "case_reports")
    return jobs.aggregate(spark, source, new_scratch_folder(spark, AGGREGATED)).rows


EUROPEAN_COMPARISON_SQL = comparison_sql(EUROPEAN_REPORTS_SQL)


def ingest_filter_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline in overwrite mode and return the monthly comparison."""
    tables = run_in_overwrite_mode(
        spark, get_table_url(spark, data_dir), scratch_folder(spark, "bucket")
    )
    return tables[AGGREGATED].read()


TWO_APPENDED_COMPARISONS_SQL = f"""
SELECT year, month, gb_cases * copies AS gb_cases, gb_death * copies AS gb_death,
    nl_cases * copies AS nl_cases, nl_death * copies AS nl_death
FROM (SELECT *, unnest([1, 3]) AS copies FROM ({EUROPEAN_COMPARISON_SQL}))"""


def daily_append_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregated output of two append-mode runs; the second run's sums are tripled."""
    url = get_table_url(spark, data_dir)
    bucket = scratch_folder(spark, "bucket")
    run_in_append_mode(spark, url, bucket)
    return run_in_append_mode(spark, url, bucket)[AGGREGATED].whole_folder()


def command_line_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three jobs through the CLI and return row and file counts per prefix."""
    bucket = scratch_folder(spark, "bucket")
    commands = [
        (
            cli.ingest_main,
            ["--url", get_table_url(spark, data_dir), "--output-prefix", RAW],
        ),
        (cli.filter_main, ["--input-prefix", RAW, "--output-prefix", FILTERED]),
        (
            cli.aggregate_main,
            ["--input-prefix", FILTERED, "--output-prefix", AGGREGATED],
        ),
    ]
    for entry_point, flags in commands:
        status = entry_point(
            [*flags, "--bucket", bucket, "--batch-size", "1000"], spark
        )
        if status:
            raise EpitallyError(f"{entry_point.__name__} ended with status {status}")
    return _summarize_files_by_prefix(spark, bucket).drop("n_bytes")


def object_store_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the object store and return row, file and byte counts per prefix.

    Uses the bucket configured by the session's `spark.epitally.store.*` settings, falling back to
    the cluster's shared folder. The `scheme` column shows which file system was used.
    """
    store = ObjectStore.from_session(spark)
    if store:
        root = join_path(store.connect(spark), unique_name("run"))
    else:
        root = scratch_folder(spark, "bucket")
    outputs = run_in_append_mode(spark, get_table_url(spark, data_dir), root)
    scheme = outputs[AGGREGATED].rows.inputFiles()[0].partition(":")[0]
    return _summarize_files_by_prefix(spark, root).withColumn("scheme", F.lit(scheme))


def dump_rows_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all reports to gzipped JSON Lines files and read them back."""
    folder = new_scratch_folder(spark, "dump")
    return jobs.dump(
        spark, get_table_path(data_dir, "case_reports"), folder, compression="gzip"
    )


EUROPEAN_DETAILED_REPORTS_SQL = (
    "SELECT * FROM detailed_reports WHERE continent_exp = 'Europe'"
)


def filter_nested_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and filter the detailed reports, preserving nested, decimal and binary columns."""
    bucket = scratch_folder(spark, "bucket")
    url = get_table_url(spark, data_dir, "detailed_reports")
    raw = jobs.ingest(spark, url, join_path(bucket, RAW))
    return jobs.filter_continent(spark, raw.folder, join_path(bucket, FILTERED)).rows


def _summarize_files_by_prefix(spark: SparkSession, bucket: str) -> DataFrame:
    files = inspect_files(
        list_parquet_files(spark, bucket, recursive=True).file_set(spark)
    )
    return files.groupBy(F.substring_index("name", "/", 1).alias("prefix")).agg(
        total("n_rows").alias("n_rows"),
        F.count("*").alias("n_files"),
        zero_if_null(F.max("n_rows")).alias("max_file_rows"),
        total("n_bytes").alias("n_bytes"),
    )
