"""Filter and aggregate reports with source file lineage.

Filtering writes a single schema, so a column missing from a file becomes null and would count as 0.
Keeping the source file name on each row lets the aggregation reject such rows instead.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.errors import MissingColumnsError
from epitally.functions.measures import report_totals, total
from epitally.operators.cleaning import clean_records
from epitally.operators.joins import broadcast_if_small, join_null_safe
from epitally.plans.comparison import compare_monthly
from epitally.plans.jobs import (
    find_incomplete_files,
    get_incomplete_files_folder,
    report_rejected_files,
)
from epitally.schemas import (
    CONTINENT,
    COUNTRY,
    DEFAULT_CONTINENT,
    DEFAULT_COUNTRIES,
    PERIOD_COLUMNS,
    REPORT_FILE_SCHEMA,
)
from epitally.sinks.parquet import append_files
from epitally.sinks.sizing import DEFAULT_BATCH_SIZE, partition_for_write
from epitally.sources.conformed import InFilter
from epitally.sources.prefix import FileRules, inventory_prefix
from epitally.storage.scratch import materialize

SOURCE_FILE = "source_file"


def filter_with_lineage(
    spark: SparkSession,
    source: str,
    filtered_folder: str,
    aggregated_folder: str,
    *,
    continent: str = DEFAULT_CONTINENT,
    countries: Mapping[str, str] = DEFAULT_COUNTRIES,
    batch_size: int = DEFAULT_BATCH_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Append a continent's rows to `filtered_folder` and their comparison to `aggregated_folder`.

    Returns one row per `source_file` with retained rows: their count, the file's `missing_columns`,
    and the rows, cases and deaths it contributed to the monthly comparison. Files missing a record
    column contribute nothing and are listed in `get_incomplete_files_folder(filtered_folder)`.
    With `strict=True`, such files raise `MissingColumnsError` before the comparison is written.
    """
    inventory = inventory_prefix(
        spark, source, FileRules(REPORT_FILE_SCHEMA, strict=False)
    )
    report_rejected_files(inventory, filtered_folder)
    reports = inventory.read(InFilter(CONTINENT, [continent]), SOURCE_FILE)
    filtered = append_files(
        partition_for_write(reports, batch_size), filtered_folder, batch_size
    ).rows

    incomplete_files = find_incomplete_files(inventory).withColumnRenamed(
        "name", SOURCE_FILE
    )
    totals = (
        clean_records(filtered, [SOURCE_FILE])
        .groupBy(SOURCE_FILE, *PERIOD_COLUMNS, COUNTRY)
        .agg(*report_totals())
        .withColumnsRenamed({"sum_cases": "cases", "sum_deaths": "deaths"})
        .join(incomplete_files, SOURCE_FILE, "left")
    )
    totals = materialize(totals, "file-totals")
    is_complete = F.col("missing_columns").isNull()
    excluded_files = (
        totals.filter(~is_complete).select(incomplete_files.columns).distinct()
    )
    logged_files = append_files(
        excluded_files, get_incomplete_files_folder(filtered_folder)
    ).rows
    if strict and (first_file := logged_files.orderBy(SOURCE_FILE).first()):
        raise MissingColumnsError(
            f"{first_file[0]} lacks the required columns: {first_file[1]}"
        )

    comparison = append_files(
        compare_monthly(totals.filter(is_complete), countries), aggregated_folder
    ).rows
    periods = broadcast_if_small(
        comparison.select(*PERIOD_COLUMNS, F.lit(True).alias("is_paired"))
    )
    is_compared = (
        F.col("is_paired") & is_complete & F.col(COUNTRY).isin(*countries.values())
    )
    measures = {"n_compared": "n_rows", "sum_cases": "cases", "sum_deaths": "deaths"}
    return (
        join_null_safe(totals, periods, PERIOD_COLUMNS, "left")
        .groupBy(SOURCE_FILE)
        .agg(
            total("n_rows").alias("n_kept"),
            F.coalesce(F.max("missing_columns"), F.lit("")).alias("missing_columns"),
            *(
                total(F.when(is_compared, F.col(column))).alias(name)
                for name, column in measures.items()
            ),
        )
    )
