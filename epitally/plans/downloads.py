"""Bulk ingestion from a list of URLs, with a load status for each entry."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.measures import total
from epitally.plans.jobs import report_type_conflicts
from epitally.schemas import COUNT_COLUMNS, REPORT_FILE_SCHEMA
from epitally.sinks.parquet import append_files
from epitally.sinks.sizing import DEFAULT_BATCH_SIZE, partition_for_write
from epitally.sources.prefix import FileRules, build_inventory
from epitally.sources.remote import (
    RETRY_WAITS,
    UNREADABLE,
    NetworkTransport,
    Transport,
    extract_file_id,
    fetch_all,
)

LOADED = "loaded"


def ingest_url_list(
    manifest: DataFrame,
    target: str,
    transport: Transport = NetworkTransport(),
    *,
    batch_size: int = DEFAULT_BATCH_SIZE,
    strict: bool = False,
    retry_waits: Sequence[float] = RETRY_WAITS,
    seconds_each: float = math.inf,
) -> DataFrame:
    """Download the files in `manifest(file_id, url)` and append the valid files' rows to `target`.

    The rows share one schema and keep their `file_id`. The result has one row per entry, with its
    `outcome` (no_answer, http_error, unreadable or loaded) and the `n_rows` and `sum_cases` it
    added, computed from the written files. In `strict` mode, any entry that cannot be loaded
    fails the job before the target is modified. An entry that exceeds the `seconds_each` timeout
    does the same in either mode.

    A source `file_id` column is renamed to `file_id__2`. Counts stored as whole floats or decimals
    are cast. Files with uncastable values are listed next to `target`; see `report_type_conflicts`.
    """
    downloads = fetch_all(
        manifest,
        transport,
        strict=strict,
        retry_waits=retry_waits,
        seconds_each=seconds_each,
    )
    rules = FileRules(
        REPORT_FILE_SCHEMA, keep_clashes=True, strict=strict, counts=COUNT_COLUMNS
    )
    inventory = build_inventory(downloads.fetched, rules)
    df = inventory.read(name_as="file_id").withColumn(
        "file_id", extract_file_id("file_id")
    )
    written = append_files(
        partition_for_write(df, batch_size, inventory.n_rows), target, batch_size
    )
    report_type_conflicts(inventory, target)

    outcomes = (
        downloads.failed.select("file_id", F.col("failure").alias("outcome"))
        .union(inventory.set_aside.select("file_id", F.lit(UNREADABLE)))
        .union(inventory.usable.select("file_id", F.lit(LOADED)))
    )
    load_stats = written.rows.groupBy("file_id").agg(
        F.count("*").alias("n_rows"), total("cases").alias("sum_cases")
    )
    return outcomes.join(load_stats, "file_id", "left").fillna(
        0, ["n_rows", "sum_cases"]
    )
