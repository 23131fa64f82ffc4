"""The daily pipeline: ingest the source URL, filter the raw data and build the comparison."""

import logging
import time
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import SparkSession

from epitally.plans import jobs
from epitally.schemas import DEFAULT_CONTINENT, DEFAULT_COUNTRIES
from epitally.sinks.parquet import WrittenFiles
from epitally.sinks.sizing import DEFAULT_BATCH_SIZE
from epitally.storage.filesystem import join_path
from epitally.storage.published import PublishedTable

log = logging.getLogger(__name__)

RAW = "data"
FILTERED = "filtered"
AGGREGATED = "aggregated"

# A stage takes the Spark session, a source and a target folder.
Stage = Callable[[SparkSession, str, str], WrittenFiles]


def build_daily_stages(
    continent: str = DEFAULT_CONTINENT,
    countries: Mapping[str, str] = DEFAULT_COUNTRIES,
    batch_size: int = DEFAULT_BATCH_SIZE,
    ingest_timeout_seconds: float = jobs.INGEST_TIMEOUT_SECONDS,
) -> dict[str, Stage]:
    """Return the three stages in execution order, keyed by output folder name."""
    return {
        RAW: partial(
            jobs.ingest, batch_size=batch_size, seconds=ingest_timeout_seconds
        ),
        FILTERED: partial(
            jobs.filter_continent, continent=continent, batch_size=batch_size
        ),
        AGGREGATED: partial(jobs.aggregate, countries=countries, batch_size=batch_size),
    }


def run_in_append_mode(
    spark: SparkSession, url: str, root: str, stages: Mapping[str, Stage] | None = None
) -> dict[str, WrittenFiles]:
    """Run each stage like a standalone job, reading its full input and appending its output.

    Reruns create duplicates: after n runs on one source, the raw folder holds n copies and the
    filtered folder n(n+1)/2. Prefer `run_in_overwrite_mode` when the source is a full snapshot.
    """
    outputs, source = {}, url
    for name, stage in (stages or build_daily_stages()).items():
        outputs[name] = stage(spark, source, join_path(root, name))
        source = outputs[name].folder
    return outputs


def run_in_overwrite_mode(
    spark: SparkSession,
    url: str,
    root: str,
    stages: Mapping[str, Stage] | None = None,
    *,
    run_id: str | None = None,
    retries: int = 0,
    retry_seconds: float = 0.0,
) -> dict[str, PublishedTable]:
    """Run the stages, overwriting each one's table under `root`, and return the tables.

    Each stage reads only what the previous stage published in this run, and atomically publishes
    its output and marks itself complete. Retries and reruns with the same `run_id` are therefore
    idempotent: completed stages are skipped and no rows are lost or duplicated.
    """
    run_id = run_id or uuid.uuid4().hex
    tables, source = {}, url
    for name, stage in (stages or build_daily_stages()).items():
        table = tables[name] = PublishedTable(spark, join_path(root, name))
        for retries_left in range(retries, -1, -1):
            try:
                _run_stage_if_unpublished(stage, source, table, run_id)
                break
            except Exception as error:
                if not retries_left:
                    raise
                log.warning(
                    "Stage %s failed with %s; trying again", name, type(error).__name__
                )
                time.sleep(retry_seconds)
        source = table.load_folder(run_id)
        log.info(
            "The files of %s for run %s lie directly under %s", name, run_id, source
        )
    return tables


def _run_stage_if_unpublished(
    stage: Stage, source: str, table: PublishedTable, run_id: str
) -> None:
    if table.has_load(run_id):
        log.info("Run %s has already published %s", run_id, table.root)
    else:
        table.replace_with(
            lambda folder: stage(table.spark, source, folder).rows.schema, run_id
        )
