"""Replay historical data through a streaming job, for example to backfill a new job."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epitally.functions.dates import time_bucket_number
from epitally.sinks.parquet import append_files
from epitally.storage.filesystem import glob_paths, join_path, make_folder, move_path
from epitally.storage.scratch import unique_name
from epitally.streaming.job import StreamingJob


@dataclass(frozen=True)
class ReplayBatch:
    """A historical batch that `prepare_replay_batches` staged in a `folder` next to `inbox`."""

    spark: SparkSession
    folder: str
    inbox: str

    def deliver(self) -> None:
        """Move the staged files into the inbox. An empty batch has no files."""
        make_folder(self.spark, self.inbox)
        prefix = unique_name("wave")
        for name in glob_paths(self.spark, self.folder, "*.parquet"):
            move_path(
                self.spark,
                join_path(self.folder, name),
                join_path(self.inbox, f"{prefix}-{name}"),
            )


def prepare_replay_batches(
    history_df: DataFrame,
    inbox_dir: str,
    schema: StructType,
    time_col: str,
    cutoffs: Sequence[date],
) -> list[ReplayBatch]:
    """Stage the `schema` columns of `history_df` as batches split at `cutoffs`, in one pass."""
    staging_dir = unique_name(f"{inbox_dir.rstrip('/')}_waves")
    batched_df = history_df.select(
        *schema.names, time_bucket_number(time_col, cutoffs).alias("wave")
    )
    append_files(batched_df, staging_dir, partition_by=["wave"])
    folders = (
        join_path(staging_dir, f"wave={number}")
        for number in range(1, len(cutoffs) + 2)
    )
    return [
        ReplayBatch(history_df.sparkSession, folder, inbox_dir) for folder in folders
    ]


def replay(job: StreamingJob, batches: Iterable[ReplayBatch]) -> DataFrame:
    """Deliver and process each batch in turn, then return the job's final result."""
    for batch in batches:
        batch.deliver()
        job.catch_up()
    return job.result()
