"""Base class and helpers for streaming jobs: file source, checkpoints and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from epitally.errors import NoInputError
from epitally.session import scoped_settings, get_task_slots
from epitally.storage.filesystem import (
    escape_glob,
    join_path,
    make_folder,
    qualify_path,
)
from epitally.storage.published import PublishedTable

_PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"
_INBOX_OPTIONS = {
    "pathGlobFilter": "*.parquet",
    # Disable partition inference. Files in subdirectories are never opened; see `read_inbox`.
    "recursiveFileLookup": "true",
    # Process a backlog in micro-batches of this size, each committed independently.
    "maxBytesPerTrigger": str(256 << 30),
    # By default Spark would skip a file that is a week older than the newest one.
    "maxFileAge": "36500d",
}


class StreamingJob(ABC):
    """Base class for jobs that stream files from `inbox_dir` and store data under `work_dir`."""

    # The input schema, the Spark settings applied at query start, and the number of state store
    # partitions (defaults to the session's shuffle partitions).
    schema: StructType
    settings: ClassVar[Mapping[str, str]] = {}
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, inbox_dir: str, work_dir: str):
        self.spark = spark
        self.inbox = inbox_dir
        self.work = work_dir

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored output."""

    @abstractmethod
    def _writers(self) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        settings = {
            "spark.sql.caseSensitive": "true",
            **get_listing_settings(self.spark, self.inbox),
        }
        with scoped_settings(self.spark, settings):
            queries = self.start(availableNow=True)
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the job's queries with the given trigger, such as `processingTime="1 hour"`.

        Files are read with the session's settings. As `catch_up` does, enable
        `spark.sql.caseSensitive` to match column names exactly, and apply `get_listing_settings`.
        """
        settings = dict(self.settings)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with scoped_settings(self.spark, settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=join_path(self.work, "checkpoints", name)
                )
                for name, writer in self._writers().items()
            ]

    def _arrivals(self) -> DataFrame:
        return read_inbox(self.spark, self.inbox, self.schema)

    def _table(self, name: str) -> PublishedTable:
        return PublishedTable(self.spark, join_path(self.work, name))


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the Parquet files directly under `inbox_dir`, reading each file once."""
    if PublishedTable(spark, inbox_dir).exists():
        raise NoInputError(
            f"{inbox_dir} is a published table, not a folder in which files arrive"
        )
    make_folder(spark, inbox_dir)
    reader = (
        spark.readStream.format(file_format).schema(schema).options(**_INBOX_OPTIONS)
    )
    df = reader.load(escape_glob(inbox_dir))
    # Filters on the path are pushed down to the file listing, so excluded files are never read.
    path = df.metadataColumn("_metadata")["file_path"]
    path_depth = len(join_path(qualify_path(spark, inbox_dir), "file").split("/"))
    return df.filter(F.substring_index(path, "/", path_depth) == path)


def get_listing_settings(spark: SparkSession, inbox_dir: str) -> dict[str, str]:
    """Return settings that reduce the driver overhead of listing many small files in `inbox_dir`.

    Spark lists the directory on the driver, then launches a task per new file to fetch its status.
    On a mounted file system, the driver is faster doing this itself. On remote storage each lookup
    is a request, so lookups stay distributed but are limited to one task per slot.
    """
    settings = {
        f"{_PARTITION_DISCOVERY_PREFIX}.parallelism": str(get_task_slots(spark))
    }
    scheme = qualify_path(spark, inbox_dir).partition(":")[0]
    if scheme == "file":
        settings[f"{_PARTITION_DISCOVERY_PREFIX}.threshold"] = str(2**31 - 1)
    if scheme not in ("hdfs", "viewfs"):
        settings["spark.sql.sources.ignoreDataLocality"] = "true"
    return settings


def batch_label(batch_id: int) -> str:
    """Return the load label for a micro-batch, which tables use to detect replays."""
    return f"batch-{batch_id}"
