"""Append Parquet files of bounded size to a folder."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.session import scoped_settings
from epitally.sinks.sizing import DEFAULT_BATCH_SIZE, max_file_rows
from epitally.sources.files import list_parquet_files
from epitally.sources.inventory import inspect_files
from epitally.storage.filesystem import escape_glob, join_path

log = logging.getLogger(__name__)

# A task writes up to this many output partitions concurrently before falling back to a sort.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "10"}


@dataclass(frozen=True)
class WrittenFiles:
    """The files added to `folder` by a single write, identified by the filename prefix `stem`.

    `rows` scans only these files, so downstream steps read exactly what was written.
    """

    folder: str
    stem: str
    rows: DataFrame

    def whole_folder(self) -> DataFrame:
        """Read the entire folder, including files from other writes, using this write's schema."""
        reader = self.rows.sparkSession.read.schema(self.rows.schema)
        return reader.parquet(escape_glob(self.folder))

    def manifest(self) -> DataFrame:
        """Return `path`, `n_rows` and `n_bytes` for each written file, reading only the footers."""
        spark = self.rows.sparkSession
        listing = list_parquet_files(spark, self.folder, recursive=True)
        written = replace(
            listing, entries=[e for e in listing.entries if self.stem in e.name]
        )
        path = F.concat(F.lit(join_path(self.folder, "")), "name")
        return inspect_files(written.file_set(spark)).select(
            path.alias("path"), "n_rows", "n_bytes"
        )


def append_files(
    df: DataFrame,
    folder: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    partition_by: Sequence[str] = (),
) -> WrittenFiles:
    """Append `df` to `folder` as uniquely named Parquet files, and log each file written.

    No file exceeds 100 times `batch_size` rows, and none is visible before all tasks succeed.
    An unpartitioned write of an empty DataFrame creates one schema-only file for downstream jobs.
    """
    write_id = uuid.uuid4()
    file_prefix = f"part-{write_id.hex[:12]}"
    options = {
        "maxRecordsPerFile": max_file_rows(batch_size),
        "mapreduce.output.basename": file_prefix,
        # Use a unique staging folder so leftover output from a killed write is not committed.
        "mapreduce.job.application.attempt.id": write_id.int % 2**31,
    }
    spark = df.sparkSession
    with scoped_settings(spark, _CONCURRENT_WRITER_SETTINGS if partition_by else {}):
        df.write.mode("append").options(**options).partitionBy(*partition_by).parquet(
            folder
        )

    reader = spark.read.schema(df.schema).option("pathGlobFilter", f"{file_prefix}-*")
    written_df = reader.parquet(escape_glob(folder))
    if log.isEnabledFor(logging.INFO):
        for path in sorted(written_df.inputFiles()):
            log.info("Wrote %s", path)
    return WrittenFiles(folder, file_prefix, written_df)
