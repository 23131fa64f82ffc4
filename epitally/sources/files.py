"""List Parquet files and divide them into splits that tasks read independently.

A split is a contiguous range of row groups, so one large file can be read with the same
parallelism as many small ones.
"""

import io
import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from posixpath import dirname
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from epitally.errors import NoInputError, StorageError
from epitally.session import create_literal_df, get_task_slots
from epitally.storage.filesystem import exists
from epitally.storage.object_store import resolve_arrow_location

# Estimated cost of opening a file, expressed in bytes read.
_OPEN_COST_BYTES = 64 << 10
# A file up to this size is fetched in one request.
_SMALL_FILE_BYTES = 1 << 20
# Minimum split size when splitting files only to fill the available task slots.
_MIN_SPLIT_BYTES = 4 << 20

FILES_SCHEMA = StructType(
    [StructField("name", StringType()), StructField("n_bytes", LongType())]
)

# Takes a file name, an offset and a length, and returns that byte range.
ReadRange = Callable[[str, int, int], bytes]


class StoredFile(NamedTuple):
    """A file's path relative to its folder, and its size."""

    name: str
    n_bytes: int


@dataclass(frozen=True)
class FileSet:
    """A `files` DataFrame with at least `name` and `n_bytes`, plus the file count and total size.
    Arrow reads the files through `read_range`, and Spark reads them from `folder`."""

    files: DataFrame
    read_range: ReadRange
    n_files: int
    n_bytes: int
    folder: str = ""

    def only(self, files_df: DataFrame) -> "FileSet":
        """Return a copy restricted to `files_df`, keeping the original totals as upper bounds."""
        return replace(self, files=files_df)

    def pieces(self) -> DataFrame:
        """Return one row per split, with `piece` and `n_pieces`, repartitioned for parallel reads."""
        spark = self.files.sparkSession
        n_slots = get_task_slots(spark)
        split_bytes = min(
            get_max_split_bytes(spark),
            max(_MIN_SPLIT_BYTES, math.ceil(self.n_bytes / n_slots)),
        )
        estimated_tasks = math.ceil(
            (self.n_bytes + self.n_files * _OPEN_COST_BYTES)
            / get_max_split_bytes(spark)
        )
        max_splits = self.n_files + self.n_bytes // split_bytes
        n_tasks = max(1, min(max_splits, max(estimated_tasks, n_slots)))
        n_splits = F.greatest(F.ceil(F.col("n_bytes") / split_bytes), F.lit(1))
        return (
            self.files.withColumn("n_pieces", n_splits)
            .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("n_pieces") - 1)))
            .repartition(n_tasks)
        )


@dataclass(frozen=True)
class FileListing:
    """The names and sizes of the Parquet files at a path; no larger than Spark's own file index."""

    entries: list[StoredFile]
    read_range: ReadRange
    folder: str = ""

    def file_set(self, spark: SparkSession) -> FileSet:
        """Convert the listing to a DataFrame-backed `FileSet`."""
        files_df = create_literal_df(spark, self.entries, FILES_SCHEMA)
        n_bytes = sum(entry.n_bytes for entry in self.entries)
        return FileSet(
            files_df, self.read_range, len(self.entries), n_bytes, self.folder
        )


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum split size in bytes, from `spark.sql.files.maxPartitionBytes`."""
    setting = (
        spark.conf.get("spark.sql.files.maxPartitionBytes").lower().removesuffix("b")
    )
    digits = setting.rstrip("kmgt")
    return int(digits) << 10 * ["", "k", "m", "g", "t"].index(setting[len(digits) :])


def list_parquet_files(
    spark: SparkSession, path: str, recursive: bool = False
) -> FileListing:
    """List the single file at `path`, or its `*.parquet` files if it is a folder.

    Names starting with `_` or `.` mark in-progress writes and are skipped. Unlike Spark's own
    listing, this includes empty files so that they can be reported.
    """
    if not exists(spark, path):
        raise NoInputError(f"{path} does not exist")
    filesystem, location = resolve_arrow_location(spark, path)
    info = filesystem.get_file_info(location)
    if info.is_file:
        read_range = make_range_reader(filesystem, location.rpartition("/")[0])
        return FileListing(
            [StoredFile(info.base_name, info.size)], read_range, dirname(path) or "."
        )

    folder, entries = location.rstrip("/"), []
    for info in filesystem.get_file_info(
        arrow_fs.FileSelector(folder, recursive=recursive)
    ):
        name = info.path[len(folder) + 1 :]
        is_hidden = any(part.startswith(("_", ".")) for part in name.split("/"))
        if info.is_file and name.endswith(".parquet") and not is_hidden:
            entries.append(StoredFile(name, info.size))
    return FileListing(sorted(entries), make_range_reader(filesystem, folder), path)


def make_range_reader(filesystem: arrow_fs.FileSystem, folder: str) -> ReadRange:
    """Return a function that reads byte ranges from files in `folder`."""

    def read_range(name: str, offset: int, length: int) -> bytes:
        with filesystem.open_input_file(f"{folder}/{name}") as file:
            return file.read_at(length, offset)

    return read_range


def open_parquet(read_range: ReadRange, name: str, n_bytes: int) -> pq.ParquetFile:
    """Open a Parquet file. Storage failures raise `StorageError`; other errors mean a bad file."""
    source = _RangeFile(read_range, name, n_bytes)
    if n_bytes <= _SMALL_FILE_BYTES:
        source = pa.BufferReader(source.read())
    return pq.ParquetFile(
        source,
        pre_buffer=False,
        coerce_int96_timestamp_unit="us",
        page_checksum_verification=True,
    )


def get_split_row_groups(
    parquet: pq.ParquetFile, split_index: int, n_splits: int
) -> list[int]:
    """Return the indices of the row groups assigned to one split of a file."""
    n_groups = parquet.num_row_groups
    return list(
        range(
            split_index * n_groups // n_splits, (split_index + 1) * n_groups // n_splits
        )
    )


class _RangeFile(io.RawIOBase):
    """A seekable file object backed by a `ReadRange`."""

    def __init__(self, read_range: ReadRange, name: str, n_bytes: int):
        self._read_range = read_range
        self._name = name
        self._n_bytes = n_bytes
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origins = {
            io.SEEK_SET: 0,
            io.SEEK_CUR: self._position,
            io.SEEK_END: self._n_bytes,
        }
        self._position = origins[whence] + offset
        return self._position

    def read(self, size: int = -1) -> bytes:
        remaining = self._n_bytes - self._position
        length = remaining if size < 0 else min(size, remaining)
        if length <= 0:
            return b""
        try:
            data = self._read_range(self._name, self._position, length)
        except OSError as error:
            raise StorageError(f"cannot reach {self._name}: {error}") from error
        self._position += len(data)
        return data
