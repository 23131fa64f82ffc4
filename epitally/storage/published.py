"""Parquet tables with atomic commits: a write becomes visible only after it completes.

Spark's overwrite mode deletes the old files before the new ones exist, so a failed load loses
the table, and a job cannot overwrite a table it reads from. Here each load is written to a new
directory, and a small commit file then lists the directories that make up the table:

    totals/_commits/0000000002-batch-1.json
    totals/load-5c0e.../part-00000-....parquet
    history/snapshot_date=2021-03-24/load_id=77ab.../part-00000-....parquet

A writer can `expire` its own superseded loads. Loads written by earlier processes are left to
a retention policy, which can use `superseded_folders` to find cleanup candidates.
A table supports a single writer at a time and any number of concurrent readers.
"""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from epitally.errors import NoInputError, PublishError
from epitally.session import create_literal_df
from epitally.storage.filesystem import (
    create_text,
    escape_glob,
    glob_paths,
    join_path,
    read_text,
    remove_own_folder,
)
from epitally.storage.scratch import unique_name

log = logging.getLogger(__name__)

_COMMITS_FOLDER = "_commits"
_LOAD_ID = "load_id"


class _Commit(NamedTuple):
    version: int
    folders: list[str]
    schema: StructType | None


@dataclass(frozen=True)
class PublishedTable:
    """A versioned Parquet table stored under `root`.

    Each write takes an optional `load` label, which is committed atomically with its rows.
    Checking `has_load` before writing makes a load idempotent, wherever the job was interrupted.
    """

    spark: SparkSession
    root: str
    _own_folders: list[str] = field(
        default_factory=list, init=False, compare=False, repr=False
    )

    def read(self, if_absent: StructType | None = None) -> DataFrame:
        """Read the latest version.

        Before the first load, return an empty DataFrame with schema `if_absent`, or raise
        `NoInputError` if none is given.
        """
        commit = self._newest()
        if commit.schema is None and if_absent is None:
            raise NoInputError(f"nothing has been published under {self.root}")
        return self._scan(commit.folders, commit.schema or if_absent)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commit_files())

    def current_folders(self) -> list[str]:
        """Return the latest version's directories, which any Parquet reader can read."""
        return [join_path(self.root, folder) for folder in self._newest().folders]

    def has_load(self, load: str) -> bool:
        """Return whether a load with this label was ever committed."""
        return bool(self._commit_files(load))

    def read_load(self, load: str) -> DataFrame:
        """Read the rows written by an unpartitioned load, even if it has been superseded."""
        commit = self._of_load(load)
        return self._scan(commit.folders[-1:], commit.schema)

    def load_folder(self, load: str) -> str:
        """Return the directory that `read_load` reads."""
        return join_path(self.root, self._of_load(load).folders[-1])

    def sole_folder(self) -> str | None:
        """Return the data directory if the table is a single unpartitioned load, else None."""
        folders = self._newest().folders
        is_single_load = len(folders) == 1 and "/" not in folders[0]
        return join_path(self.root, folders[0]) if is_single_load else None

    def superseded_folders(self) -> list[str]:
        """Return the directories of superseded and uncommitted loads, including any in progress."""
        all_folders = glob_paths(self.spark, self.root, "load-*")
        all_folders += glob_paths(self.spark, self.root, f"*=*/{_LOAD_ID}=*")
        unreferenced = set(all_folders) - set(self._newest().folders)
        return [join_path(self.root, folder) for folder in sorted(unreferenced)]

    def replace(self, rows: DataFrame, load: str = "") -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self.replace_with(_make_default_writer(rows), load)

    def replace_with(
        self, write_fn: Callable[[str], StructType], load: str = ""
    ) -> None:
        """Overwrite the table with the Parquet files that `write_fn` writes to a new directory.

        `write_fn` returns their schema. If it raises, the table is left unchanged.
        """
        base, folder = self._newest(), unique_name("load")
        self._commit(base, [folder], write_fn(join_path(self.root, folder)), load)
        self._own_folders.append(folder)

    def append(self, rows: DataFrame, load: str = "") -> None:
        """Append `rows` to the table."""
        base, folder = self._newest(), unique_name("load")
        schema = _make_default_writer(rows)(join_path(self.root, folder))
        self._commit(base, [*base.folders, folder], schema, load)
        self._own_folders.append(folder)

    def replace_partitions(
        self, rows: DataFrame, partition_col: str, load: str = ""
    ) -> None:
        """Partition `rows` by `partition_col` and overwrite only those partitions."""
        base, load_id = self._newest(), uuid.uuid4().hex
        tagged_df = rows.withColumn(_LOAD_ID, F.lit(load_id))
        tagged_df.write.mode("append").partitionBy(partition_col, _LOAD_ID).parquet(
            self.root
        )
        written = glob_paths(
            self.spark, self.root, f"{partition_col}=*/{_LOAD_ID}={load_id}"
        )
        replaced = {_extract_partition(folder) for folder in written}
        retained = [
            folder
            for folder in base.folders
            if _extract_partition(folder) not in replaced
        ]
        self._commit(base, retained + written, rows.schema, load)

    def expire(self, keep_loads: int) -> dict[str, int]:
        """Delete superseded loads and return the bytes freed per directory.

        Only deletes directories written by this instance and not referenced by the latest
        `keep_loads` versions, so the table stays readable if cleanup is interrupted.
        """
        if keep_loads < 1:
            raise ValueError("at least the current load must be kept")
        retained = map(self._read_commit, self._commit_files(last=keep_loads))
        referenced = {folder for commit in retained for folder in commit.folders}
        bytes_freed = {}
        for folder in [name for name in self._own_folders if name not in referenced]:
            path = join_path(self.root, folder)
            bytes_freed[path] = remove_own_folder(self.spark, path)
            self._own_folders.remove(folder)
            log.info("Removed %s, which held %d bytes", path, bytes_freed[path])
        return bytes_freed

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        read_schema = StructType([*schema, StructField(_LOAD_ID, StringType())])
        paths = [escape_glob(join_path(self.root, folder)) for folder in folders]
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.root)
            .parquet(*paths)
        )
        return df.to(schema.toNullable())

    def _commit_files(self, load: str | None = None, last: int = 1) -> list[str]:
        label = "*" if load is None else quote(load, safe="")
        return glob_paths(
            self.spark, self.root, f"{_COMMITS_FOLDER}/{'?' * 10}-{label}.json", last
        )

    def _newest(self, load: str | None = None) -> _Commit:
        files = self._commit_files(load)
        return self._read_commit(files[-1]) if files else _Commit(0, [], None)

    def _read_commit(self, file: str) -> _Commit:
        record = json.loads(read_text(self.spark, join_path(self.root, file)))
        return _Commit(
            record["version"], record["folders"], StructType.fromJson(record["schema"])
        )

    def _of_load(self, load: str) -> _Commit:
        commit = self._newest(load)
        if commit.schema is None:
            raise NoInputError(f"{self.root} has no load {load!r}")
        return commit

    def _commit(
        self, base: _Commit, folders: list[str], schema: StructType, load: str
    ) -> None:
        version = base.version + 1
        prefix = f"{_COMMITS_FOLDER}/{version:010d}"
        if glob_paths(self.spark, self.root, f"{prefix}-*.json"):
            raise PublishError(f"another writer changed {self.root} during this load")
        record = {"version": version, "folders": folders, "schema": schema.jsonValue()}
        path = join_path(self.root, f"{prefix}-{quote(load, safe='')}.json")
        create_text(self.spark, path, json.dumps(record))


def _make_default_writer(rows: DataFrame) -> Callable[[str], StructType]:
    def write(folder: str) -> StructType:
        rows.write.parquet(folder)
        return rows.schema

    return write


def _extract_partition(folder: str) -> str:
    return folder.partition("/")[0]
