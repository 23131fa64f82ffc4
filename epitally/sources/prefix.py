"""Read all Parquet files directly under a prefix as a single table.

Files are always inspected on the executors, even when there are only a few. Spark's native reader
then runs one scan per group of files with compatible schemas.
"""

import json
import logging
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.errors import MissingColumnsError, NoInputError, UnusableFileError
from epitally.operators.cleaning import require_columns
from epitally.operators.filters import filter_in
from epitally.sources import native
from epitally.sources.conformed import InFilter, read_conformed
from epitally.sources.files import FileSet, FileListing, StoredFile, list_parquet_files
from epitally.sources.inventory import inspect_files
from epitally.sources.layouts import (
    CommonLayout,
    FileColumn,
    get_compatible_kinds,
    build_common_layout,
    build_source_layout,
)
from epitally.storage.published import PublishedTable

log = logging.getLogger(__name__)

_UNREADABLE = "is unreadable"
_LACKS = "lacks the required columns"
_UNFIT = "has an unfit type in"


@dataclass(frozen=True)
class FileRules:
    """File validation rules and error handling options for a scan.

    declared: target schema for files whose schemas differ.
    required: columns that every file must have, matched by exact name.
    extras: whether to keep columns that are not in the declared schema.
    keep_clashes: whether to accept a file that stores a declared column with an incompatible type.
        That column is then read as an extra column.
    strict: whether an invalid file fails the scan instead of being skipped. Files that all share
        one schema pass a strict scan regardless of their types, since no cast is needed.
    verify: whether to decode all files up front to detect corruption not visible in the footer.
        Non-strict scans always do this, so that a corrupt file contributes no rows.
    counts: declared integer columns to sum while decoding. A file may also store them as floats
        or decimals, provided that all values are whole numbers.
    """

    declared: StructType = field(default_factory=StructType)
    required: Sequence[str] = ()
    extras: bool = True
    keep_clashes: bool = False
    strict: bool = True
    verify: bool = False
    counts: Sequence[str] = ()


@dataclass(frozen=True)
class Inventory:
    """The results of validating a set of files against `FileRules`.

    Like Spark's file index, `findings` holds one small row per file: its `n_rows`, its `layout`
    (a key into `layouts`), any type conflict (`clash`) and any validation error (`problem`).
    """

    rules: FileRules
    file_set: FileSet
    findings: pa.Table
    layouts: dict[int, list[FileColumn]]

    @property
    def n_set_aside(self) -> int:
        """The number of files skipped as invalid."""
        return len(self.findings) - self.n_usable

    @property
    def n_usable(self) -> int:
        """The number of valid files."""
        return self.findings["problem"].null_count

    @property
    def n_rows(self) -> int:
        """The total row count of the valid files."""
        return self._total("n_rows")

    @property
    def sums(self) -> dict[str, int]:
        """The sum of each `rules.counts` column over valid files where it holds whole numbers."""
        return {name: self._total(f"sum_{name}") for name in self.rules.counts}

    @property
    def usable(self) -> DataFrame:
        """The valid files, with their row counts in `n_rows`."""
        return self._frame(self._usable(), "n_rows")

    @property
    def set_aside(self) -> DataFrame:
        """The invalid files, with their validation errors in `problem`."""
        return self._frame(
            self.findings.filter(pc.field("problem").is_valid()), "problem"
        )

    @property
    def kept_apart(self) -> DataFrame | None:
        """The valid files with a type conflict (`clash`) routed to an extra column, or None."""
        conflicts = self._usable().filter(pc.field("clash").is_valid())
        return self._frame(conflicts, "clash") if len(conflicts) else None

    @property
    def columns(self) -> list[FileColumn]:
        """The distinct columns of the valid files, by descending frequency, then by position."""
        file_counts = Counter()
        positions = defaultdict(list)
        for key, count in Counter(self._usable()["layout"].to_pylist()).items():
            for position, column in enumerate(self.layouts[key]):
                file_counts[column] += count
                positions[column].append(position)
        return sorted(
            file_counts,
            key=lambda column: (-file_counts[column], min(positions[column]), column),
        )

    def lacking(self, column_names: Sequence[str]) -> dict[str, list[str]]:
        """Map each valid file that is missing any of `column_names` to its missing columns."""
        missing = {
            key: _find_missing_columns(columns, column_names)
            for key, columns in self.layouts.items()
        }
        return {
            name: missing[key] for name, _, key in self._usable_files() if missing[key]
        }

    def layout(self, reserved_names: Sequence[str] = ()) -> CommonLayout:
        """Build the common layout of the valid files, avoiding collisions with `reserved_names`."""
        return build_common_layout(
            self.columns, self.rules.declared, self.rules.extras, reserved_names
        )

    def read(
        self,
        row_filter: InFilter | None = None,
        name_as: str | None = None,
        layout: CommonLayout | None = None,
    ) -> DataFrame:
        """Read the valid files and apply `row_filter`. `name_as` adds a leading file name column.

        Falls back to Arrow only for files that Spark's native reader does not support.
        """
        spark = self.file_set.files.sparkSession
        folder = self.file_set.folder
        layout = layout or self.layout([name_as] if name_as else [])
        read_specs = {
            key: native.build_read_spec(columns, layout)
            for key, columns in self.layouts.items()
        }
        native_groups = defaultdict(list)
        arrow_groups = defaultdict(list)
        for name, n_bytes, key in self._usable_files():
            is_native = read_specs[key] is not None and native.is_readable_name(name)
            (native_groups[read_specs[key]] if is_native else arrow_groups[key]).append(
                StoredFile(name, n_bytes)
            )

        def read_with_arrow(
            files: list[StoredFile], columns: Sequence[FileColumn]
        ) -> DataFrame:
            file_set = FileListing(files, self.file_set.read_range).file_set(spark)
            return read_conformed(file_set, layout.only(columns), name_as)

        dfs = [
            native.read_with_spec(
                spark, folder, files, read_spec, layout.schema, name_as
            )
            for read_spec, files in native_groups.items()
        ]
        dfs += [
            read_with_arrow(files, self.layouts[key])
            for key, files in arrow_groups.items()
        ]
        return _apply_filter(
            reduce(DataFrame.union, dfs or [read_with_arrow([], [])]), row_filter
        )

    def layout_of(self, file_name: str | None) -> CommonLayout:
        """Return the common layout with one valid file's column positions (none if not found)."""
        layout_keys = (
            key for name, _, key in self._usable_files() if name == file_name
        )
        return self.layout().only(self.layouts.get(next(layout_keys, None), ()))

    def _usable_files(self) -> Iterator[tuple[str, int, int]]:
        return zip(
            *self._usable().select(["name", "n_bytes", "layout"]).to_pydict().values()
        )

    def _usable(self) -> pa.Table:
        return self.findings.filter(pc.field("problem").is_null())

    def _total(self, column: str) -> int:
        return int(pc.sum(self._usable()[column], min_count=0).as_py())

    def _frame(self, findings: pa.Table, column: str) -> DataFrame:
        files_df = self.file_set.files
        projected = findings.select([*files_df.columns, column])
        return files_df.sparkSession.createDataFrame(
            projected if len(projected) else projected.schema.empty_table()
        )


@dataclass(frozen=True)
class Scan:
    """The result of scanning a prefix: its `rows` and the row count before filtering.

    `inventory` is None for a published table, which already has a single schema.
    """

    rows: DataFrame
    n_rows: int
    inventory: Inventory | None = None


def scan_prefix(
    spark: SparkSession,
    prefix: str,
    rules: FileRules = FileRules(),
    row_filter: InFilter | None = None,
    allow_empty: bool = False,
) -> Scan:
    """Read the Parquet files directly under `prefix`, or the one file or published table it names.

    A strict scan of files that share one schema keeps that schema. Any other scan of files gives
    the declared columns and types. If no file matches the scan fails, unless `allow_empty` is set.
    """
    listing = list_parquet_files(spark, prefix)
    table = PublishedTable(spark, prefix)
    if not listing.entries and table.exists():
        df = table.read()
        require_columns(df.columns, rules.required, prefix)
        return Scan(_apply_filter(df, row_filter), df.count())
    if not (listing.entries or allow_empty):
        raise NoInputError(f"there is no Parquet file directly under {prefix}")

    inventory = build_inventory(listing.file_set(spark), rules)
    preserve_schema = rules.strict and _schemas_match(inventory.layouts)
    layout = (
        build_source_layout(inventory.columns, rules.declared)
        if preserve_schema
        else None
    )
    return Scan(inventory.read(row_filter, layout=layout), inventory.n_rows, inventory)


def inventory_prefix(spark: SparkSession, prefix: str, rules: FileRules) -> Inventory:
    """Build an inventory of the Parquet files directly under `prefix`."""
    return build_inventory(list_parquet_files(spark, prefix).file_set(spark), rules)


def build_inventory(file_set: FileSet, rules: FileRules) -> Inventory:
    """Validate each file against `rules`. In non-strict mode, files are validated independently."""
    findings, layouts = _inspect(file_set, rules)
    missing_errors = {
        key: _listed(_LACKS, _find_missing_columns(cols, rules.required))
        for key, cols in layouts.items()
    }
    type_conflicts = {
        key: _listed(_UNFIT, _find_incompatible_columns(cols, rules.declared))
        for key, cols in layouts.items()
    }
    allow_conflicts = rules.keep_clashes or (rules.strict and _schemas_match(layouts))

    layout_keys = findings["layout"].to_pylist()
    problems = [
        (
            f"{_UNREADABLE}: {error}"
            if key is None
            else missing_errors[key]
            or (None if allow_conflicts else type_conflicts[key])
        )
        for key, error in zip(layout_keys, findings["error"].to_pylist())
    ]
    invalid_files = [
        pair for pair in zip(findings["name"].to_pylist(), problems) if pair[1]
    ]
    if invalid_files and rules.strict:
        name, problem = min(invalid_files)
        error = MissingColumnsError if problem.startswith(_LACKS) else UnusableFileError
        raise error(f"{len(invalid_files)} files are unusable; {name} {problem}")
    if invalid_files:
        log.warning("Set aside %d of %d files", len(invalid_files), len(findings))

    findings = findings.append_column("problem", pa.array(problems, pa.string()))
    findings = findings.append_column(
        "clash", pa.array(map(type_conflicts.get, layout_keys), pa.string())
    )
    return Inventory(rules, file_set, findings, layouts)


def _inspect(
    file_set: FileSet, rules: FileRules
) -> tuple[pa.Table, dict[int, list[FileColumn]]]:
    """Return per-file inspection results with a schema hash, and the columns for each hash."""
    inspection_df = inspect_files(
        file_set, rules.verify or not rules.strict, rules.counts
    )
    is_readable = F.col("error").isNull()
    observation = Observation()
    hashed_df = inspection_df.withColumn(
        "layout", F.when(is_readable, F.xxhash64("columns"))
    )
    layouts_json = F.to_json(
        F.collect_set(F.when(is_readable, F.struct("layout", "columns")))
    )
    findings = (
        hashed_df.observe(observation, layouts_json.alias("layouts"))
        .drop("columns")
        .toArrow()
    )
    layout_entries = json.loads(observation.get["layouts"]) if len(findings) else []
    return findings, {
        entry["layout"]: [FileColumn(**c) for c in entry["columns"]]
        for entry in layout_entries
    }


def _schemas_match(layouts: dict[int, list[FileColumn]]) -> bool:
    """Return whether all files have the same columns, with no case-insensitive name collisions."""
    schemas = set(map(frozenset, layouts.values()))
    names = [column.name.lower() for columns in schemas for column in columns]
    return len(schemas) == 1 and len(set(names)) == len(names)


def _find_missing_columns(
    columns: Sequence[FileColumn], required_names: Sequence[str]
) -> list[str]:
    existing_names = {column.name for column in columns}
    return [name for name in required_names if name not in existing_names]


def _find_incompatible_columns(
    columns: Sequence[FileColumn], declared_schema: StructType
) -> list[str]:
    declared_columns = (
        column for column in columns if column.name in declared_schema.names
    )
    return [
        column.name
        for column in declared_columns
        if column.kind not in get_compatible_kinds(declared_schema[column.name])
    ]


def _listed(message: str, column_names: Sequence[str]) -> str | None:
    return f"{message}: {', '.join(column_names)}" if column_names else None


def _apply_filter(df: DataFrame, row_filter: InFilter | None) -> DataFrame:
    return filter_in(df, *row_filter) if row_filter else df
