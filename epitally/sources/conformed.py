"""Read Parquet files into a common schema with Arrow.

Covers cases that Spark's reader does not support: reading the first rows of each file, types that
Spark lacks, and column names that differ only in case.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from epitally.session import Batches, map_batches
from epitally.sources.files import (
    FileSet,
    ReadRange,
    open_parquet,
    get_split_row_groups,
)
from epitally.sources.layouts import CommonLayout

_BATCH_ROWS = 16_384


class InFilter(NamedTuple):
    """An IN predicate: a string column must exactly match one of the given values."""

    column: str
    values: Collection[str]


def read_conformed(
    file_set: FileSet, layout: CommonLayout, filename_col: str | None = None
) -> DataFrame:
    """Read the files into the schema of `layout`, prepending the file name if `filename_col` is set.

    Every file must contain all columns in `layout.positions`. Other columns are not read.
    """
    target_schema = to_arrow_schema(layout.schema)

    def read_split(parquet: pq.ParquetFile, split: dict) -> Batches:
        row_groups = get_split_row_groups(parquet, split["piece"], split["n_pieces"])
        return _iter_conformed_batches(parquet, row_groups, layout, target_schema)

    metadata_cols = {filename_col: F.col("name")} if filename_col else {}
    splits_df = file_set.pieces().withColumns(metadata_cols)
    return _map_files(
        splits_df, file_set.read_range, read_split, layout.schema, list(metadata_cols)
    )


def read_first_rows(
    file_set: FileSet,
    layout: CommonLayout,
    n_rows: int,
    metadata_cols: Sequence[str] = (),
) -> DataFrame:
    """Like `read_conformed`, but read the first `n_rows` of each file and add a 1-based `row_no`."""
    target_schema = to_arrow_schema(layout.schema)

    def read_head(parquet: pq.ParquetFile, _: dict) -> Batches:
        rows_read = 0
        for batch in _iter_conformed_batches(
            parquet, get_split_row_groups(parquet, 0, 1), layout, target_schema
        ):
            batch = batch.slice(0, n_rows - rows_read)
            row_numbers = pa.array(
                range(rows_read + 1, rows_read + 1 + batch.num_rows), pa.int32()
            )
            yield batch.add_column(0, "row_no", row_numbers)
            rows_read += batch.num_rows
            if rows_read == n_rows:
                return

    schema = StructType([StructField("row_no", IntegerType()), *layout.schema])
    head_df = _map_files(
        file_set.files, file_set.read_range, read_head, schema, metadata_cols
    )
    return head_df.to(
        StructType([schema[0], *head_df.schema[: len(metadata_cols)], *layout.schema])
    )


def _map_files(
    files_df: DataFrame,
    read_range: ReadRange,
    read_file: Callable[[pq.ParquetFile, dict], Batches],
    row_schema: StructType,
    metadata_cols: Sequence[str],
) -> DataFrame:
    schema = StructType(
        [*(files_df.schema[name] for name in metadata_cols), *row_schema]
    )
    column_names = schema.names

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for index, file in enumerate(batch.to_pylist()):
                parquet = open_parquet(read_range, file["name"], file["n_bytes"])
                for rows in read_file(parquet, file):
                    metadata = [
                        pa.repeat(batch[name][index], rows.num_rows)
                        for name in metadata_cols
                    ]
                    yield pa.record_batch(metadata + rows.columns, column_names)

    return map_batches(
        files_df, lambda batches: _coalesce_batches(read_partition(batches)), schema
    )


def _iter_conformed_batches(
    parquet: pq.ParquetFile,
    row_groups: list[int],
    layout: CommonLayout,
    target_schema: pa.Schema,
) -> Batches:
    if not row_groups:
        return
    source_names = {
        position: column.name for column, position in layout.positions.items()
    }
    projection = list(source_names.values())
    for batch in parquet.iter_batches(
        _BATCH_ROWS, row_groups, projection, use_threads=False
    ):
        columns = [
            (
                _cast_array(batch[source_names[position]], field.type)
                if position in source_names
                else pa.nulls(batch.num_rows, field.type)
            )
            for position, field in enumerate(target_schema)
        ]
        yield pa.record_batch(columns, schema=target_schema)


def _cast_array(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    if values.type == target_type:
        return values
    if pa.types.is_integer(values.type) and pa.types.is_string(target_type):
        # Only the month column is cast from integer to string, and month 0 means unknown.
        values = pc.if_else(pc.equal(values, 0), None, values)
    # Spark timestamps have microsecond precision, so anything finer is truncated.
    return pc.cast(
        values, options=pc.CastOptions(target_type, allow_time_truncate=True)
    )


def _coalesce_batches(batches: Batches) -> Batches:
    """Concatenate small batches to reduce the per-batch overhead of passing them to Spark."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += batch.num_rows
        if n_rows >= _BATCH_ROWS // 4:
            yield pa.concat_batches(pending) if len(pending) > 1 else batch
            pending, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(pending)
