"""Inspect and validate Parquet files on the executors."""

from collections.abc import Iterable, Sequence
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from epitally.session import Batches, map_batches
from epitally.sources.files import FileSet, open_parquet, get_split_row_groups
from epitally.sources.layouts import (
    FILE_COLUMN_TYPE,
    INTEGER,
    UNTYPED,
    get_file_columns,
)

# Exceptions that Arrow raises for corrupt or unsupported files.
FILE_READ_ERRORS = (OSError, ValueError, NotImplementedError)

_INSPECTION_SCHEMA = StructType(
    [
        StructField("n_rows", LongType()),
        StructField("columns", ArrayType(FILE_COLUMN_TYPE)),
        StructField("error", StringType()),
    ]
)


def inspect_files(
    file_set: FileSet, verify: bool = False, count_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each file with its `n_rows` and `columns`, or an `error` if it is unreadable.

    By default only footers are read. `verify` also decodes every page to detect corrupt data. So
    does passing `count_cols`, each of which adds a `sum_<name>` column. The sum is null unless all
    values are whole numbers, in which case the source column's kind is reported as integer.

    A storage failure fails the task, which Spark then retries, so an outage is never reported as
    a corrupt file.
    """
    read_range = file_set.read_range
    metadata_cols = file_set.files.columns
    decode_pages = verify or count_cols
    sum_cols = {name: f"sum_{name}" for name in count_cols}
    result_schema = StructType(
        [
            *_INSPECTION_SCHEMA,
            *(StructField(name, DecimalType(38)) for name in sum_cols.values()),
        ]
    )
    result_arrow_schema = to_arrow_schema(result_schema)

    def inspect_split(split: dict) -> dict:
        try:
            parquet = open_parquet(read_range, split["name"], split["n_bytes"])
            validate_footer(parquet)
            result = {
                "n_rows": parquet.metadata.num_rows,
                "columns": get_file_columns(parquet),
            }
            if decode_pages:
                row_groups = get_split_row_groups(
                    parquet, split["piece"], split["n_pieces"]
                )
                result.update(
                    zip(sum_cols.values(), _sum_pages(parquet, row_groups, count_cols))
                )
            return result
        except FILE_READ_ERRORS as error:
            return {"error": str(error).strip()}

    def inspect_partition(batches: Batches) -> Batches:
        for batch in batches:
            results = [inspect_split(split) for split in batch.to_pylist()]
            result_batch = pa.RecordBatch.from_pylist(results, result_arrow_schema)
            yield pa.record_batch(
                batch.select(metadata_cols).columns + result_batch.columns,
                metadata_cols + result_arrow_schema.names,
            )

    schema = StructType([*file_set.files.schema, *result_schema])
    if not decode_pages:
        return map_batches(file_set.files, inspect_partition, schema)

    def aggregate_if_no_nulls(name: str, agg_expr: Column) -> Column:
        return F.when(F.count(name) == F.count("*"), agg_expr).alias(name)

    def with_inferred_kind(column: Column) -> Column:
        kind = F.when(column["kind"] == UNTYPED, UNTYPED)
        for name, sum_col in sum_cols.items():
            kind = kind.when(
                (column["name"] == name) & F.col(sum_col).isNotNull(), INTEGER
            )
        return column.withField("kind", kind.otherwise(column["kind"]))

    files_df = (
        map_batches(file_set.pieces(), inspect_partition, schema)
        .groupBy(*metadata_cols)
        .agg(
            *(
                aggregate_if_no_nulls(name, F.first(name))
                for name in ("n_rows", "columns")
            ),
            F.min("error").alias("error"),
            *(aggregate_if_no_nulls(name, F.sum(name)) for name in sum_cols.values()),
        )
    )
    return files_df.withColumn("columns", F.transform("columns", with_inferred_kind))


def missing_columns(required: Sequence[str]) -> Column:
    """On inspected files: those of `required` that a file lacks; null if it is unreadable."""
    return F.array_except(F.lit(list(required)).cast("array<string>"), "columns.name")


def validate_footer(parquet: pq.ParquetFile) -> None:
    """Raise `ValueError` if the footer has duplicate column names or inconsistent row counts."""
    names = parquet.schema_arrow.names
    if len(set(names)) < len(names):
        raise ValueError("two columns have the same name")
    if (
        _get_footer_row_count(parquet, range(parquet.num_row_groups))
        != parquet.metadata.num_rows
    ):
        raise ValueError(
            "the row groups do not add up to the rows that the footer promises"
        )


def iter_validated_batches(parquet: pq.ParquetFile, row_groups: list[int]) -> Batches:
    """Yield decoded batches from the given row groups, raising an error if they are corrupt."""
    n_rows = 0
    for batch in (
        parquet.iter_batches(row_groups=row_groups, use_threads=False)
        if row_groups
        else ()
    ):
        n_rows += batch.num_rows
        for column in batch.columns:
            if column.type == pa.uint64():
                # Raises if a value overflows Spark's LongType.
                column.cast(pa.int64())
        yield batch
    if n_rows != _get_footer_row_count(parquet, row_groups):
        raise ValueError("the pages do not hold the rows that the footer promises")


def _sum_pages(
    parquet: pq.ParquetFile, row_groups: list[int], count_cols: Sequence[str]
) -> list:
    # Prepend an empty batch so that column types are checked even if the file has no rows.
    empty_batch = pa.record_batch(
        {field.name: pa.nulls(0, field.type) for field in parquet.schema_arrow}
    )
    batches = chain([empty_batch], iter_validated_batches(parquet, row_groups))
    batch_sums = [
        [_sum_integer_column(batch, name) for name in count_cols] for batch in batches
    ]
    return [
        None if None in column_sums else sum(column_sums)
        for column_sums in zip(*batch_sums)
    ]


def _sum_integer_column(batch: pa.RecordBatch, name: str) -> int | None:
    """Sum a column of whole numbers. Return 0 if it is missing, or None if it has other values."""
    if name not in batch.schema.names or pa.types.is_null(batch[name].type):
        return 0
    numeric_type_checks = pa.types.is_integer, pa.types.is_floating, pa.types.is_decimal
    if not any(check(batch[name].type) for check in numeric_type_checks):
        return None
    try:
        int_values = batch[name].cast(pa.int64())
    except pa.ArrowInvalid:
        return None
    return int(pc.sum(int_values.cast(pa.decimal128(38)), min_count=0).as_py())


def _get_footer_row_count(parquet: pq.ParquetFile, row_groups: Iterable[int]) -> int:
    return sum(parquet.metadata.row_group(index).num_rows for index in row_groups)
