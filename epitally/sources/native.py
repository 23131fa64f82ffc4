"""Read schema-compatible files into a common schema with Spark's native Parquet reader."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from epitally.session import scoped_settings, get_task_slots
from epitally.sources.files import StoredFile
from epitally.sources.layouts import UNTYPED, CommonLayout, FileColumn
from epitally.storage.filesystem import escape_glob, join_path

# One (position in the common schema, source name, read type) tuple per column to read.
ReadSpec = tuple[tuple[int, str, DataType], ...]


def build_read_spec(
    columns: Sequence[FileColumn], layout: CommonLayout
) -> ReadSpec | None:
    """Return the read spec for a file's columns in `layout`, or None if not natively readable.

    The spec ignores column order and unselected columns and normalizes integer widths, so a few
    scans can cover many file schemas.
    """
    name_counts = Counter(column.name.lower() for column in columns)
    selected_columns = [
        column
        for column in columns
        if column in layout.positions and column.kind != UNTYPED
    ]
    if not all(
        column.native and name_counts[column.name.lower()] == 1
        for column in selected_columns
    ):
        return None

    def build_column_spec(column: FileColumn) -> tuple[int, str, DataType]:
        position = layout.positions[column]
        source_type = column.data_type()
        needs_widening = (
            isinstance(source_type, IntegralType)
            and source_type != layout.schema[position].dataType
        )
        return position, column.name, LongType() if needs_widening else source_type

    return tuple(sorted(map(build_column_spec, selected_columns)))


def is_readable_name(name: str) -> bool:
    """Return whether a file name is valid in Hadoop and not treated as hidden by Spark."""
    return not re.search(r"^[_.]|:", name)


def read_with_spec(
    spark: SparkSession,
    folder: str,
    files: Sequence[StoredFile],
    read_spec: ReadSpec,
    schema: StructType,
    name_as: str | None = None,
) -> DataFrame:
    """Read files that share `read_spec` and cast them to `schema`, preserving filter pushdown."""
    read_schema = StructType(
        [StructField(name, data_type) for _, name, data_type in read_spec]
    )
    paths = (escape_glob(join_path(folder, file.name)) for file in files)
    # Cap listing parallelism, or Spark launches one task per path just to get the file size.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_task_slots(spark)
        )
    }
    with scoped_settings(spark, listing_settings):
        df = spark.read.schema(read_schema).parquet(*paths)

    source_fields = {position: read_schema[name] for position, name, _ in read_spec}
    columns = [
        _cast_column(source_fields.get(position), field)
        for position, field in enumerate(schema)
    ]
    if name_as:
        columns.insert(0, file_name(df).alias(name_as))
    return df.select(columns)


def file_name(df: DataFrame) -> Column:
    """Return a column with the URL-decoded source file name of each row in `df`."""
    encoded_name = df.metadataColumn("_metadata")["file_name"]
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def _cast_column(source: StructField | None, target: StructField) -> Column:
    if source is None:
        return F.lit(None).cast(target.dataType).alias(target.name)
    column = F.col("`" + source.name.replace("`", "``") + "`")
    if source.dataType == target.dataType:
        return column.alias(target.name)
    if (source.dataType, target.dataType) == (LongType(), StringType()):
        # Only the month column is cast from integer to string, and 0 means unknown.
        column = F.nullifzero(column)
    return column.cast(target.dataType).alias(target.name)
