"""Parquet column metadata and schema merging for files with different schemas.

A writer that infers types per batch causes schema drift between files: counts vary in integer
width, the month is either a string or an integer, and all-null columns get the null type.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INTEGER = "integer"
TEXT = "text"
UNTYPED = "untyped"
OTHER = "other"

_PRIMITIVE_TYPES = {
    pa.bool_(): BooleanType(),
    pa.int8(): ByteType(),
    pa.int16(): ShortType(),
    pa.int32(): IntegerType(),
    pa.int64(): LongType(),
    pa.float32(): FloatType(),
    pa.float64(): DoubleType(),
    pa.date32(): DateType(),
    pa.date64(): DateType(),
    pa.string(): StringType(),
    pa.large_string(): StringType(),
    pa.string_view(): StringType(),
    pa.binary(): BinaryType(),
    pa.large_binary(): BinaryType(),
    pa.binary_view(): BinaryType(),
}


class FileColumn(NamedTuple):
    """Metadata for a column as stored in a single file.

    `type` is the Spark data type serialized as JSON, and `kind` is its type family. `native`
    indicates whether Spark's native Parquet reader can read the column as this type.
    """

    name: str
    kind: str
    type: str
    native: bool

    def data_type(self) -> DataType:
        """Deserialize `type` into a Spark data type."""
        field = {
            "name": self.name,
            "type": json.loads(self.type),
            "nullable": True,
            "metadata": {},
        }
        return StructField.fromJson(field).dataType


FILE_COLUMN_TYPE = StructType(
    [
        StructField("name", StringType()),
        StructField("kind", StringType()),
        StructField("type", StringType()),
        StructField("native", BooleanType()),
    ]
)


@dataclass(frozen=True)
class CommonLayout:
    """A target schema and a mapping from each file column to its position in that schema."""

    schema: StructType
    positions: dict[FileColumn, int]

    def only(self, columns: Iterable[FileColumn]) -> "CommonLayout":
        """Return a layout with the same schema and `positions` restricted to `columns`."""
        mapped_columns = (column for column in columns if column in self.positions)
        return CommonLayout(
            self.schema, {column: self.positions[column] for column in mapped_columns}
        )


def get_file_columns(parquet_file: pq.ParquetFile) -> list[FileColumn]:
    """Return the column metadata of an open Parquet file."""
    # Legacy INT96 timestamps represent instants even though they carry no time zone.
    int96_columns = {
        c.path.split(".")[0] for c in parquet_file.schema if c.physical_type == "INT96"
    }
    row_group = (
        parquet_file.metadata.row_group(0) if parquet_file.num_row_groups else None
    )
    codecs = (
        {row_group.column(i).compression for i in range(row_group.num_columns)}
        if row_group
        else set()
    )
    columns = []
    for field in parquet_file.schema_arrow:
        data_type, is_native = _to_spark_type(field.type, field.name in int96_columns)
        kind = (
            OTHER
            if data_type == StringType() and not is_native
            else get_type_kind(data_type)
        )
        columns.append(
            FileColumn(
                field.name, kind, data_type.json(), is_native and "BROTLI" not in codecs
            )
        )
    return columns


def get_type_kind(data_type: DataType) -> str:
    """Return the type family, which groups equivalent types regardless of width."""
    if isinstance(data_type, IntegralType):
        return INTEGER
    return {StringType: TEXT, NullType: UNTYPED}.get(
        type(data_type), data_type.simpleString()
    )


def get_compatible_kinds(declared_field: StructField) -> list[str]:
    """Return the type families that can be read as `declared_field`."""
    kinds = [get_type_kind(declared_field.dataType), UNTYPED]
    return [*kinds, INTEGER] if declared_field.name == "month" else kinds


def build_source_layout(
    columns: Sequence[FileColumn], declared_schema: StructType
) -> CommonLayout:
    """Preserve the files' shared schema, using declared types for null-typed columns if any."""
    fields = [
        (
            declared_schema[column.name]
            if column.kind == UNTYPED and column.name in declared_schema.names
            else StructField(column.name, column.data_type())
        )
        for column in columns
    ]
    return CommonLayout(StructType(fields), dict(zip(columns, count())))


def build_common_layout(
    columns: Iterable[FileColumn],
    declared_schema: StructType,
    include_extras: bool = True,
    reserved_names: Sequence[str] = (),
) -> CommonLayout:
    """Map `columns` onto `declared_schema`, appending unmatched ones if `include_extras` is set.

    Types are widened where possible. If types are incompatible or two names differ only in case,
    the later column becomes a separate field suffixed with `__2`, `__3` and so on, so no data is
    lost. Columns that collide with `reserved_names` are suffixed in the same way.
    """
    names = list(declared_schema.names)
    types = [field.dataType for field in declared_schema]
    positions = {}
    for column in columns:
        if (
            column.name in declared_schema.names
            and column.kind in get_compatible_kinds(declared_schema[column.name])
        ):
            positions[column] = declared_schema.names.index(column.name)
            continue
        if not include_extras:
            continue
        source_type = column.data_type()
        for position in range(len(declared_schema), len(names)):
            if (
                names[position] == column.name
                and _find_wider_type(types[position], source_type) is not None
            ):
                types[position] = _find_wider_type(types[position], source_type)
                break
        else:
            position = len(names)
            names.append(column.name)
            types.append(source_type)
        positions[column] = position
    fields = map(
        StructField,
        _disambiguate_names([*reserved_names, *names])[len(reserved_names) :],
        types,
    )
    return CommonLayout(StructType(list(fields)), positions)


def _to_spark_type(arrow_type: pa.DataType, is_int96: bool) -> tuple[DataType, bool]:
    """Return the Spark type for an Arrow type and whether the native reader infers that type."""
    if arrow_type in _PRIMITIVE_TYPES:
        return _PRIMITIVE_TYPES[arrow_type], True
    if pa.types.is_dictionary(arrow_type):
        return _to_spark_type(arrow_type.value_type, is_int96)
    if isinstance(arrow_type, pa.BaseExtensionType):
        return _to_spark_type(arrow_type.storage_type, is_int96)[0], False
    if pa.types.is_nested(arrow_type):
        return _to_nested_spark_type(arrow_type, is_int96)
    if pa.types.is_timestamp(arrow_type):
        data_type = TimestampType() if arrow_type.tz or is_int96 else TimestampNTZType()
        return data_type, arrow_type.unit != "ns"
    if pa.types.is_decimal(arrow_type) and arrow_type.precision <= 38:
        return DecimalType(arrow_type.precision, arrow_type.scale), True
    if pa.types.is_fixed_size_binary(arrow_type):
        return BinaryType(), True
    if pa.types.is_unsigned_integer(arrow_type):
        return LongType(), False
    if pa.types.is_null(arrow_type):
        return NullType(), False
    # Fall back to strings for types with no Spark equivalent, such as time of day.
    return StringType(), False


def _to_nested_spark_type(
    arrow_type: pa.DataType, is_int96: bool
) -> tuple[DataType, bool]:
    children = [arrow_type.field(index) for index in range(arrow_type.num_fields)]
    types, native_flags = zip(
        *(_to_spark_type(child.type, is_int96) for child in children)
    )
    if pa.types.is_struct(arrow_type):
        data_type = StructType(
            [StructField(c.name, t) for c, t in zip(children, types)]
        )
    elif pa.types.is_map(arrow_type):
        data_type = MapType(*(field.dataType for field in types[0]))
    else:
        data_type = ArrayType(types[0])
    return data_type, all(native_flags)


def _find_wider_type(a: DataType, b: DataType) -> DataType | None:
    """Return a type that both types widen to losslessly, or None if there is none."""
    match a, b:
        case _ if a == b:
            return a
        case (NullType(), other) | (other, NullType()):
            return other
        case IntegralType(), IntegralType():
            return LongType()
        case FloatType() | DoubleType(), FloatType() | DoubleType():
            return DoubleType()
        case DecimalType(), DecimalType():
            scale = max(a.scale, b.scale)
            precision = scale + max(a.precision - a.scale, b.precision - b.scale)
            return DecimalType(precision, scale) if precision <= 38 else None
        case ArrayType(), ArrayType():
            element_type = _find_wider_type(a.elementType, b.elementType)
            return None if element_type is None else ArrayType(element_type)
        case StructType(), StructType() if a.names == b.names:
            types = [_find_wider_type(x.dataType, y.dataType) for x, y in zip(a, b)]
            return (
                None
                if None in types
                else StructType(list(map(StructField, a.names, types)))
            )
    return None


def _disambiguate_names(names: list[str]) -> list[str]:
    """Add numeric suffixes to names that collide under Spark's case-insensitive resolution."""
    seen, unique_names = set(), []
    for name in names:
        candidates = (
            name if suffix == 1 else f"{name}__{suffix}" for suffix in count(1)
        )
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names
