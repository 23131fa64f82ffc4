"""Defaults for missing values and columns in source data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from epitally.functions.columns import ColumnLike, as_column


def zero_if_null(column: ColumnLike) -> Column:
    """Replace null with 0. Smaller integer types are widened to bigint."""
    return F.coalesce(column, F.lit(0).cast("bigint"))


def null_if_blank(column: ColumnLike, data_type: DataType = StringType()) -> Column:
    """Replace the type's missing-value sentinel (empty string or numeric 0) with null.

    Values are not trimmed or parsed, so a single space and the string '0' are preserved.
    """
    value = as_column(column)
    if isinstance(data_type, StringType):
        return F.when(value != "", value)
    if isinstance(data_type, NumericType):
        return F.when(value != 0, value)
    return value


def column_or_default(df: DataFrame, name: str, default: object) -> Column:
    """Return the column `name` (case-sensitive), or a `default` literal if it is missing.

    Nulls in an existing column are preserved.
    """
    return F.col(name) if name in df.columns else F.lit(default)


def month_as_text(column: ColumnLike, data_type: DataType) -> Column:
    """Cast a month column to string, mapping numeric 0 (unknown) to null."""
    if isinstance(data_type, StringType):
        return as_column(column)
    return null_if_blank(column, data_type).cast("string")
