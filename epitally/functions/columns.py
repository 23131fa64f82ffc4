"""Helpers for column references."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name or expression to a Column."""
    return F.col(column) if isinstance(column, str) else column
