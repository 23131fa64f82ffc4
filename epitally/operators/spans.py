"""Value histograms of integer columns, computed once and reused by downstream steps."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.operators.partitions import get_rows_per_task

# Approximate ratio of a span's distance from the origin to its width. This yields at most about
# 30,000 spans for a billion consecutive ids, and fewer than 100,000 for any column.
_RESOLUTION = 1024
# Inputs this small are not worth splitting across tasks and files.
_SMALL_INPUT_ROWS = 100_000


class Span(NamedTuple):
    """A histogram bucket: observed minimum (`least`), maximum (`greatest`) and row count."""

    least: int
    greatest: int
    n_rows: int

    def without_repeats(self) -> "Span":
        """Return a copy with `n_rows` capped at the maximum possible after deduplication."""
        return self._replace(n_rows=min(self.n_rows, self.greatest - self.least + 1))


def compute_value_spans(df: DataFrame, column: str) -> list[Span]:
    """Return sorted, disjoint spans that cover all non-null values of `column`.

    Spans widen with their distance from the first value, so no separate min/max pass is needed.
    """
    value = F.col(column)
    values = df.select(value).filter(value.isNotNull())
    origin = values.first()
    if origin is None:
        return []
    distance = value.cast("double") - origin[column]
    bucket = (F.signum(distance) * F.log1p(F.abs(distance)) * _RESOLUTION).cast("int")
    bucket_stats = (
        values.groupBy(bucket).agg(F.min(value), F.max(value), F.count("*")).collect()
    )
    return sorted(Span(*row[1:]) for row in bucket_stats)


def partition_by_range(
    df: DataFrame, keys: Sequence[str], spans: Sequence[Span] | None = None
) -> DataFrame:
    """Range-partition `df` by `keys`.

    Spark samples rows to find balanced ranges, which runs the last stage of `df` twice. Passing the
    first key's `spans` avoids sampling, unless a span exceeds the target partition size.
    """
    if not spans:
        return df.repartitionByRange(*keys)
    spark = df.sparkSession
    row_counts = [span.n_rows for span in spans]
    target_rows = max(
        _SMALL_INPUT_ROWS,
        sum(row_counts) / int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    if max(row_counts) > target_rows:
        return df.repartitionByRange(*keys)
    lower_bounds = _compute_range_lower_bounds(
        spans, min(target_rows, get_rows_per_task(spark))
    )
    return df.repartitionById(
        len(lower_bounds), _find_range_index(F.col(keys[0]), lower_bounds)
    )


def _compute_range_lower_bounds(spans: Sequence[Span], max_rows: float) -> list[int]:
    """Greedily pack spans into ranges with capacity `max_rows` and return their lower bounds."""
    lower_bounds, remaining_capacity = [], 0
    for span in spans:
        if span.n_rows > remaining_capacity:
            lower_bounds.append(span.least)
            remaining_capacity = max_rows
        remaining_capacity -= span.n_rows
    return lower_bounds


def _find_range_index(
    value: Column, lower_bounds: Sequence[int], offset: int = 0
) -> Column:
    """Build a binary search expression for the range index of `value`. Nulls get the first range."""
    if len(lower_bounds) == 1:
        return F.lit(offset)
    mid = len(lower_bounds) // 2
    left_index = _find_range_index(value, lower_bounds[:mid], offset)
    right_index = _find_range_index(value, lower_bounds[mid:], offset + mid)
    return F.when(value >= lower_bounds[mid], right_index).otherwise(left_index)
