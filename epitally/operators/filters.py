"""Exact-match filters.

Predicates use the raw stored column, never a cleaned expression, so that Spark can push them down
to the Parquet scan. Apply these filters before cleaning.
"""

from collections.abc import Collection, Mapping, Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from epitally.functions.defaults import column_or_default
from epitally.operators.spans import Span, compute_value_spans

# Maximum number of ranges that a column's spans are merged into.
_MAX_RANGES = 64


def filter_in(df: DataFrame, column: str, values: Collection) -> DataFrame:
    """Keep rows where `column` exactly matches one of `values`.

    Nulls never match, and strings only match strings. A missing column yields an empty result
    instead of an error.
    """
    if column in df.columns:
        is_string = isinstance(df.schema[column].dataType, StringType)
        values = [value for value in values if isinstance(value, str) == is_string]
    return df.filter(column_or_default(df, column, None).isin(list(values)))


def filter_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where `column` equals `value`, using the matching rules of `filter_in`."""
    return filter_in(df, column, [value])


def filter_non_empty(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of `columns` is null or an empty string."""
    for column in columns:
        is_string = isinstance(df.schema[column].dataType, StringType)
        df = df.filter(F.col(column) != "" if is_string else F.col(column).isNotNull())
    return df


def split_by_value(
    df: DataFrame, column: str, tags: Mapping[str, object]
) -> dict[str, DataFrame]:
    """Return one DataFrame per tag, containing the rows where `column` equals the tag's value."""
    return {tag: filter_equal(df, column, value) for tag, value in tags.items()}


def filter_by_key_ranges(
    df: DataFrame, other: DataFrame, column: str, spans: Sequence[Span] | None = None
) -> DataFrame:
    """Keep rows whose integer `column` falls in one of a few ranges covering its values in `other`.

    Before a join with `other`, this lets the scan skip files and pages that cannot match. The
    ranges exclude the widest gaps, so an outlier only adds a narrow range around itself.
    Pass `spans` from `compute_value_spans`, if already available, to avoid rescanning `other`.
    """
    spans = compute_value_spans(other, column) if spans is None else spans
    if not spans:
        return df.filter(F.lit(False))
    gaps = (
        (prev_span.greatest, next_span.least)
        for prev_span, next_span in pairwise(spans)
    )
    widest_gaps = nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    value = F.col(column)
    min_key = spans[0].least
    max_key = spans[-1].greatest
    return df.filter(
        value.between(min_key, max_key) & _is_outside_gaps(value, sorted(widest_gaps))
    )


def _is_outside_gaps(value: Column, gaps: Sequence[tuple[int, int]]) -> Column:
    """Build a predicate that is true when `value` is outside all the sorted open intervals `gaps`.

    The predicate is structured as a binary search, so each row needs only a few comparisons.
    """
    if not gaps:
        return F.lit(True)
    mid = len(gaps) // 2
    below = (value <= gaps[mid][0]) & _is_outside_gaps(value, gaps[:mid])
    above = (value >= gaps[mid][1]) & _is_outside_gaps(value, gaps[mid + 1 :])
    return below | above
