"""Grouped aggregations. All use map-side partial aggregation, so hot keys add no extra cost."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnLike
from epitally.functions.defaults import zero_if_null
from epitally.functions.measures import checked_sum


def group_sum(
    df: DataFrame, keys: Sequence[ColumnLike], measures: Sequence[str]
) -> DataFrame:
    """Group by `keys` and sum each measure as `sum_<measure>`. Null keys form their own group."""
    sums = [
        zero_if_null(checked_sum(name, name)).alias(f"sum_{name}") for name in measures
    ]
    return df.groupBy(*keys).agg(*sums)


def pivot_sums(
    df: DataFrame,
    keys: Sequence[ColumnLike],
    entity_col: str,
    tags: Mapping[str, object],
    measures: Mapping[str, str],
    *,
    paired_only: bool = True,
) -> DataFrame:
    """Pivot the sums of several entities into columns, returning one row per key.

    `tags` maps a tag to a value of `entity_col`, and `measures` maps a column to a label; each sum
    is named `<tag>_<label>`. An entity's sums are null if and only if it has no rows for the key,
    and `paired_only` drops those keys.

    Equivalent to a null-safe join of the per-entity totals, but needs only one scan and one shuffle
    regardless of the number of entities. Also supports streaming DataFrames.
    """
    sums = {
        f"{tag}_{label}": checked_sum(
            F.when(F.col(entity_col) == value, zero_if_null(name)), name
        )
        for tag, value in tags.items()
        for name, label in measures.items()
    }
    pivoted = df.groupBy(*keys).agg(
        *(value.alias(name) for name, value in sums.items())
    )
    if not paired_only:
        return pivoted
    return pivoted.filter(
        reduce(operator.and_, (F.col(name).isNotNull() for name in sums))
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` values. Nulls sort lowest.

    `count_as` names an optional column holding the key's original row count. Unlike a ranking
    window, this shuffles at most one row per key per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    count_cols = [count_as] if count_as else []
    grouped = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest"),
        *(F.count("*").alias(name) for name in count_cols),
    )
    return grouped.select(*keys, "_latest.*", *count_cols).select(
        *df.columns, *count_cols
    )
