"""Join and cogroup operators with null-safe key matching."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame with at most `max_rows` rows. Triggers a count."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def key_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each row to a `key` struct and a `value` struct containing the whole row."""
    return df.select(F.struct(*keys).alias("key"), F.struct("*").alias("value"))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join without duplicating the key columns. Supports self-joins."""

    def pack_keys(df: DataFrame) -> DataFrame:
        # Struct equality is null-safe per field, and a struct still works as a plain hash join key.
        return df.withColumn("_key", F.struct(*keys)).drop(*keys)

    return (
        pack_keys(left)
        .join(pack_keys(right), "_key", how)
        .select("_key.*", "*")
        .drop("_key")
    )


def cogroup(dfs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Apply `cogroup_by_value` to separate DataFrames with the same columns, keyed by tag."""
    tagged = (df.withColumn("_tag", F.lit(tag)) for tag, df in dfs.items())
    tags = {tag: tag for tag in dfs}
    return cogroup_by_value(reduce(DataFrame.unionByName, tagged), keys, "_tag", tags)


def cogroup_by_value(
    df: DataFrame, keys: Sequence[str], column: str, tags: Mapping[str, object]
) -> DataFrame:
    """Group by `keys`, collecting an array per tag of the rows where `column` has the tag's value.

    Each array holds structs of the remaining columns, sorted with nulls first, and is empty if no
    rows match. It must fit in one row, so aggregate to a bounded number of rows per key first.
    """
    row_struct = F.struct(*(name for name in df.columns if name not in (*keys, column)))
    array_cols = [
        F.sort_array(F.collect_list(F.when(F.col(column) == value, row_struct))).alias(
            tag
        )
        for tag, value in tags.items()
    ]
    return df.groupBy(*keys).agg(*array_cols)
