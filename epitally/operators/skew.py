"""Operators that handle data skew by salting hot keys.

Spark's built-in skew handling is based on byte size, so it misses duplicate rows, which compress
well. It also applies only to certain join patterns.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnLike
from epitally.operators.joins import join_null_safe
from epitally.storage.scratch import materialize, materialize_counted

# Config key for the row count above which a join key is considered hot and gets salted.
HOT_ROWS_SETTING = "spark.epitally.hotKeyRows"
_DEFAULT_HOT_ROWS = 100_000
# Only the most frequent keys are salted; each remaining key has too small a share to need it.
_MAX_HOT_KEYS = 10_000
# Maximum number of salt buckets per key, enough to saturate a large cluster.
_MAX_SALT_BUCKETS = 4096


def join_salted(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    counts: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread their `rows` across tasks.

    A hot key's rows are split into salt buckets, and its few `lookup_df` rows are replicated to
    each bucket. Hot keys are detected by counting `rows`. To skip that pass, provide `counts`, a
    table of keys and their `count`, or an upper bound `n_rows` too low for any key to be hot.
    """
    spark, keys = rows.sparkSession, list(keys)
    threshold = get_hot_key_threshold(spark)
    if n_rows is not None and n_rows <= threshold:
        return rows.join(lookup_df, keys, how)

    counts = rows.groupBy(*keys).count() if counts is None else counts
    n_buckets = F.least(F.ceil(F.col("count") / threshold), F.lit(_MAX_SALT_BUCKETS))
    top_keys = (
        counts.filter(F.col("count") > threshold)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys, n_hot_keys = materialize_counted(
        top_keys.select(*keys, n_buckets.alias("_n_parts")), "hot-keys"
    )
    if not n_hot_keys:
        return rows.join(lookup_df, keys, how)

    def with_bucket_count(df: DataFrame) -> DataFrame:
        return join_null_safe(df, F.broadcast(hot_keys), keys, "left").fillna(
            1, ["_n_parts"]
        )

    # Hashing the partition id as well spreads duplicate rows and is deterministic on task retry.
    row_salt = F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), "_n_parts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_n_parts") - 1))
    salted = with_bucket_count(rows).withColumn("_part", row_salt).drop("_n_parts")
    replicated = (
        with_bucket_count(lookup_df).withColumn("_part", all_salts).drop("_n_parts")
    )
    return salted.join(replicated, [*keys, "_part"], how).drop("_part")


def flag_unmatched_keys(
    df: DataFrame, reference_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` that is true where `key` is null or missing from `reference_df`.

    `df` is joined to its unmatched keys rather than to `reference_df`. There are far fewer of them,
    so Spark can broadcast them and avoid shuffling `df` even when `reference_df` is much too large
    to broadcast.
    """
    known_keys = reference_df.select(key).distinct().withColumn("known", F.lit(True))
    key_counts = df.groupBy(key).count().join(known_keys, key, "left")
    is_hot = F.col("count") > get_hot_key_threshold(df.sparkSession)
    is_unmatched = F.col("known").isNull()
    hot_or_unmatched = materialize(
        key_counts.filter(is_hot | is_unmatched), "notable-keys"
    )

    unmatched_keys = hot_or_unmatched.filter(is_unmatched).select(
        key, F.lit(True).alias(flag_col)
    )
    flagged = join_salted(df, unmatched_keys, [key], "left", counts=hot_or_unmatched)
    return flagged.select(
        *df.columns, F.coalesce(flag_col, F.col(key).isNull()).alias(flag_col)
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregations: Mapping[str, tuple[Callable[[ColumnLike], Column], ColumnLike]],
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a whole group to one task.

    `aggregations` maps each new column to a function (`F.sum`, `F.min` or `F.max`) and its input.
    Groups are salted on `salt_by`, which should have high cardinality within a group. Only partial
    aggregates go through the window, and the results are joined back on the keys and salt.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(_MAX_SALT_BUCKETS))
    )
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregations.items()
        }
    )
    return join_null_safe(salted, group_aggs, [*keys, "_salt"]).select(
        *df.columns, *aggregations
    )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))
