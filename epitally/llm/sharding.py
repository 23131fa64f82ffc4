"""Hilbert curve sharding, so that a filter on any clustering column can prune most shards.

Each column is quantised by exact rank, which handles both skewed numbers and strings. Rows are
then sorted by their Hilbert index on that grid and split into contiguous ranges.
"""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from epitally.llm.corpus import store
from epitally.storage.filesystem import escape_glob

# Size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 16
GRID_BITS = 8
# Target file size: one task sorts and writes this much of a shard.
FILE_BYTES = 1 << 30

BalanceMode = Literal["rows", "bytes"]


def row_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus `ROW_OVERHEAD_BYTES`."""
    return (
        F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long")
        + ROW_OVERHEAD_BYTES
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    balance_by: BalanceMode = "rows",
    extra_cols: Sequence[Column | str] = (),
    bits: int = GRID_BITS,
) -> DataFrame:
    """Return `(doc_id, size, curve, shard, slot, carried)` per row, without shuffling the texts.

    Balancing by `rows` keeps shard row counts within one of each other; `bytes` keeps shard sizes
    within one document of the mean. `slot` is the 0-based position within the shard in Hilbert
    order, and `carried` is a struct of `extra_cols`.

    Nulls sort first in each dimension, and a null text has zero bytes. Ties are ordered by id and
    can cross shard boundaries, so a frequent value spans several shards. Rows with null or
    duplicate ids each get their own slot. With fewer rows than shards, some shards are empty.
    Empty input returns an empty DataFrame.
    """
    assignments, _ = _compute_layout(
        docs, dimensions, n_shards, balance_by, extra_cols, bits
    )
    return assignments.drop("weight_before")


def write_shards(
    docs: DataFrame,
    output_dir: str,
    dimensions: Sequence[str],
    n_shards: int,
    balance_by: BalanceMode = "bytes",
    bits: int = GRID_BITS,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write the documents in Hilbert order to a new `output_dir`, partitioned as `shard=N`.

    Shard boundaries match `assign_shards`, except that rows with the same Hilbert index and id stay
    together. Each shard is split into files of at most `file_bytes` plus one document, which also
    bounds each task's input. File names sort in Hilbert order. The texts are shuffled once, and any
    existing `shard` column is replaced. Returns a manifest for pruning: each shard's `n_rows`, and
    the minimum (`least`) and maximum (`greatest`) of every dimension.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be positive")
    assignments, curve_index = _compute_layout(
        docs, dimensions, n_shards, balance_by, (), bits
    )
    sort_key = F.struct("curve", "doc_id").alias("value")
    offset = F.col("weight_before")
    is_file_start = (F.col("slot") == 0) | (
        F.pmod(-offset, F.lit(file_bytes)) < F.col("size")
    )
    task_id = (
        F.col("shard") + _multiply_divide(offset + F.col("size") - 1, 1, file_bytes)
    ).cast("int")
    target = F.struct("shard", task_id.alias("task")).alias("step")
    file_starts, _ = store(
        assignments.filter(is_file_start).select(sort_key, target), "shard-files"
    )
    (max_task_id,) = file_starts.agg(F.zeroifnull(F.max("step.task"))).first()
    rows = docs.select(
        curve_index.alias("curve"),
        F.col("doc_id").cast("long"),
        F.struct("*").dropFields("shard").alias("row"),
    )
    with_target = rows.withColumn(
        "target", _lookup_step(_build_step_table(file_starts), sort_key)
    )
    partitioned = with_target.select(*rows.columns, "target.*").repartitionById(
        max_task_id + 1, "task"
    )
    ordered = partitioned.sortWithinPartitions("shard", "curve", "doc_id").select(
        "row.*", "shard"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)

    written = docs.sparkSession.read.schema(ordered.schema).parquet(
        escape_glob(output_dir)
    )
    return written.groupBy("shard").agg(
        F.count("*").alias("n_rows"),
        F.struct(*(F.min(name).alias(name) for name in dimensions)).alias("least"),
        F.struct(*(F.max(name).alias(name) for name in dimensions)).alias("greatest"),
    )


def hilbert_index(coords: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point with coordinates below 2^bits (Skilling, 2004)."""
    n_axes = len(coords)

    def invert_or_swap(point: Column, step: Column) -> Column:
        """Invert axis 0's lower bits if this axis's bit is set, else swap them with this axis's."""
        axis = step % n_axes
        bit = F.pow(2, bits - 1 - F.floor(step / n_axes)).cast("long")
        should_invert = point[axis].bitwiseAND(bit) != 0
        swap_mask = point[0].bitwiseXOR(point[axis]).bitwiseAND(bit - 1)
        return F.transform(
            point,
            lambda coord, i: coord.bitwiseXOR(
                F.when(should_invert & (i == 0), bit - 1)
                .when(~should_invert & ((i == 0) | (i == axis)), swap_mask)
                .otherwise(0)
            ),
        )

    def to_index(point: Column) -> Column:
        """Interleave the coordinate bits, most significant first, and decode the Gray code."""

        def append_bit(index: Column, step: Column) -> Column:
            bit = F.getbit(
                point[step % n_axes], (bits - 1 - F.floor(step / n_axes)).cast("int")
            )
            return index * 2 + (index % 2).bitwiseXOR(bit)

        return F.aggregate(steps, F.lit(0).cast("long"), append_bit)

    steps = F.sequence(F.lit(0), F.lit(n_axes * bits - 1))
    return F.aggregate(
        steps, F.array(*coords).cast("array<long>"), invert_or_swap, to_index
    )


def _compute_layout(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    balance_by: BalanceMode,
    extra_cols: Sequence,
    bits: int,
) -> tuple[DataFrame, Column]:
    """Return the shard assignments and a Hilbert index expression over the columns of `docs`."""
    if (
        balance_by not in ("rows", "bytes")
        or n_shards < 1
        or not 0 < bits * len(dimensions) < 63
    ):
        raise ValueError(
            "need the law rows or bytes, a shard, and a curve of 1 to 62 bits"
        )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    shard_keys = docs.select(
        F.col("doc_id").cast("long"),
        row_size().alias("size"),
        (F.struct(*extra_cols) if extra_cols else F.lit(None).cast("boolean")).alias(
            "carried"
        ),
        # Unique tiebreaker, so that even duplicate rows can be split across partitions.
        F.monotonically_increasing_id().alias("serial"),
        *(F.col(name).alias(axis) for name, axis in zip(dimensions, axes)),
    )
    shard_keys, n_rows = store(shard_keys, "shard-keys")
    grid = _build_quantile_grid(shard_keys, axes, n_rows, bits)
    cell_lookups = [
        _build_step_table(
            grid.filter(F.col("axis") == i).select(F.col(axis).alias("value"), "step")
        )
        for i, axis in enumerate(axes)
    ]

    def build_curve_index(names: Sequence[str]) -> Column:
        return hilbert_index(
            [_lookup_step(*pair) for pair in zip(cell_lookups, map(F.col, names))], bits
        )

    indexed = shard_keys.withColumn("curve", build_curve_index(axes)).drop(*axes)
    ranked, n_bytes = _running_totals(
        indexed, ["curve", "doc_id", "size", "serial"], "size"
    )
    offset_col, total = (
        ("rows_before", n_rows) if balance_by == "rows" else ("weight_before", n_bytes)
    )
    sharded = ranked.withColumn(
        "shard", _multiply_divide(F.col(offset_col), n_shards, total).cast("int")
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    slot = (F.col("rows_before") - F.col("first_row")).alias("slot")
    assignments = sharded.join(F.broadcast(shard_starts), "shard").select(
        "doc_id", "size", "curve", "shard", slot, "carried", "weight_before"
    )
    return assignments, build_curve_index(dimensions)


def _build_quantile_grid(
    shard_keys: DataFrame, axes: Sequence[str], n_rows: int, bits: int
) -> DataFrame:
    """Bucket values by midrank, and return the minimum per `axis` and non-empty cell (`step`)."""
    axis_counts = (
        shard_keys.groupBy(axis).count().withColumn("axis", F.lit(i))
        for i, axis in enumerate(axes)
    )
    counts = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), axis_counts
    )
    ranked, _ = _running_totals(counts, ["axis", *axes], "count")
    rank = F.col("weight_before") - F.col("axis").cast("long") * n_rows
    cell = (
        _multiply_divide(2 * rank + F.col("count"), 1 << bits, 2 * n_rows)
        .cast("int")
        .alias("step")
    )
    return store(
        ranked.groupBy("axis", cell).agg(*(F.min(a).alias(a) for a in axes)), "grid"
    )[0]


def _running_totals(
    df: DataFrame, order_by: Sequence[str], weight_col: str
) -> tuple[DataFrame, int]:
    """Return `df` with exclusive prefix sums (`rows_before`, `weight_before`) and the total weight.

    Range partitions on `order_by` are summed in parallel. Only per-partition totals are collected.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned, _ = store(partitioned, "ranges")
    totals = partitioned.groupBy("range").agg(F.count("*"), F.sum(weight_col)).collect()
    totals_by_range = {range_id: subtotals for range_id, *subtotals in totals}
    ordered_totals = (
        totals_by_range.get(i, (0, 0))
        for i in range(max(totals_by_range, default=0) + 1)
    )
    row_offsets, weight_offsets = (
        list(accumulate(values, initial=0)) for values in zip(*ordered_totals)
    )

    def get_range_offset(offsets: list[int]) -> Column:
        return F.get(F.from_json(F.lit(json.dumps(offsets)), "array<long>"), "range")

    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sums = {
        "rows_before": get_range_offset(row_offsets) + F.count("*").over(window) - 1,
        "weight_before": get_range_offset(weight_offsets)
        + F.sum(weight_col).over(window)
        - F.col(weight_col),
    }
    return partitioned.withColumns(prefix_sums), weight_offsets[-1]


def _multiply_divide(value: Column, factor: int, divisor: int) -> Column:
    """Compute `value * factor // divisor` without precision loss or overflow."""
    return F.call_function(
        "div", value.cast("decimal(20)") * factor, F.lit(max(divisor, 1))
    )


def _build_step_table(df: DataFrame) -> Column:
    """Collect `(value, step)` rows, at most one per cell or file, into a sorted array literal."""
    entries = F.sort_array(F.collect_list(F.struct("value", "step")))
    return F.from_json(
        F.lit(df.agg(F.to_json(entries)).first()[0]), ArrayType(df.schema)
    )


def _lookup_step(steps: Column, value: Column) -> Column:
    """Binary search for the `step` of the last entry <= `value`, defaulting to the first entry."""
    strides = F.lit([1 << power for power in reversed(range(24))])

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(steps, index + stride)["value"] <= value, index + stride
        ).otherwise(index)

    return F.get(steps, F.aggregate(strides, F.lit(0), advance))["step"]
