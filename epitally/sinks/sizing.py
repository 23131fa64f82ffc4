"""Partition DataFrames before writing to control output file sizes.

Files target at least `batch_size` rows and never exceed 100 times that. The writer enforces the
upper bound. These functions handle the lower bound, and shuffle only when there are too few rows
to fill one file per task.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.operators.partitions import get_rows_per_task
from epitally.session import get_task_slots

# The default minimum rows per file, and the maximum as a multiple of the batch size.
DEFAULT_BATCH_SIZE = 100_000
MAX_BATCHES_PER_FILE = 100

# Plan files for only this many of the most frequent values; the rest are too small to split.
_MAX_PLANNED_VALUES = 10_000


def max_file_rows(batch_size: int) -> int:
    """Return the maximum number of rows per file."""
    if batch_size < 1:
        raise ValueError(f"batch_size must be positive, not {batch_size}")
    return batch_size * MAX_BATCHES_PER_FILE


def partition_for_write(
    df: DataFrame, batch_size: int, n_rows: int | None = None
) -> DataFrame:
    """Reduce the partition count of `df` so output files average at least `batch_size` rows.

    Intended for scans where `n_rows` is known from the Parquet footers. Otherwise the rows are
    counted, which for a filtered scan reads only the filter columns.
    """
    if df.rdd.getNumPartitions() <= 1:
        return df
    n_tasks = max(
        1, _max_write_tasks(df.count() if n_rows is None else n_rows, batch_size)
    )
    if df.rdd.getNumPartitions() <= n_tasks:
        return df
    # Shuffle to preserve read parallelism only if there are too few rows for one file per slot.
    if n_tasks < get_task_slots(df.sparkSession):
        return df.repartition(n_tasks)
    return df.coalesce(n_tasks)


def partition_for_write_by_column(
    df: DataFrame, column: str, batch_size: int, spread_by: str
) -> DataFrame:
    """Like `partition_for_write`, for a write partitioned by `column`, which must be non-null.

    Requires a count over that column followed by a single pass. Each small output partition goes
    to one file, and large ones are hashed by `spread_by` into files with bounded row counts.
    Files are assigned to tasks round-robin, since hashing would give some tasks several large ones.
    """
    n_tasks = df.rdd.getNumPartitions()
    n_slots = get_task_slots(df.sparkSession)
    if n_tasks <= 1:
        return df
    top_counts = (
        df.groupBy(column).count().orderBy(F.desc("count")).take(_MAX_PLANNED_VALUES)
    )
    all_large_enough = all(
        n_tasks <= _max_write_tasks(n_rows, batch_size) for _, n_rows in top_counts
    )
    if all_large_enough and len(top_counts) < _MAX_PLANNED_VALUES:
        return df

    total_rows = sum(n_rows for _, n_rows in top_counts)
    rows_per_task = min(total_rows / n_tasks, get_rows_per_task(df.sparkSession))
    file_counts = {
        value: _clamp_file_count(
            n_rows, batch_size, max(n_slots, math.ceil(n_rows / rows_per_task))
        )
        for value, n_rows in top_counts
    }
    *file_offsets, total_files = accumulate(file_counts.values(), initial=0)

    def lookup_by_partition(map_values: list[int]) -> Column:
        return F.map_from_arrays(F.lit(list(file_counts)), F.lit(map_values))[
            F.col(column)
        ]

    n_files = F.coalesce(lookup_by_partition(list(file_counts.values())), F.lit(1))
    file_offset = F.coalesce(lookup_by_partition(file_offsets), F.hash(column))
    # Salting with the partition ID spreads identical rows and is deterministic across task retries.
    file_index = file_offset + F.pmod(
        F.xxhash64(F.spark_partition_id(), spread_by), n_files
    )
    n_writers = min(total_files, max(n_slots, math.ceil(total_rows / rows_per_task)))
    return df.repartitionById(
        n_writers, F.pmod(file_index, F.lit(n_writers)).cast("int")
    )


def _max_write_tasks(n_rows: int, batch_size: int) -> int:
    """Return the maximum number of write tasks, allowing for file rollover at the row limit."""
    return n_rows // batch_size - n_rows // max_file_rows(batch_size)


def _clamp_file_count(n_rows: int, batch_size: int, target_files: int) -> int:
    """Clamp `target_files` to satisfy the file size bounds, leaving headroom for skew."""
    min_files = math.ceil(2 * n_rows / max_file_rows(batch_size))
    return max(1, min(n_rows // batch_size, max(min_files, target_files)))
