"""Task sizing based on row counts.

Spark sizes tasks by compressed bytes, up to a fixed number of shuffle partitions. Narrow rows need
many times that much memory in a sort or hash table, and the problem worsens as the table grows.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from epitally.session import scoped_settings, get_task_slots

# Config key for the target number of rows per sort or aggregation task.
TASK_ROWS_SETTING = "spark.epitally.taskRows"
_DEFAULT_TASK_ROWS = 500_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Approximate size of a narrow row in a compressed shuffle file.
_SHUFFLE_BYTES_PER_ROW = 32


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort or aggregation task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed for `n_rows`, with at least one per task slot."""
    return max(get_task_slots(spark), math.ceil(n_rows / get_rows_per_task(spark)))


@contextmanager
def bounded_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Temporarily set scan and shuffle parallelism high enough for `n_rows` narrow rows.

    Unlike `repartition`, this preserves map-side aggregation of hot keys before the shuffle.
    """
    n_tasks = get_task_count(spark, n_rows)
    configured = spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(
        _SHUFFLE_PARTITIONS_KEY
    )
    n_partitions = str(max(int(configured), n_tasks))
    partition_bytes = get_rows_per_task(spark) * _SHUFFLE_BYTES_PER_ROW
    settings = {
        "spark.sql.files.minPartitionNum": str(n_tasks),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        _SHUFFLE_PARTITIONS_KEY: n_partitions,
        _INITIAL_PARTITIONS: n_partitions,
    }
    with scoped_settings(spark, settings):
        yield
