"""Document DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.operators.skew import join_salted
from epitally.session import Batches, scoped_settings
from epitally.storage.scratch import materialize_counted

# Bytes of text a task processes at a time. A longer text gets its own chunk and is not split.
CHUNK_BYTES = 1 << 19
# Steps that operate on a chunk's distinct words benefit from larger chunks.
VOCABULARY_CHUNK_BYTES = 1 << 20
# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS = 1_000_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitized_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced and nulls as empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the byte size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default allows 10,000 texts per batch, and a task holds several off-heap copies of each
    batch. The setting is not restored because Spark only reads it at execution time.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and sanitized `text` for every row."""
    limit_arrow_batch_bytes(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), sanitized_text())


def select_texts_with_unique_ids(docs: DataFrame) -> DataFrame:
    """Select `(doc_id, text)` deduplicated by ID, for operators that compare documents.

    Rows with a null ID are dropped. For duplicate IDs, the text that sorts last is kept.
    """
    return deduplicate_by_id(select_texts(docs).filter(F.col("doc_id").isNotNull()))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row whose text sorts last and all rows with a null ID.

    IDs are checked first to avoid shuffling the texts when there are no duplicates.
    """
    has_id = F.col("doc_id").isNotNull()
    if not docs.filter(has_id).groupBy("doc_id").count().filter("count > 1").count():
        return docs
    struct_df = docs.filter(has_id).select(F.struct("*").alias("row"))
    window = Window.partitionBy("row.doc_id").orderBy(
        F.desc("row.text"), F.to_json("row")
    )
    deduped_df = struct_df.withColumn("place", F.row_number().over(window)).filter(
        "place = 1"
    )
    return deduped_df.select("row.*").union(docs.filter(~has_id))


def binary_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return `(doc_id, label)` for IDs labelled 0 or 1 in `label_col`. Conflicts resolve to 1."""
    typed_df = labels_df.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
    )
    valid_df = typed_df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def store(frame: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Materialize `frame` in the shared scratch directory and clean up its upstream shuffle files.

    Returns a DataFrame that reads the materialized table, and its row count.
    """
    with scoped_settings(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_counted(frame, purpose)


def broadcast_if_within_limit(frame: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if `n_rows` is within `BROADCAST_ROWS`; otherwise return `frame` as is."""
    return F.broadcast(frame) if n_rows <= BROADCAST_ROWS else frame


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table with few rows per key: broadcast if small, otherwise salted."""
    lookup_df, n_rows = store(lookup_df, "lookup")
    if n_rows <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), join_key, how)
    return join_salted(df, lookup_df, [join_key], how)


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded_df` on `doc_id`, leaving the remaining rows unchanged."""
    excluded_ids = broadcast_if_within_limit(
        *store(excluded_df.select("doc_id"), "unwanted-ids")
    )
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split `texts` into chunks of about `chunk_bytes` bytes."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    start, byte_offset = 0, 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, byte_offset + chunk_bytes))
        )
        yield slice(start, stop)
        start, byte_offset = stop, end_offsets[stop - 1]


def split_batches(batches: Batches, chunk_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks whose `text` is small enough to process within the CPU cache."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]
    # Workers are reused, and memory retained by Arrow's pool is unavailable to NumPy and Python.
    pa.default_memory_pool().release_unused()


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over a batch's rows as tuples, with list values as NumPy arrays."""
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)
    )
