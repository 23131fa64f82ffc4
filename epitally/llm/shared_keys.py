"""Find the keys (shingles, seeds, anchors) that each document shares with other documents.

A corpus has about as many keys as words, and most occur once. All keys are shuffled by key, and
only the shared ones are shuffled back by document. To keep both shuffles small, each row packs all
of one task's records for one bucket into list columns. If there are so many buckets that the lists
would be short, records are first shuffled by bucket range and then repartitioned within each range.

Each occurrence is joined to a summary of its key, never to the other occurrences, so the cost stays
linear no matter how many documents share a key. Hot keys are pre-aggregated and then salted across
all buckets.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from epitally.llm.arrays import (
    Records,
    concatenate,
    lookup_sorted,
    nest_by_key,
    find_runs,
    mix_hash64,
    take,
)
from epitally.llm.corpus import split_batches
from epitally.operators.skew import get_hot_key_threshold
from epitally.session import Batches, map_batches

# Target number of records that a task holds in memory at a time.
RECORDS_PER_BUCKET = 1_000_000
# Approximate maximum number of rows that a task packs those records into.
FAN_OUT = 16_384
# Cap on the number of hot keys. Less frequent keys have too small a share to need salting.
_MAX_HOT_KEYS = 500_000
# The shuffle is planned from a sample, sized so that a hot key appears in about _PLANNING_HITS
# documents, plus one document per _PLANNING_BYTES. The plan affects partitioning, not the result.
_PLANNING_HITS, _PLANNING_BYTES = 100, 4 << 20

KeyFinder = Callable[[np.ndarray, pa.Array], Records]
Partitioner = Callable[[Records], np.ndarray]


def exchange_shared_keys(
    texts: DataFrame,
    find_keys: KeyFinder,
    map_shared: Callable[[Records], Records],
    reduce_docs: Callable[[Records], pa.RecordBatch],
) -> DataFrame:
    """Find the shared keys in `texts(doc_id, text)` and aggregate them by document.

    - `find_keys(ids, texts)` returns one record per occurrence, with a well-mixed 64-bit `key`, its
      `doc_id`, an optional `start`, and any other columns.
    - `map_shared` receives the occurrences of keys found in two or more documents, with the key's
      `count`, its `load` as a fraction of an average task's records, its `first_doc`, its
      `first_start` in that document, and `holders`, a hash of the documents that contain it an odd
      number of times. It returns the records to send to each `doc_id`.
    - `reduce_docs` receives all those records for a group of documents and returns the output rows.

    All three must accept empty input, which is used to infer the schemas.
    """
    n_records, hot_summaries = _plan_exchange(texts, find_keys)
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, math.ceil(n_records / RECORDS_PER_BUCKET))
    widths = _range_widths(n_buckets)

    def route_by_key(occurrences: Records) -> np.ndarray:
        hashes = occurrences["key"].astype(np.uint64)
        hot_indices, _ = lookup_sorted(occurrences["key"], hot_summaries["key"])
        hashes[hot_indices] += mix_hash64(occurrences["doc_id"][hot_indices])
        return hashes % np.uint64(n_buckets)

    def route_by_doc(records: Records) -> np.ndarray:
        return mix_hash64(records["doc_id"]) % np.uint64(n_buckets)

    def emit_keys(batches: Batches) -> Batches:
        return (
            _pack_records(records, route_by_key, widths[0])
            for records in _extract_key_batches(batches, find_keys)
        )

    def map_bucket(bucket: pa.Table) -> pa.Table:
        shared = _filter_shared_keys(_unpack_records(bucket), hot_summaries)
        mapped = map_shared(
            shared | {"load": shared["count"] * (n_partitions / max(n_records, 1))}
        )
        return pa.table(_pack_records(mapped, route_by_doc, widths[0]))

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        return pa.table(reduce_docs(_unpack_records(bucket)))

    empty_table = pa.table(
        _pack_records(_empty_key_records(find_keys), route_by_key, widths[0])
    )
    df = map_batches(texts, emit_keys, _schema_of(empty_table))
    for route, stage in ((route_by_key, map_bucket), (route_by_doc, reduce_bucket)):
        for width in widths[1:]:
            df = _relay(df, route, width)
        empty_table = stage(empty_table)
        df = df.groupBy("bucket").applyInArrow(stage, _schema_of(empty_table))
    return df


def _range_widths(n_buckets: int) -> list[int]:
    """Return the number of buckets per range for each successive shuffle, ending with one."""
    width = math.ceil(n_buckets / FAN_OUT)
    return [width, *_range_widths(width)] if width > 1 else [1]


def _relay(packed: DataFrame, route: Partitioner, width: int) -> DataFrame:
    """Repartition rows by bucket range and repack their records into narrower ranges."""

    def repack(batches: Batches) -> Batches:
        coalesced = _coalesce_batches(
            _unpack_records(pa.table(batch)) for batch in batches
        )
        return (_pack_records(records, route, width) for records in coalesced)

    partitioned = packed.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(partitioned, repack, packed.schema)


def _plan_exchange(texts: DataFrame, find_keys: KeyFinder) -> tuple[float, Records]:
    """Return the estimated record count and exact summaries of the hot keys found by sampling."""
    hot_threshold = get_hot_key_threshold(texts.sparkSession)

    def estimate_counts(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            occurrences = find_keys(np.arange(len(chunk)), chunk["text"])
            weights = 1 / chunk["chance"].to_numpy()[occurrences["doc_id"]]
            keys, inverse = np.unique(occurrences["key"], return_inverse=True)
            yield pa.record_batch(
                {"key": keys, "n": np.bincount(inverse, weights).astype(float)}
            )
            yield pa.record_batch(
                {"key": pa.nulls(1, pa.int64()), "n": [weights.sum()]}
            )

    size_rate = F.octet_length("text") / _PLANNING_BYTES
    sample_rate = F.least(_PLANNING_HITS / hot_threshold + size_rate, F.lit(1.0))
    uniform_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    sample = texts.withColumn("chance", sample_rate).where(
        uniform_hash < F.col("chance")
    )
    grouped = map_batches(sample, estimate_counts, "key long, n double").groupBy("key")
    is_total = F.col("key").isNull()
    estimates = grouped.agg(F.sum("n").alias("n")).where(
        is_total | (F.col("n") > hot_threshold)
    )
    top = (
        estimates.orderBy(is_total.desc(), F.desc("n"))
        .limit(_MAX_HOT_KEYS + 1)
        .toArrow()
    )
    hot_keys = np.sort(top["key"].drop_null().to_numpy())
    return sum(top["n"][:1].to_pylist()), _summarize_hot_keys(
        texts, find_keys, hot_keys
    )


def _summarize_hot_keys(
    texts: DataFrame, find_keys: KeyFinder, hot_keys: np.ndarray
) -> Records:
    empty_summary = _summarize_keys(_empty_key_records(find_keys))
    if not len(hot_keys):
        return empty_summary

    def summarize(batches: Batches) -> Batches:
        for records in _extract_key_batches(batches, find_keys):
            hot_indices, positions = lookup_sorted(records["key"], hot_keys)
            yield pa.record_batch(
                _summarize_keys(take(records, hot_indices[np.argsort(positions)]))
            )

    partial_summaries = map_batches(
        texts, summarize, _schema_of(pa.table(empty_summary))
    )
    summaries = partial_summaries.groupBy("key").agg(
        F.sum("count").alias("count"),
        F.min("first_doc").alias("first_doc"),
        F.min_by("first_start", "first_doc").alias("first_start"),
        F.max("last_doc").alias("last_doc"),
        F.bit_xor("holders").alias("holders"),
    )
    table = summaries.toArrow().sort_by("key")
    return {name: table[name].to_numpy() for name in empty_summary}


def _summarize_keys(occurrences: Records) -> Records:
    """Aggregate occurrences into one record per key. The input must be sorted by key."""
    starts, counts = find_runs(occurrences["key"])
    doc_ids = occurrences["doc_id"]
    first_docs = np.minimum.reduceat(doc_ids, starts)
    in_first_doc = doc_ids == np.repeat(first_docs, counts)
    offsets = np.where(
        in_first_doc, occurrences.get("start", 0), np.iinfo(np.int32).max
    ).astype(np.int32)
    return {
        "key": occurrences["key"][starts],
        "count": counts,
        "first_doc": first_docs,
        "first_start": np.minimum.reduceat(offsets, starts),
        "last_doc": np.maximum.reduceat(doc_ids, starts),
        "holders": np.bitwise_xor.reduceat(mix_hash64(doc_ids).view(np.int64), starts),
    }


def _filter_shared_keys(occurrences: Records, hot_summaries: Records) -> Records:
    """Return a bucket's occurrences of keys found in multiple documents, with their summaries."""
    order = np.argsort(occurrences["key"])
    keys = occurrences["key"][order]
    is_candidate = np.zeros(len(keys), bool)
    is_candidate[1:] = keys[1:] == keys[:-1]
    is_candidate |= np.roll(is_candidate, -1)
    is_candidate[lookup_sorted(keys, hot_summaries["key"])[0]] = True
    occurrences = take(occurrences, order[is_candidate])

    summaries = _summarize_keys(occurrences)
    summary_indices = np.repeat(np.arange(len(summaries["key"])), summaries["count"])
    hot_indices, positions = lookup_sorted(summaries["key"], hot_summaries["key"])
    for name, column in summaries.items():
        column[hot_indices] = hot_summaries[name][positions]
    is_shared = (summaries["first_doc"] != summaries.pop("last_doc"))[summary_indices]
    return take(occurrences, is_shared) | take(summaries, summary_indices[is_shared])


def _extract_key_batches(
    batches: Iterable[pa.RecordBatch], find_keys: KeyFinder
) -> Iterator[Records]:
    return _coalesce_batches(
        find_keys(chunk["doc_id"].to_numpy(), chunk["text"])
        for chunk in split_batches(batches)
    )


def _coalesce_batches(batches: Iterable[Records]) -> Iterator[Records]:
    pending, size = [], 0
    for batch in batches:
        pending.append(batch)
        size += len(batch["doc_id"])
        if size >= RECORDS_PER_BUCKET:
            yield concatenate(pending)
            pending, size = [], 0
    if size:
        yield concatenate(pending)


def _empty_key_records(find_keys: KeyFinder) -> Records:
    return find_keys(np.zeros(1, np.int64), pa.array([""]))


def _pack_records(records: Records, route: Partitioner, width: int) -> pa.RecordBatch:
    """Pack records into one row per non-empty range of `width` buckets."""
    buckets = route(records) // np.uint64(width)
    buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(buckets, kind="stable")
    return nest_by_key(
        {"bucket": buckets[order].astype(np.int32), **take(records, order)}, "bucket"
    )


def _unpack_records(bucket: pa.Table) -> Records:
    lists = bucket.drop_columns("bucket")
    return {
        name: lists[name].combine_chunks().flatten().to_numpy()
        for name in lists.column_names
    }


def _schema_of(table: pa.Table) -> StructType:
    return from_arrow_schema(table.schema)
