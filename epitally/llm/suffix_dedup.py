"""Exact substring deduplication across documents with a partitioned suffix array.

Only suffixes that share their first `min_bytes` bytes need to be ordered against each other, so the
suffix array is built in independent partitions:

1. Every string of `min_bytes` has an anchor, a content-defined substring. If no other document
   contains the anchor, the string cannot be a duplicate and its suffix is never sorted.
2. The remaining suffixes are partitioned by their anchor's first occurrence. This co-locates equal
   strings, and a copied passage is shuffled as one text segment instead of one record per suffix.
3. Each task sorts its suffixes by the difference-cover algorithm and compares adjacent prefixes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm import arrays
from epitally.llm.arrays import Records
from epitally.llm.corpus import (
    split_batches,
    rows_of,
    store,
    select_texts_with_unique_ids,
)
from epitally.llm.difference_cover import min_substring_owners
from epitally.llm.shared_keys import exchange_shared_keys
from epitally.llm.words import uint64_windows, hash_spans, text_bytes
from epitally.operators.skew import get_hot_key_threshold
from epitally.session import Batches, map_batches

# Maximum anchor count and byte range width per frequency tier. Anchors in a tier share a partition
# if their first occurrences fall in the same range.
_OCCURRENCES = np.array([32, 256, 2048])
_PART_WIDTHS = np.array([4096, 512, 64, 1])
# Sentinel partition ids. Strings whose anchor exceeds those counts are partitioned by a longer
# anchor, and strings with a hot anchor by the whole string, which bounds every partition's size.
_COMMON, _HOT = 0, 2
# A common anchor also counts as hot if it exceeds this fraction of an average task's anchors.
_HOT_LOAD = 0.2
# Small partitions are sorted together, up to about this many bytes.
_SORT_BATCH_BYTES = 1 << 16
# Number of common segments that a task caches so that it shuffles each one's text only once.
_MAX_CACHE_ENTRIES = 200_000

_SPANS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()}
)
# A segment's `bytes`, its `starts` in the document, and the number of strings it contains.
_SEGMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "starts": pa.list_(pa.int32()),
        "n_strings": pa.int32(),
        "part": pa.int64(),
        "bytes": pa.binary(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "kept": pa.binary(),
    }
)


def remove_repeated_strings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of `min_bytes` that also occurs in a document with a smaller id.

    Returns `(doc_id, n_bytes, removed, kept)`: the maximal removed spans of the UTF-8 text, and the
    remaining bytes, which may be cut mid-character. Duplicates are detected on the original input.

    Null, empty and shorter texts have nothing removed, and repeats within one document are kept.
    Long texts are not truncated. Among identical texts, the smallest id keeps its bytes. Rows with
    a null id are dropped, and rows that share an id are deduplicated to the greatest text. Empty
    input produces empty output.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    texts = select_texts_with_unique_ids(docs)
    shared = exchange_shared_keys(
        texts,
        partial(_extract_anchors, min_bytes, min_bytes // 2),
        partial(_assign_partitions, get_hot_key_threshold(docs.sparkSession)),
        _merge_segments,
    )
    shared, _ = store(shared, "shared-stretches")

    binary_texts = texts.withColumn("text", F.col("text").cast("binary"))
    segments = map_batches(
        binary_texts.join(shared, "doc_id").select(
            "doc_id", "text", "start", "end", "part"
        ),
        partial(_extract_segments, min_bytes),
        from_arrow_schema(_SEGMENTS_SCHEMA),
    )
    repeats = map_batches(
        segments.repartition("part").sortWithinPartitions("part"),
        partial(_find_repeats, min_bytes),
        from_arrow_schema(_SPANS_SCHEMA),
    )
    spans = repeats.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("repeats")
    )
    return map_batches(
        binary_texts.join(spans, "doc_id", "left"),
        partial(_remove_spans, min_bytes),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def _extract_anchors(
    length: int, anchor_bytes: int, ids: np.ndarray, texts: pa.Array
) -> Records:
    """Return one record per anchor, covering the `n_strings` strings from `start` that share it."""
    data, bounds = text_bytes(texts)
    hashes = uint64_windows(data) * np.uint64(arrays.GOLDEN)
    minimizers = arrays.sliding_argmin(hashes, length - anchor_bytes + 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(minimizers)] = minimizers[1:] != minimizers[:-1]
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(bounds, run_bounds[:-1], "right") - 1
    n_strings = (
        np.minimum(run_bounds[1:], bounds[rows + 1] - length + 1) - run_bounds[:-1]
    )
    is_valid = n_strings > 0
    starts = run_bounds[:-1][is_valid]
    rows = rows[is_valid]
    return {
        "key": hash_spans(
            data, minimizers[starts], np.full(len(starts), anchor_bytes)
        ).view(np.int64),
        "doc_id": ids[rows],
        "start": (starts - bounds[rows]).astype(np.int32),
        "n_strings": n_strings[is_valid].astype(np.min_scalar_type(-length)),
    }


def _assign_partitions(hot_rows: int, shared: Records) -> Records:
    count = shared["count"]
    tier = np.searchsorted(_OCCURRENCES, count)
    range_id = shared["first_start"] // _PART_WIDTHS[tier] * len(_PART_WIDTHS) + tier
    partition = (
        arrays.mix_hash64(shared["first_doc"]).view(np.int64) + 2 * range_id
    ) | 1
    is_common = count > _OCCURRENCES[-1]
    is_hot = (count > hot_rows) | (is_common & (shared["load"] > _HOT_LOAD))
    return {
        "doc_id": shared["doc_id"],
        "start": shared["start"],
        "n_strings": shared["n_strings"],
        "part": np.select([is_hot, is_common], [_HOT, _COMMON], partition),
    }


def _merge_segments(answers: Records) -> pa.RecordBatch:
    answers["end"] = answers["start"] + answers.pop("n_strings")
    return arrays.nest_by_key(arrays.merge_spans(answers, ["doc_id", "part"]), "doc_id")


def _extract_segments(length: int, batches: Batches) -> Batches:
    """Yield the text and target partition of the strings that start in each `[start, end)`."""
    seen: dict[bytes, int] = {}
    for chunk in split_batches(batches):
        if len(seen) > _MAX_CACHE_ENTRIES:
            seen.clear()
        assigned, unassigned = [], {_COMMON: [], _HOT: []}
        for doc_id, text, *lists in rows_of(chunk):
            for start, end, partition in zip(*(values.tolist() for values in lists)):
                segment = (
                    doc_id,
                    [start],
                    end - start,
                    partition,
                    text[start : end + length - 1],
                )
                unassigned.get(partition, assigned).append(segment)
        assigned += _repartition_segments(
            unassigned[_COMMON], length, 3 * length // 4, seen
        )
        assigned += _repartition_segments(unassigned[_HOT], length, length, seen)
        yield pa.record_batch(list(zip(*assigned)), _SEGMENTS_SCHEMA)


def _repartition_segments(
    segments: list[tuple], length: int, anchor_bytes: int, seen: dict
) -> list[tuple]:
    """Split segments across partitions using longer anchors.

    A segment this task has already `seen` with a smaller id is emitted without its text and
    partitioned by document id. A segment repeated within a document is emitted once. This keeps any
    one partition from receiving all the copies.
    """
    duplicates, assigned = [], {}

    def register_segment(doc_id: int, start: int, n_strings: int, text: bytes) -> bool:
        digest = xxhash.xxh3_128_digest(text)
        if seen.get(digest, doc_id) >= doc_id:
            seen[digest] = doc_id
            return True
        if duplicates and (duplicates[-1][0], duplicates[-1][2]) == (doc_id, start):
            duplicates[-1][2] += n_strings
        else:
            duplicates.append([doc_id, start, start + n_strings])
        return False

    new_segments = [
        (doc, pos, text)
        for doc, (pos,), n, _, text in segments
        if register_segment(doc, pos, n, text)
    ]
    texts = pa.array([text for *_, text in new_segments], pa.binary())
    anchors = _extract_anchors(
        length, anchor_bytes, np.arange(len(new_segments)), texts
    )
    for partition, index, offset, n_strings in zip(
        *(column.tolist() for column in anchors.values())
    ):
        doc_id, start, text = new_segments[index]
        substring = text[offset : offset + n_strings + length - 1]
        if register_segment(doc_id, start + offset, n_strings, substring):
            segment = assigned.setdefault(
                (doc_id, substring), (doc_id, [], n_strings, partition, substring)
            )
            segment[1].append(start + offset)
    return [
        *assigned.values(),
        *((doc, [start], end - start, doc, None) for doc, start, end in duplicates),
    ]


def _find_repeats(length: int, batches: Batches) -> Batches:
    """Yield the start offset ranges of strings that also occur in a document with a smaller id."""
    for segments in _batch_by_partition(batches):
        known_duplicates = segments.filter(segments["bytes"].is_null())
        _, doc_ids, starts, n_strings = _explode_occurrences(known_duplicates)
        yield pa.record_batch([doc_ids, starts, starts + n_strings], _SPANS_SCHEMA)
        if len(known_duplicates) < len(segments):
            yield _sort_and_compare(segments.drop_null(), length)


def _explode_occurrences(segments: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the row index, document id, start and string count of each segment occurrence."""
    rows = segments["starts"].value_parent_indices().to_numpy()
    doc_ids, n_strings = (
        segments[name].to_numpy()[rows] for name in ("doc_id", "n_strings")
    )
    return rows, doc_ids, segments["starts"].flatten().to_numpy(), n_strings


def _sort_and_compare(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    segment_rows, doc_ids, starts, n_strings = _explode_occurrences(segments)
    # Sort each distinct segment once, using its smallest document id as the owner.
    distinct = segments["bytes"].dictionary_encode()
    segment_ids = distinct.indices.to_numpy()[segment_rows]
    owners = np.full(len(distinct.dictionary), doc_ids.max())
    np.minimum.at(owners, segment_ids, doc_ids)
    data, bounds = text_bytes(distinct.dictionary)
    min_owners = min_substring_owners(data, bounds, owners, length)

    rows = np.repeat(np.arange(len(doc_ids)), n_strings)
    first_string_ids = bounds[segment_ids] - segment_ids * (length - 1)
    string_ids = arrays.ranges(first_string_ids, n_strings)
    is_duplicate = min_owners[string_ids] < doc_ids[rows]
    run_starts, sizes = arrays.find_runs(rows, is_duplicate)
    run_starts, sizes = (
        run_starts[is_duplicate[run_starts]],
        sizes[is_duplicate[run_starts]],
    )
    rows = rows[run_starts]
    span_starts = starts[rows] + string_ids[run_starts] - first_string_ids[rows]
    return pa.record_batch(
        [doc_ids[rows], span_starts, span_starts + sizes], _SPANS_SCHEMA
    )


def _batch_by_partition(batches: Batches) -> Batches:
    """Regroup rows sorted by `part` into small batches without splitting a partition."""
    pending, size = [], 0
    for batch in batches:
        partitions = batch["part"].to_numpy()
        starts, _ = arrays.find_runs(partitions)
        sizes = np.add.reduceat(
            pc.binary_length(batch["bytes"]).fill_null(1).to_numpy(), starts
        )
        continues_partition = (
            bool(pending) and pending[-1]["part"][-1].as_py() == partitions[0]
        )
        offset = 0
        for start, partition_size in zip(starts.tolist(), sizes.tolist()):
            if size >= _SORT_BATCH_BYTES and (start or not continues_partition):
                yield pa.concat_batches([*pending, batch[offset:start]])
                pending, size, offset = [], 0, start
            size += partition_size
        pending.append(batch[offset:])
    if pending:
        yield pa.concat_batches(pending)


def _remove_spans(length: int, batches: Batches) -> Batches:
    for chunk in split_batches(batches):
        starts, ends = (
            column.to_numpy() for column in chunk["repeats"].flatten().flatten()
        )
        n_repeats = pc.list_value_length(chunk["repeats"]).fill_null(0).to_numpy()
        rows = np.arange(len(chunk))
        covered = {
            "row": np.repeat(rows, n_repeats),
            "start": starts,
            "end": ends + (length - 1),
        }
        spans = arrays.merge_spans(covered, ["row"])

        data, bounds = text_bytes(chunk["text"])
        sizes = spans["end"] - spans["start"]
        keep_mask = np.ones(len(data), bool)
        keep_mask[arrays.ranges(bounds[spans["row"]] + spans["start"], sizes)] = False
        span_offsets = np.searchsorted(spans["row"], np.arange(len(bounds)))
        kept_bounds = (bounds - np.append(0, np.cumsum(sizes))[span_offsets]).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(kept_bounds), pa.py_buffer(data[keep_mask])]

        removed = pa.StructArray.from_arrays(
            [spans["start"], spans["end"]], ["start", "end"]
        )
        kept = pa.Array.from_buffers(pa.binary(), len(chunk), buffers)
        columns = [
            chunk["doc_id"],
            np.diff(bounds),
            arrays.to_list_array(removed, span_offsets[:-1]),
            kept,
        ]
        yield pa.record_batch(columns, _RESULT_SCHEMA)
