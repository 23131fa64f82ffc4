"""Exact Jaccard similarity join of documents on word shingles, using prefix trees.

Shingles are ordered globally by document frequency. Those that occur in exactly the same documents
are interchangeable and are merged into one weighted *gram*, which reduces a near duplicate from
thousands of shingles to a few grams. Two similar sets must share one of their rarest grams (prefix
filtering), so sets are grouped by those grams into bounded-size tiles that `prefix_tree` joins.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm import arrays, prefix_tree
from epitally.llm.arrays import Records
from epitally.llm.corpus import (
    broadcast_if_within_limit,
    split_batches,
    deduplicate_by_id,
    join_lookup,
    rows_of,
    store,
    select_texts_with_unique_ids,
    exclude_documents,
)
from epitally.llm.prefix_tree import GramSet
from epitally.llm.shared_keys import exchange_shared_keys
from epitally.llm.words import find_words
from epitally.operators.components import connected_components
from epitally.operators.skew import join_salted
from epitally.session import Batches, map_batches

SHINGLE_WORDS, THRESHOLD = 5, 0.75
# Target number of sets per block when splitting a group. A tile contains one or two blocks.
BLOCK_SETS = 500

_LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int64()})
_EDGES_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})
_PAIRS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "similarity": pa.float64()}
)
_ROWS_PER_BATCH = 10_000


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id)`, using each connected component's minimum id.

    Words are split on ASCII whitespace, with A-Z lowercased. Two documents are connected if the
    Jaccard similarity of their distinct shingles is at least `threshold`. A text with too few words
    forms a single shingle. A null or empty text has no shingles and matches nothing. Texts are
    never truncated. Rows with a null id are dropped, duplicate ids are resolved by keeping the
    maximum text, and empty input returns an empty result.

    The first pass joins sets that have the same primary source document. This connects almost all
    near duplicates while shuffling each set once. The second pass runs the full join, skipping
    grams whose sets are all connected already.
    """
    min_jaccard = _as_fraction(threshold)
    doc_digests, n_docs, sets, n_sets = _build_gram_sets(
        docs, shingle_words, min_jaccard
    )
    labels, _ = store(_connect_by_source(sets, min_jaccard, block_sets), "set-labels")

    def find_spanning_edges(tile: list[GramSet]) -> Iterator[tuple]:
        return (
            (a, b) for a, b in prefix_tree.connect(tile, min_jaccard).items() if a != b
        )

    labelled = sets.join(broadcast_if_within_limit(labels, n_sets), "doc_id")
    edges = _join_tiles(
        _tiles_by_rare_gram(labelled, min_jaccard, block_sets),
        find_spanning_edges,
        _EDGES_SCHEMA,
    )
    components = connected_components(edges.withColumn("graph", F.lit(0)))
    components = components.select(F.col("node").alias("label"), "component")

    grouped = join_salted(
        labelled.select("doc_id", "digest", "label"),
        components,
        ["label"],
        "left",
        n_rows=n_sets,
    ).select("doc_id", "digest", F.coalesce("component", "label").alias("group"))
    min_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    component_ids = join_lookup(grouped, min_ids, "group").select(
        "digest", "component_id"
    )
    return join_salted(
        doc_digests, component_ids, ["digest"], "left", n_rows=n_docs
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_sets: int = BLOCK_SETS,
) -> tuple[DataFrame, DataFrame]:
    """Find the edges underlying `near_duplicate_groups`, without expanding duplicates into pairs.

    Returns `(doc_id, other_id, similarity)` between representatives, with the smaller id first, and
    `(doc_id, representative_id)` for all documents. Identical non-empty sets are represented by
    their minimum id. If only the groups are needed, they are much cheaper to compute than pairs.
    """
    min_jaccard = _as_fraction(threshold)
    doc_digests, n_docs, sets, _ = _build_gram_sets(docs, shingle_words, min_jaccard)
    tiles = _tiles_by_rare_gram(
        sets.withColumn("label", F.col("doc_id")), min_jaccard, block_sets
    )
    pairs = _join_tiles(
        tiles, partial(prefix_tree.similar_pairs, threshold=min_jaccard), _PAIRS_SCHEMA
    )
    representatives = sets.select("digest", F.col("doc_id").alias("chosen"))
    membership = join_salted(
        doc_digests, representatives, ["digest"], "left", n_rows=n_docs
    ).select("doc_id", F.coalesce("chosen", "doc_id").alias("representative_id"))
    return pairs.distinct(), membership


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the minimum id in each group, unchanged. Rows with a null id are kept."""
    docs = deduplicate_by_id(docs)
    groups = near_duplicate_groups(docs, shingle_words, threshold)
    return exclude_documents(
        docs, groups.where(F.col("doc_id") != F.col("component_id"))
    )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_gram_sets(docs: DataFrame, width: int, threshold: Fraction) -> tuple:
    """Return each document's set size and digest, and the distinct sets that could have a match."""
    texts = select_texts_with_unique_ids(docs)
    extract_shingles = partial(_extract_shingles, width)

    def compute_digests(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            shingles = extract_shingles(np.arange(len(chunk)), chunk["text"])
            bounds = np.searchsorted(shingles["doc_id"], np.arange(len(chunk) + 1))
            digests = [
                xxhash.xxh3_128_digest(shingles["key"][a:b])
                for a, b in pairwise(bounds)
            ]
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "size": np.diff(bounds), "digest": digests}
            )

    doc_digests = map_batches(
        texts, compute_digests, "doc_id long, size long, digest binary"
    )
    doc_digests, n_docs = store(doc_digests, "shingle-sets")
    distinct = doc_digests.groupBy("digest", "size").agg(
        F.min("doc_id").alias("doc_id")
    )
    shared = exchange_shared_keys(
        texts, extract_shingles, _encode_grams, _collect_grams
    )
    can_match = (
        F.col("n_shared") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    sets = shared.join(broadcast_if_within_limit(distinct, n_docs), "doc_id").where(
        can_match
    )
    return doc_digests, n_docs, *store(sets, "gram-sets")


def _extract_shingles(width: int, ids: np.ndarray, texts: pa.Array) -> Records:
    """Return the distinct shingles of each text, preserving the order of the texts."""
    words = find_words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    rows = np.repeat(np.arange(len(texts)), counts)
    starts = arrays.ranges(words.firsts, counts)
    widths = np.minimum(words.counts, width)
    keys = np.empty(len(rows), np.uint64)
    for shingle_width in np.unique(widths[widths > 0]).tolist():
        mask = (widths == shingle_width)[rows]
        keys[mask] = words.window_hashes(shingle_width, starts[mask])
    for doc_keys in np.split(keys, np.cumsum(counts)):
        doc_keys.sort()
    run_starts, _ = arrays.find_runs(rows, keys)
    return {"key": keys[run_starts].view(np.int64), "doc_id": ids[rows[run_starts]]}


def _encode_grams(shared: Records) -> Records:
    """Encode gram ids with the frequency in the high bits and the document set in the low bits."""
    rarity = -np.round(3 * np.log2(shared["count"])).astype(np.int64)
    return _aggregate_grams(
        {
            "doc_id": shared["doc_id"],
            "grams": rarity << 56 | shared["holders"] & ((1 << 56) - 1),
            "weights": np.ones(len(rarity), np.int32),
            "source": shared["first_doc"],
        }
    )


def _aggregate_grams(records: Records, key: str = "grams") -> Records:
    """Sum the weights into one record per document and `key`, sorted by both."""
    records = arrays.take(records, np.lexsort([records[key], records["doc_id"]]))
    run_starts, _ = arrays.find_runs(records["doc_id"], records[key])
    weights = np.add.reduceat(records["weights"], run_starts, dtype=np.int32)
    return arrays.take(records, run_starts) | {"weights": weights}


def _collect_grams(answers: Records) -> pa.RecordBatch:
    """Collect each document's grams, their rarity, and the `source` where most first appeared."""
    grams = _aggregate_grams(answers)
    sources = _aggregate_grams(grams, "source")
    sources = arrays.take(sources, np.lexsort([-sources["weights"], sources["doc_id"]]))
    doc_starts, counts = arrays.find_runs(grams["doc_id"])
    weights = grams["weights"]
    totals = np.add.reduceat(weights, doc_starts, dtype=np.int64)
    cumulative_weights = np.cumsum(weights) - np.repeat(
        np.cumsum(totals) - totals, counts
    )
    return pa.record_batch(
        {
            "doc_id": grams["doc_id"][doc_starts],
            "grams": arrays.to_list_array(grams["grams"], doc_starts),
            "weights": arrays.to_list_array(weights, doc_starts),
            "weights_up_to": arrays.to_list_array(
                cumulative_weights.astype(np.int32), doc_starts
            ),
            "n_shared": totals,
            "source": sources["source"][arrays.find_runs(sources["doc_id"])[0]],
            "rarity": np.add.reduceat((grams["grams"] >> 56) * weights, doc_starts),
        }
    )


def _connect_by_source(
    sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Return `(doc_id, label)`, where sets share a label only if they are connected.

    Large groups are split into blocks, linked by replicating the most typical set (`hub`) to each.
    """
    groups = sets.groupBy("source").agg(
        F.ceil(F.count("*") / block_sets).alias("n_blocks"),
        F.min_by("doc_id", F.struct(F.col("rarity") / F.col("size"), "doc_id")).alias(
            "hub"
        ),
    )
    joined = join_lookup(sets, groups.where("n_blocks > 1"), "source", "left").fillna(
        1, "n_blocks"
    )
    is_hub = F.col("doc_id").eqNullSafe(F.col("hub"))
    hash_block = F.array(F.pmod(F.xxhash64("doc_id"), "n_blocks"))
    blocks = F.when(is_hub, F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(
        hash_block
    )
    tiles = joined.withColumn("block", F.explode(blocks)).withColumns(
        {
            "tile": F.concat_ws("/", "source", "block"),
            "label": F.col("doc_id"),
            "turn": ~is_hub,
        }
    )

    def label_sets(tile: list[GramSet]) -> Iterator[tuple]:
        labels = prefix_tree.connect(tile, threshold)
        hub = tile[0].doc_id
        return (
            (doc, hub if label == labels[hub] else label)
            for doc, label in labels.items()
        )

    return _join_tiles(tiles, label_sets, _LABELS_SCHEMA).distinct()


def _build_candidate_groups(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `(doc_id, host, is_guest)` such that similar sets with different labels share a host.

    The overlap of two sets is at most the cumulative weight up to their rarest shared gram. This
    bounds which grams a set is indexed under, and its maximum partner size (`reach`). A gram's
    `host` is its most frequent label, so one shuffled copy of a set covers many grams.
    """
    grams = F.inline(
        F.arrays_zip(F.col("grams").alias("gram"), F.col("weights_up_to").alias("most"))
    )
    max_overlap = F.col("most").cast("long")
    size = F.col("size")
    max_size = (
        F.ceil(
            max_overlap
            * (threshold.numerator + threshold.denominator)
            / threshold.numerator
        )
        - size
    )
    entries = (
        sets.select("doc_id", "label", "size", grams)
        .where(max_overlap * threshold.denominator >= size * threshold.numerator)
        .select("doc_id", "label", "size", "gram", max_size.alias("reach"))
    )
    label_stats = entries.groupBy("gram", "label").agg(
        F.count("*").alias("n"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    gram_stats = label_stats.groupBy("gram").agg(
        F.sum("n").alias("count"),
        F.max("n").alias("n_main"),
        F.max(F.struct("n", "label"))["label"].alias("host"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    cross_label, _ = store(
        gram_stats.where(F.col("count") > F.col("n_main")), "unsettled-grams"
    )
    return (
        join_salted(entries, cross_label, ["gram"], counts=cross_label)
        .where((F.col("reach") >= F.col("least_size")) & (size <= F.col("most_reach")))
        .select("doc_id", "host", (F.col("label") != F.col("host")).alias("is_guest"))
        .distinct()
    )


def _tiles_by_rare_gram(
    sets: DataFrame, threshold: Fraction, block_sets: int
) -> DataFrame:
    """Replicate sets so that any two similar sets with different labels share a `tile`.

    Large candidate groups are split into host blocks (sets with the host label) and guest blocks
    (all others). Host sets are already connected, so their blocks are paired only with guest blocks.
    """
    candidates, n_candidates = store(
        _build_candidate_groups(sets, threshold), "meetings"
    )
    is_guest = F.col("is_guest")
    block_counts = candidates.groupBy("host").agg(
        F.ceil(F.count_if(is_guest) / block_sets).alias("guest_blocks"),
        F.ceil(F.count_if(~is_guest) / block_sets).alias("own_blocks"),
    )
    n_guest = F.col("guest_blocks")
    n_host = F.col("own_blocks")
    id_hash = F.xxhash64("doc_id")
    block = F.when(is_guest, F.pmod(id_hash, n_guest)).otherwise(
        n_guest + F.pmod(id_hash, n_host)
    )
    partner_blocks = F.sequence(
        F.lit(0), n_guest + F.when(is_guest, n_host).otherwise(0) - 1
    )
    tile = F.concat_ws(
        "/", "host", F.least("block", "partner"), F.greatest("block", "partner")
    )
    candidate_sets = sets.join(
        broadcast_if_within_limit(candidates, n_candidates), "doc_id"
    )
    return (
        join_lookup(
            candidate_sets, block_counts.where(n_guest + n_host > 2), "host", "left"
        )
        .select(
            "*", block.alias("block"), F.explode_outer(partner_blocks).alias("partner")
        )
        .withColumns({"tile": tile, "turn": F.col("label")})
    )


def _join_tiles(tiles: DataFrame, join_fn, schema: pa.Schema) -> DataFrame:
    """Apply `join_fn` to each tile's sets, sorted by `turn`, and return the resulting rows."""

    def join_partition(batches: Batches) -> Iterator[tuple]:
        for _, rows in groupby(
            chain.from_iterable(map(rows_of, batches)), itemgetter(0)
        ):
            yield from join_fn(
                [
                    GramSet(doc_id, label, size, grams.tolist(), weights.tolist())
                    for _, doc_id, label, size, grams, weights in rows
                ]
            )

    def join_and_batch(batches: Batches) -> Batches:
        for rows in batched(join_partition(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema)

    partitioned = tiles.select("tile", "turn", *GramSet._fields).repartition("tile")
    ordered = partitioned.sortWithinPartitions("tile", "turn", "doc_id").drop("turn")
    return map_batches(ordered, join_and_batch, from_arrow_schema(schema))
