"""Search for a passage's source among all earlier documents that contain its seeds.

The first occurrences of a passage's seeds may be spread across documents that each contain only
part of it. Each seed not yet covered by a passage therefore becomes a query (`asks` is true). Its
context window is aligned against each earlier occurrence (a candidate) in turn until a passage
covers the seed. The prefilters never discard a passage of `rules.words` aligned words.

Repeated words or phrases produce the same seed many times. Nearby occurrences form one seed group
with a shared context window, so two repetitive runs are compared once rather than once per seed.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm import arrays, chaining
from epitally.llm.chaining import Match
from epitally.llm.corpus import (
    broadcast_if_within_limit,
    split_batches,
    join_lookup,
    store,
)
from epitally.llm.words import find_words
from epitally.operators.skew import get_hot_key_threshold
from epitally.session import Batches, map_batches

if TYPE_CHECKING:
    from epitally.llm.passage_dedup import PassageRules

PAGE_WORDS = 128
CHAINS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "first_page": pa.int32(),
        "last_page": pa.int32(),
        "matches": pa.list_(pa.int32()),
    }
)
# A short seed shared by multiple documents. `count` is its number of occurrences, and `repeats` is
# true if an earlier document contains it.
SEED_TYPE = pa.struct(
    {"start": pa.int32(), "key": pa.int64(), "count": pa.int64(), "repeats": pa.bool_()}
)

# Seed groups per block of a key, and seed groups a task holds in memory at once. A key's query and
# candidate blocks are cross-joined, so neither size affects which pairs are compared.
_BLOCK_PLACES, _BUCKET_PLACES = 2048, 10_000
# Seeds in a group start within this many words, so their offsets fit in a signed 64-bit bitmask.
_SEED_GROUP_WORDS = 63


def build_chain_row(
    rules: "PassageRules", doc_id: int, source_id: int, chain: list[Match]
) -> tuple:
    """Build a `CHAINS_SCHEMA` row, including the source pages the chain may extend into."""
    first_page = max(chain[0].source_start - rules.min_equal, 0) // PAGE_WORDS
    last_page = (chain[-1].source_end + rules.min_equal - 1) // PAGE_WORDS
    return (
        doc_id,
        source_id,
        first_page,
        last_page,
        [n for match in chain for n in match],
    )


def find_additional_chains(
    rules: "PassageRules", texts: DataFrame, seeds: DataFrame, passages: DataFrame
):
    """Return `CHAINS_SCHEMA` rows for seeds in `seeds(doc_id, seeds)` not covered by `passages`."""
    seeds_with_passages = seeds.join(passages, "doc_id", "left")
    queries = map_batches(
        seeds_with_passages,
        partial(_find_uncovered_seeds, rules),
        "doc_id long, start int, key long",
    )
    queries, _ = store(queries, "open-seeds")
    query_keys = queries.groupBy("key").agg(F.max("doc_id").alias("last_doc"))
    candidates = join_lookup(
        seeds.select("doc_id", F.inline("seeds")), query_keys, "key"
    )
    candidates = candidates.where(F.col("doc_id") < F.col("last_doc")).select(
        *queries.columns
    )
    tagged_seeds = queries.withColumn("asks", F.lit(True)).union(
        candidates.withColumn("asks", F.lit(False))
    )
    seed_groups, _ = store(_group_nearby_seeds(tagged_seeds), "seed-places")
    seed_groups, n_groups = store(_assign_tiles(seed_groups), "seed-tiles")

    groups_by_doc = seed_groups.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "offsets", "asks", "tile")).alias("places")
    )
    doc_ids = broadcast_if_within_limit(
        *store(seed_groups.select("doc_id").distinct(), "placed-ids")
    )
    contexts = map_batches(
        texts.join(doc_ids, "doc_id", "left_semi").join(
            groups_by_doc.hint("merge"), "doc_id"
        ),
        partial(_contexts, rules),
        "doc_id long, start int, offsets long, asks boolean, tile long, words binary",
    )
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(8 * n_partitions, math.ceil(n_groups / _BUCKET_PLACES))
    chains = (
        contexts.withColumn("bucket", F.pmod("tile", F.lit(n_buckets)))
        # Buckets are small but CPU-intensive, so prevent AQE from coalescing partitions by size.
        .repartition(max(n_partitions, math.ceil(n_groups / _BUCKET_PLACES)), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _search_bucket(rules, bucket),
            from_arrow_schema(CHAINS_SCHEMA).add("start", "integer"),
        )
    )
    earliest_chain = F.min(F.struct(*CHAINS_SCHEMA.names[1:])).alias("chain")
    return (
        chains.groupBy("doc_id", "start")
        .agg(earliest_chain)
        .select("doc_id", "chain.*")
        .distinct()
    )


def _flatten(lists: pa.ListArray) -> tuple[np.ndarray, arrays.Records]:
    """Flatten lists of structs into parent row indices and one array per field."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    structs = lists.flatten()
    fields = {
        f.name: structs.field(f.name).to_numpy(zero_copy_only=False)
        for f in structs.type
    }
    return np.repeat(np.arange(len(lists)), lengths), fields


def _find_uncovered_seeds(rules: "PassageRules", batches: Batches) -> Batches:
    """Yield repeated seeds that overlap no passage and could be the rarest such seed in a chain.

    The rarest seed is enough to locate the source, which avoids searching for most common phrases.
    """
    for batch in batches:
        rows, seeds = _flatten(batch["seeds"])
        seeds = arrays.take(seeds | {"row": rows}, seeds["repeats"])
        positions = (seeds["row"] << 32) + seeds["start"]
        rows, passages = _flatten(batch["passages"])
        covered = arrays.merge_spans(passages | {"row": rows}, ["row"])
        n_preceding = np.searchsorted(
            (covered["row"] << 32) + covered["start"], positions + rules.seed_words
        )
        covered_ends = np.append(0, (covered["row"] << 32) + covered["end"])[
            n_preceding
        ]
        is_uncovered = positions >= covered_ends

        uncovered_idx = np.flatnonzero(is_uncovered)
        window_starts = np.searchsorted(
            positions, positions[uncovered_idx] - rules.reach
        )
        n_neighbours = (
            np.searchsorted(positions, positions[uncovered_idx] + rules.reach, "right")
            - window_starts
        )
        seed_idx = np.repeat(uncovered_idx, n_neighbours)
        neighbour_idx = arrays.ranges(window_starts, n_neighbours)
        is_eligible = ~is_uncovered[neighbour_idx] | (
            seeds["count"][neighbour_idx] >= seeds["count"][seed_idx]
        )
        seed_idx = seed_idx[is_eligible]
        neighbour_idx = neighbour_idx[is_eligible]
        added_coverage = np.diff(positions[neighbour_idx], prepend=0).clip(
            max=rules.seed_words
        )
        added_coverage[arrays.find_runs(seed_idx)[0]] = rules.seed_words
        queries = arrays.take(
            seeds,
            np.bincount(seed_idx, added_coverage, len(positions)) >= rules.min_seeded,
        )
        columns = [
            batch["doc_id"].take(queries["row"]),
            queries["start"],
            queries["key"],
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "key"])


def _group_nearby_seeds(seeds: DataFrame) -> DataFrame:
    """Group nearby identical seeds into their minimum `start` and a bitmask of `offsets` from it."""
    start = F.col("start")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), start % _SEED_GROUP_WORDS)
    offsets = F.call_function(
        "shiftright", F.bit_or(bit), F.min(start) % _SEED_GROUP_WORDS
    )
    return (
        seeds.groupBy(
            "doc_id", "key", "asks", F.floor(start / _SEED_GROUP_WORDS).alias("cell")
        )
        .agg(F.min(start).alias("start"), offsets.alias("offsets"))
        .drop("cell")
    )


def _assign_tiles(seed_groups: DataFrame) -> DataFrame:
    """Replicate each seed group per `tile`, a (query block, candidate block) pair for its key."""
    block_size = min(_BLOCK_PLACES, get_hot_key_threshold(seed_groups.sparkSession))
    is_query = F.col("asks")
    block_counts = seed_groups.groupBy("key").agg(
        F.ceil(F.count_if(is_query) / block_size).alias("n_asking"),
        F.ceil(F.count_if(~is_query) / block_size).alias("n_holding"),
    )
    n_blocks = F.when(is_query, F.col("n_asking")).otherwise(F.col("n_holding"))
    n_opposite_blocks = F.col("n_asking") + F.col("n_holding") - n_blocks
    block_id = F.pmod(F.xxhash64("doc_id", "start"), n_blocks)
    tile = F.when(is_query, F.xxhash64("key", block_id, "other")).otherwise(
        F.xxhash64("key", "other", block_id)
    )
    return (
        join_lookup(seed_groups, block_counts, "key")
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), n_opposite_blocks - 1))
        )
        .select("doc_id", "start", "offsets", "asks", tile.alias("tile"))
    )


def _contexts(rules: "PassageRules", batches: Batches) -> Batches:
    """Yield each seed group with its hashed context `words`, zero-padded at text boundaries."""
    width = 2 * rules.reach + rules.seed_words
    for chunk in split_batches(batches):
        words = find_words(pc.ascii_lower(chunk["text"]))
        doc_offsets = words.firsts + rules.reach * np.arange(len(chunk))
        padded = np.zeros(len(words.hashes) + rules.reach * (len(chunk) + 1), np.uint32)
        hashes = arrays.mix_hash64(words.hashes).astype(np.uint32) | np.uint32(1)
        padded[arrays.ranges(doc_offsets + rules.reach, words.counts)] = hashes
        rows, seed_groups = _flatten(chunk["places"])
        for batch_start in range(0, len(rows), _BUCKET_PLACES):
            batch_slice = slice(batch_start, batch_start + _BUCKET_PLACES)
            starts = doc_offsets[rows[batch_slice]] + seed_groups["start"][batch_slice]
            contexts = [
                padded[start : start + width + offsets.bit_length() - 1].tobytes()
                for start, offsets in zip(
                    starts.tolist(), seed_groups["offsets"][batch_slice].tolist()
                )
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows[batch_slice]),
                    **arrays.take(seed_groups, batch_slice),
                    "words": pa.array(contexts, pa.binary()),
                }
            )


def _grams(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each row's n-grams of `width` words, using 0 for those that extend beyond the text."""
    hashes = arrays.window_hashes(words.T.astype(np.uint64), width).T
    return hashes * ((words[:, : hashes.shape[1]] != 0) & (words[:, width - 1 :] != 0))


def _search_bucket(rules: "PassageRules", bucket: pa.Table) -> pa.Table:
    """For each query seed, return the covering chain with the earliest source in its tile."""
    bucket = bucket.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    ids, starts, is_query, tiles = (
        bucket[name].to_numpy() for name in ("doc_id", "start", "asks", "tile")
    )
    contexts = bucket["words"].to_pylist()
    query_offsets = (bucket["offsets"].to_numpy() * is_query).tolist()
    # Identical contexts align identically, so deduplicate them. Each group is represented by its
    # earliest row for candidates and its latest row for queries.
    rows_by_context = {}
    for row, context_key in enumerate(zip(query_offsets, tiles.tolist(), contexts)):
        rows_by_context.setdefault(context_key, []).append(row)
    context_groups = list(rows_by_context.values())
    unique_rows = np.array(
        [rows[-1] if is_query[rows[0]] else rows[0] for rows in context_groups]
    )
    n_bytes = max(map(len, contexts))
    padded = b"".join(contexts[row].ljust(n_bytes, b"\0") for row in unique_rows)
    words = np.frombuffer(padded, np.uint32).reshape(len(unique_rows), -1)

    results = []
    grams = _grams(words, rules.seed_words)
    queries_and_candidates = np.flatnonzero(is_query[unique_rows]), np.flatnonzero(
        ~is_query[unique_rows]
    )
    for query, sources in _find_candidates(
        rules,
        words,
        grams,
        ids[unique_rows],
        tiles[unique_rows],
        *queries_and_candidates,
    ):
        offsets = query_offsets[unique_rows[query]]
        seeds = {
            rules.reach + n for n in range(offsets.bit_length()) if offsets >> n & 1
        }
        for source, start, end in sources:
            seeds_in_span = {
                seed for seed in seeds if start <= seed <= end - rules.seed_words
            }
            pair = [query, source]
            source_row = unique_rows[source]
            for chain, covered in _find_covering_chains(
                rules, words[pair], grams[pair], seeds_in_span
            ):
                seeds -= covered
                for row in context_groups[query]:
                    if ids[source_row] < ids[row]:
                        shifts = (starts[[row, source_row]] - rules.reach).tolist()
                        shifted_chain = [
                            Match(*match)
                            for match in np.add(chain, [*shifts, 0]).tolist()
                        ]
                        chain_row = build_chain_row(
                            rules, *ids[[row, source_row]].tolist(), shifted_chain
                        )
                        results += [(*chain_row, shifts[0] + seed) for seed in covered]
            if not seeds:
                break
    schema = CHAINS_SCHEMA.append(pa.field("start", pa.int32()))
    return pa.Table.from_struct_array(pa.array(results, pa.struct(schema)))


def _find_candidates(
    rules: "PassageRules",
    words: np.ndarray,
    grams: np.ndarray,
    ids: np.ndarray,
    tiles: np.ndarray,
    queries: np.ndarray,
    holders: np.ndarray,
) -> Iterator[tuple[int, Iterator[tuple[int, int, int]]]]:
    """Yield each query with the earlier candidates in its tile that overlap enough for a passage.

    `queries` and `holders` are the query and candidate row indices. Each candidate is returned with
    the span of query words that bounds any such passage.

    An alignment starts and ends with a matching n-gram, and the two are too far apart to fit in one
    short window. The most expensive window to look up, such as a licence line, can thus be skipped.
    """
    anchor_length = min(rules.seed_words, math.floor(rules.edit_cost) + 1)
    grams = grams if anchor_length == rules.seed_words else _grams(words, anchor_length)
    keys = grams ^ tiles.view(np.uint64)[:, None]
    rows, columns = np.nonzero(grams[holders])
    index_keys = keys[holders[rows], columns]
    order = np.argsort(index_keys, kind="stable")
    index_keys = index_keys[order]
    postings = holders[rows[order]]
    unique_idx, _ = arrays.find_runs(index_keys, postings)
    index_keys = index_keys[unique_idx]
    postings = postings[unique_idx]
    if not len(index_keys):
        return
    run_starts, run_lengths = arrays.find_runs(index_keys)
    run_idx = np.searchsorted(index_keys[run_starts], keys[queries]).clip(
        max=len(run_starts) - 1
    )
    posting_starts = run_starts[run_idx]
    posting_counts = run_lengths[run_idx] * (
        (index_keys[posting_starts] == keys[queries])
        & (ids[postings[posting_starts]] < ids[queries, None])
    )

    min_distance, columns = max(rules.min_equal - anchor_length, 0), np.arange(
        grams.shape[1]
    )
    prefix_sums = np.pad(posting_counts.cumsum(1), ((0, 0), (1, 0)))
    skip_starts = (
        prefix_sums[:, min_distance:]
        - prefix_sums[:, : prefix_sums.shape[1] - min_distance]
    ).argmax(1)[:, None]
    posting_counts[
        (columns >= skip_starts) & (columns < skip_starts + min_distance)
    ] = 0

    # Each edit breaks at most one bigram of matching words.
    bigrams = _grams(words, 2)
    min_bigrams = 2 * rules.min_equal - rules.words - 1

    def filter_candidates(
        query: int, candidates: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        # One of the first candidates usually matches, so filter the rest lazily in batches.
        for sources in filter(len, np.split(candidates, [16, 256])):
            sources = sources[
                _isin_sorted(bigrams[sources], bigrams[query]).sum(1) >= min_bigrams
            ]
            is_shared = _isin_sorted(grams[sources], grams[query])
            sources = sources[
                columns[-1] - is_shared[:, ::-1].argmax(1) - is_shared.argmax(1)
                >= min_distance
            ]
            if len(sources):
                for row, start, end in _find_dense_spans(
                    rules, words[query], words[sources]
                ):
                    query_words = words[query, start:end].tolist()
                    source_words = words[sources[row]].tolist()
                    if (
                        chaining.lcs_length(query_words, source_words)
                        >= rules.min_equal
                    ):
                        yield sources[row], start, end

    for query, starts, counts in zip(queries, posting_starts, posting_counts):
        if counts.any():
            starts, first_idx = np.unique(starts[counts > 0], return_index=True)
            sources = np.unique(
                postings[arrays.ranges(starts, counts[counts > 0][first_idx])]
            )
            yield query, filter_candidates(query, sources[ids[sources] < ids[query]])


def _find_dense_spans(
    rules: "PassageRules", words: np.ndarray, sources: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield the index and query span of each source sharing enough words with the query context.

    A word missing from the other text is an edit in any alignment, so too many of them end a
    passage. Within the span, a word's matches are bounded by its lower count in the two texts.
    """
    vocab, word_ids = np.unique(words, return_inverse=True)
    source_word_ids = np.searchsorted(vocab, sources).clip(max=len(vocab) - 1)
    in_vocab = (vocab[source_word_ids] == sources) & (sources != 0)
    flat_idx = (np.arange(len(sources))[:, None] * len(vocab) + source_word_ids)[
        in_vocab
    ]
    source_counts = np.bincount(flat_idx, minlength=len(sources) * len(vocab)).reshape(
        len(sources), -1
    )
    rows = np.flatnonzero(
        np.minimum(source_counts, np.bincount(word_ids)).sum(1) >= rules.min_equal
    )
    if not len(rows):
        return

    grams = _grams(words[None], rules.seed_words)[
        0, rules.reach : rules.reach + _SEED_GROUP_WORDS
    ]
    last_seed = rules.reach + np.flatnonzero(grams == grams[0])[-1]
    is_shared = source_counts[rows][:, word_ids] > 0
    word_scores = np.where(is_shared, 1, -math.floor(rules.edit_cost))
    score_after = word_scores.cumsum(1)
    score_before = score_after - word_scores
    can_start = is_shared & (
        score_before <= score_after[:, rules.reach :].max(1, keepdims=True)
    )
    can_end = is_shared & (
        score_after >= score_before[:, : last_seed + 1].min(1, keepdims=True)
    )
    starts = can_start.argmax(1)
    ends = len(words) - can_end[:, ::-1].argmax(1)

    prefix_counts = np.zeros((len(words) + 1, len(vocab)), np.int32)
    np.cumsum(words[:, None] == vocab, 0, out=prefix_counts[1:])
    overlap_counts = np.minimum(
        source_counts[rows], prefix_counts[ends] - prefix_counts[starts]
    )
    in_span = in_vocab[rows] & (
        np.take_along_axis(overlap_counts, source_word_ids[rows], 1) > 0
    )
    is_dense = (overlap_counts.sum(1) >= rules.min_equal) & _has_dense_run(
        rules, in_span
    )
    columns = np.arange(len(words))
    is_shared &= (columns >= starts[:, None]) & (columns < ends[:, None])
    is_dense &= _has_dense_run(rules, is_shared)
    yield from zip(
        rows[is_dense].tolist(), starts[is_dense].tolist(), ends[is_dense].tolist()
    )


def _has_dense_run(rules: "PassageRules", mask: np.ndarray) -> np.ndarray:
    """Return whether each row would contain a passage if every word flagged in `mask` matched."""
    ranks = np.arange(mask.shape[1])
    n = rules.min_equal
    scores = ranks - math.floor(rules.edit_cost) * (
        np.argsort(~mask, 1, kind="stable") - ranks
    )
    running_min = np.minimum.accumulate(scores, 1)[:, : len(ranks) - n + 1]
    return (
        (scores[:, n - 1 :] + 1 >= running_min)
        & (ranks[n - 1 :] < mask.sum(1)[:, None])
    ).any(1)


def _isin_sorted(hashes: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    lookup = np.sort(lookup)
    return (lookup.take(np.searchsorted(lookup, hashes), mode="clip") == hashes) & (
        hashes != 0
    )


def _find_matches(rules: "PassageRules", grams: np.ndarray) -> list[Match]:
    """Return the maximal runs of matching n-grams between two contexts, ordered by diagonal."""
    padded = np.zeros((grams.shape[1] + 2,) * 2, bool)
    match_matrix = padded[1:-1, 1:-1]
    match_matrix[:] = (grams[0, :, None] == grams[1]) & (grams[1] != 0)

    def find_run_boundaries(neighbours: np.ndarray) -> list[tuple[int, int]]:
        starts, source_starts = np.divmod(
            np.flatnonzero(match_matrix & ~neighbours), len(match_matrix)
        )
        return sorted(zip((source_starts - starts).tolist(), starts.tolist()))

    return [
        Match(first, first + shift, last - first + rules.seed_words)
        for (shift, first), (_, last) in zip(
            find_run_boundaries(padded[:-2, :-2]), find_run_boundaries(padded[2:, 2:])
        )
    ]


def _find_covering_chains(
    rules: "PassageRules", words: np.ndarray, grams: np.ndarray, seeds: set[int]
) -> Iterator[tuple[list[Match], set[int]]]:
    """Yield chains between two contexts that align to passages, with the `seeds` each covers."""
    if not seeds:
        return
    uncovered = set(seeds)
    matches = _find_matches(rules, grams)

    def pop_covered_seeds(start: int, end: int) -> set[int]:
        covered = {
            seed for seed in uncovered if start <= seed <= end - rules.seed_words
        }
        uncovered.difference_update(covered)
        return covered

    # Long matches need no alignment. This avoids building many chains for texts that repeat a word.
    for match in sorted(matches, key=lambda match: -match.length):
        if match.length >= rules.min_equal and (
            covered := pop_covered_seeds(match.start, match.end)
        ):
            yield [match], covered
    if not uncovered:
        return

    # Replace the query's zero padding with None so it cannot match the source's padding.
    query_words = [word or None for word in words[0].tolist()]
    source_words = words[1].tolist()
    for chain in chaining.chains(sorted(matches), rules.gap_cost, rules.min_equal):
        if uncovered and sum(match.length for match in chain) >= rules.min_seeded:
            for alignment in chaining.align(
                chain, query_words, source_words, rules.edit_cost, rules.min_equal
            ):
                if alignment.n_equal >= rules.min_equal and (
                    covered := pop_covered_seeds(alignment.start, alignment.end)
                ):
                    yield chain, covered
