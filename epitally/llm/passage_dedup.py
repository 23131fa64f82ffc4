"""Deduplicate exact and near-duplicate passages across documents using collinear chaining.

1. Join seeds (word n-grams sampled by winnowing) to their first occurrence.
2. Chain the matches between a document and each earlier source, applying a gap penalty.
3. Align each chain against the source's words, which are fetched in fixed-size pages.
4. Chain and align any uncovered seeds against the other earlier documents that contain them.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epitally.llm import arrays, chaining
from epitally.llm.arrays import Records
from epitally.llm.chaining import Match
from epitally.llm.corpus import (
    broadcast_if_within_limit,
    split_batches,
    rows_of,
    store,
    select_texts_with_unique_ids,
)
from epitally.llm.passage_sources import (
    CHAINS_SCHEMA,
    PAGE_WORDS,
    SEED_TYPE,
    build_chain_row,
    find_additional_chains,
)
from epitally.llm.shared_keys import exchange_shared_keys
from epitally.llm.words import find_words
from epitally.operators.skew import join_salted
from epitally.session import Batches, map_batches

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
        "source_start": pa.int32(),
        "source_end": pa.int32(),
        "identity": pa.float64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "passages": pa.list_(_PASSAGE_TYPE),
        "text": pa.string(),
    }
)


@dataclass(frozen=True)
class PassageRules:
    """Thresholds and search parameters for detecting duplicate passages.

    A passage needs an alignment identity of at least `min_identity` and at least
    `words * min_identity` matching words. Exact duplicates of `words` words are always detected.
    Near-duplicates are detected if seeds cover at least `min_seeded` of their words; every
    unedited run of `seed_words + seed_spacing - 1` words contains a seed. `gap_cost` is the
    chaining penalty per word skipped in either text.
    """

    words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    seed_spacing: int = 4
    min_seeded: int = 15
    gap_cost: float = 0.125

    def __post_init__(self):
        if (
            not 0.5 <= self.min_identity < 1
            or not 0 < self.min_seeded <= self.min_equal
        ):
            raise ValueError(
                "need 0.5 <= min_identity < 1, and min_seeded within a passage"
            )

    @property
    def min_equal(self) -> int:
        """Minimum matching words per passage; also a chain's maximum gap and extension."""
        return math.ceil(round(self.words * self.min_identity, 6))

    @property
    def reach(self) -> int:
        """How far a passage of `words` words can extend on either side of one of its seeds."""
        return self.words - self.seed_words

    @property
    def edit_cost(self) -> float:
        """Number of matching words needed to offset one edit."""
        return round(self.min_identity / (1 - self.min_identity), 6)


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove passages that also appear in a document with a lower ID.

    Returns `(doc_id, n_words, n_removed, passages, text)`. Words are split on ASCII whitespace and
    compared after ASCII lowercasing. `passages` lists the word span, source and alignment identity
    of each passage; spans may overlap. `text` is the remaining text, unchanged if nothing is removed.

    Null and empty texts become empty strings, and long texts are never truncated. Duplicates within
    a document are retained. Among identical texts, the one with the lowest ID is preserved. Rows
    with a null ID are dropped, and duplicate IDs are reduced to the row with the maximum text.
    Empty input produces empty output.
    """
    texts = select_texts_with_unique_ids(docs)
    shared = exchange_shared_keys(
        texts,
        partial(_extract_seeds, rules),
        _match,
        partial(_collect_chains_and_seeds, rules),
    )
    shared, _ = store(shared, "chains")
    seeds = shared.where(F.col("seeds").isNotNull()).select("doc_id", "seeds")
    chains = shared.where(F.col("source_id").isNotNull()).drop("seeds")

    initial_passages, n_initial = store(
        _align_passages(rules, texts, chains), "passages"
    )
    chains = find_additional_chains(
        rules, texts, seeds, broadcast_if_within_limit(initial_passages, n_initial)
    )
    chains, n_additional = store(chains, "chains")
    passages = initial_passages
    if n_additional:
        additional_passages, _ = store(
            _align_passages(rules, texts, chains), "passages"
        )
        grouped_passages = initial_passages.union(additional_passages).groupBy("doc_id")
        passages = grouped_passages.agg(
            F.flatten(F.collect_list("passages")).alias("passages")
        )
    texts_with_passages = texts.join(
        broadcast_if_within_limit(passages, n_initial + n_additional), "doc_id", "left"
    )
    return map_batches(
        texts_with_passages, _remove_passages, from_arrow_schema(_RESULT_SCHEMA)
    )


def _align_passages(
    rules: PassageRules, texts: DataFrame, chains: DataFrame
) -> DataFrame:
    """Align chains to their sources, returning `(doc_id, passages)` for documents with chains."""
    doc_ids = chains.select(
        F.explode(F.array("doc_id", "source_id")).alias("doc_id")
    ).distinct()
    texts = texts.join(
        broadcast_if_within_limit(*store(doc_ids, "chained-ids")), "doc_id", "left_semi"
    )
    page = F.explode(F.sequence("first_page", "last_page")).alias("page")
    page_requests = chains.select("doc_id", "source_id", page)
    fetched_pages = join_salted(
        page_requests, _fetch_source_pages(texts, page_requests), ["source_id", "page"]
    )
    pages_by_doc = fetched_pages.groupBy("doc_id").agg(
        F.collect_set(F.struct("source_id", "page", "words")).alias("pages")
    )
    chains_by_doc = chains.groupBy("doc_id").agg(
        F.collect_list(F.struct(*CHAINS_SCHEMA.names[1:])).alias("chains")
    )
    alignment_inputs = texts.join(chains_by_doc, "doc_id").join(pages_by_doc, "doc_id")
    schema = pa.schema(
        [_RESULT_SCHEMA.field("doc_id"), _RESULT_SCHEMA.field("passages")]
    )

    def align_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches):
            passages = [
                _align_document(rules, text.encode().lower().split(), doc_chains, pages)
                for _, text, doc_chains, pages in rows_of(chunk)
            ]
            yield pa.record_batch([chunk["doc_id"], passages], schema)

    return map_batches(alignment_inputs, align_batches, from_arrow_schema(schema))


def _extract_seeds(rules: PassageRules, ids: np.ndarray, texts: pa.Array) -> Records:
    """Extract short and long n-gram seeds by winnowing.

    Short seeds tolerate edits. Long seeds detect passages whose parts first occur far apart.
    """
    words = find_words(pc.ascii_lower(texts))
    seed_sets = []
    for length, spacing in (
        (rules.seed_words, rules.seed_spacing),
        (rules.min_equal, rules.words - rules.min_equal + 1),
    ):
        hashes = arrays.window_hashes(words.hashes, length)
        rows, windows = words.windows(length + spacing - 1)
        positions = arrays.sliding_argmin(hashes, spacing)[windows]
        run_starts, _ = arrays.find_runs(positions)
        rows = rows[run_starts]
        positions = positions[run_starts]
        seed_sets.append(
            {
                "key": arrays.mix_hash64(hashes[positions]).view(np.int64),
                "doc_id": ids[rows],
                "start": (positions - words.firsts[rows]).astype(np.int32),
                "length": np.full(len(rows), length, np.int16),
            }
        )
    return arrays.concatenate(seed_sets)


def _match(shared: Records) -> Records:
    return {
        "source_id": shared["first_doc"],
        "shift": shared["first_start"] - shared["start"],
        **{
            name: shared[name] for name in ("doc_id", "start", "length", "key", "count")
        },
    }


def _collect_chains_and_seeds(rules: PassageRules, seeds: Records) -> pa.RecordBatch:
    """Return one row per first-occurrence chain, plus one row of short `seeds` per document."""
    is_repeat = seeds["doc_id"] != seeds["source_id"]
    short_seeds = arrays.take(
        seeds | {"repeats": is_repeat}, seeds["length"] == rules.seed_words
    )
    short_seeds = arrays.take(
        short_seeds, np.lexsort([short_seeds["start"], short_seeds["doc_id"]])
    )
    doc_offsets, _ = arrays.find_runs(short_seeds["doc_id"])
    structs = pa.StructArray.from_arrays(
        [short_seeds[field.name] for field in SEED_TYPE], fields=list(SEED_TYPE)
    )
    seeds_by_doc = {
        "doc_id": short_seeds["doc_id"][doc_offsets],
        "seeds": arrays.to_list_array(structs, doc_offsets),
    }

    del seeds["key"], seeds["count"]
    tables = [
        pa.table(_chain_seeds(rules, arrays.take(seeds, is_repeat))),
        pa.table(seeds_by_doc),
    ]
    combined = pa.concat_tables(tables, promote_options="default")
    return pa.record_batch(
        [column.combine_chunks() for column in combined.columns], combined.schema
    )


def _chain_seeds(rules: PassageRules, seeds: Records) -> pa.RecordBatch:
    seeds["end"] = seeds["start"] + seeds.pop("length")
    merged = arrays.merge_spans(seeds, ["doc_id", "source_id", "shift"])
    rows = zip(
        *(
            merged[name].tolist()
            for name in ("doc_id", "start", "end", "source_id", "shift")
        )
    )
    chain_rows, max_gap = [], rules.min_equal
    for doc_id, doc_rows in groupby(rows, itemgetter(0)):
        pruned = _prune_redundant_matches(
            sorted(row[1:] for row in doc_rows), rules.min_equal
        )
        for source_id, source_rows in groupby(
            sorted(pruned, key=itemgetter(2, 0)), itemgetter(2)
        ):
            matches = [
                Match(start, start + shift, end - start)
                for start, end, _, shift in source_rows
            ]
            if sum(match.length for match in matches) < rules.min_seeded:
                continue
            for chain in chaining.chains(matches, rules.gap_cost, max_gap):
                if sum(match.length for match in chain) >= rules.min_seeded:
                    chain_rows.append(build_chain_row(rules, doc_id, source_id, chain))
    return pa.RecordBatch.from_struct_array(
        pa.array(chain_rows, pa.struct(CHAINS_SCHEMA))
    )


def _prune_redundant_matches(
    matches: list[tuple], min_passage_length: int
) -> list[tuple]:
    """Drop matches already covered by matches of at least `min_passage_length` words.

    `matches` must be sorted `(start, end, ...)` tuples.
    """
    covering = []
    for match in matches:
        start, end = match[:2]
        if end - start >= min_passage_length and (
            not covering or end > covering[-1][1]
        ):
            while len(covering) > 1 and covering[-2][1] >= start:
                covering.pop()
            covering.append(match)
    retained, index = list(covering), 0
    for match in matches:
        start, end = match[:2]
        while index < len(covering) and covering[index][0] <= start:
            index += 1
        if end - start < min_passage_length and not (
            index and end <= covering[index - 1][1]
        ):
            retained.append(match)
    return retained


def _fetch_source_pages(texts: DataFrame, page_requests: DataFrame) -> DataFrame:
    """Return one `(source_id, page, words)` row per distinct requested page."""
    pages_by_source = page_requests.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("page").alias("pages")
    )
    words = F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0).alias("words")
    sources = texts.join(pages_by_source, "doc_id").select("doc_id", "pages", words)
    page_words = F.slice("words", F.col("page") * PAGE_WORDS + 1, PAGE_WORDS)
    return sources.withColumn("page", F.explode("pages")).select(
        F.col("doc_id").alias("source_id"),
        "page",
        F.array_join(page_words, " ").cast("binary").alias("words"),
    )


def _remove_passages(batches: Batches) -> Batches:
    token_pattern = re.compile(rf"{_WORD_PATTERN}\s*".encode())
    for chunk in split_batches(batches):
        results = []
        for doc_id, text, doc_passages in zip(*chunk.to_pydict().values()):
            text_bytes = text.encode()
            words = text_bytes.split()
            passages = _drop_nested_passages(
                tuple(passage.values()) for passage in doc_passages or ()
            )
            n_removed = 0
            if passages:
                tokens = token_pattern.findall(text_bytes)
                output_parts = [
                    text_bytes[: len(text_bytes) - len(text_bytes.lstrip())]
                ]
                prev_end = 0
                for start, end, *_ in passages:
                    output_parts += tokens[prev_end:start]
                    n_removed = n_removed + end - max(start, prev_end)
                    prev_end = end
                text = b"".join(output_parts + tokens[prev_end:]).decode()
            results.append((doc_id, len(words), n_removed, passages, text))
        yield pa.record_batch(list(zip(*results)), _RESULT_SCHEMA)


def _align_document(
    rules: PassageRules, words: list[bytes], chains, pages
) -> list[tuple]:
    """Align one document's chains and return the resulting passages."""
    page_words = {
        (page["source_id"], page["page"]): page["words"].lower().split()
        for page in pages
    }
    passages = (
        passage
        for chain in chains
        for passage in _align_chain(rules, words, page_words, **chain)
    )
    return _drop_nested_passages(passages)


def _drop_nested_passages(passages: Iterator[tuple]) -> list[tuple]:
    """Sort passages by start position and drop any contained in another passage."""
    outermost = []
    for passage in sorted(
        passages, key=lambda passage: (passage[0], -passage[1], passage[2:])
    ):
        if not outermost or passage[1] > outermost[-1][1]:
            outermost.append(passage)
    return outermost


def _align_chain(
    rules: PassageRules,
    words: list[bytes],
    page_words: dict[tuple[int, int], list[bytes]],
    source_id: int,
    first_page: int,
    last_page: int,
    matches: np.ndarray,
) -> Iterator[tuple]:
    source_words = []
    source_offset = first_page * PAGE_WORDS
    for page in range(first_page, last_page + 1):
        source_words += page_words.get((source_id, page), ())
    chain = [
        Match(*match)
        for match in (matches.reshape(-1, 3) - [0, source_offset, 0]).tolist()
    ]
    for alignment in chaining.align(
        chain, words, source_words, rules.edit_cost, rules.min_equal
    ):
        if alignment.n_equal >= rules.min_equal:
            source_span = (
                alignment.source_start + source_offset,
                alignment.source_end + source_offset,
            )
            identity = alignment.n_equal / (alignment.n_equal + alignment.n_edits)
            yield alignment.start, alignment.end, source_id, *source_span, identity
