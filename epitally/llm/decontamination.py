"""Detect benchmark contamination in documents using SimHash over shingle-sized windows.

A document window matches an item's shingle if their fingerprints are within the Hamming radius.
The item's score is computed from these matches, so edited windows can also contribute.

Each item is indexed by its anchors: enough of its highest-weight shingles that the rest cannot
reach the threshold. Documents are fingerprinted at every word, so any copy that reaches the
threshold matches an anchor. The spans around a matching window are candidates, which are verified
against the full item. Documents are scanned map-side; only candidates are shuffled.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.llm import simhash
from epitally.llm.corpus import (
    join_lookup,
    store,
    select_texts_with_unique_ids,
    sanitized_text,
    exclude_documents,
)
from epitally.operators.skew import join_salted

# Use an odd number of words per shingle to avoid ties in the SimHash bit votes.
SHINGLE_WORDS, THRESHOLD, RADIUS = 5, 0.75, 7
# Maximum number of index entries per broadcast. Each window needs at least four entries, and a
# benchmark that exceeds the limit requires multiple scans.
MAX_INDEX_ENTRIES = 2_000_000


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    radius: int = RADIUS,
    index_entries: int = MAX_INDEX_ENTRIES,
) -> DataFrame:
    """Return `(doc_id, item_id, similarity, start)` for each `benchmark(item_id, text)` item found.

    Words are lowercased runs of letters and digits. `similarity` is the weighted fraction of the
    item's five-word shingles found in the best span, which begins at word `start`. A span is 1.5
    times the item's length to allow for inserted words. Shingles shared by many items, such as
    those of a common instruction, have lower weight. Ties between spans are broken by the best
    opening match, then by the earliest position. Every item that reaches `threshold` is found.

    A shingle matches a span if some window there has a fingerprint within `radius` bits of its own.
    It is scored by the fraction of its words at the same position in the best such window, so a
    close fingerprint alone adds nothing. A larger radius finds more edited copies and loses none.

    Texts are searched in full regardless of length; null or empty texts have no matches. Items with
    fewer than five words are too short to identify and are ignored. Duplicate items are reported
    under their minimum id. Documents with a null id are dropped, and duplicate ids are resolved by
    keeping the maximum text. The result is empty if either input is empty.
    """
    return _find_items(
        select_texts_with_unique_ids(docs), benchmark, threshold, radius, index_entries
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    radius: int = RADIUS,
) -> DataFrame:
    """Return `(doc_id, contaminated, n_items, similarity)` for each document.

    `similarity` is the highest item score from `find_benchmark_items`, or 0 if no item is found.
    """
    texts = select_texts_with_unique_ids(docs)
    hits = _find_items(texts, benchmark, threshold, radius, MAX_INDEX_ENTRIES).groupBy(
        "doc_id"
    )
    doc_stats = hits.agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    return (
        texts.select("doc_id")
        .join(doc_stats, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "similarity",
        )
        .fillna(0, ["n_items", "similarity"])
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    radius: int = RADIUS,
) -> DataFrame:
    """Drop all rows whose id has a benchmark match, leaving the other rows unchanged."""
    return exclude_documents(
        docs, find_benchmark_items(docs, benchmark, threshold, radius)
    )


def _find_items(
    texts: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    radius: int,
    index_entries: int,
) -> DataFrame:
    weights = _shingle_weights(_prepare_items(benchmark))
    anchors, n_anchors = store(_select_anchors(weights, threshold), "item-windows")
    item_radius, text_radius, n_scans = _plan_search(n_anchors, radius, index_entries)

    index = _build_index(anchors, item_radius)
    probes = _build_probes(texts, text_radius)
    scan_id = F.pmod(F.xxhash64("item", "item_fingerprint"), F.lit(n_scans))
    scans = (
        _find_candidates(probes, index.filter(scan_id == i), radius)
        for i in range(n_scans)
    )
    return _verify(reduce(DataFrame.union, scans), weights, threshold, radius)


def _plan_search(
    n_windows: int, radius: int, index_entries: int
) -> tuple[int, int, int]:
    """Return the key expansion radii for items and texts, and the number of scans.

    Either side can enumerate the bit-flipped blocks and yield the same candidates. Expand the items
    if they fit in one index, to reduce lookups. Otherwise expand the texts, to reduce scans.
    """
    if n_windows * sum(map(len, simhash.block_masks(radius))) <= index_entries:
        return radius, simhash.EXACT_RADIUS, 1
    return (
        simhash.EXACT_RADIUS,
        radius,
        math.ceil(n_windows * simhash.N_BLOCKS / index_entries),
    )


def _hash_words(text: Column) -> Column:
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _shingle_at(start: Column) -> Column:
    """Hash the shingle that begins at `start` in the `words` column."""
    return F.xxhash64(
        *(F.get("words", start + offset) for offset in range(SHINGLE_WORDS))
    )


def _explode_shingle_starts() -> Column:
    """Generate one row per shingle `start` position in the `words` column."""
    last_start = F.size("words") - SHINGLE_WORDS
    return F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))).alias(
        "start"
    )


def _prepare_items(benchmark: DataFrame) -> DataFrame:
    """Return `(item, item_id, words)` for the distinct items with at least one shingle."""
    grouped = benchmark.select(
        "item_id", _hash_words(sanitized_text()).alias("words")
    ).groupBy("words")
    items = grouped.agg(F.min("item_id").alias("item_id")).withColumn(
        "item", F.xxhash64("words")
    )
    return store(items.filter(F.size("words") >= SHINGLE_WORDS), "benchmark-items")[0]


def _shingle_weights(items: DataFrame) -> DataFrame:
    """Return each item's distinct shingles with fingerprints and IDF weights across items.

    `span` is the number of shingles in a document span scored against the item.
    """
    start, n_words = F.col("start"), F.size("words")
    span = n_words + 2 * F.shiftright(n_words, 2) - SHINGLE_WORDS + 1
    shingles = (
        items.select(
            "item", "item_id", "words", span.alias("span"), _explode_shingle_starts()
        )
        .withColumn("shingle", _shingle_at(start))
        .withColumn("words", F.slice("words", start + 1, SHINGLE_WORDS))
        .drop("start")
        .distinct()
    )
    frequencies = shingles.groupBy("shingle").count()
    n_items = items.count()
    # Use integer weights so that sums do not depend on aggregation order.
    weight = (
        F.round(1000 * F.log1p(n_items / F.col("count"))).cast("long").alias("weight")
    )
    weighted = (
        join_salted(
            shingles, frequencies, ["shingle"], counts=frequencies, n_rows=n_items
        )
        .select(*shingles.columns, weight)
        .withColumn("item_weight", F.sum("weight").over(Window.partitionBy("item")))
    )
    windows = _add_fingerprints(weighted.withColumn("start", F.lit(0)), "item").drop(
        "start"
    )
    return store(windows, "item-shingles")[0]


def _select_anchors(weights: DataFrame, threshold: float) -> DataFrame:
    """Select the anchor shingles, at least one of which a span must match to reach `threshold`."""
    weight_window = Window.partitionBy("item").orderBy("weight", "shingle")
    cumulative_share = F.sum("weight").over(weight_window) / F.col("item_weight")
    anchors = weights.withColumn("share", cumulative_share).filter(
        F.col("share") >= threshold
    )
    return anchors.select("item", "fingerprint", "size", "span")


def _add_fingerprints(windows: DataFrame, id_col: str) -> DataFrame:
    prepared = windows.withColumnRenamed(id_col, "owner").withColumn(
        "size", F.lit(SHINGLE_WORDS)
    )
    fingerprinted = simhash.with_fingerprints(prepared, SHINGLE_WORDS, ordered=True)
    return fingerprinted.withColumnRenamed("owner", id_col)


def _within_hamming_radius(radius: int) -> Column:
    """Check whether `fingerprint` and `item_fingerprint` differ in at most `radius` bits."""
    return (
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
        <= radius
    )


def _build_index(anchors: DataFrame, radius: int) -> DataFrame:
    return simhash.with_keys(anchors, radius).select(
        "key", "item", F.col("fingerprint").alias("item_fingerprint"), "span"
    )


def _build_probes(texts: DataFrame, radius: int) -> DataFrame:
    """Return one row per SimHash lookup key for every window of every text."""
    words = texts.select("doc_id", _hash_words(F.col("text")).alias("words"))
    return simhash.with_keys(
        _add_fingerprints(words.select("*", _explode_shingle_starts()), "doc_id"),
        radius,
    )


def _find_candidates(probes: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Return the words around each window within `radius` bits of an anchor, starting at `first`.

    Slices are aligned to multiples of `span`, so the anchors of one copy yield few distinct rows.
    """
    start, span = F.col("start"), F.col("span")
    slice_start = F.greatest(start - start % span - span, F.lit(0))
    return (
        probes.join(F.broadcast(index), "key")
        .filter(_within_hamming_radius(radius))
        .select(
            "doc_id",
            "item",
            slice_start.alias("first"),
            F.slice("words", slice_start + 1, 3 * span + SHINGLE_WORDS).alias("words"),
        )
    )


def _match_shingles(
    candidates: DataFrame, weights: DataFrame, radius: int
) -> DataFrame:
    """Join each candidate position (`place`) to its item's shingles within `radius` bits.

    `n_equal` is the number of positions at which the window and the shingle have the same word.
    """
    start = F.col("start")
    # A salted join reads the candidates twice, so materialize them to avoid rescanning the corpus.
    materialized, _ = store(candidates.distinct(), "candidates")
    windows = _add_fingerprints(
        materialized.select("*", _explode_shingle_starts()), "doc_id"
    ).select(
        "doc_id",
        "item",
        "fingerprint",
        (F.col("first") + start).alias("place"),
        F.slice("words", start + 1, SHINGLE_WORDS).alias("words"),
    )
    shingles = weights.withColumnsRenamed(
        {"fingerprint": "item_fingerprint", "words": "wanted"}
    )
    word_matches = (
        F.get("words", i) == F.get("wanted", i) for i in range(SHINGLE_WORDS)
    )
    return (
        join_lookup(windows, shingles.drop("size"), "item")
        .filter(_within_hamming_radius(radius))
        .withColumn("n_equal", sum(is_match.cast("int") for is_match in word_matches))
        .filter(F.col("n_equal") > 0)
        .drop("fingerprint", "item_fingerprint", "words", "wanted")
        .repartition("doc_id", "item")
        .distinct()
    )


def _explode_match_levels(matches: DataFrame) -> DataFrame:
    """Explode each match into one row per `level` up to `n_equal`, with its incremental `weight`.

    Summing a shingle's distinct levels within a span gives the score of its best match there.
    Levels reached by all of the shingle's matches are collapsed into one.
    """
    level, min_level = F.col("level"), F.col("least")
    shingle_window = Window.partitionBy("doc_id", "item", "shingle")
    return (
        matches.withColumn("least", F.min("n_equal").over(shingle_window))
        .withColumn("level", F.explode(F.sequence(min_level, "n_equal")))
        .withColumn(
            "weight",
            F.col("weight") * F.when(level == min_level, min_level).otherwise(1),
        )
    )


def _verify(
    candidates: DataFrame, weights: DataFrame, threshold: float, radius: int
) -> DataFrame:
    """Score sliding spans and keep the best per document and item if it reaches `threshold`."""
    start = F.col("start")
    position = F.col("place")
    weight = F.col("weight")
    match_levels = _explode_match_levels(_match_shingles(candidates, weights, radius))
    # To count each level once, a match applies only to spans starting after the previous match.
    level_window = Window.partitionBy("doc_id", "item", "shingle", "level")
    prev_position = F.lag(position).over(level_window.orderBy(position))
    on_enter = F.struct(F.col("since").alias("start"), weight.alias("change"))
    on_exit = F.struct(position.alias("start"), (-weight).alias("change"))
    is_exit = F.col("change") < 0
    n_equal = F.col("n_equal")
    sweep_window = Window.partitionBy("doc_id", "item").orderBy(
        start, is_exit, -n_equal
    )
    preceding_rows = sweep_window.rowsBetween(Window.unboundedPreceding, -1)
    scored = (
        match_levels.withColumn(
            "since", F.greatest(prev_position, position - F.col("span")) + 1
        )
        .select(
            "doc_id",
            "item",
            "item_id",
            "item_weight",
            n_equal,
            F.inline(F.array(on_enter, on_exit)),
        )
        .withColumn("weight", F.sum("change").over(preceding_rows))
        .filter(is_exit)
        .withColumn("similarity", weight / (SHINGLE_WORDS * F.col("item_weight")))
    )
    best_start = F.min_by(start, F.struct(-weight, -n_equal, start)).alias("start")
    return (
        scored.filter(F.col("similarity") >= threshold)
        .groupBy("doc_id", "item", "item_id")
        .agg(F.max("similarity").alias("similarity"), best_start)
        .drop("item")
    )
