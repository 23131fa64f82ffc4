"""Test SimHash against a bit-counting reference, and detection of injected benchmark items."""

import math
import random
import re
from collections import Counter
from functools import cache
from itertools import product

import xxhash
from hypothesis import given
from hypothesis import strategies as st

from epitally.llm import decontamination, simhash
from epitally.llm.decontamination import find_benchmark_items, flag_contaminated
from tests.llm.support import (
    LONG,
    EDGE_CASE_TEXTS_BY_ID,
    documents,
    replace_words,
    hot_from,
    no_documents,
    odd_documents,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    create_df_from_ddl,
    get_query_plan,
    to_tuples,
)


def make_benchmark_df(spark, texts):
    return create_df_from_ddl(spark, "item_id long, text string", enumerate(texts))


def test_fingerprint_bits_match_majority_vote(spark):
    rng = random.Random(0)
    word_hashes = [rng.randrange(-(2**63), 2**63) for _ in range(70)]
    rows = [
        (0, word_hashes, start, size) for size in range(1, 64, 2) for start in (0, 7)
    ]
    windows = create_df_from_ddl(
        spark, "owner long, words array<long>, start int, size int", rows
    )
    for *_, start, size, fingerprint in to_tuples(
        simhash.with_fingerprints(windows, 63)
    ):
        bit_counts = [
            sum(h >> bit & 1 for h in word_hashes[start : start + size])
            for bit in range(64)
        ]
        assert [fingerprint >> bit & 1 for bit in range(64)] == [
            2 * n > size for n in bit_counts
        ]


@given(st.sets(st.integers(0, 63), max_size=11))
def test_block_masks_cover_every_fingerprint_within_radius(flipped_bits):
    difference = sum(1 << bit for bit in flipped_bits)
    masks = simhash.block_masks(len(flipped_bits))
    assert any(difference >> 16 * block & 0xFFFF in masks[block] for block in range(4))


def test_finds_items_of_any_length_at_any_offset_across_multiple_scans(spark):
    items = [generate_text(f"item {n}", n) for n in (5, 7, 8, 13, 17, 18, 37, 58, 140)]
    texts = [generate_text("clean", 300), " ".join(items[-1].split()[:90])]
    expected = []
    for item_id, item in enumerate(items):
        for offset in range(17):
            expected.append((len(texts), item_id, 1.0, offset))
            reformatted = item.upper().replace(" ", ",\n", 2)
            texts.append(
                f"{generate_text(offset, offset)}: «{reformatted}» {generate_text(-offset, offset % 3)}"
            )
    docs = documents(spark, texts)
    benchmark = make_benchmark_df(spark, items)
    matches = find_benchmark_items(docs, benchmark, index_entries=300)
    assert_same_rows(matches, expected)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_query_plan(matches)
    )


def test_join_keys_match_within_radius_but_not_across_window_sizes(spark):
    rng = random.Random(0)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 8)) for n in range(400)
    )
    rows = [
        (n, (base_fingerprint ^ mask) - 2**63, 5 + n // 200 * 2)
        for n, mask in enumerate(flip_masks)
    ]
    windows = create_df_from_ddl(spark, "owner int, fingerprint long, size int", rows)
    for radii in ((7, simhash.EXACT_RADIUS), (simhash.EXACT_RADIUS, 7)):
        base_keys, all_keys = map(
            simhash.with_keys, (windows.where("owner = 0"), windows), radii
        )
        matched_owners = (
            all_keys.join(base_keys, "key", "left_semi").select("owner").distinct()
        )
        assert_same_rows(matched_owners, [(n,) for n in range(200)])


def test_uses_single_scan_when_block_variants_exceed_index_size(spark):
    items = [generate_text(f"item {n}", 54) for n in range(20)]
    docs = documents(
        spark, [replace_words(item, [20 + n]) for n, item in enumerate(items)]
    )
    benchmark = make_benchmark_df(spark, items)
    matches = find_benchmark_items(docs, benchmark, index_entries=2000)
    assert get_query_plan(matches).count("bit_count") == 1
    expected = to_tuples(find_benchmark_items(docs, benchmark))
    assert len(expected) > 15
    assert_same_rows(matches, expected)


def test_matches_edited_item_but_not_shared_instruction_or_shuffled_words(spark):
    instruction = generate_text("instruction", 40)
    item = " ".join(f"w{n}" for n in range(54))
    items = [item, *(f"{instruction} {generate_text(n, 10)}" for n in range(12))]
    shuffled = " ".join(item.split()[i ^ 1] for i in range(54))
    docs = documents(
        spark,
        [
            f"x {replace_words(item, [27])}",
            f"{instruction} {generate_text(99, 30)}",
            shuffled,
        ],
    )
    matches = find_benchmark_items(docs, make_benchmark_df(spark, items))
    assert_same_rows(matches, [(0, 0, 45 / 50, 1)])


def brute_force_exact_spans(texts: list[str], items: list[str]) -> list[tuple]:
    """Find benchmark items by scoring every span of every text on exact shingle matches only."""

    def get_shingles(text: str) -> list[tuple]:
        return list(zip(*(text.split()[offset:] for offset in range(5))))

    counts = Counter(shingle for item in items for shingle in set(get_shingles(item)))
    matches = []
    for item_id, item in enumerate(items):
        weights = {
            s: round(1000 * math.log1p(len(items) / counts[s]))
            for s in get_shingles(item)
        }
        span_length = len(get_shingles(item)) + len(item.split()) // 4 * 2
        for doc_id, doc_shingles in enumerate(map(get_shingles, texts)):
            scores = [
                (
                    sum(
                        weights.get(s, 0)
                        for s in set(doc_shingles[start : start + span_length])
                    ),
                    -start,
                )
                for start, shingle in enumerate(doc_shingles)
                if shingle in weights
            ]
            weight, neg_start = max(scores, default=(0, 0))
            if (similarity := weight / sum(weights.values())) >= 0.75:
                matches.append((doc_id, item_id, similarity, -neg_start))
    return matches


def test_finds_truncated_and_edited_items_at_every_offset(spark):
    items = [generate_text(f"item {n}", n) for n in (14, 38, 59, 90)]
    items += [
        f"{generate_text('instruction', 20)} {generate_text(n, 12)}" for n in range(3)
    ]
    items.append(f"{generate_text('refrain', 9)} " * 3)
    texts = []
    # The edited copies are synthetic test data.
    for item in items:
        words = item.split()
        half, n_kept = len(words) // 2, len(words) * 5 // 6
        variants = [
            words[:n_kept],
            words[-n_kept:],
            replace_words(item, [half]).split(),
            words[:half] * 3,
        ]
        variants += [
            words[:half] + ["extra"] * n + words[half:] for n in (3, half, len(words))
        ]
        variants += [words[half:] + words[:half], words[:half] + words[half + 1 :]]
        for variant, offset in product(variants, range(0, 17 * 7, 7)):
            texts.append(
                f"{generate_text(offset, offset)} {' '.join(variant)} {generate_text('end', offset % 5)}"
            )
    docs = documents(spark, texts)
    benchmark = make_benchmark_df(spark, items)
    expected = brute_force_fuzzy_spans(texts, items)
    expected_by_pair = {row[:2]: row for row in expected}
    for row in brute_force_exact_spans(texts, items):
        assert expected_by_pair[row[:2]] == row or expected_by_pair[row[:2]][2] > row[2]
    assert len(texts) / 2 < len(expected) < len(texts)
    assert_same_rows(find_benchmark_items(docs, benchmark), expected)
    assert_same_rows(find_benchmark_items(docs, benchmark, index_entries=150), expected)


@cache
def fingerprint(window: tuple[str, ...]) -> int:
    """Compute a window's order-sensitive SimHash by counting bits, using Spark's hash seed."""
    hashes = [f"{xxhash.xxh64_intdigest(word, seed=42):064b}" for word in window]
    rotated = [
        bits[position:] + bits[:position] for position, bits in enumerate(hashes)
    ]
    return int("".join(max("01", key=votes.count) for votes in zip(*rotated)), 2)


def brute_force_fuzzy_spans(
    texts: list[str], items: list[str], radius: int = 7
) -> list[tuple]:
    """Compute expected `find_benchmark_items` rows by comparing every window with every shingle."""

    def get_shingles(text: str) -> list[tuple]:
        return list(zip(*(text.split()[offset:] for offset in range(5))))

    @cache
    def match_shingles(window: tuple, item: str) -> Counter:
        window_hash = fingerprint(window)
        candidates = (
            s
            for s in get_shingles(item)
            if (fingerprint(s) ^ window_hash).bit_count() <= radius
        )
        return +Counter({s: sum(a == b for a, b in zip(s, window)) for s in candidates})

    counts = Counter(shingle for item in items for shingle in set(get_shingles(item)))
    matches = []
    for item_id, item in enumerate(items):
        weights = {
            s: round(1000 * math.log1p(len(items) / counts[s]))
            for s in get_shingles(item)
        }
        span_length = len(get_shingles(item)) + len(item.split()) // 4 * 2
        for doc_id, text in enumerate(texts):
            window_hits, scores = [
                match_shingles(window, item) for window in get_shingles(text)
            ], []
            for start in (
                start for start, start_hits in enumerate(window_hits) if start_hits
            ):
                best_overlap = {}
                for hits in window_hits[start : start + span_length]:
                    best_overlap |= {
                        s: max(n, best_overlap.get(s, 0)) for s, n in hits.items()
                    }
                weight = sum(weights[s] * n for s, n in best_overlap.items())
                scores.append((weight, max(window_hits[start].values()), -start))
            weight, _, neg_start = max(scores, default=(0, 0, 0))
            if (similarity := weight / (5 * sum(weights.values()))) >= 0.75:
                matches.append((doc_id, item_id, similarity, -neg_start))
    return matches


def record_candidates(monkeypatch) -> list[set[int]]:
    """Spy on `_verify` and return a list that collects the candidate document ids of each call."""
    original_verify = decontamination._verify
    candidate_ids = []

    def verify_spy(candidates, *args):
        candidate_ids.append(
            {doc_id for (doc_id,) in to_tuples(candidates.select("doc_id"))}
        )
        return original_verify(candidates, *args)

    monkeypatch.setattr(decontamination, "_verify", verify_spy)
    return candidate_ids


def test_hamming_radius_controls_candidate_selection(spark, monkeypatch):
    item = "w0 w1 w2 w3 w4"
    candidate_ids = record_candidates(monkeypatch)
    # The edited copies are synthetic test data.
    texts = [
        item,
        generate_text("clean", 50),
        *(replace_words(item, [n % 5], n) for n in range(200)),
    ]
    docs = documents(spark, texts)
    benchmark = make_benchmark_df(spark, [item])
    for radius in (0, 7):
        matches = find_benchmark_items(docs, benchmark, radius=radius)
        assert_same_rows(matches, brute_force_fuzzy_spans(texts, [item], radius))
    assert {0} == candidate_ids[0] < candidate_ids[1] and 1 not in candidate_ids[1]


def test_fuzzy_matching_finds_edited_copies_missed_by_exact_matching(spark):
    item = generate_text("item", 38)
    # The edited copies are synthetic test data.
    texts = [
        f"{generate_text(n, n)} {replace_words(item, [5 + n % 9, 20 + n % 11], n)}"
        for n in range(100)
    ]
    docs = documents(spark, texts)
    benchmark = make_benchmark_df(spark, [item])
    expected_default, expected_wide = (
        brute_force_fuzzy_spans(texts, [item], radius) for radius in (7, 11)
    )
    assert (
        0
        == len(brute_force_fuzzy_spans(texts, [item], 0))
        < len(expected_default)
        < len(expected_wide)
    )
    assert_same_rows(find_benchmark_items(docs, benchmark), expected_default)
    with hot_from(spark, 1000):
        matches = find_benchmark_items(docs, benchmark, radius=11, index_entries=100)
        assert "_part" in get_query_plan(matches)
        assert_same_rows(matches, expected_wide)


def test_scans_corpus_once_per_index_partition(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "_verify", lambda candidates, *args: candidates
    )
    items = [generate_text(f"item {n}", 54) for n in range(20)]
    docs = documents(spark, items)
    benchmark = make_benchmark_df(spark, items)
    for index_entries, n_scans in ((2000, 1), (1000, 2)):
        candidates = find_benchmark_items(docs, benchmark, index_entries=index_entries)
        assert get_query_plan(candidates).count("bit_count") == n_scans


def test_repeated_and_shuffled_words_are_not_candidates(spark, monkeypatch):
    item = "the w1 the w3 the"
    candidate_ids = record_candidates(monkeypatch)
    docs = documents(spark, [item, "the " * 50, "w3 the the the w1"])
    assert_same_rows(
        find_benchmark_items(docs, make_benchmark_df(spark, [item])), [(0, 0, 1.0, 0)]
    )
    assert candidate_ids == [{0}]


def test_edge_case_rows(spark):
    suffix = " ".join(LONG.split()[-12:])
    benchmark = make_benchmark_df(spark, [None, "", "the", suffix, suffix])
    expected = [
        (doc_id, doc_id == 3, int(doc_id == 3), float(doc_id == 3))
        for doc_id in EDGE_CASE_TEXTS_BY_ID
    ]
    assert_same_rows(flag_contaminated(odd_documents(spark), benchmark), expected)


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            no_documents(spark), make_benchmark_df(spark, [generate_text(0, 6)])
        ).count()
        == 0
    )
    flags = flag_contaminated(
        documents(spark, [generate_text(0, 20)]), make_benchmark_df(spark, [])
    )
    assert to_tuples(flags) == [(0, False, 0, 0.0)]
