"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from epitally.llm import jaccard_join, prefix_tree
from epitally.llm.prefix_tree import GramSet
from tests.llm.support import (
    EDGE_CASE_TEXTS_BY_ID,
    documents,
    replace_words,
    hot_from,
    no_documents,
    odd_documents,
    generate_text,
)
from tests.support import assert_same_rows, to_tuples


def shingles(text: str) -> frozenset:
    words = text.encode().lower().split()
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def find_similar_pairs(
    sets: dict[int, frozenset], threshold=Fraction(3, 4)
) -> list[tuple]:
    return [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def label_connected_components(ids, edges) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in ids}
    for a, b, _ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return labels


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    labels = label_connected_components(sets, find_similar_pairs(sets))
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets]


def make_near_duplicate_corpus() -> dict[int, str]:
    """Build a corpus with near-duplicates above and below the similarity threshold.

    Also includes a chain of overlapping texts, exact duplicates and short texts.
    """
    rng = random.Random(1)
    base = generate_text("base", 130)
    chain_words = generate_text("chain", 400).split()
    texts = [
        replace_words(base, rng.sample(range(130), rng.randint(1, 5)), n)
        for n in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 11)]
    texts += [
        f"{generate_text('footer', 30)} {generate_text(n, n)}" for n in range(1, 25)
    ]
    texts += [generate_text("copy", 40)] * 30 + [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "",
        "",
    ]
    return dict(zip(rng.sample(range(-999, 999), len(texts)), texts))


@given(
    st.lists(
        st.tuples(st.sets(st.integers(1, 7), min_size=1), st.integers(0, 3)),
        max_size=12,
    ),
    st.sampled_from([Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
def test_prefix_tree_finds_all_similar_pairs(set_specs, threshold):
    sets = {
        n: frozenset(
            [(g, k) for g in grams for k in range(g)]
            + [(-n, k) for k in range(n_unique)]
        )
        for n, (grams, n_unique) in enumerate(set_specs)
    }
    entries = [
        GramSet(n, n, len(sets[n]), sorted(g), sorted(g))
        for n, (g, _) in enumerate(set_specs)
    ]
    expected_pairs = find_similar_pairs(sets, threshold)
    assert sorted(prefix_tree.similar_pairs(entries, threshold)) == expected_pairs
    assert prefix_tree.connect(entries, threshold) == label_connected_components(
        sets, expected_pairs
    )


@pytest.mark.parametrize("block_sets, hot_rows", [(500, 100_000), (6, 25)])
def test_groups_match_brute_force_with_and_without_splitting(
    spark, block_sets, hot_rows
):
    texts = make_near_duplicate_corpus()
    with hot_from(spark, hot_rows):
        groups = jaccard_join.near_duplicate_groups(
            documents(spark, texts), block_sets=block_sets
        )
        assert_same_rows(groups, brute_force_clusters(texts))


def test_similar_pairs_use_one_representative_per_duplicate_group(spark):
    words = [f"w{n}" for n in range(13)]
    # These texts have 6, 8 and 9 shingles; the similarity of the first two equals the threshold.
    texts = make_near_duplicate_corpus() | {
        1000 + n: " ".join(words[:n]) for n in (10, 12, 13)
    }
    sets = {doc_id: shingles(text) for doc_id, text in sorted(texts.items())}
    first_id_by_set = {}
    representatives = {
        doc_id: first_id_by_set.setdefault(grams or doc_id, doc_id)
        for doc_id, grams in sets.items()
    }

    pairs, membership = jaccard_join.similar_pairs(
        documents(spark, texts), block_sets=15
    )
    expected = find_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in first_id_by_set.values()}
    )
    assert (1010, 1012, 0.75) in expected
    assert_same_rows(pairs, expected)
    assert dict(to_tuples(membership)) == representatives


def test_edge_case_rows(spark):
    groups = jaccard_join.near_duplicate_groups(odd_documents(spark))
    assert_same_rows(groups, brute_force_clusters(EDGE_CASE_TEXTS_BY_ID))


def test_empty_input(spark):
    assert jaccard_join.near_duplicate_groups(no_documents(spark)).count() == 0
