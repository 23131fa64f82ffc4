"""Test the quality rules against reference counts, and the classifier on held-out accuracy.

The low-quality samples are synthetic, deliberately corrupted text.
"""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epitally.llm.quality_classifier import (
    STATISTICS,
    FourierMap,
    document_statistics,
    fit_quality_model,
    fit_isotonic,
    score_quality,
)
from epitally.llm.quality_rules import (
    jensen_shannon_distance,
    evaluate_quality_rules,
    profile_languages,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    no_documents,
    odd_documents,
    generate_text,
)
from tests.support import assert_same_rows, create_df_from_ddl, to_tuples

TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:10] for _ in range(12)),
]


def compute_reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols, n_dup_lines = len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def make_labels_df(spark, rows):
    return create_df_from_ddl(spark, "doc_id long, quality int", rows)


def test_quality_rule_counts_match_reference(spark):
    fragments = [*"aA#|\n\n\t\r\v\x1c\xa0é𝄞  ", "a b c d e ", "x" * 70, "\nsame line\n"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(600)]
    rows = to_tuples(evaluate_quality_rules(documents(spark, texts), []))
    assert sorted(row[:8] for row in rows) == [
        (n, *compute_reference_counts(text), not compute_reference_counts(text)[-1])
        for n, text in enumerate(texts)
    ]


def test_jensen_shannon_distance():
    distances = jensen_shannon_distance(
        np.array([[4, 0], [0, 2], [3, 3], [0, 0]]), np.array([1, 0])
    )
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5, 1])


def test_rejects_language_outliers_unless_too_short_to_classify(spark):
    def to_pseudo_greek(text: str) -> str:
        return text.translate(str.maketrans("aeiot", "αειοτ"))

    rare_words = " ".join(
        word for word in generate_text("rare", 600).split() if len(word) > 3
    )
    clean_texts = [generate_text(n, 40 + n) for n in range(60)]
    outliers = [
        corrupt(generate_text("junk", 150)) for corrupt in TEXT_CORRUPTIONS[:3]
    ] + [rare_words]
    valid_edge_cases = [
        "A B C D E F G H I J",
        " ".join(rare_words.split()[:20]),
        to_pseudo_greek(generate_text("odd", 90)),
    ]
    texts = [
        *map(to_pseudo_greek, clean_texts),
        *clean_texts,
        *outliers,
        *valid_edge_cases,
    ]
    docs = documents(spark, texts).withColumn(
        "lang", F.when(F.col("doc_id") < 60, "el")
    )
    rows = collect_by_id(evaluate_quality_rules(docs, profile_languages(docs)))
    assert [n for n in sorted(rows) if not rows[n]["kept"]] == [120, 121, 122, 123]
    assert [rows[n]["closest_lang"] for n in (0, 60, 126)] == ["el", None, "el"]


def test_fourier_features_approximate_rbf_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierMap.draw(np.full(3, 2.0), 20_000, seed=1)(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


@given(st.lists(st.integers(0, 1), min_size=1, max_size=15))
def test_isotonic_fit_matches_min_max_formula(labels):
    n = len(labels)
    expected_levels = {
        max(min(np.mean(labels[a : b + 1]) for b in range(i, n)) for a in range(i + 1))
        for i in range(n)
    }
    _, probabilities = fit_isotonic(
        [(float(position), label, 1) for position, label in enumerate(labels)]
    )
    assert probabilities.tolist() == sorted(expected_levels)


def test_distributed_ridge_fit_matches_direct_solve_and_predicts_held_out_labels(spark):
    is_clean = [n % 3 > 0 for n in range(400)]
    texts = [
        (str if is_clean[n] else TEXT_CORRUPTIONS[n % 4])(
            generate_text(n, 30 + n * 7 % 200)
        )
        for n in range(400)
    ]
    statistics = document_statistics(documents(spark, texts))
    labels = make_labels_df(spark, [(n, int(is_clean[n])) for n in range(300)])
    model = fit_quality_model(statistics, labels, n_features=64)

    points = np.array(to_tuples(statistics.orderBy("doc_id").select(*STATISTICS)))
    design = model.features(points[:300])
    expected_weights = np.linalg.solve(
        design.T @ design + 0.1 * np.eye(65), design.T @ is_clean[:300]
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    scores = dict(to_tuples(model.score(statistics)))
    assert [scores[n] >= 0.7 for n in range(300, 400)] == is_clean[300:]


def test_edge_case_rows(spark):
    docs = odd_documents(spark)
    rule_results = [
        row[:7]
        for row in to_tuples(evaluate_quality_rules(docs, profile_languages(docs)))
    ]
    assert_same_rows(
        rule_results,
        [
            (doc_id, *compute_reference_counts(text or ""))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )

    labels = make_labels_df(
        spark, [(-5, 0), (2, 0), (3, 1), (4, 1), (6, 1), (6, 1), (7, None), (None, 0)]
    )
    scores = to_tuples(score_quality(docs, labels))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        dict(scores)[-5] == dict(scores)[1] and dict(scores)[4] == dict(scores)[2**62]
    )


def test_empty_tables(spark):
    assert profile_languages(no_documents(spark)) == []
    assert to_tuples(evaluate_quality_rules(no_documents(spark), [])) == []
    assert (
        to_tuples(score_quality(no_documents(spark), make_labels_df(spark, [(1, 1)])))
        == []
    )
    assert to_tuples(
        score_quality(documents(spark, ["word"]), make_labels_df(spark, []))
    ) == [(0, 0.5)]
