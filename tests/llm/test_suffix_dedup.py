"""Tests for suffix ranking and exact substring deduplication against brute-force references."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from epitally.llm.difference_cover import suffix_ranks
from epitally.llm.suffix_dedup import remove_repeated_strings
from tests.llm.support import (
    EDGE_CASE_TEXTS_BY_ID,
    documents,
    replace_words,
    hot_from,
    no_documents,
    odd_documents,
    generate_text,
    collect_records,
)


def brute_force_dedup(texts: dict[int, str], length: int = 50) -> list[dict]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        substrings = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        mask = bytearray(len(data))
        for start, substring in enumerate(substrings):
            if substring in seen:
                mask[start : start + length] = b"x" * length
        seen.update(substrings)
        removed_spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        rows.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "removed": removed_spans,
                "kept": kept_bytes,
            }
        )
    return rows


def collect_deduplicated(docs, length: int = 50) -> list[dict]:
    return sorted(
        collect_records(remove_repeated_strings(docs, length)),
        key=lambda row: row["doc_id"],
    )


@given(st.lists(st.sampled_from([1, 2, 2, 3, 2**40]), max_size=120))
def test_suffix_ranks_match_naive_sort(symbols):
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert (
        np.argsort(suffix_ranks(np.array(symbols, np.int64))).tolist() == suffix_array
    )


def test_removes_only_matches_of_at_least_50_bytes_from_one_earlier_document(spark):
    line = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    texts = [f"{line}-{line}", f"({line})", f"[{line[:49]}]", line[:25], line[25:]]
    assert [
        row["kept"].decode() for row in collect_deduplicated(documents(spark, texts))
    ] == [
        texts[0],
        "()",
        *texts[2:],
    ]


@pytest.mark.parametrize("length", [16, 50, 131])
def test_duplicates_shared_passages_and_periodic_text_match_brute_force(spark, length):
    base = generate_text(0, 2500)
    passage = generate_text(1, 30)
    texts = [replace_words(base, range(seed, 2500, 90), seed) for seed in range(6)] + [
        base,
        base,
    ]
    texts += [
        f"{generate_text(seed, 9)} {passage[seed % 40 :]} {generate_text(-seed, 4)}"
        for seed in range(10, 310)
    ]
    texts += ["é" * 70, "é" * 400 + "x", "ab" * 300, "ba" * 90]
    shuffled = {index * 7919 % 1009 - 500: text for index, text in enumerate(texts)}
    assert collect_deduplicated(
        documents(spark, shuffled), length
    ) == brute_force_dedup(shuffled, length)


@pytest.mark.parametrize("hot_rows", [500, 100_000])
def test_heavily_duplicated_line_and_document_match_brute_force(spark, hot_rows):
    line = generate_text("line", 14)
    duplicate = generate_text("copy", 90)
    texts = [
        duplicate if n % 2 else f"{generate_text(n, 3)} {line} {generate_text(-n, 2)}"
        for n in range(4400)
    ]
    with hot_from(spark, hot_rows):
        assert collect_deduplicated(documents(spark, texts)) == brute_force_dedup(
            dict(enumerate(texts))
        )


def test_edge_case_rows(spark):
    assert collect_deduplicated(odd_documents(spark)) == brute_force_dedup(
        EDGE_CASE_TEXTS_BY_ID
    )


def test_empty_input(spark):
    assert collect_deduplicated(no_documents(spark)) == []
