"""Test sum-of-squares bin packing against its definition, and the text-to-sequence round trip."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epitally.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_sequences
from epitally.llm.tokenizing import token_pieces
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    no_documents,
    odd_documents,
    generate_text,
    collect_records,
)
from tests.support import assert_same_rows, create_df_from_ddl


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@given(st.lists(st.integers(1, 10), max_size=60), st.integers(0, 30))
def test_each_placement_minimizes_sum_of_squares(lengths, min_bins):
    def sum_of_squares(gaps: list[int], bin_index: int, length: int) -> int:
        new_gaps = [
            gap - length * (i == bin_index) for i, gap in enumerate([*gaps, 10])
        ]
        return sum(n**2 for gap, n in Counter(new_gaps).items() if 0 < gap < 10)

    packer, gaps = SumOfSquaresPacker(10, min_bins), []
    for length in lengths:
        candidate_bins = [i for i, gap in enumerate(gaps) if gap >= length]
        candidate_bins += [len(gaps)] * (not candidate_bins or len(gaps) < min_bins)
        bin_index, offset = packer.place(length)
        assert bin_index in candidate_bins
        assert sum_of_squares(gaps, bin_index, length) == min(
            sum_of_squares(gaps, n, length) for n in candidate_bins
        )
        gaps += [10] * (bin_index == len(gaps))
        assert offset == 10 - gaps[bin_index]
        gaps[bin_index] -= length


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    fragments = [*"a~.'s1\n\t\v\x1c\xa0İΣ𝄞\N{COMBINING ACUTE ACCENT}   "]
    fragments += [" ~ ", "<|endoftext|>", "don't", "Fußball"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(200)]
    texts += [generate_text(n, n) for n in range(80)] + ["a " * 63, "a " * 64]
    packed = pack_sequences(
        token_pieces(documents(spark, texts), get_tokenizer_path(name), 64), 64, 100
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed))
    }

    restored = defaultdict(list)
    for piece in sorted(collect_records(packed), key=lambda row: row["piece"]):
        assert piece["start"] == 64 * piece["piece"] == len(restored[piece["doc_id"]])
        token_ids = np.frombuffer(sequences[piece["sequence_id"]], "<u4")
        restored[piece["doc_id"]] += token_ids[piece["offset"] :][
            : piece["length"]
        ].tolist()
    encodings = Tokenizer.from_file(get_tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert restored == {n: [*encoding.ids, 0] for n, encoding in enumerate(encodings)}
    assert max(map(len, sequences.values())) == 4 * 64
    assert sum(map(len, sequences.values())) == 4 * sum(map(len, restored.values()))


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, 0, int(rng.lognormvariate(6, 1)) % 2048 + 1, "x") for n in range(6000)]
    pieces = create_df_from_ddl(
        spark, "doc_id long, piece int, length long, offset string", rows
    )
    packed = pack_sequences(pieces, group_pieces=2000)
    assert (
        packed.select("sequence_id").distinct().count()
        < 1.01 * sum(r[2] for r in rows) / 2048
    )
    assert_same_rows(pack_sequences(pieces.repartition(5), group_pieces=2000), packed)


def test_edge_case_rows(spark):
    packed = pack_sequences(
        token_pieces(odd_documents(spark), get_tokenizer_path(), 2048)
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    token_counts = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        token_counts[doc_id] += (
            len(tokenizer.encode(text or "", add_special_tokens=False)) + 1
        )
    assert_same_rows(
        packed.groupBy("doc_id").agg(F.sum("length")), token_counts.items()
    )


def test_empty_input(spark):
    assert (
        collect_records(
            pack_sequences(
                token_pieces(no_documents(spark), get_tokenizer_path(), 2048)
            )
        )
        == []
    )
