"""Test the pipeline on injected cases, and the built-in queries on the sample tables.

The insults and the email address are synthetic test data.
"""

import hashlib
import zlib

import pyarrow as pa
import pytest

import corpus_pipeline
from epitally.llm import queries
from epitally.llm.corpus import store
from tests.llm.support import (
    documents,
    replace_words,
    no_documents,
    odd_documents,
    generate_text,
    collect_records,
)
from tests.llm.test_decontamination import brute_force_fuzzy_spans, record_candidates
from tests.llm.test_personal_data import find_reference_seeds
from tests.llm.test_suffix_dedup import brute_force_dedup
from tests.support import assert_same_rows, load_table, write_file

BENCHMARK_ITEM = generate_text("item", 12)


@pytest.fixture
def tables(tmp_path) -> str:
    labels = {"doc_id": range(100, 160), "toxic": [1] * 12 + [0] * 48}
    write_file(tmp_path / "labels.parquet", pa.table(labels))
    write_file(
        tmp_path / "benchmark.parquet",
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
    )
    return str(tmp_path)


@pytest.fixture(scope="module")
def sample_texts(sample_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in load_table(sample_dir, "documents").to_pylist()
    }


def test_each_stage_processes_target_rows_and_handles_edge_cases(spark, tables):
    texts = {
        n: generate_text(n, 60) + " idiot loser idiot" * (n < 112)
        for n in range(100, 160)
    }
    texts |= {
        200: replace_words(texts[150], [0]),
        201: f"{generate_text(1, 50)} {BENCHMARK_ITEM}",
        202: "Mail a@example.org",
    }
    docs = odd_documents(spark).unionByName(
        documents(spark, texts), allowMissingColumns=True
    )
    input_dtypes, dropped_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_output, _ = store(stage(spark, docs, tables), name)
        dropped_ids.append(
            sorted(
                row[0]
                for row in docs[["doc_id"]]
                .exceptAll(stage_output[["doc_id"]])
                .collect()
            )
        )
        docs = stage_output
        assert docs.dtypes == input_dtypes
    assert dropped_ids == [list(range(100, 112)), [6, 7, 200, 2**62], [201], []]
    assert_same_rows(
        docs.filter("doc_id = 202").select("text", "n_chars"), [("Mail [EMAIL]", 12)]
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert_same_rows(pieces.filter("piece = 0").select("doc_id"), docs.select("doc_id"))


def test_empty_input_produces_no_sequences(spark, tables):
    no_documents(spark).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).count() == 0


@pytest.mark.parametrize(
    "query, label, n_folds, fold",
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 4, 2),
    ],
)
def test_classifiers_predict_held_out_labels(
    spark, sample_dir, query, label, n_folds, fold
):
    labels = {
        row["doc_id"]: row[label]
        for row in load_table(sample_dir, "labels").to_pylist()
    }
    correct = []
    for doc_id, held_out, _, predicted in query(spark, sample_dir).collect():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % n_folds == fold)
        if held_out and doc_id in labels:
            correct.append(predicted == labels[doc_id])
    assert sum(correct) > 0.95 * len(correct)


def test_deduplicated_text_digests_match_brute_force(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(removed),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, removed, deduplicated in map(
            dict.values, brute_force_dedup(sample_texts)
        )
    ]
    assert_same_rows(queries.repeated_strings(spark, sample_dir), expected)


def test_personal_data_digests_match_reference(spark, sample_dir, sample_texts):
    for row in collect_records(queries.personal_data_spans(spark, sample_dir)):
        seeds = ",".join(
            "%s:%d:%d" % seed
            for seed in find_reference_seeds(sample_texts[row["doc_id"]])
        )
        assert row["base_sha256"] == hashlib.sha256(seeds.encode()).hexdigest()
        assert row["spans"].startswith(seeds) and row["n_email"] == seeds.count("email")


def test_sharded_text_checksums_match_input(spark, sample_dir, sample_texts):
    shards = queries.document_shards(spark, sample_dir).select("doc_id", "text_crc32")
    assert_same_rows(
        shards, [(n, zlib.crc32(text.encode())) for n, text in sample_texts.items()]
    )


def test_decontamination_verifies_fuzzy_candidates_and_drops_only_matches(
    spark, tmp_path, monkeypatch
):
    item = "w0 w1 w2 w3 w4"
    candidate_ids = record_candidates(monkeypatch)
    write_file(
        tmp_path / "benchmark.parquet", pa.table({"item_id": [0], "text": [item]})
    )
    # The edited copies are synthetic test data.
    texts = [item, *(replace_words(item, [n % 5], n) for n in range(200))]
    docs = documents(spark, texts)
    contaminated_ids = [row[0] for row in brute_force_fuzzy_spans(texts, [item])]
    clean_docs = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert_same_rows(clean_docs, docs.filter(~docs["doc_id"].isin(contaminated_ids)))
    assert {0} < candidate_ids[0]


def test_copies_found_only_by_fuzzy_matching_are_not_packed(spark, tmp_path):
    item = generate_text("item", 38)
    write_file(
        tmp_path / "benchmark.parquet", pa.table({"item_id": [0], "text": [item]})
    )
    # The edited copies are synthetic test data.
    texts = [
        f"{generate_text(n, 40)} {replace_words(item, [10, 25], n)}" for n in range(60)
    ]
    contaminated_ids = {row[0] for row in brute_force_fuzzy_spans(texts, [item])}
    assert contaminated_ids and not brute_force_fuzzy_spans(texts, [item], radius=0)
    docs = documents(spark, texts).selectExpr("*", "length(text) AS n_chars")
    for name, stage in corpus_pipeline.STAGES[2:]:
        docs, _ = store(stage(spark, docs, str(tmp_path)), name)
    assert_same_rows(
        docs.select("doc_id"), [(n,) for n in range(60) if n not in contaminated_ids]
    )
