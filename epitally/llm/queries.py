"""Queries that run each operator on the `documents` table, given a session and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.llm import (
    decontamination,
    jaccard_join,
    packing,
    passage_dedup,
    personal_data,
    quality_classifier,
    quality_rules,
    sharding,
    suffix_dedup,
    tokenizing,
    toxicity,
)
from epitally.session import get_task_slots
from epitally.sources.tables import read_table, get_table_path
from epitally.storage.filesystem import escape_glob

N_SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
TOKENIZER_NAME = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.7

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `documents`, repartitioning if it is too small to give every task slot a split."""
    docs = read_table(spark, data_dir, "documents")
    n_slots = get_task_slots(spark)
    if len(docs.inputFiles()) >= n_slots:
        return docs
    files = spark.read.format("binaryFile").load(
        escape_glob(get_table_path(data_dir, "documents"))
    )
    n_bytes = sum(length for (length,) in files.select("length").collect())
    return (
        docs
        if n_bytes >= n_slots * _MIN_SPLIT_BYTES
        else docs.repartition(n_slots, "doc_id")
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return a predicate for rows in `fold`, by CRC-32 of the `doc_id` string modulo `n_folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on `docs`, holding out the labels of one of five folds."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity_model(docs, labels.filter(~in_fold(5, 0)))


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack `docs`, returning each piece's position and a checksum of its token ids.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenizing.token_pieces(docs, tokenizer_path, packing.SEQUENCE_TOKENS)
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out."""
    docs = read_documents(spark, data_dir)
    scores = toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir))
    return _build_predictions(scores, in_fold(5, 0), toxicity.THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain items from the `benchmark` table."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(read_documents(spark, data_dir), benchmark)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    return jaccard_join.near_duplicate_groups(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out."""
    is_held_out = in_fold(4, 2)
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scores = quality_classifier.score_quality(read_documents(spark, data_dir), labels)
    return _build_predictions(scores, is_held_out, QUALITY_THRESHOLD)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to row-balanced shards, clustered by language, source and length."""
    checksum = F.crc32(F.col("text").cast("string").cast("binary")).alias("text_crc32")
    docs = read_documents(spark, data_dir)
    balance_by = "rows"
    return sharding.assign_shards(
        docs, SHARD_DIMENSIONS, N_SHARDS, balance_by, [checksum]
    ).select(
        "doc_id",
        "size",
        F.coalesce("carried.text_crc32", F.lit(0)).alias("text_crc32"),
        F.lit(balance_by).alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, counts by kind, and a digest of seed pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    seed_kinds = list(personal_data.SEED_PATTERNS)
    return personal_data.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in seed_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*seed_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(personal_data.DISCOVERED_KIND))
        .cast("long")
        .alias("n_discovered"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50+ byte substrings seen in earlier documents; return counts and a result digest."""
    return suffix_dedup.remove_repeated_strings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def divergence_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using language profiles from the same corpus."""
    docs = read_documents(spark, data_dir)
    return quality_rules.evaluate_quality_rules(
        docs, quality_rules.profile_languages(docs)
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    return packed_pieces(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, and report their source documents."""
    return passage_dedup.remove_repeated_passages(
        read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.size("passages").cast("long").alias("n_passages"),
        F.array_sort(F.array_distinct("passages.source_id")).alias("source_doc_ids"),
        "passages",
        "text",
    )


def _build_predictions(
    scores: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)
