"""Tests for Hilbert curve properties, shard balancing and data skipping."""

import random
import re
from collections import Counter
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from epitally.llm.sharding import assign_shards, hilbert_index, write_shards
from epitally.session import scoped_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    no_documents,
    odd_documents,
    collect_records,
)
from tests.support import (
    assert_same_rows,
    create_df_from_ddl,
    get_query_plan,
    to_tuples,
)

DIMENSIONS = ["lang", "source", "n_chars"]
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def corpus(spark, n_rows: int = 2003):
    """Build a skewed corpus in which a third of the rows share the same dimension values."""
    rng = random.Random(0)
    rows = [
        (
            (
                n,
                "x" * rng.randrange(300),
                f"l{rng.randrange(8)}",
                f"s{rng.randrange(30):02}",
                n**2,
            )
            if n % 3
            else (n, "é", "l0", "s00", 0)
        )
        for n in range(n_rows)
    ]
    return create_df_from_ddl(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 4), (3, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, n_axes, bits):
    cells = [(list(cell),) for cell in product(range(2**bits), repeat=n_axes)]
    index = hilbert_index([F.col("cell")[axis] for axis in range(n_axes)], bits)
    path = sorted(
        to_tuples(
            create_df_from_ddl(spark, "cell array<int>", cells).select(index, "cell")
        )
    )
    assert [position for position, _ in path] == list(range(len(cells)))
    assert all(
        sum(abs(x - y) for x, y in zip(a, b)) == 1 for (_, a), (_, b) in pairwise(path)
    )


@pytest.mark.parametrize("law", ["rows", "bytes"])
def test_shards_are_balanced_contiguous_hilbert_ranges(spark, law):
    with scoped_settings(spark, NO_COALESCE_SETTINGS):
        assigned_df = assign_shards(corpus(spark), DIMENSIONS, 16, law)
        rows = sorted(
            collect_records(assigned_df), key=lambda row: (row["curve"], row["doc_id"])
        )
    row_counts, shard_sizes = Counter(), Counter()
    for row in rows:
        assert row["slot"] == row_counts[row["shard"]] and row["shard"] >= max(
            row_counts, default=0
        )
        row_counts[row["shard"]] += 1
        shard_sizes[row["shard"]] += row["size"] if law == "bytes" else 1
    max_row_size = max(row["size"] for row in rows) if law == "bytes" else 1
    assert len(rows) == 2003 and sorted(shard_sizes) == list(range(16))
    assert all(
        abs(size - shard_sizes.total() / 16) < max_row_size
        for size in shard_sizes.values()
    )
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition", get_query_plan(assigned_df)
    )


def test_written_shards_preserve_rows_and_allow_data_skipping_on_each_dimension(
    spark, tmp_path
):
    docs = corpus(spark)
    output_dir = str(tmp_path / "shards")
    manifest = collect_records(write_shards(docs, output_dir, DIMENSIONS, 64))
    assert_same_rows(spark.read.parquet(output_dir).drop("shard"), docs)
    for name, value in {"lang": "l6", "source": "s22", "n_chars": 1500**2}.items():
        assert (
            sum(
                row["least"][name] <= value <= row["greatest"][name] for row in manifest
            )
            <= 32
        )


def test_large_shard_is_split_into_size_limited_files_in_hilbert_order(spark, tmp_path):
    docs = corpus(spark)
    output_dir = tmp_path / "shards"
    write_shards(docs, str(output_dir), DIMENSIONS, 2, file_bytes=20_000)
    written_rows = []
    for shard in range(2):
        for file in sorted(output_dir.glob(f"shard={shard}/*.parquet")):
            rows = pq.ParquetFile(file).read().to_pylist()
            assert sum(len(row["text"].encode()) + 16 for row in rows[1:]) <= 20_000
            written_rows += [(shard, row["doc_id"]) for row in rows]
    assigned_df = assign_shards(docs, DIMENSIONS, 2, "bytes").orderBy("shard", "slot")
    assert written_rows == to_tuples(assigned_df.select("shard", "doc_id"))


@pytest.mark.parametrize("make_docs", [odd_documents, no_documents])
def test_edge_case_and_empty_inputs_round_trip(spark, tmp_path, make_docs):
    docs = make_docs(spark)
    output_dir = str(tmp_path / "shards")
    manifest = collect_records(
        write_shards(docs, output_dir, DIMENSIONS, 3, file_bytes=100_000)
    )
    assert sum(row["n_rows"] for row in manifest) == docs.count()
    expected_df = docs.drop("shard")
    assert_same_rows(
        spark.read.schema(expected_df.schema).parquet(output_dir).drop("shard"),
        expected_df,
    )


def test_edge_case_rows(spark):
    rows = collect_records(assign_shards(odd_documents(spark), DIMENSIONS, 40))
    expected = [
        (doc_id, len((text or "").encode()) + 16, 0) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(row["doc_id"], row["size"], row["slot"]) for row in rows], expected
    )
    assert len({row["shard"] for row in rows}) == len(EDGE_CASE_ROWS)


def test_empty_input(spark):
    assert collect_records(assign_shards(no_documents(spark), DIMENSIONS, 40)) == []
