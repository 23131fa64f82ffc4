"""Small test corpora and helpers. All texts, names and numbers are synthetic."""

import random
from contextlib import contextmanager
from itertools import product
from unittest.mock import patch

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.operators.skew import HOT_ROWS_SETTING
from epitally.session import scoped_settings
from tests.support import create_df_from_ddl

_SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ké",
    "lan",
    "mor",
    "nis",
    "pet",
    "rü",
    "sol",
]
VOCABULARY = ["".join(parts) for parts in product(_SYLLABLES, repeat=3)]
COMMON_WORDS = ["the", "of", "and", "to", "in", "is"]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "bucket count curve digest group key kind label length part piece place row row_key score "
    "shard size slot spans start words"
).split()


def generate_text(seed, n_words: int) -> str:
    """Generate a word sequence specific to `seed`, about a third of it common words."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(COMMON_WORDS if rng.random() < 1 / 3 else VOCABULARY)
        for _ in range(n_words)
    )


def replace_words(text: str, positions, seed=0) -> str:
    """Return `text` with the words at `positions` replaced by new words."""
    words = text.split()
    for position in positions:
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def documents(spark, texts) -> DataFrame:
    """Create a documents DataFrame from a dict of texts by id, or a list (ids start at 0)."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_df_from_ddl(spark, "doc_id long, text string", rows).coalesce(3)


PLAIN = generate_text("plain", 80)
LONG = generate_text("long", 120_000)
# Null, empty, blank and very long texts, a duplicate text, a duplicate row, an id with two
# different texts, and a null id.
EDGE_CASE_ROWS = [
    (-5, None),
    (1, ""),
    (2, " \n\t"),
    (3, LONG),
    (4, PLAIN),
    (2**62, PLAIN),
    (6, generate_text(6, 70)),
    (6, generate_text(6, 70)),
    (7, "a 𝄞"),
    (7, "b " + generate_text(7, 60)),
    (None, generate_text(8, 60)),
]
EDGE_CASE_TEXTS_BY_ID = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def odd_documents(spark) -> DataFrame:
    """Return `EDGE_CASE_ROWS` with null metadata and extra columns named like internal ones."""
    null_string = F.lit(None).cast("string")
    extra_columns = {name: F.lit(name) for name in CLASHING_NAMES}
    df = create_df_from_ddl(spark, "doc_id long, text string", EDGE_CASE_ROWS).coalesce(
        3
    )
    return df.withColumns(
        {
            "lang": null_string,
            "source": null_string,
            "n_chars": F.length("text"),
            **extra_columns,
        }
    )


def no_documents(spark) -> DataFrame:
    return create_df_from_ddl(
        spark, "doc_id long, text string, lang string, source string, n_chars long", []
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in collect_records(df)}


@contextmanager
def hot_from(spark, n_rows: int):
    """Temporarily lower the hot-key threshold to `n_rows` and broadcast only tiny tables."""
    with (
        scoped_settings(spark, {HOT_ROWS_SETTING: str(n_rows)}),
        patch("epitally.llm.corpus.BROADCAST_ROWS", n_rows // 100),
    ):
        yield
