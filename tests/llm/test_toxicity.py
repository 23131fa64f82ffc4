"""Tests for Viterbi decoding against exhaustive search, and for held-out classifier accuracy.

The insults and their obfuscations are synthetic test data.
"""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from epitally.llm.deobfuscation import (
    CharacterModel,
    Decoder,
    count_character_grams,
    build_lattice,
)
from epitally.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.support import (
    LONG,
    EDGE_CASE_ROWS,
    documents,
    no_documents,
    odd_documents,
    generate_text,
)
from tests.support import assert_same_rows, create_df_from_ddl, to_tuples

INSULTS = ["idiot", "stupid", "loser", "fool"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l o s e r": "loser",
    "i.d.i.o.t,": "idiot,",
    "stuuuupiiid": "stupid",
    "iiddiioott": "idiot",
    "foooool": "fool",
    "f 0 0 l": "fool",
    "l0\N{ZERO WIDTH SPACE}s3r!!": "loser!!",
    "st*pid": "stupid",
    "in 2021, $5 too": "in 2021, $5 too",
}


def make_labels_df(spark, rows):
    return create_df_from_ddl(spark, "doc_id long, toxic int", rows)


def generate_text_with_words(seed: int, words: list[str]) -> str:
    return " ".join(
        f"{generate_text(f'{seed} {n}', 25)} {word}"
        for n, word in enumerate([*words, "end"])
    )


@pytest.fixture(scope="module")
def model(spark):
    insults = [
        random.Random(n).choices(INSULTS, k=3) if n % 4 == 0 else [""] * 3
        for n in range(240)
    ]
    docs = documents(
        spark, [generate_text_with_words(*pair) for pair in enumerate(insults)]
    )
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (None, 1),
        (201, None),
        (0, 1),
        (999, 1),
    ]
    return fit_toxicity_model(docs, make_labels_df(spark, labels))


def test_ngrams_are_counted_within_unobfuscated_words(spark):
    counts = count_character_grams(documents(spark, ["Abc, ab", "h4x ab", None]))
    assert counts == {"   a": 3, "  ab": 3, " abc": 1, "abc ": 1, " ab ": 2}


def test_rare_ngrams_back_off_to_shorter_ngrams(spark):
    counts = count_character_grams(
        documents(spark, ["a"] * 5 + ["дом дом", "да"]), max_grams=2
    )
    assert counts == {
        "   a": 5,
        "  a ": 5,
        "  д": 3,
        " до": 2,
        "м ": 2,
        "ом": 2,
        " ": 1,
        "а": 1,
    }
    char_model = CharacterModel(counts)
    assert char_model.cost(" дом") < char_model.cost(" доа") < char_model.cost(" доя")


def test_restores_obfuscated_words(spark, model):
    docs = documents(spark, [f"the {obfuscated} of" for obfuscated in OBFUSCATIONS])
    restored_df = docs.select("doc_id", model.restore(F.col("text")))
    assert_same_rows(
        restored_df, enumerate(f"the {plain} of" for plain in OBFUSCATIONS.values())
    )


@pytest.mark.parametrize("stretch", ["1d10t", "l.0.s3r", "b4d3f111", "g 0 h u"])
def test_viterbi_finds_minimum_cost_path(model, stretch):
    decoder = Decoder(model.characters)

    def compute_path_cost(path) -> float:
        context, total = "   ", 0.0
        for candidate, channel_cost in [*path, (" ", 0.0)]:
            context, model_cost = decoder.advance(context, candidate)
            total += model_cost + channel_cost
        return total

    best_path = min(product(*build_lattice(stretch)), key=compute_path_cost)
    assert decoder.decode(stretch) == "".join(candidate for candidate, _ in best_path)


def test_classifies_held_out_texts_despite_obfuscation(spark, model):
    toxic = [
        generate_text_with_words(500 + n, [word] * 3)
        for n, word in enumerate([*INSULTS, *OBFUSCATIONS][:-1])
    ]
    toxic.append(LONG + " idiot" * 3000)
    clean = [generate_text_with_words(600 + n, [""] * n) for n in range(20)] + [
        LONG + " idiot"
    ]
    filtered_df = drop_toxic(documents(spark, toxic + clean), model)
    assert sorted(text for _, text in to_tuples(filtered_df)) == sorted(clean)


def test_edge_case_rows(spark, model):
    docs = odd_documents(spark)
    assert_same_rows(drop_toxic(docs, model), docs)
    edge_case_model = fit_toxicity_model(
        docs, make_labels_df(spark, [(-5, 0), (3, 0), (6, 1), (7, 0)])
    )
    scores = to_tuples(score_toxicity(docs, edge_case_model))
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        dict(scores)[-5] == dict(scores)[1] and dict(scores)[4] == dict(scores)[2**62]
    )


def test_empty_tables(spark):
    empty_model = fit_toxicity_model(no_documents(spark), make_labels_df(spark, []))
    assert to_tuples(score_toxicity(no_documents(spark), empty_model)) == []
    assert drop_toxic(documents(spark, ["1d10t"]), empty_model).count() == 1
