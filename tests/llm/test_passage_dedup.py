"""Test chaining and alignment against quadratic references, and removal of injected passages."""

from hypothesis import given
from hypothesis import strategies as st

from epitally.llm import passage_sources
from epitally.llm.chaining import Match, chain_scores, edit_distance, lcs_length
from epitally.llm.passage_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS_BY_ID,
    collect_by_id,
    documents,
    replace_words,
    hot_from,
    no_documents,
    odd_documents,
    generate_text,
)

LETTERS = st.lists(st.sampled_from("abc"), max_size=12)


def numbered(prefix: str, n_words: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(n_words))


@given(
    st.lists(
        st.builds(Match, st.integers(0, 60), st.integers(0, 60), st.integers(1, 9))
    )
)
def test_fenwick_tree_chain_scores_match_reference(matches):
    matches, expected_scores = sorted(matches), []
    for match in matches:
        gains = [
            score - (match.start - prev.end + match.source_start - prev.source_end) / 4
            for score, prev in zip(expected_scores, matches)
            if prev.end <= match.start and prev.source_end <= match.source_start
        ]
        expected_scores.append(match.length + max([0, *gains]))
    assert chain_scores(matches, 1 / 4)[0] == expected_scores


@given(LETTERS, LETTERS)
def test_edit_distance_matches_reference(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[-1] + 1))
    assert edit_distance(a, b) == row[-1]


@given(LETTERS, LETTERS)
def test_lcs_length_matches_reference(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(max(prev_row[j] + (x == y), prev_row[j + 1], row[-1]))
    assert lcs_length(a, b) == row[-1]


def test_removes_exact_edited_and_reordered_passages_and_keeps_other_text(spark):
    first = numbered("p", 60)
    second = numbered("q", 300)
    edited = (
        replace_words(first, [12, 24, 47])
        .replace("p33 ", "")
        .replace("p40", "p40 extra")
        .upper()
    )
    texts = [
        f"{generate_text(0, 200)} {first} and {second} {generate_text(1, 50)} {first}",
        f" before\n{first}\nafter\n",
        f"before {edited} after",
        f"{second} between {first}",
        f"{generate_text(4, 90)} {numbered('p', 30)}",
        replace_words(first, range(0, 60, 3)),
    ]
    rows = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    expected_texts = [
        texts[0],
        " before\nafter\n",
        "before after",
        "between ",
        *texts[4:],
    ]
    assert [rows[n]["text"] for n in range(6)] == expected_texts
    assert [rows[n]["n_removed"] for n in range(6)] == [0, 60, 60, 360, 0, 0]
    assert [tuple(passage.values()) for passage in rows[2]["passages"]] == [
        (1, 61, 0, 200, 260, 56 / 61)
    ]


def test_removes_duplicate_passage_when_all_fragments_occur_earlier(spark):
    words = numbered("p", 50).split()
    texts = [" ".join(words[start : start + 14]) for start in range(37)]
    texts += [
        f"{generate_text(seed, 20)} {seed} {' '.join(words)} {seed}" for seed in (1, 2)
    ]
    rows = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert {n: row["n_removed"] for n, row in rows.items() if row["n_removed"]} == {
        38: 50
    }


def test_removes_edited_passage_when_all_fragments_occur_earlier(spark):
    texts, expected = [], {}
    # Cases: fragments too short to count as passages, one that counts but covers only part of
    # the text, and very short fragments.
    for prefix, fragment_spans, edit_positions in (
        ("p", [(0, 38), (32, 70)], [35]),
        ("q", [(0, 45), (42, 70)], [46, 60]),
        ("r", [(start, start + 12) for start in range(59)], [9, 19, 29, 39, 49, 59]),
    ):
        source_text = numbered(prefix, 70)
        texts += [
            " ".join(source_text.split()[start:end]) for start, end in fragment_spans
        ]
        texts += [source_text, replace_words(source_text, edit_positions, prefix)]
        expected[len(texts) - 1] = 70
    # In this case the fragments occur earlier in the source document itself.
    words = numbered("s", 70).split()
    fragments = (
        f"{' '.join(words[n : n + 12])} {generate_text(n, 60)}"
        for n in reversed(range(59))
    )
    texts += [" ".join([*fragments, *words]), replace_words(" ".join(words), [35], "s")]
    expected |= {0: 0, 1: 0, 2: 0, len(texts) - 2: 0, len(texts) - 1: 70}
    rows = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert {n: rows[n]["n_removed"] for n in expected} == expected
    assert [tuple(passage.values()) for passage in rows[3]["passages"]] == [
        (0, 70, 2, 0, 70, 69 / 70)
    ]


def test_finds_source_among_many_documents_sharing_its_fragments(spark):
    words = numbered("p", 70).split()
    fragments = [" ".join(words[:38]), " ".join(words[32:])]
    texts = [
        f"{numbered(f'a{n}x', 9)} {fragments[n % 2]} {numbered(f'z{n}x', 9)}"
        for n in range(200)
    ]
    texts[120] = " ".join(words)
    texts += [f"b{n} {replace_words(texts[120], [35], n)} y{n}" for n in range(60)]
    with hot_from(spark, 40):
        rows = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    expected_texts = [*texts[:200], *(f"b{n} y{n}" for n in range(60))]
    assert [rows[n]["text"] for n in range(260)] == expected_texts
    assert {
        passage["source_id"] for row in rows.values() for passage in row["passages"]
    } == {120}


def test_deduplicates_boilerplate_passage_and_periodic_text(spark):
    texts = [f"a{n} {numbered('p', 55)} z{n}" for n in range(300)] + ["la " * 3000] * 2
    with hot_from(spark, 40):
        rows = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    expected_texts = [texts[0], *(f"a{n} z{n}" for n in range(1, 300)), texts[300], ""]
    assert [rows[n]["text"] for n in range(302)] == expected_texts


def test_matches_repeated_word_runs_as_units_and_finds_their_source(spark, monkeypatch):
    original_store = passage_sources.store
    row_counts = {}

    def store_spy(df, purpose):
        stored_df, row_counts[purpose] = original_store(df, purpose)
        return stored_df, row_counts[purpose]

    monkeypatch.setattr(passage_sources, "store", store_spy)
    # The repeated-word texts are synthetic test data.
    texts = [
        f"a{n} " * 9 + ("of ", "the ")[n % 2] * 30 + f"z{n} " * 9 for n in range(40)
    ]
    texts += [
        "b " + "of " * 24 + "the " * 25 + "y",
        "c " + "of " * 22 + "the " * 21 + "x",
    ]
    rows = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [rows[n]["text"] for n in range(42)] == [*texts[:41], "c x"]
    assert [tuple(passage.values()) for passage in rows[41]["passages"]] == [
        (1, 44, 40, 3, 46, 1.0)
    ]
    # The 44 runs and the four seeds that span two runs each emit one probe row and one index row.
    assert row_counts["seed-tiles"] <= 2 * (44 + 4)


def test_edge_case_rows(spark):
    rows = (
        remove_repeated_passages(odd_documents(spark))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(map(tuple, rows)) == sorted(
        (EDGE_CASE_TEXTS_BY_ID | {2**62: ""}).items()
    )


def test_empty_input(spark):
    assert remove_repeated_passages(no_documents(spark)).count() == 0
