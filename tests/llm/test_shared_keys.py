"""Tests for the shared-key exchange when the bucket count exceeds the fan-out of one shuffle."""

import pytest

from epitally.llm import jaccard_join, passage_dedup, shared_keys, suffix_dedup
from tests.llm import test_jaccard_join, test_suffix_dedup
from tests.llm.support import collect_by_id, documents, hot_from
from tests.support import assert_same_rows

TEXTS = test_jaccard_join.make_near_duplicate_corpus()


@pytest.fixture
def relay_from(monkeypatch):
    """Provide a function that sets the fan-out and returns a list recording each relay's width."""

    def set_fan_out(fan_out: int) -> list[int]:
        original_relay, widths = shared_keys._relay, []

        def relay_spy(packed, route, width):
            widths.append(width)
            return original_relay(packed, route, width)

        monkeypatch.setattr(shared_keys, "FAN_OUT", fan_out)
        monkeypatch.setattr(shared_keys, "_relay", relay_spy)
        return widths

    return set_fan_out


def test_hot_shingles_are_routed_through_two_relay_stages(spark, relay_from):
    widths = relay_from(2)
    with hot_from(spark, 25):
        groups = jaccard_join.near_duplicate_groups(documents(spark, TEXTS))
    assert widths == [2, 1, 2, 1]
    assert_same_rows(groups, test_jaccard_join.brute_force_clusters(TEXTS))


def test_suffix_dedup_with_relay_matches_brute_force(spark, relay_from):
    widths = relay_from(3)
    actual = collect_by_id(
        suffix_dedup.remove_repeated_strings(documents(spark, TEXTS))
    )
    assert widths == [1, 1]
    assert actual == {
        row["doc_id"]: row for row in test_suffix_dedup.brute_force_dedup(TEXTS)
    }


def test_passage_dedup_with_relay_matches_direct_shuffle(spark, relay_from):
    expected = collect_by_id(
        passage_dedup.remove_repeated_passages(documents(spark, TEXTS))
    )
    widths = relay_from(3)
    assert (
        collect_by_id(passage_dedup.remove_repeated_passages(documents(spark, TEXTS)))
        == expected
    )
    assert widths == [1, 1] and any(row["n_removed"] for row in expected.values())
