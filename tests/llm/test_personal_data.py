"""Test PII seed detection against reference regexes, and bootstrapping on injected contexts.

All addresses, numbers and handles are synthetic test data.
"""

import random
import re

from epitally.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    hot_from,
    no_documents,
    odd_documents,
    collect_records,
)
from tests.support import assert_same_rows, create_df_from_ddl, get_query_plan

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(
            sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits[::-1])
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_reference_seeds(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_seeds_are_valid_leftmost_regex_matches(spark):
    fragments = [
        *"a1.@-+ _(\né𝄞",
        "25",
        "256",
        "007",
        "b@c.d",
        "10.0.0.1",
        "4111 1111 1111 1111",
    ]
    fragments += ["+44 (20) 5550-0100", "4111111111111112"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    detections = find_personal_data(
        documents(spark, texts), BootstrapConfig(max_rounds=0)
    )
    for doc_id, row in collect_by_id(detections).items():
        assert [
            tuple(span.values())[:3] for span in row["spans"]
        ] == find_reference_seeds(texts[doc_id])
    assert not re.search("Python|Pandas|Arrow", get_query_plan(detections))


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "é a@b.c" * 20_000,
    ]
    rows = collect_by_id(redact_personal_data(documents(spark, texts)))
    assert [rows[n]["text"] for n in range(4)] == [
        *texts[:2],
        "[EMAIL]",
        "é [EMAIL]" * 20_000,
    ]


def test_bootstrap_learns_new_patterns_from_discovered_identifiers(spark):
    handles = [f"kim_{n}7x" for n in range(6)]
    texts = [f"Please contact user{n}@example.org soon" for n in range(12)]
    texts += [f"Please contact {handle} soon. Signed: {handle}" for handle in handles]
    texts += [
        "Signed: zoe_9911",
        "Ask zoe_9911.",
        "Please contact 2021-03-31 soon",
        "Buy XK-2000",
    ]
    texts += ["Order same@example.org"] * 20 + ["Order AB-12345"]
    texts += [f"Please contact +44 20 5550 010{n}" for n in range(4)]

    def get_redacted_texts(config: BootstrapConfig) -> list[str]:
        rows = collect_by_id(redact_personal_data(documents(spark, texts), config))
        return [rows[n]["text"] for n in (17, 18, 19, 20, 21, 42)]

    first_round_text = "Please contact [IDENTIFIER] soon. Signed: [IDENTIFIER]"
    unchanged = [*texts[20:22], texts[42]]
    with hot_from(spark, 3):
        assert get_redacted_texts(BootstrapConfig(max_rounds=1)) == [
            first_round_text,
            *texts[18:20],
            *unchanged,
        ]
    assert get_redacted_texts(BootstrapConfig()) == [
        first_round_text,
        "Signed: [IDENTIFIER]",
        "Ask [IDENTIFIER].",
        *unchanged,
    ]


def test_bootstrap_converges_on_long_chain_or_warns_at_max_rounds(spark, caplog):
    # Synthetic handles: each cue word is shared by one group and the next, which is half as large.
    groups = [[f"user{n}@example.org" for n in range(512)]]
    groups += [[f"kim_{step}x{n}" for n in range(256 >> step)] for step in range(5)]
    cues = zip(["contact", "signed", "ask", "thanks", "from"], groups, groups[1:])
    docs = documents(
        spark,
        [
            f"{cue} {value}"
            for cue, group, next_group in cues
            for value in group + next_group
        ],
    )
    assert all(row["spans"] for row in collect_records(find_personal_data(docs)))
    assert "not settled" not in caplog.text
    find_personal_data(docs, BootstrapConfig(max_rounds=1))
    assert "not settled" in caplog.text


def test_overlapping_spans_are_redacted_in_every_row(spark):
    rows = [
        (None, "𝄞 +1 10.20.30.40 é", 0),
        (1, "a@b.c!", 0),
        (1, "a@b.c!", 0),
        (1, "no", 0),
    ]
    docs = create_df_from_ddl(spark, "doc_id long, text string, n_chars long", rows)
    expected = [
        (None, "𝄞 [PHONE] é", 11),
        (1, "[EMAIL]!", 8),
        (1, "[EMAIL]!", 8),
        (1, "no", 0),
    ]
    assert_same_rows(redact_personal_data(docs, length_column="n_chars"), expected)


def test_edge_case_rows(spark):
    docs = odd_documents(spark)
    assert_same_rows(
        find_personal_data(docs), [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    )
    assert_same_rows(redact_personal_data(docs), docs)


def test_empty_input(spark):
    assert collect_records(find_personal_data(no_documents(spark))) == []
