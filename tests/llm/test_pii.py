"""Tests for PII detection and redaction. All addresses and numbers here are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    read_sample_column,
    make_edge_case_corpus,
)
from tests.support import as_multiset, data_folder
from tillworks.llm import jobs, pii


def extract_digits(text):
    return re.findall("[0-9]", text)


def reference_luhn_check(candidate):
    weighted_digits = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(extract_digits(candidate)))
    )
    return sum(map(int, weighted_digits)) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda candidate: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
        and reference_luhn_check(candidate),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
    ),
}
FRAGMENTS = [
    *"a@._- +0",
    "@b.c",
    "+1 (2",
    "25",
    "256",
    "1.2",
    "4111111111111111",
    " order ",
    "é",
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_findings(text):
    return [(span.kind, text[span.start : span.end]) for span in pii.scan(text)]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_standard_pii_types_match_reference_patterns_in_any_context(text):
    assert [
        span[:3] for span in pii.scan(text) if span.kind in REFERENCE_RULES
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("🍕 4111-1111-1111-1111.", [("card", "4111-1111-1111-1111")]),
        ("card 4111 1111 1111 1112", []),
        ("a@b.c_d@e.f", [("email", "a@b.c"), ("email", "_d@e.f")]),
        ("300.1.1.1.1 or 010.0.0.255", [("ip", "010.0.0.255")]),
        (
            "pay GB82 WEST 1234 5698 7654 32 now",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("BE68 5390 0754 7034 EUR", [("iban", "BE68 5390 0754 7034")]),
        ("iban GB83WEST12345698765432", []),
        ("from 2001:db8::8a2e:370:7334.", [("ipv6", "2001:db8::8a2e:370:7334")]),
        ("taken 2024:01:05 at 10:30:15", []),
        ("SSN: 078-05-1120", [("ssn", "078-05-1120")]),
        ("part 078-05-1120", []),
        ("SSN: 666-05-1120", []),
        ("call (202) 555-0142.", [("local_phone", "(202) 555-0142")]),
        ("call about order 2025550142", []),
        ("call +1 (202) 555-0142", [("phone", "+1 (202) 555-0142")]),
    ],
)
def test_scan_applies_validators_and_context(text, expected):
    assert scan_findings(text) == expected


def test_context_raises_or_lowers_score():
    scores = [
        pii.scan(f"{word} 10.0.0.1")[0].score for word in ("version", "see", "host")
    ]
    assert scores == [0.5, 0.7, 1.0]


@pytest.mark.parametrize(
    "unit", ["a", "7", "7.", "a@", "+1 ", "0.0.0.0", "AB12 ", "abcd:"]
)
def test_scans_repeated_near_matches_in_linear_time(unit):
    start_time = time.process_time()
    pii.scan(unit * (300_000 // len(unit)) + " @ + - : 1")
    assert time.process_time() - start_time < 10


def test_overlapping_spans_are_masked_together():
    text = "mail 10.0.0.1@example.org or +4111111111111111."
    assert pii.mask(text, pii.scan(text)) == "mail <EMAIL> or +<CARD>."


def test_sample_documents_match_reference_spans(spark):
    texts = read_sample_column("sf0.01")
    actual = jobs.personal_data(spark, data_folder("sf0.01")).collect()
    assert len(actual) == len(texts) and any(row.spans for row in actual)
    for row in actual:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert list(row[1:7]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        ]


def test_redaction_preserves_edge_case_rows_and_masks_only_pii(spark):
    long_prefix = "x " * 700_000
    docs = make_edge_case_corpus(
        spark, [*EDGE_CASE_ROWS, (None, f"{long_prefix}me@example.org")]
    )
    span_counts = pii.find_pii(docs).selectExpr("doc_id", "size(spans)")
    assert as_multiset(span_counts) == as_multiset(
        [*((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS), (None, 1)]
    )
    redacted = pii.redact_pii(docs)
    assert redacted.columns == docs.columns
    assert as_multiset(redacted) == as_multiset(
        make_edge_case_corpus(spark, [*EDGE_CASE_ROWS, (None, f"{long_prefix}<EMAIL>")])
    )


def test_empty_input(spark):
    assert (
        pii.find_pii(make_corpus(spark, [])).isEmpty()
        and pii.redact_pii(make_corpus(spark, [])).isEmpty()
    )
