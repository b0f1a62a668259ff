"""Test PII detection. All addresses and numbers are synthetic or published test values."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm.pii import (
    HIGH_CONFIDENCE_RECOGNISERS,
    RECOGNISERS,
    THRESHOLD,
    detect_pii,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support.frames import assert_same_rows, collect_rows


def is_luhn_valid(text):
    digits = [int(char) for char in reversed(text) if char.isdigit()]
    return (
        sum(sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits))
        % 10
        == 0
    )


def count_digits(text):
    return sum(map(str.isdigit, text))


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 16 <= count_digits(text) <= 19 and is_luhn_valid(text),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= count_digits(text) <= 15),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a_@.+- (é0",
    "1",
    "255",
    "256",
    "0001",
    "a@b.c",
    "1.2.3",
    "4111 1111 1111 1111",
    "order ",
]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    spans = [
        span
        for recogniser in HIGH_CONFIDENCE_RECOGNISERS
        for span in recogniser.find(text)
    ]
    assert [span[:3] for span in spans] == reference_pii_spans(text)
    assert all(span.score >= THRESHOLD for span in spans)


@pytest.mark.parametrize(
    ("text", "iban"),
    [
        ("pay {0} 100 EUR", "BE68 5390 0754 7034"),
        ("{0} 2024", "ES91 2100 0418 4502 0005 1332"),
        ("{0} OK", "SC18 SSCB 1101 0000 0000 0000 1497 USD"),
        ("{0} {0}", "BE68 5390 0754 7034"),
        ("FY24 {0}", "BE68 5390 0754 7034"),
        ("ES92 2100 0418 4502 0005 1332 2024", None),
    ],
)
def test_iban_span_excludes_surrounding_text(text, iban):
    (recogniser,) = (candidate for candidate in RECOGNISERS if candidate.kind == "iban")
    input_text = text.format(iban)
    matches = [
        input_text[span.start : span.end] for span in recogniser.find(input_text)
    ]
    assert matches == [iban] * text.count("{0}")


def test_detection_uses_checksum_validation_and_context_scoring(spark):
    cases = {
        "😀 to jo@mail.example.": ("😀 to [EMAIL].", [("email", 5, 20, 0.9)]),
        "host 10.0.0.255": ("host [IP]", [("ip", 5, 15, 1.0)]),
        "version 10.0.0.255": ("version [IP]", [("ip", 8, 18, 0.5)]),
        "10.0.0.256": (None, []),
        "4111-1111-1111-1111": ("[CARD]", [("card", 0, 19, 0.8)]),
        "4111-1111-1111-1112": (None, []),
        "4111 1111 1111 1111 2031": (
            "[GROUPED_CARD] 2031",
            [("grouped_card", 0, 19, 0.6)],
        ),
        "Amex 378282246310005": ("Amex [SHORT_CARD]", [("short_card", 5, 20, 0.7)]),
        "378282246310005": (None, []),
        "GB82 WEST 1234 5698 7654 32 ok": ("[IBAN] ok", [("iban", 0, 27, 0.8)]),
        "GB83 WEST 1234 5698 7654 32 ok": (None, []),
        "SSN: 078-05-1120": ("SSN: [SSN]", [("ssn", 5, 16, 0.7)]),
        "SSN: 666-05-1120 or 078-05": (None, []),
        "Call (202) 555-0143": (
            "Call [NATIONAL_PHONE]",
            [("national_phone", 5, 19, 0.6)],
        ),
        "pages 202 555-0143": (None, []),
        "at 2001:db8::1, 12:30:45": ("at [IPV6], 12:30:45", [("ipv6", 3, 14, 0.6)]),
        "+10.20.30.40!": ("[PHONE]!", [("ip", 1, 12, 0.7), ("phone", 0, 12, 0.7)]),
        "x " * 100_000
        + "a@b.cd": ("x " * 100_000 + "[EMAIL]", [("email", 200_000, 200_006, 0.9)]),
    }
    result_rows = sorted(collect_rows(detect_pii(documents(spark, enumerate(cases)))))
    actual = [
        (redacted, [tuple(span.values()) for span in spans])
        for _, spans, redacted in result_rows
    ]
    assert actual == list(cases.values())


def test_edge_case_rows_have_no_spans(spark):
    result_df = detect_pii(documents(spark, EDGE_CASE_ROWS)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert_same_rows(result_df, [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS])


def test_handles_empty_input(spark):
    assert detect_pii(documents(spark, [])).count() == 0
