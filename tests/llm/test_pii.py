"""Tests detection and redaction of plain and obfuscated PII. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tarnflow.llm.disguises import NormalizedText
from tarnflow.llm.pii import PII_KINDS, detect_pii, find_spans, redact_pii
from tarnflow.llm.queries import personal_data
from tests.llm.support import read_table_rows, make_documents_df

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a",
    "b.c",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "0",
    "7",
    "25",
    "256",
    "1.2.3",
    "4111",
    "0000 ",
    "é",
    "😀",
]
OBFUSCATIONS = [
    " at ",
    "[dot]",
    " dot ",
    "one",
    "two ",
    "\u200b",
    "о",
    "＠",
    "９",
    "ﬁ",
    "plus ",
    "(at)",
]


def is_valid_match(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    if kind == "card":
        luhn_sum = sum(
            2 * digit - 9 * (digit > 4) if i % 2 else digit
            for i, digit in enumerate(digits[::-1])
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in text.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind in PII_KINDS
        for match in re.finditer(PATTERNS[kind], text)
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS + OBFUSCATIONS), max_size=30).map("".join))
def test_plain_spans_match_regex_reference(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_spans(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, *OBFUSCATIONS, "§"]), max_size=20).map(
        "".join
    )
)
def test_unchanged_characters_map_to_source_offsets(text):
    normalized = NormalizedText(text)
    source_spans = [
        normalized.source_span(*match.span())
        for match in re.finditer("§", normalized.text)
    ]
    assert source_spans == [match.span() for match in re.finditer("§", text)]


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jane [at] example [dot] com"),
        ("email", "jane(AT)mail.example(.)org"),
        ("email", "jane dot doe at mail dot example dot com"),
        ("email", "jane.doe at example.com"),
        ("email", "jane @ example . com"),
        ("email", "jаnе＠ехаmрlе．cоm"),
        ("email", "jane\u200b@exam\xadple.com"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "١٩٢.٠.٢.١٧"),
        ("card", "4111 one one one one 1111–1111"),
        ("card", "𝟒𝟏𝟏𝟏\xa0𝟏𝟏𝟏𝟏\xa0𝟏𝟏𝟏𝟏\xa0𝟏𝟏𝟏𝟏"),
        ("phone", "plus one (202) Five-Five-Five, zero one two three"),
    ],
)
def test_obfuscated_identifier_is_detected_at_source_offsets(kind, disguised):
    text = f"😀 ﬁrst one: {disguised}; then"
    assert [
        (span.kind, text[span.start : span.end], span.disguised)
        for span in find_spans(text)
    ] == [(kind, disguised, True)]


@pytest.mark.parametrize(
    "text",
    [
        "We met at noon. One or two of us looked at example.com, and laughed at the dot com bubble.",
        "Buy 3 @ 1.50 each, someone said at once",
        "Привет, это обычный текст о погоде.",
        "version 1.2.300.4 and order 4111 1111 1111 1112",
    ],
)
def test_ordinary_text_has_no_false_positives(text):
    assert find_spans(text) == []


def test_overlapping_plain_and_obfuscated_spans_are_both_reported():
    assert find_spans("jоhn@example.com") == [
        ("email", 0, 16, True),
        ("email", 2, 16, False),
    ]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "a.", "+1 ", " at ", "one ", "a.b at "]
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    assert find_spans(unit * 60_000 + "\nx@example.com")[-1].kind == "email"


def test_detection_and_redaction_handle_edge_case_rows(spark):
    texts = [
        None,
        "",
        "mail jоhn@example.com or 192.0.2.1!",
        "mail jоhn@example.com or 192.0.2.1!",
    ]
    docs_df = make_documents_df(spark, texts).withColumn("pii_spans", lit("old"))
    assert [len(row.pii_spans) for row in sorted(detect_pii(docs_df).collect())] == [
        0,
        0,
        3,
        3,
    ]
    redacted = [row.text for row in sorted(redact_pii(docs_df).collect())]
    assert redacted == [None, "", "mail [EMAIL] or [IP]!", "mail [EMAIL] or [IP]!"]


def test_query_matches_regex_reference(spark, sample_dir):
    expected = []
    for doc in read_table_rows(sample_dir, "documents"):
        spans = reference_spans(doc["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert sorted(map(tuple, personal_data(spark, sample_dir).collect())) == sorted(
        expected
    )
