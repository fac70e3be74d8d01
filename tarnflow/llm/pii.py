"""Detect and redact email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Detection runs twice: on the raw text and on the de-obfuscated text. Spans from the second pass are mapped back to
source offsets. Runtime is linear in the text length, and no shuffle is needed.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tarnflow.llm.disguises import NormalizedText

PII_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARACTERS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "disguised": pa.bool_(),
}


class Span(NamedTuple):
    """A PII match. Offsets are zero-based code point indices, and `end` is exclusive."""

    kind: str
    start: int
    end: int
    disguised: bool


def detect_pii(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `pii_spans`, an array of `Span` sorted by start, then by kind in `PII_KINDS` order, then by end.

    Plain spans are the leftmost non-overlapping matches of each kind that pass validation: IP octets up to 255, 12 to
    19 card digits with a valid Luhn checksum, 9 to 15 phone digits. Obfuscated spans are added unless contained in a
    plain span of the same kind, so spans may overlap.

    Null and empty texts have no spans. Rows are processed independently. Input columns are preserved, except that an
    existing `pii_spans` is overwritten. Empty input returns an empty result.
    """

    @arrow_udf(_SPANS_SCHEMA)
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text.as_py() or "") for text in texts],
            pa.list_(pa.struct(_SPAN_FIELDS)),
        )

    return docs.withColumn("pii_spans", find_spans_udf(_sanitize_text(text_column)))


def redact_pii(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace each PII span with a tag like `[EMAIL]`. Overlapping spans share the first tag. Nulls are preserved."""

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact(text.as_py()) if text.is_valid else None for text in texts],
            pa.string(),
        )

    return docs.withColumn(text_column, redact_udf(_sanitize_text(text_column)))


def find_spans(text: str) -> list[Span]:
    """Return the sorted PII spans in a single text."""
    normalized = NormalizedText(text)
    spans = []
    for kind, detect in zip(
        PII_KINDS,
        (_find_emails, _find_ip_addresses, _find_card_numbers, _find_phone_numbers),
        strict=True,
    ):
        plain_spans = list(detect(text))
        spans += [Span(kind, start, end, False) for start, end in plain_spans]
        for start, end in detect(normalized.text) if normalized.text != text else ():
            # "3 @ 1.50" matches as an email once spaces are removed, but a valid domain never ends in a digit.
            if kind == "email" and not normalized.text[end - 1].isalpha():
                continue
            start, end = normalized.source_span(start, end)
            insert_index = bisect_right(plain_spans, (start, len(text)))
            if not insert_index or plain_spans[insert_index - 1][1] < end:
                spans.append(Span(kind, start, end, True))
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _sanitize_text(text_column: str) -> Column:
    return make_valid_utf8(col(text_column).cast("string"))


def _redact(text: str) -> str:
    parts, redacted_end = [], 0
    for span in find_spans(text):
        if span.start >= redacted_end:
            parts += [text[redacted_end : span.start], f"[{span.kind.upper()}]"]
        redacted_end = max(redacted_end, span.end)
    return "".join([*parts, text[redacted_end:]])


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning back from each domain. Trying every start offset is quadratic on long words."""
    scan_start = 0
    for domain in _DOMAIN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        scan_start = domain.start()
        if start < domain.start():
            scan_start = domain.end()
            yield start, domain.end()


def _find_ip_addresses(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        card_digits = _extract_digits(match[0])
        doubled_digits = (sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
        if (
            12 <= len(card_digits) <= 19
            and (sum(card_digits[::-2]) + sum(doubled_digits)) % 10 == 0
        ):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]
