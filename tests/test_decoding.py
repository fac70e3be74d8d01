"""Tests for strict decoding and cleaning. Malformed payloads are synthetic."""

import json
import math
from datetime import date, datetime
from random import Random

from tarnflow.operators.clean import clean_lines, is_valid_line
from tarnflow.operators.decode import (
    decode_error,
    message_line,
    parse_messages,
    route_messages,
    with_event_fields,
)
from tarnflow.schemas import CLEAN_COLUMNS
from tarnflow.sources.tables import read_table
from tests.support.rows import event, get_executed_plan, messages, table


def reference_rejection_reason(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(payload.decode(), parse_constant=reject_constant)
    except UnicodeDecodeError:
        return "bad_utf8"
    except ValueError:
        return "bad_json"
    return None if isinstance(parsed, dict) else "not_object"


def test_decode_errors_match_strict_parser_on_fuzzed_payloads(spark):
    rng = Random(7)
    corpus = [
        event(amount=12.5, extra={"a": [1, None, "é"]}),
        '[1, {"a": -0.5e3}]',
        '"text"',
        "true",
        "{}",
        "12",
    ]
    tokens = [
        b"",
        b"\xff",
        b"NaN",
        b"\xef\xbb\xbf",
        b"/**/",
        *(bytes([byte]) for byte in b"{}[]\",:\\'0-.e \t\n\x00"),
    ]
    payloads = []
    for _ in range(6000):
        payload = bytearray(rng.choice(corpus[:1] * 3 + corpus).encode())
        for _ in range(rng.randint(1, 2)):
            index = rng.choice([0, len(payload), *[rng.randint(0, len(payload))] * 4])
            payload[index : index + rng.randint(0, 1)] = rng.choice(tokens)
        payloads.append(bytes(payload))

    rows = (
        parse_messages(messages(spark, *payloads))
        .select("msg_value", decode_error())
        .collect()
    )
    assert [
        (value, error)
        for value, error in rows
        if error != reference_rejection_reason(value)
    ] == []
    assert {error for _, error in rows} == {None, "bad_utf8", "bad_json", "not_object"}


def test_rejects_trailing_content_after_json_object(spark):
    suffixes = ["x", "{}", ",{}", "]}", '],"other":[{}', ',{"seal":""}]}', ","]
    routed_df = route_messages(
        messages(spark, *[event() + suffix for suffix in suffixes])
    )
    assert {row.reason for row in routed_df.collect()} == {"bad_json"}


def test_decoding_preserves_field_values(spark):
    payload = '{"event_id": 1, "event_id": "007", "user_id": 12.0, "Device": 0, "location": " a\\nb ", "amount": 1e999}'
    row = with_event_fields(parse_messages(messages(spark, payload))).first()
    assert (row.event_id, row.user_id, row.device, row.location) == (
        "007",
        "12.0",
        None,
        " a\nb ",
    )
    assert (row.amount, row.bad_amount) == (math.inf, False)


def test_message_is_routed_by_local_date_as_single_line_with_all_fields(spark):
    payload = {
        "timestamp": "2026-04-14T23:30:00-05:00",
        "unknown": {"text": "a\nb", "nothing": None},
    }
    routed_df = route_messages(
        messages(spark, json.dumps(payload, indent=2).replace("\n", "\r\n"))
    )
    day, line = routed_df.select("folder_day", message_line()).first()
    assert day == date(2026, 4, 14)
    assert line.splitlines() == [line]
    assert json.loads(line) == payload


def test_cleaning_checks_required_fields_before_trimming(spark):
    expected_outcomes = {
        "\u3000": "blank",
        event()[:-5]: "unparsed",
        event(None, amount="n/a"): "bad_amount",
        event(timestamp=None): "missing_required",
        event(" ", timestamp="soon"): "kept",
    }
    cleaned_df = clean_lines(
        table(spark, "raw_lines", [{"line_text": line} for line in expected_outcomes])
    )
    assert [row.outcome for row in cleaned_df.collect()] == list(
        expected_outcomes.values()
    )


def test_amount_is_kept_only_for_case_sensitive_purchase_match(spark):
    lines = [
        event(7, event_type=event_type, amount="12.50", device="\ttablet")
        for event_type in ("\xa0purchase ", "Purchase")
    ]
    cleaned_df = clean_lines(
        table(spark, "raw_lines", [{"line_text": line} for line in lines])
    )
    assert cleaned_df.select(*CLEAN_COLUMNS).collect() == [
        ("7", "purchase", "user_1", datetime(2026, 1, 1, 12), "tablet", "UK", 12.5),
        ("7", "Purchase", "user_1", datetime(2026, 1, 1, 12), "tablet", "UK", None),
    ]


def test_cleaning_parses_each_line_once_without_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        clean_lines(read_table(spark, sample_dir, "raw_lines")).filter(is_valid_line())
    )
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan


def test_numeric_literal_in_string_field_is_preserved_verbatim(spark):
    numbers = [
        "1.50",
        "1e3",
        "-0",
        "0",
        "10000000.5",
        "1E999",
        "0.12345678901234567891",
        "0.12345678901234567892",
    ]
    template = '{"note": "a \\" 2.50 \\\\", "device": {"user_id": 7}, "event_id": %s, "user_id": "3.0", "amount": 1.50}'
    decoded_df = with_event_fields(
        parse_messages(messages(spark, *[template % number for number in numbers]))
    )
    rows = (
        decoded_df.orderBy("msg_offset")
        .select("event_id", "user_id", "device", "amount")
        .collect()
    )
    assert rows == [(number, "3.0", '{"user_id":7}', 1.5) for number in numbers]
