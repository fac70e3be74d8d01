"""Test column expressions against their Python equivalents."""

import math
import sys
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit

from tarnflow.functions.keys import processed_file_day, raw_file_batch, raw_file_day
from tarnflow.functions.numbers import parse_number
from tarnflow.functions.offsets import (
    count_offsets_from,
    offset_bitmask,
    run_ends,
    set_bit_positions,
    word_start,
)
from tarnflow.functions.text import WHITE_SPACE, strip
from tarnflow.functions.times import format_instant, parse_instant, utc_day, written_day
from tests.support.awkward import INVALID_TIMESTAMPS, VALID_TIMESTAMPS

DAY_FOLDER = "events/year=2026/month=04/day=14"


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return evaluate


def test_strip_matches_python_strip(apply):
    assert set(WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        text
        for space in WHITE_SPACE
        for text in (f"{space}a{space}b", f"a{space}", f"~{space}", space)
    ]
    texts += ["", "\u200ba\u200b", "~~", " é ", WHITE_SPACE]
    assert apply(strip, texts) == [text.strip() for text in texts]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_valid_timestamps_and_returns_null_for_invalid(apply, setting, ansi):
    def parse_as_utc(text):
        parsed = datetime.fromisoformat(text)
        return (
            parsed.astimezone(timezone.utc).replace(tzinfo=None)
            if parsed.tzinfo
            else parsed
        )

    setting("spark.sql.ansi.enabled", ansi)
    nulls = [None] * len(INVALID_TIMESTAMPS)
    assert (
        apply(parse_instant, VALID_TIMESTAMPS + INVALID_TIMESTAMPS)
        == [parse_as_utc(text) for text in VALID_TIMESTAMPS] + nulls
    )
    assert (
        apply(written_day, VALID_TIMESTAMPS + INVALID_TIMESTAMPS)
        == [date.fromisoformat(text[:10]) for text in VALID_TIMESTAMPS] + nulls
    )


def test_timestamp_formatting_and_date_extraction_use_utc(apply):
    instants = [
        datetime(2026, 1, 1, 23, 59, 59),
        datetime(2026, 1, 1, 0, 0, 0, 500),
        datetime(1969, 12, 31, 23),
    ]
    assert apply(format_instant, instants, "timestamp") == [
        instant.isoformat() for instant in instants
    ]
    assert apply(utc_day, instants, "timestamp") == [
        instant.date() for instant in instants
    ]


def test_parse_number_accepts_decimals_and_rejects_invalid_formats(apply):
    assert apply(parse_number, ["12.50", "-3", "1.0E7", '"-Infinity"']) == [
        12.5,
        -3,
        1e7,
        -math.inf,
    ]
    assert set(
        apply(
            parse_number,
            [None, "", " 1", "1\n", "12,50", "NaN", "Infinity", "1d", "0x10", "٣"],
        )
    ) == {None}


def test_raw_file_keys_require_exact_partition_layout_and_valid_date(apply):
    valid_keys = [
        f"data/raw/{DAY_FOLDER}/{name}"
        for name in ("events_b_1.jsonl", "events_.jsonl", "other.jsonl")
    ]
    invalid_keys = [
        f"data/raw/{DAY_FOLDER}/{name}"
        for name in ("a/b.jsonl", "a.jsonl.tmp", "a.JSONL", "a.jsonl\n")
    ]
    invalid_keys += [
        valid_keys[0].replace("14", "31"),
        valid_keys[0].replace("04", "4"),
        f"x/{valid_keys[0]}",
    ]
    assert apply(raw_file_day, valid_keys + invalid_keys) == [date(2026, 4, 14)] * 3 + [
        None
    ] * len(invalid_keys)
    assert apply(
        raw_file_batch, [*valid_keys, f"{DAY_FOLDER}/batch_id=b7/part-0.txt"]
    ) == ["b_1", "", None, "b7"]


def test_processed_file_day_requires_completed_parquet_file(apply):
    keys = [
        f"data/processed/{DAY_FOLDER}/{name}"
        for name in ("events.parquet", "events.parquet.tmp", "_SUCCESS")
    ]
    assert apply(processed_file_day, keys) == [date(2026, 4, 14), None, None]


def test_offset_bitmaps_record_each_offset_once(spark):
    offsets = [0, 1, 2, 2, 5, 62, 63, 64, 2**31, 2**40 + 63]
    df = spark.createDataFrame([(offset,) for offset in offsets], "msg_offset bigint")
    bitmaps = df.groupBy(word_start()).agg(bit_or(offset_bitmask()).alias("bits"))
    bits = col("bits")

    starts = [0, 3, 63, 64, 65, 2**41]
    counts = bitmaps.agg(
        *[F.sum(count_offsets_from(bits, lit(start))) for start in [None, *starts]]
    ).first()
    assert list(counts) == [
        9,
        *(len({offset for offset in offsets if offset >= start}) for start in starts),
    ]
    assert bitmaps.filter("word_start = 0").select(
        set_bit_positions(run_ends(bits))
    ).first()[0] == [0, 2, 5, 62, 63]
