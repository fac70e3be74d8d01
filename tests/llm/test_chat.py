"""Test chat formatting round trips, and role validation against a reference state machine. All turns are synthetic."""

import hashlib
import random
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tarnflow.llm.chat import (
    ALTERNATING_TRANSITIONS,
    CHATML,
    START_STATE,
    TAGGED,
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
    parse_turns,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_loss_mask_covers_only_assistant_segments(spark):
    turns = spark.createDataFrame(
        [(1, 5, "assistant", "a\\b</turn>"), (1, 2, "user", "hi")], TURN_SCHEMA
    )
    part = format_conversations(turns).first()
    assert part.text == "<turn>user\nhi</turn><turn>assistant\na\\0b\\2</turn>"
    assert [segment.text for segment in part.segments if segment.loss] == ["a\\0b\\2"]
    loss_texts = [
        segment.text
        for segment in format_conversations(turns, CHATML).first().segments
        if segment.loss
    ]
    assert loss_texts == ["a\\0b</turn>", "<|im_end|>\n"]


@pytest.mark.parametrize("template", [TAGGED, CHATML])
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        "\\",
        "0",
        "1",
        "2",
        "\n",
        "<",
        "turn>",
        "</",
        "😀",
        "### Assistant: ",
        "<|im_end|>",
    ]
    fragments += [template.turn_start, template.turn_end, template.turn_end[:-1]]
    expected = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(2))
        for _ in range(900)
    ]
    turns = spark.createDataFrame(
        [(index // 3, index, *turn) for index, turn in enumerate(expected)], TURN_SCHEMA
    )
    parts = format_conversations(turns, template).orderBy("conv_id")
    parsed = parts.select(
        "text", parse_turns(col("text"), template).alias("turns")
    ).collect()
    assert [tuple(turn) for part in parsed for turn in part.turns] == expected
    assert all(
        part.text.count(template.turn_start) == part.text.count(template.turn_end) == 3
        for part in parsed
    )


def test_validation_matches_state_machine_for_all_short_role_sequences(spark):
    roles = ("system", "user", "assistant", "tool", "narrator")
    sequences = [
        sequence for length in range(1, 5) for sequence in product(roles, repeat=length)
    ]
    rows = [
        (conv_id, turn, role, "x")
        for conv_id, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]
    result = sorted(
        compute_conversation_digests(
            format_conversations(spark.createDataFrame(rows, TURN_SCHEMA))
        ).collect()
    )

    def run_state_machine(sequence):
        state = START_STATE
        for turn, role in enumerate(sequence):
            if role not in ALTERNATING_TRANSITIONS[state]:
                return turn, False
            state = ALTERNATING_TRANSITIONS[state][role]
        return None, state == "answered"

    assert [(row.first_error, row.valid) for row in result] == [
        run_state_machine(sequence) for sequence in sequences
    ]


def test_large_conversation_is_validated_in_blocks_and_formatted_in_parts(
    spark, small_groups_count_as_large
):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2 or turn == 700], f"t{turn}")
        for turn in range(1000)
    ]
    parts = format_conversations(
        spark.createDataFrame(rows[::-1], TURN_SCHEMA), turns_per_part=64
    )
    assert parts.count() == 16
    result = compute_conversation_digests(parts).first()
    assert (result.n_turns, result.first_error, result.valid) == (1000, 700, False)
    assert result.turns_sha256 == sha256(
        "".join(f"{role}\n{text}\n" for _, _, role, text in rows)
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é</turn>" * 200_000
    rows = [
        (None, None, "assistant", long_text),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]
    turns = spark.createDataFrame([*rows, rows[1]], TURN_SCHEMA).withColumns(
        {"place": lit(1), "segments": lit(2)}
    )
    result = compute_conversation_digests(format_conversations(turns)).first()
    transcript = f"\n\nuser\na\nuser\nb\nuser\nb\nassistant\n{long_text}\n"
    assert result[:5] == (
        None,
        5,
        sha256(transcript),
        len(long_text),
        sha256(long_text),
    )
    assert (
        compute_conversation_digests(format_conversations(turns.limit(0))).collect()
        == []
    )


@pytest.mark.parametrize(
    "options",
    [
        {"escape": "<"},
        {"turn_end": "\n\n"},
        {"reserved": ("1st",)},
        {"transitions": {START_STATE: {"user": "one"}, "one": {"user": "two"}}},
    ],
)
def test_rejects_ambiguous_template(options):
    with pytest.raises(ValueError):
        ChatTemplate(**options)
