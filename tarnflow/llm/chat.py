"""Format conversations for training with a chat template, validating role order with a state machine.

Turns are formatted individually and concatenated in bounded parts, so even very long conversations run in parallel.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    get,
    length,
    lit,
    max_by,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from tarnflow.operators.ordered import with_running_aggregates

START_STATE = "start"
ERROR = "error"
TURNS_PER_PART = 256

# Transition table: state -> {allowed role: next state}.
ALTERNATING_TRANSITIONS = {
    START_STATE: {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "asked"},
}


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `turn_start`, role, `role_end`, text, `turn_end`.

    Within a role or text, `escape` and each control string are replaced by `escape` plus a digit. This is reversible
    and prevents content from injecting a turn. `reserved` lists additional control strings. Each role must always
    transition to the same state, so any range of turns can be validated without replaying the whole history.
    """

    turn_start: str = "<turn>"
    role_end: str = "\n"
    turn_end: str = "</turn>"
    reserved: tuple[str, ...] = ()
    escape: str = "\\"
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=ALTERNATING_TRANSITIONS.copy
    )
    accepting: tuple[str, ...] = ("answered",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        markers = self._controls(in_role=True)[1:]
        if len(self.escape) != 1 or self.escape.isdigit() or len(markers) > 9:
            raise ValueError(
                "The escape must be one character other than a digit, for at most nine control strings."
            )
        if any(
            not marker or marker[0].isdigit() or self.escape in marker
            for marker in markers
        ):
            raise ValueError(
                "A control string may not be empty, start with a digit or hold the escape."
            )
        if any(
            end.startswith(end[i:])
            for end in (self.role_end, self.turn_end)
            for i in range(1, len(end))
        ):
            raise ValueError("An end marker may not finish with its own beginning.")
        if len(
            {edge for edges in self.transitions.values() for edge in edges.items()}
        ) > len(self._states()):
            raise ValueError(
                "A role must lead to the same state wherever it is allowed."
            )

    def escaped(self, content: Column, in_role: bool = False) -> Column:
        """Escape all control strings in `content`."""
        for digit, control in enumerate(self._controls(in_role)):
            content = replace(content, lit(control), lit(f"{self.escape}{digit}"))
        return content

    def unescaped(self, content: Column) -> Column:
        """Restore the control strings replaced by `escaped`."""
        for digit, control in reversed(list(enumerate(self._controls(in_role=True)))):
            content = replace(content, lit(f"{self.escape}{digit}"), lit(control))
        return content

    def state_after(self, role: Column) -> Column:
        """Return the state after a turn by `role`. Unknown roles map to `ERROR`, which has no outgoing transitions."""
        state = lit(ERROR)
        for known_role, next_state in self._states().items():
            state = when(role == known_role, next_state).otherwise(state)
        return state

    def step(self, state: Column, role: Column) -> Column:
        """Return the next state, or `ERROR` if `role` is not allowed in `state`."""
        is_allowed = lit(False)
        for known_state, edges in self.transitions.items():
            is_allowed |= (state == known_state) & role.isin(*edges)
        return when(is_allowed, self.state_after(role)).otherwise(ERROR)

    def _states(self) -> dict[str, str]:
        return {
            role: state
            for edges in self.transitions.values()
            for role, state in edges.items()
        }

    def _controls(self, in_role: bool) -> list[str]:
        return [
            self.escape,
            self.turn_start,
            self.turn_end,
            *self.reserved,
            *([self.role_end] if in_role else []),
        ]


TAGGED = ChatTemplate()
CHATML = ChatTemplate(
    "<|im_start|>",
    "\n",
    "<|im_end|>\n",
    ("<|im_end|>", "<|endoftext|>"),
    loss_on_turn_end=True,
)


def format_turns(turns: DataFrame, template: ChatTemplate = TAGGED) -> DataFrame:
    """Format and validate turns given as rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, a zero-based `turn_no`, `role`, the `state` after the turn, and `segments`, each a `text` with
    a `loss` flag. An out-of-order turn gets the state `ERROR` but is still formatted. Validation then resumes from
    that role's target state, so each error is reported on the turn where it occurs.

    Null roles and texts become empty strings, null turns sort last, and a null `conv_id` is treated as a regular ID.
    Ties on `turn` are broken by role and text, and duplicate rows are kept. Other columns are ignored. Empty input
    produces empty output.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    sort_key = struct(col("turn").isNull().alias("unnumbered"), "turn", role)
    keyed_turns = turns.select("conv_id", sort_key.alias("place"), role, text)
    aggregates = {"previous": (F.max, col("place")), "earlier": (F.sum, lit(1))}
    ordered_turns = with_running_aggregates(
        keyed_turns, ["conv_id"], ["place", "text"], **aggregates
    )

    role, text = col("role"), col("text")
    prev_state = when(col("previous").isNull(), START_STATE).otherwise(
        template.state_after(col("previous.role"))
    )
    is_loss_role = role.isin(*template.loss_roles)
    header = concat(
        lit(template.turn_start),
        template.escaped(role, in_role=True),
        lit(template.role_end),
    )
    segments = array(
        _segment(header, lit(False)),
        _segment(template.escaped(text), is_loss_role),
        _segment(lit(template.turn_end), is_loss_role & template.loss_on_turn_end),
    )
    return ordered_turns.select(
        "conv_id",
        zeroifnull("earlier").alias("turn_no"),
        "role",
        template.step(prev_state, role).alias("state"),
        segments.alias("segments"),
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = TAGGED,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Aggregate the output of `format_turns` into one row per `conv_id` and `part` of up to `turns_per_part` turns.

    Each part has its `segments`, their concatenated `text`, `first_error` (the first invalid turn number, or null)
    and `complete` (whether the part ends in an accepting state).
    """
    part = floor(col("turn_no") / turns_per_part).alias("part")
    ordered_turns = sort_array(collect_list(struct("turn_no", "segments")))
    parts = (
        format_turns(turns, template)
        .groupBy("conv_id", part)
        .agg(
            flatten(ordered_turns["segments"]).alias("segments"),
            F.min(when(col("state") == ERROR, col("turn_no"))).alias("first_error"),
            max_by("state", "turn_no").isin(*template.accepting).alias("complete"),
        )
    )
    return parts.withColumn("text", array_join("segments.text", ""))


def parse_turns(text: Column, template: ChatTemplate = TAGGED) -> Column:
    """Parse formatted text back into an array of structs with the exact original `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = split(
            substr(turn, lit(len(template.turn_start) + 1)),
            _escape_regex(template.role_end),
            2,
        )
        role, content = (
            template.unescaped(get(role_and_text, index)) for index in (0, 1)
        )
        return struct(role.alias("role"), content.alias("text"))

    return transform(
        array_remove(split(text, _escape_regex(template.turn_end)), ""), parse_turn
    )


def compute_conversation_digests(
    parts: DataFrame, template: ChatTemplate = TAGGED
) -> DataFrame:
    """Parse formatted conversations and compute digests and counts for auditing.

    Returns `n_turns`, the SHA-256 of the newline-terminated roles and texts, the length and SHA-256 of the unescaped
    text included in the loss, `formatted_chars`, `first_error`, and `valid` (complete with no errors).
    Digests cannot be merged across parts, so unlike formatting, this collects each conversation into a single row.
    """
    turns = parse_turns(col("text"), template)
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    parsed_part = struct(
        "part",
        transform(
            turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
        ).alias("turns"),
        template.unescaped(array_join(loss_texts, "")).alias("trained"),
    )
    conversations = parts.groupBy("conv_id").agg(
        sort_array(collect_list(parsed_part)).alias("read"),
        F.sum(length("text")).alias("formatted_chars"),
        F.min("first_error").alias("first_error"),
        max_by("complete", "part").alias("complete"),
    )
    all_turns = flatten("read.turns")
    all_loss_text = array_join("read.trained", "")
    return conversations.select(
        "conv_id",
        size(all_turns).cast("bigint").alias("n_turns"),
        sha2(array_join(all_turns, ""), 256).alias("turns_sha256"),
        length(all_loss_text).cast("bigint").alias("loss_chars"),
        sha2(all_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "first_error",
        (col("first_error").isNull() & col("complete")).alias("valid"),
    )


def _segment(text: Column, loss: Column) -> Column:
    return struct(text.alias("text"), loss.alias("loss"))


def _escape_regex(marker: str) -> str:
    """Build a regular expression that matches `marker` literally."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in marker)
