"""Sessionization and funnel analysis over each user's ordered events."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    lag,
    lit,
    max_by,
    min_by,
    when,
)

from tarnflow.functions.events import is_purchase
from tarnflow.functions.times import MINUTE_S, seconds_between, utc_day
from tarnflow.operators.joins import Lookup, split_by_group_size
from tarnflow.operators.ordered import with_range_blocks
from tarnflow.scratch import materialize

SESSION_TIMEOUT_S = 30 * MINUTE_S
FUNNEL_STEPS = ("login", "click", "purchase")

_EVENT_ORDER_COLUMNS = ["event_timestamp", "event_id", "event_type"]
_SESSION_COLUMNS = [
    "user_id",
    "session_no",
    "started_at",
    "ended_at",
    "events",
    "purchases",
    "logged_out",
]


def sessionize_events(
    events: DataFrame, timeout_s: int = SESSION_TIMEOUT_S
) -> DataFrame:
    """Return one row per session. A new session starts at a login, after a logout, or after an inactivity timeout.

    Non-skewed users need a single shuffle. Events of skewed users are split into range blocks, which are
    sessionized in parallel and then merged.
    """
    valid_events = events.dropna(subset=["user_id", "event_timestamp"]).select(
        "user_id", *_EVENT_ORDER_COLUMNS
    )
    non_skewed, skewed = split_by_group_size(valid_events, ["user_id"])
    sessions = _sessionize_within_scope(
        non_skewed.repartition("user_id").distinct(), ["user_id"], timeout_s
    ).select(*_SESSION_COLUMNS)
    if skewed is None:
        return sessions
    blocks = with_range_blocks(skewed.distinct(), ["user_id"], _EVENT_ORDER_COLUMNS)
    block_sessions = materialize(
        _sessionize_within_scope(blocks, ["user_id", "block"], timeout_s)
    )
    return sessions.union(
        _merge_block_sessions(block_sessions, timeout_s).select(*_SESSION_COLUMNS)
    )


def _sessionize_within_scope(
    events: DataFrame, partition_keys: list[str], timeout_s: int
) -> DataFrame:
    """Convert each event to a single-event session, then merge consecutive rows that belong to the same session."""
    event_sessions = events.withColumns(
        {
            "started_at": col("event_timestamp"),
            "ended_at": col("event_timestamp"),
            "events": lit(1),
            "purchases": is_purchase().cast("int"),
            "logged_in": col("event_type") == "login",
            "logged_out": col("event_type") == "logout",
        }
    )
    window = Window.partitionBy(*partition_keys).orderBy(*_EVENT_ORDER_COLUMNS)
    flagged = event_sessions.withColumn(
        "starts", 1 - _continues_session(window, timeout_s)
    )
    return (
        flagged.withColumn("session_no", F.sum("starts").over(window))
        .groupBy(*partition_keys, "session_no")
        .agg(*_session_aggregates())
    )


def _merge_block_sessions(block_sessions: DataFrame, timeout_s: int) -> DataFrame:
    """Renumber each user's sessions consecutively across blocks, merging sessions that span a block boundary."""
    blocks = block_sessions.groupBy("user_id", "block").agg(
        F.count("*").alias("pieces"),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        min_by("logged_in", "session_no").alias("logged_in"),
        max_by("logged_out", "session_no").alias("logged_out"),
    )
    window = Window.partitionBy("user_id").orderBy("block")
    block_counts = blocks.withColumn(
        "new_sessions", col("pieces") - _continues_session(window, timeout_s)
    )
    offsets = block_counts.select(
        "user_id",
        "block",
        (F.sum("new_sessions").over(window) - col("pieces")).alias("shift"),
    )
    session_no = (col("shift") + col("session_no")).alias("session_no")
    return (
        block_sessions.join(offsets, ["user_id", "block"])
        .groupBy("user_id", session_no)
        .agg(*_session_aggregates())
    )


def _continues_session(window: WindowSpec, timeout_s: int) -> Column:
    """Return 1 if a row belongs to the same session as the previous row, otherwise 0."""
    idle_s = seconds_between(lag("ended_at").over(window), "started_at")
    return when(
        ~col("logged_in") & ~lag("logged_out").over(window) & (idle_s <= timeout_s), 1
    ).otherwise(0)


def _session_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(name).alias(name) for name in ("events", "purchases")],
        *[bool_or(name).alias(name) for name in ("logged_in", "logged_out")],
    ]


def compute_purchase_funnel(events: DataFrame) -> DataFrame:
    """Compute user counts, conversion rate and mean time to convert for the login-click-purchase funnel per UTC day.

    Each step takes the minimum timestamp after the previous step, which avoids sorting each user's events.
    """
    user_day_keys = ["user_id", "event_day"]
    event_ts = col("event_timestamp")
    valid_events = events.dropna(subset=["user_id", "event_timestamp"]).withColumn(
        "event_day", utc_day(event_ts)
    )
    logins, clicks, purchases = (
        valid_events.filter(col("event_type") == step).select(*user_day_keys, event_ts)
        for step in FUNNEL_STEPS
    )

    def compute_next_step(step_events: DataFrame, previous_step: Lookup) -> DataFrame:
        later_events = previous_step.join(step_events, user_day_keys).filter(
            event_ts > col("reached_at")
        )
        return later_events.groupBy(*user_day_keys, "login_at").agg(
            F.min(event_ts).alias("reached_at")
        )

    logged_in = Lookup(
        logins.groupBy(*user_day_keys).agg(
            F.min(event_ts).alias("login_at"), F.min(event_ts).alias("reached_at")
        )
    )
    clicked = Lookup(compute_next_step(clicks, logged_in))
    purchased = compute_next_step(purchases, clicked)
    steps = (
        purchased.select(
            "event_day",
            lit(3).alias("step"),
            seconds_between("login_at", "reached_at").alias("took_s"),
        )
        .union(clicked.rows.select("event_day", lit(2), lit(None)))
        .union(logged_in.rows.select("event_day", lit(1), lit(None)))
    )
    user_counts = [count_if(col("step") == step) for step in (1, 2, 3)]
    return steps.groupBy("event_day").agg(
        *[
            count.alias(name)
            for count, name in zip(user_counts, ("logged_in", "clicked", "purchased"))
        ],
        (user_counts[-1] / user_counts[0]).alias("conversion"),
        avg("took_s").alias("mean_seconds"),
    )
