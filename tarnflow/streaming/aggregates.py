"""Tables maintained by streaming aggregations: per-minute metrics and per-user state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, window

from tarnflow.functions.events import is_purchase, purchase_amount
from tarnflow.functions.numbers import total
from tarnflow.functions.text import strip
from tarnflow.operators.decode import parse_messages, with_event_timestamp
from tarnflow.operators.documents import field
from tarnflow.sources.upsert_table import UpsertTable
from tarnflow.streaming.job import StreamJob

WINDOW_S = 60


class RunningTotals:
    """Persists the result of a streaming aggregation as a table under `root`.

    Each batch upserts only the keys it changed. It writes totals rather than increments, so replaying a batch
    is idempotent.
    """

    def __init__(self, totals: DataFrame, keys: Sequence[str], root: str) -> None:
        self._table = UpsertTable(
            totals.sparkSession, root, totals.schema.toNullable().toDDL(), keys
        )
        self.job = StreamJob(
            totals, self._table.write, f"{root}/checkpoint", output_mode="update"
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._table.read()


def build_minute_metrics(
    messages: DataFrame, root: str, max_lateness: str | None = None
) -> RunningTotals:
    """Count events by type in 60-second event-time windows.

    By default there is no watermark, so events are counted however late they arrive. Setting `max_lateness`,
    such as "2 days", adds a watermark that closes older windows and evicts their state.
    """
    parsed = parse_messages(messages, {"timestamp": "string", "event_type": "string"})
    timestamped = with_event_timestamp(parsed).filter(
        col("event_timestamp").isNotNull()
    )
    events = timestamped.select(
        "event_timestamp", field("event_type").alias("sent_type")
    )
    if max_lateness:
        events = events.withWatermark("event_timestamp", max_lateness)
    totals = (
        events.withColumn("event_type", strip(col("sent_type")))
        .groupBy(window("event_timestamp", f"{WINDOW_S} seconds"), "event_type")
        .agg(count("*").alias("events"))
        .select(
            col("window.start").alias("window_start"),
            "event_type",
            "events",
            (col("events") / WINDOW_S).alias("events_per_s"),
        )
    )
    return RunningTotals(totals, ["window_start", "event_type"], root)


def build_user_state(events: DataFrame, root: str) -> RunningTotals:
    """Maintain each user's totals and latest event by event time, so late rows never overwrite newer values."""
    latest_event = F.max(struct("event_timestamp", "event_id", "event_type", "device"))
    totals = (
        events.dropna(subset=["user_id", "event_timestamp"])
        .groupBy("user_id")
        .agg(
            F.min("event_timestamp").alias("first_seen"),
            latest_event["event_timestamp"].alias("last_seen"),
            count("*").alias("events"),
            count_if(is_purchase()).alias("purchases"),
            total(purchase_amount()).alias("amount_total"),
            latest_event["event_type"].alias("last_event_type"),
            latest_event["device"].alias("last_device"),
        )
    )
    return RunningTotals(totals, ["user_id"], root)
