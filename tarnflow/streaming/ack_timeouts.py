"""Alert on sends that the broker did not acknowledge in time.

A watermarked stream-stream join would drop late rows, never emit the final sends, and match every send of an id
to every ack of that id. Instead, acks are bucketed into time slots the length of the timeout and aggregated to
the earliest and latest per id. A send is confirmed if and only if the latest ack in its own slot is at or after
the send, or the earliest ack in the next slot is within the timeout.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    explode,
    lit,
    make_dt_interval,
    sequence,
    when,
)

from tarnflow.functions.times import period_index, utc_day
from tarnflow.operators.joins import salted_join
from tarnflow.sources.day_table import DayTable
from tarnflow.streaming.job import StreamJob, with_cached_batch

ACK_TIMEOUT_S = 30

_SEND_COLUMNS = ["outbox_id", "topic", "event_id", "queued_at"]
_SLOT_KEYS = ["topic", "event_id", "slot"]
_ALERT_SCHEMA = "outbox_id bigint, topic string, event_id string, queued_at timestamp, slot bigint, withdrawn boolean"
_SLOTTED_ACK_SCHEMA = "topic string, event_id string, slot bigint, acked_at timestamp"


class AckTimeoutMonitor:
    """Maintains an alert table under `root` from a stream of sends and a stream of acks.

    An unconfirmed send raises one alert on arrival, which is withdrawn if a confirming ack arrives later.
    Alerts and acks are partitioned by day, and each batch reads only the partitions its rows could match.
    """

    def __init__(
        self,
        sends: DataFrame,
        acks: DataFrame,
        root: str,
        timeout_s: int = ACK_TIMEOUT_S,
    ) -> None:
        self._timeout_s = timeout_s
        self._acks = DayTable(sends.sparkSession, f"{root}/acks", _SLOTTED_ACK_SCHEMA)
        self._alerts = DayTable(sends.sparkSession, f"{root}/alerts", _ALERT_SCHEMA)
        sends_and_acks = (
            sends.select(*_SEND_COLUMNS)
            .unionByName(
                acks.select("topic", "event_id", "acked_at"), allowMissingColumns=True
            )
            .filter(col("event_id") != "")
        )
        self.job = StreamJob(
            sends_and_acks, with_cached_batch(self._match_batch), f"{root}/checkpoint"
        )

    def unconfirmed(self) -> DataFrame:
        """Return the unconfirmed sends, each with the `deadline` after which it should trigger a page."""
        return _get_active_alerts(self._alerts.read()).withColumn(
            "deadline", self._deadline()
        )

    def _match_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        new_sends = batch_df.filter(col("acked_at").isNull()).select(*_SEND_COLUMNS)
        new_acks = batch_df.filter(col("acked_at").isNotNull()).select(
            "topic",
            "event_id",
            self._slot("acked_at"),
            "acked_at",
            utc_day("acked_at").alias("folder_day"),
        )
        acks = new_acks.unionByName(
            self._earlier(self._acks, new_sends, col("queued_at"), batch_id)
        )
        self._acks.add_batch(new_acks, batch_id)

        candidate_alerts = self._earlier(
            self._alerts, new_acks, col("acked_at") - self._timeout(), batch_id
        )
        active = _get_active_alerts(candidate_alerts).withColumn("alerted", lit(True))
        sends = (
            new_sends.withColumn("alerted", lit(False))
            .unionByName(active)
            .select("*", self._slot("queued_at"))
        )
        is_confirmed = (col("last_in_slot") >= col("queued_at")) | (
            col("first_in_next") <= self._deadline()
        )
        joined = salted_join(sends, _slot_bounds(acks), _SLOT_KEYS, "left")
        flagged = joined.withColumn("withdrawn", is_confirmed.eqNullSafe(True))
        changes = flagged.filter(col("withdrawn") == col("alerted"))
        self._alerts.add_batch(
            changes.withColumn("folder_day", utc_day("queued_at")), batch_id
        )

    def _earlier(
        self, history: DayTable, df: DataFrame, start_time: Column, batch_id: str
    ) -> DataFrame:
        """Read rows from earlier batches in the slot range covering one timeout after each row's `start_time`.

        Only the relevant day partitions are listed, and Parquet statistics skip slots outside the range.
        """
        bounds = (start_time, start_time + self._timeout())
        exploded = df.withColumn("day", explode(sequence(*map(utc_day, bounds))))
        min_slot, max_slot = (period_index(bound, self._timeout_s) for bound in bounds)
        days, min_slot, max_slot = exploded.agg(
            collect_set("day"), F.min(min_slot), F.max(max_slot)
        ).first()
        return history.read(days, before=batch_id).filter(
            col("slot").between(min_slot, max_slot)
        )

    def _slot(self, time_col: str) -> Column:
        return period_index(time_col, self._timeout_s).alias("slot")

    def _timeout(self) -> Column:
        return make_dt_interval(secs=lit(self._timeout_s))

    def _deadline(self) -> Column:
        return col("queued_at") + self._timeout()


def _get_active_alerts(alerts: DataFrame) -> DataFrame:
    """Return the sends whose alerts have not been withdrawn."""
    return (
        alerts.groupBy(*_SEND_COLUMNS)
        .agg(bool_or("withdrawn").alias("gone"))
        .filter(~col("gone"))
        .drop("gone")
    )


def _slot_bounds(acks: DataFrame) -> DataFrame:
    """For each id and slot, return the latest ack in that slot and the earliest ack in the next."""
    exploded = acks.withColumn("back", explode(lit([0, 1]))).withColumn(
        "slot", col("slot") - col("back")
    )
    return exploded.groupBy(*_SLOT_KEYS).agg(
        F.max(when(col("back") == 0, col("acked_at"))).alias("last_in_slot"),
        F.min(when(col("back") == 1, col("acked_at"))).alias("first_in_next"),
    )
