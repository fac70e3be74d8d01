"""Detect repeated process failures, and recovery from them, in the log stream.

Logs arrive late and out of order, and one late success can split a failure streak that has already been
reported. Outcomes are therefore persisted, and each batch recomputes the breaker openings for its processes.
A success resets the breaker, so recomputation only goes back to a success that precedes the batch's rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    named_struct,
    struct,
    when,
)

from tarnflow.functions.times import HOUR_S, period_index, period_start, utc_day
from tarnflow.operators.joins import lookup_join
from tarnflow.operators.logs import has_log_message
from tarnflow.operators.ordered import with_running_aggregates
from tarnflow.schemas import FAILURE_MESSAGES, SUCCESS_MESSAGES
from tarnflow.scratch import materialize_with_metric
from tarnflow.sources.day_table import DayTable
from tarnflow.sources.upsert_table import UpsertTable
from tarnflow.streaming.job import StreamJob, with_cached_batch

FAILURE_THRESHOLD = 3

_OUTCOME_SCHEMA = (
    "process_name string, logged_at timestamp, log_id bigint, succeeded boolean"
)
_HOUR_KEYS = ["process_name", "hour", "succeeded"]
_HOURLY_LATEST_SCHEMA = "process_name string, hour bigint, succeeded boolean, last struct<logged_at: timestamp, log_id: bigint>"
_OPENING_SCHEMA = "opened_log_id bigint, process_name string, opened_at timestamp, closed_at timestamp, failures bigint"


def find_breaker_openings(
    outcomes: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Return one row for each streak of at least `threshold` consecutive failures of a process.

    A streak and the success that ends it are grouped by the preceding success. Each row has a running count of
    prior failures, so a join on that count finds the failure that opens the breaker without collecting the streak.
    """
    succeeded = col("succeeded")
    numbered = with_running_aggregates(
        outcomes.select("process_name", "logged_at", "log_id", succeeded).distinct(),
        ["process_name"],
        ["logged_at", "log_id"],
        reset=(F.max, when(succeeded, _log_sort_key())),
        failure_no=(F.sum, (~succeeded).cast("int")),
    ).fillna(0, ["failure_no"])
    streaks = numbered.groupBy("process_name", "reset").agg(
        (F.min("failure_no") + threshold - 1).alias("failure_no"),
        F.max(when(succeeded, col("logged_at"))).alias("closed_at"),
        count_if(~succeeded).alias("failures"),
    )
    openings = numbered.filter(~succeeded).join(
        streaks.filter(col("failures") >= threshold), ["process_name", "failure_no"]
    )
    renamed = openings.withColumnsRenamed(
        {"log_id": "opened_log_id", "logged_at": "opened_at"}
    )
    return renamed.select(
        "opened_log_id", "process_name", "opened_at", "closed_at", "failures"
    )


class CircuitBreakers:
    """Maintains a table of circuit breaker openings under `root` from a stream of service logs."""

    def __init__(
        self, logs: DataFrame, root: str, threshold: int = FAILURE_THRESHOLD
    ) -> None:
        spark = logs.sparkSession
        self._threshold = threshold
        self._outcomes = DayTable(spark, f"{root}/outcomes", _OUTCOME_SCHEMA)
        self._hours = UpsertTable(
            spark, f"{root}/hours", _HOURLY_LATEST_SCHEMA, _HOUR_KEYS
        )
        self._openings = UpsertTable(
            spark, f"{root}/openings", _OPENING_SCHEMA, ["opened_log_id"]
        )
        outcomes = logs.filter(
            has_log_message(*FAILURE_MESSAGES, *SUCCESS_MESSAGES)
        ).select(
            "process_name",
            "logged_at",
            "log_id",
            has_log_message(*SUCCESS_MESSAGES).alias("succeeded"),
            utc_day("logged_at").alias("folder_day"),
        )
        self.job = StreamJob(
            outcomes, with_cached_batch(self._update), f"{root}/checkpoint"
        )

    def openings(self) -> DataFrame:
        """Return one row per breaker opening. `closed_at` is null while the breaker is still open."""
        return self._openings.read()

    def _update(self, batch_df: DataFrame, batch_id: str) -> None:
        by_hour = batch_df.withColumn(
            "hour", period_index("logged_at", HOUR_S)
        ).groupBy(*_HOUR_KEYS)
        self._hours.write(by_hour.agg(F.max(_log_sort_key()).alias("last")), batch_id)
        self._outcomes.add_batch(batch_df, batch_id)

        restart_points, first_day = materialize_with_metric(
            self._restart_points(batch_df), F.min(utc_day("since.logged_at"))
        )
        if first_day:
            recent = _filter_after_restart(
                self._outcomes.read_range(first_day), restart_points, _log_sort_key()
            )
            existing = _filter_after_restart(
                self._openings.read(before=batch_id),
                restart_points,
                _log_sort_key("opened_at", "opened_log_id"),
            )
            self._openings.write(
                _reconcile_openings(
                    find_breaker_openings(recent, self._threshold), existing
                ),
                batch_id,
            )

    def _restart_points(self, batch_df: DataFrame) -> DataFrame:
        """Return the point to recompute from for each process in the batch.

        This is a known success before the process's first row in the batch, or else the start of its earliest hour.
        """
        prior_success = F.max(
            when(col("succeeded") & (col("last") < col("first")), col("last"))
        )
        history_start = _log_sort_key(
            period_start(F.min("hour"), HOUR_S), lit(None).cast("bigint")
        )
        return (
            batch_df.groupBy("process_name")
            .agg(F.min(_log_sort_key()).alias("first"))
            .join(self._hours.read(), "process_name")
            .groupBy("process_name")
            .agg(coalesce(prior_success, history_start).alias("since"))
        )


def _log_sort_key(
    time_col: Column | str = "logged_at", log_id_col: Column | str = "log_id"
) -> Column:
    """Build the sort key for a process's log rows. A null id sorts before all rows with the same timestamp."""
    return named_struct(lit("logged_at"), time_col, lit("log_id"), log_id_col)


def _filter_after_restart(
    df: DataFrame, restart_points: DataFrame, sort_key: Column
) -> DataFrame:
    """Return the rows that sort after their process's restart point."""
    return (
        lookup_join(df, restart_points, ["process_name"])
        .filter(sort_key > col("since"))
        .select(*df.columns)
    )


def _reconcile_openings(recomputed: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the recomputed openings, plus a `withdrawn` tombstone for each existing one no longer among them."""
    combined = recomputed.withColumn("withdrawn", lit(False)).unionByName(
        existing.withColumn("withdrawn", lit(True))
    )
    version = F.min(struct("withdrawn", *recomputed.drop("opened_log_id").columns))
    return (
        combined.groupBy("opened_log_id")
        .agg(version.alias("version"))
        .select("opened_log_id", "version.*")
    )
