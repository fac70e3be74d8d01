"""Batch failures, error bursts and partition rebalances, derived from service logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    stack,
    struct,
    substring_index,
    when,
)

from tarnflow.functions.times import period_index, seconds_between
from tarnflow.operators.joins import lookup_join
from tarnflow.operators.logs import select_log_rows, has_log_message
from tarnflow.operators.ordered import with_running_aggregates
from tarnflow.schemas import PARTITION_KEYS, SUCCESS_MESSAGES
from tarnflow.scratch import materialize

BURST_GAP_S = 300
INCIDENT_LOG_LEVELS = ("WARNING", "ERROR")


def summarize_failed_batches(logs: DataFrame) -> DataFrame:
    """Return the failed attempt count, first error and final outcome of each batch that failed to save."""

    def first_logged_at(message: str) -> Column:
        return F.min(when(has_log_message(message), col("logged_at")))

    is_batch_log = (
        has_log_message("save_failed", "save_ok", "save_dead_letter")
        & col("extra.batch_id").isNotNull()
    )
    error_line = substring_index("error", "\n", 1).alias("error")
    first_failure = F.min(
        when(
            has_log_message("save_failed"),
            struct("logged_at", "log_id", "process_name", error_line),
        )
    )
    saved_at = first_logged_at("save_ok")
    dead_lettered_at = first_logged_at("save_dead_letter")
    outcome = when(saved_at.isNotNull(), "saved").when(
        dead_lettered_at.isNotNull(), "dead_lettered"
    )
    return (
        select_log_rows(logs, is_batch_log, "batch_id", "error")
        .groupBy("batch_id")
        .agg(
            first_failure["process_name"].alias("process_name"),
            first_failure["logged_at"].alias("first_failed_at"),
            count_if(has_log_message("save_failed")).alias("failed_tries"),
            first_failure["error"].alias("first_error"),
            outcome.otherwise("unresolved").alias("outcome"),
            seconds_between(
                first_failure["logged_at"], coalesce(saved_at, dead_lettered_at)
            ).alias("resolved_after_s"),
        )
        .filter(col("failed_tries") > 0)
    )


def detect_error_bursts(logs: DataFrame, gap_s: int = BURST_GAP_S) -> DataFrame:
    """Sessionize each process's warnings and errors into bursts with a maximum gap of `gap_s`, and find the next success.

    Logs are grouped into time buckets of `gap_s`. A bucket cannot span two bursts, so buckets are aggregated in
    parallel and only the aggregates are sorted.
    """
    bucket_keys = ["process_name", "slot"]
    ts = col("logged_at")
    bucketed = logs.withColumn("slot", period_index(ts, gap_s))
    error_counts = materialize(
        bucketed.filter(col("log_level").isin(*INCIDENT_LOG_LEVELS))
        .groupBy(*bucket_keys, "message")
        .agg(
            count_distinct("log_id").alias("rows"),
            F.min(ts).alias("first"),
            F.max(ts).alias("last"),
        )
    )
    error_buckets = error_counts.groupBy(*bucket_keys).agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at")
    )
    successes = lookup_join(
        bucketed.filter(has_log_message(*SUCCESS_MESSAGES)).select(*bucket_keys, ts),
        error_buckets,
        bucket_keys,
        "left",
    )
    success_buckets = successes.groupBy(*bucket_keys).agg(
        F.min(ts).alias("first_success"),
        F.min(when(ts > col("ended_at"), ts)).alias("success_after"),
    )
    buckets = error_buckets.join(success_buckets, bucket_keys, "full")
    by_message = (
        error_counts.join(_assign_bursts(buckets, gap_s), bucket_keys)
        .groupBy("process_name", "started_at", "message")
        .agg(
            F.sum("rows").alias("rows"),
            F.max(struct("ended_at", "recovered_at")).alias("end"),
        )
    )
    return by_message.groupBy("process_name", "started_at").agg(
        F.max("end")["ended_at"].alias("ended_at"),
        F.sum("rows").alias("trouble_rows"),
        F.min(struct(-col("rows"), "message"))["message"].alias("top_message"),
        F.max("end")["recovered_at"].alias("recovered_at"),
    )


def _assign_bursts(buckets: DataFrame, gap_s: int) -> DataFrame:
    """Set each bucket's `started_at` to its burst's start, and add the first success after its last warning or error."""
    process_window = Window.partitionBy("process_name")
    preceding_window = process_window.orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = process_window.orderBy(desc("slot")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    continues_burst = (
        seconds_between(F.max("ended_at").over(preceding_window), "started_at") <= gap_s
    )
    with_burst_starts = buckets.withColumns(
        {
            "started_at": when(continues_burst, None).otherwise(col("started_at")),
            "recovered_at": coalesce(
                "success_after", F.min("first_success").over(following_window)
            ),
        }
    )
    return with_burst_starts.withColumn(
        "started_at", F.max("started_at").over(process_window.orderBy("slot"))
    )


def compute_ownership_intervals(logs: DataFrame) -> DataFrame:
    """Return consumers' partition ownership intervals, and whether each ended in revocation, reassignment or takeover."""
    rebalances = select_log_rows(
        logs,
        has_log_message("assigned", "revoked") & col("extra.topic").isNotNull(),
        "topic",
        "partitions",
    )
    partitions = array_distinct(array_compact("partitions")).cast("array<bigint>")
    is_assignment = has_log_message("assigned")
    assignment = when(is_assignment, struct("logged_at", "log_id", "process_name"))
    changes = with_running_aggregates(
        rebalances.withColumn("partition_id", explode(partitions)).drop("partitions"),
        PARTITION_KEYS,
        ["logged_at", "log_id"],
        owner=(F.max, assignment),
    )

    is_owner = col("process_name") == col("owner.process_name")
    cause = when(
        is_assignment, when(is_owner, "reassigned").otherwise("takeover")
    ).when(is_owner, "revoked")
    end_event = when(
        cause.isNotNull(), struct("logged_at", "log_id", cause.alias("cause"))
    )
    # A single row can both open a new interval and close the previous one.
    boundaries = stack(lit(2), assignment, lit(None), col("owner"), end_event).alias(
        "spell", "end"
    )
    return (
        changes.select(*PARTITION_KEYS, boundaries)
        .filter(col("spell").isNotNull())
        .groupBy("spell.log_id", "partition_id", "topic", "spell.process_name")
        .agg(
            F.min("spell.logged_at").alias("owned_from"),
            F.min("end")["logged_at"].alias("owned_until"),
            coalesce(F.min("end")["cause"], lit("open")).alias("ended_by"),
        )
    )
