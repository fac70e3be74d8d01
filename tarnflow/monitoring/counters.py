"""Producer and consumer counters and throughput, reconstructed from service logs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, try_divide, when

from tarnflow.functions.numbers import sum_if
from tarnflow.functions.times import MICROS_PER_S, micros_between, utc_day
from tarnflow.operators.logs import select_log_rows, has_log_message
from tarnflow.operators.ordered import with_running_aggregates


def aggregate_consumer_counters(logs: DataFrame) -> DataFrame:
    """Count events, batches, failed attempts and dead letters per consumer and day, with a running event total."""
    save_logs = select_log_rows(
        logs,
        has_log_message("save_ok", "save_failed", "save_dead_letter"),
        "event_count",
    )
    daily_counts = save_logs.groupBy(
        "process_name", utc_day("logged_at").alias("log_day")
    ).agg(
        _events("save_ok").alias("events_processed"),
        count_if(has_log_message("save_ok")).alias("batches_processed"),
        count_if(has_log_message("save_failed")).alias("save_failures"),
        count_if(has_log_message("save_dead_letter")).alias("dead_letters"),
        _events("save_dead_letter").alias("dead_events"),
    )
    cumulative_window = Window.partitionBy("process_name").orderBy("log_day")
    return daily_counts.withColumn(
        "events_to_date", F.sum("events_processed").over(cumulative_window)
    )


def aggregate_producer_counters(logs: DataFrame) -> DataFrame:
    """Count sends and failures per producer and day, with the percentage of events delivered."""
    send_logs = select_log_rows(
        logs,
        has_log_message("send_ok", "send_failed", "send_gave_up", "send_dead_letter"),
        "event_count",
    )
    sent = _events("send_ok")
    failed = _events("send_gave_up")
    return send_logs.groupBy("process_name", utc_day("logged_at").alias("log_day")).agg(
        sent.alias("events_sent"),
        count_if(has_log_message("send_ok")).alias("batches_sent"),
        count_if(has_log_message("send_failed")).alias("failed_tries"),
        count_if(has_log_message("send_gave_up")).alias("send_failures"),
        failed.alias("events_failed"),
        count_if(has_log_message("send_dead_letter")).alias("dead_letters"),
        try_divide(100.0 * sent, sent + failed).alias("success_rate"),
    )


def compute_interval_throughput(logs: DataFrame) -> DataFrame:
    """Compute per-interval throughput from cumulative counters. A counter decrease is treated as a restart.

    `reported_eps` is the overstated rate that the process logs: its cumulative total divided by the last interval.
    """
    running_total = when(has_log_message("started"), 0).otherwise(col("events_total"))
    readings = select_log_rows(
        logs, has_log_message("started", "metrics"), "events_total"
    ).withColumn("total", running_total)
    with_previous = with_running_aggregates(
        readings.dropna(subset=["total"]),
        ["process_name"],
        ["logged_at", "log_id"],
        previous=(F.max, struct("logged_at", "log_id", "total")),
    )
    delta = col("total") - col("previous.total")
    events = when(delta < 0, col("total")).otherwise(delta)
    elapsed_us = micros_between("previous.logged_at", "logged_at")

    def compute_rate(count: Column) -> Column:
        return try_divide(count.cast("double") * MICROS_PER_S, elapsed_us)

    return with_previous.filter(
        has_log_message("metrics") & col("previous").isNotNull()
    ).select(
        "log_id",
        "process_name",
        "logged_at",
        events.alias("events"),
        (elapsed_us / MICROS_PER_S).alias("elapsed_s"),
        compute_rate(events).alias("events_per_s"),
        F.round(compute_rate(col("total")), 2).alias("reported_eps"),
    )


def _events(message: str) -> Column:
    return sum_if(has_log_message(message), col("event_count"))
