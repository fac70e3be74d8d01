"""Per-event loss and latency metrics. Every consumer reads all events, so aggregate totals would hide both."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tarnflow.functions.numbers import sum_if
from tarnflow.functions.times import micros_between
from tarnflow.loadtests.samples import CONSUMER, ROLES, has_role, succeeded
from tarnflow.operators.quantiles import exclusive_percentiles
from tarnflow.scratch import materialize


def compute_consumer_losses(samples: DataFrame) -> DataFrame:
    """Count received, lost, unexpected (never sent) and duplicate events per run and consumer."""
    is_event = col("event_no").isNotNull()
    was_sent = col("sent_at").isNotNull()
    consumer_counts = (
        _aggregate_sends_and_receipts(samples)
        .groupBy("run_id", "consumer_id")
        .agg(
            count_if(is_event & was_sent).alias("received"),
            count_if(is_event & ~was_sent).alias("unexpected"),
            sum_if(is_event, col("times") - 1).alias("duplicates"),
            count_if(is_event & (col("consumers") == 0)).alias("unseen"),
        )
    )
    # The producer row (null `consumer_id`) counts every sent event, so it has the maximum count in its run.
    run_window = Window.partitionBy("run_id")
    return (
        consumer_counts.withColumns(
            {
                "sent": F.max("received").over(run_window),
                "lost_by_all": F.sum("unseen").over(run_window),
            }
        )
        .filter(col("consumer_id").isNotNull())
        .select(
            "run_id",
            col("consumer_id").alias("worker_id"),
            "sent",
            "received",
            (col("sent") - col("received")).alias("lost"),
            "unexpected",
            "duplicates",
            "lost_by_all",
        )
    )


def compute_delivery_latencies(samples: DataFrame) -> DataFrame:
    """Compute exact latency percentiles per run, from an event's first send to each consumer's first receipt."""
    events = _aggregate_sends_and_receipts(
        samples.filter(succeeded() & col("event_no").isNotNull())
    )
    latency = (micros_between("sent_at", "seen_at") / 1000).alias("latency_ms")
    receipts = materialize(
        events.dropna(subset=["consumer_id", "sent_at"]).select("run_id", latency)
    )
    return exclusive_percentiles(receipts, ["run_id"], col("latency_ms")).select(
        "run_id",
        col("samples").alias("deliveries"),
        "p50",
        "p95",
        "p99",
        col("largest").alias("max_ms"),
    )


def _aggregate_sends_and_receipts(samples: DataFrame) -> DataFrame:
    """Aggregate to one row per event and consumer, plus one row with a null `consumer_id` for the event's sends.

    Failed samples are grouped under a null `event_no`. Duplicates are aggregated first, so an event's window
    partition never has more rows than its run has workers.
    """
    event_window = Window.partitionBy("run_id", "event_no")
    return (
        samples.filter(has_role(*ROLES))
        .groupBy(
            "run_id",
            when(succeeded(), col("event_no")).alias("event_no"),
            when(has_role(CONSUMER), col("worker_id")).alias("consumer_id"),
        )
        .agg(count("*").alias("times"), F.min("sampled_at").alias("seen_at"))
        .withColumns(
            {
                "sent_at": F.min(
                    when(col("consumer_id").isNull(), col("seen_at"))
                ).over(event_window),
                "consumers": count("consumer_id").over(event_window),
            }
        )
    )
