"""Throughput, latency and threshold checks by run, worker, configuration and second."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tarnflow.functions.numbers import rate_per_second, total, sum_if
from tarnflow.functions.times import seconds_between, utc_day
from tarnflow.loadtests.samples import (
    CONSUMER,
    PRODUCER,
    ROLES,
    has_role,
    measured_latency,
    outcome_counts,
    succeeded,
)
from tarnflow.operators.joins import lookup_join
from tarnflow.operators.quantiles import exclusive_percentiles

# Pass thresholds for a run: share of the target rate, send latency limit and success rate grades.
TARGET_PER_MILLE = 900
LATENCY_LIMIT_MS = 100
EXCELLENT_PER_MILLE = 999
GOOD_PER_MILLE = 990

PERCENTILES = ("p50", "p95", "p99")
CONFIGURATION_COLUMNS = ["num_producers", "num_consumers", "target_eps"]
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

_ROLE_BY_PREFIX = {"send": PRODUCER, "recv": CONSUMER}


def build_run_reports(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Build the summary report for each run, including runs without samples.

    Three metrics keep their legacy, approximate definitions to stay comparable with earlier reports:
    `success_rate` subtracts errors from successes, `end_to_end_ms` adds two percentiles, and `data_loss` compares
    totals. `compute_error_rates` gives the true rate, and `tarnflow.loadtests.deliveries` measures the other two
    per event.
    """
    role_keys = ["run_id", "worker_role"]
    role_stats = samples.groupBy(*role_keys).agg(*outcome_counts())
    role_stats = role_stats.join(
        exclusive_percentiles(samples, role_keys, measured_latency()), role_keys, "left"
    )

    metrics = []
    for prefix, role in _ROLE_BY_PREFIX.items():
        events, errors, *latencies = (
            _metric_for_role(role, name) for name in ("events", "errors", *PERCENTILES)
        )
        columns = {
            "events": events,
            "errors": errors,
            "eps": rate_per_second(events, col("duration_s")),
        }
        columns.update(zip(PERCENTILES, latencies))
        metrics += [
            column.alias(f"{prefix}_{name}") for name, column in columns.items()
        ]
    report = (
        runs.join(role_stats, "run_id", "left")
        .groupBy("run_id", "duration_s", "target_eps")
        .agg(*metrics)
    )
    return report.withColumns(_evaluate_thresholds()).drop("duration_s", "target_eps")


def _metric_for_role(role: str, name: str) -> Column:
    return zeroifnull(F.max(when(has_role(role), col(name))))


def _evaluate_thresholds() -> dict[str, Column]:
    """Return derived metrics and threshold checks, using integer arithmetic to avoid rounding errors at boundaries."""
    sent = col("send_events")
    net_sent = sent - col("send_errors")
    target_events = col("target_eps").cast("decimal(20, 0)") * col("duration_s")
    return {
        "success_rate": zeroifnull(try_divide(100 * net_sent, sent)),
        "end_to_end_ms": col("send_p95") + col("recv_p95"),
        "data_loss": greatest(sent - col("recv_events"), lit(0)),
        "throughput_met": (col("duration_s") > 0)
        & (1000 * sent >= TARGET_PER_MILLE * target_events),
        "latency_ok": col("send_p95") < LATENCY_LIMIT_MS,
        "reliability": when(1000 * net_sent > EXCELLENT_PER_MILLE * sent, "excellent")
        .when(1000 * net_sent > GOOD_PER_MILLE * sent, "good")
        .otherwise("poor"),
    }


def compute_error_rates(samples: DataFrame) -> DataFrame:
    """Compute the percentage of successful attempts and the most frequent error per run and role."""
    attempts = col("count")
    errors = sum_if(~succeeded(), attempts)
    top_error = F.min(when(~succeeded(), struct(-attempts, "error_text", attempts)))
    return (
        samples.groupBy("run_id", "worker_role", "error_text")
        .count()
        .groupBy("run_id", "worker_role")
        .agg(
            F.sum(attempts).alias("attempts"),
            errors.alias("errors"),
            (100 * (F.sum(attempts) - errors) / F.sum(attempts)).alias("success_rate"),
            top_error["error_text"].alias("top_error"),
            zeroifnull(top_error["count"]).alias("top_error_count"),
        )
    )


def compute_role_percentiles(samples: DataFrame) -> DataFrame:
    """Compute exact producer and consumer latency percentiles across all runs. Roles without samples get zeros."""
    roles = samples.sparkSession.tvf.explode(lit(list(ROLES))).toDF("worker_role")
    percentiles = exclusive_percentiles(
        samples.filter(has_role(*ROLES)), ["worker_role"], measured_latency()
    )
    role_stats = roles.join(percentiles, "worker_role", "left").fillna(0)
    return role_stats.select(
        "worker_role", "samples", *PERCENTILES, col("largest").alias("max_ms")
    )


def estimate_latency_percentiles(samples: DataFrame) -> DataFrame:
    """Estimate latency percentiles per role and day using quantile sketches. Rows with a null day cover all days."""
    latencies = samples.select(
        "worker_role",
        utc_day("sampled_at").alias("day"),
        measured_latency().alias("latency"),
    )
    estimates = percentile_approx("latency", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        latencies.dropna(subset=["latency"])
        .withColumn("sample_day", explode(array("day", lit(None))))
        .groupBy("worker_role", "sample_day")
        .agg(
            count("*").alias("samples"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )


def build_worker_reports(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Report each worker's rate, share of its role's events and median latency, to find slow or starved workers."""
    worker_keys = ["run_id", "worker_role", "worker_id"]
    role_events = F.sum("events").over(Window.partitionBy("run_id", "worker_role"))
    return (
        samples.groupBy(*worker_keys)
        .agg(*outcome_counts())
        .join(
            exclusive_percentiles(samples, worker_keys, measured_latency(), [50]),
            worker_keys,
            "left",
        )
        .join(runs, "run_id")
        .select(
            *worker_keys,
            "events",
            "errors",
            rate_per_second(col("events"), col("duration_s")).alias("eps"),
            try_divide("events", role_events).alias("role_share"),
            col("p50").alias("median_ms"),
        )
    )


def build_configuration_reports(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Report achieved throughput, error percentage and p95 latency per configuration, pooled across its runs."""
    sends = samples.filter(has_role(PRODUCER))
    totals = (
        runs.join(sends.groupBy("run_id").agg(*outcome_counts()), "run_id", "left")
        .groupBy(*CONFIGURATION_COLUMNS)
        .agg(
            count("*").alias("runs"),
            rate_per_second(total("events"), F.sum("duration_s")).alias("achieved_eps"),
            try_divide(100 * total("errors"), total("events") + total("errors")).alias(
                "error_rate"
            ),
        )
    )
    sends_with_config = lookup_join(
        sends, runs.select("run_id", *CONFIGURATION_COLUMNS), ["run_id"]
    )
    latencies = exclusive_percentiles(
        sends_with_config, CONFIGURATION_COLUMNS, measured_latency(), [95]
    )
    return totals.join(latencies, CONFIGURATION_COLUMNS, "left").select(
        *totals.columns, zeroifnull("p95").alias("p95_ms")
    )


def build_run_timeline(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Build per-second metrics for each run, including how far cumulative sends lag the target."""
    run_samples = lookup_join(
        samples.filter(has_role(*ROLES)),
        runs.select("run_id", "started_at", "target_eps"),
        ["run_id"],
    )
    run_second = floor(seconds_between("started_at", "sampled_at")).alias("run_second")
    per_second_stats = run_samples.groupBy("run_id", run_second, "target_eps").agg(
        count_if(succeeded() & has_role(PRODUCER)).alias("sent"),
        count_if(succeeded() & has_role(CONSUMER)).alias("received"),
        count("error_text").alias("errors"),
        avg(when(has_role(PRODUCER), measured_latency())).alias("mean_send_ms"),
    )
    return (
        per_second_stats.withColumn(
            "sent_so_far",
            F.sum("sent").over(Window.partitionBy("run_id").orderBy("run_second")),
        )
        .withColumn(
            "behind_target",
            col("target_eps") * (col("run_second") + 1) - col("sent_so_far"),
        )
        .drop("target_eps")
    )
