"""Load-test report queries over a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.loadtests import capacity, deliveries, report
from tarnflow.sources.tables import read_table, read_tables


def load_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, throughput, latency percentiles, success rate, loss and threshold checks per run.

    Columns prefixed with `send` describe producers, and those with `recv` describe consumers. A run should reach 90%
    of its target rate with a p95 latency under 100 ms.
    """
    return report.build_run_reports(
        *read_tables(spark, data_dir, "load_runs", "load_samples")
    )


def load_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the true success rate and most frequent error for each run's producers and consumers."""
    return report.compute_error_rates(read_table(spark, data_dir, "load_samples"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact send and processing latency percentiles across all runs.

    Percentiles use the exclusive method, so they can exceed the maximum when there are few samples. Only finite
    latencies of successful samples are included.
    """
    return report.compute_role_percentiles(read_table(spark, data_dir, "load_samples"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate latency percentiles by day and overall.

    The row with a null day covers all days for a role. Each estimate is a sample with a rank error of at most 0.05%.
    """
    return report.estimate_latency_percentiles(
        read_table(spark, data_dir, "load_samples")
    )


def worker_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput and median latency per worker.

    `role_share` is the worker's fraction of all successes in its role and run.
    """
    return report.build_worker_reports(
        *read_tables(spark, data_dir, "load_samples", "load_runs")
    )


def benchmark_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report achieved throughput, p95 latency and error rate per load configuration.

    Sends are pooled across a configuration's runs, not averaged per run. The error rate is a percentage.
    """
    return report.build_configuration_reports(
        *read_tables(spark, data_dir, "load_runs", "load_samples")
    )


def load_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-second metrics for each run, to show warm-up, stalls and missed targets.

    Seconds are relative to the run's start, and those without samples are omitted. `behind_target` is negative while
    the run is ahead of its target.
    """
    return report.build_run_timeline(
        *read_tables(spark, data_dir, "load_samples", "load_runs")
    )


def reader_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer's true data loss by matching sends to receipts per event.

    `unexpected` counts events received without a successful send, and `lost_by_all` counts events that reached no
    consumer in the run.
    """
    return deliveries.compute_consumer_losses(
        read_table(spark, data_dir, "load_samples")
    )


def true_end_to_end_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's producer-to-consumer latency, measured per event.

    Latency is the time from an event's first send to each consumer's first receipt of it.
    """
    return deliveries.compute_delivery_latencies(
        read_table(spark, data_dir, "load_samples")
    )


def capacity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed and predicted send latency per producer count and target rate.

    Log latency is regressed on the total rate and the per-producer rate using least squares.
    """
    return capacity.compare_observed_and_predicted(
        *read_tables(spark, data_dir, "load_samples", "load_runs")
    )
