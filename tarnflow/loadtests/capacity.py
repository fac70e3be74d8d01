"""Model send latency as a function of load, to size producers for a target rate."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log, zeroifnull

from tarnflow.loadtests.samples import PRODUCER, has_role, measured_latency
from tarnflow.scratch import materialize

# Feature directions with a relative variance below this threshold are treated as rounding noise.
_VARIANCE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class CapacityModel:
    """Linear model of log latency as a function of the total rate and the per-producer rate."""

    intercept: float
    per_total_eps: float
    per_producer_eps: float

    def latency_ms(self) -> Column:
        """Predict the typical send latency from the `target_eps` and `num_producers` columns."""
        total_eps, producer_eps = _rate_features()
        return exp(
            self.intercept
            + self.per_total_eps * total_eps
            + self.per_producer_eps * producer_eps
        )


def aggregate_latency_by_load(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the sample count (`samples`) and mean log latency (`mean_log`) per producer count and target rate."""
    sends = samples.filter(has_role(PRODUCER) & (measured_latency() > 0))
    by_run = sends.groupBy("run_id").agg(
        count("*").alias("samples"), F.sum(log("latency_ms")).alias("log_sum")
    )
    return (
        by_run.join(runs.filter(col("num_producers") > 0), "run_id")
        .groupBy("num_producers", "target_eps")
        .agg(
            F.sum("samples").alias("samples"),
            (F.sum("log_sum") / F.sum("samples")).alias("mean_log"),
        )
    )


def fit_capacity(load_stats: DataFrame) -> CapacityModel:
    """Fit ordinary least squares over all samples, using weighted means and covariances of `aggregate_latency_by_load`.

    Only these statistics are collected to the driver. If the two features are collinear, as when all runs have the
    same number of producers, the pseudo-inverse picks one of the equally good fits.
    """

    def compute_weighted_means(terms: list[Column]) -> np.ndarray:
        means = load_stats.agg(
            *[
                zeroifnull(F.sum(term * col("samples")) / F.sum("samples"))
                for term in terms
            ]
        )
        return np.array(means.first())

    terms = [*_rate_features(), col("mean_log")]
    means = compute_weighted_means(terms)
    centered = [term - mean for term, mean in zip(terms, means.tolist())]
    covariances = compute_weighted_means(
        [feature * term for feature in centered[:2] for term in centered]
    ).reshape(2, 3)

    scale = np.sqrt(np.diag(covariances) + means[:2] ** 2).clip(min=_VARIANCE_TOLERANCE)
    scaled = covariances[:, :2] / np.outer(scale, scale)
    scaled[np.abs(scaled) < _VARIANCE_TOLERANCE**2] = 0
    slopes = (
        np.linalg.pinv(scaled, rcond=_VARIANCE_TOLERANCE)
        @ (covariances[:, 2] / scale)
        / scale
    )
    return CapacityModel(float(means[2] - slopes @ means[:2]), *slopes.tolist())


def compare_observed_and_predicted(samples: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the observed (geometric mean) and predicted send latency per producer count and target rate."""
    load_stats = materialize(aggregate_latency_by_load(samples, runs))
    return load_stats.select(
        "num_producers",
        "target_eps",
        "samples",
        exp("mean_log").alias("observed_ms"),
        fit_capacity(load_stats).latency_ms().alias("predicted_ms"),
    )


def _rate_features() -> tuple[Column, Column]:
    return col("target_eps").cast("double"), col("target_eps") / col("num_producers")
