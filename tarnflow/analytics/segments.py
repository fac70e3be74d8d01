"""Cluster users by event type and device usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, greatest, lit

from tarnflow.scratch import materialize_with_metric

NUM_SEGMENTS = 4
MIN_EVENTS = 5
SHARE_FEATURES = {
    "purchase_share": ("event_type", "purchase"),
    "click_share": ("event_type", "click"),
    "mobile_share": ("device", "mobile"),
    "desktop_share": ("device", "desktop"),
}


def segment_users(
    events: DataFrame, num_segments: int = NUM_SEGMENTS, min_events: int = MIN_EVENTS
) -> DataFrame:
    """Compute each user's event type and device shares, and cluster them with k-means into a 1-based `segment`."""
    shares = [
        (count_if(col(column) == value) / count("*")).alias(name)
        for name, (column, value) in SHARE_FEATURES.items()
    ]
    users = (
        events.dropna(subset=["user_id"])
        .groupBy("user_id")
        .agg(count("*").alias("events"), *shares)
    )
    has_variance = greatest(*[F.max(name) > F.min(name) for name in SHARE_FEATURES])
    users, can_cluster = materialize_with_metric(
        users.filter(col("events") >= min_events).drop("events"), has_variance
    )
    if not can_cluster:
        return users.withColumn("segment", lit(1))

    features_df = users.withColumn("features", array_to_vector(array(*SHARE_FEATURES)))
    model = KMeans(k=num_segments, maxIter=100, tol=2e-3, seed=1).fit(features_df)
    return model.transform(features_df).select(
        *users.columns, (col("prediction") + 1).alias("segment")
    )
