"""Analytics queries over a directory of exported tables."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tarnflow.analytics import activity, forecast, journeys, propensity, segments
from tarnflow.scratch import create_scratch_folder
from tarnflow.sources.tables import read_table

HISTORY_START = datetime(2025, 11, 15, tzinfo=timezone.utc)
HOLDOUT_START = datetime(2025, 12, 20, tzinfo=timezone.utc)


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily events, users and revenue by location and device, with subtotals.

    `grain` distinguishes subtotals from groups with a null location or device. Duplicate rows are counted once.
    """
    return activity.rollup_activity_by_location(
        read_table(spark, data_dir, "lake_events")
    )


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by purchase total in each location.

    Only amounts in the documented range are included, and duplicate rows are counted once. Ties are broken by user id.
    """
    return activity.rank_top_spenders(read_table(spark, data_dir, "lake_events"))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly retention rate for each cohort of new users.

    A user's cohort is the week of their first event. Weeks in which a cohort has no active users are omitted.
    """
    return activity.compute_weekly_retention(read_table(spark, data_dir, "lake_events"))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active users from stored daily HyperLogLog sketches.

    A user who is active on several of the seven days is counted once.
    """
    sketches = activity.UserSketches(
        spark, create_scratch_folder(spark, "user-sketches")
    )
    sketches.update(read_table(spark, data_dir, "lake_events"))
    return sketches.daily_and_weekly()


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on logins, logouts and a 30-minute inactivity timeout.

    Sessions are numbered from 1 per user and may span days. Duplicate events are counted once.
    """
    return journeys.sessionize_events(read_table(spark, data_dir, "lake_events"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily user counts for the login-click-purchase funnel.

    Each step must occur strictly after the previous one, on the same UTC day. `mean_seconds` is the mean time from
    login to purchase.
    """
    return journeys.compute_purchase_funnel(read_table(spark, data_dir, "lake_events"))


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: datetime = HISTORY_START,
    train_until: datetime = HOLDOUT_START,
) -> DataFrame:
    """Return a one-week forecast of hourly event volume alongside the actual counts.

    Only hours before `train_until` are used for training. `baseline` is their mean, which the forecast should beat.
    """
    return forecast.forecast_hourly_events(
        read_table(spark, data_dir, "lake_events"), train_from, train_until
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, cut: datetime = HOLDOUT_START
) -> DataFrame:
    """Return each user's purchase probability for the week after the cutoff alongside the actual outcome.

    There is one row per user seen before the cutoff. Later events affect only `purchased`, never the probability.
    """
    return propensity.predict_purchases(read_table(spark, data_dir, "lake_events"), cut)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by event type and device usage.

    Users with fewer than five events are excluded. Segment numbers are arbitrary labels.
    """
    return segments.segment_users(read_table(spark, data_dir, "lake_events"))
