"""Health checks: process liveness and hourly anomaly detection on topic metrics."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    log2,
    median,
    percentile,
    pmod,
    sequence,
    split,
    sqrt,
    when,
    zeroifnull,
)

from tarnflow.functions.numbers import total
from tarnflow.functions.times import HOUR_S, period_index, period_start, seconds_between
from tarnflow.monitoring.lag import compute_hourly_lag
from tarnflow.operators.joins import Lookup
from tarnflow.operators.logs import select_log_rows, has_log_message
from tarnflow.operators.offsets import count_distinct_offsets
from tarnflow.schemas import FAILURE_MESSAGES
from tarnflow.scratch import materialize

LIVENESS_TIMEOUT_S = HOUR_S
ANOMALY_THRESHOLD = 4.0
# A topic is active from the first to the last day with at least this fraction of its typical daily message count.
ACTIVE_DAY_SHARE = 0.05
# A day below that fraction is treated as a bad date if the topic has no other message within this many hours of it.
OUTLIER_GAP_HOURS = 7 * 24

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# The standard deviation of the square root of a Poisson count: the noise floor of a steady signal.
_COUNT_NOISE = 0.5


def check_liveness(logs: DataFrame, timeout_s: int = LIVENESS_TIMEOUT_S) -> DataFrame:
    """Return each process's start count, logging gaps over `timeout_s`, and liveness as of the latest log row.

    Such a gap cannot fit inside a time bucket of `timeout_s`, so only each bucket's first and last times are sorted.
    """
    buckets = logs.groupBy("process_name", period_index("logged_at", timeout_s)).agg(
        F.min("logged_at").alias("first"),
        F.max("logged_at").alias("last"),
        count_distinct(when(has_log_message("started"), col("log_id"))).alias("starts"),
    )
    gap_s = seconds_between(
        lag("last").over(Window.partitionBy("process_name").orderBy("first")), "first"
    )
    return (
        buckets.withColumn("silence", when(gap_s > timeout_s, gap_s))
        .groupBy("process_name")
        .agg(
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            F.sum("starts").alias("starts"),
            count("silence").alias("silences"),
            zeroifnull(F.max("silence")).alias("longest_silence_s"),
        )
        .withColumn(
            "alive",
            seconds_between("last_seen", logs.agg(F.max("logged_at")).scalar())
            <= timeout_s,
        )
    )


def compute_hourly_signals(
    messages: DataFrame, commits: DataFrame, logs: DataFrame
) -> DataFrame:
    """Compute each topic's hourly `observed` signal values, from its oldest message to the newest in any topic.

    The signals are messages appended (rate), failed attempts logged (failures), and end-of-hour lag per `group_id`
    (lag). Empty hours are filled with 0, because an outage shows up as missing data. Hours outside a topic's active
    period are not `in_use`, and before that period only hours with messages have a rate. An isolated outlier day does
    not extend the time range, unless commits or logs continue until close to it.
    """
    by_hour = count_distinct_offsets(
        messages, [period_index("appended_at", HOUR_S).alias("hour")]
    ).groupBy("topic", "hour")
    rates = materialize(
        by_hour.agg(F.sum("messages").alias("observed"), lit("rate").alias("signal"))
    )
    activity = commits.select(col("committed_at").alias("at")).union(
        logs.select("logged_at")
    )
    periods = Lookup(
        _find_active_periods(
            rates, activity.agg(F.max(period_index("at", HOUR_S))).scalar()
        )
    )
    min_hour, max_hour = periods.rows.agg(
        zeroifnull(F.min("oldest")), zeroifnull(F.max("newest"))
    ).first()
    failures = select_log_rows(
        logs, has_log_message(*FAILURE_MESSAGES), "topic"
    ).select(
        explode(split("topic", ",")),
        period_index("logged_at", HOUR_S),
        lit(1),
        lit("failures"),
    )
    hour_spine = periods.rows.select(
        "topic",
        explode(sequence("first", lit(max_hour))),
        lit(0),
        explode(lit(["rate", "failures"])),
    )
    series = rates.union(failures).union(hour_spine).groupBy("topic", "signal", "hour")
    counts = series.agg(total("observed").alias("observed"))
    hour_ends = (
        datetime.fromtimestamp((hour + 1) * HOUR_S, timezone.utc)
        for hour in (min_hour, max_hour)
    )
    lags = compute_hourly_lag(messages, commits, *hour_ends).select(
        "topic",
        lit("lag").alias("signal"),
        "group_id",
        (period_index("as_of", HOUR_S) - 1).alias("hour"),
        col("total_lag").alias("observed"),
    )
    signals = periods.join(
        lags.unionByName(counts, allowMissingColumns=True), ["topic"]
    )
    monitored = signals.filter(
        col("hour").between(col("oldest"), max_hour) | (col("signal") == "failures")
    )
    in_use = col("hour").between(col("first"), col("last"))
    return monitored.withColumn("in_use", in_use).drop(
        "first", "last", "oldest", "newest"
    )


def detect_hourly_anomalies(
    signals: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the hours in which a signal is more than `threshold` robust standard deviations from its baseline.

    The baseline is the median for that hour of day over the topic's active period, and the scale comes from the median
    absolute deviation, so outages do not skew either. A square-root transform stabilizes the variance across quiet
    and busy hours. All signals alert on spikes, and the rate also alerts on drops once the topic has become active.
    """
    series_keys = ["topic", "signal", "group_id"]
    hour_of_day_window = Window.partitionBy(*series_keys, pmod("hour", lit(24)))
    deviation = sqrt("observed") - sqrt("expected")
    sigma = _MAD_TO_SIGMA * median(when(col("in_use"), F.abs(deviation))).over(
        Window.partitionBy(*series_keys)
    )
    first_active_hour = F.min(when(col("in_use"), col("hour"))).over(
        Window.partitionBy(*series_keys)
    )
    score = col("score")
    return (
        signals.withColumn(
            "expected",
            median(when(col("in_use"), col("observed"))).over(hour_of_day_window),
        )
        .withColumn("score", deviation / greatest(sigma, lit(_COUNT_NOISE)))
        .withColumn(
            "traffic_due",
            (col("signal") == "rate") & (col("hour") >= first_active_hour),
        )
        .filter((score > threshold) | (col("traffic_due") & (score < -threshold)))
        .select(
            *series_keys,
            period_start(col("hour"), HOUR_S).alias("hour_start"),
            "observed",
            "expected",
            score,
            when(F.abs(score) > 2 * threshold, "critical")
            .otherwise("warning")
            .alias("severity"),
        )
    )


def _find_active_periods(rates: DataFrame, latest_activity: Column) -> DataFrame:
    """Return each topic's `first` and `last` active hours, and its `oldest` and `newest` non-outlier message hours.

    Typical daily volume is the median of the daily message counts, each weighted by its bit length.
    A burst therefore weighs little more than a normal day, and an isolated message far less.
    """
    daily = rates.groupBy("topic", floor(col("hour") / 24)).agg(
        F.sum("observed").cast("double").alias("messages"),
        F.min("hour").alias("first"),
        F.max("hour").alias("last"),
    )
    topic_window = Window.partitionBy("topic")
    weighted_median = percentile("messages", 0.5, floor(log2("messages")) + 1).over(
        topic_window
    )
    time_window = topic_window.orderBy("first")
    gap = least(
        col("first") - lag("last").over(time_window),
        lead("first").over(time_window) - col("last"),
    )
    flagged = daily.withColumns(
        {"active": col("messages") >= ACTIVE_DAY_SHARE * weighted_median, "gap": gap}
    )
    flagged = flagged.withColumn("horizon", latest_activity + OUTLIER_GAP_HOURS)
    is_active = col("active")
    is_inlier = is_active | (col("gap") <= OUTLIER_GAP_HOURS)
    return flagged.groupBy("topic").agg(
        F.min(when(is_active, col("first"))).alias("first"),
        F.max(when(is_active, col("last"))).alias("last"),
        F.min(when(is_inlier, col("first"))).alias("oldest"),
        F.max(when(is_inlier | (col("first") <= col("horizon")), col("last"))).alias(
            "newest"
        ),
    )
