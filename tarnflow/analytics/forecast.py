"""Forecast hourly event volume for capacity planning."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, pmod, when, zeroifnull

from tarnflow.functions.times import HOUR_S, period_index, period_start
from tarnflow.scratch import materialize

HOURS_PER_WEEK = 168

# Pseudo-count that shrinks each seasonal factor towards 1 to reduce noise from sparse data.
PRIOR_EVENTS = 30


def forecast_hourly_events(
    events: DataFrame,
    train_from: datetime,
    train_until: datetime,
    horizon_hours: int = HOURS_PER_WEEK,
) -> DataFrame:
    """Forecast hourly event counts after the training period, with actuals and the training mean as a baseline.

    Traffic has daily and weekly seasonality, so the model multiplies the mean by an hour-of-day factor and a
    day-of-week factor. All steps after the initial aggregation operate on one row per hour.
    """
    start, cutoff = (int(dt.timestamp() // HOUR_S) for dt in (train_from, train_until))
    if cutoff <= start:
        raise ValueError("Training needs at least one full hour.")
    hour = col("hour")
    event_ts = col("event_timestamp")
    hour_spine = events.sparkSession.range(
        start, cutoff + horizon_hours, numPartitions=1
    ).toDF("hour")
    counts = (
        events.filter(
            (event_ts >= period_start(lit(start), HOUR_S))
            & (event_ts < period_start(lit(cutoff + horizon_hours), HOUR_S))
        )
        .select(period_index(event_ts, HOUR_S).alias("hour"), event_ts)
        .unionByName(hour_spine, allowMissingColumns=True)
        .groupBy(hour)
        .agg(count(event_ts).alias("actual"))
    )
    counts = materialize(counts).withColumn("known", when(hour < cutoff, col("actual")))

    def seasonal_factor(season: Column) -> Column:
        window = Window.partitionBy(season)
        expected_events = count("known").over(window) * col("baseline")
        return (zeroifnull(F.sum("known").over(window)) + PRIOR_EVENTS) / (
            expected_events + PRIOR_EVENTS
        )

    seasonality = seasonal_factor(pmod(hour, lit(24))) * seasonal_factor(
        pmod(floor(hour / 24), lit(7))
    )
    return (
        counts.withColumn("baseline", counts.agg(avg("known")).scalar())
        .withColumn("forecast", col("baseline") * seasonality)
        .filter(hour >= cutoff)
        .select(
            period_start(hour, HOUR_S).alias("hour_start"),
            "actual",
            "baseline",
            "forecast",
        )
    )
