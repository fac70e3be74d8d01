"""User activity, revenue and retention metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_count,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    sequence,
    weekday,
    when,
    xxhash64,
)

from tarnflow.functions.events import is_purchase, purchase_amount
from tarnflow.functions.numbers import total
from tarnflow.functions.times import utc_day
from tarnflow.schemas import AMOUNT_RANGE
from tarnflow.sources.day_table import DayTable

# 2^14 registers give a standard error of 0.8% using at most 16 KiB per day.
HLL_LG_CONFIG_K = 14


def rollup_activity_by_location(events: DataFrame) -> DataFrame:
    """Roll up deduplicated events, exact distinct users and revenue by day, location and device, with subtotals.

    Pre-aggregates to one row per user and dimension combination before the rollup expands each row to four grains.
    """
    dimensions = ["folder_day", "location", "device"]
    user_activity = (
        events.distinct()
        .groupBy(*dimensions, "user_id")
        .agg(
            count("*").alias("events"),
            count_if(is_purchase()).alias("purchases"),
            total(purchase_amount()).alias("revenue"),
        )
    )
    grain = get(lit(["device", "location", "day", "total"]), bit_count(grouping_id()))
    metrics = {
        "events": F.sum("events"),
        "users": count_distinct("user_id"),
        "purchases": F.sum("purchases"),
        "revenue": F.sum("revenue"),
    }
    totals = user_activity.rollup(*dimensions).agg(
        grain.alias("grain"), *[expr.alias(name) for name, expr in metrics.items()]
    )
    return totals.select("grain", *dimensions, *metrics)


def rank_top_spenders(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top users per location by total valid purchase amount, summed exactly in integer cents.

    Spark pushes the rank limit into each task before the shuffle, which avoids a full sort of any location.
    """
    purchases = events.filter(is_purchase() & col("amount").between(*AMOUNT_RANGE))
    rank = row_number().over(
        Window.partitionBy("location").orderBy(desc("total_cents"), "user_id")
    )
    return (
        purchases.dropna(subset=["user_id", "location"])
        .distinct()
        .groupBy("location", "user_id")
        .agg(
            count("*").alias("purchases"),
            F.sum(F.round(col("amount") * 100).cast("bigint")).alias("total_cents"),
        )
        .select("location", rank.alias("place"), "user_id", "purchases", "total_cents")
        .filter(col("place") <= top_n)
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute the share of each weekly new-user cohort active in each later week. Weeks start on Monday in UTC."""
    day = utc_day("event_timestamp")
    cohort_week = array_min("weeks")
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        events.dropna(subset=["user_id", "event_timestamp"])
        .select("user_id", date_sub(day, weekday(day)).alias("week"))
        .groupBy("user_id")
        .agg(collect_set("week").alias("weeks"))
        .select(cohort_week.alias("cohort_week"), explode("weeks").alias("week"))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_week",
            "week_no",
            cohort_size.alias("cohort_size"),
            "active_users",
            (col("active_users") / cohort_size).alias("retention"),
        )
    )


class UserSketches:
    """Daily HyperLogLog sketches for estimating distinct users over any date range without rescanning events."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = DayTable(spark, root, "events bigint, users binary")

    def update(self, events: DataFrame) -> None:
        """Overwrite the sketches for the days present in `events`."""
        # Hash the ids first: the sketch ignores empty strings, but an empty id is a valid user.
        user_hash = when(col("user_id").isNotNull(), xxhash64("user_id"))
        sketch = hll_sketch_agg(user_hash, HLL_LG_CONFIG_K)
        self._table.replace_days(
            events.groupBy("folder_day").agg(
                count("*").alias("events"), sketch.alias("users")
            )
        )

    def users_between(self, first_day: date, last_day: date) -> int:
        """Estimate the number of distinct users in an inclusive date range."""
        return (
            self._table.read_range(first_day, last_day)
            .agg(_estimate_distinct_count(col("users")))
            .first()[0]
        )

    def daily_and_weekly(self) -> DataFrame:
        """Return each day's event count with estimated daily and trailing seven-day active users."""
        is_same_day = col("days_later") == 0
        return (
            self._table.read()
            .withColumn("days_later", explode(sequence(lit(0), lit(6))))
            .groupBy(date_add("folder_day", "days_later").alias("folder_day"))
            .agg(
                F.max(when(is_same_day, col("events"))).alias("events"),
                _estimate_distinct_count(when(is_same_day, col("users"))).alias(
                    "daily_users"
                ),
                _estimate_distinct_count(col("users")).alias("weekly_users"),
            )
            .dropna(subset=["events"])
        )


def _estimate_distinct_count(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))
