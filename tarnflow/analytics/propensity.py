"""Predict from past behaviour which users will purchase in the coming week.

The model is trained on features as of one week before the cutoff, with purchases during that week as labels.
Events at or after the cutoff are excluded from training and features to prevent data leakage.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    log,
    log1p,
    struct,
    when,
)

from tarnflow.functions.events import is_purchase
from tarnflow.functions.numbers import sum_if
from tarnflow.functions.times import DAY_S, seconds_between
from tarnflow.scratch import materialize

HORIZON_DAYS = 7
REG_PARAM = 0.005


def predict_purchases(events: DataFrame, cut: datetime) -> DataFrame:
    """Return the next-week purchase `probability` and actual outcome for each user seen before the cutoff."""
    day = floor(seconds_between(lit(cut), "event_timestamp") / DAY_S).alias("day")
    user_days = (
        events.dropna(subset=["user_id", "event_timestamp"])
        .groupBy("user_id", day)
        .agg(count("*").alias("events"), count_if(is_purchase()).alias("purchases"))
    )
    users = user_days.groupBy("user_id").agg(
        _build_features_and_label(-HORIZON_DAYS).alias("then"),
        _build_features_and_label(0).alias("now"),
    )
    users = materialize(users)
    probability = _fit_logistic_regression(
        users.select("then.*").filter(col("past_events") > 0)
    )
    scoring_df = users.select("user_id", "now.*").filter(col("past_events") > 0)
    return scoring_df.select(
        "user_id", "past_events", "purchased", probability.alias("probability")
    )


def _build_features_and_label(as_of: int) -> Column:
    """Aggregate a user's features before day `as_of` and a purchase label for the week starting on that day.

    Additive smoothing constants shrink the features of users with little history towards typical values.
    """
    day = col("day")
    is_past = day < as_of
    events, purchases = (sum_if(is_past, col(name)) for name in ("events", "purchases"))
    active_days = count_if(is_past)
    visit_rate = (active_days + 0.5) / (
        as_of - F.min(when(is_past, day)) + HORIZON_DAYS
    )
    missed_visits = (as_of - F.max(when(is_past, day))) * visit_rate
    features = array(
        log(visit_rate),
        log1p(missed_visits),
        log((purchases + 1) / (events + 5)),
        log((events + 4) / (active_days + 1)),
    )
    purchased = (
        sum_if(day.between(as_of, as_of + HORIZON_DAYS - 1), col("purchases")) > 0
    )
    return struct(
        events.alias("past_events"),
        features.alias("features"),
        purchased.alias("purchased"),
    )


def _fit_logistic_regression(training_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as an expression over `features`.

    Falls back to the smoothed base rate if all labels are the same.
    """
    user_count, buyer_count = training_df.agg(count("*"), count_if("purchased")).first()
    if buyer_count in (0, user_count):
        return lit((buyer_count + 1) / (user_count + 2))
    labelled_df = training_df.select(
        array_to_vector("features"), col("purchased").cast("int")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=REG_PARAM).fit(labelled_df)
    weighted_features = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-model.intercept - sum(weighted_features)))
