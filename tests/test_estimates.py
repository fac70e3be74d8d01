"""Test sketches against exact counts, and models against holdout data or a closed-form solution."""

from collections import Counter
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tarnflow.analytics import queries as analytics
from tarnflow.analytics.activity import UserSketches
from tarnflow.analytics.forecast import forecast_hourly_events
from tarnflow.analytics.propensity import predict_purchases
from tarnflow.analytics.segments import SHARE_FEATURES, segment_users
from tarnflow.functions.times import DAY_S
from tarnflow.loadtests import queries as loadtests
from tarnflow.loadtests.capacity import compare_observed_and_predicted
from tarnflow.monitoring import queries as monitoring
from tarnflow.monitoring.health import compute_hourly_signals, detect_hourly_anomalies
from tarnflow.monitoring.topics import estimate_hot_keys
from tarnflow.plain_sql import with_views
from tarnflow.quality import queries as quality
from tarnflow.sources.tables import read_table, read_tables
from tests.support.compare import assert_same_rows, run_duckdb_query
from tests.support.rows import DAY_1, DAY_2, later, read_table_rows, table


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_within(expected, rel_tolerance):
    return pytest.approx(expected, rel=rel_tolerance, abs=2)


def test_approx_active_users_matches_exact_counts(spark, data_dir):
    events = pd.DataFrame(read_table_rows(data_dir, "lake_events"))
    days = analytics.approx_active_users(spark, data_dir).collect()
    assert {day.folder_day: day.events for day in days} == Counter(events.folder_day)
    for day in days:
        week = events[
            events.folder_day.between(day.folder_day - timedelta(6), day.folder_day)
        ]
        assert day.daily_users == approx_within(
            week[week.folder_day == day.folder_day].user_id.nunique(), 0.05
        )
        assert day.weekly_users == approx_within(week.user_id.nunique(), 0.05)


def test_stored_user_sketches_merge_across_date_range(spark, tmp_path):
    sketches = UserSketches(spark, str(tmp_path))
    for day, first_user in ((DAY_1, 0), (DAY_2, 100_000)):
        users = spark.range(first_user, first_user + 200_000).select(
            col("id").cast("string").alias("user_id")
        )
        sketches.update(users.withColumn("folder_day", lit(day)))
    assert sketches.users_between(DAY_1, DAY_2) == approx_within(300_000, 0.05)


def test_approx_distinct_events_matches_exact_counts(spark, data_dir):
    query = """
        SELECT folder_day, count(*), count(DISTINCT match_id) FROM parsed_lines
        WHERE folder_day IS NOT NULL AND match_id IS NOT NULL GROUP BY ROLLUP (folder_day)
    """
    exact_counts = run_duckdb_query(with_views(query), data_dir)[1]
    estimates = {
        day.folder_day: day
        for day in quality.approx_distinct_events(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for day, line_count, distinct_count in exact_counts:
        assert estimates[day].distinct_events <= estimates[day].lines == line_count
        assert estimates[day].distinct_events == approx_within(distinct_count, 0.03)


def test_approx_hot_keys_are_within_error_bound(spark, data_dir):
    keyed_rows = [
        row
        for row in read_table_rows(data_dir, "topic_messages")
        if row["msg_key"] is not None
    ]
    topic_counts = Counter(row["topic"] for row in keyed_rows)
    exact_counts = Counter((row["topic"], row["msg_key"].hex()) for row in keyed_rows)
    estimates = {
        (row.topic, row.key_hex): row
        for row in monitoring.approx_hot_keys(spark, data_dir).collect()
    }
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.01 * topic_counts[key[0]]
    } <= set(estimates)
    for key, row in estimates.items():
        assert row.keyed_rows == topic_counts[row.topic]
        assert (
            abs(row.estimated_rows - exact_counts[key])
            <= 0.005 * row.keyed_rows
            <= exact_counts[key]
        )


def test_detects_hot_key_when_cardinality_exceeds_sketch_size(spark):
    key = (
        when(col("id") % 100 == 0, "hot")
        .when(col("id") % 250 == 1, "warm")
        .otherwise(F.hex("id"))
    )
    keyed_df = spark.range(300_000).select(
        lit("t").alias("topic"), key.cast("binary").alias("msg_key")
    )
    (hot_key,) = estimate_hot_keys(keyed_df).collect()
    assert hot_key.key_hex == b"hot".hex()
    assert hot_key.estimated_rows == pytest.approx(3000, abs=1500)


def test_approx_percentiles_are_within_rank_error(spark, data_dir):
    samples = pd.DataFrame(read_table_rows(data_dir, "load_samples"))
    samples = samples[samples.error_text.isna() & np.isfinite(samples.latency_ms)]
    days = samples.sampled_at.dt.date
    groups = loadtests.approx_latency_percentiles(spark, data_dir).collect()
    assert sum(group.samples for group in groups) == 2 * len(samples)
    for group in groups:
        in_group = (samples.worker_role == group.worker_role) & (
            (days == group.sample_day) | (not group.sample_day)
        )
        latencies = samples.latency_ms[in_group]
        assert latencies.min() <= group.p50 <= group.p95 <= group.p99 <= latencies.max()
        for quantile, estimate in (
            (0.5, group.p50),
            (0.95, group.p95),
            (0.99, group.p99),
        ):
            assert (latencies < estimate).sum() <= (quantile + 0.005) * len(
                latencies
            ) + 1
            assert (latencies <= estimate).sum() >= (quantile - 0.005) * len(
                latencies
            ) - 1


@pytest.mark.parametrize("runs_used", ["true", "num_producers = 4", "run_id = 1"])
def test_capacity_model_matches_least_squares_even_with_constant_load(
    spark, large_dir, runs_used
):
    samples, runs = read_tables(spark, large_dir, "load_samples", "load_runs")
    sends = samples.where(
        "worker_role = 'producer' AND error_text IS NULL AND latency_ms > 0"
    )
    sends = sends.join(runs.where(runs_used), "run_id").toPandas()
    design_matrix = np.column_stack(
        [np.ones(len(sends)), sends.target_eps, sends.target_eps / sends.num_producers]
    )
    sends["observed"] = np.log(sends.latency_ms)
    sends["fitted"] = design_matrix @ np.linalg.lstsq(design_matrix, sends.observed)[0]
    expected = [
        (
            *map(int, load),
            len(group),
            float(np.exp(group.observed.mean())),
            float(np.exp(group.fitted.mean())),
        )
        for load, group in sends.groupby(["num_producers", "target_eps"])
    ]
    assert expected
    assert_same_rows(
        compare_observed_and_predicted(samples, runs.where(runs_used)).collect(),
        expected,
    )


def test_capacity_model_excludes_invalid_samples(spark, awkward_dir):
    query = """
        SELECT num_producers, target_eps, count(*), exp(avg(ln(measured_ms))) FROM samples JOIN load_runs USING (run_id)
        WHERE worker_role = 'producer' AND measured_ms > 0 AND num_producers > 0 GROUP BY ALL
    """
    actual = loadtests.capacity_model(spark, awkward_dir).drop("predicted_ms").collect()
    assert_same_rows(actual, run_duckdb_query(with_views(query), awkward_dir)[1])


def read_training_events(spark, data_dir):
    return read_table(spark, data_dir, "lake_events").where(
        col("event_timestamp") < analytics.HOLDOUT_START
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, large_dir):
    week = (
        analytics.traffic_forecast(spark, large_dir)
        .toPandas()
        .sort_values("hour_start")
    )
    assert len(week) == 168
    assert (week.forecast - week.actual).abs().mean() <= 0.95 * (
        week.baseline - week.actual
    ).abs().mean()
    train_only = forecast_hourly_events(
        read_training_events(spark, large_dir),
        analytics.HISTORY_START,
        analytics.HOLDOUT_START,
    )
    assert list(
        train_only.toPandas().sort_values("hour_start").forecast
    ) == pytest.approx(list(week.forecast))


def test_forecast_learns_daily_seasonality_and_ignores_invalid_timestamps(spark):
    timestamps = [later(day * DAY_S) for day in range(21) for _ in range(50)] + [
        None,
        datetime(1970, 1, 1),
    ]
    events = table(
        spark,
        "lake_events",
        [{"event_timestamp": timestamp} for timestamp in timestamps],
    )
    week = forecast_hourly_events(events, later(0), later(14 * DAY_S)).toPandas()
    at_noon = week.actual == 50
    assert (at_noon.sum(), week.actual.sum()) == (7, 350)
    assert set(week.baseline) == {50 / 24}
    assert week.forecast[at_noon].min() > 20 * week.forecast[~at_noon].max()


def test_propensity_separates_buyers_from_browsers_and_churned_users(spark):
    profiles = {
        "buyer": ("purchase", range(-28, 7)),
        "browser": ("click", range(-28, 7)),
        "left": ("purchase", [-28]),
    }
    rows = [
        {
            "user_id": f"{profile} {user_index}",
            "event_type": event_type,
            "event_timestamp": later(day * DAY_S),
        }
        for profile, (event_type, days) in profiles.items()
        for user_index in range(10)
        for day in days
    ]
    edge_cases = [
        {"user_id": None},
        {"user_id": "untimed", "event_timestamp": None},
        {"user_id": "joins at the cut"},
    ]
    users = predict_purchases(
        table(spark, "lake_events", rows + edge_cases), cut=later(0)
    ).collect()
    assert Counter(
        (user.user_id.split()[0], user.past_events, user.purchased) for user in users
    ) == {
        ("buyer", 28, True): 10,
        ("browser", 28, False): 10,
        ("left", 1, False): 10,
    }
    assert all((user.probability > 0.5) == user.purchased for user in users)


def test_propensity_ranks_holdout_buyers_without_data_leakage(spark, large_dir):
    users = (
        analytics.purchase_propensity(spark, large_dir)
        .toPandas()
        .sort_values("user_id")
    )
    buyers = users.probability[users.purchased].to_numpy()
    non_buyers = users.probability[~users.purchased].to_numpy()
    assert (buyers[:, None] > non_buyers).mean() >= 0.72
    assert users.probability.mean() == pytest.approx(users.purchased.mean(), abs=0.06)
    train_only = predict_purchases(
        read_training_events(spark, large_dir), analytics.HOLDOUT_START
    ).toPandas()
    assert list(train_only.sort_values("user_id").probability) == pytest.approx(
        list(users.probability)
    )


def test_propensity_returns_valid_probabilities_on_sparse_edge_case_data(
    spark, awkward_dir
):
    users = analytics.purchase_propensity(spark, awkward_dir).collect()
    assert users
    assert all(0 < user.probability < 1 for user in users)


def test_segments_are_compact_and_users_are_near_assigned_centroid(spark, large_dir):
    users = analytics.user_segments(spark, large_dir).toPandas()
    features = users[list(SHARE_FEATURES)]
    centroids = features.groupby(users.segment).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(users)), users.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.05
    assert (assigned_distances**2).sum() <= 0.35 * (
        (features - features.mean()) ** 2
    ).to_numpy().sum()


def test_four_user_profiles_map_to_four_segments(spark):
    profiles = [
        (event_type, device)
        for event_type in ("click", "purchase")
        for device in ("mobile", "desktop")
    ]
    rows = [
        {
            "user_id": f"{profile_id} {user_index}",
            "event_type": event_type,
            "device": device if event_index else None,
        }
        for profile_id, (event_type, device) in enumerate(profiles)
        for user_index in range(5)
        for event_index in range(8 + user_index)
    ]
    actual = {
        (user.user_id[0], user.segment)
        for user in segment_users(table(spark, "lake_events", rows)).collect()
    }
    assert sorted(segment for _, segment in actual) == [1, 2, 3, 4]


def test_segmentation_groups_identical_users_and_excludes_low_activity_users(spark):
    rows = [
        {"user_id": user, "device": device}
        for user in ("a", "b", None)
        for device in ["mobile"] * 4 + [None]
    ]
    actual = segment_users(table(spark, "lake_events", [*rows, {"user_id": "rare"}]))
    assert sorted(actual.collect()) == [("a", 0, 1, 0.8, 0, 1), ("b", 0, 1, 0.8, 0, 1)]


def test_health_alerts_flag_injected_faults_but_not_seasonality_outlier_timestamps_or_new_topics(
    spark,
):
    silent_hour = 110
    failing_hour = 150
    stalled_hour = 200
    rng = Random(11)
    messages, commits = [], []
    for hour in range(240):
        rate = (
            0
            if hour == silent_hour
            else rng.randint(55, 65) if hour % 24 >= 8 else rng.randint(8, 12)
        )
        messages += [
            {"appended_at": later(hour * 3600 + second)} for second in range(rate)
        ]
        if hour != stalled_hour:
            commits.append(
                {
                    "next_offset": len(messages) + 1,
                    "committed_at": later(hour * 3600 + 100),
                }
            )
    failures = [
        {
            "message": "save_failed",
            "logged_at": later(failing_hour * 3600),
            "extra": {"topic": "a,events"},
        }
    ]
    failures *= 9
    messages.append({"msg_offset": 0, "appended_at": later(-60 * 24 * 3600)})
    messages += [
        {"topic": "new", "appended_at": later(minute * 60)}
        for minute in range(170 * 60, 240 * 60, 2)
    ]

    inputs = {
        "topic_messages": messages,
        "offset_commits": commits,
        "service_logs": failures,
    }
    alerts = detect_hourly_anomalies(
        compute_hourly_signals(
            *[table(spark, name, rows) for name, rows in inputs.items()]
        )
    )
    fault_hours = {"failures": failing_hour, "lag": stalled_hour, "rate": silent_hour}
    expected = [(signal, later(hour * 3600)) for signal, hour in fault_hours.items()]
    assert sorted(alerts.select("signal", "hour_start").collect()) == expected


def get_alert_hours(
    spark, hourly_rates, stalled_hour=None, stray_hours=(), logged_hours=()
):
    """Return alert hours by signal, given a topic's hourly rates from midnight and an optional consumer stall."""
    start = datetime(2026, 1, 1)
    messages, commits = [], []
    for hour, rate in enumerate(hourly_rates):
        messages += [{"appended_at": start + timedelta(hours=hour)}] * rate
        if hour != stalled_hour:
            commits.append(
                {
                    "next_offset": len(messages) + 1,
                    "committed_at": start + timedelta(hours=hour + 0.5),
                }
            )
    messages += [
        {"partition_id": 1, "appended_at": start + timedelta(hours=hour)}
        for hour in stray_hours
    ]
    logs = [
        {"message": "started", "logged_at": start + timedelta(hours=hour)}
        for hour in logged_hours
    ]
    inputs = {
        "topic_messages": messages,
        "offset_commits": commits,
        "service_logs": logs,
    }
    alerts = detect_hourly_anomalies(
        compute_hourly_signals(
            *[table(spark, name, rows) for name, rows in inputs.items()]
        )
    )
    hours_by_signal = {}
    for signal, hour_start in sorted(alerts.select("signal", "hour_start").collect()):
        hours_by_signal.setdefault(signal, []).append(
            (hour_start - start) // timedelta(hours=1)
        )
    return hours_by_signal


def test_traffic_spike_alerts_without_masking_other_anomalies(spark):
    rates = [10] * 30 + [0] + [10] * 161 + [300] * 24 + [10] * 24
    assert get_alert_hours(spark, rates, stalled_hour=50) == {
        "lag": [50],
        "rate": [30, *range(192, 216)],
    }


def test_trailing_rate_drop_alerts_but_outlier_timestamps_do_not(spark):
    outlier_hours = [month * 720 for month in range(-6, 7) if month]
    assert get_alert_hours(spark, [30] * 168 + [1] * 72, stray_hours=outlier_hours) == {
        "rate": list(range(168, 240))
    }


def test_long_outage_alerts_when_logs_corroborate_next_message(spark):
    assert get_alert_hours(spark, [30] * 96, stray_hours=[400], logged_hours=[399]) == {
        "rate": list(range(96, 401))
    }


def test_topic_ramp_up_alerts_on_lag_but_not_low_rate(spark):
    assert get_alert_hours(spark, [5] * 48 + [120] * 96, stalled_hour=20) == {
        "lag": [20]
    }


def test_health_alerts_are_unique_and_finite(spark, data_dir):
    alerts = monitoring.health_anomaly_alerts(spark, data_dir).toPandas()
    assert len(alerts)
    assert not alerts.duplicated(["topic", "signal", "group_id", "hour_start"]).any()
    assert np.isfinite(alerts.score).all()
