import random

import pytest

from tests.support.rows import make_commits_df, hour, make_log_df
from wakeline.layout import DELETE, UPDATE
from wakeline.operators.rhythm import forecast_commits, detect_hourly_anomalies

HOURS_PER_WEEK = 7 * 24


def office_load(number):
    """Return the commit count for an hour index: high during the day, low at night and halved on weekends."""
    return (60 if 8 <= number % 24 < 18 else 6) // (
        1 if number % HOURS_PER_WEEK < 5 * 24 else 2
    )


def forecast(spark, hourly_counts):
    commits_df = make_commits_df(
        spark,
        dict(
            enumerate(
                hour(hour_idx)
                for hour_idx, count in hourly_counts.items()
                for _ in range(count)
            )
        ),
    )
    return sorted(
        forecast_commits(
            commits_df, hour(0), hour(3 * HOURS_PER_WEEK), hour(4 * HOURS_PER_WEEK)
        ).collect()
    )


def test_forecast_learns_seasonality_despite_outlier_and_ignores_holdout_week(spark):
    hourly_counts = {
        hour_idx: office_load(hour_idx) for hour_idx in range(3 * HOURS_PER_WEEK)
    } | {30: 3000, 3 * HOURS_PER_WEEK: 777}
    predictions = forecast(spark, hourly_counts)
    assert [row.actual for row in predictions] == [777] + [0] * (HOURS_PER_WEEK - 1)
    assert [row.predicted for row in predictions] == pytest.approx(
        list(map(office_load, range(HOURS_PER_WEEK))), rel=0.5, abs=8
    )
    assert (
        sum(
            abs(row.predicted - office_load(hour_idx))
            for hour_idx, row in enumerate(predictions)
        )
        / HOURS_PER_WEEK
        < 2
    )


def test_forecast_treats_weekly_batch_job_and_pause_as_seasonality(spark):
    overrides = {146: 400, 60: 0}
    predictions = forecast(
        spark,
        {
            hour_idx: overrides.get(hour_idx % HOURS_PER_WEEK, office_load(hour_idx))
            for hour_idx in range(3 * HOURS_PER_WEEK)
        },
    )
    assert {
        hour_idx: predictions[hour_idx].predicted for hour_idx in overrides
    } == overrides


def test_forecast_is_zero_without_commits(spark):
    assert forecast(spark, {}) == [
        (hour(hour_idx), 0, 0.0)
        for hour_idx in range(3 * HOURS_PER_WEEK, 4 * HOURS_PER_WEEK)
    ]


def test_flags_exactly_the_injected_anomalies(spark):
    rng = random.Random(8)
    anomalies = {
        10: "burst",
        35: "mass_delete",
        HOURS_PER_WEEK + 60: "capture_stalled",
        2 * HOURS_PER_WEEK + 13: "lull",
    }
    commit_times, changes = {}, []
    for hour_idx in range(3 * HOURS_PER_WEEK):
        anomaly = anomalies.get(hour_idx)
        baseline_count = office_load(hour_idx) + rng.randint(-2, 2)
        for _ in range(
            {"burst": 5 * baseline_count, "lull": 3}.get(anomaly, baseline_count)
        ):
            commit_times[len(commit_times)] = hour(hour_idx)
            operation = (
                DELETE if anomaly == "mass_delete" or rng.random() < 0.05 else UPDATE
            )
            if anomaly != "capture_stalled":
                changes.append((len(commit_times) - 1, 0, operation, 1, ""))
    results = detect_hourly_anomalies(
        {"items": make_log_df(spark, changes)}, make_commits_df(spark, commit_times)
    ).collect()
    assert len(results) == 3 * HOURS_PER_WEEK
    flagged = {
        row.hour_start: row.verdict for row in results if row.verdict != "normal"
    }
    assert flagged == {
        hour(hour_idx): verdict for hour_idx, verdict in anomalies.items()
    }


def test_fully_reports_long_outage_and_changes_without_commit_time(spark):
    active_hours = [
        *range(2 * HOURS_PER_WEEK),
        *range(2 * HOURS_PER_WEEK + 480, 3 * HOURS_PER_WEEK + 480),
    ]
    commit_times = {hour_idx: hour(hour_idx) for hour_idx in active_hours} | {400: None}
    changes = [(txn_id, 0, UPDATE, 1, "") for txn_id in (*active_hours, 400, 401)]
    latest_deletes = [(5000, i, DELETE, i, "") for i in range(200)]

    results = detect_hourly_anomalies(
        {"items": make_log_df(spark, changes + latest_deletes * 2)},
        make_commits_df(spark, commit_times),
    ).collect()

    assert sum(row.hours or 0 for row in results) == 3 * HOURS_PER_WEEK + 480
    assert sum(row.changes for row in results) == len(changes) + len(latest_deletes)
    assert {
        (row.period, row.hour_start, row.hours, row.verdict)
        for row in results
        if row.verdict != "normal"
    } == {
        ("outage", hour(2 * HOURS_PER_WEEK), 480, "outage"),
        ("undated", None, None, "undated"),
        ("beyond_mark", None, None, "mass_delete"),
    }
