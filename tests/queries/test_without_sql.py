"""Test queries with no single-statement SQL equivalent: compare estimates with exact results and check round trips."""

import json
from base64 import b64encode
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from statistics import fmean

import pytest

from tests.support.components import brute_force_components
from tests.support.duck import assert_matches_sql, fetch_rows
from tests.support.rows import assert_rows_equal
from wakeline.plans.fleet import sync_fleet
from wakeline.queries import (
    estimates,
    landing,
    log,
    repairs,
    runs,
    sql,
    streams,
    traffic,
)
from wakeline.queries.works import MAIN_LINES, MAIN_ROWS, QueryContext
from wakeline.settings import CHUNK_ROWS

TIMESTAMPED_CHANGES_SQL = (
    f"{sql.CHANGES} JOIN commit_times USING (start_lsn) WHERE tran_end_time IS NOT NULL"
)


def test_exported_records_round_trip_to_source_rows(spark, folder):
    records = landing.record_export(spark, str(folder)).collect()
    source_rows = fetch_rows(folder, "FROM source_rows")
    expected = [
        (key, timestamp and timestamp.isoformat(timespec="milliseconds"), *rest)
        for key, timestamp, *rest in source_rows
    ]
    assert_rows_equal([json.loads(row.record).values() for row in records], expected)
    assert_rows_equal([row[:2] for row in records], [row[:2] for row in expected])


def test_transaction_groups_match_brute_force_connected_components(spark, folder):
    edges = fetch_rows(
        folder,
        f"SELECT '0x' || hex(start_lsn), date_trunc('hour', tran_end_time), id FROM {TIMESTAMPED_CHANGES_SQL}",
    )
    assert_rows_equal(
        traffic.transaction_groups(spark, str(folder)), brute_force_components(edges)
    )


def test_split_points_partition_ids_evenly(spark, folder):
    ids = sorted(key for (key,) in fetch_rows(folder, "SELECT id FROM source_rows"))
    points = dict(estimates.snapshot_split_points(spark, str(folder)).collect())
    ranks = {split_no: ids.index(key) + 1 for split_no, key in points.items()}
    expected_ranks = {
        split_no: split_no * len(ids) / 16 for split_no in range(1, 16) if ids
    }
    assert ranks == pytest.approx(expected_ranks, abs=0.005 * len(ids) + 1)


def test_changed_key_estimates_are_close_to_exact_counts(spark, folder):
    ids_by_day = dict(
        fetch_rows(
            folder,
            f"SELECT tran_end_time::DATE, list(id) FROM {TIMESTAMPED_CHANGES_SQL} GROUP BY ALL",
        )
    )
    rows = estimates.changed_keys_estimate(spark, str(folder)).collect()
    assert sorted(row.commit_date for row in rows) == sorted(ids_by_day)
    for day, day_estimate, week_estimate in rows:
        week_ids = {
            key
            for days_ago in range(7)
            for key in ids_by_day.get(day - timedelta(days_ago), ())
        }
        assert (day_estimate, week_estimate) == pytest.approx(
            (len(set(ids_by_day[day])), len(week_ids)), rel=0.02, abs=1
        )


def test_hot_keys_include_all_frequent_ids_and_exclude_rare_ids(spark, folder):
    counts = dict(fetch_rows(folder, "SELECT id, count(*) FROM change_log GROUP BY id"))
    total = sum(counts.values())
    hot_keys = estimates.hot_keys_estimate(spark, str(folder)).collect()
    assert {key for key, count in counts.items() if count >= 0.002 * total} <= {
        row.id for row in hot_keys
    }
    for key, change_count, total_rows in hot_keys:
        assert counts[key] >= 0.001 * total
        assert change_count == pytest.approx(counts[key], abs=0.001 * total)
        assert total_rows == total


def test_latency_quantiles_are_observed_values_at_expected_ranks(spark, folder):
    latency_expr = sql.seconds("change_datetime", "normalized_time")
    latencies_sql = f"SELECT change_datetime::DATE, list({latency_expr}) FROM landing_rows WHERE {latency_expr} IS NOT NULL GROUP BY ALL"
    latencies_by_day = {
        day: sorted(latencies) for day, latencies in fetch_rows(folder, latencies_sql)
    }
    rows = estimates.apply_latency_quantiles(spark, str(folder)).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(day, len(latencies)) for day, latencies in latencies_by_day.items()],
    )
    for day, count, *quantiles in rows:
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            lower_rank = bisect_left(latencies_by_day[day], value)
            upper_rank = bisect_right(latencies_by_day[day], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank / count - 0.001 <= probability <= upper_rank / count + 0.001
            )


def test_drift_is_exact_for_tables_smaller_than_sample_size(spark, folder):
    [(id_count,)] = fetch_rows(
        folder,
        "SELECT count(*) FROM (SELECT id FROM source_rows UNION SELECT id FROM replica_rows)",
    )
    mismatch_count = len(fetch_rows(folder, repairs.REPLICA_RECONCILE_SQL))
    expected = (
        id_count,
        mismatch_count,
        mismatch_count / id_count if id_count else None,
    )
    assert_rows_equal(repairs.drift_sample_estimate(spark, str(folder)), [expected])


def test_forecast_beats_mean_baseline_on_holdout_week(spark, sample_folder):
    training_filter = f"tran_end_time >= '{estimates.LEARN_FROM}' AND tran_end_time < '{estimates.LEARN_UNTIL}'"
    [(training_mean,)] = fetch_rows(
        sample_folder,
        f"SELECT count(*) / (3 * 168) FROM commit_times WHERE {training_filter}",
    )
    hourly_counts_sql = "SELECT date_trunc('hour', tran_end_time), count(*) FROM commit_times GROUP BY ALL"
    commits_by_hour = dict(fetch_rows(sample_folder, hourly_counts_sql))
    forecast = estimates.change_volume_forecast(spark, str(sample_folder)).collect()
    holdout_hours = [
        estimates.LEARN_UNTIL + timedelta(hours=offset) for offset in range(168)
    ]
    assert_rows_equal(
        [row[:2] for row in forecast],
        [(start, commits_by_hour.get(start, 0)) for start in holdout_hours],
    )
    mae = fmean(abs(row.predicted - row.actual) for row in forecast)
    assert mae < 0.5 * fmean(abs(training_mean - row.actual) for row in forecast)


def test_burst_detection_counts_every_change_and_flags_few_hours(spark, folder):
    hourly_rows = (
        estimates.change_burst_detection(spark, str(folder))
        .where("log_name = 'change_log'")
        .collect()
    )
    counts_sql = f"""SELECT date_trunc('hour', tran_end_time), tran_end_time IS NULL AND start_lsn > {sql.HIGH_WATER_MARK}, count(*)
                 FROM {sql.CHANGES} LEFT JOIN commit_times USING (start_lsn) GROUP BY 1, 2"""
    actual = [
        (row.hour_start, row.period == "beyond_mark", row.changes)
        for row in hourly_rows
        if row.changes
    ]
    assert_rows_equal(actual, fetch_rows(folder, counts_sql))
    assert (
        fmean(row.verdict == "normal" for row in hourly_rows if row.period == "hour")
        > 0.95
    )


def test_empty_hours_in_sparse_log_are_not_flagged_as_stalled_capture(
    spark, sample_folder
):
    hourly_df = estimates.change_burst_detection(spark, str(sample_folder))
    assert {
        row.verdict for row in hourly_df.where("changes = 0 AND commits > 0").collect()
    } == {"normal"}


def test_every_long_gap_in_log_raises_alert(spark, folder):
    alerts = (
        streams.stream_lag_alerts(spark, str(folder))
        .where("alert = 'feed_silent'")
        .collect()
    )
    gaps_sql = f"""SELECT tran_end_time FROM {TIMESTAMPED_CHANGES_SQL}
                 QUALIFY lead(tran_end_time) OVER (ORDER BY tran_end_time) > tran_end_time + INTERVAL 1 HOUR"""
    for (gap_start,) in fetch_rows(folder, gaps_sql):
        assert any(
            alert.since <= gap_start < alert.since + timedelta(seconds=alert.seconds)
            for alert in alerts
        )


@pytest.mark.parametrize("deliveries", [1, 3, 10])
def test_late_and_undated_change_counts_are_exact_regardless_of_batching(
    spark, configure, sample_folder, deliveries
):
    configure(CHUNK_ROWS.name, 500)
    alerts = streams.stream_lag_alerts(spark, str(sample_folder), deliveries).collect()
    expected_sql = f"""
        SELECT if(time IS NULL, 'undated_changes', 'late_changes'), date_trunc('hour', coalesce(time, newest)), count(*)
        FROM (SELECT tran_end_time AS time, max(tran_end_time) OVER (ORDER BY file_row_number) AS newest
              FROM read_parquet('{sample_folder}/change_log.parquet', file_row_number = true)
              LEFT JOIN commit_times USING (start_lsn))
        WHERE time IS NULL OR newest > time + INTERVAL 1 HOUR GROUP BY ALL"""
    assert_rows_equal(
        [(row.alert, row.since, row.changes) for row in alerts if row.changes],
        fetch_rows(sample_folder, expected_sql),
    )
    assert {row.alert for row in alerts} == {
        "late_changes",
        "undated_changes",
        "feed_silent",
        "destination_stalled",
    }


def test_fleet_sync_reports_every_active_replication(spark, sample_folder):
    outcomes = runs.fleet_sync(spark, str(sample_folder)).collect()
    plans_sql = f"SELECT database_name, table_name, destination, mode FROM {sql.PLANS} WHERE active_rows > 0"
    assert_rows_equal(
        [row[:4] for row in outcomes], fetch_rows(sample_folder, plans_sql)
    )
    runnable_sql = f"{plans_sql} AND mode != 'REJECT' AND table_name IN ('source_rows', 'wide_rows')"
    assert_rows_equal(
        [row[:4] for row in outcomes if row.status == "synced"],
        fetch_rows(sample_folder, runnable_sql),
    )
    assert all(
        row.status == "skipped" and row.reason
        for row in outcomes
        if row.status != "synced"
    )


def test_fleet_sync_uses_catalog_keys_and_types_and_continues_after_failure(
    spark, odd_folder
):
    context = QueryContext(spark, str(odd_folder))
    replicator = context.replicator()
    replicator.control.reset_stale_locks(replicator.clock(), timedelta(days=1))
    context.warehouse.replica(MAIN_ROWS).overwrite(spark.range(1).toDF("unexpected"))

    outcomes = {
        row.destination: row
        for row in sync_fleet(replicator, context.extracts).collect()
    }
    assert (outcomes[MAIN_ROWS].status, outcomes[MAIN_LINES].status) == (
        "failed",
        "synced",
    )
    assert "needs a full load" in outcomes[MAIN_ROWS].reason
    assert_matches_sql(
        context.warehouse.replica(MAIN_LINES).read(),
        runs.WIDE_INCREMENTAL_SYNC_SQL,
        odd_folder,
    )
    assert_matches_sql(
        context.warehouse.replica("dw.fresh.wide_rows").read(),
        runs.WIDE_FULL_REFRESH_SQL,
        odd_folder,
    )


def test_change_range_rejects_malformed_lsn_bound(spark, odd_folder):
    with pytest.raises(ValueError, match="not a log position"):
        log.change_range(spark, str(odd_folder), to_lsn="0x80AB")


def test_wide_records_serialize_each_type_canonically_and_round_trip(spark, folder):
    def serialize_value(value):
        if isinstance(value, date):
            return (
                value.isoformat(timespec="milliseconds")
                if isinstance(value, datetime)
                else value.isoformat()
            )
        return b64encode(value).decode() if isinstance(value, bytes) else value

    loaded_df = landing.wide_record_round_trip(spark, str(folder))
    assert_matches_sql(
        loaded_df.drop("record"),
        f"SELECT {sql.CONVERTED_LINE_COLUMNS} FROM wide_rows",
        folder,
    )
    for row in loaded_df.toArrow().to_pylist():
        assert json.loads(row.pop("record")) == {
            name: serialize_value(value) for name, value in row.items()
        }
