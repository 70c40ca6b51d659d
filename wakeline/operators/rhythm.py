"""Forecast database load and detect hourly anomalies using daily and weekly seasonality.

Only the hourly aggregation scales with the size of the log. The model is fitted to those counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    hour,
    isnotnull,
    lit,
    percentile,
    sqrt,
    timestamp_add,
    try_divide,
    weekday,
    when,
    year,
)

from wakeline.functions.lsn import lsn_literal
from wakeline.functions.times import truncate_to_hour, seconds_between, time_literal
from wakeline.layout import CHANGED_AT, DELETE, LOG_ORDER
from wakeline.operators.changes import (
    deduplicate_changes,
    high_water_mark,
    with_commit_time,
)
from wakeline.operators.sequence import ScanSpec, scan_ranges
from wakeline.runtime import materialize, union_all

_HOUR = timedelta(hours=1)

# Period types: one hour, a whole outage, or changes with no commit time on either side of the high-water mark.
HOUR = "hour"
OUTAGE = "outage"
UNDATED = "undated"
BEYOND_MARK = "beyond_mark"

# Weekly seasonality cannot explain a full week without commits.
_OUTAGE_HOURS = 7 * 24

# A deviation counts as recurring if it appears at the same hour every week, over at least this many weeks.
_MIN_RECURRENCE_WEEKS = 3

# Anscombe transform: for a Poisson count, sqrt(count + 3/8) has a standard deviation of about 1/2 regardless of the mean.
_ANSCOMBE_SHIFT = 0.375
_POISSON_NOISE_STDDEV = 0.5

# Converts the median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_TO_STDDEV = 1.4826


def with_expected_load(
    hourly_df: DataFrame, series_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the ``expected`` load for each ``hour_start``, fitted on the rows with a non-null ``load``.

    The model multiplies a day-of-week level by an hour-of-day factor. With only a few weeks of
    history, its 31 parameters are much more stable than one for each of the week's 168 hours.
    A separate model is fitted for each ``series_cols`` group, in three steps:

    1. Make an initial fit on fourth roots, which is robust even to very large bursts.
    2. Refit with each load capped at the upper tolerance of the initial fit.
    3. For an hour that is out of tolerance every week (e.g. a weekly batch job), use its own median.
    """
    load, expected = col("load"), col("expected")
    calendar_df = hourly_df.withColumns(
        {"_weekday": weekday("hour_start"), "_hour": hour("hour_start")}
    )
    initial_fit_df = _fit_seasonal_baseline(calendar_df, load**0.25, series_cols)
    load_cap = _upper_tolerance(expected**4)
    fitted_df = _fit_seasonal_baseline(
        initial_fit_df, when(load > load_cap, load_cap).otherwise(load), series_cols
    )

    weekly_window = _unbounded_hours_window(*series_cols, "_weekday", "_hour")
    always_deviates = (F.min(load).over(weekly_window) > _upper_tolerance(expected)) | (
        expected > _upper_tolerance(F.max(load).over(weekly_window))
    )
    is_recurring = always_deviates & (
        F.count(load).over(weekly_window) >= _MIN_RECURRENCE_WEEKS
    )
    adjusted_expected = when(
        is_recurring, percentile(load, 0.5).over(weekly_window)
    ).otherwise(expected)
    return fitted_df.withColumn("expected", adjusted_expected).drop("_weekday", "_hour")


def forecast_commits(
    commits_df: DataFrame, start: datetime, cutoff: datetime, end: datetime
) -> DataFrame:
    """Fit on ``[start, cutoff)`` and return ``actual`` and ``predicted`` hourly commits for ``[cutoff, end)``."""
    commit_time = col("tran_end_time")
    in_range_df = commits_df.where(
        (commit_time >= time_literal(start)) & (commit_time < time_literal(end))
    )
    counts_df = in_range_df.groupBy(
        truncate_to_hour("tran_end_time").alias("hour_start")
    ).count()
    time_spine_df = commits_df.sparkSession.range((end - start) // _HOUR).select(
        timestamp_add("HOUR", col("id"), time_literal(start)).alias("hour_start")
    )
    is_training = col("hour_start") < time_literal(cutoff)
    hourly_df = time_spine_df.join(counts_df, "hour_start", "left").selectExpr(
        "hour_start", "coalesce(count, 0) AS actual"
    )
    fitted_df = with_expected_load(
        hourly_df.withColumn("load", when(is_training, col("actual")))
    )
    return fitted_df.where(~is_training).selectExpr(
        "hour_start", "actual", "expected AS predicted"
    )


def detect_hourly_anomalies(
    logs: Mapping[str, DataFrame], commits_df: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Return each log's hourly traffic with its seasonal baseline and a ``verdict``.

    An hour is anomalous if it is at least ``threshold`` standard deviations off. Verdicts, in order of precedence:

    - ``capture_stalled``: the log has no changes despite more commits than chance can explain
    - ``mass_delete``: far more deletes than expected, and they make up most of the hour's changes
    - ``burst``: far more changes than expected
    - ``lull``: far fewer changes than expected
    - ``normal``: none of the above

    Three more ``period`` types ensure that every change, and every hour from the first commit to the last,
    belongs to exactly one row. Their verdict is the period type unless they show a ``mass_delete``:

    - ``outage``: a week or more without commits, as one row with its length in ``hours``; excluded from the fit
    - ``beyond_mark``: changes above the high-water mark, which no run has merged yet
    - ``undated``: all other changes without a commit time
    """
    traffic_df = materialize(_aggregate_traffic(logs, commits_df), "traffic")
    scored_df = _with_anomaly_scores(traffic_df.where(col("period") == HOUR))
    log_window = _unbounded_hours_window("log_name")
    share_of_commits = F.sum("transactions").over(log_window) / F.sum("commits").over(
        log_window
    )
    # Observing none of n expected transactions has probability e ** -n, comparable to a z-score of sqrt(2 * n).
    stall_score = sqrt(2 * col("commits") * share_of_commits)
    verdict = (
        when((col("changes") == 0) & (stall_score >= threshold), "capture_stalled")
        .when(
            (col("delete_score") >= threshold) & (2 * col("deletes") > col("changes")),
            "mass_delete",
        )
        .when(col("change_score") >= threshold, "burst")
        .when(col("change_score") <= -threshold, "lull")
        .otherwise("normal")
    )
    return union_all(
        [
            scored_df.withColumn("verdict", verdict),
            _classify_non_hourly_periods(traffic_df, threshold),
        ]
    ).drop("transactions")


def _classify_non_hourly_periods(traffic_df: DataFrame, threshold: float) -> DataFrame:
    """Classify non-hourly periods against the median hourly delete ratio, since they have no expected load."""
    delete_ratio_df = traffic_df.groupBy("log_name").agg(
        expr(
            f"coalesce(median(try_divide(deletes, changes)) FILTER (WHERE period = '{HOUR}'), 0) AS _share"
        )
    )
    score = (
        _anscombe_residual(col("deletes"), col("_share") * col("changes"))
        / _POISSON_NOISE_STDDEV
    )
    is_mass_delete = (score >= threshold) & (2 * col("deletes") > col("changes"))
    verdict = when(is_mass_delete, "mass_delete").otherwise(col("period"))
    output_cols = {"delete_score": F.round(score, 3), "verdict": verdict}
    return (
        traffic_df.where(col("period") != HOUR)
        .join(delete_ratio_df, "log_name")
        .withColumns(output_cols)
        .drop("_share")
    )


def _anscombe_residual(count: Column, expected: Column) -> Column:
    return sqrt(count + _ANSCOMBE_SHIFT) - sqrt(expected + _ANSCOMBE_SHIFT)


def _with_anomaly_scores(traffic_df: DataFrame) -> DataFrame:
    """Add the expected change count and robust z-scores for changes and deletes.

    Residuals are computed on square roots to stabilize the variance across quiet and busy hours.
    """
    unpivoted_df = traffic_df.selectExpr(
        "*", "stack(2, 'changes', changes, 'deletes', deletes) AS (measure, load)"
    )
    series_cols = ["log_name", "measure"]
    fitted_df = with_expected_load(unpivoted_df, series_cols).withColumn(
        "gap", _anscombe_residual(col("load"), col("expected"))
    )
    median_abs_residual = percentile(F.abs("gap"), 0.5).over(
        _unbounded_hours_window(*series_cols)
    )
    robust_stddev = greatest(
        _MAD_TO_STDDEV * median_abs_residual, lit(_POISSON_NOISE_STDDEV)
    )
    scored_df = fitted_df.withColumn("score", col("gap") / robust_stddev)
    return scored_df.groupBy(*traffic_df.columns).agg(
        expr(
            "round(max(if(measure = 'changes', expected, NULL)), 3) AS expected_changes"
        ),
        expr("round(max(if(measure = 'changes', score, NULL)), 3) AS change_score"),
        expr("round(max(if(measure = 'deletes', score, NULL)), 3) AS delete_score"),
    )


def _fit_seasonal_baseline(
    hourly_df: DataFrame, observed: Column, series_cols: Sequence[str]
) -> DataFrame:
    """Add ``expected``: the day-of-week mean of ``observed`` times an hour-of-day factor relative to those means."""
    weekday_window = _unbounded_hours_window(*series_cols, "_weekday")
    hour_window = _unbounded_hours_window(*series_cols, "_hour")
    levels_df = hourly_df.withColumn("_seen", observed).withColumn(
        "_level", avg("_seen").over(weekday_window)
    )
    mean_level = avg(when(isnotnull("_seen"), col("_level"))).over(hour_window)
    hour_factor = try_divide(avg("_seen").over(hour_window), mean_level)
    expected = coalesce(
        coalesce("_level", mean_level) * hour_factor, "_level", lit(0.0)
    )
    return levels_df.withColumn("expected", expected).drop("_seen", "_level")


def _unbounded_hours_window(*partition_cols: str) -> WindowSpec:
    """Return an unbounded window over ``partition_cols``, ordered so floating-point sums are exactly reproducible."""
    frame_bounds = Window.unboundedPreceding, Window.unboundedFollowing
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("hour_start")
        .rowsBetween(*frame_bounds)
    )


def _upper_tolerance(load: Column) -> Column:
    """Return the largest value consistent with ``load``, allowing 50% extra plus three Poisson standard deviations."""
    return 1.5 * load + 3 * sqrt(load) + 1


def _aggregate_traffic(
    logs: Mapping[str, DataFrame], commits_df: DataFrame
) -> DataFrame:
    """Count commits, changes and deletes per log and period."""
    changes_df = union_all(
        log_df.select(lit(name).alias("log_name"), *LOG_ORDER)
        for name, log_df in logs.items()
    )
    within_high_water_mark = col("start_lsn") <= lsn_literal(
        high_water_mark(commits_df)
    )
    period = (
        when(isnotnull(CHANGED_AT), HOUR)
        .when(within_high_water_mark, UNDATED)
        .otherwise(BEYOND_MARK)
    )
    timestamped_df = with_commit_time(
        deduplicate_changes(changes_df), commits_df, changes_df
    )
    counts_df = timestamped_df.groupBy(
        "log_name",
        truncate_to_hour(CHANGED_AT).alias("hour_start"),
        period.alias("period"),
    ).agg(
        approx_count_distinct("start_lsn").alias("transactions"),
        F.count("*").alias("changes"),
        count_if(col("operation") == DELETE).alias("deletes"),
    )
    time_spine_df = _build_commit_timeline(commits_df).select(
        explode(lit(list(logs))).alias("log_name"), "*"
    )
    return time_spine_df.join(
        counts_df, ["log_name", "hour_start", "period"], "full"
    ).fillna(0, ["changes", "deletes"])


def _build_commit_timeline(commits_df: DataFrame) -> DataFrame:
    """Return one row per hour or outage from the first commit to the last, with its ``commits`` count."""
    commit_hours_df = commits_df.select(
        truncate_to_hour("tran_end_time").alias("hour_start")
    ).dropna()
    active_hours_df = (
        commit_hours_df.groupBy("hour_start")
        .agg(F.count("*").alias("commits"))
        .withColumn("period", lit(HOUR))
    )
    scan = ScanSpec(["hour_start"], following={"next_start": col("hour_start")})
    with_next_df = scan_ranges(
        materialize(active_hours_df, "hourly-commits"),
        ["period"],
        scan,
        year("hour_start"),
    )
    hours_to_next = floor(
        seconds_between(col("hour_start"), col("next_start")) / _HOUR.seconds
    )
    gaps_df = with_next_df.withColumn("silence", coalesce(hours_to_next - 1, lit(0)))
    is_outage = f"silence >= {_OUTAGE_HOURS}"
    return gaps_df.withColumn(
        "later", expr(f"explode(sequence(0, int(if({is_outage}, 1, silence))))")
    ).selectExpr(
        "timestampadd(HOUR, later, hour_start) AS hour_start",
        f"if(later > 0 AND {is_outage}, '{OUTAGE}', period) AS period",
        f"if(later > 0 AND {is_outage}, silence, 1) AS hours",
        "if(later = 0, commits, 0) AS commits",
    )
