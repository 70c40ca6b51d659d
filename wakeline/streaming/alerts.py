"""Monitor a change feed for late-arriving changes, inactivity and stalled destinations."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    isnull,
    lag,
    lit,
)
from pyspark.sql.streaming import DataStreamWriter

from wakeline.functions.lsn import format_lsn, lsn_literal, parse_lsn
from wakeline.functions.times import truncate_to_hour, seconds_between, time_literal
from wakeline.layout import CHANGED_AT
from wakeline.operators.changes import between, with_commit_time
from wakeline.operators.control import filter_active, matches_table
from wakeline.operators.sequence import ScanSpec, scan_ranges
from wakeline.runtime import create_local_df, materialized, union_all
from wakeline.settings import CHUNK_ROWS
from wakeline.streaming.feeds import ARRIVAL, Lookup, get_lsn_range, with_arrival_order
from wakeline.tables.table import ROWS, Table

LATE = "late_changes"
UNDATED = "undated_changes"
SILENT = "feed_silent"
STALLED = "destination_stalled"

_ALERT_KEY = ("alert", "subject", "since")
_ALERT_SCHEMA = "alert string, subject string, since timestamp_ntz, seconds bigint, changes bigint, raised_at timestamp_ntz"


class FeedProgress(NamedTuple):
    """The earliest and latest commit times and the maximum LSN received from the feed."""

    first: datetime
    last: datetime
    lsn: bytes

    @classmethod
    def stored(cls, properties: Mapping[str, Any]) -> FeedProgress | None:
        """Load progress from table properties, or return None before the first batch."""
        if "feed" not in properties:
            return None
        first, last, lsn = properties["feed"]
        return cls(
            datetime.fromisoformat(first), datetime.fromisoformat(last), parse_lsn(lsn)
        )

    def properties(self) -> dict[str, Any]:
        """Serialize the progress as table properties."""
        return {
            "feed": [
                self.first.isoformat(),
                self.last.isoformat(),
                format_lsn(self.lsn),
            ]
        }


@dataclass(frozen=True)
class FeedMonitor:
    """Maintains alerts for one table's change feed, each with a type, subject, start time and duration.

    - ``late_changes``: changes in a given hour arrived after a change more than ``late_after`` newer
    - ``undated_changes``: changes without a commit time arrived when the feed had reached a given hour
    - ``feed_silent``: no change was committed or received for longer than ``silent_after``
    - ``destination_stalled``: a destination lags the feed and has not run for longer than ``stalled_after``

    The first two use file and row arrival order, so their counts are independent of batch boundaries.
    ``clock`` must return the source's time. If it is omitted, the latest commit time received is used as now.
    """

    database: str
    table: str
    commits: Lookup
    control: Lookup
    alerts: Table
    late_after: timedelta = timedelta(hours=1)
    silent_after: timedelta = timedelta(hours=1)
    stalled_after: timedelta = timedelta(hours=12)
    clock: Callable[[], datetime] | None = None

    def watch(self, changes: DataFrame) -> DataStreamWriter:
        """Build the monitoring job. With a clock, a heartbeat triggers batches so that a dead feed is detected."""
        self.alerts.create_if_missing(_ALERT_SCHEMA)
        lsn_stream = with_arrival_order(changes).select("start_lsn", ARRIVAL)
        if self.clock:
            heartbeat = (
                changes.sparkSession.readStream.format("rate")
                .option("numPartitions", 1)
                .load()
            )
            lsn_stream = union_all(
                [lsn_stream, heartbeat.select(lsn_literal(None).alias("start_lsn"))]
            )
        return lsn_stream.writeStream.foreachBatch(self._check)

    def _check(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update alerts for a batch. Skip it if already committed, as a replay would appear late relative to itself."""
        base = self.alerts.current()
        if base.properties.get("batch_id") == batch_id:
            return
        previous = FeedProgress.stored(base.properties)
        with materialized(self._slots(batch_df, previous)) as buckets:
            progress = _update_progress(buckets, previous)
            existing_alerts = base.rows.read()
            with materialized(
                self._news(buckets, previous, progress, existing_alerts)
            ) as new_alerts:
                alert_files = (
                    base.rows
                    if new_alerts.isEmpty()
                    else self.alerts.stage(
                        _aggregate_alerts(existing_alerts.unionByName(new_alerts))
                    )
                )
        if alert_files != base.rows or progress != previous:
            self.alerts.commit(
                base,
                {ROWS: alert_files},
                batch_id=batch_id,
                **(progress.properties() if progress else {}),
            )

    def _news(
        self,
        buckets: DataFrame,
        previous: FeedProgress | None,
        progress: FeedProgress | None,
        existing_alerts: DataFrame,
    ) -> DataFrame:
        """Return the batch's late and undated alerts, plus inactivity and stall alerts not in ``existing_alerts``."""
        now = self.clock() if self.clock else progress and progress.last
        new_alerts = buckets.where("late > 0 OR undated").selectExpr(
            f"if(undated, '{UNDATED}', '{LATE}') AS alert",
            "feed AS subject",
            "hour AS since",
            "seconds",
            "if(undated, changes, late) AS changes",
        )
        if progress:
            liveness_alerts = self._silences(
                buckets.where("NOT undated"), previous, now
            ).union(self._stalls(progress, now))
            new_alerts = union_all(
                [
                    new_alerts,
                    liveness_alerts.join(
                        existing_alerts, list(_ALERT_KEY), "left_anti"
                    ),
                ]
            )
        return new_alerts.withColumn("raised_at", time_literal(now))

    def _slots(self, batch_df: DataFrame, previous: FeedProgress | None) -> DataFrame:
        """Aggregate the batch into commit time buckets so downstream steps stay small regardless of batch size.

        A reportable gap is longer than a bucket, so bucketing cannot hide one.
        """
        changes = batch_df.where("start_lsn IS NOT NULL").withColumn(
            "feed", lit(self.table)
        )
        timestamped_df = with_commit_time(
            changes, between(self.commits(), *get_lsn_range(batch_df))
        )
        chunk = expr(
            f"struct({ARRIVAL}.file, {ARRIVAL}.row div {CHUNK_ROWS.of(batch_df.sparkSession)} AS part)"
        )
        scanned_df = scan_ranges(
            timestamped_df,
            ["feed"],
            ScanSpec([ARRIVAL], greatest={"newest": col(CHANGED_AT)}),
            chunk,
        )
        scanned_df = scanned_df.withColumn(
            "newest", greatest("newest", time_literal(previous and previous.last))
        )

        commit_time = col(CHANGED_AT)
        hour = coalesce(truncate_to_hour(CHANGED_AT), truncate_to_hour("newest"))
        bucket = floor(
            seconds_between(hour, commit_time)
            / max(int(self.silent_after.total_seconds()), 1)
        )
        return scanned_df.groupBy(
            "feed",
            hour.alias("hour"),
            bucket.alias("slot"),
            commit_time.isNull().alias("undated"),
        ).agg(
            F.min(commit_time).alias("first"),
            F.max(commit_time).alias("last"),
            F.max("start_lsn").alias("lsn"),
            count("*").alias("changes"),
            count_if(col("newest") - commit_time > lit(self.late_after)).alias("late"),
            F.max(seconds_between(commit_time, col("newest"))).alias("seconds"),
        )

    def _silences(
        self, buckets: DataFrame, previous: FeedProgress | None, now: datetime
    ) -> DataFrame:
        """Return alerts for long gaps between activity intervals, treating all earlier batches as one interval."""
        known_intervals = [(self.table, now, now)]
        if previous:
            extends_range = (col("first") < time_literal(previous.first)) | (
                col("last") > time_literal(previous.last)
            )
            buckets = buckets.where(extends_range)
            known_intervals.append((self.table, previous.first, previous.last))
        intervals = buckets.select("feed", "first", "last")
        intervals = intervals.union(
            create_local_df(buckets.sparkSession, known_intervals, intervals.schema)
        )
        gaps = intervals.withColumn(
            "quiet_from",
            lag("last").over(Window.partitionBy("feed").orderBy("first", "last")),
        )
        long_gaps = gaps.where(
            col("first") - col("quiet_from") > lit(self.silent_after)
        )
        return _build_alerts(long_gaps, SILENT, "feed", col("quiet_from"), col("first"))

    def _stalls(self, progress: FeedProgress, now: datetime) -> DataFrame:
        consumers = (
            filter_active(self.control())
            .where(matches_table(self.database, self.table))
            .where("destination IS NOT NULL")
        )
        destinations = consumers.groupBy("destination").agg(
            expr("min(last_lsn_synced) AS position"),
            expr("max(greatest(last_sync_start, last_sync_end)) AS last_run"),
        )
        is_lagging = isnull("position") | (col("position") < lsn_literal(progress.lsn))
        stalled_df = destinations.where(
            is_lagging & (col("last_run") < time_literal(now - self.stalled_after))
        )
        return _build_alerts(
            stalled_df, STALLED, "destination", col("last_run"), time_literal(now)
        )


def _update_progress(
    buckets: DataFrame, previous: FeedProgress | None
) -> FeedProgress | None:
    first, last, lsn = (
        buckets.where("NOT undated")
        .agg(F.min("first"), F.max("last"), F.max("lsn"))
        .first()
    )
    if lsn is None:
        return previous
    if previous is None:
        return FeedProgress(first, last, lsn)
    return FeedProgress(
        min(first, previous.first), max(last, previous.last), max(lsn, previous.lsn)
    )


def _build_alerts(
    df: DataFrame,
    alert_type: str,
    subject_column: str,
    start_time: Column,
    end_time: Column,
) -> DataFrame:
    return df.select(
        lit(alert_type).alias("alert"),
        col(subject_column).alias("subject"),
        start_time.alias("since"),
        seconds_between(start_time, end_time).alias("seconds"),
    )


def _aggregate_alerts(alerts: DataFrame) -> DataFrame:
    """Aggregate to one row per alert key, since several buckets and batches can contribute to an alert."""
    return alerts.groupBy(*_ALERT_KEY).agg(
        F.max("seconds").alias("seconds"),
        F.sum("changes").alias("changes"),
        F.min("raised_at").alias("raised_at"),
    )
