from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import array

from wakeline.functions.times import (
    truncate_to_hour,
    truncate_to_millis,
    millis_between,
    seconds_between,
    time_literal,
)
from wakeline.runtime import create_local_df

# The minimum and maximum datetimes, a pre-epoch time, and times in the DST gap of a zone tested below.
TIMES = [
    datetime.min,
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 3, 9, 2, 30, 1, 179_975),
    datetime(2025, 3, 30, 2, 59, 59, 500),
    datetime.max,
]


@pytest.mark.parametrize(
    "zone", ["UTC", "America/Los_Angeles", "Europe/Berlin", "Asia/Kathmandu"]
)
def test_truncation_is_independent_of_session_time_zone(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    times_df = create_local_df(
        spark, [(time,) for time in [*TIMES, None]], "`a.time` timestamp_ntz"
    )
    expected = [
        (
            time.replace(microsecond=time.microsecond // 1000 * 1000),
            time.replace(minute=0, second=0, microsecond=0),
        )
        for time in TIMES
    ]
    assert times_df.select(
        truncate_to_millis("a.time"), truncate_to_hour("a.time")
    ).collect() == [*expected, (None, None)]


@pytest.mark.parametrize(
    ("micros", "seconds", "millis"),
    [
        (0, 0, 0),
        (999_999, 0, 999),
        (-1, -1, -1),
        (-1_000_000, -1, -1000),
        (7_200_000_000, 7200, 7_200_000),
    ],
)
def test_fractional_durations_are_floored(spark, micros, seconds, millis):
    before_dst_gap = datetime(2025, 3, 9, 1, 30)
    bounds = time_literal(before_dst_gap), time_literal(
        before_dst_gap + timedelta(microseconds=micros)
    )
    assert spark.range(1).select(
        seconds_between(*bounds), millis_between(*bounds)
    ).first() == (seconds, millis)


def test_time_literal_preserves_wall_clock_time(spark):
    assert spark.range(1).select(array(*map(time_literal, [*TIMES, None]))).first()[
        0
    ] == [*TIMES, None]


def test_time_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="time zone"):
        time_literal(datetime(2025, 1, 1, tzinfo=UTC))
