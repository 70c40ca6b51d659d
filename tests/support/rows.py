"""Test helpers for building LSNs, timestamps and DataFrames, and for comparing results."""

from collections import Counter
from datetime import datetime, timedelta

from wakeline.runtime import create_local_df

ROW_SCHEMA = "id bigint, name string"
LOG = f"start_lsn binary, seqval binary, operation int, {ROW_SCHEMA}"
LANDING_SCHEMA = f"cdc_operation bigint, {ROW_SCHEMA}, change_datetime timestamp_ntz, normalized_time timestamp_ntz"
COMMITS_SCHEMA = "start_lsn binary, tran_end_time timestamp_ntz"

MONDAY = datetime(2025, 3, 3)


def lsn(number):
    """Encode an integer as a 10-byte log sequence number (LSN)."""
    return number.to_bytes(10)


def hour(number):
    """Return the timestamp ``number`` hours after ``MONDAY``."""
    return MONDAY + timedelta(hours=number)


def make_log_df(spark, changes):
    """Build a change log DataFrame from (transaction number, sequence number, operation, id, name) tuples."""
    return create_local_df(
        spark, [(lsn(txn), lsn(seq), *rest) for txn, seq, *rest in changes], LOG
    )


def make_commits_df(spark, commit_times):
    """Build a DataFrame of commit records from a mapping of transaction numbers to commit times."""
    return create_local_df(
        spark,
        [(lsn(txn), commit_time) for txn, commit_time in commit_times.items()],
        COMMITS_SCHEMA,
    )


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset, ignoring order but counting duplicates."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def assert_rows_equal(actual, expected):
    assert to_multiset(actual) == to_multiset(expected)


def final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
