"""Test chunked window scans against a sequential per-key reference implementation."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from tests.support.rows import assert_rows_equal, final_plan
from wakeline.operators.sequence import ScanSpec, scan_all, scan_by_key, scan_ranges
from wakeline.runtime import create_local_df
from wakeline.settings import CHUNK_ROWS

SCHEMA = "key string, place int, mark int, weight int"


def generate_rows(keys):
    """Generate rows with `mark` values so sparse that they must propagate across entire chunks."""
    rng = random.Random(3)
    marks = [position if rng.random() < 0.03 else None for position in range(600)]
    return [
        (rng.choice(keys), position, mark, rng.randint(-2, 5))
        for position, mark in enumerate(marks)
    ]


def make_full_scan(drop_copies=False):
    mark_col = col("mark")
    return ScanSpec(
        ["place"],
        {"before": mark_col},
        {"after": mark_col},
        {"total": col("weight")},
        drop_copies,
    )


def reference_scan(rows):
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        key_rows = list(group)
        for i, row in enumerate(key_rows):
            prev_mark = next(
                (mark for _, _, mark, _ in reversed(key_rows[:i]) if mark is not None),
                None,
            )
            next_mark = next(
                (mark for _, _, mark, _ in key_rows[i + 1 :] if mark is not None), None
            )
            yield *row, prev_mark, next_mark, sum(
                weight for *_, weight in key_rows[: i + 1]
            )


@pytest.mark.usefixtures("at_either_scale")
def test_scan_by_key_matches_reference_for_hot_and_regular_keys(spark):
    rows = generate_rows(["hot"] * 50 + ["warm"] * 20 + [f"key {i}" for i in range(80)])
    with_duplicates_df = create_local_df(
        spark, rows + rows[::7] + [rows[300]] * 300, SCHEMA
    )
    assert_rows_equal(
        scan_by_key(with_duplicates_df, ["key"], make_full_scan(drop_copies=True)),
        reference_scan(rows),
    )


@pytest.mark.usefixtures("at_either_scale")
def test_scan_all_treats_rows_as_single_sequence(spark):
    rows = generate_rows(["only"])
    assert_rows_equal(
        scan_all(create_local_df(spark, rows, SCHEMA), make_full_scan()),
        reference_scan(rows),
    )


def test_scan_ranges_accepts_custom_chunk_expression(spark):
    rows = generate_rows(["a", "b"])
    assert_rows_equal(
        scan_ranges(
            create_local_df(spark, rows, SCHEMA),
            ["key"],
            make_full_scan(),
            expr("place div 9"),
        ),
        reference_scan(rows),
    )


def test_hot_key_is_split_across_partitions(spark, configure):
    configure(CHUNK_ROWS.name, 100)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(40_000).selectExpr("if(id % 2 = 0, -1, id) AS key", "id")
    scanned_df = scan_by_key(df, ["key"], ScanSpec(["id"], running={"number": lit(1)}))
    partition_stats_df = scanned_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("number").alias("last")
    )
    max_partition_rows, max_row_number = partition_stats_df.agg(
        F.max("rows"), F.max("last")
    ).first()
    assert max_row_number == 20_000
    assert max_partition_rows < 10_000


@pytest.mark.parametrize(
    ("place", "reduced_first"), [("id", False), ("if(id % 3 = 0, 0, id)", True)]
)
def test_separate_dedup_pass_runs_only_when_duplicates_cause_skew(
    spark, configure, place, reduced_first
):
    configure(CHUNK_ROWS.name, 100)
    df = spark.range(9000).selectExpr("id % 2 AS key", f"{place} AS place")
    scanned_df = scan_by_key(
        df,
        ["key"],
        ScanSpec(["place"], previous={"before": col("place")}, drop_copies=True),
    )
    assert ("partial_first" in final_plan(scanned_df)) == reduced_first
