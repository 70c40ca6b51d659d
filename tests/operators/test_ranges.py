import pytest
from pyspark.sql import functions as F

from tests.support.rows import assert_rows_equal
from wakeline.operators.ranges import RangeBoundaries, compute_range_boundaries


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 11])
def test_range_id_counts_boundaries_at_or_below_row(spark, count):
    df = spark.range(-1, 25)
    boundaries = [2 * i for i in range(count)]
    bucketed_df = RangeBoundaries(
        df.schema, [{"id": boundary} for boundary in boundaries]
    ).number(df, "range")
    assert_rows_equal(
        bucketed_df,
        [
            (value, sum(boundary <= value for boundary in boundaries))
            for value in range(-1, 25)
        ],
    )


def test_ranges_are_balanced_and_ordered_for_skewed_data(spark):
    df = spark.range(20_000).selectExpr(
        "if(id < 5000, NULL, id * id * id div 1000000000000) AS coarse",
        "unhex(lpad(hex(id), 20, '0')) AS fine",
    )
    bucketed_df = compute_range_boundaries(df, ranges=10).number(df, "range")
    range_stats = sorted(
        bucketed_df.groupBy("range")
        .agg(F.min("fine"), F.max("fine"), F.count("*"))
        .collect()
    )
    bounds = [bound for _, low, high, _ in range_stats for bound in (low, high)]
    assert bounds == sorted(bounds)
    assert [1000 < row_count < 4000 for *_, row_count in range_stats] == [True] * 10


def test_range_boundaries_are_deterministic(spark):
    assert compute_range_boundaries(
        spark.range(20_000), ranges=10
    ) == compute_range_boundaries(spark.range(20_000), ranges=10)


@pytest.mark.parametrize("count", [0, 199])
def test_small_input_has_no_range_boundaries(spark, count):
    assert (
        compute_range_boundaries(spark.range(count), ranges=10, min_rows=100).points
        == []
    )
