from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.rows import assert_rows_equal
from wakeline.runtime import (
    CHECKPOINT_DIR,
    parallel_map,
    iter_row_batches,
    materialize,
    materialized,
    get_checkpoint_dir,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])
    assert all(
        spark.conf.get(CHECKPOINT_DIR) in path for path in materialized_df.inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_materialized_cleans_up_only_its_own_files(spark):
    materialize(spark.range(1), "kept")
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(ZeroDivisionError), materialized(
        spark.range(3)
    ) as materialized_df:
        materialized_df.count() / 0
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_parallel_map_preserves_order_and_propagates_exceptions(spark):
    assert parallel_map(
        spark, lambda num_rows: spark.range(num_rows).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda divisor: 1 / divisor, [1, 0])


def test_iter_row_batches_yields_all_rows_in_bounded_batches(spark):
    batches = [
        [row.id for row in batch] for batch in iter_row_batches(spark.range(5), size=2)
    ]
    assert batches == [[0, 1], [2, 3], [4]]
