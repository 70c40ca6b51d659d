from tests.support.rows import assert_rows_equal, make_log_df
from wakeline.layout import DELETE, INSERT, UPDATE
from wakeline.operators.chains import resolve_move_chains


def make_key_changes(*key_pairs):
    """Yield a delete and an insert for each (old, new) key pair, one transaction per pair."""
    for txn_id, (old_key, new_key) in enumerate(key_pairs):
        yield from [(txn_id, 0, DELETE, old_key, ""), (txn_id, 0, INSERT, new_key, "")]


def compute_move_chains(spark, changes):
    return resolve_move_chains(make_log_df(spark, changes), "id").select(
        "old_id", "new_id", "final_id", "moves"
    )


def test_long_chain_resolves_to_final_key(spark):
    chains_df = compute_move_chains(
        spark, make_key_changes(*((key, key + 1) for key in range(70)))
    )
    assert_rows_equal(chains_df, [(key, key + 1, 70, 70 - key) for key in range(70)])


def test_chain_terminates_when_row_returns_to_earlier_key(spark):
    chains_df = compute_move_chains(
        spark, make_key_changes((1, 2), (2, 1), (1, 2), (3, 1))
    )
    assert_rows_equal(
        chains_df, [(1, 2, 2, 3), (2, 1, 2, 2), (1, 2, 2, 1), (3, 1, 1, 1)]
    )


def test_ignores_same_key_rewrites_and_unrelated_changes(spark):
    unrelated_changes = [
        (5, 0, DELETE, 1, ""),
        (5, 1, INSERT, 2, ""),
        (5, 1, UPDATE, 3, ""),
    ]
    assert_rows_equal(
        compute_move_chains(spark, [*make_key_changes((1, 1)), *unrelated_changes]), []
    )
