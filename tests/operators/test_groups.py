import random
from datetime import timedelta

import pytest

from tests.support.components import brute_force_components
from tests.support.rows import assert_rows_equal, make_commits_df, hour, lsn
from wakeline.operators.groups import compute_transaction_groups
from wakeline.runtime import create_local_df

pytestmark = pytest.mark.usefixtures("at_either_scale")


def test_groups_transactions_by_shared_composite_key_within_each_hour(spark):
    rng = random.Random(5)
    commit_hours = {
        txn_id: hour(rng.choice([0, 0, 0, 1, 1, 2, 3, 4, 5, 6]))
        for txn_id in range(120)
    }
    changes = [
        (rng.randrange(125), rng.randrange(9), rng.choice("abcdefg"))
        for _ in range(220)
    ]
    log_df = create_local_df(
        spark,
        [(lsn(txn_id), *key) for txn_id, *key in changes],
        "start_lsn binary, id int, line string",
    )
    commits_df = make_commits_df(
        spark,
        {
            txn_id: start + timedelta(seconds=29 * txn_id)
            for txn_id, start in commit_hours.items()
        },
    )
    edges = [
        (lsn(txn_id), commit_hours[txn_id], tuple(key))
        for txn_id, *key in changes
        if txn_id in commit_hours
    ]
    assert_rows_equal(
        compute_transaction_groups(log_df, commits_df, ["id", "line"]),
        brute_force_components(edges),
    )


def test_long_chain_in_random_order_forms_single_group(spark):
    chain = random.Random(6).sample(range(1, 201), 200)
    edges = [(lsn(txn_id), key) for i, txn_id in enumerate(chain) for key in (i, i + 1)]
    log_df = create_local_df(spark, edges, "start_lsn binary, id int")
    commits_df = make_commits_df(spark, dict.fromkeys(chain, hour(0)))
    assert_rows_equal(
        compute_transaction_groups(log_df, commits_df, ["id"]),
        [(lsn(txn_id), hour(0), lsn(1), 200) for txn_id in chain],
    )
