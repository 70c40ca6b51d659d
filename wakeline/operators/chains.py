"""Resolve chains of primary key changes to each row's final key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wakeline.functions.names import quote
from wakeline.layout import DELETE, INSERT
from wakeline.operators.joins import salted_join
from wakeline.operators.sequence import ScanSpec, scan_by_key
from wakeline.runtime import materialize


def find_key_moves(log: DataFrame, key: str) -> DataFrame:
    """Find primary key changes (moves), which appear as a delete and an insert at the same log position."""
    deletes_and_inserts = log.where(col("operation").isin(DELETE, INSERT))
    pairs = deletes_and_inserts.groupBy("start_lsn", "seqval").agg(
        expr(f"max({quote(key)}) FILTER (WHERE operation = {DELETE}) AS old_id"),
        expr(f"max({quote(key)}) FILTER (WHERE operation = {INSERT}) AS new_id"),
    )
    return pairs.where("old_id != new_id")


def resolve_move_chains(log: DataFrame, key: str) -> DataFrame:
    """Return each key move with its row's ``final_id`` and the number of ``moves`` needed to reach it.

    A move's successor is the next move away from its new key. Chains are resolved by pointer jumping,
    which doubles the distance covered in each iteration, so a chain of a million moves takes twenty
    iterations. The loop always terminates because a successor is always a later move.
    """
    chains = materialize(
        _with_successor(materialize(find_key_moves(log, key), "moves")), "chains"
    )
    resolved = chains.where("successor IS NULL")
    unresolved = chains.where("successor IS NOT NULL")
    while not unresolved.isEmpty():
        chains = materialize(
            _jump_pointers(unresolved, resolved.union(unresolved)), "chains"
        )
        resolved = resolved.union(chains.where("successor IS NULL"))
        unresolved = chains.where("successor IS NOT NULL")
    return resolved.select("move.*", "old_id", "new_id", "final_id", "moves")


def _with_successor(moves: DataFrame) -> DataFrame:
    """Sort each key's incoming and outgoing moves together, and link each incoming move to the next outgoing one."""
    key_events = moves.selectExpr(
        "struct(start_lsn, seqval) AS move",
        "old_id",
        "new_id",
        "inline(array(struct(old_id AS visited, true AS leaves), struct(new_id AS visited, false AS leaves)))",
    )
    scan = ScanSpec(["move"], following={"successor": expr("if(leaves, move, NULL)")})
    incoming_moves = scan_by_key(key_events, ["visited"], scan).where("NOT leaves")
    return incoming_moves.selectExpr(
        "move", "old_id", "new_id", "new_id AS final_id", "1L AS moves", "successor"
    )


def _jump_pointers(unresolved: DataFrame, chains: DataFrame) -> DataFrame:
    successors = chains.selectExpr(
        "move AS successor", "struct(final_id, moves, successor) AS onward"
    )
    return salted_join(unresolved, successors, ["successor"], "inner").selectExpr(
        "move",
        "old_id",
        "new_id",
        "onward.final_id",
        "moves + onward.moves AS moves",
        "onward.successor",
    )
