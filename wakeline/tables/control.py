"""The control table, which tracks each replication's checkpoint LSN and lock state."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timedelta
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, when

from wakeline.functions.lsn import lsn_literal
from wakeline.layout import CONTROL_SCHEMA, REPLICATION_KEY
from wakeline.operators import control
from wakeline.runtime import create_local_df
from wakeline.tables.table import ROWS, Table, TableVersion, retry_on_conflict

EXPIRED = "position_expired"

# The oldest retained LSN for each database.
LogStarts = Mapping[str, bytes | None]

_SEPARATOR = "\0"
_NAMES_SCHEMA = "database_name string, table_name string, destination string"


class Replication(NamedTuple):
    """A source table and the destination (``project.dataset.table``) it is replicated to."""

    database: str
    table: str
    destination: str


class Claim(NamedTuple):
    """The result of claiming a replication: a full load, an incremental load from an LSN, or a rejection reason."""

    mode: str
    from_lsn: bytes | None = None
    refusal: str | None = None


def build_replication_filter(replications: Iterable[Replication]) -> Column:
    """Return a predicate matching the control rows of the given replications."""
    composite_key = concat_ws(_SEPARATOR, *REPLICATION_KEY)
    return composite_key.isin(
        [_SEPARATOR.join(replication) for replication in replications]
    )


class ControlStore(Protocol):
    """The control table operations that regular runs need, independent of the storage backend."""

    def read(self) -> DataFrame:
        """Return all control rows."""

    def claim(
        self,
        requests: Mapping[Replication, Mapping[str, str]],
        now: datetime,
        log_starts: LogStarts | None = None,
    ) -> dict[Replication, Claim]:
        """Lock the requested replications that can run, and reject the rest."""

    def complete(self, end_lsns: Mapping[Replication, bytes], now: datetime) -> None:
        """Unlock replications and checkpoint the LSN each one reached."""


def restrict_claim(
    claim: Claim, disallowed_modes: Mapping[str, str], log_start: bytes | None
) -> Claim:
    """Return ``claim``, or a rejection if its mode is disallowed or its LSN precedes the start of the log."""
    is_expired = None not in (claim.from_lsn, log_start) and claim.from_lsn < log_start
    rejection_reason = (
        claim.refusal
        or disallowed_modes.get(claim.mode)
        or (EXPIRED if is_expired else None)
    )
    return (
        Claim(control.REJECT, refusal=rejection_reason) if rejection_reason else claim
    )


class ControlTable(Table):
    """A control table with optimistic concurrency: each update commits against the version it read, or is retried.

    This prevents two jobs from claiming the same replication.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, CONTROL_SCHEMA)

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to the rows and commit. Return the result, including any flag columns it added."""
        return retry_on_conflict(lambda: self._update(self.current(), transform))

    def claim(
        self,
        requests: Mapping[Replication, Mapping[str, str]],
        now: datetime,
        log_starts: LogStarts | None = None,
    ) -> dict[Replication, Claim]:
        """Lock the requested replications that can run, and reject the rest without locking them.

        ``requests`` maps each replication to the modes the caller disallows, each with a rejection reason.
        """

        def try_claim() -> dict[Replication, Claim]:
            base = self.current()
            claims = dict.fromkeys(
                requests, Claim(control.REJECT, refusal="not_registered")
            )
            to_lock = []
            for plan in control.plan_runs(
                base.rows.read().where(build_replication_filter(requests))
            ).collect():
                replication = Replication(*(plan[name] for name in REPLICATION_KEY))
                planned_claim = Claim(plan.mode, plan.from_lsn, plan.refusal)
                log_start = (log_starts or {}).get(replication.database)
                claims[replication] = restrict_claim(
                    planned_claim, requests[replication], log_start
                )
                if plan.unlocked_rows and not claims[replication].refusal:
                    to_lock.append(replication)
            if to_lock:
                self._update(
                    base,
                    lambda df: control.acquire_locks(
                        df, now, build_replication_filter(to_lock)
                    ),
                )
            return claims

        return retry_on_conflict(try_claim)

    def complete(self, end_lsns: Mapping[Replication, bytes], now: datetime) -> None:
        """Atomically unlock replications and checkpoint the LSN each one reached."""
        if end_lsns:
            scopes_by_lsn = {
                lsn: build_replication_filter(
                    key for key in end_lsns if end_lsns[key] == lsn
                )
                for lsn in set(end_lsns.values())
            }
            self.release(scopes_by_lsn, now)

    def position(self, scope: Column) -> bytes | None:
        """Return the LSN from which the replications in ``scope`` must resume to avoid missing changes."""
        return control.get_min_lsn(self.read(), scope)

    def shares_destination(self, replication: Replication) -> bool:
        """Return whether another active replication writes to the same destination."""
        writers_df = control.filter_active(self.read()).where(
            control.matches_destination(replication.destination)
        )
        return not writers_df.where(~build_replication_filter([replication])).isEmpty()

    def take_over(self, scope: Column, now: datetime) -> bytes | None:
        """Lock the active rows in ``scope``, overriding existing locks, and return the LSN to resume from.

        If there is no such LSN, the rows are left unchanged.
        """

        def try_take_over() -> bytes | None:
            base = self.current()
            min_lsn = control.get_min_lsn(base.rows.read(), scope)
            if min_lsn is not None:
                self._update(
                    base,
                    lambda df: control.acquire_locks(df, now, scope, take_over=True),
                )
            return min_lsn

        return retry_on_conflict(try_take_over)

    def advance(self, scope: Column, lsn: bytes, now: datetime) -> None:
        """Checkpoint ``lsn`` in the locked rows of ``scope`` and renew their locks for the next run."""
        self.update(lambda df: control.advance(df, lsn_literal(lsn), now, scope))

    def release(
        self, scopes_by_lsn: Mapping[bytes, Column], now: datetime
    ) -> DataFrame:
        """Unlock the rows matching each predicate and checkpoint the corresponding LSN."""
        end_lsn = coalesce(
            *(when(scope, lsn_literal(lsn)) for lsn, scope in scopes_by_lsn.items())
        )
        return self.update(
            lambda df: control.release(df, end_lsn, now, end_lsn.isNotNull())
        )

    def request_full_load(self, replication: Replication) -> None:
        """Force a full load on the next run, e.g. after a schema change or when the log has expired."""
        self._require_rows(replication)
        self.update(
            lambda df: control.reset_lsn(df, build_replication_filter([replication]))
        )

    def switch(self, replication: Replication, on: bool) -> None:
        """Pause a replication, or resume it from its checkpoint."""
        if self._require_rows(replication) > 1 and on:
            raise ValueError(
                f"{replication.destination} has several control rows, and only one may be active"
            )
        self.update(
            lambda df: control.switch(df, build_replication_filter([replication]), on)
        )

    def reset_stale_locks(self, now: datetime, timeout: timedelta) -> DataFrame:
        """Release locks held for longer than ``timeout`` and return the affected rows."""
        return (
            self.update(lambda df: control.reset_stale_locks(df, now, timeout))
            .where("stale")
            .drop("stale")
        )

    def register(
        self, tables_df: DataFrame, database: str, project: str, dataset: str
    ) -> DataFrame:
        """Insert a control row for each unregistered captured table and return the new rows."""
        return self._insert(
            lambda df: control.build_missing_control_rows(
                tables_df, df, database, project, dataset
            )
        )

    def add(self, replication: Replication) -> None:
        """Register a replication for its initial load, unless it is already registered."""
        self.import_rows(
            control.build_initial_control_rows(
                create_local_df(self.spark, [replication], _NAMES_SCHEMA)
            )
        )

    def import_rows(self, source_df: DataFrame) -> DataFrame:
        """Import rows from another control table, skipping registered replications, and return the new rows."""
        return self._insert(
            lambda df: control.find_unregistered_replications(
                control.conform_to_control_schema(source_df), df
            )
        )

    def _require_rows(self, replication: Replication) -> int:
        """Return the replication's row count. Raise if it is zero, so a mistyped name is not a silent no-op."""
        count = self.read().where(build_replication_filter([replication])).count()
        if not count:
            raise LookupError(f"{replication} is not in the control table")
        return count

    def _insert(self, find_missing_rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
        def try_insert() -> DataFrame:
            base = self.current()
            staged_files = self.stage(find_missing_rows(base.rows.read()))
            self.commit(base, {ROWS: base.rows + staged_files})
            return staged_files.read()

        return retry_on_conflict(try_insert)

    def _update(
        self, base: TableVersion, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        staged_files = self.stage(transform(base.rows.read()))
        self.commit(base, {ROWS: base.rows.only(staged_files.paths)})
        return staged_files.read()
