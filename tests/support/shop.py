"""A fake source table with change data capture, for end-to-end tests."""

from tests.support.rows import ROW_SCHEMA, make_commits_df, hour, make_log_df, lsn
from wakeline import FrameSource, Replication, TableSpec
from wakeline.layout import DELETE, INSERT, UPDATE
from wakeline.runtime import create_local_df

DESTINATION = "dw.main.items"
ITEMS = Replication("shop", "items", DESTINATION)


class ShopTable:
    """An in-memory table with ``id`` and ``name`` columns. Transaction ``n`` commits in hour ``n`` by default."""

    def __init__(self, spark, rows, name="items", commit_times=None):
        self.rows, self.log = dict(rows), []
        self.commit_times = {1: hour(1)} if commit_times is None else commit_times
        self._spark, self._name = spark, name

    @property
    def position(self):
        return lsn(max(self.commit_times))

    def commit(self, put=(), delete=(), at=None):
        """Delete the ids in ``delete`` and upsert the rows in ``put`` in one transaction."""
        txn = max(self.commit_times) + 1
        self.commit_times[txn] = at or hour(txn)
        changes = [(DELETE, key, self.rows.pop(key)) for key in delete]
        changes += [
            (UPDATE if key in self.rows else INSERT, key, name)
            for key, name in dict(put).items()
        ]
        self.rows.update(put)
        self.log += [(txn, seq, *change) for seq, change in enumerate(changes)]

    def source(self, keys=("id",)):
        """Return a snapshot of the table, its change log and the commit records as a ``FrameSource``."""
        snapshot_df = create_local_df(self._spark, self.rows.items(), ROW_SCHEMA)
        spec = TableSpec.from_schema("shop", self._name, snapshot_df.schema, keys)
        return FrameSource(
            spec,
            snapshot_df,
            make_log_df(self._spark, self.log),
            make_commits_df(self._spark, self.commit_times),
        )
