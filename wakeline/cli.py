"""Keep warehouse tables in step with a database's change log."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.functions.lsn import MIN_LSN, format_lsn, with_hex_lsns
from wakeline.functions.times import utc_now
from wakeline.layout import DEFAULT_SCHEMA
from wakeline.operators.health import replication_lag
from wakeline.operators.merge import MergeRule
from wakeline.plans.catch_up import catch_up_daily, catch_up_in_batches
from wakeline.plans.fleet import FAILED, sync_fleet
from wakeline.plans.reload import reload_expired
from wakeline.plans.repair import repair_replica
from wakeline.plans.sync import Replicator, RunRefused
from wakeline.plans.upkeep import cluster_by_key, compact_landing
from wakeline.queries.index import all_queries
from wakeline.runtime import build_session
from wakeline.sources.database import Database
from wakeline.sources.extracts import Extracts
from wakeline.sources.jdbc import Jdbc
from wakeline.sources.records import write_records
from wakeline.sources.source import Source, SourceDatabase
from wakeline.spec import UnsupportedTable
from wakeline.streaming.feeds import read_change_files
from wakeline.streaming.replica import apply_changes
from wakeline.tables.control import Replication
from wakeline.tables.database_control import DatabaseControl
from wakeline.tables.warehouse import Warehouse, destination_name

# The password is not an argument, since arguments show in process lists and job logs.
PASSWORD_ENV_VAR = "WAKELINE_PASSWORD"

# The exit status for a run that was not allowed, which a scheduler may treat differently from a failure.
EXIT_REFUSED = 3

_MAX_DISPLAY_ROWS = 50

_log = logging.getLogger(__name__)


@dataclass
class Commands:
    """One public method per command, whose docstring is its help text."""

    spark: SparkSession
    options: argparse.Namespace

    def register(self) -> None:
        """Add a control row for one table, so that its next run is a full load."""
        self._warehouse.control().add(self._replication)

    def reload(self) -> None:
        """Forget a destination's position, so that its next run is a full load."""
        self._warehouse.control().request_full_load(self._replication)

    def switch(self) -> None:
        """Switch a replication off, or on again at the position where it stopped."""
        self._warehouse.control().switch(
            self._replication, on=self.options.state == "on"
        )

    def register_all(self) -> DataFrame:
        """Add a control row for every captured table that has none."""
        tables = self._database.catalog().tables
        options = self.options
        return self._warehouse.control().register(
            tables, options.database, options.project, options.dataset
        )

    def import_control(self) -> DataFrame:
        """Take over the replications and positions of a control table in the source database."""
        rows = self._database.rows(self.options.control_table, self.options.schema)
        return with_hex_lsns(
            self._warehouse.control().import_rows(rows), "last_lsn_synced"
        )

    def sync(self) -> None:
        """Bring one destination up to date, with a full load or an incremental run."""
        options = self.options
        report = self._replicator.sync_table(
            self._source, options.project, options.dataset, options.destination_table
        )
        print(
            f"{self._destination}: {report.mode}, {report.rows_read} rows, at {format_lsn(report.synced_lsn)}"
        )

    def resume(self) -> None:
        """Take over the lock of a run that has stopped, and finish that run."""
        self._replicator.resume(self._source, self._destination)

    def catch_up(self) -> None:
        """Work off a long backlog with one run per day, or with --batches runs of equal size."""
        job = self._replicator, self._source, self._destination
        runs = (
            catch_up_in_batches(*job, self.options.batches)
            if self.options.batches
            else catch_up_daily(*job)
        )
        print(f"{self._destination}: {len(runs)} runs")

    def follow(self) -> None:
        """Apply the change files that arrive in a folder to a loaded replica: all so far, or --every few seconds."""
        source, options = self._source, self.options
        changes = read_change_files(
            self.spark, options.folder, source.changes(MIN_LSN, MIN_LSN).schema
        )
        job = apply_changes(
            changes, self._warehouse.replica(self._destination), source.spec
        )
        trigger = (
            {"processingTime": f"{options.every} seconds"}
            if options.every
            else {"availableNow": True}
        )
        checkpoint = self._warehouse.path("checkpoints", self._destination)
        job.option("checkpointLocation", checkpoint).trigger(
            **trigger
        ).start().awaitTermination()

    def reload_expired(self) -> None:
        """Load afresh every destination of a table whose position the log no longer reaches back to."""
        for report in reload_expired(
            self._replicator, self._source, self._source.log_start()
        ):
            print(
                f"{report.destination}: {report.action}, at {format_lsn(report.synced_lsn)}"
            )

    def publish(self) -> None:
        """Give a replica and its landing table names in Spark's catalog, which every later run keeps current."""
        print(*self._warehouse.publish(self._destination), sep="\n")

    def fleet(self) -> None:
        """Run every active replication of the database."""
        outcomes = with_hex_lsns(
            sync_fleet(self._replicator, self._database), "synced_lsn"
        )
        _write_or_show(outcomes, self.options.output)
        if failures := outcomes.where(col("status") == FAILED).count():
            raise RuntimeError(f"{failures} replications failed")

    def status(self) -> DataFrame:
        """Show how far each replication of the database is behind its log."""
        rows = (
            self._warehouse.control()
            .read()
            .where(col("database_name") == self.options.database)
        )
        return with_hex_lsns(
            replication_lag(rows, self._database.commits()), "stored_lsn"
        )

    def unlock(self) -> DataFrame:
        """Free the replications that have been locked for more than --hours."""
        freed = self._warehouse.control().reset_stale_locks(
            utc_now(), timedelta(hours=self.options.hours)
        )
        return with_hex_lsns(freed, "last_lsn_synced")

    def repair(self) -> None:
        """Compare a replica with its source, and change the keys that differ."""
        landing = self._warehouse.landing(
            self._destination, self._source.spec.landing_schema
        )
        repair_replica(
            self._source, self._warehouse.replica(self._destination), landing, utc_now()
        )

    def compact(self) -> None:
        """Shrink a destination's landing table, and rewrite its replica in order of its key."""
        spec = self._source.spec
        spec.require_mergeable()
        compact_landing(
            self._warehouse.landing(self._destination, spec.landing_schema), spec.keys
        )
        cluster_by_key(self._warehouse.replica(self._destination), spec.keys)

    def export(self) -> None:
        """Write a replica to a new folder as JSON lines, for a warehouse's load job."""
        write_records(
            self._warehouse.replica(self._destination).read(), self.options.folder
        )

    def query(self) -> DataFrame:
        """Run one of the ready-made queries on a folder of extracts."""
        return all_queries()[self.options.name](self.spark, self.options.folder)

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @cached_property
    def _replicator(self) -> Replicator:
        options = self.options
        control = self._warehouse.control()
        if getattr(options, "write_back", None):
            if not options.url:
                raise RunRefused("--write-back needs a live database")
            control = DatabaseControl(
                self._database.jdbc, options.write_back, options.schema
            )
        return Replicator(
            self._warehouse,
            control,
            MergeRule(options.rule),
            follow_columns=options.follow_columns,
        )

    @cached_property
    def _database(self) -> SourceDatabase:
        options = self.options
        if options.extracts:
            return Extracts(
                self.spark, options.database, options.extracts, dict(options.log)
            )
        login = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
        given = {name: value for name, value in login.items() if value}
        return Database(
            options.database, Jdbc(self.spark, options.url, given, options.connections)
        )

    @cached_property
    def _source(self) -> Source:
        return self._database.table(self.options.table, self.options.schema)

    @property
    def _destination(self) -> str:
        options = self.options
        return destination_name(
            options.project, options.dataset, options.table, options.destination_table
        )

    @property
    def _replication(self) -> Replication:
        return Replication(self.options.database, self.options.table, self._destination)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = options.command(Commands(spark or build_session(), options))
    except (RunRefused, UnsupportedTable) as refusal:
        _log.error("refused: %s", refusal)
        return EXIT_REFUSED
    if result is not None:
        _write_or_show(result, options.output)
    return 0


def _write_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wakeline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        own.set_defaults(command=command)
        for add_options in option_groups:
            add_options(own)
        return own

    one_replica = _warehouse_option, _source_options, _destination_options
    one_run = *one_replica, _merge_options
    one_control_row = _warehouse_option, _database_option, _destination_options
    add(Commands.register, *one_control_row)
    add(Commands.reload, *one_control_row)
    add(Commands.switch, *one_control_row).add_argument("state", choices=["on", "off"])
    add(
        Commands.register_all,
        _warehouse_option,
        _source_options,
        _dataset_options,
        _output_option,
    )
    import_control = add(
        Commands.import_control, _warehouse_option, _source_options, _output_option
    )
    import_control.add_argument("control_table", help="its name in the source database")
    sync = add(Commands.sync, *one_run)
    sync.add_argument(
        "--write-back",
        metavar="TABLE",
        help="keep lock and position in this table of the source",
    )
    reload = add(
        Commands.reload_expired, _warehouse_option, _source_options, _merge_options
    )
    reload.add_argument("--table", required=True, help="the source table")
    add(Commands.publish, _warehouse_option, _destination_options)
    add(Commands.resume, *one_run)
    add(Commands.catch_up, *one_run).add_argument("--batches", type=int)
    follow = add(Commands.follow, *one_replica)
    follow.add_argument("folder")
    follow.add_argument("--every", type=int, metavar="SECONDS")
    add(
        Commands.fleet,
        _warehouse_option,
        _source_options,
        _merge_options,
        _output_option,
    )
    add(Commands.status, _warehouse_option, _source_options, _output_option)
    add(Commands.unlock, _warehouse_option, _output_option).add_argument(
        "--hours", type=float, required=True
    )
    add(Commands.repair, *one_replica)
    add(Commands.compact, *one_replica)
    add(Commands.export, _warehouse_option, _destination_options).add_argument("folder")
    query = add(Commands.query, _output_option)
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("folder")
    return parser


def _warehouse_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse",
        required=True,
        help="the folder of the replicas and the control table",
    )


def _database_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--database",
        required=True,
        help="the source database's name in the control table",
    )


def _source_options(parser: argparse.ArgumentParser) -> None:
    _database_option(parser)
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument("--url", help="the JDBC address of a live database")
    place.add_argument("--extracts", help="a folder of Parquet extracts")
    parser.add_argument(
        "--schema",
        default=DEFAULT_SCHEMA,
        help="the source table's schema (default: %(default)s)",
    )
    parser.add_argument(
        "--user",
        help=f"the login for --url; its password is read from ${PASSWORD_ENV_VAR}",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=16,
        help="per table, for --url (default: %(default)s)",
    )
    parser.add_argument(
        "--log",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "LOG"),
        help="a table's log, for --extracts",
    )


def _dataset_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--project", required=True, help="the first part of a destination's name"
    )
    parser.add_argument(
        "--dataset", required=True, help="the second part of a destination's name"
    )


def _destination_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--table", required=True, help="the source table")
    _dataset_options(parser)
    parser.add_argument(
        "--destination-table",
        help="the third part of the name (default: the source table's name)",
    )


def _merge_options(parser: argparse.ArgumentParser) -> None:
    rules = [rule.value for rule in MergeRule]
    parser.add_argument(
        "--rule",
        choices=rules,
        default=MergeRule.REPLACE.value,
        help="default: %(default)s",
    )
    parser.add_argument(
        "--follow-columns",
        action="store_true",
        help="go on when the source gains or loses columns",
    )


def _output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help=f"a new folder for the result as Parquet (default: show {_MAX_DISPLAY_ROWS} rows)",
    )
