"""End-to-end tests of the CLI commands against a folder of extracts."""

import pytest

from tests.support.duck import assert_matches_sql
from tests.support.rows import assert_rows_equal, hour, lsn
from wakeline.cli import EXIT_REFUSED, main
from wakeline.layout import CONTROL_SCHEMA
from wakeline.queries import log, runs, sql, streams
from wakeline.runtime import create_local_df

SOURCE_ROWS_ARGS = ["--table", "source_rows", "--project", "dw", "--dataset"]


@pytest.fixture
def extracts(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture
def source(extracts):
    log_args = [
        "--log",
        "source_rows",
        "change_log",
        "--log",
        "wide_rows",
        "wide_changes",
    ]
    return ["--database", "works", "--extracts", str(extracts), *log_args]


@pytest.fixture
def run(spark, warehouse):
    return lambda command, *options: main(
        [command, "--warehouse", warehouse.root, *map(str, options)], spark
    )


def test_register_sync_compact_and_export_table(
    spark, run, source, extracts, warehouse, tmp_path, capsys
):
    destination_args = [
        "--table",
        "wide_rows",
        "--project",
        "dw",
        "--dataset",
        "raw",
        "--destination-table",
        "lines",
    ]
    assert run("sync", *source, *destination_args) == EXIT_REFUSED
    assert run("register", "--database", "works", *destination_args) == 0
    assert run("sync", *source, *destination_args) == 0
    replica = warehouse.replica("dw.raw.lines")
    assert_matches_sql(replica.read(), runs.WIDE_FULL_REFRESH_SQL, extracts)

    assert run("sync", *source, *destination_args, "--rule", "guarded") == 0
    assert [line.split(",")[0] for line in capsys.readouterr().out.splitlines()] == [
        "dw.raw.lines: FULL",
        "dw.raw.lines: INCREMENTAL",
    ]
    expected_df = replica.read()
    assert run("compact", *source, *destination_args) == 0
    assert run("export", *destination_args, tmp_path / "records") == 0
    assert_rows_equal(
        spark.read.schema(expected_df.schema).json(str(tmp_path / "records")),
        expected_df,
    )


def test_import_control_table_then_resume_and_catch_up(spark, run, source, tmp_path):
    assert run("import-control", *source, "sync_control") == 0
    assert run("sync", *source, *SOURCE_ROWS_ARGS, "busy") == EXIT_REFUSED
    assert run("resume", *source, *SOURCE_ROWS_ARGS, "busy") == 0
    assert run("catch-up", *source, *SOURCE_ROWS_ARGS, "audit", "--batches", 2) == 0
    assert run("status", *source, "--output", tmp_path / "status") == 0
    current_df = spark.read.parquet(str(tmp_path / "status")).where(
        "table_name = 'source_rows' AND status = 'current'"
    )
    assert_rows_equal(
        current_df.select("destination"),
        [("dw.busy.source_rows",), ("dw.audit.source_rows",)],
    )


def test_pause_and_fully_reload_replication(run, source, capsys):
    replication_args = ["--database", "works", *SOURCE_ROWS_ARGS, "main"]
    assert run("register", *replication_args) == 0
    assert run("sync", *source, *SOURCE_ROWS_ARGS, "main") == 0
    assert run("switch", "off", *replication_args) == 0
    assert run("sync", *source, *SOURCE_ROWS_ARGS, "main") == EXIT_REFUSED
    assert run("switch", "on", *replication_args) == 0
    assert run("reload", *replication_args) == 0
    assert run("sync", *source, *SOURCE_ROWS_ARGS, "main") == 0
    assert capsys.readouterr().out.count("FULL") == 2


def test_stream_change_files_into_replica_then_repair(
    spark, run, source, extracts, warehouse, tmp_path
):
    replica = warehouse.replica("dw.main.source_rows")
    replica.overwrite(spark.read.parquet(str(extracts / "replica_rows.parquet")))
    spark.read.parquet(str(extracts / "change_log.parquet")).write.parquet(
        str(tmp_path / "arriving")
    )
    assert run("follow", tmp_path / "arriving", *source, *SOURCE_ROWS_ARGS, "main") == 0
    assert_matches_sql(replica.read(), streams.STREAM_APPLY_SQL, extracts)
    assert run("repair", *source, *SOURCE_ROWS_ARGS, "main") == 0
    assert_matches_sql(replica.read(), f"FROM {sql.SOURCE}", extracts)


def test_reload_and_publish_expired_replica(spark, run, source, extracts, warehouse):
    expired_row = (
        "works",
        "source_rows",
        lsn(1),
        "dw.old.source_rows",
        1,
        hour(1),
        hour(2),
    )
    warehouse.control().import_rows(
        create_local_df(spark, [expired_row], CONTROL_SCHEMA)
    )
    assert run("sync", *source, *SOURCE_ROWS_ARGS, "old") == EXIT_REFUSED
    assert run("reload-expired", *source, "--table", "source_rows") == 0
    assert run("publish", *SOURCE_ROWS_ARGS, "old") == 0
    assert_matches_sql(
        spark.sql("SELECT * FROM old.source_rows"), f"FROM {sql.SOURCE}", extracts
    )


def test_register_and_load_all_captured_tables(run, source, extracts, warehouse):
    assert run("register-all", *source, "--project", "dw", "--dataset", "raw") == 0
    assert run("unlock", "--hours", 6) == 0
    assert run("fleet", *source) == 0
    assert_matches_sql(
        warehouse.replica("dw.raw.source_rows").read(), f"FROM {sql.SOURCE}", extracts
    )


def test_sync_rejects_table_missing_from_catalog(run, source):
    assert (
        run("sync", *source, *SOURCE_ROWS_ARGS, "main", "--schema", "archive")
        == EXIT_REFUSED
    )


def test_query_writes_result_to_output_path(spark, extracts, tmp_path):
    assert (
        main(
            ["query", "net_changes", str(extracts), "--output", str(tmp_path / "out")],
            spark,
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), log.NET_CHANGES_SQL, extracts
    )
