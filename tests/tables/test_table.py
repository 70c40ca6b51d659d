import pytest
from pyspark.errors import SparkRuntimeException

from tests.support.rows import ROW_SCHEMA, assert_rows_equal, final_plan
from wakeline.operators.joins import lookup_by_keys
from wakeline.plans.merging import merge_into
from wakeline.runtime import create_local_df
from wakeline.tables.table import ROWS, ConcurrentUpdateError, Table
from wakeline.tables.warehouse import destination_name, folder_name


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("numbers")
    table.overwrite(spark.range(3), origin="first")
    return table


def test_unwritten_table_reads_as_empty_if_schema_is_known(spark, warehouse):
    assert warehouse.table("new", spark.range(0).schema).read().collect() == []
    with pytest.raises(LookupError):
        warehouse.table("new").read()


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.selectExpr("id + 10 AS id"))
    assert_rows_equal(table.read(), spark.range(10, 13))
    assert_rows_equal(snapshot_df, spark.range(3))
    assert table.version(1).properties == {"origin": "first"}


def test_staged_rows_and_failed_writes_are_not_visible(spark, table):
    table.stage(spark.range(50))
    with pytest.raises(SparkRuntimeException):
        table.overwrite(
            spark.range(50).selectExpr(
                "if(id < 49, id, raise_error('made-up failure')) AS id"
            )
        )
    assert_rows_equal(table.read(), spark.range(3))


def test_commit_on_stale_base_version_raises(spark, warehouse, table):
    base_version = table.current()
    warehouse.table("numbers").overwrite(spark.range(1))
    with pytest.raises(ConcurrentUpdateError):
        table.commit(base_version, {ROWS: table.stage(spark.range(2))})
    assert_rows_equal(table.read(), spark.range(1))


def test_append_keeps_existing_files_and_enforces_schema(spark, table):
    existing_files = set(table.read().inputFiles())
    table.append(spark.range(3, 5))
    assert_rows_equal(table.read(), spark.range(5))
    assert existing_files < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="holds struct<id:bigint>"):
        table.append(create_local_df(spark, [], ROW_SCHEMA))


@pytest.mark.usefixtures("as_if_large")
def test_merge_rewrites_only_files_with_changed_keys(spark, warehouse, tmp_path):
    source_df = spark.range(40, numPartitions=4).selectExpr("id", "'old' AS name")
    source_dir = tmp_path / "100% given"
    source_df.write.parquet(str(source_dir))
    replica = warehouse.replica("dw.main.items")
    original_files = set(
        replica.adopt(str(source_dir), source_df.schema).rows.read().inputFiles()
    )

    for merge_count, key in enumerate([5, 25], 1):
        merge_into(
            replica,
            create_local_df(
                spark, [(4, key, "new")], f"cdc_operation int, {ROW_SCHEMA}"
            ),
            ["id"],
        )
        assert len(original_files - set(replica.read().inputFiles())) == merge_count
    assert_rows_equal(
        replica.read(), [(key, "new" if key in (5, 25) else "old") for key in range(40)]
    )
    assert_rows_equal(spark.read.parquet(str(source_dir)), source_df)


def test_lookup_by_keys_pushes_key_range_down_to_scan(spark, table):
    plan = final_plan(lookup_by_keys(table.read(), spark.range(1, 3), ["id"]))
    assert "GreaterThanOrEqual(id," in plan.partition("PushedFilters")[2]


def test_adopt_rejects_partitioned_folder(spark, warehouse, tmp_path):
    df = create_local_df(spark, [(1, "a")], ROW_SCHEMA)
    df.write.partitionBy("name").parquet(str(tmp_path / "given"))
    with pytest.raises(ValueError, match="has to be copied"):
        warehouse.table("items").adopt(str(tmp_path / "given"), df.schema)


def test_only_folders_unreferenced_by_retained_versions_are_superseded(spark, table):
    original_paths = table.current().rows.paths
    table.overwrite(spark.range(1))
    table.append(spark.range(1))
    assert table.superseded_folders(keep_versions=2) == list(original_paths)
    assert table.superseded_folders(keep_versions=9) == []


def test_destination_name_defaults_to_source_table_name():
    assert destination_name("dw", "main", "items") == "dw.main.items"
    assert destination_name("dw", "main", "items", "goods") == "dw.main.goods"


def test_folder_name_prevents_path_traversal_and_collisions():
    names = [
        "dw.a.t",
        "dw.a.T",
        "dw.a.t ",
        "dw.a/t",
        "../t",
        "..",
        "",
        "*",
        "_t",
        "größe",
        "t" * 500,
    ]
    folders = [folder_name(name) for name in names]
    assert len({folder.lower() for folder in folders}) == len(names)
    assert [
        folder
        for folder in folders
        if "/" in folder or folder[0] in "._" or len(folder) > 200
    ] == []


def test_free_space_deletes_only_folders_written_by_current_run(spark, table):
    (previous_run_path,) = table.current().rows.paths
    reopened_table = Table(spark, table.path)
    reopened_table.overwrite(spark.range(1))
    reopened_table.overwrite(spark.range(2))
    assert (
        reopened_table.free_space()
        == reopened_table.superseded_folders()
        == [previous_run_path]
    )
    assert_rows_equal(reopened_table.read(), spark.range(2))
