"""Tests for warehouse tables, bulk writes, bootstrapping and lake schema validation."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orderloom import schemas, tables
from orderloom.jobs import upkeep
from orderloom.jobs.bulk_write import TableExistsError, WriteMode, bulk_write
from orderloom.plans.storage.queries import warehouse_bootstrap
from orderloom.sources.lake import Lake, SchemaError
from orderloom.sources.scratch import (
    new_scratch_path,
    get_shared_folder,
    temporary_scratch,
)
from orderloom.sources.table import ConcurrentWriteError
from tests.building import fail_on_read, make_order_feed, settings, make_stored_orders
from tests.comparison import assert_same_rows

WEEK_PARTITION_ROWS = [
    {"order_date": "2025-09-01"},
    {"order_date": "2025-09-10"},
    {"order_date": None},
]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(tables.ORDER_LEVEL)
    table.overwrite(make_stored_orders(spark, *WEEK_PARTITION_ROWS))
    return table


def test_missing_table_reads_as_empty(warehouse):
    assert warehouse.read(tables.ORDER_LEVEL).collect() == []
    assert warehouse.read(tables.ORDER_LEVEL).schema == schemas.ORDERS
    with pytest.raises(FileNotFoundError):
        warehouse.read_existing(tables.ORDER_LEVEL)


def test_replace_partitions_clears_targets_and_preserves_other_files(spark, table):
    before = table.current()
    dropped = ["2025-09-01-open", None]
    after = table.replace_partitions(
        make_stored_orders(spark, {"order_date": "2025-09-11"}), dropped, before
    )
    assert_same_rows(
        table.read(),
        make_stored_orders(spark, WEEK_PARTITION_ROWS[1], {"order_date": "2025-09-11"}),
    )
    assert after.only_kept().folders == before.only(["2025-09-08-open"]).folders


def test_reader_snapshot_is_isolated_from_overwrite(spark, table):
    snapshot_df = table.read()
    table.overwrite(make_stored_orders(spark))
    assert (snapshot_df.count(), table.read().count()) == (3, 0)


@pytest.mark.parametrize(
    "mode", [WriteMode.APPEND, WriteMode.TRUNCATE_APPEND, WriteMode.REPLACE]
)
def test_failed_write_leaves_table_unchanged(spark, table, mode):
    with pytest.raises(Exception, match="staged by the test"):
        bulk_write(table, fail_on_read(make_stored_orders(spark, {})), mode)
    assert_same_rows(table.read(), make_stored_orders(spark, *WEEK_PARTITION_ROWS))


def test_failed_and_conflicting_write_folders_are_superseded(spark, table):
    with pytest.raises(Exception, match="staged by the test"):
        table.append(fail_on_read(make_stored_orders(spark, {})))
    in_progress_folder = Path(table.path, "write=2-running")
    in_progress_folder.mkdir()
    (failed_folder,) = table.superseded_folders()
    table.append(make_stored_orders(spark, {}))
    assert Path(failed_folder).is_dir() and table.superseded_folders() == [
        failed_folder,
        str(in_progress_folder),
    ]


def test_only_replace_mode_changes_schema(spark, table):
    missing_column_df = make_stored_orders(spark, {}).drop("no_key")
    with pytest.raises(TableExistsError):
        bulk_write(table, missing_column_df, "fail")
    with pytest.raises(ValueError, match="no_key"):
        bulk_write(table, missing_column_df, "truncate_append")
    bulk_write(table, missing_column_df, "replace")
    assert table.read().columns == missing_column_df.columns


def test_write_from_stale_version_is_rejected(spark, table):
    stale_version = table.current()
    table.append(make_stored_orders(spark, {}))
    with pytest.raises(ConcurrentWriteError):
        table.replace_partitions(
            make_stored_orders(spark), stale_version.partitions, stale_version
        )
    assert table.read().count() == 4


def test_compaction_preserves_rows_and_commit_metadata(spark, warehouse, table):
    for version_number in range(2, 7):
        table.append(
            make_stored_orders(spark, WEEK_PARTITION_ROWS[0]),
            {"appends": version_number},
        )
        assert table.current().number == version_number
    table.compact(max_folders=2)
    assert (
        table.read().count(),
        len(table.current().folders),
        table.current().notes,
    ) == (8, 3, {"appends": 6})
    assert upkeep.superseded_folders(warehouse) == []
    superseded = upkeep.superseded_folders(warehouse, keep_versions=1)
    assert len(superseded) == 6 and all(Path(folder).is_dir() for folder in superseded)


def test_bootstrap_creates_missing_tables_and_preserves_orders(spark, awkward_lake):
    catalog_df = warehouse_bootstrap(spark, awkward_lake.root)
    shapes = catalog_df.groupBy("table_name").agg(
        F.max("column_no"), F.max("table_rows")
    )
    expected = {
        "stage_order_level": 27,
        "pincode_data": 5,
        "rls_buyer_np": 4,
        "rls_seller_np": 5,
    }
    expected |= {"cancellation_code": 7, "seller_np": 6, "buyer_np": 7}
    orders = awkward_lake.read(tables.ORDER_LEVEL)
    assert_same_rows(
        shapes,
        [
            ("order_level", 27, orders.count()),
            *((*shape, 0) for shape in expected.items()),
        ],
    )
    columns_df = (
        catalog_df.filter("table_name = 'order_level'")
        .orderBy("column_no")
        .select("column_name", "data_type")
    )
    assert [tuple(column) for column in columns_df.collect()] == orders.dtypes


def test_bootstrap_does_not_alter_table_with_different_schema(spark, warehouse, table):
    bulk_write(table, make_stored_orders(spark, {}).drop("no_key"), "replace")
    before = table.current()
    upkeep.bootstrap(warehouse)
    assert table.current() == before


def test_import_rejects_non_empty_table(awkward_lake, warehouse, table):
    with pytest.raises(TableExistsError):
        upkeep.import_tables(awkward_lake, warehouse, [table.spec])


def test_lake_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    invalid_df = (
        make_order_feed(spark, {}).drop("seller_np").withColumn("record_id", F.lit("1"))
    )
    invalid_df.write.parquet(lake.path(tables.ORDER_ITEMS))
    for read in (lake.read, lake.stream):
        with pytest.raises(
            SchemaError,
            match="record_id should be bigint but is string; seller_np .* missing",
        ):
            read(tables.ORDER_ITEMS)


def test_scratch_uses_shared_folder_and_cleans_up_only_its_own_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(
            spark, {"spark.checkpoint.dir": str(tmp_path)}
        ), temporary_scratch(spark) as scratch:
            assert new_scratch_path(spark, "step").startswith(str(tmp_path))
            assert scratch.store(spark.range(3)).count() == 3
            assert len(list(tmp_path.iterdir())) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


@pytest.mark.parametrize(("rows", "is_shuffled"), [(10, True), (6000, False)])
def test_import_shuffles_only_to_avoid_small_files(
    warehouse, tmp_path, write_plans, rows, is_shuffled
):
    lake = Lake(warehouse.spark, str(tmp_path / "lake"))
    orders = make_stored_orders(lake.spark, {}).withColumn(
        "no_key", F.expr(f"explode(sequence(1, {rows}))")
    )
    orders.write.parquet(lake.path(tables.ORDER_LEVEL))
    upkeep.import_tables(lake, warehouse, [tables.ORDER_LEVEL])
    assert ("Exchange" in write_plans[tables.ORDER_LEVEL.name]) == is_shuffled
    assert_same_rows(warehouse.read(tables.ORDER_LEVEL), orders)
