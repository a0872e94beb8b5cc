from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from shipledger import Warehouse
from shipledger.files import ConcurrentWriteError, CommitLog
from shipledger.operators.frames import create_local_dataframe
from shipledger.sources.versions import by_key_range
from shipledger.sources.warehouse import DatasetNotFoundError, SchemaChangedError
from tests.comparison import assert_same_rows, collect_rows
from tests.failures import failing

DATASET_NAME = "layer.items"
ID_RANGE_PARTITIONING = by_key_range("id", 10)


@pytest.fixture
def items(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "id int, label string")


def assert_stored(warehouse, *expected_rows):
    """Assert that reading through the warehouse and through the Spark catalog both return the expected rows."""
    assert_same_rows(collect_rows(warehouse.read(DATASET_NAME)), expected_rows)
    assert_same_rows(
        collect_rows(warehouse.spark.table(warehouse.catalog_name(DATASET_NAME))),
        expected_rows,
    )


def description(warehouse):
    return warehouse.spark.catalog.getTable(
        warehouse.catalog_name(DATASET_NAME)
    ).description


def test_refresh_overwrites_rows_and_preserves_description(warehouse, items):
    warehouse.refresh(
        DATASET_NAME,
        items((1, "a"), (1, "a")),
        description="It's a \\ test of ${nothing}",
    )
    snapshot_df = warehouse.read(DATASET_NAME)
    warehouse.refresh(DATASET_NAME, items((2, ""), (None, None)))
    assert_stored(warehouse, (2, ""), (None, None))
    assert description(warehouse) == "It's a \\ test of ${nothing}"
    assert snapshot_df.count() == 2


def test_only_replace_allows_schema_changes(warehouse, items):
    warehouse.refresh(DATASET_NAME, items((1, "a")), description="First")
    for write in (warehouse.refresh, warehouse.append):
        with pytest.raises(SchemaChangedError):
            write(DATASET_NAME, items((2, "b")).drop("label"))
    warehouse.replace(DATASET_NAME, items((2, "b")).drop("label"))
    assert_stored(warehouse, (2,))
    assert description(warehouse) is None


@pytest.mark.parametrize("method", ["refresh", "replace", "append", "restate"])
def test_failed_write_preserves_existing_rows(warehouse, items, method):
    warehouse.refresh(DATASET_NAME, items((1, "a")), layout=ID_RANGE_PARTITIONING)
    failing_df = warehouse.read(DATASET_NAME).withColumn(
        "label", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        getattr(warehouse, method)(
            DATASET_NAME,
            failing_df,
            *([ID_RANGE_PARTITIONING, ["0"]] if method == "restate" else []),
        )
    assert_stored(warehouse, (1, "a"))


def test_uncommitted_write_is_not_visible_to_readers(warehouse, items):
    with failing(warehouse, DATASET_NAME) as failing_warehouse:
        failing_warehouse.append(DATASET_NAME, items((1, "lost")))
    with pytest.raises(DatasetNotFoundError):
        warehouse.read(DATASET_NAME)
    warehouse.append(DATASET_NAME, items((2, "b")))
    assert_stored(warehouse, (2, "b"))
    assert len(warehouse.unused_folders(DATASET_NAME)) == 1


def test_restate_overwrites_only_specified_partitions(warehouse, items, tmp_path):
    warehouse.refresh(
        DATASET_NAME,
        items((1, "a"), (1, "a"), (12, "b"), (13, "c"), (25, "d"), (None, "e")),
        layout=ID_RANGE_PARTITIONING,
    )
    original_files = set(tmp_path.rglob("*.parquet"))
    warehouse.restate(
        DATASET_NAME,
        items((2, "not due"), (14, "x"), (30, "y"), (None, "z")),
        ID_RANGE_PARTITIONING,
        {"1", "2", "3", "none"},
    )
    assert_stored(warehouse, (1, "a"), (1, "a"), (14, "x"), (30, "y"), (None, "z"))
    written_partitions = {
        path.parent.name for path in original_files ^ set(tmp_path.rglob("*.parquet"))
    }
    assert written_partitions == {"key_range=1", "key_range=3", "key_range=none"}
    assert warehouse.version(DATASET_NAME).changed_since(
        warehouse.version(DATASET_NAME, 1)
    ) == {"1", "2", "3", "none"}


def test_restate_rejects_mismatched_partition_layout(warehouse, items):
    warehouse.refresh(DATASET_NAME, items((1, "a")), layout=ID_RANGE_PARTITIONING)
    with pytest.raises(ValueError, match="Load it in full"):
        warehouse.restate(DATASET_NAME, items((1, "b")), by_key_range("id", 5), {"0"})


def test_mixed_write_modes_apply_in_order(warehouse, items):
    warehouse.restate(DATASET_NAME, items(), ID_RANGE_PARTITIONING, set())
    assert_stored(warehouse)
    warehouse.append(DATASET_NAME, items((1, "a"), (11, "b")))
    warehouse.restate(DATASET_NAME, items((12, "c")), ID_RANGE_PARTITIONING, {"1"})
    warehouse.append(DATASET_NAME, items((1, "b")))
    assert_stored(warehouse, (1, "a"), (12, "c"), (1, "b"))
    assert collect_rows(warehouse.read(DATASET_NAME, {"1", "7"})) == [(12, "c")]


def test_compact_rewrites_only_partitions_with_multiple_folders(warehouse, items):
    warehouse.refresh(
        DATASET_NAME, items((1, "a"), (11, "b")), layout=ID_RANGE_PARTITIONING
    )
    warehouse.append(DATASET_NAME, items((2, "c")), marks={"batch": 3})
    uncompacted_version = warehouse.version(DATASET_NAME)
    warehouse.compact(DATASET_NAME)
    assert (
        warehouse.version(DATASET_NAME).changed_since(uncompacted_version) == {"0"}
        and len(warehouse.version(DATASET_NAME).folders()) == 2
    )
    assert warehouse.mark(DATASET_NAME, "batch") == 3
    assert_stored(warehouse, (1, "a"), (11, "b"), (2, "c"))


def test_folders_are_retained_until_downstream_datasets_catch_up(warehouse, items):
    warehouse.refresh(
        DATASET_NAME, items((1, "a"), (11, "b")), layout=ID_RANGE_PARTITIONING
    )
    warehouse.refresh("layer.follower", items(), marks={DATASET_NAME: 1})
    warehouse.restate(DATASET_NAME, items((2, "c")), ID_RANGE_PARTITIONING, {"0"})
    assert warehouse.unused_folders(DATASET_NAME) == []
    warehouse.refresh("layer.follower", items(), marks={DATASET_NAME: 2})
    (unused_folder,) = warehouse.unused_folders(DATASET_NAME)
    assert unused_folder.endswith(*warehouse.version(DATASET_NAME, 1).folders({"0"}))


def test_attach_registers_existing_datasets_under_new_schema_prefix(warehouse, items):
    warehouse.refresh(DATASET_NAME, items((1, "a")), description="Kept")
    other_warehouse = Warehouse(
        warehouse.spark,
        warehouse.root,
        schema_prefix=f"other_{warehouse.schema_prefix}",
    )
    other_warehouse.attach()
    assert other_warehouse.names() == [DATASET_NAME]
    assert_stored(other_warehouse, (1, "a"))
    assert description(other_warehouse) == "Kept"


def test_root_path_supports_spaces_and_quotes(warehouse, items, tmp_path: Path):
    special_char_warehouse = Warehouse(
        warehouse.spark,
        str(tmp_path / "team's data"),
        schema_prefix=warehouse.schema_prefix,
    )
    special_char_warehouse.refresh(
        DATASET_NAME, items((1, "a")), layout=ID_RANGE_PARTITIONING
    )
    special_char_warehouse.append(DATASET_NAME, items((2, "b"), (20, "c")))
    assert_stored(special_char_warehouse, (1, "a"), (2, "b"), (20, "c"))


def test_conflicting_commit_raises_concurrent_write_error(warehouse):
    commit_log = CommitLog(warehouse.folder, "entries")
    commit_log.add(1, {"writer": "first"})
    with pytest.raises(ConcurrentWriteError):
        commit_log.add(1, {"writer": "second"})
    assert commit_log.latest() == {"writer": "first"}


@pytest.mark.parametrize("name", ["items", "a.b.c", "../up.items"])
def test_dataset_name_requires_layer_and_table(warehouse, items, name):
    with pytest.raises(ValueError, match="layer.table"):
        warehouse.refresh(name, items())
