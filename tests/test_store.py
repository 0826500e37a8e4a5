"""Tests for table storage and the shared checkpoint directory."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cratehouse.errors import ReconciliationError, TableNotReadyError, require_equal
from cratehouse.filesystem import create_temporary_folder
from cratehouse.scratch import CHECKPOINT_DIR_CONF, materialize, get_checkpoint_dir
from cratehouse.session import run_concurrently
from cratehouse.sources import logs
from cratehouse.sources.store import TableStore
from tests.support import assert_rows_equal, list_data_files


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "part int, value int")


def test_write_replaces_all_partitions_and_preserves_column_order(store, table):
    store.write("t", table((1, 10), (None, 20)), partition_by=["part"])
    store.write("t", table((2, 30)), partition_by=["part"])
    assert_rows_equal(store.read("t"), [(2, 30)])


def test_tables_can_be_queried_by_name(spark, store, table):
    store.write("stored_values", table((1, 10), (2, 20)))
    store.register("stored_values")
    assert_rows_equal(spark.sql("SELECT sum(value) FROM stored_values"), [(30,)])


def test_empty_partitioned_table_is_readable(store, table):
    store.write("t", table(), partition_by=["part"])
    assert store.read("t").dtypes == table().dtypes


def _require_two_rows(written):
    require_equal("rows", written.count(), 2)


def test_table_that_fails_validation_is_not_published(store, table):
    with pytest.raises(ReconciliationError):
        store.write("t", table((1, 11)), check=_require_two_rows)
    with pytest.raises(TableNotReadyError):
        store.read("t")


def test_failed_validation_preserves_existing_table(store, table):
    store.write("t", table((1, 10)), partition_by=["part"])
    files_before = list_data_files(store.folder)
    with pytest.raises(ReconciliationError):
        store.write("t", table((1, 11)), check=_require_two_rows)
    with pytest.raises(ReconciliationError):
        store.rewrite("t", F.col("part") == 1, table((1, 11)), _require_two_rows)
    assert_rows_equal(store.read("t"), [(1, 10)])
    assert list_data_files(store.folder) == files_before


def test_interrupted_swap_publishes_no_tables_and_completes_on_reopen(
    spark, store, table, monkeypatch
):
    for name in ("first", "second"):
        store.write(name, table((1, 10)))
    original_overwrite = TableStore.overwrite

    def fail_on_second_table(target, name, *args, **kwargs):
        if (target, name) == (store, "second"):
            raise RuntimeError("stopped for the test")
        return original_overwrite(target, name, *args, **kwargs)

    names = ("first", "second", "third")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ), store.replacing(*names) as staging:
        patch.setattr(TableStore, "overwrite", fail_on_second_table)
        for name in names:
            staging.write(name, table((2, 20)))
    assert not any(map(store.is_ready, names))
    for name in names:
        assert_rows_equal(TableStore.at(spark, store.folder).read(name), [(2, 20)])


def test_batch_log_compacts_batches_and_appends_idempotently(store, table, monkeypatch):
    monkeypatch.setattr(logs, "FAN_IN", 3)
    log = logs.BatchLog(store, "log").declare(table().schema, ["part"])
    for batch_id in range(11):
        for _ in range(2):
            log.append(batch_id, partial(table, (batch_id % 2, batch_id)))
    assert_rows_equal(log.read(), [(batch_id % 2, batch_id) for batch_id in range(11)])
    assert (
        len(log.tables()) == 3
        and len(list(Path(store.folder, "log").glob("level-*"))) == 5
    )
    with pytest.raises(ReconciliationError):
        log.append(0, table)


def test_replace_partitions_preserves_files_in_other_partitions(store, table):
    store.write("t", table((1, 10), (2, 20), (None, 30)), partition_by=["part"])
    untouched_files = list_data_files(f"{store.path('t')}/part=2")
    partition_filter = store.partitions_of("t", table((1, 0), (None, 0)))
    store.replace_partitions(
        "t",
        store.read("t").where(partition_filter).withColumn("value", F.col("value") + 1),
    )
    assert_rows_equal(store.read("t"), [(1, 11), (2, 20), (None, 31)])
    assert untouched_files and untouched_files <= list_data_files(store.path("t"))


def test_revise_is_idempotent_and_can_empty_a_partition(store, table):
    store.write("t", table((1, 10), (2, 20), (9, 90)), partition_by=["part"])
    for _ in range(2):
        store.revise(
            "t",
            F.col("part") < 5,
            lambda df: df.selectExpr("2 AS part", "value + 1 AS value"),
            "step 1",
        )
    assert_rows_equal(store.read("t"), [(2, 11), (2, 21), (9, 90)])


def test_checkpoint_dir_is_read_from_spark_conf():
    mock_spark = SimpleNamespace(
        conf={CHECKPOINT_DIR_CONF: "hdfs://shared/work/"}, sparkContext=None
    )
    assert get_checkpoint_dir(mock_spark) == "hdfs://shared/work"


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(mock_spark)


def test_materialized_dataframe_is_read_from_checkpoint_dir(spark, table):
    df = materialize(table((1, 10)), "test")
    assert_rows_equal(df, [(1, 10)])
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_create_temporary_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        create_temporary_folder(spark, str(tmp_path))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(5).count]) == [
        3,
        5,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
