"""Test that deliveries, catalogue updates, reconciliation and releases match a full load and are idempotent."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cratehouse import Star, TableStore
from cratehouse.errors import ReconciliationError, TableNotReadyError
from cratehouse.plans.catalogue import extend_catalogue
from cratehouse.plans.delivery import apply_delivery
from cratehouse.plans.reconcile import DIFFERENCES_TABLE, reconcile_fact_sales
from cratehouse.plans.releases import (
    publish_release,
    release_warehouse,
    roll_back_release,
)
from cratehouse.plans.warehouse import load_fact_sales, load_warehouse
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.releases import ReleaseRegistry
from cratehouse.warehouse.facts import (
    FACT_SALES_PARTITIONS,
    STOCK_MAINTENANCE_COLUMNS,
    SALES_MAINTENANCE_COLUMNS,
)
from tests import awkward
from tests.support import (
    assert_agrees,
    assert_rows_equal,
    list_data_files,
    write_inputs,
)

LATE_CUSTOMER, LATE_SELLER, BEER = 70, 50, 5
SMALL_FACT_INPUTS = {
    "sales_history": [
        (1, 1, date(2007, 3, 3), LATE_CUSTOMER, 2, BEER, 4),
        (2, 1, date(2008, 4, 4), 9, 9, 1, 4),
    ],
    "sales_current": [
        (1, 1, datetime(2009, 5, 5), 3, LATE_SELLER, 1, 2, None, datetime(2009, 6, 6))
    ]
    * 2,
    "raw_stock": [(BEER, "2003-03-03", "12"), (1, "2004-04-04", "6")],
}
TABLES = awkward.TABLES | SMALL_FACT_INPUTS


def _assert_facts_match_reference(store, input_dir):
    for name, maintenance_columns in (
        ("fact_sales", SALES_MAINTENANCE_COLUMNS),
        ("fact_stock", STOCK_MAINTENANCE_COLUMNS),
    ):
        assert_agrees(
            store.read(name).drop(*maintenance_columns), input_dir, f"warehouse/{name}"
        )


def _fact_files(store):
    return list_data_files(store.path("fact_sales")) | list_data_files(
        store.path("fact_stock")
    )


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "out"))


@pytest.fixture
def inputs(tmp_path):
    return write_inputs(tmp_path / "in", **TABLES)


def test_delivery_upserts_idempotently_and_skips_unaffected_partitions(
    spark, store, inputs, tmp_path
):
    load_warehouse(
        spark,
        write_inputs(tmp_path / "before", **TABLES | {"sales_current": []}),
        store.folder,
    )
    unaffected_files = {
        file for file in _fact_files(store) if "sale_month=2007-03" not in str(file)
    }
    changes_df = apply_delivery(spark, inputs, store.folder)
    assert changes_df.selectExpr("sum(added_lines)", "sum(rekeyed_lines)").first() == (
        2,
        1,
    )

    delivered_stock = awkward.TABLES_AFTER_DELIVERY["raw_stock"][
        len(awkward.TABLES["raw_stock"]) :
    ]
    merged_tables = (
        awkward.TABLES_AFTER_DELIVERY
        | SMALL_FACT_INPUTS
        | {"raw_stock": SMALL_FACT_INPUTS["raw_stock"] + delivered_stock}
    )
    _assert_facts_match_reference(
        store, write_inputs(tmp_path / "after", **merged_tables)
    )
    files_before_rerun = _fact_files(store)
    apply_delivery(spark, inputs, store.folder)
    assert unaffected_files <= files_before_rerun == _fact_files(store)


def test_extend_catalogue_assigns_new_keys_and_rekeys_facts_idempotently(
    spark, store, inputs, tmp_path
):
    non_beer_products = [
        product for product in TABLES["raw_products"] if product[2] != "Beer"
    ]
    load_warehouse(
        spark,
        write_inputs(
            tmp_path / "before", **TABLES | {"raw_products": non_beer_products}
        ),
        store.folder,
    )
    categories = store.read("dim_category").collect()
    extend_catalogue(spark, inputs, store.folder)
    assert_rows_equal(
        store.read("dim_category"), [*categories, (len(categories) + 1, "Beer")]
    )
    _assert_facts_match_reference(store, inputs)

    files_before_rerun = list_data_files(store.folder)
    assert extend_catalogue(spark, inputs, store.folder).where("is_new").isEmpty()
    assert list_data_files(store.folder) == files_before_rerun


def test_reconcile_detects_row_level_drift_and_rewrites_only_affected_partition(
    spark, store, inputs
):
    load_fact_sales(spark, inputs, store.folder)
    corrupted_age_group = F.expr("IF(sale_year = 2008, 'wrong', age_group)")
    drifted_df = store.read("fact_sales").withColumn("age_group", corrupted_age_group)
    store.write("fact_sales", drifted_df, partition_by=FACT_SALES_PARTITIONS)
    unaffected_files = {
        file for file in _fact_files(store) if "sale_year=2008" not in str(file)
    }

    for mismatch_count in (1, 0):
        result_df = reconcile_fact_sales(spark, inputs, store.folder)
        assert result_df.selectExpr(
            "sum(missing_rows)", "sum(surplus_rows)"
        ).first() == (mismatch_count, mismatch_count)
        assert store.read(
            DIFFERENCES_TABLE
        ).count() == 2 * mismatch_count and unaffected_files <= _fact_files(store)
        unaffected_files = _fact_files(store)
    assert_agrees(
        store.read("fact_sales").drop(*SALES_MAINTENANCE_COLUMNS),
        inputs,
        "warehouse/fact_sales",
    )


def test_published_release_survives_failed_publish_and_is_restored_by_rollback(
    spark, store, inputs
):
    assert release_warehouse(spark, inputs, store.folder).count() == 26
    registry = ReleaseRegistry(spark, store.folder)
    with pytest.raises(TableNotReadyError):
        registry.roll_back()

    incomplete_release = registry.begin()
    registry.store(incomplete_release).write("dim_date", spark.range(1))
    with pytest.raises(ReconciliationError):
        publish_release(registry, incomplete_release, Inputs(spark, inputs))
    assert "incomplete tables" in registry.journal()[-1]["reason"]
    assert Star.open(spark, store.folder).lines.count() == 4

    registry.offer(incomplete_release)
    files_before_rollback = list_data_files(store.folder)
    assert (
        roll_back_release(spark, store.folder).count() == 26
        and list_data_files(store.folder) == files_before_rollback
    )
