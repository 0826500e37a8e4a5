"""Incremental updates to a loaded warehouse produce the same tables as a full load."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from cratehouse.plans.append import append_fact_sales
from cratehouse.plans.repairs import (
    PERSON_COLUMNS,
    rekey_late_customers,
    rekey_late_sellers,
    restate_late_prices,
)
from cratehouse.plans.upserts import upsert_dim_customer, upsert_dim_employee
from cratehouse.plans.warehouse import load_fact_sales
from cratehouse.sources.deliveries import quarantine_table_name
from cratehouse.sources.store import TableStore
from cratehouse.warehouse.facts import SALES_MAINTENANCE_COLUMNS
from tests import awkward
from tests.support import (
    ask,
    assert_agrees,
    assert_rows_equal,
    list_data_files,
    expected,
    write_inputs,
)


def assert_fact_matches_reference(store, input_dir):
    assert_agrees(
        store.read("fact_sales").drop(*SALES_MAINTENANCE_COLUMNS),
        input_dir,
        "warehouse/fact_sales",
    )


@pytest.mark.parametrize(
    ("upsert", "person", "rejected"),
    [(upsert_dim_customer, "customer", 12), (upsert_dim_employee, "employee", 4)],
)
def test_dimension_upsert_is_idempotent(
    spark, awkward_dir, merged_dir, tmp_path, upsert, person, rejected
):
    before = {row[0]: row for row in expected(awkward_dir, f"warehouse/dim_{person}")}
    after = expected(merged_dir, f"warehouse/dim_{person}")

    def get_change_type(row):
        return (
            "inserted"
            if row[0] not in before
            else "unchanged" if row == before[row[0]] else "updated"
        )

    store = TableStore(spark, str(tmp_path))
    assert set(map(get_change_type, after)) == {"inserted", "updated", "unchanged"}
    assert_rows_equal(
        upsert(spark, awkward_dir, store.folder),
        [(*row, get_change_type(row)) for row in after],
    )
    assert_rows_equal(
        upsert(spark, awkward_dir, store.folder), [(*row, "unchanged") for row in after]
    )
    assert_rows_equal(store.read(f"dim_{person}"), after)
    assert store.read(quarantine_table_name(f"{person}_records")).count() == rejected


def test_interrupted_upsert_is_recovered(
    spark, awkward_dir, merged_dir, empty_dir, warehouse
):
    upsert_dim_employee(spark, awkward_dir, warehouse.folder)
    spark.range(1).write.parquet(warehouse.path("dim_employee"), mode="overwrite")
    upsert_dim_employee(spark, empty_dir, warehouse.folder)
    assert_agrees(warehouse.read("dim_employee"), merged_dir, "warehouse/dim_employee")


def test_append_completes_partially_loaded_month(spark, awkward_dir, tmp_path):
    partial_sales = [
        line
        for line in awkward.TABLES["sales_current"]
        if line[-1] < datetime(2009, 12, 15)
    ]
    store = TableStore(spark, str(tmp_path / "out"))
    load_fact_sales(
        spark,
        write_inputs(
            tmp_path / "in", **awkward.TABLES | {"sales_current": partial_sales}
        ),
        store.folder,
    )
    closed_month_files = {
        file
        for file in list_data_files(store.folder)
        if "batch_month=2009-12" not in str(file)
    }

    assert_agrees(
        append_fact_sales(spark, awkward_dir, store.folder),
        awkward_dir,
        "plans/sales_by_batch",
    )
    assert_fact_matches_reference(store, awkward_dir)
    assert closed_month_files <= list_data_files(store.folder)


def _write_live_sales(input_dir, *recorded_timestamps, buyer=3):
    lines = [
        (i, 1, datetime(2009, 2, 1), buyer, 1, 2, 5, None, ts)
        for i, ts in enumerate(recorded_timestamps)
    ]
    return write_inputs(
        input_dir, **awkward.TABLES | {"sales_history": [], "sales_current": lines}
    )


def test_append_loses_no_sales_with_late_data_and_future_timestamps(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "out"))
    far_future = datetime(2099, 1, 1)
    timestamps = [datetime(2009, 2, 2), datetime(2010, 3, 1), far_future]
    append_fact_sales(
        spark, _write_live_sales(tmp_path / "first", *timestamps), store.folder
    )
    untouched_files = {
        file
        for file in list_data_files(store.folder)
        if "batch_month=2009-02" not in str(file)
    }

    updated_dir = _write_live_sales(
        tmp_path / "later",
        *timestamps,
        *[datetime(2009, 2, 3)] * 50,
        datetime(2010, 4, 1),
    )
    append_fact_sales(spark, updated_dir, store.folder)
    assert_fact_matches_reference(store, updated_dir)
    assert untouched_files <= list_data_files(store.folder)


def test_append_applies_corrections_when_row_counts_are_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "out"))
    on_time = datetime(2009, 2, 2)
    append_fact_sales(
        spark,
        _write_live_sales(tmp_path / "first", on_time, datetime(2099, 1, 1)),
        store.folder,
    )
    corrected_dir = _write_live_sales(
        tmp_path / "later", on_time, datetime(2009, 3, 1), buyer=4
    )
    append_fact_sales(spark, corrected_dir, store.folder)
    assert_fact_matches_reference(store, corrected_dir)


def test_append_after_full_load_adds_no_rows(spark, awkward_dir, warehouse):
    append_fact_sales(spark, awkward_dir, warehouse.folder)
    assert_fact_matches_reference(warehouse, awkward_dir)


@pytest.mark.parametrize(
    ("rekey", "person", "late_ids"),
    [
        (rekey_late_customers, "customer", (70, 71)),
        (rekey_late_sellers, "employee", (50, 51)),
    ],
)
def test_rekey_updates_only_sales_of_late_arriving_members_and_is_idempotent(
    spark, awkward_dir, merged_dir, loaded, tmp_path, rekey, person, late_ids
):
    is_late = f"{person}_key IN {late_ids}"
    store = TableStore(spark, str(tmp_path))
    columns = ", ".join(
        [
            "source_system",
            "invoice_id",
            "line_no",
            "sale_date",
            "quantity",
            *PERSON_COLUMNS[person],
        ]
    )
    expected_rows = ask(merged_dir, f"SELECT {columns} FROM fact_sales WHERE {is_late}")
    assert expected_rows
    assert_rows_equal(rekey(spark, awkward_dir, store.folder), expected_rows)

    fact_df = store.read("fact_sales")
    assert_rows_equal(
        fact_df.where(is_late).select(*columns.split(", ")), expected_rows
    )
    unaffected_df = loaded.read("fact_sales").where(
        f"(unlisted_{person}_id IN {late_ids}) IS NOT true"
    )
    assert_rows_equal(fact_df.where(f"NOT {is_late}"), unaffected_df.collect())

    files_before = list_data_files(store.path("fact_sales"))
    assert rekey(spark, awkward_dir, store.folder).count() == 0
    assert list_data_files(store.path("fact_sales")) == files_before


def test_restate_applies_current_prices_and_is_idempotent(spark, awkward_dir, tmp_path):
    assert restate_late_prices(spark, awkward_dir, str(tmp_path)).count() > 0
    assert restate_late_prices(spark, awkward_dir, str(tmp_path)).count() == 0
    assert_fact_matches_reference(TableStore(spark, str(tmp_path)), awkward_dir)


def test_price_correction_reads_and_rewrites_only_affected_month(
    spark, warehouse, tmp_path
):
    prices = [
        *awkward.TABLES["raw_prices"],
        (1, date(2007, 3, 1), Decimal("77.00"), datetime(2010, 5, 1)),
    ]
    corrected_dir = write_inputs(
        tmp_path / "in", **awkward.TABLES | {"raw_prices": prices}
    )
    files_before = list_data_files(warehouse.path("fact_sales"))
    # Temporarily corrupt the other months' files so that reading any of them would fail.
    file_backups = {
        file: file.read_bytes()
        for file in files_before
        if "sale_month=2007-03" not in str(file)
    }
    for file, content in file_backups.items():
        file.write_bytes(bytes(len(content)))
    changes_df = restate_late_prices(spark, corrected_dir, warehouse.folder)
    assert_rows_equal(
        changes_df.select("product_key", "period"), [(1, date(2007, 3, 1))]
    )
    assert {
        file.parts[-3]
        for file in files_before - list_data_files(warehouse.path("fact_sales"))
    } == {"sale_month=2007-03-01"}
    for file, content in file_backups.items():
        file.write_bytes(content)
    assert_fact_matches_reference(warehouse, corrected_dir)


def test_restate_detects_deleted_prices_and_sales_appended_at_different_prices(
    spark, tmp_path
):
    def make_inputs(name, prices, **overrides):
        price_history = [(2, day, Decimal(price), None) for day, price in prices]
        tables = {
            "sales_history": [(1, 1, date(2006, 5, 5), 3, 1, 2, 5)],
            "sales_current": [],
            "raw_prices": price_history,
        }
        return write_inputs(tmp_path / name, **awkward.TABLES | tables | overrides)

    live_sales = {
        "sales_current": [
            (1, 1, datetime(2009, 2, 1), 3, 1, 2, 5, None, datetime(2009, 2, 1))
        ]
    }
    oldest_price = (date(2007, 1, 1), 1)
    retained_price = (date(2008, 1, 1), 2)
    temporary_price = (date(2009, 1, 1), 3)
    store = TableStore(spark, str(tmp_path / "out"))
    load_fact_sales(
        spark, make_inputs("first", [oldest_price, retained_price]), store.folder
    )
    append_fact_sales(
        spark,
        make_inputs(
            "second", [oldest_price, retained_price, temporary_price], **live_sales
        ),
        store.folder,
    )
    final_dir = make_inputs("final", [retained_price], **live_sales)
    assert restate_late_prices(spark, final_dir, store.folder).count() == 2
    assert_fact_matches_reference(store, final_dir)
