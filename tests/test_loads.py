"""Tests for staging, the warehouse load, the full refresh and dashboard publishing."""

import pyarrow.parquet as pq
import pytest

from cratehouse.errors import ReconciliationError, TableNotReadyError
from cratehouse.plans import dashboard
from cratehouse.plans.checks import require_reconciled, require_resolved, require_unique
from cratehouse.plans.dashboard import publish_dashboard
from cratehouse.plans.refresh import refresh
from cratehouse.plans.staging import load_staging
from cratehouse.plans.warehouse import (
    TABLES,
    WarehouseLoader,
    load_dim_category,
    load_dim_presentation,
    load_warehouse,
)
from cratehouse.reports.stock import run_stock_inbound
from cratehouse.sources.deliveries import quarantine_table_name
from cratehouse.sources.inputs import TABLE_SCHEMAS, Inputs, table_path
from cratehouse.sources.store import TableStore
from cratehouse.sources.xml_files import run_scan_xml
from cratehouse.warehouse.facts import (
    STOCK_MAINTENANCE_COLUMNS,
    SALES_MAINTENANCE_COLUMNS,
)
from cratehouse.warehouse.star import Star
from tests import awkward
from tests.support import (
    to_arrow_table,
    ask,
    assert_agrees,
    assert_rows_equal,
    list_data_files,
    expected,
    count_table_scans,
    write_inputs,
)


def assert_warehouse_matches_reference(store, input_dir):
    for name in TABLES:
        maintenance_columns = {
            "fact_sales": SALES_MAINTENANCE_COLUMNS,
            "fact_stock": STOCK_MAINTENANCE_COLUMNS,
        }.get(name, ())
        assert_agrees(
            store.read(name).drop(*maintenance_columns), input_dir, f"warehouse/{name}"
        )


def test_staging_preserves_values_and_overwrites_on_rerun(
    spark, small_dir, awkward_dir, tmp_path
):
    load_staging(spark, small_dir, str(tmp_path))
    summary_df = load_staging(spark, awkward_dir, str(tmp_path))
    delivery_counts = [
        ("customer_files", 33, 3),
        ("employee_files", 14, 2),
        ("stock_files", 18, 2),
    ]
    assert_rows_equal(
        summary_df,
        [(name, len(awkward.TABLES[name]), 0) for name in TABLE_SCHEMAS]
        + delivery_counts,
    )
    for name in TABLE_SCHEMAS:
        assert_rows_equal(
            TableStore(spark, str(tmp_path)).read(name), awkward.TABLES[name]
        )


@pytest.mark.parametrize("job", [load_staging, run_scan_xml])
def test_staging_refuses_to_overwrite_its_inputs(spark, tmp_path, job):
    with pytest.raises(ValueError, match="holds the inputs"):
        job(spark, write_inputs(tmp_path), f"file:{tmp_path}/")


def test_load_matches_reference_and_quarantines_invalid_ids(loaded, awkward_dir):
    assert_warehouse_matches_reference(loaded, awkward_dir)
    for name in ("raw_customers", "raw_employees"):
        invalid_records = [
            record
            for record in awkward.TABLES[name]
            if record[1] is None or record[1] < 0
        ]
        assert_rows_equal(loaded.read(quarantine_table_name(name)), invalid_records)


def test_load_fails_on_missing_staging_column(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in")
    pq.write_table(
        to_arrow_table("raw_prices", []).drop_columns("unit_price"),
        table_path(input_dir, "raw_prices"),
    )
    with pytest.raises(ReconciliationError, match="raw_prices.unit_price"):
        load_warehouse(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_checks_detect_duplicate_keys_orphan_keys_and_quantity_mismatch(spark):
    def make_df(*values):
        return spark.createDataFrame(
            [(value, value) for value in values], "key int, quantity int"
        )

    with pytest.raises(ReconciliationError, match="repeated key"):
        require_unique(make_df(1, 2, 2), "key")
    with pytest.raises(ReconciliationError, match="dangling key"):
        require_resolved(make_df(1, None), make_df(1, 2), "key")
    with pytest.raises(ReconciliationError):
        require_reconciled(make_df(1, 2), make_df(1, 3))
    with pytest.raises(ReconciliationError, match="dangling key"):
        require_reconciled(make_df(1, 2), make_df(1, 2), dimensions={"key": make_df(1)})


def test_interrupted_reload_resumes_without_stale_tables(
    spark, warehouse, small_dir, monkeypatch
):
    def interrupt_after_partial_write(loader):
        spark.range(5).toDF("invoice_id").write.parquet(
            loader.store.path("fact_sales"), mode="overwrite"
        )
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(WarehouseLoader, "fact_sales", interrupt_after_partial_write)
        load_warehouse(spark, small_dir, warehouse.folder)
    with pytest.raises(TableNotReadyError):
        Star.open(spark, warehouse.folder)
    completed_files = list_data_files(warehouse.path("dim_customer"))

    assert_agrees(
        load_warehouse(spark, small_dir, warehouse.folder, resume=True),
        small_dir,
        "plans/warehouse_summary",
    )
    assert_warehouse_matches_reference(warehouse, small_dir)
    assert list_data_files(warehouse.path("dim_customer")) == completed_files


def test_refresh_includes_delivered_files(spark, awkward_dir, merged_dir, tmp_path):
    report_sql = """
        SELECT region, category, gender, year, count(*), coalesce(sum(quantity), 0), coalesce(sum(liters), 0),
               coalesce(sum(amount), 0)
        FROM dated_facts GROUP BY ALL"""
    assert_rows_equal(
        refresh(spark, awkward_dir, str(tmp_path)), ask(merged_dir, report_sql)
    )
    assert_warehouse_matches_reference(
        TableStore(spark, str(tmp_path / "warehouse")), merged_dir
    )


@pytest.mark.parametrize("source", ["staged tables", "warehouse"])
def test_dashboard_publishes_all_reports(spark, awkward_dir, loaded, tmp_path, source):
    store = TableStore(spark, str(tmp_path))
    store.write("rpt_sales_trend", spark.range(3))
    input_dir = loaded.folder if source == "warehouse" else awkward_dir
    row_counts = dict(publish_dashboard(spark, input_dir, store.folder).collect())
    assert len(row_counts) == 18
    for name, count in row_counts.items():
        report = name.replace("rpt_", "reports/").replace("age_group", "age_groups")
        assert_agrees(store.read(name), awkward_dir, report)
        assert count == len(expected(awkward_dir, report))


def test_stock_report_runs_on_stored_fact_table(spark, loaded, awkward_dir):
    assert_agrees(
        run_stock_inbound(spark, loaded.folder), awkward_dir, "reports/stock_inbound"
    )


def test_failed_reconciliation_preserves_previous_dashboard(
    spark, awkward_dir, tmp_path, monkeypatch
):
    store = TableStore(spark, str(tmp_path))
    for name in ("rpt_sales_trend", "rpt_employee_gender"):
        store.write(name, spark.range(3))
    original_files = list_data_files(store.folder)
    monkeypatch.setitem(
        dashboard.BY_SELLER,
        "rpt_employee_gender",
        lambda star: star.totals(["gender"]).limit(1),
    )
    with pytest.raises(ReconciliationError, match="totals"):
        publish_dashboard(spark, awkward_dir, store.folder)
    assert (
        list_data_files(store.folder) == original_files
        and store.read("rpt_sales_trend").count() == 3
    )


def test_scan_count_stays_low_with_large_dimensions(
    spark, awkward_dir, nothing_is_small, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    assert (
        count_table_scans(
            spark,
            "sales_history",
            lambda: publish_dashboard(spark, awkward_dir, store.folder).collect(),
        )
        == 3
    )
    assert (
        count_table_scans(
            spark, "fact_sales", lambda: load_warehouse(spark, awkward_dir).collect()
        )
        == 2
    )
    for report in ("category_mix_by_region", "employee_age_gender", "sales_trend"):
        assert_agrees(store.read(f"rpt_{report}"), awkward_dir, f"reports/{report}")


@pytest.fixture
def with_a_new_product(tmp_path):
    """Write inputs that add a presentation and remove a category, each of which sorts first."""
    products = [
        (*row[:2], "Soda" if row[2] == "Beer" else row[2], *row[3:])
        for row in awkward.TABLES["raw_products"]
    ]
    products.append((77, "", "Cola", "N", "5", "can"))
    return write_inputs(tmp_path / "in", **awkward.TABLES | {"raw_products": products})


@pytest.mark.parametrize("load", [load_dim_category, load_dim_presentation])
def test_partial_catalogue_reload_keeps_labels_consistent(
    spark, warehouse, with_a_new_product, load
):
    load(spark, with_a_new_product, warehouse.folder)
    result_df = Star.open(spark, warehouse.folder).totals(
        ["category", "container"], ["line_count"]
    )
    expected_sql = (
        "SELECT category, container, count(*) FROM described_facts GROUP BY ALL"
    )
    assert_rows_equal(result_df, ask(with_a_new_product, expected_sql))


def test_open_fails_when_categories_are_rekeyed_without_products(
    spark, warehouse, with_a_new_product
):
    WarehouseLoader(Inputs(spark, with_a_new_product), warehouse).dim_category()
    with pytest.raises(TableNotReadyError):
        Star.open(spark, warehouse.folder)
