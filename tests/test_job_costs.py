"""Test that load and repair jobs avoid unnecessary sorts and shuffles of sales data."""

import re
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest

from cratehouse import Star
from cratehouse.analytics.extracts import run_sales_archive
from cratehouse.plans import dashboard
from cratehouse.plans.catalogue import extend_catalogue
from cratehouse.plans.delivery import apply_delivery
from cratehouse.plans.reconcile import reconcile_fact_sales
from cratehouse.plans.repairs import (
    rederive_sales,
    rekey_late_customers,
    rekey_late_sellers,
    restate_late_prices,
)
from cratehouse.plans.warehouse import load_fact_sales, load_warehouse
from cratehouse.session import temporary_settings
from cratehouse.sources.store import TableStore
from cratehouse.streaming.facts import run_sales_fact
from cratehouse.warehouse.facts import SALES_MAINTENANCE_COLUMNS, fact_sales
from cratehouse.warehouse.live import all_sales
from tests import awkward, crowded
from tests.support import (
    assert_agrees,
    assert_written_unsorted,
    list_data_files,
    capture_executed_plans,
    measure_sales_shuffle_ratio,
    write_inputs,
)

LATE_CUSTOMER, LATE_SELLER, BEER = 70, 50, 5
TABLES = awkward.TABLES | {
    "sales_history": [
        (1, 1, date(2007, 3, 3), LATE_CUSTOMER, 2, product_id, 4)
        for product_id in (1, BEER)
    ],
    "sales_current": [
        (1, 1, datetime(2009, 5, 5), 3, LATE_SELLER, 1, 2, None, datetime(2009, 6, 6))
    ],
    "raw_stock": [(BEER, "2003-03-03", "12")],
    "raw_prices": [
        (1, date(2007, 1, 1), Decimal(2), None),
        (1, date(2007, 3, 1), Decimal(3), datetime(2010, 5, 1)),
    ],
}


@pytest.fixture
def inputs(tmp_path):
    return write_inputs(tmp_path / "in", **TABLES)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_price_restatement_does_not_sort_sales(spark, inputs, out):
    assert_written_unsorted(
        spark, "fact_sales", partial(restate_late_prices, spark, inputs, out)
    )


def test_sales_shuffle_excludes_measures_when_broadcast_is_disabled(spark, awkward_dir):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sales_df = fact_sales(Star.from_staging(spark, awkward_dir)).drop(
            *SALES_MAINTENANCE_COLUMNS
        )
        (plan,) = capture_executed_plans(
            spark, partial(assert_agrees, sales_df, awkward_dir, "warehouse/fact_sales")
        )
    rebalance_inputs = re.findall(r"Input .*\nArguments: .*REBALANCE", plan)
    assert rebalance_inputs and not any(
        re.search("amount|liters|age_group", columns) for columns in rebalance_inputs
    )


def test_apply_delivery_does_not_sort_sales(spark, inputs, out, tmp_path):
    load_warehouse(
        spark, write_inputs(tmp_path / "before", **TABLES | {"sales_current": []}), out
    )
    assert_written_unsorted(
        spark, "fact_sales", partial(apply_delivery, spark, inputs, out)
    )


def test_rekeying_sellers_does_not_sort_sales(spark, inputs, out):
    assert_written_unsorted(
        spark, "fact_sales", partial(rekey_late_sellers, spark, inputs, out)
    )


def test_rekeying_customers_does_not_sort_sales(spark, inputs, out):
    assert_written_unsorted(
        spark, "fact_sales", partial(rekey_late_customers, spark, inputs, out)
    )


def test_dashboard_aggregates_one_row_per_customer_across_categories(spark, inputs):
    by_customer, *_ = dashboard._build_aggregate_stars(Star.from_staging(spark, inputs))
    assert sorted(row.customer_key for row in by_customer.lines.collect()) == [-1, 3]


def test_extend_catalogue_does_not_sort_sales(spark, inputs, out, tmp_path):
    initial_products = [
        product for product in TABLES["raw_products"] if product[0] != BEER
    ]
    load_warehouse(
        spark,
        write_inputs(
            tmp_path / "before", **TABLES | {"raw_products": initial_products}
        ),
        out,
    )
    assert_written_unsorted(
        spark, "fact_sales", partial(extend_catalogue, spark, inputs, out)
    )


def test_streamed_sales_use_window_deduplication_only_for_partially_loaded_batches(
    spark, out, tmp_path
):
    def write_inputs_recorded_in(*months):
        sale_times = (datetime(2009, 5, 5), None)
        lines = [
            (1, 1, sold_at, 3, 1, 1, 2, None, datetime(2009, month, 6))
            for month in months
            for sold_at in sale_times
        ]
        return write_inputs(
            tmp_path / f"in{len(months)}", **TABLES | {"sales_current": lines}
        )

    full_input_dir = write_inputs_recorded_in(5, 7, 7)
    run_sales_fact(spark, full_input_dir, out)
    for loaded_months, expect_window in (((), False), ((5,), False), ((5, 7), True)):
        load_fact_sales(spark, write_inputs_recorded_in(*loaded_months), out)
        read_all_sales = partial(all_sales, TableStore(spark, out))
        assert (
            any(
                "Window" in plan
                for plan in capture_executed_plans(spark, read_all_sales)
            )
            == expect_window
        )
        assert_agrees(
            read_all_sales().drop(*SALES_MAINTENANCE_COLUMNS),
            full_input_dir,
            "warehouse/fact_sales",
        )


def test_reconciliation_sizes_partitions_by_rows_per_task(
    spark, inputs, out, tmp_path, monkeypatch
):
    monkeypatch.setattr("cratehouse.plans.reconcile._ROWS_PER_TASK", 4, raising=False)
    load_fact_sales(spark, inputs, out)
    missing_sales = [
        (invoice_id, 1, date(2008, 4, 4), 3, 1, 1, 2) for invoice_id in range(50)
    ]
    updated_dir = write_inputs(
        tmp_path / "fuller",
        **TABLES | {"sales_history": TABLES["sales_history"] + missing_sales},
    )
    plans = "".join(
        capture_executed_plans(
            spark, partial(reconcile_fact_sales, spark, updated_dir, out)
        )
    )
    assert set(re.findall(r"(\d+)\), REPARTITION_BY_NUM", plans)) == {"13"}


def test_archiving_does_not_sort_sales(spark, inputs, out):
    assert_written_unsorted(
        spark, "sales_archive", partial(run_sales_archive, spark, inputs, out)
    )


def test_apply_delivery_shuffles_only_sales_of_changed_customers(
    spark, crowded_dir, out
):
    assert (
        measure_sales_shuffle_ratio(
            spark, crowded_dir, partial(load_warehouse, spark, crowded_dir, out)
        )
        < 1.6
    )
    assert (
        measure_sales_shuffle_ratio(
            spark, crowded_dir, partial(apply_delivery, spark, crowded_dir, out)
        )
        < 0.5
    )


def test_dimension_date_corrections_propagate_to_sales_when_broadcast_is_disabled(
    spark, out, tmp_path
):
    def write_inputs_with_dates(name, *dates):
        people = [
            (person_id, day) for person_id, day in enumerate(dates) if day != "unlisted"
        ]
        sale_dates = [
            None,
            *(
                date(year, 6, day)
                for year in (2007, 2008)
                for day in (1, 14, 15, 16, 30)
            ),
        ]
        id_pairs = [
            pair
            for person_id in (None, -1, *range(len(dates)))
            for pair in ((person_id, 0), (0, person_id), (person_id, person_id))
        ]
        tables = {
            "raw_customers": [
                (person_id, person_id, "", "R", day, None, None, None)
                for person_id, day in people
            ],
            "raw_employees": [
                (person_id, person_id, "", "F", "1960-01-01", day)
                for person_id, day in people
            ],
            "sales_history": [
                (1, 1, day, *pair, 1, 4) for day in sale_dates for pair in id_pairs
            ],
        }
        return write_inputs(tmp_path / name, **TABLES | tables)

    early, late = "1980-06-15", "2008-06-15"
    before_dir = write_inputs_with_dates(
        "before", early, early, early, early, None, late, late, early, "unlisted"
    )
    after_dir = write_inputs_with_dates(
        "after",
        early,
        "1980-06-14",
        "1980-06-16",
        None,
        early,
        "2008-06-14",
        "2008-06-16",
        "unlisted",
        early,
    )
    load_fact_sales(spark, before_dir, out)
    store = TableStore(spark, out)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rederive_sales(store, Star.from_staging(spark, after_dir).lookups)
    assert_agrees(
        store.read("fact_sales").drop(*SALES_MAINTENANCE_COLUMNS),
        after_dir,
        "warehouse/fact_sales",
    )


def test_rekeying_sellers_shuffles_sales_once_with_large_customer_dimension(
    spark, crowded_dir, out
):
    def rekey():
        assert [
            sale.employee_key
            for sale in rekey_late_sellers(spark, crowded_dir, out).collect()
        ] == [LATE_SELLER]

    assert measure_sales_shuffle_ratio(spark, crowded_dir, rekey) < 1.6


def test_rekeying_customers_shuffles_sales_once_with_large_customer_dimension(
    spark, crowded_dir, out
):
    def rekey():
        (rekeyed_sale,) = rekey_late_customers(spark, crowded_dir, out).collect()
        assert rekeyed_sale.customer_key == LATE_CUSTOMER

    assert measure_sales_shuffle_ratio(spark, crowded_dir, rekey) < 1.6


def test_extend_catalogue_does_not_shuffle_sales_with_large_customer_dimension(
    spark, crowded_dir, out, tmp_path
):
    initial_products = [
        product for product in TABLES["raw_products"] if product[0] != BEER
    ]
    load_warehouse(
        spark,
        write_inputs(
            tmp_path / "before", **crowded.TABLES | {"raw_products": initial_products}
        ),
        out,
    )
    assert (
        measure_sales_shuffle_ratio(
            spark, crowded_dir, partial(extend_catalogue, spark, crowded_dir, out)
        )
        < 0.1
    )
    sales_df = (
        TableStore(spark, out).read("fact_sales").drop(*SALES_MAINTENANCE_COLUMNS)
    )
    assert_agrees(sales_df, crowded_dir, "warehouse/fact_sales")


def test_rekeying_does_not_rewrite_unaffected_files_in_same_month(spark, out, tmp_path):
    customer_ids = [LATE_CUSTOMER, LATE_CUSTOMER, 999, None, *[3] * 20]
    sales_tables = {
        "sales_history": [
            (1, 1, date(2007, 3, 3), customer_id, 1, 1, 4)
            for customer_id in customer_ids
        ],
        "sales_current": [],
    }
    input_dir = write_inputs(tmp_path / "in", **TABLES | sales_tables)
    fact_path = TableStore(spark, out).path("fact_sales")
    load_fact_sales(spark, input_dir, out)
    files_before = list_data_files(fact_path)
    assert [
        sale.customer_key
        for sale in rekey_late_customers(spark, input_dir, out).collect()
    ] == [LATE_CUSTOMER] * 2
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(fact_path) - files_before
        )
        == 3
    )
    assert TableStore(spark, out).read("fact_sales").count() == len(customer_ids)


def test_rekeyed_sale_is_not_treated_as_drift_or_double_counted_with_streamed_copy(
    spark, out, tmp_path
):
    line = (
        1,
        1,
        datetime(2009, 5, 5),
        LATE_CUSTOMER,
        1,
        1,
        2,
        None,
        datetime(2009, 6, 6),
    )
    sales_tables = {"sales_history": [], "sales_current": [line]}
    store = TableStore(spark, out)
    rekey_late_customers(
        spark, write_inputs(tmp_path / "in", **awkward.TABLES | sales_tables), out
    )
    merged_dir = write_inputs(
        tmp_path / "merged", **awkward.TABLES_AFTER_DELIVERY | sales_tables
    )
    run_sales_fact(spark, merged_dir, out)
    assert all_sales(store).count() == 1

    files_before = list_data_files(store.path("fact_sales"))
    reconcile_fact_sales(spark, merged_dir, out)
    assert list_data_files(store.path("fact_sales")) == files_before
    duplicates_dir = write_inputs(
        tmp_path / "twice",
        **awkward.TABLES_AFTER_DELIVERY | sales_tables | {"sales_current": [line] * 2},
    )
    reconcile_fact_sales(spark, duplicates_dir, out)
    assert_agrees(
        store.read("fact_sales").drop(*SALES_MAINTENANCE_COLUMNS),
        duplicates_dir,
        "warehouse/fact_sales",
    )
