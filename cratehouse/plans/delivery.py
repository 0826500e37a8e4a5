"""Incrementally update a loaded warehouse with the source data delivered since the last load."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.measures import sum_measures
from cratehouse.operators.series import period_start
from cratehouse.operators.sizes import broadcast_if_small
from cratehouse.plans.append import sync_live_sales
from cratehouse.plans.checks import require_reconciled
from cratehouse.plans.repairs import CHANGE_METRIC_COLUMNS, rederive_sales
from cratehouse.plans.upserts import upsert_dim_customer, upsert_dim_employee
from cratehouse.plans.warehouse import require_facts_complete
from cratehouse.scratch import materialize
from cratehouse.sources.deliveries import stage_input
from cratehouse.sources.flat_files import decode_stock
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.store import TableStore
from cratehouse.warehouse.cleaning import clean_staged
from cratehouse.warehouse.delivered import with_typed_ids
from cratehouse.warehouse.facts import build_stored_fact_stock
from cratehouse.warehouse.live import read_all_stock
from cratehouse.warehouse.lookups import StoredLookups
from cratehouse.warehouse.price_editions import mark_prices_applied
from cratehouse.warehouse.star import Star


def load_new_stock_files(store: TableStore, inputs: Inputs) -> None:
    """Stage the delivered stock files and write those missing from the stock fact to separate partitions."""
    lines, _ = stage_input(inputs, store, "stock_files", decode_stock)
    loaded_file_ids = store.read("fact_stock").select("file_id").dropna().distinct()
    new_lines = with_typed_ids(lines, "product_id").join(
        loaded_file_ids, "file_id", "left_anti"
    )
    (max_file_id,) = new_lines.select(F.max("file_id")).first()
    if max_file_id is not None:
        check = partial(require_reconciled, source=clean_staged(new_lines, "raw_stock"))
        movements = build_stored_fact_stock(
            new_lines, store.read("dim_product"), delivery=max_file_id
        )
        store.rewrite("fact_stock", F.col("delivery") == max_file_id, movements, check)


def load_new_facts(store: TableStore, inputs: Inputs) -> None:
    """Load new sales and stock files, retire the matching streamed batches, and validate both fact tables."""
    load_new_stock_files(store, inputs)
    sync_live_sales(store, inputs.read("sales_current"), StoredLookups(store, inputs))
    require_facts_complete(store, inputs, deliveries=store)


def summarize_facts(store: TableStore) -> DataFrame:
    """Aggregate both fact tables by month and category, including streamed rows as the reports do."""
    star = Star.from_warehouse(store.spark, store.folder)
    sales = star.totals(
        ["sale_month", "category"], ["line_count", "quantity", "amount"]
    )
    stock = read_all_stock(store).join(
        broadcast_if_small(star.lookups.products), "product_key"
    )
    stock = stock.groupBy(period_start("movement_date", "month"), "category").agg(
        F.count("*"), *sum_measures("quantity")
    )
    summary = sales.selectExpr("'fact_sales'", "*").union(
        stock.selectExpr("'fact_stock'", "*", "NULL")
    )
    return summary.toDF(
        "table_name", "period", "category", "row_count", "quantity", "amount"
    )


def load_streamed_facts(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Load the sales and stock files that so far were only streamed; show both facts by month and category."""
    store = TableStore.at(spark, output_dir)
    load_new_facts(store, Inputs(spark, data_dir))
    return summarize_facts(store)


def apply_delivery(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Upsert customers and employees, correct stored sales and append new ones; count changes by month and region.

    ``data_dir`` holds the current source data. The resulting warehouse matches a full refresh, but only months
    with new or changed rows are written. Rerun the job to complete an interrupted run.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    for upsert in (upsert_dim_customer, upsert_dim_employee):
        upsert(spark, data_dir, store.folder)
    lookups = StoredLookups(store, inputs)
    group_columns = ["sale_month", "region"]

    changes = Star(rederive_sales(store, lookups), lookups).totals(
        group_columns, list(CHANGE_METRIC_COLUMNS)
    )
    mark_prices_applied(store, lookups.prices)
    totals_before = materialize(
        Star(store.read("fact_sales"), lookups).totals(group_columns, ["line_count"]),
        "lines",
    )
    load_new_facts(store, inputs)

    measures = ["line_count", "amount", "customer_age", "employee_tenure"]
    totals_after = (
        Star(store.read("fact_sales"), lookups)
        .totals(group_columns, measures)
        .withColumn("added_lines", F.col("line_count"))
    )
    metric_dfs = [
        totals_after,
        changes,
        totals_before.selectExpr(*group_columns, "-line_count AS added_lines"),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .withColumnsRenamed(
            {
                "sale_month": "period",
                "customer_age": "age_total",
                "employee_tenure": "tenure_total",
            }
        )
        .groupBy("period", "region")
        .agg(
            *sum_measures(
                "line_count",
                "added_lines",
                *CHANGE_METRIC_COLUMNS,
                "amount",
                "age_total",
                "tenure_total"
            )
        )
    )
