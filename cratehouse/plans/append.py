"""Incremental loading of live sales into the fact table, batched by the month they were recorded.

Each batch has its own subpartition under every sale month it affects. Late-arriving sales are therefore
stored under their sale month, and rerunning a batch overwrites its rows instead of duplicating them.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.errors import ReconciliationError
from cratehouse.plans.checks import require_reconciled
from cratehouse.plans.warehouse import write_fact_sales
from cratehouse.session import run_concurrently
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.store import TableStore
from cratehouse.warehouse.facts import fact_sales
from cratehouse.warehouse.live import retire_loaded_batches
from cratehouse.warehouse.lookups import Lookups, resolve_lookups
from cratehouse.warehouse.price_editions import save_price_snapshot
from cratehouse.warehouse.sales import (
    conform_current,
    conform_history,
    compute_control_totals,
)
from cratehouse.warehouse.star import Star


def sync_live_sales(
    store: TableStore, current_sales: DataFrame, lookups: Lookups
) -> list[date]:
    """Sync the fact's live sales with ``current_sales``, the full live table, and return the synced batch months.

    Batches whose control totals differ are reloaded oldest first, regardless of age; the rest are left untouched.
    After an interrupted run the remaining batches still differ, so the next run picks them up.
    """
    lines = conform_current(current_sales)
    source_totals, target_totals = run_concurrently(
        store.spark,
        [
            partial(_control_totals_by_batch, rows)
            for rows in (lines, _read_live_system_sales(store))
        ],
    )
    if None in source_totals:
        raise ReconciliationError("a live sale without recorded_at belongs to no batch")
    changed_months = sorted(
        month
        for month in source_totals | target_totals
        if source_totals.get(month) != target_totals.get(month)
    )
    if changed_months:
        save_price_snapshot(store, lookups.prices)
        # Resolve keys and prices for the whole backlog in one pass to avoid joining the dimensions once per month.
        pending_lines = lines.where(_batch_month_filter(changed_months))
        backlog = TableStore.at(store.spark, None).write(
            "backlog",
            fact_sales(Star(pending_lines, lookups)),
            partition_by=["batch_month"],
            check=partial(require_reconciled, source=pending_lines, by=["batch_month"]),
        )
        for month in changed_months:
            batch_filter = _batch_month_filter([month])
            store.replace_partitions(
                "fact_sales",
                backlog.where(batch_filter),
                batch_filter if month in target_totals else None,
            )
        require_reconciled(_read_live_system_sales(store), lines, ["batch_month"])
    retire_loaded_batches(store)
    return changed_months


def append_fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the sales fact table and return its totals by batch month and sale month.

    If the fact table does not exist yet, it is initialized from the historical sales.
    """
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    lookups = resolve_lookups(store, inputs)
    if not store.is_ready("fact_sales"):
        write_fact_sales(
            store, Star(conform_history(inputs.read("sales_history")), lookups)
        )
    if sync_live_sales(store, inputs.read("sales_current"), lookups):
        # Sync once more to pick up sales recorded while the backlog was loading.
        sync_live_sales(store, inputs.read("sales_current"), lookups)
    star = Star(store.read("fact_sales"), lookups)
    return star.totals(
        ["batch_month", "sale_month"], ["line_count", "quantity", "amount"]
    )


def _read_live_system_sales(store: TableStore) -> DataFrame:
    return store.read("fact_sales").where("batch_month IS NOT NULL")


def _control_totals_by_batch(rows: DataFrame) -> dict[date, list]:
    return {
        month: totals
        for month, *totals in compute_control_totals(rows, "batch_month").collect()
    }


def _batch_month_filter(months: list[date]) -> Column:
    return F.col("batch_month").isin([F.expr(f"DATE'{month}'") for month in months])
