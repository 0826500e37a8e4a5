"""Reporting views that combine batch-loaded fact tables with streamed rows.

Streams and batch loads read the same sources, so a streamed row is included only until a batch load stores it.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratehouse.scratch import materialize
from cratehouse.session import run_concurrently
from cratehouse.sources.logs import BatchLog
from cratehouse.sources.store import TableStore
from cratehouse.warehouse.sales import (
    MONTH_PARTITIONS,
    compute_control_totals,
    source_line,
)

LIVE_SALES_TABLE = "fact_sales_live"
LIVE_STOCK_TABLE = "fact_stock_live"
BATCH_COLUMN = "stream_batch"

# Composite reconciliation key: the sale date in the upper 32 bits and the batch month in the lower 32 bits.
_DAY_SHIFT = 32
_DAY_BATCH_KEY_EXPR = f"(shiftleft(bigint(zeroifnull(date_key)), {_DAY_SHIFT}) + zeroifnull(unix_date(batch_month) + {1 << 31}L))"


def all_sales(store: TableStore) -> DataFrame:
    """Return the stored sales fact plus any streamed sales that have not been loaded yet."""
    stored = store.read("fact_sales")
    log = BatchLog(store, LIVE_SALES_TABLE)
    return (
        stored
        if log.is_settled()
        else stored.unionByName(materialize(_unloaded_sales(log), "live-sales"))
    )


def read_all_stock(store: TableStore) -> DataFrame:
    """Return the stored stock fact plus streamed movements from files that have not been loaded yet."""
    stored = store.read("fact_stock")
    log = BatchLog(store, LIVE_STOCK_TABLE)
    return (
        stored
        if log.is_settled()
        else stored.union(_unloaded_stock(log).select(*stored.columns))
    )


def retire_loaded_batches(store: TableStore) -> None:
    """After a load, retire a stream's micro-batches if all their rows are in the fact table, so reports skip them."""
    streams = [
        ("fact_sales", LIVE_SALES_TABLE, _unloaded_sales),
        ("fact_stock", LIVE_STOCK_TABLE, _unloaded_stock),
    ]
    for fact_table, live_table, get_unloaded_rows in streams:
        log = BatchLog(store, live_table)
        batch_count = log.batches()
        if (
            batch_count > log.retired()
            and store.is_ready(fact_table)
            and get_unloaded_rows(log).isEmpty()
        ):
            log.retire(batch_count)


def restore_retired_batches(store: TableStore, live_table: str) -> None:
    """Restore retired micro-batches before a full overwrite, so rows missing from the new fact table stay visible."""
    log = BatchLog(store, live_table)
    if log.retired():
        log.retire(0)


def _unloaded_stock(log: BatchLog) -> DataFrame:
    loaded_files = log.store.read("fact_stock").select("file_id").dropna().distinct()
    return log.read().join(loaded_files, "file_id", "left_anti")


def _unloaded_sales(log: BatchLog) -> DataFrame:
    """Return streamed sales lines minus stored ones, preserving duplicates as in ``EXCEPT ALL``.

    Only partitions with unretired rows are scanned. A (day, batch) group is skipped if its control totals match
    on both sides. The rest are compared row by row only on days that still have unreconciled stored rows.
    """
    streamed = log.read()
    unretired = streamed.where(F.col(BATCH_COLUMN) >= log.retired())
    in_partitions = log.partitions_of(unretired) & log.store.partitions_of(
        "fact_sales", unretired, MONTH_PARTITIONS
    )
    dfs = streamed.drop(BATCH_COLUMN).where(in_partitions), log.store.read(
        "fact_sales"
    ).where(in_partitions)
    live_totals, fact_totals = run_concurrently(
        log.store.spark, [partial(_control_totals_by_day_batch, df) for df in dfs]
    )
    diff_keys = {
        key
        for key in live_totals | fact_totals
        if live_totals.get(key) != fact_totals.get(key)
    }
    live_days, fact_days = (
        {key >> _DAY_SHIFT for key in diff_keys & set(totals)}
        for totals in (live_totals, fact_totals)
    )
    overlap_days = live_days & fact_days
    overlap_keys = {key for key in diff_keys if key >> _DAY_SHIFT in overlap_days}
    unmatched = dfs[0].where(
        _day_batch_filter(diff_keys.intersection(live_totals) - overlap_keys)
    )
    return unmatched.union(
        _subtract_stored_rows(
            *(df.where(_day_batch_filter(overlap_keys)) for df in dfs)
        )
    )


def _control_totals_by_day_batch(sales: DataFrame) -> dict[int, list]:
    return {
        key: totals
        for key, *totals in compute_control_totals(
            sales, F.expr(_DAY_BATCH_KEY_EXPR)
        ).collect()
    }


def _day_batch_filter(keys: Collection[int]) -> Column:
    return F.expr(
        f"{_DAY_BATCH_KEY_EXPR} IN ({', '.join(f'{key}L' for key in sorted(keys))})"
        if keys
        else "false"
    )


def _subtract_stored_rows(streamed: DataFrame, stored: DataFrame) -> DataFrame:
    stored_counts = stored.groupBy(source_line(stored).alias("line")).agg(
        F.count("*").alias("held")
    )
    streamed_counts = streamed.groupBy(
        source_line(streamed).alias("line"), *streamed.columns
    ).count()
    window_spec = "PARTITION BY line ORDER BY customer_key, employee_key, unit_price ROWS UNBOUNDED PRECEDING"
    extra_count = F.expr(
        f"least(count, sum(count) OVER ({window_spec}) - zeroifnull(held))"
    )
    joined = streamed_counts.join(stored_counts, "line", "left").withColumn(
        "extra", extra_count
    )
    return (
        joined.where("extra > 0")
        .selectExpr("*", "explode(sequence(1, extra))")
        .select(*streamed.columns)
    )
