"""Builders for the two fact tables: sales lines and inbound stock movements."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratehouse.functions.bands import age_group
from cratehouse.functions.dates import date_key
from cratehouse.operators.members import UNKNOWN_KEY
from cratehouse.operators.sizes import (
    broadcast_if_small,
    fits_broadcast_limit,
    can_broadcast_dimension,
    get_shuffle_partitions,
    source_bytes,
)
from cratehouse.warehouse.cleaning import clean_staged
from cratehouse.warehouse.sales import MONTH_PARTITIONS
from cratehouse.warehouse.star import Star

FACT_SALES_COLUMNS = (
    *("source_system", "invoice_id", "line_no", "date_key", "sale_date", "sale_year"),
    *(
        "customer_key",
        "employee_key",
        "product_key",
        "quantity",
        "unit_price",
        "amount",
        "liters",
    ),
    *("customer_age", "employee_age", "employee_tenure", "age_group"),
)

# The fact table also stores volume, which is faster to aggregate than liters, and unmatched source ids, so that
# their keys can be backfilled later. It is partitioned by sale month and by the monthly batch of live-system
# sales, so that a backfill or batch load overwrites only the affected partitions.
_UNLISTED_ID_COLUMNS = (
    "unlisted_customer_id",
    "unlisted_employee_id",
    "unlisted_product_id",
)
_MAINTENANCE_ATTRIBUTES = (
    "volume_cm3",
    *_UNLISTED_ID_COLUMNS,
    "sale_month",
    "batch_month",
)

# Most months have a few sales with unmatched ids. A separate partition avoids a full rewrite for each late-arriving
# dimension member. Rows stay there after a backfill, so this flag does not mean that a row is still unmatched.
UNLISTED_PARTITION_COLUMN = "set_apart"
SALES_MAINTENANCE_COLUMNS = (*_MAINTENANCE_ATTRIBUTES, UNLISTED_PARTITION_COLUMN)
FACT_SALES_PARTITIONS = (UNLISTED_PARTITION_COLUMN, *MONTH_PARTITIONS)

# Stock movements also store any unmatched product id, their source file id (to avoid double-counting a file that
# was also streamed) and, for incremental loads, the id of the latest file in the delivery.
STOCK_MAINTENANCE_COLUMNS = ("file_id", "unlisted_product_id", "delivery")
FACT_STOCK_PARTITIONS = ("movement_year", "delivery")

_PERSON_ATTRIBUTES = (
    *("customer_key", "unlisted_customer_id", "customer_age"),
    *("employee_key", "unlisted_employee_id", "employee_age", "employee_tenure"),
)

# About eight million sales, so that each task still writes a file of several megabytes per monthly partition.
_SOURCE_BYTES_PER_TASK = 64 << 20


def fact_sales(star: Star) -> DataFrame:
    """Build the sales fact with one row per sales line, including price, ages and tenure as of the sale date.

    These point-in-time values are stored so that later birthdays and price changes do not alter historical rows.
    """
    return with_unlisted_partition(_join_keys_and_prices(star))


def with_unlisted_partition(sales: DataFrame) -> DataFrame:
    """Add the partition column that isolates sales with an unmatched dimension id."""
    return sales.withColumn(
        UNLISTED_PARTITION_COLUMN, F.coalesce(*_UNLISTED_ID_COLUMNS).isNotNull()
    )


def fact_stock(
    movements: DataFrame, products: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build one row per staged movement: the ``keep`` columns, followed by parsed values and dimension keys.

    No stock balance is derived because movements are inbound only and cover different years than the sales.
    """
    product_keys = broadcast_if_small(products.select("product_key"))
    return (
        clean_staged(movements, "raw_stock")
        .join(product_keys, F.expr("product_id = product_key"), "left")
        .select(
            *keep,
            date_key("movement_date").alias("date_key"),
            "movement_date",
            F.year("movement_date").alias("movement_year"),
            F.expr(f"coalesce(product_key, {UNKNOWN_KEY}) AS product_key"),
            "quantity",
        )
    )


def build_stored_fact_stock(
    movements: DataFrame,
    products: DataFrame,
    keep: Sequence[str] = (),
    delivery: int | None = None,
) -> DataFrame:
    """Build :func:`fact_stock` with its maintenance columns. ``movements`` must have a ``file_id`` column."""
    stock = fact_stock(movements, products, ["file_id", *keep, "product_id"])
    unmatched_id = F.when(F.col("product_key") == UNKNOWN_KEY, F.col("product_id"))
    maintenance_columns = {
        "unlisted_product_id": unmatched_id,
        "delivery": F.lit(delivery).cast("bigint"),
    }
    return stock.withColumns(maintenance_columns).drop("product_id")


def _join_keys_and_prices(star: Star) -> DataFrame:
    columns = (*FACT_SALES_COLUMNS, *_MAINTENANCE_ATTRIBUTES)
    lookups = star.lookups
    if can_broadcast_dimension(lookups.customers) and can_broadcast_dimension(
        lookups.employees
    ):
        return star.sales(*columns)
    # After a shuffle join, every task would write a small file to every partition. Rebalancing by day
    # produces full-sized files whose date statistics enable data skipping.
    rebalance_hint = ("rebalance", "sale_date", "batch_month")
    if not (
        fits_broadcast_limit(lookups.products) and fits_broadcast_limit(lookups.prices)
    ):
        return star.sales(*columns).hint(*rebalance_hint)
    if not fits_broadcast_limit(star.lines):
        # Reshuffling a large input takes more disk than the fact table. Limit the file count with fewer, larger tasks.
        return star.sales(*columns, tasks=_num_write_tasks(star))
    # Add the columns that need no shuffle after the rebalance, which keeps the widest columns out of it.
    rebalanced = (
        star.attach(*_PERSON_ATTRIBUTES)
        .lines.drop("customer_id", "employee_id")
        .hint(*rebalance_hint)
    )
    return Star(
        rebalanced.withColumn("age_group", age_group(F.col("customer_age"))), lookups
    ).sales(*columns)


def _num_write_tasks(star: Star) -> int:
    """Return the task count for the join and write: a multiple of the core count, capped at the shuffle partitions."""
    cores = star.lines.sparkSession.sparkContext.defaultParallelism
    input_bytes = sum(
        map(source_bytes, (star.lines, star.lookups.customers, star.lookups.employees))
    )
    return min(
        max(ceil(input_bytes / _SOURCE_BYTES_PER_TASK / cores), 1) * cores,
        get_shuffle_partitions(star.lines),
    )
