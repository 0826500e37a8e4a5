"""Correct stored sales for late-arriving dimension records and prices.

Repairs are idempotent. They rewrite only the partitions that contain affected sales, and validate the new
partitions before replacing the stored ones.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.measures import MONEY_TYPE, total
from cratehouse.operators.joins import split_by_bitmap_filter
from cratehouse.operators.members import is_known
from cratehouse.operators.sizes import broadcast_if_small, can_broadcast_dimension
from cratehouse.plans.checks import require_reconciled
from cratehouse.plans.upserts import upsert_dim_customer, upsert_dim_employee
from cratehouse.plans.warehouse import write_fact_sales
from cratehouse.scratch import materialize
from cratehouse.session import run_concurrently
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.logs import BatchLog
from cratehouse.sources.store import TableStore
from cratehouse.warehouse.columns import ATTRIBUTES
from cratehouse.warehouse.facts import FACT_SALES_PARTITIONS
from cratehouse.warehouse.live import LIVE_SALES_TABLE, LIVE_STOCK_TABLE, all_sales
from cratehouse.warehouse.lookups import Lookups, StagedLookups, StoredLookups
from cratehouse.warehouse.price_editions import (
    PRICE_SNAPSHOTS_TABLE,
    find_changed_price_intervals,
    save_price_snapshot,
    mark_prices_applied,
)
from cratehouse.warehouse.sales import source_ids
from cratehouse.warehouse.star import Star

# Fact columns derived from the customer and employee dimensions.
PERSON_COLUMNS = {
    "customer": ("customer_key", "customer_age", "age_group"),
    "employee": ("employee_key", "employee_age", "employee_tenure"),
}

# Maps each change metric to the sales columns compared to detect that change.
CHANGE_METRIC_COLUMNS = {
    "rekeyed_lines": ("customer_key", "employee_key"),
    "reaged_lines": ("customer_age", "employee_age", "employee_tenure"),
    "repriced_lines": ("unit_price",),
}

_MAX_DAYS = 2**31 - 1


def rekey_sales(store: TableStore, person_type: str) -> DataFrame:
    """Retry the dimension lookup for unmatched ``customer`` or ``employee`` IDs; return the repaired sales.

    Only unmatched sales are joined. Loads partition them separately, so other sales in those months are not rewritten.
    """
    unlisted_id_column = f"unlisted_{person_type}_id"
    lookups = StoredLookups(store)

    def retry_lookup(sales: DataFrame) -> DataFrame:
        unmatched = sales.where(f"{unlisted_id_column} IS NOT NULL").drop(
            *PERSON_COLUMNS[person_type]
        )
        star = Star(
            unmatched.withColumnRenamed(unlisted_id_column, f"{person_type}_id"),
            lookups,
        )
        return materialize(star.sales(*sales.columns), "rekeyed")

    def repair_table(name: str, rekeyed: DataFrame) -> None:
        corrected = (
            store.read(name).where(f"{unlisted_id_column} IS NULL").union(rekeyed)
        )
        _rewrite_affected_partitions(
            store,
            name,
            corrected,
            affected=rekeyed.where(is_known(f"{person_type}_key")),
        )

    return _repair_sales_tables(store, retry_lookup, repair_table).where(
        is_known(f"{person_type}_key")
    )


def reprice_sales(store: TableStore, lookups: Lookups) -> DataFrame:
    """Restate all sales using the prices in ``lookups``; return the changes by product and month.

    The price histories are compared first, so only months and products with a price change are read.
    """
    candidate_filter = _price_change_filter(store, lookups.prices)

    def reprice(sales: DataFrame) -> DataFrame:
        old_sales = sales.withColumnsRenamed(
            {"unit_price": "old_price", "amount": "old_amount"}
        )
        return Star(old_sales, lookups).sales(
            *old_sales.columns, "unit_price", "amount"
        )

    def find_changes(sales: DataFrame) -> DataFrame:
        changed_sales = reprice(sales.where(candidate_filter)).where(
            "NOT unit_price <=> old_price"
        )
        aggregates = (
            F.count("*").alias("lines"),
            F.sum("old_amount").alias("old"),
            F.sum("amount").alias("new"),
        )
        return materialize(
            changed_sales.groupBy("product_key", *FACT_SALES_PARTITIONS).agg(
                *aggregates
            ),
            "repriced",
        )

    def repair_table(name: str, table_changes: DataFrame) -> None:
        stored = store.read(name)
        _rewrite_affected_partitions(
            store, name, reprice(stored).select(*stored.columns), affected=table_changes
        )

    save_price_snapshot(store, lookups.prices)
    changes = _repair_sales_tables(store, find_changes, repair_table).withColumnRenamed(
        "sale_month", "period"
    )
    mark_prices_applied(store, lookups.prices)
    return changes.groupBy("product_key", "period").agg(
        total("lines").alias("line_count"),
        total("old", MONEY_TYPE).alias("old_amount"),
        total("new", MONEY_TYPE).alias("new_amount"),
    )


def rederive_sales(
    store: TableStore,
    lookups: Lookups,
    suspect: Column | None = None,
    by: Sequence[str] = ("customer_key",),
) -> DataFrame:
    """Recompute all sales, or only those matching ``suspect``, from their source values and write the changes.

    Returns the count for each metric in ``CHANGE_METRIC_COLUMNS``, grouped by partition and the new values of ``by``.

    A customer or employee dimension that is too large to broadcast is first compared with aggregated sales to find
    members with stale values. Only those members' sales are shuffled for the join.
    """
    suspect = F.lit(True) if suspect is None else suspect
    candidate_dfs = [
        store.read(name).where(suspect)
        for name in ["fact_sales", *BatchLog(store, LIVE_SALES_TABLE).tables()]
    ]
    stale_ids_by_type = {
        person_type: _find_stale_person_ids(candidate_dfs, lookups, person_type)
        for person_type, dimension in (
            ("customer", lookups.customers),
            ("employee", lookups.employees),
        )
        if not can_broadcast_dimension(dimension)
    }

    def rederive(sales: DataFrame) -> DataFrame:
        lines = sales.where(suspect).withColumns(
            source_ids(sales) | {"old": F.struct(*sales.columns)}
        )
        subsets = []
        derived_columns = ATTRIBUTES.keys() - FACT_SALES_PARTITIONS
        for person_type, stale_ids in stale_ids_by_type.items():
            if not stale_ids.isEmpty():
                candidate_lines, lines = split_by_bitmap_filter(
                    lines, stale_ids, f"{person_type}_id", "outdated_id"
                )
                subsets.append(candidate_lines.drop(*derived_columns))
            derived_columns = derived_columns.difference(
                _stored_person_columns(person_type)
            )
        subsets.append(lines.drop(*derived_columns))
        return reduce(
            DataFrame.union,
            [Star(subset, lookups).sales(*sales.columns, "old") for subset in subsets],
        )

    def find_changes(sales: DataFrame) -> DataFrame:
        counts = [
            F.count_if(_any_column_changed(columns)).alias(metric)
            for metric, columns in CHANGE_METRIC_COLUMNS.items()
        ]
        # With a plain filter, codegen would fuse the lookup joins into one method too large for the JVM to compile.
        changed_sales = (
            rederive(sales)
            .withColumn(
                "differs", F.explode(F.array(_any_column_changed(sales.columns)))
            )
            .where("differs")
        )
        return materialize(
            changed_sales.groupBy(*by, *FACT_SALES_PARTITIONS).agg(*counts), "changes"
        )

    def repair_table(name: str, table_changes: DataFrame) -> None:
        stored = store.read(name).where(store.partitions_of(name, table_changes))
        _rewrite_affected_partitions(
            store,
            name,
            stored.where(~suspect).union(rederive(stored).drop("old")),
            affected=table_changes,
        )

    save_price_snapshot(store, lookups.prices)
    return _repair_sales_tables(store, find_changes, repair_table)


def rekey_movements(store: TableStore) -> None:
    """Backfill the keys of late-arriving products on stock movements, including streamed ones."""
    products = store.read("dim_product").where(is_known("product_key"))
    product_keys = broadcast_if_small(products.selectExpr("product_key AS listed"))
    key_updates = {
        "product_key": F.coalesce("listed", "product_key"),
        "unlisted_product_id": F.nullif("unlisted_product_id", "listed"),
    }
    for name in ["fact_stock", *BatchLog(store, LIVE_STOCK_TABLE).tables()]:
        joined = store.read(name).join(
            product_keys, F.expr("unlisted_product_id = listed"), "left"
        )
        _rewrite_affected_partitions(
            store,
            name,
            joined.withColumns(key_updates).drop("listed"),
            affected=joined.where("listed IS NOT NULL"),
        )


def rekey_late_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered customers, then rekey their sales that were assigned to the unknown customer."""
    return _merge_and_rekey(
        spark, data_dir, output_dir, "customer", upsert_dim_customer
    )


def rekey_late_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered sellers, then rekey their sales that were assigned to the unknown seller."""
    return _merge_and_rekey(
        spark, data_dir, output_dir, "employee", upsert_dim_employee
    )


def restate_late_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    closed_on: date = date(2010, 1, 1),
) -> DataFrame:
    """Reprice the stored sales after backdated price corrections and report what changed.

    If there is no sales fact yet, it is first built using only the prices entered before ``closed_on``.
    """
    staged = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    if not store.is_ready("fact_sales"):
        lines = Star.from_staging(spark, data_dir).lines
        write_fact_sales(
            store, Star(lines, StagedLookups(staged, prices_entered_before=closed_on))
        )
    return reprice_sales(store, StagedLookups(staged))


def _merge_and_rekey(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    person_type: str,
    upsert: Callable[..., DataFrame],
) -> DataFrame:
    store = TableStore.at(spark, output_dir)
    tasks = [partial(upsert, spark, data_dir, store.folder)]
    if not store.is_ready("fact_sales"):
        tasks.append(
            partial(write_fact_sales, store, Star.from_staging(spark, data_dir))
        )
    run_concurrently(spark, tasks)
    sale_columns = ("source_system", "invoice_id", "line_no", "sale_date", "quantity")
    return rekey_sales(store, person_type).select(
        *sale_columns, *PERSON_COLUMNS[person_type]
    )


def _stored_person_columns(person_type: str) -> tuple[str, ...]:
    return (*PERSON_COLUMNS[person_type], f"unlisted_{person_type}_id")


def _any_column_changed(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"NOT {name} <=> old.{name}" for name in columns))


def _find_stale_person_ids(
    tables: Sequence[DataFrame], lookups: Lookups, person_type: str
) -> DataFrame:
    """Return the ``outdated_id`` of each customer or employee with a sale that does not match their current record.

    Age and tenure increase monotonically with the date. A stored value that is correct on its first and last sale
    dates is therefore correct on every date in between, so only those two dates are recomputed.
    """
    stored_columns = _stored_person_columns(person_type)
    id_column = f"{person_type}_id"
    sales = reduce(
        DataFrame.union,
        [table.select(*stored_columns, "sale_date") for table in tables],
    )
    boundary_dates = F.array_distinct(F.array(F.min("sale_date"), F.max("sale_date")))
    date_ranges = sales.groupBy(*stored_columns, F.isnull("sale_date")).agg(
        boundary_dates.alias("days")
    )
    boundary_rows = materialize(
        date_ranges.select(*stored_columns, F.explode("days").alias("sale_date")),
        "spans",
    )
    lines = boundary_rows.select(
        "sale_date",
        source_ids(boundary_rows)[id_column].alias(id_column),
        F.struct(*stored_columns).alias("old"),
    )
    stale_rows = (
        Star(lines, lookups)
        .sales(id_column, "old", *stored_columns)
        .where(_any_column_changed(stored_columns))
    )
    return materialize(
        stale_rows.selectExpr(f"{id_column} AS outdated_id").distinct(), "outdated"
    )


def _price_change_filter(store: TableStore, prices: DataFrame) -> Column:
    """Build a pushdown predicate for the products and contiguous month ranges with a price change."""
    if not store.is_ready(PRICE_SNAPSHOTS_TABLE):
        return F.lit(True)
    changed_intervals = materialize(
        find_changed_price_intervals(store, prices), "price-changes"
    )
    month_ranges = changed_intervals.selectExpr(
        f"coalesce(unix_date(trunc(since, 'month')), {-_MAX_DAYS})",
        f"coalesce(unix_date(last_day(until - 1)) + 1, {_MAX_DAYS})",
    )
    merged_ranges = []
    for start, end in sorted(month_ranges.distinct().collect()):
        if merged_ranges and start <= merged_ranges[-1][1]:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([start, end])
    range_predicates = [
        f"unix_date(sale_month) BETWEEN {start} AND {end - 1}"
        for start, end in merged_ranges
    ]
    product_ids = [
        product_id
        for (product_id,) in changed_intervals.select("product_id").distinct().collect()
    ]
    return F.expr(" OR ".join(["false", *range_predicates])) & F.col(
        "product_key"
    ).isin(product_ids)


def _repair_sales_tables(
    store: TableStore,
    find_changes: Callable[[DataFrame], DataFrame],
    repair_table: Callable[[str, DataFrame], None],
) -> DataFrame:
    """Repair the sales fact and the streamed sales tables; return the changes, counting a sale in both only once."""
    streamed_tables = BatchLog(store, LIVE_SALES_TABLE).tables()
    changes_by_table = {
        name: find_changes(store.read(name))
        for name in ["fact_sales", *streamed_tables]
    }
    all_changes = (
        find_changes(all_sales(store))
        if streamed_tables
        else changes_by_table["fact_sales"]
    )
    for name, table_changes in changes_by_table.items():
        repair_table(name, table_changes)
    return all_changes


def _rewrite_affected_partitions(
    store: TableStore, name: str, corrected: DataFrame, affected: DataFrame
) -> None:
    if not affected.isEmpty():
        partition_filter = store.partitions_of(name, affected)
        check = partial(
            require_reconciled,
            source=store.read(name).where(partition_filter),
            by=store.partition_columns(name),
        )
        store.rewrite(name, partition_filter, corrected.where(partition_filter), check)
