"""Conform sales lines from both source systems to a common schema and join their effective prices."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratehouse.operators.asof import join_as_of
from cratehouse.operators.members import UNKNOWN_KEY

HISTORY, CURRENT = "history", "current"

# Invoice numbers restarted with the live system, so invoices need a composite key.
INVOICE_KEY_COLUMNS = ("source_system", "invoice_id")

# Fact table partition columns derived from the sales line alone, independent of dimension lookups.
MONTH_PARTITIONS = ("sale_year", "sale_month", "batch_month")

_LINE_TYPES = {
    "invoice_id": "bigint",
    "line_no": "int",
    "sale_date": "date",
    "customer_id": "bigint",
    "employee_id": "bigint",
    "product_id": "bigint",
    "quantity": "int",
}
LINE_COLUMNS = ("source_system", *_LINE_TYPES)

# Column mappings for each source system. In the live system, batch_month is the month a line was recorded.
HISTORY_COLUMNS = {"batch_month": "date(NULL)"}
CURRENT_COLUMNS = {
    "invoice_id": "ticket",
    "line_no": "line",
    "sale_date": "sold_on",
    "customer_id": "buyer",
    "employee_id": "seller",
    "product_id": "item",
    "quantity": "units",
    "batch_month": "trunc(date(recorded_at), 'month')",
}


def conform_sales(
    sales: DataFrame, source_system: str, mapping: Mapping[str, str]
) -> DataFrame:
    """Conform sales lines to the common schema and tag them with their source system.

    ``mapping`` gives the SQL expression for each column that the source names differently, and for any
    extra columns to include.
    """
    common_exprs = [
        f"CAST({mapping.get(name, name)} AS {dtype}) AS {name}"
        for name, dtype in _LINE_TYPES.items()
    ]
    extra_exprs = [
        f"{expr} AS {name}" for name, expr in mapping.items() if name not in _LINE_TYPES
    ]
    return sales.selectExpr(
        f"{source_system!r} AS source_system", *common_exprs, *extra_exprs
    )


def conform_history(history: DataFrame) -> DataFrame:
    """Conform sales from the legacy system to the common schema."""
    return conform_sales(history, HISTORY, HISTORY_COLUMNS)


def conform_current(current: DataFrame) -> DataFrame:
    """Conform batch or streaming sales from the live system to the common schema."""
    return conform_sales(current, CURRENT, CURRENT_COLUMNS)


def union_sales(history: DataFrame, current: DataFrame) -> DataFrame:
    """Union sales from both systems. Duplicates are kept because they are indistinguishable from repeat sales."""
    return conform_history(history).unionByName(conform_current(current))


def source_ids(df: DataFrame) -> dict[str, Column]:
    """Return expressions for the source customer, employee and product ids of sales lines or fact rows."""

    def source_id_expr(dimension: str) -> Column:
        if f"{dimension}_key" not in df.columns:
            return F.col(f"{dimension}_id")
        return F.expr(
            f"IF({dimension}_key = {UNKNOWN_KEY}, unlisted_{dimension}_id, {dimension}_key)"
        )

    return {
        f"{dimension}_id": source_id_expr(dimension)
        for dimension in ("customer", "employee", "product")
    }


def source_line(df: DataFrame) -> Column:
    """Return a struct of source values that is identical for a sales line and its fact row."""
    id_columns = [
        F.coalesce(expr, F.lit(UNKNOWN_KEY)).alias(name)
        for name, expr in source_ids(df).items()
    ]
    return F.struct("invoice_id", "line_no", "sale_date", *id_columns, "quantity")


def compute_control_totals(df: DataFrame, by: Column | str) -> DataFrame:
    """Compute the row count and a checksum of source values for each group of sales lines or fact rows."""
    checksum = F.sum(F.hash(source_line(df)))
    return df.groupBy(by).agg(F.count("*").alias("lines"), checksum.alias("checksum"))


def join_prices(
    sales: DataFrame, prices: DataFrame, *, on: str, oldest_as_fallback: bool
) -> DataFrame:
    """Join each sale to its price as of ``sale_date``, using column ``on`` as the product join key.

    Adds ``unit_price``, its equivalent ``price_cents``, ``valid_from`` and ``valid_to``. If prices share
    an effective date, the highest is used. With ``oldest_as_fallback``, a sale that predates its
    product's price history uses the earliest price.
    """
    price_history = prices.where("unit_price IS NOT NULL").selectExpr(
        "product_id",
        "effective_date",
        "unit_price",
        "bigint(unit_price * 100) AS price_cents",
    )
    return join_as_of(
        sales,
        price_history,
        on=on,
        at="sale_date",
        key="product_id",
        effective="effective_date",
        backfill=oldest_as_fallback,
    )
