"""Conform newly delivered records to the warehouse schema and upsert them into dimensions.

Delivered records differ from staged ones in two ways: their IDs are strings, and the latest version
is the last record in the newest file.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratehouse.functions.text import read_integer
from cratehouse.warehouse.dimensions import (
    join_geography,
    get_latest_customers,
    get_latest_employees,
)


def with_typed_ids(records: DataFrame, *id_columns: str) -> DataFrame:
    """Parse the given string ID columns as bigint. Invalid values become null."""
    return records.withColumns(
        {name: read_integer(name, "bigint") for name in id_columns}
    )


def filter_invalid_id_records(records: DataFrame, id_column: str) -> DataFrame:
    """Return the records whose ID is missing, unparseable or negative, with their raw values."""
    return records.where(F.coalesce(read_integer(id_column, "bigint") < 0, F.lit(True)))


def delivered_customers(records: DataFrame, geography: DataFrame) -> DataFrame:
    """Return the latest record for each customer in a staged delivery, conformed to the dimension schema."""
    typed_df = with_typed_ids(records, "customer_id", "geo_id")
    return join_geography(
        get_latest_customers(typed_df, version="(file_id, record_no)"), geography
    )


def delivered_employees(records: DataFrame) -> DataFrame:
    """Return the latest record for each employee in a staged delivery, conformed to the dimension schema."""
    return get_latest_employees(
        with_typed_ids(records, "employee_id"), version="(file_id, row_no)"
    )


def upsert_members(dimension: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates_df`` into the dimension, replacing matched rows in full (SCD Type 1).

    ``outcome`` is ``inserted``, ``updated`` or ``unchanged``. Nothing is deleted and no history is kept.
    Both sides are unique on the join key, so the join cannot be skewed.
    """
    row_struct = (
        f"struct({', '.join(name for name in dimension.columns if name != key)})"
    )
    outcome_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN new <> old THEN 'updated' ELSE 'unchanged' END"
    return (
        dimension.selectExpr(key, f"{row_struct} AS old")
        .join(updates_df.selectExpr(key, f"{row_struct} AS new"), key, "full")
        .selectExpr(key, "coalesce(new, old) AS member", f"{outcome_expr} AS outcome")
        .select(key, "member.*", "outcome")
    )
