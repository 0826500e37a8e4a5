"""Data quality audits that measure the bad data the load tolerates, so it can be fixed upstream."""

from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.measures import MONEY_TYPE, total
from cratehouse.functions.text import trim_to_null
from cratehouse.operators.members import is_valid_source_id, with_unknown_member
from cratehouse.sources.inputs import Inputs
from cratehouse.warehouse.cleaning import FIELD_PARSERS, parse_typed_fields
from cratehouse.warehouse.sales import (
    CURRENT,
    HISTORY,
    INVOICE_KEY_COLUMNS,
    LINE_COLUMNS,
)
from cratehouse.warehouse.star import Star

_RAW_DIMENSION_TABLES = {
    "customer": "raw_customers",
    "employee": "raw_employees",
    "product": "raw_products",
}


def unknown_members(lines: DataFrame, staged: Inputs) -> DataFrame:
    """Count sales lines with null or orphaned foreign keys, by source system and dimension."""
    stack_args = ", ".join(f"'{name}', {name}_id" for name in _RAW_DIMENSION_TABLES)
    totals_by_id = (
        lines.selectExpr(
            "source_system",
            "quantity",
            f"stack({len(_RAW_DIMENSION_TABLES)}, {stack_args}) AS (dimension, id)",
        )
        .groupBy("source_system", "dimension", "id")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    )
    dimension_id_dfs = [
        staged.read(table).selectExpr(
            f"'{name}' AS dimension", f"{name}_id AS id", "true AS listed"
        )
        for name, table in _RAW_DIMENSION_TABLES.items()
    ]
    valid_ids = (
        reduce(DataFrame.union, dimension_id_dfs)
        .where(is_valid_source_id("id"))
        .distinct()
    )
    label_pairs = [
        (system, name)
        for system in (HISTORY, CURRENT)
        for name in _RAW_DIMENSION_TABLES
    ]
    is_orphan = "id IS NOT NULL AND listed IS NULL"
    return _group_by_label_pairs(
        totals_by_id.join(valid_ids, ["dimension", "id"], "left"),
        "source_system",
        "dimension",
        label_pairs,
    ).agg(
        total("lines").alias("line_count"),
        total("IF(id IS NULL, lines, 0)").alias("null_lines"),
        total(f"IF({is_orphan}, lines, 0)").alias("orphan_lines"),
        F.expr(f"count_if({is_orphan})").alias("orphan_ids"),
        total("IF(listed, 0, quantity)").alias("unknown_quantity"),
    )


def price_coverage(star: Star) -> DataFrame:
    """Count each product's sales lines that had an effective price, fell back to the oldest price or had none."""
    first_price_dates = (
        star.lookups.prices.where("unit_price IS NOT NULL")
        .groupBy(F.col("product_id").alias("product_key"))
        .agg(F.min("effective_date").alias("first_price_date"))
    )
    daily_sales = star.totals(["product_key", "sale_date"], ["line_count", "amount"])
    return (
        with_unknown_member(star.lookups.products.select("product_key"), "product_key")
        .join(first_price_dates, "product_key", "left")
        .join(daily_sales, "product_key", "left")
        .groupBy("product_key", "first_price_date")
        .agg(
            total("IF(sale_date >= first_price_date, line_count, 0)").alias(
                "in_force_lines"
            ),
            total("IF(sale_date < first_price_date, line_count, 0)").alias(
                "fallback_lines"
            ),
            total(
                "IF(sale_date IS NULL OR first_price_date IS NULL, line_count, 0)"
            ).alias("unpriced_lines"),
            total("IF(sale_date < first_price_date, amount, 0)", MONEY_TYPE).alias(
                "fallback_amount"
            ),
        )
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Find duplicate invoice lines. One version means exact duplicates; more than one means a conflict.

    Duplicates are pre-aggregated before the shuffle and versions are only counted, never collected, so neither
    a line sent a million times nor a placeholder invoice number causes task skew.
    """
    versions = lines.groupBy(*LINE_COLUMNS).count()
    line_counts = versions.groupBy(*INVOICE_KEY_COLUMNS, "line_no").agg(
        F.sum("count").alias("copies"), F.count("*").alias("versions")
    )
    return line_counts.where("copies > 1")


def staged_values(staged: Inputs) -> DataFrame:
    """Count the missing, unparseable and parseable values of each typed field that is staged as text."""

    def unpivot_fields(table: str) -> DataFrame:
        fields = [
            F.struct(
                F.lit(name).alias("column_name"),
                trim_to_null(name).isNull().alias("is_missing"),
                value.cast("string").alias("value"),
            )
            for name, value in parse_typed_fields(table).items()
        ]
        return staged.read(table).select(
            F.lit(table).alias("table_name"), F.inline(F.array(*fields))
        )

    field_values = reduce(DataFrame.union, map(unpivot_fields, FIELD_PARSERS))
    value_counts = field_values.groupBy(*field_values.columns).count()
    label_pairs = [
        (table, name) for table, fields in FIELD_PARSERS.items() for name in fields
    ]
    return _group_by_label_pairs(
        value_counts, "table_name", "column_name", label_pairs
    ).agg(
        total("IF(is_missing, count, 0)").alias("missing"),
        total("IF(NOT is_missing AND value IS NULL, count, 0)").alias("unreadable"),
        total("IF(value IS NOT NULL, count, 0)").alias("readable"),
        F.count("value").alias("distinct_values"),
    )


def run_unknown_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales lines mapped to each unknown member, split into null and orphaned ids."""
    return unknown_members(
        Star.from_staging(spark, data_dir).lines, Inputs(spark, data_dir)
    )


def run_price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how prices were resolved for each product's sales."""
    return price_coverage(Star.from_staging(spark, data_dir))


def run_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoice line numbers, distinguishing exact duplicates from conflicts."""
    return repeated_lines(Star.from_staging(spark, data_dir).lines)


def run_staged_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged codes, dates and numbers that are missing, unparseable or parseable."""
    return staged_values(Inputs(spark, data_dir))


def _group_by_label_pairs(
    df: DataFrame, first_col: str, second_col: str, label_pairs: list[tuple[str, str]]
) -> GroupedData:
    """Group by two label columns, ensuring each pair in ``label_pairs`` has a group even if it has no rows."""
    placeholders = df.sparkSession.sql(
        f"VALUES {', '.join(map(repr, label_pairs))} AS labels({first_col}, {second_col})"
    )
    return df.unionByName(placeholders, allowMissingColumns=True).groupBy(
        first_col, second_col
    )
