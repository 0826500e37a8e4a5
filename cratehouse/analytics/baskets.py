"""Market basket analysis: product affinity, frequent itemsets and the revenue at risk per product."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.measures import MONEY_TYPE, total, sum_measures
from cratehouse.operators.cooccurrence import find_frequent_itemsets, pair_totals
from cratehouse.operators.members import is_known
from cratehouse.operators.windows import group_total
from cratehouse.scratch import materialize
from cratehouse.warehouse.sales import INVOICE_KEY_COLUMNS
from cratehouse.warehouse.star import Star

# Sentinel item added to every basket, so that pairs and baskets are counted in a single pass.
_ALL_BASKETS_KEY = -2


def invoice_baskets(star: Star) -> DataFrame:
    """Collect the distinct known ``products`` bought on each invoice. Basket size is bounded by the catalogue size."""
    purchases = (
        star.where("quantity > 0")
        .sales(*INVOICE_KEY_COLUMNS, "product_key")
        .where(is_known("product_key"))
    )
    return (
        purchases.groupBy(*INVOICE_KEY_COLUMNS)
        .agg(F.collect_set("product_key").alias("products"))
        .select("products")
    )


def product_pair_affinity(star: Star) -> DataFrame:
    """Compute invoice co-occurrence and lift per product pair. Lift above 1 means more than expected by chance."""
    baskets = invoice_baskets(star).selectExpr(
        f"array_append(products, {_ALL_BASKETS_KEY}L) AS products"
    )
    pair_counts = pair_totals(baskets, "products").toDF(
        "product_a", "product_b", "invoices"
    )
    pair_counts = materialize(
        pair_counts.withColumn("invoices", F.col("invoices").cast("bigint")), "pairs"
    )

    (total_invoices,) = pair_counts.agg(
        total(f"IF(product_b = {_ALL_BASKETS_KEY}, invoices, 0)")
    ).first()
    product_counts = pair_counts.where("product_a = product_b").select(
        "product_a", "invoices"
    )
    return (
        pair_counts.where(f"product_a <> {_ALL_BASKETS_KEY} AND product_a < product_b")
        .join(product_counts.toDF("product_a", "invoices_a"), "product_a")
        .join(product_counts.toDF("product_b", "invoices_b"), "product_b")
        .selectExpr(
            *pair_counts.columns,
            "invoices_a",
            "invoices_b",
            f"double(invoices) * {total_invoices} / (double(invoices_a) * invoices_b) AS lift",
        )
    )


def frequent_product_sets(
    star: Star,
    min_support: Fraction = Fraction(1, 1000),
    min_invoices: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find itemsets of two or more products that meet both ``min_support`` and ``min_invoices``."""
    baskets = materialize(invoice_baskets(star), "baskets")
    total_invoices = baskets.count()
    min_count = max(ceil(total_invoices * min_support), min_invoices)
    return find_frequent_itemsets(baskets, "products", min_count, max_size).selectExpr(
        "array_join(CAST(items AS array<string>), ',') AS products",
        "size(items) AS set_size",
        "baskets AS invoices",
        f"try_divide(baskets, {total_invoices}) AS support",
    )


def discontinue_exposure(star: Star, dependent_pct: int = 20) -> DataFrame:
    """Measure the risk of discontinuing each product: its sales, other sales on its invoices, and its customers.

    A customer depends on a product that makes up at least ``dependent_pct`` percent of their spend.
    Each invoice and customer is first aggregated to one entry per product, regardless of its line count.
    """
    invoice_exposure = (
        star.sales(*INVOICE_KEY_COLUMNS, "product_key", "amount")
        .groupBy(*INVOICE_KEY_COLUMNS)
        .agg(
            F.collect_set("product_key").alias("products"),
            F.sum("amount").alias("value"),
        )
        .selectExpr("explode(products) AS product_key", "value")
        .groupBy("product_key")
        .agg(F.count("*").alias("invoices"), total("value").alias("invoiced"))
    )
    is_dependent = F.expr(f"spent > 0 AND amount * 100 >= spent * {dependent_pct}")
    customer_exposure = (
        star.totals(["customer_key", "product_key"], ["amount"])
        .withColumn("spent", group_total("amount", ["customer_key"]))
        .groupBy("product_key")
        .agg(
            *sum_measures("amount"),
            F.count_if(is_known("customer_key")).alias("customers"),
            F.count_if(is_known("customer_key") & is_dependent).alias(
                "dependent_customers"
            ),
        )
    )
    catalogue = star.lookups.products.where(is_known("product_key")).select(
        "product_key"
    )
    exposure = (
        catalogue.join(invoice_exposure, "product_key", "left")
        .join(customer_exposure, "product_key", "left")
        .fillna(0)
    )
    companion_amount_expr = (
        f"CAST(invoiced - amount AS {MONEY_TYPE}) AS companion_amount"
    )
    return exposure.selectExpr(
        "product_key",
        "amount",
        "invoices",
        companion_amount_expr,
        "customers",
        "dependent_customers",
    )


def run_product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often product pairs share an invoice compared with chance."""
    return product_pair_affinity(Star.open(spark, data_dir))


def run_frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find itemsets of two to four products that appear on at least 0.1% of invoices."""
    return frequent_product_sets(Star.open(spark, data_dir))


def run_discontinue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue and customers at risk if each product were discontinued."""
    return discontinue_exposure(Star.open(spark, data_dir))
