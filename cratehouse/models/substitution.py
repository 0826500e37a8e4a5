"""Demand transfer from a discontinued product to its substitutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.operators.cooccurrence import pair_totals
from cratehouse.operators.members import is_known
from cratehouse.periods import Years
from cratehouse.scratch import materialize
from cratehouse.warehouse.star import Star

# Sentinel item added to every basket so that one pass computes both pair weights and per-product totals.
_ALL_PURCHASES_KEY = -2


def switching_shares(purchases: DataFrame) -> DataFrame:
    """For each product pair, return the share of one's purchases matched by the same buyer purchasing the other.

    ``purchases`` has a ``line_count`` per customer, category and product. Each purchase has a weight of 1,
    split evenly across that customer's other purchases in the same category.
    """
    baskets = (
        purchases.groupBy("customer_key", "category")
        .agg(
            F.expr("collect_list((product_key, line_count)) AS bought"),
            F.expr("sum(line_count) - 1 AS others"),
        )
        .where("others > 0")
        .selectExpr(
            f"array_append(bought.product_key, {_ALL_PURCHASES_KEY}L) AS products",
            "transform(array_append(bought.line_count, others), lines -> lines / sqrt(others)) AS weights",
        )
    )
    return (
        pair_totals(baskets, "products", "weights")
        .where("item_a < item_b")
        .selectExpr(
            "stack(2, item_a, item_b, item_b, item_a) AS (product_key, substitute_key)",
            "total",
        )
        # A product's maximum total is its pairing with the sentinel, which covers all purchases.
        .selectExpr(
            "product_key",
            "substitute_key",
            "total / max(total) OVER (PARTITION BY product_key) AS share",
        )
        .where(f"{_ALL_PURCHASES_KEY} NOT IN (product_key, substitute_key)")
    )


def demand_transfer(
    star: Star, years: Years | None = None, idle_days: int = 90
) -> DataFrame:
    """Estimate the ``share`` of each sold product's units that each substitute would take, optionally for ``years``.

    Buyers are assumed to fall back on one of their other purchases in the category. Demand is lost if that purchase
    was the same product or an inactive one, last sold at least ``idle_days`` before the median last-sale date.
    Lost demand is the row with a null ``substitute_key``, so each product's shares sum to 1; a product with no
    repeat buyers loses all of its demand. ``quantity`` is the units transferred, and ``amount_change`` is the
    revenue change at the mean prices of priced units, or null if a required price is unknown.
    """
    sales = (star.during(years) if years else star).where("quantity > 0")
    totals = sales.totals(
        ["product_key"], ["quantity", "amount", "priced_units", "last_sale"]
    )
    priced = totals.where(is_known("product_key")).withColumn(
        "price", F.expr("try_divide(double(amount), priced_units)")
    )
    products = materialize(priced, "sold")
    # Use the median as the reference date: unlike the maximum, it is robust to a misdated sale.
    median_day = (
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_date(last_sale)) OVER ()"
    )
    active = products.selectExpr(
        "*", f"{median_day} - unix_date(last_sale) AS idle"
    ).where(F.col("idle") < idle_days)
    substitutes = active.selectExpr(
        "product_key AS substitute_key", "price AS substitute_price"
    )

    purchases = sales.totals(
        ["customer_key", "category", "product_key"], ["line_count"]
    )
    shares = switching_shares(
        purchases.where(is_known("customer_key") & is_known("product_key"))
    )
    transferred_demand = materialize(
        shares.join(substitutes, "substitute_key"), "moved"
    )
    lost_demand = (
        products.join(transferred_demand, "product_key", "left")
        .groupBy("product_key")
        .agg(F.expr("greatest(1 - coalesce(sum(share), 0), 0) AS share"))
    )
    return (
        transferred_demand.unionByName(lost_demand, allowMissingColumns=True)
        .join(products, "product_key")
        .selectExpr(
            "product_key",
            "substitute_key",
            "share",
            "share * quantity AS quantity",
            "share * quantity * (IF(substitute_key IS NULL, 0, substitute_price) - price) AS amount_change",
        )
    )


def run_demand_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the demand transferred to substitutes, and the demand lost, if each product were discontinued."""
    return demand_transfer(Star.open(spark, data_dir))
