"""Customer reports: purchase activity, age groups and revenue concentration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.measures import ratio, sum_measures
from cratehouse.operators.running import cumulative_share
from cratehouse.operators.windows import share_of_group
from cratehouse.periods import SALES_YEARS, Years
from cratehouse.warehouse.cleaning import RETAIL
from cratehouse.warehouse.sales import INVOICE_KEY_COLUMNS
from cratehouse.warehouse.star import MEASURES, Star


def customer_activity(star: Star, years: Years = SALES_YEARS) -> DataFrame:
    """Return the invoice count and sales totals per customer and year."""
    group_cols = ["customer_key", "customer_type", "year"]
    invoices = star.during(years).totals([*group_cols, *INVOICE_KEY_COLUMNS])
    return invoices.groupBy(*group_cols).agg(
        F.count("*").alias("invoices"), *sum_measures(*MEASURES)
    )


def customer_age_groups(star: Star, measure: str = "amount") -> DataFrame:
    """Aggregate sales by the customer's age group as of the sale date."""
    return star.totals(["age_group"], [measure]).withColumn(
        "share", share_of_group(measure)
    )


def retail_pareto(
    star: Star, customer_type: str = RETAIL, top_pct: int = 20
) -> DataFrame:
    """Return one row showing whether the top ``top_pct``% of buyers generate at least ``100 - top_pct``% of revenue."""
    customers = star.totals(["customer_key", "customer_type"], ["amount"])
    pareto_curve = cumulative_share(
        customers.where(F.col("customer_type") == customer_type),
        "customer_key",
        "amount",
    )
    top_predicate = f"position <= (members * {top_pct} + 99) div 100"
    top_share = ratio(
        F.expr(f"sum(amount) FILTER (WHERE {top_predicate})"), F.sum("amount")
    )
    return pareto_curve.agg(
        F.count("*").alias("n_customers"),
        F.expr(f"count_if({top_predicate})").alias("n_top"),
        top_share.alias("top_share"),
        (top_share >= (100 - top_pct) / 100).alias("pareto_holds"),
    )


def run_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly purchase totals per customer."""
    return customer_activity(Star.open(spark, data_dir))


def run_customer_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by customer age group as of the sale date."""
    return customer_age_groups(Star.open(spark, data_dir))


def run_retail_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the top 20% of retail customers generate at least 80% of retail revenue."""
    return retail_pareto(Star.open(spark, data_dir))
