"""Aggregates, rankings and time series for dashboard drill-downs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratehouse.functions.measures import sum_measures
from cratehouse.functions.text import UNKNOWN
from cratehouse.operators.members import is_known
from cratehouse.operators.running import cumulative_share
from cratehouse.operators.windows import (
    relative_change,
    rank_in_group,
    share_of_group,
    top_k,
    top_k_per_group,
)
from cratehouse.periods import SALES_YEARS, Years
from cratehouse.sources.store import TableStore
from cratehouse.warehouse.star import MEASURES, Star


def sales_cube(star: Star, years: Years = SALES_YEARS) -> DataFrame:
    """Build a cube of totals and exact distinct customer counts over year, region, category and customer type.

    ``rolled_up`` is a bitmask of the attributes aggregated away: 8, 4, 2 and 1 in that order. A customer has
    one region and one type, so counts are additive over those. To make them additive over years and categories
    too, one row per customer is flagged per year, per category and overall. The 16 grouping sets are then
    computed from a few hundred pre-aggregated rows instead of 16 copies of the sales.
    """
    attributes = ["year", "region", "category", "customer_type"]
    measure_cols = ["line_count", *MEASURES]

    def is_first_customer_row(*partition_cols: str, order_by: str) -> Column:
        row_number = F.expr(
            f"row_number() OVER (PARTITION BY {', '.join(['customer_key', *partition_cols])} ORDER BY {order_by})"
        )
        return is_known("customer_key") & (row_number == 1)

    flags = {
        "in_both": is_known("customer_key"),
        "in_year": is_first_customer_row("year", order_by="category"),
        "in_category": is_first_customer_row("category", order_by="year"),
        "overall": is_first_customer_row(order_by="year, category"),
    }
    base_totals = (
        star.during(years)
        .totals(["customer_key", *attributes], measure_cols)
        .repartition("customer_key")
        .withColumns(flags)
        .groupBy(*attributes)
        .agg(
            *sum_measures(*measure_cols),
            *[F.count_if(flag).alias(flag) for flag in flags],
        )
    )
    customer_count = F.get(
        F.array(*map(F.sum, flags)), F.expr("2 * grouping(year) + grouping(category)")
    )
    cube = base_totals.cube(*attributes).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        customer_count.alias("customers"),
        *sum_measures(*measure_cols),
    )
    return cube.select("rolled_up", *attributes, "line_count", "customers", *MEASURES)


def year_to_date_sales(star: Star, years: Years = SALES_YEARS) -> DataFrame:
    """Compute monthly YTD, prior-year YTD and trailing twelve-month amounts by region and category."""
    series_window = Window.partitionBy("region", "category").orderBy("period")
    ytd_window = Window.partitionBy("region", "category", F.year("period")).orderBy(
        "period"
    )
    trailing_amount = F.when(
        F.row_number().over(series_window) >= 12,
        F.sum("amount").over(series_window.rowsBetween(-11, 0)),
    )
    return (
        star.series(["region", "category"], ["amount"], years)
        .withColumn("ytd_amount", F.sum("amount").over(ytd_window))
        .withColumns(
            {
                "prior_ytd_amount": F.lag("ytd_amount", 12).over(series_window),
                "trailing_amount": trailing_amount,
            }
        )
    )


def seller_series(
    star: Star, years: Years = SALES_YEARS, grain: str = "month"
) -> DataFrame:
    """Build a gap-filled series of units and amount per seller, with the period-over-period change in amount."""
    series = star.series(["employee_key"], ["quantity", "amount"], years, grain)
    return series.withColumn(
        "change", relative_change("amount", "period", ["employee_key"])
    )


def concentration_curve(star: Star) -> DataFrame:
    """Compute the cumulative shares of customers and of amount, with customers ranked by descending amount."""
    customers = star.totals(["customer_key"], ["amount"]).where(
        is_known("customer_key")
    )
    return cumulative_share(customers, "customer_key", "amount").drop("members")


def best_customers_by_region(
    star: Star, years: Years = SALES_YEARS, k: int = 3
) -> DataFrame:
    """Return the customers ranked in the top ``k`` by amount for each region and year."""
    customers = star.during(years).totals(
        ["region", "year", "customer_key"], ["amount"]
    )
    return top_k_per_group(
        customers.where(F.col("region") != UNKNOWN),
        ["region", "year"],
        [F.desc("amount")],
        k,
    )


def run_sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by region, category and year, including unknown members and undated sales."""
    return Star.open(spark, data_dir).totals(
        ["region", "category", "year"], ["line_count", *MEASURES]
    )


def run_state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the known states by amount within their region."""
    states = Star.open(spark, data_dir).totals(["region", "state"], ["amount"])
    known_states = states.where(f"region <> '{UNKNOWN}' AND state <> '{UNKNOWN}'")
    return known_states.withColumn("rank", rank_in_group("amount", ["region"]))


def run_product_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's share of its category's amount."""
    products = Star.open(spark, data_dir).totals(
        ["category", "product_key"], ["amount"]
    )
    return products.withColumn("share", share_of_group("amount", ["category"]))


def run_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's quarterly amount with quarter-over-quarter and year-over-year growth."""
    quarterly_sales = Star.open(spark, data_dir).series(
        ["category"], ["amount"], SALES_YEARS, "quarter"
    )
    offsets = {"change": 1, "yearly_change": 4}
    return quarterly_sales.withColumns(
        {
            name: relative_change("amount", "period", ["category"], n)
            for name, n in offsets.items()
        }
    )


def run_best_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` customers by amount, breaking ties by ascending key."""
    customers = (
        Star.open(spark, data_dir)
        .totals(["customer_key"], ["amount"])
        .where(is_known("customer_key"))
    )
    return top_k(customers, [F.desc("amount"), "customer_key"], k)


def run_sales_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales cube over year, region, category and customer type, and return the table."""
    return TableStore.at(spark, output_dir).write(
        "sales_cube", sales_cube(Star.open(spark, data_dir))
    )


def run_year_to_date_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly YTD, prior-year YTD and trailing twelve-month amounts by region and category."""
    return year_to_date_sales(Star.open(spark, data_dir))


def run_seller_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series for every seller."""
    return seller_series(Star.open(spark, data_dir))


def run_concentration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full revenue concentration (Pareto) curve over customers."""
    return concentration_curve(Star.open(spark, data_dir))


def run_best_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customers by amount for each region and year."""
    return best_customers_by_region(Star.open(spark, data_dir))
