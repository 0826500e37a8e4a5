"""Diagnostics for the headline metrics: drivers of change, distributions and outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratehouse.functions.bands import age_group
from cratehouse.functions.dates import completed_years
from cratehouse.functions.measures import (
    MONEY_TYPE,
    sorted_array_median,
    total,
    sum_measures,
)
from cratehouse.functions.text import UNKNOWN
from cratehouse.operators.members import is_known
from cratehouse.operators.running import exact_percentiles
from cratehouse.operators.windows import group_total
from cratehouse.periods import SALES_YEARS, Years
from cratehouse.warehouse.sales import INVOICE_KEY_COLUMNS
from cratehouse.warehouse.star import Star


def price_volume_bridge(star: Star, years: Years = SALES_YEARS) -> DataFrame:
    """Decompose each category's year-over-year change in amount into additive volume, price and range effects.

    For products sold in both years, the volume effect is the change in units at the prior year's average price,
    and the price effect is the remainder. The range effect is the total change for all other products.
    """
    priced_sales = (
        star.during(years)
        .where("quantity IS NOT NULL")
        .totals(
            ["category", "product_key", "sale_year", "unit_price"],
            ["quantity", "amount"],
        )
        .where("unit_price IS NOT NULL")
    )
    # Emit each year's sales twice: as that year's current values and as the next year's prior values.
    product_totals = (
        priced_sales.selectExpr("*", "explode(array(sale_year, sale_year + 1)) AS year")
        .where(f"year > {years.first} AND year <= {years.last}")
        .groupBy("year", "category", "product_key")
        .agg(
            total("IF(sale_year < year, quantity, 0)").alias("prior_units"),
            total("IF(sale_year = year, quantity, 0)").alias("units"),
            total("IF(sale_year < year, amount, 0)").alias("prior_amount"),
            total("IF(sale_year = year, amount, 0)").alias("amount"),
        )
    )
    sold_both_years = "prior_units > 0 AND units > 0"
    prior_price = "double(prior_amount) / prior_units"
    return product_totals.groupBy("year", "category").agg(
        total("prior_amount", MONEY_TYPE).alias("prior_amount"),
        total("amount", MONEY_TYPE).alias("amount"),
        total(f"IF({sold_both_years}, (units - prior_units) * {prior_price}, 0)").alias(
            "volume_effect"
        ),
        total(f"IF({sold_both_years}, amount - units * {prior_price}, 0)").alias(
            "price_effect"
        ),
        total(f"IF({sold_both_years}, 0, amount - prior_amount)", "double").alias(
            "range_effect"
        ),
    )


def region_category_independence(star: Star, years: Years = SALES_YEARS) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V per year. V near 0 means regions have a similar category mix."""
    counts = star.during(years).totals(["year", "region", "category"], ["line_count"])
    observed = F.col("line_count").cast("decimal(18,0)")
    marginals = [
        group_total(observed, ["year", dimension]).cast("decimal(18,0)")
        for dimension in ("region", "category")
    ]
    # Scale observed and expected counts by the year's total so that both remain integers.
    cells = counts.where(
        f"region <> '{UNKNOWN}' AND category <> '{UNKNOWN}'"
    ).withColumns(
        {
            "observed": observed * group_total("line_count", ["year"]),
            "expected": marginals[0] * marginals[1],
        }
    )
    yearly_stats = cells.groupBy("year").agg(
        *sum_measures("line_count"),
        F.expr("sum(pow(observed - expected, 2) / double(expected)) AS filled_cells"),
        F.expr("sum(observed - expected) AS empty_cells"),
        F.expr("size(collect_set(region)) AS regions"),
        F.expr("size(collect_set(category)) AS categories"),
    )
    chi_square = "(filled_cells + empty_cells) / line_count"
    return yearly_stats.selectExpr(
        "year",
        "line_count",
        f"{chi_square} AS chi_square",
        "(regions - 1) * (categories - 1) AS degrees_of_freedom",
        f"sqrt(try_divide({chi_square}, line_count * (least(regions, categories) - 1))) AS cramers_v",
    )


def age_group_drift(star: Star, years: Years = SALES_YEARS) -> DataFrame:
    """Total sales by age group at sale time and at the end of ``years``, to show what a static age misclassifies."""
    closing_age_group = age_group(
        completed_years("customer_birth_date", f"DATE'{years.end}'")
    )
    customers = star.totals(
        ["customer_key", "customer_birth_date", "age_group"], ["line_count", "amount"]
    )
    return customers.groupBy(
        "age_group", closing_age_group.alias("closing_age_group")
    ).agg(
        F.count_if(is_known("customer_key")).alias("customers"),
        *sum_measures("line_count", "amount"),
    )


def invoice_size_percentiles(star: Star, years: Years = SALES_YEARS) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum of invoice value, by year and customer type."""
    group_cols = ["year", "customer_type"]
    invoices = star.during(years).totals(
        [*group_cols, *INVOICE_KEY_COLUMNS], ["amount"]
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99, "largest": 100}
    return exact_percentiles(
        invoices, "amount", percentiles, group_cols
    ).withColumnRenamed("count", "invoices")


def daily_sales_outliers(
    star: Star, years: Years = SALES_YEARS, weeks: int = 8, factor: int = 2
) -> DataFrame:
    """Find days when a region's units deviate from that weekday's trailing median by a ratio above ``factor``."""
    weekday_window = (
        Window.partitionBy("region", F.dayofweek("period"))
        .orderBy("period")
        .rowsBetween(-weeks, -1)
    )
    return (
        star.series(["region"], ["quantity"], years, "day")
        .withColumn(
            "recent", F.sort_array(F.collect_list("quantity").over(weekday_window))
        )
        .withColumn("usual", sorted_array_median("recent"))
        .where(f"size(recent) = {weeks} AND usual > 0")
        .where(f"quantity > usual * {factor} OR quantity * {factor} < usual")
        .selectExpr(
            "region",
            "period AS sale_date",
            "quantity",
            "usual",
            "IF(quantity > usual, 'high', 'low') AS direction",
        )
    )


def run_price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year change in amount into volume, price and range effects."""
    return price_volume_bridge(Star.open(spark, data_dir))


def run_region_category_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square independence statistics for region and category in each year."""
    return region_category_independence(Star.open(spark, data_dir))


def run_age_group_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue that would change age group if the latest age replaced the age at sale time."""
    return age_group_drift(Star.open(spark, data_dir))


def run_invoice_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of invoice value by year and customer type."""
    return invoice_size_percentiles(Star.open(spark, data_dir))


def run_daily_sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a region sold more than twice or less than half of that weekday's trailing median."""
    return daily_sales_outliers(Star.open(spark, data_dir))
