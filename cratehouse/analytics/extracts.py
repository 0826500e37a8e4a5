"""Row-level extracts of each stage of the model, for analysts and for tracing a metric to its source."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.bands import equal_width_bin
from cratehouse.functions.dates import calendar_parts
from cratehouse.operators.members import assign_surrogate_keys, distinct_members
from cratehouse.operators.sizes import broadcast_if_small
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.store import TableStore
from cratehouse.warehouse import dimensions
from cratehouse.warehouse.cleaning import clean_staged
from cratehouse.warehouse.lookups import StagedLookups
from cratehouse.warehouse.sales import (
    INVOICE_KEY_COLUMNS,
    LINE_COLUMNS,
    conform_current,
    join_prices,
)
from cratehouse.warehouse.star import MEASURES, Star

_SALE_COLUMNS = (*INVOICE_KEY_COLUMNS, "line_no", "sale_date")
_DIMENSION_COLUMNS = (
    *("customer_key", "customer_type", "state", "region", "age_group"),
    *("employee_key", "gender"),
    *("product_key", "product_name", "is_diet", "category", "volume_cm3", "container"),
)
_MARKET_COLUMNS = ("region", "state", "customer_type")


def described_sales(star: Star) -> DataFrame:
    """Denormalize every sale with its calendar, customer, seller and product attributes."""
    sales = star.sales(*_SALE_COLUMNS, *_DIMENSION_COLUMNS, *MEASURES)
    sales_with_calendar = sales.join(
        broadcast_if_small(star.lookups.calendar),
        F.expr("sale_date = full_date"),
        "left",
    )
    return sales_with_calendar.select(
        *_SALE_COLUMNS, "year", "quarter", "month", *_DIMENSION_COLUMNS, *MEASURES
    )


def filter_sales(
    star: Star, customer_type: str, categories: Sequence[str], start: date, end: date
) -> DataFrame:
    """Filter sales by customer type, categories and the inclusive date range ``start`` to ``end``."""
    # Filter on date and category first, since the customer join is the only one that may shuffle.
    filtered_star = (
        star.between(start, end)
        .attach("product_key", "category")
        .where(F.col("category").isin(*categories))
    )
    sales = filtered_star.sales(
        *_SALE_COLUMNS,
        "customer_key",
        "product_key",
        "category",
        "quantity",
        "amount",
        "customer_type",
    )
    return sales.where(F.col("customer_type") == customer_type).drop("customer_type")


def sample_invoices(lines: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample about ``fraction`` of the invoices, keeping all of their lines.

    Sampling is based on a hash of the invoice key, so it is deterministic and needs no shuffle.
    """
    num_buckets = 2**32
    return lines.where(
        F.pmod(F.xxhash64(F.lit(seed), *INVOICE_KEY_COLUMNS), F.lit(num_buckets))
        < int(fraction * num_buckets)
    )


def run_conformed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the current system's sales to the common schema."""
    return conform_current(Inputs(spark, data_dir).read("sales_current")).select(
        *LINE_COLUMNS
    )


def run_union_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical and current sales under one schema, tagged with their source system."""
    return Star.from_staging(spark, data_dir).sales(*LINE_COLUMNS)


def run_sales_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sales of both systems to one table partitioned by year, and read it back."""
    lines = Star.from_staging(spark, data_dir).sales(*LINE_COLUMNS, "sale_year")
    return TableStore.at(spark, output_dir).write(
        "sales_archive", lines, partition_by=["sale_year"]
    )


def run_invoice_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of complete invoices, as a lightweight extract for dashboards."""
    return sample_invoices(run_union_sales(spark, data_dir), 0.1)


def run_cleaned_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the customer type and birth date of every staged customer record; unparseable values become null."""
    return clean_staged(Inputs(spark, data_dir).read("raw_customers"), "raw_customers")


def run_located_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the state and region of every staged customer record."""
    staged = Inputs(spark, data_dir)
    records = staged.read("raw_customers").select("row_id", "customer_id", "geo_id")
    return dimensions.join_geography(records, staged.read("raw_geography"))


def run_customer_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension as a load would write it, including the unknown member."""
    staged = Inputs(spark, data_dir)
    return dimensions.dim_customer(
        staged.read("raw_customers"), staged.read("raw_geography")
    )


def run_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of region, state and customer type that have a customer."""
    return distinct_members(
        StagedLookups(Inputs(spark, data_dir)).located_customers, _MARKET_COLUMNS
    )


def run_keyed_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic surrogate key to each combination of region, state and customer type."""
    return assign_surrogate_keys(run_markets(spark, data_dir), "market_key")


def run_flat_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize each product with its category and presentation attributes."""
    records = Inputs(spark, data_dir).read("raw_products")
    subdimensions = dimensions.dim_category(records), dimensions.dim_presentation(
        records
    )
    return dimensions.flatten_products(
        dimensions.dim_product(records, *subdimensions), *subdimensions
    )


def run_prices_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to the price record effective on its date, or nulls if none was effective yet."""
    return _join_price_records(spark, data_dir, oldest_as_fallback=False)


def run_prices_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to the price record effective on its date, or the oldest if none was effective yet."""
    return _join_price_records(spark, data_dir, oldest_as_fallback=True)


def run_keyed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's source ids and resolved dimension keys; null or orphaned ids resolve to -1."""
    id_and_key_cols = [
        f"{dimension}_{suffix}"
        for dimension in ("customer", "employee", "product")
        for suffix in ("id", "key")
    ]
    return Star.from_staging(spark, data_dir).sales(*_SALE_COLUMNS, *id_and_key_cols)


def run_sale_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's and the seller's age as of each sale date."""
    return Star.open(spark, data_dir).sales(
        *_SALE_COLUMNS, "customer_key", "customer_age", "employee_key", "employee_age"
    )


def run_sale_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller's tenure in years as of each sale date."""
    return Star.open(spark, data_dir).sales(
        *_SALE_COLUMNS, "employee_key", "employee_tenure"
    )


def run_sale_age_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's age group as of each sale date."""
    return Star.open(spark, data_dir).sales(*_SALE_COLUMNS, "customer_age", "age_group")


def run_seller_age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale to one of five equal-width bins of seller age at sale time."""
    ages = Star.open(spark, data_dir).sales(*_SALE_COLUMNS, "employee_age")
    min_age, max_age = ages.agg(F.min("employee_age"), F.max("employee_age")).first()
    return ages.withColumn(
        "age_bin",
        equal_width_bin("employee_age", str(min_age or 0), str(max_age or 0), 5),
    )


def run_sale_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date key, year, quarter, month and day of each sale."""
    return (
        Star.open(spark, data_dir)
        .sales(*_SALE_COLUMNS)
        .withColumns(calendar_parts("sale_date"))
    )


def run_sale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's quantity, point-in-time price and amount."""
    return Star.open(spark, data_dir).sales(
        *_SALE_COLUMNS, "product_key", "quantity", "unit_price", "amount"
    )


def run_sale_liters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's quantity, volume and liters."""
    return Star.open(spark, data_dir).sales(
        *_SALE_COLUMNS, "product_key", "quantity", "volume_cm3", "liters"
    )


def run_described_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denormalized sales for analysis across the source systems."""
    return described_sales(Star.open(spark, data_dir))


def run_filtered_sales(
    spark: SparkSession,
    data_dir: str,
    customer_type: str = "R",
    categories: Sequence[str] = ("Energy Drink", "Juice"),
    start: date = date(2008, 6, 1),
    end: date = date(2009, 7, 31),
) -> DataFrame:
    """Filter sales by customer type, categories and date range."""
    return filter_sales(
        Star.open(spark, data_dir), customer_type, categories, start, end
    )


def _join_price_records(
    spark: SparkSession, data_dir: str, oldest_as_fallback: bool
) -> DataFrame:
    sales = Star.from_staging(spark, data_dir).sales(*_SALE_COLUMNS, "product_id")
    prices = Inputs(spark, data_dir).read("raw_prices")
    return join_prices(
        sales, prices, on="product_id", oldest_as_fallback=oldest_as_fallback
    ).drop("price_cents")
