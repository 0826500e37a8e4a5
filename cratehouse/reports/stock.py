"""Inbound stock reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.measures import total_liters, sum_measures
from cratehouse.functions.text import null_to_unknown
from cratehouse.operators.series import fill_missing_periods, period_start
from cratehouse.operators.sizes import broadcast_if_small
from cratehouse.periods import STOCK_YEARS, Years
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.releases import ReleaseRegistry
from cratehouse.warehouse.facts import fact_stock
from cratehouse.warehouse.live import read_all_stock
from cratehouse.warehouse.lookups import StagedLookups, StoredLookups


def stock_inbound(
    stock: DataFrame, products: DataFrame, years: Years = STOCK_YEARS
) -> DataFrame:
    """Aggregate inbound stock by category and month. Totals are movements, not running balances."""
    monthly_totals = (
        stock.where(years.holds("movement_date"))
        .join(broadcast_if_small(products), "product_key", "left")
        .groupBy(
            null_to_unknown("category").alias("category"),
            period_start("movement_date", "month").alias("period"),
        )
        .agg(
            F.count("*").alias("movements"),
            *sum_measures("quantity"),
            total_liters("quantity", "volume_cm3").alias("liters"),
        )
    )
    return fill_missing_periods(
        monthly_totals, ["category"], ["movements", "quantity", "liters"], years
    )


def run_stock_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly inbound stock by category."""
    store = ReleaseRegistry(spark, data_dir).offered()
    staged = Inputs(spark, data_dir)
    if store.has("fact_stock"):
        return stock_inbound(read_all_stock(store), StoredLookups(store).products)
    products = StagedLookups(staged).products
    return stock_inbound(fact_stock(staged.read("raw_stock"), products), products)
