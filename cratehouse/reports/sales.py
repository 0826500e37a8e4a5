"""Sales time series reports: trends, seasonality and forecasts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.measures import ratio
from cratehouse.operators.projection import forecast_series
from cratehouse.operators.windows import group_total
from cratehouse.periods import PLANNING_MONTHS, SALES_YEARS, Years
from cratehouse.warehouse.star import MEASURES, Star


def sales_trend(
    star: Star, years: Years = SALES_YEARS, grain: str = "month"
) -> DataFrame:
    """Return units, liters and revenue per period, including periods without sales."""
    return star.series([], MEASURES, years, grain)


def seasonality(
    star: Star, years: Years = SALES_YEARS, measure: str = "amount"
) -> DataFrame:
    """Divide monthly sales by the year's monthly mean. Similar indexes across years indicate stable seasonality."""
    monthly_totals = star.series([], [measure], years)
    monthly_totals = monthly_totals.selectExpr(
        "year(period) AS year", "month(period) AS month", measure
    )
    return monthly_totals.withColumn(
        "seasonal_index", ratio(F.col(measure) * 12, group_total(measure, ["year"]))
    )


def liters_vs_units(
    star: Star, years: Years = SALES_YEARS, grain: str = "quarter"
) -> DataFrame:
    """Return liters, units and their ratio per period. A constant ratio indicates a stable size mix.

    Products without a volume are excluded so that both measures cover the same sales.
    """
    sales_with_volume = star.attach("volume_cm3").where("volume_cm3 IS NOT NULL")
    period_totals = sales_with_volume.series([], ["liters", "quantity"], years, grain)
    return period_totals.withColumn("liters_per_unit", ratio("liters", "quantity"))


def sales_forecast(
    star: Star,
    years: Years = SALES_YEARS,
    months: Sequence[date] = PLANNING_MONTHS,
    measure: str = "amount",
) -> DataFrame:
    """Forecast total sales for ``months`` from the history in ``years``, with a 95% prediction interval."""
    return forecast_series(star.series([], [measure], years), [], measure, months).drop(
        "past_mean"
    )


def run_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly units, liters and revenue."""
    return sales_trend(Star.open(spark, data_dir))


def run_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's revenue relative to that year's monthly mean."""
    return seasonality(Star.open(spark, data_dir))


def run_liters_vs_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare liters and units sold by quarter."""
    return liters_vs_units(Star.open(spark, data_dir))


def run_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly revenue for the planning quarter, with a 95% prediction interval."""
    return sales_forecast(Star.open(spark, data_dir))
