"""Data quality checks on the dates that every price, age and period in the warehouse depends on."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.measures import total, sum_measures
from cratehouse.operators.sizes import broadcast_if_small
from cratehouse.periods import CALENDAR_YEARS
from cratehouse.sources.inputs import Inputs
from cratehouse.warehouse.cleaning import clean_staged
from cratehouse.warehouse.star import Star


def calendar_coverage(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count undated rows, rows outside the calendar and days without data for each ``source``.

    Rows with a null ``day`` or outside the calendar are excluded from every report by period. A day without
    data between a source's first and last dates may indicate a missing delivery.
    """
    daily_counts = df.groupBy("source", "day").count()
    return (
        daily_counts.join(
            broadcast_if_small(calendar.select("full_date")),
            F.expr("day = full_date"),
            "left",
        )
        .groupBy("source")
        .agg(
            total("count").alias("row_count"),
            total("IF(day IS NULL, count, 0)").alias("undated_rows"),
            total("IF(day IS NOT NULL AND full_date IS NULL, count, 0)").alias(
                "outside_rows"
            ),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            F.expr(
                "datediff(max(full_date), min(full_date)) + 1 - count(full_date) AS silent_days"
            ),
        )
    )


def sales_before_hire(star: Star) -> DataFrame:
    """Find sellers with sales before their hire date. These sales have no tenure, so the tenure report omits them."""
    daily_sales = star.totals(
        ["employee_key", "sale_date", "hire_date"], ["line_count", "amount"]
    )
    return (
        daily_sales.where("sale_date < hire_date")
        .groupBy("employee_key", "hire_date")
        .agg(
            F.min("sale_date").alias("first_sale"),
            *sum_measures("line_count", "amount"),
        )
    )


def recording_delays(
    current_sales: DataFrame,
    cutoff_days: Sequence[int] = (0, 7, 30),
    min_date: date = CALENDAR_YEARS.start,
) -> DataFrame:
    """Count each month's late-arriving sales lines: those recorded more than ``cutoff_days`` after month end.

    This shows how long to wait before treating a month's figures as final. Dates before ``min_date`` are
    placeholders that say nothing about delay, so they are excluded.
    """
    days_late_sql = "datediff(date(recorded_at), last_day(date(sold_on)))"
    return (
        current_sales.where(f"sold_on >= TIMESTAMP_NTZ'{min_date}'")
        .groupBy(F.expr("trunc(date(sold_on), 'month') AS period"))
        .agg(
            F.count("*").alias("line_count"),
            *[
                F.expr(
                    f"count_if({days_late_sql} > {cutoff}) AS missing_after_{cutoff}_days"
                )
                for cutoff in cutoff_days
            ],
            F.expr("date(max(recorded_at)) AS complete_on"),
        )
    )


def run_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calendar coverage for both sales systems and the stock movements."""
    star = Star.from_staging(spark, data_dir)
    stock = clean_staged(
        Inputs(spark, data_dir).read("raw_stock"), "raw_stock"
    ).selectExpr("'stock'", "movement_date")
    source_dates = star.lines.selectExpr(
        "source_system AS source", "sale_date AS day"
    ).union(stock)
    return calendar_coverage(source_dates, star.lookups.calendar)


def run_sales_before_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sellers with sales dated before their hire date."""
    return sales_before_hire(Star.open(spark, data_dir))


def run_recording_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long after month end each month's sales were still being recorded."""
    return recording_delays(Inputs(spark, data_dir).read("sales_current"))
