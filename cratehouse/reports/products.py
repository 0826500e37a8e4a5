"""Product reports: packaging mix, low sellers, yearly trends and category seasonality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratehouse.functions.measures import ratio, sum_measures
from cratehouse.functions.text import UNKNOWN
from cratehouse.operators.members import is_known
from cratehouse.operators.windows import (
    relative_change,
    group_total,
    rank_in_group,
    share_of_group,
)
from cratehouse.periods import SALES_YEARS, Years
from cratehouse.warehouse.cleaning import CONTAINERS
from cratehouse.warehouse.star import Star


def presentation_mix(star: Star, years: Years = SALES_YEARS) -> DataFrame:
    """Return the share of yearly units sold for each combination of volume and container."""
    units = star.during(years).totals(["year", "volume_cm3", "container"], ["quantity"])
    return units.withColumn("share", share_of_group("quantity", ["year"]))


def discontinue_candidates(
    star: Star, candidates: int = 2, measure: str = "quantity"
) -> DataFrame:
    """Rank all products by ascending sales and flag the lowest ``candidates`` for discontinuation.

    Units are the default measure because some products have no price. Unsold products count as 0.
    """
    catalogue = star.lookups.products.where(is_known("product_key")).select(
        "product_key", "product_name"
    )
    product_sales = catalogue.join(
        star.totals(["product_key"], [measure]), "product_key", "left"
    ).fillna(0, [measure])
    position = F.row_number().over(Window.orderBy(measure, "product_key"))
    return product_sales.withColumns(
        {
            "ratio_to_mean": ratio(
                F.col(measure) * group_total(F.lit(1)), group_total(measure)
            ),
            "position": position,
            "is_candidate": position <= candidates,
        }
    )


def diet_trend(
    star: Star, years: Years = SALES_YEARS, measure: str = "amount"
) -> DataFrame:
    """Compare diet and non-diet sales by year. Use the share, not the total, to detect a relative decline."""
    diet_class = F.expr(
        f"CASE is_diet WHEN true THEN 'diet' WHEN false THEN 'non-diet' ELSE '{UNKNOWN}' END"
    )
    totals = star.during(years).totals(["year", "is_diet"], [measure])
    return _class_trend(
        totals, "diet_class", diet_class, ["diet", "non-diet"], years, measure
    )


def container_trend(
    star: Star, years: Years = SALES_YEARS, measure: str = "amount"
) -> DataFrame:
    """Compare can and bottle sales by year."""
    totals = star.during(years).totals(["year", "container"], [measure])
    return _class_trend(
        totals, "container", F.col("container"), CONTAINERS, years, measure
    )


def category_peak_months(
    star: Star, years: Years = SALES_YEARS, measure: str = "amount"
) -> DataFrame:
    """Average sales per category and calendar month across ``years``, flagging peak and trough months."""
    monthly_totals = (
        star.series(["category"], [measure], years)
        .where(F.col("category") != UNKNOWN)
        .groupBy("category", F.month("period").alias("month"))
        .agg(*sum_measures(measure))
    )
    rank = rank_in_group(measure, ["category"])
    return monthly_totals.select(
        "category",
        "month",
        ratio(measure, F.lit(len(years))).alias(f"mean_{measure}"),
        rank.alias("rank"),
        (rank == 1).alias("is_peak"),
        (F.col(measure) == F.min(measure).over(Window.partitionBy("category"))).alias(
            "is_trough"
        ),
    )


def run_presentation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of yearly units sold by presentation (volume and container)."""
    return presentation_mix(Star.open(spark, data_dir))


def run_discontinue_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by ascending units sold and flag the lowest two for discontinuation."""
    return discontinue_candidates(Star.open(spark, data_dir))


def run_diet_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the yearly revenue share of diet and non-diet drinks."""
    return diet_trend(Star.open(spark, data_dir))


def run_container_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the yearly revenue share of cans and bottles."""
    return container_trend(Star.open(spark, data_dir))


def run_category_peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak and trough calendar months for each category."""
    return category_peak_months(Star.open(spark, data_dir))


def _class_trend(
    totals: DataFrame,
    class_col: str,
    class_expr: Column,
    classes: Sequence[str],
    years: Years,
    measure: str,
) -> DataFrame:
    """Compute each class's yearly share and year-over-year change, zero-filling years without sales."""
    all_classes = F.explode(F.lit([*classes, UNKNOWN]))
    year_spine = totals.sparkSession.range(years.first, years.last + 1, numPartitions=1)
    filled_totals = (
        totals.select("year", class_expr.alias(class_col), measure)
        .union(year_spine.select(F.col("id").cast("int"), all_classes, F.lit(0)))
        .groupBy("year", class_col)
        .agg(*sum_measures(measure))
    )
    return filled_totals.withColumns(
        {
            "share": share_of_group(measure, ["year"]),
            "change": relative_change(measure, "year", [class_col]),
        }
    )
