"""Seller performance reports by gender, age and tenure as of the sale date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.bands import equal_width_bin
from cratehouse.functions.measures import MONEY_TYPE, ratio, total, sum_measures
from cratehouse.functions.text import UNKNOWN
from cratehouse.operators.members import is_known
from cratehouse.operators.windows import rank_in_group, share_of_group, top_k
from cratehouse.periods import SALES_YEARS, Years
from cratehouse.warehouse.star import Star


def employee_gender(star: Star, measure: str = "amount") -> DataFrame:
    """Aggregate sales by seller gender."""
    return star.totals(["gender"], [measure]).withColumn(
        "share", share_of_group(measure)
    )


def employee_age_gender(
    star: Star, years: Years = SALES_YEARS, bins: int = 5, measure: str = "amount"
) -> DataFrame:
    """Rank equal-width age bins by sales within each gender. Bins span the minimum to maximum age at sale."""
    sales_by_age = (
        star.during(years)
        .totals(["gender", "employee_age"], [measure])
        .where(f"gender <> '{UNKNOWN}' AND employee_age IS NOT NULL")
        .selectExpr(
            "*",
            "min(employee_age) OVER () AS youngest",
            "max(employee_age) OVER () AS oldest",
        )
    )
    age_bin = equal_width_bin("employee_age", "youngest", "oldest", bins).alias(
        "age_bin"
    )
    age_from = F.expr(f"youngest + age_bin * (oldest - youngest) / {bins}")
    sales_by_bin = sales_by_age.groupBy("gender", age_bin, "youngest", "oldest").agg(
        *sum_measures(measure)
    )
    return sales_by_bin.select(
        "gender",
        "age_bin",
        age_from.alias("age_from"),
        (age_from + F.expr(f"(oldest - youngest) / {bins}")).alias("age_to"),
        measure,
        rank_in_group(measure, ["gender"]).alias("rank"),
    )


def employee_tenure(star: Star, measure: str = "amount") -> DataFrame:
    """Aggregate and rank sales by the seller's years of tenure as of the sale date."""
    return (
        star.totals(["employee_tenure", "employee_key"], [measure])
        .where("employee_tenure IS NOT NULL")
        .groupBy("employee_tenure")
        .agg(F.count("*").alias("sellers"), *sum_measures(measure))
        .withColumn("rank", rank_in_group(measure))
    )


def promising_sellers(
    star: Star, year: int = SALES_YEARS.last, k: int = 5
) -> DataFrame:
    """Return the top ``k`` sellers by revenue growth rate in ``year``, among those with positive prior-year revenue."""
    yearly_totals = star.during(Years(year - 1, year)).totals(
        ["employee_key", "year"], ["amount"]
    )
    growth = (
        yearly_totals.where(is_known("employee_key"))
        .groupBy("employee_key")
        .agg(
            total(f"IF(year = {year}, amount, 0)", MONEY_TYPE).alias("amount"),
            total(f"IF(year < {year}, amount, 0)", MONEY_TYPE).alias("prior_amount"),
        )
        .where("prior_amount > 0")
        .withColumn("growth", ratio(F.expr("amount - prior_amount"), "prior_amount"))
    )
    return top_k(growth, [F.desc("growth"), "employee_key"], k).select(
        "position", *growth.columns
    )


def run_employee_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by seller gender."""
    return employee_gender(Star.open(spark, data_dir))


def run_employee_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank seller age ranges by revenue within each gender."""
    return employee_age_gender(Star.open(spark, data_dir))


def run_employee_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank years of seller tenure by revenue."""
    return employee_tenure(Star.open(spark, data_dir))


def run_promising_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five sellers by revenue growth rate in the latest sales year."""
    return promising_sellers(Star.open(spark, data_dir))
