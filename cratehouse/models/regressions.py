"""Least-squares regressions for price elasticity and daily seller performance."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.measures import sum_measures
from cratehouse.functions.text import UNKNOWN
from cratehouse.operators.windows import group_total
from cratehouse.warehouse.star import Star

SELLER_TERMS = {
    "intercept": "1",
    "age": "employee_age",
    "tenure": "employee_tenure",
    "tenure_squared": "employee_tenure * employee_tenure",
    "female": "int(gender = 'F')",
}


def price_elasticity(star: Star) -> DataFrame:
    """Regress log units on log price per product and customer type. Coefficients are null with only one price.

    Sales at the same price differ only in quantity, so a count and a sum per price are sufficient statistics.
    """
    keys = ["product_key", "customer_type"]
    prices = (
        star.where("quantity > 0")
        .attach(log_units=F.ln("quantity"))
        .totals([*keys, "unit_price"], ["line_count", "log_units"])
        .where(f"unit_price > 0 AND customer_type <> '{UNKNOWN}'")
    )

    def mean(sum_col: Column | str) -> Column:
        return group_total(sum_col, keys) / group_total("line_count", keys)

    with_means = prices.withColumns(
        {
            "mean_x": mean(F.expr("line_count * ln(unit_price)")),
            "mean_y": mean("log_units"),
        }
    )
    x = "(ln(unit_price) - mean_x)"
    sum_xy = f"sum({x} * (log_units - line_count * mean_y))"
    sum_xx = f"sum(line_count * {x} * {x})"
    slope = f"IF(count(*) > 1, try_divide({sum_xy}, {sum_xx}), NULL)"
    return with_means.groupBy(*keys).agg(
        *sum_measures("line_count"),
        F.count("*").alias("prices"),
        F.expr(f"{slope} AS elasticity"),
        F.expr(f"max(mean_y) - {slope} * max(mean_x) AS intercept"),
    )


def seller_performance(star: Star) -> DataFrame:
    """Fit a multiple regression of sellers' daily sales amounts on age, tenure and gender.

    The normal equations are aggregated and solved in exact arithmetic, so a singular system is
    detected exactly; in that case the coefficients are null.
    """
    feature_cols = ["employee_age", "employee_tenure", "gender"]
    grouped_sales = (
        star.totals(
            ["employee_key", "sale_date", *feature_cols], ["amount", "priced_lines"]
        )
        .where(f"priced_lines > 0 AND gender <> '{UNKNOWN}'")
        .dropna(subset=feature_cols)
        .groupBy(*feature_cols)
        .agg(F.count("*").cast("decimal(20,0)").alias("days"), *sum_measures("amount"))
    )
    columns = [*(f"days * {term}" for term in SELLER_TERMS.values()), "amount"]
    rows = [
        ", ".join(f"string(sum({column} * {term}))" for column in columns)
        for term in SELLER_TERMS.values()
    ]
    sums = grouped_sales.selectExpr(*[f"array({row})" for row in rows]).first()
    equations = [[Fraction(value or 0) for value in row] for row in sums]

    observations = int(equations[0][0])
    coefficients = _solve_normal_equations(equations) or [None] * len(SELLER_TERMS)
    coefficient_structs = [
        F.struct(
            F.lit(term).alias("term"),
            F.lit(coefficient).cast("double").alias("coefficient"),
            F.lit(observations).cast("bigint").alias("observations"),
        )
        for term, coefficient in zip(SELLER_TERMS, coefficients)
    ]
    return grouped_sales.sparkSession.tvf.inline(F.array(*coefficient_structs))


def run_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of units per sales line, by product and customer type."""
    return price_elasticity(Star.open(spark, data_dir))


def run_seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the partial effects of age, tenure and gender on a seller's daily sales."""
    return seller_performance(Star.open(spark, data_dir))


def _solve_normal_equations(equations: list[list[Fraction]]) -> list[float] | None:
    """Solve normal equations by Gauss-Jordan elimination. Return None on a zero pivot (collinear terms)."""
    for index in range(len(equations)):
        pivot_row = equations[index]
        if pivot_row[index] == 0:
            return None
        scaled_row = [value / pivot_row[index] for value in pivot_row]
        equations = [
            (
                scaled_row
                if row is pivot_row
                else [
                    value - row[index] * scaled
                    for value, scaled in zip(row, scaled_row)
                ]
            )
            for row in equations
        ]
    return [float(row[-1]) for row in equations]
