"""Churn prediction: the probability that a customer active in one year makes no purchase in the next."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.operators.members import is_known
from cratehouse.periods import SALES_YEARS, Years
from cratehouse.scratch import materialize
from cratehouse.warehouse.star import Star

# Feature expressions. The last is year-end recency divided by the customer's mean purchase interval.
FEATURES = (
    "1D",
    "recency_days / 365",
    "ln(purchase_days)",
    "log1p(recency_days * purchase_days / 365)",
)

# A small L2 penalty keeps the weights finite when the classes are perfectly separable.
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 30


def customer_years(star: Star, years: Years) -> DataFrame:
    """Return the purchase-day count, year-end recency and lapse label for each customer and active year."""
    return (
        star.during(years)
        .totals(["customer_key", "sale_date"], ["line_count"])
        .where(is_known("customer_key"))
        .groupBy("customer_key", F.year("sale_date").alias("year"))
        .agg(F.count("*").alias("purchase_days"), F.max("sale_date").alias("last_sale"))
        .selectExpr(
            "customer_key",
            "year",
            "purchase_days",
            "datediff(make_date(year, 12, 31), last_sale) AS recency_days",
            "NOT lead(year) OVER (PARTITION BY customer_key ORDER BY year) <=> year + 1 AS lapsed",
        )
    )


def predict_customer_lapse(
    star: Star, year: int = SALES_YEARS.last - 1, since: int = SALES_YEARS.first
) -> DataFrame:
    """Return the next-year lapse ``probability`` and actual outcome for each customer active in ``year``.

    Trains a logistic regression on the earlier years, starting at ``since``. Their labels are known by the end
    of ``year``, so later sales cannot leak into the model. Customers with the same recency and purchase days form
    one weighted example, which caps the training set at 366 by 366 rows regardless of the customer count.
    """
    history = materialize(
        customer_years(star, Years(since, year + 1)), "customer-years"
    )
    examples = (
        history.where(F.col("year") < year)
        .groupBy("recency_days", "purchase_days")
        .agg(F.count("*").alias("customers"), F.count_if("lapsed").alias("lapses"))
        .selectExpr("customers", "lapses", *FEATURES)
    )
    training_data = np.array(sorted(examples.collect()), float).reshape(
        -1, 2 + len(FEATURES)
    )
    weights = _fit_logistic(
        training_data[:, 2:], trials=training_data[:, 0], events=training_data[:, 1]
    )

    log_odds = " + ".join(
        f"{weight}D * {feature}" for weight, feature in zip(weights, FEATURES)
    )
    return history.where(F.col("year") == year).selectExpr(
        "customer_key",
        "recency_days",
        "lapsed",
        f"1 / (1 + exp(-({log_odds}))) AS probability",
    )


def run_predict_customer_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the final-year lapse probability of customers active in the year before."""
    return predict_customer_lapse(Star.open(spark, data_dir))


def _fit_logistic(
    features: np.ndarray, trials: np.ndarray, events: np.ndarray
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (events - trials * probs) - _RIDGE_PENALTY * weights
        hessian = (
            features.T * trials * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(hessian, gradient)
    return weights
