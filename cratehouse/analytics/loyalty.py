"""Customer retention analytics: cohorts, RFM scores, reorder intervals and rolling active customers.

Each analysis first aggregates sales to one row per customer and day, month or invoice, so even the
largest customer's window partition is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratehouse.functions.dates import month_number
from cratehouse.functions.measures import sorted_array_median, sum_measures
from cratehouse.operators.members import is_known
from cratehouse.operators.running import exact_percentiles
from cratehouse.operators.series import fill_missing_periods
from cratehouse.periods import SALES_YEARS, Years
from cratehouse.scratch import materialize
from cratehouse.warehouse.sales import INVOICE_KEY_COLUMNS
from cratehouse.warehouse.star import Star

# The metric behind each score, signed so that higher is better.
_RFM_METRICS = {"r_score": "-recency_days", "f_score": "invoices", "m_score": "amount"}
_QUINTILES = {f"p{percentile}": percentile for percentile in (20, 40, 60, 80)}


def customer_cohorts(star: Star, years: Years = SALES_YEARS) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    cohort_activity = (
        star.during(years)
        .totals(["customer_key", "sale_month"], ["amount"])
        .where(is_known("customer_key"))
        .selectExpr(
            "min(sale_month) OVER (PARTITION BY customer_key) AS cohort",
            "sale_month AS period",
            "amount",
        )
        .groupBy("cohort", "period")
        .agg(F.count("*").alias("active_customers"), *sum_measures("amount"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    cohort_months = fill_missing_periods(
        cohort_activity, ["cohort"], ["active_customers", "amount"], years
    ).where("period >= cohort")
    return cohort_months.select(
        "cohort",
        (month_number("period") - month_number("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        "amount",
        (F.col("active_customers") / cohort_size).alias("retention"),
    )


def customer_rfm_scores(star: Star, years: Years = SALES_YEARS) -> DataFrame:
    """Score each customer's recency, frequency and monetary value by quintile, from 1 (worst) to 5 (best)."""
    customers = materialize(
        star.during(years)
        .totals(["customer_key", *INVOICE_KEY_COLUMNS], ["amount", "last_sale"])
        .where(is_known("customer_key"))
        .groupBy("customer_key")
        .agg(
            F.expr(f"datediff(DATE'{years.end}', max(last_sale)) AS recency_days"),
            F.count("*").alias("invoices"),
            *sum_measures("amount"),
        ),
        "customers",
    )
    stack_args = ", ".join(
        f"'{name}', CAST({metric} AS decimal(38,2))"
        for name, metric in _RFM_METRICS.items()
    )
    metrics = customers.selectExpr(
        f"stack({len(_RFM_METRICS)}, {stack_args}) AS (score, merit)"
    )
    thresholds_by_score = {
        row.score: row
        for row in exact_percentiles(metrics, "merit", _QUINTILES, ["score"]).collect()
    }

    def build_score(name: str) -> Column:
        thresholds = (
            [thresholds_by_score[name][quintile] for quintile in _QUINTILES]
            if thresholds_by_score
            else []
        )
        return F.expr(
            " + ".join(
                [
                    "1",
                    *(
                        f"int({_RFM_METRICS[name]} > {threshold})"
                        for threshold in thresholds
                    ),
                ]
            )
        )

    return customers.withColumns({name: build_score(name) for name in _RFM_METRICS})


def customer_reorder_gaps(star: Star, years: Years = SALES_YEARS) -> DataFrame:
    """Summarize the days between each customer's purchases; overdue means inactive for over twice the median gap."""
    gaps_expr = "transform(slice(days, 2, size(days)), (day, before) -> datediff(day, days[before]))"
    customers = (
        star.during(years)
        .totals(["customer_key", "sale_date"], ["line_count"])
        .where(is_known("customer_key"))
        .groupBy("customer_key")
        .agg(F.sort_array(F.collect_list("sale_date")).alias("days"))
        .selectExpr(
            "customer_key",
            "size(days) AS purchase_days",
            "array_max(days) AS last_purchase",
            f"sort_array({gaps_expr}) AS gaps",
        )
    )
    days_inactive = F.expr(f"datediff(DATE'{years.end}', last_purchase)")
    median_gap = sorted_array_median("gaps")
    reorder_metrics = {
        "median_gap": median_gap,
        "longest_gap": F.array_max("gaps"),
        "is_overdue": days_inactive > 2 * median_gap,
    }
    return customers.withColumns(reorder_metrics).drop("gaps")


def rolling_active_customers(
    star: Star, years: Years = SALES_YEARS, window_days: int = 90
) -> DataFrame:
    """Compute the exact distinct count of customers who bought in the last ``window_days`` days, by day and region.

    A customer contributes +1 on a purchase while inactive and -1 ``window_days`` days after their last one.
    The count is a running sum of these deltas, which avoids exploding each purchase into a row per day.
    """
    # A customer cannot lapse between purchases in one `window_days` bucket, so only the first and last matter.
    purchase_buckets = (
        star.during(years)
        .attach(
            stretch=F.expr(
                f"datediff(sale_date, DATE'{years.start}') div {window_days}"
            )
        )
        .totals(["region", "customer_key", "stretch"], ["first_sale", "last_sale"])
        .where(is_known("customer_key"))
    )
    next_first_sale = F.lead("first_sale").over(
        Window.partitionBy("customer_key").orderBy("stretch")
    )
    deltas = (
        purchase_buckets.withColumn(
            "leaves", F.least(F.date_add("last_sale", window_days), next_first_sale)
        )
        .selectExpr("region", "stack(2, first_sale, 1, leaves, -1) AS (period, move)")
        .groupBy("region", "period")
        .agg(*sum_measures("move"))
    )
    active_count_expr = (
        "sum(move) OVER (PARTITION BY region ORDER BY period) AS active_customers"
    )
    return fill_missing_periods(deltas, ["region"], ["move"], years, "day").selectExpr(
        "region", "period AS full_date", active_count_expr
    )


def run_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention by first-purchase cohort."""
    return customer_cohorts(Star.open(spark, data_dir))


def run_customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value."""
    return customer_rfm_scores(Star.open(spark, data_dir))


def run_customer_reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's reorder intervals and flag overdue customers."""
    return customer_reorder_gaps(Star.open(spark, data_dir))


def run_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who bought in the last 90 days, by day and region."""
    return rolling_active_customers(Star.open(spark, data_dir))
