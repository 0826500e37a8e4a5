"""Fixed-size sketch aggregations for queries whose exact form would shuffle most of the sales data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.measures import line_amount, ratio, sum_measures
from cratehouse.operators.members import is_known
from cratehouse.operators.series import period_start
from cratehouse.periods import SALES_YEARS, Years
from cratehouse.scratch import materialize
from cratehouse.sources.store import TableStore
from cratehouse.warehouse.cleaning import RETAIL
from cratehouse.warehouse.star import Star

# 2^14 HyperLogLog registers: a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Below this amount, a product of doubles rounds to the correct cent.
_MAX_EXACT_DOUBLE_AMOUNT = 1e12
# Hash counters per possible heavy hitter; at most one in this many infrequent pairs is a false positive.
_COUNTERS_PER_HEAVY_PAIR = 16
# Amounts within about 0.1% of each other share a bucket.
_BUCKETS_PER_LOG_UNIT = 1_000


def customer_sketches(star: Star, years: Years = SALES_YEARS) -> DataFrame:
    """Return the line count and a HyperLogLog sketch of known customers per month, region and category."""
    group_cols = ["sale_month", "region", "category"]
    customers = (
        star.during(years)
        .totals([*group_cols, "customer_key"], ["line_count"])
        .where(is_known("customer_key"))
    )
    sketch = F.hll_sketch_agg("customer_key", _HLL_PRECISION_BITS).alias("customers")
    return customers.groupBy(*group_cols).agg(*sum_measures("line_count"), sketch)


def active_customers(
    sketches: DataFrame, grains: Sequence[str] = ("month", "year")
) -> DataFrame:
    """Estimate distinct customers by period, region and category by merging the monthly sketches."""
    periods = F.map_from_arrays(
        F.lit(list(grains)),
        F.array([period_start("sale_month", grain) for grain in grains]),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period", "region", "category")
        .agg(
            *sum_measures("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
        )
    )


def line_amount_quantiles(
    star: Star, years: Years = SALES_YEARS, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate line amount percentiles per year and category. Each is the amount of an actual sale.

    Spark's quantile summary stores doubles, which preserve amounts of up to 14 digits to the cent. Larger
    amounts are looked up in a second scan of the sales, which runs only when needed.
    """
    sales = (
        star.during(years).sales("year", "category", "quantity", "unit_price").dropna()
    )
    sales = sales.withColumn("estimate", F.expr("quantity * double(unit_price)"))
    quantiles = F.percentile_approx(
        "estimate", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    estimates = materialize(
        sales.groupBy("year", "category")
        .agg(
            F.count("*").alias("line_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("found"),
        )
        .selectExpr(
            "year", "category", "line_count", "explode(found) AS (percentile, estimate)"
        ),
        "quantiles",
    )
    amount = F.col("estimate").cast("decimal(22,2)")
    join_keys = ["year", "category", "estimate"]
    imprecise_estimates = estimates.where(
        F.abs("estimate") >= _MAX_EXACT_DOUBLE_AMOUNT
    ).select(*join_keys)
    if not imprecise_estimates.isEmpty():
        matches = sales.join(F.broadcast(imprecise_estimates), join_keys, "left_semi")
        exact_amounts = matches.groupBy(*join_keys).agg(
            F.min(line_amount("quantity", "unit_price")).alias("actual")
        )
        estimates = estimates.join(exact_amounts, join_keys, "left")
        amount = F.coalesce("actual", amount)
    return estimates.select(
        "year", "category", "percentile", "line_count", amount.alias("amount")
    )


def heavy_buyers(lines: DataFrame, inverse_support: int = 2_000) -> DataFrame:
    """Return the customer-product pairs that account for at least ``1 / inverse_support`` of the sales lines.

    The first pass counts lines in a fixed number of hash counters. A heavy hitter's counter always reaches the
    threshold, and at most ``inverse_support`` counters can, so the second pass shuffles only the few pairs that
    hash to them (Estan and Varghese, SIGCOMM 2002). There are no false negatives and the counts are exact.
    """
    counter_id = F.pmod(
        F.xxhash64("customer_id", "product_id"),
        F.lit(inverse_support * _COUNTERS_PER_HEAVY_PAIR),
    )
    pairs = (
        lines.select("customer_id", "product_id")
        .dropna()
        .withColumn("counter", counter_id)
    )
    heavy_counters = (
        pairs.groupBy("counter")
        .count()
        .selectExpr("*", "sum(count) OVER () AS all_lines")
        .where(f"count * {inverse_support} >= all_lines")
    )
    return (
        pairs.join(F.broadcast(heavy_counters), "counter")
        .groupBy("customer_id", "product_id", "all_lines")
        .agg(F.count("*").alias("line_count"))
        .where(f"line_count * {inverse_support} >= all_lines")
        .drop("all_lines")
    )


def concentration_by_decile(star: Star, customer_type: str = RETAIL) -> DataFrame:
    """Estimate the share of the sales amount from the top 10%, 20%, etc. of customers with a positive total.

    To avoid a global sort, customers are counted in a log-scale histogram, which needs fewer than 100,000
    buckets for any range of amounts. Only the boundary bucket is prorated, so the error is less than 0.1%
    of that bucket's share.
    """
    customers = star.totals(["customer_key", "customer_type"], ["amount"])
    buckets = (
        customers.where(
            (F.col("customer_type") == customer_type) & (F.col("amount") > 0)
        )
        .groupBy(F.floor(F.ln("amount") * _BUCKETS_PER_LOG_UNIT).alias("bucket"))
        .agg(F.count("*").alias("members"), *sum_measures("amount"))
        .selectExpr(
            "*",
            "sum(members) OVER (ORDER BY bucket DESC) - members AS ahead",
            "sum(members) OVER () AS n_customers",
        )
    )
    top_fraction_sql = (
        "least(greatest(n_customers * top_pct / 100 - ahead, 0) / members, 1)"
    )
    return (
        buckets.selectExpr("*", "explode(sequence(10, 90, 10)) AS top_pct")
        .groupBy("top_pct", "n_customers")
        .agg(
            ratio(
                F.expr(f"sum(amount * {top_fraction_sql})"),
                F.expr("sum(double(amount))"),
            ).alias("top_share")
        )
    )


def run_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly customer sketches and use them to estimate active customers per month and year."""
    sketches = customer_sketches(Star.open(spark, data_dir))
    return active_customers(
        TableStore.at(spark, output_dir).write("customer_sketches", sketches)
    )


def run_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of sale amounts by category and year."""
    return line_amount_quantiles(Star.open(spark, data_dir))


def run_heavy_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer-product pairs that account for the most sales lines."""
    return heavy_buyers(Star.from_staging(spark, data_dir).lines)


def run_concentration_by_tenths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative share of the retail sales amount by customer decile."""
    return concentration_by_decile(Star.open(spark, data_dir))
