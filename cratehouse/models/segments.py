"""Customer segmentation by purchased category mix."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.errors import ReconciliationError
from cratehouse.functions.text import UNKNOWN
from cratehouse.operators.members import is_known
from cratehouse.scratch import materialize
from cratehouse.warehouse.cleaning import CATEGORIES
from cratehouse.warehouse.star import Star

SHARE_COLUMNS = {
    category: category.lower().replace(" ", "_") for category in CATEGORIES
}

# Sum shares as fixed-point millionths because floating-point sums depend on row order.
_RESOLUTION = 1_000_000

Centroids = Mapping[int, Sequence[float]]


def category_shares(star: Star) -> DataFrame:
    """Return each category's share of the units purchased by each known customer."""
    shares = [
        F.expr(
            f"sum(IF(category = '{category}', quantity, 0)) / sum(quantity) AS {column}"
        )
        for category, column in SHARE_COLUMNS.items()
    ]
    units = star.where("quantity > 0").totals(
        ["customer_key", "category"], ["quantity"]
    )
    return (
        units.where(is_known("customer_key") & (F.col("category") != UNKNOWN))
        .groupBy("customer_key")
        .agg(*shares)
    )


def segment_customers(
    star: Star, tolerance: float = 0.005, max_passes: int = 1_000
) -> DataFrame:
    """Cluster customers by category share using k-means, with one segment per category.

    The initial centroids are one-hot vectors, which groups customers by their largest share; each iteration
    can only improve on that. Unlike random initialisation, this is deterministic regardless of input
    partitioning. The algorithm converges when at most a ``tolerance`` fraction of customers would change
    segment. Raises ``ReconciliationError`` if it does not converge within ``max_passes``.
    """
    customers = materialize(category_shares(star), "shares")
    sums = [
        F.expr(f"sum(bigint(rint({column} * {_RESOLUTION})))")
        for column in SHARE_COLUMNS.values()
    ]
    indices = range(len(CATEGORIES))
    previous = centroids = {
        segment: [float(segment == index) for index in indices] for segment in indices
    }
    for iteration in range(max_passes):
        assigned = customers.withColumns(
            {
                "segment": _nearest_centroid(centroids),
                "was": _nearest_centroid(previous),
            }
        )
        stats = (
            assigned.groupBy("segment")
            .agg(F.count("*"), F.expr("count_if(segment <> was)"), *sums)
            .collect()
        )
        num_customers, num_reassigned = (
            sum(row[index] for row in stats) for index in (1, 2)
        )
        if not num_customers or (
            iteration and num_reassigned <= tolerance * num_customers
        ):
            return customers.withColumn("segment", _nearest_centroid(previous))
        previous = centroids
        centroids = {
            segment: [total / size / _RESOLUTION for total in totals]
            for segment, size, _, *totals in stats
        }
    raise ReconciliationError(f"the segments did not settle in {max_passes} passes")


def run_segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by the categories they buy."""
    return segment_customers(Star.open(spark, data_dir))


def _nearest_centroid(centroids: Centroids) -> Column:
    def distance_sql(centroid: Sequence[float]) -> str:
        diffs = [
            f"({column} - {share!r}D)"
            for column, share in zip(SHARE_COLUMNS.values(), centroid)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    candidates = [
        f"({distance_sql(centroid)} AS distance, {segment} AS segment)"
        for segment, centroid in centroids.items()
    ]
    return F.expr(f"array_min(array({', '.join(candidates)})).segment")
