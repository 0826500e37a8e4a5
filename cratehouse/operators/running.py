"""Exact running totals and percentiles over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratehouse.functions.measures import ratio
from cratehouse.scratch import materialize


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<measure>`` and the group's ``total_<measure>`` for each non-null measure.

    ``order_by`` must uniquely order the rows in a group. The rows are range-partitioned evenly, and each
    range's running sum is offset by the totals of the preceding ranges. Only those totals, one row per
    range, are shuffled to a single task.
    """
    # Range boundaries are sampled, so materialize the result to keep them consistent across both reads.
    range_key = F.struct(*by, F.spark_partition_id().alias("range")).alias("_stretch")
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).select("*", range_key), "ranges"
    )

    group_window = Window.partitionBy(*[f"_stretch.{name}" for name in by]).orderBy(
        "_stretch.range"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partitioned_df.groupBy("_stretch").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    offsets = offsets.select(
        "_stretch",
        *[
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"_before_{name}"
            )
            for name in measures
        ],
        *[F.sum(name).over(full_window).alias(f"total_{name}") for name in measures],
    )

    running_window = (
        Window.partitionBy("_stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.col(f"_before_{name}") + F.sum(name).over(running_window)
        for name in measures
    }
    return partitioned_df.join(offsets, "_stretch").select(
        *df.columns,
        *[value.alias(f"running_{name}") for name, value in running_sums.items()],
        *[f"total_{name}" for name in measures],
    )


def cumulative_share(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Compute the concentration (Pareto) curve by descending ``measure``, breaking ties by ascending key.

    Adds ``position``, ``members`` (the total row count), ``running_<measure>``, and the cumulative
    ``member_share`` and ``<measure>_share``.
    """
    input_df = df.select(key, measure, F.lit(1).alias("members"))
    return running_totals(
        input_df, [F.desc(measure), key], ["members", measure]
    ).select(
        key,
        measure,
        F.col("running_members").alias("position"),
        F.col("total_members").alias("members"),
        f"running_{measure}",
        ratio("running_members", "total_members").alias("member_share"),
        ratio(f"running_{measure}", f"total_{measure}").alias(f"{measure}_share"),
    )


def exact_percentiles(
    df: DataFrame, value_col: str, percentiles: Mapping[str, int], by: Sequence[str]
) -> DataFrame:
    """Return one row per group with its non-null ``count`` and a column for each entry of ``percentiles``.

    Uses the nearest-rank method without interpolation: percentile ``p`` is the value at 1-based position
    ``ceil(p * count / 100)``. Equal values are pre-aggregated so that ties cannot skew the range partitions.
    """
    value_counts = (
        df.where(F.col(value_col).isNotNull()).groupBy(*by, value_col).count()
    )
    percentile_exprs = [
        F.expr(
            f"min(IF(running_count * 100 >= total_count * {percentile}, {value_col}, NULL)) AS {name}"
        )
        for name, percentile in percentiles.items()
    ]
    cumulative_counts = running_totals(value_counts, [value_col], ["count"], by)
    return cumulative_counts.groupBy(*by).agg(
        F.sum("count").alias("count"), *percentile_exprs
    )
