"""Detect and repair row-level drift between the stored sales fact and its sources."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.measures import sum_measures
from cratehouse.operators.series import period_start
from cratehouse.plans.checks import require_reconciled
from cratehouse.scratch import materialize
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.store import TableStore
from cratehouse.warehouse.facts import (
    FACT_SALES_COLUMNS,
    UNLISTED_PARTITION_COLUMN,
    with_unlisted_partition,
)
from cratehouse.warehouse.live import retire_loaded_batches
from cratehouse.warehouse.lookups import resolve_lookups
from cratehouse.warehouse.price_editions import save_price_snapshot
from cratehouse.warehouse.sales import MONTH_PARTITIONS
from cratehouse.warehouse.star import Star

DIFFERENCES_TABLE = "fact_sales_differences"

_ROWS_PER_TASK = 250_000


def reconcile_sales(store: TableStore, star: Star) -> DataFrame:
    """Reconcile the stored sales fact with ``star``; return reconciliation metrics by source system and month.

    Partitions are compared using full-row checksums, which avoids shuffling the sales. Only mismatched partitions
    are compared row by row and rewritten. Each mismatched row is written to ``DIFFERENCES_TABLE`` with a
    ``copies`` count: positive for missing rows, negative for surplus rows.
    """
    stored = store.read("fact_sales").drop(UNLISTED_PARTITION_COLUMN)
    expected = star.sales(*stored.columns)
    comparison = materialize(_compare_partitions(expected, stored), "checksums")
    drifted_partitions = comparison.where("has_drifted")
    partition_filter = store.partitions_of(
        "fact_sales", drifted_partitions, MONTH_PARTITIONS
    )

    corrected = materialize(expected.where(partition_filter), "correct")
    differences = store.write(
        DIFFERENCES_TABLE, _compare_rows(corrected, stored.where(partition_filter))
    )
    if not drifted_partitions.isEmpty():
        save_price_snapshot(store, star.lookups.prices)
        rebalanced = with_unlisted_partition(corrected).hint(
            "rebalance", "date_key", "batch_month"
        )
        store.rewrite(
            "fact_sales",
            partition_filter,
            rebalanced,
            partial(require_reconciled, source=corrected),
        )
        retire_loaded_batches(store)

    metric_dfs = [
        comparison,
        differences.select(
            "source_system",
            period_start("sale_date", "month").alias("sale_month"),
            F.expr("greatest(copies, 0) AS missing_rows"),
            F.expr("greatest(-copies, 0) AS surplus_rows"),
        ),
        Star(store.read("fact_sales"), star.lookups).totals(
            ["source_system", "sale_month"], ["line_count", "amount"]
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy("source_system", F.col("sale_month").alias("period"))
        .agg(
            *sum_measures(
                "stored_rows", "missing_rows", "surplus_rows", "line_count", "amount"
            )
        )
    )


def reconcile_fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Compare the stored sales with their sources row by row, and repair the months that differ."""
    store = TableStore.at(spark, output_dir)
    lookups = resolve_lookups(store, Inputs(spark, data_dir))
    return reconcile_sales(
        store, Star(Star.from_staging(spark, data_dir).lines, lookups)
    )


def _union_with_sign(expected: DataFrame, stored: DataFrame) -> DataFrame:
    return expected.withColumn("sign", F.lit(1)).union(
        stored.withColumn("sign", F.lit(-1))
    )


def _compare_rows(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return rows whose counts differ. Nearly every row is its own group, so repartition first to bound task size."""
    signed = _union_with_sign(expected, stored).select(*FACT_SALES_COLUMNS, "sign")
    repartitioned = signed.repartition(
        signed.count() // _ROWS_PER_TASK + 1, *FACT_SALES_COLUMNS
    )
    return (
        repartitioned.groupBy(*FACT_SALES_COLUMNS)
        .agg(F.sum("sign").alias("copies"))
        .where("copies <> 0")
    )


def _compare_partitions(expected: DataFrame, stored: DataFrame) -> DataFrame:
    # Spark's hash functions skip nulls, so include null flags to detect a value shifting to an adjacent column.
    row_hash = F.xxhash64(*stored.columns, *[F.isnull(name) for name in stored.columns])
    checksum_terms = (
        "sign",
        "sign * shiftright(row_hash, 32)",
        "sign * shiftright(shiftleft(row_hash, 32), 32)",
    )
    return (
        _union_with_sign(expected, stored)
        .withColumn("row_hash", row_hash)
        .groupBy("source_system", *MONTH_PARTITIONS)
        .agg(
            F.expr("count_if(sign < 0) AS stored_rows"),
            F.expr(" OR ".join(f"sum({term}) <> 0" for term in checksum_terms)).alias(
                "has_drifted"
            ),
        )
    )
