"""Snapshots of the price histories applied to stored sales, used to detect corrections without scanning the sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratehouse.sources.store import TableStore

PRICE_SNAPSHOTS_TABLE = "price_editions"


def save_price_snapshot(store: TableStore, prices: DataFrame) -> None:
    """Save a snapshot of the price history unless it already exists. Call before writing sales priced from it."""
    checksum, snapshot = _build_price_snapshot(prices)
    store.ensure(PRICE_SNAPSHOTS_TABLE, snapshot.schema, ["edition"])
    if str(checksum) not in store.partition_values(PRICE_SNAPSHOTS_TABLE, "edition"):
        store.replace_partitions(PRICE_SNAPSHOTS_TABLE, snapshot)


def mark_prices_applied(store: TableStore, prices: DataFrame) -> None:
    """Record that all stored sales now use this price history by making it the only snapshot."""
    store.write(
        PRICE_SNAPSHOTS_TABLE,
        _build_price_snapshot(prices)[1],
        partition_by=["edition"],
    )


def find_changed_price_intervals(store: TableStore, prices: DataFrame) -> DataFrame:
    """Return the ``[since, until)`` intervals per ``product_id`` where ``prices`` differs from any saved snapshot.

    Null bounds are open-ended. A product's first interval has no lower bound because its earliest price is backfilled.
    """
    saved = store.read(PRICE_SNAPSHOTS_TABLE)
    current = _build_price_snapshot(prices)[1].drop("edition")
    checksums = [
        int(checksum)
        for checksum in store.partition_values(PRICE_SNAPSHOTS_TABLE, "edition")
    ]
    current_per_snapshot = current.withColumn(
        "edition", F.explode(F.lit(checksums).cast("array<bigint>"))
    )
    joined = saved.withColumnRenamed("unit_price", "old").join(
        current_per_snapshot.withColumnRenamed("unit_price", "new"),
        ["edition", "product_id", "effective_date"],
        "full",
    )
    window_spec = "PARTITION BY edition, product_id ORDER BY effective_date"

    def effective_price_sql(column: str) -> str:
        full_window = (
            f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        return f"coalesce(last({column}, true) OVER ({window_spec}), first({column}, true) OVER ({full_window}))"

    intervals = joined.selectExpr(
        "product_id",
        f"IF(row_number() OVER ({window_spec}) > 1, effective_date, NULL) AS since",
        f"lead(effective_date) OVER ({window_spec}) AS until",
        f"{effective_price_sql('old')} <=> {effective_price_sql('new')} AS is_same",
    )
    return intervals.where("NOT is_same").drop("is_same")


def _build_price_snapshot(prices: DataFrame) -> tuple[int, DataFrame]:
    """Return a checksum and the effective prices tagged with it. A null sentinel row keeps the snapshot non-empty."""
    valid_prices = prices.select("product_id", "effective_date", "unit_price").dropna()
    valid_prices = valid_prices.union(
        prices.sparkSession.range(1, numPartitions=1).selectExpr("NULL", "NULL", "NULL")
    )
    daily_prices = valid_prices.groupBy("product_id", "effective_date").agg(
        F.max("unit_price").alias("unit_price")
    )
    (checksum,) = daily_prices.select(
        F.bit_xor(F.xxhash64(*daily_prices.columns))
    ).first()
    return checksum, daily_prices.withColumn("edition", F.lit(checksum).cast("bigint"))
