"""Running totals of live sales by day and category, and by month and seller.

Sales are partially aggregated within each task before the shuffle. A late sale updates the total for its
own day or month, and only partitions with changed totals are rewritten.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cratehouse.functions.measures import MONEY_TYPE, sum_measures
from cratehouse.operators.members import is_known, get_latest_records
from cratehouse.operators.series import period_start
from cratehouse.operators.windows import top_k_per_group
from cratehouse.scratch import cached
from cratehouse.session import temporary_settings
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.logs import BatchLog
from cratehouse.sources.store import TableStore
from cratehouse.streaming.sinks import start
from cratehouse.warehouse.lookups import Lookups, StagedLookups, refresh_lookups
from cratehouse.warehouse.sales import (
    CURRENT,
    CURRENT_COLUMNS,
    conform_current,
    conform_sales,
)
from cratehouse.warehouse.star import MEASURES, Star

DAILY_SALES_TABLE = "daily_category_sales"
SELLER_MONTHS_TABLE = "seller_months"
LEADERBOARD_TABLE = "seller_leaderboard"

_SELLER_MONTHS_SCHEMA = f"period date, employee_key bigint, amount {MONEY_TYPE}"
_LEADERBOARD_SCHEMA = (
    f"period date, position int, employee_key bigint, amount {MONEY_TYPE}"
)

# Keep this small: every state partition is committed in every batch, and a year has only about 2,000 daily totals.
_STATE_PARTITIONS = 4


def start_daily_category_sales(
    sales: DataFrame, lookups: Lookups, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain daily totals by category; ``late_lines`` counts lines recorded over 24 hours after the sale.

    The number of totals is bounded by the calendar, so Spark keeps them in streaming state and emits the updates.
    """
    lateness = {"late_lines": "int(recorded_at > sold_on + INTERVAL 24 HOURS)"}
    lines = conform_sales(
        sales.where("sold_on IS NOT NULL"), CURRENT, CURRENT_COLUMNS | lateness
    )
    group_keys = ["sale_date", "category", "sale_year"]
    measures = ["line_count", "late_lines", *MEASURES]
    totals = Star(lines, lookups).totals(group_keys, measures)

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        versions = existing_df.withColumn("version", F.lit(0)).unionByName(
            updates_df.withColumn("version", F.lit(1))
        )
        return get_latest_records(versions, group_keys, "version", measures)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            predicate = store.partitions_of(DAILY_SALES_TABLE, updates_df)
            store.revise(
                DAILY_SALES_TABLE,
                predicate,
                partial(upsert, updates_df=updates_df),
                step=str(batch_id),
            )

    store.ensure(DAILY_SALES_TABLE, totals.schema, ["sale_year"])
    # The query captures the session config at startup, so the override can be temporary.
    with temporary_settings(
        sales.sparkSession, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    ):
        return start(totals, store, DAILY_SALES_TABLE, write_batch, every)


def start_seller_leaderboard(
    sales: DataFrame,
    lookups: Lookups,
    store: TableStore,
    every: str | None = None,
    places: int = 10,
) -> StreamingQuery:
    """Maintain each month's top ``places`` sellers by amount.

    A product return can move any seller onto the leaderboard, so all monthly totals are needed. These grow with
    headcount, so they are kept in a log instead of streaming state. Each batch appends only its per-seller deltas.
    """
    log = BatchLog(store, SELLER_MONTHS_TABLE).declare(
        StructType.fromDDL(_SELLER_MONTHS_SCHEMA), ["period"]
    )

    def compute_deltas(lines: DataFrame) -> DataFrame:
        totals = Star(lines, refresh_lookups(lookups)).totals(
            ["sale_month", "employee_key"], ["amount"]
        )
        return totals.where(is_known("employee_key")).withColumnRenamed(
            "sale_month", "period"
        )

    def sum_deltas(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("period", "employee_key").agg(*sum_measures("amount"))

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        log.append(batch_id, partial(compute_deltas, lines), fold=sum_deltas)
        predicate = store.partitions_of(
            LEADERBOARD_TABLE,
            lines.select(period_start("sale_date", "month").alias("period")),
        )
        monthly_totals = sum_deltas(log.read().where(predicate))
        top_sellers = top_k_per_group(
            monthly_totals, ["period"], [F.desc("amount"), "employee_key"], places
        )
        store.replace_partitions(
            LEADERBOARD_TABLE, top_sellers.withColumnRenamed("rank", "position")
        )

    store.ensure(LEADERBOARD_TABLE, StructType.fromDDL(_LEADERBOARD_SCHEMA), ["period"])
    return start(
        conform_current(sales.where("sold_on IS NOT NULL")),
        store,
        LEADERBOARD_TABLE,
        write_batch,
        every,
    )


def run_daily_category_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the live system's sales into a table of daily totals by category and return it."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    start_daily_category_sales(
        inputs.stream("sales_current"), StagedLookups(inputs), store
    ).awaitTermination()
    return store.read(DAILY_SALES_TABLE).drop("sale_year")


def run_seller_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the live system's sales into a table of each month's top ten sellers and return it."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    start_seller_leaderboard(
        inputs.stream("sales_current"), StagedLookups(inputs), store
    ).awaitTermination()
    return store.read(LEADERBOARD_TABLE)
