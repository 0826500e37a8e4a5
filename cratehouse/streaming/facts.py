"""Stream records into the fact tables using the same rules as the full load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratehouse.session import run_concurrently
from cratehouse.sources.deliveries import quarantine_table_name, split_rejects
from cratehouse.sources.flat_files import decode_stock
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.logs import BatchLog
from cratehouse.sources.store import TableStore
from cratehouse.streaming.sinks import start
from cratehouse.warehouse.delivered import with_typed_ids
from cratehouse.warehouse.facts import (
    FACT_SALES_COLUMNS,
    fact_sales,
    build_stored_fact_stock,
)
from cratehouse.warehouse.live import BATCH_COLUMN, LIVE_SALES_TABLE, LIVE_STOCK_TABLE
from cratehouse.warehouse.lookups import Lookups, resolve_lookups, refresh_lookups
from cratehouse.warehouse.price_editions import save_price_snapshot
from cratehouse.warehouse.sales import conform_current
from cratehouse.warehouse.star import Star


def start_sales_fact(
    sales: DataFrame, lookups: Lookups, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append each incoming sale with the price and ages as of its sale date, however late it arrives.

    Each micro-batch is joined as a static DataFrame, so skewed customer keys are handled as in the full load.
    Lookups are refreshed per batch, so new dimension members and prices apply without a restart. Reports on the
    store include a sale once it is appended, and do not double-count it after a batch load also stores it.
    """
    stream = conform_current(sales)

    def build_facts(
        batch_df: DataFrame, batch_id: int, batch_lookups: Lookups
    ) -> DataFrame:
        return fact_sales(Star(batch_df, batch_lookups)).withColumn(
            BATCH_COLUMN, F.lit(batch_id).cast("bigint")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_lookups = refresh_lookups(lookups)
        save_price_snapshot(store, current_lookups.prices)
        log.append(batch_id, partial(build_facts, batch_df, batch_id, current_lookups))

    schema = build_facts(
        store.spark.createDataFrame([], stream.schema).limit(0),
        0,
        refresh_lookups(lookups),
    ).schema
    log = BatchLog(store, LIVE_SALES_TABLE).declare(schema, ["sale_month"])
    return start(stream, store, LIVE_SALES_TABLE, write_batch, every)


def start_stock_fact(
    files: DataFrame, products: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append the movements in each incoming stock file and quarantine its malformed lines."""

    def build_movements(decoded_df: DataFrame) -> DataFrame:
        valid_df, _ = split_rejects(decoded_df)
        return build_stored_fact_stock(
            with_typed_ids(valid_df, "product_id"), products, keep=["line_no"]
        )

    def get_rejects(decoded_df: DataFrame) -> DataFrame:
        return split_rejects(decoded_df)[1]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            store.spark,
            [
                partial(log.append, batch_id, partial(build, batch_df))
                for log, build in logs
            ],
        )

    stream = decode_stock(files)
    logs = [
        (
            BatchLog(store, LIVE_STOCK_TABLE).declare(
                build_movements(stream).schema, ["movement_year"]
            ),
            build_movements,
        ),
        (
            BatchLog(store, quarantine_table_name(LIVE_STOCK_TABLE)).declare(
                get_rejects(stream).schema
            ),
            get_rejects,
        ),
    ]
    return start(stream, store, LIVE_STOCK_TABLE, write_batch, every)


def run_sales_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the live system's sales into a warehouse and return all streamed sales."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    start_sales_fact(
        inputs.stream("sales_current"), resolve_lookups(store, inputs), store
    ).awaitTermination()
    return BatchLog(store, LIVE_SALES_TABLE).read().select(*FACT_SALES_COLUMNS)


def run_stock_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the delivered stock files into a warehouse and return all streamed movements."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    start_stock_fact(
        inputs.stream("stock_files"), resolve_lookups(store, inputs).products, store
    ).awaitTermination()
    return (
        BatchLog(store, LIVE_STOCK_TABLE).read().drop("unlisted_product_id", "delivery")
    )
