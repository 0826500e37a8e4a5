"""Deduplicate live sales lines, however late the duplicates arrive.

With unbounded lateness, streaming state would grow into a second copy of all sales, so batches are
deduplicated against the output table instead. A duplicate has the same sale time and ticket as its original,
so each batch is compared only with existing lines in the same month partitions and with the same tickets.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratehouse.operators.sizes import broadcast_if_small
from cratehouse.scratch import materialize
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.logs import BatchLog
from cratehouse.sources.store import TableStore
from cratehouse.streaming.sinks import start

DISTINCT_LINES_TABLE = "distinct_sales_lines"

# Lines that match on these columns are duplicates; the remark and recording timestamp are ignored.
DEDUP_COLUMNS = ("ticket", "line", "sold_on", "buyer", "seller", "item", "units")


def start_sales_deduplication(
    sales: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append each incoming line that is not already in the table."""
    lines = sales.selectExpr(
        *DEDUP_COLUMNS, "trunc(date(sold_on), 'month') AS sale_month"
    )
    is_duplicate = F.expr(
        " AND ".join(f"new.{name} <=> seen.{name}" for name in DEDUP_COLUMNS)
    )
    log = BatchLog(store, DISTINCT_LINES_TABLE).declare(lines.schema, ["sale_month"])

    def deduplicate(batch_df: DataFrame) -> DataFrame:
        incoming_df = materialize(batch_df.distinct(), "new-lines")
        tickets = broadcast_if_small(incoming_df.select("ticket").distinct())
        existing_df = (
            log.read()
            .where(_duplicate_candidate_filter(incoming_df))
            .join(tickets, "ticket", "left_semi")
        )
        return incoming_df.alias("new").join(
            existing_df.alias("seen"), is_duplicate, "left_anti"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.append(
            batch_id, partial(deduplicate, batch_df) if batch_id else batch_df.distinct
        )

    return start(lines, store, DISTINCT_LINES_TABLE, write_batch, every)


def run_distinct_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the live system's sales into a deduplicated table and return it."""
    store = TableStore.at(spark, output_dir)
    start_sales_deduplication(
        Inputs(spark, data_dir).stream("sales_current"), store
    ).awaitTermination()
    return BatchLog(store, DISTINCT_LINES_TABLE).read().select(*DEDUP_COLUMNS)


def _duplicate_candidate_filter(batch_df: DataFrame) -> Column:
    predicate = F.lit(False)
    for month, min_ticket, max_ticket in (
        batch_df.groupBy("sale_month").agg(F.min("ticket"), F.max("ticket")).collect()
    ):
        predicate |= F.col("sale_month").eqNullSafe(month) & F.col("ticket").between(
            min_ticket, max_ticket
        )
    return predicate
