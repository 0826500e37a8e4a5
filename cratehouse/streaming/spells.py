"""Incrementally sessionize each buyer's purchases, allowing sales to arrive out of order.

Spark's session windows emit a session only after the watermark closes it, and then drop late sales.
Here the stored sessions are the state, so open sessions are visible and an arbitrarily late sale can
still merge two of them. Each batch appends only its changes to a changelog: new sessions with
sign 1, and retractions of the sessions they replace with sign -1.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratehouse.functions.measures import sum_measures
from cratehouse.operators.sizes import broadcast_if_small
from cratehouse.scratch import materialize
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.logs import BatchLog
from cratehouse.sources.store import TableStore
from cratehouse.streaming.sinks import start

SESSIONS_TABLE = "buying_spells"

_PARTITION_EXPRS = {
    "began_in": "year(first_sold_on)",
    "ended_in": "trunc(date(last_sold_on), 'quarter')",
}


def start_buying_sessions(
    sales: DataFrame, store: TableStore, every: str | None = None, gap_days: int = 14
) -> StreamingQuery:
    """Maintain one row per buyer session, in which consecutive sales are at most ``gap_days`` apart."""
    events = sales.where("buyer IS NOT NULL AND sold_on IS NOT NULL").selectExpr(
        "buyer",
        "sold_on AS first_sold_on",
        "sold_on AS last_sold_on",
        "1L AS line_count",
        "bigint(units) AS units",
    )

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        # A buyer's sales in the same `gap_days` bucket always share a session. Pre-aggregating by bucket
        # leaves even the largest buyer with only a few rows per month for the window function that follows.
        time_bucket = F.expr(f"floor(unix_date(date(first_sold_on)) / {gap_days})")
        incoming_df = materialize(_aggregate_sessions(batch_df, time_bucket), "pieces")
        buyers = broadcast_if_small(incoming_df.select("buyer").distinct())
        existing_df = _standing(
            log.read()
            .where(_session_partition_filter(incoming_df, gap_days))
            .join(buyers, "buyer", "left_semi")
        )
        merged_df = _merge_sessions(incoming_df.unionByName(existing_df), gap_days)
        return _net_changes(
            _entries(merged_df, sign=1).unionByName(_entries(existing_df, sign=-1))
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.append(batch_id, partial(compute_changes, batch_df), fold=_net_changes)

    log = BatchLog(store, SESSIONS_TABLE).declare(
        _entries(events, sign=1).schema, list(_PARTITION_EXPRS)
    )
    return start(events, store, SESSIONS_TABLE, write_batch, every)


def read_sessions(store: TableStore) -> DataFrame:
    """Return the sessions as of the last completed batch."""
    return _standing(BatchLog(store, SESSIONS_TABLE).read())


def run_buying_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the live system's sales into a table of buying sessions and return it."""
    store = TableStore.at(spark, output_dir)
    start_buying_sessions(
        Inputs(spark, data_dir).stream("sales_current"), store
    ).awaitTermination()
    return read_sessions(store)


def _merge_sessions(sessions: DataFrame, gap_days: int) -> DataFrame:
    window_spec = "PARTITION BY buyer ORDER BY first_sold_on"
    prev_end = f"max(last_sold_on) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = sessions.selectExpr(
        "*", f"first_sold_on > {prev_end} + INTERVAL {24 * gap_days} HOURS AS after_gap"
    )
    return _aggregate_sessions(
        flagged_df, F.expr(f"count_if(after_gap) OVER ({window_spec})")
    )


def _aggregate_sessions(sessions: DataFrame, session_id: Column) -> DataFrame:
    bounds = F.min("first_sold_on").alias("first_sold_on"), F.max("last_sold_on").alias(
        "last_sold_on"
    )
    keyed_df = sessions.withColumn("spell", session_id)
    return (
        keyed_df.groupBy("buyer", "spell")
        .agg(*bounds, *sum_measures("line_count", "units"))
        .drop("spell")
    )


def _entries(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumns(
        {name: F.expr(expr) for name, expr in _PARTITION_EXPRS.items()}
        | {"sign": F.lit(sign)}
    )


def _net_changes(entries: DataFrame) -> DataFrame:
    session_columns = [name for name in entries.columns if name != "sign"]
    return (
        entries.groupBy(*session_columns)
        .agg(F.sum("sign").cast("int").alias("sign"))
        .where("sign <> 0")
    )


def _standing(entries: DataFrame) -> DataFrame:
    return _net_changes(entries).drop("sign", *_PARTITION_EXPRS)


def _session_partition_filter(sessions: DataFrame, gap_days: int) -> Column:
    """Build a filter for the partitions that may hold a session within ``gap_days`` of any of ``sessions``.

    Bounds are computed per year so that one sale with a placeholder date does not force a full history scan.
    """
    bounds_df = sessions.groupBy(F.year("first_sold_on")).agg(
        F.expr(f"unix_date(trunc(date(min(first_sold_on)) - {gap_days}, 'quarter'))"),
        F.expr(f"year(date(max(last_sold_on)) + {gap_days})"),
    )
    predicates = [
        f"unix_date(ended_in) >= {day} AND began_in <= {year}"
        for _, day, year in bounds_df.collect()
    ]
    return F.expr(" OR ".join(["false", *predicates]))
