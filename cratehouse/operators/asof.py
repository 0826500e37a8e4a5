"""As-of (point-in-time) join of rows to the history version in effect on each row's date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratehouse.operators.sizes import (
    get_broadcast_limit,
    fits_broadcast_limit,
    get_shuffle_partitions,
)
from cratehouse.periods import SALES_YEARS, Years
from cratehouse.scratch import materialize

_BUCKET_DAYS = 32
_FIRST_DAY, _LAST_DAY = -(2**31) + 1, 2**31 - 1
_BYTES_PER_FIELD = 8
_MAX_SALTS = 1_024
_TEMP_COLUMNS = ("_key", "_opens", "_closes", "_slot")


def join_as_of(
    df: DataFrame,
    history: DataFrame,
    *,
    on: str,
    at: str,
    key: str,
    effective: str,
    backfill: bool = False,
    bucketed_years: Years = SALES_YEARS,
) -> DataFrame:
    """Left-join each row to the latest version of its integer id effective on or before the row's date.

    ``on`` and ``at`` are the id and date columns in ``df``; ``key`` and ``effective`` are their counterparts
    in ``history``. The remaining history columns are added, along with ``valid_from`` and the exclusive
    ``valid_to``. Same-day versions are deduplicated by keeping the one with the greatest values, so no row is
    dropped or duplicated. With ``backfill``, rows that predate an id's history match its first version.

    ``df`` is not sorted, nor shuffled if the history is small enough to broadcast. Versions are exploded into
    32-day buckets, so each row is compared with at most 32 versions regardless of history length. Dates
    outside ``bucketed_years`` fall into two overflow buckets, which bounds version replication; the
    choice of years does not affect the result.
    """
    value_cols = [name for name in history.columns if name not in (key, effective)]
    first_bucket = _date_bucket(bucketed_years.start) - 1
    last_bucket = _date_bucket(bucketed_years.end) + 1

    def bucket_sql(day: str) -> str:
        return (
            f"least(greatest({day} div {_BUCKET_DAYS}, {first_bucket}), {last_bucket})"
        )

    window = f"OVER (PARTITION BY {key} ORDER BY {', '.join([effective, *value_cols])})"
    start_day = f"unix_date({effective})"
    if backfill:
        start_day = (
            f"IF({effective} = first({effective}) {window}, {_FIRST_DAY}, {start_day})"
        )
    versions = (
        history.where(f"{key} IS NOT NULL AND {effective} IS NOT NULL")
        .selectExpr(
            *value_cols,
            f"{effective} AS valid_from",
            f"lead({effective}) {window} AS valid_to",
            f"{key} AS _key",
            f"{start_day} AS _opens",
            f"lead(unix_date({effective}) - 1, 1, {_LAST_DAY}) {window} AS _closes",
        )
        .where("valid_to IS NULL OR valid_to > valid_from")
        .selectExpr(
            "*",
            f"explode(sequence({bucket_sql('_opens')}, {bucket_sql('_closes')})) AS _slot",
        )
    )
    # Pack the id and bucket into one 64-bit join key, which Spark probes about four times as fast as a
    # composite key. Check id equality with XOR so that Spark does not treat it as a second join key.
    condition = F.expr(
        f"({on} ^ shiftleft({bucket_sql(f'unix_date({at})')}, 32)) = (_key ^ shiftleft(_slot, 32))"
        f" AND ({on} ^ _key) = 0 AND unix_date({at}) >= _opens AND unix_date({at}) <= _closes"
    )
    if not fits_broadcast_limit(versions, growth=last_bucket - first_bucket + 1):
        # Few versions span many buckets, so the exploded table is usually far below the worst-case estimate.
        versions = materialize(versions, "versions")
        if versions.count() * len(
            versions.columns
        ) * _BYTES_PER_FIELD > get_broadcast_limit(versions):
            # Ids have low cardinality and some are hot or null, so salt the rows and replicate versions per salt.
            num_salts = min(get_shuffle_partitions(df), _MAX_SALTS)
            salted = df.withColumn("_salt", F.spark_partition_id() % num_salts)
            replicas = versions.selectExpr(
                "*", f"explode(sequence(0, {num_salts - 1})) AS _copy"
            )
            return salted.join(
                replicas, condition & F.expr("_salt = _copy"), "left"
            ).drop(*_TEMP_COLUMNS, "_salt", "_copy")
    return df.join(F.broadcast(versions), condition, "left").drop(*_TEMP_COLUMNS)


def _date_bucket(day: date) -> int:
    return (day - date(1970, 1, 1)).days // _BUCKET_DAYS
