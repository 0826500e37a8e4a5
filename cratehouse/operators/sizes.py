"""Table size estimates and broadcast checks based on file statistics, without running a Spark job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_CONF = "spark.cratehouse.broadcastSourceBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's source files, treating unknown sizes as very large.

    Sums the plan's leaf nodes instead of using its output size, because Spark estimates the size of a
    join as the product of its input sizes.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_limit(rows: DataFrame) -> int:
    """Return the session's broadcast size limit in bytes."""
    return int(
        rows.sparkSession.conf.get(BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT))
    )


def fits_broadcast_limit(df: DataFrame, growth: float = 1) -> bool:
    """Check whether the source size, multiplied by ``growth``, is within the broadcast limit."""
    return source_bytes(df) * growth <= get_broadcast_limit(df)


def broadcast_if_small(df: DataFrame, growth: int = 1) -> DataFrame:
    """Add a broadcast hint to a lookup table that fits the limit; otherwise return it unchanged."""
    return F.broadcast(df) if fits_broadcast_limit(df, growth) else df


def can_broadcast_dimension(dimension: DataFrame, growth: float = 1) -> bool:
    """Check that automatic broadcast joins are enabled and a growing dimension still fits the limit."""
    broadcast_disabled = dimension.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return not broadcast_disabled and fits_broadcast_limit(dimension, growth)
