"""Partitioned Parquet writes that avoid a per-task sort."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from cratehouse.session import MAX_FILE_WRITERS_CONF, SPARK_CONF

# Each open file buffers a row group and one dictionary per column in memory, so keep both small.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.dictionary.page.size": 128 << 10,
}

_active_writes_by_session: Counter[str] = Counter()
_active_writes_lock = Lock()


def write_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    overwrite_mode: Literal["static", "dynamic"] = "static",
) -> None:
    """Overwrite a table, or in ``dynamic`` mode only the partitions present in ``df``.

    By default, Spark sorts each task's rows by partition, which fills task memory and spills twice the table's
    size. Concurrent writers avoid the sort by keeping one file open for each partition a task encounters.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    if not partition_by:
        writer.parquet(path)
        return
    with _enable_concurrent_writers(df.sparkSession):
        writer.options(**_PARQUET_OPTIONS).parquet(path, partitionBy=list(partition_by))


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Set the concurrent writer limit if the session has none, and unset it after the last overlapping write."""
    session_id = spark._jsparkSession.sessionUUID()
    with _active_writes_lock:
        manages_conf = (
            session_id in _active_writes_by_session
            or spark.conf.get(MAX_FILE_WRITERS_CONF, None) is None
        )
        if manages_conf:
            spark.conf.set(MAX_FILE_WRITERS_CONF, SPARK_CONF[MAX_FILE_WRITERS_CONF])
            _active_writes_by_session[session_id] += 1
    try:
        yield
    finally:
        if manages_conf:
            with _active_writes_lock:
                _active_writes_by_session[session_id] -= 1
                if not _active_writes_by_session[session_id]:
                    del _active_writes_by_session[session_id]
                    spark.conf.unset(MAX_FILE_WRITERS_CONF)
