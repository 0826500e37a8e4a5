"""Scratch storage that survives executor loss, in the shared directory set by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cratehouse import filesystem

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cratehouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique subdirectory of the checkpoint directory that is deleted when the application exits."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/cratehouse-{purpose}-{uuid4().hex}"
    filesystem.create_temporary_folder(spark, scratch_dir)
    return scratch_dir


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch directory as Parquet and read them back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, purpose)}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
