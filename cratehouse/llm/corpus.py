"""Readers for corpus tables, and the split of documents into training and held-out sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.operators.sizes import fits_broadcast_limit, source_bytes
from cratehouse.sources.inputs import table_path

_BYTES_PER_TASK = 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents, repartitioning a small table with few files to avoid idle cores."""
    documents = read_table(spark, data_dir, "documents")
    num_partitions = min(
        source_bytes(documents) // _BYTES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    if fits_broadcast_limit(documents) and len(documents.inputFiles()) < num_partitions:
        return documents.repartition(num_partitions, "doc_id")
    return documents


def held_out(folds: int, fold: int = 0) -> Column:
    """Flag rows whose ``doc_id`` string has a CRC-32 of ``fold`` modulo ``folds``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
