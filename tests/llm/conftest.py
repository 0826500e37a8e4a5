"""Spark settings that make small test inputs exercise the large-input code paths."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from cratehouse.session import temporary_settings


@pytest.fixture(autouse=True)
def several_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so that tasks process multiple batches."""
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        yield
