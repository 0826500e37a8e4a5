"""Transformations that build dimension members from source records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from cratehouse.functions.text import UNKNOWN

UNKNOWN_KEY = -1


def is_valid_source_id(id_col: str) -> Column:
    """Check that a source ID is non-null and non-negative. The result is never null, so it is safe to negate."""
    return F.expr(f"{id_col} IS NOT NULL AND {id_col} >= 0")


def is_known(key: str) -> Column:
    """Check that a key does not refer to the unknown member."""
    return F.expr(f"{key} <> {UNKNOWN_KEY}")


def get_latest_records(
    df: DataFrame, key: Sequence[str], version_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the latest record per key by ``version_col``, which must be unique within a key.

    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    return df.groupBy(*key).agg(
        *[F.expr(f"max_by({name}, {version_col}) AS {name}") for name in columns]
    )


def with_unknown_member(dimension: DataFrame, key: str) -> DataFrame:
    """Add the unknown member for null and unmatched IDs: key -1, ``Unknown`` for strings, null otherwise."""

    def build_default_expr(field: StructField) -> str:
        default = f"'{UNKNOWN}'" if isinstance(field.dataType, StringType) else "NULL"
        value = UNKNOWN_KEY if field.name == key else default
        return f"CAST({value} AS {field.dataType.simpleString()}) AS {field.name}"

    single_row_df = dimension.sparkSession.range(1, numPartitions=1)
    return dimension.unionByName(
        single_row_df.selectExpr(*map(build_default_expr, dimension.schema))
    )


def distinct_members(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``attributes``, treating null as a value."""
    return df.select(*attributes).distinct()


def assign_surrogate_keys(members: DataFrame, key: str) -> DataFrame:
    """Assign keys from 1 to distinct members, ordered by all columns so that reruns are deterministic.

    Intended for small dimensions such as categories; use ``running_totals`` to number large tables.
    """
    return members.select(
        F.row_number().over(Window.orderBy(*members.columns)).alias(key), "*"
    )


def append_new_members(
    dimension: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Append new members from ``source_df`` to a small dimension, assigning keys after its current maximum."""
    attributes = [name for name in dimension.columns if name != key]
    (max_key,) = dimension.select(F.zeroifnull(F.max(key))).first()
    new_members = assign_surrogate_keys(
        source_df.select(*attributes).subtract(dimension.select(*attributes)), key
    )
    return dimension.unionByName(new_members.withColumn(key, F.col(key) + max_key))
