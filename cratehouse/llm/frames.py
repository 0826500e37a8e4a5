"""Helpers for adding operator output columns to document DataFrames with arbitrary schemas."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 1024 * 1024

FieldArrays = Mapping[str, Sequence | np.ndarray | pa.Array]


def sanitize_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def pack_rows(documents: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct so ``temp_cols`` can be added without name collisions."""
    return documents.select(
        F.struct("*").alias("row"),
        *[value.alias(name) for name, value in temp_cols.items()]
    )


def unpack_rows(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, replacing any columns of the same name."""
    input_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed_df.select(
        *[F.col("row")[name].alias(name) for name in input_cols], *result_cols
    )


def with_struct_fields(documents: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns of the same name."""
    packed_df = pack_rows(documents, result=struct_col).select("row", "result.*")
    return unpack_rows(packed_df, *packed_df.columns[1:])


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes without splitting a text, so working memory is independent of batch size."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_text_batches(
    func: Callable[..., FieldArrays],
    schema_ddl: str,
    *extra_cols: Column,
    size: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to slices of ``text`` and ``extra_cols`` in an Arrow UDF that returns a ``schema_ddl`` struct."""
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            func(*[column[bounds] for column in columns])
            for bounds in iter_text_slices(columns[0], size)
        ]
        arrays = [
            pa.concat_arrays(
                [pa.array(chunk[field.name], field.type) for chunk in chunks]
            )
            for field in fields
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark evaluates it once instead of again for each filter on its result.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(
        sanitize_text(), *extra_cols
    )
