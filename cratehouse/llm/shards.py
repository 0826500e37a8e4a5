"""Look up hashed text features in a sharded table of any size."""

from collections.abc import Callable, Iterator
from itertools import batched, pairwise
from math import ceil
from typing import Any, NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from cratehouse.llm.frames import (
    SLICE_BYTES,
    FieldArrays,
    map_text_batches,
    pack_rows,
    iter_text_slices,
    unpack_rows,
    with_struct_fields,
)
from cratehouse.llm.planes import (
    delta_decode,
    decode_byte_planes,
    delta_encode,
    encode_byte_planes,
)
from cratehouse.scratch import materialize

_BLOCK_BYTES = 2 * SLICE_BYTES
_BLOCKS_PER_SHARD = 16

# Broadcast the table in this many parts so it is never fully in memory during the transfer.
_BROADCAST_PARTS = 16


def iter_shard_slices(keys: np.ndarray, n_shards: int) -> Iterator[tuple[int, slice]]:
    """Range-partition ascending 64-bit keys, yielding ``(shard, slice of keys)`` for each non-empty shard."""
    shard_ids = (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(shard_ids.view(np.int64), prepend=-1)).tolist()
    return (
        (int(shard_ids[start]), slice(start, end))
        for start, end in pairwise([*starts, len(keys)])
    )


class ShardedLookup(NamedTuple):
    """The three steps that compute ``fields`` for a block of texts from a table with ``shards`` rows.

    ``ask`` returns the block's distinct keys in ascending order, plus any state that ``finish`` needs.
    ``answer`` takes a shard's row and the keys in that shard, and returns one ``answer_type`` value per key.
    ``finish`` receives the state and those values in key order.
    """

    shards: int
    ask: Callable[[pa.Array], tuple[np.ndarray, Any]]
    answer: Callable[[dict, np.ndarray], np.ndarray]
    answer_type: np.dtype
    finish: Callable[[Any, np.ndarray], FieldArrays]
    fields: str


def look_up_by_broadcast(
    documents: DataFrame, table: DataFrame, steps: ShardedLookup
) -> DataFrame:
    """Add the lookup fields, broadcasting the table to avoid a shuffle. The caller must check the table's size."""
    broadcast_by_shard = {}
    for rows in batched(table.toLocalIterator(), ceil(steps.shards / _BROADCAST_PARTS)):
        rows_by_shard = {row.shard: row.asDict() for row in rows}
        broadcast_by_shard |= dict.fromkeys(
            rows_by_shard, documents.sparkSession.sparkContext.broadcast(rows_by_shard)
        )

    def look_up(texts: pa.Array) -> FieldArrays:
        keys, state = steps.ask(texts)
        shard_values = (
            steps.answer(broadcast_by_shard[shard].value[shard], keys[key_slice])
            for shard, key_slice in iter_shard_slices(keys, steps.shards)
        )
        return steps.finish(state, np.concatenate(list(shard_values)))

    return with_struct_fields(documents, map_text_batches(look_up, steps.fields))


def look_up_by_shuffle(
    documents: DataFrame, table: DataFrame, steps: ShardedLookup
) -> DataFrame:
    """Add the lookup fields by shuffling each block's keys to their shards and the responses back.

    A task holds one block or one shard at a time. Keys are deduplicated per block, which prevents hot keys.
    """
    packed_df = pack_rows(documents.withColumn("text", F.make_valid_utf8("text")))
    blocks_df = materialize(
        packed_df.mapInArrow(_serialize_blocks, "block binary, content binary"),
        "blocks",
    )
    fields_schema = StructType.fromDDL(steps.fields)
    arrow_schema = to_arrow_schema(fields_schema)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            keys, _ = steps.ask(
                _extract_texts(_deserialize_block(block.pop("content")))
            )
            shard_slices = iter_shard_slices(keys, steps.shards)
            yield pa.RecordBatch.from_pylist(
                [
                    block | {"shard": shard, "keys": delta_encode(keys[key_slice])}
                    for shard, key_slice in shard_slices
                ]
            )

    def build_responses(requests: pa.Table, shard: pa.Table) -> pa.Table:
        (row,) = shard.to_pylist()
        responses = [
            encode_byte_planes(steps.answer(row, delta_decode(keys.as_py())))
            for keys in requests["keys"]
        ]
        return requests.select(["block", "shard"]).append_column(
            "answer", pa.array(responses, pa.binary())
        )

    def merge_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        block_rows = _deserialize_block(block["content"][0].as_py())
        shard_values = [
            decode_byte_planes(response.as_py(), steps.answer_type)
            for response in responses.sort_by("shard")["answer"]
        ]
        field_arrays = steps.finish(
            steps.ask(_extract_texts(block_rows))[1], np.concatenate(shard_values)
        )
        return pa.table(field_arrays, schema=arrow_schema).add_column(
            0, "row", block_rows
        )

    # When the corpus is much larger than the table, replicate each shard to limit the requests per replica.
    n_replicas = max(ceil(blocks_df.count() / steps.shards / _BLOCKS_PER_SHARD), 1)
    requests_df = blocks_df.mapInArrow(
        build_requests, "block binary, shard bigint, keys binary"
    )
    requests_df = requests_df.withColumn(
        "copy", F.pmod(F.hash("block"), F.lit(n_replicas))
    )
    replicas_df = table.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )
    responses_df = _cogroup(requests_df, replicas_df, "shard", "copy").applyInArrow(
        build_responses, "block binary, shard bigint, answer binary"
    )
    output_schema = StructType(
        [StructField("row", packed_df.schema["row"].dataType), *fields_schema]
    )
    return unpack_rows(
        _cogroup(blocks_df, responses_df, "block").applyInArrow(
            merge_responses, output_schema
        ),
        *fields_schema.names
    )


def _cogroup(left: DataFrame, right: DataFrame, *keys: str) -> PandasCogroupedOps:
    return left.groupBy(*keys).cogroup(right.groupBy(*keys))


def _extract_texts(rows: pa.StructArray) -> pa.Array:
    return rows.field("text").fill_null("")


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for row_slice in iter_text_slices(_extract_texts(batch["row"]), _BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[row_slice])
            yield pa.record_batch(
                {"block": [uuid4().bytes], "content": [sink.getvalue().to_pybytes()]}
            )


def _deserialize_block(content: bytes) -> pa.StructArray:
    return pa.ipc.open_stream(
        content, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()["row"]
