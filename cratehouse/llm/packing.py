"""Pack documents into training sequences by shortest-pack-first histogram packing (Krell et al., 2021)."""

import heapq
import os
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.llm.corpus import read_documents
from cratehouse.llm.frames import SLICE_BYTES, iter_text_slices, sanitize_text
from cratehouse.llm.tokens import Encoder
from cratehouse.llm.words import run_indices
from cratehouse.operators.running import running_totals
from cratehouse.scratch import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2_048
END_ID = 1

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
)
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_pack",
    "first_sequence",
    "first_offset",
)


class Pattern(NamedTuple):
    """A layout for ``packs`` sequences of ``used`` tokens each, as (length, count) pairs with the longest first."""

    used: int
    contents: tuple[tuple[int, int], ...]
    packs: int

    def plus(self, length: int, packs: int) -> "Pattern":
        """Return the pattern formed by appending a piece of ``length`` to ``packs`` of these sequences."""
        *head, (last_length, count) = self.contents
        tail = (
            [(last_length, count + 1)]
            if last_length == length
            else [(last_length, count), (length, 1)]
        )
        return Pattern(self.used + length, (*head, *tail), packs)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = END_ID,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``capacity`` tokens.

    Each document is tokenized, terminated with ``eos_id`` and split only every ``capacity`` tokens. A piece has
    ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset``; the last two are zero-based with no gaps. The tokenizer is a
    local file, by default ``TOKENIZER_FILE`` under ``$TOKENIZER_DIR``.

    Only the length histogram is collected to the driver. Pieces of each length are then assigned to that length's
    slots in ``doc_id`` and ``start`` order, so the result does not depend on partitioning.

    Null or empty text yields only the EOS token. Every row is packed, even if its id is null or duplicated. Other
    columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_text("utf-8")
    pieces = _pieces(documents, tokenizer_json, capacity, eos_id)
    pieces = pieces.withColumns(
        {"content": F.xxhash64("ids"), "piece": F.monotonically_increasing_id()}
    )
    pieces = materialize(pieces, "pieces", compression="zstd")

    patterns = shortest_pack_first(
        dict(pieces.groupBy("length").count().collect()), capacity
    )
    slots = F.broadcast(
        documents.sparkSession.createDataFrame(_build_slot_table(patterns))
    )

    sort_keys = ["doc_id", "start", "content", "piece"]
    ranked = running_totals(
        pieces.select("length", *sort_keys, F.lit(1).alias("pieces")),
        sort_keys,
        ["pieces"],
        ["length"],
    )
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    assignments = (
        ranked.withColumn("rank", F.col("running_pieces") - 1)
        .join(slots, join_condition)
        .selectExpr(
            "piece",
            "first_sequence + (rank - first_rank) DIV per_pack AS sequence_id",
            "first_offset + (rank - first_rank) % per_pack * length AS offset",
        )
    )
    return pieces.join(assignments, "piece", "left").drop("content", "piece")


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns that cover a length histogram, with at most three patterns per length.

    Pieces are assigned longest first to the shortest packs. When none has room, new packs are opened with as many
    pieces as fit, so a corpus of equally short documents does not end up with one sequence per document.
    """
    patterns: list[Pattern] = []
    for length, count in sorted(histogram.items(), reverse=True):
        while count and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_assigned = min(count, shortest.packs)
            heapq.heappush(patterns, shortest.plus(length, n_assigned))
            if n_assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - n_assigned)
                )
            count -= n_assigned
        full_packs, remainder = divmod(count, capacity // length)
        for per_pack, packs in ((capacity // length, full_packs), (remainder, 1)):
            if per_pack and packs:
                heapq.heappush(
                    patterns, Pattern(per_pack * length, ((length, per_pack),), packs)
                )
    return patterns


def build_manifest(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with their token ids replaced by the checksum ``ids_crc32``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def run_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the training sequences."""
    return build_manifest(pack_documents(read_documents(spark, data_dir)))


def _pieces(
    documents: DataFrame, tokenizer_json: str, capacity: int, eos_id: int
) -> DataFrame:
    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json)
            for row_slice in iter_text_slices(batch["text"], 2 * SLICE_BYTES):
                encoded = encoder.encode(batch["text"][row_slice])
                doc_offsets = encoded.offsets.to_numpy()
                ids = np.insert(
                    encoded.values.to_numpy(), doc_offsets[1:], eos_id
                ).astype("<u4", copy=False)
                doc_tokens = np.diff(doc_offsets) + 1
                n_pieces = -(-doc_tokens // capacity)
                doc_idx = np.repeat(np.arange(len(n_pieces)), n_pieces)
                starts = run_indices(0, n_pieces) * capacity
                lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
                offsets = pa.array(
                    np.append(0, np.cumsum(lengths)) * ids.itemsize, pa.int32()
                ).buffers()[1]
                id_bytes = pa.Array.from_buffers(
                    pa.binary(), len(doc_idx), [None, offsets, pa.py_buffer(ids)]
                )
                columns = [
                    batch["doc_id"][row_slice].take(doc_idx),
                    starts,
                    lengths,
                    id_bytes,
                    doc_tokens[doc_idx],
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "length", "ids", "doc_tokens"]
                )

    return documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Map each length in each pattern to a range of piece ranks. The table's size depends on the capacity."""
    slots, next_rank, first_sequence = [], {}, 0
    for pattern in sorted(patterns, reverse=True):
        offset = 0
        for length, per_pack in pattern.contents:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + per_pack * pattern.packs
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_pack,
                    first_sequence,
                    offset,
                )
            )
            offset += per_pack * length
        first_sequence += pattern.packs
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
