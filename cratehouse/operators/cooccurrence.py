"""Item co-occurrence counts and frequent itemset mining, without shuffling per-basket combinations.

Each task processes a block of baskets and emits only partial aggregates. Memory scales with the number of
entries in the block rather than the square of the catalogue size, and baskets are never truncated.
"""

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratehouse.operators.blocks import rebatch
from cratehouse.scratch import materialize

# Pickle the helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SETS_PER_TASK = 500_000

_BLOCK_BASKETS = 200_000
_BITMAP_BITS = 1 << 29
_ENTRIES_PER_BATCH = 1_000_000


def pair_totals(
    baskets: DataFrame, items_col: str, weights_col: str | None = None
) -> DataFrame:
    """Return ``item_a``, ``item_b`` and ``total`` for each co-occurring pair, with ``item_a <= item_b``.

    ``items_col`` is an array of distinct integers. The total is the number of baskets containing both items.
    If ``weights_col`` names a parallel array of positive weights, it is the sum of the pair's weight products.
    """

    def compute_partial_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, _BLOCK_BASKETS):
            item_ids, rows, columns = _to_sparse_indices(block[items_col])
            values = (
                block[weights_col].combine_chunks().flatten().to_numpy()
                if weights_col
                else np.ones(len(rows))
            )
            for batch in batched(
                _iter_cooccurrences(rows, columns, values),
                _ENTRIES_PER_BATCH // (len(item_ids) + 1) + 1,
            ):
                a_indices, b_indices, totals = map(np.concatenate, zip(*batch))
                yield pa.record_batch(
                    {
                        "item_a": item_ids[a_indices],
                        "item_b": item_ids[b_indices],
                        "total": totals,
                    }
                )

    input_df = (
        baskets.select(items_col, weights_col)
        if weights_col
        else baskets.select(items_col)
    )
    partial_totals = input_df.mapInArrow(
        compute_partial_totals, "item_a bigint, item_b bigint, total double"
    )
    return partial_totals.groupBy("item_a", "item_b").agg(F.sum("total").alias("total"))


def find_frequent_itemsets(
    baskets: DataFrame,
    items_col: str,
    min_baskets: int,
    max_size: int,
    sets_per_task: int = SETS_PER_TASK,
) -> DataFrame:
    """Return frequent itemsets of size 2 to ``max_size``: ascending ``items`` and exact support in ``baskets``.

    An itemset can be frequent only if its prefix is (the Apriori property), so each level beyond pairs extends
    the previous one. Each task processes one block of baskets and about ``sets_per_task`` itemsets, which are
    never collected to the driver. The input is scanned once per level and should be materialized.
    """
    pairs = pair_totals(baskets.where(F.size(items_col) > 1), items_col).where(
        "item_a < item_b"
    )
    levels = [
        _filter_by_min_support(
            pairs.selectExpr(
                "array(item_a, item_b) AS items", "bigint(total) AS baskets"
            ),
            min_baskets,
        )
    ]
    num_blocks = max(
        ceil(baskets.count() / _BLOCK_BASKETS),
        min(baskets.sparkSession.sparkContext.defaultParallelism, 8),
    )
    for size in range(3, max_size + 1):
        if not (num_chunks := ceil(levels[-1].count() / sets_per_task)):
            break
        eligible_baskets = baskets.where(F.size(items_col) >= size).select(
            F.col(items_col).alias("items")
        )
        levels.append(
            _filter_by_min_support(
                _count_extensions(eligible_baskets, num_blocks, levels[-1], num_chunks),
                min_baskets,
            )
        )
    return reduce(DataFrame.union, levels)


def _filter_by_min_support(counts: DataFrame, min_baskets: int) -> DataFrame:
    return materialize(counts.where(F.col("baskets") >= min_baskets), "sets")


def _iter_cooccurrences(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the upper triangle of the co-occurrence matrix, diagonal included, as COO arrays per item."""
    order = np.lexsort((columns, rows))
    columns, values = columns[order], values[order]
    suffix_lengths = rows.searchsorted(rows, "right") - np.arange(len(rows))
    entries_by_item = np.split(
        np.argsort(columns, kind="stable"), np.cumsum(np.bincount(columns))
    )[:-1]
    for item, entries in enumerate(entries_by_item):
        lengths = suffix_lengths[entries]
        paired_entries = np.arange(lengths.sum()) + np.repeat(
            entries - np.cumsum(lengths) + lengths, lengths
        )
        totals = np.bincount(
            columns[paired_entries],
            values[paired_entries] * np.repeat(values[entries], lengths),
        )
        paired_items = np.flatnonzero(totals)
        yield np.full(len(paired_items), item), paired_items, totals[paired_items]


def _count_extensions(
    baskets: DataFrame, num_blocks: int, itemsets: DataFrame, num_chunks: int
) -> DataFrame:
    """Count the support of each itemset extended by one item greater than its last."""

    def count_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        tile_baskets, prefixes = (
            tile["items"].filter(mask)
            for mask in (pc.invert(tile["is_set"]), tile["is_set"])
        )
        if len(tile_baskets) and len(prefixes):
            prefix_matrix = (
                pc.list_flatten(prefixes).to_numpy().reshape(len(prefixes), -1)
            )
            baskets_per_bitmap = (
                _BITMAP_BITS // len(pc.list_flatten(tile_baskets).unique()) + 1
            )
            for start in range(0, len(tile_baskets), baskets_per_bitmap):
                yield from _iter_extension_counts(
                    tile_baskets[start : start + baskets_per_bitmap], prefix_matrix
                )

    # Duplicate baskets are common, so assign blocks by row position rather than by content to avoid skew.
    basket_blocks = baskets.selectExpr(
        "items",
        "false AS is_set",
        f"int(monotonically_increasing_id() % {num_blocks}) AS block",
    )
    itemset_chunks = itemsets.selectExpr(
        "items", "true AS is_set", f"pmod(hash(items), {num_chunks}) AS chunk"
    )
    tiles = basket_blocks.selectExpr(
        "*", f"explode(sequence(0, {num_chunks - 1})) AS chunk"
    ).unionByName(
        itemset_chunks.selectExpr(
            "*", f"explode(sequence(0, {num_blocks - 1})) AS block"
        )
    )
    grouped = tiles.repartition(num_blocks * num_chunks, "block", "chunk").groupBy(
        "block", "chunk"
    )
    partial_counts = grouped.applyInArrow(
        count_tile, "items array<bigint>, baskets bigint"
    )
    return partial_counts.groupBy("items").agg(F.sum("baskets").alias("baskets"))


def _iter_extension_counts(
    baskets: pa.ChunkedArray, itemsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    item_ids, rows, columns = _to_sparse_indices(baskets)
    # One bit per (basket, item) pair, packed 64 baskets per word.
    bitmap = np.zeros((len(baskets) // 64 + 1, len(item_ids)), np.uint64)
    np.bitwise_or.at(
        bitmap, (rows // 64, columns), np.uint64(1) << (rows % 64).astype(np.uint64)
    )
    item_bitmaps = np.ascontiguousarray(bitmap.T)

    prefixes = itemsets[np.isin(itemsets, item_ids).all(axis=1)]
    batch_size = _ENTRIES_PER_BATCH // len(item_ids) + 1
    for start in range(0, len(prefixes), batch_size):
        batch = prefixes[start : start + batch_size]
        counts = np.zeros((len(batch), len(item_ids)), np.int64)
        for prefix_counts, item_indices in zip(
            counts, np.searchsorted(item_ids, batch)
        ):
            basket_mask = np.bitwise_and.reduce(item_bitmaps[item_indices])
            next_item = item_indices[-1] + 1
            word_indices = np.flatnonzero(basket_mask)
            prefix_counts[next_item:] = np.bitwise_count(
                bitmap[word_indices, next_item:] & basket_mask[word_indices, None]
            ).sum(axis=0)
        prefix_indices, extension_indices = np.nonzero(counts)
        extended_itemsets = np.column_stack(
            [batch[prefix_indices], item_ids[extension_indices]]
        )
        offsets = np.arange(
            0, extended_itemsets.size + 1, extended_itemsets.shape[1], dtype=np.int32
        )
        items = pa.ListArray.from_arrays(offsets, extended_itemsets.ravel())
        yield pa.record_batch(
            {"items": items, "baskets": counts[prefix_indices, extension_indices]}
        )


def _to_sparse_indices(
    baskets: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct item IDs and each entry's row (basket) and column (item) index."""
    item_lists = baskets.combine_chunks()
    item_ids, columns = np.unique(item_lists.flatten().to_numpy(), return_inverse=True)
    return (
        item_ids,
        np.repeat(np.arange(len(item_lists)), item_lists.value_lengths().to_numpy()),
        columns,
    )
