"""Split the cells of a similarity join into tiles that each fit in one task, and process those tiles.

``members`` has one row per set and ``cell``, with the set's ``set_id``, ``n_shingles`` and ``copies``. Every similar
pair shares a cell where ``is_resident`` is true for the smaller set, so cells without residents can be skipped.
``texts`` maps each ``row_id`` to its ``text``. A ``set_id`` is the ``row_id`` of one of the set's rows.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from math import isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratehouse.llm.frames import iter_text_slices
from cratehouse.operators.joins import NARROW_ROWS, lookup, split_by_bitmap_filter
from cratehouse.operators.sizes import get_shuffle_partitions
from cratehouse.scratch import materialize

BLOCK_SHINGLES = 500_000

# Minimum weight of a set in a block, so the block size limits a task's pair count as well as its memory.
_MIN_WEIGHT = 200

# Comparing pairs costs more than replicating sets, so large cells are split further until every task gets a tile.
_MIN_SETS_PER_BLOCK = 128

_ROWS_PER_BATCH = 10_000

SetExtractor = Callable[[pa.Array], list[np.ndarray]]


def split_oversized_cells(
    texts: DataFrame, members: DataFrame, block_shingles: int, hubs: int = 0
) -> DataFrame:
    """Assign each set that belongs to a multi-block cell to one ``tile``, a single block of its largest cell.

    Up to ``hubs`` sets per cell, capped at the size of one block, are also replicated to all of the cell's blocks.
    """
    cells_df = _compute_group_sizes(members, block_shingles, "cell").where(
        "blocks > 1 AND residents > 0"
    )
    cells_df = materialize(cells_df.withColumnRenamed("cell", "crowded_cell"), "cells")
    cell_members_df = lookup(
        members, cells_df, "cell", "crowded_cell", growth=NARROW_ROWS
    ).where("blocks > 1")
    largest_cell_tile = F.expr(
        "max_by(array(cell, pmod(xxhash64(set_id), blocks)), struct(sets, cell)) AS tile"
    )
    assignments_df = cell_members_df.groupBy("set_id", "copies").agg(largest_cell_tile)
    if hubs:
        assignments_df = assignments_df.unionByName(
            _assign_hubs(
                cell_members_df, assignments_df.select("tile").distinct(), hubs
            )
        ).distinct()
    return _partition_round_robin(
        _with_texts(assignments_df, texts).selectExpr(
            "tile", "tile[1] AS number", "set_id", "copies", "text"
        )
    )


def block_pairs(texts: DataFrame, members: DataFrame, block_shingles: int) -> DataFrame:
    """Return the sets in each ``tile`` (a pair of blocks in a cell), with their join side and ``earlier`` cells.

    ``members`` also has a ``family`` column, and sets in the same family need not be compared. A cell's largest
    family therefore gets its own ``tight`` blocks, which are paired with the remaining ``loose`` blocks but not
    with each other.
    """
    family_sizes_df = _compute_group_sizes(members, block_shingles, "cell", "family")
    cells_df = family_sizes_df.groupBy(F.col("cell").alias("shared_cell")).agg(
        *[F.sum(metric).alias(metric) for metric in ("sets", "residents", "weight")],
        F.expr(
            "max(struct(sets, weight, blocks, family)) FILTER (WHERE blocks > 1) AS main"
        ),
    )
    loose_totals = (
        F.col(metric) - F.zeroifnull(f"main.{metric}") for metric in ("sets", "weight")
    )
    n_loose_blocks = _block_count(
        *loose_totals, block_shingles, get_shuffle_partitions(members)
    )
    cells_df = cells_df.withColumn("loose", n_loose_blocks).where(
        "sets > 1 AND residents > 0 AND loose > 0"
    )
    cells_df = cells_df.selectExpr(
        "shared_cell",
        "loose",
        "zeroifnull(main.blocks) AS tight",
        "main.family AS main_family",
    )

    cell_members_df = lookup(
        members,
        materialize(cells_df, "cells"),
        "cell",
        "shared_cell",
        growth=NARROW_ROWS,
    )
    cell_members_df = cell_members_df.where("loose > 0").selectExpr(
        "*",
        "IF(family = main_family, loose + pmod(xxhash64(set_id), tight), pmod(xxhash64(set_id), loose)) AS own",
        "IF(family = main_family, loose, loose + tight) AS partners",
    )
    sorted_cells = F.sort_array(
        F.collect_list(F.struct("cell", "loose", "own", "partners"))
    ).alias("cells")
    assignments_df = _with_texts(
        cell_members_df.groupBy("set_id", "copies", "family").agg(sorted_cells), texts
    )

    paired_df = (
        assignments_df.select("*", F.posexplode("cells").alias("position", "place"))
        .withColumn("other", F.expr("explode(sequence(0, place.partners - 1))"))
        .withColumns(
            {
                "low": F.least("place.own", "other"),
                "high": F.greatest("place.own", "other"),
            }
        )
        .withColumn("loose_below", F.least("high", "place.loose"))
    )
    tiles_df = paired_df.selectExpr(
        "array(place.cell, low, high) AS tile",
        "loose_below * (loose_below + 1) DIV 2 + (high - loose_below) * place.loose + low AS number",
        "place.own > other AS is_right",
        "slice(cells.cell, 1, position) AS earlier",
        *("set_id", "copies", "family", "text"),
    )
    return _partition_round_robin(tiles_df)


def map_tiles(
    tiles: DataFrame,
    extract_sets: SetExtractor,
    process_tile: Callable[[list[dict]], Iterable[tuple[int, ...]]],
    *output_columns: str,
) -> DataFrame:
    """Apply ``process_tile`` to each tile and return the resulting rows as bigint ``output_columns``.

    ``process_tile`` receives the tile's rows, each with its ``text`` replaced by the extracted ``set``.
    """

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                members = batch[row_slice].drop_columns("text").to_pylist()
                yield from (
                    member | {"set": token_set}
                    for member, token_set in zip(
                        members, extract_sets(batch["text"][row_slice])
                    )
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for _, members in groupby(iter_members(batches), itemgetter("tile"))
            for row in process_tile(list(members))
        )
        for row_batch in batched(rows, _ROWS_PER_BATCH):
            yield pa.record_batch(
                list(np.array(row_batch, np.int64).T), names=output_columns
            )

    return tiles.mapInArrow(
        process_partition, ", ".join(f"{name} bigint" for name in output_columns)
    )


def _assign_hubs(cell_members: DataFrame, tiles: DataFrame, hubs: int) -> DataFrame:
    """Return the hubs of each tile's cell. Taking the lowest set id per hash bucket avoids collecting whole cells."""
    bucket = F.expr(f"pmod(hash(set_id), least({hubs}, sets DIV blocks))")
    hubs_df = cell_members.groupBy("crowded_cell", bucket).agg(
        F.expr("min(struct(set_id, copies)) AS hub")
    )
    cell_hubs_df = materialize(
        hubs_df.groupBy("crowded_cell").agg(F.collect_list("hub").alias("hubs")),
        "cells",
    )
    tile_hubs_df = lookup(
        tiles.selectExpr("tile", "tile[0] AS cell"),
        cell_hubs_df,
        "cell",
        "crowded_cell",
        growth=NARROW_ROWS,
    )
    return tile_hubs_df.select("tile", F.inline("hubs"))


def _compute_group_sizes(
    members: DataFrame, block_shingles: int, *keys: str
) -> DataFrame:
    """Compute each group's ``sets`` and ``residents`` counts, total ``weight`` and required number of ``blocks``."""
    weight = F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT)))
    counts = F.count("*").alias("sets"), F.count_if("is_resident").alias("residents")
    groups_df = members.groupBy(*keys).agg(*counts, weight.alias("weight"))
    n_blocks = _block_count(
        F.col("sets"), F.col("weight"), block_shingles, get_shuffle_partitions(members)
    )
    return groups_df.withColumn("blocks", n_blocks)


def _block_count(
    n_sets: Column, weight: Column, block_shingles: int, n_partitions: int
) -> Column:
    blocks_for_parallelism = F.least(
        F.ceil(n_sets / _MIN_SETS_PER_BLOCK), F.lit(isqrt(2 * n_partitions) + 1)
    )
    return F.least(
        F.greatest(F.ceil(weight / block_shingles), blocks_for_parallelism), n_sets
    )


def _with_texts(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    assignments = materialize(assignments, "cells")
    candidates_df, _ = split_by_bitmap_filter(texts, assignments, "row_id", "set_id")
    return candidates_df.join(assignments, F.expr("row_id = set_id"))


def _partition_round_robin(tiles: DataFrame) -> DataFrame:
    """Assign a cell's tiles to consecutive partitions by ``number``, since hash partitioning would cause skew."""
    n_partitions = get_shuffle_partitions(tiles)
    partition_id = F.expr(f"int(pmod(hash(tile[0]) + number, {n_partitions}))")
    return tiles.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "tile", "set_id"
    )
