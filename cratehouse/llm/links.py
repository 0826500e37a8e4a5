"""Similarity join edges within each cell: either count all edges, or find just enough to connect each component.

Both modes return rows of ``node`` (a set with an edge), ``parent`` (a set in the same component) and ``links``.
See :mod:`cratehouse.llm.tiles` for the ``texts`` and ``members`` inputs.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratehouse.llm.cliques import clique_links, clique_within
from cratehouse.llm.signature_tree import TokenSets, candidate_pairs
from cratehouse.llm.tiles import (
    SetExtractor,
    block_pairs,
    split_oversized_cells,
    map_tiles,
)
from cratehouse.operators.components import (
    label_connected_components,
    find_component_roots,
)
from cratehouse.scratch import materialize

_HUBS_PER_CELL = 16
_LINK_COLUMNS = ("node", "parent", "links")

Pairs = tuple[np.ndarray, np.ndarray]
Link = tuple[int, int, int]


def all_links(
    texts: DataFrame,
    members: DataFrame,
    sets_of: SetExtractor,
    percent: int,
    block_shingles: int,
) -> DataFrame:
    """Return edges whose ``links`` sum, per set, to the number of rows in the other sets similar to it."""
    blocks = split_oversized_cells(texts, members, block_shingles)
    find_clique = partial(clique_within, percent=percent)
    cliques = materialize(
        map_tiles(blocks, sets_of, find_clique, "set_id", "copies", "clique"), "cliques"
    )

    tiles = block_pairs(
        texts,
        _with_family(members, cliques.selectExpr("set_id", "clique AS family")),
        block_shingles,
    )
    links = map_tiles(
        tiles, sets_of, partial(_count_tile_links, percent=percent), *_LINK_COLUMNS
    )
    return materialize(links.union(clique_links(cliques)), "links")


def spanning_links(
    texts: DataFrame,
    members: DataFrame,
    sets_of: SetExtractor,
    percent: int,
    block_shingles: int,
) -> DataFrame:
    """Return edges with the same connected components as the full similarity graph, each with ``links`` set to 1.

    Each block of an oversized cell is first connected internally and to the cell's hubs. This joins a component
    (``family``) across blocks at a cost linear in its size, leaving only cross-component pairs to compare.
    """
    blocks = split_oversized_cells(texts, members, block_shingles, hubs=_HUBS_PER_CELL)
    block_links = materialize(
        map_tiles(
            blocks, sets_of, partial(_connect_block, percent=percent), *_LINK_COLUMNS
        ),
        "links",
    )
    families = label_connected_components(
        block_links.selectExpr("node AS set_id").distinct(),
        "set_id",
        block_links.where("node <> parent"),
    )
    families = materialize(
        families.withColumnRenamed("group_key", "family"), "families"
    )

    tiles = block_pairs(texts, _with_family(members, families), block_shingles)
    return materialize(
        map_tiles(
            tiles, sets_of, partial(_connect_tile, percent=percent), *_LINK_COLUMNS
        ),
        "links",
    ).union(block_links)


def _with_family(members: DataFrame, families: DataFrame) -> DataFrame:
    return members.join(families, "set_id", "left").withColumn(
        "family", F.coalesce("family", "set_id")
    )


def _count_tile_links(members: list[dict], percent: int) -> list[Link]:
    ids = _column_to_numpy(members, "set_id")
    copies = _column_to_numpy(members, "copies")
    sets = TokenSets([member["set"] for member in members])
    roots, link_counts = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for src, dst in _tile_candidate_pairs(members, sets, percent):
        is_similar = sets.are_similar(src, dst, percent)
        src, dst = src[is_similar], dst[is_similar]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = find_component_roots(len(ids), roots[src], roots[dst])[roots]
    return [
        (ids[i], ids[roots[i]], link_counts[i]) for i in np.flatnonzero(link_counts)
    ]


def _connect_block(members: list[dict], percent: int) -> list[Link]:
    sets = TokenSets([member["set"] for member in members])
    indices = np.arange(len(members))
    return _merge_components(
        _column_to_numpy(members, "set_id"),
        sets,
        candidate_pairs(sets, indices, None, percent),
        indices,
        percent,
    )


def _connect_tile(members: list[dict], percent: int) -> list[Link]:
    sets = TokenSets([member["set"] for member in members])
    _, first_idx, family_idx = np.unique(
        _column_to_numpy(members, "family"), return_index=True, return_inverse=True
    )
    return _merge_components(
        _column_to_numpy(members, "set_id"),
        sets,
        _tile_candidate_pairs(members, sets, percent),
        first_idx[family_idx],
        percent,
    )


def _merge_components(
    ids: np.ndarray,
    sets: TokenSets,
    pairs: Iterable[Pairs],
    roots: np.ndarray,
    percent: int,
) -> list[Link]:
    """Merge the components in ``roots`` along similar pairs, skipping pairs that are already connected."""
    is_linked = np.zeros(len(ids), bool)
    for batch in pairs:
        # Compare a strided sample first: among near-duplicates, it makes the remaining comparisons redundant.
        in_sample = np.arange(len(batch[0])) % (len(batch[0]) // len(ids) + 1) == 0
        for in_pass in (in_sample, ~in_sample):
            needs_check = in_pass & (roots[batch[0]] != roots[batch[1]])
            src = batch[0][needs_check]
            dst = batch[1][needs_check]
            is_similar = sets.are_similar(src, dst, percent)
            src, dst = src[is_similar], dst[is_similar]
            is_linked[src] = is_linked[dst] = True
            roots = find_component_roots(len(ids), roots[src], roots[dst])[roots]
    return [(ids[i], ids[roots[i]], 1) for i in np.flatnonzero(is_linked)]


def _tile_candidate_pairs(
    members: list[dict], sets: TokenSets, percent: int
) -> Iterator[Pairs]:
    """Yield batches of this tile's candidate pairs: those from different families that share no earlier cell."""
    families = _column_to_numpy(members, "family")
    is_right = _column_to_numpy(members, "is_right")
    _, first_block, second_block = members[0]["tile"]
    left = np.flatnonzero(~is_right)
    right = None if first_block == second_block else np.flatnonzero(is_right)
    if right is not None and not (len(left) and len(right)):
        return
    earlier_cells = TokenSets(
        [np.array(member["earlier"], np.int64) for member in members]
    )
    for src, dst in candidate_pairs(sets, left, right, percent):
        is_cross_family = families[src] != families[dst]
        src = src[is_cross_family]
        dst = dst[is_cross_family]
        is_first_shared_cell = earlier_cells.overlaps(src, dst) == 0
        yield src[is_first_shared_cell], dst[is_first_shared_cell]


def _column_to_numpy(members: list[dict], name: str) -> np.ndarray:
    return np.array([member[name] for member in members])
