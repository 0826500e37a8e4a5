"""Connected components of ids that are transitively linked by shared values."""

import sys
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratehouse.operators.blocks import rebatch
from cratehouse.operators.joins import NARROW_ROWS, lookup
from cratehouse.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_PER_TASK = 1_000_000


def build_shared_value_edges(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Build an edge from each node to the smallest node that shares its value.

    This yields at most one edge per input row, whereas connecting all pairs would be quadratic.
    """
    parents = df.groupBy(F.col(value_col).alias("_value")).agg(
        F.min(node_col).alias("parent")
    )
    return (
        lookup(df, parents, value_col, "_value")
        .selectExpr(f"{node_col} AS node", "parent")
        .where("node <> parent")
    )


def label_connected_components(
    nodes: DataFrame, key: str, edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Add ``group_key``, the smallest key in each node's component, given ``edges`` from ``node`` to ``parent``.

    Each iteration merges links within partitions, then repoints each link to its parent's smallest parent
    (the star operations of Kiveris et al., SoCC 2014). The link count never grows, path lengths at least halve,
    and no task needs an entire component. Iteration stops once every node points directly to its root.
    """
    links = _merge_within_partitions(
        edges.select("node", "parent").distinct(), links_per_task
    )
    while num_links := _count_links_unless_converged(links):
        grandparents = links.groupBy(F.col("node").alias("_parent")).agg(
            F.min("parent").alias("grandparent")
        )
        relinked = lookup(links, grandparents, "parent", "_parent", growth=NARROW_ROWS)
        relinked = relinked.selectExpr(
            "node", "coalesce(grandparent, parent) AS parent"
        )
        # A node has at most one link per upstream task, so repartitioning by node does not cause skew.
        links = _merge_within_partitions(
            relinked.repartition(ceil(num_links / links_per_task), "node"),
            links_per_task,
        )
    labelled = nodes.join(links, F.col(key) == F.col("node"), "left")
    return labelled.select(*nodes.columns, F.coalesce("parent", key).alias("group_key"))


def _count_links_unless_converged(links: DataFrame) -> int:
    """Return the link count, or 0 on convergence: no node has multiple parents and every parent is a root."""
    endpoints = links.selectExpr("stack(2, node, 1, 0, parent, 0, 1) AS (id, up, down)")
    nodes = endpoints.groupBy("id").agg(
        F.sum("up").alias("parents"), F.max("down").alias("is_parent")
    )
    num_links, num_unconverged = nodes.selectExpr(
        "sum(parents)", "count_if(parents + is_parent > 1)"
    ).first()
    return num_links if num_unconverged else 0


def _merge_within_partitions(edges: DataFrame, links_per_task: int) -> DataFrame:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, 2 * links_per_task):
            ids, endpoints = np.unique(
                np.stack([column.to_numpy() for column in table.columns]),
                return_inverse=True,
            )
            roots = ids[find_component_roots(len(ids), *endpoints.reshape(2, -1))]
            yield pa.record_batch(
                {"node": ids[ids != roots], "parent": roots[ids != roots]}
            )

    return materialize(edges.mapInArrow(merge, "node bigint, parent bigint"), "links")


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, using vectorised union-find."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
