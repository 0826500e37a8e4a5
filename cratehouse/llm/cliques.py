"""Near-duplicate cliques, whose links can be counted without pairwise comparison.

If two sets together omit ``m`` tokens from a centroid of ``c`` tokens and add ``e``, their Jaccard similarity is at
least ``(c - m) / (c + e)``. All sets that use at most half of the threshold's tolerance therefore form a clique.
"""

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratehouse.llm.words import run_sums
from cratehouse.operators.joins import NARROW_ROWS, lookup


def clique_within(block: list[dict], percent: int) -> list[tuple[int, int, int]]:
    """Return ``(set_id, copies, clique)`` for each member of a block that is close to its centroid.

    The centroid is the set of tokens found in most members. Its hash is the clique id, made negative to avoid
    colliding with set ids, so blocks from the same cluster derive the same id independently. If their centroids
    differ, more pairs remain to be compared.
    """
    sizes = np.array([len(member["set"]) for member in block])
    all_tokens = np.concatenate([member["set"] for member in block])
    tokens, token_indices, token_counts = np.unique(
        all_tokens, return_inverse=True, return_counts=True
    )
    in_centroid = 2 * token_counts > len(block)
    centroid = tokens[in_centroid]
    overlap = run_sums(in_centroid[token_indices].astype(np.int64), sizes)
    is_close = 2 * (100 * (len(centroid) - overlap) + percent * (sizes - overlap)) <= (
        100 - percent
    ) * len(centroid)
    clique_id = ~(xxhash.xxh3_64_intdigest(centroid) >> 1)
    return [
        (block[i]["set_id"], block[i]["copies"], clique_id)
        for i in np.flatnonzero(is_close)
    ]


def clique_links(cliques: DataFrame) -> DataFrame:
    """Return each set (``node``) with its clique's minimum set id (``parent``) and linked row count (``links``)."""
    totals = cliques.groupBy(F.col("clique").alias("whole")).agg(
        F.min("set_id").alias("parent"), F.sum("copies").alias("all_copies")
    )
    with_totals = lookup(cliques, totals, "clique", "whole", growth=NARROW_ROWS)
    return with_totals.selectExpr(
        "set_id AS node", "parent", "all_copies - copies AS links"
    )
