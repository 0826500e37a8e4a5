"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem and Naor, PODS 2001)."""

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratehouse.llm.corpus import read_table
from cratehouse.llm.words import distinct, run_indices

SHARD_COMPONENTS = 1 << 20

_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 2_048
_MIN_SCORE = np.iinfo(np.int64).min


class TopKResults(NamedTuple):
    """Per-query top-k row indices and scores in rank order, and the number of candidates scored."""

    rows: np.ndarray
    scores: np.ndarray
    scored: np.ndarray


class SortedLists:
    """A shard of integer vectors, with its rows sorted along every dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.rows = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0)

    def top(
        self, queries: np.ndarray, k: int, query_ids: np.ndarray, ids: np.ndarray
    ) -> TopKResults:
        """Return the top ``k`` rows for each query, excluding rows with the query's id. Ties go to the earlier row.

        The lists are scanned to increasing depth, descending for a positive weight and ascending for a negative
        one. The last values read bound the score of any unseen row, so a query stops once its k-th score exceeds that
        bound. Queries share the scan, so each new row is scored for all of them in one matrix multiplication.
        """
        shape = (len(queries), k)
        top_k = TopKResults(
            np.full(shape, -1),
            np.full(shape, _MIN_SCORE),
            np.zeros(len(queries), np.int64),
        )
        seen = np.zeros(len(ids), bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and not seen.all():
            weights = queries[active]
            start = depth
            depth = min(2 * depth + 1, len(ids))
            from_top = self.rows[::-1][start:depth, (weights > 0).any(axis=0)]
            from_bottom = self.rows[start:depth, (weights < 0).any(axis=0)]
            scanned_rows = (
                distinct(np.append(from_top, from_bottom))
                if depth < len(ids)
                else np.arange(len(ids))
            )
            new_rows = scanned_rows[~seen[scanned_rows]]
            seen[new_rows] = True
            for offset in range(0, len(new_rows), _CANDIDATE_BATCH_SIZE):
                rows = new_rows[offset : offset + _CANDIDATE_BATCH_SIZE]
                scores = _inner_products(weights, self.vectors[rows])
                _update_top_k(
                    top_k, active, rows, scores, query_ids[active, None] != ids[rows]
                )
            bound_terms = (
                weights
                * np.where(weights > 0, self.values[-depth], self.values[depth - 1])
            ).astype(float)
            # Sum as floats to avoid integer overflow; the margin covers the rounding error.
            upper_bound = bound_terms.sum(axis=1) + 1e-12 * np.abs(bound_terms).sum(
                axis=1
            )
            active = active[top_k.scores[active, -1] <= upper_bound]
        return top_k


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each component of ``embedding``.

    A row is dropped if its id or vector is null, a component is null or non-finite, or the vector's norm is so large
    that its scores could overflow 64 bits.
    """
    scaled = embeddings.select(
        F.col("vec_id").cast("bigint"),
        F.transform("embedding", lambda x: x.cast("double") * scale).alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + (F.abs(x) + 1) * (F.abs(x) + 1)
    )
    valid = scaled.where(F.col("vec_id").isNotNull() & (squared_norm < 2.0**63))
    return valid.select(
        "vec_id", F.transform("vector", lambda x: F.floor(x)).alias("vector")
    )


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    Both inputs use the output format of :func:`quantise` and are hash-partitioned into shards of about
    ``shard_components`` values. Each task searches one candidate shard for one query shard and emits only its
    local top ``k`` per query.

    A query never matches its own id, returns fewer rows if there are fewer candidates, and breaks ties by the
    smaller ``vec_id``. Duplicate candidates are each counted. Queries are deduplicated, but different vectors with
    the same id are searched separately. Shorter vectors are zero-padded. Empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_shards, candidate_shards = (
        _shard_count(df, shard_components) for df in (queries, candidates)
    )

    def shard_and_replicate(
        df: DataFrame,
        shard_col: str,
        n_shards: int,
        other_col: str,
        n_other_shards: int,
    ) -> DataFrame:
        rows = (
            df.groupBy("vec_id", "vector")
            .count()
            .withColumn("key", F.xxhash64("vec_id", "vector"))
        )
        other_shard_ids = F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.lit(n_other_shards - 1))
        ).alias(other_col)
        return rows.select(
            "*", F.pmod("key", F.lit(n_shards)).alias(shard_col), other_shard_ids
        )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k)

    query_rows = shard_and_replicate(
        queries, "query_shard", query_shards, "shard", candidate_shards
    ).withColumn("asks", F.lit(True))
    candidate_rows = shard_and_replicate(
        candidates, "shard", candidate_shards, "query_shard", query_shards
    ).withColumn("asks", F.lit(False))
    tiles = query_rows.unionByName(candidate_rows).repartition(
        min(query_shards * candidate_shards, 1 << 20), "query_shard", "shard"
    )
    matches = tiles.groupBy("query_shard", "shard").applyInArrow(
        search,
        "query_id bigint, key bigint, vec_id bigint, score bigint, copies bigint",
    )
    matches = matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k))))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def run_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches among all embeddings for each embedding whose id is a multiple of 50."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors)


def _shard_count(vectors: DataFrame, shard_components: int) -> int:
    n_rows, max_dim = vectors.select(F.count("*"), F.max(F.size("vector"))).first()
    return max(ceil(n_rows * (max_dim or 1) / shard_components), 1)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids, keys, copies, is_query = (
        tile[name].to_numpy() for name in ("vec_id", "key", "count", "asks")
    )
    vectors = _to_matrix(tile["vector"].combine_chunks())
    queries = np.flatnonzero(is_query)
    candidates = np.flatnonzero(~is_query)
    index = SortedLists(vectors[candidates])

    results = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[offset : offset + _QUERY_BATCH_SIZE]
        top_k = index.top(vectors[batch], k, ids[batch], ids[candidates])
        hits = np.nonzero(top_k.rows >= 0)
        results.append(
            np.stack([batch[hits[0]], candidates[top_k.rows[hits]], top_k.scores[hits]])
        )
    query, match, score = np.concatenate(results, axis=1)
    return pa.table(
        {
            "query_id": ids[query],
            "key": keys[query],
            "vec_id": ids[match],
            "score": score,
            "copies": copies[match],
        }
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.repeat(np.arange(len(lengths)), lengths), run_indices(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products. Doubles are much faster, and exact as long as every sum is below 2^53."""
    if (
        float(np.abs(queries).sum(axis=1).max())
        * float(np.abs(candidates).max(initial=0))
        < 2.0**53
    ):
        return (queries.astype(float) @ candidates.astype(float).T).astype(np.int64)
    return queries @ candidates.T


def _update_top_k(
    top_k: TopKResults,
    active: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    is_eligible: np.ndarray,
) -> None:
    """Merge newly scored ``rows`` into the top-k results of the ``active`` queries, in place."""
    k = top_k.rows.shape[1]
    query, column = np.nonzero(is_eligible & (scores >= top_k.scores[active, -1:]))
    query_idx = np.append(np.repeat(np.arange(len(active)), k), query)
    all_rows = np.append(top_k.rows[active], rows[column])
    all_scores = np.append(top_k.scores[active], scores[query, column])
    order = np.lexsort((all_rows, ~all_scores, query_idx))
    top_idx = order[
        query_idx[order].searchsorted(np.arange(len(active)))[:, None] + np.arange(k)
    ]
    top_k.rows[active], top_k.scores[active] = all_rows[top_idx], all_scores[top_idx]
    top_k.scored[active] += len(rows)
