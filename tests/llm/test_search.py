"""Test top-k search with the threshold algorithm against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cratehouse.llm.search import SortedLists, quantise, run_top_matches, top_matches
from tests.llm.support import expected
from tests.support import assert_rows_equal


def _make_quantised_vectors(spark, rows):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    )
    return quantise(
        embeddings_df.withColumns(
            {name: F.lit("mine") for name in ("vector", "score", "key")}
        )
    )


def _brute_force_top_k(rows, k):
    vectors = [
        (vec_id, tuple(math.floor(256 * x) for x in vector)) for vec_id, vector in rows
    ]
    for query_id, query in {entry for entry in vectors if entry[0] % 5 == 0}:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize("shard_components", [100, 1 << 20])
def test_top_k_matches_brute_force_with_ties_duplicates_and_invalid_rows(
    spark, shard_components
):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.choice([-1, -0.3, 0, 0, 0.3, 1]) / 1.0 for _ in range(4)])
        for vec_id in range(150)
    ]
    rows += [
        rows[10],
        rows[11],
        rows[11],
        (10, [0.5] * 4),
        (200, [0.0] * 4),
        (205, []),
        (210, [1.0]),
    ]
    rows += [(215, [5_000_000.3] * 4), (216, [5_000_000.7] * 4)]
    invalid_rows = [
        (300, None),
        (305, [None, 1.0]),
        (310, [math.nan]),
        (315, [math.inf]),
        (320, [1e30]),
        (None, [9.0]),
    ]
    vectors_df = _make_quantised_vectors(spark, rows + invalid_rows)
    assert_rows_equal(
        top_matches(
            vectors_df.where("vec_id % 5 = 0"), vectors_df, 5, shard_components
        ),
        _brute_force_top_k(rows, 5),
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    rows = [(vec_id, [vec_id - 1.5, 1.0]) for vec_id in range(count)]
    vectors_df = _make_quantised_vectors(spark, rows)
    assert_rows_equal(
        top_matches(vectors_df.where("vec_id = 0"), vectors_df),
        _brute_force_top_k(rows, 5),
    )


def test_search_stops_early_when_upper_bound_cannot_improve_top_k():
    vectors = np.random.default_rng(1).normal(0, 1_000, (20_000, 3)).astype(np.int64)
    query = np.array([[3, -2, 0]])
    top_k = SortedLists(vectors).top(query, 5, np.array([-1]), np.arange(len(vectors)))
    assert (
        top_k.scores[0].tolist()
        == sorted((vectors @ query[0]).tolist(), reverse=True)[:5]
    )
    assert top_k.scored[0] < len(vectors) / 10


def test_sample_results_match_reference_query(spark, medium_dir):
    matches_df = run_top_matches(spark, medium_dir)
    assert matches_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows_equal(matches_df, expected(medium_dir, "top_matches"))
