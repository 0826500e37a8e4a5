"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cratehouse.llm import jaccard, links
from cratehouse.llm.cliques import clique_within
from cratehouse.llm.jaccard import (
    SimilarityConfig,
    group_similar,
    link_similar,
    run_similar_documents,
)
from cratehouse.llm.signature_tree import TokenSets, candidate_pairs
from cratehouse.llm.tiles import block_pairs
from tests.llm.support import LONG_TEXT, documents, expected, generate_text, table
from tests.support import assert_rows_equal


def _brute_force(texts, similarity):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    width = similarity.width
    sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    components, degrees = list(range(len(texts))), [0] * len(texts)
    for left, right in combinations(range(len(texts)), 2):
        if sets[left] and 100 * len(
            sets[left] & sets[right]
        ) >= similarity.percent * len(sets[left] | sets[right]):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            min_id, max_id = sorted((components[left], components[right]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (n, len(sets[n]), components[n], degrees[n], components[n] == n)
        for n in range(len(texts))
    ]


def _generate_near_duplicates():
    """Generate near-duplicate clusters of varying text length by chaining edits. Half share a common passage."""
    rng = random.Random(0)
    texts = [None, "", "one", "ONE", "one two", "one  two\n", "É", "é"]
    for seed, length in enumerate([4, 9, 15, 18, 33, 34, 66, 70, 130, 260]):
        cluster = [
            generate_text(length, seed).split()
            + generate_text(25 * (seed % 2), 99).split()
        ]
        for _ in range(90 if length == 70 else 14):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 2)):
                position = rng.randrange(len(words) + 1)
                words[position : position + rng.randint(0, 2)] = rng.choices(
                    ["x", "y"], k=rng.randint(0, 1)
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    return rng.sample(texts, len(texts))


def _select_component_columns(df):
    return df.select("doc_id", "n_shingles", "component_id", "n_links", "is_first")


def _edited_copies(edit_counts, seed):
    """Return one copy of a base text per edit count, with that many words replaced."""
    rng = random.Random(0)
    original = generate_text(200, seed).split()
    edit_positions = [rng.sample(range(len(original)), count) for count in edit_counts]
    return [
        " ".join(
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(original)
        )
        for positions in edit_positions
    ]


def _assert_grouped(spark, texts, similarity=SimilarityConfig(), **options):
    grouped_df = group_similar(documents(spark, texts), similarity, **options)
    expected_rows = [(*row[:3], row[4]) for row in _brute_force(texts, similarity)]
    assert_rows_equal(
        grouped_df.select("doc_id", "n_shingles", "component_id", "is_first"),
        expected_rows,
    )


@pytest.fixture
def tiles(monkeypatch):
    """Capture the tiles returned by each ``block_pairs`` call during a test."""
    captured = []

    def spy_block_pairs(*args):
        captured.append(block_pairs(*args))
        return captured[-1]

    monkeypatch.setattr(links, "block_pairs", spy_block_pairs)
    return captured


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 90), SimilarityConfig(1, 50)], ids=str
)
def test_links_and_components_match_brute_force(spark, similarity):
    texts = _generate_near_duplicates()
    assert_rows_equal(
        _select_component_columns(link_similar(documents(spark, texts), similarity)),
        _brute_force(texts, similarity),
    )


def test_links_match_brute_force_with_hot_shingles_split_cells_and_shuffle_joins(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(jaccard, "_PROFILE_FRACTION", 0.4)
    monkeypatch.setattr(jaccard, "_MAX_HOT_SHINGLES", 20)
    texts = _generate_near_duplicates()
    assert_rows_equal(
        _select_component_columns(
            link_similar(documents(spark, texts), block_shingles=2_000)
        ),
        _brute_force(texts, SimilarityConfig()),
    )


def test_counts_links_in_large_dense_cluster_without_cross_joining_blocks(spark, tiles):
    texts = _edited_copies([1] * 300 + [2] * 100 + [3, 4, 5, 6, 12], seed=5)
    texts += texts[:7] + texts[-4:]
    assert_rows_equal(
        _select_component_columns(
            link_similar(documents(spark, texts), block_shingles=4_000)
        ),
        _brute_force(texts, SimilarityConfig()),
    )
    n_shuffled, n_distinct = (
        tiles[0].selectExpr("count(*)", "count(DISTINCT set_id, tile[0])").first()
    )
    assert n_shuffled < 2 * n_distinct


def test_groups_large_loose_cluster_without_cross_joining_blocks(spark, tiles):
    texts = _edited_copies([1] * 100 + [3] * 300 + [4, 5, 6, 12], seed=5)
    _assert_grouped(spark, texts + texts[:7] + texts[-4:], block_shingles=4_000)
    n_shuffled, n_distinct = (
        tiles[0].selectExpr("count(*)", "count(DISTINCT set_id, tile[0])").first()
    )
    assert n_shuffled < 2 * n_distinct


def test_pair_is_compared_only_in_size_bucket_of_smaller_set(spark, tiles):
    # A size bucket starts at 128. One pair is just above that boundary and the other straddles it.
    sizes = [("a", 130), ("a", 135), ("b", 125), ("b", 130)]
    texts = [" ".join(f"{prefix}{i}" for i in range(size)) for prefix, size in sizes]
    _assert_grouped(spark, texts, SimilarityConfig(1, 80))
    assert tiles[0].count() == len(texts)


def test_grouping_matches_brute_force_when_edit_chains_span_blocks(spark):
    _assert_grouped(
        spark, _generate_near_duplicates(), SimilarityConfig(3, 90), block_shingles=600
    )


def test_grouping_matches_brute_force_with_shuffle_joins(spark, nothing_is_small):
    _assert_grouped(spark, _generate_near_duplicates(), block_shingles=2_000)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sets(st.integers(0, 29), max_size=6), min_size=1, max_size=9),
    st.integers(1, 100),
)
def test_all_clique_pairs_meet_similarity_threshold(diffs, percent):
    sets = [set(range(20)) ^ diff for diff in diffs]
    block = [
        {"set_id": i, "copies": 1, "set": np.array(sorted(tokens), np.uint64)}
        for i, tokens in enumerate(sets)
    ]
    clique = [sets[set_id] for set_id, _, _ in clique_within(block, percent)]
    assert all(
        100 * len(left & right) >= percent * len(left | right)
        for left, right in combinations(clique, 2)
    )


def test_threshold_is_inclusive_and_component_id_prefers_non_null_ids(spark):
    ten_words, nine_words, eight_words = (
        " ".join("abcdefghij"[:length]) for length in (10, 9, 8)
    )
    near_duplicate = f"{LONG_TEXT} and more"
    rows = [
        (None, ten_words),
        (7, nine_words),
        (3, eight_words),
        (None, "alone"),
        (1, LONG_TEXT),
        (2, near_duplicate),
    ]
    linked_df = link_similar(
        table(spark, [(*row, None, None) for row in rows]), SimilarityConfig(1, 90)
    )
    expected_rows = [
        (None, 7, False),
        (7, 7, True),
        (3, 3, True),
        (None, None, True),
        (1, 1, True),
        (2, 1, False),
    ]
    assert_rows_equal(
        linked_df.select("doc_id", "component_id", "is_first"), expected_rows
    )


def test_signature_trees_prune_dissimilar_pairs_and_keep_similar_pairs():
    rng = np.random.default_rng(0)
    sets = [rng.choice(5_000, 100, replace=False) for _ in range(200)]
    sets += [np.append(tokens[:97], 5_000 + i) for i, tokens in enumerate(sets[:50])]
    batches = candidate_pairs(TokenSets(sets), np.arange(len(sets)), None, 90)
    pairs = [
        tuple(sorted(pair))
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(pairs) == [(i, 200 + i) for i in range(50)]


def test_sample_results_match_reference_sql(spark, medium_dir):
    assert_rows_equal(
        run_similar_documents(spark, medium_dir),
        expected(medium_dir, "similar_documents"),
    )
