"""Tests for the Bloom filter language model against exact counts and on held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from cratehouse.llm.bloom import LogFrequencyCode
from cratehouse.llm.corpus import read_documents
from cratehouse.llm.language_model import (
    run_text_likelihoods,
    score_texts,
    train_ngram_model,
)
from tests.llm.support import collect_column, documents, generate_text
from tests.support import assert_rows_equal

END = b""


def _tokens(text):
    return [*(text or "").encode().lower().split(), END]


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    codec = LogFrequencyCode()
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.append(rng.zipf(2, len(keys) - 1), 2**50)
    bitset = codec.build(keys, counts)
    level_errors = codec.levels(bitset, keys) - np.array(
        [int(count).bit_length() for count in counts]
    )
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.01
    assert (codec.levels(bitset, absent_keys) > 0).mean() < 0.01
    assert codec.counts(np.arange(4)) == pytest.approx(
        [0, 1, math.sqrt(2 * 3), math.sqrt(4 * 7)]
    )


def test_baseline_is_exact_and_model_outperforms_it_on_held_out_texts(
    spark, medium_dir
):
    texts = dict(read_documents(spark, medium_dir).select("doc_id", "text").collect())
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in _tokens(texts[doc_id])
    )
    total = counts.total()

    def compute_baseline(tokens):
        score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), total, score

    scored_df = run_text_likelihoods(spark, medium_dir)
    assert_rows_equal(
        scored_df.drop("score"),
        [
            (doc_id, doc_id in held_out_ids, *compute_baseline(_tokens(text)))
            for doc_id, text in texts.items()
        ],
    )
    assert (
        scored_df.where("held_out")
        .selectExpr("avg(int(score > base_score))")
        .first()[0]
        > 0.8
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_broadcast_and_shuffle_scores_match_smoothed_quantised_counts(spark, order):
    texts = [
        generate_text(random.Random(seed).randint(0, 40), seed) for seed in range(60)
    ]
    model = train_ngram_model(
        documents(spark, texts[:50]),
        order,
        LogFrequencyCode(bits_per_event=4_096),
        1_000,
    )
    padded_docs = [[END, *_tokens(text)] for text in texts]

    def get_ngrams(tokens, end):
        return [
            tuple(tokens[end + 1 - length : end + 1])
            for length in range(1, min(order, end + 1) + 1)
        ]

    exact_counts = Counter(
        ngram
        for tokens in padded_docs[:50]
        for end in range(1, len(tokens))
        for ngram in get_ngrams(tokens, end)
    )

    def get_quantised_count(ngram):
        lower_bound = 2 ** (exact_counts[ngram].bit_length() - 1)
        return math.sqrt(lower_bound * (2 * lower_bound - 1))

    def log_probability(unigram, *higher_order_ngrams):
        probability = (get_quantised_count(unigram) + 0.1) / (
            model.tokens + 0.1 * (model.words + 1)
        )
        for ngram in higher_order_ngrams:
            probability = (get_quantised_count(ngram) + 5 * probability) / (
                get_quantised_count(ngram[:-1]) + 5
            )
        return math.log10(probability)

    expected_scores = [
        sum(log_probability(*get_ngrams(tokens, end)) for end in range(1, len(tokens)))
        for tokens in padded_docs
    ]
    assert model.n_shards > 1
    for broadcast_limit in (model.size, model.size - 1):
        scored_df = score_texts(
            documents(spark, texts),
            model,
            prior_weight=5,
            broadcast_bytes=broadcast_limit,
        )
        assert collect_column(scored_df, "score") == pytest.approx(expected_scores)


def test_model_trained_on_empty_corpus_returns_zero_scores(spark):
    scored_df = score_texts(
        documents(spark, ["two words"]), train_ngram_model(documents(spark, []))
    )
    assert_rows_equal(
        scored_df.select("n_tokens", "n_known", "base_score", "score"),
        [(3, 0, 0.0, 0.0)],
    )
