"""Tests for raking (iterative proportional fitting) and sampling to target distributions."""

import random
import re

import numpy as np
import pandas as pd
import pytest

from cratehouse.llm import mixing
from cratehouse.llm.mixing import (
    Target,
    sample_mixture,
    run_source_mix,
    with_tokens_and_topics,
)
from tests.llm.support import collect_column, documents, generate_text
from tests.support import get_physical_plan

SCHEMA = (
    "doc_id bigint, text string, source string, lang string, topic int, n_tokens bigint"
)


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(30_000):
        source = rng.choice(["web"] * 4 + ["books", None])
        lang = rng.choice(["en", "en", "fr"] if source == "web" else ["en", "fr", "fr"])
        rows.append(
            (
                doc_id,
                "",
                source,
                lang,
                rng.choice([1, 1, 2, 3 if lang == "en" else 2]),
                rng.randint(50, 150),
            )
        )
    return spark.createDataFrame(rows, SCHEMA).coalesce(3)


def _to_pandas_with_token_counts(mixed_df):
    pdf = pd.DataFrame(mixed_df.collect(), columns=mixed_df.columns).fillna(
        {"source": "none"}
    )
    return pdf.assign(
        expected=pdf.n_tokens * pdf.probability, drawn=pdf.n_tokens * pdf.selected
    )


def _shares(pdf, by, measure):
    return (pdf.groupby(by)[measure].sum() / pdf[measure].sum()).to_dict()


def test_raking_matches_all_marginals_with_multiplicative_weights(corpus):
    targets = {
        "source": Target({"web": 2, "books": 1, None: 1}),
        "lang": Target(power=0),
        "topic": Target(),
    }
    pdf = _to_pandas_with_token_counts(
        sample_mixture(corpus, targets, keep_share=0.3, tolerance=1e-6)
    )
    expected_shares = {
        "source": {"web": 0.5, "books": 0.25, "none": 0.25},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": _shares(pdf, "topic", "n_tokens"),
    }
    assert pdf.expected.sum() == pytest.approx(0.3 * pdf.n_tokens.sum())
    for column, shares in expected_shares.items():
        assert _shares(pdf, column, "expected") == pytest.approx(shares, abs=1e-5)
        assert _shares(pdf, column, "drawn") == pytest.approx(shares, abs=0.03)
    design_matrix = pd.get_dummies(pdf[list(targets)].astype(str)).to_numpy(float)
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, np.log(pdf.probability))[0]
    assert fitted == pytest.approx(np.log(pdf.probability).to_numpy())


def test_undersized_source_is_fully_sampled_and_unlisted_source_is_excluded(
    corpus, nothing_is_small
):
    pdf = _to_pandas_with_token_counts(
        sample_mixture(
            corpus, {"source": Target({"books": 9, "web": 1})}, keep_share=0.6
        )
    )
    probabilities = pdf.groupby("source").probability.mean()
    assert (probabilities["books"], probabilities["none"]) == (pytest.approx(1), 0)
    assert pdf.expected.sum() == pytest.approx(
        0.6 * pdf.n_tokens[pdf.source != "none"].sum()
    )


@pytest.mark.parametrize(
    ("keep_share", "tokens"), [(0.5, [10, 140, 175, 175]), (1, [10, 140, 350, 500])]
)
def test_source_exhausted_by_quota_redistribution_is_fully_sampled(
    spark, keep_share, tokens
):
    source_sizes = [10, 140, 350, 500]
    df = spark.createDataFrame(
        [(size, "", str(size), "en", 1, size) for size in source_sizes], SCHEMA
    )
    probabilities = collect_column(
        sample_mixture(df, {"source": Target(power=0)}, keep_share), "probability"
    )
    assert np.multiply(probabilities, source_sizes) == pytest.approx(tokens)


def test_distributed_raking_matches_single_task_probabilities(corpus, monkeypatch):
    targets = {"source": Target(power=0.5), "lang": Target(power=0)}
    single_task_probabilities = collect_column(
        sample_mixture(corpus, targets), "probability"
    )
    monkeypatch.setattr(mixing, "_FEW_CELLS", 1)
    monkeypatch.delattr(mixing, "_drawn_in_one_task")
    assert collect_column(
        sample_mixture(corpus, targets), "probability"
    ) == pytest.approx(single_task_probabilities)


def test_sampling_depends_on_seed_but_not_partitioning(corpus):
    def collect_selection(df, seed):
        return collect_column(
            sample_mixture(df, {"lang": Target(power=0)}, seed=seed), "selected"
        )

    assert (
        collect_selection(corpus, 0)
        == collect_selection(corpus.repartition(5), 0)
        != collect_selection(corpus, 1)
    )


def test_conflicting_targets_warn_and_first_takes_precedence(spark):
    df = spark.createDataFrame(
        [(1, "", "web", "en", 1, 100), (2, "", "books", "fr", 1, 100)], SCHEMA
    )
    with pytest.warns(UserWarning, match="cannot all be met"):
        mixed_df = sample_mixture(
            df,
            {"source": Target({"web": 3, "books": 1}), "lang": Target(power=0)},
            max_sweeps=6,
        )
    assert collect_column(mixed_df, "probability") == pytest.approx([0.75, 0.25])


def test_token_count_is_word_count_and_topic_ignores_word_order(spark):
    text = generate_text(300, seed=1)
    texts = [text, "\n".join(sorted(text.split())), " a\u00a0b \v c ", None]
    annotated_df = with_tokens_and_topics(documents(spark, texts))
    original_topic, reordered_topic, short_text_topic, null_text_topic = collect_column(
        annotated_df, "topic"
    )
    assert collect_column(annotated_df, "n_tokens") == [300, 300, 2, 0]
    assert (
        original_topic == reordered_topic is not None
        and short_text_topic is null_text_topic is None
    )


def test_source_mix_meets_token_budget_without_python_udfs(spark, small_dir):
    mixed_df = run_source_mix(spark, small_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))
    assert mixed_df.selectExpr("sum(n_tokens * probability) / sum(n_tokens)").first()[
        0
    ] == pytest.approx(0.5, abs=0.01)
