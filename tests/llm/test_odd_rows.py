"""Edge-case tests for operators and stages: nulls, extreme texts, duplicates, empty tables and column collisions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cratehouse.llm import (
    credentials,
    jaccard,
    language_id,
    language_model,
    mixing,
    personal_data,
    quality,
    toxicity,
)
from tests.llm.support import EDGE_CASE_ROWS, table

CONFLICTING_COLUMNS = [
    "row",
    "result",
    "Score",
    "kept",
    "reason",
    "selected",
    "is_first",
    "cell",
    "features",
    "block",
    "a.b",
]


def _score_toxicity(rows):
    labels_df = rows.sparkSession.createDataFrame(
        [(3, 0), (4, 1), (5, None), (None, 1)], "doc_id bigint, toxic int"
    )
    return toxicity.score_toxicity(
        rows, toxicity.train_toxicity(rows, labels_df, n_trees=2)
    )


def _mix(rows):
    return mixing.sample_mixture(mixing.with_tokens_and_topics(rows), max_sweeps=6)


def _score_by_shuffle(rows):
    return language_model.score_texts(
        rows, language_model.train_ngram_model(rows), broadcast_bytes=0
    )


# Each operator, paired with its expected output for null or empty text.
OPERATORS = {
    "quality": (
        quality.judge_quality,
        {"n_words": 0, "reason": "too_short", "kept": False},
    ),
    "mixing": (_mix, {"n_tokens": 0, "topic": None}),
    "secrets": (credentials.find_secrets, {"secrets": []}),
    "ngrams": (
        lambda rows: language_model.score_texts(
            rows, language_model.train_ngram_model(rows)
        ),
        {"n_tokens": 1},
    ),
    "ngrams by shuffle": (_score_by_shuffle, {"n_tokens": 1, "n_known": 1}),
    "languages": (
        lambda rows: language_id.identify_languages(
            rows, language_id.train_language_profiles(rows)
        ),
        {"lang_pred": "und", "score": 0.0, "lang_spans": []},
    ),
    "similarity": (
        jaccard.link_similar,
        {"n_shingles": 0, "n_links": 0, "is_first": True},
    ),
    "groups": (jaccard.group_similar, {"n_shingles": 0, "is_first": True}),
    "toxicity": (_score_toxicity, {}),
    "personal data": (
        lambda rows: personal_data.find_personal_data(
            rows, personal_data.train_span_model(rows)
        ),
        {"personal_data": []},
    ),
}

pytestmark = pytest.mark.filterwarnings("ignore:the targets cannot all be met")


@pytest.fixture
def odd(spark):
    return table(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_edge_case_rows_and_passthrough_columns(odd, name):
    operator, expected_for_empty_text = OPERATORS[name]
    result_df = operator(odd)
    rows = result_df.collect()
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    assert Counter(row[:4] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert {
        row[column]
        for row in rows
        for column in ("row", "result", "cell", "features", "block", "a.b")
    } == {"mine"}
    null_text_row, empty_text_row = (
        next(row for row in rows if row.doc_id == doc_id) for doc_id in (0, 1)
    )
    for row in (null_text_row, empty_text_row):
        assert {
            column: row[column] for column in expected_for_empty_text
        } == expected_for_empty_text
    first, second = (row for row in rows if row[:4] == EDGE_CASE_ROWS[5])
    assert first == second or (
        name in ("similarity", "groups") and first.is_first != second.is_first
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_no_rows_for_empty_input(spark, name):
    assert OPERATORS[name][0](table(spark, [])).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    malformed_df = spark.range(1).selectExpr(
        "id AS doc_id", "CAST(X'61FF2062' AS string) AS text"
    )
    assert quality.judge_quality(malformed_df).select(
        "n_words", "word_chars"
    ).first() == (2, 3)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_rules", [3, 5, 6, 7, 8]),
        ("near_duplicates", [0, 1, 2, 3, 4, 5, 7, 8, 9, 10]),
        ("personal_data", range(11)),
    ],
)
def test_stage_retains_expected_rows_and_preserves_schema(spark, odd, stage, kept):
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, odd, "")
    assert result_df.dtypes == odd.dtypes
    expected_rows = [
        (*EDGE_CASE_ROWS[i], *["mine"] * len(CONFLICTING_COLUMNS)) for i in kept
    ]
    assert Counter(map(tuple, result_df.drop("n_chars").collect())) == Counter(
        expected_rows
    )


def test_mixing_and_packing_stages_handle_edge_case_rows(spark, odd):
    mixed_df = corpus_pipeline.mix_sources(spark, odd, "")
    assert mixed_df.dtypes == odd.dtypes and Counter(mixed_df.collect()) <= Counter(
        odd.collect()
    )
    assert corpus_pipeline.pack(spark, odd, "").where("start = 0").count() == len(
        EDGE_CASE_ROWS
    )
