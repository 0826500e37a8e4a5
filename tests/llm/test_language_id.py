"""Tests for Viterbi decoding against exhaustive search, and for language and span detection on held-out text."""

from itertools import pairwise, product

import numpy as np
import pytest

from cratehouse.llm.corpus import read_documents
from cratehouse.llm.language_id import (
    viterbi_decode,
    identify_languages,
    train_language_profiles,
    run_document_languages,
)
from tests.llm.support import (
    LONG_TEXT,
    SYLLABLES,
    collect_column,
    documents,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def profiles(spark):
    return train_language_profiles(
        table(
            spark,
            [(0, generate_text(3_000, 0, lang), lang, "web") for lang in SYLLABLES],
        )
    )


def test_viterbi_matches_exhaustive_search():
    lengths = np.array([3, 0, 7, 1, 7, 5])
    scores = np.random.default_rng(0).normal(0, 2, (lengths.sum(), 3))
    labels = viterbi_decode(scores, lengths, penalty=1.5)
    for start, end in pairwise([0, *np.cumsum(lengths)]):
        path_scores = {
            path: scores[range(start, end), path].sum()
            - 1.5 * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(labels[start:end]) == max(path_scores, key=path_scores.get)


def test_segments_multilingual_text_at_language_boundaries(spark, profiles):
    parts = [
        f"🍋 {generate_text(30, 1, 'cc')}\n",
        f"{generate_text(90, 2, 'bb')} ",
        generate_text(20, 3, "aa"),
    ]
    (row,) = identify_languages(documents(spark, ["".join(parts)]), profiles).collect()
    assert [(lang, row.text[start:end]) for lang, start, end in row.lang_spans] == list(
        zip(["cc", "bb", "aa"], parts)
    )
    assert row.lang_pred == "bb" and 0.6 < row.score < 0.8


def test_isolated_word_switches_language_only_on_script_mismatch(spark, profiles):
    texts = [
        f"{generate_text(20, 1)} {word} {generate_text(20, 2)}"
        for word in ("ou", "да", "γη", "1984")
    ]
    spans_by_doc = collect_column(
        identify_languages(documents(spark, texts), profiles), "lang_spans"
    )
    assert [[span.kind for span in spans] for spans in spans_by_doc] == [
        ["aa"],
        ["aa", "ru", "aa"],
        ["aa"],
        ["aa"],
    ]


def test_long_text_is_not_truncated_and_text_without_letters_is_undetermined(
    spark, profiles
):
    result_df = identify_languages(
        documents(
            spark, [f"{LONG_TEXT} {generate_text(30, 1, 'bb')}", "12 + ½ = Ⅷ!", "γη"]
        ),
        profiles,
    )
    assert collect_column(result_df, "lang_spans")[0][-1].kind == "bb"
    assert [
        language == "und" for language in collect_column(result_df, "lang_pred")
    ] == [False, True, False]


def test_language_ties_are_broken_alphabetically(spark):
    tied_df = table(spark, [(0, "same words", lang, "web") for lang in ("zz", "yy")])
    assert collect_column(
        identify_languages(tied_df, train_language_profiles(tied_df)), "lang_pred"
    ) == ["yy", "yy"]


def test_accuracy_on_held_out_sample_documents(spark, medium_dir):
    held_out_df = run_document_languages(spark, medium_dir).where("held_out")
    held_out_df = held_out_df.join(read_documents(spark, medium_dir), "doc_id")
    accuracy, min_score, max_score = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "min(score)", "max(score)"
    ).first()
    assert accuracy > 0.98 and 0 <= min_score <= max_score <= 1
