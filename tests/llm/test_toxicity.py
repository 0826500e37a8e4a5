"""Test toxicity scoring on held-out texts. The abusive content is synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cratehouse.llm.corpus import read_table
from cratehouse.llm.tone import Lexicon, tone_features
from cratehouse.llm.toxicity import run_toxicity_scores, score_toxicity, train_toxicity
from tests.llm.support import LONG_TEXT, collect_column, documents, generate_text


def _make_labels(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, toxic int")


def test_features_detect_obfuscated_insults_direct_address_and_all_caps():
    texts = ["You 1d10t!", "you ARE no idiot", "calm words", ""]
    empty_lexicon = Lexicon(pa.array([], pa.string()), np.zeros((0, 1), np.float32))
    features = tone_features(pa.array(texts), empty_lexicon, np.zeros(len(texts), int))
    proximity, insults, direct_address, obfuscation, _, exclamations, all_caps = (
        features[:, -7:].T
    )
    assert proximity == pytest.approx([1, 1 / 3, 0, 0])
    assert insults.tolist() == direct_address.tolist() == [0.5, 0.25, 0, 0]
    assert obfuscation.tolist() == exclamations.tolist() == [0.5, 0, 0, 0]
    assert all_caps.tolist() == [0, 0.25, 0, 0] and not features[-1].any()


def test_learns_unlisted_insults_from_capped_training_sample(spark):
    rng = random.Random(0)
    labels = [int(rng.random() < 0.3) for _ in range(500)]
    texts = [
        generate_text(40 + seed % 50, seed)
        + is_toxic * f" grobnak{rng.choice('aeiou')}"
        for seed, is_toxic in enumerate(labels)
    ]
    model = train_toxicity(
        documents(spark, texts[:400]),
        _make_labels(spark, labels),
        max_training_rows=200,
        n_trees=5,
    )
    scored_df = score_toxicity(
        documents(spark, [*texts[400:], f"{LONG_TEXT} GROBNAKA!", LONG_TEXT, None]),
        model,
    )
    assert collect_column(scored_df, "predicted") == [*labels[400:], 1, 0, 0]


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_predicts_class_prior(spark, label):
    docs_df = documents(spark, ["one text", "another"])
    assert (
        collect_column(
            score_toxicity(
                docs_df, train_toxicity(docs_df, _make_labels(spark, [label, None]))
            ),
            "score",
        )
        == [label] * 2
    )


def test_held_out_scores_meet_precision_recall_and_calibration_targets(
    spark, large_dir
):
    held_out_df = run_toxicity_scores(spark, large_dir).where("held_out")
    held_out_df = held_out_df.join(read_table(spark, large_dir, "labels"), "doc_id")
    precision, recall, bias = held_out_df.selectExpr(
        "sum(toxic * predicted) / sum(predicted)",
        "sum(toxic * predicted) / sum(toxic)",
        "avg(score - toxic)",
    ).first()
    assert precision > 0.95 and recall > 0.85 and abs(bias) < 0.02
