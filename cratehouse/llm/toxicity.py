"""Score toxicity with gradient-boosted trees over dense text features, calibrated by isotonic regression."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.llm.corpus import held_out, read_documents, read_table
from cratehouse.llm.frames import (
    SLICE_BYTES,
    FieldArrays,
    map_text_batches,
    pack_rows,
    iter_text_slices,
    unpack_rows,
    sanitize_text,
)
from cratehouse.llm.tone import Lexicon, build_term_postings, tone_features
from cratehouse.operators.joins import NARROW_ROWS, lookup, split_by_bitmap_filter
from cratehouse.scratch import materialize

MAX_TRAINING_ROWS = 200_000
LEXICON_TERMS = 100_000
THRESHOLD = 0.7

_FOLDS = 4
_ROWS_PER_TASK = 25_000

# A term's weight is the toxic share of the texts containing it, smoothed with this many pseudo-counts at the base rate.
_PRIOR_TEXTS = 3
_MIN_TOXIC_TEXTS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, GBT classifier and calibration model. Without trees, every text scores ``toxic_share``."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    lexicon_terms: int = LEXICON_TERMS,
    n_trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel:
    """Train a toxicity model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The lexicon holds the ``lexicon_terms`` words and stems most indicative of toxicity and is built from all
    labelled texts. At most ``max_training_rows`` rows are sampled by hash: three folds train the trees and the
    fourth fits the calibration. Each text's features use out-of-fold lexicon weights.

    Identical texts are deduplicated and count as toxic if any copy is labelled toxic. Null labels and ids are
    ignored. With fewer than two classes, training is skipped and the model predicts the share of toxic texts,
    or 0 if there are no labelled texts.
    """
    labelled_df = _labelled_texts(documents, labels)
    n_total, n_toxic = labelled_df.select(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    toxic_share = n_toxic / max(n_total, 1)
    if n_toxic in (0, n_total):
        return ToxicityModel(toxic_share)

    lexicon = _learn_lexicon(labelled_df, toxic_share, lexicon_terms)
    features_df = labelled_df.select(
        "key", "fold", "label", _build_feature_vector(lexicon, F.col("fold"))
    )
    n_partitions = min(n_total, max_training_rows) // _ROWS_PER_TASK + 1
    features_df = (
        features_df.orderBy("key")
        .limit(max_training_rows)
        .repartition(n_partitions, "key")
        .sortWithinPartitions("key")
    )
    features_df = materialize(features_df, "features").coalesce(n_partitions)
    train_df = features_df.where("fold > 0")
    calibration_df = features_df.where("fold = 0")
    if features_df.selectExpr("fold = 0", "label").distinct().count() < 4:
        train_df = calibration_df = features_df

    trees = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.2, maxBins=64, seed=0
    ).fit(train_df)
    calibration = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(
        _predict_margins(trees, calibration_df)
    )
    return ToxicityModel(toxic_share, lexicon, trees, calibration)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``predicted``, 1 if ``score >= threshold``, else 0.

    Scoring reads only the text and needs no shuffle. Null texts are scored as empty strings, duplicate rows get
    the same score, and empty input returns no rows.
    """
    if model.trees is None:
        scored_df = pack_rows(documents, score=F.lit(model.toxic_share))
    else:
        features_df = pack_rows(
            documents, features=_build_feature_vector(model.lexicon, F.lit(_FOLDS))
        )
        scored_df = model.calibration.transform(
            _predict_margins(model.trees, features_df)
        )
    return unpack_rows(
        scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int")),
        "score",
        "predicted",
    )


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the labels and return every document's toxicity score."""
    documents_df = read_documents(spark, data_dir).select(
        "doc_id", "text", held_out(folds=3, fold=1)
    )
    model = train_toxicity(
        documents_df.where("NOT held_out"), read_table(spark, data_dir, "labels")
    )
    return score_toxicity(documents_df, model).drop("text")


def _labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the deduplicated labelled texts with their ``key``, ``label`` and ``fold``.

    A bitmap filter drops most unlabelled texts before the shuffle.
    """
    doc_labels_df = labels.where(F.col("toxic").isNotNull()).groupBy(
        F.col("doc_id").alias("labelled")
    )
    doc_labels_df = doc_labels_df.agg(
        F.max(F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    keyed_df = documents.select("doc_id", sanitize_text().alias("text")).withColumn(
        "key", F.xxhash64("text")
    )
    matched_df = lookup(
        keyed_df.drop("text"), doc_labels_df, "doc_id", "labelled", growth=NARROW_ROWS
    ).where("label IS NOT NULL")
    text_labels_df = materialize(
        matched_df.groupBy("key").agg(F.max("label").alias("label")), "labels"
    )

    candidates_df, _ = split_by_bitmap_filter(
        keyed_df.drop("doc_id"), text_labels_df, "key", "key"
    )
    labelled_df = (
        candidates_df.dropDuplicates(["key"])
        .join(text_labels_df, "key")
        .withColumn("fold", F.pmod("key", F.lit(_FOLDS)))
    )
    return materialize(labelled_df, "labelled", compression="zstd")


def _learn_lexicon(texts: DataFrame, toxic_share: float, lexicon_terms: int) -> Lexicon:
    """Build a lexicon with one out-of-fold weight per fold, followed by a weight computed over all folds."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], 2 * SLICE_BYTES):
                terms, term_ids, text_indices = build_term_postings(
                    batch["text"][row_slice]
                )
                bin_indices = (
                    term_ids * 2 * _FOLDS
                    + batch["cell"][row_slice].to_numpy()[text_indices]
                )
                counts = np.bincount(
                    bin_indices, minlength=len(terms) * 2 * _FOLDS
                ).reshape(-1, 2 * _FOLDS)
                yield pa.record_batch(
                    [terms, *counts.T], names=["term", *clean_columns, *toxic_columns]
                )

    clean_columns, toxic_columns = (
        [f"{label}_{fold}" for fold in range(_FOLDS)] for label in ("clean", "toxic")
    )
    schema = ", ".join(
        ["term string", *(f"{name} bigint" for name in clean_columns + toxic_columns)]
    )
    partial_counts_df = texts.selectExpr(
        "text", f"label * {_FOLDS} + fold AS cell"
    ).mapInArrow(count_terms, schema)
    term_counts_df = partial_counts_df.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in clean_columns + toxic_columns]
    )

    def compute_weight(
        n_toxic: Column | np.ndarray, n_clean: Column | np.ndarray
    ) -> Column | np.ndarray:
        return (n_toxic + _PRIOR_TEXTS * toxic_share) / (
            n_toxic + n_clean + _PRIOR_TEXTS
        )

    n_toxic = F.expr(" + ".join(toxic_columns))
    n_clean = F.expr(" + ".join(clean_columns))
    toxic_terms_df = term_counts_df.where(
        (n_toxic >= _MIN_TOXIC_TEXTS) & (compute_weight(n_toxic, n_clean) > toxic_share)
    )
    top_terms = (
        toxic_terms_df.orderBy(F.desc(compute_weight(n_toxic, n_clean)), "term")
        .limit(lexicon_terms)
        .toArrow()
    )

    def count_out_of_fold(columns: list[str]) -> np.ndarray:
        counts = np.stack(
            [
                *(top_terms[name].to_numpy() for name in columns),
                np.zeros(len(top_terms)),
            ],
            axis=1,
        )
        return counts.sum(axis=1, keepdims=True) - counts

    toxic_counts = count_out_of_fold(toxic_columns)
    clean_counts = count_out_of_fold(clean_columns)
    weights = np.where(
        toxic_counts >= _MIN_TOXIC_TEXTS, compute_weight(toxic_counts, clean_counts), 0
    )
    return Lexicon(top_terms["term"].combine_chunks(), weights.astype(np.float32))


def _build_feature_vector(lexicon: Lexicon, fold: Column) -> Column:
    def extract_features(texts: pa.Array, folds: pa.Array) -> FieldArrays:
        return {"values": list(tone_features(texts, lexicon, folds.to_numpy()))}

    return array_to_vector(
        map_text_batches(extract_features, "values array<double>", fold)["values"]
    ).alias("features")


def _predict_margins(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return trees.transform(df).select(
        *df.columns, vector_to_array("rawPrediction")[1].alias("margin")
    )
