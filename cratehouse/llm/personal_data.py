"""Finding personal data by weak supervision: labelers vote, their reliabilities are estimated, a classifier decides.

The texts are handled by built-in Spark expressions alone, within their rows, so none is shuffled.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.llm.corpus import read_documents
from cratehouse.llm.frames import pack_rows, unpack_rows, sanitize_text
from cratehouse.llm.labelers import (
    LABELERS,
    SHAPES,
    PiiKind,
    candidates,
    prerequisite_flags,
    standard_kinds,
)
from cratehouse.llm.spans import (
    bind_once,
    sort_by_start,
    count_spans,
    listed,
    running_max_ends,
    redact_spans,
)
from cratehouse.llm.weak_supervision import (
    PRIOR_SHARE,
    estimate_reliabilities,
    fit_logistic,
    log_odds,
    posteriors,
)

THRESHOLD = 0.5


@dataclass(frozen=True)
class SpanModel:
    """A trained PII model: the ``kinds``, their candidate span expression, labeler reliabilities and the classifier.

    Each kind's ``weights`` are an intercept, then one coefficient per labeler vote and one per shape feature.
    """

    kinds: Sequence[PiiKind]
    proposals: Column
    reliabilities: dict[str, float]
    weights: dict[str, list[float]]


def train_span_model(
    documents: DataFrame, kinds: Sequence[PiiKind] = standard_kinds()
) -> SpanModel:
    """Train on the labeler votes for every candidate span in the corpus; no ground-truth labels are needed.

    Spark counts each pattern of kind, votes and shapes (at most 3,072 per kind). The labeler reliabilities give
    each pattern a probability, which is used to fit one logistic regression per kind that also includes the shape
    features. Duplicate rows are each counted. A kind absent from the corpus (every kind, if the input is empty)
    is scored from the reliabilities alone.
    """
    proposals = _propose_spans(kinds)
    # With an inner explode, Spark would filter on the array first and evaluate every regex three times.
    spans = _with_candidates(documents.select("text"), proposals).select(
        F.inline_outer("candidates")
    )
    patterns = sorted(
        spans.where("kind IS NOT NULL")
        .groupBy("kind", "votes", "shapes")
        .count()
        .collect()
    )
    kind_names = np.array([row.kind for row in patterns], str)
    counts = np.array([row["count"] for row in patterns])
    features = np.array([[1, *row.votes, *row.shapes] for row in patterns]).reshape(
        -1, 1 + len(LABELERS) + len(SHAPES)
    )
    votes = features[:, 1 : 1 + len(LABELERS)]

    reliabilities = estimate_reliabilities(votes, counts)
    # The classifier trains on pseudo-labels where any labeler voted, and generalizes to spans with similar features.
    pseudo_labels = (posteriors(votes, reliabilities) >= THRESHOLD).astype(float)
    has_vote = votes.any(axis=1)
    initial_weights = np.concatenate(
        [[log_odds(PRIOR_SHARE)], log_odds(reliabilities), np.zeros(len(SHAPES))]
    )
    targets = np.where(has_vote, pseudo_labels, PRIOR_SHARE)
    weights = {}
    for kind in kinds:
        mask = kind_names == kind.name
        weights[kind.name] = fit_logistic(
            features[mask], targets[mask], counts[mask], initial_weights
        ).tolist()
    return SpanModel(
        kinds, proposals, dict(zip(LABELERS, reliabilities.tolist())), weights
    )


def find_personal_data(
    documents: DataFrame, model: SpanModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``personal_data``: PII spans with their ``probability``, sorted by the model's kind order, then by start.

    Matches are leftmost and do not overlap within a kind. Spans of a ``certain`` kind are kept if they pass its
    validation. Others are kept if they score at least ``threshold`` and are not nested in a kept span. Null or empty
    text has no spans, duplicate rows get identical spans, and empty input returns no rows.
    """
    return unpack_rows(_with_spans(documents, model, threshold), "personal_data")


def redact_personal_data(
    documents: DataFrame, model: SpanModel, threshold: float = THRESHOLD
) -> DataFrame:
    """The same columns, with each span of personal data in ``text`` replaced by its kind. Null texts stay null."""
    rows = _with_spans(documents, model, threshold)
    redacted_text = redact_spans(F.make_valid_utf8("row.text"), F.col("personal_data"))
    return unpack_rows(
        rows.select(F.col("row").withField("text", redacted_text).alias("row"))
    )


def run_personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts and a digest of the kinds that a pattern settles, and all spans."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    model = train_span_model(documents)
    certain_kinds = [kind.name for kind in model.kinds if kind.certain]
    certain_spans = F.filter(
        "personal_data", lambda span: span.kind.isin(certain_kinds)
    )
    return find_personal_data(documents, model).select(
        "doc_id",
        *[count_spans(certain_spans, name) for name in certain_kinds],
        F.sha2(listed(certain_spans), 256).alias("base_sha256"),
        listed(F.col("personal_data")).alias("spans"),
    )


def _propose_spans(kinds: Sequence[PiiKind]) -> Column:
    spans_by_kind = [
        F.when(F.col("has")[kind.needs], candidates(F.col("text"), kind))
        for kind in kinds
    ]
    return F.flatten(F.array_compact(F.array(*spans_by_kind)))


def _with_candidates(documents: DataFrame, proposals: Column) -> DataFrame:
    rows = pack_rows(documents, text=sanitize_text()).withColumn(
        "has", prerequisite_flags(F.col("text"))
    )
    return rows.select("row", proposals.alias("candidates"))


def _with_spans(documents: DataFrame, model: SpanModel, threshold: float) -> DataFrame:
    kind_names = [kind.name for kind in model.kinds]
    certain_kinds = [kind.name for kind in model.kinds if kind.certain]
    weights = F.from_json(
        F.lit(json.dumps(model.weights)), "map<string, array<double>>"
    )

    def score_span(span: Column) -> Column:
        terms = F.zip_with(
            weights[span.kind],
            F.concat(F.lit([1]), span.votes, span.shapes),
            lambda w, x: w * x,
        )
        probability = 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))
        )
        return span.dropFields("votes", "shapes").withField("probability", probability)

    def drop_nested_spans(spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: span.kind.isin(certain_kinds)
                | (span.end > max_ends[i]),
            )

        return bind_once(running_max_ends(spans), filter_by_end)

    def kind_rank(span: Column) -> Column:
        return F.array_position(F.lit(kind_names), span.kind).cast("int")

    spans = F.transform("candidates", score_span)
    accepted = F.filter(
        spans,
        lambda span: span.kind.isin(certain_kinds) | (span.probability >= threshold),
    )
    pii_spans = F.array_sort(
        bind_once(sort_by_start(accepted), drop_nested_spans),
        lambda left, right: kind_rank(left) - kind_rank(right),
    )
    return _with_candidates(documents, model.proposals).select(
        "row", pii_spans.alias("personal_data")
    )
