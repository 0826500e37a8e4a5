"""Word-level language identification.

A word's script restricts its candidate languages, its character n-grams score the candidates, and the Viterbi
algorithm finds the best label sequence, with a penalty for each language switch.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.llm.corpus import held_out, read_documents
from cratehouse.llm.frames import (
    SLICE_BYTES,
    FieldArrays,
    map_text_batches,
    iter_text_slices,
    sanitize_text,
    with_struct_fields,
)
from cratehouse.llm.scripts import N_SCRIPTS, get_script_ids
from cratehouse.llm.words import (
    extend_hashes,
    run_indices,
    run_starts,
    run_sums,
    mix64,
    split_words,
)
from cratehouse.scratch import materialize

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 17
_UNSEEN_SHARE = 0.01

# Caps the model at 32 MB. If there are too many languages to fit, n-grams are hashed into fewer features.
_MAX_WEIGHTS = 1 << 23

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log probabilities of hashed n-grams (``weights``) and a mask of the scripts used (``writes``)."""

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray


class EncodedWords:
    """Lowercased words as a flat code point array. Words are zero-padded on both sides; non-letters also map to 0."""

    def __init__(self, vocabulary: pa.Array) -> None:
        lowercased = pc.utf8_lower(vocabulary)
        padded = "".join(
            [f" {word} " for word in lowercased.to_numpy(zero_copy_only=False)]
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        self.is_letter = np.strings.isalpha(code_points.view("<U1"))
        self.points = code_points * self.is_letter
        self.lengths = pc.utf8_length(lowercased).to_numpy() + 2
        self.owners = np.repeat(np.arange(len(vocabulary)), self.lengths)

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the word and feature indices of the n-grams that contain a letter."""
        char_hashes = mix64(self.points.astype(np.uint64) + np.uint64(1))
        hashes, has_letter = char_hashes, self.is_letter
        for offset in range(_MAX_NGRAM_LENGTH):
            if offset:
                hashes = extend_hashes(hashes[:-1], char_hashes[offset:])
                has_letter = has_letter[:-1] | self.is_letter[offset:]
            is_valid = has_letter & (self.owners[offset:] == self.owners[: len(hashes)])
            yield self.owners[offset:][is_valid], (
                hashes[is_valid] >> np.uint64(64 - _FEATURE_BITS)
            ).view(np.int64)

    def letters_by_script(self) -> np.ndarray:
        """Count each word's letters by script."""
        flat_indices = self.owners[self.is_letter] * N_SCRIPTS + get_script_ids(
            self.points[self.is_letter]
        )
        return np.bincount(
            flat_indices, minlength=len(self.lengths) * N_SCRIPTS
        ).reshape(-1, N_SCRIPTS)


def train_language_profiles(
    documents: DataFrame, min_script_share: float = 0.01
) -> LanguageProfiles:
    """Train language profiles from script and character n-gram counts, grouped by ``lang``.

    A language uses a script if it accounts for at least ``min_script_share`` of its letters. Counts are
    pre-aggregated in each task, so a dominant language does not cause skew. Rows with a null ``lang`` or no
    letters are ignored, duplicate rows are each counted, and empty input yields no languages.
    """
    labelled = documents.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    feature_counts = labelled.mapInArrow(
        _count_features, "lang string, feature bigint, n double"
    )
    feature_counts = materialize(
        feature_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")),
        "languages",
    )
    languages = sorted(
        row.lang for row in feature_counts.select("lang").distinct().collect()
    )

    n_features = 1 << min(
        max(_MAX_WEIGHTS // max(len(languages), 1), 1).bit_length() - 1, _FEATURE_BITS
    )
    bucket = (
        F.when(F.col("feature") < 0, F.col("feature"))
        .otherwise(F.col("feature") % n_features)
        .alias("feature")
    )
    table = feature_counts.groupBy("lang", bucket).agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), n_features + N_SCRIPTS))
    language_ids = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_ids, table["feature"].to_numpy()] = table["n"].to_numpy()

    ngram_shares, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.split(counts, [n_features], axis=1)
    )
    weights = np.log(
        (1 - _UNSEEN_SHARE) * ngram_shares + _UNSEEN_SHARE / n_features
    ).astype(np.float32)
    return LanguageProfiles(languages, weights, script_shares >= min_script_share)


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Add ``lang_spans`` covering the text, ``lang_pred`` (the language with the most letters) and its ``score``.

    A span's ``kind`` is its language. The score is the predicted language's share of the letters, with each span
    weighted by its label probability. ``switch_penalty`` is in natural log units. Only the text column is read.

    Ties go to the language that sorts first. Null texts and texts without letters get ``und``, score 0 and no spans,
    as do all texts if the profiles are empty. Duplicate rows get identical results; empty input returns no rows.
    """
    languages = profiles.languages
    # If no language uses a script, allow every language for it.
    allowed = (profiles.writes | ~profiles.writes.any(axis=0)).T
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(profiles.weights)

    def predict_batch(texts: pa.Array) -> FieldArrays:
        predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
        words = split_words(texts)
        if languages and len(words.ids):
            scores, letter_counts = _score_words(
                words.vocabulary, broadcast_weights.value, allowed
            )
            scores = scores[words.ids]
            letter_counts = letter_counts[words.ids]
            labels = viterbi_decode(scores, words.per_text, switch_penalty)
            starts = np.flatnonzero(
                (np.diff(labels, prepend=-1) != 0)
                | (np.diff(words.owners, prepend=-1) != 0)
            )
            lengths = np.diff(starts, append=len(labels))
            span_scores = run_sums(scores, lengths).astype(np.float64)
            odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
            confidences = odds[np.arange(len(starts)), labels[starts]] / odds.sum(
                axis=1
            )
            spans = list(
                zip(
                    starts.tolist(),
                    labels[starts].tolist(),
                    run_sums(letter_counts, lengths).tolist(),
                    confidences,
                )
            )
            for i, (start, end) in enumerate(
                pairwise(words.owners[starts].searchsorted(range(len(texts) + 1)))
            ):
                predictions[i] = _build_prediction(
                    texts[i].as_py(), spans[start:end], languages
                )
        return dict(zip(("lang_pred", "score", "lang_spans"), zip(*predictions)))

    slice_bytes = min(2 * SLICE_BYTES, 16 * SLICE_BYTES // max(len(languages), 1))
    return with_struct_fields(
        documents, map_text_batches(predict_batch, _RESULT_SCHEMA, size=slice_bytes)
    )


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi path for each sequence of rows in ``scores``, where each label switch costs ``penalty``.

    Sequences are decoded together, longest first, so each vectorized step processes one word per sequence.
    """
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    packed_indices = run_starts(batch_sizes)[run_indices(0, lengths)] + np.repeat(
        ranks, lengths
    )
    steps = list(zip(run_starts(batch_sizes).tolist(), batch_sizes.tolist()))

    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = np.empty_like(scores)
    path_scores[packed_indices] = scores
    previous = np.zeros((len(lengths), scores.shape[1]), scores.dtype)
    for start, count in steps:
        current = path_scores[start : start + count]
        current += np.maximum(previous[:count], -penalty)
        current -= current.max(axis=1, keepdims=True)
        previous = current

    labels = path_scores.argmax(axis=1)
    keep_label = path_scores >= -penalty
    rows = np.arange(len(scores))
    for (start, _), (next_start, count) in reversed(list(pairwise(steps))):
        next_labels = labels[next_start : next_start + count]
        np.copyto(
            labels[start : start + count],
            next_labels,
            where=keep_label[rows[start : start + count], next_labels],
        )
    return labels[packed_indices]


def run_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and span count, using profiles trained on 80% of the corpus."""
    documents = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out(folds=5)
    )
    predictions = identify_languages(
        documents.drop("lang"), train_language_profiles(documents.where("NOT held_out"))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("lang_spans").alias("n_spans"),
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-gram features and scripts per language. Scripts are encoded as negative feature ids."""
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = np.zeros(N_SCRIPTS + (1 << _FEATURE_BITS))
            for text_slice in iter_text_slices(texts, 2 * SLICE_BYTES):
                words = split_words(texts[text_slice])
                word_counts = np.bincount(words.ids)
                encoded_words = EncodedWords(words.vocabulary)
                counts[:N_SCRIPTS] += word_counts @ encoded_words.letters_by_script()
                for word_ids, features in encoded_words.ngrams():
                    counts[N_SCRIPTS:] += np.bincount(
                        features, word_counts[word_ids], 1 << _FEATURE_BITS
                    )
            nonzero_indices = np.flatnonzero(counts)
            columns = [
                pa.repeat(language, len(nonzero_indices)),
                nonzero_indices - N_SCRIPTS,
                counts[nonzero_indices],
            ]
            yield pa.record_batch(columns, names=["lang", "feature", "n"])


def _score_words(
    vocabulary: pa.Array, weights: np.ndarray, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log likelihood per language, relative to its maximum, and its letter count."""
    encoded_words = EncodedWords(vocabulary)
    scores = np.zeros((len(weights), len(vocabulary)))
    for word_ids, features in encoded_words.ngrams():
        features &= weights.shape[1] - 1
        for language_scores, language_weights in zip(scores, weights):
            language_scores += (
                np.bincount(word_ids, language_weights[features], len(vocabulary))
                / _MAX_NGRAM_LENGTH
            )
    script_counts = encoded_words.letters_by_script()
    letter_counts = script_counts.sum(axis=1)
    scores = np.where(
        allowed[script_counts.argmax(axis=1)] | (letter_counts == 0)[:, None],
        scores.T,
        -np.inf,
    )
    return (
        np.ascontiguousarray(scores - scores.max(axis=1, keepdims=True), np.float32),
        letter_counts,
    )


def _build_prediction(
    text: str, spans: list[tuple[int, int, int, float]], languages: list[str]
) -> tuple[str, float, list]:
    """Build one text's prediction from its spans, each a (first word index, label, letter count, confidence) tuple."""
    if not any(n_letters for _, _, n_letters, _ in spans):
        return UNDETERMINED, 0.0, []
    first_words, labels, letter_counts, confidences = zip(*spans)
    top_label = int(np.bincount(labels, letter_counts).argmax())
    score = sum(
        count * confidence
        for label, count, confidence in zip(labels, letter_counts, confidences)
        if label == top_label
    ) / sum(letter_counts)
    offsets = (
        [word.start() for word in _WORD_PATTERN.finditer(text)]
        if len(spans) > 1
        else []
    )
    bounds = [
        0,
        *(offsets[word_index - first_words[0]] for word_index in first_words[1:]),
        len(text),
    ]
    return (
        languages[top_label],
        score,
        [(languages[label], *pair) for label, pair in zip(labels, pairwise(bounds))],
    )
