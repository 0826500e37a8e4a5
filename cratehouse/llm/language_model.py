"""Text scoring with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

Each text is tokenized into ASCII-lowercased words followed by an end token. All training n-grams are counted
and stored, without pruning. The filter is hash-partitioned into shards, each built by one task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.llm.bloom import LogFrequencyCode
from cratehouse.llm.corpus import held_out, read_documents
from cratehouse.llm.frames import (
    SLICE_BYTES,
    FieldArrays,
    iter_text_slices,
    sanitize_text,
)
from cratehouse.llm.planes import (
    delta_decode,
    decode_byte_planes,
    delta_encode,
    encode_byte_planes,
)
from cratehouse.llm.shards import (
    ShardedLookup,
    look_up_by_broadcast,
    look_up_by_shuffle,
    iter_shard_slices,
)
from cratehouse.llm.words import (
    extend_hashes,
    run_indices,
    run_sums,
    mix64,
    split_words,
)
from cratehouse.scratch import materialize
from cratehouse.session import temporary_settings

BROADCAST_BYTES = 256 * 1024 * 1024
TEXT_BYTES_PER_SHARD = 12 * 1024 * 1024

# A worker with the model loaded has little memory left for Spark's default Arrow batches of 10,000 rows.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}

# An n-gram's key is its hash, with the lowest bit set for unigrams and cleared for higher orders.
_UNIGRAM_FLAG = np.uint64(1)
_END_TOKEN_HASH = np.uint64(0x2545F4914F6CDD1D)

# Hash bits kept for higher-order n-grams, beyond those that select the shard. With at most two million keys per
# shard, about 1 in 2,000 collides, a tenth of the filter's error rate. Unigrams keep all bits.
_BITS_WITHIN_SHARD = 32

_COUNTS_SCHEMA = pa.schema(
    {"shard": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}
)
_SHARDS_SCHEMA = "shard bigint, filter binary, words binary, word_counts binary, size bigint, n_tokens bigint, n_words bigint"
_LOOKUP_RESULT_DTYPE = np.dtype([("level", np.uint8), ("word_count", np.int64)])
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


class Ngrams(NamedTuple):
    """N-gram keys and end positions for each order, plus the token count of each text."""

    keys: list[np.ndarray]
    ends: list[np.ndarray]
    per_text: np.ndarray


@dataclass(frozen=True)
class NgramModel:
    """A sharded n-gram model, stored as a DataFrame of ``n_shards`` rows totalling ``size`` bytes.

    ``tokens`` is the training token count and ``words`` is the vocabulary size. Each shard stores its partition
    of the Bloom filter and exact unigram counts for the unigram baseline.
    """

    shards: DataFrame
    n_shards: int
    size: int
    tokens: int
    words: int
    order: int
    code: LogFrequencyCode


def train_ngram_model(
    documents: DataFrame,
    order: int = 2,
    code: LogFrequencyCode = LogFrequencyCode(),
    text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD,
) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens and store them in a Bloom filter sized to fit.

    Tasks pre-aggregate a few megabytes of text at a time before the shuffle, so frequent n-grams do not cause skew.
    A null or empty text yields only the end token, duplicate rows are each counted, and empty input gives a
    model with an empty vocabulary. The model does not depend on partitioning.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts = documents.select(sanitize_text().alias("text"))
    (text_bytes,) = texts.select(F.sum(F.octet_length("text"))).first()
    n_shards = max(
        ceil((text_bytes or 0) * max(order - 1, 1) / text_bytes_per_shard), 1
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"], 2 * SLICE_BYTES):
                ngrams = _extract_ngrams(batch["text"][text_slice], order, n_shards)
                keys, counts = np.unique(
                    np.concatenate(ngrams.keys), return_counts=True
                )
                slices = iter_shard_slices(keys, n_shards)
                rows = [
                    (
                        shard,
                        delta_encode(keys[key_slice]),
                        encode_byte_planes(counts[key_slice].astype(np.uint32)),
                    )
                    for shard, key_slice in slices
                ]
                yield pa.record_batch(list(zip(*rows)), schema=_COUNTS_SCHEMA)

    def build_shard(partial_counts: pa.Table) -> pa.Table:
        keys, counts = _sum_counts_by_key(
            np.concatenate(
                [delta_decode(encoded.as_py()) for encoded in partial_counts["keys"]]
            ),
            np.concatenate(
                [
                    decode_byte_planes(encoded.as_py(), np.uint32)
                    for encoded in partial_counts["counts"]
                ]
            ),
        )
        is_unigram = keys & _UNIGRAM_FLAG == _UNIGRAM_FLAG
        buffers = {
            "filter": code.build(keys, counts).tobytes(),
            "words": keys[is_unigram].tobytes(),
            "word_counts": counts[is_unigram]
            .astype(np.min_scalar_type(counts.max(initial=0)))
            .tobytes(),
        }
        stats = {
            "size": sum(map(len, buffers.values())),
            "n_tokens": counts[is_unigram].sum(),
            "n_words": is_unigram.sum(),
        }
        return pa.Table.from_pylist(
            [{"shard": partial_counts["shard"][0].as_py(), **buffers, **stats}]
        )

    empty_shards = documents.sparkSession.range(n_shards, numPartitions=1).selectExpr(
        "int(id)", "X''", "X''"
    )
    ngram_counts = texts.mapInArrow(
        count_ngrams, "shard int, keys binary, counts binary"
    ).union(empty_shards)
    by_shard = ngram_counts.repartitionById(n_shards, "shard").groupBy("shard")
    with temporary_settings(documents.sparkSession, SMALL_BATCH_CONF):
        shards = materialize(
            by_shard.applyInArrow(build_shard, _SHARDS_SCHEMA), "ngrams"
        )
    return NgramModel(
        shards,
        n_shards,
        *shards.groupBy().sum("size", "n_tokens", "n_words").first(),
        order,
        code,
    )


def score_texts(
    documents: DataFrame,
    model: NgramModel,
    prior_weight: float = 1_000.0,
    pseudocount: float = 0.1,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` and two base-10 log probabilities of each text, ``base_score`` and ``score``.

    ``base_score`` uses exact unigram counts with additive smoothing by ``pseudocount`` and one extra entry for
    unknown words. ``score`` reads all counts from the Bloom filter and interpolates each order with the one below:
    ``(count(history, word) + prior_weight * lower) / (count(history) + prior_weight)`` (MacKay and Peto, 1995).

    Models up to ``broadcast_bytes`` are broadcast. For larger ones, lookup keys are shuffled to the shards, with
    identical results. A null or empty text has one token, duplicate rows get identical scores, and empty input
    returns no rows. A model trained on no texts scores everything 0.
    """
    order = model.order
    code = model.code
    n_shards = model.n_shards
    unigram_mass = model.tokens + pseudocount * (model.words + 1)

    def extract_keys(
        texts: pa.Array,
    ) -> tuple[np.ndarray, tuple[Ngrams, list[np.ndarray]]]:
        ngrams = _extract_ngrams(texts, order, n_shards)
        keys, key_indices = np.unique(np.concatenate(ngrams.keys), return_inverse=True)
        return keys, (
            ngrams,
            np.split(
                key_indices,
                np.cumsum([len(order_keys) for order_keys in ngrams.keys[:-1]]),
            ),
        )

    def probe_shard(shard: dict, keys: np.ndarray) -> np.ndarray:
        results = np.zeros(len(keys), _LOOKUP_RESULT_DTYPE)
        results["level"] = code.levels(np.frombuffer(shard["filter"], np.uint64), keys)
        words = np.frombuffer(shard["words"], np.uint64)
        unigram_indices = np.flatnonzero(keys & _UNIGRAM_FLAG)
        if len(words):
            positions = np.minimum(
                words.searchsorted(keys[unigram_indices]), len(words) - 1
            )
            counts = np.frombuffer(
                shard["word_counts"], f"u{len(shard['word_counts']) // len(words)}"
            )[positions]
            results["word_count"][unigram_indices] = np.where(
                words[positions] == keys[unigram_indices], counts, 0
            )
        return results

    def compute_scores(
        state: tuple[Ngrams, list[np.ndarray]], results: np.ndarray
    ) -> FieldArrays:
        ngrams, key_indices = state
        exact_counts = results["word_count"][key_indices[0]]
        estimated_counts = code.counts(results["level"])
        lower_order_counts = estimated_counts[key_indices[0]]
        probability = (lower_order_counts + pseudocount) / unigram_mass
        for ends, indices in zip(ngrams.ends[1:], key_indices[1:]):
            history_counts = lower_order_counts[ends - 1]
            counts = np.zeros(len(lower_order_counts))
            # An n-gram cannot be more frequent than its prefix or suffix; capping removes most filter false positives.
            counts[ends] = np.minimum(
                estimated_counts[indices],
                np.minimum(history_counts, lower_order_counts[ends]),
            )
            probability[ends] = (counts[ends] + prior_weight * probability[ends]) / (
                history_counts + prior_weight
            )
            lower_order_counts = counts
        return {
            "n_tokens": ngrams.per_text,
            "n_known": run_sums((exact_counts > 0).astype(np.int64), ngrams.per_text),
            "base_score": run_sums(
                np.log10((exact_counts + pseudocount) / unigram_mass), ngrams.per_text
            ),
            "score": run_sums(np.log10(np.minimum(probability, 1)), ngrams.per_text),
        }

    look_up = (
        look_up_by_broadcast if model.size <= broadcast_bytes else look_up_by_shuffle
    )
    return look_up(
        documents,
        model.shards,
        ShardedLookup(
            n_shards,
            extract_keys,
            probe_shard,
            _LOOKUP_RESULT_DTYPE,
            compute_scores,
            _SCORES_SCHEMA,
        ),
    )


def run_text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 90% of the corpus."""
    documents = read_documents(spark, data_dir).select(
        "doc_id", "text", held_out(folds=10)
    )
    model = train_ngram_model(documents.where("NOT held_out"))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    scored = score_texts(documents, model)
    scores = scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
    with temporary_settings(spark, SMALL_BATCH_CONF):
        return materialize(scores, "scores")


def _extract_ngrams(texts: pa.Array, order: int, n_shards: int) -> Ngrams:
    """Extract hashed n-grams from texts. The end token doubles as a start token, with no further left padding."""
    words = split_words(pc.ascii_lower(texts))
    tokens = np.insert(
        words.hashes() | _UNIGRAM_FLAG, np.cumsum(words.per_text), _END_TOKEN_HASH
    )
    positions = run_indices(0, words.per_text + 1)
    ngrams = Ngrams([tokens], [np.arange(len(tokens))], words.per_text + 1)
    hashes = tokens
    key_mask = np.uint64(2**64 - 2 ** (64 - _BITS_WITHIN_SHARD - n_shards.bit_length()))
    for length in range(2, order + 1):
        hashes = mix64(extend_hashes(np.roll(hashes, 1), tokens))
        ngrams.ends.append(np.flatnonzero(positions >= length - 2))
        ngrams.keys.append(hashes[ngrams.ends[-1]] & key_mask)
    return ngrams


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique keys and their totals. Most counts are 1, so sort only the keys and add the excess after."""
    unique_keys, totals = np.unique(keys, return_counts=True)
    np.add.at(
        totals,
        unique_keys.searchsorted(keys[counts > 1]),
        counts[counts > 1].astype(np.int64) - 1,
    )
    return unique_keys, totals
