"""Quality filtering by compression ratio: prose falls within a length-dependent band, and junk falls outside it."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.llm.corpus import read_documents
from cratehouse.llm.frames import FieldArrays, map_text_batches, pack_rows, unpack_rows
from cratehouse.llm.words import split_words, window_hashes

# Text length in bytes, and the minimum and maximum compression ratio accepted as prose. Short texts give
# the compressor little context, so their bounds are higher.
PROSE_COMPRESSION_BANDS = (
    (64, 0.45, 1.60),
    (128, 0.42, 1.15),
    (256, 0.38, 1.02),
    (512, 0.33, 0.88),
    (1_024, 0.28, 0.76),
    (4_096, 0.22, 0.66),
    (16_384, 0.18, 0.58),
    (65_536, 0.15, 0.56),
)

REPEAT_WINDOW = 8

_SYMBOLS = b"#*$%&|<>"
_SPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "ratio double, min_ratio double, max_ratio double, repetitive_chunks double, incompressible_chunks double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    ``bands`` are interpolated on log length and clamped to the first and last entries outside their range.
    ``max_odd_chunks`` is the fraction of a text's chunks allowed outside the band for ``chunk_bytes``.
    """

    bands: tuple[tuple[int, float, float], ...] = PROSE_COMPRESSION_BANDS
    level: int = 3
    chunk_bytes: int = 2_048
    max_odd_chunks: float = 0.3
    min_words: int = 20
    max_repeat_percent: int = 30

    def band(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratio for texts of the given lengths."""
        sizes, lower, upper = np.array(self.bands).T
        return np.interp(np.log(lengths), np.log(sizes), lower), np.interp(
            np.log(lengths), np.log(sizes), upper
        )


def judge_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, a rejection ``reason`` (null if the text passes) and a ``kept`` flag.

    ``ratio`` is Zstandard size over raw size, and must be between ``min_ratio`` and ``max_ratio``. Junk inside
    a long text barely affects it, so ``repetitive_chunks`` and ``incompressible_chunks`` give the fractions of
    fixed-size chunks below and above their band. ``n_repeat_words`` counts words covered by 8-grams that occur
    more than once in the text, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.

    A value exactly at a threshold passes. Null or empty text has zero counts and is rejected as too short. Rows are
    evaluated independently without a shuffle, so duplicates get the same result and empty input returns no rows.
    """

    def compute_metrics(texts: pa.Array) -> FieldArrays:
        contents = texts.cast(pa.large_binary()).to_pylist()
        return _compute_text_counts(texts, contents) | _compute_compression_metrics(
            contents, rules
        )

    metrics = pack_rows(
        documents, measures=map_text_batches(compute_metrics, _METRICS_SCHEMA)
    ).select("row", "measures.*")
    reason = (
        F.when(F.col("n_words") < rules.min_words, "too_short")
        .when(
            100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words"),
            "repeated_words",
        )
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(
            F.round(F.expr("repetitive_chunks + incompressible_chunks"), 12)
            > rules.max_odd_chunks,
            "odd_chunks",
        )
    )
    results = metrics.withColumns({"reason": reason, "kept": reason.isNull()})
    return unpack_rows(results, *results.columns[1:])


def run_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, compression ratios and quality filter result."""
    results = judge_quality(read_documents(spark, data_dir).select("doc_id", "text"))
    return results.selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "coalesce(reason IN ('too_short', 'repeated_words'), false) AS base_failed",
        *("kept", "reason", "ratio", "repetitive_chunks", "incompressible_chunks"),
    )


def _compute_text_counts(texts: pa.Array, contents: list[bytes]) -> dict:
    words = split_words(texts)
    lines_per_text = (
        [line for line in content.split(b"\n") if line.strip()] for content in contents
    )
    return {
        "n_words": words.per_text,
        "word_chars": [
            len(content.translate(None, _SPACE_AND_CONTINUATION_BYTES))
            for content in contents
        ],
        "n_symbols": [
            len(content) - len(content.translate(None, _SYMBOLS))
            for content in contents
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": [
            _count_repeated_words(ngram_hashes)
            for ngram_hashes in window_hashes(words, REPEAT_WINDOW)
        ],
    }


def _count_repeated_words(ngram_hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(ngram_hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(np.isin(ngram_hashes, duplicates))
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def _compute_compression_metrics(contents: list[bytes], rules: QualityRules) -> dict:
    compressor = zstandard.ZstdCompressor(level=rules.level, write_content_size=False)
    chunk_size = rules.chunk_bytes
    lower, upper = map(float, rules.band(chunk_size))

    def compression_ratio(content: bytes) -> float | None:
        return len(compressor.compress(content)) / len(content) if content else None

    def outlier_chunk_fractions(content: bytes) -> tuple[float, float]:
        if len(content) < chunk_size:
            return 0.0, 0.0
        # Align the last chunk to the end of the text, so all chunks are the same size and every byte is covered.
        starts = [
            *range(0, len(content) - chunk_size, chunk_size),
            len(content) - chunk_size,
        ]
        ratios = [
            compression_ratio(content[start : start + chunk_size]) for start in starts
        ]
        return sum(r < lower for r in ratios) / len(ratios), sum(
            r > upper for r in ratios
        ) / len(ratios)

    fractions_below, fractions_above = zip(*map(outlier_chunk_fractions, contents))
    min_ratio, max_ratio = rules.band(
        np.array([max(len(content), 1) for content in contents])
    )
    return {
        "ratio": [compression_ratio(content) for content in contents],
        "min_ratio": min_ratio,
        "max_ratio": max_ratio,
        "repetitive_chunks": fractions_below,
        "incompressible_chunks": fractions_above,
    }
