"""Test quality metrics against a brute-force reference, and verdicts on real prose and synthetic low-quality text."""

import base64
import random
import re
import textwrap
from collections import Counter
from pydoc_data.topics import topics

from cratehouse.llm.corpus import read_table
from cratehouse.llm.quality import QualityRules, judge_quality, run_quality_verdicts
from tests.llm.support import LONG_TEXT, collect_column, documents, generate_text
from tests.support import assert_rows_equal, get_physical_plan


def _reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def _random_base64_text(num_bytes):
    return " ".join(
        textwrap.wrap(
            base64.b64encode(random.Random(num_bytes).randbytes(num_bytes)).decode(), 30
        )
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "\n",
        "\r\n",
        "\v",
        "é#",
        "🍋<",
        "\u00a0",
        "\x1c",
        "\u2028",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 12)], k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    texts += ["a " * 8, "a " * 9, LONG_TEXT]
    verdicts_df = judge_quality(documents(spark, texts))
    counts_df = verdicts_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows_equal(
        counts_df,
        [(doc_id, *_reference_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_low_quality_text_is_rejected_with_expected_reason(spark):
    repetitive_text = " ".join(
        word for word in generate_text(300, seed=1).split() for _ in range(7)
    )
    cases = {
        generate_text(19, seed=1): "too_short",
        generate_text(20, seed=1): None,
        f"{generate_text(40, seed=2)} " * 2: "repeated_words",
        repetitive_text: "repetitive",
        _random_base64_text(3_000): "incompressible",
        f"{generate_text(1_500, seed=3)} {repetitive_text}": "odd_chunks",
        f"{generate_text(1_300, seed=3)} {_random_base64_text(4_500)}": "odd_chunks",
        f"{LONG_TEXT} {_random_base64_text(3_000)}": None,
    }
    assert collect_column(judge_quality(documents(spark, cases)), "reason") == list(
        cases.values()
    )


def test_real_prose_passes_at_every_length(spark):
    text = " ".join(topics["execmodel"].split())
    assert all(
        collect_column(
            judge_quality(
                documents(spark, [text[: 2**power] for power in range(8, 15)])
            ),
            "kept",
        )
    )


def test_repeat_threshold_is_inclusive(spark):
    repeated_phrase = " ".join(f"r{i}" for i in range(15))
    texts = [
        f"{repeated_phrase} {generate_text(n_words, seed=5)} {repeated_phrase}"
        for n_words in (70, 69)
    ]
    assert collect_column(
        judge_quality(documents(spark, texts), QualityRules(max_repeat_percent=30)),
        "kept",
    ) == [True, False]


def test_high_quality_sample_documents_are_within_thresholds(spark, medium_dir):
    verdicts_df = run_quality_verdicts(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(verdicts_df)
    labelled_df = verdicts_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    assert (
        labelled_df.where("quality = 1 AND NOT base_failed AND NOT kept").count() == 0
    )
    assert (
        verdicts_df.where(
            "base_failed <> (n_words < 20 OR 100 * n_repeat_words > 30 * n_words)"
        ).count()
        == 0
    )
