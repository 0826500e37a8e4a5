"""Tests for PII detection against reference regexes, and for the label model against known reliabilities.

All names, addresses and numbers are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from cratehouse.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    run_personal_data_spans,
    train_span_model,
)
from cratehouse.llm.weak_supervision import (
    PRIOR_SHARE,
    estimate_reliabilities,
    fit_logistic,
)
from cratehouse.sources.inputs import table_path
from tests.llm.support import LONG_TEXT, collect_column, documents
from tests.support import assert_rows_equal, get_physical_plan

REDACTIONS = {
    "Dear Anna Quillfeather, welcome.": "Dear [NAME], welcome.",
    "Yesterday John Smith met Dr. Okonkwo there.": "Yesterday [NAME] met Dr. [NAME] there.",
    "Call (212) 555-0142 or 212-555-0143.": "Call [LOCAL_PHONE] or [LOCAL_PHONE].",
    "Ring +1 (212) 555-0142 now": "Ring [PHONE] now",
    "SSN: 219-09-9999": "SSN: [NATIONAL_ID]",
    "pay to DE89 3704 0044 0532 0130 00 today": "pay to [IBAN] today",
    "was born on 1980-02-29 and lives at 12 Invented Street": "was born on [BIRTH_DATE] and lives at [ADDRESS]",
    "write to nobody [at] mail [dot] com": "write to [SPELLED_EMAIL]",
    "\ufeff🍋 a@b.example\ufeff10.0.0.1@c.example 🍋": "\ufeff🍋 [EMAIL]\ufeff[EMAIL] 🍋",
}
NON_PII_TEXTS = [
    "Released under the General Public License in New York on 2020-01-31.",
    "Order 212-555-0142 has 123456789 parts, and serial 000-00-0000.",
    "The Quarterly Report names DE00 3704 0044 0532 0130 01.",
    None,
]


def _digits(value):
    return [int(character) for character in value if character.isdigit()]


def _is_valid_card_number(value):
    digits = _digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]])
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
}


def test_rule_based_spans_match_reference_regexes_without_python_udfs(spark, tmp_path):
    rng = random.Random(0)
    parts = ["a", "_", "@", "@b.c", ".", "-", " ", "+", "+1 (", ")", "🍋", "٣"]
    parts += ["0", "1.", "0255.", "256", "4111", "1111"]
    texts = [
        "".join(rng.choices(parts[rng.choice([0, 4, 12]) :], k=rng.randint(0, 30)))
        for _ in range(1_500)
    ]
    texts += [f"{LONG_TEXT} 4111 1111 1111 1111", "a@b.c_d@e.f", "+44 20 7946 0000"]
    documents(spark, texts).write.parquet(table_path(str(tmp_path), "documents"))

    def summarize_spans(text):
        matches = [
            (kind, match)
            for kind, (pattern, _) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
        ]
        joined = ",".join(
            f"{kind}:{match.start()}:{match.end()}"
            for kind, match in matches
            if REFERENCE_RULES[kind][1](match[0])
        )
        return (
            *map(joined.count, REFERENCE_RULES),
            hashlib.sha256(joined.encode()).hexdigest(),
        )

    result_df = run_personal_data_spans(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    assert_rows_equal(
        result_df.drop("spans"),
        [(doc_id, *summarize_spans(text)) for doc_id, text in enumerate(texts)],
    )


def test_weak_supervision_redacts_ambiguous_pii_without_false_positives(spark):
    df = documents(spark, [*REDACTIONS, *NON_PII_TEXTS])
    assert collect_column(redact_personal_data(df, train_span_model(df)), "text") == [
        *REDACTIONS.values(),
        *NON_PII_TEXTS,
    ]


def test_long_repetitive_texts_and_many_spans_do_not_overflow_or_hang(spark):
    texts = [
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "x@" + "a." * 100_000 + "a",
        "é a@b.example" * 20_000,
    ]
    model = train_span_model(documents(spark, []))
    spans = collect_column(
        find_personal_data(documents(spark, texts), model), "personal_data"
    )
    assert list(map(len, spans)) == [0, 0, 1, 20_000]
    assert collect_column(
        redact_personal_data(documents(spark, texts[-1:]), model), "text"
    ) == ["é [EMAIL]" * 20_000]


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.75, 0.65])
    labels = np.where(rng.random((50_000, 1)) < PRIOR_SHARE, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < reliabilities, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.015
    )


def test_classifier_fits_soft_labels_and_keeps_initial_weight_for_unseen_feature():
    features = np.array([[1, 0, 0], [1, 1, 0]])
    initial_weights = np.array([0.0, 0.0, 3.0])
    weights = fit_logistic(
        features, np.array([0.2, 0.9]), np.array([10**6, 10**6]), initial_weights
    )
    assert (
        1 / (1 + np.exp(-features @ weights)) == pytest.approx([0.2, 0.9], abs=1e-3)
        and weights[2] == 3
    )
