"""Tests for secret detection and trigram index recall. All keys and passwords are fake."""

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cratehouse.llm.credentials import (
    CORE_RULES,
    FORMAT_RULES,
    find_secrets,
    run_secret_spans,
)
from cratehouse.llm.trigrams import MATCH_ALL, TrigramIndex, required_trigrams
from cratehouse.sources.inputs import table_path
from tests.llm.support import LONG_TEXT, collect_column, documents
from tests.support import assert_rows_equal

_atoms = st.sampled_from(
    [
        "a",
        "b",
        "ab",
        "Abc",
        "bca",
        "é",
        "[ab]",
        "[^a]",
        "[a-c]",
        ".",
        r"\b",
        "(?=a)",
        r"\w",
    ]
)
_repeats = st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4,}"])
_patterns = st.recursive(
    _atoms,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.tuples(inner, inner).map(lambda pair: f"({pair[0]}|{pair[1]})")
    | st.tuples(inner, _repeats).map(lambda pair: "(?:{}){}".format(*pair)),
    max_leaves=8,
)


def _candidates(pattern, texts):
    query = required_trigrams(pattern)
    return (
        TrigramIndex([text.encode() for text in texts], query.trigrams())
        .search(query)
        .tolist()
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(_patterns, st.sampled_from([re.ASCII, re.ASCII | re.IGNORECASE, re.IGNORECASE]))
def test_trigram_index_has_no_false_negatives(regex, flags):
    rng = random.Random(0)
    pattern = re.compile(regex, flags)
    texts = [
        "".join(rng.choices("a b c A é É ab Abc".split(), k=rng.randint(0, 6)))
        for _ in range(200)
    ]
    assert {i for i, text in enumerate(texts) if pattern.search(text)} <= set(
        _candidates(pattern, texts)
    )


def test_only_rule_without_required_trigrams_needs_full_scan():
    patterns = {
        rule.kind: re.compile(rule.pattern, re.ASCII)
        for rule in CORE_RULES + FORMAT_RULES
    }
    assert [
        kind
        for kind, pattern in patterns.items()
        if required_trigrams(pattern) == MATCH_ALL
    ] == ["hex"]
    assert _candidates(
        patterns["assign"], ["plain", "a tok", "en here", "my TOKEN = x", "api key"]
    ) == [3]


def _core_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_counts_and_digests_match_full_scan(spark, tmp_path):
    rng = random.Random(1)
    parts = ["Token", "api_key", "paſſwd", "secret", "=", ": ", '"', " ", "🍋"]
    parts += ["AKIA", "X" * 8, "0123456789ab", "0" * 11]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(400)] + [
        f"{LONG_TEXT} token=abcdef"
    ]
    documents(spark, texts).write.parquet(table_path(str(tmp_path), "documents"))

    def summarize_spans(text):
        joined = ",".join("{}:{}:{}".format(*span) for span in _core_spans(text))
        return (
            *(joined.count(rule.kind) for rule in CORE_RULES),
            hashlib.sha256(joined.encode()).hexdigest(),
            joined,
        )

    assert_rows_equal(
        run_secret_spans(spark, str(tmp_path)),
        [(doc_id, *summarize_spans(text)) for doc_id, text in enumerate(texts)],
    )


def test_detects_each_known_secret_format(spark):
    samples = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nXXXX\n-----END TEST PRIVATE KEY-----",
        "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "authorization": "Authorization: Bearer " + "x" * 20,
        "url_password": "://nobody:xxxx@",
        "github": "ghp_" + "x" * 36,
        "google": "AIza" + "x" * 35,
        "slack": "xoxb-" + "x" * 12,
        "stripe": "sk_live_" + "x" * 20,
    }
    spans = collect_column(
        find_secrets(
            documents(spark, [f"é {sample} end" for sample in samples.values()])
        ),
        "secrets",
    )
    assert spans == [[(kind, 2, 2 + len(sample))] for kind, sample in samples.items()]
