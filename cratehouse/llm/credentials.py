"""Secret scanning for passwords, keys and tokens, using a trigram index to skip most regex evaluations."""

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.llm.corpus import read_documents
from cratehouse.llm.frames import FieldArrays, map_text_batches, with_struct_fields
from cratehouse.llm.spans import count_spans, listed
from cratehouse.llm.trigrams import TrigramIndex, required_trigrams


class SecretRule(NamedTuple):
    """A detection rule: ``pattern`` is matched in ASCII mode, and ``least`` is the minimum length of its ``group``."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


# Credential assignments, cloud access key ids and long hexadecimal keys.
CORE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\sA-Za-z0-9+/=\\]*(-----END [A-Z ]{11,31}-----)?",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("authorization", r"(?i)authorization: *(bearer|basic) +[\w.~+/=-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
    SecretRule("github", r"\b(gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
)


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = CORE_RULES + FORMAT_RULES
) -> DataFrame:
    """Add a ``secrets`` column of matched spans, sorted by start offset and then by the order of ``rules``.

    Each task indexes its own texts one shard at a time, so texts and postings are never shuffled. A rule runs
    only on the candidates from its trigram query, or on every text if it has no required trigram.

    Matches are leftmost and non-overlapping within a rule; a match that is too short is dropped, not retried.
    Null or empty texts have no spans, duplicate rows get identical spans, and empty input returns no rows.
    """
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    queries = [required_trigrams(pattern) for pattern in patterns]
    query_trigrams = set().union(*(query.trigrams() for query in queries))

    def scan_batch(texts: pa.Array) -> FieldArrays:
        encoded_texts = texts.cast(pa.large_binary()).to_pylist()
        index = TrigramIndex(encoded_texts, query_trigrams)
        spans_by_text = [[] for _ in encoded_texts]
        for rule, pattern, query in zip(rules, patterns, queries):
            for candidate in index.search(query).tolist():
                matches = pattern.finditer(encoded_texts[candidate].decode())
                valid_matches = (
                    match
                    for match in matches
                    if len(match[rule.group] or "") >= rule.least
                )
                spans_by_text[candidate] += [
                    (rule.kind, *match.span()) for match in valid_matches
                ]
        return {
            "secrets": [
                sorted(spans, key=lambda span: span[1]) for spans in spans_by_text
            ]
        }

    return with_struct_fields(
        documents,
        map_text_batches(
            scan_batch, "secrets array<struct<kind: string, start: int, end: int>>"
        ),
    )


def run_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for the core rules, and spans for all rules."""
    kinds = [rule.kind for rule in CORE_RULES]
    core_spans = F.filter("secrets", lambda span: span.kind.isin(kinds))
    return find_secrets(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *[count_spans(core_spans, kind) for kind in kinds],
        F.sha2(listed(core_spans), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
