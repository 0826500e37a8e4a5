"""Helpers for building small test corpora. All words, names and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession

from cratehouse.llm.crosschecks import statement
from cratehouse.sources.inputs import table_path

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ta ke ri mo su na hi ko wa yu".split(),
    "bb": "sch ung ber ein lich zt pf ach ver keit".split(),
    "cc": "eau oi que ment ier elle aux ou tre é".split(),
    "ru": "да не ко ст ов при ски ть же ло".split(),
}


def generate_text(n_words: int, seed: int, lang: str = "aa") -> str:
    """Generate text from synthetic words, where shorter words recur more often."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return table(
        spark, [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    )


def table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, lang, source)`` rows."""
    return spark.createDataFrame(
        [(*row, row[1] and len(row[1]) or 0) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(3)


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row.doc_id
        )
    ]


def expected(corpus_dir: str, query_name: str) -> list[tuple]:
    """Run a reference SQL query against the corpus in DuckDB and return its rows."""
    connection = duckdb.connect()
    for view in ("documents", "embeddings"):
        connection.read_parquet(table_path(corpus_dir, view)).create_view(view)
    return connection.sql(statement(query_name)).fetchall()


LONG_TEXT = generate_text(60_000, seed=1)

# Covers nulls in every column, empty and very long texts, a very long word, and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (0, None, "aa", "web"),
    (1, "", "aa", "web"),
    (2, " \t\r\n", None, None),
    (3, LONG_TEXT, "aa", "books"),
    (4, "x" * 300_000, "bb", None),
    *[(5, generate_text(80, seed=2), "aa", "web")] * 2,
    (5, generate_text(80, seed=3, lang="bb"), "bb", "web"),
    (None, generate_text(80, seed=4), None, "web"),
    (-(2**63), "🍋 \x00 \ufeff é", "cc", "web"),
    (None, None, None, None),
]
