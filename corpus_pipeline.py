"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Every stage takes a SparkSession, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns, and all of them accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.llm.corpus import read_documents
from cratehouse.llm.frames import pack_rows, unpack_rows
from cratehouse.llm.jaccard import group_similar
from cratehouse.llm.mixing import sample_mixture, with_tokens_and_topics
from cratehouse.llm.packing import pack_documents
from cratehouse.llm.personal_data import redact_personal_data, train_span_model
from cratehouse.llm.quality import judge_quality
from cratehouse.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules. Null and empty texts are dropped; duplicate rows get the same result."""
    return unpack_rows(
        judge_quality(_select_with_packed_row(docs, "text")).where("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster linked by 80% Jaccard similarity of five-word shingles.

    Identical rows are deduplicated too. Texts with no words never count as duplicates and are all kept.
    """
    return unpack_rows(
        group_similar(_select_with_packed_row(docs, "doc_id", "text")).where("is_first")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and count ``n_chars`` anew. Every row stays, and a null text stays null."""
    return redact_personal_data(docs, train_span_model(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balancing sources, languages and topics. Null is its own group in each."""
    annotated_docs = with_tokens_and_topics(
        _select_with_packed_row(docs, "doc_id", "text", "source", "lang")
    )
    return unpack_rows(sample_mixture(annotated_docs).where("selected"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every document into chunks of token ids, each with a checksum and a position in a packed sequence."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_with_packed_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a packed copy of the full row, so operator output cannot overwrite input columns."""
    return pack_rows(docs, **{name: F.col(name) for name in columns})
