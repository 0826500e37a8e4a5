"""The stages together, on a corpus with planted junk, copies and personal data."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from cratehouse.llm.packing import TOKENIZER_FILE
from cratehouse.sources.inputs import table_path
from tests.llm.support import documents, generate_text


def _write_corpus(spark, corpus_dir, texts):
    documents(spark, texts).write.parquet(table_path(str(corpus_dir), "documents"))
    return str(corpus_dir)


def test_pipeline_filters_deduplicates_and_redacts_before_packing(spark, tmp_path):
    # The email address is synthetic.
    clean_texts = [
        f"{generate_text(200, seed)} nobody@mail.example" for seed in range(80)
    ]
    duplicates = [*clean_texts[:20], *(f"{text} again" for text in clean_texts[20:40])]
    low_quality = ["buy now " * 200, "too short", None]
    pieces = corpus_pipeline.run(
        spark, _write_corpus(spark, tmp_path, clean_texts + duplicates + low_quality)
    ).collect()

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    texts = {
        piece.doc_id: tokenizer.decode(np.frombuffer(piece.ids, "<u4")[:-1].tolist())
        for piece in pieces
    }
    assert len(texts) == len(pieces) and 25 <= len(texts) <= 55
    assert texts == {
        doc_id: f"{generate_text(200, doc_id)} [EMAIL]"
        for doc_id in texts
        if doc_id < 80
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_corpus(spark, tmp_path, [])).collect() == []
    )
