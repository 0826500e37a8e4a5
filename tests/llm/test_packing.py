"""Tests that sequence packing is lossless and that packing patterns match the length histogram."""

import os
import random
import zlib
from collections import Counter
from itertools import accumulate, groupby
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cratehouse.llm import tokens
from cratehouse.llm.corpus import read_documents
from cratehouse.llm.packing import (
    TOKENIZER_FILE,
    pack_documents,
    run_packed_pieces,
    shortest_pack_first,
)
from tests.llm.support import LONG_TEXT, documents, generate_text, table


def _read_tokenizer_definition(filename=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")


def _encode_texts(texts, filename=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_str(_read_tokenizer_definition(filename))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 50_000)
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "\x00",
        "\x7f",
    ]
    parts += "the 's ' re É да 語 🍋 12 . , ž ώ × — « < <|endoftext|>".split()
    texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(6_000)
    ] + [""] * 500
    encoder = tokens.Encoder(_read_tokenizer_definition(name))
    text_array = pa.array(texts)
    actual_ids = [
        ids
        for i in range(0, len(texts), 500)
        for ids in encoder.encode(text_array[i : i + 500]).to_pylist()
    ]
    assert actual_ids == _encode_texts(texts, name)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 5) | st.integers(1, 10**12)))
def test_each_piece_is_packed_once_and_pattern_count_is_bounded(histogram):
    patterns = shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * count for length, count in pattern.contents)
            <= 32
        )
        packed_counts.update(
            {length: count * pattern.packs for length, count in pattern.contents}
        )
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)
    assert sum(pattern.packs for pattern in patterns if pattern.used <= 16) <= 1


def test_piece_is_assigned_to_shortest_pack():
    patterns = shortest_pack_first({7: 1, 6: 1, 3: 1}, 10)
    assert sorted(pattern.contents for pattern in patterns) == [
        ((6, 1), (3, 1)),
        ((7, 1),),
    ]


def test_packing_round_trips_documents_and_fills_sequences_contiguously(
    spark, nothing_is_small
):
    texts = [
        None,
        "",
        "a" + " a" * 62,
        "a" + " a" * 63,
        LONG_TEXT,
        *(generate_text(seed % 40, seed) for seed in range(150)),
    ]
    pieces = sorted(pack_documents(documents(spark, texts), capacity=64).collect())
    for ids, (_, group) in zip(
        _encode_texts(texts), groupby(pieces, attrgetter("doc_id")), strict=True
    ):
        group = list(group)
        assert np.frombuffer(
            b"".join(piece.ids for piece in group), "<u4"
        ).tolist() == [*ids, 1]
        assert [piece.start for piece in group] == list(range(0, len(ids) + 1, 64))
        assert {piece.doc_tokens for piece in group} == {len(ids) + 1}

    by_sequence = groupby(
        sorted(pieces, key=attrgetter("sequence_id", "offset")),
        attrgetter("sequence_id"),
    )
    for expected_id, (sequence_id, group) in enumerate(by_sequence):
        offsets, lengths = zip(*[(piece.offset, piece.length) for piece in group])
        assert (
            sequence_id == expected_id
            and offsets == (0, *accumulate(lengths[:-1]))
            and sum(lengths) <= 64
        )
    assert (
        sorted(
            pack_documents(
                documents(spark, texts).repartition(2), capacity=64
            ).collect()
        )
        == pieces
    )


def test_duplicate_rows_are_all_packed_and_empty_input_yields_no_pieces(spark):
    pieces = pack_documents(table(spark, [(None, "word", None, None)] * 3)).collect()
    assert sorted((piece.sequence_id, piece.offset) for piece in pieces) == [
        (0, 0),
        (0, 2),
        (0, 4),
    ]
    assert pack_documents(table(spark, [])).collect() == []


def test_packed_sample_has_correct_checksums_and_minimal_padding(spark, medium_dir):
    texts = dict(read_documents(spark, medium_dir).select("doc_id", "text").collect())
    token_ids = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in zip(texts, _encode_texts(texts.values()))
    }
    pieces = run_packed_pieces(spark, medium_dir).collect()
    assert all(
        piece.ids_crc32
        == zlib.crc32(token_ids[piece.doc_id][piece.start : piece.start + piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) > 0.99 * 2_048 * len(
        {piece.sequence_id for piece in pieces}
    )
