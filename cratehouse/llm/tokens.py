"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import re
from collections.abc import Callable, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_REMEMBERED_BYTES = 64 * 1024 * 1024
_WORDS_PER_CALL = 500

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Latin, Greek or Cyrillic letters, with an optional leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-žΑ-ΡΣ-ώЀ-џ]+$"

# A byte-level vocabulary maps printable bytes to Latin-1 and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_UNICODE = {byte: chr(0x100 + i) for i, byte in enumerate(_NON_PRINTABLE_BYTES)}

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class Encoder:
    """Produces the same ids as the tokenizer, without added special tokens, truncation or padding.

    Byte-level tokenizers never merge across word boundaries, so each distinct word is encoded once and cached.
    Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.by_word = (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                re.fullmatch(r"<[\w|/]+>", token.content, re.ASCII)
                for token in added_tokens
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        self.opens_word = np.arange(256) > 0x20
        self.opens_word[
            [
                *_MULTIBYTE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ]
        ] = False
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text. Texts must not be null."""
        if not self.by_word:
            encodings = (
                self.tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        words, word_offsets = self._cut(texts.cast(pa.large_string()))
        dict_encoded = words.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.LargeListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _cut(
        self, texts: pa.LargeStringArray
    ) -> tuple[pa.LargeStringArray, np.ndarray]:
        """Split texts into words without dropping any bytes. Return the words and each text's offset into them.

        Splits fall before a space that starts a word, a newline that ends one, and a comma or period after a letter.
        """
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & self.opens_word[data[1:]]
        is_boundary[1:-1] |= (
            (data[1:] == 0x0A) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        )
        is_boundary[1:-1] |= ((data[1:] == ord(",")) | (data[1:] == ord("."))) & (
            data[:-1] - np.uint8(ord("a")) < 26
        )
        is_boundary[text_offsets - text_offsets[0]] = True
        boundaries = np.flatnonzero(is_boundary) + text_offsets[0]
        return pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
        ), boundaries.searchsorted(text_offsets)

    def _recall(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        if self.known_words.nbytes + self.known_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(words, self.known_words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for word_indices, encode_words in (
            (misses[is_plain], self._plain_ids),
            (misses[~is_plain], self._any_ids),
        ):
            cache_indices[word_indices] = len(self.known_words) + np.arange(
                len(word_indices)
            )
            self._learn(words.take(word_indices), encode_words)
        return self.known_ids.take(cache_indices)

    def _learn(
        self,
        words: pa.LargeStringArray,
        encode_words: Callable[[Sequence[str]], list[int]],
    ) -> None:
        id_batches = map(
            encode_words, batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.uint32)
        byte_ends = np.cumsum(pc.binary_length(words).to_numpy())
        token_ends = np.cumsum(self.token_bytes[ids]).searchsorted(byte_ends, "right")
        self.known_words = pa.concat_arrays([self.known_words, words])
        self.known_ids = pa.concat_arrays(
            [
                self.known_ids,
                pa.LargeListArray.from_arrays(np.append(0, token_ends), ids),
            ]
        )

    def _plain_ids(self, words: Sequence[str]) -> list[int]:
        """Encode plain words directly with the model. They need no pre-tokenization, which is most of the cost."""
        byte_level_words = (
            "\0".join(words)
            .encode()
            .decode("latin-1")
            .translate(_BYTE_TO_UNICODE)
            .split(_BYTE_TO_UNICODE[0])
        )
        return [
            token.id
            for tokens in map(self.tokenizer.model.tokenize, byte_level_words)
            for token in tokens
        ]

    def _any_ids(self, words: Sequence[str]) -> list[int]:
        return self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        ).ids

    def _forget(self) -> None:
        self.known_words, self.known_ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )
