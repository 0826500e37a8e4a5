"""Vectorised tokenisation and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words in order, each with its ``vocabulary`` index and the index of its source text."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the words of each text."""
        return run_sums(values.astype(np.float64)[self.ids], self.per_text)


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into dictionary-encoded words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    text_ids = pc.list_parent_indices(token_lists).to_numpy()[is_word]
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_ids,
        np.bincount(text_ids, minlength=len(texts)),
    )


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths."""
    return np.cumsum(lengths) - lengths


def run_indices(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(starts - run_starts(lengths), lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run of rows in ``values``, returning 0 for an empty run."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    sums[lengths > 0] = np.add.reduceat(values, run_starts(lengths)[lengths > 0])
    return sums


def extend_hashes(prefix_hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Extend each sequence's polynomial hash by one item."""
    return prefix_hashes * _ODD_MULTIPLIER + items


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that mixes all bits of each 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(words: Words, width: int) -> list[np.ndarray]:
    """Hash each text's n-grams of ``width`` words, in order. A shorter, non-empty text yields one hash."""
    starts = run_starts(words.per_text + width)
    padded = np.zeros(len(words.ids) + width * len(starts), np.uint64)
    padded[run_indices(starts, words.per_text)] = words.hashes()
    hashes = padded
    for shift in range(1, width):
        hashes = extend_hashes(hashes[:-1], padded[shift:])
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    return [
        hashes[start:end]
        for start, end in zip(starts.tolist(), (starts + counts).tolist())
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is faster than the hashing used by ``np.unique``."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
