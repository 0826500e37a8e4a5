"""A log-frequency Bloom filter (Talbot and Osborne, 2007), which encodes approximate counts as set membership."""

from dataclasses import dataclass

import numpy as np

from cratehouse.llm.words import extend_hashes, mix64

_MIN_FILTER_WORDS = 1_024
_KEYS_PER_BATCH = 1 << 16

# Maps each 12-bit value to a 64-bit mask, using its two 6-bit halves as bit positions.
_TWO_BIT_MASKS = np.bitwise_or.outer(
    *[np.uint64(1) << np.arange(64, dtype=np.uint64)] * 2
).ravel()


@dataclass(frozen=True)
class LogFrequencyCode:
    """Encodes a count ``c`` as the events ``(key, level)`` for levels 1 through ``1 + floor(log(c, base))``.

    Each event sets four bits in each of two 64-bit words, so a probe takes two memory reads. Levels are never
    underestimated; with 12 bits per event, about 1 lookup in 200 is overestimated.
    """

    base: float = 2.0
    bits_per_event: int = 12

    def __post_init__(self) -> None:
        if self.base < 1.2 or self.bits_per_event < 4:
            raise ValueError(
                "the base must be 1.2 or more, and an event needs four bits or more"
            )

    def least_counts(self) -> np.ndarray:
        """Return the minimum count for each level, starting at level 1, for counts of up to 60 bits."""
        return np.unique(
            np.ceil(self.base ** np.arange(np.ceil(60 / np.log2(self.base)) + 1))
        )

    def build(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build the filter as an array of 64-bit words, sized for the given distinct keys and their counts."""
        levels = self.least_counts().searchsorted(counts, "right")
        bitset = np.zeros(
            max(levels.sum() * self.bits_per_event // 64, _MIN_FILTER_WORDS), np.uint64
        )
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            for start in range(0, len(keys), _KEYS_PER_BATCH):
                np.bitwise_or.at(
                    bitset,
                    *_hash_events(
                        keys[start : start + _KEYS_PER_BATCH], level, 1, len(bitset)
                    ),
                )
        return bitset

    def levels(self, bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return each key's level: the number of successful probes before the first miss, or 0 if absent."""
        levels = np.zeros(len(keys), np.int64)
        active_indices = np.arange(len(keys))
        level, level_limit = 1, len(self.least_counts())
        while len(active_indices) and level < level_limit:
            # Few keys reach the higher levels, so probe progressively more levels per iteration.
            num_levels = min(max(level - 1, 1), level_limit - level)
            word_indices, masks = _hash_events(
                keys[active_indices], level, num_levels, len(bitset)
            )
            hits = np.logical_and.accumulate(
                (bitset[word_indices] & masks == masks).reshape(2 * num_levels, -1)
            )[1::2]
            levels[active_indices] += hits.sum(axis=0)
            active_indices = active_indices[hits[-1]]
            level = level + num_levels
        return levels

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Estimate the count for each level as the geometric mean of its minimum and maximum counts."""
        min_counts = self.least_counts()
        return np.append(0, np.sqrt(min_counts[:-1] * (min_counts[1:] - 1)))[levels]


def _hash_events(
    keys: np.ndarray, first_level: int, num_levels: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices and bit masks for both hashes of each event, ordered by level, hash and then key."""
    seeds = np.arange(2 * first_level, 2 * (first_level + num_levels), dtype=np.uint64)
    hashes = mix64(extend_hashes(keys, seeds[:, None]).ravel())
    masks = (
        _TWO_BIT_MASKS[hashes.view(np.int64) & 0xFFF]
        | _TWO_BIT_MASKS[hashes.view(np.int64) >> 12 & 0xFFF]
    )
    return ((hashes >> np.uint64(32)) * np.uint64(num_words) >> np.uint64(32)).view(
        np.int64
    ), masks
