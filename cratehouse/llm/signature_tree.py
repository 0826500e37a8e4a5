"""Per-task step of the Jaccard join: find all similar pairs between two bounded lists of sets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cratehouse.llm.words import run_indices, run_starts, run_sums

_BITS_PER_TOKEN = 4
_WORDS_PER_BATCH = 1 << 19


class TokenSets:
    """Sets with tokens renumbered by descending frequency. Tokens unique to one set are counted but not stored."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(tokens) for tokens in sets])
        _, token_ids, frequencies = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        ranks = np.empty(len(frequencies), np.int32)
        ranks[np.argsort(-frequencies)] = np.arange(len(frequencies))
        is_shared = frequencies[token_ids] > 1
        self.n_shared = int((frequencies > 1).sum())
        self.tokens = ranks[token_ids[is_shared]]
        self.lengths = run_sums(is_shared.astype(np.int64), self.sizes)
        self.starts = run_starts(self.lengths)
        self.n_usual = int((frequencies > max(len(sets) // 2, 1)).sum())
        self.usual = run_sums(
            (self.tokens < self.n_usual).astype(np.int64), self.lengths
        )

    def are_similar(
        self, left: np.ndarray, right: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return whether each pair of distinct sets has a Jaccard similarity of at least ``percent``.

        Tokens that occur in most sets give a cheap lower bound on the overlap, so most near-duplicates
        are accepted without computing the exact intersection.
        """
        scaled_min_overlap = percent * (self.sizes[left] + self.sizes[right])
        is_similar = (100 + percent) * (
            self.usual[left] + self.usual[right] - self.n_usual
        ) >= scaled_min_overlap
        to_verify = np.flatnonzero(~is_similar)
        is_similar[to_verify] = (100 + percent) * self.overlaps(
            left[to_verify], right[to_verify]
        ) >= scaled_min_overlap[to_verify]
        return is_similar

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact intersection size for each pair of distinct sets."""
        overlap_counts = np.zeros(len(left), np.int64)
        if not len(left) or not self.n_shared:
            return overlap_counts
        token_mask = np.zeros(self.n_shared, np.int32)
        order = np.argsort(left)
        for pair_indices in np.split(order, np.flatnonzero(np.diff(left[order])) + 1):
            left_id = left[pair_indices[0]]
            right_ids = right[pair_indices]
            left_tokens = self.tokens[
                self.starts[left_id] : self.starts[left_id] + self.lengths[left_id]
            ]
            token_mask[left_tokens] = 1
            matches = token_mask[
                self.tokens[
                    run_indices(self.starts[right_ids], self.lengths[right_ids])
                ]
            ]
            overlap_counts[pair_indices] = run_sums(matches, self.lengths[right_ids])
            token_mask[left_tokens] = 0
        return overlap_counts


class Nodes(NamedTuple):
    """One level of a tree. ``hidden`` is the most tokens that any set under a node loses to bit collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "Nodes":
        """Return the parent level, where node ``i`` merges child nodes ``2i`` and ``2i + 1``."""
        left_children = np.arange(0, len(self.hidden), 2)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return Nodes(
            *[
                reducer.reduceat(values, left_children)
                for reducer, values in zip(reducers, self)
            ]
        )


def candidate_pairs(
    sets: TokenSets, left: np.ndarray, right: np.ndarray | None, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``(left, right)`` set pairs whose similarity may reach ``percent``.

    If ``right`` is None, self-join ``left`` and yield each pair once. Both trees are traversed together, and a
    node pair is pruned as soon as the upper bound on its overlap, from the bitmaps and set sizes, is too low.
    """
    leaves = _build_leaves(sets)
    sides = [
        side[np.argsort(sets.sizes[side])]
        for side in ([left] if right is None else [left, right])
    ]
    height = (max(map(len, sides)) - 1).bit_length()
    trees = [
        _build_tree(Nodes(*[values[side] for values in leaves]), height)
        for side in sides
    ]
    batch_size = max(_WORDS_PER_BATCH // leaves.bitmaps.shape[1], 1)

    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left_ids, right_ids = stack.pop()
        is_candidate = _may_reach_threshold(
            trees[0][level], left_ids, trees[-1][level], right_ids, percent
        )
        if right is None and level == 0:
            is_candidate &= left_ids != right_ids
        left_ids, right_ids = left_ids[is_candidate], right_ids[is_candidate]
        if level == 0:
            yield sides[0][left_ids], sides[-1][right_ids]
            continue
        left_ids, right_ids = (2 * left_ids[:, None] + [0, 0, 1, 1]).ravel(), (
            2 * right_ids[:, None] + [0, 1, 0, 1]
        ).ravel()
        is_valid = (left_ids < len(trees[0][level - 1].hidden)) & (
            right_ids < len(trees[-1][level - 1].hidden)
        )
        if right is None:
            is_valid &= left_ids <= right_ids
        left_ids, right_ids = left_ids[is_valid], right_ids[is_valid]
        stack += [
            (level - 1, left_ids[i : i + batch_size], right_ids[i : i + batch_size])
            for i in range(0, len(left_ids), batch_size)
        ]


def _build_leaves(sets: TokenSets) -> Nodes:
    n_words = min(sets.n_shared, int(_BITS_PER_TOKEN * sets.sizes.mean())) // 64 + 1
    bits = np.zeros((len(sets.sizes), 64 * n_words), bool)
    bits[
        np.repeat(np.arange(len(bits)), sets.lengths), sets.tokens % (64 * n_words)
    ] = True
    bitmaps = np.packbits(bits, axis=1).view(np.uint64)
    return Nodes(bitmaps, sets.sizes, sets.sizes, sets.lengths - _bit_counts(bitmaps))


def _build_tree(leaves: Nodes, height: int) -> list[Nodes]:
    levels = [leaves]
    for _ in range(height):
        levels.append(levels[-1].parents())
    return levels


def _may_reach_threshold(
    left: Nodes, left_ids: np.ndarray, right: Nodes, right_ids: np.ndarray, percent: int
) -> np.ndarray:
    common_bits = _bit_counts(left.bitmaps[left_ids] & right.bitmaps[right_ids])
    max_overlap = common_bits + np.minimum(
        left.hidden[left_ids], right.hidden[right_ids]
    )
    max_overlap = np.minimum(
        max_overlap, np.minimum(left.largest[left_ids], right.largest[right_ids])
    )
    union_size = (
        np.maximum(left.smallest[left_ids], max_overlap)
        + np.maximum(right.smallest[right_ids], max_overlap)
        - max_overlap
    )
    return 100 * max_overlap >= percent * union_size


def _bit_counts(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
