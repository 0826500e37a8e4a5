"""Boolean trigram queries derived from regular expressions, and an inverted index to evaluate them.

Based on Russ Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three UTF-8 bytes
with ASCII letters lowercased, so one index serves both case-sensitive and case-insensitive rules.
"""

import re
from collections.abc import Iterable
from functools import reduce
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

import numpy as np

from cratehouse.llm.words import distinct

# Subexpressions that can match more strings than this are not enumerated.
_MAX_EXACT_STRINGS = 64
_MAX_UNROLLED = 3


class Query(NamedTuple):
    """A boolean query over trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    terms: frozenset["bytes | Query"]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams in the query and its subqueries."""
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, frozenset())


def required_trigrams(pattern: re.Pattern[str]) -> Query:
    """Build a query satisfied by every text that matches the pattern, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(
        _analyze_sequence(_parser.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


class TrigramIndex:
    """An inverted index from each given trigram to its posting list, the sorted indices of the texts containing it."""

    def __init__(self, texts: list[bytes], trigrams: Iterable[bytes]) -> None:
        self.size = len(texts)
        data = np.frombuffer(b"".join(texts).lower(), np.uint8).astype(np.int32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[[int.from_bytes(trigram) for trigram in trigrams]] = True
        positions = np.flatnonzero(is_indexed[codes])
        text_ends = np.cumsum([len(text) for text in texts])
        text_indices = text_ends.searchsorted(positions, "right")
        in_bounds = positions + 3 <= text_ends[text_indices]
        self._entries = distinct(
            codes[positions[in_bounds]].astype(np.int64) << 32 | text_indices[in_bounds]
        )

    def search(self, query: Query | bytes) -> np.ndarray:
        """Return the sorted indices of the texts that satisfy the query."""
        if isinstance(query, bytes):
            code = int.from_bytes(query) << 32
            start, end = self._entries.searchsorted([code, code + (1 << 32)])
            return self._entries[start:end] - code
        postings = sorted(map(self.search, query.terms), key=len)
        return reduce(
            np.intersect1d if query.needs_all else np.union1d,
            postings or [np.arange(self.size)],
        )


def _combine_queries(needs_all: bool, terms: Iterable[bytes | Query]) -> Query:
    terms = frozenset(terms)
    return (
        MATCH_ALL
        if not needs_all and MATCH_ALL in terms
        else Query(needs_all, terms - {MATCH_ALL})
    )


def _as_query(known: set[bytes] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _combine_queries(
        False,
        (
            _combine_queries(
                True, (literal[i : i + 3] for i in range(len(literal) - 2))
            )
            for literal in known
        ),
    )


def _analyze_sequence(nodes: Iterable[tuple], flags: int) -> set[bytes] | Query:
    """Return the strings that a sequence of regex nodes can match, or a query if there are too many to enumerate."""
    exact_strings, conjuncts = {b""}, []
    for opcode, argument in nodes:
        node_result = _analyze_regex_node(opcode, argument, flags)
        if isinstance(node_result, Query):
            conjuncts += [exact_strings, node_result]
            exact_strings = {b""}
        elif len(exact_strings) * len(node_result) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = node_result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_result
            }
    return (
        _combine_queries(True, map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_regex_node(
    opcode: int, argument: object, flags: int
) -> set[bytes] | Query:
    match opcode:
        case syntax.LITERAL:
            return _analyze_character_class([(opcode, argument)], flags)
        case syntax.IN:
            return _analyze_character_class(argument, flags)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {b""}
        case syntax.SUBPATTERN:
            _, added_flags, removed_flags, nodes = argument
            return _analyze_sequence(nodes, (flags | added_flags) & ~removed_flags)
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyze_sequence(nodes, flags) for nodes in argument[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, nodes = argument
            if max_repeats <= _MAX_UNROLLED:
                return _merge_alternatives(
                    [
                        _analyze_sequence(list(nodes) * repeats, flags)
                        for repeats in range(min_repeats, max_repeats + 1)
                    ]
                )
            return _as_query(
                _analyze_sequence(list(nodes) * min(min_repeats, _MAX_UNROLLED), flags)
            )
    return MATCH_ALL


def _merge_alternatives(branches: list[set[bytes] | Query]) -> set[bytes] | Query:
    if (
        all(isinstance(branch, set) for branch in branches)
        and sum(map(len, branches)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _combine_queries(False, map(_as_query, branches))


def _analyze_character_class(members: list[tuple], flags: int) -> set[bytes] | Query:
    # Unicode case-insensitive matching also covers characters, such as the Kelvin sign, that the index does not fold.
    if flags & re.IGNORECASE and flags & re.UNICODE:
        return MATCH_ALL
    code_points = []
    for opcode, argument in members:
        if opcode is syntax.LITERAL:
            code_points.append(argument)
        elif opcode is syntax.RANGE and argument[1] - argument[0] < _MAX_EXACT_STRINGS:
            code_points += range(argument[0], argument[1] + 1)
        else:
            return MATCH_ALL
    return _merge_alternatives(
        [
            {
                chr(code_point).encode(errors="surrogatepass").lower()
                for code_point in code_points
            }
        ]
    )
