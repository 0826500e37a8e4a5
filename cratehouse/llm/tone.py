"""Dense tone features: insults, their proximity to second-person pronouns, all-caps words and obfuscated words."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cratehouse.llm.words import Words, distinct, run_starts, split_words

# Common English insults. Corpus-specific insults, in any language, are learned from the labels.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass fool fuck fucking garbage idiot idiotic idiots "
    "imbecile jerk loser losers moron morons pathetic scum shit stupid trash ugly useless vermin worthless"
).split()

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = (
    "you your yours yourself you're u ur tu toi vous votre dich dir dein deine euch tú usted ustedes vosotros"
).split()

# Map leetspeak digits and symbols to letters, and drop separators inserted between letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "*._-")
_OBFUSCATION_PATTERN = r"\pL[013457@$!*._-]+\pL|^[013457]\pL{3}"
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"

# Each word also contributes its prefixes of these lengths as stems, so weights generalize across inflections.
_STEM_LENGTHS = (4, 6)
_WEIGHT_TIERS = (0.5, 0.75, 0.9)


class Lexicon(NamedTuple):
    """Terms and their weights from 0 to 1, with one row per term and one column per lexicon variant."""

    terms: pa.Array
    weights: np.ndarray


def build_term_postings(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms and their deduplicated postings, as parallel arrays of term ids and text indices."""
    words = split_words(texts)
    terms = _extract_terms(_normalize_words(words.vocabulary)[0]).dictionary_encode()
    term_ids = (
        terms.indices.to_numpy().astype(np.int64).reshape(1 + len(_STEM_LENGTHS), -1)
    )
    postings = distinct((term_ids[:, words.ids] * len(texts) + words.owners).ravel())
    return terms.dictionary, *np.divmod(postings, len(texts))


def tone_features(
    texts: pa.Array, lexicon: Lexicon, variants: np.ndarray
) -> np.ndarray:
    """Compute one feature row per text, using that text's lexicon variant. Texts without words get all zeros."""
    words = split_words(texts)
    normalized, is_obfuscated = _normalize_words(words.vocabulary)
    is_insult, is_second_person = (
        _to_numpy_mask(pc.is_in(normalized, pa.array(word_list)))
        for word_list in (INSULTS, SECOND_PERSON)
    )
    n_words = np.maximum(words.per_text, 1)

    lexicon_indices = (
        pc.index_in(_extract_terms(normalized), lexicon.terms)
        .fill_null(len(lexicon.terms))
        .to_numpy()
    )
    term_weights = np.pad(lexicon.weights, ((0, 1), (0, 0)))[
        lexicon_indices.reshape(1 + len(_STEM_LENGTHS), -1)
    ]
    term_weights[0, is_insult] = 1
    weight_indices = (words.ids, variants[words.owners])
    word_weights = term_weights[0][weight_indices]
    max_term_weights = term_weights.max(axis=0)[weight_indices]

    features = [np.log1p(words.per_text)]
    for weights in (word_weights, max_term_weights):
        features.append(_max_per_text(words, weights))
        for tier in _WEIGHT_TIERS:
            hits = np.bincount(words.owners[weights >= tier], minlength=len(texts))
            features += [hits, hits / n_words]
    features.append(
        _insult_proximity(
            words, max_term_weights >= _WEIGHT_TIERS[1], is_second_person[words.ids]
        )
    )

    punctuation_counts = pc.subtract(
        pc.utf8_length(words.vocabulary), pc.utf8_length(normalized)
    ).to_numpy()
    has_exclamation = pc.match_substring(words.vocabulary, "!")
    is_uppercase = pc.utf8_is_upper(words.vocabulary)
    word_features = (
        is_insult,
        is_second_person,
        is_obfuscated,
        punctuation_counts,
        _to_numpy_mask(has_exclamation),
        _to_numpy_mask(is_uppercase),
    )
    return np.stack(
        [*features, *(words.totals(values) / n_words for values in word_features)],
        axis=1,
    )


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _normalize_words(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, trim punctuation and undo obfuscation. Also return a mask of the obfuscated words."""
    trimmed = pc.utf8_trim(pc.utf8_lower(vocabulary), _PUNCTUATION)
    is_obfuscated = ~_to_numpy_mask(pc.utf8_is_alpha(trimmed))
    is_obfuscated[is_obfuscated] = _to_numpy_mask(
        pc.match_substring_regex(trimmed.filter(is_obfuscated), _OBFUSCATION_PATTERN)
    )
    deobfuscated = [
        word.translate(_LEETSPEAK_TABLE)
        for word in trimmed.filter(is_obfuscated).to_pylist()
    ]
    return (
        pc.replace_with_mask(
            trimmed, pa.array(is_obfuscated), pa.array(deobfuscated, trimmed.type)
        ),
        is_obfuscated,
    )


def _extract_terms(normalized_words: pa.Array) -> pa.Array:
    """Return all words followed by their stems of each length. Stems are space-padded to distinguish them from words."""
    stems = (
        pc.utf8_slice_codeunits(normalized_words, 0, length) for length in _STEM_LENGTHS
    )
    return pa.concat_arrays(
        [
            normalized_words,
            *(pc.utf8_rpad(stem, max(_STEM_LENGTHS) + 1) for stem in stems),
        ]
    )


def _max_per_text(words: Words, values: np.ndarray) -> np.ndarray:
    max_values = np.zeros(len(words.per_text))
    has_words = words.per_text > 0
    max_values[has_words] = np.maximum.reduceat(
        values, run_starts(words.per_text)[has_words]
    )
    return max_values


def _insult_proximity(
    words: Words, is_insult: np.ndarray, is_second_person: np.ndarray
) -> np.ndarray:
    """Return each text's inverse minimum word distance between an insult and a second-person pronoun, or 0 if none."""
    positions = np.flatnonzero(is_insult | is_second_person)
    before, after = positions[:-1], positions[1:]
    is_valid_pair = (is_second_person[before] != is_second_person[after]) & (
        words.owners[before] == words.owners[after]
    )
    proximity = np.zeros(len(words.per_text))
    np.maximum.at(
        proximity,
        words.owners[before[is_valid_pair]],
        1 / (after - before)[is_valid_pair],
    )
    return proximity
