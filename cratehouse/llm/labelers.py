"""Candidate spans of personal data, and the regex, gazetteer and context labelers that vote on them.

Patterns are Java's. Their repeats are possessive or bounded, and they start only where a run of their
characters does, so that no text makes them overflow the stack or take quadratic time.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cratehouse.llm.gazetteers import Gazetteers
from cratehouse.llm.spans import bind_once, prefix_scan

LABELERS = (
    "format",
    "checksum",
    "lookalike",
    "listed",
    "listed_otherwise",
    "cue",
    "contrary_cue",
)
SHAPES = ("has_space", "has_hyphen", "is_long", "follows_colon")

_CONTEXT_CHARACTERS = 40
_TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Sr Sra"
_SENTENCE_OPENERS = "Dear Hello Hi Contact Call Ask Thanks Regards The A An In On At By For From To With And But If When"

# Negative signals: context words that precede non-personal identifiers, and placeholder numbers.
_CONTRARY_CUES = "order invoice isbn issn doi sku serial version build part model tracking ticket page ref"
_PLACEHOLDER_DIGITS_PATTERN = r"^\D*+(\d)(?:\D*+\1)++\D*+$|^\D*+0?123\D?45\D?6\D?789"


class PiiKind(NamedTuple):
    """A kind of personal data.

    ``pattern`` proposes spans in the texts that have ``needs``. If the kind is ``certain``, those that pass
    ``check`` are always reported and the others never. Otherwise ``check`` is one more vote, beside the regexes
    ``strict``, ``listed`` and ``listed_otherwise`` on the span and the words ``cues`` just before it.
    """

    name: str
    pattern: str
    needs: str
    cues: str
    strict: str | None = None
    listed: str | None = None
    listed_otherwise: str | None = None
    check: Callable[[Column], Column] | None = None
    certain: bool = False


def standard_kinds(gazetteers: Gazetteers = Gazetteers()) -> tuple[PiiKind, ...]:
    """Return the built-in PII kinds: four decided by rules alone, followed by those decided by labeler votes."""
    given_names, streets, providers = map(
        _any_word_pattern,
        (gazetteers.given_names, gazetteers.street_types, gazetteers.mail_providers),
    )
    capitalised = r"\p{Lu}\p{Ll}++(?:[-']\p{Lu}\p{Ll}++)?"
    stopwords = _any_word_pattern(f"{_TITLES} {_SENTENCE_OPENERS}")
    email_cues = "email e-mail mail contact write"
    phone_cues = "phone tel telephone mobile cell call fax telefon"
    return (
        PiiKind(
            "email",
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            needs="at_sign",
            cues=email_cues,
            strict=r"\.[A-Za-z]{2,12}$",
            listed=providers,
            listed_otherwise=r"^(?:no-?reply|info|support|admin|sales)@",
            certain=True,
        ),
        PiiKind(
            "ip",
            r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
            needs="digit",
            cues="ip address host client login",
            strict=r"^[1-9]\d{1,2}\.",
            listed_otherwise=r"^(?:0|10|127|192\.168)\.",
            check=lambda value: F.forall(
                F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
            ),
            certain=True,
        ),
        PiiKind(
            "card",
            r"[0-9](?:[ -]?[0-9])++",
            needs="digit",
            cues="card visa mastercard amex credit debit",
            strict=r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{3,4}$",
            listed=r"^(?:4|5[1-5]|3[47]|6011|65)",
            check=lambda value: bind_once(
                _extract_digits(value),
                lambda digits: F.length(digits).between(13, 19) & _passes_luhn(digits),
            ),
            certain=True,
        ),
        PiiKind(
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            needs="digit",
            cues=phone_cues,
            strict=r"^\+[1-9]\d{0,2}[ .(-]",
            listed=r"^\+(?:1|3[1-49]|4[1349]|5[25]|61|8[16]|91)",
            check=lambda value: F.length(_extract_digits(value)).between(9, 15),
            certain=True,
        ),
        PiiKind(
            "spelled_email",
            r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| dot | ?[\[(]dot[\])] ?)[\w-]++)++",
            needs="spelled_at",
            cues=email_cues,
            strict=r"\b(?:com|org|net|edu|gov|[a-z]{2})$",
            listed=providers,
        ),
        PiiKind(
            "local_phone",
            r"(?=[(\d])(?<![\w+.-])(?:\(\d{2,5}\) ?|\d{2,5}[ .-])\d{3,4}[ .-]?\d{3,4}(?![.-]?\w)",
            needs="digit",
            cues=phone_cues,
            strict=r"^(?:\([2-9]\d\d\) ?|[2-9]\d\d[.-])\d{3}[.-]\d{4}$",
            listed_otherwise=r"^\(?8(?:00|33|44|55|66|77|88)\b",
        ),
        PiiKind(
            "national_id",
            r"\d(?<![\w-]\d)\d{2}([ -]?)\d{2}\1\d{4}(?!-?\w)",
            needs="digit",
            cues="ssn security passport taxpayer",
            strict=r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)",
        ),
        PiiKind(
            "iban",
            r"[A-Z](?<!\w[A-Z])[A-Z]\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
            needs="digit",
            cues="iban account konto compte cuenta",
            listed=f"^(?:{'|'.join(gazetteers.iban_countries.split())})",
            check=_passes_iban_check,
        ),
        PiiKind(
            "birth_date",
            r"\d(?<![\w./-]\d)(?:\d{3}-\d\d-\d\d|\d?([./])\d\d?\1\d{4})(?![./-]?\w)",
            needs="digit",
            cues="born birth birthday dob geboren naissance nacimiento",
        ),
        PiiKind(
            "address",
            rf"\d(?<!\w\d)\d{{0,4}}(?: {capitalised}){{1,3}} {streets}",
            needs="digit",
            cues="address live lives home resides deliver",
            listed=streets,
        ),
        PiiKind(
            "name",
            # Match two or three capitalised words, skipping one that only precedes a given name, or one after a title.
            rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?={capitalised} \p{{Lu}})(?!{stopwords})"
            rf"(?:(?={given_names})|(?!{capitalised} {given_names} \p{{Lu}})){capitalised}(?: {capitalised}){{1,2}}"
            rf"|(?<=[a-z][ .]|\. )(?<={_any_word_pattern(_TITLES)}\.? ){capitalised})",
            needs="anything",
            cues=f"{_TITLES} dear name named signed regards sincerely patient",
            listed=_any_word_pattern(f"{gazetteers.given_names} {gazetteers.surnames}"),
            listed_otherwise=_any_word_pattern(gazetteers.not_people),
        ),
    )


def prerequisite_flags(text: Column) -> Column:
    """Build a struct of prefilter flags, one per ``needs`` value, so that most texts can skip most patterns."""
    return F.struct(
        F.lit(True).alias("anything"),
        text.contains("@").alias("at_sign"),
        (text.contains("at]") | text.contains("at)")).alias("spelled_at"),
        text.rlike("[0-9]").alias("digit"),
    )


def candidates(text: Column, kind: PiiKind) -> Column:
    """Extract candidate spans of ``kind``, with ``start``, ``end``, labeler ``votes`` (1, 0 or -1) and ``shapes``."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        offset_deltas = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )

        def build_span(end: Column, index: Column) -> Column:
            value = matches[index]
            left_context = F.right(gaps[index], F.lit(_CONTEXT_CHARACTERS))
            candidate = bind_once(
                left_context,
                lambda context: _build_candidate_span(kind, value, context, end),
            )
            return (
                F.when(kind.check(value), candidate)
                if kind.certain and kind.check
                else candidate
            )

        return F.array_compact(
            F.transform(
                prefix_scan(offset_deltas, lambda left, right: left + right), build_span
            )
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, kind.pattern, -1))
        return bind_once(gaps, lambda bound_gaps: build_spans(matches, bound_gaps))

    return bind_once(F.regexp_extract_all(text, F.lit(kind.pattern), 0), locate_matches)


def _build_candidate_span(
    kind: PiiKind, value: Column, left_context: Column, end: Column
) -> Column:
    def vote(column: Column, pattern: str | None, label: int) -> Column:
        return (
            F.when(column.rlike(pattern), label).otherwise(0) if pattern else F.lit(0)
        )

    votes = {
        "format": vote(value, kind.strict, 1),
        "checksum": (
            F.when(kind.check(value), 1).otherwise(-1) if kind.check else F.lit(0)
        ),
        "lookalike": vote(
            value,
            (
                _PLACEHOLDER_DIGITS_PATTERN
                if kind.needs == "digit" and kind.name != "address"
                else None
            ),
            -1,
        ),
        "listed": vote(value, kind.listed, 1),
        "listed_otherwise": vote(value, kind.listed_otherwise, -1),
        "cue": vote(left_context, _trailing_cue_pattern(kind.cues), 1),
        "contrary_cue": vote(left_context, _trailing_cue_pattern(_CONTRARY_CUES), -1),
    }
    shapes = {
        "has_space": value.contains(" "),
        "has_hyphen": value.contains("-"),
        "is_long": F.length(value) > 16,
        "follows_colon": F.rtrim(left_context).endswith(":"),
    }
    return F.struct(
        F.lit(kind.name).alias("kind"),
        (end - F.length(value)).alias("start"),
        end.alias("end"),
        F.array(*[votes[name] for name in LABELERS]).alias("votes"),
        F.array(*[shapes[name].cast("int") for name in SHAPES]).alias("shapes"),
    )


def _any_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(map(re.escape, words.split()))})(?!\p{{L}})"


def _trailing_cue_pattern(words: str) -> str:
    """Build a regex matching a context that ends with one of ``words`` followed by at most two other words."""
    return rf"(?i){_any_word_pattern(words)}(?:[^\p{{L}}\d.]++\p{{L}}++){{0,2}}[^\p{{L}}\d]*+$"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, position_from_right: Column) -> Column:
        weighted = F.substring(digits, -position_from_right, 1).cast("int") * (
            2 - position_from_right % 2
        )
        return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit) % 10
        == 0
    )


def _passes_iban_check(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)$", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit(r"\w"), 0), F.lit(0), update_remainder
        )
        == 1
    )
