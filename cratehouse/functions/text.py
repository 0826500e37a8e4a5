"""Strict parsers for values staged as strings.

Each takes the name of a string column. Only plain spaces are trimmed, only ASCII letters are
case-folded, and malformed values return null instead of raising an error.
"""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Day zero for spreadsheet serial dates.
_SPREADSHEET_EPOCH = "1899-12-30"


def null_to_unknown(value: Column | str) -> Column:
    """Replace null with the label ``Unknown``."""
    return F.coalesce(value, F.lit(UNKNOWN))


def trim_to_null(name: str) -> Column:
    """Trim the string, returning null if the result is empty."""
    return F.expr(f"nullif(trim({name}), '')")


def label(name: str) -> Column:
    """Trim the string, returning ``Unknown`` if the result is null or empty."""
    return F.expr(f"IF(trim({name}) <> '', trim({name}), '{UNKNOWN}')")


def blank_to_null(name: str) -> Column:
    """Replace empty or space-only strings with null, leaving other values unchanged."""
    return F.expr(f"IF(trim({name}) <> '', {name}, NULL)")


def normalize_text(name: str) -> Column:
    """Trim the string and lowercase its ASCII letters for comparison, returning null if it is blank."""
    return F.expr(_normalize_text_sql(name))


def read_code(name: str, codes: Sequence[str]) -> Column:
    """Match the string case-insensitively against ``codes`` and return the canonical spelling."""
    return _decode(name, {code: repr(code) for code in codes})


def read_flag(name: str) -> Column:
    """Parse ``Y`` as true and ``N`` as false."""
    return _decode(name, {"Y": "true", "N": "false"})


def read_integer(name: str, data_type: str = "int") -> Column:
    """Parse an optional sign followed by ASCII digits, returning null if the number overflows ``data_type``."""
    return F.expr(
        rf"IF({name} RLIKE r'^ *[+-]?\d+ *\z', try_cast({name} AS {data_type}), NULL)"
    )


def read_positive_integer(name: str) -> Column:
    """Like :func:`read_integer`, but for values that must be greater than 0, such as sizes."""
    return F.expr(
        rf"IF({name} RLIKE r'^ *\+?0*[1-9]\d* *\z', try_cast({name} AS int), NULL)"
    )


def read_date(name: str, *, day_counts: bool = False) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` or ``MM/dd/yyyy`` format.

    If ``day_counts`` is set, also accept five-digit spreadsheet serial dates.
    """
    trimmed = f"trim({name})"
    iso_date_sql = (
        f"right({trimmed}, 4) || '-' || replace(left({trimmed}, 5), '/', '-')"
    )
    parsers = {
        r"(?!0000)\d{4}-\d\d-\d\d": f"try_cast({trimmed} AS date)",
        r"\d\d/\d\d/(?!0000)\d{4}": f"try_cast({iso_date_sql} AS date)",
    }
    if day_counts:
        parsers[r"\d{5}"] = (
            f"date_add(DATE'{_SPREADSHEET_EPOCH}', try_cast({trimmed} AS int))"
        )
    branches = " ".join(
        rf"WHEN {trimmed} RLIKE r'^{pattern}\z' THEN {sql}"
        for pattern, sql in parsers.items()
    )
    return F.expr(f"CASE {branches} END")


def _normalize_text_sql(name: str) -> str:
    # lower() would also convert Unicode look-alikes such as the Kelvin sign to ASCII letters.
    return (
        f"translate(nullif(trim({name}), ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )


def _decode(name: str, literals: Mapping[str, str]) -> Column:
    entries = ", ".join(
        f"{code.lower()!r}, {literal}" for code, literal in literals.items()
    )
    return F.expr(f"try_element_at(map({entries}), {_normalize_text_sql(name)})")
