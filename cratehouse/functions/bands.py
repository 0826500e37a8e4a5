"""Binning expressions for the age ranges that reports group by."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from cratehouse.functions.text import UNKNOWN

# Inclusive lower bound of each customer age group.
AGE_GROUP_STARTS = (0, 20, 40, 51, 66)


def age_group(age: Column, starts: Sequence[int] = AGE_GROUP_STARTS) -> Column:
    """Return an age group label such as ``20-39`` or ``66+``, or ``Unknown`` for a null age."""
    labels = [UNKNOWN] * starts[0]
    for start, next_start in pairwise(starts):
        labels += [f"{start}-{next_start - 1}"] * (next_start - start)
    labels_by_age = F.expr(f"array({', '.join(map(repr, [UNKNOWN, *labels]))})")
    # An array lookup evaluates the age once per row; a CASE WHEN chain would evaluate it repeatedly.
    return F.coalesce(
        F.get(labels_by_age, F.greatest(age + 1, F.lit(0))), F.lit(f"{starts[-1]}+")
    )


def equal_width_bin(value: str, low: str, high: str, num_bins: int) -> Column:
    """Return a value's zero-based index among ``num_bins`` equal-width bins between two integer bounds.

    The last bin includes ``high``. If ``low`` equals ``high``, there is only bin 0.
    """
    bin_index_sql = (
        f"bigint({value} - {low}) * {num_bins} div greatest({high} - {low}, 1)"
    )
    return F.expr(
        f"IF({value} IS NULL, NULL, int(least({bin_index_sql}, {num_bins - 1})))"
    )
