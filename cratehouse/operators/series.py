"""Date truncation and gap filling for time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratehouse.periods import Years

_MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}
GRAINS = ("day", *_MONTHS_PER_GRAIN)


def period_start(date_col: str, grain: str) -> Column:
    """Truncate ``date_col`` to the first day of its period at the given ``grain``."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return F.col(date_col) if grain == "day" else F.trunc(date_col, grain)


def fill_missing_periods(
    totals: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    years: Years,
    grain: str = "month",
) -> DataFrame:
    """Return a row per series for every ``period`` in ``years``, filling missing measures with 0.

    ``totals`` must have at most one row per series and period, which bounds each collected list.
    Joining to the distinct series keys instead would compute ``totals`` twice. The result is
    partitioned by series, so a window over it needs no further shuffle.
    """
    if grain == "day":
        num_periods, period_expr = (
            years.end - years.start
        ).days + 1, f"date_add(DATE'{years.start}', _step)"
    else:
        months = _MONTHS_PER_GRAIN[grain]
        num_periods, period_expr = (
            12 * len(years) // months,
            f"add_months(DATE'{years.start}', _step * {months})",
        )
    measures_by_period = F.expr(
        f"map_from_entries(collect_list((period, struct({', '.join(measures)})))) AS _found"
    )
    measure_exprs = [
        f"coalesce(try_element_at(_found, {period_expr}).{name}, 0) AS {name}"
        for name in measures
    ]
    return (
        totals.groupBy(*by)
        .agg(measures_by_period)
        .selectExpr("*", f"explode(sequence(0, {num_periods - 1})) AS _step")
        .selectExpr(*by, f"{period_expr} AS period", *measure_exprs)
    )
