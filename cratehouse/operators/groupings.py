"""Multiple aggregations in a single scan, using grouping sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratehouse.scratch import materialize


def totals_by_each(
    df: DataFrame, groupings: Sequence[Sequence[str]], agg_exprs: Sequence[Column]
) -> list[DataFrame]:
    """Materialize ``agg_exprs`` for all groupings at once and return one DataFrame of non-empty groups for each."""
    group_cols = sorted(set().union(*groupings))
    grouping_sets = sorted({tuple(sorted(by)) for by in groupings})
    totals = df.groupingSets(grouping_sets, *group_cols).agg(
        F.grouping_id().alias("_grouping"), *agg_exprs
    )
    totals = materialize(totals, "groupings")
    measures = totals.columns[len(group_cols) + 1 :]

    def select_grouping(by: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, name in enumerate(reversed(group_cols)) if name not in by
        )
        return totals.where(F.col("_grouping") == grouping_id).select(*by, *measures)

    return [select_grouping(by) for by in groupings]
