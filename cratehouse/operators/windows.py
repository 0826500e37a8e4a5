"""Window functions for ranks, shares and period-over-period changes on aggregated data.

A window processes each group in one task, so :func:`rank_in_group`, :func:`share_of_group` and
:func:`relative_change` are for small groups, such as those bounded by the number of products, regions or
periods. The top-k operators support groups of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratehouse.functions.measures import ratio


def group_total(measure: Column | str, partition_by: Sequence[str] = ()) -> Column:
    """Return the sum of the measure over the row's group."""
    return F.sum(measure).over(Window.partitionBy(*partition_by))


def share_of_group(measure: str, partition_by: Sequence[str] = ()) -> Column:
    """Return the row's share of its group total, or null if the total is 0."""
    return ratio(measure, group_total(measure, partition_by))


def rank_in_group(measure: str, partition_by: Sequence[str] = ()) -> Column:
    """Rank rows within their group by descending measure; ties share a rank and leave gaps."""
    return F.rank().over(Window.partitionBy(*partition_by).orderBy(F.desc(measure)))


def relative_change(
    measure: str, period_col: str, partition_by: Sequence[str] = (), offset: int = 1
) -> Column:
    """Return the relative change over ``offset`` periods in a gap-free series, or null if the baseline is 0."""
    previous = F.lag(measure, offset).over(
        Window.partitionBy(*partition_by).orderBy(period_col)
    )
    return ratio(F.col(measure) - previous, previous)


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by`` with their ``position``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the rows whose ``rank`` within their group is at most ``k``; ties on ``order_by`` share a rank.

    Spark pushes the rank limit below the shuffle, so a large group is never sent to one task in full.
    """
    ranked_df = df.withColumn(
        "rank", F.rank().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.where(F.col("rank") <= k)
