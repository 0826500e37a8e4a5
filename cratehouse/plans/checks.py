"""Data quality checks that a written table must pass before it is published."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratehouse.errors import require_equal
from cratehouse.operators.groupings import totals_by_each
from cratehouse.session import run_concurrently

_MAX_EXAMPLES = 5
_CONTROL_TOTAL_EXPRS = ("count(*) AS rows", "sum(quantity) AS units")


def require_unique(dimension: DataFrame, key: str) -> None:
    """Require ``key`` to be unique, since duplicates would fan out fact rows in a join."""
    duplicate_keys = dimension.groupBy(key).count().where("count > 1")
    require_equal(
        f"repeated {key}", [row[key] for row in duplicate_keys.take(_MAX_EXAMPLES)], []
    )


def require_resolved(rows: DataFrame, dimension: DataFrame, key: str) -> None:
    """Require referential integrity: every ``key`` value in ``rows`` must exist in the dimension."""
    orphan_keys = rows.select(key).distinct().join(dimension, key, "left_anti")
    require_equal(
        f"dangling {key}", [row[key] for row in orphan_keys.take(_MAX_EXAMPLES)], []
    )


def require_reconciled(
    fact: DataFrame,
    source: DataFrame,
    by: Sequence[str] = (),
    dimensions: Mapping[str, DataFrame] | None = None,
) -> None:
    """Require a fact's row count and quantity to match its source, grouped by the low-cardinality ``by`` columns.

    ``dimensions`` maps foreign keys to dimensions for referential integrity checks. All checks share one fact scan.
    """
    agg_exprs = list(map(F.expr, _CONTROL_TOTAL_EXPRS))
    foreign_keys = list(dimensions or {})

    def check_keys_and_collect_totals() -> list:
        if not foreign_keys:
            return fact.groupBy(*by).agg(*agg_exprs).collect()
        totals, *key_dfs = totals_by_each(
            fact, [by, *([key] for key in foreign_keys)], agg_exprs
        )
        key_checks = [
            partial(require_resolved, key_df, dimensions[key], key)
            for key, key_df in zip(foreign_keys, key_dfs)
        ]
        return run_concurrently(fact.sparkSession, [totals.collect, *key_checks])[0]

    results = run_concurrently(
        fact.sparkSession,
        [check_keys_and_collect_totals, source.groupBy(*by).agg(*agg_exprs).collect],
    )
    actual, expected = (
        {tuple(row) for row in result if row.rows} for result in results
    )
    require_equal("rows and quantity of the fact", actual, expected)
