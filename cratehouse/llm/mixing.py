"""Sample a corpus to target mixture weights by iterative proportional fitting (Deming and Stephan, 1940).

Uses only built-in Spark functions. Token counts are aggregated into cells, one per combination of target column
values. The cells are raked, and a second scan samples the documents. No text is shuffled.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratehouse.llm.corpus import read_documents
from cratehouse.llm.frames import pack_rows, unpack_rows
from cratehouse.operators.joins import lookup
from cratehouse.scratch import materialize

TOPICS = 8
KEEP_SHARE = 0.5

_CONTENT_WORD_BYTES = 5
_SWEEPS_PER_JOB = 6
_EXPECTED_TOKENS_SQL = "sum(tokens * least(factor, 1))"

# Up to this many cells are raked in a single task, so a job's sweeps run without a shuffle.
_FEW_CELLS = 1_000_000

# A cell with too few tokens for its target is fully sampled; this cap stops its factor from growing without bound.
_MAX_FACTOR = 1e6


@dataclass(frozen=True)
class Target:
    """The target token distribution over the values of one column.

    Shares are proportional to ``weights`` if given, and unlisted values get 0. Otherwise they are proportional to
    each value's token count raised to ``power``: 1 keeps the corpus distribution and 0 makes it uniform.
    """

    weights: Mapping[str | None, float] | None = None
    power: float = 1.0

    def weight(self, value: Column, tokens: Column) -> Column:
        """Return the unnormalized weight of a value with the given token count."""
        if self.weights is None:
            return F.pow(tokens, self.power)
        cases = [
            F.when(value.eqNullSafe(F.lit(name).cast("string")), float(w))
            for name, w in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))


BALANCED_MIX = {
    "source": Target(power=0.5),
    "lang": Target(power=0.7),
    "topic": Target(power=0.7),
}


def with_tokens_and_topics(documents: DataFrame, n_topics: int = TOPICS) -> DataFrame:
    """Add ``n_tokens`` (the word count) and a hash-based ``topic`` for a corpus without topic labels.

    Longer words are hashed into ``n_topics`` buckets, and a text's topic is its most frequent bucket, so texts with
    similar vocabulary tend to share one. Ties go to the lowest bucket. A text without such words has a null topic.
    """

    def hash_to_bucket(word: Column) -> Column:
        return F.when(
            F.octet_length(word) >= _CONTENT_WORD_BYTES,
            F.pmod(F.hash(word), F.lit(n_topics)) + 1,
        ).otherwise(0)

    words = F.array_remove(
        F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]"), ""
    )
    rows = pack_rows(documents, groups=F.transform(words, hash_to_bucket))
    bucket_counts = F.array(
        *[
            F.size("groups") - F.size(F.array_remove("groups", i + 1))
            for i in range(n_topics)
        ]
    )
    rows = rows.select(
        "row",
        F.size("groups").cast("bigint").alias("n_tokens"),
        bucket_counts.alias("uses"),
    )
    topic = F.expr(
        "IF(array_max(uses) > 0, int(array_position(uses, array_max(uses))), NULL)"
    )
    return unpack_rows(rows.withColumn("topic", topic), "n_tokens", "topic")


def sample_mixture(
    documents: DataFrame,
    targets: Mapping[str, Target] = BALANCED_MIX,
    keep_share: float = KEEP_SHARE,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 60,
) -> DataFrame:
    """Add each document's sampling ``probability`` and a ``selected`` flag.

    Requires ``doc_id``, ``n_tokens`` and the columns named in ``targets``. In expectation, the sample contains
    ``keep_share`` of the tokens not excluded by a zero weight, and meets all targets to within ``tolerance``
    of the sample size. Sampling is without replacement, so a value too rare for its target is fully sampled and
    the shortfall is redistributed to the others. Conflicting targets emit a warning, and the first target
    is then matched most closely.

    Null is treated as a regular value. A document with no tokens gets its cell's probability, or 0 if the whole
    cell has none. Sampling hashes the id, text and ``seed``, so it is deterministic on any cluster and duplicate
    rows get the same result. Empty input returns no rows.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError("a mix needs a target, and a share above 0 and up to 1")
    rows = pack_rows(
        documents,
        cell=F.array(*[F.col(name).cast("string") for name in targets]),
        tokens=F.col("n_tokens"),
        draw=F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11)
        / 2.0**53,
    )
    cells = rows.groupBy("cell").agg(F.sum("tokens").cast("double").alias("tokens"))
    cells = materialize(cells.where("tokens > 0"), "cells")
    raked = _rake(
        _with_token_targets(cells, list(targets.values()), keep_share),
        len(targets),
        tolerance,
        max_sweeps,
    )

    rates = raked.selectExpr("cell AS raked_cell", "least(factor, 1) AS rate")
    joined = lookup(rows, rates, "cell", "raked_cell").withColumn(
        "probability", F.coalesce("rate", F.lit(0.0))
    )
    return unpack_rows(
        joined.withColumn("selected", F.col("draw") < F.col("probability")),
        "probability",
        "selected",
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability for a 50% token sample rebalanced by source, language and topic."""
    mixed = sample_mixture(
        with_tokens_and_topics(
            read_documents(spark, data_dir).select("doc_id", "text", "source", "lang")
        )
    )
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected"
    )


def _with_token_targets(
    cells: DataFrame, targets: list[Target], keep_share: float
) -> DataFrame:
    """Drop zero-weight cells and add ``goal_<axis>``, the target token count for the cell's value on each axis."""
    for axis, target in enumerate(targets):
        cells = cells.where(target.weight(F.col("cell")[axis], F.col("tokens")) > 0)

    values = cells.select("tokens", F.posexplode("cell").alias("axis", "value"))
    values = values.groupBy("axis", "value").agg(F.sum("tokens").alias("supply"))
    weights = F.array(
        *[target.weight(F.col("value"), F.col("supply")) for target in targets]
    )
    values = materialize(values.withColumn("weight", weights[F.col("axis")]), "cells")

    for axis, level in _water_fill_levels(values, keep_share).items():
        target_tokens = F.least("supply", F.col("weight") * level).alias(f"goal_{axis}")
        cells = _join_axis_stats(
            cells,
            axis,
            values.where(F.col("axis") == axis).select("value", target_tokens),
        )
    return materialize(cells.withColumn("factor", F.lit(float(keep_share))), "cells")


def _water_fill_levels(values: DataFrame, keep_share: float) -> dict[int, float]:
    """Compute each axis's tokens per unit of weight by water-filling, capping each value at its available tokens.

    The shortfall from saturated values raises the level for the rest, until no more values saturate.
    """
    levels, n_saturated = {}, -1
    while True:
        level = F.coalesce(
            *[
                F.when(F.col("axis") == axis, axis_level)
                for axis, axis_level in levels.items()
            ],
            F.lit(0.0),
        )
        is_saturated = F.col("supply") <= F.col("weight") * level
        remaining_tokens = keep_share * F.sum("supply") - F.zeroifnull(
            F.sum(F.when(is_saturated, F.col("supply")))
        )
        next_level = F.greatest(
            F.try_divide(
                remaining_tokens, F.sum(F.when(~is_saturated, F.col("weight")))
            ),
            level,
        )
        axis_stats = (
            values.groupBy("axis")
            .agg(next_level.alias("level"), F.count_if(is_saturated).alias("whole"))
            .collect()
        )
        if n_saturated == sum(row.whole for row in axis_stats):
            return levels
        levels, n_saturated = {row.axis: row.level for row in axis_stats}, sum(
            row.whole for row in axis_stats
        )


def _rake(
    cells: DataFrame, n_axes: int, tolerance: float, max_sweeps: int
) -> DataFrame:
    """Rescale each cell's ``factor`` to the target marginals, one axis at a time, until convergence."""
    n_cells = cells.count()
    if not n_cells:
        return cells
    with_expected_tokens = (
        _drawn_in_one_task if n_cells <= _FEW_CELLS else _sampled_tokens_by_aggregate
    )
    for _ in range(0, max_sweeps, _SWEEPS_PER_JOB):
        for axis in [*reversed(range(n_axes))] * _SWEEPS_PER_JOB:
            scaled_factor = F.expr(
                f"least(factor * goal_{axis} / drawn, {_MAX_FACTOR}D)"
            )
            cells = with_expected_tokens(cells, axis).withColumn(
                "factor", scaled_factor
            )
        cells = cells.withColumn("miss", F.lit(0.0))
        for axis in range(n_axes):
            cells = with_expected_tokens(cells, axis).withColumn(
                "miss", F.expr(f"greatest(miss, abs(goal_{axis} - drawn))")
            )
        cells = materialize(cells, "cells")
        (max_error,) = cells.selectExpr(f"max(miss) / {_EXPECTED_TOKENS_SQL}").first()
        if max_error <= tolerance:
            return cells
    warnings.warn(
        f"the targets cannot all be met: one is missed by {max_error:.2%} of the selection",
        stacklevel=3,
    )
    return cells


def _drawn_in_one_task(cells: DataFrame, axis: int) -> DataFrame:
    """Set ``drawn`` to the expected sampled tokens for the cell's value on this axis, given the current factors."""
    return cells.coalesce(1).withColumn(
        "drawn", F.expr(f"{_EXPECTED_TOKENS_SQL} OVER (PARTITION BY cell[{axis}])")
    )


def _sampled_tokens_by_aggregate(cells: DataFrame, axis: int) -> DataFrame:
    """Set ``drawn`` by aggregating and joining, which scales to any number of cells and avoids skew on common values."""
    cells = materialize(cells.drop("drawn"), "cells")
    totals = cells.groupBy(F.col("cell")[axis].alias("value")).agg(
        F.expr(_EXPECTED_TOKENS_SQL).alias("drawn")
    )
    return _join_axis_stats(cells, axis, materialize(totals, "cells"))


def _join_axis_stats(cells: DataFrame, axis: int, stats: DataFrame) -> DataFrame:
    """Join ``stats`` on each cell's ``value`` for an axis. Join keys are wrapped in arrays to be null-safe."""
    keyed = cells.withColumn("own_value", F.array(F.col("cell")[axis]))
    return lookup(
        keyed, stats.withColumn("value", F.array("value")), "own_value", "value"
    ).drop("own_value", "value")
