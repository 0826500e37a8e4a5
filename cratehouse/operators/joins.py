"""Skew-resistant lookup joins for dimensions of any size."""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratehouse.operators.sizes import (
    fits_broadcast_limit,
    can_broadcast_dimension,
    get_shuffle_partitions,
)

_PROFILE_FRACTION = 0.01

# Salt buckets hash to arbitrary partitions, so make them smaller than a partition to balance the load.
_PIECES_PER_PARTITION = 8

# A lane is a range of join tasks used to co-locate related rows. Each lane needs a replica of the dimension.
_LANES = 4

# Fibonacci hashing: golden-ratio steps spread evenly around the hash ring for any number of salts.
_RING, _GOLDEN_STEP = 1 << 32, 0x9E3779B9

# Approximate ratio of broadcast size to file size for a table with a few numeric columns.
NARROW_ROWS = 32

_BITMAP_FILTER_WORDS = 1 << 20


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    on: str,
    key: str,
    *,
    profile: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    growth: float = 1,
    tasks: int | None = None,
    together: Column | None = None,
) -> DataFrame:
    """Left-join ``rows`` to ``dimension`` where ``on`` equals ``key``, which must be unique in the dimension.

    A small dimension is broadcast. Otherwise both sides are shuffled, hot keys are salted, and their dimension
    rows are replicated per salt. ``profile`` is an optional, cheaper DataFrame to sample for hot keys instead of
    ``rows``, and ``spread_by`` lists columns to hash into the salt. ``growth`` multiplies the dimension's file
    size to estimate its broadcast size. If ``tasks`` is set, a shuffle join uses exactly that many tasks instead
    of the session's shuffle partition count. Rows with the same integer ``together`` value are then co-located
    in a subset of those tasks, which reduces the number of output files.
    """
    join_condition = F.col(on) == F.col(key)
    if can_broadcast_dimension(dimension, growth):
        return rows.join(F.broadcast(dimension), join_condition, "left")

    num_partitions = tasks or get_shuffle_partitions(rows)
    profile = rows if profile is None else profile
    hot_keys = F.broadcast(_find_hot_keys(profile, on, num_partitions))
    num_salts = F.coalesce("_pieces", F.lit(1))
    # Salting with the input partition ID splits even identical rows and is deterministic across task retries.
    salt = F.spark_partition_id().bitwiseXOR(F.hash(*spread_by) if spread_by else 0)
    salted_df = rows.join(hot_keys, F.col(on) == F.col("_hot"), "left").select(
        *rows.columns,
        F.when(F.col(on).isNull(), salt)
        .otherwise(F.pmod(salt, num_salts))
        .alias("_salt"),
    )
    replicated_dim = dimension.join(
        hot_keys, F.col(key) == F.col("_hot"), "left"
    ).select(
        *dimension.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_copy"),
    )
    join_condition &= F.col("_salt") == F.col("_copy")
    if tasks:
        lane, lane_sizes = F.lit(0), [1]
        if together is not None and fits_broadcast_limit(
            dimension, growth=_LANES / tasks
        ):
            lane = F.pmod(F.zeroifnull(together), F.lit(_LANES))
            lane_sizes = _estimate_lane_sizes(profile, lane)
        task_id = _task_by_lane(
            _salted_key_position(
                F.col(on).try_cast(dimension.schema[key].dataType), "_salt"
            ),
            lane_sizes,
            tasks,
        )[lane]
        replica_task_ids = F.array_distinct(
            _task_by_lane(_salted_key_position(F.col(key), "_copy"), lane_sizes, tasks)
        )
        # Spark would raise a plain repartition before a join to the session's shuffle partition count.
        salted_df = salted_df.withColumn("_task", task_id).repartitionById(
            tasks, "_task"
        )
        replicated_dim = replicated_dim.withColumn(
            "_home", F.explode(replica_task_ids)
        ).repartitionById(tasks, "_home")
        join_condition &= F.col("_task") == F.col("_home")
    if fits_broadcast_limit(dimension, growth=1 / num_partitions):
        # Each dimension partition fits in memory, so use a shuffle hash join to avoid sorting.
        replicated_dim = replicated_dim.hint("shuffle_hash")
    return salted_df.join(replicated_dim, join_condition, "left").drop(
        "_salt", "_copy", "_task", "_home"
    )


def split_by_bitmap_filter(
    rows: DataFrame, dimension: DataFrame, on: str, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``dimension``, without shuffling them.

    The filter is a broadcast bitmap of at most 2^26 bits, so false positives rise as the key count approaches
    that size. ``on`` and ``key`` must have the same type, and both tables must be cheap to scan twice.
    """

    def hash_to_word_and_bit(column: str) -> tuple[Column, Column]:
        hashed = F.xxhash64(column)
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), hashed.bitwiseAND(63).cast("int")
        )
        return F.shiftright(hashed, 6).bitwiseAND(_BITMAP_FILTER_WORDS - 1), bit

    word, bit = hash_to_word_and_bit(key)
    bitmap = F.broadcast(
        dimension.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    )
    word, bit = hash_to_word_and_bit(on)
    is_bit_set = (F.col("_word") == word) & (F.col("_bits").bitwiseAND(bit) != 0)
    return rows.join(bitmap, is_bit_set, "left_semi"), rows.join(
        bitmap, is_bit_set, "left_anti"
    )


def sparse_lookup(
    rows: DataFrame, dimension: DataFrame, on: str, key: str
) -> DataFrame:
    """Left-join wide ``rows``, unique on ``on``, to ``dimension``, shuffling only the possible matches."""
    candidates_df, unmatched_df = split_by_bitmap_filter(rows, dimension, on, key)
    return candidates_df.join(dimension, F.col(on) == F.col(key), "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def _estimate_lane_sizes(rows: DataFrame, lane: Column) -> list[int]:
    """Estimate relative lane sizes (at least 1) from a sample. Estimation errors affect only load balance."""
    sample_df = rows.select(lane.alias("lane")).sample(
        fraction=_PROFILE_FRACTION, seed=0
    )
    counts = dict(sample_df.groupBy("lane").count().collect())
    return [counts.get(lane_id, 0) + 1 for lane_id in range(_LANES)]


def _salted_key_position(key: Column, salt_col: str) -> Column:
    """Hash a salted key to a position in [0, 1) within a lane, spacing the salts of each key evenly."""
    return (
        F.pmod(
            F.shiftright(F.xxhash64(key), 32)
            + F.col(salt_col).cast("bigint") * _GOLDEN_STEP,
            F.lit(_RING),
        )
        / _RING
    )


def _task_by_lane(position: Column, lane_sizes: Sequence[int], tasks: int) -> Column:
    """Return an array of the task ID at ``position`` in each lane, allocating tasks in proportion to lane size."""
    starts = accumulate(lane_sizes, initial=0)
    offsets = [position * size + start for start, size in zip(starts, lane_sizes)]
    return F.array(
        *[(offset * tasks / sum(lane_sizes)).cast("int") for offset in offsets]
    )


def _find_hot_keys(rows: DataFrame, on: str, num_partitions: int) -> DataFrame:
    """Return the keys with more rows than an average shuffle partition, and the salt count for each.

    There are fewer hot keys than partitions. They are estimated from a sample, which affects only the join's
    load balance and never its result.
    """
    # PySpark ignores the seed keyword unless fraction is also passed by keyword.
    sampled_keys = rows.select(on).sample(fraction=_PROFILE_FRACTION, seed=0).dropna()
    counts = (
        sampled_keys.rollup(on)
        .count()
        .orderBy(F.desc("count"))
        .take(num_partitions + 1)
    )
    rows_per_partition = max((count for _, count in counts), default=0) / num_partitions
    hot_keys = [
        (key, count)
        for key, count in counts
        if key is not None and count > rows_per_partition
    ]
    salt_counts = [
        ceil(count / rows_per_partition * _PIECES_PER_PARTITION)
        for _, count in hot_keys
    ]
    schema = f"_hot {rows.schema[on].dataType.simpleString()}, _pieces int"
    return rows.sparkSession.createDataFrame(
        pa.table({"_hot": [key for key, _ in hot_keys], "_pieces": salt_counts}), schema
    )
