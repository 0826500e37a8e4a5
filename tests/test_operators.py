"""Test the reusable operators against brute-force results, with the work distributed across multiple tasks."""

import math
import random
from collections import Counter
from datetime import date
from itertools import accumulate, combinations, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cratehouse.operators.asof import join_as_of
from cratehouse.operators.components import (
    label_connected_components,
    build_shared_value_edges,
)
from cratehouse.operators.cooccurrence import find_frequent_itemsets, pair_totals
from cratehouse.operators.joins import lookup, split_by_bitmap_filter, sparse_lookup
from cratehouse.operators.projection import forecast_series
from cratehouse.operators.running import (
    cumulative_share,
    exact_percentiles,
    running_totals,
)
from cratehouse.operators.series import fill_missing_periods
from cratehouse.operators.sizes import BROADCAST_LIMIT_CONF
from cratehouse.operators.windows import relative_change, top_k_per_group
from cratehouse.periods import Years
from cratehouse.session import temporary_settings
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture(autouse=True, scope="module")
def many_tasks(spark):
    """Prevent Spark from coalescing these small inputs into one partition or one Arrow batch."""
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    }
    with temporary_settings(spark, conf_overrides):
        yield


_ids = st.sampled_from([None, 1, 2, -1, 1 + 2**32, 1 + 3 * 2**32])
_days = st.dates(date(2005, 11, 1), date(2006, 4, 1)) | st.sampled_from(
    [None, date.min, date(2006, 1, 1), date.max]
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    sales=st.lists(st.tuples(_ids, _days), min_size=20, max_size=40),
    history=st.lists(st.tuples(_ids, _days, st.integers(0, 3)), max_size=25),
    backfill=st.booleans(),
)
def test_as_of_join_matches_brute_force_lookup(spark, sales, history, backfill):
    def find_effective_version(product, day):
        candidates = [
            (start, price)
            for key, start, price in history
            if product is not None and key == product and start
        ]
        prices = dict(sorted(candidates))
        effective_dates = [start for start in prices if day and start <= day]
        if not effective_dates and not (backfill and day and prices):
            return None, None, None
        start = max(effective_dates, default=min(prices))
        return (
            prices[start],
            start,
            min(
                (next_start for next_start in prices if next_start > start),
                default=None,
            ),
        )

    sales_df = spark.createDataFrame(sales, "product bigint, day date")
    history_df = spark.createDataFrame(history, "id bigint, since date, price int")
    joined_df = join_as_of(
        sales_df,
        history_df,
        on="product",
        at="day",
        key="id",
        effective="since",
        backfill=backfill,
    )
    assert_rows_equal(
        joined_df, [(*sale, *find_effective_version(*sale)) for sale in sales]
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(200_000, "BroadcastHashJoin"), (0, "_salt")]
)
def test_as_of_join_chooses_broadcast_or_salting_by_actual_history_size(
    spark, limit, join
):
    history_df = spark.range(2_000).selectExpr(
        "id % 2 AS key", "DATE'2006-01-01' + int(id DIV 2) AS since", "id AS price"
    )
    sales_df = spark.range(3).selectExpr("id AS product", "DATE'2006-01-03' AS day")
    with temporary_settings(
        spark,
        {
            BROADCAST_LIMIT_CONF: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = join_as_of(
            sales_df, history_df, on="product", at="day", key="key", effective="since"
        )
        assert join in get_physical_plan(joined_df)
        assert_rows_equal(
            joined_df.select("product", "price"), [(0, 4), (1, 5), (2, None)]
        )


def test_lookup_distributes_hot_and_null_keys_even_for_identical_rows(
    spark, nothing_is_small
):
    skewed_key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS who"
    fact_df = spark.range(90_000, numPartitions=32).selectExpr(skewed_key_expr)
    dim_df = spark.range(4_000).selectExpr("id AS member", "id * 2 AS value")
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup(fact_df, dim_df, "who", "member")
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        expected_df = fact_df.join(dim_df, F.expr("who = member"), "left")
        assert_rows_equal(
            joined_df.groupBy(*joined_df.columns).count(),
            expected_df.groupBy(*expected_df.columns).count().collect(),
        )
    assert max(partition_sizes) < 90_000 / 6


def test_shuffled_lookup_uses_requested_partition_count(spark, nothing_is_small):
    fact_df = spark.range(9_000).selectExpr(
        "int(CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END) AS who"
    )
    dim_df = spark.range(400).selectExpr("id AS member", "id * 2 AS value")
    joined_df = lookup(fact_df, dim_df, "who", "member", tasks=3)
    assert_rows_equal(
        joined_df, fact_df.join(dim_df, F.expr("who = member"), "left").collect()
    )
    assert joined_df.rdd.getNumPartitions() == 3


@pytest.mark.parametrize(("month", "most_tasks"), [("nullif(id % 12, 0)", 4), ("5", 8)])
def test_lookup_colocates_related_rows_in_few_balanced_partitions(
    spark, month, most_tasks
):
    skewed_key_expr = (
        "int(CASE id % 7 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 4999 END) AS who"
    )
    fact_df = spark.range(120_000, numPartitions=32).selectExpr(
        skewed_key_expr, f"int({month}) AS month"
    )
    dim_df = spark.range(4_000).selectExpr("id AS member", "id * 2 AS value")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup(
            fact_df, dim_df, "who", "member", tasks=8, together=F.col("month")
        )
        expected_df = fact_df.join(dim_df, F.expr("who = member"), "left")
        assert (
            joined_df.exceptAll(expected_df).isEmpty() and joined_df.count() == 120_000
        )
        counts_pdf = (
            joined_df.groupBy(F.spark_partition_id().alias("task"), "month")
            .count()
            .toPandas()
        )
    assert counts_pdf.groupby("month", dropna=False).size().max() <= most_tasks
    assert counts_pdf.groupby("task")["count"].sum().max() < 120_000 / 6


@pytest.mark.parametrize("hot", ["7", "8", "NULL"])
def test_lookup_distributes_single_hot_key_evenly_across_partitions(
    spark, nothing_is_small, hot
):
    fact_df = spark.range(64_000, numPartitions=64).selectExpr(
        f"IF(id = 0, 1, {hot}) AS who"
    )
    joined_df = lookup(
        fact_df, spark.range(400).toDF("member"), "who", "member", tasks=8
    )
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) < 64_000 / 7


def test_lookup_partition_sizes_are_deterministic(spark):
    fact_df = spark.range(60_000).selectExpr(
        "id % 4999 AS who", "int(id % 12) AS month"
    )
    dim_df = spark.range(4_000).toDF("member")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_dfs = [
            lookup(fact_df, dim_df, "who", "member", tasks=8, together=F.col("month"))
            for _ in range(2)
        ]
        first_df, second_df = (
            joined_df.groupBy(F.spark_partition_id()).count()
            for joined_df in joined_dfs
        )
        assert_rows_equal(first_df, second_df.collect())


def test_sparse_lookup_matches_left_join_with_few_bitmap_false_positives(spark):
    fact_df = spark.range(20_000)
    dim_df = spark.range(0, 30_000, 7).selectExpr("id AS member", "-id AS value")
    expected_df = fact_df.join(dim_df, F.expr("id = member"), "left")
    assert_rows_equal(
        sparse_lookup(fact_df, dim_df, "id", "member"), expected_df.collect()
    )
    assert (
        split_by_bitmap_filter(fact_df, dim_df, "id", "member")[0].count()
        < 20_000 / 7 + 10
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), position, rng.randint(-5, 9))
        for position in range(600)
    ]
    expected_rows = []
    for group in ("a", "b", None):
        group_rows = [row for row in rows if row[0] == group]
        cumulative_sums = list(accumulate(value for *_, value in group_rows))
        expected_rows += [
            (*row, running_total, cumulative_sums[-1])
            for row, running_total in zip(group_rows, cumulative_sums)
        ]
    df = spark.createDataFrame(rows, "kind string, place int, value int")
    assert_rows_equal(
        running_totals(df, ["place"], ["value"], by=["kind"]), expected_rows
    )


def test_cumulative_share_breaks_ties_by_key(spark):
    members_df = spark.createDataFrame(
        [(3, 5), (1, 5), (2, 95), (4, -5)], "member int, spent int"
    )
    result_df = cumulative_share(members_df, "member", "spent").select(
        "member", "position", "member_share", "spent_share"
    )
    assert_rows_equal(
        result_df,
        [(2, 1, 0.25, 0.95), (1, 2, 0.5, 1.0), (3, 3, 0.75, 1.05), (4, 4, 1.0, 1.0)],
    )


def test_percentiles_are_exact_with_many_ties(spark):
    rng = random.Random(2)
    groups = {
        "many": [
            50 if rng.random() < 0.33 else rng.randint(-99, 400) for _ in range(1001)
        ],
        "one": [7],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percentiles = {f"p{percent}": percent for percent in (1, 20, 50, 99, 100)}
    expected_rows = [
        (
            name,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert_rows_equal(
        exact_percentiles(
            spark.createDataFrame(rows, "kind string, v int"),
            "v",
            percentiles,
            ["kind"],
        ),
        expected_rows,
    )


def test_missing_period_is_zero_filled_and_change_from_zero_is_null(spark):
    totals_df = spark.createDataFrame(
        [(date(2006, 1, 1), 100), (date(2008, 1, 1), 50)], "period date, sold int"
    )
    series_df = fill_missing_periods(totals_df, [], ["sold"], Years(2006, 2008), "year")
    changes_df = series_df.select(
        F.year("period"), "sold", relative_change("sold", "period")
    )
    assert_rows_equal(
        changes_df, [(2006, 100, None), (2007, 0, -1.0), (2008, 50, None)]
    )


def test_top_k_per_group_keeps_ties_and_limits_before_the_shuffle(spark):
    df = spark.createDataFrame(
        [("a", 9), ("a", 5), ("a", 5), ("a", 1), ("b", 2)], "kind string, v int"
    )
    top_k_df = top_k_per_group(df, ["kind"], [F.desc("v")], 2)
    assert "2, Partial" in get_physical_plan(top_k_df)
    assert_rows_equal(top_k_df, [("a", 9, 1), ("a", 5, 2), ("a", 5, 2), ("b", 2, 1)])


def test_connected_components_resolve_long_chains_and_hubs_across_partitions(spark):
    ids = random.Random(3).sample(range(10**12), 900)
    chain = ids[:500]
    hub = ids[500:850]
    pair = ids[850:852]
    isolated_nodes = ids[852:]
    node_values = [
        (node, f"link {position + offset}")
        for position, node in enumerate(chain)
        for offset in (0, 1)
    ]
    node_values += [(node, "hub") for node in hub] + [
        (node, "pair") for node in pair * 2
    ]
    edges_df = build_shared_value_edges(
        spark.createDataFrame(node_values, "id bigint, mark string"), "id", "mark"
    )
    nodes_df = spark.createDataFrame([(node,) for node in ids], "id bigint")
    expected_rows = [
        (node, min(component)) for component in (chain, hub, pair) for node in component
    ] + [(node, node) for node in isolated_nodes]
    assert_rows_equal(
        label_connected_components(nodes_df, "id", edges_df, links_per_task=120),
        expected_rows,
    )


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(4)
    items = [*range(11), 2**40]
    return [rng.sample(items, rng.choice([0, 1, 2, 3, 5, 7])) for _ in range(700)] + [
        list(range(300))
    ]


def test_pair_totals_match_brute_force_with_and_without_weights(spark, baskets):
    rows = [(basket, [1 + item % 4 / 4 for item in basket]) for basket in baskets]
    baskets_df = spark.createDataFrame(
        rows, "items array<bigint>, weights array<double>"
    )
    counts = Counter(
        pair
        for basket in baskets
        for pair in combinations_with_replacement(sorted(basket), 2)
    )
    assert_rows_equal(
        pair_totals(baskets_df, "items"),
        [(*pair, float(count)) for pair, count in counts.items()],
    )
    weighted_totals = [
        (a, b, count * (1 + a % 4 / 4) * (1 + b % 4 / 4))
        for (a, b), count in counts.items()
    ]
    assert_rows_equal(pair_totals(baskets_df, "items", "weights"), weighted_totals)


def test_pair_totals_handle_catalogue_too_large_for_dense_matrix(spark):
    baskets_df = spark.range(60_000, numPartitions=1).selectExpr(
        "array(id + 1, id) AS items"
    )
    assert (
        pair_totals(baskets_df, "items")
        .where("item_b = item_a + 1 AND total = 1")
        .count()
        == 60_000
    )


def test_frequent_itemsets_are_complete_when_split_across_tasks(spark, baskets):
    filtered_baskets = [
        sorted(item for item in basket if item < 11 or item == 2**40)
        for basket in baskets
    ]
    counts = Counter(
        itemset
        for basket in filtered_baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    baskets_df = spark.createDataFrame(
        [(basket,) for basket in baskets], "items array<bigint>"
    )
    result_df = find_frequent_itemsets(
        baskets_df, "items", min_baskets=12, max_size=4, sets_per_task=100
    )
    assert_rows_equal(
        result_df,
        [(list(itemset), count) for itemset, count in counts.items() if count >= 12],
    )


def _make_monthly_series(spark, **series):
    months = [
        date(year, month, 1) for year in range(2006, 2010) for month in range(1, 13)
    ]
    rows = [
        (name, month, float(y))
        for name, values in series.items()
        for month, y in zip(months, values)
    ]
    return spark.createDataFrame(rows, "name string, period date, y double")


def test_forecast_matches_least_squares_with_trend_and_month_dummies(spark):
    values = np.random.default_rng(5).normal(100, 20, 43) + np.arange(43)
    design, forecast_features = (
        np.column_stack([t, np.eye(12)[t % 12]])
        for t in (np.arange(43), np.array([61]))
    )
    coefficients, (rss,), *_ = np.linalg.lstsq(design, values)
    leverage = (
        forecast_features @ np.linalg.pinv(design.T @ design) @ forecast_features.T
    ).item()
    prediction = (forecast_features @ coefficients).item()
    margin = 1.959963984540054 * math.sqrt(rss / (43 - 13) * (1 + leverage))

    series_df = _make_monthly_series(
        spark, noisy=values, straight=100 + 2 * np.arange(36), short=np.ones(12)
    )
    result_df = forecast_series(series_df, ["name"], "y", [date(2011, 2, 1)]).select(
        "name", "forecast", "lower", "upper"
    )
    expected_noisy_row = ("noisy", prediction, prediction - margin, prediction + margin)
    assert_rows_equal(
        result_df,
        [
            expected_noisy_row,
            ("straight", 222.0, 222.0, 222.0),
            ("short", None, None, None),
        ],
    )


def test_shrinkage_removes_spurious_trend_and_preserves_real_trend(spark):
    series_df = _make_monthly_series(
        spark, blip=[0] * 40 + [9] + [0] * 7, straight=100 + 2 * np.arange(36)
    )
    result_df = forecast_series(
        series_df, ["name"], "y", [date(2011, 2, 1)], shrink_trend=True
    )
    assert_rows_equal(
        result_df.select("name", "forecast"), [("blip", 0.0), ("straight", 222.0)]
    )
