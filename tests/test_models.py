"""Test the models against brute-force reference fits and holdout sales."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest

from cratehouse import Star
from cratehouse.errors import ReconciliationError
from cratehouse.models import (
    demand,
    lapse,
    recommendations,
    regressions,
    segments,
    substitution,
)
from tests import awkward
from tests.support import ask, assert_rows_equal, write_inputs


@pytest.fixture
def star(spark, medium_dir):
    return Star.from_staging(spark, medium_dir)


def _exclude_last_year(star):
    return star.where("sale_date < '2009-01-01'")


def _build_star(spark, input_dir, purchases):
    """Build a Star from (date, customer, product, units) tuples and the edge-case catalogue."""
    sales_rows = [
        (n, 1, day, customer, 1, product, units)
        for n, (day, customer, product, units) in enumerate(purchases)
    ]
    tables = awkward.TABLES | {"sales_history": sales_rows, "sales_current": []}
    return Star.from_staging(spark, write_inputs(input_dir, **tables))


@pytest.mark.parametrize(
    "job",
    [
        demand.run_forecast_product_region,
        demand.run_forecast_backtest,
        segments.run_segment_customers,
        lapse.run_predict_customer_lapse,
        recommendations.run_recommend_products,
    ],
)
def test_empty_sales_return_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_product_forecasts_are_within_bounds_and_near_historical_mean(
    spark, medium_dir
):
    historical_mean_sql = """
        SELECT product_key, region, make_date(2011, m, 1), coalesce(sum(quantity) FILTER (month(period) = m), 0) / 4
        FROM (SELECT *, unnest([1, 2, 3]) AS m FROM dated_facts WHERE product_key <> -1) GROUP BY ALL"""
    result_df = demand.run_forecast_product_region(spark, medium_dir)
    assert_rows_equal(
        result_df.select("product_key", "region", "period", "past_mean"),
        ask(medium_dir, historical_mean_sql),
    )
    rows = result_df.collect()
    assert all(0 <= row.lower <= row.forecast <= row.upper < np.inf for row in rows)
    assert sum(abs(row.forecast - row.past_mean) for row in rows) <= 0.3 * sum(
        abs(row.past_mean) for row in rows
    )


def test_forecast_reproduces_exact_yearly_seasonality(spark, tmp_path):
    purchases = [
        (date(year, month, 9), 1, 2, 10 * month)
        for year in range(2006, 2010)
        for month in range(1, 13)
    ]
    result_df = demand.forecast_product_region(
        _build_star(spark, tmp_path, purchases)
    ).select("period", "lower", "upper")
    assert_rows_equal(
        result_df,
        [(date(2011, month, 1), 10.0 * month, 10.0 * month) for month in (1, 2, 3)],
    )


def test_backtest_has_no_leakage_and_is_no_worse_than_seasonal_naive(star, medium_dir):
    actuals_sql = """
        SELECT region, category, make_date(2009, month(period), 1), coalesce(sum(amount) FILTER (year = 2009), 0),
               coalesce(sum(amount) FILTER (year = 2008), 0)
        FROM dated_facts WHERE 'Unknown' NOT IN (region, category) GROUP BY ALL"""
    result_df = demand.forecast_backtest(star)
    assert_rows_equal(result_df.drop("forecast"), ask(medium_dir, actuals_sql))
    rows = result_df.collect()
    naive_error = sum(abs(row.naive - row.actual) for row in rows)
    assert sum(abs(row.forecast - float(row.actual)) for row in rows) <= naive_error
    assert_rows_equal(
        demand.forecast_backtest(_exclude_last_year(star)).drop("actual"),
        result_df.drop("actual").collect(),
    )


@pytest.mark.parametrize("inputs", ["awkward_dir", "medium_dir"])
def test_seller_coefficients_match_least_squares_on_all_observations(
    spark, request, inputs
):
    input_dir = request.getfixturevalue(inputs)
    observations_sql = """
        SELECT 1, employee_age, employee_tenure, employee_tenure ** 2, gender = 'F', sum(amount) FROM described_facts
        WHERE amount IS NOT NULL AND employee_age IS NOT NULL AND employee_tenure IS NOT NULL AND gender IN ('F', 'M')
        GROUP BY employee_key, sale_date, employee_age, employee_tenure, gender"""
    observations = np.array(ask(input_dir, observations_sql), float)
    rows = regressions.run_seller_performance(spark, input_dir).collect()
    assert [(row.term, row.observations) for row in rows] == [
        (term, len(observations)) for term in regressions.SELLER_TERMS
    ]
    assert [row.coefficient for row in rows] == pytest.approx(
        np.linalg.lstsq(observations[:, :-1], observations[:, -1])[0]
    )


def test_seller_coefficients_are_null_when_features_are_collinear(star, medium_dir):
    female_seller_sql = "SELECT mode(employee_key) FROM dated_facts WHERE gender = 'F' AND employee_age + employee_tenure > 0"
    ((seller,),) = ask(medium_dir, female_seller_sql)
    rows = regressions.seller_performance(
        star.where(f"employee_id = {seller}")
    ).collect()
    assert len(rows) == 5 and all(
        row.coefficient is None and row.observations > 0 for row in rows
    )


def test_segmentation_converges_beats_top_category_baseline_and_is_partition_invariant(
    star, medium_dir
):
    result_df = segments.segment_customers(star)
    share_template = (
        "coalesce(sum(quantity) FILTER (category = '{}'), 0) / sum(quantity)"
    )
    shares_sql = ", ".join(map(share_template.format, segments.SHARE_COLUMNS))
    purchases_sql = "described_facts WHERE quantity > 0 AND customer_key <> -1 AND category <> 'Unknown'"
    assert_rows_equal(
        result_df.drop("segment"),
        ask(
            medium_dir,
            f"SELECT customer_key, {shares_sql} FROM {purchases_sql} GROUP BY ALL",
        ),
    )

    result_matrix = np.array(result_df.drop("customer_key").collect())
    points = result_matrix[:, :-1]
    cluster_labels = result_matrix[:, -1].astype(int)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_inertia(labels):
        return compute_squared_distances(labels)[np.arange(len(points)), labels].sum()

    assert (
        compute_squared_distances(cluster_labels).argmin(axis=1) == cluster_labels
    ).mean() >= 0.99
    assert compute_inertia(cluster_labels) <= compute_inertia(points.argmax(axis=1))
    assert_rows_equal(
        segments.segment_customers(replace(star, lines=star.lines.repartition(7))),
        result_df.collect(),
    )


def test_segmentation_raises_when_not_converged(star):
    with pytest.raises(ReconciliationError, match="settle"):
        segments.segment_customers(star, tolerance=0, max_passes=2)


def test_lapse_training_includes_oldest_cohort(spark, tmp_path):
    lapsed_purchases = [(date(2006, 3, 1), customer, 1, 1) for customer in range(10)]
    result_df = lapse.predict_customer_lapse(
        _build_star(spark, tmp_path, [*lapsed_purchases, (date(2008, 3, 1), 20, 1, 1)])
    )
    assert result_df.first().probability > 0.9


def test_lapse_auc_is_no_worse_than_recency_baseline_without_leakage(star, medium_dir):
    def get_outcomes(year):
        query = f"""
            SELECT customer_key, DATE '{year}-12-31' - max(sale_date) FILTER (year = {year}),
                   NOT bool_or(year = {year + 1})
            FROM dated_facts WHERE customer_key <> -1 GROUP BY ALL HAVING bool_or(year = {year})"""
        return ask(medium_dir, query)

    result_df = lapse.predict_customer_lapse(star)
    assert_rows_equal(result_df.drop("probability"), get_outcomes(2008))
    result_pdf = pd.DataFrame(result_df.collect(), columns=result_df.columns)

    def compute_auc(score):
        lapsed_count = result_pdf.lapsed.sum()
        return (score.rank()[result_pdf.lapsed].mean() - (lapsed_count + 1) / 2) / (
            len(result_pdf) - lapsed_count
        )

    assert compute_auc(result_pdf.probability) >= compute_auc(result_pdf.recency_days)
    assert result_pdf.probability.mean() == pytest.approx(
        np.mean([row[2] for row in get_outcomes(2007)]), abs=0.03
    )
    without_holdout_df = lapse.predict_customer_lapse(_exclude_last_year(star))
    assert_rows_equal(
        without_holdout_df.drop("lapsed"), result_df.drop("lapsed").collect()
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    star, medium_dir
):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    purchases_sql = """
        SELECT customer_key, product_key, year FROM dated_facts
        WHERE quantity > 0 AND -1 NOT IN (customer_key, product_key)"""
    for customer, product, year in ask(medium_dir, purchases_sql):
        (train_purchases if year < 2009 else holdout_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    rows = sorted(recommendations.recommend_products(star).collect())
    rows_by_customer = defaultdict(list)
    for row in rows:
        rows_by_customer[row.customer_key].append(row)
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        candidates = [product for product in best_sellers if product not in purchased]
        recommended = {row.product_key for row in rows_by_customer[customer]}
        scores = [row.score for row in rows_by_customer[customer]]
        assert [row.position for row in rows_by_customer[customer]] == list(
            range(1, len(candidates[:5]) + 1)
        )
        assert (
            len(recommended) == len(scores)
            and recommended <= set(candidates)
            and scores == sorted(scores, reverse=True)
        )
        hits += bool(recommended & holdout_purchases[customer])
        baseline_hits += bool(set(candidates[:5]) & holdout_purchases[customer])
    assert hits >= 1.15 * baseline_hits
    assert (
        sorted(recommendations.recommend_products(_exclude_last_year(star)).collect())
        == rows
    )


def test_recommendations_match_customer_product_group_in_large_catalogue(
    spark, tmp_path
):
    rng, day = random.Random(0), date(2007, 1, 1)
    baskets = [
        rng.sample(range(customer % 10, 10_000, 10), 200) for customer in range(500)
    ]
    tables = {
        "raw_products": [
            (product, "", "Cola", "N", "330", "can") for product in range(10_000)
        ],
        "raw_customers": [(customer, customer, *[None] * 6) for customer in range(500)],
        "sales_history": [
            (1, 1, day, customer, 1, product, 1)
            for customer, basket in enumerate(baskets)
            for product in basket
        ],
    }
    rows = recommendations.run_recommend_products(
        spark, write_inputs(tmp_path, **tables)
    ).collect()
    assert len(rows) == 5 * 500 and all(
        row.product_key % 10 == row.customer_key % 10 for row in rows
    )


def test_missing_price_is_not_treated_as_zero(spark, tmp_path):
    unpriced_juice = 8
    juice = 3
    day = date(2007, 12, 5)
    star = _build_star(
        spark,
        tmp_path,
        [(day, 1, unpriced_juice, 1), (day, 1, juice, 1), (None, 1, juice, 9)],
    )
    amount_changes = {
        row[:2]: row.amount_change
        for row in substitution.demand_transfer(star).collect()
    }
    (price,) = star.where(f"product_id = {juice}").totals([], ["amount"]).first()
    assert amount_changes.pop((juice, None)) == pytest.approx(
        -5 * float(price)
    ) and set(amount_changes.values()) == {None}


def test_demand_transfers_to_copurchased_products_and_loyal_demand_is_lost(
    spark, tmp_path
):
    beer = 0
    other_beer = 5
    cola = 1
    withdrawn_cola = 9
    day = date(2009, 12, 5)
    switcher_sales = [(day, 1, beer, 1), (day, 1, other_beer, 1)]
    loyal_sales = [(day, 2, beer, 3)] * 3
    cola_sales = [(date(2009, 2, 1), 2, withdrawn_cola, 6), (day, 2, cola, 4)]
    result_df = substitution.demand_transfer(
        _build_star(spark, tmp_path, switcher_sales + loyal_sales + cola_sales)
    ).drop("amount_change")
    beer_transfers = [(beer, other_beer, 0.25, 2.5), (beer, None, 0.75, 7.5)]
    other_beer_transfers = [(other_beer, beer, 1.0, 1.0), (other_beer, None, 0.0, 0.0)]
    cola_transfers = [
        (cola, None, 1.0, 4.0),
        (withdrawn_cola, cola, 1.0, 6.0),
        (withdrawn_cola, None, 0.0, 0.0),
    ]
    assert_rows_equal(result_df, beer_transfers + other_beer_transfers + cola_transfers)


def test_predicted_substitutes_match_purchases_after_product_withdrawal(
    spark, large_dir
):
    observed_shares_sql = """
        WITH bought AS (FROM dated_facts WHERE quantity > 0 AND -1 NOT IN (customer_key, product_key)),
        former AS (
            SELECT product_key AS withdrawn, customer_key, category FROM bought
            QUALIFY max(year) OVER (PARTITION BY product_key) < 2009),
        later AS (
            SELECT customer_key, category, product_key, 1 / count(*) OVER (PARTITION BY customer_key, category) AS part
            FROM bought WHERE year = 2009)
        SELECT withdrawn, product_key, sum(part) / sum(sum(part)) OVER (PARTITION BY withdrawn)
        FROM former JOIN later USING (customer_key, category) GROUP BY withdrawn, product_key"""
    market_shares_sql = """
        WITH sold AS (SELECT category, product_key, count(*) AS lines FROM dated_facts WHERE year < 2009 GROUP BY ALL)
        SELECT a.product_key, b.product_key, b.lines FROM sold a JOIN sold b USING (category)"""
    observed = {
        (withdrawn, substitute): share
        for withdrawn, substitute, share in ask(large_dir, observed_shares_sql)
    }

    def compute_overlap(predictions, withdrawn):
        shares = {
            row[:2]: row[2]
            for row in predictions
            if row[0] == withdrawn and row[1] not in (None, withdrawn)
        }
        return sum(
            min(share / sum(shares.values()), observed.get(pair, 0))
            for pair, share in shares.items()
        )

    holdout_predictions = substitution.demand_transfer(
        _exclude_last_year(Star.from_staging(spark, large_dir))
    ).collect()
    full_predictions = substitution.run_demand_transfer(spark, large_dir).collect()
    baseline = ask(large_dir, market_shares_sql)
    assert observed
    for withdrawn in {product for product, _ in observed}:
        for predicted in (holdout_predictions, full_predictions):
            assert compute_overlap(predicted, withdrawn) >= max(
                0.8, compute_overlap(baseline, withdrawn)
            )
