"""Test that sketches and samples match exact results within their stated error bounds."""

import math
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import accumulate

import pytest

from cratehouse.analytics import extracts, sketches
from tests.support import ask, assert_rows_equal, write_inputs


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customer_counts_are_within_tolerance(spark, folder):
    exact_query = """
        SELECT grain, date_trunc(grain, sale_date)::DATE, region, category, count(*), count(DISTINCT customer_key)
        FROM (SELECT *, unnest(['month', 'year']) AS grain FROM dated_facts WHERE customer_key <> -1) GROUP BY ALL"""
    exact_counts = {row[:5]: row[5] for row in ask(folder, exact_query)}
    approx_counts = {
        row[:5]: row[5]
        for row in sketches.run_active_customers(spark, folder).collect()
    }
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[key] - count) <= max(0.05 * count, 2)
        for key, count in exact_counts.items()
    )


def test_quantiles_are_observed_amounts_within_rank_error(spark, folder):
    groups = ask(
        folder,
        "SELECT year, category, list(amount) FROM dated_facts WHERE amount IS NOT NULL GROUP BY ALL",
    )
    amounts = {(year, category): values for year, category, values in groups}
    quantiles = sketches.run_line_amount_quantiles(spark, folder).collect()
    assert sorted(row[:3] for row in quantiles) == sorted(
        (*key, percentile) for key in amounts for percentile in (50, 90, 99)
    )
    for year, category, percentile, count, amount in quantiles:
        values = amounts[year, category]
        assert count == len(values) and amount in values
        assert (
            sum(value < amount for value in values)
            <= (percentile / 100 + 0.002) * count + 1
        )
        assert (
            sum(value <= amount for value in values)
            >= (percentile / 100 - 0.002) * count - 1
        )


def test_quantiles_preserve_amounts_beyond_double_precision(spark, tmp_path):
    sale_date = date(2007, 1, 1)
    units = 2**31 - 1
    price = Decimal("999999.99")
    tables = {
        "sales_history": [(1, 1, sale_date, 1, 1, 1, units)],
        "raw_prices": [(1, sale_date, price, None)],
    }
    input_dir = write_inputs(
        tmp_path, raw_products=[(1, "", "Cola", "N", "330", "can")], **tables
    )
    assert_rows_equal(
        sketches.run_line_amount_quantiles(spark, input_dir).select("amount"),
        [(units * price,)] * 3,
    )


def test_concentration_is_bounded_by_shares_at_adjacent_ranks(spark, folder):
    totals_query = """
        SELECT sum(amount) AS spent FROM described_facts WHERE customer_type = 'R'
        GROUP BY customer_key HAVING spent > 0"""
    running_totals = [
        0,
        *accumulate(
            sorted((spent for (spent,) in ask(folder, totals_query)), reverse=True)
        ),
    ]
    deciles = sorted(sketches.run_concentration_by_tenths(spark, folder).collect())
    assert [row[:2] for row in deciles] == [
        (percent, len(running_totals) - 1) for percent in range(10, 100, 10)
    ]
    for percent, count, share in deciles:
        lower, upper = (
            float(running_totals[round_fn(count * percent / 100)] / running_totals[-1])
            for round_fn in (math.floor, math.ceil)
        )
        assert lower - 1e-6 <= share <= upper + 1e-6


def test_sample_contains_whole_invoices_and_is_independent_of_row_order(spark, folder):
    lines = ask(folder, "FROM sales_lines")
    sample = extracts.run_invoice_sample(spark, folder).collect()
    sampled_keys = {line[:2] for line in sample}
    assert Counter(map(tuple, sample)) == Counter(
        line for line in lines if line[:2] in sampled_keys
    )
    for system, count in Counter(
        system for system, _ in {line[:2] for line in lines}
    ).items():
        assert abs(
            sum(sampled_system == system for sampled_system, _ in sampled_keys)
            - count / 10
        ) <= 1 + 1.5 * math.sqrt(count)
    assert_rows_equal(
        extracts.sample_invoices(
            extracts.run_union_sales(spark, folder).repartition(5), 0.1
        ),
        sample,
    )
