"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pytest

from cratehouse import Star, Years
from cratehouse.analytics import extracts
from cratehouse.operators.sizes import (
    BROADCAST_LIMIT_CONF,
    fits_broadcast_limit,
    source_bytes,
)
from cratehouse.reports import products, regions, sales
from cratehouse.session import temporary_settings
from tests.support import get_physical_plan


@pytest.fixture
def star(spark, small_dir):
    return Star.from_staging(spark, small_dir)


def get_scanned_tables(df):
    return sorted(re.findall(r"Location: .*/(\w+)\.parquet", get_physical_plan(df)))


def test_report_scans_sales_once_and_only_required_dimensions(star):
    assert get_scanned_tables(products.presentation_mix(star)) == [
        "raw_products",
        "sales_current",
        "sales_history",
    ]
    assert get_scanned_tables(sales.sales_forecast(star)) == [
        "raw_prices",
        "raw_products",
        "sales_current",
        "sales_history",
    ]


def test_both_sales_scans_use_predicate_pushdown_and_column_pruning(star):
    plan = get_physical_plan(
        star.between(date(2008, 6, 1), date(2009, 7, 31)).totals([], ["quantity"])
    )
    assert (
        "GreaterThanOrEqual(sale_date,2008-06-01)" in plan
        and "GreaterThanOrEqual(sold_on,2008-06-01" in plan
    )
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "sale_date:date,quantity:int",
        "sold_on:timestamp_ntz,units:int",
    }


def test_year_filter_prunes_fact_partitions_without_joins(spark, loaded):
    amounts_df = (
        Star.open(spark, loaded.folder)
        .during(Years(2007, 2007))
        .totals(["age_group"], ["amount"])
    )
    assert re.search(
        r"PartitionFilters: .*sale_year#\d+ >= 2007", get_physical_plan(amounts_df)
    )
    assert "Join" not in get_physical_plan(amounts_df)


def test_small_dimensions_use_broadcast_joins(star):
    plan = get_physical_plan(extracts.described_sales(star))
    assert set(re.findall(r"\w+Join|Cartesian", plan)) == {"BroadcastHashJoin"}


def test_sales_are_aggregated_before_joining_large_customer_dimension(spark, star):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = regions.category_mix_by_region(star)
        assert re.search(
            r"SortMergeJoin.*\n.*Sort.*\n.*Exchange.*\n.*HashAggregate",
            get_physical_plan(report_df),
        )


def test_broadcast_limit_accounts_for_all_sources_and_growth_factor(spark, star):
    customers_df = star.lookups.located_customers
    assert source_bytes(customers_df) > source_bytes(star.lookups.customers)
    with temporary_settings(
        spark, {BROADCAST_LIMIT_CONF: str(source_bytes(customers_df))}
    ):
        assert fits_broadcast_limit(customers_df) and not fits_broadcast_limit(
            customers_df, growth=2
        )
