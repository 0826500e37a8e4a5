"""Test that each job expressible in SQL returns the same columns, types and rows as its reference query."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from cratehouse.analytics import (
    audits,
    baskets,
    diagnostics,
    drilldowns,
    extracts,
    loyalty,
    networks,
    sketches,
    timeliness,
)
from cratehouse.models import demand, regressions, substitution
from cratehouse.plans import append, repairs, warehouse
from cratehouse.reports import customers, products, regions, sales, sellers, stock
from cratehouse.session import temporary_settings
from cratehouse.sources import flat_files
from cratehouse.streaming import facts, repeats, spells, totals
from tests.support import assert_agrees

REFERENCE_QUERIES = {
    flat_files.run_scan_flat_file: "sources/stock_lines",
    extracts.run_sales_archive: "analytics/sales_archive",
    warehouse.load_dim_customer: "warehouse/dim_customer",
    warehouse.load_dim_employee: "warehouse/dim_employee",
    warehouse.load_dim_category: "warehouse/dim_category",
    warehouse.load_dim_presentation: "warehouse/dim_presentation",
    warehouse.load_dim_product: "warehouse/dim_product",
    warehouse.load_fact_sales: "warehouse/fact_sales",
    warehouse.load_fact_stock: "warehouse/fact_stock",
    warehouse.load_warehouse: "plans/warehouse_summary",
    append.append_fact_sales: "plans/sales_by_batch",
    repairs.restate_late_prices: "plans/repriced_sales",
    extracts.run_cleaned_customer_records: "warehouse/customer_records",
    extracts.run_conformed_sales: "analytics/conformed_sales",
    extracts.run_union_sales: "warehouse/sales_lines",
    extracts.run_customer_members: "warehouse/dim_customer",
    extracts.run_filtered_sales: "analytics/filtered_sales",
    extracts.run_located_customer_records: "analytics/located_customer_records",
    extracts.run_keyed_sales: "analytics/keyed_sales",
    extracts.run_prices_in_force: "analytics/prices_in_force",
    extracts.run_prices_with_fallback: "analytics/prices_with_fallback",
    extracts.run_flat_products: "warehouse/flat_products",
    extracts.run_described_sales: "analytics/described_sales",
    extracts.run_markets: "analytics/markets",
    extracts.run_keyed_markets: "analytics/keyed_markets",
    extracts.run_sale_ages: "analytics/sale_ages",
    extracts.run_sale_tenures: "analytics/sale_tenures",
    extracts.run_sale_age_groups: "analytics/sale_age_groups",
    extracts.run_seller_age_bins: "analytics/seller_age_bins",
    extracts.run_sale_calendar: "analytics/sale_calendar",
    extracts.run_sale_amounts: "analytics/sale_amounts",
    extracts.run_sale_liters: "analytics/sale_liters",
    sales.run_sales_trend: "reports/sales_trend",
    sales.run_seasonality: "reports/seasonality",
    sales.run_liters_vs_units: "reports/liters_vs_units",
    sales.run_sales_forecast: "reports/sales_forecast",
    products.run_presentation_mix: "reports/presentation_mix",
    products.run_discontinue_candidates: "reports/discontinue_candidates",
    products.run_diet_trend: "reports/diet_trend",
    products.run_container_trend: "reports/container_trend",
    products.run_category_peak_months: "reports/category_peak_months",
    customers.run_customer_activity: "reports/customer_activity",
    customers.run_customer_age_groups: "reports/customer_age_groups",
    customers.run_retail_pareto: "reports/retail_pareto",
    regions.run_region_ranking: "reports/region_ranking",
    regions.run_category_mix_by_region: "reports/category_mix_by_region",
    sellers.run_employee_gender: "reports/employee_gender",
    sellers.run_employee_age_gender: "reports/employee_age_gender",
    sellers.run_employee_tenure: "reports/employee_tenure",
    sellers.run_promising_sellers: "reports/promising_sellers",
    stock.run_stock_inbound: "reports/stock_inbound",
    drilldowns.run_sales_overview: "analytics/sales_overview",
    drilldowns.run_seller_series: "analytics/seller_series",
    drilldowns.run_state_ranking: "analytics/state_ranking",
    drilldowns.run_product_shares: "analytics/product_shares",
    drilldowns.run_category_growth: "analytics/category_growth",
    drilldowns.run_concentration_curve: "analytics/concentration_curve",
    drilldowns.run_best_customers: "analytics/best_customers",
    drilldowns.run_best_customers_by_region: "analytics/best_customers_by_region",
    drilldowns.run_sales_cube: "analytics/sales_cube",
    drilldowns.run_year_to_date_sales: "analytics/year_to_date_sales",
    audits.run_unknown_members: "analytics/unknown_members",
    audits.run_price_coverage: "analytics/price_coverage",
    audits.run_repeated_lines: "analytics/repeated_lines",
    audits.run_staged_values: "analytics/staged_values",
    timeliness.run_calendar_coverage: "analytics/calendar_coverage",
    timeliness.run_sales_before_hire: "analytics/sales_before_hire",
    timeliness.run_recording_delays: "analytics/recording_delays",
    diagnostics.run_price_volume_bridge: "analytics/price_volume_bridge",
    diagnostics.run_region_category_independence: "analytics/region_category_independence",
    diagnostics.run_age_group_drift: "analytics/age_group_drift",
    diagnostics.run_invoice_size_percentiles: "analytics/invoice_size_percentiles",
    diagnostics.run_daily_sales_outliers: "analytics/daily_sales_outliers",
    loyalty.run_customer_cohorts: "analytics/customer_cohorts",
    loyalty.run_customer_rfm_scores: "analytics/customer_rfm_scores",
    loyalty.run_customer_reorder_gaps: "analytics/customer_reorder_gaps",
    loyalty.run_rolling_active_customers: "analytics/rolling_active_customers",
    baskets.run_product_pair_affinity: "analytics/product_pair_affinity",
    baskets.run_frequent_product_sets: "analytics/frequent_product_sets",
    baskets.run_discontinue_exposure: "analytics/discontinue_exposure",
    networks.run_duplicate_customers: "analytics/duplicate_customers",
    networks.run_seller_account_groups: "analytics/seller_account_groups",
    sketches.run_heavy_buyers: "analytics/heavy_buyers",
    demand.run_smooth_monthly_demand: "models/smoothed_demand",
    regressions.run_price_elasticity: "models/price_elasticity",
    substitution.run_demand_transfer: "models/demand_transfer",
    facts.run_sales_fact: "streaming/live_sales",
    facts.run_stock_fact: "streaming/live_stock",
    totals.run_daily_category_sales: "streaming/daily_category_sales",
    totals.run_seller_leaderboard: "streaming/seller_leaderboard",
    repeats.run_distinct_lines: "streaming/distinct_lines",
    spells.run_buying_spells: "streaming/buying_spells",
}

# Every job runs on three staging datasets. Jobs that call Star.open also run on a loaded warehouse.
CASES = [
    (job, source)
    for job in REFERENCE_QUERIES
    for source in ("samples", "awkward", "empty")
]
CASES += [
    (job, "warehouse")
    for job in REFERENCE_QUERIES
    if "Star.open" in inspect.getsource(job)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, awkward_dir, empty_dir, loaded):
    """Return a future for each selected case. Cases run concurrently because one small job leaves most cores idle."""
    staging_dirs = {
        "samples": small_dir,
        "awkward": awkward_dir,
        "empty": empty_dir,
        "warehouse": awkward_dir,
    }

    def run_and_compare(job, source):
        result_df = job(
            spark, loaded.folder if source == "warehouse" else staging_dirs[source]
        )
        assert_agrees(result_df, staging_dirs[source], REFERENCE_QUERIES[job])

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["job"], case["source"]): pool.submit(run_and_compare, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize(("job", "source"), CASES)
def test_job_matches_reference_query(comparisons, job, source):
    comparisons[job, source].result()


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs)


@parametrize_jobs(
    warehouse.load_fact_sales,
    extracts.run_described_sales,
    extracts.run_filtered_sales,
    drilldowns.run_sales_overview,
    customers.run_customer_activity,
    sellers.run_employee_age_gender,
    loyalty.run_rolling_active_customers,
    networks.run_seller_account_groups,
    regressions.run_price_elasticity,
    facts.run_sales_fact,
    totals.run_seller_leaderboard,
)
def test_job_matches_reference_when_tables_exceed_broadcast_threshold(
    spark, awkward_dir, nothing_is_small, job
):
    assert_agrees(job(spark, awkward_dir), awkward_dir, REFERENCE_QUERIES[job])


@parametrize_jobs(
    extracts.run_described_sales,
    totals.run_daily_category_sales,
    spells.run_buying_spells,
)
def test_job_matches_reference_in_non_default_time_zone_with_ansi_disabled(
    spark, awkward_dir, job
):
    settings = {
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.sql.ansi.enabled": "false",
    }
    with temporary_settings(spark, settings):
        assert_agrees(job(spark, awkward_dir), awkward_dir, REFERENCE_QUERIES[job])
