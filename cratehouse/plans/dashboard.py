"""Publishing of all management report tables from a consistent warehouse snapshot."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cratehouse.errors import require_equal
from cratehouse.functions.measures import sum_measures
from cratehouse.operators.series import period_start
from cratehouse.operators.sizes import can_broadcast_dimension
from cratehouse.reports import customers, products, regions, sales, sellers
from cratehouse.scratch import materialize
from cratehouse.session import run_concurrently
from cratehouse.sources.store import TableStore
from cratehouse.warehouse.star import Star

Report = Callable[[Star], DataFrame]

# Reports are grouped by the grain of the sales data they need.
BY_PRODUCT_AND_MONTH: dict[str, Report] = {
    "rpt_sales_trend": sales.sales_trend,
    "rpt_seasonality": sales.seasonality,
    "rpt_liters_vs_units": sales.liters_vs_units,
    "rpt_sales_forecast": sales.sales_forecast,
    "rpt_presentation_mix": products.presentation_mix,
    "rpt_discontinue_candidates": products.discontinue_candidates,
    "rpt_diet_trend": products.diet_trend,
    "rpt_container_trend": products.container_trend,
    "rpt_category_peak_months": products.category_peak_months,
}
BY_CUSTOMER: dict[str, Report] = {
    "rpt_retail_pareto": customers.retail_pareto,
    "rpt_customer_age_group": customers.customer_age_groups,
}
BY_REGION: dict[str, Report] = {
    "rpt_region_ranking": regions.region_ranking,
    "rpt_category_mix_by_region": regions.category_mix_by_region,
}
BY_SELLER: dict[str, Report] = {
    "rpt_employee_gender": sellers.employee_gender,
    "rpt_employee_age_gender": sellers.employee_age_gender,
    "rpt_employee_tenure": sellers.employee_tenure,
    "rpt_promising_sellers": sellers.promising_sellers,
}
BY_INVOICE: dict[str, Report] = {"rpt_customer_activity": customers.customer_activity}
REPORTS = (*BY_PRODUCT_AND_MONTH, *BY_CUSTOMER, *BY_REGION, *BY_SELLER, *BY_INVOICE)

# Each of these reports covers all sales, so their total amounts must match.
_COMPLETE_BREAKDOWNS = (
    "rpt_customer_age_group",
    "rpt_category_mix_by_region",
    "rpt_employee_gender",
)


def publish_reports(star: Star, store: TableStore) -> dict[str, DataFrame]:
    """Replace all 18 report tables together and return them by name.

    Reports are staged from one sales snapshot and reconciled before any is published, so a failure leaves the
    previous dashboard intact. 17 reports share a single scan of the sales; the remaining one needs its own.
    """
    star = star.pinned()
    with store.replacing(*REPORTS) as staging_store:

        def write_report(name: str, report: Report, source: Star) -> None:
            staging_store.overwrite(name, report(source))

        def write_report_groups(*groups: tuple[dict[str, Report], Star]) -> None:
            writes = [
                partial(write_report, *entry, source)
                for reports, source in groups
                for entry in reports.items()
            ]
            run_concurrently(store.spark, writes)

        def write_aggregate_reports() -> None:
            write_report_groups(
                *zip(
                    (BY_CUSTOMER, BY_REGION, BY_SELLER, BY_PRODUCT_AND_MONTH),
                    _build_aggregate_stars(star),
                )
            )

        run_concurrently(
            store.spark,
            [write_aggregate_reports, partial(write_report_groups, (BY_INVOICE, star))],
        )
        require_same_amount(staging_store)
    return {name: store.read(name) for name in REPORTS}


def require_same_amount(store: TableStore, *others: str) -> None:
    """Require matching total amounts across the reports that cover all sales and any tables in ``others``."""
    table_names = (*_COMPLETE_BREAKDOWNS, *others)
    amount_dfs = [store.read(name).agg(*sum_measures("amount")) for name in table_names]
    totals = [row.amount for row in reduce(DataFrame.union, amount_dfs).collect()]
    require_equal(f"totals of {table_names}", totals, totals[:1] * len(totals))


def publish_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every report on the warehouse or staged tables in ``data_dir`` and count the rows of each."""
    tables = publish_reports(
        Star.open(spark, data_dir), TableStore.at(spark, output_dir)
    )
    counts = [
        df.selectExpr(f"'{name}' AS report_name", "count(*) AS row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, counts)


def _build_aggregate_stars(star: Star) -> list[Star]:
    """Build stars pre-aggregated by customer, by region and category, by seller and year, and by product and month.

    Monthly and yearly aggregates use the first day of the period as their ``sale_date``.
    """
    star_with_periods = star.attach(
        month_start=period_start("sale_date", "month"),
        year_start=period_start("sale_date", "year"),
    )
    by_customer = ("customer_key", "age_group")
    by_region = ("region", "category")
    if not can_broadcast_dimension(star.lookups.located_customers):
        # Defer the region join until after aggregation; one customer-and-category aggregate serves both groups.
        by_customer = by_region = ("customer_key", "category", "age_group")
    by_seller = ("employee_key", "employee_age", "employee_tenure", "year_start")
    groupings = [by_customer, by_region, by_seller, ("product_key", "month_start")]
    distinct_groupings = list(dict.fromkeys(groupings))
    date_renames = {"month_start": "sale_date", "year_start": "sale_date"}
    totals = [
        df.withColumnsRenamed(date_renames)
        for df in star_with_periods.totals_by_each(distinct_groupings)
    ]
    writes = [partial(materialize, df, "summary") for df in totals]
    aggregates = dict(
        zip(distinct_groupings, run_concurrently(star.lines.sparkSession, writes))
    )
    return [replace(star, lines=aggregates[by]) for by in groupings]
