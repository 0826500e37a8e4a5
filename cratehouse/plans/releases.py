"""Atomically replace a live warehouse and all its reports, with support for rollback.

Reports that are pointed at the releases folder read the currently published release.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.errors import ReconciliationError, TableNotReadyError, require_equal
from cratehouse.functions.measures import MONEY_TYPE, sum_measures
from cratehouse.plans.checks import require_unique
from cratehouse.plans.dashboard import REPORTS, publish_reports, require_same_amount
from cratehouse.plans.warehouse import TABLES, WarehouseLoader, require_facts_complete
from cratehouse.session import run_concurrently
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.releases import ReleaseRegistry
from cratehouse.sources.store import TableStore
from cratehouse.warehouse.star import Star


def build_release(registry: ReleaseRegistry, staged: Inputs) -> int:
    """Write a new release's eight tables and 18 reports alongside the published release, and return its ID."""
    release_id = registry.begin()
    store = registry.store(release_id)
    WarehouseLoader(staged, store).run()
    publish_reports(Star.from_warehouse(store.spark, store.folder), store)
    return release_id


def publish_release(registry: ReleaseRegistry, release_id: int, staged: Inputs) -> None:
    """Validate a release as currently stored and switch readers to it. On failure, record the reason and raise."""
    store = registry.store(release_id)
    try:
        require_equal(
            "incomplete tables",
            [name for name in (*TABLES, *REPORTS) if not store.is_ready(name)],
            [],
        )
        dimensions = [store.read(name) for name in TABLES if name.startswith("dim_")]
        checks = [
            partial(require_unique, dimension, dimension.columns[0])
            for dimension in dimensions
        ]
        checks += [
            partial(require_facts_complete, store, staged),
            partial(require_same_amount, store, "fact_sales"),
        ]
        run_concurrently(store.spark, checks)
    except (ReconciliationError, TableNotReadyError) as error:
        registry.reject(release_id, str(error))
        raise
    registry.offer(release_id)


def release_summary(store: TableStore) -> DataFrame:
    """Return the row count of each table in a release, and its total ``amount`` if it has that column."""

    def summarize_table(name: str) -> DataFrame:
        table = store.read(name)
        amount = (
            sum_measures("amount")[0]
            if "amount" in table.columns
            else F.lit(None).cast(MONEY_TYPE).alias("amount")
        )
        return table.agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count"), amount
        )

    return reduce(DataFrame.union, map(summarize_table, (*TABLES, *REPORTS)))


def release_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse and reports as a new release, and publish it if it passes validation."""
    staged = Inputs(spark, data_dir)
    registry = ReleaseRegistry(spark, TableStore.at(spark, output_dir).folder)
    publish_release(registry, build_release(registry, staged), staged)
    return release_summary(registry.offered())


def roll_back_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back to the previous release in ``data_dir`` without rebuilding it."""
    registry = ReleaseRegistry(spark, data_dir)
    registry.roll_back()
    return release_summary(registry.offered())
