"""Run the end-to-end pipeline: stage the sources, load the warehouse and report across all source systems."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cratehouse.periods import SALES_YEARS
from cratehouse.plans.staging import stage_sources
from cratehouse.plans.warehouse import WarehouseLoader
from cratehouse.sources.databases import DatabaseTable
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.store import TableStore
from cratehouse.warehouse.star import MEASURES, Star


def refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    databases: Mapping[str, DatabaseTable] | None = None,
) -> DataFrame:
    """Rebuild staging and the warehouse, including new deliveries; return sales by region, category and gender.

    Tables are written to the ``staging`` and ``warehouse`` subfolders of ``output_dir``. The yearly totals are
    computed from the written warehouse.
    """
    root = TableStore.at(spark, output_dir).folder
    staging = TableStore(spark, f"{root}/staging")
    warehouse = TableStore(spark, f"{root}/warehouse")
    stage_sources(Inputs(spark, data_dir), staging, databases)
    WarehouseLoader(Inputs(spark, staging.folder), warehouse, deliveries=staging).run()
    sales = Star.from_warehouse(spark, warehouse.folder).during(SALES_YEARS)
    return sales.totals(
        ["region", "category", "gender", "year"], ["line_count", *MEASURES]
    )
