"""Load every source into the staging folder, untransformed, so the warehouse can be rebuilt at any time."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.errors import require_equal
from cratehouse.session import run_concurrently
from cratehouse.sources.databases import DatabaseTable, stage_sales_table
from cratehouse.sources.deliveries import quarantine_table_name, stage_input
from cratehouse.sources.flat_files import decode_stock
from cratehouse.sources.inputs import SCHEMAS, Inputs
from cratehouse.sources.store import TableStore
from cratehouse.sources.workbooks import decode_employees
from cratehouse.sources.xml_files import decode_customers

DECODERS = {
    "customer_files": decode_customers,
    "employee_files": decode_employees,
    "stock_files": decode_stock,
}


def stage_sources(
    inputs: Inputs,
    staging: TableStore,
    databases: Mapping[str, DatabaseTable] | None = None,
) -> None:
    """Overwrite all eleven staging tables, validating each against its source row count.

    Delivered files are decoded into records. A sales table listed in ``databases`` is read from that database.
    """
    inputs.require_apart_from(staging.folder)

    def stage_table(name: str) -> None:
        if databases and name in databases:
            stage_sales_table(staging, name, databases[name])
        elif name in DECODERS:
            stage_input(inputs, staging, name, DECODERS[name])
        else:
            source = inputs.read(name)
            staging.write(
                name,
                source,
                check=lambda written: require_equal(
                    f"rows of {name}", written.count(), source.count()
                ),
            )

    run_concurrently(staging.spark, [partial(stage_table, name) for name in SCHEMAS])


def staging_summary(staging: TableStore) -> DataFrame:
    """Return the row count and the number of quarantined files or lines for each staging table."""

    def count_rows(name: str, table: str, metric: str) -> DataFrame:
        return staging.read(table).selectExpr(
            f"'{name}' AS table_name", f"count(*) AS {metric}"
        )

    counts = [count_rows(name, name, "row_count") for name in SCHEMAS]
    counts += [
        count_rows(name, quarantine_table_name(name), "rejected_count")
        for name in DECODERS
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)
        .groupBy("table_name")
        .agg(
            *[
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("row_count", "rejected_count")
            ]
        )
    )


def load_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the inputs in ``data_dir`` into the staging folder ``output_dir`` and return the counts per table."""
    staging = TableStore.at(spark, output_dir)
    stage_sources(Inputs(spark, data_dir), staging)
    return staging_summary(staging)
