"""Upsert a new delivery into a stored dimension without reloading the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cratehouse.plans.staging import DECODERS
from cratehouse.plans.warehouse import WarehouseLoader
from cratehouse.session import run_concurrently
from cratehouse.sources.deliveries import quarantine_table_name, stage_input
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.store import TableStore
from cratehouse.warehouse.delivered import (
    delivered_customers,
    delivered_employees,
    upsert_members,
    filter_invalid_id_records,
)


def upsert_dimension(
    store: TableStore, name: str, updates: DataFrame, key: str
) -> DataFrame:
    """Upsert members into a stored dimension and return it with each member's ``outcome``.

    The merged rows are fully written to an intermediate table before the dimension is overwritten, so an
    interrupted run loses no data; see :func:`recover`.
    """
    merged = upsert_members(store.read(name), updates, key)
    outcomes = store.overwrite(f"{name}_merged", merged, label=store.label(name))
    _commit_merged_dimension(store, name)
    return outcomes


def recover(store: TableStore, name: str) -> bool:
    """Complete an upsert interrupted while overwriting the dimension; return whether the dimension is ready."""
    if not store.is_ready(name) and store.is_ready(f"{name}_merged"):
        _commit_merged_dimension(store, name)
    return store.is_ready(name)


def upsert_dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered XML records into the customer dimension, loading it first if it is missing."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    updates = delivered_customers(
        _prepare_upsert(inputs, store, "customer"), inputs.read("raw_geography")
    )
    return upsert_dimension(store, "dim_customer", updates, "customer_key")


def upsert_dim_employee(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered workbook rows into the employee dimension, loading it first if it is missing."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    updates = delivered_employees(_prepare_upsert(inputs, store, "employee"))
    return upsert_dimension(store, "dim_employee", updates, "employee_key")


def _commit_merged_dimension(store: TableStore, name: str) -> None:
    merged_table = f"{name}_merged"
    store.overwrite(
        name, store.read(merged_table).drop("outcome"), label=store.label(merged_table)
    )


def _prepare_upsert(inputs: Inputs, store: TableStore, person_type: str) -> DataFrame:
    """Stage a delivery, quarantine records with invalid IDs, and ensure the target dimension exists."""

    def stage_delivery() -> DataFrame:
        records, _ = stage_input(
            inputs, store, f"{person_type}_files", DECODERS[f"{person_type}_files"]
        )
        store.write(
            quarantine_table_name(f"{person_type}_records"),
            filter_invalid_id_records(records, f"{person_type}_id"),
        )
        return records

    def ensure_dimension() -> None:
        if not recover(store, f"dim_{person_type}"):
            getattr(WarehouseLoader(inputs, store), f"dim_{person_type}")()

    records, _ = run_concurrently(store.spark, [stage_delivery, ensure_dimension])
    return records
