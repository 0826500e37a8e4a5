"""Dimension lookups for the star schema, derived on the fly from staging or read from the warehouse.

Tables are loaded lazily on first access.
"""

from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame

from cratehouse.operators.members import is_valid_source_id
from cratehouse.scratch import materialize
from cratehouse.session import run_concurrently
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.store import TableStore
from cratehouse.warehouse import dimensions


@dataclass
class StagedLookups:
    """Dimensions derived from staged tables, for answering a question without loading the warehouse.

    With ``prices_entered_before``, sales are priced as they were before later corrections were keyed in.
    """

    staged: Inputs
    prices_entered_before: date | None = None

    @cached_property
    def calendar(self) -> DataFrame:
        """The date dimension, with one row per day."""
        return dimensions.dim_date(self.staged.spark)

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer, without state or region."""
        return dimensions.get_latest_customers(self.staged.read("raw_customers"))

    @cached_property
    def located_customers(self) -> DataFrame:
        """The customers with their state and region."""
        return dimensions.join_geography(
            self.customers, self.staged.read("raw_geography")
        )

    @cached_property
    def employees(self) -> DataFrame:
        """One row per employee."""
        return dimensions.get_latest_employees(self.staged.read("raw_employees"))

    @cached_property
    def products(self) -> DataFrame:
        """One row per product, with its category and presentation."""
        return dimensions.get_clean_products(self.staged.read("raw_products"))

    @cached_property
    def prices(self) -> DataFrame:
        """The price history."""
        prices = self.staged.read("raw_prices").where(is_valid_source_id("product_id"))
        if self.prices_entered_before is None:
            return prices
        return prices.where(
            f"entered_at IS NULL OR date(entered_at) < DATE'{self.prices_entered_before}'"
        )


@dataclass
class StoredLookups:
    """Dimensions read from a loaded warehouse. Pricing new sales also requires the ``staged`` price history."""

    store: TableStore
    staged: Inputs | None = None

    @cached_property
    def calendar(self) -> DataFrame:
        """The date dimension, with one row per day."""
        return self.store.read("dim_date")

    @cached_property
    def customers(self) -> DataFrame:
        """One row per customer. Use ``located_customers`` when geography columns are required."""
        return self.store.read("dim_customer")

    @property
    def located_customers(self) -> DataFrame:
        """The customers with their state and region."""
        return self.customers

    @cached_property
    def employees(self) -> DataFrame:
        """One row per employee."""
        return self.store.read("dim_employee")

    @cached_property
    def products(self) -> DataFrame:
        """One row per product, with its category and presentation."""
        tables = map(
            self.store.read, ("dim_product", "dim_category", "dim_presentation")
        )
        return dimensions.flatten_products(*tables)

    @cached_property
    def prices(self) -> DataFrame:
        """The price history."""
        if self.staged is None:
            raise ValueError(
                "the warehouse keeps no price history; pass the staged tables as well"
            )
        return StagedLookups(self.staged).prices


Lookups = StagedLookups | StoredLookups


def refresh_lookups(lookups: Lookups) -> Lookups:
    """Return a copy of the lookups without cached DataFrames, so tables are read again on next access."""
    return replace(lookups)


def pinned(lookups: Lookups) -> Lookups:
    """Return lookups pinned to the current file listings. Staged customers, employees and prices are materialized."""
    snapshot = refresh_lookups(lookups)
    customers = snapshot.located_customers
    employees = snapshot.employees
    _ = snapshot.products
    if isinstance(snapshot, StagedLookups):
        jobs = [
            partial(materialize, df, "lookup")
            for df in (customers, employees, snapshot.prices)
        ]
        snapshot.located_customers, snapshot.employees, snapshot.prices = (
            run_concurrently(customers.sparkSession, jobs)
        )
        snapshot.customers = snapshot.located_customers
    return snapshot


def resolve_lookups(store: TableStore, staged: Inputs) -> Lookups:
    """Return the key lookups for new sales: stored dimensions if all are ready, otherwise staged tables."""
    dimensions_ready = all(
        map(store.is_ready, ("dim_product", "dim_customer", "dim_employee"))
    )
    return StoredLookups(store, staged) if dimensions_ready else StagedLookups(staged)
