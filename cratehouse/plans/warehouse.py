"""Load the star schema from staging: six dimensions, then two fact tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.measures import MONEY_TYPE, sum_measures
from cratehouse.operators.members import (
    UNKNOWN_KEY,
    is_known,
    is_valid_source_id,
    with_unknown_member,
)
from cratehouse.periods import CALENDAR_YEARS, Years
from cratehouse.plans.checks import require_reconciled, require_resolved, require_unique
from cratehouse.session import run_concurrently
from cratehouse.sources.deliveries import quarantine_table_name
from cratehouse.sources.inputs import (
    DELIVERY_SCHEMAS,
    TABLE_SCHEMAS,
    Inputs,
    fingerprint_tables,
)
from cratehouse.sources.store import TableStore
from cratehouse.warehouse import delivered, dimensions, facts
from cratehouse.warehouse.cleaning import clean_staged
from cratehouse.warehouse.live import (
    LIVE_SALES_TABLE,
    LIVE_STOCK_TABLE,
    retire_loaded_batches,
    restore_retired_batches,
)
from cratehouse.warehouse.lookups import StoredLookups
from cratehouse.warehouse.price_editions import save_price_snapshot
from cratehouse.warehouse.sales import union_sales
from cratehouse.warehouse.star import CATALOGUE_TABLES, Star

# Tables in each step depend only on tables from earlier steps.
LOAD_ORDER = (
    ("dim_customer", "dim_employee", "dim_category", "dim_presentation", "dim_date"),
    ("dim_product",),
    ("fact_sales",),
    ("fact_stock",),
)
TABLES = tuple(name for step in LOAD_ORDER for name in step)
DIMENSIONS_BY_KEY = {
    "customer_key": "dim_customer",
    "employee_key": "dim_employee",
    "product_key": "dim_product",
}


@dataclass(frozen=True)
class WarehouseLoader:
    """Load the warehouse. Each table's method overwrites it in ``store``, validates it and returns the stored table.

    If ``deliveries`` is set, the staged records of newly delivered files are loaded as well.
    """

    staged: Inputs
    store: TableStore
    deliveries: TableStore | None = None
    calendar: Years = CALENDAR_YEARS
    label: str = ""

    def run(self, resume: bool = False) -> None:
        """Load all eight tables.

        Each table is labelled with a fingerprint of the staged data. With ``resume``, a table is skipped only if
        it is complete and has the current fingerprint, so tables from different loads are never mixed.
        """
        spark = self.store.spark
        self.staged.validate(TABLE_SCHEMAS)
        label = f"{self.calendar} {fingerprint_tables(spark, self.staged.folder, TABLE_SCHEMAS)}"
        if self.deliveries:
            label += f" {fingerprint_tables(spark, self.deliveries.folder, DELIVERY_SCHEMAS)}"
        loader = replace(self, label=label)
        for step in LOAD_ORDER:
            pending_tables = [
                name
                for name in step
                if not (resume and self.store.label(name) == label)
            ]
            run_concurrently(spark, [getattr(loader, name) for name in pending_tables])

    def dim_date(self) -> DataFrame:
        """Load the date dimension."""
        return self._dimension(
            "dim_date", dimensions.dim_date(self.store.spark, self.calendar)
        )

    def dim_customer(self) -> DataFrame:
        """Load the customer dimension, quarantining records without a valid ID."""
        geography = self.staged.read("raw_geography")
        return self._people(
            "customer",
            partial(dimensions.dim_customer, geography=geography),
            partial(delivered.delivered_customers, geography=geography),
        )

    def dim_employee(self) -> DataFrame:
        """Load the employee dimension, quarantining records without a valid ID."""
        return self._people(
            "employee", dimensions.dim_employee, delivered.delivered_employees
        )

    def dim_category(self) -> DataFrame:
        """Load the product category dimension."""
        return self._dimension(
            "dim_category", dimensions.dim_category(self.staged.read("raw_products"))
        )

    def dim_presentation(self) -> DataFrame:
        """Load the presentation dimension (volume and container combinations)."""
        presentations = dimensions.dim_presentation(self.staged.read("raw_products"))
        return self._dimension("dim_presentation", presentations)

    def dim_product(self) -> DataFrame:
        """Load the product dimension with foreign keys to the stored categories and presentations."""
        foreign_keys = {
            f"{name}_key": self.store.read(f"dim_{name}")
            for name in ("category", "presentation")
        }
        records = self.staged.read("raw_products")
        invalid_records = {
            "raw_products": records.where(~is_valid_source_id("product_id"))
        }
        return self._dimension(
            "dim_product",
            dimensions.dim_product(records, *foreign_keys.values()),
            invalid_records,
            foreign_keys,
        )

    def fact_sales(self) -> DataFrame:
        """Load the sales fact from both source systems, resolving keys against the stored dimensions."""
        lines = union_sales(
            self.staged.read("sales_history"), self.staged.read("sales_current")
        )
        star = Star(lines, StoredLookups(self.store, self.staged))
        return write_fact_sales(
            self.store, star, _read_dimensions(self.store), self.label
        )

    def fact_stock(self) -> DataFrame:
        """Load the stock fact, resolving keys against the stored product dimension."""
        movements = _read_stock_movements(self.staged, self.deliveries)
        return write_fact_stock(
            self.store, movements, self.store.read("dim_product"), self.label
        )

    def catalogue(self) -> None:
        """Replace products, categories and presentations together, since a load regenerates keys for the last two."""
        with self.store.replacing(
            *CATALOGUE_TABLES, quarantine_table_name("raw_products")
        ) as temp_store:
            loader = replace(self, store=temp_store)
            run_concurrently(
                temp_store.spark, [loader.dim_category, loader.dim_presentation]
            )
            loader.dim_product()

    def _dimension(
        self,
        name: str,
        members: DataFrame,
        invalid_records: Mapping[str, DataFrame] | None = None,
        foreign_keys: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Write a dimension. It is complete only once it is validated and ``invalid_records`` are quarantined."""

        def validate_and_quarantine(written: DataFrame) -> None:
            key = written.columns[0]
            tasks = [partial(require_unique, written, key)]
            for foreign_key, referenced_table in (foreign_keys or {}).items():
                tasks.append(
                    partial(
                        require_resolved,
                        written.where(is_known(key)),
                        referenced_table,
                        foreign_key,
                    )
                )
            for source, records in (invalid_records or {}).items():
                tasks.append(
                    partial(self.store.write, quarantine_table_name(source), records)
                )
            run_concurrently(self.store.spark, tasks)

        return self.store.write(
            name, members, check=validate_and_quarantine, label=self.label
        )

    def _people(
        self,
        person_type: str,
        transform_staged: Callable[[DataFrame], DataFrame],
        transform_delivered: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        records = self.staged.read(f"raw_{person_type}s")
        members = transform_staged(records)
        invalid_records = {
            f"raw_{person_type}s": records.where(
                ~is_valid_source_id(f"{person_type}_id")
            )
        }
        if self.deliveries:
            delivered_records = self.deliveries.read(f"{person_type}_files")
            members = delivered.upsert_members(
                members, transform_delivered(delivered_records), f"{person_type}_key"
            ).drop("outcome")
            invalid_records[f"{person_type}_records"] = (
                delivered.filter_invalid_id_records(
                    delivered_records, f"{person_type}_id"
                )
            )
        return self._dimension(f"dim_{person_type}", members, invalid_records)


def write_fact_sales(
    store: TableStore,
    star: Star,
    members: Mapping[str, DataFrame] | None = None,
    label: str = "",
) -> DataFrame:
    """Overwrite the sales fact from ``star``, validating it against the star's lines and any ``members`` by key."""
    save_price_snapshot(store, star.lookups.prices)
    restore_retired_batches(store, LIVE_SALES_TABLE)
    check = partial(
        require_reconciled, source=star.lines, by=["source_system"], dimensions=members
    )
    sales = facts.fact_sales(star)
    stored = store.write(
        "fact_sales",
        sales,
        partition_by=facts.FACT_SALES_PARTITIONS,
        check=check,
        label=label,
    )
    retire_loaded_batches(store)
    return stored


def write_fact_stock(
    store: TableStore, movements: DataFrame, products: DataFrame, label: str = ""
) -> DataFrame:
    """Overwrite the stock fact from staged ``movements``, validating it against them and ``products``."""
    restore_retired_batches(store, LIVE_STOCK_TABLE)
    source = clean_staged(movements, "raw_stock")
    check = partial(
        require_reconciled, source=source, dimensions={"product_key": products}
    )
    stock = facts.build_stored_fact_stock(movements, products)
    stored = store.write(
        "fact_stock",
        stock,
        partition_by=facts.FACT_STOCK_PARTITIONS,
        check=check,
        label=label,
    )
    retire_loaded_batches(store)
    return stored


def require_facts_complete(
    store: TableStore, staged: Inputs, deliveries: TableStore | None = None
) -> None:
    """Check that both fact tables match their source row counts and quantities, and that all foreign keys resolve."""
    members = _read_dimensions(store)
    lines = union_sales(staged.read("sales_history"), staged.read("sales_current"))
    movements = clean_staged(_read_stock_movements(staged, deliveries), "raw_stock")
    checks = [
        partial(
            require_reconciled,
            store.read("fact_sales"),
            lines,
            ["source_system"],
            members,
        ),
        partial(
            require_reconciled,
            store.read("fact_stock"),
            movements,
            [],
            {"product_key": members["product_key"]},
        ),
    ]
    run_concurrently(store.spark, checks)


def warehouse_summary(store: TableStore) -> DataFrame:
    """Return each table's row count, count of rows with an unknown member key and, for facts, measure totals."""

    def summarize_table(name: str) -> DataFrame:
        table = store.read(name)
        has_unknown_key = " OR ".join(
            f"{key} = {UNKNOWN_KEY}"
            for key in DIMENSIONS_BY_KEY
            if key in table.columns
        )
        sums = [
            (
                sum_measures(measure)[0]
                if measure in table.columns
                else F.expr(f"CAST(NULL AS {data_type}) AS {measure}")
            )
            for measure, data_type in {
                "quantity": "bigint",
                "amount": MONEY_TYPE,
            }.items()
        ]
        counts = [
            "count(*) AS row_count",
            f"count_if({has_unknown_key or 'false'}) AS unknown_rows",
        ]
        return table.agg(F.lit(name).alias("table_name"), *map(F.expr, counts), *sums)

    return reduce(DataFrame.union, map(summarize_table, TABLES))


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Build the warehouse in ``output_dir`` from the staged tables in ``data_dir`` and summarise it.

    With ``resume``, a load that stopped is finished from what the folder holds.
    """
    loader = _create_loader(spark, data_dir, output_dir)
    loader.run(resume)
    return warehouse_summary(loader.store)


def load_dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the customer dimension and return it."""
    return _create_loader(spark, data_dir, output_dir).dim_customer()


def load_dim_employee(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the employee dimension and return it."""
    return _create_loader(spark, data_dir, output_dir).dim_employee()


def load_dim_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the category dimension and return it. Any stored products are reloaded to reference its new keys."""
    return _load_catalogue_table(
        _create_loader(spark, data_dir, output_dir), "dim_category"
    )


def load_dim_presentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the presentation dimension and return it. Any stored products are reloaded to reference its new keys."""
    return _load_catalogue_table(
        _create_loader(spark, data_dir, output_dir), "dim_presentation"
    )


def load_dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the product dimension, along with the category and presentation dimensions, and return it."""
    loader = _create_loader(spark, data_dir, output_dir)
    loader.catalogue()
    return loader.store.read("dim_product")


def load_fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the sales fact, resolving keys against the staged dimension data, and return it."""
    stored = write_fact_sales(
        TableStore.at(spark, output_dir), Star.from_staging(spark, data_dir)
    )
    return stored.drop(*facts.SALES_MAINTENANCE_COLUMNS)


def load_fact_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the stock fact, resolving keys against the staged product catalogue, and return it."""
    staged = Inputs(spark, data_dir)
    products = with_unknown_member(
        dimensions.get_clean_products(staged.read("raw_products")), "product_key"
    )
    stored = write_fact_stock(
        TableStore.at(spark, output_dir), _read_stock_movements(staged), products
    )
    return stored.drop(*facts.STOCK_MAINTENANCE_COLUMNS)


def _read_stock_movements(
    staged: Inputs, deliveries: TableStore | None = None
) -> DataFrame:
    """Return the union of staged and any delivered stock movements; only delivered rows have a ``file_id``."""
    movements = staged.read("raw_stock").withColumn(
        "file_id", F.lit(None).cast("bigint")
    )
    if not deliveries:
        return movements
    delivered_movements = delivered.with_typed_ids(
        deliveries.read("stock_files"), "product_id"
    )
    return movements.unionByName(delivered_movements.select(*movements.columns))


def _read_dimensions(store: TableStore) -> dict[str, DataFrame]:
    return {key: store.read(dimension) for key, dimension in DIMENSIONS_BY_KEY.items()}


def _load_catalogue_table(loader: WarehouseLoader, name: str) -> DataFrame:
    if not loader.store.has("dim_product"):
        return getattr(loader, name)()
    loader.catalogue()
    return loader.store.read(name)


def _create_loader(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> WarehouseLoader:
    return WarehouseLoader(Inputs(spark, data_dir), TableStore.at(spark, output_dir))
