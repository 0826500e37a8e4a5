"""The eleven inputs of the warehouse and the folder that holds them."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from cratehouse import filesystem
from cratehouse.errors import require_equal
from cratehouse.session import run_concurrently

# Tabular inputs, which are staged unchanged.
TABLE_SCHEMAS = {
    "sales_history": (
        "invoice_id bigint, line_no int, sale_date date, customer_id bigint, employee_id bigint, "
        "product_id bigint, quantity int"
    ),
    "sales_current": (
        "ticket bigint, line int, sold_on timestamp_ntz, buyer bigint, seller bigint, item bigint, "
        "units int, remark string, recorded_at timestamp_ntz"
    ),
    "raw_customers": (
        "row_id bigint, customer_id bigint, customer_name string, customer_type string, birth_date string, "
        "geo_id bigint, email string, notes string"
    ),
    "raw_employees": (
        "row_id bigint, employee_id bigint, employee_name string, gender string, birth_date string, "
        "hire_date string"
    ),
    "raw_stock": "product_id bigint, movement_date string, quantity string",
    "raw_products": (
        "product_id bigint, product_name string, category string, is_diet string, volume_cm3 string, "
        "container string"
    ),
    "raw_prices": (
        "product_id bigint, effective_date date, unit_price decimal(12,2), entered_at timestamp_ntz"
    ),
    "raw_geography": "geo_id bigint, state_name string, region_name string",
}

# File deliveries: one row per file. A higher file_id means a newer file.
DELIVERY_SCHEMAS = {
    "customer_files": "file_id bigint, file_name string, body string",
    "employee_files": "file_id bigint, file_name string, body binary",
    "stock_files": "file_id bigint, file_name string, body string",
}

SCHEMAS = TABLE_SCHEMAS | DELIVERY_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path under ``base_dir``. It may be a single file or a directory."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def fingerprint_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> str:
    """Return a digest that changes whenever one of the named tables is rewritten."""
    fingerprints = [
        filesystem.fingerprint(spark, table_path(base_dir, name)) for name in names
    ]
    return sha256(" ".join(fingerprints).encode()).hexdigest()


@dataclass(frozen=True)
class Inputs:
    """Reader for the input and staging directories, which share a layout. Schemas are never inferred."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read an input using its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            table_path(self.folder, name)
        )

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Stream an input's existing and new Parquet files. A backlog is split across micro-batches."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The streaming file source accepts a single file only as a glob pattern, hence the braces.
        return reader.parquet(table_path(self.folder, f"{{{name}}}"))

    def require_apart_from(self, staging_dir: str) -> None:
        """Raise if ``staging_dir`` is the input directory, since staged tables would overwrite same-named inputs."""
        if filesystem.is_same(self.spark, self.folder, staging_dir):
            raise ValueError(
                f"{staging_dir} holds the inputs and cannot also take the staged tables"
            )

    def validate(self, names: Iterable[str]) -> None:
        """Raise if a declared column is missing or has the wrong type; an unvalidated read would return nulls."""
        run_concurrently(self.spark, [partial(self._validate, name) for name in names])

    def _validate(self, name: str) -> None:
        file_types = dict(self.spark.read.parquet(table_path(self.folder, name)).dtypes)
        for column, declared in self.read(name).dtypes:
            # Whether a timestamp is read as timestamp_ntz depends on the reader's settings, not on the file.
            actual, expected = (
                dtype.removesuffix("_ntz")
                for dtype in (file_types.get(column, "nothing"), declared)
            )
            require_equal(f"type of {name}.{column}", actual, expected)
