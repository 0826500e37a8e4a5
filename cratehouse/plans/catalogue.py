"""Loading of late-arriving products, with a backfill of the sales and stock movements that reference them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.operators.members import append_new_members, is_known
from cratehouse.plans.checks import require_resolved, require_unique
from cratehouse.plans.repairs import rederive_sales, rekey_movements
from cratehouse.scratch import materialize
from cratehouse.session import run_concurrently
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.store import TableStore
from cratehouse.warehouse import dimensions
from cratehouse.warehouse.live import read_all_stock
from cratehouse.warehouse.lookups import StoredLookups
from cratehouse.warehouse.star import CATALOGUE_TABLES, Star

_FOREIGN_KEYS = {"category_key": "dim_category", "presentation_key": "dim_presentation"}


def add_products(store: TableStore, raw_products: DataFrame) -> None:
    """Insert new products and any new categories or presentations, preserving existing keys."""
    existing_products = store.read("dim_product")
    new_products = raw_products.join(
        existing_products, F.expr("product_id = product_key"), "left_anti"
    )
    if dimensions.get_clean_products(new_products).isEmpty():
        return
    with store.replacing(*CATALOGUE_TABLES) as staging_store:

        def write_dimension(name: str, dimension: DataFrame) -> DataFrame:
            check = partial(require_unique, key=dimension.columns[0])
            return staging_store.overwrite(
                name, dimension, check=check, label=store.label(name)
            )

        clean_products = dimensions.get_clean_products(new_products)
        parent_dims = {
            key: write_dimension(
                name, append_new_members(store.read(name), clean_products, key)
            )
            for key, name in _FOREIGN_KEYS.items()
        }
        new_members = dimensions.dim_product(new_products, *parent_dims.values()).where(
            is_known("product_key")
        )
        products = write_dimension(
            "dim_product", existing_products.union(new_members)
        ).where(is_known("product_key"))
        for key, dimension in parent_dims.items():
            require_resolved(products, dimension, key)


def extend_catalogue(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Add new products, backfill the facts, and return each product's foreign keys, sales and movement count."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    old_key_exprs = [f"{key} AS old_{key}" for key in _FOREIGN_KEYS]
    previous_keys = materialize(
        store.read("dim_product").selectExpr(
            "product_key", "false AS is_new", *old_key_exprs
        ),
        "links",
    )
    add_products(store, inputs.read("raw_products"))

    lookups = StoredLookups(store, inputs)
    has_unlisted_product = F.col("unlisted_product_id").isNotNull()
    run_concurrently(
        spark,
        [
            partial(rederive_sales, store, lookups, has_unlisted_product, by=()),
            partial(rekey_movements, store),
        ],
    )
    products = store.read("dim_product")
    for fact_name in ("fact_sales", "fact_stock"):
        require_resolved(store.read(fact_name), products, "product_key")

    sales_totals = Star.from_warehouse(spark, store.folder).totals(
        ["product_key"], ["line_count", "liters", "amount"]
    )
    movement_counts = (
        read_all_stock(store)
        .groupBy("product_key")
        .agg(F.count("*").alias("movements"))
    )
    product_summary = products.select("product_key", *_FOREIGN_KEYS).join(
        lookups.products, "product_key"
    )
    for df in (previous_keys, sales_totals, movement_counts):
        product_summary = product_summary.join(df, "product_key", "left")
    return product_summary.fillna(
        {"is_new": True, "line_count": 0, "movements": 0, "liters": 0, "amount": 0}
    ).select(
        *(
            "product_key",
            "is_new",
            "category",
            "volume_cm3",
            "container",
            *_FOREIGN_KEYS,
        ),
        *(
            "old_category_key",
            "old_presentation_key",
            "line_count",
            "movements",
            "liters",
            "amount",
        ),
    )
