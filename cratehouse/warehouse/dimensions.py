"""Builders for the six dimension tables.

The customer, employee and product dimensions use source ids as natural keys and include an unknown member, so
sales with null or unmatched ids are retained. Ages depend on the sale date and are not stored in the dimensions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.dates import calendar_parts
from cratehouse.functions.text import UNKNOWN, label, null_to_unknown
from cratehouse.operators.members import (
    assign_surrogate_keys,
    distinct_members,
    get_latest_records,
    is_valid_source_id,
    with_unknown_member,
)
from cratehouse.operators.sizes import broadcast_if_small
from cratehouse.periods import CALENDAR_YEARS, Years
from cratehouse.warehouse.cleaning import CUSTOMER_TYPES, parse_typed_fields


def dim_date(spark: SparkSession, years: Years = CALENDAR_YEARS) -> DataFrame:
    """Build the date dimension with one row per day in ``years``."""
    day_offsets = spark.range((years.end - years.start).days + 1, numPartitions=1)
    dates = day_offsets.selectExpr(
        f"date_add(DATE'{years.start}', int(id)) AS full_date"
    )
    key, *date_parts = (
        expr.alias(name) for name, expr in calendar_parts("full_date").items()
    )
    return dates.select(key, "full_date", *date_parts)


def get_latest_customers(records: DataFrame, version: str = "row_id") -> DataFrame:
    """Return the latest record for each customer, cleaned, leaving ``geo_id`` unresolved."""
    columns = ["customer_name", "customer_type", "birth_date", "geo_id"]
    latest = get_latest_records(
        records.where(is_valid_source_id("customer_id")),
        ["customer_id"],
        version,
        columns,
    )
    parsed = parse_typed_fields("raw_customers")
    type_label = F.lit(UNKNOWN)
    for code, description in CUSTOMER_TYPES.items():
        type_label = F.when(parsed["customer_type"] == code, description).otherwise(
            type_label
        )
    return latest.select(
        F.col("customer_id").alias("customer_key"),
        label("customer_name").alias("customer_name"),
        null_to_unknown(parsed["customer_type"]).alias("customer_type"),
        type_label.alias("customer_type_label"),
        parsed["birth_date"].alias("birth_date"),
        "geo_id",
    )


def join_geography(customers: DataFrame, geography: DataFrame) -> DataFrame:
    """Replace ``geo_id`` with denormalized ``state`` and ``region`` columns so reports can skip this join."""
    geo_columns = {"state": label("state_name"), "region": label("region_name")}
    joined = customers.join(
        broadcast_if_small(geography), "geo_id", "left"
    ).withColumns(geo_columns)
    return joined.drop(*geography.columns)


def dim_customer(records: DataFrame, geography: DataFrame) -> DataFrame:
    """Build the dimension of retail and wholesale customers, with geography and an unknown member."""
    return with_unknown_member(
        join_geography(get_latest_customers(records), geography), "customer_key"
    )


def get_latest_employees(records: DataFrame, version: str = "row_id") -> DataFrame:
    """Return the latest record for each employee, cleaned."""
    columns = ["employee_name", "gender", "birth_date", "hire_date"]
    latest = get_latest_records(
        records.where(is_valid_source_id("employee_id")),
        ["employee_id"],
        version,
        columns,
    )
    parsed = parse_typed_fields("raw_employees")
    return latest.select(
        F.col("employee_id").alias("employee_key"),
        label("employee_name").alias("employee_name"),
        null_to_unknown(parsed["gender"]).alias("gender"),
        parsed["birth_date"].alias("birth_date"),
        parsed["hire_date"].alias("hire_date"),
    )


def dim_employee(records: DataFrame) -> DataFrame:
    """Build the employee dimension with gender, birth and hire dates, and an unknown member."""
    return with_unknown_member(get_latest_employees(records), "employee_key")


def get_clean_products(records: DataFrame) -> DataFrame:
    """Return the cleaned product catalogue with category and presentation still denormalized."""
    parsed = parse_typed_fields("raw_products")
    return records.where(is_valid_source_id("product_id")).select(
        F.col("product_id").alias("product_key"),
        label("product_name").alias("product_name"),
        parsed["is_diet"].alias("is_diet"),
        null_to_unknown(parsed["category"]).alias("category"),
        parsed["volume_cm3"].alias("volume_cm3"),
        null_to_unknown(parsed["container"]).alias("container"),
    )


def dim_category(records: DataFrame) -> DataFrame:
    """Build the category dimension by assigning surrogate keys to distinct product categories."""
    return assign_surrogate_keys(
        distinct_members(get_clean_products(records), ["category"]), "category_key"
    )


def dim_presentation(records: DataFrame) -> DataFrame:
    """Build the presentation dimension by assigning surrogate keys to distinct (volume, container) pairs."""
    presentations = distinct_members(
        get_clean_products(records), ["volume_cm3", "container"]
    )
    return assign_surrogate_keys(presentations, "presentation_key")


def dim_product(
    records: DataFrame, categories: DataFrame, presentations: DataFrame
) -> DataFrame:
    """Build the product dimension with a diet flag, category and presentation foreign keys, and an unknown member."""
    join_condition = F.expr(
        "product.volume_cm3 <=> form.volume_cm3 AND product.container = form.container"
    )
    joined = (
        get_clean_products(records)
        .alias("product")
        .join(broadcast_if_small(presentations).alias("form"), join_condition, "left")
        .join(broadcast_if_small(categories), "category", "left")
        .select(
            "product_key", "product_name", "is_diet", "category_key", "presentation_key"
        )
    )
    return with_unknown_member(joined, "product_key")


def flatten_products(
    products: DataFrame, categories: DataFrame, presentations: DataFrame
) -> DataFrame:
    """Denormalize category and presentation onto products. Left joins preserve the unknown member."""
    return (
        products.join(broadcast_if_small(categories), "category_key", "left")
        .join(broadcast_if_small(presentations), "presentation_key", "left")
        .select(
            "product_key",
            "product_name",
            "is_diet",
            null_to_unknown("category").alias("category"),
            "volume_cm3",
            null_to_unknown("container").alias("container"),
        )
    )
