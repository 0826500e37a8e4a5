"""Connected-component analyses: customer entity resolution and groups of sellers who share accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratehouse.functions.measures import total
from cratehouse.functions.text import normalize_text
from cratehouse.operators.components import (
    label_connected_components,
    build_shared_value_edges,
)
from cratehouse.operators.joins import lookup
from cratehouse.operators.members import (
    is_known,
    get_latest_records,
    is_valid_source_id,
)
from cratehouse.periods import SALES_YEARS, Years
from cratehouse.scratch import materialize
from cratehouse.sources.inputs import Inputs
from cratehouse.warehouse.cleaning import RETAIL, parse_typed_fields
from cratehouse.warehouse.star import Star


def duplicate_customers(records: DataFrame) -> DataFrame:
    """Group customer ids that are transitively linked by a matching email, or a matching name and birth date.

    Only the latest record per customer is used. Placeholder emails such as ``none`` have no ``@`` and never match.
    """
    valid_records = records.where(is_valid_source_id("customer_id"))
    latest_records = get_latest_records(
        valid_records,
        ["customer_id"],
        "row_id",
        ["customer_name", "birth_date", "email"],
    )
    birth_date = parse_typed_fields("raw_customers")["birth_date"].cast("string")
    email_key = F.when(
        F.col("email").contains("@"), F.concat(F.lit("email "), normalize_text("email"))
    )
    name_dob_key = F.concat(F.lit("born "), birth_date, normalize_text("customer_name"))
    customers = materialize(
        latest_records.select(
            F.col("customer_id").alias("customer_key"),
            F.array(email_key, name_dob_key).alias("marks"),
        ),
        "customers",
    )
    match_keys = customers.selectExpr("customer_key", "explode(marks) AS mark").where(
        "mark IS NOT NULL"
    )
    edges = build_shared_value_edges(match_keys, "customer_key", "mark")
    components = label_connected_components(
        customers.select("customer_key"), "customer_key", edges
    )
    return _with_group_totals(components, F.count("*").alias("group_size"))


def seller_account_groups(star: Star, years: Years = SALES_YEARS) -> DataFrame:
    """Group sellers who are transitively linked by shared retail accounts.

    An account belongs to a seller who sold to it on at least two different days.
    """
    pairs = star.during(years).totals(
        ["employee_key", "customer_key", "customer_type"], ["first_sale", "last_sale"]
    )
    repeat_retail_pairs = pairs.where(is_known("employee_key")).where(
        f"customer_type = '{RETAIL}' AND first_sale < last_sale"
    )
    accounts = materialize(
        repeat_retail_pairs.select("employee_key", "customer_key"), "accounts"
    )

    # An account's sellers are all in one component, so attributing it to the lowest key counts it exactly once.
    attributed_accounts = accounts.groupBy("customer_key").agg(
        F.min("employee_key").alias("employee_key")
    )
    employees = star.lookups.employees.where(is_known("employee_key")).select(
        "employee_key"
    )
    sellers = employees.join(
        attributed_accounts.groupBy("employee_key").count(), "employee_key", "left"
    )
    components = label_connected_components(
        sellers,
        "employee_key",
        build_shared_value_edges(accounts, "employee_key", "customer_key"),
    )
    aggregates = F.count("*").alias("sellers"), total("count").alias("customers")
    return _with_group_totals(components, *aggregates).drop("count")


def run_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer ids that belong to the same buyer."""
    return duplicate_customers(Inputs(spark, data_dir).read("raw_customers"))


def run_seller_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the sellers who share retail accounts and should be assessed together."""
    return seller_account_groups(Star.open(spark, data_dir))


def _with_group_totals(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Add group aggregates to each row. Uses a join instead of a window, as one skewed group may hold most rows."""
    members = materialize(members, "groups")
    group_totals = members.groupBy(F.col("group_key").alias("_group")).agg(*aggregates)
    return lookup(members, group_totals, "group_key", "_group").drop("_group")
