"""Definitions of the attributes and measures available for sales queries.

Expressions are evaluated on sales lines joined to the lookups they require. Joined dimension
columns are named ``<dimension>__<column>`` and are null for unmatched lines.
"""

from collections.abc import Callable, Collection, Iterable
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratehouse.functions.bands import age_group
from cratehouse.functions.dates import completed_years_from_key, date_key
from cratehouse.functions.measures import (
    line_amount,
    line_liters,
    total,
    total_amount,
    total_liters,
    sum_measures,
)
from cratehouse.functions.text import null_to_unknown
from cratehouse.operators.members import UNKNOWN_KEY
from cratehouse.operators.series import period_start


class ColumnSpec(NamedTuple):
    """A column's required join and the expression that computes it."""

    needs: Literal["nothing", "customer", "employee", "product", "price"]
    expression: Callable[[], Column]


def prepare_dimension_for_join(dimension: DataFrame, prefix: str) -> DataFrame:
    """Prefix a dimension's columns and add date keys, so they are computed once per member rather than per sale."""
    df = dimension.toDF(*[f"{prefix}__{column}" for column in dimension.columns])
    date_columns = [
        f"{prefix}__{column}" for column, dtype in dimension.dtypes if dtype == "date"
    ]
    return (
        df.withColumns({f"{column}_key": date_key(column) for column in date_columns})
        if date_columns
        else df
    )


def _key(dimension: str) -> Column:
    return F.expr(f"coalesce({dimension}__{dimension}_key, {UNKNOWN_KEY})")


def _unlisted_id(dimension: str) -> Column:
    return F.when(_key(dimension) == UNKNOWN_KEY, F.col(f"{dimension}_id"))


def _years_since(date_column: str) -> Column:
    return completed_years_from_key(f"{date_column}_key", "sale_date")


ATTRIBUTES = {
    "date_key": ColumnSpec("nothing", lambda: date_key("sale_date")),
    "sale_year": ColumnSpec("nothing", lambda: F.year("sale_date")),
    "sale_month": ColumnSpec("nothing", lambda: period_start("sale_date", "month")),
    "year": ColumnSpec("nothing", lambda: F.year("sale_date")),
    "customer_key": ColumnSpec("customer", lambda: _key("customer")),
    "unlisted_customer_id": ColumnSpec("customer", lambda: _unlisted_id("customer")),
    "customer_name": ColumnSpec(
        "customer", lambda: null_to_unknown("customer__customer_name")
    ),
    "customer_type": ColumnSpec(
        "customer", lambda: null_to_unknown("customer__customer_type")
    ),
    "state": ColumnSpec("customer", lambda: null_to_unknown("customer__state")),
    "region": ColumnSpec("customer", lambda: null_to_unknown("customer__region")),
    "customer_birth_date": ColumnSpec(
        "customer", lambda: F.col("customer__birth_date")
    ),
    "customer_age": ColumnSpec(
        "customer", lambda: _years_since("customer__birth_date")
    ),
    "age_group": ColumnSpec(
        "customer", lambda: age_group(_years_since("customer__birth_date"))
    ),
    "employee_key": ColumnSpec("employee", lambda: _key("employee")),
    "unlisted_employee_id": ColumnSpec("employee", lambda: _unlisted_id("employee")),
    "employee_name": ColumnSpec(
        "employee", lambda: null_to_unknown("employee__employee_name")
    ),
    "gender": ColumnSpec("employee", lambda: null_to_unknown("employee__gender")),
    "hire_date": ColumnSpec("employee", lambda: F.col("employee__hire_date")),
    "employee_age": ColumnSpec(
        "employee", lambda: _years_since("employee__birth_date")
    ),
    "employee_tenure": ColumnSpec(
        "employee", lambda: _years_since("employee__hire_date")
    ),
    "product_key": ColumnSpec("product", lambda: _key("product")),
    "unlisted_product_id": ColumnSpec("product", lambda: _unlisted_id("product")),
    "product_name": ColumnSpec(
        "product", lambda: null_to_unknown("product__product_name")
    ),
    "is_diet": ColumnSpec("product", lambda: F.col("product__is_diet")),
    "category": ColumnSpec("product", lambda: null_to_unknown("product__category")),
    "volume_cm3": ColumnSpec("product", lambda: F.col("product__volume_cm3")),
    "container": ColumnSpec("product", lambda: null_to_unknown("product__container")),
    "liters": ColumnSpec(
        "product", lambda: line_liters("quantity", "product__volume_cm3")
    ),
    "unit_price": ColumnSpec("price", lambda: F.col("unit_price")),
    "amount": ColumnSpec("price", lambda: line_amount("quantity", "unit_price")),
}

# Customer and employee attributes that also depend on the district's geography or on the sale date, respectively.
GEOGRAPHIC_ATTRIBUTES = frozenset({"state", "region"})
POINT_IN_TIME_ATTRIBUTES = frozenset(
    {"customer_age", "age_group", "employee_age", "employee_tenure"}
)
# Columns whose cardinality grows with the business.
HIGH_CARDINALITY_ATTRIBUTES = frozenset(
    {
        "invoice_id",
        "customer_id",
        "customer_key",
        "customer_name",
        "employee_id",
        "employee_key",
        "employee_name",
    }
)

# Aggregate expressions for measures that need not exist as input columns.
AGGREGATES = {
    "line_count": ColumnSpec("nothing", lambda: F.count("*")),
    "first_sale": ColumnSpec("nothing", lambda: F.min("sale_date")),
    "last_sale": ColumnSpec("nothing", lambda: F.max("sale_date")),
    "liters": ColumnSpec(
        "product", lambda: total_liters("quantity", "product__volume_cm3")
    ),
    "amount": ColumnSpec("price", lambda: total_amount("quantity", "price_cents")),
    "priced_lines": ColumnSpec("price", lambda: F.expr("count(quantity, unit_price)")),
    "priced_units": ColumnSpec(
        "price", lambda: total("IF(unit_price IS NULL, NULL, quantity)")
    ),
}


def build_rollup_specs(measures: Iterable[str]) -> dict[str, ColumnSpec]:
    """Build specs that roll up existing measure columns, from either sales lines or pre-aggregated rows."""

    def roll_up(measure: str) -> Column:
        agg_func = {"first_sale": F.min, "last_sale": F.max}.get(measure)
        return agg_func(measure) if agg_func else sum_measures(measure)[0]

    return {
        measure: ColumnSpec("nothing", partial(roll_up, measure))
        for measure in measures
    }


def resolve_aggregates(available_columns: Collection[str]) -> dict[str, ColumnSpec]:
    """Return the cheapest aggregate spec for each measure, given the ``available_columns``."""
    specs = AGGREGATES | build_rollup_specs(available_columns)
    # Recomputing the product of two narrow columns is faster than reading and summing the wide precomputed column.
    if "unit_price" in available_columns:
        specs["amount"] = ColumnSpec(
            "nothing",
            lambda: total_amount("quantity", "rint(double(unit_price) * 100)"),
        )
        specs |= {
            name: ColumnSpec("nothing", AGGREGATES[name].expression)
            for name in ("priced_lines", "priced_units")
        }
    if "volume_cm3" in available_columns:
        specs["liters"] = ColumnSpec(
            "nothing", lambda: total_liters("quantity", "volume_cm3")
        )
    return specs
