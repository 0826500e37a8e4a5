"""Parsing rules for typed fields that are staged as strings, shared by the loads and the audits."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame

from cratehouse.functions.text import (
    read_code,
    read_date,
    read_flag,
    read_integer,
    read_positive_integer,
)

# Source system codes, in the warehouse's canonical spelling.
CUSTOMER_TYPES = {"R": "Retail", "W": "Wholesale"}
GENDERS = ("F", "M")
CATEGORIES = ("Beer", "Cola", "Energy Drink", "Juice", "Soda")
CONTAINERS = ("can", "bottle")

RETAIL = "R"

FIELD_PARSERS: dict[str, dict[str, Callable[[str], Column]]] = {
    "raw_customers": {
        "customer_type": partial(read_code, codes=tuple(CUSTOMER_TYPES)),
        "birth_date": read_date,
    },
    "raw_employees": {
        "gender": partial(read_code, codes=GENDERS),
        "birth_date": partial(read_date, day_counts=True),
        "hire_date": partial(read_date, day_counts=True),
    },
    "raw_products": {
        "category": partial(read_code, codes=CATEGORIES),
        "is_diet": read_flag,
        "volume_cm3": read_positive_integer,
        "container": partial(read_code, codes=CONTAINERS),
    },
    "raw_stock": {
        "movement_date": read_date,
        "quantity": read_integer,
    },
}


def parse_typed_fields(table: str) -> dict[str, Column]:
    """Return a parsing expression for each typed field of a staged table. Missing or invalid values become null."""
    return {name: parser(name) for name, parser in FIELD_PARSERS[table].items()}


def clean_staged(df: DataFrame, table: str) -> DataFrame:
    """Parse the typed fields of a DataFrame that has the staged table's schema. No rows are dropped."""
    return df.withColumns(parse_typed_fields(table))
