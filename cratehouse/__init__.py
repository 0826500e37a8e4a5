"""A dimensional sales warehouse for a beverage distributor, built from Spark jobs."""

from cratehouse.periods import CALENDAR_YEARS, SALES_YEARS, STOCK_YEARS, Years
from cratehouse.session import build_session
from cratehouse.sources.store import TableStore
from cratehouse.warehouse.star import Star

__all__ = [
    "CALENDAR_YEARS",
    "SALES_YEARS",
    "STOCK_YEARS",
    "Star",
    "TableStore",
    "Years",
    "build_session",
]
