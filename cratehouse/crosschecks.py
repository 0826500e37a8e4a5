"""Reference SQL queries for validating job results against a second engine.

Each package keeps its queries in its ``sql`` folder. They use the DuckDB dialect, read the input tables as
views of the same name, and may reference any warehouse model table, which is also defined in SQL.
"""

from importlib.resources import files

# Warehouse model tables in dependency order.
_MODEL_TABLES = (
    "sales_lines",
    "customer_records",
    "employee_records",
    "product_records",
    "stock_records",
    "daily_prices",
    "dim_date",
    "dim_customer",
    "dim_employee",
    "flat_products",
    "dim_category",
    "dim_presentation",
    "dim_product",
    "fact_sales",
    "fact_stock",
    "described_facts",
    "dated_facts",
    "sales_months",
)


def statement(name: str) -> str:
    """The complete statement for a name such as ``reports/sales_trend``."""
    return with_model_ctes(_read_sql(name))


def with_model_ctes(query: str) -> str:
    """Prepend the model table definitions to a query as CTEs."""
    ctes = ",\n".join(
        f"{table} AS (\n{_read_sql(f'warehouse/{table}')})" for table in _MODEL_TABLES
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def _read_sql(name: str) -> str:
    package, stem = name.split("/")
    return (
        files("cratehouse")
        .joinpath(package, "sql", f"{stem}.sql")
        .read_text(encoding="utf-8")
    )
