"""Star schema queries return the same results for staged and stored tables, with any join strategy."""

import pytest

from cratehouse import Star
from cratehouse.errors import TableNotReadyError
from cratehouse.operators.sizes import BROADCAST_LIMIT_CONF, source_bytes
from cratehouse.session import temporary_settings
from tests.support import ask, assert_rows_equal

MEASURES = {
    "line_count": "count(*)",
    "priced_lines": "count(amount)",
    "first_sale": "min(sale_date)",
    "last_sale": "max(sale_date)",
    "liters": "coalesce(sum(liters), 0)",
    "amount": "coalesce(sum(amount), 0)",
}


@pytest.mark.parametrize(
    "by",
    [
        [],
        ["state", "gender", "is_diet", "year"],
        ["region", "quantity", "unit_price", "volume_cm3"],
        ["age_group", "employee_tenure", "employee_key", "invoice_id"],
    ],
    ids=" ".join,
)
@pytest.mark.parametrize("stored", [False, True], ids=["staged", "stored"])
def test_totals_are_independent_of_broadcast_threshold(
    spark, awkward_dir, loaded, stored, by
):
    star = Star.open(spark, loaded.folder if stored else awkward_dir)
    expected = ask(
        awkward_dir,
        f"SELECT {', '.join([*by, *MEASURES.values()])} FROM described_facts GROUP BY ALL",
    )
    employee_bytes = source_bytes(star.lookups.employees)
    customer_bytes = source_bytes(star.lookups.located_customers)
    assert employee_bytes < source_bytes(star.lookups.customers)
    for threshold in (0, employee_bytes, customer_bytes):
        with temporary_settings(spark, {BROADCAST_LIMIT_CONF: str(threshold)}):
            assert_rows_equal(star.totals(by, list(MEASURES)), expected)


def test_names_are_looked_up_from_dimensions(spark, awkward_dir):
    query = """
        SELECT customer_name, employee_name, count(*)
        FROM fact_sales JOIN dim_customer USING (customer_key) JOIN dim_employee USING (employee_key) GROUP BY ALL"""
    actual_df = Star.open(spark, awkward_dir).totals(
        ["customer_name", "employee_name"], ["line_count"]
    )
    assert_rows_equal(actual_df, ask(awkward_dir, query))


def test_unknown_attribute_error_lists_valid_attributes(spark, awkward_dir):
    with pytest.raises(ValueError, match="colour.*category"):
        Star.open(spark, awkward_dir).totals(["colour"])


def test_open_rejects_tables_from_different_loads(spark, warehouse, loaded):
    warehouse.write("dim_category", loaded.read("dim_category"), label="a later load")
    with pytest.raises(TableNotReadyError, match="resume"):
        Star.open(spark, warehouse.folder)
