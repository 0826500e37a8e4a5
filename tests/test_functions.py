"""Test column expressions against hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cratehouse.functions.bands import age_group, equal_width_bin
from cratehouse.functions.dates import calendar_parts, completed_years
from cratehouse.functions.measures import (
    line_amount,
    line_liters,
    sorted_array_median,
    ratio,
    total_amount,
    total_liters,
)
from cratehouse.functions.text import (
    label,
    read_code,
    read_date,
    read_integer,
    read_positive_integer,
)
from cratehouse.periods import Years
from cratehouse.session import temporary_settings


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over column ``x`` maps each input to its expected output."""

    def assert_expression(expression, cases, input_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"x {input_type}")
        assert dict(df.select("x", expression).collect()) == cases

    return assert_expression


def test_label_trims_only_ascii_spaces(check):
    unchanged = {text: text for text in ("\ta", "a\N{NO-BREAK SPACE}")}
    check(
        label("x"),
        unchanged | {"  a  b ": "a  b", "": "Unknown", " ": "Unknown", None: "Unknown"},
    )


def test_read_code_ignores_ascii_case_and_rejects_unicode_lookalikes(check):
    kelvin_sign = "\N{KELVIN SIGN}"
    long_s = "\N{LATIN SMALL LETTER LONG S}"
    cases = {
        " sODA ": "Soda",
        "DRINK": "Drink",
        f"Drin{kelvin_sign}": None,
        f"{long_s}oda": None,
        "": None,
        None: None,
    }
    check(read_code("x", ["Soda", "Drink"]), cases)


def test_read_integer_validates_format_and_range(check):
    valid_cases = {" 7 ": 7, "+007": 7, "-2147483648": -(2**31), "0" * 40 + "1": 1}
    invalid_inputs = [
        "2147483648",
        "1,200",
        "12.5",
        "12.",
        "1e3",
        "7\n",
        "\t7",
        "+ 7",
        "-",
        "٧",
        "",
        None,
    ]
    check(read_integer("x"), valid_cases | dict.fromkeys(invalid_inputs))
    check(read_integer("x", "bigint"), {str(2**63 - 1): 2**63 - 1, str(2**63): None})
    check(
        read_positive_integer("x"), {"+0330": 330, "0": None, "000": None, "-5": None}
    )


def test_read_date_accepts_only_valid_iso_and_us_dates(check):
    valid_cases = {
        " 2008-02-29 ": date(2008, 2, 29),
        "03/04/2006": date(2006, 3, 4),
        "0001-01-01": date(1, 1, 1),
    }
    invalid_inputs = [
        "2006-02-30",
        "13/01/2006",
        "2006-3-4",
        "2006-03-04 10:00",
        "2006-03-04\n",
        "0000-01-01",
        "39034",
    ]
    check(read_date("x"), valid_cases | dict.fromkeys([*invalid_inputs, None]))


def test_read_date_parses_five_digit_excel_serials_when_enabled(check):
    cases = {
        "39034": date(2006, 11, 13),
        "00000": date(1899, 12, 30),
        "3903": None,
        "+39034": None,
    }
    check(read_date("x", day_counts=True), cases)


def test_age_is_computed_as_of_sale_date(check):
    age_by_birth_date = {
        date(1971, 1, 10): 35,
        date(1966, 6, 2): 39,
        date(1966, 6, 1): 40,
        date(2006, 6, 1): 0,
    }
    check(
        completed_years("x", "DATE'2006-06-01'"),
        age_by_birth_date | {date(2006, 6, 2): None, None: None},
        "date",
    )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(check):
    age_by_sale_date = {
        date(2001, 2, 28): 20,
        date(2001, 3, 1): 21,
        date(2004, 2, 28): 23,
        date(2004, 2, 29): 24,
    }
    check(completed_years("DATE'1980-02-29'", "x"), age_by_sale_date, "date")


def test_age_group_bounds_are_inclusive(check):
    groups = {
        0: "0-19",
        19: "0-19",
        20: "20-39",
        39: "20-39",
        40: "40-50",
        50: "40-50",
        51: "51-65",
        65: "51-65",
    }
    check(
        age_group(F.col("x")), groups | {66: "66+", 2005: "66+", None: "Unknown"}, "int"
    )
    check(
        age_group(F.col("x"), starts=(18, 30)),
        {17: "Unknown", 18: "18-29", 30: "30+"},
        "int",
    )


def test_last_bin_includes_upper_bound(check):
    check(
        equal_width_bin("x", "20", "30", 5),
        {20: 0, 21: 0, 22: 1, 29: 4, 30: 4, None: None},
        "int",
    )
    check(equal_width_bin("x", "20", "20", 5), {20: 0}, "int")


def test_calendar_parts(check):
    check(
        F.struct(*calendar_parts("x").values()),
        {date(2008, 10, 5): (20081005, 2008, 4, 10, 5)},
        "date",
    )


def test_measures_are_exact_at_type_limits(spark):
    max_int = 2**31 - 1
    max_price = Decimal("9999999999.99")
    lines = [(max_int, max_price, max_int)] * 50 + [
        (-max_int, Decimal("-10000.01"), 1),
        (-3, Decimal("0.07"), 333),
    ]
    lines_df = spark.createDataFrame(
        [*lines, (None, max_price, 5), (5, None, None)],
        "q int, price decimal(12,2), cm3 int",
    )
    line_sums = F.sum(line_amount("q", "price")), F.sum(line_liters("q", "cm3"))
    totals = lines_df.agg(
        total_amount("q", "bigint(price * 100)"), total_liters("q", "cm3"), *line_sums
    ).first()
    assert (
        totals
        == (
            sum(q * price for q, price, _ in lines),
            sum(Decimal(q * cm3) / 1000 for q, _, cm3 in lines),
        )
        * 2
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("units", "cents"),
    [(2_000_000_000, 999_999), (-(2**31), 10**12 - 1), (-(2**31), 1 - 10**12)],
)
def test_totals_beyond_64_bits_are_exact(spark, ansi, units, cents):
    lines_df = spark.range(5_000).selectExpr(
        f"int({units}) AS q", f"{cents} AS cents", f"{2**31 - 1} AS cm3"
    )
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        amount, liters = lines_df.agg(
            total_amount("q", "cents"), total_liters("q", "cm3")
        ).first()
    assert (amount * 100, liters * 1_000) == (
        5_000 * units * cents,
        5_000 * units * (2**31 - 1),
    )


def test_equivalent_decimal_fractions_give_equal_ratios(check):
    check(
        ratio(F.expr("x * 4"), F.expr("x * 5")),
        {Decimal("0.02"): 0.8, Decimal(0): None},
        "decimal(9,2)",
    )


def test_sorted_array_median(check):
    check(
        sorted_array_median("slice(array(1, 2, 9), 1, x)"),
        {0: None, 1: 1.0, 2: 1.5, 3: 2.0},
        "int",
    )


def test_year_range_rejects_start_after_end():
    with pytest.raises(ValueError):
        Years(2009, 2008)
