"""Column expressions for sales measures, totals and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"
LITERS_TYPE = "decimal(38,3)"

_LIMB_BITS = 18


def line_amount(quantity: str, unit_price: str) -> Column:
    """Return quantity times unit price as an exact decimal."""
    return F.expr(f"CAST({quantity} * {unit_price} AS decimal(22,2))")


def line_liters(quantity: str, volume_cm3: str) -> Column:
    """Return quantity times volume, in liters, as an exact decimal."""
    return F.expr(f"CAST(bigint({quantity}) * {volume_cm3} * 0.001 AS decimal(22,3))")


def total(value: str, data_type: str | None = None) -> Column:
    """Sum a column or SQL expression, ignoring nulls. Return 0 for empty or all-null input."""
    sum_sql = f"coalesce(sum({value}), 0)"
    return F.expr(f"CAST({sum_sql} AS {data_type})" if data_type else sum_sql)


def sum_measures(*measures: str) -> list[Column]:
    """Sum each measure, keeping its column name and casting money and liters to their widest decimal types."""
    types = {"amount": MONEY_TYPE, "liters": LITERS_TYPE}
    return [total(measure, types.get(measure)).alias(measure) for measure in measures]


def total_amount(quantity: str, price_cents: str) -> Column:
    """Return the sum of :func:`line_amount`, computed from prices in integer cents."""
    return _exact_sum_of_products(quantity, price_cents, "0.01", MONEY_TYPE)


def total_liters(quantity: str, volume_cm3: str) -> Column:
    """Return the sum of :func:`line_liters`."""
    return _exact_sum_of_products(quantity, volume_cm3, "0.001", LITERS_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0.

    Both operands are first scaled to integers, which doubles represent exactly. Equal ratios of money or
    liters then give equal doubles, so floating-point error does not affect ties or thresholds.
    """
    dividend, divisor = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    scale = F.expr("1000BD")
    return F.try_divide(
        (dividend * scale).cast("double"), (divisor * scale).cast("double")
    )


def sorted_array_median(sorted_values: str) -> Column:
    """Return a sorted array's median as a double, or null if empty. Even lengths average the middle two values."""
    lower, upper = (
        f"get({sorted_values}, int((size({sorted_values}) - {offset}) div 2))"
        for offset in (1, 0)
    )
    return F.expr(f"(double({lower}) + {upper}) / 2")


def _exact_sum_of_products(
    quantity: str, factor: str, unit: str, data_type: str
) -> Column:
    """Return the exact sum of an int quantity times a factor of up to 41 bits.

    Wide decimals double the cost of a scan, so this uses multi-precision arithmetic: each row's product is split
    into 18-bit limbs, which are summed as integers, and only those sums are recombined as a decimal. A row adds
    at most 2^19 to a limb's sum, so 17 trillion rows cannot overflow it regardless of their values.
    """
    mask = (1 << _LIMB_BITS) - 1
    low = f"{quantity} * (bigint({factor}) & {mask})"
    high = f"{quantity} * shiftright(bigint({factor}), {_LIMB_BITS})"

    def limb(product: str, index: int) -> str:
        shifted = f"shiftright({product}, {index * _LIMB_BITS})"
        return shifted if index == 2 else f"({shifted} & {mask})"

    limbs = (
        limb(low, 0),
        f"{limb(low, 1)} + {limb(high, 0)}",
        f"{limb(low, 2)} + {limb(high, 1)}",
        limb(high, 2),
    )
    terms = [
        f"coalesce(sum({limb_sql}), 0) * {1 << index * _LIMB_BITS}BD"
        for index, limb_sql in enumerate(limbs)
    ]
    return F.expr(
        f"CAST(CAST({' + '.join(terms)} AS decimal(34,0)) * {unit} AS {data_type})"
    )
