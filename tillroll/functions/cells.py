"""Parsing of the text cells a till writes, and the exact revenue of a line.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation and need no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind, as Unicode has it: also non-breaking and other wide spaces.
WHITE_SPACE = r"[\s\x0B\x1C-\x1F\x85\p{Z}]"

# A decimal number as tills write it: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, with white space around.
NUMBER_PATTERN = (rf"^{WHITE_SPACE}*([+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?)"
                  rf"{WHITE_SPACE}*\z")

# Exact decimal types used for money. Prices and discounts (a percentage) with up
# to four decimals give Amount x Price x (100 - Discount) x 0.01 as an exact
# decimal(37,10), and sums of it stay exact until the final cast to double. Factors
# that these types cannot hold are multiplied as doubles instead, never dropped.
PRICE_DECIMAL = "decimal(14,4)"
DISCOUNT_DECIMAL = "decimal(7,4)"
MILLIONTH = "decimal(6,6)"
REVENUE_DECIMAL = "decimal(37,10)"
REVENUE_SUM_DECIMAL = "decimal(38,10)"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_cell(cell) -> Column:
    """The cell's number as a double; null for empty or non-numeric text.

    The text must be a plain decimal number (sign, digits, fraction,
    exponent), with any white space around it. Taking out the number by its shape
    leaves aside forms a cast would also read but a till never means as numbers
    (``NaN``, ``Infinity``, a ``d`` or ``f`` type suffix, hexadecimal).
    """
    return F.regexp_extract(_as_col(cell), NUMBER_PATTERN, 1).try_cast("double")


def integer_cell(cell) -> Column:
    """The integer part (toward zero) of the cell's number; null outside int."""
    return number_cell(cell).try_cast("int")


def _revenue(amount, price, discount) -> tuple[Column, Column, Column]:
    """Whether the exact types hold a line's factors, and its revenue in them and as a double."""
    units, full, off = _as_col(amount), _as_col(price), _as_col(discount)
    p, d = full.try_cast(PRICE_DECIMAL), off.try_cast(DISCOUNT_DECIMAL)
    exact = (units.cast("decimal(10,0)") * p * (F.lit(100).cast("decimal(3,0)") - d)
             * F.lit(0.01).cast("decimal(2,2)"))
    rough = units.cast("double") * full * (F.lit(100.0) - off) / 100
    return (p.cast("double") == full) & (d.cast("double") == off), exact.cast(REVENUE_DECIMAL), rough


def _millionths(amount, price, discount) -> tuple[Column, Column]:
    """Whether a line's revenue is a whole number of millionths that a double holds, and that number.

    It is when price and discount have at most two decimals, as nearly all have. One
    product of whole numbers is then exact, and much cheaper than products of decimals.
    """
    full, off = _as_col(price), _as_col(discount)
    p, d = F.rint(full * 100), F.rint(off * 100)
    number = _as_col(amount).cast("double") * p * (F.lit(10000.0) - d)
    held = ((p / 100 == full) & (d / 100 == off) & (F.abs(full) < 1e10) & (F.abs(off) < 1e3)
            & (F.abs(number) < float(1 << 53)))
    return held, number.cast("long")


def exact_revenue(amount="Amount", price="Price", discount="Discount") -> Column:
    """Net revenue of a line as an exact decimal, for sums.

    Amount x Price x (100 - Discount) / 100, with Discount a percentage. Null
    when any factor is null.
    """
    held, exact, rough = _revenue(amount, price, discount)
    whole, number = _millionths(amount, price, discount)
    return (F.when(whole, (number * F.lit(0.000001).cast(MILLIONTH)).cast(REVENUE_DECIMAL))
            .when(held, exact).otherwise(rough.try_cast(REVENUE_DECIMAL)))


def line_revenue(amount="Amount", price="Price", discount="Discount") -> Column:
    """Net revenue of a line as a double, not rounded to the decimals that sums have."""
    held, exact, rough = _revenue(amount, price, discount)
    whole, number = _millionths(amount, price, discount)
    return F.when(whole, number / 1e6).when(held, exact.cast("double")).otherwise(rough)


def exact_gross(amount="Amount", price="Price") -> Column:
    """Amount x Price as an exact decimal (sales before discount)."""
    units, full = _as_col(amount), _as_col(price)
    p = full.try_cast(PRICE_DECIMAL)
    return (F.when(p.cast("double") == full, (units.cast("decimal(10,0)") * p).cast(REVENUE_DECIMAL))
            .otherwise((units.cast("double") * full).try_cast(REVENUE_DECIMAL)))


def sum_exact(expr: Column) -> Column:
    """Sum of an exact decimal expression, returned as double."""
    return F.sum(expr).cast("double")
