"""Exact money arithmetic. Amounts stay decimal from the scan to the result."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(12, 2)
TOTAL_TYPE = DecimalType(38, 2)


def line_revenue() -> Column:
    """Return an order line's revenue: quantity times the price paid, not the list price."""
    return col("quantity") * col("unit_price")


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or null if it has none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def total_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0.00."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(12,0)") * expr("0.01")).cast(AMOUNT_TYPE)
