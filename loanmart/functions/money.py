"""Exact decimal sums of monetary amounts, and ratios between them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, try_divide
from pyspark.sql.types import DecimalType

# Payments have four decimal places; schedules and principals have two.
MONEY = DecimalType(25, 4)
CENTS = DecimalType(25, 2)
PRINCIPAL_TOTAL = DecimalType(35, 2)


def zero_if_null(amount: Column | str, data_type: DecimalType = MONEY) -> Column:
    """Replace null with 0 and cast to `data_type`."""
    return coalesce(amount, lit(0)).cast(data_type)


def total(amount: Column | str, data_type: DecimalType = MONEY) -> Column:
    """Return the aggregate sum as `data_type`, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount), data_type)


def clip_at_zero(amount: Column) -> Column:
    """Return the amount if positive, otherwise 0."""
    return greatest(amount, lit(0)).cast(MONEY)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
