"""Money helpers. Amounts are summed as exact decimals and rounded half-up once, at the end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, floor, lit, pmod, try_divide, when

from ledgerloom.schemas import CENTS, MONEY

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NEAR_ZERO_THRESHOLD = 1e-9

# Multiplier that converts a currency amount to an exact integer.
SCALE_FACTOR = 10**MONEY.scale


def round_to_cents(total: Column | str) -> Column:
    """Round a total half-up to cents, treating null as 0."""
    return F.round(coalesce(total, lit(0)), 2).cast(CENTS)


def to_scaled_units(amount: Column) -> Column:
    """Convert an amount to integer ten-thousandths, which always fit in a long."""
    return (amount * SCALE_FACTOR).cast("long")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0 or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def parse_money(text: Column) -> Column:
    """Parse a decimal string, rounding half-up to four places; null if malformed or too large.

    Spark's decimal cast fails or hangs on exponents such as ``0e99`` and ``1e-999999999``, so
    values that are zero at this precision are detected before the cast.
    """
    is_near_zero = F.abs(text.try_cast("double")) < _NEAR_ZERO_THRESHOLD
    value = when(is_near_zero, lit(0).cast(MONEY)).otherwise(text.try_cast(MONEY))
    return when(text.rlike(_DECIMAL_PATTERN), value)


def bucket_start(amount: Column, size: int) -> Column:
    """Round an amount down to a multiple of ``size``."""
    floored = floor(amount).cast("long")
    return floored - pmod(floored, lit(size))


def bucket_label(start: Column, size: int) -> Column:
    """Format a bucket label in whole currency units, such as ``$10-$19``."""
    end = start + (size - 1)
    return concat(lit("$"), start.cast("string"), lit("-$"), end.cast("string"))
