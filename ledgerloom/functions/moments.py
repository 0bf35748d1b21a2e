"""Mean and standard deviation of amounts, from sums that can be added and subtracted exactly.

Squared amounts would overflow a decimal, so each amount is scaled to an integer and split into two
base-10^9 digits. Sums are stored for each digit and each product of digits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    try_add,
    try_multiply,
    try_subtract,
)

from ledgerloom.functions.money import SCALE_FACTOR, to_scaled_units

_BASE = 10**9
_DIGIT_PAIRS = (("high", "high"), ("high", "low"), ("low", "low"))
_EXACT_TYPE = "decimal(38,0)"
_APPROX_TOLERANCE = 1e-5

MOMENT_COLUMNS = ("rows", "high", "low", *(f"{a}_{b}" for a, b in _DIGIT_PAIRS))


def moment_sums(amount: Column) -> list[Column]:
    """Return the aggregate expressions for ``MOMENT_COLUMNS``. Amounts must be positive."""
    digits = _split_digits(amount)
    terms = {**digits, **{f"{a}_{b}": digits[a] * digits[b] for a, b in _DIGIT_PAIRS}}
    totals = (F.sum(term.cast(_EXACT_TYPE)).alias(name) for name, term in terms.items())
    return [count("*").alias("rows"), *totals]


def mean() -> Column:
    """Compute the mean amount from the moment columns."""
    return (col("high") * float(_BASE) + col("low")) / col("rows") / SCALE_FACTOR


def population_stddev() -> Column:
    """Compute the population standard deviation from the moment columns."""
    return coalesce(
        sqrt(_combine_digit_terms(_variance_term)) / col("rows") / SCALE_FACTOR,
        _approx_stddev(),
    )


def may_exceed_mean(amount: Column, num_stddevs: int) -> Column:
    """Approximate ``exceeds_mean`` cheaply in doubles: no false negatives, few false positives."""
    return amount * (1 + _APPROX_TOLERANCE) > mean() + num_stddevs * _approx_stddev()


def exceeds_mean(amount: Column, num_stddevs: int) -> Column:
    """Check whether an amount is strictly more than ``num_stddevs`` deviations above the mean.

    Uses exact integer arithmetic and falls back to doubles only beyond 38 digits. That overflow
    requires either billions of amounts or an amount far from the threshold.
    """
    excess = {
        name: digit.cast(_EXACT_TYPE) * col("rows") - col(name)
        for name, digit in _split_digits(amount).items()
    }

    def margin_term(a: str, b: str) -> Column:
        return try_subtract(
            _try_multiply(excess[a], excess[b]),
            _try_multiply(_variance_term(a, b), num_stddevs**2),
        )

    is_above_mean = excess["high"] * _BASE + excess["low"] > 0
    exceeds_approx = amount > mean() + num_stddevs * _approx_stddev()
    return is_above_mean & coalesce(
        _combine_digit_terms(margin_term) > 0, exceeds_approx
    )


def _split_digits(amount: Column) -> dict[str, Column]:
    units = to_scaled_units(amount)
    return {"high": call_function("div", units, lit(_BASE)), "low": units % _BASE}


def _approx_stddev() -> Column:
    high, cross, low = (col(f"{a}_{b}").cast("double") for a, b in _DIGIT_PAIRS)
    mean_square = (
        ((high * _BASE + 2 * cross) * _BASE + low) / col("rows") / SCALE_FACTOR**2
    )
    return sqrt(greatest(mean_square - F.pow(mean(), 2), lit(0.0)))


def _variance_term(a: str, b: str) -> Column:
    """Return a digit pair's contribution to ``variance * count**2``."""
    return _try_multiply(col(f"{a}_{b}"), col("rows")) - _try_multiply(col(a), col(b))


def _combine_digit_terms(term_fn: Callable[[str, str], Column]) -> Column:
    """Combine digit-pair terms into a squared quantity, returning null on overflow."""
    high, cross, low = (term_fn(a, b) for a, b in _DIGIT_PAIRS)
    return try_add(
        _try_multiply(
            try_add(_try_multiply(high, _BASE), _try_multiply(cross, 2)), _BASE
        ),
        low,
    )


def _try_multiply(a: Column, b: Column | int) -> Column:
    return try_multiply(a, lit(b))
