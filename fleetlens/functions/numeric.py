"""Numeric expressions: rounding rules and guarded ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.functions.text import _col


def round_exact(col: Column | str, places: int = 2) -> Column:
    """Round a double as Python's ``round(x, places)`` does.

    Python rounds the double's exact binary value to the nearer candidate, exact ties to
    even, so 2.675 (stored as 2.67499999...) gives 2.67. ``F.round`` works on the decimal
    text and gives 2.68. ``format_number`` with an explicit pattern rounds the exact
    binary value half-even, which matches Python. Infinities and NaN pass through.
    """
    c = _col(col).cast("double")
    pattern = "0." + "0" * places if places > 0 else "0"
    text = F.call_function("format_number", c, F.lit(pattern))
    finite = ~(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    return F.when(finite, text.cast("double")).otherwise(c)


def round_scaled(col: Column | str, places: int = 2) -> Column:
    """Round as NumPy/pandas ``round`` does: scale, round half to even, unscale.

    2.675 * 100 rounds to exactly 267.5 in double arithmetic and the tie goes to even,
    so the result is 2.68; 2.665 gives 2.66.
    """
    scale = float(10 ** places)
    return F.rint(_col(col).cast("double") * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, 0.0 unless the denominator is positive."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d > 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def line_total(quantity: Column | str, price: Column | str) -> Column:
    """Exact, unrounded ``quantity * price``; NULL when either side is NULL.

    A bigint quantity times a decimal(p, s) price is an exact decimal(p + 21, s).
    """
    return _col(quantity).cast("decimal(20,0)") * _col(price)


def sum_or_zero(col: Column | str) -> Column:
    """Sum ignoring NULL, 0 when nothing is summed."""
    return F.coalesce(F.sum(_col(col)), F.lit(0))
