"""Numeric helpers: strict text-to-number guards and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An integer as text: optional sign and digits.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round by scaling: rint(x * 10^d) / 10^d, halves to even on the scaled value."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def pct_change(first: Column, last: Column) -> Column:
    """Signed percent change from first to last, 2 decimals, null when first is 0."""
    ratio = F.when(first != 0, (last - first) / first)
    return round_half_even(ratio * F.lit(100.0), 2)
