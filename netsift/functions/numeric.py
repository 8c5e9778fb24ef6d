"""Rounding and number formatting that agree with decimal rounding of the exact binary value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimals(col: Column | str, places: int) -> Column:
    """Text of a double with exactly `places` decimals, rounded half to even on
    its exact binary value and without thousands separators."""
    pattern = "0." + "0" * places if places > 0 else "0"
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("format_number", c, F.lit(pattern))


def round4(col: Column | str) -> Column:
    """Round a double to 4 places by its exact binary value, ties to even.

    `round` and `bround` work on the shortest decimal form and disagree with
    exact rounding on many score values; formatting through DecimalFormat
    with a fixed pattern is exact, but slow. Only values next to a tie need
    it: for the others the nearest ten-thousandth is beyond doubt.
    """
    c = F.col(col) if isinstance(col, str) else col
    scaled = c * F.lit(10000.0)
    clear = (F.abs(scaled) < 1e9) & (F.abs(scaled - F.floor(scaled) - 0.5) > 1e-6)
    return F.when(clear, F.rint(scaled) / F.lit(10000.0)).otherwise(fixed_decimals(c, 4).cast("double"))


def shortest_decimal(col: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, always with a
    fractional part (1.0, 2.585)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
