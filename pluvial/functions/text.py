"""Text normalisation and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pluvial.functions.parse import strip_space


def normalize_name(c: Column) -> Column:
    """Trim Unicode white space and lower-case; accents are kept, null stays null."""
    return F.lower(strip_space(c))


def two_decimals(c: Column) -> Column:
    """Write a probability with exactly two decimals, rounding halves upward.

    Rounding works on the shortest decimal form of the double, so 0.125 gives
    0.13 and 0.285 gives 0.29.  The value is turned into its shortest decimal
    text, read back as an exact decimal and rounded half-up.
    """
    exact = c.cast("string").try_cast("decimal(38,18)")
    return F.round(exact, 2).cast("decimal(38,2)").cast("string")
