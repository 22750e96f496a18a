"""Parsing of feed text: column expressions that stay inside the JVM, and the number rule for a single text."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent with a signed integer.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Unicode white space characters: ASCII controls and space, NEL, no-break
# space, ogham space, the U+2000 to U+200A spaces, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic space.
WHITE_SPACE = (" \t\n\u000b\f\r\u001c\u001d\u001e\u001f\u0085\u00a0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

_INF = float("inf")


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (a plain trim, no regex)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def number_or_null(trimmed: Column) -> Column:
    """The double a trimmed text spells by the number rule, NaN or infinite when it overflows."""
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def finite(v: Column) -> Column:
    """The value when finite, else null (NaN and infinities fail the comparison)."""
    return F.when(F.abs(v) < F.lit(_INF), v)


def parse_number(c: Column) -> Column:
    """Parse one text reading into a double, or null.

    The trimmed text must be a finite decimal number; missing-value tokens
    (NA, empty), decimal commas, words, NaN, Infinity and junk give null.
    Sentinels such as -9999 are numbers and are kept.
    """
    return finite(number_or_null(strip_space(c)))


def number_of(text: str | None) -> float | None:
    """What :func:`parse_number` gives for one text."""
    trimmed = (text or "").strip(WHITE_SPACE)
    if not re.search(NUMBER_PATTERN, trimmed):
        return None
    value = float(trimmed)
    return value if math.isfinite(value) else None


def is_na_token(c: Column) -> Column:
    """True when the trimmed text is NA in any case."""
    return F.upper(strip_space(c)) == F.lit("NA")


def is_yes_no(c: Column) -> Column:
    """True when the text is exactly Yes or No."""
    return c.isin("Yes", "No")
