"""Numeric parsing of text amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caudal.functions.text import strip

# An amount is an optional minus, one or more digits and optionally a dot with one or two
# digits. Thousands separators, currency signs and words are not amounts.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def is_numeric_amount(c) -> Column:
    """True when the trimmed text is a well-formed amount; null when the input is null."""
    return strip(c).rlike(AMOUNT_PATTERN)


def parse_amount(c, precision: int = 18, scale: int = 2) -> Column:
    """DECIMAL amount from text, or null when the text is not a well-formed amount."""
    s = strip(c)
    return F.when(s.rlike(AMOUNT_PATTERN), s.try_cast(f"decimal({precision},{scale})"))
