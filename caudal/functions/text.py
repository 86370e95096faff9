"""Text cleaning expressions.

Blank means null or made only of Unicode whitespace (tab, carriage return and no-break
space included). Spark's ``trim`` removes only spaces and Java's plain ``\\s`` misses the
no-break space, so the patterns below use the Unicode character classes (``(?U)``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing run of Unicode whitespace.
_EDGE_WS = r"(?U)\A\s+|\s+\z"
# Any run of Unicode whitespace.
_WS_RUN = r"(?U)\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove surrounding Unicode whitespace; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def is_blank(c) -> Column:
    """True when the value is null or only whitespace; never null itself."""
    col = _col(c)
    return col.isNull() | (strip(col) == F.lit(""))


def blank_to_null(c) -> Column:
    """Trimmed value, or null when nothing remains."""
    return F.nullif(strip(c), F.lit(""))


def collapse_whitespace(c) -> Column:
    """Trimmed value with inner whitespace runs replaced by one space; null when blank.

    Runs are collapsed first, so only single spaces can remain at the edges and a plain
    space trim finishes the job: one regular-expression pass instead of two."""
    return F.nullif(F.trim(F.regexp_replace(_col(c), _WS_RUN, " ")), F.lit(""))


def normalize_name(c) -> Column:
    """Company or person name: trimmed, inner whitespace collapsed, upper-cased.
    Accents and punctuation are kept. Null when blank."""
    return F.upper(collapse_whitespace(c))


def normalize_key(c) -> Column:
    """Business key: trimmed only (case and inner spaces kept). Null when blank."""
    return blank_to_null(c)


def normalize_code(c) -> Column:
    """Code value compared case- and space-insensitively: trimmed and lower-cased."""
    return F.lower(strip(c))


def strip_names(names: list[str]) -> list[str]:
    """Header names with surrounding whitespace removed (carriage returns included)."""
    return [n.strip() for n in names]
