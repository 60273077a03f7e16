"""Column helpers shared by the operators.

All of them compose built-in expressions, so they stay inside whole-stage code
generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero at ``digits`` decimals: round(x * 10^d) / 10^d in
    double arithmetic, the rule most SQL engines apply to doubles."""
    scale = float(10 ** digits)
    return F.round(col_(c) * scale, 0) / scale


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Division that gives null instead of failing on a zero divisor."""
    return F.try_divide(col_(num), col_(den))


def nan_to_null(c: str | Column) -> Column:
    c = col_(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def norm_text(c: str | Column) -> Column:
    """Trimmed, lower-cased text; used wherever labels vary in case or padding."""
    return F.lower(F.trim(col_(c)))


def event_key(c: str | Column) -> Column:
    """Event name as a key: trimmed, lower-cased, spaces and apostrophes removed."""
    return F.regexp_replace(F.lower(F.trim(col_(c))), "[ ']", "")


def split_list(c: str | Column, sep_regex: str) -> Column:
    """Split packed text into trimmed, non-empty parts, keeping their order."""
    parts = F.transform(F.split(col_(c), sep_regex), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != F.lit(""))
