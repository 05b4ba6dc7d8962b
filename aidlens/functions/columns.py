"""Column expressions used across the study. All are built-in Spark expressions, so they stay inside whole-stage
code generation."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from aidlens import study

# A decimal number as text: optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_EDGE_SPACE = r"^\s+|\s+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Text with leading and trailing white space removed; null stays null."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def is_decimal_text(c: str | Column) -> Column:
    """True where trimmed text reads as a decimal number; null for null input."""
    return trimmed(c).rlike(DECIMAL_PATTERN)


def to_number(c: str | Column) -> Column:
    """Trimmed text read as a double. Null, empty, placeholders such as '#N/A' or '..', and any other text that is
    not a decimal number give null, never an error (words such as 'NaN' or 'Infinity' are not numbers here)."""
    text = trimmed(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def to_year(c: str | Column) -> Column:
    """Text such as '2015', ' 2015' or '2015.0' read as a whole year; anything else gives null."""
    return to_number(c).try_cast("int")


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into null, so that sums and means skip it as missing."""
    column = col_of(c)
    return F.when(~F.isnan(column), column)


def scale_units(c: str | Column, factor: float = 1e6) -> Column:
    """Amounts in units to amounts in millions."""
    return col_of(c) / F.lit(factor)


def share_percent(part: str | Column, other: str | Column) -> Column:
    """``part / (part + other) * 100``; null when the denominator is 0 or null."""
    total = col_of(part) + col_of(other)
    return F.when(total != 0, col_of(part) / total * 100.0)


def lookup(c: str | Column, mapping: Mapping, default: Column | None = None) -> Column:
    """Exact dictionary lookup as a literal map; an absent key gives ``default`` (null unless given)."""
    table = F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])
    value = F.try_element_at(table, col_of(c))
    return value if default is None else F.coalesce(value, default)


def sector_group(code: str | Column) -> Column:
    """Three-digit sector code to its broad group name; unlisted codes and null give null."""
    return lookup(code, {c: group for group, codes in study.SECTOR_GROUPS.items() for c in codes})


def fold_us_sector(code: str | Column) -> Column:
    """Donor-side sector code with trade code 331 folded into 330; null stays null."""
    column = col_of(code)
    out = column
    for old, new in study.US_SECTOR_FOLD.items():
        out = F.when(column == old, F.lit(new)).otherwise(out)
    return out


def coalesce_zero(c: str | Column) -> Column:
    """A sum that is 0, not null, when every value was missing."""
    return F.coalesce(col_of(c), F.lit(0.0))
