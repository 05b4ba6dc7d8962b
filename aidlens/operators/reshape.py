"""Wide-to-long reshaping as a single generator expression (one pass, no shuffle)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[str | Column],
    columns: Mapping[object, str],
    name_col: str,
    value_col: str,
    value: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """One output row per input row and entry of ``columns`` (label -> column name), missing cells included.

    ``name_col`` receives the label (a literal of its own type, such as an int year) and ``value_col`` the cell,
    passed through ``value`` when given. The id columns repeat on every output row.
    """
    convert = value or (lambda c: c)
    entries = [
        F.struct(F.lit(label).alias(name_col), convert(F.col(column)).alias(value_col))
        for label, column in columns.items()
    ]
    return df.select(*ids, F.inline(F.array(*entries)))


def year_columns(years: Sequence[int], prefix: str = "y") -> dict[int, str]:
    """The wide tables' year columns: ``{2013: 'y2013', ...}``."""
    return {year: f"{prefix}{year}" for year in years}


def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: Mapping[str, str], name_col: str,
                     value_col: str) -> DataFrame:
    """Measure columns to ``(name_col, value_col)`` rows; ``measures`` maps column name to its label."""
    entries = [F.struct(F.lit(label).alias(name_col), F.col(column).alias(value_col))
               for column, label in measures.items()]
    return df.select(*ids, F.inline(F.array(*entries)))
