"""aidlens: donor-recipient aid panel analysis on Spark.

The library turns raw aid-flow and country-indicator tables into an analysis table, then derives cross-sections,
recipient-year panels, least-squares models with inference, sector comparisons and smoothed trends. Every step is a
function from DataFrames (or a data folder) to a DataFrame, so Catalyst plans the work and nothing passes through the
Spark driver.

Packages:

- ``aidlens.sources``: declared raw schemas, headed-text export and import, spreadsheet workbooks.
- ``aidlens.functions``: column expressions (trimming, safe number parsing, sector groups, shares).
- ``aidlens.operators``: reusable DataFrame operators (unpivot, skew-salted fan-out join, R-style collapse, panel lags,
  least squares, exact quantiles, local regression).
- ``aidlens.plans``: the study's jobs built from the operators.
- ``aidlens.streaming``: incremental ingestion of project-record releases.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
