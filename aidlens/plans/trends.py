"""Trend tables of the study's charts: observed points and a loess curve per series.

Each returns the numbers a chart shows rather than a picture: kind ``observed`` rows are the plotted points and kind
``fitted`` rows the smoothed curve on an 80-point grid over each series' year range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.operators.loess import interpolated_trend_table, trend_table
from aidlens.plans import aggregates as A
from aidlens.plans import sectors as S
from aidlens.plans.prepare import StudyInputs, load_inputs


def donor_points(inputs: StudyInputs) -> DataFrame:
    """Yearly ODA per donor, positive amounts only (the curve is fitted on their base-10 log)."""
    yearly = A.oda_by_year_long_of(A.oda_by_year_of(A.oda_panel_of(inputs)))
    return yearly.where(F.col("aid") > 0).select(F.col("country").alias("series"), F.col("year").alias("x"),
                                                 F.col("aid").alias("y"))


def recipient_points(inputs: StudyInputs) -> DataFrame:
    """China ODA per recipient and year."""
    panel = A.oda_panel_of(inputs)
    return panel.where(F.col("year").isNotNull() & F.col("chinaaid").isNotNull()).select(
        F.col("recipient").alias("series"), F.col("year").alias("x"), F.col("chinaaid").alias("y")
    )


def _sector_points(inputs: StudyInputs, measure: str) -> DataFrame:
    comparison = S.sector_year_comparison_of(inputs)
    return comparison.where(
        F.col("code").isNotNull() & F.col("year").isNotNull() & F.col(measure).isNotNull()
    ).select(F.col("code").alias("series"), F.col("year").alias("x"), F.col(measure).alias("y"))


def donor_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed yearly ODA per donor and a loess trend of its base-10 log."""
    return trend_table(donor_points(load_inputs(spark, data_dir)), log10=True)


def recipient_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed China ODA per recipient over years and its loess trend."""
    return trend_table(recipient_points(load_inputs(spark, data_dir)))


def china_sector_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed China aid per sector group over years and its loess trend."""
    return trend_table(_sector_points(load_inputs(spark, data_dir), "chinaaid"))


def us_sector_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed U.S. sector aid per sector group over years and its loess trend; missing amounts are skipped."""
    return trend_table(_sector_points(load_inputs(spark, data_dir), "usaid"))


def loess_interpolated_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four trend charts with curves interpolated between fitted tree vertices, labelled by chart."""
    inputs = load_inputs(spark, data_dir)
    charts = {
        "donor_trend": interpolated_trend_table(donor_points(inputs), log10=True),
        "recipient_trend": interpolated_trend_table(recipient_points(inputs)),
        "china_sector_trend": interpolated_trend_table(_sector_points(inputs, "chinaaid")),
        "us_sector_trend": interpolated_trend_table(_sector_points(inputs, "usaid")),
    }
    parts = [df.select(F.lit(name).alias("chart"), "series", "kind", "x", "y") for name, df in charts.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
