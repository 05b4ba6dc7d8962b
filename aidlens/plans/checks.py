"""Data-quality reports of the preparation inputs: unreadable indicator cells and recipients without controls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens import study
from aidlens.functions import columns as C
from aidlens.operators.reshape import unpivot_columns
from aidlens.plans.prepare import load_inputs
from aidlens.sources.raw import read_raw


def _cell_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per text column: rows, null cells and non-null cells that do not read as a decimal number.

    A single aggregation pass computes every count; the unpivot afterwards works on that one row.
    """
    aggs = [F.count(F.lit(1)).alias("n_cells")]
    for c in columns:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c).isNotNull() & ~C.is_decimal_text(c)).alias(f"{c}__bad"),
        ]
    totals = df.agg(*aggs)
    entries = {c: c for c in columns}
    nulls = unpivot_columns(totals, ["n_cells"], {c: f"{c}__null" for c in entries}, "column_name", "n_null")
    bad = unpivot_columns(totals.drop("n_cells"), [], {c: f"{c}__bad" for c in entries}, "column_name",
                          "n_unreadable")
    return nulls.join(bad, "column_name").select(
        F.lit(table).alias("table_name"), "column_name", F.col("n_cells").cast("long"),
        F.col("n_null").cast("long"), F.col("n_unreadable").cast("long"),
    )


def raw_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column read as a number (governance years, freedom edition): cells, nulls and unreadable cells."""
    governance = read_raw(spark, data_dir, "governance_wide")
    freedom = read_raw(spark, data_dir, "freedom_scores")
    years = [f"y{y}" for y in study.INDICATOR_YEARS]
    return _cell_counts(governance, "governance_wide", years).unionByName(
        _cell_counts(freedom, "freedom_scores", ["edition"])
    )


def unmatched_recipients_of(china: DataFrame, named: DataFrame) -> DataFrame:
    """Recipients of the project records that ``named`` does not list, with their records and aid."""
    totals = china.groupBy("recipient").agg(
        F.count(F.lit(1)).alias("n_records"), C.coalesce_zero(F.sum("chinaaid")).alias("chinaaid")
    )
    return totals.join(named.select("recipient").distinct(), "recipient", "left_anti")


def unmatched_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """African recipients of the project records that find no control row in any year."""
    inputs = load_inputs(spark, data_dir)
    # The corruption indicator drives the control panel: countries with a row of it have control rows.
    named = inputs.governance.where(F.col("indicator") == "corruption").select(F.col("country_territory").alias("recipient"))
    return unmatched_recipients_of(inputs.china, named)
