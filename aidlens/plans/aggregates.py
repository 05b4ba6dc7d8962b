"""Cross-sections, recipient-year panels and sector totals of the analysis table, computed without building it.

Every analysis-table row of a recipient-year is one combination of a project row, a flow row, a sector row and a
control row of that recipient-year. A sum or mean over those rows therefore depends only on per-key counts and sums
of each input (eager aggregation before the join). With ``c``, ``u``, ``s`` and ``m`` rows of the four inputs at a key
(``u`` counting only flow rows that pass the query's filter) and primes meaning ``max(n, 1)``:

- rows at the key: ``c * u' * s' * m'``
- summed China aid: ``C * u' * s' * m'`` and summed donor aid: ``U * c * s' * m'``
- a control's sum and count over the rows: ``X * c * u' * s'`` and ``n_x * c * u' * s'``

Each input is reduced to one row per recipient-year with map-side partial aggregation (a hot recipient costs no more
than a cold one), and only those small per-key tables are joined. The results equal the aggregates over the
materialised merge, repeats included, up to floating-point rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens import study
from aidlens.functions import columns as C
from aidlens.operators.joins import left_join
from aidlens.operators.reshape import unpivot_measures
from aidlens.plans.prepare import KEYS, StudyInputs, load_inputs

_KEYS = list(KEYS)
PANEL_COLUMNS = ("recipient", "year", "usaid", "chinaaid", *study.CONTROLS)
CROSS_SECTION_COLUMNS = ("recipient", "usaid", "chinaaid", *study.CONTROLS)


def _prime(c: str) -> Column:
    return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1)).cast("double")


def _sum_keys(df: DataFrame, count: str, total: str) -> DataFrame:
    return df.groupBy(*_KEYS).agg(F.sum(count).alias(count), F.sum(total).alias(total))


def key_factors(
    inputs: StudyInputs,
    china_filter: Column | None = None,
    us_type: str | None = None,
) -> DataFrame:
    """One row per recipient-year of the (filtered) analysis-table rows, with the row count, the summed aid of both
    donors and each control's sum and count over those rows.

    ``china_filter`` restricts the project rows (it may use ``chinaclass`` and ``chinatype``); ``us_type`` keeps only
    flow rows of that measure, and then a key without such a row has no analysis rows. Without ``us_type`` every
    flow row counts and a key without any keeps its single row of nulls.
    """
    china = inputs.china_keys if china_filter is None else inputs.china_keys.where(china_filter)
    flows = inputs.flow_keys if us_type is None else inputs.flow_keys.where(F.col("ustype") == us_type)
    china_keys = _sum_keys(china, "n_c", "sum_c")
    flow_keys = _sum_keys(flows, "n_u", "sum_u")

    if us_type is None:
        joined = left_join(china_keys, flow_keys, _KEYS, null_safe=_KEYS)
        u = _prime("n_u")
    else:
        renamed = flow_keys.withColumnsRenamed({k: f"_f_{k}" for k in _KEYS})
        cond = (china_keys["recipient"] == renamed["_f_recipient"]) & china_keys["year"].eqNullSafe(renamed["_f_year"])
        joined = china_keys.join(renamed, cond, "inner").drop("_f_recipient", "_f_year")
        u = F.col("n_u").cast("double")
    joined = left_join(joined, inputs.sector_keys, _KEYS, null_safe=_KEYS)
    joined = left_join(joined, inputs.control_keys, _KEYS, null_safe=_KEYS)

    c = F.col("n_c").cast("double")
    s, m = _prime("n_s"), _prime("n_m")
    out = [
        *_KEYS,
        (c * u * s * m).alias("rows"),
        (C.coalesce_zero("sum_c") * u * s * m).alias("chinaaid"),
        (C.coalesce_zero("sum_u") * c * s * m).alias("usaid"),
    ]
    for x in study.CONTROLS:
        out += [
            F.col(f"{x}__sum").alias(f"{x}__sum_key"),
            F.col(f"{x}__n").alias(f"{x}__n_key"),
            (F.col(f"{x}__sum") * c * u * s).alias(f"{x}__sum"),
            (F.coalesce(F.col(f"{x}__n"), F.lit(0)).cast("double") * c * u * s).alias(f"{x}__n"),
        ]
    return joined.select(*out)


def panel_of(factors: DataFrame) -> DataFrame:
    """One row per recipient-year: both donors' summed aid and the mean of each control over its rows."""
    means = [F.try_divide(F.col(f"{x}__sum_key"), F.col(f"{x}__n_key")).alias(x) for x in study.CONTROLS]
    return factors.select(*_KEYS, "usaid", "chinaaid", *means)


def cross_section_of(factors: DataFrame) -> DataFrame:
    """One row per recipient: summed aid of both donors and row-weighted means of the controls."""
    aggs = [F.sum("usaid").alias("usaid"), F.sum("chinaaid").alias("chinaaid")]
    aggs += [F.try_divide(F.sum(f"{x}__sum"), F.sum(f"{x}__n")).alias(x) for x in study.CONTROLS]
    out = factors.groupBy("recipient").agg(*aggs)
    means = [F.when(F.col(x).isNotNull() & ~F.isnan(x), F.col(x)).alias(x) for x in study.CONTROLS]
    return out.select("recipient", C.coalesce_zero("usaid").alias("usaid"),
                      C.coalesce_zero("chinaaid").alias("chinaaid"), *means)


def _early(df: DataFrame) -> DataFrame:
    lo, hi = study.EARLY_YEARS
    return df.where(F.col("year").between(lo, hi))


# ---------------------------------------------------------------------------------------------------------------
# DataFrame-level builders


def recipient_totals_of(inputs: StudyInputs) -> DataFrame:
    return cross_section_of(key_factors(inputs, us_type=study.US_TOTAL))


def recipient_totals_early_of(inputs: StudyInputs) -> DataFrame:
    return cross_section_of(_early(key_factors(inputs, us_type=study.US_TOTAL)))


def oda_panel_of(inputs: StudyInputs) -> DataFrame:
    return panel_of(key_factors(inputs, F.col("chinaclass") == study.CHINA_ODA_CLASS, study.US_ODA))


def grant_panel_of(inputs: StudyInputs) -> DataFrame:
    return panel_of(key_factors(inputs, F.col("chinatype") == study.CHINA_GRANT_TYPE, study.US_GRANTS))


def total_flow_panel_of(inputs: StudyInputs) -> DataFrame:
    return panel_of(key_factors(inputs, us_type=study.US_TOTAL))


def recipient_totals_once_of(inputs: StudyInputs) -> DataFrame:
    """Per recipient totals counting each source row once: recipient-years having both project rows and total
    official flow rows, their project and flow amounts summed once, controls averaged over their control rows."""
    china_keys = inputs.china_keys.groupBy(*_KEYS).agg(F.sum("sum_c").alias("sum_c"))
    flows = inputs.flow_keys.where(F.col("ustype") == study.US_TOTAL)
    flow_keys = flows.groupBy(*_KEYS).agg(F.sum("sum_u").alias("sum_u"))
    renamed = flow_keys.withColumnsRenamed({k: f"_f_{k}" for k in _KEYS})
    cond = (china_keys["recipient"] == renamed["_f_recipient"]) & china_keys["year"].eqNullSafe(renamed["_f_year"])
    keys = china_keys.join(renamed, cond, "inner").drop("_f_recipient", "_f_year")
    keys = left_join(keys, inputs.control_keys, _KEYS, null_safe=_KEYS)
    aggs = [C.coalesce_zero(F.sum("sum_u")).alias("usaid"), C.coalesce_zero(F.sum("sum_c")).alias("chinaaid")]
    aggs += [F.try_divide(F.sum(f"{x}__sum"), F.sum(f"{x}__n")).alias(x) for x in study.CONTROLS]
    out = keys.groupBy("recipient").agg(*aggs)
    return out.select("recipient", "usaid", "chinaaid",
                      *[F.when(~F.isnan(x), F.col(x)).alias(x) for x in study.CONTROLS])


def oda_by_year_of(oda_panel: DataFrame) -> DataFrame:
    return oda_panel.groupBy("year").agg(
        C.coalesce_zero(F.sum("usaid")).alias("usaid"), C.coalesce_zero(F.sum("chinaaid")).alias("chinaaid")
    )


def oda_by_year_long_of(oda_by_year: DataFrame) -> DataFrame:
    return unpivot_measures(oda_by_year, ["year"], {"usaid": study.DONOR_LABELS["usaid"],
                                                     "chinaaid": study.DONOR_LABELS["chinaaid"]},
                            "country", "aid")


def merge_fanout_profile_of(inputs: StudyInputs) -> DataFrame:
    """Per recipient-year of the project records: the three input row counts and the merged rows they yield."""
    china_keys = inputs.china_keys.groupBy(*_KEYS).agg(F.sum("n_c").alias("n_c"))
    flow_keys = inputs.flow_keys.groupBy(*_KEYS).agg(F.sum("n_u").alias("n_u"))
    out = left_join(left_join(china_keys, flow_keys, _KEYS, _KEYS), inputs.sector_keys, _KEYS, _KEYS)
    u = F.coalesce(F.col("n_u"), F.lit(0)).cast("long")
    s = F.coalesce(F.col("n_s"), F.lit(0)).cast("long")
    c = F.col("n_c").cast("long")
    return out.select(
        *_KEYS, c.alias("c"), u.alias("u"), s.alias("s"),
        (c * F.greatest(u, F.lit(1)) * F.greatest(s, F.lit(1))).alias("merged_rows"),
    )


# ---------------------------------------------------------------------------------------------------------------
# Jobs over a data folder


def recipient_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipient: summed total official flows of both donors and mean controls over the analysis rows."""
    return recipient_totals_of(load_inputs(spark, data_dir)).select(*CROSS_SECTION_COLUMNS)


def recipient_totals_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """recipient_totals over the years 2013 to 2017."""
    return recipient_totals_early_of(load_inputs(spark, data_dir)).select(*CROSS_SECTION_COLUMNS)


def recipient_totals_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipient totals with each source row counted once."""
    return recipient_totals_once_of(load_inputs(spark, data_dir)).select(*CROSS_SECTION_COLUMNS)


def oda_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipient-year panel of ODA-class China aid and U.S. gross ODA disbursements."""
    return oda_panel_of(load_inputs(spark, data_dir)).select(*PANEL_COLUMNS)


def grant_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipient-year panel of China grants and U.S. total grants."""
    return grant_panel_of(load_inputs(spark, data_dir)).select(*PANEL_COLUMNS)


def total_flow_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipient-year panel of all China aid and U.S. total official gross flows."""
    return total_flow_panel_of(load_inputs(spark, data_dir)).select(*PANEL_COLUMNS)


def oda_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both donors' ODA summed per year of the ODA panel."""
    return oda_by_year_of(oda_panel_of(load_inputs(spark, data_dir)))


def oda_by_year_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly ODA as one row per year and labelled donor."""
    return oda_by_year_long_of(oda_by_year_of(oda_panel_of(load_inputs(spark, data_dir))))


def merge_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipient-year, input row counts and the merged rows they produce."""
    return merge_fanout_profile_of(load_inputs(spark, data_dir))
