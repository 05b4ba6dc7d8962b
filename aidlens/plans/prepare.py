"""The preparation job: clean the six raw tables, build the country control panel, merge donor flows per
recipient-year and attach the controls, giving the analysis table.

Each cleaning step is a projection with a filter that Catalyst pushes into the Parquet scan. The control panel is a
chain of left joins over small indicator tables, which adaptive execution broadcasts once their measured size allows.
The merge is the salted fan-out join of :mod:`aidlens.operators.joins`, so no recipient-year's product lands in one
task. Only the jobs that must return every merged row build that product; the aggregates of
:mod:`aidlens.plans.aggregates` get the same numbers from per-key totals.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aidlens import study
from aidlens.functions import columns as C
from aidlens.operators.joins import left_join, salted_fanout_join
from aidlens.operators.pairings import write_fanout_join
from aidlens.operators.reshape import unpivot_columns, year_columns
from aidlens.session import cut_lineage, latest_finished, new_run_path, shared_path
from aidlens.sources.published import read_published
from aidlens.sources.raw import read_raw

KEYS = ("recipient", "year")

CHINA_COLUMNS = ("china_donor", "recipient", "region", "year", "chinatype", "chinaclass", "chinasccode", "chinasc",
                 "chinaaid")
MERGE_COLUMNS = ("china_donor", "us_donor", "recipient", "year", "chinatype", "chinaclass", "chinasccode", "chinasc",
                 "chinaaid", "ustype", "usaid", "usscaid", "ussccode", "ussc")
ANALYSIS_COLUMNS = (*MERGE_COLUMNS, *study.CONTROLS)

ANALYSIS_SCHEMA = T.StructType(
    [
        T.StructField(name, dtype)
        for name, dtype in [
            ("china_donor", T.StringType()),
            ("us_donor", T.StringType()),
            ("recipient", T.StringType()),
            ("year", T.IntegerType()),
            ("chinatype", T.StringType()),
            ("chinaclass", T.StringType()),
            ("chinasccode", T.IntegerType()),
            ("chinasc", T.StringType()),
            ("chinaaid", T.DoubleType()),
            ("ustype", T.StringType()),
            ("usaid", T.DoubleType()),
            ("usscaid", T.DoubleType()),
            ("ussccode", T.IntegerType()),
            ("ussc", T.StringType()),
            *[(c, T.DoubleType()) for c in study.CONTROLS],
        ]
    ]
)

# Output rows per task for the merge; a recipient-year producing more is split into cells. The rows stream through a task, so
# more of them need no more memory, while many short tasks would spend their time on fetching inputs.
MERGE_ROWS_PER_TASK = 2_000_000


# ---------------------------------------------------------------------------------------------------------------
# Cleaning of each raw table


def clean_china(raw: DataFrame) -> DataFrame:
    """Project records to African recipients: nine trimmed columns, amounts in USD millions, duplicates kept."""
    region = C.trimmed("recipient_region")
    # The plain search reaches the scan, which the comparison of trimmed text cannot.
    return raw.where(F.col("recipient_region").contains(study.AFRICA) & (region == study.AFRICA)).select(
        C.trimmed("financier_country").alias("china_donor"),
        C.trimmed("recipient").alias("recipient"),
        region.alias("region"),
        F.col("commitment_year").alias("year"),
        C.trimmed("flow_type_simplified").alias("chinatype"),
        C.trimmed("flow_class").alias("chinaclass"),
        F.col("sector_code").alias("chinasccode"),
        C.trimmed("sector_name").alias("chinasc"),
        C.scale_units(C.nan_to_null("adjusted_amount_constant_usd_2021")).alias("chinaaid"),
    )


def clean_us_flows(raw: DataFrame) -> DataFrame:
    """The donor's three flow extracts (total official, ODA, grants) at constant prices, stacked."""
    aid_type = C.trimmed("aid_type")
    constant = F.col("amount_type").contains(study.CONSTANT_PRICES) & (C.trimmed("amount_type") == study.CONSTANT_PRICES)
    return raw.where(constant & aid_type.isin(*study.US_FLOW_TYPES)).select(
        C.trimmed("recipient").alias("recipient"),
        C.trimmed("donor").alias("us_donor"),
        aid_type.alias("ustype"),
        F.col("time").alias("year"),
        C.nan_to_null("value").alias("usaid"),
    )


def clean_us_sectors(raw: DataFrame) -> DataFrame:
    """The donor's sector flows at constant prices, trade code 331 folded into 330, rows not combined."""
    constant = F.col("amount_type").contains(study.CONSTANT_PRICES) & (C.trimmed("amount_type") == study.CONSTANT_PRICES)
    return raw.where(constant).select(
        C.trimmed("recipient").alias("recipient"),
        F.col("time").alias("year"),
        C.fold_us_sector("sector").alias("ussccode"),
        C.trimmed("sector_name").alias("ussc"),
        C.nan_to_null("value").alias("usscaid"),
    )


def governance_long_of(raw: DataFrame) -> DataFrame:
    """Wide governance rows to one value per country, indicator and year; unreadable cells become null."""
    return unpivot_columns(
        raw,
        [
            C.trimmed("country_territory").alias("country_territory"),
            C.trimmed("code").alias("code"),
            C.lookup(C.trimmed("indicator"), study.GOVERNANCE_INDICATORS).alias("indicator"),
        ],
        year_columns(study.INDICATOR_YEARS),
        "year",
        "value",
        C.to_number,
    )


def development_long_of(raw: DataFrame) -> DataFrame:
    """Wide development indicator rows to one value per country, indicator and year."""
    return unpivot_columns(
        raw,
        [
            C.trimmed("country_name").alias("country_territory"),
            C.lookup(C.trimmed("indicator_code"), study.DEVELOPMENT_INDICATORS).alias("indicator"),
        ],
        year_columns(study.INDICATOR_YEARS),
        "year",
        "value",
        C.nan_to_null,
    )


def freedom_long_of(raw: DataFrame) -> DataFrame:
    """Freedom scores as country, year (the edition, read as a number) and total score."""
    return raw.select(
        C.trimmed("country_territory").alias("country_territory"),
        C.to_year("edition").alias("year"),
        C.nan_to_null("total").alias("freedom"),
    )


def control_panel_of(governance: DataFrame, development: DataFrame, freedom: DataFrame) -> DataFrame:
    """Eight controls per country-year, driven by the corruption rows; no match gives null, several repeat."""
    base = governance.where(F.col("indicator") == "corruption").select(
        F.col("country_territory").alias("recipient"), "code", "year", F.col("value").alias("corruption")
    )

    def governance_side(name: str) -> DataFrame:
        return governance.where(F.col("indicator") == name).select(
            F.col("country_territory").alias("recipient"), "code", "year", F.col("value").alias(name)
        )

    def development_side(name: str) -> DataFrame:
        return development.where(F.col("indicator") == name).select(
            F.col("country_territory").alias("recipient"), "year", F.col("value").alias(name)
        )

    panel = reduce(
        lambda acc, name: left_join(acc, governance_side(name), ["recipient", "year", "code"], null_safe=["code"]),
        ["effectiveness", "stability", "regulation"],
        base,
    )
    panel = reduce(lambda acc, name: left_join(acc, development_side(name), list(KEYS)),
                   ["gdppc", "infant", "population"], panel)
    freedom_side = freedom.select(F.col("country_territory").alias("recipient"), "year", "freedom")
    panel = left_join(panel, freedom_side, list(KEYS))
    return panel.select("recipient", "year", *study.CONTROLS)


def control_duplicates_of(controls: DataFrame) -> DataFrame:
    """Recipient-years with more than one control row, which would multiply merged rows."""
    return (
        controls.groupBy("recipient", "year")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


# ---------------------------------------------------------------------------------------------------------------
# Cleaned inputs of one data folder


@dataclass
class StudyInputs:
    """The cleaned inputs of the study, each a lazy DataFrame. ``raw`` gives a raw table by name; each is opened on first
    use, so a job needs only the tables that it computes with.

    The control panel, small (countries times years) and reused by every merge and collapse, is checkpointed to the
    shared folder on first use, which keeps its seven-join lineage out of the later plans. So are the per-key
    summaries below: each raw fact table is reduced to one row per recipient-year (and class) in a single pass with
    map-side partial aggregation, and every panel, cross-section and sector total is derived from those small tables.
    """

    raw: Callable[[str], DataFrame]

    @cached_property
    def china(self) -> DataFrame:
        return clean_china(self.raw("china_projects"))

    @cached_property
    def us_flows(self) -> DataFrame:
        return clean_us_flows(self.raw("oecd_flows"))

    @cached_property
    def us_sectors(self) -> DataFrame:
        return clean_us_sectors(self.raw("crs_sector_flows"))

    @cached_property
    def governance(self) -> DataFrame:
        return governance_long_of(self.raw("governance_wide"))

    @cached_property
    def development(self) -> DataFrame:
        return development_long_of(self.raw("wdi_wide"))

    @cached_property
    def freedom(self) -> DataFrame:
        return freedom_long_of(self.raw("freedom_scores"))

    @cached_property
    def controls(self) -> DataFrame:
        return cut_lineage(control_panel_of(self.governance, self.development, self.freedom))

    @cached_property
    def china_keys(self) -> DataFrame:
        """Per recipient-year, China class and type: project rows ``n_c`` and summed amount ``sum_c``."""
        return cut_lineage(
            self.china.groupBy(*KEYS, "chinaclass", "chinatype").agg(
                F.count(F.lit(1)).alias("n_c"), F.sum("chinaaid").alias("sum_c")
            )
        )

    @cached_property
    def flow_keys(self) -> DataFrame:
        """Per recipient-year and flow measure: flow rows ``n_u`` and summed amount ``sum_u``."""
        return cut_lineage(
            self.us_flows.groupBy(*KEYS, "ustype").agg(F.count(F.lit(1)).alias("n_u"), F.sum("usaid").alias("sum_u"))
        )

    @cached_property
    def sector_keys(self) -> DataFrame:
        """Per recipient-year: sector rows ``n_s``."""
        return cut_lineage(self.us_sectors.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_s")))

    @cached_property
    def control_keys(self) -> DataFrame:
        """Per recipient-year: control rows ``n_m`` and each control's sum and non-null count."""
        aggs = [F.count(F.lit(1)).alias("n_m")]
        for x in study.CONTROLS:
            aggs += [F.sum(x).alias(f"{x}__sum"), F.count(x).alias(f"{x}__n")]
        return cut_lineage(self.controls.groupBy(*KEYS).agg(*aggs))


def load_inputs(spark: SparkSession, data_dir: str) -> StudyInputs:
    """The cleaned raw tables of ``data_dir``."""
    return StudyInputs(lambda name: read_raw(spark, data_dir, name))


# ---------------------------------------------------------------------------------------------------------------
# The merge


def _merge_sides(inputs: StudyInputs) -> tuple[DataFrame, DataFrame, DataFrame]:
    base = inputs.china.drop("region")
    flows = inputs.us_flows.select("recipient", "year", "us_donor", "ustype", "usaid")
    sectors = inputs.us_sectors.select("recipient", "year", "usscaid", "ussccode", "ussc")
    return base, flows, sectors


def donor_merge_of(inputs: StudyInputs, rows_per_task: int = MERGE_ROWS_PER_TASK) -> DataFrame:
    """Each African project record paired with every flow row and every sector row of its recipient-year."""
    base, flows, sectors = _merge_sides(inputs)
    merged = salted_fanout_join(base, [flows, sectors], list(KEYS), null_safe=list(KEYS),
                                rows_per_task=rows_per_task)
    return merged.select(*MERGE_COLUMNS)


def analysis_table_of(inputs: StudyInputs, rows_per_task: int = MERGE_ROWS_PER_TASK,
                      change: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """The merged rows, each extended with its recipient-year's control row (null controls when none).

    ``change`` is applied to the project records and to the sector rows before the merge repeats them.
    """
    base, flows, sectors = _merge_sides(inputs)
    merged = salted_fanout_join(change(base), [flows, change(sectors), inputs.controls], list(KEYS), null_safe=list(KEYS),
                                rows_per_task=rows_per_task)
    return merged.select(*ANALYSIS_COLUMNS)


def analysis_table_path(spark: SparkSession) -> str:
    """The analysis table of the latest finished run."""
    return latest_finished(spark, shared_path(spark, "analysis_table", "*", "table"))


def write_analysis_table(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Run the whole preparation job on ``data_dir``: write the analysis table and the recipient-years with more than
    one control row beside it. Without ``path`` each run gets a new folder, so results of earlier runs stay readable and a
    stopped run is never taken for the table. A given path must not exist yet. Returns the table's path."""
    return write_analysis_table_of(load_inputs(spark, data_dir), path or new_run_path(spark, "analysis_table") + "/table")


def write_analysis_table_of(inputs: StudyInputs, target: str) -> str:
    """Write the analysis table of ``inputs`` to ``target``, which must not exist yet, and return that path."""
    control_duplicates_of(inputs.controls).write.parquet(target + "_control_duplicates")
    base, flows, sectors = _merge_sides(inputs)
    write_fanout_join(base, [flows, inputs.controls, sectors], list(KEYS), ANALYSIS_COLUMNS, target)
    return target


def read_analysis_table(spark: SparkSession, path: str | None = None) -> DataFrame:
    return spark.read.schema(ANALYSIS_SCHEMA).parquet(path or analysis_table_path(spark))


# ---------------------------------------------------------------------------------------------------------------
# Jobs over a data folder


def china_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project records to African recipients, nine cleaned columns, amounts in USD millions."""
    return clean_china(read_raw(spark, data_dir, "china_projects"))


def us_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The donor's ODA, grant and total official flow extracts at constant prices."""
    return clean_us_flows(read_raw(spark, data_dir, "oecd_flows"))


def us_sector_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The donor's sector flows at constant prices with trade code 331 folded into 330."""
    return clean_us_sectors(read_raw(spark, data_dir, "crs_sector_flows"))


def governance_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Governance indicators as one value per country, indicator and year."""
    return governance_long_of(read_raw(spark, data_dir, "governance_wide"))


def development_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development indicators as one value per country, indicator and year."""
    return development_long_of(read_raw(spark, data_dir, "wdi_wide"))


def freedom_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freedom scores as country, year and total."""
    return freedom_long_of(read_raw(spark, data_dir, "freedom_scores"))


def control_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight country controls per country-year of the corruption indicator."""
    return load_inputs(spark, data_dir).controls


def control_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipient-years with more than one control row."""
    return control_duplicates_of(load_inputs(spark, data_dir).controls)


def donor_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fanned-out merge of project records with donor flow and sector rows."""
    return donor_merge_of(load_inputs(spark, data_dir))


def analysis_table_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the preparation job on the thirteen published files in ``folder`` and return the analysis table as written.

    Each file is parsed once, into Parquet beside the table: the job reads its inputs several times, and workbooks and
    comma-separated files are slow to parse.
    """
    run = new_run_path(spark, "analysis_table")

    def parsed(name: str) -> DataFrame:
        rows, path = read_published(spark, folder, name), f"{run}/sources/{name}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return read_analysis_table(spark, write_analysis_table_of(StudyInputs(parsed), run + "/table"))


def prepare_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job and return the analysis table as written."""
    return read_analysis_table(spark, write_analysis_table(spark, data_dir))
