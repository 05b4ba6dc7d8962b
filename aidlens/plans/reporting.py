"""How complete the project records are: amounts not yet reported, and amounts never reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens import study
from aidlens.functions import columns as C
from aidlens.operators.quantiles import exact_quantiles
from aidlens.plans.countries import african_records, codes_of
from aidlens.plans.prepare import StudyInputs, load_inputs
from aidlens.session import cut_lineage

LEAST_AMOUNTS = 10

# What the records of a set have in common, from the closest set to the widest.
COMPARABLE = (("country_code", "sector_group", "flow_type"), ("sector_group", "flow_type"), ("flow_type",), ())


def commitment_completeness_of(china_projects: DataFrame) -> DataFrame:
    """One row per commitment year: its records, their sum, and the sum to expect once all late records have arrived.

    ``growth`` of a delay is how much the years seen so far grew between that delay and the next one. A year's expected sum
    is its reported sum, times the growth of every delay it has yet to go through. A record delivered again counts from its
    first delivery. The records are reduced to sums per commitment and recording year, so the rest works on few rows.
    """
    utc_day = F.floor(F.unix_seconds("recorded_at") / 86400).cast("int")
    records = china_projects.where(
        F.col("recipient_region").contains(study.AFRICA) & (C.trimmed("recipient_region") == study.AFRICA)).select(
        "record_id", F.col("commitment_year").alias("year"), F.year(F.date_from_unix_date(utc_day)).alias("recorded"),
        C.scale_units(C.nan_to_null("adjusted_amount_constant_usd_2021")).alias("amount")).dropna(subset=["year", "amount"])
    once = records.groupBy("record_id").agg(F.min("recorded").alias("recorded"), F.first("year").alias("year"),
                                            F.first("amount").alias("amount"))
    cells = cut_lineage(once.groupBy("year", "recorded").agg(F.count("*").alias("n"), F.sum("amount").alias("amount")))
    first, last, start = cells.agg(F.min("recorded"), F.max("recorded"), F.min("year")).first()
    delays = range(0 if first is None else max(0, last - start))
    delay = F.explode(F.array(*map(F.lit, delays)).cast("array<int>")).alias("delay")

    at = F.col("year") + F.col("delay")
    growth = cells.select("*", delay).where((at >= F.lit(first)) & (at < F.lit(last))).groupBy("delay").agg(F.sum(F.when(F.col("recorded") <= at, F.col("amount"))).alias("known"),
                                       F.sum(F.when(F.col("recorded") <= at + 1, F.col("amount"))).alias("later")
                                       ).select("delay", F.when(F.col("known") != 0, F.col("later") / F.col("known")).alias("growth"))
    years = cells.groupBy("year").agg(F.sum("n").alias("n_records"), F.sum("amount").alias("reported"))
    to_come = years.select("year", delay).where(at >= F.lit(last)).join(growth, "delay", "left").groupBy("year").agg(
        F.product(F.coalesce("growth", F.lit(1.0))).alias("factor"))
    expected = F.col("reported") * F.coalesce("factor", F.lit(1.0))
    return years.join(to_come, "year", "left").select(
        "year", "n_records", "reported", expected.alias("expected"),
        F.when(expected != 0, 100 * F.col("reported") / expected).alias("completeness"))


def unreported_amounts_of(inputs: StudyInputs) -> DataFrame:
    """Per African country and commitment year: records, those without an amount, the reported sum and an estimate of the rest.

    A record without an amount is taken to be worth the median of the closest set of records that holds ten amounts: same
    country, sector group and flow type; then without the country; then without the sector group; else all records.
    """
    records = african_records(inputs, cut_lineage(codes_of(inputs))).withColumn("sector_group", C.sector_group("sector_code"))

    def label(i: int):
        return F.concat_ws("\0", F.lit(str(i)), *[F.coalesce(c, F.lit("")) for c in COMPARABLE[i]])

    labels = [label(i) for i in range(len(COMPARABLE))]
    amounts = records.where("amount IS NOT NULL").select(F.explode(F.array(*labels)).alias("comparable"), "amount")
    sizes = amounts.groupBy("comparable").count()
    medians = exact_quantiles(amounts, "comparable", "amount", {"median": 0.5}).join(sizes, "comparable").where(
        (F.col("count") >= LEAST_AMOUNTS) | (F.col("comparable") == str(len(COMPARABLE) - 1))).select("comparable", "median")

    # Records are counted per distinct combination before they meet the medians.
    keys = ["country_code", "year", "sector_group", "flow_type"]
    counted = records.groupBy(*keys).agg(F.count("*").alias("n_records"), F.count_if(F.col("amount").isNull()).alias("n_missing"),
                                         F.sum("amount").alias("reported"))
    closest = F.min_by("median", F.when(F.col("median").isNotNull(), F.col("distance")))
    sums = ["n_records", "n_missing", "reported"]
    valued = counted.select("*", F.posexplode(F.array(*labels)).alias("distance", "comparable")).join(
        medians, "comparable", "left").groupBy(*keys, *sums).agg((F.col("n_missing") * closest).alias("estimated"))
    estimated = F.sum(F.when(F.col("n_missing") > 0, F.col("estimated")))
    return valued.groupBy("country_code", "year").agg(
        F.sum("n_records").alias("n_records"), F.sum("n_missing").alias("n_missing"), C.coalesce_zero(F.sum("reported")).alias("reported"),
        F.when(F.sum("n_missing") == 0, 0.0).otherwise(estimated).alias("estimated"))


def commitment_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a recent fall in Chinese aid is real or not yet reported, from how late earlier years' records arrived."""
    return commitment_completeness_of(load_inputs(spark, data_dir).raw("china_projects"))


def unreported_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much Chinese aid may hide in projects published without an amount."""
    return unreported_amounts_of(load_inputs(spark, data_dir))
