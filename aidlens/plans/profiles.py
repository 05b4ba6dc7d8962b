"""Countries one by one: a document for each country's page, and each country beside those most like it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aidlens import study
from aidlens.functions import columns as C
from aidlens.operators.neighbours import nearest
from aidlens.plans.countries import PANEL_YEARS, african_records, codes_of, donor_panel_of, sector_amounts_of, two_donor_panel_of
from aidlens.plans.prepare import StudyInputs, load_inputs
from aidlens.session import cut_lineage, latest_finished, new_run_path, shared_path

LARGEST_PROJECTS = 10
PEERS = 5
_SAME = 1e-12  # relative difference that rounding can leave between averages of equal values


def country_profiles_of(inputs: StudyInputs) -> DataFrame:
    """One row per African country: name, both donors' totals, ranks and yearly amounts, sector split, largest projects."""
    codes = cut_lineage(codes_of(inputs))
    records = african_records(inputs, codes)

    spelling = Window.partitionBy("country_code").orderBy(F.desc("count"), "name")
    names = records.groupBy("country_code", "name").count().withColumn("place", F.row_number().over(spelling)).where(
        "place = 1").select("country_code", "name")

    years = donor_panel_of(inputs, codes).groupBy("country_code").agg(
        F.sum("china_total").alias("china_total"), F.sum("us_total").alias("us_total"),
        F.array_sort(F.collect_list(F.struct("year", F.col("china_total").alias("china"), F.col("us_total").alias("us")))).alias("years"))
    # One row per country from here on, so a rank over all of them is small work.
    ranked = years.select("*", *[F.rank().over(Window.orderBy(F.desc(f"{donor}_total"))).cast("long").alias(f"{donor}_rank")
                                 for donor in ("china", "us")])

    sectors = sector_amounts_of(inputs, codes, records).groupBy("country_code", "sector_group").agg(
        F.sum("china").alias("china"), F.sum("us").alias("us")).groupBy("country_code").agg(
        F.array_sort(F.collect_list(F.struct("sector_group", "china", "us"))).alias("sectors"))

    # Titles can be long: they are looked up for the chosen records only.
    by_amount = Window.partitionBy("country_code").orderBy(F.desc("amount"), "record_id")
    largest = cut_lineage(records.where(F.col("year").between(*PANEL_YEARS) & F.col("amount").isNotNull()).select(
        "country_code", "record_id", "year", "amount", F.row_number().over(by_amount).alias("place")).where(
        F.col("place") <= LARGEST_PROJECTS))
    titles = inputs.raw("china_projects").select("record_id", "title").join(largest.select("record_id"), "record_id", "left_semi")
    projects = largest.join(titles.dropDuplicates(["record_id"]), "record_id").groupBy("country_code").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("place", "record_id", "title", "year", "amount"))),
        lambda p: F.struct(*[p[c].alias(c) for c in ("record_id", "title", "year", "amount")])).alias("projects"))

    out = ranked.join(names, "country_code").join(sectors, "country_code").join(projects, "country_code", "left")
    return out.select("country_code", "name", "china_total", "us_total", "china_rank", "us_rank", "years", "sectors",
                      F.coalesce("projects", F.array().cast(projects.schema["projects"].dataType)).alias("projects"))


def latest_profiles_path(spark: SparkSession) -> str:
    """The documents of the latest finished run, which replace all earlier ones."""
    return latest_finished(spark, shared_path(spark, "country_profiles", "*"))


def peer_benchmark_of(panel: DataFrame) -> DataFrame:
    """Per country, both donors' totals beside the mean of the countries most like it by the eight controls.

    ``panel`` has a row per country and year. Countries without any value for some control are left out, also as peers.
    """
    countries = cut_lineage(panel.groupBy("country_code").agg(
        F.sum("china_total").alias("china_total"), F.sum("us_total").alias("us_total"),
        *[F.avg(c).alias(c) for c in study.CONTROLS]).dropna(subset=list(study.CONTROLS)))
    spread = countries.agg(*[f(c).alias(f"{c}_{name}") for c in study.CONTROLS for name, f in (
        ("mean", F.avg), ("std", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()

    def scaled(c: str):
        mean, std, low, high = (spread[f"{c}_{name}"] for name in ("mean", "std", "low", "high"))
        if low is None or high - low <= _SAME * max(abs(low), abs(high)):
            return F.lit(0.0).alias(c)
        return ((F.col(c) - mean) / std).alias(c)

    peers = nearest(countries.select("country_code", *map(scaled, study.CONTROLS)), "country_code", study.CONTROLS, PEERS)
    amounts = countries.select(F.col("country_code").alias("peer"), F.col("china_total").alias("china"), F.col("us_total").alias("us"))
    means = peers.join(amounts, "peer").groupBy("country_code").agg(
        F.array_sort(F.collect_list(F.struct("rank", "peer")))["peer"].alias("peers"), F.avg("china").alias("china"), F.avg("us").alias("us"))
    return countries.join(means, "country_code", "left").select(
        "country_code", "china_total", "us_total", F.coalesce("peers", F.array().cast("array<string>")).alias("peers"),
        (F.col("china_total") - F.col("china")).alias("china_gap"), (F.col("us_total") - F.col("us")).alias("us_gap"))


def country_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON document per African country, ready for a country page, and return the documents as written."""
    profiles, path = country_profiles_of(load_inputs(spark, data_dir)), new_run_path(spark, "country_profiles")
    profiles.write.option("ignoreNullFields", False).json(path)
    return spark.read.schema(profiles.schema).json(path)


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which African countries get more or less from each donor than the countries most like them in need and governance."""
    return peer_benchmark_of(two_donor_panel_of(load_inputs(spark, data_dir)))
