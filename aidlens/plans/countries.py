"""Countries by code: a crosswalk of the spellings in all tables, and what both donors gave per country.

Publishers spell country names differently, so names are matched through the codes that three of the tables carry. The
fact tables are reduced to a few sums per name before any join, so only small tables meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens import study
from aidlens.functions import columns as C
from aidlens.plans.prepare import StudyInputs, clean_us_flows, load_inputs
from aidlens.session import cut_lineage

NAME_COLUMNS = {
    "china_projects": "recipient",
    "oecd_flows": "recipient",
    "crs_sector_flows": "recipient",
    "governance_wide": "country_territory",
    "wdi_wide": "country_name",
    "freedom_scores": "country_territory",
}
CODE_COLUMNS = {"china_projects": "recipient_iso3", "governance_wide": "code", "wdi_wide": "country_code"}
PANEL_YEARS = (2013, 2021)
_MILLION = 1e6


def _key(name: str | Column) -> Column:
    """What equal names have in common: the text without outer white space, in lower case."""
    return F.lower(C.trimmed(name))


def codes_of(inputs: StudyInputs) -> DataFrame:
    """(key, country_code, n_codes) per known name; the code is null where the tables give the name several."""
    pairs = [inputs.raw(table).select(_key(NAME_COLUMNS[table]).alias("key"), C.trimmed(code).alias("code"))
             for table, code in CODE_COLUMNS.items()]
    known = reduce(DataFrame.unionByName, pairs).where(F.col("key").isNotNull() & (F.col("code") != "")).distinct()
    return known.groupBy("key").agg(
        F.when(F.count("*") == 1, F.min("code")).alias("country_code"), F.count("*").alias("n_codes"))


def recipient_crosswalk_of(inputs: StudyInputs) -> DataFrame:
    """Every spelling of each table with its country code, if the known pairs agree on one. Null names are left out."""
    names = reduce(DataFrame.unionByName, [
        inputs.raw(table).groupBy(C.trimmed(column).alias("name")).agg(F.count("*").alias("n_rows")).select(
            F.lit(table).alias("source_table"), "name", "n_rows")
        for table, column in NAME_COLUMNS.items()]).where(F.col("name").isNotNull())
    return names.withColumn("key", F.lower("name")).join(codes_of(inputs), "key", "left").select(
        "source_table", "name", "country_code", F.coalesce("n_codes", F.lit(0)).alias("n_codes"), "n_rows")


def _by_country(rows: DataFrame, name: str, codes: DataFrame) -> DataFrame:
    """``rows`` with a country code in place of the name; rows whose name has none are left out."""
    return rows.join(codes.where(F.col("country_code").isNotNull()).select("key", "country_code"), _key(name) == F.col("key")
                     ).drop("key", name)


def _in_years(year: str) -> Column:
    return F.col(year).between(*PANEL_YEARS)


def _china_records(inputs: StudyInputs) -> DataFrame:
    """One row per project record, however often it was delivered."""
    return inputs.raw("china_projects").select(
        "record_id", "recipient", F.col("commitment_year").alias("year"),
        (_key("recipient_region") == study.AFRICA.lower()).alias("african"),
        C.trimmed("flow_class").alias("flow_class"), C.trimmed("flow_type_simplified").alias("flow_type"), "sector_code",
        (C.nan_to_null("adjusted_amount_constant_usd_2021") / _MILLION).alias("amount"),
    ).dropDuplicates(["record_id"])


def african_countries(sums: DataFrame) -> DataFrame:
    """Codes of the countries that more than half of their project records place in Africa."""
    return sums.groupBy("country_code").agg(F.sum("n_african").alias("a"), F.sum("n").alias("n")).where("2 * a > n").select("country_code")


def _china_sums(inputs: StudyInputs, codes: DataFrame, group: Column, sums: dict[str, Column]) -> DataFrame:
    """Per country, year and ``grouped``: records, those placed in Africa, and ``sums`` of the records' amounts."""
    per_name = _china_records(inputs).groupBy("recipient", "year", group.alias("grouped")).agg(
        F.count("*").alias("n"), F.count_if("african").alias("n_african"), *[F.sum(c).alias(name) for name, c in sums.items()])
    return cut_lineage(_by_country(per_name, "recipient", codes))


def donor_panel_of(inputs: StudyInputs, codes: DataFrame) -> DataFrame:
    """A row for every African country and year of the study, with both donors' amounts in USD millions.

    Copies of a record or flow count once. Amounts are 0 where a donor gave nothing.
    """
    amount = F.col("amount")
    china_sums = {"china_total": amount, "china_oda": F.when(F.col("flow_class") == study.CHINA_ODA_CLASS, amount),
                  "china_grants": F.when(F.col("flow_type") == study.CHINA_GRANT_TYPE, amount)}
    china = _china_sums(inputs, codes, F.lit(0), china_sums)

    flows = inputs.raw("oecd_flows").dropDuplicates(["recipient_code", "aid_type_code", "amount_type", "time"])
    us_sums = {"us_total": study.US_TOTAL, "us_oda": study.US_ODA, "us_grants": study.US_GRANTS}
    us = clean_us_flows(flows).where(_in_years("year")).groupBy("recipient", "year").agg(
        *[F.sum(F.when(F.col("ustype") == kind, F.col("usaid"))).alias(name) for name, kind in us_sums.items()])

    def totals(rows: DataFrame, names: dict) -> DataFrame:
        return rows.groupBy("country_code", "year").agg(*[F.sum(name).alias(name) for name in names])

    panel = with_years(african_countries(china)).join(totals(china, china_sums), ["country_code", "year"], "left").join(
        totals(_by_country(us, "recipient", codes), us_sums), ["country_code", "year"], "left")
    return panel.select("country_code", "year", *[C.coalesce_zero(c).alias(c) for c in [*china_sums, *us_sums]])


def with_years(countries: DataFrame) -> DataFrame:
    """Each row once for every year of the panel."""
    return countries.withColumn("year", F.explode(F.sequence(*map(F.lit, PANEL_YEARS))))


def two_donor_panel_of(inputs: StudyInputs) -> DataFrame:
    """:func:`donor_panel_of` with the eight controls, which are null for years without a value."""
    codes = cut_lineage(codes_of(inputs))
    values = inputs.governance.select("country_territory", "year", "indicator", "value").unionByName(
        inputs.development.select("country_territory", "year", "indicator", "value")).unionByName(
        inputs.freedom.select("country_territory", "year", F.lit("freedom").alias("indicator"), F.col("freedom").alias("value")))
    controls = _by_country(values.where(_in_years("year") & F.col("value").isNotNull()), "country_territory", codes).groupBy(
        "country_code", "year").agg(*[F.avg(F.when(F.col("indicator") == c, F.col("value"))).alias(c) for c in study.CONTROLS])
    return donor_panel_of(inputs, codes).join(controls, ["country_code", "year"], "left")


def african_records(inputs: StudyInputs, codes: DataFrame) -> DataFrame:
    """The project records of all African countries with their country code and trimmed ``name``, each record once."""
    records = cut_lineage(_by_country(_china_records(inputs).withColumn("name", C.trimmed("recipient")), "recipient", codes))
    places = records.groupBy("country_code").agg(F.count("*").alias("n"), F.count_if("african").alias("n_african"))
    return records.join(african_countries(places), "country_code", "left_semi")


def sector_amounts_of(inputs: StudyInputs, codes: DataFrame, records: DataFrame) -> DataFrame:
    """Both donors' amounts for every country of ``records``, broad sector group and year of the panel, 0 where there are none."""
    keys = ["country_code", "sector_group", "year"]
    china = records.where(_in_years("year")).groupBy("country_code", C.sector_group("sector_code").alias("sector_group"), "year").agg(
        F.sum("amount").alias("china"))
    us = inputs.us_sectors.where(_in_years("year")).groupBy(
        "recipient", C.sector_group("ussccode").alias("sector_group"), "year").agg(F.sum("usscaid").alias("us"))
    us = _by_country(us, "recipient", codes).groupBy(*keys).agg(F.sum("us").alias("us"))
    groups = F.explode(F.array(*map(F.lit, sorted(study.SECTOR_GROUPS))))
    grid = with_years(records.select("country_code").distinct().withColumn("sector_group", groups))
    return grid.join(china, keys, "left").join(us, keys, "left").select(
        *keys, C.coalesce_zero("china").alias("china"), C.coalesce_zero("us").alias("us"))


def sector_overlap_of(inputs: StudyInputs) -> DataFrame:
    """Per African country that both donors fund, how far their splits over the five sector groups agree, in percent."""
    codes = cut_lineage(codes_of(inputs))
    china = _china_sums(inputs, codes, C.sector_group("sector_code"), {"chinaaid": F.col("amount")})
    us = inputs.us_sectors.where(_in_years("year")).groupBy("recipient", C.sector_group("ussccode").alias("grouped")).agg(
        F.sum("usscaid").alias("usaid"))
    none = F.lit(None).cast("double")
    both = china.where(_in_years("year")).select("country_code", "grouped", "chinaaid", none.alias("usaid")).unionByName(
        _by_country(us, "recipient", codes).select("country_code", "grouped", none.alias("chinaaid"), "usaid"))
    donors = ("chinaaid", "usaid")
    groups = both.where(F.col("grouped").isNotNull()).groupBy("country_code", "grouped").agg(
        *[F.greatest(C.coalesce_zero(F.sum(d)), F.lit(0.0)).alias(d) for d in donors])
    # Five groups a country at most.
    cells = groups.groupBy("country_code").agg(
        F.collect_list(F.struct("grouped", *donors)).alias("cells"), *[F.sum(d).alias(d) for d in donors],
        *[F.min(F.struct((-F.col(d)).alias("low"), "grouped"))["grouped"].alias(f"top_{d}") for d in donors])
    common = F.aggregate("cells", F.lit(0.0), lambda total, cell: total + F.least(
        cell["chinaaid"] / F.col("chinaaid"), cell["usaid"] / F.col("usaid")))
    return cells.where("chinaaid > 0 AND usaid > 0").join(african_countries(china), "country_code", "left_semi").select(
        "country_code", "chinaaid", "usaid", (common * 100).alias("overlap"), F.col("top_chinaaid").alias("china_top_group"),
        F.col("top_usaid").alias("us_top_group"))


def recipient_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a country in the six tables with its country code, to match names across publishers."""
    return recipient_crosswalk_of(load_inputs(spark, data_dir))


def two_donor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced country-year panel of both donors' ODA, grants and total aid, including years without aid."""
    return two_donor_panel_of(load_inputs(spark, data_dir))


def sector_overlap_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per African country, whether the donors compete in the same sectors or divide the work."""
    return sector_overlap_of(load_inputs(spark, data_dir))
