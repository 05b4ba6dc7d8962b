"""The six raw tables of the preparation job, read with declared schemas.

Each table is read with its declared column types so that a changed file cannot silently change types. A required
column that the file lacks is an error rather than a column of nulls. Reading only the file footers for that check
is cheap; the data itself is scanned lazily, so Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aidlens import study

_YEARS = [f"y{year}" for year in study.INDICATOR_YEARS]

RAW_SCHEMAS: dict[str, T.StructType] = {
    "china_projects": T.StructType(
        [
            T.StructField("record_id", T.LongType()),
            T.StructField("financier_country", T.StringType()),
            T.StructField("recipient", T.StringType()),
            T.StructField("recipient_iso3", T.StringType()),
            T.StructField("recipient_region", T.StringType()),
            T.StructField("commitment_year", T.IntegerType()),
            T.StructField("title", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("flow_type_simplified", T.StringType()),
            T.StructField("flow_class", T.StringType()),
            T.StructField("sector_code", T.IntegerType()),
            T.StructField("sector_name", T.StringType()),
            T.StructField("adjusted_amount_constant_usd_2021", T.DoubleType()),
            T.StructField("recorded_at", T.TimestampType()),
        ]
    ),
    "oecd_flows": T.StructType(
        [
            T.StructField("recipient_code", T.LongType()),
            T.StructField("recipient", T.StringType()),
            T.StructField("donor_code", T.LongType()),
            T.StructField("donor", T.StringType()),
            T.StructField("aid_type_code", T.IntegerType()),
            T.StructField("aid_type", T.StringType()),
            T.StructField("amount_type", T.StringType()),
            T.StructField("time", T.IntegerType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("flag_codes", T.StringType()),
        ]
    ),
    "crs_sector_flows": T.StructType(
        [
            T.StructField("recipient_code", T.LongType()),
            T.StructField("recipient", T.StringType()),
            T.StructField("donor_code", T.LongType()),
            T.StructField("donor", T.StringType()),
            T.StructField("sector", T.IntegerType()),
            T.StructField("sector_name", T.StringType()),
            T.StructField("flow", T.StringType()),
            T.StructField("channel_code", T.IntegerType()),
            T.StructField("amount_type", T.StringType()),
            T.StructField("time", T.IntegerType()),
            T.StructField("value", T.DoubleType()),
        ]
    ),
    "governance_wide": T.StructType(
        [
            T.StructField("country_territory", T.StringType()),
            T.StructField("code", T.StringType()),
            T.StructField("indicator", T.StringType()),
            *[T.StructField(y, T.StringType()) for y in _YEARS],
        ]
    ),
    "wdi_wide": T.StructType(
        [
            T.StructField("country_name", T.StringType()),
            T.StructField("country_code", T.StringType()),
            T.StructField("indicator_name", T.StringType()),
            T.StructField("indicator_code", T.StringType()),
            *[T.StructField(y, T.DoubleType()) for y in _YEARS],
        ]
    ),
    "freedom_scores": T.StructType(
        [
            T.StructField("country_territory", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("c_t", T.StringType()),
            T.StructField("edition", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("total", T.DoubleType()),
        ]
    ),
}

# Columns each job needs; the others may be absent without harm.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "china_projects": (
        "financier_country",
        "recipient",
        "recipient_region",
        "commitment_year",
        "flow_type_simplified",
        "flow_class",
        "sector_code",
        "sector_name",
        "adjusted_amount_constant_usd_2021",
    ),
    "oecd_flows": ("recipient", "donor", "aid_type", "amount_type", "time", "value"),
    "crs_sector_flows": ("recipient", "sector", "sector_name", "amount_type", "time", "value"),
    "governance_wide": ("country_territory", "code", "indicator", *_YEARS),
    "wdi_wide": ("country_name", "indicator_code", *_YEARS),
    "freedom_scores": ("country_territory", "edition", "total"),
}


class MissingColumnsError(ValueError):
    """A raw table lacks columns that the job needs."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_columns(present: set[str], name: str, required: tuple[str, ...] | None = None) -> None:
    needed = REQUIRED_COLUMNS[name] if required is None else required
    missing = [c for c in needed if c not in present]
    if missing:
        raise MissingColumnsError(f"{name} lacks required columns: {', '.join(missing)}")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema, failing on missing required columns."""
    path = table_path(data_dir, name)
    present = set(spark.read.parquet(path).schema.fieldNames())
    check_columns(present, name)
    schema = T.StructType([f for f in RAW_SCHEMAS[name].fields if f.name in present])
    return spark.read.schema(schema).parquet(path)


def read_raw_frame(df: DataFrame, name: str) -> DataFrame:
    """Validate an already loaded raw table (for example a streamed release) and cast it to the declared types."""
    check_columns(set(df.columns), name)
    fields = [f for f in RAW_SCHEMAS[name].fields if f.name in df.columns]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in fields])
