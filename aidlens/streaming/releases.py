"""Project records arriving as releases: running commitment totals and a curated one-row-per-record table.

Both jobs read a folder of release files (Parquet, the raw project-record schema) with Structured Streaming, so a
new release is processed once and a stopped job resumes from its checkpoint.

``run_commitment_totals`` keeps per recipient-year totals in the streaming state store. It has no watermark on
purpose: a record may arrive years after its commitment year and must still update that year, and the state is one
row per recipient-year, which stays small. Each micro-batch emits the keys it changed; the sink writes them to a
folder named by the batch id, replacing that folder if the batch is replayed after a failure, so the log never holds
a batch twice. The current totals are, per key, the row of the latest batch.

``run_record_upsert`` merges each micro-batch into a curated table keyed by ``record_id``, keeping the latest
delivery of each record. The table is split into a fixed number of buckets by a hash of ``record_id``. A merge reads
only the buckets its batch touches, merges them with the batch and writes them as a new version folder holding just
those buckets; the current table is, per bucket, the latest committed version that holds it. A small release
therefore rewrites a few buckets, not the table. A version counts only once its write has committed, so a stop
mid-write leaves the previous versions in place and a rerun repeats the (idempotent) merge.

Layout: ``<table>/buckets=<count>/v=<version>/bucket=<k>/part-*.parquet``. The bucket count is fixed when the table is
created; merging with another count is refused rather than splitting records over two layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidlens.functions.columns import coalesce_zero
from aidlens.plans.prepare import clean_china
from aidlens.sources.raw import RAW_SCHEMAS, read_raw_frame

RECORD_COLUMNS = tuple(f.name for f in RAW_SCHEMAS["china_projects"].fields)
_BATCH = "batch_id"
_VERSION_PREFIX = "v="
_BUCKETS_PREFIX = "buckets="
_BUCKET = "bucket"
_BUCKET_PREFIX = _BUCKET + "="
DEFAULT_BUCKETS = 64


def read_releases(spark: SparkSession, releases_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The release folder as a stream with the declared project-record schema (subfolders are read too)."""
    return (
        spark.readStream.schema(RAW_SCHEMAS["china_projects"])
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(releases_dir)
    )


def commitment_totals(records: DataFrame) -> DataFrame:
    """Per recipient-year of the African commitments: rows and summed amount in USD millions (a null year is its
    own group; repeated deliveries count like in the batch job)."""
    china = clean_china(read_raw_frame(records, "china_projects"))
    return china.groupBy("recipient", "year").agg(
        F.count(F.lit(1)).alias("n_records"), F.sum("chinaaid").alias("chinaaid")
    )


def _write_batch(output_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir}/{_BATCH}={batch_id}")

    return write


def run_commitment_totals(spark: SparkSession, releases_dir: str, work_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Process every release not yet seen (resuming from ``work_dir``'s checkpoint) and return current totals."""
    query = (
        commitment_totals(read_releases(spark, releases_dir, files_per_batch))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(_write_batch(f"{work_dir}/totals"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_totals(spark, f"{work_dir}/totals")


def current_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """Per recipient-year, the totals of the latest batch that changed it; no rows before the first release."""
    if not _child_dirs(spark, totals_dir, _BATCH + "="):
        return spark.createDataFrame([], "recipient string, year int, n_records long, chinaaid double")
    log = spark.read.parquet(totals_dir)
    latest = log.groupBy("recipient", "year").agg(
        F.max_by(F.struct("n_records", "chinaaid"), F.col(_BATCH)).alias("_r")
    )
    return latest.select(
        "recipient", "year", F.col("_r.n_records").cast("long").alias("n_records"),
        coalesce_zero("_r.chinaaid").alias("chinaaid"),
    )


# ---------------------------------------------------------------------------------------------------------------
# Curated table of records


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _child_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(root)
        if status.isDirectory() and status.getPath().getName().startswith(prefix)
    )


def _layout_dir(spark: SparkSession, table_dir: str, buckets: int | None) -> str | None:
    """The table's bucketed folder; with ``buckets`` given, an existing table must have that count."""
    existing = _child_dirs(spark, table_dir, _BUCKETS_PREFIX)
    if len(existing) > 1:
        raise ValueError(f"{table_dir} holds several bucket layouts: {existing}")
    if existing:
        count = int(existing[0][len(_BUCKETS_PREFIX):])
        if buckets is not None and count != buckets:
            raise ValueError(f"{table_dir} has {count} buckets, not {buckets}")
        return f"{table_dir}/{existing[0]}"
    return None if buckets is None else f"{table_dir}/{_BUCKETS_PREFIX}{buckets}"


def committed_versions(spark: SparkSession, layout_dir: str) -> list[int]:
    """Versions under ``layout_dir`` whose write committed, ascending."""
    fs, _ = _fs(spark, layout_dir)
    out = []
    for name in _child_dirs(spark, layout_dir, _VERSION_PREFIX):
        if fs.exists(_fs(spark, f"{layout_dir}/{name}/_SUCCESS")[1]):
            out.append(int(name[len(_VERSION_PREFIX):]))
    return sorted(out)


def current_buckets(spark: SparkSession, layout_dir: str) -> dict[int, str]:
    """Per bucket, the folder of the latest committed version that wrote it."""
    out = {}
    for version in committed_versions(spark, layout_dir):
        version_dir = f"{layout_dir}/{_VERSION_PREFIX}{version:08d}"
        for name in _child_dirs(spark, version_dir, _BUCKET_PREFIX):
            out[int(name[len(_BUCKET_PREFIX):])] = f"{version_dir}/{name}"
    return out


def _read_buckets(spark: SparkSession, folders: list[str]) -> DataFrame:
    # Bucket folders are read as plain file sets; the bucket number lives in the path only.
    return spark.read.schema(RAW_SCHEMAS["china_projects"]).option("recursiveFileLookup", "true").parquet(*folders)


def read_curated(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current curated table, or None before the first merge."""
    layout = _layout_dir(spark, table_dir, None)
    folders = current_buckets(spark, layout) if layout else {}
    if not folders:
        return None
    return _read_buckets(spark, [folders[k] for k in sorted(folders)])


def record_bucket(buckets: int):
    """The bucket of a record: a hash of ``record_id`` modulo the bucket count."""
    return F.pmod(F.xxhash64("record_id"), F.lit(buckets)).cast("int")


def latest_per_record(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per record_id: its latest delivery by recorded_at (ties broken on the full row, so the result does
    not depend on arrival order). ``carry`` names columns that are functions of record_id (such as its bucket) to
    keep; grouping on them too lets input partitioned by them skip another shuffle."""
    others = [c for c in RECORD_COLUMNS if c not in ("record_id", "recorded_at")]
    best = F.max(F.struct("recorded_at", *others)).alias("_r")
    return records.groupBy(*carry, "record_id").agg(best).select(
        "record_id", *[F.col(f"_r.{c}").alias(c) for c in RECORD_COLUMNS if c != "record_id"], *carry
    ).select(*RECORD_COLUMNS, *carry)


def merge_records(spark: SparkSession, batch: DataFrame, table_dir: str,
                  buckets: int = DEFAULT_BUCKETS) -> int | None:
    """Upsert ``batch`` into the curated table, rewriting only the buckets it touches, as a new version; returns
    that version (None for an empty batch)."""
    layout = _layout_dir(spark, table_dir, buckets)
    incoming = read_raw_frame(batch, "china_projects").select(*RECORD_COLUMNS).withColumn(
        _BUCKET, record_bucket(buckets)
    )
    # At most ``buckets`` small integers reach the driver.
    touched = sorted(r[0] for r in incoming.select(_BUCKET).distinct().collect())
    if not touched:
        return None
    current = current_buckets(spark, layout)
    combined = incoming
    previous = [current[k] for k in touched if k in current]
    if previous:
        old = _read_buckets(spark, previous).select(*RECORD_COLUMNS).withColumn(_BUCKET, record_bucket(buckets))
        combined = old.unionByName(incoming)
    versions = committed_versions(spark, layout)
    version = (versions[-1] + 1) if versions else 0
    # One shuffle by bucket: the dedupe runs within it and each bucket is written by one task.
    merged = latest_per_record(combined.repartition(_BUCKET), carry=(_BUCKET,))
    merged.write.mode("overwrite").partitionBy(_BUCKET).parquet(
        f"{layout}/{_VERSION_PREFIX}{version:08d}"
    )
    return version


def run_record_upsert(spark: SparkSession, releases_dir: str, work_dir: str, files_per_batch: int = 1,
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge every release not yet seen into the curated table under ``work_dir`` and return the table. Choose
    ``buckets`` so that one bucket of the grown table is a comfortable task (a few hundred MB)."""
    table_dir = f"{work_dir}/records"
    query = (
        read_releases(spark, releases_dir, files_per_batch)
        .writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(lambda batch, _batch_id: merge_records(spark, batch, table_dir, buckets))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    curated = read_curated(spark, table_dir)
    if curated is None:
        return spark.createDataFrame([], RAW_SCHEMAS["china_projects"])
    return curated
