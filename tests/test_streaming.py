"""Release streams: resuming from a checkpoint counts each row once; the upsert keeps one row per record."""

from __future__ import annotations

import datetime as dt
import pathlib
import tempfile

import pytest

from pyspark.sql import functions as F

from aidlens.sources.raw import RAW_SCHEMAS
from aidlens.streaming.releases import (
    commitment_totals,
    merge_records,
    run_commitment_totals,
    run_record_upsert,
)

SCHEMA = RAW_SCHEMAS["china_projects"]


def _record(record_id, recipient, region, year, amount, recorded, flow="Grant"):
    # Made-up project records.
    return (record_id, "China (People's Republic of)", recipient, "AAAAAA", region, year, "Road", "Completion",
            flow, "ODA-like", 210, "Transport", amount, dt.datetime(*recorded))


RELEASE_A = [
    _record(1, " Tesoku ", "Africa", 2015, 2_000_000.0, (2016, 1, 1)),
    _record(2, "Tesoku", "Africa ", 2015, None, (2016, 1, 2)),
    _record(3, "Velmar Coast", "africa", 2016, 5_000_000.0, (2016, 1, 3)),
    _record(4, "Nambarúa", "Africa", None, 1_000_000.0, (2016, 1, 4)),
]
RELEASE_B = [
    _record(5, "Tesoku", "Africa", 2015, 3_000_000.0, (2020, 5, 1)),
    _record(1, " Tesoku ", "Africa", 2015, 2_000_000.0, (2016, 1, 1)),
    _record(6, "Nambarúa", "Africa", 2013, None, (2021, 5, 1)),
]


def _write(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_totals_resume_without_double_counting(spark):
    base = tempfile.mkdtemp(prefix="aidlens-stream-")
    _write(spark, RELEASE_A, f"{base}/releases/a")
    first = _rows(run_commitment_totals(spark, f"{base}/releases", f"{base}/work"))
    assert ("Tesoku", 2015, 2, 2.0) in first
    _write(spark, RELEASE_B, f"{base}/releases/b")
    second = run_commitment_totals(spark, f"{base}/releases", f"{base}/work")
    again = run_commitment_totals(spark, f"{base}/releases", f"{base}/work")
    batch = commitment_totals(spark.createDataFrame(RELEASE_A + RELEASE_B, SCHEMA)).select(
        "recipient", "year", F.col("n_records").cast("long"), F.coalesce("chinaaid", F.lit(0.0)).alias("chinaaid"))
    assert _rows(second) == _rows(batch) == _rows(again)
    assert ("Tesoku", 2015, 4, 7.0) in _rows(second)
    assert ("Nambarúa", 2013, 1, 0.0) in _rows(second)
    assert ("Nambarúa", None, 1, 1.0) in _rows(second)


def test_upsert_keeps_latest_delivery_once(spark):
    base = tempfile.mkdtemp(prefix="aidlens-upsert-")
    _write(spark, RELEASE_A, f"{base}/releases/a")
    run_record_upsert(spark, f"{base}/releases", f"{base}/work")
    updated = [_record(3, "Velmar Coast", "africa", 2016, 9_000_000.0, (2022, 1, 1))]
    _write(spark, RELEASE_B + updated, f"{base}/releases/b")
    table = run_record_upsert(spark, f"{base}/releases", f"{base}/work")
    rows = {r["record_id"]: r for r in table.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert table.count() == 6
    assert rows[3]["adjusted_amount_constant_usd_2021"] == 9_000_000.0
    rerun = run_record_upsert(spark, f"{base}/releases", f"{base}/work")
    assert _rows(rerun) == _rows(table)


def test_upsert_rewrites_only_touched_buckets(spark):
    base = tempfile.mkdtemp(prefix="aidlens-upsert-")
    first = [_record(i, "Tesoku", "Africa", 2015, float(i), (2016, 1, 1)) for i in range(1, 41)]
    _write(spark, first, f"{base}/releases/a")
    run_record_upsert(spark, f"{base}/releases", f"{base}/work", buckets=16)
    _write(spark, [_record(7, "Tesoku", "Africa", 2015, 70.0, (2020, 1, 1))], f"{base}/releases/b")
    table = run_record_upsert(spark, f"{base}/releases", f"{base}/work", buckets=16)
    rows = {r["record_id"]: r["adjusted_amount_constant_usd_2021"] for r in table.collect()}
    assert rows == {i: (70.0 if i == 7 else float(i)) for i in range(1, 41)}
    second = f"{base}/work/records/buckets=16/v=00000001"
    written = [p.name for p in pathlib.Path(second).iterdir() if p.name.startswith("bucket=")]
    assert len(written) == 1
    with pytest.raises(ValueError):
        merge_records(spark, spark.createDataFrame(first, SCHEMA), f"{base}/work/records", buckets=8)


def test_a_folder_without_releases_gives_no_rows(spark):
    base = pathlib.Path(tempfile.mkdtemp(prefix="aidlens-stream-"))
    (base / "releases").mkdir()
    totals = run_commitment_totals(spark, f"{base}/releases", f"{base}/totals")
    assert totals.count() == 0
    assert run_record_upsert(spark, f"{base}/releases", f"{base}/records").count() == 0
    _write(spark, RELEASE_A, f"{base}/releases/a")
    later = run_commitment_totals(spark, f"{base}/releases", f"{base}/totals")
    assert _rows(later) == [("Nambarúa", None, 1, 1.0), ("Tesoku", 2015, 2, 2.0)]
    assert later.schema.simpleString() == totals.schema.simpleString()
