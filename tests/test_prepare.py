"""Cleaning, control panel, merge and factorised aggregates against the reference SQL."""

from __future__ import annotations

import pytest

from aidlens.plans import aggregates, prepare
from aidlens.plans import reference_sql as R
from aidlens.sources.raw import RAW_SCHEMAS
from tests.compare import assert_matches_sql

CASES = [
    (prepare.china_commitments, R.CHINA_COMMITMENTS_SQL),
    (prepare.us_flows, R.US_FLOWS_SQL),
    (prepare.us_sector_flows, R.US_SECTOR_FLOWS_SQL),
    (prepare.governance_long, R.GOVERNANCE_LONG_SQL),
    (prepare.development_long, R.DEVELOPMENT_LONG_SQL),
    (prepare.freedom_long, R.FREEDOM_LONG_SQL),
    (prepare.control_panel, R.CONTROL_PANEL_SQL),
    (prepare.control_row_check, R.CONTROL_ROW_CHECK_SQL),
    (prepare.donor_merge, R.DONOR_MERGE_SQL),
    (aggregates.recipient_totals, R.RECIPIENT_TOTALS_SQL),
    (aggregates.recipient_totals_early, R.RECIPIENT_TOTALS_EARLY_SQL),
    (aggregates.recipient_totals_once, R.RECIPIENT_TOTALS_ONCE_SQL),
    (aggregates.oda_panel, R.ODA_PANEL_SQL),
    (aggregates.grant_panel, R.GRANT_PANEL_SQL),
    (aggregates.total_flow_panel, R.TOTAL_FLOW_PANEL_SQL),
    (aggregates.oda_by_year, R.ODA_BY_YEAR_SQL),
    (aggregates.oda_by_year_long, R.ODA_BY_YEAR_LONG_SQL),
    (aggregates.merge_fanout_profile, R.MERGE_FANOUT_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_an_earlier_result_survives_the_next_run(spark, small_dir):
    first = prepare.prepare_analysis_table(spark, small_dir)
    second = prepare.prepare_analysis_table(spark, small_dir)
    assert first.count() == second.count() > 0
    assert prepare.analysis_table_path(spark).rsplit("/", 2)[1] in second.inputFiles()[0]


def test_source_files_are_parsed_once(spark, small_dir, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    def read(spark, folder, name):
        def parse(batches):
            for batch in batches:
                parsed.add(batch.num_rows)
                yield batch

        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        return rows.mapInArrow(parse, rows.schema)

    monkeypatch.setattr(prepare, "read_published", read)
    found = prepare.analysis_table_from_files(spark, small_dir).count()
    assert found == prepare.prepare_analysis_table(spark, small_dir).count()
    assert parsed.value == sum(spark.read.parquet(f"{small_dir}/{name}.parquet").count() for name in RAW_SCHEMAS)
