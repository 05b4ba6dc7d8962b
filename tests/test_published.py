"""Published source files: headers in any order, several files, missing and awkward values. All rows are made up."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import types as T

from aidlens.plans import prepare

HEADER = "Recipient,Donor,Aid type,TIME,Value,Amount type"


def folder_of(**files: str) -> str:
    folder = tempfile.mkdtemp(prefix="aidlens-published-")
    for name, text in files.items():
        source = os.path.join(folder, name.rsplit("_", 1)[0])
        os.makedirs(source, exist_ok=True)
        with open(f"{source}/{name}.csv", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder


@pytest.mark.parametrize("job, tables", [
    (prepare.control_panel, ("governance_wide", "wdi_wide", "freedom_scores")),
    (prepare.donor_merge, ("china_projects", "oecd_flows", "crs_sector_flows")),
])
def test_jobs_need_only_their_own_tables(spark, small_dir, job, tables):
    folder = tempfile.mkdtemp(prefix="aidlens-part-")
    for name in tables:
        shutil.copy(f"{small_dir}/{name}.parquet", folder)
    assert job(spark, folder).count() == job(spark, small_dir).count() > 0
