"""Completeness of the records, country documents, peers, and the regressions over sectors and controls."""

from __future__ import annotations

from datetime import datetime
from itertools import combinations

import numpy as np
import pytest

from aidlens import study
from aidlens.operators.neighbours import nearest
from aidlens.operators.three_way import fit_balanced_three_way
from aidlens.plans import profiles, reporting
from aidlens.plans import reference_sql as R
from aidlens.sources.raw import RAW_SCHEMAS
from tests.compare import assert_matches_sql
from tests.test_countries import flow, inputs, record

JOBS = [(reporting.commitment_completeness, R.COMMITMENT_COMPLETENESS_SQL), (reporting.unreported_amounts, R.UNREPORTED_AMOUNTS_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_reporting_matches_reference_sql(spark, mid_dir, odd_dir, job, sql):
    for folder in (mid_dir, odd_dir):
        assert_matches_sql(job(spark, folder), folder, sql)


def test_late_records_raise_what_recent_years_are_expected_to_reach(spark):
    def late(i, year, seen, amount):
        return dict(record(i, "A", "AAA", year, amount), recorded_at=datetime(seen, 6, 1))

    rows = [late(1, 2018, 2018, 1e6), late(2, 2018, 2019, 1e6), late(2, 2018, 2020, 1e6), late(3, 2019, 2019, 2e6),
            late(4, 2019, 2020, 4e6), late(5, 2020, 2020, 5e6), late(6, None, 2020, 5e6), late(7, 2020, 2020, None)]
    schema = RAW_SCHEMAS["china_projects"]
    table = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
    found = {r.year: tuple(r)[1:] for r in reporting.commitment_completeness_of(table).collect()}
    # From the first to the second year sums grew from 1 + 2 to 2 + 6; after that nothing was added.
    assert found == {2018: (2, 2.0, 2.0, 100.0), 2019: (2, 6.0, 6.0, 100.0), 2020: (1, 5.0, pytest.approx(5 * 8 / 3), pytest.approx(37.5))}
    assert reporting.commitment_completeness_of(table.limit(0)).collect() == []


def test_profile_lists_the_largest_projects_and_keeps_countries_without_aid(spark):
    projects = [dict(record(i, "A" if i % 3 else " a", "AAA", 2015, i * 1e6), title=f"p{i}") for i in range(1, 13)]
    projects += [dict(record(20, "A", "AAA", 2012, 9e9), title="early"), dict(record(21, "B", "BBB", 2015, None), title="unknown")]
    tables = inputs(spark, china_projects=projects + projects[:3], oecd_flows=[flow(1, "A", 5.0), flow(2, "b", 7.0)],
                    crs_sector_flows=[dict(recipient="A", sector=210, value=3.0, time=2015, amount_type="Constant Prices")] * 2,
                    governance_wide=[], wdi_wide=[])
    a, b = sorted(profiles.country_profiles_of(tables).collect(), key=lambda r: r.country_code)
    assert (a.name, a.china_total, a.us_total, a.china_rank, a.us_rank) == ("A", 78.0, 5.0, 1, 2)
    assert [y.year for y in a.years] == list(range(2013, 2022)) and a.years[2][1:] == (78.0, 5.0)
    assert [p.title for p in a.projects] == [f"p{i}" for i in range(12, 2, -1)] and a.projects[0].amount == 12.0
    assert {s.sector_group: (s.china, s.us) for s in a.sectors} == {
        g: {"Social Services": (78.0, 0.0), "Infrastructure": (0.0, 6.0)}.get(g, (0.0, 0.0)) for g in study.SECTOR_GROUPS}
    assert (b.name, b.china_total, b.china_rank, b.us_rank, b.projects) == ("B", 0.0, 2, 1, [])


def test_profiles_are_written_as_one_document_per_country(spark, small_dir):
    found = profiles.country_profiles(spark, small_dir)
    written = spark.read.text(profiles.latest_profiles_path(spark))
    assert 0 < written.count() == found.select("country_code").distinct().count() == found.count()
    assert found.where("size(years) <> 9 OR size(sectors) <> 5 OR size(projects) > 10").count() == 0


@pytest.mark.parametrize("block_rows", [7, 1024])
def test_nearest_rows_equal_a_full_comparison(spark, block_rows):
    rng = np.random.default_rng(1)
    at = rng.integers(0, 4, size=(40, 3)).astype(float)  # many equal distances
    frame = spark.createDataFrame([(f"k{i:02}", *map(float, row)) for i, row in enumerate(at)], "code string, a double, b double, c double")
    found = {(r.code, r["rank"]): r.peer for r in nearest(frame, "code", ["a", "b", "c"], 5, block_rows).collect()}
    for i in range(40):
        order = sorted((j for j in range(40) if j != i), key=lambda j: (((at[i] - at[j]) ** 2).sum(), j))[:5]
        assert [found[f"k{i:02}", n] for n in range(1, 6)] == [f"k{j:02}" for j in order]
    assert nearest(frame.limit(1), "code", ["a"], 5).count() == nearest(frame.limit(0), "code", ["a"], 5).count() == 0


def test_peers_do_not_depend_on_the_unit_of_a_control(spark):
    rng = np.random.default_rng(2)
    fields = ["country_code", "china_total", "us_total", *study.CONTROLS]
    rows = [(f"c{i}", float(i), 1.0, *rng.normal(size=7).tolist(), 0.1) for i in range(9)]
    moved = [(*r[:3], r[3] * 1000 + 5, *r[4:]) for r in rows]
    plain, other = ({r.country_code: r for r in profiles.peer_benchmark_of(spark.createDataFrame(x + [("gone", 1.0, 1.0, None, *r8)], fields)).collect()}
                    for x, r8 in ((rows, [1.0] * 7), (moved, [1.0] * 7)))
    assert len(plain) == 9 and {c: r.peers for c, r in plain.items()} == {c: r.peers for c, r in other.items()}
    for r in plain.values():
        assert len(r.peers) == 5 and r.us_gap == 0 and r.china_gap == pytest.approx(r.china_total - np.mean([float(p[1:]) for p in r.peers]))
    (alone,) = profiles.peer_benchmark_of(spark.createDataFrame(rows[:1], fields)).collect()
    assert (alone.peers, alone.china_gap) == ([], None)


def test_three_way_model_equals_a_fit_with_indicator_variables(spark):
    rng = np.random.default_rng(5)
    cells = [(c, g, t) for c in range(5) for g in range(3) for t in range(4)]
    x, y = rng.normal(size=(2, len(cells)))
    pairs = [[cell[i] * 10 + cell[j] for cell in cells] for i, j in ((0, 1), (0, 2), (1, 2))]
    dummies = np.hstack([np.equal.outer(p, sorted(set(p))).astype(float) for p in pairs])
    net_x, net_y = (v - dummies @ np.linalg.lstsq(dummies, v, rcond=None)[0] for v in (x, y))
    slope = net_x @ net_y / (net_x @ net_x)
    e, owner = net_y - slope * net_x, np.array([c for c, *_ in cells])
    error = np.sqrt(sum((net_x[owner == c] @ e[owner == c]) ** 2 for c in range(5)) * 5 / 4) / (net_x @ net_x)

    def rows(m, xs, kept=5):
        return [(m, *cell, float(a), float(b)) for cell, a, b in zip(cells, xs, y) if cell[0] < kept]

    lifted = x + np.array([1e4 * (c == 1 and t == 2) for c, _, t in cells])
    determined = np.array([float(c * t + g) for c, g, t in cells])
    frame = spark.createDataFrame(rows(0, x) + rows(1, lifted) + rows(2, determined) + rows(3, x, 2), "m int, c int, g int, t int, x double, y double")
    found = {r.m: tuple(r)[1:] for r in fit_balanced_three_way(frame, "m", range(5), ["c", "g", "t"], "x", "y").collect()}
    for m in (0, 1):
        assert found[m][:3] == pytest.approx((slope, error, slope / error), rel=1e-6) and found[m][4:] == (60, 5)
    assert found[2] == (None, None, None, None, 60, 5) and found[4] == (None, None, None, None, 0, 0)
    assert found[3][0] is not None and found[3][1:] == (None, None, None, 24, 2)
