"""The country crosswalk, the two-donor panel and the sector overlap on hand-made rows."""

from __future__ import annotations

import pytest

from aidlens.plans import countries
from aidlens.plans.prepare import StudyInputs
from aidlens.sources.raw import RAW_SCHEMAS


def inputs(spark, **tables) -> StudyInputs:
    """Raw tables from dictionaries that name only the columns of interest; any other table is an error."""

    def raw(name):
        schema = RAW_SCHEMAS[name]
        return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in tables[name]], schema)

    return StudyInputs(raw)


def record(i, recipient, code, year=2015, amount=1e6, region="Africa", sector=110, kind="Loan", group="ODA-like"):
    return dict(record_id=i, recipient=recipient, recipient_iso3=code, commitment_year=year, recipient_region=region,
                adjusted_amount_constant_usd_2021=amount, sector_code=sector, flow_type_simplified=kind, flow_class=group)


def flow(code, recipient, value, kind="Total Official, Gross", year=2015):
    return dict(recipient_code=code, recipient=recipient, aid_type=kind, aid_type_code=len(kind), amount_type="Constant Prices",
                time=year, value=value, donor="United States")


def test_crosswalk_matches_names_by_shared_codes(spark):
    tables = inputs(
        spark,
        china_projects=[record(1, " Velmar ", "VEL"), record(1, " Velmar ", "VEL"), record(2, "VELMAR", " VEL"), record(3, "Twice", "ONE")],
        oecd_flows=[flow(1, "velmar", 1.0), flow(2, "Africa, regional", 1.0)],
        crs_sector_flows=[dict(recipient="Twice")],
        governance_wide=[dict(country_territory="twice ", code="TWO"), dict(country_territory="Réa", code=None)],
        wdi_wide=[dict(country_name="Réa", country_code="REA"), dict(country_name="Rea", country_code="")],
        freedom_scores=[dict(country_territory="réa"), dict(country_territory=None)],
    )
    assert {tuple(r) for r in countries.recipient_crosswalk_of(tables).collect()} == {
        ("china_projects", "Velmar", "VEL", 1, 2), ("china_projects", "VELMAR", "VEL", 1, 1), ("china_projects", "Twice", None, 2, 1),
        ("oecd_flows", "velmar", "VEL", 1, 1), ("oecd_flows", "Africa, regional", None, 0, 1), ("crs_sector_flows", "Twice", None, 2, 1),
        ("governance_wide", "twice", None, 2, 1), ("governance_wide", "Réa", "REA", 1, 1),
        ("wdi_wide", "Réa", "REA", 1, 1), ("wdi_wide", "Rea", None, 0, 1), ("freedom_scores", "réa", "REA", 1, 1)}


def test_panel_counts_copies_once_and_keeps_years_without_aid(spark):
    tables = inputs(
        spark,
        china_projects=[record(1, "A", "AAA"), record(1, "A", "AAA"), record(2, "a ", "AAA", kind="Grant", group="OOF-like", region="Asia"),
                        record(3, "A", "AAA", amount=None, region=" africa"), record(4, "B", "BBB"), record(5, "B", "BBB", region="Asia"),
                        record(6, "A", "AAA", year=2009)],
        oecd_flows=[flow(1, "a", 5.0), flow(1, "a", 5.0), flow(1, "a", 2.0, "Grants, Total"), flow(1, "a", None, year=2016)],
        governance_wide=[dict(country_territory="A", indicator="Control of Corruption", y2015="1.5", y2016="..")],
        wdi_wide=[dict(country_name="A", country_code="AAA", indicator_code="SP.POP.TOTL", y2015=10.0),
                  dict(country_name="a", country_code="AAA", indicator_code="SP.POP.TOTL", y2015=30.0)],
        freedom_scores=[dict(country_territory="A", edition="2016.0", total=70.0)],
    )
    rows = {r.year: r for r in countries.two_donor_panel_of(tables).collect()}
    assert sorted(rows) == list(range(2013, 2022)) and {r.country_code for r in rows.values()} == {"AAA"}
    assert tuple(rows[2015])[2:] == (2.0, 1.0, 1.0, 5.0, 0.0, 2.0, 1.5, None, None, None, None, None, 20.0, None)
    assert tuple(rows[2016])[2:] == (0.0,) * 6 + (None,) * 7 + (70.0,)


@pytest.mark.parametrize("factor", [1.0, 1000.0])
def test_overlap_does_not_depend_on_the_scale(spark, factor):
    def sector(code, value, year=2015):
        return dict(recipient="A", sector=code, value=None if value is None else value * factor, time=year, amount_type="Constant Prices")

    tables = inputs(
        spark,
        china_projects=[record(1, "A", "AAA", amount=3e6), record(1, "A", "AAA", amount=3e6), record(2, "A", "AAA", sector=210, amount=1e6),
                        record(3, "A", "AAA", sector=910), record(4, "A", "AAA", year=2012), record(5, "C", "CCC")],
        crs_sector_flows=[sector(120, 1.0), sector(120, 1.0), sector(331, 2.0), sector(210, -4.0), sector(None, 9.0), sector(110, None),
                          sector(110, 7.0, 2022)],
        governance_wide=[], wdi_wide=[],
    )
    (row,) = countries.sector_overlap_of(tables).collect()
    assert tuple(row) == ("AAA", 4.0, 4.0 * factor, pytest.approx(50.0), "Social Services", "Economy")
