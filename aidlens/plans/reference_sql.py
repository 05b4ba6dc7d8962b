"""Reference SQL (DuckDB dialect) stating what the study's jobs return, over the raw tables registered as views under
their own names. The tests compare each job with its statement. The statements build the merge literally, row by
row, so they check the factorised aggregates independently."""

from __future__ import annotations

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _number(expr: str) -> str:
    return f"CASE WHEN regexp_matches(trim({expr}), {_DECIMAL}) THEN CAST(trim({expr}) AS DOUBLE) END"


_YEARS = list(range(2013, 2023))

_GOV_UNION = " UNION ALL ".join(
    f"SELECT trim(country_territory) AS country_territory, trim(code) AS code, "
    f"CASE indicator WHEN 'Control of Corruption' THEN 'corruption' WHEN 'Government Effectiveness' "
    f"THEN 'effectiveness' WHEN 'Political Stability and Absence of Violence/Terrorism' THEN 'stability' "
    f"WHEN 'Regulatory Quality' THEN 'regulation' END AS indicator, {y} AS year, {_number(f'y{y}')} AS value "
    f"FROM governance_wide"
    for y in _YEARS
)

_DEV_UNION = " UNION ALL ".join(
    f"SELECT trim(country_name) AS country_territory, CASE indicator_code WHEN 'NY.GDP.PCAP.KD' THEN 'gdppc' "
    f"WHEN 'SP.DYN.IMRT.IN' THEN 'infant' WHEN 'SP.POP.TOTL' THEN 'population' END AS indicator, {y} AS year, "
    f"y{y} AS value FROM wdi_wide"
    for y in _YEARS
)

CLEAN_INPUTS_CTE = f"""
china AS (
  SELECT trim(financier_country) AS china_donor, trim(recipient) AS recipient, trim(recipient_region) AS region,
         commitment_year AS year, trim(flow_type_simplified) AS chinatype, trim(flow_class) AS chinaclass,
         sector_code AS chinasccode, trim(sector_name) AS chinasc,
         adjusted_amount_constant_usd_2021 / 1000000.0 AS chinaaid
  FROM china_projects WHERE trim(recipient_region) = 'Africa'),
usflows AS (
  SELECT trim(recipient) AS recipient, trim(donor) AS us_donor, trim(aid_type) AS ustype, time AS year,
         value AS usaid
  FROM oecd_flows
  WHERE trim(amount_type) = 'Constant Prices'
    AND trim(aid_type) IN ('Total Official, Gross', 'Memo: ODA Total, Gross disbursements', 'Grants, Total')),
ussector AS (
  SELECT trim(recipient) AS recipient, time AS year, CASE WHEN sector = 331 THEN 330 ELSE sector END AS ussccode,
         trim(sector_name) AS ussc, value AS usscaid
  FROM crs_sector_flows WHERE trim(amount_type) = 'Constant Prices'),
gov AS ({_GOV_UNION}),
dev AS ({_DEV_UNION}),
free AS (
  SELECT trim(country_territory) AS country_territory,
         CAST({_number('edition')} AS INTEGER) AS year, total AS freedom
  FROM freedom_scores),
controls AS (
  SELECT b.country_territory AS recipient, b.year, b.value AS corruption, e.value AS effectiveness,
         s.value AS stability, r.value AS regulation, g.value AS gdppc, i.value AS infant, p.value AS population,
         f.freedom
  FROM (SELECT * FROM gov WHERE indicator = 'corruption') b
  LEFT JOIN (SELECT * FROM gov WHERE indicator = 'effectiveness') e
    ON b.country_territory = e.country_territory AND b.year = e.year AND b.code IS NOT DISTINCT FROM e.code
  LEFT JOIN (SELECT * FROM gov WHERE indicator = 'stability') s
    ON b.country_territory = s.country_territory AND b.year = s.year AND b.code IS NOT DISTINCT FROM s.code
  LEFT JOIN (SELECT * FROM gov WHERE indicator = 'regulation') r
    ON b.country_territory = r.country_territory AND b.year = r.year AND b.code IS NOT DISTINCT FROM r.code
  LEFT JOIN (SELECT * FROM dev WHERE indicator = 'gdppc') g
    ON b.country_territory = g.country_territory AND b.year = g.year
  LEFT JOIN (SELECT * FROM dev WHERE indicator = 'infant') i
    ON b.country_territory = i.country_territory AND b.year = i.year
  LEFT JOIN (SELECT * FROM dev WHERE indicator = 'population') p
    ON b.country_territory = p.country_territory AND b.year = p.year
  LEFT JOIN free f ON b.country_territory = f.country_territory AND b.year = f.year),
merged AS (
  SELECT c.china_donor, u.us_donor, c.recipient, c.year, c.chinatype, c.chinaclass, c.chinasccode, c.chinasc,
         c.chinaaid, u.ustype, u.usaid, s.usscaid, s.ussccode, s.ussc
  FROM china c
  LEFT JOIN usflows u ON c.recipient IS NOT DISTINCT FROM u.recipient AND c.year IS NOT DISTINCT FROM u.year
  LEFT JOIN ussector s ON c.recipient IS NOT DISTINCT FROM s.recipient AND c.year IS NOT DISTINCT FROM s.year),
aid AS (
  SELECT m.*, k.corruption, k.effectiveness, k.stability, k.regulation, k.gdppc, k.infant, k.population, k.freedom
  FROM merged m
  LEFT JOIN controls k ON m.recipient IS NOT DISTINCT FROM k.recipient AND m.year IS NOT DISTINCT FROM k.year)
"""

_CONTROL_MEANS = ", ".join(
    f"avg({x}) AS {x}"
    for x in ("corruption", "effectiveness", "stability", "regulation", "gdppc", "infant", "population", "freedom")
)

_SECTOR_CASE = """CASE
  WHEN {c} IN (110, 120, 130, 140, 150, 160) THEN 'Social Services'
  WHEN {c} IN (210, 220, 230, 240, 250) THEN 'Infrastructure'
  WHEN {c} IN (310, 320, 330) THEN 'Economy'
  WHEN {c} IN (410, 430) THEN 'Environment'
  WHEN {c} IN (510, 520, 600, 720, 730, 740, 998) THEN 'Humanitarian' END"""


def _with(body: str, extra: str = "") -> str:
    return f"WITH {CLEAN_INPUTS_CTE}{extra}\n{body}"


CHINA_COMMITMENTS_SQL = _with("SELECT * FROM china")
US_FLOWS_SQL = _with("SELECT recipient, us_donor, ustype, year, usaid FROM usflows")
US_SECTOR_FLOWS_SQL = _with("SELECT recipient, year, ussccode, ussc, usscaid FROM ussector")
GOVERNANCE_LONG_SQL = _with("SELECT * FROM gov")
DEVELOPMENT_LONG_SQL = _with("SELECT * FROM dev")
FREEDOM_LONG_SQL = _with("SELECT * FROM free")
CONTROL_PANEL_SQL = _with("SELECT * FROM controls")
CONTROL_ROW_CHECK_SQL = _with(
    "SELECT recipient, year, count(*) AS n_rows FROM controls GROUP BY recipient, year HAVING count(*) > 1"
)
DONOR_MERGE_SQL = _with("SELECT * FROM merged")
ANALYSIS_TABLE_SQL = _with("SELECT * FROM aid")

RECIPIENT_TOTALS_SQL = _with(
    f"""SELECT recipient, coalesce(sum(usaid), 0) AS usaid, coalesce(sum(chinaaid), 0) AS chinaaid, {_CONTROL_MEANS}
FROM aid WHERE ustype = 'Total Official, Gross' GROUP BY recipient"""
)
RECIPIENT_TOTALS_EARLY_SQL = _with(
    f"""SELECT recipient, coalesce(sum(usaid), 0) AS usaid, coalesce(sum(chinaaid), 0) AS chinaaid, {_CONTROL_MEANS}
FROM aid WHERE ustype = 'Total Official, Gross' AND year BETWEEN 2013 AND 2017 GROUP BY recipient"""
)


def _panel_sql(where: str) -> str:
    return (
        f"SELECT recipient, year, coalesce(sum(usaid), 0) AS usaid, coalesce(sum(chinaaid), 0) AS chinaaid, "
        f"{_CONTROL_MEANS} FROM aid WHERE {where} GROUP BY recipient, year"
    )


_ODA_WHERE = "chinaclass = 'ODA-like' AND ustype = 'Memo: ODA Total, Gross disbursements'"
_GRANT_WHERE = "chinatype = 'Grant' AND ustype = 'Grants, Total'"
_TOTAL_WHERE = "ustype = 'Total Official, Gross'"

ODA_PANEL_SQL = _with(_panel_sql(_ODA_WHERE))
GRANT_PANEL_SQL = _with(_panel_sql(_GRANT_WHERE))
TOTAL_FLOW_PANEL_SQL = _with(_panel_sql(_TOTAL_WHERE))
LAGGED_PANEL_SQL = _with(
    "SELECT *, lag(usaid) OVER (PARTITION BY recipient ORDER BY year) AS usaid_lag1 FROM panel",
    f", panel AS ({_panel_sql(_TOTAL_WHERE)})",
)
CALENDAR_LAG_PANEL_SQL = _with(
    "SELECT p.*, q.usaid AS usaid_prev_year FROM panel p "
    "LEFT JOIN panel q ON p.recipient = q.recipient AND q.year = p.year - 1",
    f", panel AS ({_panel_sql(_TOTAL_WHERE)})",
)
SORT_PANEL_SQL = _with(
    "SELECT recipient, year, usaid, chinaaid, lag(usaid) OVER (PARTITION BY recipient ORDER BY year) AS usaid_lag1 "
    "FROM panel ORDER BY recipient, year",
    f", panel AS ({_panel_sql(_TOTAL_WHERE)})",
)
RECIPIENT_PANEL_BALANCE_SQL = _with(
    " UNION ALL ".join(
        f"SELECT '{name}' AS panel, recipient, count(year) AS n_years, min(year) AS first_year, "
        "max(year) AS last_year, max(year) - min(year) + 1 - count(DISTINCT year) AS missing_years, "
        "count(*) FILTER (WHERE year - prev <> 1) AS lag_rows_across_gaps "
        f"FROM (SELECT recipient, year, lag(year) OVER (PARTITION BY recipient ORDER BY year NULLS FIRST) AS prev "
        f"FROM ({_panel_sql(where)})) GROUP BY recipient"
        for name, where in (("oda", _ODA_WHERE), ("grant", _GRANT_WHERE), ("total_flow", _TOTAL_WHERE))
    )
)
ODA_BY_YEAR_SQL = _with(
    "SELECT year, coalesce(sum(usaid), 0) AS usaid, coalesce(sum(chinaaid), 0) AS chinaaid FROM panel GROUP BY year",
    f", panel AS ({_panel_sql(_ODA_WHERE)})",
)
ODA_BY_YEAR_LONG_SQL = _with(
    "SELECT year, 'United States' AS country, usaid AS aid FROM yearly "
    "UNION ALL SELECT year, 'China' AS country, chinaaid AS aid FROM yearly",
    f", panel AS ({_panel_sql(_ODA_WHERE)}), yearly AS (SELECT year, coalesce(sum(usaid), 0) AS usaid, "
    "coalesce(sum(chinaaid), 0) AS chinaaid FROM panel GROUP BY year)",
)

RECIPIENT_TOTALS_ONCE_SQL = _with(
    f"""SELECT ck.recipient, coalesce(sum(fk.U), 0) AS usaid, coalesce(sum(ck.C), 0) AS chinaaid,
  {", ".join(f"sum(kk.{x}_s) / sum(kk.{x}_n) AS {x}" for x in ("corruption", "effectiveness", "stability",
                                                             "regulation", "gdppc", "infant", "population",
                                                             "freedom"))}
FROM (SELECT recipient, year, sum(chinaaid) AS C FROM china GROUP BY recipient, year) ck
JOIN (SELECT recipient, year, sum(usaid) AS U FROM usflows WHERE ustype = 'Total Official, Gross'
      GROUP BY recipient, year) fk
  ON ck.recipient = fk.recipient AND ck.year IS NOT DISTINCT FROM fk.year
LEFT JOIN (SELECT recipient, year,
  {", ".join(f"sum({x}) AS {x}_s, count({x}) AS {x}_n" for x in ("corruption", "effectiveness", "stability",
                                                                 "regulation", "gdppc", "infant", "population",
                                                                 "freedom"))}
  FROM controls GROUP BY recipient, year) kk
  ON ck.recipient = kk.recipient AND ck.year IS NOT DISTINCT FROM kk.year
GROUP BY ck.recipient"""
)

MERGE_FANOUT_PROFILE_SQL = _with(
    """SELECT ck.recipient, ck.year, ck.c, coalesce(fk.u, 0) AS u, coalesce(sk.s, 0) AS s,
  ck.c * greatest(coalesce(fk.u, 0), 1) * greatest(coalesce(sk.s, 0), 1) AS merged_rows
FROM (SELECT recipient, year, count(*) AS c FROM china GROUP BY ALL) ck
LEFT JOIN (SELECT recipient, year, count(*) AS u FROM usflows GROUP BY ALL) fk
  ON ck.recipient = fk.recipient AND ck.year IS NOT DISTINCT FROM fk.year
LEFT JOIN (SELECT recipient, year, count(*) AS s FROM ussector GROUP BY ALL) sk
  ON ck.recipient = sk.recipient AND ck.year IS NOT DISTINCT FROM sk.year"""
)

_CLASSIFIED = (
    ", classified AS (SELECT china_donor, us_donor, recipient, year, chinatype, chinaclass, "
    + _SECTOR_CASE.format(c="chinasccode")
    + " AS chinasccode, chinasc, chinaaid, ustype, usaid, usscaid, "
    + _SECTOR_CASE.format(c="ussccode")
    + " AS ussccode, ussc, corruption, effectiveness, stability, regulation, gdppc, infant, population, freedom "
    "FROM aid)"
)
_SECTOR_YEARS = (
    _CLASSIFIED
    + ", cs AS (SELECT chinasccode AS code, year, coalesce(sum(chinaaid), 0) AS chinaaid FROM classified "
    "GROUP BY ALL), us AS (SELECT ussccode AS code, year, coalesce(sum(usscaid), 0) AS usaid FROM classified "
    "GROUP BY ALL), sector AS (SELECT cs.code, cs.year, cs.chinaaid, us.usaid FROM cs LEFT JOIN us "
    "ON cs.code IS NOT DISTINCT FROM us.code AND cs.year IS NOT DISTINCT FROM us.year), "
    "totals AS (SELECT code, coalesce(sum(chinaaid), 0) AS chinaaid, coalesce(sum(usaid), 0) AS usaid "
    "FROM sector WHERE code IS NOT NULL GROUP BY code)"
)
SECTOR_CLASSIFIED_SQL = _with("SELECT * FROM classified", _CLASSIFIED)
CHINA_SECTOR_YEAR_SQL = _with("SELECT * FROM cs", _SECTOR_YEARS)
US_SECTOR_YEAR_SQL = _with("SELECT * FROM us", _SECTOR_YEARS)
SECTOR_YEAR_COMPARISON_SQL = _with("SELECT * FROM sector", _SECTOR_YEARS)
SECTOR_TOTALS_SQL = _with("SELECT * FROM totals", _SECTOR_YEARS)
SECTOR_SHARE_SQL = _with(
    "SELECT code, chinaaid, usaid, share AS china_share, "
    "CAST(row_number() OVER (ORDER BY share ASC NULLS LAST, code) AS INTEGER) AS share_rank FROM "
    "(SELECT *, CASE WHEN chinaaid + usaid <> 0 THEN chinaaid / (chinaaid + usaid) * 100 END AS share FROM totals)",
    _SECTOR_YEARS,
)

SECTOR_SHARE_BY_YEAR_SQL = _with(
    "SELECT year, code, chinaaid, usaid, share AS china_share, "
    "CAST(row_number() OVER (PARTITION BY year ORDER BY share ASC NULLS LAST, code) AS INTEGER) AS share_rank FROM "
    "(SELECT *, CASE WHEN chinaaid + usaid <> 0 THEN chinaaid / (chinaaid + usaid) * 100 END AS share FROM "
    "(SELECT k.year, k.code, coalesce(cs.chinaaid, 0) AS chinaaid, CASE WHEN EXISTS (SELECT 1 FROM us AS u WHERE u.code IS NOT "
    "NULL AND u.year IS NOT DISTINCT FROM k.year) THEN coalesce(us.usaid, 0) END AS usaid FROM "
    "(SELECT code, year FROM cs UNION SELECT code, year FROM us) AS k "
    "LEFT JOIN cs ON k.code = cs.code AND k.year IS NOT DISTINCT FROM cs.year "
    "LEFT JOIN us ON k.code = us.code AND k.year IS NOT DISTINCT FROM us.year WHERE k.code IS NOT NULL))",
    _SECTOR_YEARS,
)

SECTOR_MAPPING_COVERAGE_SQL = _with(
    "SELECT 'China' AS donor, chinasccode AS sector_code, count(*) AS n_rows, coalesce(sum(chinaaid), 0) AS amount "
    "FROM china WHERE (" + _SECTOR_CASE.format(c="chinasccode") + ") IS NULL GROUP BY chinasccode "
    "UNION ALL SELECT 'United States', ussccode, count(*), coalesce(sum(usscaid), 0) FROM ussector "
    "WHERE (" + _SECTOR_CASE.format(c="ussccode") + ") IS NULL GROUP BY ussccode"
)

UNMATCHED_RECIPIENTS_SQL = _with(
    "SELECT recipient, count(*) AS n_records, coalesce(sum(chinaaid), 0) AS chinaaid FROM china "
    "WHERE recipient NOT IN (SELECT recipient FROM controls WHERE recipient IS NOT NULL) GROUP BY recipient"
)

RAW_INPUT_VALIDATION_SQL = " UNION ALL ".join(
    [
        f"SELECT 'governance_wide' AS table_name, 'y{y}' AS column_name, count(*) AS n_cells, "
        f"count(*) - count(y{y}) AS n_null, "
        f"count(*) FILTER (WHERE y{y} IS NOT NULL AND NOT regexp_matches(trim(y{y}), {_DECIMAL})) AS n_unreadable "
        f"FROM governance_wide"
        for y in _YEARS
    ]
    + [
        "SELECT 'freedom_scores', 'edition', count(*), count(*) - count(edition), "
        f"count(*) FILTER (WHERE edition IS NOT NULL AND NOT regexp_matches(trim(edition), {_DECIMAL})) "
        "FROM freedom_scores"
    ]
)

COMMITMENT_COMPLETENESS_SQL = """
WITH r AS (
  SELECT record_id, any_value(commitment_year) AS y, min(year(recorded_at)) AS seen,
         any_value(adjusted_amount_constant_usd_2021) / 1000000.0 AS a
  FROM china_projects
  WHERE trim(recipient_region) = 'Africa' AND commitment_year IS NOT NULL AND adjusted_amount_constant_usd_2021 IS NOT NULL
  GROUP BY record_id),
span AS (SELECT min(seen) AS f, max(seen) AS l, min(y) AS start FROM r),
delays AS (SELECT unnest(range(0, l - start)) AS d FROM span),
growth AS (
  SELECT d, CASE WHEN sum(a) FILTER (seen <= y + d) <> 0
                 THEN coalesce(sum(a) FILTER (seen <= y + d + 1), 0) / sum(a) FILTER (seen <= y + d) ELSE 1 END AS g
  FROM delays, r, span WHERE y + d >= f AND y + d < l GROUP BY d),
years AS (SELECT y, count(*) AS n, sum(a) AS reported FROM r GROUP BY y),
expected AS (
  SELECT y, n, reported,
         reported * coalesce((SELECT product(g) FROM growth, span WHERE d >= l - years.y), 1) AS expected
  FROM years)
SELECT y AS year, n AS n_records, reported, expected,
       CASE WHEN expected <> 0 THEN 100 * reported / expected END AS completeness
FROM expected"""

_AFRICAN_RECORDS_CTE = """
pairs AS (
  SELECT lower(trim(recipient)) AS name, trim(recipient_iso3) AS code FROM china_projects
  UNION SELECT lower(trim(country_territory)), trim(code) FROM governance_wide
  UNION SELECT lower(trim(country_name)), trim(country_code) FROM wdi_wide),
codes AS (SELECT name, min(code) AS country_code FROM pairs WHERE code <> '' GROUP BY name HAVING count(*) = 1),
coded AS (
  SELECT DISTINCT ON (record_id) record_id, country_code, commitment_year AS year, trim(flow_type_simplified) AS kind,
         lower(trim(recipient_region)) = 'africa' AS african, sector_code, adjusted_amount_constant_usd_2021 / 1000000.0 AS a
  FROM china_projects JOIN codes ON lower(trim(recipient)) = name),
records AS (
  SELECT * FROM coded WHERE country_code IN (
    SELECT country_code FROM coded GROUP BY country_code HAVING 2 * count(*) FILTER (african) > count(*)))"""

UNREPORTED_AMOUNTS_SQL = f"""
WITH {_AFRICAN_RECORDS_CTE},
grouped AS (SELECT *, coalesce({_SECTOR_CASE.format(c='sector_code')}, '') AS g FROM records),
near AS (SELECT country_code, g, kind, median(a) AS m FROM grouped GROUP BY ALL HAVING count(a) >= 10),
wide AS (SELECT g, kind, median(a) AS m FROM grouped GROUP BY ALL HAVING count(a) >= 10),
wider AS (SELECT kind, median(a) AS m FROM grouped GROUP BY ALL HAVING count(a) >= 10),
valued AS (
  SELECT x.*, coalesce(near.m, wide.m, wider.m, (SELECT median(a) FROM grouped)) AS m
  FROM grouped x LEFT JOIN near USING (country_code, g, kind) LEFT JOIN wide USING (g, kind) LEFT JOIN wider USING (kind))
SELECT country_code, year, count(*) AS n_records, count(*) - count(a) AS n_missing, coalesce(sum(a), 0) AS reported,
       CASE WHEN count(a) = count(*) THEN 0 ELSE sum(m) FILTER (a IS NULL) END AS estimated
FROM valued GROUP BY country_code, year"""
