"""Raw table checks, headed text round trips and workbook decoding."""

from __future__ import annotations

import io
import os
import pathlib
import tempfile
import zipfile

import pytest
from pyspark.sql import types as T
from aidlens.sources.raw import MissingColumnsError, read_raw


def test_missing_required_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="aidlens-raw-")
    # Made-up flow rows lacking the 'value' column.
    spark.createDataFrame([("A", "United States", "Grants, Total", "Constant Prices", 2015)],
                          "recipient string, donor string, aid_type string, amount_type string, time int") \
        .write.parquet(f"{folder}/oecd_flows.parquet")
    with pytest.raises(MissingColumnsError):
        read_raw(spark, folder, "oecd_flows")


def _workbook(sheet_xml: str, shared: list[str]) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   f'<sheet name="Data" sheetId="7" r:id="rId3"/><sheet name="Other" sheetId="1" r:id="rId1"/>'
                   f'</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId3" Target="/xl/worksheets/sheet3.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData/></worksheet>')
        z.writestr("xl/worksheets/sheet3.xml", f'<worksheet xmlns="{main}"><sheetData>{sheet_xml}</sheetData></worksheet>')
        items = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{items}</sst>')
    return buffer.getvalue()


SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>Edition'
    '</t></is></c></row>'
    '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2"><v>2015</v></c></row>'
    '<row r="4"><c r="A4" t="inlineStr"><is><t>Tesoku</t></is></c><c r="B4"><v>61.5</v></c>'
    '<c r="C4" t="e"><v>#N/A</v></c></row>'
)
