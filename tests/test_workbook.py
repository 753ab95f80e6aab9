"""The sheet reader on a small hand-built workbook: shared and inline strings, booleans,
numbers, sparse cells, a date serial number, accented headers and a second sheet."""

import datetime as dt
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import types as T

from adtrail.sources.workbook import read_sheet

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(path):
    shared = f'<sst {NS}><si><t>Usuário ID</t></si><si><t>u1</t></si><si><r><t>u</t></r><r><t>2</t></r></si></sst>'
    sheet1 = (
        f"<worksheet {NS}><sheetData>"
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Valor (R$)</t></is></c>'
        '<c r="C1" t="inlineStr"><is><t>Ativo</t></is></c><c r="D1" t="inlineStr"><is><t>Quando</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2"><v>12.5</v></c><c r="C2" t="b"><v>1</v></c>'
        '<c r="D2"><v>46082.5</v></c></row>'
        '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="D3" t="inlineStr"><is><t>2026-03-01T10:00:00</t></is></c></row>'
        "</sheetData></worksheet>"
    )
    other = f'<worksheet {NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row></sheetData></worksheet>'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {NS} xmlns:r="{REL}"><sheets>'
                   '<sheet name="Outra" sheetId="2" r:id="rId2"/><sheet name="Dados" sheetId="1" r:id="rId1"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet1.xml", sheet1)
        z.writestr("xl/worksheets/sheet2.xml", other)


def test_read_sheet(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    for i in range(3):
        _workbook(os.path.join(folder, f"export-{i}.xlsx"))
    schema = T.StructType([
        T.StructField("usuario_id", T.StringType()), T.StructField("valor_r", T.DoubleType()),
        T.StructField("ativo", T.BooleanType()), T.StructField("quando", T.TimestampNTZType()),
        T.StructField("ausente", T.StringType()),
    ])
    rows = read_sheet(spark, os.path.join(folder, "*.xlsx"), "Dados", schema).collect()
    assert len(rows) == 6
    assert {r._arquivo.rsplit("/", 1)[-1] for r in rows} == {"export-0.xlsx", "export-1.xlsx", "export-2.xlsx"}
    got = sorted({(r.usuario_id, r.valor_r, r.ativo, r.quando, r.ausente) for r in rows})
    assert got == [("u1", 12.5, True, dt.datetime(2026, 3, 1, 12, 0), None),
                   ("u2", None, None, dt.datetime(2026, 3, 1, 10, 0), None)]


def test_missing_sheet_stops_the_job(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    _workbook(os.path.join(folder, "export.xlsx"))
    schema = T.StructType([T.StructField("usuario_id", T.StringType())])
    with pytest.raises(Exception, match="no sheet 'Ausente'"):
        read_sheet(spark, folder, "Ausente", schema).collect()
