"""File round trips: workbooks and Latin-1 statements written to a fresh folder and read back."""

import os
import tempfile
import zipfile

from conciliar.operators import statements as stm
from conciliar.sources.statement_text import read_statement_lines
from conciliar.sources.workbooks import cells_as_columns, read_workbooks

CT = ('<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
      '<Default Extension="xml" ContentType="application/xml"/></Types>')
WB = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
      'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
      '<sheet name="POSTNOMINA" sheetId="1" r:id="rId1"/><sheet name="ANEXO I" sheetId="2" r:id="rId2"/>'
      '</sheets></workbook>')
RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="ws"/>'
        '<Relationship Id="rId2" Target="worksheets/sheet2.xml" Type="ws"/></Relationships>')
SST = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
       '<si><t>ID</t></si><si><t>PEÑA </t></si></sst>')
SHEET1 = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
          '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>NOMBRE</t></is></c></row>'
          '<row r="3"><c r="A3"><v>900003</v></c><c r="B3" t="s"><v>1</v></c><c r="C3"><v>45303</v></c></row>'
          '</sheetData></worksheet>')
SHEET2 = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
          '<row r="2"><c r="B2" t="b"><v>1</v></c></row></sheetData></worksheet>')


def _write_xlsx(path):
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", CT)
        zf.writestr("xl/workbook.xml", WB)
        zf.writestr("xl/_rels/workbook.xml.rels", RELS)
        zf.writestr("xl/sharedStrings.xml", SST)
        zf.writestr("xl/worksheets/sheet1.xml", SHEET1)
        zf.writestr("xl/worksheets/sheet2.xml", SHEET2)


def test_workbook_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="wb-")
    for name in ("a.xlsx", "b.xlsx"):
        _write_xlsx(os.path.join(folder, name))
    rows = read_workbooks(spark, os.path.join(folder, "*.xlsx"))
    got = sorted((os.path.basename(r["source_file"]), r["sheet"], r["row_no"], tuple(r["cells"]))
                 for r in rows.collect())
    assert got == sorted([
        (f, "POSTNOMINA", 1, ("ID", None, "NOMBRE")) for f in ("a.xlsx", "b.xlsx")] + [
        (f, "POSTNOMINA", 3, ("900003", "PEÑA ", "45303")) for f in ("a.xlsx", "b.xlsx")] + [
        (f, "ANEXO I", 2, (None, "TRUE")) for f in ("a.xlsx", "b.xlsx")])
    named = cells_as_columns(read_workbooks(spark, os.path.join(folder, "a.xlsx"), "POSTNOMINA"),
                             ["id", "nombre", "fecha"], header_row=1).first()
    assert (named["id"], named["nombre"], named["fecha"]) == ("900003", "PEÑA ", "45303")


def _line(fecha_op="", fecha_val="", movto="", codigo="", concepto="", cargo="", abono="", saldo=""):
    widths = [11, 11, 13, 8, 39, 23, 23, 23]
    vals = [fecha_op, fecha_val, movto, codigo, concepto, cargo, abono, saldo]
    return "".join(v.ljust(w) for v, w in zip(vals, widths)).rstrip()


def test_statement_text_round_trip_and_assembly(spark):
    # Made-up statement lines for the test.
    lines = [
        "BANCO DE PRUEBA",
        _line("2024-01-12", "2024-01-12", "1", "213", "PAGO MISMO BANCO", "1,000.50", "", "9,000.00"),
        " " * 43 + "CUENTA: 001",
        " " * 43 + "NOM BENEF: PEÑA  CONCEPTO: PAGO",
        _line("2024-01-13", "2024-01-14", "2", "212", "PAGO INTERBANCARIO", "10.00", "", "8,990.00"),
        " " * 43 + "CUENTA: 002".ljust(39) + "CUENTA: 999",  # text beyond the concept field
        " " * 43 + "NOM BENEF: PEÑA",
        " " * 43 + "A NAME THAT FILLS ALL OF THE FIELD NOM BENEF: OTHER",
        _line("2024-01-15", "2024-01-15", "", "500", "Cheque Camara:0123", "", "", "8,990.00"),
        " " * 43 + "CUENTA: 003",
    ]
    folder = tempfile.mkdtemp(prefix="stm-")
    with open(os.path.join(folder, "edocta.txt"), "wb") as fh:
        fh.write(("\r\n".join(lines) + "\r\n").encode("latin-1"))
    landed = read_statement_lines(spark, os.path.join(folder, "*.txt"), root=folder)
    back = sorted((r["line_no"], bytes(r["line"]).decode("latin-1")) for r in landed.collect())
    assert back == list(enumerate(lines, start=1))
    mv = {r["line_no"]: r for r in stm.long_statement_movements(landed).collect()}
    assert sorted(mv) == [2, 5, 9]
    assert (mv[2]["cuenta_pago"], mv[2]["nombre_benef"], str(mv[2]["cargo"])) == ("001", "PAGO", "1000.50")
    assert (mv[5]["cuenta_pago"], mv[5]["nombre_benef"]) == ("002", "PEÑA")
    assert (mv[9]["movto"], mv[9]["cuenta_pago"], mv[9]["cheque"], str(mv[9]["abono"])) == (0, "", 123, "0.00")
