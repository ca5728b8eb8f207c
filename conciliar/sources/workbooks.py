"""Spreadsheet workbooks (.xlsx) landed as rows of cells, parallel by file.

Each workbook is read whole with ``binaryFile`` and parsed inside the task
(an .xlsx is a zip of XML parts), so a folder of many workbooks is read by
many tasks at once.  Rows come out as (source_file, sheet, row_no, cells):
``cells`` holds the text of every cell by column position, null where a cell
is skipped, so files of different widths share one scan.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_SCHEMA = "source_file string, sheet string, row_no long, cells array<string>"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def parse_workbook(content: bytes):
    """Yield (sheet, row_no, cells) for every non-empty row of every sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")).findall("p:Relationship", _NS):
                target = rel.get("Target").lstrip("/")
                rels[rel.get("Id")] = target if target.startswith("xl/") else "xl/" + target
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        for sheet in book.find("m:sheets", _NS).findall("m:sheet", _NS):
            part = rels.get(sheet.get(f"{{{_NS['r']}}}id"))
            if part not in names:
                continue
            data = ET.fromstring(zf.read(part)).find("m:sheetData", _NS)
            for pos, row in enumerate(data.findall("m:row", _NS) if data is not None else []):
                row_no = int(row.get("r") or pos + 1)
                values = {}
                for c_pos, cell in enumerate(row.findall("m:c", _NS)):
                    ref = _REF.match(cell.get("r") or "")
                    col = _column_index(ref.group(1)) if ref else c_pos
                    kind = cell.get("t")
                    v = cell.find("m:v", _NS)
                    if kind == "s" and v is not None:
                        value = shared[int(v.text)]
                    elif kind == "inlineStr":
                        node = cell.find("m:is", _NS)
                        value = _text(node) if node is not None else None
                    elif kind == "b" and v is not None:
                        value = "TRUE" if v.text == "1" else "FALSE"
                    else:
                        value = v.text if v is not None else None
                    if value is not None:
                        values[col] = value
                if values:
                    width = max(values) + 1
                    yield sheet.get("name"), row_no, [values.get(i) for i in range(width)]


def _parse_batches(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            for sheet, row_no, cells in parse_workbook(bytes(content)):
                out.append((path, sheet, row_no, cells))
        yield pd.DataFrame(out, columns=["source_file", "sheet", "row_no", "cells"])


def read_workbooks(spark: SparkSession, path_glob: str, sheet: str | None = None) -> DataFrame:
    """All rows of all sheets (or one named sheet) of the matching workbooks."""
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    rows = files.mapInPandas(_parse_batches, OUTPUT_SCHEMA)
    if sheet is not None:
        rows = rows.filter(F.col("sheet") == sheet)
    return rows


def cells_as_columns(rows: DataFrame, names: list[str], header_row: int | None = None) -> DataFrame:
    """Name cells by position; rows up to ``header_row`` (banners, header) are dropped."""
    if header_row is not None:
        rows = rows.filter(F.col("row_no") > header_row)
    return rows.select("source_file", "sheet", "row_no",
                       *[F.col("cells")[i].alias(n) for i, n in enumerate(names)])
