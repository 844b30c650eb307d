"""Spreadsheet workbooks (``.xlsx``) read in parallel, one task per file.

Spark has no spreadsheet source, so files are listed with the ``binaryFile``
source and each is decoded on an executor with the standard library's
``zipfile`` and ``xml.etree``: the first worksheet's cells, shared and inline
strings, and omitted cells.  Row 1 names the columns; columns are matched to
the requested schema by name, so their order in the sheet does not matter and
a missing column is null.  Values leave the decoder as text and Spark casts
them, so typing stays in XX"""

from __future__ import annotations

import io
import itertools
import re
import zipfile
from collections.abc import Iterator
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType, StringType, StructField, StructType

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")
# Rows of a sheet that leave the decoder together.
ROWS_AT_ONCE = 10_000


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    try:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        rid = sheet.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("p:Relationship", _NS):
            if rel.get("Id") == rid:
                target = rel.get("Target").lstrip("/")
                return target if target.startswith("xl/") else f"xl/{target}"
    except (KeyError, AttributeError, ET.ParseError):
        pass
    return "xl/worksheets/sheet1.xml"


def _elements(source: IO[bytes], name: str) -> Iterator[ET.Element]:
    """Each ``name`` element of a part, dropped from memory once the next one is asked for."""
    parents: list[ET.Element] = []
    for event, node in ET.iterparse(source, events=("start", "end")):
        if event == "start":
            parents.append(node)
            continue
        parents.pop()
        if node.tag == f"{{{_NS['m']}}}{name}":
            yield node
            parents[-1].clear()


def _cells(row: ET.Element, shared: list[str]) -> dict[int, str]:
    """Cell text of a row as {column index: text}."""
    cells: dict[int, str] = {}
    for pos, c in enumerate(row.findall("m:c", _NS)):
        ref = c.get("r")
        m = _CELL_REF.match(ref) if ref else None
        col = _column_index(m.group(1)) if m else pos
        kind = c.get("t")
        if kind == "inlineStr":
            node = c.find("m:is", _NS)
            value = _text(node) if node is not None else None
        else:
            v = c.find("m:v", _NS)
            if v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            else:
                value = v.text
        if value is not None:
            cells[col] = value
    return cells


def first_sheet_records(content: bytes, columns: list[str]) -> Iterator[tuple]:
    """Row number and cell text of ``columns`` for each data row of the first worksheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            with zf.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _elements(part, "si")]
        path = _first_sheet_path(zf)
        with zf.open(path) as part:
            header = next((_cells(row, shared) for row in _elements(part, "row") if int(row.get("r")) == 1), {})
        places = {name: idx for idx, name in header.items()}
        places = [places.get(name) for name in columns]
        with zf.open(path) as part:
            for row in _elements(part, "row"):
                if int(row.get("r")) != 1:
                    cells = _cells(row, shared)
                    yield int(row.get("r")), *[cells.get(place) for place in places]


def _decode(columns: list[str]):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                records = first_sheet_records(content, columns)
                while part := list(itertools.islice(records, ROWS_AT_ONCE)):
                    out = pd.DataFrame(part, columns=["sheet_row", *columns], dtype=object)
                    out.insert(0, "source_file", path)
                    yield out

    return decode


def read_workbooks(spark: SparkSession, path: str, schema: StructType, glob: str = "*.xlsx") -> DataFrame:
    """Read the first sheet of every workbook under ``path`` into ``schema``.

    Output: ``source_file`` (the workbook's path), ``sheet_row`` (row number in
    the sheet, data from 2) and the schema's columns, matched by header name
    and cast to their types; an absent column or cell is null.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path", "content")
    )
    names = [f.name for f in schema.fields if f.name not in ("source_file", "sheet_row")]
    text_schema = StructType(
        [StructField("source_file", StringType()), StructField("sheet_row", IntegerType())]
        + [StructField(n, StringType()) for n in names]
    )
    # One workbook per partition so files decode in parallel.
    n_files = max(1, files.rdd.getNumPartitions())
    decoded = files.repartition(max(n_files, spark.sparkContext.defaultParallelism), "path").mapInPandas(
        _decode(names), text_schema
    )
    typed = {f.name: f.dataType for f in schema.fields}
    return decoded.select("source_file", "sheet_row", *[_typed(n, typed[n]) for n in names])


def _typed(name: str, dtype) -> "F.Column":
    """Cast cell text to ``dtype``.  Spreadsheets keep numbers as doubles, so
    integer columns accept integral numeric text such as ``4.0``."""
    text = F.col(name)
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, (IntegerType, LongType, ShortType)):
        d = text.try_cast("double")
        return F.when(d == F.floor(d), d.try_cast(dtype)).alias(name)
    return text.try_cast(dtype).alias(name)
