import io
import os
import tempfile
import tracemalloc
import zipfile

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from staffcast.sources import read_workbooks
from staffcast.sources.csv import read_csv_by_position
from staffcast.sources.workbooks import first_sheet_records


def test_csv_by_position_ignores_header_names(spark):
    d = tempfile.mkdtemp(prefix="staffcast-csv-")
    with open(os.path.join(d, "f.csv"), "w") as fh:
        fh.write("B,A\n1,2.5\nx,3\n4\n5,6,7\n")
    schema = StructType([StructField("a", IntegerType()), StructField("b", DoubleType())])
    got = [tuple(r) for r in read_csv_by_position(spark, d, schema).collect()]
    assert sorted(got, key=str) == sorted([(1, 2.5), (None, 3.0), (4, None), (5, 6.0)], key=str)


def _xlsx(sheet_rows: str, shared: list[str] | None) -> bytes:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet_rows}</sheetData></worksheet>")
        if shared is not None:
            si = "".join(f"<si><t>{s}</t></si>" for s in shared)
            zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>{si}</sst>")
    return buf.getvalue()


def test_workbooks_match_columns_by_header(spark):
    d = tempfile.mkdtemp(prefix="staffcast-xlsx-")
    # Shared strings, header order (code, n, x).
    a = _xlsx(
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>3</v></c><c r="B2"><v>4</v></c><c r="C2"><v>1.5</v></c></row>'
        '<row r="4"><c r="A4" t="s"><v>4</v></c><c r="C4"><v>2</v></c></row>',
        ["code", "n", "x", "S0001", " T0002 "],
    )
    # Inline strings, another column order, no x column.
    b = _xlsx(
        '<row r="1"><c r="A1" t="inlineStr"><is><t>n</t></is></c><c r="B1" t="inlineStr"><is><t>code</t></is></c></row>'
        '<row r="2"><c r="A2"><v>7.0</v></c><c r="B2" t="inlineStr"><is><t>S0003</t></is></c></row>',
        None,
    )
    for name, data in (("a.xlsx", a), ("b.xlsx", b)):
        with open(os.path.join(d, name), "wb") as fh:
            fh.write(data)
    schema = StructType([StructField("code", StringType()), StructField("n", IntegerType()), StructField("x", DoubleType())])
    rows = {(os.path.basename(r["source_file"]), r["sheet_row"]): (r["code"], r["n"], r["x"]) for r in read_workbooks(spark, d, schema).collect()}
    assert rows == {
        ("a.xlsx", 2): ("S0001", 4, 1.5),
        ("a.xlsx", 4): (" T0002 ", None, 2.0),
        ("b.xlsx", 2): ("S0003", 7, None),
    }


def test_long_sheets_pass_through_in_parts():
    """Rows are read one after another: memory does not grow with the sheet."""
    def peak(n: int) -> int:
        rows = "".join(f'<row r="{r}"><c r="A{r}"><v>{r}</v></c><c r="B{r}" t="s"><v>1</v></c></row>' for r in range(2, n + 2))
        book = _xlsx('<row r="1"><c r="A1" t="s"><v>0</v></c></row>' + rows, ["n", "other"])
        tracemalloc.start()
        assert sum(int(value) for _, value, missing in first_sheet_records(book, ["n", "x"]) if missing is None) == n * (n + 3) // 2
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most - len(book)

    assert peak(20_000) < peak(2_000) + 200_000
