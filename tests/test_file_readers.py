"""Export files read back as rows of cells: made-up files with known cells, and whole tables of files."""

from __future__ import annotations

import csv
import io
import random
import time
import zipfile

from pyspark.sql import functions as F

from settlekit.plans import inbox as jobs
from settlekit.sources.files import export_files, read_delimited, read_delimited_folder, read_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _rows(table):
    return {(r["file_id"], r["row_no"]): r["cells"] for r in table.collect()}


def test_delimited_cells(spark):
    # Made-up exports: quoting, line breaks in cells, blank lines, both encodings, all separators.
    files = [
        (1, "a.csv", b'\xef\xbb\xbfid,note\r\n1,"two\r\nlines, ""quoted"""\r\n\r\n2,\r\n'),
        (2, "b.TXT", "رقم;اسم\n7;عود | x1".encode("cp1256")),
        (3, "c.csv", b'"a"\t"1,5"\n"b"\t"2,5,6"\n'),
        (4, "d.txt", b"x|y|\n|5\" tube|z"),
        (5, "e.csv", b""),
        (6, "~$a.csv", b"1,2"),
        (7, "f.pdf", b"1,2"),
        (8, "g.csv", None),
    ]
    got = read_delimited(spark.createDataFrame(files, "file_id long, file_name string, content binary"))
    assert _rows(got) == {
        (1, 0): ["id", "note"],
        (1, 1): ["1", 'two\r\nlines, "quoted"'],
        (1, 2): [],
        (1, 3): ["2", ""],
        (2, 0): ["رقم", "اسم"],
        (2, 1): ["7", "عود | x1"],
        (3, 0): ["a", "1,5"],
        (3, 1): ["b", "2,5,6"],
        (4, 0): ["x", "y", ""],
        (4, 1): ["", '5" tube', "z"],
        (5, None): None,
        (8, None): None,
    }


def test_long_files_take_time_in_proportion(spark):
    """A made-up file of 100,000 lines: work on the whole text is done once, not once a line."""
    text = "id;note\n" + "".join(f'{n};"a, b"\n' for n in range(1, 100_000))
    begun = time.monotonic()
    got = read_delimited(spark.createDataFrame([(1, "a.csv", text.encode())], "file_id long, file_name string, content binary"))
    assert got.where("separator = ';' AND size(cells) = 2").agg(F.count("*"), F.max("row_no")).first() == (100_000, 99_999)
    assert time.monotonic() - begun < 60


def test_files_read_in_ranges(spark, tmp_path):
    """Made-up files, cut into ranges of a few hundred bytes, equal the same files read whole."""
    rng = random.Random(5)
    cells = ["", "7", "عود", 'say ""oud""', "two\nlines", "\r\n\r\n,", "; | ;", "a longer text in a cell"]
    for n, (separator, end, encoding) in enumerate([(",", "\n", "utf-8-sig"), (";", "\r\n", "cp1256"), ("\t", "\n", "utf-8")]):
        line = lambda: separator.join(f'"{c}"' if rng.random() < 0.9 else "x" for c in rng.choices(cells, k=rng.randint(1, 5)))
        lines = [line() if rng.random() < 0.9 else "" for _ in range(400)]
        (tmp_path / f"{n}.csv").write_bytes((end.join(lines) + rng.choice(["", end])).encode(encoding))
    (tmp_path / "empty.txt").write_bytes(b"")
    (tmp_path / "~$1.csv").write_bytes(b"1,2")
    sizes = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "0"}
    try:
        for key, value in sizes.items():
            spark.conf.set(key, value)
        ranges = spark.read.text(str(tmp_path)).rdd.getNumPartitions()
        rows = [sorted(map(str, t.withColumn("file_id", F.regexp_extract("file_id", "[^/]*$", 0)).collect())) for t in (read_delimited_folder(spark, str(tmp_path)), read_delimited(export_files(spark, str(tmp_path))))]
    finally:
        for key in sizes:
            spark.conf.unset(key)
    assert ranges > 20 and len(rows[0]) > 1000
    assert rows[0] == rows[1]


def _workbook(sheet: str) -> bytes:
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as parts:
        parts.writestr("xl/worksheets/sheet1.xml", f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1"><v>0</v></c></row></sheetData></worksheet>')
        parts.writestr("xl/worksheets/sheet2.xml", f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>")
        parts.writestr("xl/sharedStrings.xml", f"<sst {MAIN}><si><t>id</t></si><si><r><t>pri</t></r><r><t>ce</t></r></si></sst>")
        parts.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{OFFICE}"><sheets><sheet name="data" r:id="r2"/><sheet name="other" r:id="r1"/></sheets></workbook>')
        parts.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="r1" Target="worksheets/sheet1.xml"/><Relationship Id="r2" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        )
    return packed.getvalue()


def test_workbook_cells(spark):
    # Made-up workbooks: the first sheet is not the first part, and blank rows and cells are left out.
    sheet = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
        '<row r="3"><c r="B3" t="inlineStr"><is><t>عود</t></is></c><c r="AA3"><v>12.5</v></c></row>'
    )
    files = [(1, "a.xlsx", _workbook(sheet)), (2, "b.XLSX", b"no zip"), (3, "c.xlsx", _workbook("")), (4, "d.xlsx", None), (5, "~$a.xlsx", b"")]
    got = read_workbooks(spark.createDataFrame(files, "file_id long, file_name string, content binary"))
    assert _rows(got) == {
        (1, 0): ["id", "", "price"],
        (1, 1): [],
        (1, 2): ["", "عود", *[""] * 24, "12.5"],
        (2, None): None,
        (3, None): None,
        (4, None): None,
    }


def test_delimited_tables_equal_the_csv_module(spark, mid_dir):
    files = {r["file_id"]: bytes(r["content"]) for r in spark.read.parquet(f"{mid_dir}/raw_exports.parquet").collect()}
    got = jobs.read_delimited(spark, mid_dir).collect()
    assert {r["file_id"] for r in got} <= set(files)
    found: dict = {}
    for r in got:
        found.setdefault((r["file_id"], r["encoding"], r["separator"]), {})[r["row_no"]] = r["cells"]
    for (file_id, encoding, separator), rows in found.items():
        text = files[file_id].decode("utf-8-sig" if encoding == "utf-8" else "cp1256")
        want = list(csv.reader(io.StringIO(text, newline=""), delimiter=separator))
        assert [rows[i] for i in range(len(want))] == want
        assert len(rows) == max(1, len(want))
        widths = [len(cells) for cells in want]
        if len(want) > 10:
            assert max(set(widths), key=widths.count) > 2


def test_every_workbook_is_read(spark, mid_dir):
    books = spark.read.parquet(f"{mid_dir}/raw_exports.parquet").where("file_name LIKE '%.xlsx' AND file_name NOT LIKE '~$%'")
    rows = jobs.read_workbooks(spark, mid_dir)
    assert rows.select("file_id").distinct().count() == books.count()
    assert rows.where("error IS NULL AND size(cells) > 2").count() > 0.5 * rows.count()
