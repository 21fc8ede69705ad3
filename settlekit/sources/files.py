"""Export files as numbered rows of text cells.

Both readers take a table of files with their bytes (``file_id``, ``file_name``, ``content``),
such as ``export_files`` lists from a folder. Delimited text is decoded and split by Spark
expressions; its lines are spread over all tasks before their cells are split. A workbook is
unpacked by one task, which its format bounds: a sheet has at most 1,048,576 rows.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlekit.functions.delimited import SEPARATORS, most_used, separator_of, separator_uses, split_cells, split_lines
from settlekit.sources.inbox import file_extension

# The upper 128 bytes as Latin-1 and as Windows-1256 characters.
_UPPER = bytes(range(128, 256))
_LATIN_1, _WINDOWS_1256 = _UPPER.decode("latin-1"), _UPPER.decode("cp1256")

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
ROWS_A_BATCH = 10_000


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` with its bytes; its path serves as file_id."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("path").alias("file_id"), F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"), "content")


def _named(files: DataFrame, *extensions: str) -> DataFrame:
    """Files of these extensions in any case, without the lock files of open documents."""
    return files.where(file_extension(F.col("file_name")).isin(*extensions) & ~F.col("file_name").startswith("~$"))


def read_delimited(files: DataFrame) -> DataFrame:
    """Lines of every .csv and .txt file: file_id, row_no, cells, encoding, separator and error.

    Text that is not valid UTF-8 is read as Windows-1256. The separator is the one that the
    whole file uses most outside quotes. A blank line has no cells. An empty file gives one row
    with an error and neither row number nor cells.
    """
    raw = F.col("content").cast("string")
    arabic = F.translate(F.decode("content", "ISO-8859-1"), _LATIN_1, _WINDOWS_1256)
    texts = _named(files, "csv", "txt").select("file_id", F.is_valid_utf8(raw).alias("utf8"), F.when(F.is_valid_utf8(raw), raw).otherwise(arabic).alias("text"))
    texts = texts.select("file_id", "utf8", F.regexp_replace("text", "^﻿", "").alias("text"))
    # A column beside an explode is computed once a line, so the separator of the whole text comes first.
    texts = texts.withColumn("separator", separator_of(F.col("text")))
    lines = texts.select("file_id", "utf8", "separator", F.posexplode_outer(split_lines(F.col("text"))).alias("row_no", "line"))
    return _with_cells(lines.repartition("file_id", "row_no"))


def _with_cells(lines: DataFrame) -> DataFrame:
    """Lines of files with known separators, split into cells; a null line stands for an empty file."""
    cells: Column = F.when(F.col("line") == "", F.array().cast("array<string>"))
    for separator in SEPARATORS:
        cells = cells.when(F.col("separator") == separator, split_cells(F.col("line"), separator))
    return lines.select(
        "file_id",
        "row_no",
        cells.alias("cells"),
        F.when(F.col("utf8"), "utf-8").otherwise("windows-1256").alias("encoding"),
        "separator",
        F.when(F.col("line").isNull(), "empty file").alias("error"),
    )


def read_delimited_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The same rows as :func:`read_delimited` for the files under ``folder``, each read by many tasks.

    Spark reads a file in ranges of bytes. A line break ends a line only where an even number of
    quotes comes before it, so each range counts its quotes, and a running sum over the ranges of
    a file tells every range whether it begins inside quotes and with which line. Lines end in LF
    or CRLF. Only a cell that holds line breaks itself is put together from several pieces.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    listed = _named(listed.select(F.col("_metadata.file_path").alias("file_id"), F.col("_metadata.file_name").alias("file_name")), "csv", "txt")
    pieces = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    pieces = pieces.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
        "value",
    )
    pieces = _named(pieces, "csv", "txt").drop("file_name")
    quotes = (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))).cast("long")
    before = Window.partitionBy("file_id", "start").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("quotes", quotes).withColumn("seen", F.coalesce(F.sum("quotes").over(before), F.lit(0)))
    pieces = pieces.withColumn("even", (F.col("seen") % 2 == 0).cast("int"))

    ranges = pieces.groupBy("file_id", "start").agg(
        F.sum("quotes").alias("quotes"), F.sum("even").alias("evens"), F.count("*").alias("n"), F.bool_and(F.is_valid_utf8("value")).alias("utf8")
    )
    earlier = Window.partitionBy("file_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("inside") == 0, F.col("evens")).otherwise(F.col("n") - F.col("evens"))
    ranges = ranges.withColumn("begun", begun).select(
        "file_id",
        "start",
        "inside",
        F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("first"),
        F.min("utf8").over(Window.partitionBy("file_id")).alias("utf8"),
    )
    placed = pieces.join(ranges, ["file_id", "start"]).withColumn("begins", (F.col("even") != F.col("inside")).cast("int"))
    so_far = Window.partitionBy("file_id", "start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("row_no", (F.col("first") + F.sum("begins").over(so_far) - 1).cast("int"))
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "at", "value"))), lambda p: p["value"]), "\n")
    lines = placed.groupBy("file_id", "row_no", "utf8").agg(whole.alias("raw"))
    arabic = F.translate(F.decode(F.col("raw").cast("binary"), "ISO-8859-1"), _LATIN_1, _WINDOWS_1256)
    text = F.regexp_replace(F.when(F.col("utf8"), F.col("raw")).otherwise(arabic), "\r$", "")
    lines = lines.select("file_id", "row_no", "utf8", F.when(F.col("row_no") == 0, F.regexp_replace(text, "^\ufeff", "")).otherwise(text).alias("line"))

    uses = lines.groupBy("file_id").agg(*[F.sum(n).alias(f"uses_{i}") for i, n in enumerate(separator_uses(F.col("line")))])
    separators = uses.select("file_id", most_used([F.col(f"uses_{i}") for i in range(len(SEPARATORS))]).alias("separator"))
    found = lines.join(separators, "file_id")
    empty = listed.join(separators, "file_id", "left_anti").select(
        "file_id", F.lit(None).cast("int").alias("row_no"), F.lit(True).alias("utf8"), F.lit(None).cast("string").alias("line"), F.lit(",").alias("separator")
    )
    return _with_cells(found.unionByName(empty))


def _text(node: ElementTree.Element | None) -> str:
    return "" if node is None else "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _column(reference: str) -> int:
    """Zero-based column of a cell reference such as AB12."""
    n = 0
    for letter in re.match("[A-Z]*", reference).group():
        n = n * 26 + ord(letter) - 64
    return n - 1


def sheet_rows(data: bytes) -> Iterator[list[str]]:
    """Rows of a workbook's first sheet, with blank rows and cells where the file leaves them out."""
    with zipfile.ZipFile(io.BytesIO(data)) as parts:
        sheet = ElementTree.fromstring(parts.read("xl/workbook.xml")).find(f"{_MAIN}sheets/{_MAIN}sheet")
        links = {r.get("Id"): r.get("Target") for r in ElementTree.fromstring(parts.read("xl/_rels/workbook.xml.rels"))}
        target = links[sheet.get(_RELATION)]
        shared = []
        if "xl/sharedStrings.xml" in parts.namelist():
            shared = [_text(s) for s in ElementTree.fromstring(parts.read("xl/sharedStrings.xml")).findall(f"{_MAIN}si")]
        done = 0
        with parts.open(target.lstrip("/") if target.startswith("/") else f"xl/{target}") as xml:
            for _, row in ElementTree.iterparse(xml):
                if row.tag != f"{_MAIN}row":
                    continue
                number = int(row.get("r") or done + 1)
                yield from ([] for _ in range(done + 1, number))
                cells: list[str] = []
                for c in row.findall(f"{_MAIN}c"):
                    cells += [""] * (_column(c.get("r") or "") - len(cells))
                    value = c.findtext(f"{_MAIN}v") or ""
                    cells.append(shared[int(value)] if c.get("t") == "s" and value else _text(c.find(f"{_MAIN}is")) or value)
                yield cells
                done = number
                row.clear()


def read_workbooks(files: DataFrame) -> DataFrame:
    """Rows of the first sheet of every .xlsx file: file_id, row_no, cells and error.

    A file that is no workbook, or has an empty first sheet, gives one row with an error and
    neither row number nor cells.
    """
    names = ["file_id", "row_no", "cells", "error"]

    def read(batches):
        for batch in batches:
            id_type = batch.schema.field(0).type

            def rows_of(key, rows, first, error=None):
                numbers = [None] if error else range(first, first + len(rows))
                columns = [[key] * len(numbers), numbers, [None] if error else rows, [error] * len(numbers)]
                types = [id_type, pa.int32(), pa.list_(pa.string()), pa.string()]
                return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

            for key, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                first, rows, error = 0, [], None
                try:
                    for cells in sheet_rows(content or b""):
                        rows.append(cells)
                        if len(rows) == ROWS_A_BATCH:
                            yield rows_of(key, rows, first)
                            first, rows = first + len(rows), []
                except (zipfile.BadZipFile, ElementTree.ParseError, AttributeError, LookupError, ValueError) as fault:
                    error = f"unreadable workbook: {type(fault).__name__}"
                if rows:
                    yield rows_of(key, rows, first)
                if error or not first + len(rows):
                    yield rows_of(key, [], 0, error or "empty sheet")

    kind = files.schema["file_id"].dataType.simpleString()
    return _named(files, "xlsx").select("file_id", "content").mapInArrow(read, f"file_id {kind}, row_no int, cells array<string>, error string")
