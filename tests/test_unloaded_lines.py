"""Statement lines that became no collection are listed, and nothing else."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from settlekit.plans import inbox

# Made-up statements: a good one with a zero line, a blank line and a total, and one whose columns are not known.
STATEMENTS = {
    (1, "Noon statement [Main].csv"): [
        ["order_nr", "payment", "date"],
        ["NSA1 x", "10.5", "2026-01-02"],
        ["NSA2", "0", "2026-01-02"],
        [" ", None],
        ["Total", "", ""],
        ["NSA3", "-4", "2026-01-02"],
    ],
    (2, "tamara.csv"): [["preamble"], ["number", "sum"], ["7", "12"]],
    (3, "notes.csv"): [["a"], ["b"]],
}


def test_lines_of_made_up_statements(spark, tmp_path):
    at = dt.datetime(2026, 1, 3)
    files = [(i, name, "csv", 9, at, None) for i, name in STATEMENTS]
    rows = [(i, n, cells) for (i, _), lines in STATEMENTS.items() for n, cells in enumerate(lines)]
    schema = "file_id long, file_name string, extension string, size_bytes long, modified_at timestamp, upload_account string"
    spark.createDataFrame(files, schema).write.parquet(f"{tmp_path}/feed_files.parquet")
    spark.createDataFrame(rows, "file_id long, row_no int, cells array<string>").write.parquet(f"{tmp_path}/feed_rows.parquet")
    got = {(r.file_id, r.row_no): (r.settlement_feed, r.cells, r.reason) for r in inbox.unloaded_payout_lines(spark, str(tmp_path)).collect()}
    assert {k: v[0] for k, v in got.items()} == {(1, 2): "Noon", (1, 4): "Noon", (2, 2): "Tamara"}
    assert got[1, 4][1:] == (["Total", "", ""], "total line")
    assert got[1, 2][2] != got[2, 2][2]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loaded_and_listed_lines_are_all_lines(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    listed = inbox.unloaded_payout_lines(spark, tables).select("file_id", "row_no", "settlement_feed").collect()
    assert len({(r.file_id, r.row_no) for r in listed}) == len(listed)
    feeds = {r.file_id: r.settlement_feed for r in inbox.classify_settlement_files(spark, tables).collect()}
    tops = {r.file_id: r.header_row for r in inbox.locate_header(spark, tables).collect()}
    rows = spark.read.parquet(f"{tables}/feed_rows.parquet").where(F.exists("cells", lambda c: F.trim(F.translate(c, "\t\r\n", "   ")) != ""))
    data = {(r.file_id, r.row_no) for r in rows.select("file_id", "row_no").collect() if r.file_id in feeds and r.row_no > tops.get(r.file_id, -1)}
    loaded = set()
    for feed in ("tabby", "smsa", "salla", "noon", "trendyol", "tamara", "website"):
        loaded |= {(r.file_id, r.row_no) for r in getattr(inbox, f"{feed}_collections")(spark, tables).select("file_id", "row_no").collect()}
    rest = {(r.file_id, r.row_no) for r in listed}
    assert not rest & loaded and rest | loaded <= data
    assert {feeds[f] for f, _ in data - rest - loaded} <= {"Amazon"}
