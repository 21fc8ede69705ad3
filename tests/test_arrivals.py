"""Arrival numbers across batches, weeks and repeated loads. All files and lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

from settlekit.operators.arrivals import next_number, number_rows
from settlekit.plans import inbox as jobs


def _numbers(spark, rows, book):
    table = spark.createDataFrame(rows, "batch string, file string, row_no int").repartition(3)
    return {tuple(r[c] for c in ("batch", "file", "row_no")): r["seq"] for r in number_rows(table, ["file", "row_no"], ["file", "row_no"], book, 8).collect()}


def test_batches_one_by_one_equal_all_at_once(spark, tmp_path):
    first = [("1", "b", 0), ("1", "b", 3), ("1", "a", 5)]
    second = [("2", "a", 5), ("2", "a", 0)]
    want = {("1", "a", 5): 8, ("1", "b", 0): 9, ("1", "b", 3): 10, ("2", "a", 0): 11, ("2", "a", 5): 12}
    assert _numbers(spark, first + second, str(tmp_path / "at_once")) == want
    book = str(tmp_path / "apart")
    apart = _numbers(spark, first, book)
    apart |= _numbers(spark, second, book)
    assert apart == want
    # A batch that comes again, with one more line, keeps its numbers and moves no others.
    again = _numbers(spark, [*first, ("1", "a", 0)], book)
    assert again == {k: v for k, v in want.items() if k[0] == "1"} | {("1", "a", 0): 13}
    assert _numbers(spark, second, book) == {k: v for k, v in want.items() if k[0] == "2"}


def test_a_load_that_dies_before_its_claim_leaves_no_trace(spark, tmp_path):
    book = str(tmp_path / "book")
    _numbers(spark, [("1", "a", 0)], book)
    spark.createDataFrame([("2", "a", 0, 99)], "batch string, file string, row_no int, seq long").write.parquet(f"{book}/numbers/dead")
    assert _numbers(spark, [("2", "a", 0)], book) == {("2", "a", 0): 9}


def test_weeks_and_batches_never_share_a_payout_number(spark, tmp_path):
    when = dt.datetime(2026, 12, 28)
    names = ["noon statement 1.csv", "noon statement 2.csv"]
    files = spark.createDataFrame([(i, n, None, when) for i, n in enumerate(names)], "file_id long, file_name string, upload_account string, modified_at timestamp")
    lines = [["order_nr", "payment", "date"], ["N-1", "5", "2026-01-01"], ["N-2", "6", "2026-01-01"]]
    rows = spark.createDataFrame([(f, i, c) for f in range(2) for i, c in enumerate(lines)], "file_id long, row_no int, cells array<string>")
    book = str(tmp_path / "book")

    def load(file_id, week):
        box = jobs.ingest_inbox_frames(files.where(f"file_id = {file_id}"), rows.where(f"file_id = {file_id}"), week, when.date(), book)
        return [r["seq"] for r in box.collections.orderBy("seq").collect()]

    one, other, next_week = load(0, 61), load(1, 61), load(0, 62)
    assert one < other < next_week and len({*one, *other, *next_week}) == 6
    assert load(0, 61) == one


def test_numbers_continue_the_history(spark, small_dir):
    got = jobs.number_arrivals(spark, small_dir)
    start = next_number(*[spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("shop_orders", "payouts")])
    files = {r["file_id"]: (r["modified_at"].date(), r["file_name"]) for r in spark.read.parquet(f"{small_dir}/feed_files.parquet").collect()}
    rows = sorted(got.collect(), key=lambda r: r["seq"])
    assert [r["seq"] for r in rows] == list(range(start, start + len(rows)))
    order = [(r["arrival_date"], files[r["file_id"]][1], r["file_id"], r["row_no"]) for r in rows]
    assert order == sorted(order) and all(r["arrival_date"] == files[r["file_id"]][0] for r in rows)
