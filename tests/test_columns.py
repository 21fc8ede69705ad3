"""Columns found in files of known and unknown layout, the alias loaders and the file report, on made-up files."""

from __future__ import annotations

import datetime as dt

import pytest

from settlekit.sources import generic

FILES = {
    (1, "Noon [Main].csv"): [["order_nr", "total_price", "payment"], ["NSA1", "10", "9"]],
    (2, "sales.csv"): [["Order ID", "Order Date", "Price", "Shipping"], ["A1", "2026-01-02", "12.5", "3"], ["A1", "2026-01-03", "7", ""], ["A2", "", "5", ""]],
    (3, "letter.csv"): [["hello"]],
}


@pytest.fixture(scope="module")
def inbox(spark):
    at = dt.datetime(2026, 1, 3)
    files = [(i, name, "csv", 9, at, None) for i, name in FILES]
    rows = [(i, n, cells) for (i, _), lines in FILES.items() for n, cells in enumerate(lines)]
    schema = "file_id long, file_name string, extension string, size_bytes long, modified_at timestamp, upload_account string"
    return spark.createDataFrame(files, schema), spark.createDataFrame(rows, "file_id long, row_no int, cells array<string>")


def test_columns_by_keyword_and_by_alias(inbox):
    found = {(r.file_id, r.loader, r.field): (r.layout, r.position) for r in generic.resolve_columns(*inbox).collect()}
    assert found[1, "orders", "price"] == ("Noon", 1)
    assert found[1, "collections", "id"] == ("Noon", 0)
    assert found[1, "collections", "amount"] == ("Noon", 2)
    assert found[1, "collections", "date"] == ("Noon", None)
    assert [found[2, "profile", f][1] for f in ("order_id", "order_date", "price", "shipping", "cost")] == [0, 1, 2, 3, None]
    assert not any(file == 2 and loader != "profile" for file, loader, _ in found)


def test_orders_of_unknown_layout(inbox):
    rows = {(r.file_id, r.order_id): (str(r.order_date), float(r.price)) for r in generic.generic_orders(*inbox, 1, 2026).collect()}
    assert rows[2, "A1"] == ("2026-01-02", 12.5)
    assert (2, "A2") not in rows


def test_file_report(inbox):
    issues = {(r.file_id, r.issue): r.detail for r in generic.validate_files(*inbox).collect()}
    assert issues[2, "duplicate order ids"] == "1"
    assert issues[2, "missing optional field"] == "cost"
    assert (2, "missing required field") not in issues
    assert issues[3, "missing required field"] == "order_id, order_date, price"
    assert (3, "empty") in issues
