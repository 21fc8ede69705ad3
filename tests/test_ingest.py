"""Loading a made-up inbox: every expected row is worked out by hand from the feed rules."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from settlekit.plans import inbox as jobs
from settlekit.sources import feeds

AMAZON_ID = "402-1111111-2222222"
# Made-up export lines.
FILES = {
    "amazon_transactions.csv": [
        ["التاريخ", "رقم الطلب", "نوع المعاملة", "رسوم المنتج", "أخرى", "رسوم أمازون", "الإجمالي", "sku", "وصف"],
        ["2026-12-20", AMAZON_ID, "مبلغ الطلب", "100.00", "5.00", "-10.00", "95.00", "SKU-1", "Order Item - Silk Scarf"],
        ["2026-12-20", AMAZON_ID, "خدمات الشحن", "0", "0", "0", "-7.50", "", ""],
        ["2026-12-21", AMAZON_ID, "رسوم أخرى", "0", "0", "0", "-2.00", "", ""],
    ],
    "product_costs_[Najd].csv": [["SKU", "Product Name", "Unit Cost"], [" SKU-01001 ", "Silk Scarf", "1,234.50"], ["", "Oud Oil", "10"]],
    "~$product_costs.csv": [["SKU", "Product Name", "Unit Cost"], ["SKU-9", "Lock file", "1"]],
    "noon_orders.csv": [
        ["order_nr", "order_received_at", "title", "quantity", "total_price"],
        ["NSA77,1", "2026-12-22", "Prayer Mat", "2", "50"],
        ['"NSA78,""2026-12-23"",Oud,1,""1,250"""'],
    ],
}


@pytest.fixture(scope="module")
def inbox(spark):
    when = dt.datetime(2026, 12, 28)
    files = [(i, name, "csv", 10, when, None) for i, name in enumerate(FILES)]
    rows = [(i, n, cells) for i, lines in enumerate(FILES.values()) for n, cells in enumerate(lines)]
    return (
        spark.createDataFrame(files, "file_id long, file_name string, extension string, size_bytes long, modified_at timestamp, upload_account string"),
        spark.createDataFrame(rows, "file_id long, row_no int, cells array<string>"),
    )


def test_amazon_lines_fold_into_one_order_and_one_collection(inbox):
    order = feeds.amazon_orders(*inbox).collect()
    assert [(r.order_id, r.price, r.commission, r.shipping, r.order_date, r.items_summary) for r in order] == [
        (AMAZON_ID, Decimal("105.0000"), Decimal("12.0000"), Decimal("12.0000"), dt.date(2026, 12, 20), "Silk Scarf")
    ]
    paid = feeds.amazon_collections(*inbox).collect()
    assert [(r.order_id, r.collected_amount, r.original_amount, r.collection_date) for r in paid] == [
        (AMAZON_ID, Decimal("85.5000"), Decimal("85.5000"), dt.date(2026, 12, 20))
    ]


def test_ingest_loads_every_feed_once_and_no_lock_file(inbox):
    box = jobs.ingest_inbox_frames(*inbox, 61, dt.date(2026, 12, 28))
    auto = "AUTO-" + hashlib.md5(b"Oud Oil").hexdigest()[:8].upper()
    assert {(r.sku, r.product_name, r.cost) for r in box.costs.collect()} == {
        ("SKU-01001", "Silk Scarf", Decimal("1234.5000")),
        (auto, "Oud Oil", Decimal("10.0000")),
    }
    orders = {r.order_id: (r.snapshot_id, r.platform, r.price, r.source_file) for r in box.orders.collect()}
    assert orders == {
        AMAZON_ID: (61, "Amazon", Decimal("105.0000"), "amazon_transactions.csv"),
        "NSA77": (61, "Noon", Decimal("50.0000"), "noon_orders.csv"),
        "NSA78": (61, "Noon", Decimal("1250.0000"), "noon_orders.csv"),
    }
    assert "~$product_costs.csv" in {r.file_name for r in box.rejects.collect()}


def test_ingest_equals_the_separate_feeds(spark, small_dir):
    files, rows = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("feed_files", "feed_rows"))
    box = jobs.ingest_inbox_frames(files, rows, 61, dt.date(2026, 12, 28))
    apart = [job(spark, small_dir).count() for job in (jobs.noon_orders, jobs.trendyol_orders, jobs.amazon_orders, jobs.salla_orders, jobs.website_orders)]
    assert box.orders.count() == sum(apart)


def test_lines_of_one_large_export_are_shared_out(spark):
    # One made-up export that arrives in a single partition.
    rows = spark.range(0, 50_000, 1, 1).select(F.lit(1).cast("long").alias("file_id"), F.col("id").cast("int").alias("row_no"), F.array(F.col("id").cast("string")).alias("cells"))
    context = spark.createDataFrame([(1, "Noon", None)], "file_id long, order_feed string, settlement_feed string")
    lines = jobs._lines_by_feed(rows, context)
    sizes = [r["count"] for r in lines.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 50_000 and max(sizes) <= jobs.LINES_PER_FILE
