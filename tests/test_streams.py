"""Streams stopped and restarted from their checkpoint give the batch result, with no row counted twice."""

from __future__ import annotations

import datetime as dt
import tempfile
import time
from decimal import Decimal as D

from pyspark.sql import functions as F

from settlekit.operators.dedup import dedup_collections
from settlekit.operators.ledger import collection_rollup
from settlekit.operators.returns import register_returns
from settlekit.plans import streams
from settlekit.schemas import COLLECTION_SCHEMA
from settlekit.streaming import stateful as S

SCAN_SCHEMA = "seq long, tracking_id string, scanned_at timestamp, action string, notes string"


def test_scan_stream_restart(spark):
    # Scan rows made up for the test.
    ts = dt.datetime(2026, 1, 1)
    batches = [
        [(1, " A", ts, "add", None), (2, "B", ts, "add", None), (3, " ", ts, "add", None)],
        [(4, "A", ts, "add", None), (5, "B", ts, "remove", None)],
        [(6, "B", ts, "add", None), (7, "C", ts, "add", None), (8, "A", ts, "add", None)],
    ]
    root = tempfile.mkdtemp(prefix="scan-stream-")
    src, out, ckpt = f"{root}/src", f"{root}/out", f"{root}/ckpt"
    schema = spark.createDataFrame([], SCAN_SCHEMA).schema
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCAN_SCHEMA).coalesce(1).write.parquet(f"{src}/part{i}")
        for q in S.start_return_scans(spark, f"{src}/part*", out, ckpt, schema):
            q.awaitTermination()
    got = sorted(tuple(r) for r in S.registered_scans(spark, out).collect())
    everything = spark.createDataFrame([r for b in batches for r in b], SCAN_SCHEMA)
    want = sorted(
        tuple(r) for r in register_returns(everything).registered.select("tracking_id", "first_seq", "first_scanned_at", "repeat_count").collect()
    )
    assert got == want


def test_payout_stream_restart(spark):
    # Payout rows made up for the test: a repeat in a later batch, a null date and a null net.
    d1 = dt.date(2026, 1, 1)
    base = {f.name: None for f in COLLECTION_SCHEMA.fields}

    def row(seq, oid, net, day, ret=False):
        r = dict(base, seq=seq, snapshot_id=1, order_id=oid, original_amount=D(1), collection_fee=D(0),
                 collected_amount=None if net is None else D(net), collection_date=day, is_return=ret, platform="p")
        return tuple(r[f.name] for f in COLLECTION_SCHEMA.fields)

    batches = [
        [row(1, "A", "10", None), row(2, "B", "5", d1)],
        [row(3, "A", "10.0005", d1), row(4, "B", "5", d1), row(5, "B", None, d1)],
        [row(6, "A", "-10", d1, True), row(7, "B", "5.002", d1)],
    ]
    root = tempfile.mkdtemp(prefix="payout-stream-")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, COLLECTION_SCHEMA).coalesce(1).write.parquet(f"{root}/src/part{i}")
        S.start_payout_rollup(spark, f"{root}/src/part*", f"{root}/out", f"{root}/ckpt", COLLECTION_SCHEMA).awaitTermination()
    cols = ["snapshot_id", "order_id", "original_collected", "total_collection_fee", "collected_amount", "returned_amount",
            "transaction_count", "return_count", "last_collection_date"]
    got = sorted(tuple(r) for r in S.payout_rollup(spark, f"{root}/out").select(*cols).collect())
    everything = spark.createDataFrame([r for b in batches for r in b], COLLECTION_SCHEMA)
    want = sorted(tuple(r) for r in collection_rollup(dedup_collections(everything)).select(*cols).collect())
    assert got == want


def test_payout_stream_of_many_orders(spark, tmp_path):
    """Made-up payouts of 300,000 orders, all repeated in a second batch within the tolerance."""
    fields = {"snapshot_id": "1", "order_id": "string(id)", "original_amount": "2", "collection_fee": "1", "is_return": "false"}
    begun = time.monotonic()
    for i, net in enumerate(("1.0000", "1.0005")):
        values = fields | {"seq": f"id + {i * 300_000}", "collected_amount": net, "collection_date": "date'2026-01-01'"}
        columns = [F.expr(values.get(f.name, "null")).cast(f.dataType).alias(f.name) for f in COLLECTION_SCHEMA.fields]
        spark.range(300_000).select(*columns).write.parquet(f"{tmp_path}/src/part{i}")
        S.start_payout_rollup(spark, f"{tmp_path}/src/part*", f"{tmp_path}/out", f"{tmp_path}/ckpt", COLLECTION_SCHEMA).awaitTermination()
    totals = S.payout_rollup(spark, f"{tmp_path}/out").agg(F.count("*"), F.sum("collected_amount"), F.max("transaction_count")).first()
    assert totals == (300_000, D(300_000), 1)
    assert time.monotonic() - begun < 90


def test_scan_stream_of_many_ids(spark, tmp_path):
    """Made-up scans of 300,000 ids, scanned again in a second batch."""
    begun = time.monotonic()
    for i in range(2):
        scans = spark.range(300_000).selectExpr(
            f"id + {i * 300_000} AS seq", "string(id) AS tracking_id", "timestamp'2026-01-01' AS scanned_at", "'add' AS action", "'' AS notes"
        )
        scans.write.parquet(f"{tmp_path}/src/part{i}")
        for q in S.start_return_scans(spark, f"{tmp_path}/src/part*", f"{tmp_path}/out", f"{tmp_path}/ckpt", scans.schema):
            q.awaitTermination()
    found = S.registered_scans(spark, f"{tmp_path}/out").agg(F.count("*"), F.max("first_seq"), F.min("repeat_count")).first()
    assert found == (300_000, 299_999, 1)
    assert time.monotonic() - begun < 90


def test_streams_read_single_files_and_folders_of_parts(spark, small_dir, tmp_path):
    """Tables written by Spark are folders; both forms give the batch result."""
    for name in ("return_scans", "payouts", "feed_files", "feed_rows", "run_snapshots"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(2).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    for job in (streams.stream_return_scans, streams.stream_payout_rollup):
        assert rows(job(spark, str(tmp_path))) == rows(job(spark, small_dir)) != []
    assert rows(streams.stream_inbox_ingest(spark, str(tmp_path))) == rows(streams.stream_inbox_ingest(spark, small_dir))
