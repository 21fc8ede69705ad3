"""The worked reconciliation example: every status, the 0.1 boundary, both fan-outs, and the payout rule."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from settlekit.operators.dedup import dedup_collection_seqs, dedup_collections
from settlekit.operators.ledger import reconcile
from settlekit.operators.reports import report_kpis, snapshot_stats
from settlekit.schemas import COLLECTION_SCHEMA, ORDER_SCHEMA


def _orders(spark):
    base = {f.name: None for f in ORDER_SCHEMA.fields}
    rows = []
    spec = [
        ("1001", "Ilasouq", 200, 80, 20, 5, 15, "T1"),
        ("1002", "Ilasouq", 100, 40, 10, 0, 0, "T2"),
        ("1003", "Noon", 150, 60, 0, 0, 0, "T3"),
        ("1004", "Trendyol", 120, 50, 0, 0, 0, "T4"),
        ("1005", "Trendyol", 90, 30, 0, 0, 0, "T5"),
        ("1006", "Noon", 50, 20, 0, 0, 0, "T6"),
        ("1007", "Noon", 50, 20, 0, 0, 0, "T7"),
        ("404-1008", "Amazon", 80, 0, 12, 0, 0, "T8"),
    ]
    for i, (oid, plat, price, cost, ship, comm, tax, trk) in enumerate(spec, 1):
        r = dict(base, seq=i, snapshot_id=1, order_id=oid, platform=plat, account_name="", price=D(price), cost=D(cost),
                 shipping=D(ship), cod_fee=D(0), commission=D(comm), tax=D(tax), discount_value=D(0), tracking_number=trk,
                 source_file="f")
        rows.append(tuple(r[f.name] for f in ORDER_SCHEMA.fields))
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def _collections(spark):
    d5, d6, d7 = dt.date(2026, 2, 5), dt.date(2026, 2, 6), dt.date(2026, 2, 7)
    spec = [
        (1, "1001", 200, 14, 186, d5, False),
        (2, "1001", 200, 14, 186, d5, False),
        (3, "1003", 40, 0, 40, d5, False),
        (4, "1003", 40, 0, 40, None, False),
        (5, "1004", 120, 0, -120, d6, True),
        (6, "1005", 90, 0, 90, d5, False),
        (7, "1005", 90, 0, -90, d7, True),
        (8, "1006", "50.10", 0, "50.10", d5, False),
        (9, "1007", "50.11", 0, "50.11", None, False),
        (10, "1007", "50.11", 0, "50.11", d7, False),
        (11, "404-1008", "21.85", 0, "-21.85", d6, False),
        (12, "9999", 30, 0, 30, d6, False),
    ]
    base = {f.name: None for f in COLLECTION_SCHEMA.fields}
    rows = []
    for seq, oid, gross, fee, net, day, ret in spec:
        r = dict(base, seq=seq, snapshot_id=1, order_id=oid, original_amount=D(str(gross)), collection_fee=D(fee),
                 collected_amount=D(str(net)), collection_date=day, is_return=ret, platform="x")
        rows.append(tuple(r[f.name] for f in COLLECTION_SCHEMA.fields))
    return spark.createDataFrame(rows, COLLECTION_SCHEMA)


def test_golden_ledger(spark):
    orders, colls = _orders(spark), _collections(spark)
    kept = dedup_collections(colls)
    assert sorted(r.seq for r in kept.collect()) == [1, 3, 4, 5, 6, 7, 8, 9, 11, 12]
    scans = spark.createDataFrame([("1005",), ("T5",)], "tracking_id string")
    led = {r.order_id: r for r in reconcile(orders, kept, scans).collect()}
    expect = {
        "1001": (D("186"), D("0"), D("52"), "paid", 0),
        "1002": (D("0"), D("0"), D("-50"), "unpaid", 0),
        "1003": (D("80"), D("0"), D("20"), "paid", 0),
        "1004": (D("0"), D("120"), D("-170"), "returned", 0),
        "1005": (D("90"), D("90"), D("-30"), "paid", 1),
        "1006": (D("50.10"), D("0"), D("30.10"), "paid", 0),
        "1007": (D("50.11"), D("0"), D("30.11"), "overpaid", 0),
        "404-1008": (D("-21.85"), D("0"), D("-33.85"), "paid", 0),
    }
    for oid, (coll, ret, profit, status, flag) in expect.items():
        r = led[oid]
        assert (r.collected_amount, r.returned_amount, r.net_profit, r.status, r.physical_receipt_flag) == (
            coll, ret, profit, status, flag
        ), oid
    k = report_kpis(reconcile(orders, kept, scans)).first()
    assert (k.total_expected, k.total_collected, k.total_fees, k.total_returned, k.total_net_profit, k.collection_rate) == (
        D("840.00"), D("434.36"), D("14.00"), D("210.00"), D("-151.64"), D("51.7")
    )
    s = snapshot_stats(orders, kept).first()
    assert (s.orders, s.collections, s.total_collected, s.collection_rate) == (8, 10, D("254.36"), D("30.3"))


def _walk(rows):
    """The payout rule replayed row by row, as written."""
    kept = []
    for seq, key, day, net in sorted(rows):
        if net is not None and any(
            k[1] == key and k[3] is not None and abs(k[3] - net) < D("0.001") and (k[2] is None or k[2] == day) for k in kept
        ):
            continue
        kept.append((seq, key, day, net))
    return sorted(k[0] for k in kept)


def test_payout_rule_matches_row_by_row_walk(spark):
    rng = random.Random(7)
    days = [None, dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
    nets = [None, D("10.0000"), D("10.0005"), D("10.0009"), D("10.0014"), D("10.0018"), D("10.0100"), D("-3.0000"),
            D("9.9991"), D("9.9995"), D("9.9999"), D("11.0004"), D("10.9998"), D("-2.9995"), D("-3.0004"), D("0.0003"),
            D("-0.0004")]
    base = {f.name: None for f in COLLECTION_SCHEMA.fields}
    rows, walk_rows = [], []
    for seq in range(1, 600):
        oid = rng.choice(["A", "B", " A"])
        ret = rng.random() < 0.3
        day = rng.choice(days)
        net = rng.choice(nets)
        r = dict(base, seq=seq, snapshot_id=rng.choice([1, 2]), order_id=oid, collected_amount=net,
                 collection_date=day, is_return=ret, original_amount=D(0), collection_fee=D(0), platform="p")
        rows.append(tuple(r[f.name] for f in COLLECTION_SCHEMA.fields))
        walk_rows.append((seq, (r["snapshot_id"], oid, ret), day, net))
    df = spark.createDataFrame(rows, COLLECTION_SCHEMA)
    got = sorted(r.seq for r in dedup_collections(df).collect())
    assert got == _walk(walk_rows)
    again = sorted(r.seq for r in dedup_collections(dedup_collections(df)).collect())
    assert again == got


def test_long_chains_of_near_payouts(spark):
    """A million made-up nets, each 0.0005 from the next: every second one is a payment of its own."""
    rows = spark.range(1_000_000).select(
        F.lit(1).alias("snapshot_id"), F.lit("A").alias("order_id"), F.lit(False).alias("is_return"), F.col("id").alias("seq"),
        (F.col("id") * F.lit(D("0.0005"))).cast("decimal(18,4)").alias("collected_amount"), F.lit(dt.date(2026, 1, 1)).alias("collection_date"),
    )
    kept = dedup_collection_seqs(rows).agg(F.count("*"), F.count_if(F.col("seq") % 2 == 1), F.countDistinct("seq")).first()
    assert tuple(kept) == (500_000, 0, 500_000)


def test_undated_payouts_block_dated_ones_only_while_kept(spark):
    """Chains in random order over few near nets, dated and not, against the row-by-row walk."""
    rng = random.Random(11)
    days = [None, None, dt.date(2026, 1, 1), dt.date(2026, 1, 2)]
    rows = [(1, rng.choice("AB"), False, seq, D(rng.randint(-120, 120)) / 10_000, rng.choice(days)) for seq in range(700)]
    schema = "snapshot_id long, order_id string, is_return boolean, seq long, collected_amount decimal(18,4), collection_date date"
    got = sorted(r.seq for r in dedup_collection_seqs(spark.createDataFrame(rows, schema)).collect())
    assert got == _walk([(seq, (snap, oid, ret), day, net) for snap, oid, ret, seq, net, day in rows])
