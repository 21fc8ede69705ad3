"""Cleansing functions on hand-made export cells, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from settlekit.functions.amounts import amazon_order_id, clean_amounts, noon_order_id, numeric_order_id
from settlekit.functions.dates import add_calendar, clean_dates
from settlekit.functions.items import explode_items, items_from_json
from settlekit.functions.text import assign_auto_sku, normalise_text
from settlekit.operators.costing import match_item_costs
from settlekit.operators.returns import register_returns
from settlekit.sources.feeds import unwrap_branch
from settlekit.sources.inbox import repair_wrapped_lines


def _one(spark, value, expr):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")).first().o


def test_dates(spark):
    assert _one(spark, "3/2/2026", lambda c: clean_dates(c, "collections")) == dt.date(2026, 2, 3)
    assert _one(spark, "02/13/2026", lambda c: clean_dates(c, "collections")) == dt.date(2026, 2, 13)
    assert _one(spark, "02/13/2026", lambda c: clean_dates(c, "orders")) is None
    assert _one(spark, "2/3/2026 1:05:00 PM", lambda c: clean_dates(c, "collections")) == dt.date(2026, 2, 3)
    assert _one(spark, "31/02/2026", lambda c: clean_dates(c, "collections")) is None
    assert _one(spark, "02.12.2026 17:53 UTC", lambda c: clean_dates(c, "orders")) == dt.date(2026, 12, 2)
    assert _one(spark, "2026-12-14T05:00:00Z", lambda c: clean_dates(c, "orders")) == dt.date(2026, 12, 14)
    assert _one(spark, '="2026-1-5"', lambda c: clean_dates(c, "orders")) == dt.date(2026, 1, 5)


def test_amounts_and_ids(spark):
    assert _one(spark, "1,200.50 SAR", clean_amounts) == D("1200.5000")
    assert _one(spark, "n/a", clean_amounts) == D("0")
    assert _one(spark, "٩٩.٠٠", clean_amounts) == D("99.0000")
    assert _one(spark, "00123.0", numeric_order_id) == "123"
    assert _one(spark, "nan", numeric_order_id) is None
    assert _one(spark, "NS_A-1,x", noon_order_id) == "NSA-1"
    assert _one(spark, "12345", amazon_order_id) is None


def test_names_and_skus(spark):
    assert normalise_text("أَحْمَر") == "احمر"
    assert normalise_text("Café") == "café"
    assert _one(spark, "Cedar Soap", assign_auto_sku) == "AUTO-445853D4"
    cal = add_calendar(spark.createDataFrame([(dt.date(2027, 1, 1),)], "order_date date")).first()
    assert (cal.week_number, cal.year) == (53, 2027)


def test_item_grammars(spark):
    df = spark.createDataFrame([(1, 1, "Shirt xl | Soap X2")], "snapshot_id long, order_id long, items_summary string")
    rep = [(r.name, r.qty) for r in explode_items(df, "report").orderBy("position").collect()]
    cost = [(r.name, r.qty) for r in explode_items(df, "costing").orderBy("position").collect()]
    assert rep == [("Shirt xl", 1), ("Soap", 2)]
    assert cost == [("Shirt", 1), ("Soap X2", 1)]


def test_json_items(spark):
    df = spark.createDataFrame(
        [(1, '[["Soap",2,"S1"],5,["Oil",0]]'), (2, '[["A","x"]]'), (3, "not json"), (4, '[["", 3, "S9"], ["B", 2.7]]')],
        "seq long, items_json string",
    )
    out = {}
    for r in items_from_json(df).collect():
        out.setdefault(r.seq, []).append((r.name, r.qty, r.sku, r.listed, r.summary))
    assert out[1] == [("Soap", 2, "S1", True, "Soap x2 | Oil x1"), ("Oil", 1, "", True, "Soap x2 | Oil x1")]
    assert 2 not in out and 3 not in out
    assert out[4] == [("", 3, "S9", False, "B x2"), ("B", 2, "", True, "B x2")]


def test_wrapped_line_and_branch(spark):
    rows = spark.createDataFrame([(1, 0, ['"a,""b"",""1,200.50"""'])], "file_id long, row_no int, cells array<string>")
    assert repair_wrapped_lines(rows).first().cells == ["a", "b", "1,200.50"]
    assert _one(spark, "['Riyadh', 'Jeddah']", unwrap_branch) == "Riyadh"
    assert _one(spark, "nan", unwrap_branch) is None


def test_item_cost_tiers(spark):
    catalogue = spark.createDataFrame(
        [("SOAP-1", "Cedar Soap", D(4), 1, None)], "sku string, product_name string, cost decimal(18,4), first_seq long, updated_at timestamp"
    )
    names = spark.createDataFrame(
        [("(SKU: 9) Cedar Soap",), ("CEDAR SOAP",), ("Big Cedar Soap",), ("[soap-1] gift",), ("Lamp",)], "name string"
    )
    got = {r.name: (r.tier, r.unit_cost) for r in match_item_costs(names, catalogue).collect()}
    assert got == {
        "(SKU: 9) Cedar Soap": (1, D(4)),
        "CEDAR SOAP": (2, D(4)),
        "Big Cedar Soap": (3, D(4)),
        "[soap-1] gift": (4, D(4)),
        "Lamp": (None, D(0)),
    }


def test_register_returns_rules(spark):
    # Scan rows made up for the test: padded ids, a blank, repeats and a retraction.
    ts = dt.datetime(2026, 1, 1)
    scans = spark.createDataFrame(
        [(1, " A\t", ts, "add", " x "), (2, "A", ts, "add", None), (3, "   ", ts, "add", None), (4, "B", ts, "add", None),
         (5, "B", ts, "remove", None), (6, "C", ts, "remove", None), (7, "B", ts, "add", "n"), (8, "a", ts, "add", None)],
        "seq long, tracking_id string, scanned_at timestamp, action string, notes string",
    )
    reg = register_returns(scans)
    got = {r.tracking_id: (r.first_seq, r.notes, r.repeat_count) for r in reg.registered.collect()}
    assert got == {"A": (1, "x", 1), "B": (7, "n", 0), "a": (8, None, 0)}
    assert [r.seq for r in reg.rejected.collect()] == [3]
