"""Costing on small made-up catalogues and orders, with results worked out by hand."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from settlekit.functions.items import explode_items, items_from_json
from settlekit.operators import costing
from settlekit.operators.costing import contained_names

CATALOGUE = [
    ("SKU-1", "Blue Mug", "10", 1),
    ("SKU-2", "Tea", "3", 2),
    ("GIFT-77", "Wrapped gift box", "7", 3),
    ("PLAIN", None, "5", 4),
    ("SKU-5", "Free sample", "0", 5),
]


@pytest.fixture(scope="module")
def catalogue(spark):
    rows = spark.createDataFrame(CATALOGUE, "sku string, product_name string, cost string, first_seq long")
    return rows.withColumn("cost", rows["cost"].cast("decimal(18,4)")).cache()


def test_each_tier_prices_its_names(spark, catalogue):
    want = {
        "Blue Mug": (1, 10),
        "(SKU: 9) Blue Mug": (1, 10),
        "BLUE  mug": (2, 10),
        "Large blue mug, new": (3, 10),
        "gift": (3, 7),
        "x GIFT-77 y": (4, 7),
        "plain": (4, 5),
        "Free sample": (1, 0),
        "unknown thing": (None, 0),
    }
    names = spark.createDataFrame([(n,) for n in want], "name string")
    got = {r["name"]: (r["tier"], int(r["unit_cost"])) for r in costing.match_item_costs(names, catalogue).collect()}
    assert got == want


def test_orders_take_the_cost_of_their_priced_items(spark, catalogue):
    orders = spark.createDataFrame(
        [(1, "a", "Blue Mug x2 | Tea x1", Decimal(1)), (1, "b", "unknown thing x4", Decimal(8)), (1, "c", None, Decimal(9))],
        "snapshot_id long, order_id string, items_summary string, cost decimal(18,4)",
    )
    got = {r["order_id"]: (int(r["cost"]), r["priced_items"], r["checked_items"]) for r in costing.recost_orders(orders, catalogue).collect()}
    assert got == {"a": (23, 2, 2), "b": (8, 0, 1), "c": (9, 0, 0)}
    assert [tuple(r) for r in costing.recost_audit(costing.recost_orders(orders, catalogue)).collect()] == [(1, 3, 1, 3, 2)]


def test_quantities_beyond_the_int_range_are_costed(spark, catalogue):
    lists = [(1, '[["Mug", 3000000000, "SKU-1"]]'), (2, '[["Tea", "2", "SKU-2"], ["Tea", null, "SKU-2"]]'), (3, "[cut")]
    orders = spark.createDataFrame(lists, "seq long, items_json string")
    got = {r["seq"]: (int(r["sku_cost"]), r["matched_items"]) for r in costing.cost_by_sku(orders, catalogue).collect()}
    assert got == {1: (30000000000, 1), 2: (9, 2), 3: (0, 0)}
    assert {r["seq"]: r["qty"] for r in items_from_json(orders).collect() if r["seq"] == 1} == {1: None}


def test_both_item_grammars(spark):
    orders = spark.createDataFrame([(1, "a", "Mug x2 | Tea")], "snapshot_id long, order_id string, items_summary string")
    for grammar in ("report", "costing"):
        assert [(r["name"], r["qty"]) for r in explode_items(orders, grammar).orderBy("position").collect()] == [("Mug", 2), ("Tea", 1)]


def test_containment_of_names_that_begin_alike(spark):
    """Made-up names with one beginning and few distinct n-grams, against comparing all pairs."""
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("ab ") for _ in range(n))
    long = sorted({"silk scarf " + word(rng.randint(0, 9)) for _ in range(300)} | {"ab", "a", "scarf"})
    short = sorted({word(rng.randint(1, 6)) for _ in range(80)} | {"silk scarf", "silk scarf ab", "xyz", "scarfs", "f a", "silk"})
    table = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    pairs = [tuple(r) for r in contained_names(table(short), table(long)).collect()]
    assert sorted(pairs) == sorted((s, t) for s in short for t in long if s in t)


def test_frequent_beginnings_fill_no_task(spark):
    names = spark.range(20000).select(F.format_string("oud perfume %05d", "id").alias("name"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = contained_names(names, names).groupBy(F.spark_partition_id()).count()
        counts = [r["count"] for r in sizes.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(counts) == 20000 and len(counts) == 8 and max(counts) < 5000


def test_item_lists_are_read_once_for_all_tiers(spark, catalogue):
    names = spark.range(3).select(F.format_string("item %d", "id").alias("name"))
    priced = costing.match_item_costs(names, catalogue)
    assert "Range (" not in priced._jdf.queryExecution().optimizedPlan().toString()
    assert priced.count() == 3
