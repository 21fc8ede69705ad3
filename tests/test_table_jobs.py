"""Positions, stored report tables and whole-history results, on made-up rows with known results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from settlekit.functions.amounts import numeric_order_id
from settlekit.operators.ranking import global_position, group_position
from settlekit.operators.reports import rate_pct
from settlekit.plans import history, reports, tables
from settlekit.sinks import catalog, writers


def test_positions_are_gapless_over_many_partitions(spark):
    rows = spark.range(0, 1_000_000, 1, 16).select((F.col("id") * 7919 % 1_000_003).alias("k"), F.repeat(F.lit("x"), 20).alias("wide"))
    ranked = global_position(rows, ["k"])
    got = ranked.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(got) == (1_000_000, 1_000_000, 1, 1_000_000)
    grouped = group_position(rows.select((F.col("k") % 3).alias("g"), "k"), ["g"], ["k"])
    assert grouped.groupBy("g").agg((F.max("position") == F.count("*")).alias("ok")).where("not ok").count() == 0


def test_reports_read_only_the_columns_they_need(spark, small_dir):
    plan = reports.weekly_trend(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {c.split(":")[0] for c in schema.split(",") if ":" in c} == {"seq", "snapshot_id", "order_id", "week_number", "price"}


def test_ids_of_any_length_keep_their_integer_part(spark):
    ids = {"0" * 5 + "9" * 32 + ".0": "9" * 32, "12.9": "12", "-0.5": "0", "1.25e1": "12", "5e-3": "0", "1e999": "1e999", "W-1": "W-1", "nan": None}
    rows = spark.createDataFrame([(i,) for i in ids], "id string")
    assert {r[0]: r[1] for r in rows.select("id", numeric_order_id("id")).collect()} == ids


def test_rates_of_negative_totals(spark):
    rows = spark.createDataFrame([(-5, -10), (1, 0)], "a int, b int")
    assert [float(r[0]) for r in rows.select(rate_pct(F.col("a"), F.col("b"))).collect()] == [50.0, 0.0]


def test_missing_and_blank_accounts_stay_apart(spark, tmp_path):
    rows = spark.createDataFrame([(1, "P", None), (2, "P", ""), (3, None, "a")], "n int, platform string, account_name string")
    writers.write_by_account(rows, str(tmp_path / "split"))
    back = writers.read_by_account(spark, str(tmp_path / "split"), writers.partition_schema(rows, ["platform", "account_name"]))
    assert sorted((r["n"], r["platform"], r["account_name"]) for r in back.collect()) == [(1, "P", None), (2, "P", ""), (3, None, "a")]


def test_regenerated_reports_keep_other_snapshots(spark, small_dir, tmp_path):
    out = str(tmp_path / "reports")
    tables.regenerate_report(spark, small_dir, [5], out)
    shown = spark.read.parquet(f"{out}/reports/all_orders_display").count()
    tables.regenerate_report(spark, small_dir, [7], out)
    assert {r[0] for r in spark.read.parquet(f"{out}/kpis").select("snapshot_id").collect()} == {5, 7}
    display = spark.read.parquet(f"{out}/reports/all_orders_display")
    assert display.where("snapshot_id = 5").count() == shown < display.count()


def test_a_dataset_that_becomes_empty_is_cleared(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "snapshot_id long, x string")
    writers.replace_snapshots(rows, str(tmp_path / "t"), [1, 2])
    writers.replace_snapshots(rows.limit(0), str(tmp_path / "t"), [2])
    assert [r["x"] for r in spark.read.parquet(str(tmp_path / "t")).collect()] == ["a"]


@pytest.fixture(scope="module")
def settled(spark, small_dir):
    return history.settle_across_runs(spark, small_dir).cache()


def test_history_counts_every_order_once(spark, small_dir, settled):
    ids = spark.read.parquet(os.path.join(small_dir, "shop_orders.parquet")).select("order_id").distinct().count()
    total = settled.agg(F.count("*"), F.sum("expected_amount").cast("double"), F.sum("net_profit").cast("double")).first()
    assert total[0] == ids == history.monthly_profit(spark, small_dir).agg(F.sum("orders")).first()[0]
    products = history.product_profit(spark, small_dir).agg(F.sum("sales"), F.sum("net_profit")).first()
    assert products[0] == pytest.approx(total[1]) and products[1] == pytest.approx(total[2])


def test_snapshots_are_replaced_and_dropped_by_partition(spark, tmp_path):
    table = "catalog_test_orders"
    rows = lambda *r: spark.createDataFrame(r, "snapshot_id long, order_id string")
    stored = lambda: sorted(tuple(r) for r in spark.table(table).select("snapshot_id", "order_id").collect())
    catalog.create_snapshot_table(rows((1, "a")), table, str(tmp_path))
    try:
        catalog.store_snapshots(rows((1, "a"), (2, "b"), (3, "c")), table)
        others = {p: p.stat().st_mtime_ns for p in tmp_path.glob("snapshot_id=[13]/*.parquet")}
        catalog.store_snapshots(rows((2, "d")), table)
        assert stored() == [(1, "a"), (2, "d"), (3, "c")]
        for missing in (2, 2, 99):
            catalog.drop_snapshot(spark, [table], missing)
        assert stored() == [(1, "a"), (3, "c")]
        assert others == {p: p.stat().st_mtime_ns for p in others}
        catalog.store_snapshots(rows((2, "e")), table)
        assert stored() == [(1, "a"), (2, "e"), (3, "c")]
    finally:
        spark.sql(f"DROP TABLE {table}")
