"""Report jobs over the canonical tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlekit.operators import reports as R
from settlekit.plans.base import default_as_of, kept_collections, kept_orders, ledger
from settlekit.sources.tables import read_table


def snapshot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.snapshot_stats(kept_orders(spark, tables_dir), kept_collections(spark, tables_dir))


def platform_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.platform_breakdown(kept_orders(spark, tables_dir), kept_collections(spark, tables_dir))


def platform_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.platform_ranking(kept_orders(spark, tables_dir), kept_collections(spark, tables_dir))


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.status_distribution(kept_orders(spark, tables_dir), kept_collections(spark, tables_dir))


def weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.weekly_trend(kept_orders(spark, tables_dir))


def report_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.report_kpis(ledger(spark, tables_dir))


def account_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.account_summary(ledger(spark, tables_dir))


def add_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection rate and margin for every account summary row."""
    return R.add_ratios(account_summary(spark, tables_dir), ["snapshot_id", "platform", "account_name"])


def returns_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.returns_audit(ledger(spark, tables_dir))


def item_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.item_quantities(ledger(spark, tables_dir))


def payment_method_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.payment_method_performance(ledger(spark, tables_dir))


def status_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.status_pivot(ledger(spark, tables_dir))


def dominant_period(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    when = as_of if as_of is not None else default_as_of(spark, tables_dir)
    return R.dominant_period(ledger(spark, tables_dir), when)


def summary_stats(spark: SparkSession, tables_dir: str, snapshot_ids: list[int] | None = None) -> DataFrame:
    """Statistics per snapshot; each of ``snapshot_ids`` gets a row, zeros when it has no orders."""
    asked = spark.createDataFrame([(i,) for i in snapshot_ids], "snapshot_id bigint") if snapshot_ids else None
    return R.summary_stats(ledger(spark, tables_dir), asked)


def platform_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.platform_stats(ledger(spark, tables_dir))


def account_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.account_kpis(read_table(spark, tables_dir, "seller_accounts"))


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = read_table(spark, tables_dir, "shop_orders")
    collections = read_table(spark, tables_dir, "payouts")
    return R.ingest_audit(orders, kept_orders(spark, tables_dir), collections, kept_collections(spark, tables_dir))
