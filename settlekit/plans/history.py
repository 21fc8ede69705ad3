"""Jobs over the whole history of orders and payouts in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlekit.operators import history as H
from settlekit.plans.base import catalogue, kept_collections, kept_orders
from settlekit.sources.tables import read_table


def _settled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.settle_across_runs(kept_orders(spark, tables_dir), kept_collections(spark, tables_dir), catalogue(spark, tables_dir))


def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was paid for every order, for reports that need no costs."""
    return H.payments_across_runs(H.first_exports(kept_orders(spark, tables_dir)), kept_collections(spark, tables_dir))


def settle_across_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order once, with its payouts from any weekly run."""
    return _settled(spark, tables_dir).drop("items_summary")


def monthly_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result per month, platform and account."""
    return H.monthly_profit(_settled(spark, tables_dir))


def receivables_ageing(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Money still owed per platform and account, by age of the order."""
    return H.receivables_ageing(_payments(spark, tables_dir), as_of)


def cash_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money still owed per platform, by the week in which it should arrive."""
    return H.cash_forecast(_payments(spark, tables_dir))


def receivables_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening balance, movements and closing balance of the money owed, per weekly run and platform."""
    runs = read_table(spark, tables_dir, "shop_orders").select("snapshot_id").union(read_table(spark, tables_dir, "payouts").select("snapshot_id"))
    return H.receivables_by_run(H.first_exports(kept_orders(spark, tables_dir)), kept_collections(spark, tables_dir), runs)


def product_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity, sales and net profit per product."""
    return H.product_profit(_settled(spark, tables_dir))


def weekly_trend_by_iso_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and sales per ISO year and week within each snapshot."""
    return H.weekly_trend_by_iso_year(kept_orders(spark, tables_dir))
