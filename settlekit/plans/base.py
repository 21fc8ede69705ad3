"""Shared inputs of the reconciliation jobs: kept orders, kept payouts, registered scans, the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators.dedup import dedup_collections, dedup_orders, upsert_costs
from settlekit.operators.ledger import reconcile
from settlekit.operators.returns import register_returns
from settlekit.session import checkpoint_dir
from settlekit.sources.tables import read_table


def _of_snapshot(rows: DataFrame, snapshot: Column | None) -> DataFrame:
    return rows if snapshot is None else rows.filter(F.col("snapshot_id") == snapshot)


def kept_orders(spark: SparkSession, tables_dir: str, snapshot: Column | None = None) -> DataFrame:
    """First extracted row per snapshot and order id, of one snapshot when given."""
    return dedup_orders(_of_snapshot(read_table(spark, tables_dir, "shop_orders"), snapshot))


def kept_collections(spark: SparkSession, tables_dir: str, snapshot: Column | None = None) -> DataFrame:
    """Payout rows without repeats, of one snapshot when given."""
    return dedup_collections(_of_snapshot(read_table(spark, tables_dir, "payouts"), snapshot))


def registered_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return register_returns(read_table(spark, tables_dir, "return_scans")).registered


def catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_costs(read_table(spark, tables_dir, "cost_entries"))


def ledger(spark: SparkSession, tables_dir: str, snapshot: Column | None = None) -> DataFrame:
    """The ledger over every snapshot, or over one: other snapshots' rows are then not even de-duplicated."""
    return reconcile(
        kept_orders(spark, tables_dir, snapshot),
        kept_collections(spark, tables_dir, snapshot),
        registered_scans(spark, tables_dir),
    )


def persisted(df: DataFrame) -> DataFrame:
    """Materialise once into the shared checkpoint folder and cut the lineage.

    Used where several report datasets are written from one ledger, so the
    ledger is computed once and a lost executor re-reads it rather than
    recomputing the de-duplication.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def default_as_of(spark: SparkSession, tables_dir: str) -> Column:
    """The reporting date when none is given: the day of the newest snapshot run (a scalar subquery)."""
    runs = read_table(spark, tables_dir, "run_snapshots")
    return runs.select(F.coalesce(F.max("created_at").cast("date"), F.lit(dt.date(1970, 1, 1)))).scalar()
