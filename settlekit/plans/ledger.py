"""Jobs over the canonical tables in one folder: de-duplication, the ledger and its order-level rules.

Each job takes the session and the folder holding the tables, and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators import ledger as L
from settlekit.operators.returns import recent_returns as _recent_returns
from settlekit.operators.returns import register_returns as _register_returns
from settlekit.plans.base import (
    default_as_of,
    kept_collections,
    kept_orders,
    ledger,
    registered_scans,
)
from settlekit.sources.tables import read_table


def dedup_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First extracted row per snapshot and order id."""
    return kept_orders(spark, tables_dir)


def dedup_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payout rows left after dropping repeats of earlier kept rows."""
    return kept_collections(spark, tables_dir)


def register_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered return scan ids after trimming, first-wins and retractions."""
    return registered_scans(spark, tables_dir)


def rejected_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return scans refused because their id is blank after trimming."""
    return _register_returns(read_table(spark, tables_dir, "return_scans")).rejected


def recent_returns(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    """The newest registered scans for the warehouse screen."""
    return _recent_returns(registered_scans(spark, tables_dir), limit)


def collection_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept payouts reduced to one row per snapshot and order id."""
    return L.collection_rollup(kept_collections(spark, tables_dir))


def flag_physical_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order: scanned back by order id, tracking number, both or none."""
    return L.flag_physical_receipt(kept_orders(spark, tables_dir), registered_scans(spark, tables_dir))


def reconcile_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ledger row per order and snapshot."""
    return ledger(spark, tables_dir).select(*L.LEDGER_COLUMNS)


def order_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.order_profit(ledger(spark, tables_dir))


def order_status(spark: SparkSession, tables_dir: str, tolerance: str = L.STATUS_TOLERANCE) -> DataFrame:
    return L.order_status(ledger(spark, tables_dir), tolerance)


def flag_cancelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.flag_cancelled(ledger(spark, tables_dir))


def collection_completeness(spark: SparkSession, tables_dir: str, tolerance: str = L.STATUS_TOLERANCE) -> DataFrame:
    return L.collection_completeness(ledger(spark, tables_dir), tolerance)


def pending_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.pending_orders(ledger(spark, tables_dir))


def returned_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.returned_orders(ledger(spark, tables_dir))


def overdue_orders(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Unpaid orders at least ``days`` old; ``as_of`` defaults to the newest run's day."""
    when = as_of if as_of is not None else default_as_of(spark, tables_dir)
    return L.overdue_orders(ledger(spark, tables_dir), when, days)


def returns_mismatch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.returns_mismatch(ledger(spark, tables_dir))


def orphan_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.orphan_collections(kept_collections(spark, tables_dir), kept_orders(spark, tables_dir))


def late_payout_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = kept_orders(spark, tables_dir)
    orphans = L.orphan_collections(kept_collections(spark, tables_dir), orders)
    return L.late_payout_matches(orphans, orders)
