"""The weekly run: open a snapshot, ingest the inbox, de-duplicate, cost, reconcile and write everything."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators import snapshots as S
from settlekit.operators.accounts import with_country
from settlekit.operators.costing import apply_recost, apply_sku_costs, recost_orders
from settlekit.operators.dedup import dedup_collections, dedup_orders, upsert_costs
from settlekit.operators.ledger import reconcile
from settlekit.plans.base import persisted, registered_scans
from settlekit.plans.inbox import inbox_as_of, ingest_inbox_frames
from settlekit.plans.tables import report_datasets
from settlekit.session import scratch_path
from settlekit.sinks import writers as W
from settlekit.sources.tables import read_table


def weekly_settlement_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run one week end to end and return the new snapshot's KPI row.

    Writes, under ``out_dir``: the snapshot list with the new run, the new
    snapshot's orders and collections (partitioned by snapshot), the updated
    catalogue, every report dataset and the KPI row.
    """
    base = out_dir or scratch_path(spark, "weekly-run")
    files = read_table(spark, tables_dir, "feed_files")
    rows = read_table(spark, tables_dir, "feed_rows")
    runs = read_table(spark, tables_dir, "run_snapshots")
    as_of = inbox_as_of(files)
    snapshots = persisted(S.open_snapshot(runs, as_of))
    new_id = snapshots.select(F.max("snapshot_id")).scalar()
    box = ingest_inbox_frames(files, rows, new_id, as_of, f"{base}/file-numbers")
    collections = persisted(dedup_collections(box.collections))
    costs = read_table(spark, tables_dir, "cost_entries").unionByName(box.costs)
    catalogue = persisted(upsert_costs(costs))
    orders = with_country(dedup_orders(box.orders), read_table(spark, tables_dir, "seller_accounts"))
    orders = persisted(apply_sku_costs(orders, catalogue))
    recosted = persisted(apply_recost(orders, recost_orders(orders, catalogue)))
    led = persisted(reconcile(recosted, collections, registered_scans(spark, tables_dir)))
    W.write_dataset(snapshots, f"{base}/snapshots")
    W.write_snapshot(recosted, f"{base}/orders")
    W.write_snapshot(collections, f"{base}/collections")
    W.write_dataset(catalogue, f"{base}/catalogue")
    W.write_dataset(box.rejects, f"{base}/rejects")
    for name, df in report_datasets(led, as_of).items():
        W.write_dataset(df, f"{base}/reports/{name}")
    kpis = S.kpi_rows(led, snapshots, as_of)
    W.write_dataset(kpis, f"{base}/kpis")
    return spark.read.parquet(f"{base}/kpis")
