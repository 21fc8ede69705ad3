"""Jobs that read or maintain the stored tables: snapshots, KPI rows, exports and dimensions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.dates import add_calendar as _add_calendar
from settlekit.operators import accounts as A
from settlekit.operators import reports as R
from settlekit.operators import snapshots as S
from settlekit.operators.costing import apply_recost, recost_orders
from settlekit.operators.dedup import dedup_collections, dedup_orders
from settlekit.operators.localise import localise_ledger, localise_summary
from settlekit.operators.ledger import LEDGER_COLUMNS, ORDER_COLUMNS, overdue_orders, pending_orders, reconcile, returned_orders
from settlekit.operators.ranking import group_position
from settlekit.plans.base import (
    catalogue,
    default_as_of,
    kept_collections,
    kept_orders,
    ledger,
    persisted,
    registered_scans,
)
from settlekit.session import scratch_path
from settlekit.sinks import catalog as K
from settlekit.sinks import writers as W
from settlekit.sources.tables import read_table


def select_snapshot(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """The active snapshot's kept orders (highest snapshot id, or 0 when there is none)."""
    runs = read_table(spark, tables_dir, "run_snapshots")
    rows = kept_orders(spark, tables_dir, S.active_snapshot(runs, snapshot_id))
    return rows.select("snapshot_id", "order_id", "seq", "price")


def open_snapshot(spark: SparkSession, tables_dir: str, as_of=None, label: str | None = None) -> DataFrame:
    """The snapshot list with the next run appended; ``as_of`` defaults to a week after the newest run."""
    runs = read_table(spark, tables_dir, "run_snapshots")
    when = as_of if as_of is not None else runs.select(F.max("created_at") + F.expr("INTERVAL 7 DAYS")).scalar()
    return S.open_snapshot(runs, when, label)


def reset_snapshot(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Remove one snapshot (default the active one) from orders, collections and saved KPIs, and count rows before and after.

    The tables are first stored by snapshot in the catalog, under ``out_dir``; the snapshot is
    then dropped as a partition, which rewrites no other one. It keeps its entry in the snapshot list.
    """
    runs = read_table(spark, tables_dir, "run_snapshots")
    sid = runs.select(S.active_snapshot(runs, snapshot_id)).first()[0] if snapshot_id is None else snapshot_id
    base = out_dir or scratch_path(spark, "reset")
    prefix = "reset_" + uuid.uuid4().hex[:12]
    sources = {"orders": read_table(spark, tables_dir, "shop_orders"), "collections": read_table(spark, tables_dir, "payouts")}
    kpis = S.kpi_rows(ledger(spark, tables_dir, F.lit(sid)), runs, default_as_of(spark, tables_dir))
    names = {table: f"{prefix}_{table}" for table in (*sources, "kpis")}
    for table, rows in (sources | {"kpis": kpis}).items():
        K.create_snapshot_table(rows, names[table], f"{base}/{table}")
        K.store_snapshots(rows, names[table])
    before = {table: spark.table(names[table]).count() for table in sources}
    K.drop_snapshot(spark, list(names.values()), sid)
    counts = [(table, n, spark.table(names[table]).count()) for table, n in before.items()]
    for name in names.values():
        spark.sql(f"DROP TABLE {name}")
    n_runs = runs.count()
    return spark.createDataFrame([*counts, ("snapshots", n_runs, n_runs)], "table_name string, rows_before bigint, rows_after bigint")


def _store_kpis(kpis: DataFrame, path: str, snapshot_ids: list[int]) -> DataFrame:
    """Put KPI rows in place of the given snapshots' earlier ones and return the whole stored table."""
    W.replace_snapshots(kpis, path, snapshot_ids)
    stored = W.read_partitioned(kpis.sparkSession, path, W.partition_schema(kpis, ["snapshot_id"]))
    return stored.select(*kpis.columns)


def save_report_kpis(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the KPI row of every snapshot of the ledger; rows of other snapshots in ``out_dir`` stay."""
    runs = read_table(spark, tables_dir, "run_snapshots")
    rows = persisted(S.kpi_rows(ledger(spark, tables_dir), runs, default_as_of(spark, tables_dir)))
    return _store_kpis(rows, f"{out_dir or scratch_path(spark, 'saved-kpis')}/kpis", [])


def _recosted_kpis(spark: SparkSession, tables_dir: str, chosen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Recost the chosen snapshots' orders and rebuild their ledger and KPI rows.

    The kept orders are stored, since recosting and the ledger read them several times.
    """
    of_chosen = lambda name: read_table(spark, tables_dir, name).join(chosen, "snapshot_id", "left_semi")
    orders = W.stored(dedup_orders(of_chosen("shop_orders")).select(*ORDER_COLUMNS), "chosen-orders")
    recosted = apply_recost(orders, recost_orders(orders, catalogue(spark, tables_dir)))
    led = reconcile(recosted, dedup_collections(of_chosen("payouts")), registered_scans(spark, tables_dir))
    runs = read_table(spark, tables_dir, "run_snapshots")
    return led, S.kpi_rows(led, runs, default_as_of(spark, tables_dir))


def regenerate_report(
    spark: SparkSession, tables_dir: str, snapshot_ids: list[int] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Recost chosen snapshots (default: the highest in the orders) and rebuild their ledgers and reports.

    Report datasets and KPI rows under ``out_dir`` are replaced for the chosen snapshots only,
    also where a dataset becomes empty; other snapshots' rows stay. Returns the chosen
    snapshots' KPI rows.
    """
    base = out_dir or scratch_path(spark, "regenerated")
    if not snapshot_ids:
        newest = read_table(spark, tables_dir, "shop_orders").agg(F.max("snapshot_id")).first()[0]
        snapshot_ids = [] if newest is None else [newest]
    chosen = spark.createDataFrame([(int(s),) for s in snapshot_ids], "snapshot_id bigint")
    led, kpis = (persisted(df) for df in _recosted_kpis(spark, tables_dir, chosen))
    for name, df in report_datasets(led, default_as_of(spark, tables_dir)).items():
        W.replace_snapshots(df, f"{base}/reports/{name}", snapshot_ids)
    _store_kpis(kpis, f"{base}/kpis", snapshot_ids)
    return kpis


def rebuild_report_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """KPI rows of every snapshot recomputed from current orders, payouts, scans and catalogue.

    The KPI table is replaced as a whole (written to a new location).
    """
    base = out_dir or scratch_path(spark, "report-history")
    chosen = read_table(spark, tables_dir, "shop_orders").select("snapshot_id").distinct()
    kpis = _recosted_kpis(spark, tables_dir, chosen)[1]
    W.write_dataset(kpis, f"{base}/kpis")
    return spark.read.parquet(f"{base}/kpis")


def snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot with its KPI row (computed from the current ledger), newest first."""
    return S.snapshot_history(read_table(spark, tables_dir, "run_snapshots"), save_report_kpis(spark, tables_dir))


def write_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write kept orders and collections partitioned by snapshot; per table and snapshot, rows read back."""
    base = out_dir or scratch_path(spark, "snapshot-tables")
    summaries = []
    for table, df, amount in (
        ("orders", kept_orders(spark, tables_dir), "price"),
        ("collections", kept_collections(spark, tables_dir), "collected_amount"),
    ):
        path = f"{base}/{table}"
        W.write_snapshot(df, path)
        back = W.read_partitioned(spark, path, W.partition_schema(df, ["snapshot_id"]))
        summaries.append(
            back.groupBy("snapshot_id").agg(
                F.count("*").alias("row_count"), F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(18,4)").alias("amount_total")
            ).select(F.lit(table).alias("table_name"), "snapshot_id", "row_count", "amount_total")
        )
    return summaries[0].unionByName(summaries[1])


def export_by_account(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ledger split by platform and account, then summarise what reads back."""
    path = out_dir or scratch_path(spark, "ledger-by-account")
    led = ledger(spark, tables_dir).select(*LEDGER_COLUMNS)
    W.write_by_account(led, path)
    back = W.read_by_account(spark, path, W.partition_schema(led, ["platform", "account_name"]))
    return back.groupBy("snapshot_id", "platform", "account_name").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("collected_amount"), F.lit(0)).cast("decimal(18,4)").alias("collected_amount")
    )


def ordered_ledger(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """The all-orders sheet for one snapshot (default the active one) in display order."""
    runs = read_table(spark, tables_dir, "run_snapshots")
    led = ledger(spark, tables_dir, S.active_snapshot(runs, snapshot_id))
    rows = led.select("snapshot_id", "order_id", "platform", "account_name", "order_date", "status", "net_profit")
    return group_position(
        rows,
        ["snapshot_id"],
        [
            F.col("platform").asc_nulls_last(),
            F.col("account_name").asc_nulls_last(),
            F.col("order_date").asc_nulls_first(),
            F.col("order_id").asc_nulls_last(),
        ],
    )


def report_datasets(led: DataFrame, as_of, days: int = 30) -> dict[str, DataFrame]:
    """Every report dataset derived from one ledger."""
    return {
        "summary": R.report_kpis(led),
        "accounts": R.account_summary(led),
        "all_orders": led.select(*LEDGER_COLUMNS),
        "returns": returned_orders(led),
        "returns_audit": R.returns_audit(led),
        "items": R.item_quantities(led),
        "pending": pending_orders(led),
        "payment_methods": R.payment_method_performance(led),
        "status_pivot": R.status_pivot(led),
        "overdue": overdue_orders(led, as_of, days),
        "summary_stats": R.summary_stats(led),
        "platform_stats": R.platform_stats(led),
        "summary_display": localise_summary(R.report_kpis(led)),
        "all_orders_display": localise_ledger(led),
    }


def export_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None, snapshot_id: int | None = None) -> DataFrame:
    """Write every report dataset of a snapshot (default the active one) from one persisted ledger.

    Returns one row per dataset with the rows written.
    """
    path = out_dir or scratch_path(spark, "report")
    runs = read_table(spark, tables_dir, "run_snapshots")
    led = persisted(ledger(spark, tables_dir, S.active_snapshot(runs, snapshot_id)))
    written = []
    for name, df in report_datasets(led, default_as_of(spark, tables_dir)).items():
        W.write_dataset(df, f"{path}/{name}")
        written.append(
            spark.read.parquet(f"{path}/{name}").agg(F.count("*").alias("rows")).select(F.lit(name).alias("dataset"), "rows")
        )
    out = written[0]
    for df in written[1:]:
        out = out.unionByName(df)
    return out


def search_accounts(spark: SparkSession, tables_dir: str, query: str = "") -> DataFrame:
    return A.search_accounts(read_table(spark, tables_dir, "seller_accounts"), query)


def register_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.register_platforms(
        read_table(spark, tables_dir, "platform_rates"), read_table(spark, tables_dir, "seller_accounts")
    )


def attach_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.attach_country(kept_orders(spark, tables_dir), read_table(spark, tables_dir, "seller_accounts"))


def apply_platform_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.apply_platform_rates(kept_orders(spark, tables_dir), read_table(spark, tables_dir, "platform_rates"))


def apply_account_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.apply_account_rules(kept_orders(spark, tables_dir), read_table(spark, tables_dir, "seller_accounts"))


def add_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO week and calendar year of each kept order's date."""
    orders = kept_orders(spark, tables_dir).select("snapshot_id", "order_id", "order_date")
    return _add_calendar(orders, "order_date").select("snapshot_id", "order_id", "week_number", "year")



def localise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display copy of the active snapshot's all-orders sheet, in Arabic."""
    runs = read_table(spark, tables_dir, "run_snapshots")
    led = ledger(spark, tables_dir, S.active_snapshot(runs))
    return localise_ledger(led)
