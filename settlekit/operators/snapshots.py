"""Snapshot bookkeeping: the active snapshot, opening and resetting runs, KPI rows and schema upgrades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.functions.text import strip_ws
from settlekit.operators.reports import dominant_modes, money2, period_of, positive_rate_pct
from settlekit.schemas import MONEY


def active_snapshot(snapshots: DataFrame, snapshot_id: int | None = None) -> Column:
    """The chosen snapshot id, else the highest id in the snapshot list, else 0 (a scalar)."""
    if snapshot_id is not None:
        return F.lit(snapshot_id).cast("bigint")
    return snapshots.select(F.coalesce(F.max("snapshot_id"), F.lit(0)).cast("bigint")).scalar()


def select_snapshot(snapshots: DataFrame, orders: DataFrame, snapshot_id: int | None = None) -> DataFrame:
    """Rows of ``orders`` in the active (or given) snapshot; a partition filter on stored tables."""
    return orders.filter(F.col("snapshot_id") == active_snapshot(snapshots, snapshot_id))


def default_label(week: Column, year: Column) -> Column:
    """'أسبوع <week> - <year>' without padding."""
    return F.concat(F.lit("أسبوع "), week.cast("string"), F.lit(" - "), year.cast("string"))


def open_snapshot(snapshots: DataFrame, as_of, label: str | None = None) -> DataFrame:
    """Every existing snapshot row plus the next run, stamped with ISO week and calendar year of ``as_of``."""
    at = F.lit(as_of).cast("timestamp")
    week = F.weekofyear(at)
    year = F.year(at)
    given = strip_ws(F.lit(label).cast("string")) if label is not None else F.lit(None).cast("string")
    next_id = snapshots.select(F.coalesce(F.max("snapshot_id") + 1, F.lit(1)).cast("bigint")).scalar()
    new = snapshots.sparkSession.range(1).select(
        next_id.alias("snapshot_id"),
        F.when(F.coalesce(given, F.lit("")) != "", given).otherwise(default_label(week, year)).alias("label"),
        week.cast("int").alias("week_number"),
        year.cast("int").alias("year"),
        at.alias("created_at"),
        F.lit("").alias("notes"),
    )
    return snapshots.select(*new.columns).unionByName(new)


def kpi_rows(ledger: DataFrame, snapshots: DataFrame, as_of) -> DataFrame:
    """The saved KPI row of each snapshot in the ledger."""
    status = F.col("status")
    g = ledger.groupBy("snapshot_id").agg(
        F.count("*").alias("total_orders"),
        F.coalesce(F.sum("expected_amount"), F.lit(0)).alias("sales"),
        F.coalesce(F.sum("collected_amount"), F.lit(0)).alias("collected"),
        F.coalesce(F.sum("net_profit"), F.lit(0)).alias("profit"),
        F.count_if(status == "paid").alias("paid_count"),
        F.count_if(status == "unpaid").alias("unpaid_count"),
        *dominant_modes(),
    )
    labels = snapshots.select("snapshot_id", "label")
    return (
        g.join(labels, "snapshot_id", "left")
        .select(
            "snapshot_id",
            *period_of(as_of),
            "label",
            "total_orders",
            money2(F.col("sales")).alias("total_sales"),
            money2(F.col("collected")).alias("total_collected"),
            money2(F.col("sales") - F.col("collected")).alias("total_uncollected"),
            money2(F.col("profit")).alias("net_profit"),
            positive_rate_pct(F.col("collected"), F.col("sales")).alias("collection_rate"),
            "paid_count",
            "unpaid_count",
            F.lit(0).cast("bigint").alias("partial_count"),
        )
    )


def snapshot_history(snapshots: DataFrame, kpis: DataFrame) -> DataFrame:
    """Every snapshot with its saved KPIs, zeros when none, newest first."""
    j = snapshots.select("snapshot_id", "label", "week_number", "year", "created_at").join(
        kpis.select("snapshot_id", "total_orders", "total_sales", "total_collected", "net_profit", "collection_rate"),
        "snapshot_id",
        "left",
    )
    zero2 = F.lit(0).cast("decimal(18,2)")
    w = Window.orderBy(F.col("snapshot_id").desc())
    return j.select(
        "snapshot_id",
        "label",
        "week_number",
        "year",
        "created_at",
        F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce("total_sales", zero2).alias("total_sales"),
        F.coalesce("total_collected", zero2).alias("total_collected"),
        F.coalesce("net_profit", zero2).alias("net_profit"),
        F.coalesce("collection_rate", F.lit(0).cast("decimal(5,1)")).alias("collection_rate"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bring rows written under an older schema to ``schema``.

    Missing text columns become blank, missing money columns 0, a missing
    snapshot id 0, anything else missing null; present columns are cast.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "snapshot_id":
            cols.append(F.lit(0).cast(field.dataType).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.lit("").alias(field.name))
        elif field.dataType == MONEY:
            cols.append(F.lit(0).cast(MONEY).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
