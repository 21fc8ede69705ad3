"""Report aggregations over the ledger and the kept orders and payouts.

Every report is a grouped aggregation (partial, then final) whose output is
one row per snapshot or per small dimension group. Money is summed exactly
as decimals and rounded half-up only on output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.items import explode_items
from settlekit.functions.text import is_blank
from settlekit.operators.ledger import cancelled_flag, completeness
from settlekit.schemas import MONEY, MONEY2, ORDER_KEY, PCT1

# Display name used for a blank account or payment method.
UNSPECIFIED = "غير محدد"

STATUSES = ("paid", "unpaid", "overpaid", "returned")


def money2(value: Column) -> Column:
    """Round half-up to 2 places after summing."""
    return F.round(value, 2).cast(MONEY2)


def rate_pct(numerator: Column, denominator: Column, places: int = 1, out_type=PCT1) -> Column:
    """numerator / denominator * 100, rounded half-up; 0 when the denominator is 0."""
    ratio = F.try_divide(numerator * 100, denominator)
    return F.when(denominator != 0, F.round(ratio, places)).otherwise(F.lit(0)).try_cast(out_type)


def positive_rate_pct(numerator: Column, denominator: Column) -> Column:
    """Like :func:`rate_pct`, but 0 unless the denominator is positive, as report summaries show it."""
    return F.when(denominator > 0, rate_pct(numerator, denominator)).otherwise(F.lit(0)).cast(PCT1)


def _sum0(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def order_nets(collections: DataFrame) -> DataFrame:
    """Signed sum of every kept payout row per snapshot and order id, refunds included."""
    return collections.groupBy(*ORDER_KEY).agg(_sum0(F.col("collected_amount")).alias("net"))


def snapshot_stats(orders: DataFrame, collections: DataFrame) -> DataFrame:
    """Dashboard counts per snapshot: order rows, payout rows, price total, signed payout total and rate.

    Payouts count whether or not they match an order, so this differs from
    the report summary on purpose.
    """
    o = orders.groupBy("snapshot_id").agg(F.count("*").alias("orders"), _sum0(F.col("price")).alias("expected"))
    c = collections.groupBy("snapshot_id").agg(
        F.count("*").alias("collections"), _sum0(F.col("collected_amount")).alias("collected")
    )
    j = o.join(c, "snapshot_id", "full")
    expected = F.coalesce(F.col("expected"), F.lit(0))
    collected = F.coalesce(F.col("collected"), F.lit(0))
    return j.select(
        "snapshot_id",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("collections", F.lit(0)).alias("collections"),
        money2(expected).alias("total_expected"),
        money2(collected).alias("total_collected"),
        rate_pct(collected, expected).alias("collection_rate"),
    )


def _orders_with_nets(orders: DataFrame, collections: DataFrame) -> DataFrame:
    nets = order_nets(collections)
    return orders.select(*ORDER_KEY, "platform", "price", "cost").join(nets, ORDER_KEY, "left")


def platform_breakdown(orders: DataFrame, collections: DataFrame) -> DataFrame:
    """Per snapshot and order platform: orders, expected, cost, matched signed payouts and rate.

    Payouts are reduced to one net per order before the join, so an order
    with several payout rows is counted once.
    """
    j = _orders_with_nets(orders, collections)
    g = j.groupBy("snapshot_id", "platform").agg(
        F.count("*").alias("orders"),
        _sum0(F.col("price")).alias("expected"),
        _sum0(F.col("cost")).alias("cost"),
        _sum0(F.col("net")).alias("collected"),
    )
    return g.select(
        "snapshot_id",
        "platform",
        "orders",
        money2(F.col("expected")).alias("expected"),
        money2(F.col("cost")).alias("cost"),
        money2(F.col("collected")).alias("collected"),
        rate_pct(F.col("collected"), F.col("expected")).alias("rate"),
    )


def platform_ranking(orders: DataFrame, collections: DataFrame) -> DataFrame:
    """Platforms ranked within each snapshot by distinct orders, ties by name."""
    j = _orders_with_nets(orders, collections)
    g = j.groupBy("snapshot_id", "platform").agg(
        F.count_distinct("order_id").alias("orders"),
        _sum0(F.col("price")).alias("expected"),
        _sum0(F.col("net")).alias("collected"),
    )
    w = Window.partitionBy("snapshot_id").orderBy(F.col("orders").desc(), F.col("platform"))
    return g.select(
        "snapshot_id",
        "platform",
        "orders",
        money2(F.col("expected")).alias("expected"),
        money2(F.col("collected")).alias("collected"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def status_distribution(orders: DataFrame, collections: DataFrame, tolerance: str = "0.1") -> DataFrame:
    """Orders per snapshot that are unpaid, overpaid or paid by their signed payout sum.

    All three statuses appear for every snapshot with orders, zero-filled.
    """
    j = _orders_with_nets(orders, collections)
    net = F.coalesce(F.col("net"), F.lit(0))
    unpaid = net == 0
    overpaid = ~unpaid & (net > F.col("price") + F.lit(tolerance).cast(MONEY))
    g = j.groupBy("snapshot_id").agg(
        F.count_if(~unpaid & ~overpaid).alias("paid"),
        F.count_if(unpaid).alias("unpaid"),
        F.count_if(overpaid).alias("overpaid"),
    )
    return g.unpivot("snapshot_id", ["paid", "unpaid", "overpaid"], "status", "orders")


def weekly_trend(orders: DataFrame) -> DataFrame:
    """Orders and sales per ISO week number within each snapshot; years share a week's row."""
    return (
        orders.filter(F.col("week_number").isNotNull())
        .groupBy("snapshot_id", "week_number")
        .agg(F.count("*").alias("orders"), money2(_sum0(F.col("price"))).alias("sales"))
    )


_KPI_SUMS = {
    "expected_amount": "total_expected",
    "original_collected": "total_original",
    "total_collection_fee": "total_fees",
    "collected_amount": "total_collected",
    "returned_amount": "total_returned",
    "net_profit": "total_net_profit",
}


def report_kpis(ledger: DataFrame) -> DataFrame:
    """Report summary per snapshot: six money totals, collection rate and status counts.

    Overpaid orders are counted in no status column.
    """
    status = F.col("status")
    g = ledger.groupBy("snapshot_id").agg(
        *[_sum0(F.col(src)).alias(dst) for src, dst in _KPI_SUMS.items()],
        F.count("*").alias("total_orders"),
        F.count_if(status == "paid").alias("paid"),
        F.count_if(status == "unpaid").alias("unpaid"),
        F.count_if(status == "returned").alias("returned"),
    )
    return g.select(
        "snapshot_id",
        *[money2(F.col(dst)).alias(dst) for dst in _KPI_SUMS.values()],
        positive_rate_pct(F.col("total_collected"), F.col("total_expected")).alias("collection_rate"),
        "total_orders",
        "paid",
        "unpaid",
        "returned",
    )


def account_summary(ledger: DataFrame) -> DataFrame:
    """Per snapshot, platform and exact account text: order count and the six report totals."""
    names = {
        "expected_amount": "expected",
        "original_collected": "original",
        "total_collection_fee": "fees",
        "collected_amount": "collected",
        "returned_amount": "returned",
        "net_profit": "net_profit",
    }
    g = ledger.groupBy("snapshot_id", "platform", "account_name").agg(
        F.count("*").alias("orders"), *[_sum0(F.col(src)).alias(dst) for src, dst in names.items()]
    )
    return g.select(
        "snapshot_id",
        "platform",
        "account_name",
        "orders",
        *[money2(F.col(dst)).alias(dst) for dst in names.values()],
    )


def add_ratios(totals: DataFrame, keys: list[str], sales: str = "expected") -> DataFrame:
    """Collection rate and profit margin as unrounded percentages of sales; 0 when sales are 0."""

    def pct(col: str) -> Column:
        return F.when(F.col(sales) != 0, F.col(col).cast("double") / F.col(sales).cast("double") * 100).otherwise(
            F.lit(0.0)
        )

    return totals.select(*keys, pct("collected").alias("collection_rate"), pct("net_profit").alias("profit_margin"))


def returns_audit(ledger: DataFrame) -> DataFrame:
    """Per snapshot: refunded but never scanned back, and scanned back but not returned."""
    flag = F.col("physical_receipt_flag")
    returned = F.col("status") == "returned"
    return ledger.groupBy("snapshot_id").agg(
        F.count_if(returned & (flag == 0)).alias("returned_not_received"),
        F.count_if(~returned & (flag == 1)).alias("received_not_returned"),
    )


def item_quantities(ledger: DataFrame) -> DataFrame:
    """Quantity sold per platform, account and exact item name, largest first within an account."""
    account = F.when(is_blank("account_name"), F.lit(UNSPECIFIED)).otherwise(F.col("account_name"))
    items = explode_items(
        ledger.select(*ORDER_KEY, "platform", account.alias("account"), "items_summary"), "report"
    )
    g = items.groupBy("snapshot_id", "platform", "account", F.col("name").alias("item_name")).agg(
        F.sum("qty").alias("total_qty")
    )
    w = Window.partitionBy("snapshot_id", "platform", "account").orderBy(
        F.col("total_qty").desc(), F.col("item_name")
    )
    return g.withColumn("position", F.row_number().over(w).cast("int"))


def payment_method_performance(ledger: DataFrame) -> DataFrame:
    """Per payment method: orders, share, sales, mean value, cancellations and commission.

    The snapshot's order total for the share comes from a window over the
    already-aggregated rows (one per method), not over the ledger.
    """
    method = F.when(is_blank("payment_method"), F.lit(UNSPECIFIED)).otherwise(F.col("payment_method"))
    g = (
        ledger.withColumn("method", method)
        .withColumn("cancelled", cancelled_flag())
        .groupBy("snapshot_id", "method")
        .agg(
            F.count("*").alias("orders"),
            _sum0(F.col("expected_amount")).cast(MONEY).alias("sales"),
            F.avg(F.col("expected_amount").cast("double")).alias("avg_order_value"),
            F.count_if(F.col("cancelled")).alias("cancelled"),
            _sum0(F.col("commission")).cast(MONEY).alias("commission"),
        )
    )
    per_snapshot = Window.partitionBy("snapshot_id")
    rank = Window.partitionBy("snapshot_id").orderBy(F.col("orders").desc(), F.col("method"))
    return g.select(
        "snapshot_id",
        F.col("method").alias("payment_method"),
        "orders",
        (F.col("orders") / F.sum("orders").over(per_snapshot) * 100).alias("order_share"),
        "sales",
        "avg_order_value",
        "cancelled",
        (F.col("cancelled") / F.col("orders") * 100).alias("cancellation_rate"),
        "commission",
        F.row_number().over(rank).cast("int").alias("position"),
    )


def status_pivot(ledger: DataFrame) -> DataFrame:
    """Orders per platform and account by payment status, one zero-filled column per status."""
    status = F.col("status")
    return ledger.groupBy("snapshot_id", "platform", "account_name").agg(
        *[F.count_if(status == s).alias(s) for s in STATUSES]
    )


def dominant_modes() -> list[Column]:
    """Aggregates ``week`` and ``yr``: the most frequent week number and order year."""
    return [
        F.mode("week_number", deterministic=True).alias("week"),
        F.mode(F.year("order_date"), deterministic=True).alias("yr"),
    ]


def period_of(as_of) -> list[Column]:
    """week_number and year from :func:`dominant_modes`, with 0 and the year of ``as_of`` where there is none."""
    return [
        F.coalesce(F.col("week"), F.lit(0)).cast("int").alias("week_number"),
        F.coalesce(F.col("yr"), F.year(F.lit(as_of).cast("date"))).cast("int").alias("year"),
    ]


def dominant_period(ledger: DataFrame, as_of) -> DataFrame:
    """The week and year a snapshot's report is filed under.

    Most frequent non-null week (ties to the smallest; 0 when none) and most
    frequent order year (ties to the smallest; the year of ``as_of`` when none),
    chosen independently.
    """
    return ledger.groupBy("snapshot_id").agg(*dominant_modes()).select("snapshot_id", *period_of(as_of))


def summary_stats(ledger: DataFrame, snapshot_ids: DataFrame | None = None) -> DataFrame:
    """Summary statistics per snapshot with completeness counts.

    Profit here deducts neither the collection fee nor refunds. With
    ``snapshot_ids`` (a one-column frame), every requested snapshot gets a
    row, zeros when its ledger is empty.
    """
    comp = completeness()
    profit = F.col("collected_amount") - (F.col("cost") + F.col("shipping") + F.col("commission") + F.col("tax"))
    g = ledger.groupBy("snapshot_id").agg(
        F.count("*").alias("total_orders"),
        _sum0(F.col("expected_amount")).alias("sales"),
        _sum0(F.col("collected_amount")).alias("collected"),
        _sum0(profit).alias("profit"),
        *[F.count_if(comp == c).alias(c) for c in ("full", "partial", "uncollected", "returned")],
    )
    if snapshot_ids is not None:
        g = snapshot_ids.select("snapshot_id").distinct().join(g, "snapshot_id", "left")
    zero = F.lit(0)
    sales = F.coalesce(F.col("sales"), zero)
    collected = F.coalesce(F.col("collected"), zero)
    prof = F.coalesce(F.col("profit"), zero)
    orders = F.coalesce(F.col("total_orders"), zero)
    pct2 = "decimal(18,2)"
    return g.select(
        "snapshot_id",
        orders.cast("bigint").alias("total_orders"),
        money2(sales).alias("total_sales"),
        money2(collected).alias("total_collected"),
        money2(sales - collected).alias("total_uncollected"),
        money2(prof).alias("net_profit"),
        rate_pct(collected, sales, 2, pct2).alias("collection_rate"),
        F.when(sales != 0, F.round(F.try_divide(prof * 100, sales), 2)).otherwise(zero).try_cast(pct2).alias(
            "profit_margin"
        ),
        F.when(orders > 0, F.round(F.try_divide(sales, orders), 2)).otherwise(zero).try_cast(pct2).alias(
            "avg_order_value"
        ),
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in ("full", "partial", "uncollected", "returned")],
    )


def platform_stats(ledger: DataFrame) -> DataFrame:
    """Per snapshot and platform: orders, sales, collected, profit, rate and margin (2 places)."""
    profit = F.col("collected_amount") - (F.col("cost") + F.col("shipping") + F.col("commission") + F.col("tax"))
    g = ledger.groupBy("snapshot_id", "platform").agg(
        F.count("*").alias("total_orders"),
        _sum0(F.col("expected_amount")).alias("sales"),
        _sum0(F.col("collected_amount")).alias("collected"),
        _sum0(profit).alias("profit"),
    )
    pct2 = "decimal(18,2)"
    sales = F.col("sales")
    return g.select(
        "snapshot_id",
        "platform",
        "total_orders",
        money2(sales).alias("total_sales"),
        money2(F.col("collected")).alias("total_collected"),
        money2(F.col("profit")).alias("net_profit"),
        F.when(sales != 0, F.round(F.try_divide(F.col("collected") * 100, sales), 2))
        .otherwise(F.lit(0))
        .try_cast(pct2)
        .alias("collection_rate"),
        F.when(sales != 0, F.round(F.try_divide(F.col("profit") * 100, sales), 2))
        .otherwise(F.lit(0))
        .try_cast(pct2)
        .alias("profit_margin"),
    )


def account_kpis(accounts: DataFrame) -> DataFrame:
    """Accounts, distinct platforms, accounts in SA (exact text) and elsewhere."""
    in_sa = F.count_if(F.coalesce(F.col("country") == "SA", F.lit(False)))
    return accounts.agg(
        F.count("*").alias("accounts"),
        F.count_distinct("platform_name").alias("platforms"),
        in_sa.alias("in_sa"),
        (F.count("*") - in_sa).alias("elsewhere"),
    )


def ingest_audit(orders: DataFrame, kept_orders: DataFrame, collections: DataFrame, kept_collections: DataFrame) -> DataFrame:
    """Per table, snapshot and source file: rows extracted, kept and dropped as duplicates."""

    def audit(table: str, all_rows: DataFrame, kept: DataFrame) -> DataFrame:
        flagged = all_rows.select("seq", "snapshot_id", "source_file").join(
            kept.select("seq", F.lit(True).alias("kept")), "seq", "left"
        )
        return flagged.groupBy("snapshot_id", "source_file").agg(
            F.count("*").alias("extracted"), F.count_if(F.col("kept").isNotNull()).alias("kept")
        ).select(
            F.lit(table).alias("table_name"),
            "snapshot_id",
            "source_file",
            "extracted",
            "kept",
            (F.col("extracted") - F.col("kept")).alias("duplicates"),
        )

    return audit("orders", orders, kept_orders).unionByName(audit("collections", collections, kept_collections))
