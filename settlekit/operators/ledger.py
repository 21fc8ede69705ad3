"""The reconciliation ledger: one row per order and snapshot, and the rules read from it.

Orders and payouts are both reduced to the ``(snapshot_id, order_id)`` grain
before they meet, so the ledger join never multiplies an order by its payout
rows, and both sides arrive hash-partitioned on the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.text import is_blank
from settlekit.schemas import MONEY, ORDER_KEY

# Default tolerance, in SAR, above the expected amount before an order is overpaid.
STATUS_TOLERANCE = "0.1"

# Store status fragments that mark an order as cancelled or returned.
CANCELLED_MARKERS = ("ملغي", "مسترجع", "canceled", "cancelled")

# What the ledger reads of an order.
ORDER_COLUMNS = [
    *ORDER_KEY,
    "platform",
    "account_name",
    "order_date",
    "week_number",
    "price",
    "cost",
    "shipping",
    "commission",
    "tax",
    "items_summary",
    "payment_method",
    "salla_status",
    "tracking_number",
]

LEDGER_COLUMNS = [
    "snapshot_id",
    "order_id",
    "platform",
    "account_name",
    "order_date",
    "week_number",
    "expected_amount",
    "original_collected",
    "total_collection_fee",
    "collected_amount",
    "returned_amount",
    "difference",
    "cost",
    "shipping",
    "commission",
    "tax",
    "net_profit",
    "status",
    "physical_receipt_flag",
    "items_summary",
    "payment_method",
    "salla_status",
    "last_collection_date",
    "transaction_count",
    "return_count",
]


def _money_sum(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)


def collection_rollup(collections: DataFrame, keys: list[str] = ORDER_KEY) -> DataFrame:
    """Reduce kept payout rows to one row per key: snapshot and exact order id text unless given.

    Payment rows give gross, fee and net sums and a count; refund rows give
    the sum of absolute nets and a count; all rows give the latest date and
    the greatest account name. Partial aggregation runs before the shuffle.
    """
    pay = ~F.col("is_return")
    ret = F.col("is_return")
    return collections.groupBy(*keys).agg(
        _money_sum(F.when(pay, F.col("original_amount"))).alias("original_collected"),
        _money_sum(F.when(pay, F.col("collection_fee"))).alias("total_collection_fee"),
        _money_sum(F.when(pay, F.col("collected_amount"))).alias("collected_amount"),
        _money_sum(F.when(ret, F.abs("collected_amount"))).alias("returned_amount"),
        F.count_if(pay).alias("transaction_count"),
        F.count_if(ret).alias("return_count"),
        F.max("collection_date").alias("last_collection_date"),
        F.max("account_name").alias("max_account"),
    )


def receipt_hits(orders: DataFrame, registered: DataFrame) -> DataFrame:
    """Orders scanned back at the warehouse, by order id, tracking number or both.

    Each order contributes at most two lookup keys, which are semi-joined to
    the registered ids in one equi-join; an order scanned under both keys is
    still one row, so nothing downstream is doubled.
    """
    tracking = F.col("tracking_number")
    keys = orders.select(
        *ORDER_KEY,
        F.explode(
            F.array(
                F.struct(F.col("order_id").alias("key"), F.lit(True).alias("by_id")),
                F.struct(F.when(~is_blank(tracking), tracking).alias("key"), F.lit(False).alias("by_id")),
            )
        ).alias("k"),
    ).select(*ORDER_KEY, "k.key", "k.by_id")
    ids = registered.select(F.col("tracking_id").alias("key"))
    hits = keys.filter(F.col("key").isNotNull()).join(ids, "key", "left_semi")
    return hits.groupBy(*ORDER_KEY).agg(
        F.max(F.col("by_id").cast("int")).alias("by_id"),
        F.max((~F.col("by_id")).cast("int")).alias("by_tracking"),
    )


def flag_physical_receipt(orders: DataFrame, registered: DataFrame) -> DataFrame:
    """One row per order: receipt flag and which key matched (order_id, tracking_number, both, none)."""
    hits = receipt_hits(orders, registered)
    joined = orders.select(*ORDER_KEY).join(hits, ORDER_KEY, "left")
    by_id = F.coalesce(F.col("by_id"), F.lit(0)) == 1
    by_trk = F.coalesce(F.col("by_tracking"), F.lit(0)) == 1
    return joined.select(
        *ORDER_KEY,
        (by_id | by_trk).cast("int").alias("physical_receipt_flag"),
        F.when(by_id & by_trk, "both")
        .when(by_id, "order_id")
        .when(by_trk, "tracking_number")
        .otherwise("none")
        .alias("matched_by"),
    )


def payment_status(tolerance: str = STATUS_TOLERANCE) -> Column:
    """returned, unpaid, overpaid beyond the tolerance, else paid (first rule that holds)."""
    return (
        F.when((F.col("return_count") > 0) & (F.col("transaction_count") == 0), "returned")
        .when(F.col("collected_amount") == 0, "unpaid")
        .when(F.col("collected_amount") > F.col("expected_amount") + F.lit(tolerance).cast(MONEY), "overpaid")
        .otherwise("paid")
    )


def profit(deduct_fee: bool = True) -> Column:
    """Net profit: collected less costs, fees (when deducted) and refunds."""
    costs = F.col("cost") + F.col("shipping") + F.col("commission") + F.col("tax")
    if deduct_fee:
        costs = costs + F.col("total_collection_fee")
    return (F.col("collected_amount") - costs - F.col("returned_amount")).cast(MONEY)


def reconcile(orders: DataFrame, collections: DataFrame, registered: DataFrame) -> DataFrame:
    """Build the ledger from kept orders, kept payouts and registered return scans.

    A payout matches an order on snapshot and exact order id text; platform is
    ignored. The result carries the ledger columns plus the order's
    tracking number for follow-up lists.
    """
    rollup = collection_rollup(collections).drop("max_account")
    hits = receipt_hits(orders, registered)
    zero = F.lit(0).cast(MONEY)
    led = (
        orders.join(rollup, ORDER_KEY, "left")
        .join(hits, ORDER_KEY, "left")
        .select(
            *ORDER_KEY,
            "platform",
            "account_name",
            "order_date",
            "week_number",
            F.col("price").alias("expected_amount"),
            F.coalesce("original_collected", zero).alias("original_collected"),
            F.coalesce("total_collection_fee", zero).alias("total_collection_fee"),
            F.coalesce(F.col("collected_amount"), zero).alias("collected_amount"),
            F.coalesce("returned_amount", zero).alias("returned_amount"),
            "cost",
            "shipping",
            "commission",
            "tax",
            F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"),
            F.coalesce("return_count", F.lit(0)).alias("return_count"),
            F.when(F.col("by_id").isNotNull(), 1).otherwise(0).alias("physical_receipt_flag"),
            "items_summary",
            "payment_method",
            "salla_status",
            "last_collection_date",
            "tracking_number",
        )
    )
    led = led.withColumns(
        {
            "difference": (F.col("original_collected") - F.col("collected_amount")).cast(MONEY),
            "net_profit": profit(True),
            "status": payment_status(),
        }
    )
    return led.select(*LEDGER_COLUMNS, "tracking_number")


def order_profit(ledger: DataFrame) -> DataFrame:
    """Net profit as reported (fee deducted again) and with the fee counted once."""
    return ledger.select(
        *ORDER_KEY,
        profit(True).alias("net_profit"),
        profit(False).alias("net_profit_fee_once"),
        (F.col("original_collected") - F.col("collected_amount")).cast(MONEY).alias("difference"),
    )


def order_status(ledger: DataFrame, tolerance: str = STATUS_TOLERANCE) -> DataFrame:
    return ledger.select(*ORDER_KEY, payment_status(tolerance).alias("status"))


def store_cancelled() -> Column:
    """A store status that contains a cancelled or returned marker."""
    status = F.lower(F.coalesce(F.col("salla_status"), F.lit("")))
    marked = F.lit(False)
    for marker in CANCELLED_MARKERS:
        marked = marked | status.contains(marker)
    return marked


def cancelled_flag() -> Column:
    """Any refund row, or a store status containing a cancelled or returned marker."""
    return (F.col("return_count") > 0) | store_cancelled()


def flag_cancelled(ledger: DataFrame) -> DataFrame:
    return ledger.select(*ORDER_KEY, cancelled_flag().alias("cancelled"))


def completeness(tolerance: str = STATUS_TOLERANCE) -> Column:
    """returned, uncollected, partial beyond the tolerance, else full."""
    return (
        F.when((F.col("return_count") > 0) & (F.col("transaction_count") == 0), "returned")
        .when(F.col("collected_amount") <= 0, "uncollected")
        .when(F.col("collected_amount") < F.col("expected_amount") - F.lit(tolerance).cast(MONEY), "partial")
        .otherwise("full")
    )


def collection_completeness(ledger: DataFrame, tolerance: str = STATUS_TOLERANCE) -> DataFrame:
    return ledger.select(*ORDER_KEY, completeness(tolerance).alias("completeness"))


def pending_orders(ledger: DataFrame) -> DataFrame:
    """Everything not paid: unpaid, overpaid and returned orders, for follow-up."""
    return ledger.filter(F.col("status") != "paid").select(
        *ORDER_KEY, "status", "platform", "account_name", "expected_amount", "collected_amount"
    )


def returned_orders(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("returned_amount") > 0).select(
        *ORDER_KEY, "returned_amount", "return_count", "status", "physical_receipt_flag"
    )


def overdue_orders(ledger: DataFrame, as_of, days: int) -> DataFrame:
    """Unpaid orders at least ``days`` old on ``as_of``."""
    age = F.datediff(F.lit(as_of).cast("date"), F.col("order_date"))
    return (
        ledger.filter((F.col("status") == "unpaid") & F.col("order_date").isNotNull())
        .withColumn("days_since_order", age.cast("int"))
        .filter(F.col("days_since_order") >= days)
        .select(
            *ORDER_KEY,
            "platform",
            "order_date",
            F.col("expected_amount").alias("price"),
            "days_since_order",
            "status",
        )
    )


def returns_mismatch(ledger: DataFrame) -> DataFrame:
    """Refunded but never scanned back, and scanned back but not refunded."""
    flag = F.col("physical_receipt_flag")
    returned = F.col("status") == "returned"
    return (
        ledger.withColumn(
            "mismatch",
            F.when(returned & (flag == 0), "returned_not_received").when(~returned & (flag == 1), "received_not_returned"),
        )
        .filter(F.col("mismatch").isNotNull())
        .select(
            *ORDER_KEY, "mismatch", "platform", "account_name", "tracking_number", "returned_amount", "status"
        )
    )


def orphan_collections(collections: DataFrame, orders: DataFrame) -> DataFrame:
    """Kept payout rows with no kept order of the same id in the same snapshot.

    ``orphan_ids`` is the number of distinct orphan ids in the row's snapshot,
    computed by an aggregation joined back on the snapshot (one row each).
    """
    orphans = collections.join(orders.select(*ORDER_KEY), ORDER_KEY, "left_anti")
    counts = orphans.groupBy("snapshot_id").agg(F.count_distinct("order_id").alias("orphan_ids"))
    return orphans.join(counts, "snapshot_id").select(
        "seq", "snapshot_id", "order_id", "platform", "collected_amount", "orphan_ids"
    )


def late_payout_matches(orphans: DataFrame, orders: DataFrame) -> DataFrame:
    """Match orphan payouts to the same order id in another snapshot.

    The nearest earlier order snapshot wins, else the nearest later one.
    Orphan rows are first reduced to distinct (snapshot, id) keys, so the
    lookup pairs each key only with the snapshots its id has orders in,
    never payout rows with each other.
    """
    order_runs = orders.select(
        "order_id", F.col("snapshot_id").alias("order_snapshot"), F.col("platform").alias("order_platform")
    )
    keys = orphans.select(*ORDER_KEY).distinct()
    pairs = keys.join(order_runs, "order_id", "left")
    earlier = F.when(F.col("order_snapshot") < F.col("snapshot_id"), F.col("order_snapshot"))
    later = F.when(F.col("order_snapshot") > F.col("snapshot_id"), F.col("order_snapshot"))
    best = pairs.groupBy(*ORDER_KEY).agg(
        F.max_by(F.struct("order_snapshot", "order_platform"), earlier).alias("before"),
        F.min_by(F.struct("order_snapshot", "order_platform"), later).alias("after"),
    )
    match = F.coalesce(F.col("before"), F.col("after"))
    matched = best.select(
        *ORDER_KEY,
        match["order_snapshot"].alias("matched_snapshot_id"),
        (F.col("snapshot_id") - match["order_snapshot"]).alias("lag_runs"),
        match["order_platform"].alias("order_platform"),
    )
    return orphans.select("seq", *ORDER_KEY).join(matched, ORDER_KEY, "left").select(
        "seq", "snapshot_id", "order_id", "matched_snapshot_id", "lag_runs", "order_platform"
    )
