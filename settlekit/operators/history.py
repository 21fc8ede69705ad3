"""Results over the whole history: every order once, with its payouts from all weekly runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.items import explode_items
from settlekit.functions.text import normalise_names
from settlekit.operators.costing import apply_recost, recost_orders
from settlekit.operators.ledger import collection_rollup, payment_status, profit, store_cancelled
from settlekit.operators.reports import money2
from settlekit.schemas import MONEY

PAYOUT_SUMS = ("original_collected", "total_collection_fee", "collected_amount", "returned_amount")


def first_exports(orders: DataFrame) -> DataFrame:
    """Each order id's kept row with the smallest seq, with the store status of its latest row."""
    first = [F.min_by(c, "seq").alias(c) for c in orders.columns if c not in ("order_id", "seq", "salla_status")]
    return orders.groupBy("order_id").agg(*first, F.max_by("salla_status", "seq").alias("salla_status"))


def payments_across_runs(first: DataFrame, collections: DataFrame) -> DataFrame:
    """First exports with the payouts of any snapshot: their sums, counts, dates and the payment status.

    Payouts without an order are left out.
    """
    paid = ~F.col("is_return") & (F.col("collected_amount") != 0)
    runs = collections.groupBy("order_id").agg(
        F.min(F.when(paid, F.col("snapshot_id"))).alias("paid_snapshot_id"),
        F.min(F.when(paid, F.col("collection_date"))).alias("first_collection_date"),
    )
    totals = collection_rollup(collections, ["order_id"]).drop("max_account").join(runs, "order_id")
    joined = first.withColumnsRenamed({"snapshot_id": "order_snapshot_id", "price": "expected_amount"}).join(totals, "order_id", "left")
    filled = joined.withColumns(
        {c: F.coalesce(c, F.lit(0)).cast(MONEY) for c in PAYOUT_SUMS}
        | {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("transaction_count", "return_count")}
    )
    return filled.withColumns({"status": payment_status(), "store_cancelled": store_cancelled()})


def settle_across_runs(orders: DataFrame, collections: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per order id: its first export, recosted, with payouts of any snapshot.

    An order exported again in a later run can only change store_cancelled. items_summary comes
    along for product reports.
    """
    first = first_exports(orders)
    first = apply_recost(first, recost_orders(first, catalogue))
    return payments_across_runs(first, collections).select(
        "order_id",
        "order_snapshot_id",
        "platform",
        "account_name",
        "order_date",
        "expected_amount",
        *PAYOUT_SUMS,
        "cost",
        profit(True).alias("net_profit"),
        "status",
        "store_cancelled",
        "transaction_count",
        "return_count",
        "last_collection_date",
        "paid_snapshot_id",
        "items_summary",
    )


def monthly_profit(settled: DataFrame) -> DataFrame:
    """Counts and money totals per month of the order date, platform and account; undated orders share a null month."""
    sums = {
        "expected_amount": "sales",
        "collected_amount": "collected",
        "returned_amount": "returned",
        "total_collection_fee": "fees",
        "cost": "cost",
        "net_profit": "net_profit",
    }
    month = F.trunc("order_date", "month").alias("month")
    return settled.groupBy(month, "platform", "account_name").agg(
        F.count("*").alias("orders"),
        F.count_if("store_cancelled").alias("cancelled_orders"),
        *[money2(F.coalesce(F.sum(c), F.lit(0))).alias(name) for c, name in sums.items()],
    )


def receivables_ageing(settled: DataFrame, as_of=None) -> DataFrame:
    """Expected amounts of unpaid, uncancelled orders per platform and account, by age on ``as_of``.

    The date defaults to the latest order date.
    """
    day = F.lit(as_of).cast("date") if as_of is not None else settled.select(F.max("order_date")).scalar()
    owed = settled.filter((F.col("status") == "unpaid") & ~F.col("store_cancelled")).withColumn("age", F.datediff(day, "order_date"))
    age = F.col("age")
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("expected_amount"))), F.lit(0)).cast(MONEY)
    return owed.groupBy("platform", "account_name").agg(
        F.count("*").alias("orders"),
        total(age <= 30).alias("days_0_30"),
        total(age.between(31, 60)).alias("days_31_60"),
        total(age.between(61, 90)).alias("days_61_90"),
        total(age > 90).alias("over_90"),
        total(age.isNull()).alias("undated"),
        total(F.lit(True)).alias("total"),
    )


def cash_forecast(payments: DataFrame) -> DataFrame:
    """Money still owed per platform and week in which it should arrive.

    ``payments`` comes from :func:`payments_across_runs`. A platform's typical delay is the least
    number of days within which at least half of its paid orders were paid. An owed order is due
    that long after its date; weeks begin on Monday. Without a date or a typical delay the week is null.
    """
    delay = F.datediff("first_collection_date", "order_date").alias("delay")
    paid = payments.where(F.col("status").isin("paid", "overpaid")).select(F.col("platform").alias("of"), delay).where("delay is not null")
    typical = paid.groupBy("of").agg(F.expr("cast(percentile_disc(0.5) within group (order by delay) as int)").alias("typical_days"))
    owed = payments.where((F.col("status") == "unpaid") & ~F.col("store_cancelled"))
    due = owed.join(typical, F.col("platform").eqNullSafe(F.col("of")), "left").withColumn(
        "due_week", F.trunc(F.date_add("order_date", F.col("typical_days")), "week")
    )
    return due.groupBy("platform", "due_week", "typical_days").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("expected_amount"), F.lit(0)).cast(MONEY).alias("amount")
    )


def receivables_by_run(first: DataFrame, collections: DataFrame, runs: DataFrame) -> DataFrame:
    """How the money owed per platform moved in every run (column snapshot_id of ``runs``).

    ``first`` holds the first exports of orders, ``collections`` the kept payouts. An order changes
    state only in the run that brings it and in runs that bring payouts for it, so only those are
    looked at, whatever the number of runs; the balances between are running sums over a row per
    run and platform. Cancelled orders are left out.
    """
    orders = first.where(~store_cancelled()).select("order_id", "platform", F.col("snapshot_id").alias("entered"), F.col("price").alias("owed"))
    pays, returns = F.count_if(~F.col("is_return")), F.count_if("is_return")
    net = F.coalesce(F.sum(F.when(~F.col("is_return"), F.col("collected_amount"))), F.lit(0))
    paid = collections.groupBy("order_id", "snapshot_id").agg(pays.alias("pays"), returns.alias("returns"), net.alias("net"))
    nothing = orders.select("*", F.col("entered").alias("snapshot_id"), *[F.lit(0).alias(c) for c in ("pays", "returns", "net")])
    # What was paid before the order came counts from then on.
    events = nothing.unionByName(orders.join(paid, "order_id").withColumn("snapshot_id", F.greatest("snapshot_id", "entered")))
    by_run = events.groupBy("order_id", "platform", "entered", "owed", "snapshot_id").agg(*[F.sum(c).alias(c) for c in ("pays", "returns", "net")])
    so_far = Window.partitionBy("order_id").orderBy("snapshot_id")
    total = lambda c: F.sum(c).over(so_far)
    is_open = (total("net") == 0) & ~((total("returns") > 0) & (total("pays") == 0))
    states = by_run.withColumn("open", is_open).withColumn("before", F.lag("open").over(so_far))
    came, was = F.col("before").isNull(), F.coalesce("before", F.lit(True))
    moved = lambda when: F.when(when, F.col("owed")).otherwise(0)
    moves = states.select(
        "snapshot_id",
        "platform",
        moved(came).alias("new_orders"),
        moved(~was & F.col("open")).alias("reopened"),
        moved(was & ~F.col("open")).alias("settled"),
        (F.col("open").cast("int") - F.coalesce(F.col("before").cast("int"), F.lit(0))).alias("opened"),
    )
    # Every run from the platform's first order on has a row, also when nothing moved.
    all_runs = runs.where("snapshot_id is not null").select(F.array_sort(F.collect_set("snapshot_id"))).scalar()
    since = orders.groupBy("platform").agg(F.min("entered").alias("since")).withColumn("runs", all_runs)
    quiet = since.select(F.explode(F.filter("runs", lambda r: r >= F.col("since"))).alias("snapshot_id"), "platform")
    quiet = quiet.select("*", *[F.lit(0).alias(c) for c in moves.columns[2:]])
    totals = moves.unionByName(quiet).groupBy("snapshot_id", "platform").agg(*[F.sum(c).alias(c) for c in moves.columns[2:]])
    until = Window.partitionBy("platform").orderBy("snapshot_id")
    change = F.col("new_orders") + F.col("reopened") - F.col("settled")
    balances = totals.withColumn("closing", F.sum(change).over(until)).withColumn("opening", F.col("closing") - change)
    money = [F.col(c).cast(MONEY).alias(c) for c in ("opening", "new_orders", "reopened", "settled", "closing")]
    return balances.select("snapshot_id", "platform", *money, F.sum("opened").over(until).cast("bigint").alias("open_orders"))


def product_profit(settled: DataFrame) -> DataFrame:
    """Quantity, sales and profit per normalised product name, each order split over its items by quantity.

    Orders without items, or whose quantities sum to 0, count whole under a null product.
    """
    keyed = settled.select(F.col("order_snapshot_id").alias("snapshot_id"), "order_id", "items_summary")
    items = explode_items(keyed, "report").select("order_id", "name", "qty")
    whole = items.groupBy("order_id").agg(F.sum("qty").alias("all_qty")).filter("all_qty <> 0")
    names = items.select("name").distinct().withColumn("product", normalise_names("name"))
    parts = items.join(names, "name").groupBy("order_id", "product").agg(F.sum("qty").alias("qty"))
    split = settled.select("order_id", "expected_amount", "net_profit").join(whole, "order_id", "left").join(parts, "order_id", "left")
    split = split.select("*", F.col("all_qty").isNotNull().alias("known")).select(
        "order_id",
        F.when(F.col("known"), F.col("product")).alias("product"),
        F.when(F.col("known"), F.col("qty")).otherwise(0).alias("qty"),
        "expected_amount",
        "net_profit",
        F.when(F.col("known"), F.col("qty") / F.col("all_qty")).otherwise(1.0).alias("share"),
    )
    # An order whose quantities cancel out has a row per item here but counts once.
    split = split.groupBy("order_id", "product").agg(*[F.max(c).alias(c) for c in ("qty", "expected_amount", "net_profit", "share")])
    amount = lambda c: F.sum(F.col(c).cast("double") * F.col("share")).alias("sales" if c == "expected_amount" else c)
    return split.groupBy("product").agg(
        F.count("*").alias("orders"), F.sum("qty").cast("bigint").alias("quantity"), amount("expected_amount"), amount("net_profit")
    )


def weekly_trend_by_iso_year(orders: DataFrame) -> DataFrame:
    """Orders and sales per snapshot, ISO year and ISO week of the order date."""
    year: Column = F.expr("extract(YEAROFWEEK FROM order_date)").cast("int")
    dated = orders.filter(F.col("order_date").isNotNull())
    return dated.groupBy("snapshot_id", year.alias("iso_year"), F.weekofyear("order_date").alias("week_number")).agg(
        F.count("*").alias("orders"), money2(F.coalesce(F.sum("price"), F.lit(0))).alias("sales")
    )
