"""Product costs: load-time SKU costing, five-tier item matching, recosting and product discovery.

Item matching runs on distinct names only. Tiers 1, 2, 4 and 5 are equi-joins;
tier 3 (containment either way) looks up the shorter name's rarest character n-gram in an
index of the longer names' n-grams and verifies the candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.items import explode_items, items_from_json
from settlekit.functions.text import assign_auto_sku, normalise_names, strip_ws
from settlekit.operators.ranking import global_position
from settlekit.schemas import MONEY, ORDER_KEY
from settlekit.sinks.writers import stored

# First run of 4+ SKU characters inside an item name (tier 4).
SKU_TOKEN = r"[A-Za-z0-9\-_]{4,}"
# Longest n-gram of the containment index, and the tasks over which a frequent one is spread.
GRAM = 4
SPREAD = 64


def cost_by_sku(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Load-time order cost from JSON items: catalogue cost times quantity over exact SKU hits."""
    items = items_from_json(orders, "bigint").filter(F.col("sku") != "")
    skus = catalogue.select(F.col("sku").alias("item_sku"), F.col("cost").alias("unit_cost"))
    hits = items.join(skus, items["sku"] == skus["item_sku"]).groupBy("seq").agg(
        F.sum(F.col("unit_cost") * F.col("qty")).alias("sku_cost"), F.count("*").alias("matched_items")
    )
    base = orders.filter(F.col("items_json").isNotNull()).select("seq")
    return base.join(hits, "seq", "left").select(
        "seq",
        F.coalesce(F.col("sku_cost"), F.lit(0)).cast(MONEY).alias("sku_cost"),
        F.coalesce(F.col("matched_items"), F.lit(0)).alias("matched_items"),
    )


def apply_sku_costs(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Orders whose JSON items name catalogue SKUs take those items' cost."""
    found = cost_by_sku(orders, catalogue).where("matched_items > 0").select("seq", "sku_cost")
    cost = F.coalesce("sku_cost", "cost").cast(MONEY)
    return orders.join(found, "seq", "left").withColumn("cost", cost).select(*orders.columns)


def catalogue_names(catalogue: DataFrame) -> DataFrame:
    """Name-level catalogue: trimmed non-blank names, first position and last cost per name."""
    named = catalogue.select(strip_ws("product_name").alias("cat_name"), "cost", "first_seq").filter(
        F.coalesce(F.col("cat_name"), F.lit("")) != ""
    )
    return named.groupBy("cat_name").agg(
        F.min("first_seq").alias("pos"), F.max_by("cost", "first_seq").alias("cost")
    )


def _grams(text: Column, lengths: Column) -> Column:
    """The distinct substrings of ``text`` that have one of the ``lengths``."""
    cut = lambda k: F.transform(F.sequence(F.lit(1), F.length(text) - k + 1), lambda i: F.substring(text, i, k))
    return F.array_distinct(F.flatten(F.transform(lengths, cut)))


def contained_names(short: DataFrame, long: DataFrame) -> DataFrame:
    """Pairs (short, long) of the distinct, non-empty names in columns ``name`` where the second contains the first.

    The long names are indexed by all their n-grams, and a short name looks in the index for its
    rarest one only. n-grams that hold over a thousandth of the index, a thousand at most, are
    spread over several tasks, so names that all begin alike make no task larger than others.
    """
    text = F.col("name")
    size = F.least(F.length(text), F.lit(GRAM))
    index = long.select(F.col("name").alias("long"), F.explode(_grams(text, F.sequence(F.lit(1), size))).alias("g"))
    sizes = index.groupBy("g").agg(F.count("*").alias("n"))
    often = sizes.where(F.col("n") * 1000 > sizes.agg(F.sum("n")).scalar()).select("g", F.lit(SPREAD).alias("spread"))
    # An n-gram that no long name has counts 0: its short name is contained nowhere.
    held = short.select(text, F.explode(_grams(text, F.array(size))).alias("g")).join(sizes, "g", "left")
    rarest = held.groupBy("name").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "g")).alias("r")).where("r.n > 0")
    probes = rarest.select(F.col("name").alias("short"), "r.g").join(F.broadcast(often), "g", "left")
    probes = probes.select("short", "g", F.explode(F.sequence(F.lit(0), F.coalesce("spread", F.lit(1)) - 1)).alias("part"))
    part = F.coalesce(F.pmod(F.xxhash64("long"), F.col("spread")), F.lit(0)).cast("int")
    parts = index.join(F.broadcast(often), "g", "left").select("long", "g", part.alias("part"))
    return parts.join(probes, ["g", "part"]).where(F.col("long").contains(F.col("short"))).select("short", "long")


def containment_hits(items: DataFrame, cats: DataFrame) -> DataFrame:
    """First catalogue entry (smallest pos) whose normalised name contains or is contained in the item's.

    ``items`` has ``norm``; ``cats`` has ``cat_norm``, ``pos``, ``cost``. Both
    sides are non-empty strings. Returns one row per matched ``norm``.
    """
    first = cats.groupBy("cat_norm").agg(F.min("pos").alias("pos"), F.min_by("cost", "pos").alias("cost"))
    ours, theirs = items.select(F.col("norm").alias("name")), first.select(F.col("cat_norm").alias("name"))
    pairs = contained_names(theirs, ours).select(F.col("long").alias("norm"), F.col("short").alias("cat_norm")).union(
        contained_names(ours, theirs).select("short", "long")
    )
    return pairs.join(first, "cat_norm").groupBy("norm").agg(F.min_by("cost", "pos").alias("t3_cost"))


def match_item_costs(names: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Unit cost for every distinct item name (column ``name``) through five tiers.

    1 exact name; 2 equal normalised names; 3 containment either way, first in
    catalogue order; 4 first 4+ character SKU-like token, upper-cased, equal to
    a catalogue SKU; 5 the upper-cased name equal to a SKU. A leading
    ``(...)`` is dropped first. A zero-cost hit ends the search.

    The distinct names and what the first two tiers find are stored, since the later tiers read
    them many times: the orders' item lists are parsed once for all of them.
    """
    prefix = F.col("name").startswith("(") & F.col("name").contains(")")
    clean = F.when(prefix, strip_ws(F.regexp_replace(F.col("name"), r"^[^)]*\)", ""))).otherwise(
        strip_ws(F.col("name"))
    )
    base = stored(names.select("name").distinct(), "item-names").withColumn("clean", clean)

    cats = catalogue_names(catalogue)
    cats_norm = stored(cats.withColumn("cat_norm", normalise_names("cat_name")), "catalogue-names")
    norm_map = cats_norm.groupBy("cat_norm").agg(F.max_by("cost", "pos").alias("t2_cost"))

    # Normalise each distinct cleaned name once.
    cleaned = base.select("clean").distinct().withColumn("norm", normalise_names("clean"))
    t1 = cats_norm.select(F.col("cat_name").alias("clean"), F.col("cost").alias("t1_cost"))
    staged = stored(
        base.join(cleaned, "clean", "left")
        .join(t1, "clean", "left")
        .join(norm_map.withColumnRenamed("cat_norm", "norm"), "norm", "left"),
        "matched-names",
    )
    open_norms = (
        staged.filter(F.col("t1_cost").isNull() & F.col("t2_cost").isNull() & (F.col("norm") != ""))
        .select("norm")
        .distinct()
    )
    t3 = containment_hits(open_norms, cats_norm.filter(F.col("cat_norm") != "").select("cat_norm", "pos", "cost"))

    skus = catalogue.select(F.col("sku").alias("sku_key"), F.col("cost").alias("sku_cost"))
    token = F.upper(F.regexp_extract(F.col("clean"), SKU_TOKEN, 0))
    withsku = (
        staged.join(t3, "norm", "left")
        .withColumn("token", F.when(token != "", token))
        .join(skus.withColumnRenamed("sku_key", "token").withColumnRenamed("sku_cost", "t4_cost"), "token", "left")
        .withColumn("upper_name", F.upper(F.col("clean")))
        .join(skus.withColumnRenamed("sku_key", "upper_name").withColumnRenamed("sku_cost", "t5_cost"), "upper_name", "left")
    )
    tier = (
        F.when(F.col("t1_cost").isNotNull(), 1)
        .when(F.col("t2_cost").isNotNull(), 2)
        .when(F.col("t3_cost").isNotNull(), 3)
        .when(F.col("t4_cost").isNotNull(), 4)
        .when(F.col("t5_cost").isNotNull(), 5)
    )
    cost = F.coalesce("t1_cost", "t2_cost", "t3_cost", "t4_cost", "t5_cost", F.lit(0))
    return withsku.select("name", tier.alias("tier"), cost.cast(MONEY).alias("unit_cost"))


def costing_names(orders: DataFrame) -> DataFrame:
    """Item rows of the costing grammar for every order: (snapshot_id, order_id, position, name, qty)."""
    return explode_items(orders.select(*ORDER_KEY, "items_summary"), "costing")


def recost_orders(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per order: the recosted cost, items priced and items checked.

    The new cost is the sum of unit cost times quantity over items with a
    positive unit cost, and replaces the order's cost only when at least one
    item is priced.
    """
    items = stored(costing_names(orders), "order-items")
    prices = match_item_costs(items.select("name"), catalogue)
    priced = items.join(prices, "name", "left")
    positive = F.col("unit_cost") > 0
    per_order = priced.groupBy(*ORDER_KEY).agg(
        F.sum(F.when(positive, F.col("unit_cost") * F.col("qty"))).alias("new_cost"),
        F.count_if(positive).alias("priced_items"),
        F.count("*").alias("checked_items"),
    )
    joined = orders.select(*ORDER_KEY, "cost").join(per_order, ORDER_KEY, "left")
    priced_n = F.coalesce(F.col("priced_items"), F.lit(0))
    return joined.select(
        *ORDER_KEY,
        F.when(priced_n > 0, F.col("new_cost")).otherwise(F.col("cost")).cast(MONEY).alias("cost"),
        priced_n.alias("priced_items"),
        F.coalesce(F.col("checked_items"), F.lit(0)).alias("checked_items"),
    )


def recost_audit(recosted: DataFrame) -> DataFrame:
    """Per snapshot: orders, orders with a priced item, items checked and items priced."""
    return recosted.groupBy("snapshot_id").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("priced_items") > 0).alias("recosted_orders"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("checked_items", "priced_items")],
    )


def apply_recost(orders: DataFrame, recosted: DataFrame) -> DataFrame:
    """Orders with their cost column replaced by the recosted one."""
    cols = orders.columns
    return (
        orders.drop("cost")
        .join(recosted.select(*ORDER_KEY, "cost"), ORDER_KEY, "left")
        .select(*cols)
    )


def uncosted_items(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Ordered names that no catalogue entry prices, by how often they are ordered."""
    items = stored(costing_names(orders), "order-items")
    prices = match_item_costs(items.select("name"), catalogue)
    zero = prices.filter(F.col("unit_cost") == 0)
    agg = items.join(zero, "name").groupBy("name").agg(
        F.count_distinct(*ORDER_KEY).alias("orders"),
        F.sum("qty").alias("total_qty"),
        F.max(F.col("tier").isNotNull()).alias("zero_cost_hit"),
    )
    return global_position(agg, [F.col("total_qty").desc(), F.col("name")])


def discover_products(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Catalogue entries with names, plus ordered item names not yet in it (auto SKU, cost 0).

    ``orders`` are the active snapshot's kept orders.
    """
    named = catalogue.select("sku", strip_ws("product_name").alias("name"), "cost", "first_seq").filter(
        F.coalesce(F.col("name"), F.lit("")) != ""
    )
    listed = (
        named.groupBy(F.lower("name").alias("lname"))
        .agg(F.max_by(F.struct("sku", "name", "cost"), "first_seq").alias("c"))
        .select("lname", "c.sku", "c.name", "c.cost", F.lit("catalogue").alias("source"))
    )
    found_names = explode_items(orders.select(*ORDER_KEY, "items_summary"), "report").select("name")
    found = (
        found_names.groupBy(F.lower("name").alias("lname"))
        .agg(F.min("name").alias("name"))
        .join(listed.select("lname"), "lname", "left_anti")
    )
    taken = catalogue.select(F.col("sku").alias("auto"))
    auto = found.withColumn("auto", assign_auto_sku("name")).join(
        taken.withColumn("clash", F.lit(True)), "auto", "left"
    )
    added = auto.select(
        "lname",
        F.when(F.col("clash").isNotNull(), assign_auto_sku(F.concat(F.col("name"), F.lit("1"))))
        .otherwise(F.col("auto"))
        .alias("sku"),
        "name",
        F.lit(0).cast(MONEY).alias("cost"),
        F.lit("found").alias("source"),
    )
    products = listed.unionByName(added).drop("lname")
    return global_position(products, [F.col("name"), F.col("sku")])
