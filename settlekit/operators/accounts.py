"""Seller accounts and platform rates: lookups, defaults and bulk changes.

Both tables are dimensions (one row per account or platform); adaptive execution
picks the join by their measured size.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.text import strip_ws
from settlekit.operators.groups import linked_groups
from settlekit.schemas import MONEY, ORDER_KEY, RATE

# Platforms every installation starts with.
SEED_PLATFORMS = ("Ilasouq", "Noon", "Trendyol", "Amazon")


def with_country(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orders with the country of their account, by account name only (newest account row per name); 'SA' when missing or blank."""
    by_name = accounts.groupBy("account_name").agg(F.max_by("country", "account_id").alias("acct_country"))
    known = F.coalesce(strip_ws("acct_country"), F.lit("")) != ""
    found = orders.join(by_name, "account_name", "left").withColumn("country", F.when(known, F.col("acct_country")).otherwise("SA"))
    return found.select(*dict.fromkeys([*orders.columns, "country"]))


def attach_country(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """The country of every order."""
    return with_country(orders, accounts).select(*ORDER_KEY, "account_name", "country")


def apply_platform_rates(orders: DataFrame, platforms: DataFrame) -> DataFrame:
    """Fill zero commission, tax and shipping from the platform's default rates."""
    rates = platforms.select(
        F.col("platform_name").alias("platform"),
        F.coalesce("commission_rate", F.lit(0)).alias("c_rate"),
        F.coalesce("tax_rate", F.lit(0)).alias("t_rate"),
        F.coalesce("shipping_default", F.lit(0)).alias("s_default"),
        F.lit(True).alias("has_rate"),
    )
    j = orders.join(rates, "platform", "left")
    has = F.col("has_rate").isNotNull()

    def fill(col: str, value) -> F.Column:
        return F.when(has & (F.col(col) == 0), F.round(value, 4)).otherwise(F.col(col)).cast(MONEY).alias(col)

    return j.select(
        *ORDER_KEY,
        fill("commission", F.col("price") * F.col("c_rate")),
        fill("tax", F.col("price") * F.col("t_rate")),
        fill("shipping", F.col("s_default")),
    )


def apply_account_rules(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Opt-in account settings: zero shipping takes the fixed shipping; tax is 0 when costs include tax."""
    rules = accounts.select(
        F.col("platform_name").alias("platform"),
        "account_name",
        F.coalesce("fixed_shipping_cost", F.lit(0)).alias("fixed_ship"),
        F.coalesce("cost_includes_tax", F.lit(False)).alias("incl_tax"),
        F.lit(True).alias("matched"),
    )
    j = orders.join(rules, ["platform", "account_name"], "left")
    matched = F.col("matched").isNotNull()
    return j.select(
        *ORDER_KEY,
        F.when(matched & (F.col("shipping") == 0), F.col("fixed_ship")).otherwise(F.col("shipping")).cast(MONEY).alias(
            "shipping"
        ),
        F.when(matched & F.col("incl_tax"), F.lit(0)).otherwise(F.col("tax")).cast(MONEY).alias("tax"),
    )


def search_accounts(accounts: DataFrame, query: str = "") -> DataFrame:
    """Accounts whose platform, name or country contains ``query`` (case-insensitive), sorted."""
    q = (query or "").strip().lower()
    hay = [F.lower(F.coalesce(F.col(c), F.lit(""))) for c in ("platform_name", "account_name", "country")]
    hit = hay[0].contains(q) | hay[1].contains(q) | hay[2].contains(q)
    rows = accounts if q == "" else accounts.filter(hit)
    w = Window.orderBy("platform_name", "account_name", "account_id")
    return rows.select(
        "account_id",
        "platform_name",
        "account_name",
        "country",
        F.coalesce("fixed_shipping_cost", F.lit(0)).cast(MONEY).alias("fixed_shipping_cost"),
        F.coalesce("cost_includes_tax", F.lit(False)).alias("cost_includes_tax"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def register_platforms(platforms: DataFrame, accounts: DataFrame) -> DataFrame:
    """Seeded platforms with their rates plus platforms only found on accounts, with zero rates."""
    known = platforms.select(
        "platform_name",
        F.coalesce("commission_rate", F.lit(0)).cast(RATE).alias("commission_rate"),
        F.coalesce("tax_rate", F.lit(0)).cast(RATE).alias("tax_rate"),
        F.coalesce("shipping_default", F.lit(0)).cast(MONEY).alias("shipping_default"),
    )
    known = known.groupBy("platform_name").agg(
        F.first("commission_rate").alias("commission_rate"),
        F.first("tax_rate").alias("tax_rate"),
        F.first("shipping_default").alias("shipping_default"),
    )
    new = (
        accounts.select("platform_name")
        .distinct()
        .join(known.select("platform_name"), "platform_name", "left_anti")
        .select(
            "platform_name",
            F.lit(0).cast(RATE).alias("commission_rate"),
            F.lit(0).cast(RATE).alias("tax_rate"),
            F.lit(0).cast(MONEY).alias("shipping_default"),
        )
    )
    return known.unionByName(new).orderBy("platform_name")


def apply_account_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a batch of account adds and deletes in change order.

    ``changes`` has ``change_seq``, ``action`` (add or delete), ``account_id``
    (deletes) and the account fields (adds). Platform and name must be
    non-blank after trimming; country defaults to SA; an add whose (platform,
    name) exists in the table (after deletes) or earlier in the batch is
    rejected as a duplicate. Deletes never touch fact tables.
    """
    deletes = changes.filter(F.col("action") == "delete").select("account_id")
    remaining = accounts.join(deletes, "account_id", "left_anti")
    adds = changes.filter(F.col("action") == "add").select(
        "change_seq",
        strip_ws("platform_name").alias("platform_name"),
        strip_ws("account_name").alias("account_name"),
        F.when(F.coalesce(strip_ws("country"), F.lit("")) == "", F.lit("SA")).otherwise(F.col("country")).alias(
            "country"
        ),
    )
    missing = (F.coalesce(F.col("platform_name"), F.lit("")) == "") | (F.coalesce(F.col("account_name"), F.lit("")) == "")
    first_in_batch = Window.partitionBy("platform_name", "account_name").orderBy("change_seq")
    ranked = adds.withColumn("n", F.row_number().over(first_in_batch))
    existing = remaining.select("platform_name", "account_name", F.lit(True).alias("exists"))
    judged = ranked.join(existing, ["platform_name", "account_name"], "left").withColumn(
        "reason",
        F.when(missing, "missing field").when(F.col("exists").isNotNull() | (F.col("n") > 1), "duplicate"),
    )
    kept = remaining.select(
        "platform_name", "account_name", "country", F.lit("kept").alias("action"), F.lit(None).cast("string").alias("reason")
    )
    added = judged.filter(F.col("reason").isNull()).select(
        "platform_name", "account_name", "country", F.lit("added").alias("action"), F.lit(None).cast("string").alias("reason")
    )
    rejected = judged.filter(F.col("reason").isNotNull()).select(
        "platform_name", "account_name", "country", F.lit("rejected").alias("action"), "reason"
    )
    return kept.unionByName(added).unionByName(rejected)


ACCOUNT_SETTINGS = ("fixed_shipping_cost", "cost_includes_tax", "payment_commission_rate", "tax_rate", "client_shipping_cost")


def _replay(group: pd.DataFrame) -> pd.DataFrame:
    """Outcome per account after its group's edits, in order: the edit that holds, and why the last one was refused."""
    holders, names, applied, reasons = defaultdict(set), {}, {}, {}
    for account, seq, name in zip(group["account_id"], group["change_seq"], group["key"]):
        if seq < 0:
            names[account] = name
            holders[name].add(account)
            continue
        reasons[account] = "missing field" if not name else "duplicate" if holders[name] - {account} else None
        if reasons[account] is None:
            holders[names[account]].discard(account)
            holders[name].add(account)
            names[account], applied[account] = name, seq
    ids = list(reasons)
    return pd.DataFrame({"account_id": ids, "applied": [applied.get(i, -1) for i in ids], "reason": pd.Series([reasons[i] for i in ids], dtype=object)})


def update_accounts(accounts: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits of existing accounts in the order of ``change_seq`` (from 0, no number twice).

    ``edits`` has change_seq, account_id and all account fields. Names and country are trimmed, a
    blank country becomes SA, and missing settings 0 or false. An edit replaces all fields of its
    account, unless platform or name is blank ('missing field') or another account has both at
    that moment ('duplicate'). Edits of unknown accounts are ignored.

    Edits can only meet where they share a platform and name, old or new. Accounts linked that way
    form a group, and only groups are replayed one edit after the other.

    Returns every account with ``action`` (updated, rejected, or kept where it had no edit) and
    ``reason``, both those of the account's last edit.
    """
    zero = {c: F.coalesce(c, F.lit(False) if c == "cost_includes_tax" else F.lit(0)).cast(accounts.schema[c].dataType).alias(c) for c in ACCOUNT_SETTINGS}
    text = {c: F.coalesce(strip_ws(c), F.lit("")).alias(c) for c in ("platform_name", "account_name", "country")}
    clean = (
        edits.select("change_seq", "account_id", *text.values(), *zero.values())
        .join(accounts.select("account_id"), "account_id", "left_semi")
        .withColumn("country", F.when(F.col("country") == "", "SA").otherwise(F.col("country")))
    )
    missing = (F.col("platform_name") == "") | (F.col("account_name") == "")
    name = F.to_json(F.array("platform_name", "account_name"))
    steps = accounts.select("account_id", F.lit(-1).cast("bigint").alias("change_seq"), name.alias("key")).unionByName(
        clean.select("account_id", F.col("change_seq").cast("bigint"), F.when(missing, "").otherwise(name).alias("key"))
    )
    groups = linked_groups(steps.where("key <> ''"), "account_id", "key")
    ordered = lambda group: _replay(group.sort_values("change_seq", kind="stable"))
    outcome = steps.join(groups, "account_id").groupBy("group").applyInPandas(ordered, "account_id bigint, applied bigint, reason string")

    fields = ["platform_name", "account_name", "country", *ACCOUNT_SETTINGS]
    values = clean.select("account_id", F.col("change_seq").alias("applied"), F.struct(*fields).alias("new"))
    judged = accounts.join(outcome, "account_id", "left").join(values, ["account_id", "applied"], "left")
    held = [F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in fields]
    action = F.when(F.col("applied").isNull(), "kept").when(F.col("reason").isNull(), "updated").otherwise("rejected")
    return judged.select("account_id", *held, action.alias("action"), "reason")
