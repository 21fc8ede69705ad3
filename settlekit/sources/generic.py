"""Alias-driven loaders for exports without a dedicated feed, and the per-file validation report.

Headers are compared in their strict form. A field resolves to the first
alias (in alias order) equal to a header; failing that, to the first alias
contained in a header or containing it, leftmost header first. Resolution is
array expressions over each file's header list (one row per file), so no
join against the alias lists is needed.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.amounts import clean_amounts
from settlekit.functions.dates import clean_dates
from settlekit.functions.text import clean_header_strict, strip_ws
from settlekit.schemas import MONEY
from settlekit.sources.feeds import ORDER_HEADERS, PAYOUT_HEADERS, position_of
from settlekit.sources.inbox import file_context, file_manifest, repair_wrapped_lines

# Column aliases per marketplace profile, in matching order (profile names as the loader knows them).
PROFILE_ALIASES = {
    "أمازون": {
        "order_id": ["order id", "رقم الطلب", "order-id", "amazon order id"],
        "order_date": ["order date", "تاريخ الطلب", "purchase date", "التاريخ"],
        "price": ["item price", "السعر", "price", "المبلغ", "القيمة"],
        "cost": ["cost", "التكلفة", "item cost", "تكلفة المنتج"],
        "shipping": ["shipping", "الشحن", "shipping charge", "رسوم الشحن"],
        "collected_amount": ["collected", "المحصل", "amount collected", "المبلغ المحصل", "المحصّل", "المبلغ المحصّل", "collected amount", "المبلغ_المحصل"],
        "collection_date": ["collection date", "تاريخ التحصيل", "payment date", "تاريخ الدفع"],
    },
    "نون": {
        "order_id": ["order id", "رقم الطلب", "order number", "رقم الأوردر"],
        "order_date": ["order date", "تاريخ الطلب", "date", "التاريخ"],
        "price": ["price", "السعر", "total", "الإجمالي", "المبلغ"],
        "cost": ["cost", "التكلفة", "product cost", "تكلفة المنتج"],
        "shipping": ["shipping", "الشحن", "delivery fee", "رسوم التوصيل"],
        "collected_amount": ["collected", "المحصل", "paid amount", "المبلغ المدفوع", "المبلغ المحصل", "المحصّل", "المبلغ المحصّل", "collected amount", "المبلغ_المحصل"],
        "collection_date": ["collection date", "تاريخ التحصيل", "payment date", "تاريخ الدفع"],
    },
    "سلة": {
        "order_id": ["order id", "رقم الطلب", "id", "الرقم"],
        "order_date": ["order date", "تاريخ الطلب", "created at", "تاريخ الإنشاء"],
        "price": ["total", "الإجمالي", "price", "السعر"],
        "cost": ["cost", "التكلفة", "product cost", "تكلفة المنتج"],
        "shipping": ["shipping", "الشحن", "shipping cost", "تكلفة الشحن"],
        "collected_amount": ["collected", "المحصل", "paid", "المدفوع", "المبلغ المحصل", "المحصّل", "المبلغ المحصّل", "collected amount", "المبلغ_المحصل"],
        "collection_date": ["collection date", "تاريخ التحصيل", "paid at", "تاريخ الدفع"],
    },
    "زد": {
        "order_id": ["order id", "رقم الطلب", "id", "الرقم"],
        "order_date": ["order date", "تاريخ الطلب", "date", "التاريخ"],
        "price": ["total", "الإجمالي", "amount", "المبلغ"],
        "cost": ["cost", "التكلفة", "product cost", "تكلفة المنتج"],
        "shipping": ["shipping", "الشحن", "delivery", "التوصيل"],
        "collected_amount": ["collected", "المحصل", "received", "المستلم", "المبلغ المحصل", "المحصّل", "المبلغ المحصّل", "collected amount", "المبلغ_المحصل"],
        "collection_date": ["collection date", "تاريخ التحصيل", "received date", "تاريخ الاستلام"],
    },
    "أخرى": {
        "order_id": ["order id", "رقم الطلب", "id", "order number", "الرقم"],
        "order_date": ["order date", "تاريخ الطلب", "date", "التاريخ", "created"],
        "price": ["price", "السعر", "total", "الإجمالي", "amount", "المبلغ"],
        "cost": ["cost", "التكلفة", "product cost", "تكلفة المنتج"],
        "shipping": ["shipping", "الشحن", "delivery", "التوصيل"],
        "collected_amount": ["collected", "المحصل", "paid", "المدفوع", "received", "المبلغ المحصل", "المحصّل", "المبلغ المحصّل", "collected amount", "المبلغ_المحصل"],
        "collection_date": ["collection date", "تاريخ التحصيل", "payment date", "تاريخ الدفع"],
    },
}

# Feed detected for a file -> the alias profile used for it.
FEED_PROFILE = {"Amazon": "أمازون", "Noon": "نون", "Ilasouq": "سلة", "Ilasouq Orders": "سلة", "Zid": "زد"}
FALLBACK_PROFILE = "أخرى"

ORDER_FIELDS = ("order_id", "order_date", "price", "cost", "shipping")
ORDER_REQUIRED = ("order_id", "order_date", "price")
COLLECTION_FIELDS = ("order_id", "collected_amount", "collection_date")
COLLECTION_REQUIRED = ("order_id", "collected_amount")


def _strict_alias(alias: str) -> str:
    """An alias in the same strict form as headers."""
    kept = re.sub(r"[^\w\s؀-ۿ]", "", alias.strip())
    return " ".join(kept.split()).lower()


def alias_position(headers: Column, aliases: list[str]) -> Column:
    """Position of the header a field resolves to: exact match in alias order, then containment."""
    names = [_strict_alias(a) for a in aliases]
    exact = [F.array_position(headers, n) - 1 for n in names]
    exact = [F.when(p >= 0, p) for p in exact]

    def contained(n: str) -> Column:
        hits = F.filter(
            F.transform(headers, lambda h, i: F.when((h != "") & (h.contains(n) | F.lit(n).contains(h)), i)),
            lambda x: x.isNotNull(),
        )
        return F.get(hits, 0)

    return F.coalesce(*exact, *[contained(n) for n in names])


def profile_positions(context: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Per file: its profile and ``pos_<field>`` for each field, from strict header names."""
    feed = F.coalesce(F.col("settlement_feed"), F.col("order_feed"))
    profile = F.lit(FALLBACK_PROFILE)
    for name, prof in FEED_PROFILE.items():
        profile = F.when(feed == name, F.lit(prof)).otherwise(profile)
    strict = F.transform(F.coalesce(F.col("headers"), F.array().cast("array<string>")), lambda h: clean_header_strict(h))
    out = context.withColumn("profile", profile).withColumn("strict_headers", strict)
    for field in fields:
        pos = None
        for prof, aliases in PROFILE_ALIASES.items():
            here = alias_position(F.col("strict_headers"), aliases[field])
            pos = F.when(F.col("profile") == prof, here) if pos is None else pos.when(F.col("profile") == prof, here)
        out = out.withColumn(f"pos_{field}", pos)
    return out


def _rows(context: DataFrame, rows: DataFrame) -> DataFrame:
    return repair_wrapped_lines(rows).drop("repaired").join(context, "file_id").filter(
        F.col("row_no") > F.col("header_row")
    )


def _cell(field: str) -> Column:
    return F.get(F.col("cells"), F.col(f"pos_{field}"))


def generic_orders(files: DataFrame, rows: DataFrame, week: int | Column, year: int | Column, context: DataFrame | None = None) -> DataFrame:
    """Orders from any export by its profile's aliases: id, date and price required; first row per id kept."""
    ctx = profile_positions(context if context is not None else file_context(files, rows), ORDER_FIELDS)
    ctx = ctx.filter(F.col("pos_order_id").isNotNull() & F.col("pos_order_date").isNotNull() & F.col("pos_price").isNotNull())
    r = _rows(ctx, rows)

    def money(f: str) -> Column:
        return F.when(F.col(f"pos_{f}").isNotNull(), clean_amounts(_cell(f))).otherwise(F.lit(0).cast(MONEY))

    lines = r.select(
        "file_id",
        "row_no",
        "profile",
        _cell("order_id").alias("order_id"),
        clean_dates(_cell("order_date"), "library").alias("order_date"),
        clean_amounts(_cell("price")).alias("price"),
        money("cost").alias("cost"),
        money("shipping").alias("shipping"),
    ).filter(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
    first = lines.groupBy("file_id", "order_id").agg(F.min_by(F.struct(*[c for c in lines.columns if c not in ("file_id", "order_id")]), "row_no").alias("r"))
    return first.select(
        "file_id",
        "r.row_no",
        "order_id",
        F.col("r.profile").alias("platform"),
        "r.order_date",
        "r.price",
        "r.cost",
        "r.shipping",
        F.lit(0).cast(MONEY).alias("commission"),
        F.lit(0).cast(MONEY).alias("tax"),
        F.lit(week).cast("int").alias("week_number"),
        F.lit(year).cast("int").alias("year"),
    )


def generic_collections(files: DataFrame, rows: DataFrame, week: int | Column, year: int | Column, as_of, context: DataFrame | None = None) -> DataFrame:
    """Collections from any export by its profile's aliases: id and amount required; zeros, negatives and repeats kept."""
    ctx = profile_positions(context if context is not None else file_context(files, rows), COLLECTION_FIELDS)
    ctx = ctx.filter(F.col("pos_order_id").isNotNull() & F.col("pos_collected_amount").isNotNull())
    r = _rows(ctx, rows)
    date = F.when(F.col("pos_collection_date").isNull(), F.lit(as_of).cast("date")).otherwise(
        clean_dates(_cell("collection_date"), "library")
    )
    return r.select(
        "file_id",
        "row_no",
        _cell("order_id").alias("order_id"),
        F.col("profile").alias("platform"),
        clean_amounts(_cell("collected_amount")).alias("collected_amount"),
        date.alias("collection_date"),
        F.lit(week).cast("int").alias("week_number"),
        F.lit(year).cast("int").alias("year"),
    ).filter(F.col("order_id").isNotNull())


def _live_positions(context: DataFrame, feed_col: str, headers_of: dict) -> DataFrame:
    """Per file and field of its live feed: the position of the leftmost header that a keyword rule accepts."""
    headers = F.coalesce(F.col("headers"), F.array().cast("array<string>"))
    entry = lambda field, rules: F.struct(F.lit(field).alias("field"), position_of(headers, rules).cast("int").alias("position"))
    by_feed = [F.when(F.col(feed_col) == feed, F.array(*[entry(*f) for f in fields.items()])) for feed, fields in headers_of.items()]
    return context.select("file_id", F.col(feed_col).alias("layout"), "headers", F.explode(F.coalesce(*by_feed)).alias("e"))


def resolve_columns(files: DataFrame, rows: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """Where every file has each canonical field, by each loader that may read it.

    ``loader`` is orders or collections for live feeds, which go by keywords, and profile for the
    alias profiles; ``layout`` is the feed or profile. A field that a file lacks has no position.
    """
    fields = tuple(dict.fromkeys(ORDER_FIELDS + COLLECTION_FIELDS))
    ctx = context if context is not None else file_context(files, rows)
    entries = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"pos_{f}").cast("int").alias("position")) for f in fields])
    found = {
        "profile": profile_positions(ctx, fields).select("file_id", F.col("profile").alias("layout"), "headers", F.explode(entries).alias("e")),
        "orders": _live_positions(ctx, "order_feed", ORDER_HEADERS),
        "collections": _live_positions(ctx, "settlement_feed", PAYOUT_HEADERS),
    }
    parts = [
        df.select("file_id", F.lit(loader).alias("loader"), "layout", "e.field", "e.position", F.get("headers", F.col("e.position")).alias("header"))
        for loader, df in found.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def validate_files(files: DataFrame, rows: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """Per file issues: unreadable, empty, missing optional or required order fields, duplicate order ids.

    One row per (file, issue); files without issues get no row.
    """
    ctx = context if context is not None else file_context(files, rows)
    readable = file_manifest(files).select("file_id", F.lit(True).alias("readable"))
    counts = rows.groupBy("file_id").agg(F.count("*").alias("n_rows"))
    pos = profile_positions(ctx, ORDER_FIELDS)
    base = files.select("file_id", "file_name").join(readable, "file_id", "left").join(counts, "file_id", "left").join(
        pos.select("file_id", "header_row", *[f"pos_{f}" for f in ORDER_FIELDS]), "file_id", "left"
    )
    missing_req = F.array_compact(F.array(*[F.when(F.col(f"pos_{f}").isNull(), F.lit(f)) for f in ORDER_REQUIRED]))
    missing_opt = F.array_compact(
        F.array(*[F.when(F.col(f"pos_{f}").isNull(), F.lit(f)) for f in ORDER_FIELDS if f not in ORDER_REQUIRED])
    )
    issues = F.array(
        F.when(F.col("readable").isNull(), F.struct(F.lit("unreadable").alias("issue"), F.lit("not a readable export").alias("detail"))),
        F.when(
            F.col("readable").isNotNull() & (F.coalesce(F.col("n_rows"), F.lit(0)) <= F.coalesce(F.col("header_row"), F.lit(0)) + 1),
            F.struct(F.lit("empty").alias("issue"), F.lit("no data rows").alias("detail")),
        ),
        F.when(
            F.col("readable").isNotNull() & (F.size(missing_req) > 0),
            F.struct(F.lit("missing required field").alias("issue"), F.array_join(missing_req, ", ").alias("detail")),
        ),
        F.when(
            F.col("readable").isNotNull() & (F.size(missing_opt) > 0),
            F.struct(F.lit("missing optional field").alias("issue"), F.array_join(missing_opt, ", ").alias("detail")),
        ),
    )
    flagged = base.select("file_id", "file_name", F.explode(F.array_compact(issues)).alias("i")).select(
        "file_id", "file_name", "i.issue", "i.detail"
    )
    ids = _rows(pos.filter(F.col("pos_order_id").isNotNull()), rows).select(
        "file_id", strip_ws(_cell("order_id")).alias("order_id")
    ).filter(F.coalesce(F.col("order_id"), F.lit("")) != "")
    dups = (
        ids.groupBy("file_id", "order_id")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .groupBy("file_id")
        .agg(F.sum(F.col("n") - 1).alias("dups"))
        .join(files.select("file_id", "file_name"), "file_id")
        .select("file_id", "file_name", F.lit("duplicate order ids").alias("issue"), F.col("dups").cast("string").alias("detail"))
    )
    return flagged.unionByName(dups)
