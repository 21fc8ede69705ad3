"""Feed normalisers: inbox rows of each marketplace, provider or courier export to canonical rows.

Column positions are resolved once per file from its header row by keyword
rules (the leftmost header matching a rule group wins; later groups are
fallbacks), then every data row reads its cells by position. All parsing is
built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.amounts import (
    ARABIC_DIGITS,
    ASCII_DIGITS,
    NUMBER,
    amazon_order_id,
    clean_amounts,
    noon_collection_id,
    noon_order_id,
    numeric_order_id,
)
from settlekit.functions.dates import clean_dates
from settlekit.functions.items import INTEGER_TEXT, json_items, json_summary
from settlekit.functions.text import assign_auto_sku, bind, is_missing_marker, strip_ws
from settlekit.schemas import MONEY
from settlekit.sources.inbox import data_rows, file_context

Rule = Callable[[Column], Column]

ORDER_COLUMNS = [
    "file_id",
    "row_no",
    "order_id",
    "platform",
    "account_name",
    "order_date",
    "price",
    "shipping",
    "commission",
    "tax",
    "items_summary",
]
COLLECTION_COLUMNS = [
    "file_id",
    "row_no",
    "order_id",
    "platform",
    "account_name",
    "original_amount",
    "collection_fee",
    "collected_amount",
    "collection_date",
    "is_return",
]


def eq(*words: str) -> Rule:
    return lambda h: h.isin(*words)


def has(*words: str) -> Rule:
    def rule(h: Column) -> Column:
        out = F.lit(False)
        for w in words:
            out = out | h.contains(w)
        return out

    return rule


def has_all(*words: str) -> Rule:
    def rule(h: Column) -> Column:
        out = F.lit(True)
        for w in words:
            out = out & h.contains(w)
        return out

    return rule


def has_but_not(word: str, excluded: str) -> Rule:
    return lambda h: h.contains(word) & ~h.contains(excluded)


# How each order feed names its columns: a field is the leftmost header that the first fitting rule accepts.
ORDER_HEADERS: dict[str, dict[str, list[Rule]]] = {
    "Noon": {
        "id": [eq("order_nr")],
        "date": [eq("order_received_at"), has("date")],
        "item": [eq("title"), eq("title_ar")],
        "qty": [eq("quantity")],
        "price": [lambda h: h.contains("total_price") | (h == "price")],
    },
    "Trendyol": {
        "id": [has("order number")],
        "date": [has("order date")],
        "credit": [eq("credit")],
        "type": [has("transaction type")],
        "item": [eq("product name"), has_all("product", "name"), eq("storefront")],
        "qty": [has("quantity", "qty")],
        "gross": [has("sales amount", "gross amount", "selling price")],
        "commission": [has("comm", "deduction", "fee", "kesinti", "عمولة")],
        "shipping": [has("shipping", "cargo", "kargo", "delivery", "شحن")],
    },
    "Amazon": {
        "id": [has("رقم الطلب")],
        "date": [has("التاريخ")],
        "type": [has("نوع المعاملة")],
        "product": [has("رسوم المنتج")],
        "other": [has("أخرى")],
        "fee": [has("رسوم أمازون")],
        "total": [has("الإجمالي")],
        "sku": [has("sku")],
        "title": [has("description", "title", "وصف", "اسم")],
    },
    "Ilasouq Orders": {
        "id": [eq("رقم الطلب")],
        "date": [eq("تاريخ الطلب")],
        "price": [eq("إجمالي الطلب")],
        "shipping_cost": [eq("تكلفة الشحن")],
        "shipping_like": [has("shipping", "cargo", "delivery", "شحن", "توصيل")],
        "tax": [eq("الضريبة")],
        "status": [eq("حالة الطلب")],
        "url": [has("رابط")],
        "json": [eq("skus_json")],
        "names": [eq("اسماء المنتجات مع sku")],
        "payment": [has("طريقة الدفع", "payment method")],
        "cod": [has("cod", "دفع عند الاستلام")],
        "gateway": [lambda h: has("fee", "commission", "mada", "visa", "رسوم الدفع", "عمولة")(h) & ~h.contains("الاستلام")],
        "branch": [eq("الفرع")],
        "city": [eq("المدينة")],
        "carrier": [has("شركة الشحن")],
        "tracking": [has("بوليصة", "tracking")],
        "discount": [has("خصم", "discount")],
        "coupon_name": [has("اسم الكوبون")],
        "coupon_code": [has("رمز الكوبون")],
        "utm": [has("utm_source", "مصدر")],
    },
    "Website": {
        "id": [has("order id", "order_id", "رقم الطلب", "order number")],
        "date": [has("order date", "date", "تاريخ")],
        "price": [has("order total", "total", "price", "إجمالي", "المبلغ", "amount")],
        "cost": [has("cost", "تكلفة")],
        "shipping": [has("shipping", "شحن")],
        "tax": [has("tax", "ضريبة")],
        "items": [has("items", "products", "المنتجات")],
        "payment": [has("payment", "طريقة الدفع")],
        "status": [has("status", "حالة")],
    },
}

# The same for payout statements.
PAYOUT_HEADERS: dict[str, dict[str, list[Rule]]] = {
    "Tabby": {
        "id": [has("order number")],
        "gross": [has("order amount")],
        "fee": [has("total deduction", "total fee")],
        "net": [has("transferred amount", "transfer amount")],
        "date": [has("transfer date")],
        "type": [eq("type")],
    },
    "SMSA": {
        "id": [has("ref no", "ref_no")],
        "gross": [has("cod amount")],
        "fee": [has("cod charge")],
        "date": [has("payment date")],
    },
    "Ilasouq": {
        "id": [has("رقم الطلب")],
        "net": [has("بعد الضريبة", "المستحق")],
        "total": [has("إجمالي الطلب")],
        "gateway": [has("fee", "commission", "mada", "visa", "رسوم الدفع", "عمولة")],
        "date": [has_but_not("تاريخ", "الطلب"), has("تاريخ الطلب")],
    },
    "Noon": {"id": [eq("order_nr"), has("order_nr", "order nr")], "amount": [has("payment", "amount")], "date": [has("date")]},
    "Trendyol": {
        "id": [has("order number")],
        "net": [eq("credit")],
        "date": [has("payment date", "settlement date")],
        "type": [has("transaction type", "type")],
    },
    "Amazon": {"id": [has("رقم الطلب")], "total": [has("الإجمالي")], "date": [has("التاريخ")]},
    "Tamara": {
        "id": [has("merchant order id")],
        "gross": [has("order amount", "مبلغ الطلب")],
        "net": [has("total payable to merchant", "إجمالي المستحق")],
        "fee": [has("total fees", "إجمالي الرسوم")],
        "vat": [has("vat collected", "ضريبة")],
        "date": [has("event date", "transaction date", "تاريخ")],
        "event": [has("event", "الحدث")],
    },
    "Website": {
        "id": [has("order id", "رقم الطلب", "order_id")],
        "amount": [has("total", "إجمالي", "المبلغ", "amount")],
        "date": [has("date", "تاريخ")],
    },
}


def position_of(headers: Column, groups: list[Rule]) -> Column:
    """0-based index of the leftmost header matching the first group that matches any header."""
    found = []
    for rule in groups:
        hits = F.filter(F.transform(headers, lambda h, i: F.when(rule(h), i)), lambda x: x.isNotNull())
        found.append(F.get(hits, 0))
    return F.coalesce(*found)


def resolve(context: DataFrame, fields: dict[str, list[Rule]]) -> DataFrame:
    """Add ``pos_<field>`` per field to the per-file context."""
    headers = F.coalesce(F.col("headers"), F.array().cast("array<string>"))
    return context.withColumns({f"pos_{name}": position_of(headers, groups) for name, groups in fields.items()})


def cell(field: str) -> Column:
    """The row's cell of a resolved field; blank when the column is missing."""
    return F.coalesce(F.get(F.col("cells"), F.col(f"pos_{field}")), F.lit(""))


def _feed_rows(
    files: DataFrame, rows: DataFrame, feed_col: str, feed: str, fields: dict[str, list[Rule]], context: DataFrame | None = None
) -> DataFrame:
    ctx = (context if context is not None else file_context(files, rows)).filter(F.col(feed_col) == feed)
    return data_rows(resolve(ctx, fields), rows)


def _account(default: str | None) -> Column:
    acct = F.coalesce(F.col("account"), F.lit(""))
    if default is None:
        return acct
    return F.when(acct != "", acct).otherwise(F.lit(default))


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _int_text(text: Column) -> Column:
    return F.when(strip_ws(text).rlike(INTEGER_TEXT), strip_ws(text).try_cast("decimal(38,0)").cast("bigint").cast("string"))


def noon_orders(files: DataFrame, rows: DataFrame, context: DataFrame | None = None) -> DataFrame:
    r = _feed_rows(files, rows, "order_feed", "Noon", ORDER_HEADERS["Noon"], context).filter(F.col("pos_id").isNotNull())
    raw_id = cell("id")
    date_cell = cell("date")
    embedded = F.regexp_extract(raw_id, r"\d{4}-\d{2}-\d{2}", 0)
    item = strip_ws(cell("item"))
    qty = F.coalesce(_int_text(cell("qty")), F.lit("1"))
    out = r.select(
        "file_id",
        "row_no",
        noon_order_id(raw_id).alias("order_id"),
        F.lit("Noon").alias("platform"),
        _account("Noon Account").alias("account_name"),
        F.when(strip_ws(date_cell) != "", clean_dates(date_cell, "orders"))
        .otherwise(F.when(embedded != "", clean_dates(embedded, "orders")))
        .alias("order_date"),
        clean_amounts(cell("price")).alias("price"),
        _zero().alias("shipping"),
        _zero().alias("commission"),
        _zero().alias("tax"),
        F.when(item != "", F.concat(item, F.lit(" x"), qty)).otherwise(F.lit("")).alias("items_summary"),
    )
    return out.filter(F.col("order_id").isNotNull())


def trendyol_orders(files: DataFrame, rows: DataFrame, context: DataFrame | None = None) -> DataFrame:
    r = _feed_rows(files, rows, "order_feed", "Trendyol", ORDER_HEADERS["Trendyol"], context)
    type_ok = F.col("pos_type").isNull() | strip_ws(cell("type")).isin("Sale", "Refund", "Return")
    raw_id = strip_ws(cell("id"))
    is_int = raw_id.rlike(r"^[+-]?[0-9]+(\.0+)?$")
    order_id = F.regexp_replace(raw_id, r"\.0+$", "").try_cast("decimal(38,0)").cast("string")
    commission = F.abs(clean_amounts(cell("commission")))
    shipping = F.abs(clean_amounts(cell("shipping")))
    credit = clean_amounts(cell("credit"))
    price = (
        F.when(strip_ws(cell("gross")) != "", clean_amounts(cell("gross")))
        .when(credit > 0, credit + commission + shipping)
        .otherwise(credit)
    )
    qty_num = F.translate(strip_ws(cell("qty")), ARABIC_DIGITS, ASCII_DIGITS)
    qty = F.coalesce(
        F.when(qty_num.rlike(NUMBER), F.floor(qty_num.try_cast("decimal(38,8)")).cast("bigint").cast("string")),
        F.lit("1"),
    )
    return r.filter(type_ok & is_int).select(
        "file_id",
        "row_no",
        order_id.alias("order_id"),
        F.lit("Trendyol").alias("platform"),
        _account("Trendyol Account").alias("account_name"),
        clean_dates(F.regexp_replace(cell("date"), " UTC", ""), "orders").alias("order_date"),
        price.cast(MONEY).alias("price"),
        shipping.alias("shipping"),
        commission.alias("commission"),
        _zero().alias("tax"),
        F.concat(cell("item"), F.lit(" x"), qty).alias("items_summary"),
    )


# Words that mark an Amazon line title as a fee, shipping or tax line.
TITLE_STOP_WORDS = ("shipping", "شحن", "توصيل", "عمولة", "fee", "commission", "tax", "ضريبة")


def clean_item_title(col: Column) -> Column:
    """Amazon line title with its 'order item - ' / 'order - ' and Arabic prefixes removed."""

    def without(text: Column, *prefixes: str) -> Column:
        """The trimmed text after the first prefix (in lower case) that it has."""

        def cut(t: Column) -> Column:
            out = t
            for prefix in reversed(prefixes):
                out = F.when(F.lower(t).startswith(prefix), F.substring(t, len(prefix) + 1, 1 << 30)).otherwise(out)
            return strip_ws(out)

        return bind(text, cut)

    return without(without(without(strip_ws(col), "order item - ", "order - "), "الطلب - "), "عنصر الطلب - ")


def keep_item_title(title: Column) -> Column:
    low = F.lower(title)
    stop = F.lit(False)
    for w in TITLE_STOP_WORDS:
        stop = stop | low.contains(w)
    return (F.length(title) > 3) & ~stop


def amazon_orders(files: DataFrame, rows: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """Amazon transaction lines folded into one order row per file and order id."""
    r = _feed_rows(files, rows, "order_feed", "Amazon", ORDER_HEADERS["Amazon"], context)
    kind = cell("type")
    product = clean_amounts(cell("product"))
    other = clean_amounts(cell("other"))
    fee = clean_amounts(cell("fee"))
    total = clean_amounts(cell("total"))
    is_order = kind.contains("مبلغ الطلب") | (product > 0)
    is_ship = ~is_order & (kind.contains("شحن") | kind.contains("Shipping"))
    is_fee = ~is_order & ~is_ship & kind.contains("رسوم")
    title = clean_item_title(cell("title"))
    lines = r.select(
        "file_id",
        "row_no",
        "account",
        amazon_order_id(cell("id")).alias("order_id"),
        F.when(is_order, product + F.greatest(other, F.lit(0))).alias("d_price"),
        F.when(is_order, F.abs(fee)).when(is_fee, F.abs(total)).alias("d_comm"),
        F.when(is_ship, F.abs(total)).alias("d_ship"),
        cell("date").alias("date_text"),
        F.when(keep_item_title(title), title).alias("title"),
        F.when(strip_ws(cell("sku")) != "", cell("sku")).alias("sku"),
    ).filter(F.col("order_id").isNotNull())
    titles = (
        lines.filter(F.col("title").isNotNull())
        .groupBy("file_id", "order_id", "title")
        .agg(F.min("row_no").alias("first_row"))
        .groupBy("file_id", "order_id")
        .agg(F.array_sort(F.collect_list(F.struct("first_row", "title"))).alias("t"))
        .select("file_id", "order_id", F.array_join(F.transform("t", lambda s: s["title"]), " | ").alias("titles"))
    )
    folded = lines.groupBy("file_id", "order_id").agg(
        F.min("row_no").alias("row_no"),
        F.first("account").alias("account"),
        F.coalesce(F.sum("d_price"), F.lit(0)).alias("price"),
        F.coalesce(F.sum("d_comm"), F.lit(0)).alias("commission"),
        F.coalesce(F.sum("d_ship"), F.lit(0)).alias("shipping"),
        F.min_by("date_text", "row_no").alias("date_text"),
        F.min_by("sku", F.when(F.col("sku").isNotNull(), F.col("row_no"))).alias("sku"),
    )
    j = folded.join(titles, ["file_id", "order_id"], "left")
    shipping = F.when((F.col("shipping") > 0) | (F.col("price") > 0), F.lit(12)).otherwise(F.col("shipping"))
    return j.select(
        "file_id",
        "row_no",
        "order_id",
        F.lit("Amazon").alias("platform"),
        _account("Amazon Account").alias("account_name"),
        clean_dates(F.col("date_text"), "collections").alias("order_date"),
        F.col("price").cast(MONEY).alias("price"),
        shipping.cast(MONEY).alias("shipping"),
        F.col("commission").cast(MONEY).alias("commission"),
        _zero().alias("tax"),
        F.coalesce(F.when(F.col("titles") != "", F.col("titles")), F.col("sku"), F.lit("")).alias("items_summary"),
    )


def cost_list(files: DataFrame, rows: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """Product cost sheets as cost changes: SKU (or generated SKU), name and unit cost."""
    fields = {
        "sku": [has("sku", "كود", "رمز")],
        "cost": [has("cost", "تكلفة", "شراء", "توريد", "purchase", "سعر", "price", "unit")],
        "name": [has("name", "product", "اسم", "منتج", "الصنف", "البيان", "الوصف", "item")],
    }
    r = _feed_rows(files, rows, "order_feed", "Product Costs", fields, context).filter(
        F.col("pos_cost").isNotNull() & (F.col("pos_sku").isNotNull() | F.col("pos_name").isNotNull())
    )
    sku = strip_ws(cell("sku"))
    name = strip_ws(cell("name"))
    final_sku = F.when((sku == "") & (name != ""), assign_auto_sku(name)).otherwise(sku)
    cost_text = F.translate(strip_ws(F.regexp_replace(cell("cost"), ",", "")), ARABIC_DIGITS, ASCII_DIGITS)
    cost = F.coalesce(F.when(cost_text.rlike(NUMBER), F.round(cost_text.try_cast("decimal(38,8)"), 4)).try_cast(MONEY), _zero())
    out = r.select("file_id", "row_no", final_sku.alias("sku"), name.alias("product_name"), cost.alias("cost"))
    return out.filter(~is_missing_marker(F.col("sku")) | (F.lower(F.col("sku")) == "none"))


def _collections(r: DataFrame, platform: str, order_id: Column, original: Column, fee: Column, net: Column, date: Column, is_return: Column) -> DataFrame:
    return r.select(
        "file_id",
        "row_no",
        order_id.alias("order_id"),
        F.lit(platform).alias("platform"),
        _account(None).alias("account_name"),
        original.cast(MONEY).alias("original_amount"),
        fee.cast(MONEY).alias("collection_fee"),
        net.cast(MONEY).alias("collected_amount"),
        date.alias("collection_date"),
        is_return.alias("is_return"),
    )


def tabby_collections(files: DataFrame, rows: DataFrame, context: DataFrame | None = None) -> DataFrame:
    r = _feed_rows(files, rows, "settlement_feed", "Tabby", PAYOUT_HEADERS["Tabby"], context)
    net = clean_amounts(cell("net"))
    out = _collections(
        r,
        "Tabby",
        numeric_order_id(cell("id")),
        clean_amounts(cell("gross")),
        clean_amounts(cell("fee")),
        net,
        clean_dates(cell("date"), "collections"),
        F.lower(cell("type")).contains("refund"),
    )
    return out.filter(F.col("order_id").isNotNull() & (F.col("collected_amount") != 0))


def smsa_collections(files: DataFrame, rows: DataFrame, context: DataFrame | None = None) -> DataFrame:
    r = _feed_rows(files, rows, "settlement_feed", "SMSA", PAYOUT_HEADERS["SMSA"], context)
    gross = clean_amounts(cell("gross"))
    fee = clean_amounts(cell("fee"))
    out = _collections(
        r.filter(gross > 0),
        "SMSA",
        numeric_order_id(cell("id")),
        gross,
        fee,
        gross - fee,
        clean_dates(cell("date"), "collections"),
        F.lit(False),
    )
    return out.filter(F.col("order_id").isNotNull())


def salla_collections(files: DataFrame, rows: DataFrame, as_of, context: DataFrame | None = None) -> DataFrame:
    r = _feed_rows(files, rows, "settlement_feed", "Ilasouq", PAYOUT_HEADERS["Ilasouq"], context)
    has_net = F.col("pos_net").isNotNull()
    net = clean_amounts(cell("net"))
    total = clean_amounts(cell("total"))
    collected = F.when(has_net, net).otherwise(total - F.abs(clean_amounts(cell("gateway"))))
    original = F.when(has_net, F.when(total != 0, total).otherwise(net)).otherwise(total)
    order_id = strip_ws(cell("id"))
    date = F.coalesce(clean_dates(cell("date"), "collections"), F.lit(as_of).cast("date"))
    r2 = r.filter(~is_missing_marker(order_id) | (F.lower(order_id) == "none"))
    out = _collections(
        r2, "Ilasouq", order_id, original, F.greatest(original - collected, F.lit(0)), collected, date, F.lit(False)
    )
    return out


def noon_collections(files: DataFrame, rows: DataFrame, context: DataFrame | None = None) -> DataFrame:
    r = _feed_rows(files, rows, "settlement_feed", "Noon", PAYOUT_HEADERS["Noon"], context)
    amount = clean_amounts(cell("amount"))
    out = _collections(
        r,
        "Noon",
        noon_collection_id(cell("id")),
        amount,
        _zero(),
        amount,
        clean_dates(cell("date"), "collections"),
        F.lit(False),
    )
    return out.filter(F.col("order_id").isNotNull() & (F.col("collected_amount") != 0))


def trendyol_collections(files: DataFrame, rows: DataFrame, context: DataFrame | None = None) -> DataFrame:
    r = _feed_rows(files, rows, "settlement_feed", "Trendyol", PAYOUT_HEADERS["Trendyol"], context).filter(strip_ws(cell("id")) != "")
    net = clean_amounts(cell("net"))
    kind = F.lower(strip_ws(cell("type")))
    out = _collections(
        r,
        "Trendyol",
        numeric_order_id(cell("id")),
        F.abs(net),
        _zero(),
        net,
        clean_dates(cell("date"), "collections"),
        kind.contains("refund") | kind.contains("return") | (net < 0),
    )
    return out.filter(F.col("order_id").isNotNull() & (F.col("collected_amount") != 0))


def amazon_payout_lines(files: DataFrame, rows: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """Amazon statement lines that name an order, with their total and date."""
    ctx = (context if context is not None else file_context(files, rows)).filter(F.col("settlement_feed") == "Amazon")
    both = (
        rows.filter(F.col("row_no") < 10)
        .filter(
            F.exists("cells", lambda c: c.contains("نوع المعاملة")) & F.exists("cells", lambda c: c.contains("الإجمالي"))
        )
        .groupBy("file_id")
        .agg(F.min("row_no").alias("stmt_header"))
    )
    hdr_cells = rows.join(both, "file_id").filter(F.col("row_no") == F.col("stmt_header")).groupBy("file_id", "stmt_header").agg(
        F.first(F.transform("cells", lambda c: F.lower(strip_ws(F.coalesce(c, F.lit("")))))).alias("stmt_headers")
    )
    ctx = (
        ctx.drop("header_row", "headers")
        .join(hdr_cells, "file_id")
        .withColumnRenamed("stmt_header", "header_row")
        .withColumnRenamed("stmt_headers", "headers")
    )
    r = data_rows(resolve(ctx, PAYOUT_HEADERS["Amazon"]), rows)
    return r.select(
        "file_id",
        "row_no",
        "account",
        amazon_order_id(cell("id")).alias("order_id"),
        clean_amounts(cell("total")).alias("total"),
        clean_dates(cell("date"), "collections").alias("d"),
    ).filter(F.col("order_id").isNotNull())


def amazon_collections(files: DataFrame, rows: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """Amazon statement lines folded per file and order id: signed sum of line totals."""
    lines = amazon_payout_lines(files, rows, context)
    g = lines.groupBy("file_id", "order_id").agg(
        F.min("row_no").alias("row_no"),
        F.first("account").alias("account"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("net"),
        F.min_by("d", F.when(F.col("d").isNotNull(), F.col("row_no"))).alias("d"),
    )
    return g.select(
        "file_id",
        "row_no",
        "order_id",
        F.lit("Amazon").alias("platform"),
        _account(None).alias("account_name"),
        F.abs("net").cast(MONEY).alias("original_amount"),
        _zero().alias("collection_fee"),
        F.col("net").cast(MONEY).alias("collected_amount"),
        F.col("d").alias("collection_date"),
        F.lit(False).alias("is_return"),
    )


def tamara_collections(files: DataFrame, rows: DataFrame, context: DataFrame | None = None) -> DataFrame:
    r = _feed_rows(files, rows, "settlement_feed", "Tamara", PAYOUT_HEADERS["Tamara"], context).filter(
        F.col("pos_id").isNotNull() & F.col("pos_net").isNotNull()
    )
    net = clean_amounts(cell("net"))
    event = F.lower(cell("event"))
    out = _collections(
        r,
        "Tamara",
        numeric_order_id(cell("id")),
        clean_amounts(cell("gross")),
        clean_amounts(cell("fee")) + clean_amounts(cell("vat")),
        net,
        clean_dates(cell("date"), "collections"),
        event.contains("refund") | event.contains("مسترجع"),
    )
    return out.filter(F.col("order_id").isNotNull() & (F.col("collected_amount") != 0))


def website_collections(files: DataFrame, rows: DataFrame, as_of, context: DataFrame | None = None) -> DataFrame:
    r = _feed_rows(files, rows, "settlement_feed", "Website", PAYOUT_HEADERS["Website"], context).filter(
        F.col("pos_id").isNotNull() & F.col("pos_amount").isNotNull()
    )
    amount = clean_amounts(cell("amount"))
    order_id = strip_ws(cell("id"))
    date = F.when(F.col("pos_date").isNull(), F.lit(as_of).cast("date")).otherwise(clean_dates(cell("date"), "collections"))
    r2 = r.filter(~is_missing_marker(order_id) | (F.lower(order_id) == "none"))
    out = _collections(r2, "Website", order_id, F.abs(amount), _zero(), amount, date, F.lit(False))
    return out.filter(F.col("collected_amount") != 0)


def unwrap_branch(col: Column) -> Column:
    """Storefront branch cell as an account: first element of a list literal; blank, nan and \\N are null."""
    t = strip_ws(col)
    element = r"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[+-]?[0-9]+(?:\.[0-9]+)?)"""
    literal = r"^\[\s*" + element + r"\s*(,\s*" + element + r"\s*)*,?\s*\]$"
    first = F.regexp_extract(t, r"^\[\s*" + element, 1)
    unquoted = F.regexp_replace(first, r"^(['\"])(.*)\1$", "$2")
    missing = t.isNull() | t.isin("", "nan", "\\N")
    return F.when(~missing, F.when(t.rlike(literal), unquoted).otherwise(t))


def salla_orders(files: DataFrame, rows: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """Storefront order exports: totals, COD and gateway fees, shipping, tax, items and order details."""
    r = _feed_rows(files, rows, "order_feed", "Ilasouq Orders", ORDER_HEADERS["Ilasouq Orders"], context)
    order_id = strip_ws(cell("id"))
    like = strip_ws(cell("shipping_like"))
    like_num = F.translate(F.regexp_replace(like, ",|SAR|ر\\.س|\"|=", ""), ARABIC_DIGITS, ASCII_DIGITS)
    shipping = F.when(F.col("pos_shipping_like").isNotNull() & strip_ws(like_num).rlike(NUMBER), clean_amounts(like)).otherwise(
        clean_amounts(cell("shipping_cost"))
    )
    items = json_items(F.when(~is_missing_marker(cell("json")) | (F.lower(strip_ws(cell("json"))) == "none"), cell("json")))
    summary = json_summary(items)
    names = F.regexp_replace(strip_ws(cell("names")), r"^'|'$", "")
    branch = unwrap_branch(cell("branch"))
    account = F.coalesce(branch, F.when(F.coalesce(F.col("account"), F.lit("")) != "", F.col("account")), F.lit("Ilasouq Account"))
    marketing = F.coalesce(
        *[F.when(strip_ws(cell(c)) != "", strip_ws(cell(c))) for c in ("coupon_name", "coupon_code", "utm")], F.lit("")
    )
    payment = strip_ws(cell("payment"))
    out = r.filter(~is_missing_marker(order_id) | (F.lower(order_id) == "none")).select(
        "file_id",
        "row_no",
        order_id.alias("order_id"),
        F.lit("Ilasouq").alias("platform"),
        account.alias("account_name"),
        clean_dates(cell("date"), "orders").alias("order_date"),
        clean_amounts(cell("price")).alias("price"),
        shipping.cast(MONEY).alias("shipping"),
        (clean_amounts(cell("cod")) + F.abs(clean_amounts(cell("gateway")))).cast(MONEY).alias("commission"),
        clean_amounts(cell("tax")).alias("tax"),
        bind(summary, lambda s: F.when(F.coalesce(s, F.lit("")) != "", s).otherwise(names)).alias("items_summary"),
        clean_amounts(cell("cod")).alias("cod_fee"),
        F.when(payment != "", payment).otherwise(F.lit("Unknown")).alias("payment_method"),
        strip_ws(cell("status")).alias("salla_status"),
        strip_ws(cell("url")).alias("order_url"),
        strip_ws(cell("city")).alias("city"),
        strip_ws(cell("carrier")).alias("shipping_company"),
        strip_ws(cell("tracking")).alias("tracking_number"),
        clean_amounts(cell("discount")).alias("discount_value"),
        marketing.alias("marketing_source"),
        F.when(F.col("pos_json").isNotNull(), cell("json")).alias("items_json"),
    )
    return out


def website_orders(files: DataFrame, rows: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """Own-store order exports by the fallback aliases: id, date, price, cost, shipping, tax, items, payment."""
    r = _feed_rows(files, rows, "order_feed", "Website", ORDER_HEADERS["Website"], context).filter(F.col("pos_id").isNotNull())
    order_id = strip_ws(cell("id"))
    payment = strip_ws(cell("payment"))
    return r.filter(~is_missing_marker(order_id) | (F.lower(order_id) == "none")).select(
        "file_id",
        "row_no",
        order_id.alias("order_id"),
        F.lit("Website").alias("platform"),
        _account(None).alias("account_name"),
        clean_dates(cell("date"), "orders").alias("order_date"),
        clean_amounts(cell("price")).alias("price"),
        clean_amounts(cell("shipping")).alias("shipping"),
        _zero().alias("commission"),
        clean_amounts(cell("tax")).alias("tax"),
        strip_ws(cell("items")).alias("items_summary"),
        clean_amounts(cell("cost")).alias("cost"),
        F.when(payment != "", payment).otherwise(F.lit("Website")).alias("payment_method"),
        strip_ws(cell("status")).alias("salla_status"),
    )
