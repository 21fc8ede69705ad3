"""Order item lists: the summary-string grammars and storefront JSON item arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.text import strip_ws

# Report grammar: "name xQTY" parts joined by a spaced pipe.
REPORT_SEPARATOR = r" \| "
REPORT_PART = r"(?iU)^(.+?)\s+x(\d+)$"
# Costing grammar: bare pipes; the quantity follows the last " x".
COSTING_SEPARATOR = r"\|"
COSTING_MARK = " x"
INTEGER_TEXT = r"(?U)^\s*[+-]?\d+\s*$"


def _kept_parts(summary: Column, separator: str) -> Column:
    parts = F.transform(F.split(F.coalesce(summary, F.lit("")), separator), lambda p: strip_ws(p))
    return F.filter(parts, lambda p: p != "")


def _int_text(text: Column) -> Column:
    return strip_ws(text).try_cast("decimal(38,0)").try_cast("bigint")


def report_items(summary: Column) -> Column:
    """array<struct<name, qty>> by the report grammar."""

    def parse(p):
        matched = p.rlike(REPORT_PART)
        return F.struct(
            F.when(matched, strip_ws(F.regexp_extract(p, REPORT_PART, 1))).otherwise(p).alias("name"),
            F.when(matched, _int_text(F.regexp_extract(p, REPORT_PART, 2))).otherwise(F.lit(1).cast("bigint")).alias(
                "qty"
            ),
        )

    return F.transform(_kept_parts(summary, REPORT_SEPARATOR), parse)


def costing_items(summary: Column) -> Column:
    """array<struct<name, qty>> by the costing grammar; a non-integer tail leaves the name cut."""

    def parse(p):
        cut = p.contains(COSTING_MARK)
        tail = F.substring_index(p, COSTING_MARK, -1)
        head = F.left(p, F.length(p) - F.length(tail) - len(COSTING_MARK))
        qty = F.when(cut & tail.rlike(INTEGER_TEXT), _int_text(tail)).otherwise(F.lit(1).cast("bigint"))
        return F.struct(
            F.when(cut, strip_ws(head)).otherwise(p).alias("name"),
            qty.alias("qty"),
        )

    return F.transform(_kept_parts(summary, COSTING_SEPARATOR), parse)


def explode_items(df: DataFrame, grammar: str, column: str = "items_summary") -> DataFrame:
    """One row per kept item part: the input columns (less the summary), position, name and qty.

    ``grammar`` is ``report`` or ``costing``. Splitting and parsing are array
    expressions evaluated inside whole-stage code generation.
    """
    parsed = report_items(F.col(column)) if grammar == "report" else costing_items(F.col(column))
    keep = [c for c in df.columns if c != column]
    return df.select(*keep, F.posexplode(parsed).alias("position", "item")).select(
        *keep,
        F.col("position").cast("int").alias("position"),
        F.col("item.name").alias("name"),
        F.col("item.qty").alias("qty"),
    )


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _json_qty(v: Column) -> Column:
    """Quantity of a JSON item entry; null marks an unreadable quantity.

    Missing, null, false, 0 and empty text read as 1; numbers keep their
    integer part; text must be an integer.
    """
    kind = _variant_type(v)
    num = F.try_variant_get(v, "$", "double")
    text = F.try_variant_get(v, "$", "string")
    numeric = kind.startswith("BIGINT") | kind.startswith("INT") | kind.startswith("DECIMAL") | kind.startswith(
        "DOUBLE"
    ) | kind.startswith("FLOAT") | kind.startswith("SMALLINT") | kind.startswith("TINYINT")
    return (
        F.when(v.isNull() | kind.isin("NULL", "VOID") | (kind == "BOOLEAN"), F.lit(1).cast("bigint"))
        .when(numeric & (num == 0), F.lit(1).cast("bigint"))
        .when(numeric, num.try_cast("bigint"))
        .when((kind == "STRING") & (text == ""), F.lit(1).cast("bigint"))
        .when((kind == "STRING") & text.rlike(INTEGER_TEXT), _int_text(F.regexp_replace(text, "_", "")))
    )


def _json_text(v: Column) -> Column:
    """An element as text: strings as written, other scalars as their JSON text, null as blank."""
    kind = _variant_type(v)
    return F.when(v.isNull() | kind.isin("NULL", "VOID"), F.lit("")).otherwise(
        F.coalesce(F.try_variant_get(v, "$", "string"), F.to_json(v))
    )


def json_items(items_json: Column) -> Column:
    """array<struct<name, qty, sku, listed>> from a storefront JSON item list.

    The text must be a JSON array. Entries that are not arrays of at least two
    elements are skipped; one unreadable quantity empties the whole list.
    Parsing uses the VARIANT type, which keeps each element's JSON type.
    """
    doc = F.try_parse_json(items_json)
    entries = F.when(_variant_type(doc).startswith("ARRAY"), F.try_variant_get(doc, "$", "array<variant>"))
    as_lists = F.transform(
        entries,
        lambda e: F.when(_variant_type(e).startswith("ARRAY"), F.try_variant_get(e, "$", "array<variant>")),
    )
    kept = F.filter(as_lists, lambda a: F.coalesce(F.size(a), F.lit(0)) >= 2)
    items = F.transform(
        kept,
        lambda a: F.struct(
            strip_ws(_json_text(a[0])).alias("name"),
            _json_qty(a[1]).alias("qty"),
            F.when(F.size(a) > 2, strip_ws(_json_text(a[2]))).otherwise(F.lit("")).alias("sku"),
        ),
    )
    items = F.transform(items, lambda i: i.withField("listed", i["name"] != ""))
    valid = F.forall(items, lambda i: i["qty"].isNotNull())
    return F.when(valid, items).otherwise(F.filter(items, lambda i: F.lit(False)))


def json_summary(items: Column) -> Column:
    """Display summary of the listed items: 'name xqty' joined by ' | '."""
    listed = F.filter(items, lambda i: i["listed"])
    return F.array_join(
        F.transform(listed, lambda i: F.concat(i["name"], F.lit(" x"), i["qty"].cast("string"))), " | "
    )


def items_from_json(orders: DataFrame, qty_type: str = "int") -> DataFrame:
    """One row per seq and kept JSON item, with the order's display summary.

    A quantity beyond ``qty_type`` is null.
    """
    raw = F.col("items_json")
    rows = orders.filter(raw.isNotNull() & ~strip_ws(raw).isin("", "nan")).select(
        "seq", json_items(raw).alias("items")
    )
    return rows.select(
        "seq",
        json_summary(F.col("items")).alias("summary"),
        F.posexplode("items").alias("position", "item"),
    ).select(
        "seq",
        F.col("position").cast("int").alias("position"),
        F.col("item.name").alias("name"),
        F.col("item.qty").try_cast(qty_type).alias("qty"),
        F.col("item.sku").alias("sku"),
        F.col("item.listed").alias("listed"),
        "summary",
    )
