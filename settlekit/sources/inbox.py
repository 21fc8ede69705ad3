"""The inbox: file listing, account tags, header location, line repair and feed classification.

Inbox files arrive as a file table (one row per file) and a row table (one
row per line, cells as text). Per-file decisions (feed, header row, column
positions, account) are computed on the small per-file side and joined back to
the rows by a join that adaptive execution picks, so one very large file is no
skewed shuffle key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.functions.delimited import split_cells
from settlekit.functions.text import clean_header_loose, clean_header_strict, strip_ws
from settlekit.operators.ranking import global_position

# Extensions the loader reads.
READABLE_EXTENSIONS = ("csv", "txt", "xlsx", "xls")

# Legacy account alias groups: (file-name fragments, account name).
DEFAULT_ACCOUNT_ALIASES = ((("amwaj", "امواج"), "أمواج"), (("ilasouq", "ilasoq"), "ILASOUQ"))


def file_extension(name: Column) -> Column:
    return F.lower(F.when(name.contains("."), F.substring_index(name, ".", -1)).otherwise(F.lit("")))


def usable_files(files: DataFrame) -> DataFrame:
    """Inbox files that can hold an export: no '~$' lock files, readable extensions only."""
    name = F.col("file_name")
    return files.filter(~name.startswith("~$") & file_extension(name).isin(*READABLE_EXTENSIONS))


def file_manifest(files: DataFrame) -> DataFrame:
    """Usable inbox files, newest first: no '~$' lock files, readable extensions only."""
    rows = usable_files(files).select(
        "file_id",
        "file_name",
        "modified_at",
        F.round(F.col("size_bytes").cast("decimal(20,4)") / 1024, 1).cast("decimal(12,1)").alias("size_kb"),
        F.date_trunc("minute", F.col("modified_at")).alias("modified_minute"),
    )
    ranked = global_position(rows, [F.col("modified_at").desc(), F.col("file_name")])
    return ranked.select("file_id", "file_name", "size_kb", "modified_minute", "position")


def effective_name(files: DataFrame) -> Column:
    """File name with '_[upload account]' inserted before the extension when an account was chosen."""
    name = F.col("file_name")
    acct = F.col("upload_account")
    has_ext = name.contains(".")
    stem = F.when(has_ext, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
    ext = F.when(has_ext, F.concat(F.lit("."), F.substring_index(name, ".", -1))).otherwise(F.lit(""))
    tagged = F.concat(stem, F.lit("_["), acct, F.lit("]"), ext)
    return F.when(F.coalesce(strip_ws(acct), F.lit("")) != "", tagged).otherwise(name)


def tag_account(files: DataFrame, aliases=DEFAULT_ACCOUNT_ALIASES) -> DataFrame:
    """Account per file from its (effective) name: alias groups, else first [...] text trimmed, else blank."""
    eff = effective_name(files)
    low = F.lower(eff)
    bracket = strip_ws(F.regexp_extract(eff, r"\[([^\]]*)\]", 1))
    account = F.when(eff.rlike(r"\[[^\]]*\]"), bracket).otherwise(F.lit(""))
    for fragments, label in reversed(aliases):
        hit = F.lit(False)
        for frag in fragments:
            hit = hit | low.contains(frag)
        account = F.when(hit, F.lit(label)).otherwise(account)
    return files.select("file_id", account.alias("account"))


def _first_row(rows: DataFrame) -> DataFrame:
    """Row 0 of each file (a file may list the same row twice; copies are equal)."""
    return rows.filter(F.col("row_no") == 0).groupBy("file_id").agg(F.first("cells").alias("cells"))


def _cells_any(cells: Column, pred) -> Column:
    return F.coalesce(F.exists(cells, pred), F.lit(False))


# Every feed rule puts the header within the first lines of a file.
HEADER_SCAN_ROWS = 20


def _header_rows(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Header row per file by feed rules, judged from the file's first lines only."""
    low = F.lower(F.col("file_name"))

    def low_cell(c: Column) -> Column:
        return F.lower(strip_ws(c))

    head = rows.filter(F.col("row_no") < HEADER_SCAN_ROWS)
    row0 = _first_row(head).select(
        "file_id",
        _cells_any(F.col("cells"), lambda c: low_cell(c).isin("order number", "رقم الطلب")).alias("tabby0"),
    )
    amazon = (
        head.select(
            "file_id",
            "row_no",
            (
                _cells_any(F.col("cells"), lambda c: c.contains("نوع المعاملة"))
                & _cells_any(F.col("cells"), lambda c: c.contains("الإجمالي"))
            ).alias("both"),
            _cells_any(F.col("cells"), lambda c: c.contains("رقم الطلب")).alias("id_only"),
        )
        .groupBy("file_id")
        .agg(
            F.min(F.when(F.col("both"), F.col("row_no"))).alias("amz_both"),
            F.min(F.when(F.col("id_only"), F.col("row_no"))).alias("amz_id"),
        )
    )
    per_file = files.select("file_id", low.alias("low")).join(row0, "file_id", "left").join(amazon, "file_id", "left")
    lowc = F.col("low")
    header = (
        F.when(lowc.contains("smsa") | lowc.contains("سمسا"), 2)
        .when(lowc.contains("tamara") | lowc.contains("تمارا"), 1)
        .when(lowc.contains("tabby") | lowc.contains("تابي"), F.when(F.coalesce("tabby0", F.lit(False)), 0).otherwise(10))
        .when(lowc.contains("amazon") | lowc.contains("المعاملات"), F.coalesce("amz_both", "amz_id"))
        .otherwise(0)
    )
    candidates = per_file.select("file_id", header.cast("int").alias("header_row"))
    present = head.select("file_id", F.col("row_no").alias("header_row")).distinct()
    return candidates.join(present, ["file_id", "header_row"], "left_semi")


def locate_header(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Zero-based header row per file by feed rules, and the number of data rows below it."""
    headers = _header_rows(files, rows)
    below = rows.select("file_id", "row_no").distinct().join(headers, "file_id").filter(
        F.col("row_no") > F.col("header_row")
    )
    counts = below.groupBy("file_id").agg(F.count("*").alias("data_rows"))
    return headers.join(counts, "file_id", "left").select(
        "file_id", "header_row", F.coalesce(F.col("data_rows"), F.lit(0)).alias("data_rows")
    )


def unwrap_line(cell: Column) -> Column:
    """Split one wrapped export line into cells: outer quotes off, doubled quotes halved, then CSV-split."""
    body = F.substring(cell, 2, 1 << 30)
    body = F.regexp_replace(body, '"$', "")
    body = F.regexp_replace(body, '""', '"')
    return split_cells(body)


def is_wrapped(cells: Column) -> Column:
    first = cells[0]
    return (F.size(cells) == 1) & F.coalesce(first.startswith('"') & first.contains(',""'), F.lit(False))


def repair_wrapped_lines(rows: DataFrame) -> DataFrame:
    """Re-split lines that were wrapped whole in quotes with doubled inner quotes."""
    wrapped = is_wrapped(F.col("cells"))
    return rows.select(
        "file_id",
        "row_no",
        F.when(wrapped, unwrap_line(F.col("cells")[0])).otherwise(F.col("cells")).alias("cells"),
        wrapped.alias("repaired"),
    )


def header_cells(files: DataFrame, rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """One row per cell of each file's located header row: (file_id, position, raw)."""
    hdr = headers if headers is not None else _header_rows(files, rows)
    line = (
        repair_wrapped_lines(rows.filter(F.col("row_no") < HEADER_SCAN_ROWS))
        .join(hdr, "file_id")
        .filter(F.col("row_no") == F.col("header_row"))
        .groupBy("file_id")
        .agg(F.first("cells").alias("cells"))
    )
    return line.select("file_id", F.posexplode("cells").alias("position", "raw")).withColumn(
        "position", F.col("position").cast("int")
    )


def clean_headers(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Each header cell in loose form (live feeds) and strict form (generic profiles)."""
    cells = header_cells(files, rows)
    return cells.select(
        "file_id",
        "position",
        "raw",
        clean_header_loose(F.col("raw")).alias("loose"),
        clean_header_strict(F.col("raw")).alias("strict"),
    )


def _feed_headers(files: DataFrame, rows: DataFrame, located: DataFrame) -> DataFrame:
    """The headers a file is classified by: its first line, or the located one in transaction exports.

    Those begin with a preamble of varying length; one without a recognisable header is judged by its first line.
    """
    low = F.lower(F.col("file_name"))
    at = F.when(low.contains("amazon") | low.contains("المعاملات"), F.coalesce("header_row", F.lit(0))).otherwise(0)
    line = files.join(located, "file_id", "left").select("file_id", at.alias("row_no"))
    cells = rows.join(line, ["file_id", "row_no"]).groupBy("file_id").agg(F.first("cells").alias("cells"))
    return cells.select("file_id", F.transform("cells", lambda c: F.lower(clean_header_loose(c))).alias("h"))


def classify_order_files(files: DataFrame, rows: DataFrame, located: DataFrame | None = None) -> DataFrame:
    """Order or cost feed of each file from its headers and name; first matching rule wins.

    ``located`` gives the header rows where they are known already.
    """
    head = rows.filter(F.col("row_no") < HEADER_SCAN_ROWS)
    headers = _feed_headers(files, head, located if located is not None else _header_rows(files, head))
    j = files.select("file_id", F.lower(F.col("file_name")).alias("low")).join(headers, "file_id", "left")
    h = F.coalesce(F.col("h"), F.array().cast("array<string>"))
    low = F.col("low")

    def has(x):
        return F.array_contains(h, x)

    def any_contains(x):
        return F.exists(h, lambda c: c.contains(x))

    def name_has(*xs):
        out = F.lit(False)
        for x in xs:
            out = out | low.contains(x)
        return out

    joined = F.array_join(h, " ")
    cost_word = F.lit(False)
    for w in ("cost", "تكلفة", "سعر", "purchase", "price", "unit"):
        cost_word = cost_word | joined.contains(w)
    id_word = F.lit(False)
    for w in ("sku", "كود", "رمز", "name", "product", "اسم", "منتج", "صنف", "item"):
        id_word = id_word | joined.contains(w)
    feed = (
        F.when(F.col("h").isNull(), "Unknown")
        .when(has("order_nr") | (has("id_partner") & has("statement_nr")), "Noon")
        .when(name_has("ilasouq"), F.when(has("تاريخ الطلب"), "Ilasouq Orders").otherwise("Ilasouq Collection"))
        .when(has("رقم الطلب") & has("طريقة الدفع"), "Ilasouq Orders")
        .when(has("transaction no") & has("storefront"), "Trendyol")
        .when(has("الباركود") & has("اسم المنتج"), "Trendyol Sales")
        .when(any_contains("amazon") | (any_contains("نوع المعاملة") & any_contains("رقم الطلب")), "Amazon")
        .when(
            name_has("website", "موقع", "site", "web", "store", "متجر")
            | (has("order id") & has("order status") & has("order total"))
            | (has("رقم الطلب") & has("حالة الطلب") & has("إجمالي الطلب")),
            "Website",
        )
        .when(
            name_has("تكلفة", "cost", "أسعار", "prices", "منتجات", "products")
            | ((F.size(h) < 15) & cost_word & id_word),
            "Product Costs",
        )
        .otherwise("Unknown")
    )
    return j.select("file_id", feed.alias("order_feed"))


def classify_settlement_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Payout statement feed of each file from its name; independent of the order classification."""
    row0 = _first_row(rows).select(
        "file_id", _cells_any(F.col("cells"), lambda c: strip_ws(c) == "حالة الطلب").alias("status_col")
    )
    j = files.select("file_id", F.lower(F.col("file_name")).alias("low")).join(row0, "file_id", "left")
    low = F.col("low")

    def name_has(*xs):
        out = F.lit(False)
        for x in xs:
            out = out | low.contains(x)
        return out

    skip = F.lit("skip")
    feed = (
        F.when(name_has("tabby", "تابي"), "Tabby")
        .when(name_has("smsa", "سمسا"), "SMSA")
        .when(
            name_has("ilasouq", "salla", "سله"),
            F.when(F.coalesce(F.col("status_col"), F.lit(False)) & ~name_has("تحصيل"), skip).otherwise("Ilasouq"),
        )
        .when(name_has("noon", "نون"), "Noon")
        .when(
            name_has("trendyol", "ترنديول") & name_has("statement", "كشف", "عمليات"),
            F.when(name_has("sales", "مبيعات"), skip).otherwise("Trendyol"),
        )
        .when(name_has("amazon", "المعاملات"), "Amazon")
        .when(name_has("tamara", "تمارا"), "Tamara")
        .when(name_has("site", "web", "store", "موقع", "متجر"), "Website")
    )
    out = j.select("file_id", feed.alias("settlement_feed"))
    return out.filter(F.col("settlement_feed").isNotNull() & (F.col("settlement_feed") != "skip"))


def file_context(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per-file facts the normalisers need: feeds, header row, account and cleaned header list."""
    head = rows.filter(F.col("row_no") < HEADER_SCAN_ROWS)
    hdr = _header_rows(files, head)
    cells = header_cells(files, head, hdr)
    header_list = cells.groupBy("file_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", F.lower(strip_ws(F.coalesce("raw", F.lit("")))).alias("h")))),
            lambda s: s["h"],
        ).alias("headers")
    )
    return (
        files.select("file_id", "file_name")
        .join(tag_account(files), "file_id", "left")
        .join(classify_order_files(files, head, hdr), "file_id", "left")
        .join(classify_settlement_files(files, head), "file_id", "left")
        .join(hdr, "file_id", "left")
        .join(header_list, "file_id", "left")
    )


def data_rows(context: DataFrame, rows: DataFrame) -> DataFrame:
    """Repaired rows below each file's header row, with the per-file context attached.

    Rows with a ``repaired`` column have been through the repair and are taken as they are. The
    context has one row per file, so adaptive execution can broadcast it and leave the rows
    where they are.
    """
    repaired = rows if "repaired" in rows.columns else repair_wrapped_lines(rows)
    return repaired.drop("repaired").join(context, "file_id").filter(F.col("row_no") > F.col("header_row"))
