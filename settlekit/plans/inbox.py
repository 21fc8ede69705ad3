"""Inbox jobs: listing, classifying and normalising the next run's export files.

Every job reads the inbox tables (one row per file, one row per line) from
the folder given, so the work grows with the inbox.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.functions.amounts import amazon_order_id, clean_amounts as _clean_amounts
from settlekit.functions.amounts import noon_collection_id, noon_order_id, numeric_order_id
from settlekit.functions.dates import add_calendar
from settlekit.functions.dates import clean_dates as _clean_dates
from settlekit.functions.text import strip_ws
from settlekit.operators.arrivals import next_number, number_rows
from settlekit.operators.dedup import dedup_collections, dedup_orders
from settlekit.plans.base import persisted
from settlekit.schemas import COLLECTION_SCHEMA, MONEY, ORDER_SCHEMA
from settlekit.session import scratch_path
from settlekit.sinks.writers import stored
from settlekit.sources import feeds as N
from settlekit.sources import files as X
from settlekit.sources import generic as G
from settlekit.sources import inbox as I
from settlekit.sources.tables import read_table


# Lines in one stored file at most. Tasks share whole files, and reading a line's cells is the costly part of a load.
LINES_PER_FILE = 20_000


def _inbox(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "feed_files"), read_table(spark, tables_dir, "feed_rows")


def inbox_as_of(files: DataFrame) -> Column:
    """The inbox's date when none is given: the day of its newest file (a scalar subquery)."""
    return files.select(F.max("modified_at").cast("date")).scalar()


def read_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of cells of every text export among the stored files."""
    return X.read_delimited(read_table(spark, tables_dir, "raw_exports"))


def read_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of cells of the first sheet of every workbook among the stored files."""
    return X.read_workbooks(read_table(spark, tables_dir, "raw_exports"))


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.file_manifest(read_table(spark, tables_dir, "feed_files"))


def tag_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.tag_account(read_table(spark, tables_dir, "feed_files"))


def locate_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.locate_header(*_inbox(spark, tables_dir))


def repair_wrapped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.repair_wrapped_lines(read_table(spark, tables_dir, "feed_rows"))


def clean_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.clean_headers(*_inbox(spark, tables_dir))


def classify_order_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.classify_order_files(*_inbox(spark, tables_dir))


def classify_settlement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.classify_settlement_files(*_inbox(spark, tables_dir))


def _select(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols)


def noon_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _select(N.noon_orders(*_inbox(spark, tables_dir)), N.ORDER_COLUMNS)


def trendyol_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _select(N.trendyol_orders(*_inbox(spark, tables_dir)), N.ORDER_COLUMNS)


def amazon_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _select(N.amazon_orders(*_inbox(spark, tables_dir)), [c for c in N.ORDER_COLUMNS if c != "row_no"])


def salla_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.salla_orders(*_inbox(spark, tables_dir))


def website_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.website_orders(*_inbox(spark, tables_dir))


def cost_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.cost_list(*_inbox(spark, tables_dir))


def tabby_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.tabby_collections(*_inbox(spark, tables_dir))


def smsa_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.smsa_collections(*_inbox(spark, tables_dir))


def salla_collections(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    files, rows = _inbox(spark, tables_dir)
    return N.salla_collections(files, rows, as_of if as_of is not None else inbox_as_of(files))


def noon_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.noon_collections(*_inbox(spark, tables_dir))


def trendyol_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.trendyol_collections(*_inbox(spark, tables_dir))


def amazon_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _select(N.amazon_collections(*_inbox(spark, tables_dir)), [c for c in N.COLLECTION_COLUMNS if c != "row_no"])


def tamara_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.tamara_collections(*_inbox(spark, tables_dir))


def website_collections(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    files, rows = _inbox(spark, tables_dir)
    return N.website_collections(files, rows, as_of if as_of is not None else inbox_as_of(files))


def _distinct_cells(rows: DataFrame) -> DataFrame:
    return rows.select(F.explode("cells").alias("value")).filter(F.col("value").isNotNull()).distinct()


def clean_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct cell value read as a date by the order and collection format lists."""
    values = _distinct_cells(read_table(spark, tables_dir, "feed_rows"))
    return values.select(
        "value", _clean_dates("value", "orders").alias("orders_date"), _clean_dates("value", "collections").alias("collections_date")
    )


def clean_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = _distinct_cells(read_table(spark, tables_dir, "feed_rows"))
    return values.select("value", _clean_amounts("value").alias("amount"))


def clean_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    values = _distinct_cells(read_table(spark, tables_dir, "feed_rows"))
    return values.select(
        "value",
        numeric_order_id("value").alias("numeric_id"),
        noon_order_id("value").alias("noon_order_id"),
        noon_collection_id("value").alias("noon_collection_id"),
        amazon_order_id("value").alias("amazon_id"),
    )


def clean_item_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct Amazon line titles, cleaned, with whether they name a product."""
    files, rows = _inbox(spark, tables_dir)
    ctx = N.resolve(I.file_context(files, rows).filter(F.col("order_feed") == "Amazon"), {"title": N.ORDER_HEADERS["Amazon"]["title"]})
    lines = I.data_rows(ctx, rows).filter(F.col("pos_title").isNotNull())
    values = lines.select(F.get(F.col("cells"), F.col("pos_title")).alias("value")).filter(F.col("value").isNotNull()).distinct()
    title = N.clean_item_title(F.col("value"))
    return values.select("value", title.alias("title"), N.keep_item_title(title).alias("keep"))


def unwrap_branch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct storefront branch cells and the account each names."""
    files, rows = _inbox(spark, tables_dir)
    ctx = N.resolve(I.file_context(files, rows).filter(F.col("order_feed") == "Ilasouq Orders"), {"branch": [N.eq("الفرع")]})
    lines = I.data_rows(ctx, rows).filter(F.col("pos_branch").isNotNull())
    values = lines.select(F.get(F.col("cells"), F.col("pos_branch")).alias("value")).distinct()
    return values.select("value", N.unwrap_branch(F.col("value")).alias("branch"))


class Inbox(NamedTuple):
    orders: DataFrame
    collections: DataFrame
    costs: DataFrame
    rejects: DataFrame


def _file_order(files: DataFrame, priced_last: DataFrame, book: str, batch: Column) -> DataFrame:
    """Lasting number of each file: by name, files that carry no prices last (one row per file).

    ``book`` keeps the numbers, so no file of another batch or week ever gets the same.
    """
    listed = files.select("file_id", "file_name").join(priced_last, "file_id", "left").withColumn("batch", batch.cast("string"))
    order = [F.coalesce(F.col("priceless"), F.lit(False)), "file_name", "file_id"]
    numbers = number_rows(listed, ["file_id"], order, book).select("file_id", F.col("seq").alias("file_rank"))
    return stored(files.select("file_id", "file_name").join(numbers, "file_id"), "file-ranks")


def _seq(rank: Column, row_no: Column) -> Column:
    return F.shiftleft(rank, 32) + row_no.cast("long")


def _lines_by_feed(rows: DataFrame, context: DataFrame) -> DataFrame:
    """Repaired lines of the files in ``context``, stored by feed: reading one feed leaves the others on disk.

    They are stored in many small files, so the lines of one very large export are shared out among all tasks.
    """
    feeds = context.select("file_id", *[F.coalesce(c, F.lit("none")).alias(c) for c in ("order_feed", "settlement_feed")])
    path = scratch_path(rows.sparkSession, "inbox-lines")
    lines = I.repair_wrapped_lines(rows).join(feeds, "file_id")
    lines.write.option("maxRecordsPerFile", LINES_PER_FILE).partitionBy("order_feed", "settlement_feed").parquet(path)
    return rows.sparkSession.read.schema(lines.schema).parquet(path)


def payout_loaders(as_of) -> dict:
    """The loader of every settlement feed."""
    return {
        "Tabby": N.tabby_collections,
        "SMSA": N.smsa_collections,
        "Ilasouq": partial(N.salla_collections, as_of=as_of),
        "Noon": N.noon_collections,
        "Trendyol": N.trendyol_collections,
        "Amazon": N.amazon_collections,
        "Tamara": N.tamara_collections,
        "Website": partial(N.website_collections, as_of=as_of),
    }


def ingest_inbox_frames(
    files: DataFrame, rows: DataFrame, snapshot_id: int | Column, as_of, book: str | None = None, batch: Column | None = None
) -> Inbox:
    """Every inbox file as canonical order rows, collection rows, cost changes and rejected files.

    Lock files and files of other kinds are rejected and none of their rows is loaded.
    ``seq`` orders rows by file name, then line, with files that carry no
    prices (statements classed as orders) last, so first-wins keeps priced rows. Loads that share
    the number book ``book`` never share a ``seq``, later ones have greater ones, and loading a
    ``batch`` (by default the snapshot) again gives its files the same numbers.
    """
    at = F.lit(as_of).cast("timestamp")
    listed, files = files, persisted(I.usable_files(files))
    ctx = stored(I.file_context(files, persisted(rows.filter(F.col("row_no") < I.HEADER_SCAN_ROWS))), "file-context")
    lines = _lines_by_feed(rows, ctx)

    def orders_in(feed: str) -> DataFrame:
        return lines.filter(F.col("order_feed") == feed).drop("order_feed", "settlement_feed")

    def payouts_in(feed: str) -> DataFrame:
        return lines.filter(F.col("settlement_feed") == feed).drop("order_feed", "settlement_feed")

    order_loaders = {
        "Noon": N.noon_orders,
        "Trendyol": N.trendyol_orders,
        "Amazon": N.amazon_orders,
        "Ilasouq Orders": N.salla_orders,
        "Website": N.website_orders,
    }
    # Only feeds that the inbox holds are planned; the first stands in for their columns where it holds none.
    present = ctx.agg(F.collect_set("order_feed"), F.collect_set("settlement_feed")).first()

    def load(loaders: dict, found: list[str], lines_in) -> DataFrame:
        feeds = [feed for feed in loaders if feed in found] or list(loaders)[:1]
        parts = [loaders[feed](files, lines_in(feed), context=ctx) for feed in feeds]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    orders = load(order_loaders, present[0], orders_in)
    colls = load(payout_loaders(as_of), present[1], payouts_in)
    # Each normaliser runs once: the unions feed the file ranks and the canonical rows.
    orders = persisted(orders)
    colls = persisted(colls)
    priceless = orders.groupBy("file_id").agg((F.max("price") == 0).alias("priceless"))
    sid = snapshot_id if isinstance(snapshot_id, Column) else F.lit(snapshot_id)
    ranks = _file_order(files, priceless, book or scratch_path(files.sparkSession, "file-numbers"), sid if batch is None else batch)

    def canonical(df: DataFrame, schema) -> DataFrame:
        j = df.join(ranks, "file_id")
        j = j.withColumns(
            {
                "seq": _seq(F.col("file_rank"), F.col("row_no")),
                "snapshot_id": sid.cast("bigint"),
                "upload_date": at,
                "source_file": F.col("file_name"),
            }
        )
        cols = []
        for f in schema.fields:
            if f.name in j.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            elif f.dataType == MONEY:
                cols.append(F.lit(0).cast(MONEY).alias(f.name))
            elif f.name == "country":
                cols.append(F.lit("SA").alias(f.name))
            elif f.dataType.simpleString() == "string":
                cols.append(F.lit("").alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        return j.select(*cols)

    order_rows = canonical(orders, ORDER_SCHEMA).drop("week_number", "year")
    order_rows = add_calendar(order_rows, "order_date").select(*ORDER_SCHEMA.fieldNames())
    coll_rows = canonical(colls, COLLECTION_SCHEMA).drop("week_number", "year")
    coll_rows = add_calendar(coll_rows, "collection_date").select(*COLLECTION_SCHEMA.fieldNames())

    costs = N.cost_list(files, orders_in("Product Costs"), ctx).join(ranks, "file_id").select(
        _seq(F.col("file_rank"), F.col("row_no")).alias("seq"),
        "sku",
        "product_name",
        "cost",
        at.alias("updated_at"),
        F.lit("file").alias("mode"),
        F.col("file_name").alias("source_file"),
    )
    feeds = ctx.select("file_id", "order_feed", "settlement_feed", F.lit(True).alias("readable"))
    rejects = (
        listed.select("file_id", "file_name")
        .join(feeds, "file_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("readable").isNull(), "unreadable or not an export")
            .when((F.col("order_feed") == "Unknown") & F.col("settlement_feed").isNull(), "unknown feed"),
        )
        .filter(F.col("reason").isNotNull())
        .select("file_id", "file_name", "reason")
    )
    return Inbox(order_rows, coll_rows, costs, rejects)


def unloaded_payout_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of payout statements that became no collection, with the reason.

    Data lines are those below the header row, or all lines of a file without one. Lines whose
    cells are all blank are left out; the cells of the others are returned as they came.
    """
    files, rows = _inbox(spark, tables_dir)
    as_of = inbox_as_of(files)
    ctx = stored(I.file_context(files, persisted(rows.filter(F.col("row_no") < I.HEADER_SCAN_ROWS))), "file-context")
    lines = _lines_by_feed(rows, ctx)
    loaders = payout_loaders(as_of) | {"Amazon": N.amazon_payout_lines}
    in_feed = lambda feed: lines.filter(F.col("settlement_feed") == feed).drop("order_feed", "settlement_feed")
    parts = [load(files, in_feed(feed), context=ctx).select("file_id", "row_no") for feed, load in loaders.items()]
    loaded = persisted(reduce(DataFrame.union, parts))

    statements = ctx.filter(F.col("settlement_feed").isNotNull()).select("file_id", "settlement_feed", F.coalesce("header_row", F.lit(-1)).alias("top"))
    useful = loaded.select("file_id").distinct().withColumn("useful", F.lit(True))
    statements = statements.join(useful, "file_id", "left")
    filled = F.exists("cells", lambda c: F.coalesce(strip_ws(c) != "", F.lit(False)))
    below = rows.filter(filled).join(statements, "file_id").filter(F.col("row_no") > F.col("top")).dropDuplicates(["file_id", "row_no"])
    total = F.exists("cells", lambda c: F.coalesce(F.lower(strip_ws(c)).rlike(r"^(grand )?total\b|^(الإجمالي|المجموع)"), F.lit(False)))
    reason = (
        F.when(F.col("useful").isNull(), "no line of this file could be loaded; its columns may have other names")
        .when(total, "total line")
        .otherwise("no order number or no amount")
    )
    return below.join(loaded, ["file_id", "row_no"], "left_anti").select("file_id", "row_no", "settlement_feed", "cells", reason.alias("reason"))


def ingest_inbox(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Load the inbox for the next snapshot and report, per file, rows extracted and kept.

    The snapshot id defaults to the next one after the snapshot list.
    """
    files, rows = _inbox(spark, tables_dir)
    runs = read_table(spark, tables_dir, "run_snapshots")
    sid = F.lit(snapshot_id) if snapshot_id is not None else runs.select(F.coalesce(F.max("snapshot_id") + 1, F.lit(1))).scalar()
    box = ingest_inbox_frames(files, rows, sid, inbox_as_of(files))
    kept_o = dedup_orders(box.orders).select("seq", F.lit(True).alias("k"))
    kept_c = dedup_collections(box.collections).select("seq", F.lit(True).alias("k"))

    def audit(name: str, all_rows: DataFrame, kept: DataFrame) -> DataFrame:
        return (
            all_rows.select("seq", "source_file")
            .join(kept, "seq", "left")
            .groupBy("source_file")
            .agg(F.count("*").alias("extracted"), F.count_if(F.col("k").isNotNull()).alias("kept"))
            .select(F.lit(name).alias("table_name"), "source_file", "extracted", "kept")
        )

    costs = box.costs.groupBy("source_file").agg(F.count("*").alias("extracted")).select(
        F.lit("costs").alias("table_name"), "source_file", "extracted", F.col("extracted").alias("kept")
    )
    rejects = box.rejects.select(
        F.lit("rejects").alias("table_name"), F.col("file_name").alias("source_file"), F.lit(0).cast("bigint").alias("extracted"),
        F.lit(0).cast("bigint").alias("kept"),
    )
    return audit("orders", box.orders, kept_o).unionByName(audit("collections", box.collections, kept_c)).unionByName(costs).unionByName(rejects)


def _week_year(files: DataFrame) -> tuple[Column, Column]:
    day = inbox_as_of(files)
    return F.weekofyear(day), F.year(day)


def generic_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inbox file read by its alias profile as orders, stamped with the inbox's ISO week and year."""
    files, rows = _inbox(spark, tables_dir)
    week, year = _week_year(files)
    return G.generic_orders(files, rows, week, year)


def generic_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inbox file read by its alias profile as collections."""
    files, rows = _inbox(spark, tables_dir)
    week, year = _week_year(files)
    return G.generic_collections(files, rows, week, year, inbox_as_of(files))


def resolve_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.resolve_columns(*_inbox(spark, tables_dir))


def validate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.validate_files(*_inbox(spark, tables_dir))


def number_arrivals(spark: SparkSession, tables_dir: str, book: str | None = None) -> DataFrame:
    """Lasting arrival number of every inbox line, continuing those of the stored orders and payouts.

    Each day's files are one batch. ``book`` is the folder that keeps the numbers between loads;
    without one, the numbers are those of a first load.
    """
    files, rows = _inbox(spark, tables_dir)
    start = next_number(read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "payouts"))
    listed = I.usable_files(files).select("file_id", "file_name", F.col("modified_at").cast("date").cast("string").alias("batch"))
    lines = rows.select("file_id", "row_no").distinct().join(listed, "file_id")
    numbered = number_rows(lines, ["file_id", "row_no"], ["file_name", "file_id", "row_no"], book or scratch_path(spark, "arrivals"), start)
    return numbered.select("file_id", "row_no", F.col("batch").cast("date").alias("arrival_date"), "seq")
