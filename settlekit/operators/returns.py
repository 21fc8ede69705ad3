"""Warehouse return scans: bulk registration and the recent-scans screen."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.text import strip_ws


class ReturnRegistry(NamedTuple):
    registered: DataFrame
    rejected: DataFrame


def register_returns(scans: DataFrame) -> ReturnRegistry:
    """Register scans in seq order: trim ids, reject blanks, first add wins, removes retract.

    The sequential rule has a closed form per id: only adds after the id's
    last remove matter; the earliest of them registers the id and the rest
    are repeats. Both steps are aggregations with partial aggregation, and
    the join between them is on the id, which adaptive execution splits
    when one id is scanned very often.
    """
    trimmed = scans.withColumn("tracking_id", strip_ws("tracking_id"))
    rejected = trimmed.filter(F.col("tracking_id") == "").select("seq", "scanned_at", "action", "notes")
    valid = trimmed.filter(F.col("tracking_id") != "")
    last_remove = (
        valid.filter(F.col("action") == "remove")
        .groupBy("tracking_id")
        .agg(F.max("seq").alias("last_remove"))
    )
    adds = (
        valid.filter(F.col("action") == "add")
        .join(last_remove, "tracking_id", "left")
        .filter(F.col("last_remove").isNull() | (F.col("seq") > F.col("last_remove")))
    )
    registered = adds.groupBy("tracking_id").agg(
        F.min_by(F.struct("seq", "scanned_at", strip_ws("notes").alias("notes")), "seq").alias("first"),
        F.count("*").alias("adds"),
    )
    return ReturnRegistry(
        registered.select(
            "tracking_id",
            F.col("first.seq").alias("first_seq"),
            F.col("first.scanned_at").alias("first_scanned_at"),
            F.col("first.notes").alias("notes"),
            (F.col("adds") - 1).alias("repeat_count"),
        ),
        rejected,
    )


def recent_returns(registered: DataFrame, limit: int = 50) -> DataFrame:
    """The newest registered scans, ties by id, with the total registered count.

    The top-k is a sort with a limit (Spark plans it as a per-partition
    top-k and a final merge); the total is a scalar subquery.
    """
    total = registered.select(F.count("*")).scalar()
    top = registered.orderBy(F.col("first_scanned_at").desc(), F.col("tracking_id")).limit(limit)
    ranked = top.withColumn(
        "position",
        F.row_number().over(Window.orderBy(F.col("first_scanned_at").desc(), F.col("tracking_id"))).cast("int"),
    )
    return ranked.select("tracking_id", "first_scanned_at", "notes", total.alias("total"), "position")
