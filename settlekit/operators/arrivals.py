"""Lasting arrival numbers: every row keeps the number it got when its batch was first loaded.

A number book is a folder. Each load writes the numbers of its new rows to a folder of its own
and then adds one line per batch to ``claims``, which makes them count: a load that dies before
that leaves no trace, and its repetition gives the same numbers. The greatest number claimed so
far is where the next load begins. One load at a time may write to a book.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.operators.ranking import global_position

CLAIMS = "batch string, load string, first bigint, last bigint"


def number_rows(rows: DataFrame, keys: list[str], order: list[Column | str], book: str, start: int = 1) -> DataFrame:
    """``keys``, batch and seq of every row; ``rows`` has a text column ``batch`` and is unique by batch and keys.

    Rows the book knows keep their numbers. New ones are numbered without gaps by batch, then
    ``order`` (total within a batch), from the book's greatest number on, or from ``start`` in a
    new book. So it makes no difference whether batches are loaded one by one or together, and
    a batch that has grown since its last load only gets numbers for what is new.
    """
    spark = rows.sparkSession
    spark.createDataFrame([(None, None, None, start - 1)], CLAIMS).write.mode("ignore").parquet(f"{book}/claims")
    claims = spark.read.schema(CLAIMS).parquet(f"{book}/claims")
    top = claims.agg(F.max("last")).first()[0]
    loads = [r["load"] for r in claims.join(rows.select("batch").distinct(), "batch").select("load").distinct().collect()]
    key = ["batch", *keys]

    def numbers(names: list[str]) -> DataFrame:
        return spark.read.parquet(*[f"{book}/numbers/{name}" for name in names])

    new = rows.join(numbers(loads), key, "left_anti") if loads else rows
    load = uuid.uuid4().hex
    placed = global_position(new, ["batch", *order], "place", "bigint")
    placed.select(*key, (F.col("place") + top).alias("seq")).write.parquet(f"{book}/numbers/{load}")
    claimed = numbers([load]).groupBy("batch").agg(F.lit(load).alias("load"), F.min("seq").alias("first"), F.max("seq").alias("last"))
    claimed.coalesce(1).write.mode("append").parquet(f"{book}/claims")
    return numbers([*loads, load]).join(rows.select(*key), key, "left_semi") if loads else numbers([load])


def next_number(*tables: DataFrame) -> int:
    """One above the greatest seq of the tables; 1 where all are empty."""
    tops = reduce(DataFrame.union, [t.agg(F.max("seq").alias("seq")) for t in tables])
    return tops.select(F.coalesce(F.max("seq"), F.lit(0)) + 1).first()[0]
