"""1-based positions in a total order without a single-partition window.

``orderBy`` range-partitions and sorts; ``monotonically_increasing_id`` then encodes
(partition, row within partition) in sorted order. The sorted rows are stored once in the
shared checkpoint folder, and both the partitions' row counts and the positions are read from
that copy, so they always speak of the same partitions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.session import checkpoint_dir

_LOW_BITS = 33


def _ranked(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    stored = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_mid", _LOW_BITS)
    counts = stored.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    place = F.col("_off") + F.col("_mid").bitwiseAND((1 << _LOW_BITS) - 1) + 1
    return stored.withColumn("_part", part).join(offsets, "_part").withColumn(name, place).drop("_mid", "_part", "_off")


def global_position(df: DataFrame, order: list[Column | str], name: str = "position", kind: str = "int") -> DataFrame:
    """Add ``name``: the row's 1-based rank in ``order`` (which must be a total order), as an int unless ``kind`` says else."""
    return _ranked(df, order, name).withColumn(name, F.col(name).cast(kind))


def group_position(df: DataFrame, groups: list[str], order: list[Column | str], name: str = "position") -> DataFrame:
    """1-based rank within each group, for groups that may be too large for one task.

    Ranks globally by (groups, order), then subtracts each group's first global rank (one row
    per group, joined back). Only the rank within the group must fit an int.
    """
    ranked = _ranked(df, [*groups, *order], "_g")
    first = ranked.groupBy(*[F.col(g).alias(f"_of_{g}") for g in groups]).agg(F.min("_g").alias("_first"))
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in groups])
    return ranked.join(first, same).select(*df.columns, (F.col("_g") - F.col("_first") + 1).cast("int").alias(name))
