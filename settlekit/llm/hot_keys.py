"""Joins by keys of which a few may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that hold over one row in so many are joined where the rows are.
PART = 1000


def attach_by_key(rows: DataFrame, values: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row per key and the key's row count ``n``.

    Keys with over a thousandth of the ``total`` rows are a thousand at most, so their values are
    sent to the rows; only rows of rarer keys are shuffled, and no task receives a frequent one
    whole. Null keys match each other. Rows whose key has no values are left out.
    """
    often = F.col("n") * PART > F.lit(total)
    names = [c for c in values.columns if c not in (key, "n")]
    frequent = values.where(often).select(F.col(key).alias("__key"), F.struct(*names).alias("__found"))
    joined = rows.join(F.broadcast(frequent), rows[key].eqNullSafe(F.col("__key")), "left").drop("__key")
    rare = values.where(~often).select(F.col(key).alias("__key"), F.struct(*names).alias("__rare"))
    left = joined.where("__found is null").drop("__found")
    rest = left.join(rare, left[key].eqNullSafe(F.col("__key"))).drop("__key").withColumnRenamed("__rare", "__found")
    return joined.where("__found is not null").unionByName(rest).select(*rows.columns, "__found.*")
