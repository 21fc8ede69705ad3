"""Groups of rows that are linked, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.session import checkpoint_dir


def linked_groups(members: DataFrame, node: str, key: str) -> DataFrame:
    """``node`` and group of every node: nodes that share a value of ``key`` belong together, and so on.

    The group is the smallest node in it. Every step takes the smallest group among the nodes of
    each key, then the group of that group, so long chains close in a few steps. No key gathers
    its nodes: both steps are aggregations and joins.
    """
    checkpoint_dir(members.sparkSession)
    touches = members.select(F.col(node).alias("node"), F.col(key).alias("key")).distinct().checkpoint()
    groups = touches.select("node", F.col("node").alias("root")).distinct().checkpoint()
    while True:
        least = touches.join(groups, "node").groupBy("key").agg(F.min("root").alias("root"))
        nearest = touches.join(least, "key").groupBy("node").agg(F.min("root").alias("root")).checkpoint()
        of_root = nearest.select(F.col("node").alias("root"), F.col("root").alias("next"))
        after = nearest.join(of_root, "root").select("node", F.col("next").alias("root")).checkpoint()
        if after.join(groups, ["node", "root"], "left_anti").isEmpty():
            return after.select(F.col("node").alias(node), F.col("root").alias("group"))
        groups = after
