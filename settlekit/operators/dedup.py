"""First-wins de-duplication of orders and payouts, and the cost catalogue upsert.

Arrival order is the ``seq`` column. Every rule is written as an aggregation
with map-side partial aggregation, so a key holding a large share of the rows
is reduced on each input partition before it is shuffled.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlekit.functions.text import assign_auto_sku, strip_ws

# Money counted in its smallest unit, and how many units two payout nets must differ to be two payments.
TICKS = 10_000
NEAR_TICKS = 10


def dedup_orders(orders: DataFrame) -> DataFrame:
    """Keep the first extracted row (smallest seq) per snapshot and order id.

    Later rows of the same order id, from any file or platform, are dropped,
    not summed. Every column is an aggregate of its own, so columns that the caller does not
    use are never read, and filters on the keys reach the scan.
    """
    first = [F.min_by(c, "seq").alias(c) for c in orders.columns if c not in ("snapshot_id", "order_id", "seq")]
    kept = orders.groupBy("snapshot_id", "order_id").agg(F.min("seq").alias("seq"), *first)
    return kept.select(*orders.columns)


def _replay(rows: DataFrame, group: list[str]) -> DataFrame:
    """The rows that the first-wins rule keeps, found row by row in the order of arrival.

    Rows of a group are streamed in order; only the kept nets of the current group are in memory.
    """

    def kept(batches):
        last, cells = None, {}
        for batch in batches:
            keep = []
            for tick, *key in zip(*(batch.column(c).to_pylist() for c in ("tick", *group))):
                if key != last:
                    last, cells = key, {}
                # Kept nets are further apart than a cell is wide, so each cell holds one at most.
                cell = tick // NEAR_TICKS
                keep.append(all(abs(cells.get(c, tick + NEAR_TICKS) - tick) >= NEAR_TICKS for c in (cell - 1, cell, cell + 1)))
                if keep[-1]:
                    cells[cell] = tick
            yield batch.filter(pa.array(keep, pa.bool_()))

    return rows.repartition(*group).sortWithinPartitions(*group, "seq").mapInArrow(kept, rows.schema)


def _first_of_near(rows: DataFrame, group: list[str]) -> DataFrame:
    """Rows (seq, tick and ``group``) of which no earlier kept row of the group is nearer than the tolerance.

    All rows are judged at once, in rounds: a row is kept once no open earlier one is near, and
    whatever is near a kept row is dropped. A round needs no shuffle of its own. Two rounds
    settle all but long chains of near nets, whose open rest is replayed in order.
    """
    near = Window.partitionBy(*group).orderBy("tick").rangeBetween(1 - NEAR_TICKS, NEAR_TICKS - 1)
    kept = F.col("kept")
    judged = rows.withColumn("kept", F.lit(None).cast("boolean"))
    for _ in range(2):
        first = F.min(F.when(kept.isNull(), F.col("seq"))).over(near) == F.col("seq")
        judged = judged.withColumn("kept", F.coalesce(kept, F.when(first, True)))
        judged = judged.withColumn("kept", F.coalesce(kept, F.when(F.max(kept).over(near), False)))
    of_state = lambda state: judged.where(state).select(*rows.columns)
    return of_state(kept).unionByName(_replay(of_state(kept.isNull()), group))


def _unblocked(rows: DataFrame, kept: DataFrame, key: list[str], blocks: Column) -> DataFrame:
    """Rows whose net is near no kept row of their ``key`` for which ``blocks`` holds; kept columns are named ``by_...`` in it.

    Kept rows are looked up by cells of the net, so no task holds a whole order.
    """
    cell = F.floor(F.col("tick") / NEAR_TICKS)
    blockers = kept.select(*[F.col(c).alias(f"by_{c}") for c in kept.columns], F.explode(F.array(cell - 1, cell, cell + 1)).alias("by_cell"))
    blocked = F.col("by_cell") == cell
    for c in key:
        blocked &= F.col(f"by_{c}").eqNullSafe(F.col(c))
    return rows.join(blockers, blocked & (F.abs(F.col("by_tick") - F.col("tick")) < NEAR_TICKS) & blocks, "left_anti")


def first_payouts(collections: DataFrame, carried: tuple[str, ...] = (), earlier: DataFrame | None = None) -> DataFrame:
    """The payout rows kept by :func:`dedup_collections`: their key, day, net in ticks, seq and the ``carried`` columns.

    ``earlier`` has rows that this function kept before; they came before all of ``collections``.

    1. A null net never matches, so such rows are kept outright.
    2. Rows equal in snapshot, order, return flag, date and net: only the
       earliest can be kept, so they collapse by partial aggregation first.
    3. Rows near an earlier kept row of the same date, or without a date, are repeats.
    4. Undated rows are blocked by undated ones only, so they are settled first.
    5. A kept undated row blocks later dated rows with a near net.
    6. What is left of the dated rows is settled per order and date.
    """
    key = ["snapshot_id", "order_id", "is_return"]
    net = F.col("collected_amount")
    day = F.col("collection_date").alias("day")
    tick = (net * TICKS).cast("bigint").alias("tick")
    null_net = collections.filter(net.isNull()).select(*key, day, tick, "seq", *carried)
    first = [F.min_by(c, "seq").alias(c) for c in carried]
    distinct = collections.filter(net.isNotNull()).groupBy(*key, day, tick).agg(F.min("seq").alias("seq"), *first)
    if earlier is not None:
        same_day = F.col("by_day").isNull() | F.col("by_day").eqNullSafe(F.col("day"))
        distinct = _unblocked(distinct, earlier.filter("tick is not null").select(*key, "day", "tick"), key, same_day)
    undated = _first_of_near(distinct.filter("day is null"), key)
    blockers = undated.select(*key, "tick", "seq")
    dated = _unblocked(distinct.filter("day is not null"), blockers, key, F.col("by_seq") < F.col("seq"))
    return _first_of_near(dated, [*key, "day"]).unionByName(undated).unionByName(null_net)


def dedup_collection_seqs(collections: DataFrame) -> DataFrame:
    """The seq of every payout row kept by :func:`dedup_collections`."""
    return first_payouts(collections).select("seq")


def dedup_collections(collections: DataFrame) -> DataFrame:
    """Drop payout rows that repeat an earlier kept row.

    Same snapshot, exact order id text and return flag, net within 0.001 and
    the same date, or a kept row without a date. Platform, account, gross and
    fee are ignored. Kept rows are returned unchanged.
    """
    return collections.join(dedup_collection_seqs(collections), "seq", "left_semi")


def upsert_costs(costs: DataFrame) -> DataFrame:
    """Merge cost changes into one catalogue row per SKU.

    The SKU is the trimmed sku, or the auto SKU of the trimmed name when blank;
    rows with neither, or without a cost, are skipped. The last cost by seq
    wins. File rows rename the product (last non-blank name); edit rows never
    do, except that a SKU first seen in an edit takes that edit's name.
    ``first_seq`` keeps the SKU's catalogue position.
    """
    name = strip_ws(F.col("product_name"))
    sku = strip_ws(F.col("sku"))
    rows = (
        costs.select(
            "seq",
            "cost",
            "updated_at",
            "mode",
            F.when(F.coalesce(sku, F.lit("")) != "", sku)
            .when(F.coalesce(name, F.lit("")) != "", assign_auto_sku(name))
            .alias("sku_key"),
            F.when(F.coalesce(name, F.lit("")) != "", name).alias("name"),
        )
        .filter(F.col("sku_key").isNotNull() & F.col("cost").isNotNull())
    )
    file_named = F.when((F.col("mode") == "file") & F.col("name").isNotNull(), F.col("seq"))
    agg = rows.groupBy("sku_key").agg(
        F.max_by("cost", "seq").alias("cost"),
        F.min("seq").alias("first_seq"),
        F.max_by("updated_at", "seq").alias("updated_at"),
        F.max_by("name", file_named).alias("file_name"),
        F.min_by(F.struct("mode", "name"), "seq").alias("first"),
    )
    product_name = F.coalesce(
        F.col("file_name"), F.when(F.col("first.mode") == "edit", F.col("first.name"))
    )
    return agg.select(
        F.col("sku_key").alias("sku"),
        product_name.alias("product_name"),
        F.col("cost").cast("decimal(18,4)").alias("cost"),
        "first_seq",
        "updated_at",
    )
