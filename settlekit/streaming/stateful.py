"""Restartable streams: warehouse return scans and running per-order payout totals.

Each micro-batch is settled as a whole by Spark's joins and aggregations, against
what earlier batches left, and written to folders of its own named by batch id.
Those folders are the streams' state. A replayed batch sees only the folders of
earlier batches and overwrites its own, so a restart from the checkpoint never
counts a row twice; the current table is the latest row per key across batches.
"""

from __future__ import annotations

import decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from settlekit.functions.text import strip_ws
from settlekit.operators.dedup import TICKS, first_payouts
from settlekit.operators.ledger import collection_rollup
from settlekit.operators.returns import register_returns
from settlekit.schemas import MONEY, ORDER_KEY


def _batches(spark: SparkSession, path: str, before: int) -> DataFrame:
    """Rows of a batch sink's folders with ids below ``before``, with their batch id."""
    return spark.read.parquet(path).filter(F.col("batch") < before)


def scan_registrations(scans: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """The registration of every id in a batch of scans, continuing the ``earlier`` registrations of such ids.

    A remove ends what was registered before it, so only ids without one in this batch keep their first scan.
    """
    valid = scans.withColumn("tracking_id", strip_ws("tracking_id")).filter(F.col("tracking_id") != "")
    ids = valid.groupBy("tracking_id").agg(F.coalesce(F.max(F.col("action") == "remove"), F.lit(False)).alias("removed"))
    new = register_returns(scans).registered.drop("notes")
    found = ids.join(new, "tracking_id", "left")
    added = F.col("first_seq").isNotNull()
    repeats = F.coalesce("repeat_count", F.lit(0))
    if earlier is None:
        return found.select("tracking_id", added.alias("registered"), "first_seq", "first_scanned_at", repeats.alias("repeat_count"))
    old = earlier.filter("registered").select("tracking_id", *[F.col(c).alias(f"old_{c}") for c in new.columns if c != "tracking_id"])
    goes_on = F.col("old_first_seq").isNotNull() & ~F.col("removed")
    return found.join(old, "tracking_id", "left").select(
        "tracking_id",
        (goes_on | added).alias("registered"),
        *[F.when(goes_on, F.col(f"old_{c}")).otherwise(F.col(c)).alias(c) for c in ("first_seq", "first_scanned_at")],
        F.when(goes_on, F.col("old_repeat_count") + F.when(added, repeats + 1).otherwise(0)).otherwise(repeats).alias("repeat_count"),
    )


def _scan_sink(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = latest_rows(_batches(batch.sparkSession, out_dir, batch_id), ["tracking_id"]) if batch_id else None
        scan_registrations(batch, earlier).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return write


def read_stream(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """Parquet files arriving at ``source``: a folder, a single file, or a pattern of either.

    All files present form one batch, so their rows take effect in the order of seq, whatever files they are in.
    """
    return spark.readStream.schema(schema).parquet(source)


def start_return_scans(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, schema: T.StructType
) -> list[StreamingQuery]:
    """Start the scan stream over Parquet files arriving in ``source``; runs until the files present are processed."""
    stream = read_stream(spark, source, schema)
    rejected = stream.withColumn("tracking_id", strip_ws("tracking_id")).filter(F.col("tracking_id") == "")
    q1 = (
        stream.writeStream.foreachBatch(_scan_sink(f"{out_dir}/registrations"))
        .option("checkpointLocation", f"{checkpoint}/registrations")
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        rejected.writeStream.format("parquet")
        .option("path", f"{out_dir}/rejected")
        .option("checkpointLocation", f"{checkpoint}/rejected")
        .trigger(availableNow=True)
        .start()
    )
    return [q1, q2]


def latest_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """Latest emitted row per key across the batches of a sink."""
    latest = [F.max_by(c, "batch").alias(c) for c in rows.columns if c not in key and c != "batch"]
    return rows.groupBy(*key).agg(*latest)


def registered_scans(spark: SparkSession, out_dir: str) -> DataFrame:
    """Ids currently registered according to the scan stream's sink."""
    rows = latest_rows(spark.read.parquet(f"{out_dir}/registrations"), ["tracking_id"])
    return rows.filter(F.col("registered")).select("tracking_id", "first_seq", "first_scanned_at", "repeat_count")


ROLLUP_FIELDS = [
    T.StructField("original_collected", T.DecimalType(18, 4)),
    T.StructField("total_collection_fee", T.DecimalType(18, 4)),
    T.StructField("collected_amount", T.DecimalType(18, 4)),
    T.StructField("returned_amount", T.DecimalType(18, 4)),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("return_count", T.LongType()),
    T.StructField("last_collection_date", T.DateType()),
]


def _order_totals(kept: DataFrame) -> DataFrame:
    """Payout totals per order from the rows that :func:`first_payouts` kept."""
    net = (F.col("tick").cast("decimal(20,0)") * F.lit(decimal.Decimal(1) / TICKS)).cast(MONEY).alias("collected_amount")
    rows = kept.select("*", net, F.col("day").alias("collection_date"), F.lit(None).cast("string").alias("account_name"))
    return collection_rollup(rows).select(*ORDER_KEY, *[F.col(f.name).cast(f.dataType) for f in ROLLUP_FIELDS])


def _payout_sink(out_dir: str, kept_dir: str):
    """Writes a batch's kept payout rows to ``kept_dir``, then the new totals of their orders to ``out_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = _batches(spark, kept_dir, batch_id) if batch_id else None
        kept = first_payouts(batch, ("original_amount", "collection_fee"), earlier)
        kept.write.mode("overwrite").parquet(f"{kept_dir}/batch={batch_id}")
        rows = _batches(spark, kept_dir, batch_id + 1)
        if batch_id:
            orders = rows.filter(F.col("batch") == batch_id).select(*[F.col(c).alias(f"new_{c}") for c in ORDER_KEY]).distinct()
            same = [F.col(f"new_{c}").eqNullSafe(F.col(c)) for c in ORDER_KEY]
            rows = rows.join(orders, same, "left_semi")
        _order_totals(rows).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return write


def start_payout_rollup(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, schema: T.StructType
) -> StreamingQuery:
    """Start the payout stream over Parquet files arriving in ``source``.

    The kept rows, against which later batches are de-duplicated, lie beside the stream's progress in ``checkpoint``.
    """
    stream = read_stream(spark, source, schema)
    return (
        stream.writeStream.foreachBatch(_payout_sink(out_dir, f"{checkpoint}/kept"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def payout_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-order totals according to the payout stream's sink."""
    return latest_rows(spark.read.parquet(out_dir), ORDER_KEY)


def start_inbox_ingest(
    spark: SparkSession,
    source: str,
    rows: DataFrame,
    snapshot_id,
    as_of,
    out_dir: str,
    checkpoint: str,
    schema: T.StructType,
) -> StreamingQuery:
    """Load inbox files as their rows in the file table arrive; each file is ingested by exactly one batch.

    ``rows`` is the line table; each batch reads only its own files' lines
    (a semi-join on the batch's file ids) and writes orders, collections,
    cost changes and rejects under folders named by batch id.
    """
    from settlekit.plans.inbox import ingest_inbox_frames

    def load(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select("file_id")
        lines = rows.join(ids, "file_id", "left_semi")
        box = ingest_inbox_frames(batch, lines, snapshot_id, as_of, f"{out_dir}/file-numbers", F.lit(batch_id))
        for name, df in box._asdict().items():
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")

    stream = read_stream(spark, source, schema)
    return stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
