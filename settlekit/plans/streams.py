"""Stream jobs over a table folder: each table file is read as a stream source and run to completion.

The checkpoint and sink live under the shared checkpoint folder; running
again with the same folders resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.session import scratch_path
from settlekit.sources.tables import read_table, table_path
from settlekit.streaming import stateful as S


def _source(tables_dir: str, name: str) -> str:
    """A table as a stream source, whether it is one file or a folder of part files.

    Spark takes a plain path for a folder; a pattern in braces that matches nothing else may be either.
    """
    folder, _, table = table_path(tables_dir, name).rpartition("/")
    return f"{folder}/{{{table}}}"


def _run(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_return_scans(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Registered return scans as maintained by the live scan stream."""
    base = work_dir or scratch_path(spark, "scan-stream")
    schema = read_table(spark, tables_dir, "return_scans").schema
    _run(S.start_return_scans(spark, _source(tables_dir, "return_scans"), f"{base}/out", f"{base}/checkpoint", schema))
    return S.registered_scans(spark, f"{base}/out")


def stream_payout_rollup(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-order payout totals as maintained by the live payout stream."""
    base = work_dir or scratch_path(spark, "payout-stream")
    schema = read_table(spark, tables_dir, "payouts").schema
    _run([S.start_payout_rollup(spark, _source(tables_dir, "payouts"), f"{base}/out", f"{base}/checkpoint", schema)])
    return S.payout_rollup(spark, f"{base}/out").select(
        "snapshot_id",
        "order_id",
        *[F.col(f.name) for f in S.ROLLUP_FIELDS],
    )


def stream_inbox_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Inbox files loaded as they arrive; per table and source file, the rows loaded."""
    base = work_dir or scratch_path(spark, "inbox-stream")
    files = read_table(spark, tables_dir, "feed_files")
    runs = read_table(spark, tables_dir, "run_snapshots")
    next_id = runs.select(F.coalesce(F.max("snapshot_id") + 1, F.lit(1))).first()[0]
    as_of = files.select(F.max("modified_at").cast("date")).first()[0]
    q = S.start_inbox_ingest(
        spark, _source(tables_dir, "feed_files"), read_table(spark, tables_dir, "feed_rows"), next_id, as_of,
        f"{base}/out", f"{base}/checkpoint", files.schema,
    )
    _run([q])
    parts = []
    for table in ("orders", "collections"):
        df = spark.read.option("basePath", f"{base}/out/{table}").parquet(f"{base}/out/{table}/batch=*")
        parts.append(df.groupBy("source_file").agg(F.count("*").alias("rows")).select(F.lit(table).alias("table_name"), "source_file", "rows"))
    return parts[0].unionByName(parts[1])
