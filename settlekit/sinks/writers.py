"""Writing canonical tables and report datasets as Parquet.

Fact tables are partitioned by ``snapshot_id`` and written with dynamic
partition overwrite, so a run replaces exactly the snapshots it writes and a
rerun of the same input leaves identical rows. Nothing here deletes data:
removing a snapshot writes the remaining rows as a new table version. Partition values are read
back with explicit string types, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.session import scratch_path

MAX_RECORDS_PER_FILE = 5_000_000


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; others keep their files.

    Rows are not shuffled by partition value first (a large snapshot would
    land in one task); each task writes its share, capped per file.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def replace_snapshots(df: DataFrame, path: str, snapshot_ids: list[int]) -> None:
    """Store the rows of ``df`` in place of all that ``path`` holds for the given snapshots.

    Other snapshots keep their files. A snapshot without rows in ``df`` is overwritten with an
    empty partition, so nothing of its earlier rows remains.
    """
    write_partitioned(df, path, ["snapshot_id"])
    written = {r[0] for r in df.select("snapshot_id").distinct().collect()}
    for empty in sorted(set(snapshot_ids) - written):
        df.drop("snapshot_id").limit(0).write.mode("overwrite").parquet(f"{path}/snapshot_id={empty}")


def write_snapshot(df: DataFrame, path: str) -> None:
    """Persist orders or collections under their snapshot partitions."""
    write_partitioned(df, path, ["snapshot_id"])


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with the given schema (partition columns keep their declared types)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def write_by_account(ledger: DataFrame, path: str) -> None:
    """Ledger split into one folder per platform and account (exact text).

    Folder names cannot tell a missing value from a blank one, so each row also says which it has.
    """
    marked = ledger.withColumns({f"{c}_missing": F.col(c).isNull() for c in ("platform", "account_name")})
    write_partitioned(marked, path, ["platform", "account_name"])


def read_by_account(spark: SparkSession, path: str, ledger_schema: T.StructType) -> DataFrame:
    """Read an account split back, blank and missing names as they were."""
    schema = ledger_schema
    for c in ("platform", "account_name"):
        schema = T.StructType([T.StructField(f"{c}_missing", T.BooleanType()), *schema.fields])
    df = read_partitioned(spark, path, schema)
    names = {c: F.when(~F.col(f"{c}_missing"), F.coalesce(F.col(c), F.lit(""))) for c in ("platform", "account_name")}
    return df.withColumns(names).select(*ledger_schema.fieldNames())


def partition_schema(df: DataFrame, partition_cols: list[str]) -> T.StructType:
    """The on-disk read schema: data columns, then the partition columns as strings or their own types."""
    fields = [f for f in df.schema.fields if f.name not in partition_cols]
    parts = [f for f in df.schema.fields if f.name in partition_cols]
    return T.StructType(fields + parts)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, worked out once into a new folder of the shared scratch space and read back from there.

    Unlike with a checkpoint, later steps read only the columns they use, and Spark plans their
    joins by the true size: a small table is then joined without moving the rows of the large one.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_dataset(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
