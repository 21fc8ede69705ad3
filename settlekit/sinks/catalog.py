"""Snapshot tables in Spark's catalog: external Parquet tables partitioned by ``snapshot_id``.

The catalog knows every snapshot as a partition, so replacing or dropping one touches no other.
The tables are external: dropping a snapshot or a table takes it out of the catalog, and its
files stay until storage clean-up removes them. Partitions are registered by writing them, never
by scanning folders, so a dropped snapshot does not come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PARTITION = "snapshot_id"


def create_snapshot_table(like: DataFrame, name: str, path: str) -> None:
    """Create the catalog table ``name`` at ``path`` with the columns of ``like``, unless it exists."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    like.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({PARTITION}) LOCATION '{path}'")


def store_snapshots(rows: DataFrame, name: str) -> None:
    """Put ``rows`` in place of all that table ``name`` holds for their snapshots; other snapshots keep their files."""
    columns = [c for c in rows.columns if c != PARTITION]
    ordered = rows.select(*columns, PARTITION)
    ordered.write.option("partitionOverwriteMode", "dynamic").insertInto(name, overwrite=True)


def drop_snapshot(spark: SparkSession, names: list[str], snapshot_id: int) -> None:
    """Take one snapshot out of the given tables. A snapshot that a table does not hold changes nothing."""
    for name in names:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({PARTITION} = {int(snapshot_id)})")
