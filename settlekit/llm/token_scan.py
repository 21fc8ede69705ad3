"""Documents and their token counts in flat token files that have no index.

Files hold token ids one after the other, an end-of-document id after each document. Blocks
are searched for that id on their own; a prefix scan over the blocks of a file then carries the
last boundary before each block into it, so documents may span any number of blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def scan_token_files(spark: SparkSession, path: str, separator: int, id_bytes: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of the files under ``path``: file, doc_no, first and n_tokens.

    Ids are unsigned little-endian integers of ``id_bytes`` bytes. doc_no counts from 0 in each
    file, first is the place of the document's first token, n_tokens leaves the separator out.
    Two separators in a row enclose an empty document; tokens after the last separator are a
    document too; an empty file has none. A file that ends inside an id ends the job with an
    error. Spark reads a file whole, so each must be under 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    whole = F.when(F.col("length") % id_bytes == 0, F.floor(F.col("length") / id_bytes)).otherwise(
        F.raise_error(F.concat(F.lit("not a whole number of token ids: "), F.col("path"))).cast("long")
    )
    files = files.select("path", whole.alias("tokens"), "content")
    blocks = files.select("path", "tokens", "content", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / block_tokens).cast("int"))).alias("block"))

    def separators(batches):
        for batch in batches:
            parts, begins = batch.column("part"), batch.column("block").to_numpy().astype(np.int64) * block_tokens
            found = [np.flatnonzero(np.frombuffer(p.as_buffer(), f"<u{id_bytes}") == separator) + at for p, at in zip(parts, begins)]
            columns = [batch.column(c) for c in ("path", "tokens", "block")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(pa.int64()))], ["path", "tokens", "block", "ends"])

    # Only a block's own bytes go to Python; as a column function, each block would carry its whole file.
    size = block_tokens * id_bytes
    part = F.substring("content", F.col("block") * size + 1, F.lit(size)).alias("part")
    ends = blocks.select("path", "tokens", "block", part).mapInArrow(separators, "path string, tokens long, block int, ends array<long>")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = ends.select(
        "path",
        "ends",
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("docs_before"),
        F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1)).alias("end_before"),
        F.when((F.col("block") + 1) * F.lit(block_tokens).cast("long") >= F.col("tokens"), F.col("tokens")).alias("file_end"),
    )
    last = F.coalesce(F.array_max("ends"), F.col("end_before"))
    open_end = F.when(last < F.col("file_end") - 1, F.array("file_end")).otherwise(F.array().cast("array<bigint>"))
    bounds = stitched.select("path", "docs_before", F.concat(F.array("end_before"), "ends", open_end).alias("bounds"))
    docs = bounds.select("path", "docs_before", "bounds", F.explode(F.when(F.size("bounds") > 1, F.sequence(F.lit(1), F.size("bounds") - 1))).alias("i"))
    first = F.get("bounds", F.col("i") - 1) + 1
    return docs.select(
        F.col("path").alias("file"),
        (F.col("docs_before") + F.col("i") - 1).alias("doc_no"),
        first.alias("first"),
        (F.get("bounds", F.col("i")) - first).alias("n_tokens"),
    )
