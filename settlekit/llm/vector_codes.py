"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found without comparing all of them. Per dimension, the entries' sorted
coordinates carry prefix masks: bit e of the i-th mask is set if entry e is among the first i.
The entries within a radius of a value are then the difference of two masks, and the AND over
the dimensions leaves the entries inside a box. The nearest entry of a small first box gives
the radius of a second one that must hold the true nearest entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.llm.hot_keys import attach_by_key
from settlekit.session import scratch_path

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Scaled components beyond this bound are cut to it, which keeps squared distances exact in 64 bits.
LIMIT = 1 << 27


class Slices:
    """One part's codebook of up to 64 integer entries, ready for exact nearest-entry search."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.take_along_axis(entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        start = np.zeros((1, entries.shape[1]), np.uint64)
        self.masks = np.concatenate([start, np.bitwise_or.accumulate(bits, axis=0)])
        # A box that holds about one entry, were they spread evenly over the middle half of each dimension.
        spread = np.subtract(*np.percentile(entries, [75, 25], axis=0)).mean() if len(entries) > 1 else 0
        self.radius = max(1, int(spread * len(entries) ** (-1 / entries.shape[1])))

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """The mask of entries whose every coordinate is within ``radius`` of the point's."""
        found = np.full(len(points), ~np.uint64(0))
        for d in range(points.shape[1]):
            low = np.searchsorted(self.coordinates[:, d], points[:, d] - radius, "left")
            high = np.searchsorted(self.coordinates[:, d], points[:, d] + radius, "right")
            found &= self.masks[high, d] ^ self.masks[low, d]
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of every point's nearest entry; of equal ones, the lowest index."""
        index, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        todo, radius, known = np.arange(len(points)), np.full(len(points), self.radius), np.zeros(len(points), bool)
        while len(todo):
            masks = self.within(points[todo], radius)
            some = masks != 0
            best, length = self._verify(points[todo[some]], masks[some])
            index[todo[some]], distance[todo[some]] = best, length
            # Done where no entry outside the box can be as near as the best one inside.
            sure = known.copy()
            sure[some] |= length < (radius[some] + 1) ** 2
            wider = radius * 4 + 1
            wider[some] = np.ceil(np.sqrt(length.astype(float))).astype(np.int64) + 1
            todo, radius, known = todo[~sure], wider[~sure], some[~sure]
        return index, distance

    def _verify(self, points: np.ndarray, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest among the entries of each mask; no mask is empty."""
        bits = np.unpackbits(masks.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, entry = np.nonzero(bits)
        length = ((points[row] - self.entries[entry]) ** 2).sum(axis=1)
        starts = np.searchsorted(row, np.arange(len(points)))
        least = np.minimum.reduceat(length, starts) if len(row) else length
        hits = np.flatnonzero(length == least[row])
        return entry[hits[np.searchsorted(row[hits], np.arange(len(points)))]], least


def _usable(vector: Column) -> Column:
    """True where the vector and all its components are present and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _integers(column: pa.Array, size: int) -> np.ndarray:
    """A list column as a table of scaled, floored integers, filled with zeros up to ``size`` columns."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(flat * SCALE), -LIMIT, LIMIT).astype(np.int64).reshape(len(column), -1)
    return np.pad(whole, ((0, 0), (0, size - whole.shape[1])))


def _assign(vectors: np.ndarray, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per part: the vectors' parts, their entries and squared distances."""
    width = books.shape[2]
    for p, book in enumerate(books):
        points = vectors[:, p * width : (p + 1) * width]
        yield points, *Slices(book).nearest(points)


def _updated(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts assigned to them; unused ones stay."""
    parts, entries, width = books.shape

    def sums(batches):
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for p, (points, index, _) in enumerate(_assign(_integers(batch.column(0), parts * width), books)):
                np.add.at(total[p], index, np.column_stack([np.ones(len(points), np.int64), points]))
        part, entry = np.nonzero(total[:, :, 0])
        cells = [part, entry, *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in cells], ["part", "entry", "n", *names])

    names = [f"s{d}" for d in range(width)]
    partial = vectors.select("vector").mapInArrow(sums, "part long, entry long, n long, " + ", ".join(f"{s} long" for s in names))
    # At most one row per part and entry comes back.
    grouped = partial.groupBy("part", "entry").agg(*[F.sum(F.col(c).cast("decimal(28,0)")).alias(c) for c in ("n", *names)])
    out = books.copy()
    for row in grouped.collect():
        out[row["part"], row["entry"]] = [int(row[s]) // int(row["n"]) for s in names]
    return out


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks (part, entry, component) of the column ``vector``; null where there are no vectors.

    They begin as the ``entries`` (64 at most) vectors of the smallest ids, and every round moves
    each entry to the mean of the parts nearest to it, over all vectors. Only the first vectors
    and the sums per entry reach the driver.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow().column(0).combine_chunks()
    if not len(first):
        return None
    width = -(-len(first[0]) // parts) or 1
    books = _integers(first, parts * width).reshape(len(first), parts, width).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _updated(vectors, books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Rows of (vec_id, label, vector) with ``code``, two hex digits per part, and ``error``, the summed squared distance."""
    parts, _, width = books.shape
    digits = np.array([f"{i:02x}" for i in range(books.shape[1])])

    def encode(batches):
        for batch in batches:
            code, error = np.full(batch.num_rows, ""), np.zeros(batch.num_rows, np.int64)
            for _, index, distance in _assign(_integers(batch.column("vector"), parts * width), books):
                code, error = np.char.add(code, digits[index]), error + distance
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(code.tolist(), pa.string()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema.fields}
    return vectors.select("vec_id", "label", "vector").mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray | None]:
    """Codes of all vectors (vec_id, label, code, error, label_error), and the codebooks they refer to.

    Vectors that are null, empty or hold a null, NaN or infinite component are left out; so are
    vectors whose length differs from that of the smallest id. Components are scaled by 256 and
    floored. A length that 16 does not divide is filled up with zeros. Repeated rows each count
    and each get a code; null ids come last in the order of ids; null labels count as one label.
    Without any vector the result is empty and the codebooks are None.
    """
    named = table.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = named.where(_usable(F.col("vector")) & (F.size("vector") > 0))
    length = usable.agg(F.min_by(F.size("vector"), F.struct(F.col("vec_id").isNull(), "vec_id", F.size("vector")))).first()[0]
    vectors = usable.where(F.size("vector") == F.lit(length or 0))
    books = train_codebooks(vectors)
    if books is None:
        return vectors.select("vec_id", "label", F.lit("").alias("code"), *[F.lit(0).cast("long").alias(c) for c in ("error", "label_error")]), books
    # The codes are stored once: they are read for the sums and again for the result.
    path = scratch_path(table.sparkSession, "vector-codes")
    encode_vectors(vectors, books).write.parquet(path)
    coded = table.sparkSession.read.parquet(path)
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("n"))
    return attach_by_key(coded, totals, "label", coded.count()), books
