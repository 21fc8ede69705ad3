"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

Texts become 64-bit fingerprints; two of them link when few bits differ. The 64 bits are cut
into parts of bits that tend to agree together, and every part gets its own threshold such
that any close pair must be within the threshold of at least one part. Dynamic programming
picks the thresholds with the fewest estimated candidates. Fingerprints are probed by the
parts' values and verified on all bits.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.components import connected_components
from settlekit.llm.hot_keys import attach_by_key
from settlekit.session import scratch_path

BITS = 64
CELL_ROWS = 4096
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; zero when it has no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - n + 1)
    ones = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def _bit_matrix(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each pair of bits is set together, over all of them."""

    def count(batches):
        n, together = 0, np.zeros((BITS, BITS))
        for batch in batches:
            for at in range(0, batch.num_rows, 65536):
                bits = _bit_matrix(batch.column(0).slice(at, 65536).to_numpy(zero_copy_only=False)).astype(np.float32)
                n, together = n + len(bits), together + bits.T @ bits
        rows = np.concatenate([together.ravel(), [n]]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(rows)], ["at", "n"])

    sums = prints.select("fp").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for row in sums:
        flat[row["at"]] = row["n"]
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def group_bits(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` groups, each grown from a free bit by the bits most correlated with it."""
    p = np.diag(together) / max(1, n)
    spread = np.sqrt(p * (1 - p)) + 1e-9
    strength = np.abs(together / max(1, n) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(strength, 0)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [max(sorted(free), key=lambda b: strength[b, sorted(free)].max())]
        free -= set(group)
        while len(group) < size:
            best = max(sorted(free), key=lambda b: strength[b, group].sum())
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def allocate_thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds of -1 (part unused) and up that sum to ``total`` at the least cost.

    ``costs[i][t]`` is what part i costs at threshold t.
    """
    best = {0: (0.0, [])}
    for part in costs:
        step = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, len(part)):
                new = (cost + (part[t] if t >= 0 else 0.0), [*chosen, t])
                if spent + t not in step or new < step[spent + t]:
                    step[spent + t] = new
        best = step
    return best[total]


def plan_probes(prints: DataFrame, max_bits: int) -> list[int]:
    """The bit masks to probe by: fingerprints equal under a mask are candidates.

    Any two fingerprints within ``max_bits`` are equal under at least one mask. Statistics
    come from all fingerprints: the chance that two agree on a whole part is counted, that
    they differ in a few of its bits is derived from the bits' own frequencies.
    """
    n, together = _agreement(prints)
    p = np.diag(together) / max(1, n)
    odds = 2 * p * (1 - p) / np.maximum(1e-9, 1 - 2 * p * (1 - p))
    layouts = [group_bits(n, together, parts) for parts in range(2, max_bits + 2)] or [[list(range(BITS))]]
    parts = [(i, j, _mask(bits)) for i, layout in enumerate(layouts) for j, bits in enumerate(layout)]
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col("fp").bitwiseAND(F.lit(m)).alias("value")) for i, j, m in parts]))
    equal = prints.select(values.alias("x")).select("x.*").groupBy("i", "j", "value").count()
    pairs = {(r["i"], r["j"]): r["n"] for r in equal.groupBy("i", "j").agg(F.sum(F.col("count") * (F.col("count") - 1.0) / 2).alias("n")).collect()}
    plans = []
    for i, layout in enumerate(layouts):
        costs = []
        for j, bits in enumerate(layout):
            ways, by_threshold = np.zeros(max_bits + 1), []
            ways[0] = 1.0
            for b in bits:
                ways[1:] += ways[:-1] * odds[b]
            for t in range(max_bits + 1):
                # A probe row costs about as much as fifty comparisons of two fingerprints.
                by_threshold.append(pairs.get((i, j), 0) * ways[: t + 1].sum() * comb(len(bits), t) ** 0.5 + 50.0 * n * comb(len(bits), t))
            costs.append(by_threshold)
        cost, thresholds = allocate_thresholds(costs, max_bits - len(layout) + 1)
        plans.append((cost, [(bits, t) for bits, t in zip(layout, thresholds) if t >= 0]))
    return [_mask(set(bits) - set(off)) for bits, t in min(plans)[1] for off in combinations(bits, t)]


def _spanning_links(fps: np.ndarray, max_bits: int):
    """Links that connect every close pair of one cell, at most one per fingerprint."""
    while fps.size > 1:
        reached, fps = [fps[0]], fps[1:]
        while reached and fps.size:
            one = reached.pop()
            near = np.bitwise_count(fps ^ one) <= max_bits
            if near.any():
                found, fps = fps[near], fps[~near]
                reached.extend(found)
                yield from zip(repeat(int(one)), found.tolist())


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within ``max_bits``.

    Fingerprints equal under a probe mask form a cell. Larger cells are cut into blocks, and
    each pair of blocks becomes a cell of its own, so no task holds more than two blocks, and
    a cell of n fingerprints gives fewer than n links.
    """
    masks = F.array(*[F.lit(m) for m in plan_probes(prints, max_bits)])
    probes = prints.select("fp", F.posexplode(masks).alias("mask", "bits")).select("fp", "mask", F.col("fp").bitwiseAND(F.col("bits")).alias("key"))
    sizes = probes.groupBy("mask", "key").count().where("count > 1")
    sizes = sizes.select("mask", "key", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: (b != F.col("own")) | (F.col("blocks") == 1))
    cells = (
        probes.join(sizes, ["mask", "key"])
        .withColumn("own", own)
        .select("fp", "mask", "key", "own", F.explode(others).alias("other"))
        .select("fp", "mask", "key", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))
    )
    cell = ["mask", "key", "p", "q"]

    def link(batches):
        last, held = None, np.zeros(0, np.int64)
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in cell], 1)
            fps = batch.column("fp").to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(1))))
            found = []
            for start, end in zip(starts, np.append(starts[1:], len(fps))):
                key = tuple(keys[start])
                if key == last:
                    held = np.concatenate([held, fps[start:end]])
                else:
                    found.extend(_spanning_links(held, max_bits))
                    last, held = key, fps[start:end]
            yield _link_batch(found)
        yield _link_batch(list(_spanning_links(held, max_bits)))

    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(link, "a long, b long")


def _link_batch(found: list) -> pa.RecordBatch:
    a, b = zip(*found) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id reachable over links of at most ``max_bits`` differing
    bits. Texts that are null or have no word share fingerprint zero and link like any others.
    Rows without doc_id are linked too, but never name a component; a component of such rows
    alone has a null component_id. Repeated rows stay repeated.
    """
    spark = docs.sparkSession

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64())

    path = scratch_path(spark, "fingerprints")
    docs.select(F.col(id_col).alias("doc_id"), hashed(F.col(text_col)).alias("fp")).write.parquet(path)
    marked = spark.read.parquet(path)
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).checkpoint()
    roots = connected_components(close_links(prints, max_bits))
    rooted = prints.join(roots, prints["fp"] == roots["node"]).select("fp", "first", "root").checkpoint()
    lowest = rooted.groupBy("root").agg(F.min("first").alias("lowest"))
    linked = rooted.join(lowest, "root").select("fp", "lowest")
    component = prints.join(linked, "fp", "left").select("fp", "n", F.coalesce("lowest", "first").alias("component_id"))
    # A fingerprint that many copies share stays spread over the tasks that read them.
    return attach_by_key(marked, component, "fp", marked.count()).select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
