"""Benchmark passages inside training texts, by a positional inverted index.

Documents are indexed in shards: for every term of the benchmark, the word positions where a
shard has it. A search takes the phrase's rarest term in the shard, shifts its postings to
where the phrase would begin and intersects them with the postings of the next rarest terms
until all terms are used. The index is stored, so a search after a lost executor reads it again.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.session import scratch_path

WINDOW = 10
SHARD_WORDS = 1_000_000
SHARD_DOCS = 100_000
BLOCK_WORDS = 2_000_000

# ASCII letters in lower case, digits and all parts of non-ASCII characters make words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_INDEX = "shard long, doc_ids array<{id}>, n_words array<long>, terms array<int>, ends array<int>, positions array<int>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


@dataclass
class Phrases:
    """Windows of benchmark items as rows of term numbers, padded with -1, and the item of each."""

    vocabulary: dict
    windows: np.ndarray
    items: list


def cut_phrases(items: list[tuple[str, str]], size: int = WINDOW, vocabulary: dict | None = None) -> Phrases:
    """Every run of ``size`` words of each (item id, text); a shorter text is one phrase, an empty one none.

    New words are added to ``vocabulary``, if given.
    """
    vocabulary, rows = {} if vocabulary is None else vocabulary, {}
    for item, text in items:
        ids = [vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text)]
        for at in range(max(1, len(ids) - size + 1) if ids else 0):
            rows.setdefault((item, *(ids[at : at + size] + [-1] * (size - len(ids)))), None)
    owners = [key[0] for key in rows]
    return Phrases(vocabulary, np.array([key[1:] for key in rows], np.int64).reshape(-1, size), owners)


def build_index(docs: DataFrame, vocabulary: dict, id_col: str, text_col: str, gap: int) -> DataFrame:
    """One stored row per shard of about ``SHARD_WORDS`` words and at most ``SHARD_DOCS`` texts: its documents and the postings of the vocabulary.

    Positions count words through the shard, with ``gap`` free places between documents.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType
    id_type = to_arrow_type(kind)

    def shard(number, ids, sizes, found):
        terms, at = [], 0
        for size, t in zip(sizes, found):
            here = np.flatnonzero(t >= 0)
            terms.append(np.stack([t[here], here + at]))
            at += size + gap
        terms = np.concatenate(terms, 1)
        terms = terms[:, np.argsort(terms[0], kind="stable")]
        own, first = np.unique(terms[0], return_index=True)
        ends = np.append(first[1:], terms.shape[1])[: len(own)]
        columns = [[number], [ids], [sizes], [own], [ends], [terms[1]]]
        types = [pa.int64(), pa.list_(id_type), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 3]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["shard", "doc_ids", "n_words", "terms", "ends", "positions"])

    def index(batches):
        number, total, ids, sizes, found = TaskContext.get().partitionId() << 32, 0, [], [], []
        for batch in batches:
            for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                ids.append(row_id)
                sizes.append(len(words))
                found.append(np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words)))
                total += len(words)
                if total >= SHARD_WORDS or len(ids) >= SHARD_DOCS:
                    yield shard(number, ids, sizes, found)
                    number, total, ids, sizes, found = number + 1, 0, [], [], []
        if ids:
            yield shard(number, ids, sizes, found)

    path = scratch_path(docs.sparkSession, "postings")
    texts.mapInArrow(index, _INDEX.format(id=kind.simpleString())).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def search_shard(windows: np.ndarray, terms, ends, positions, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Windows found in one shard and the position where each occurrence begins.

    With ``slack`` 0 the phrase is exact; else every word but the rarest may stand up to so
    many places from where it belongs.
    """
    terms, ends, positions = (np.asarray(x, np.int64) for x in (terms, ends, positions))
    top = max(int(terms.max()) if terms.size else 0, int(windows.max()) if windows.size else 0) + 2
    first, amount = np.zeros(top, np.int64), np.zeros(top, np.int64)
    starts = np.concatenate(([0], ends[:-1])) if ends.size else ends
    first[terms], amount[terms] = starts, ends - starts
    frequency = np.where(windows >= 0, amount[windows], np.iinfo(np.int64).max)
    alive = np.flatnonzero(frequency.min(1) > 0) if len(windows) else np.zeros(0, np.int64)
    if not alive.size:
        return alive, alive
    order = np.argsort(frequency[alive], axis=1, kind="stable")
    rarest = windows[alive, order[:, 0]]
    n = amount[rarest]
    which = np.repeat(np.arange(alive.size), n)
    at = positions[np.repeat(first[rarest] - np.cumsum(n) + n, n) + np.arange(n.sum())] - order[which, 0]
    keys = np.repeat(terms, amount[terms]) << 32 | positions
    for k in range(1, windows.shape[1]):
        place = order[which, k]
        term = windows[alive[which], place]
        target = (term << 32) + at + place
        near = keys[np.minimum(np.searchsorted(keys, target - slack), keys.size - 1)]
        ok = (term < 0) | ((near >= target - slack) & (near <= target + slack))
        which, at = which[ok], at[ok]
    return alive[which], at


def find_phrases(index: DataFrame, phrases: Phrases, gap: int, slack: int = 0) -> DataFrame:
    """Word ranges of the shard's documents that phrases cover: shard, doc_no, item_id, first and last.

    Overlapping occurrences of phrases of one item are merged into one range.
    """
    lengths = (phrases.windows >= 0).sum(1)
    names = {item: i for i, item in enumerate(dict.fromkeys(phrases.items))}
    owner = np.array([names[item] for item in phrases.items], np.int64)
    labels = list(names)

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("terms", "ends", "positions", "n_words")}
                window, at = search_shard(phrases.windows, row["terms"], row["ends"], row["positions"], slack)
                begins = np.concatenate(([0], np.cumsum(row["n_words"] + gap)[:-1]))
                doc = np.searchsorted(begins, np.maximum(at, 0), "right") - 1
                order = np.lexsort((at, owner[window], doc))
                doc, item, at, end = doc[order], owner[window][order], at[order], (at + lengths[window])[order]
                new = np.concatenate(([True], (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (at[1:] > end[:-1])))[: len(at)]
                first = np.flatnonzero(new)
                last = np.maximum.reduceat(end, first) if len(first) else end
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(first), batch.column("shard")[i].as_py(), np.int64)),
                        pa.array(doc[first].astype(np.int32)),
                        pa.array([labels[i] for i in item[first]], pa.string()),
                        pa.array(np.maximum(at[first] - begins[doc[first]], 0)),
                        pa.array(last - begins[doc[first]]),
                    ],
                    ["shard", "doc_no", "item_id", "first", "last"],
                )

    return index.mapInArrow(search, "shard long, doc_no int, item_id string, first long, last long")


def _blocks(benchmark: DataFrame, item_col: str, text_col: str):
    """The benchmark's items in blocks of a bounded number of words."""
    block, n, blocks = [], 0, 0
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    for row in rows.where("item is not null").distinct().toLocalIterator():
        block.append((row["item"], row["text"]))
        n += len(words_of(row["text"]))
        if n >= BLOCK_WORDS:
            yield block
            block, n, blocks = [], 0, blocks + 1
    if block or not blocks:
        yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", slack: int = 0) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, n_items, item_ids and contaminated.

    A phrase is ten consecutive words of an item, or all words of a shorter item. n_hit counts
    the document's words inside any occurrence, item_ids holds the items concerned in text
    order. Null texts have no words; items without id or words match nothing; items that share
    an id count as one. The documents are indexed once, for every word of the benchmark, whose
    phrases are then searched in blocks of bounded size, each against all documents.
    """
    gap = WINDOW + slack + 1
    vocabulary: dict = {}
    for block in _blocks(benchmark, item_col, item_text_col):
        for _, text in block:
            for word in words_of(text):
                vocabulary.setdefault(word, len(vocabulary))
    shards = build_index(docs, vocabulary, id_col, text_col, gap)
    found = None
    for block in _blocks(benchmark, item_col, item_text_col):
        ranges = find_phrases(shards, cut_phrases(block, vocabulary=vocabulary), gap, slack)
        found = ranges if found is None else found.union(ranges)
    per_doc = found.groupBy("shard", "doc_no").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    covered = F.aggregate(
        "ranges",
        zero,
        lambda acc, r: F.struct(
            (acc["n"] + F.greatest(r["last"], acc["end"]) - F.greatest(r["first"], acc["end"])).alias("n"),
            F.greatest(r["last"], acc["end"]).alias("end"),
        ),
        lambda acc: acc["n"],
    )
    rows = shards.select("shard", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("doc_no", "doc"))
    joined = rows.join(per_doc.select("shard", "doc_no", covered.alias("n_hit"), "item_ids"), ["shard", "doc_no"], "left")
    items = F.coalesce("item_ids", F.array().cast("array<string>"))
    return joined.select(
        F.col("doc.doc_ids").alias("doc_id"),
        F.col("doc.n_words").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        items.alias("item_ids"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
