"""Byte-level BPE over a corpus: every distinct word is encoded once, wherever it occurs.

The corpus is read in chunks. Each chunk sends its distinct words, with their slots in the
chunk, to a global shuffle by the words' hash, where one encoding serves all chunks. The ids
travel back to their chunk and are put in the place of the words, text by text. Words, slots
and ids travel packed, many to a row. Decoding looks the ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import re
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How byte-level BPE vocabularies of this family cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A chunk ends at so many words or distinct words, which bounds a task's memory.
CHUNK_WORDS = 8_000_000
CHUNK_DISTINCT = 1_000_000
# Texts of about so many words travel in one row.
PACK_WORDS = 300_000
# Buckets of distinct words for each shuffle partition.
BUCKETS_EACH = 4

_GAP = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r" (?=\S)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file on the driver: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def split_words(text: str) -> list[str]:
    """Cut a text before every space that text follows: no token ever spans such a place.

    The cut space belongs to the word after it and is left out. The first word has none, which
    a leading newline marks; no later word can begin with one.
    """
    words = _CUT.split(text) if _GAP.search(text) else text.split(" ")
    words[0] = "\n" + words[0]
    return words


def _pack(values: np.ndarray) -> bytes:
    """Integers under 2**32 by byte planes, compressed."""
    return zstandard.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class _Slots(dict):
    """Numbers words in the order of their first appearance."""

    def __missing__(self, word: str) -> int:
        self[word] = slot = len(self)
        return slot


def _chunks(batches):
    """Read (id, text) batches and yield per chunk: its key, the ids, each text's word slots, and the slots.

    The key is a hash of the chunk's texts, so rows of two reads only meet when both saw the
    same chunk. Chunks of equal texts share a key and, with it, the same slots.
    """
    seen, ids, places, slots, n = None, [], [], _Slots(), 0
    for batch in batches:
        for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen = seen or xxhash.xxh64()
            seen.update((text or "").encode("utf-8", "replace") + b"\xff")
            words = split_words(text or "")
            ids.append(row_id)
            places.append(np.fromiter(map(slots.__getitem__, words), np.uint32, len(words)))
            n += len(words)
            if n >= CHUNK_WORDS or len(slots) >= CHUNK_DISTINCT:
                yield seen.intdigest() >> 1, ids, places, slots
                seen, ids, places, slots, n = None, [], [], _Slots(), 0
    if ids:
        yield seen.intdigest() >> 1, ids, places, slots


def _batch(names: str, types: list, rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names.split())


def _distinct_words(buckets: int):
    """A chunk's distinct words, one row for each bucket of their hashes."""

    def distinct(batches):
        for key, _, _, slots in _chunks(batches):
            words = list(slots)
            bucket = np.fromiter((crc32(w.encode("utf-8", "replace")) % buckets for w in words), np.int64, len(words))
            order = np.argsort(bucket, kind="stable")
            rows = []
            for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
                found = [words[i] for i in own]
                sizes = _pack(np.fromiter(map(len, found), np.int64, len(found)))
                letters = zstandard.compress("".join(found).encode("utf-8", "replace"), 3)
                rows.append((int(bucket[own[0]]), key, _pack(np.diff(own, prepend=0)), sizes, letters))
            yield _batch("bucket chunk slots sizes letters", [pa.int32(), pa.int64(), *[pa.binary()] * 3], rows)

    return distinct


def _encode_words(ranks: dict[bytes, int], pattern: str):
    """The ids of each row's words; a bucket's rows come together, so each word is encoded once."""

    def encode(batches):
        coder = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

        class Known(dict):
            def __missing__(self, word: str) -> list[int]:
                self[word] = ids = coder.encode_ordinary(word[1:] if word[0] == "\n" else " " + word)
                return ids

        last, known = None, Known()
        for batch in batches:
            for bucket, chunk, slots, sizes, letters in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != last:
                    last, known = bucket, Known()
                text, ends = zstandard.decompress(letters).decode(), np.cumsum(_unpack(sizes), dtype=np.int64).tolist()
                ids = [known[text[i:j]] for i, j in zip([0, *ends], ends)]
                lengths = np.fromiter(map(len, ids), np.int64, len(ids))
                flat = np.fromiter(chain.from_iterable(ids), np.int64, int(lengths.sum()))
                yield _batch("chunk slots data", [pa.int64(), pa.binary(), pa.binary()], [(chunk, slots, _pack(np.concatenate([lengths, flat])))])

    return encode


def _places(id_type: pa.DataType):
    """The word slots of a chunk's texts, many texts to a row, after the number of words of each."""

    def place(batches):
        for key, ids, places, _ in _chunks(batches):
            sizes = np.fromiter(map(len, places), np.int64, len(places))
            for own in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(np.cumsum(sizes) // PACK_WORDS)) + 1):
                part = slice(own[0], own[-1] + 1)
                data = _pack(np.concatenate([sizes[part], *places[part]]))
                yield _batch("chunk data ids", [pa.int64(), pa.binary(), pa.list_(id_type)], [(key, data, ids[part])])

    return place


def _decode(ids: np.ndarray, table: dict[int, bytes]) -> bytes:
    return b"".join(map(table.__getitem__, ids.tolist()))


def _reassemble(id_type: pa.DataType, table_of_bytes: dict[int, bytes] | None):
    """Put the ids of a chunk's words, which come first, in the places of its texts."""

    def join(batches):
        last, packs, table = None, [], None
        for batch in batches:
            for chunk, slots, data, ids in zip(*(batch.column(c) for c in ("chunk", "slots", "data", "ids"))):
                if chunk != last:
                    last, packs, table = chunk, [], None
                if slots.is_valid:
                    packs.append((np.cumsum(_unpack(slots.as_py()), dtype=np.int64), _unpack(data.as_py())))
                    continue
                table = table or _lookup(packs)
                packs, (first, length, flat) = [], table
                ids, values = ids.as_py(), _unpack(data.as_py())
                rows = []
                for row_id, places in zip(ids, np.split(values[len(ids) :], np.cumsum(values[: len(ids)], dtype=np.int64)[:-1])):
                    if places.max() >= first.size or (first[places] < 0).any():
                        raise RuntimeError("the texts changed between two reads; encode a stored table")
                    lengths = length[places]
                    ends = np.cumsum(lengths)
                    at = np.repeat(first[places] - ends + lengths, lengths) + np.arange(ends[-1])
                    found = flat[at]
                    rows.append((row_id, len(found), found.tobytes(), _decode(found, table_of_bytes) if table_of_bytes else None))
                yield _batch("doc_id n_tokens tokens decoded", [id_type, pa.int64(), pa.binary(), pa.binary()], rows)

    return join


def _lookup(packs: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length by slot in one flat array of ids; slots without a word start at -1."""
    slots = np.concatenate([s for s, _ in packs] or [np.zeros(0, np.int64)])
    lengths = np.concatenate([d[: len(s)] for s, d in packs] or [slots]).astype(np.int64)
    first, length = np.full(int(slots.max(initial=-1)) + 1, -1, np.int64), np.zeros(int(slots.max(initial=-1)) + 1, np.int64)
    first[slots], length[slots] = np.cumsum(lengths) - lengths, lengths
    return first, length, np.concatenate([d[len(s) :] for s, d in packs] or [np.zeros(0, "<u4")])


def encode_corpus(docs: DataFrame, ranks: dict[bytes, int], pattern: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False) -> DataFrame:
    """Token ids per row of ``docs``: doc_id, n_tokens and tokens (little-endian unsigned 32-bit ids).

    With ``decode``, the column decoded holds the bytes that the ids stand for; else it is null.
    ``docs`` must be a stored table, since its rows are read twice; a change in between ends
    the job with an error. Null and empty texts give no tokens. Special tokens are never made.
    Repeated rows and null ids keep their own result rows.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType
    id_type = to_arrow_type(kind)
    buckets = BUCKETS_EACH * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = texts.mapInArrow(_distinct_words(buckets), "bucket int, chunk long, slots binary, sizes binary, letters binary")
    by_word = words.repartition("bucket").sortWithinPartitions("bucket")
    ids = by_word.mapInArrow(_encode_words(ranks, pattern), "chunk long, slots binary, data binary")
    places = texts.mapInArrow(_places(id_type), f"chunk long, data binary, ids array<{kind.simpleString()}>")
    rows = ids.unionByName(places, allowMissingColumns=True)
    rows = rows.repartition("chunk").sortWithinPartitions("chunk", F.col("slots").isNull())
    table = {i: token for token, i in ranks.items()} if decode else None
    return rows.mapInArrow(_reassemble(id_type, table), f"doc_id {kind.simpleString()}, n_tokens long, tokens binary, decoded binary")


def decode_tokens(tokens: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of packed token ids stands for, by the table of token bytes; null stays null."""
    table = {i: token for token, i in ranks.items()}

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        found = (np.frombuffer(ids.as_buffer(), "<u4") if ids.is_valid else None for ids in packed)
        return pa.array([None if ids is None else _decode(ids, table) for ids in found], pa.binary())

    return decode(tokens)
