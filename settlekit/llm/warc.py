"""Reader for web archives in Zstandard form (``.warc.zst``).

Such an archive may begin with a skippable frame that holds a compression dictionary. After it
every record is one frame of its own. Records come back with their headers checked, their
lengths compared with what the headers say, and payload digests verified.
"""

from __future__ import annotations

import base64
import hashlib
import struct

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

FRAME = 0xFD2FB528
DICTIONARY = 0x184D2A5D
READ_BYTES = 1 << 16
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")

FIELDS = [
    ("record_id", pa.string()),
    ("record_type", pa.string()),
    ("target_uri", pa.string()),
    ("refers_to", pa.string()),
    ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()),
    ("payload", pa.binary()),
    ("error", pa.string()),
]
SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, error string"


def _headers(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def frames(data: bytes):
    """The decompressed frames of an archive, one per record; the leading dictionary serves all of them."""
    view, at, dictionary = memoryview(data), 0, None
    while at < len(data):
        if len(data) - at < 8:
            raise ValueError("the archive ends inside a frame")
        magic, size = struct.unpack_from("<II", data, at)
        if 0x184D2A50 <= magic <= 0x184D2A5F:
            if magic == DICTIONARY and at == 0:
                held = bytes(view[8 : 8 + size])
                packed = held[:4] == struct.pack("<I", FRAME)
                dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompressobj().decompress(held) if packed else held)
            at += 8 + size
            continue
        if magic != FRAME:
            raise ValueError(f"no frame begins at byte {at}")
        reader, parts = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
        while not reader.eof:
            piece = view[at : at + READ_BYTES]
            if not piece:
                raise ValueError("the archive ends inside a frame")
            parts.append(reader.decompress(piece))
            at += len(piece) - len(reader.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Fields of one record; ``error`` names the first fault, else it is null."""
    head, found, rest = record.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    fields = _headers(lines[1:])
    out = {name: None for name, _ in FIELDS} | {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
    }
    missing = [name for name in REQUIRED if not fields.get(name)]
    if not found or not lines[0].startswith(b"WARC/1.") or missing:
        return out | {"error": f"missing header {missing[0]}" if missing else "not a WARC record"}
    if not fields["content-length"].isdigit() or rest[int(fields["content-length"]) :] != b"\r\n\r\n":
        return out | {"error": "content length does not match the record"}
    body = rest[:-4]
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = body.partition(b"\r\n\r\n")
        declared = _headers(http.split(b"\r\n")[1:]).get("content-length", "")
    else:
        payload, declared = body, ""
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if kind == "sha1":
        out["payload_digest"] = base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()
    if out["record_type"] == "revisit":
        return out | {"payload_bytes": int(declared) if declared.isdigit() else None}
    out |= {"payload": payload, "payload_bytes": len(payload)}
    if declared.isdigit() and int(declared) != len(payload):
        out["error"] = "payload length does not match its header"
    elif kind == "sha1" and hashlib.sha1(payload).hexdigest() != out["payload_digest"]:
        out["error"] = "payload digest does not match"
    return out


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``.

    payload_digest is the payload's SHA-1 in hex. Revisit records carry no payload: theirs is
    null, refers_to names the record that has it, and payload_bytes is the length their stored
    HTTP header gives. A faulty record keeps the fields that could be read and says why in
    ``error``; an archive whose frames cannot be followed gives one such row where it breaks.
    Empty files give no rows. Spark reads an archive whole, so each must be under 2 GB.
    """

    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[name] for r in rows], kind) for name, kind in FIELDS], [n for n, _ in FIELDS])

    def read(batches):
        for archive in (data for b in batches for data in b.column(0)):
            rows, size = [], 0
            try:
                for frame in frames(archive.as_py()):
                    rows.append(parse_record(frame))
                    size += len(frame)
                    if size >= 1 << 24:
                        yield batch(rows)
                        rows, size = [], 0
            except (ValueError, zstandard.ZstdError) as fault:
                rows.append({name: None for name, _ in FIELDS} | {"error": str(fault)})
            yield batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, SCHEMA)
