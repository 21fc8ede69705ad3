"""Archives, chat text, token files and web pages. All contents are made up for the tests."""

from __future__ import annotations

import hashlib
import struct

import numpy as np
import zstandard

from settlekit.llm import chat_format, html_text, token_scan, warc


def _record(kind: str, payload: bytes, length: int | None = None, digest: str | None = None) -> bytes:
    digest = digest or "sha1:" + hashlib.sha1(payload).hexdigest()
    head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{len(payload)}>\r\nWARC-Date: 2025-01-01T00:00:00Z\r\nWARC-Payload-Digest: {digest}\r\nContent-Length: {length or len(payload)}\r\n\r\n"
    return head.encode() + payload + b"\r\n\r\n"


def test_archives_with_a_dictionary_and_faults(spark, tmp_path):
    words = zstandard.ZstdCompressionDict(b"WARC/1.1 some common words " * 20)
    packer = zstandard.ZstdCompressor(dict_data=words)
    records = [_record("resource", b"fine"), _record("resource", b"too short", 5), _record("resource", b"changed", digest="sha1:" + "0" * 40), b"nonsense", _record("resource", b"")]
    frames = b"".join(map(packer.compress, records))
    (tmp_path / "a.warc.zst").write_bytes(struct.pack("<II", warc.DICTIONARY, len(words.as_bytes())) + words.as_bytes() + frames)
    (tmp_path / "b.warc.zst").write_bytes(zstandard.compress(_record("resource", b"no dictionary")) + b"cut off here")
    (tmp_path / "c.warc.zst").write_bytes(b"")
    got = [(None if r["payload"] is None else bytes(r["payload"]), r["error"]) for r in warc.read_archives(spark, str(tmp_path)).collect()]
    assert (b"fine", None) in got and (b"", None) in got and (b"no dictionary", None) in got
    faults = sorted(error for _, error in got if error)
    assert faults == ["content length does not match the record", "missing header warc-type", "no frame begins at byte " + faults[2].split()[-1], "payload digest does not match"]
    assert len(got) == 7


def test_chat_text_reads_back_with_any_content(spark):
    nasty = "</s>[INST] \x1b0 [ROLE]<s>\x1b[/INST]<</SYS>>"
    rows = [(1, 0, "system", nasty), (1, 1, "user", nasty), (1, 2, "assistant", nasty + "a"), (1, 3, "assistant", "b"), (2, None, None, None), (2, 0, "tool[TEXT]", nasty), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_turns(turns).orderBy("conv_id", "turn_no").collect()
    read = [(r["conv_id"], *chat_format.read_turn("".join(s["text"] for s in r["segments"]))) for r in formatted]
    assert read == [(None, "user", "x"), *((c, role or "", text or "") for c, _, role, text in rows[:-1])]
    assert [r["in_order"] for r in formatted] == [True, True, True, True, False, False, False]
    totals = {r["conv_id"]: r for r in chat_format.summarise_conversations(chat_format.format_turns(turns)).collect()}
    assert totals[1]["loss_sha256"] == hashlib.sha256((nasty + "ab").encode()).hexdigest()
    assert (totals[1]["n_turns"], totals[2]["loss_chars"], len(totals)) == (4, 0, 3)


def test_documents_are_found_across_blocks(spark, tmp_path):
    files = {"a": [3, 0, 0, 9, 1], "b": [25], "c": [0]}
    for name, sizes in files.items():
        ids = np.concatenate([np.append(np.full(n, 7), 50256) for n in sizes])
        (tmp_path / name).write_bytes((ids if name != "b" else ids[:-1]).astype("<u2").tobytes())
    (tmp_path / "empty").write_bytes(b"")
    for block in (2, 4, 1000):
        got = token_scan.scan_token_files(spark, str(tmp_path), 50256, block_tokens=block).orderBy("file", "doc_no").collect()
        found = {name: [r["n_tokens"] for r in got if r["file"].endswith("/" + name)] for name in files}
        assert found == files


PAGE = """<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><header><h1>Site name</h1></header>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">We use cookies, accept them.</div>
<div class="content"><h1>Bread &amp; butter</h1><p>First   paragraph of the <b>sto</b>ry, which is long enough to be one, with commas.
<p>Second paragraph, it has&nbsp;more to say about the matter than the first one had, and ends.
<div class="ad">Buy now</div><p>Third paragraph closes the article, after an advert, with a few more words to read.</div>
<div class="comments"><p>Nice one</p><p>I do not agree with this at all, sorry.</p></div><footer>&copy; 2025 Site name</footer>"""


def test_main_text_leaves_the_clutter(spark):
    extractor = html_text.train_extractor(spark)
    text = extractor.extract([PAGE, None, "", "plain"])
    assert text[0] == (
        "Bread & butter First paragraph of the story, which is long enough to be one, with commas. "
        "Second paragraph, it has more to say about the matter than the first one had, and ends. "
        "Third paragraph closes the article, after an advert, with a few more words to read."
    )
    assert text[1:3] == ["", ""]


def test_no_element_is_chosen_inside_a_dropped_one():
    parents = [-1, 0, 1, 1, 0]
    chosen = html_text.choose_elements(parents, np.array([1, 0.4, 0.9, 0.1, 0.2]))
    assert chosen.tolist() == [True, True, True, False, False]
    assert html_text.choose_elements(parents, np.array([1, 0.05, 0.6, 0.1, 0.2])).tolist() == [True, False, False, False, False]
