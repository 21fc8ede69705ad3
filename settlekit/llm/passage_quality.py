"""Document quality from its passages: attention-based multiple-instance learning.

A document is a bag of passages of 64 words. Each passage is encoded from its characters
and word repeats, a gated attention network learned from document labels weighs the
passages, and the weighted representation is scored. One bad stretch in a long text can
thus decide, without any passage having a label of its own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 64
ACCEPT = 0.3

# Character classes by byte: the features of a passage start with their shares.
_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?", b"|<>", b"#*$%&@^~+=_/\\{}[]`", b"\n")
_CLASS = np.full(256, len(_CLASSES) + 1, np.int64)
for _k, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _k
_CLASS[[9, 11, 12, 13, 32]] = len(_CLASSES)
N_CLASSES = len(_CLASSES) + 2
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_POWERS = np.array([pow(1_000_003, k, 2**64) for k in range(64)], np.uint64)
N_FEATURES = N_CLASSES + 5


def encode_passages(text: str | None) -> np.ndarray:
    """One feature row per 64 words of the whole text; a text without words is one row of zeros."""
    a = np.frombuffer((text or "").encode("utf-8", "replace").lstrip() + b" ", np.uint8)
    space = _SPACE[a]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not starts.size:
        return np.zeros((1, N_FEATURES), np.float32)
    ends = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    lengths = ends - starts
    place = np.arange(a.size) - np.repeat(starts, np.diff(np.append(starts, a.size)))
    values = np.where(space, 0, a).astype(np.uint64) * _POWERS[place & 63]
    words = np.add.reduceat(values, starts)
    first = np.arange(0, starts.size, PASSAGE_WORDS)
    n_words = np.diff(np.append(first, starts.size))
    edges = np.append(starts[first], a.size)
    n_bytes = np.diff(edges)
    owner = np.repeat(np.arange(first.size), n_bytes)
    shares = np.bincount(owner * N_CLASSES + _CLASS[a], minlength=first.size * N_CLASSES).reshape(-1, N_CLASSES) / n_bytes[:, None]
    again = np.concatenate(([0.0], words[1:] == words[:-1]))
    in_passage = np.repeat(np.arange(first.size), n_words)
    order = np.lexsort((words, in_passage))
    new = np.concatenate(([True], (words[order][1:] != words[order][:-1]) | (in_passage[order][1:] != in_passage[order][:-1])))
    distinct = np.bincount(in_passage[order], weights=new, minlength=first.size) / n_words
    extra = np.stack(
        [
            np.add.reduceat(lengths, first) / n_words / 10,
            np.add.reduceat(again, first) / n_words,
            distinct,
            np.log1p(n_words) / 5,
            np.ones(first.size),
        ],
        1,
    )
    return np.concatenate([np.sqrt(shares), extra], 1).astype(np.float32)


@dataclass
class PassageModel:
    """Weights: ``embed`` encodes a passage, ``tanh`` and ``gate`` with ``attend`` weigh it, ``out`` scores the bag."""

    mean: np.ndarray
    scale: np.ndarray
    embed: np.ndarray
    tanh: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.embed, self.tanh, self.gate, self.attend, self.out, self.bias]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict:
        """Bags are consecutive rows of ``x``; ``first`` holds where each begins."""
        sizes = np.diff(np.append(first, len(x)))
        h = np.tanh(x @ self.embed)
        t, g = np.tanh(h @ self.tanh), 1 / (1 + np.exp(-(h @ self.gate)))
        raw = (t * g) @ self.attend
        e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), sizes))
        a = e / np.repeat(np.add.reduceat(e, first), sizes)
        z = np.add.reduceat(a[:, None] * h, first)
        return {"sizes": sizes, "h": h, "t": t, "g": g, "a": a, "z": z, "p": 1 / (1 + np.exp(-(z @ self.out + self.bias[0])))}

    def gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        f = self.forward(x, first)
        d = (f["p"] - y) / len(y)
        dz = np.repeat(d[:, None] * self.out, f["sizes"], 0)
        da = (dz * f["h"]).sum(1)
        draw = f["a"] * (da - np.repeat(np.add.reduceat(f["a"] * da, first), f["sizes"]))
        dtg = draw[:, None] * self.attend
        dt, dg = dtg * f["g"] * (1 - f["t"] ** 2), dtg * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ self.tanh.T + dg @ self.gate.T) * (1 - f["h"] ** 2)
        return [x.T @ dh, f["h"].T @ dt, f["h"].T @ dg, (f["t"] * f["g"]).T @ draw, f["z"].T @ d, np.array([d.sum()])]

    def score(self, text: str | None) -> float:
        x = (encode_passages(text) - self.mean) / self.scale
        return float(self.forward(x, np.array([0]))["p"][0])

    def column(self, text_col: str = "text") -> Column:
        """The score of a text column: higher means label 1 is likelier."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array([self.score(t) for t in texts.to_pylist()], pa.float64())

        return score.asNondeterministic()(F.col(text_col))


def fit_bags(bags: list[np.ndarray], y: np.ndarray, width: int = 16, steps: int = 400, rate: float = 0.02, seed: int = 5) -> PassageModel:
    """Train on whole bags with Adam; every bag counts the same, however many passages it has."""
    x = np.concatenate(bags).astype(np.float64)
    first = np.cumsum([0] + [len(b) for b in bags[:-1]])
    mean, scale = x.mean(0), x.std(0) + 1e-3
    mean[-1], scale[-1] = 0, 1
    x = (x - mean) / scale
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    model = PassageModel(mean, scale, draw(x.shape[1], width), draw(width, width), draw(width, width), draw(width), draw(width), np.zeros(1))
    m = [np.zeros_like(p) for p in model.parameters()]
    v = [np.zeros_like(p) for p in model.parameters()]
    for step in range(1, steps + 1):
        for p, g, m1, v1 in zip(model.parameters(), model.gradients(x, first, y), m, v):
            m1 += 0.1 * (g - m1)
            v1 += 0.001 * (g * g - v1)
            p -= rate * (m1 / (1 - 0.9**step)) / (np.sqrt(v1 / (1 - 0.999**step)) + 1e-8) + 1e-5 * p
    return model


def train_passage_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_docs: int = 3000) -> PassageModel:
    """Learn from about ``max_docs`` labelled texts, chosen by a hash of their key.

    The bound limits what reaches the driver: about 60 bytes for each 64 words of the chosen
    texts. Null labels and null keys are ignored. Without labels every score is one half.
    """
    marked = labels.select(F.col(id_col).alias("k"), F.col(label_col).cast("int").alias("y")).where("k is not null and y is not null")
    marked = marked.groupBy("k").agg(F.max("y").alias("y"))
    total = marked.count()
    chosen = marked.where(F.pmod(F.xxhash64("k"), F.lit(1_000_000)) < 1_000_000 * min(1.0, max_docs / max(1, total)))

    @F.arrow_udf("binary")
    def passages(texts: pa.Array) -> pa.Array:
        return pa.array([encode_passages(t).tobytes() for t in texts.to_pylist()], pa.binary())

    rows = docs.select(F.col(id_col).alias("k"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "k")
    # Of rows that share a key, one is taken, so the sample stays bounded.
    encoded = rows.select("k", "y", passages("text").alias("x")).groupBy("k", "y").agg(F.min("x").alias("x"))
    sample = sorted((r["k"], r["y"], bytes(r["x"])) for r in encoded.collect())
    if not sample:
        flat = np.zeros((N_FEATURES, 1))
        return PassageModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), flat, np.zeros((1, 1)), np.zeros((1, 1)), np.zeros(1), np.zeros(1), np.zeros(1))
    bags = [np.frombuffer(x, np.float32).reshape(-1, N_FEATURES) for _, _, x in sample]
    return fit_bags(bags, np.array([y for _, y, _ in sample], np.float64))


def score_quality(docs: DataFrame, model: PassageModel, id_col: str = "doc_id", text_col: str = "text", accept: float = ACCEPT) -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1) and predicted (1 from ``accept`` on, else 0).

    Whole texts are scored. Null and empty texts are scored as a passage without words.
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), model.column(text_col).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= accept).cast("int").alias("predicted"))
