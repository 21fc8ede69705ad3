"""Language identification with error-correcting output codes.

Every language owns a codeword of bits. One linear classifier over hashed byte trigrams
predicts each bit, and a text gets the language whose codeword costs the least, each bit's
loss weighted by how well that bit was learned for that language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 4096
RESULT = "struct<lang_pred: string, score: double, ambiguous: boolean>"

# Bytes other than letters and parts of non-ASCII characters become spaces.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def trigram_profile(text: str) -> np.ndarray:
    """Square roots of the shares of the text's hashed byte trigrams: a vector of length one."""
    a = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    code = (a[:-2] << 16) | (a[1:-1] << 8) | a[2:] if a.size > 2 else a[:1]
    code = code[code != 0x202020]
    slots = (code * np.uint32(2654435761)) >> np.uint32(20)
    return np.sqrt(np.bincount(slots, minlength=BUCKETS) / max(1, slots.size)).astype(np.float32)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """An n x bits matrix of +1 and -1: every split of up to seven languages, else the widest of random codes."""
    if n <= 7:
        bits = max(1, 2 ** (n - 1) - 1)
        return np.array([[1 if i == 0 or not (b >> (i - 1)) & 1 else -1 for b in range(1, bits + 1)] for i in range(n)], np.float32)
    rng, best, width = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice(np.array([-1, 1], np.float32), (n, int(np.ceil(10 * np.log2(n)))))
        code = code[:, np.abs(code.sum(0)) < n]
        apart = (code.shape[1] - (code @ code.T + np.eye(n) * -2 * code.shape[1]).max()) / 2
        if apart > width:
            best, width = code, apart
    return best


@dataclass
class LanguageModel:
    languages: list
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray
    margin: float = 0.2

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        if text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        margins = trigram_profile(text) @ self.weights + self.bias
        cost = (self.trust * np.logaddexp(0, -self.codes * margins)).sum(1)
        share = np.exp(cost.min() - cost)
        share /= share.sum()
        order = np.argsort(-share, kind="stable")
        second = share[order[1]] if len(order) > 1 else 0.0
        return self.languages[order[0]], float(share[order[0]]), bool(share[order[0]] - second < self.margin)

    def column(self, text_col: str = "text") -> Column:
        """The prediction for a text column, as a struct of lang_pred, score and ambiguous."""

        @F.arrow_udf(RESULT)
        def predict(texts: pa.Array) -> pa.Array:
            found = [self.predict(t) for t in texts.to_pylist()]
            names, scores, doubts = zip(*found) if found else ((), (), ())
            return pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(doubts, pa.bool_())],
                ["lang_pred", "score", "ambiguous"],
            )

        return predict.asNondeterministic()(F.col(text_col))


def _fit_bits(x: np.ndarray, y: np.ndarray, steps: int = 150, rate: float = 20.0, decay: float = 1e-5):
    """Logistic regressions of all bits at once, by gradient descent with momentum."""
    w, b = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
    vw, vb = np.zeros_like(w), np.zeros_like(b)
    for _ in range(steps):
        g = -y / (1 + np.exp(np.clip(y * (x @ w + b), -30, 30))) / len(x)
        vw, vb = 0.9 * vw - rate * (x.T @ g + decay * w), 0.9 * vb - 0.1 * rate * g.sum(0)
        w, b = w + vw, b + vb
    return w, b


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id", per_language: int = 500) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language, chosen by a hash of key and text.

    Rows without text or language are ignored, and repeated rows count once. The sample bounds
    what reaches the driver: one profile of 16 KB per chosen text. With no labelled row at all the model only knows
    the undetermined language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(F.col(key_col), F.col(text_col)).alias("h"))
    rows = rows.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([UNDETERMINED], np.ones((1, 1)), np.zeros((BUCKETS, 1)), np.zeros(1), np.ones((1, 1)))
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, per_language / n))])
    chosen = rows.where(F.pmod("h", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    @F.arrow_udf("binary")
    def profile(texts: pa.Array) -> pa.Array:
        return pa.array([trigram_profile(t).tobytes() for t in texts.to_pylist()], pa.binary())

    profiles = chosen.groupBy("lang", "h").agg(F.first("text").alias("text")).select("lang", "h", profile("text").alias("x"))
    sample = sorted((r["lang"], r["h"], bytes(r["x"])) for r in profiles.collect())
    languages = sorted({lang for lang, _, _ in sample})
    x = np.frombuffer(b"".join(v for _, _, v in sample), np.float32).reshape(-1, BUCKETS)
    label = np.array([languages.index(lang) for lang, _, _ in sample])
    codes = codewords(len(languages))
    w, b = _fit_bits(x, codes[label])
    right = (codes[label] * (x @ w + b)) > 0
    trust = np.stack([right[label == i].mean(0) for i in range(len(languages))]) + 1e-3
    return LanguageModel(languages, codes, w, b, trust / trust.mean())


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred, score (0 to 1) and ambiguous.

    Whole texts are read. A null text, or one without a letter, is ``und`` with score 0 and
    counts as ambiguous. Two languages of nearly equal cost also flag the row as ambiguous.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), model.column(text_col).alias("found"))
    return found.select("doc_id", "found.*")
