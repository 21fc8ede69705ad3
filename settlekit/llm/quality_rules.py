"""Rule-based text quality: a threshold table compiled into one Spark projection.

Every measure is a built-in array or string expression over the whole text, so the
rules run inside the JVM without any user function, and no row leaves its partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# Frequent function words of English, French, German and Spanish, in lower case.
STOP_WORDS = (
    "the of and to in is that it for was on are as with be by at this have from or had not but"
    " le la les de des du et en un une que qui dans pour par sur pas est avec au"
    " der die das und den von zu mit sich auf für ist im dem nicht ein eine als"
    " el los las del y por con para se su al lo como más"
).split()


@dataclass(frozen=True)
class Threshold:
    """Accept a text when low <= measure <= high; texts under ``min_words`` words skip the rule."""

    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


# Length, symbol, stop-word and line ratios that prose keeps within.
THRESHOLDS = (
    Threshold("word_length", low=2.0, high=15.0),
    Threshold("symbol_ratio", high=0.1),
    Threshold("stop_word_ratio", low=0.06, min_words=30),
    Threshold("dup_line_ratio", high=0.5),
)


def _window_hashes(words: Column) -> Column:
    """The hash of every five-word window, in text order."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))


def _sorted_windows(hashes: Column) -> Column:
    """Hash and place of every window, equal windows next to each other; empty where none is repeated."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), placed).otherwise(
        F.array().cast("array<struct<h: bigint, at: int>>")
    )


def _repeated_words(windows: Column) -> Column:
    """Words inside windows that occur twice or more: their word ranges, merged from left to right.

    ``windows`` must be a column of its own, since the neighbour tests read it for each element.
    """
    same = lambda x, y: F.coalesce(x["h"] == y["h"], F.lit(False))
    repeated = F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, at: F.struct(
            (acc["n"] + at + WINDOW - F.greatest(at, acc["end"])).alias("n"), (at + WINDOW).alias("end")
        ),
        lambda acc: acc["n"],
    )


def _verdict(thresholds) -> Column:
    """All thresholds as one boolean expression."""
    kept = F.lit(True)
    for rule in thresholds:
        ok = F.lit(True)
        if rule.low is not None:
            ok = ok & (F.col(rule.measure) >= rule.low)
        if rule.high is not None:
            ok = ok & (F.col(rule.measure) <= rule.high)
        kept = kept & (ok | (F.col("n_words") < rule.min_words))
    return kept


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", thresholds=THRESHOLDS) -> DataFrame:
    """Measures and verdict per row of ``docs``.

    A null text counts as empty. Texts of fewer than ten words, and texts with over a fifth
    of their words in repeated windows, fail the base rule whatever the thresholds say.
    Repeated rows each get their own result row; other columns of ``docs`` are ignored.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, the ratios
    the thresholds test, base_failed and kept.
    """
    text = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = text.select(
        "doc_id",
        "text",
        F.array_remove(F.split("text", WHITE_SPACE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    hashed = parts.withColumn("hashes", _window_hashes(F.col("words")))
    counts = hashed.withColumn("windows", _sorted_windows(F.col("hashes"))).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"),
    )
    n = F.greatest("n_words", F.lit(1))
    measured = counts.select(
        "*",
        (F.col("word_chars") / n).alias("word_length"),
        (F.col("n_symbols") / n).alias("symbol_ratio"),
        (F.col("n_stop_words") / n).alias("stop_word_ratio"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_ratio"),
        ((F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))).alias("base_failed"),
    )
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & _verdict(thresholds)).alias("kept"),
        "word_length",
        "symbol_ratio",
        "stop_word_ratio",
        "dup_line_ratio",
    )
