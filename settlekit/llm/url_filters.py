"""URL filters: domain rules, and pattern rules that are looked up by their rarest word.

A pattern rule can only match a URL that holds all its whole words, so it is filed under the
one that fewest URLs hold. Each URL fetches the rules filed under its own words and runs the
regular expressions of those alone. Both indexes are constant arrays of buckets inside one
projection, so judging a URL takes no shuffle, and its cost does not grow with the rule list.
"""

from __future__ import annotations

import json
import re
from binascii import crc32
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = "[a-z0-9]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class DomainRule:
    """Verdict for a host and its subdomains where the URL's path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"


# Patterns of URLs that lead to adverts, trackers, gambling, pills, adult pages and link farms.
# "^" is one character other than a letter or digit, or an end of the URL; "*" is any text. A
# pattern that begins with "@@" lets a URL through that others would block.
BLOCKED_PATTERNS = (
    "^ads^", "^adserver^", "^doubleclick^", "^ad^track*^", "^click^tracker^", "^popunder^",
    "^casino*^", "^poker^", "^free^bets^", "^sports^betting^", "^slots^online^",
    "^cheap^pills^", "^viagra^", "^cialis^", "^payday^loans^",
    "^adult^", "^porn*^", "^xxx^", "^escorts^",
    "^spam*^", "^link^farm^", "^free^download^crack^",
    "@@^anti^spam^",
)


def _expression(pattern: str) -> str:
    parts = {"^": "(?:^|[^a-z0-9]|$)", "*": ".*"}
    return "(?s)" + "".join(parts.get(c) or re.sub(r"([^a-z0-9])", r"\\\1", c) for c in pattern)


def _whole_words(pattern: str) -> list[str]:
    """Words that every match holds as whole words: those with no letter, digit or "*" beside them."""
    return re.findall(rf"(?<=[^a-z0-9*]){WORD}+(?=[^a-z0-9*])", pattern)


def _index(entries: list[dict], fields: str) -> tuple[Column, int]:
    """Entries in buckets by the checksum of their key, as a constant, and the number of buckets."""
    buckets: list[list[dict]] = [[] for _ in range(2 * len(entries) + 1)]
    for entry in entries:
        buckets[crc32(entry["key"].encode()) % len(buckets)].append(entry)
    return F.from_json(F.lit(json.dumps(buckets)), f"array<array<struct<key: string, {fields}>>>"), len(buckets)


def _fetch(keys: Column, index: tuple[Column, int]) -> Column:
    """All entries filed under any of the keys."""
    buckets, n = index
    return F.flatten(F.transform(keys, lambda k: F.filter(F.get(buckets, (F.crc32(k) % n).cast("int")), lambda e: e["key"] == k)))


def _domain_rule(host: Column, path: Column, rules: tuple[DomainRule, ...]) -> Column:
    """The longest fitting rule as (host length, path length, rule, verdict), or null; the first of equal ones."""
    entries = [
        {"key": r.host, "path": r.path, "verdict": r.verdict, "rule": r.host + r.path, "place": -i} for i, r in enumerate(rules)
    ]
    index = _index(entries, "path: string, verdict: string, rule: string, place: int")
    labels, deepest = F.split(host, r"\."), max((r.host.count(".") + 1 for r in rules), default=1)
    # Rules name at most so many labels, so no longer ending of the host can be one.
    endings = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    fitting = F.filter(_fetch(endings, index), lambda r: F.startswith(path, r["path"]))
    ranked = F.transform(
        fitting,
        lambda r: F.struct(F.length(r["key"]).alias("a"), F.length(r["path"]).alias("b"), r["place"].alias("c"), r["rule"].alias("rule"), r["verdict"].alias("verdict")),
    )
    return F.array_max(ranked)


def rarest_words(urls: DataFrame, patterns: tuple[str, ...]) -> dict[str, str]:
    """The whole word of each pattern that the fewest rows of ``urls`` (column words) hold; "" where it has none.

    Only words of the patterns are counted, so the result is bounded by the rule list.
    """
    words = {p: _whole_words(p) for p in patterns}
    wanted = sorted({w for found in words.values() for w in found})
    held = urls.select(F.explode(F.filter("words", lambda w: w.isin(wanted))).alias("word")) if wanted else urls.select(F.lit("").alias("word")).limit(0)
    counts = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return {p: min(found, key=lambda w: (counts.get(w, 0), w), default="") for p, found in words.items()}


def judge_urls(
    pages: DataFrame,
    domain_rules: tuple[DomainRule, ...] = (),
    patterns: tuple[str, ...] = BLOCKED_PATTERNS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Host, path, fitting domain rule and verdict of every row's URL.

    The host is what follows the first "://" up to "/", "?", "#" or the end, in lower case
    (A-Z only); the path goes on to "?", "#" or the end. Without "://", or where the URL is null,
    both are empty. The longest domain rule that fits decides; ``rule`` is its host and path.
    Where none fits, ``rule`` is null and a URL is blocked if a pattern matches it and no
    "@@" pattern does. A null id stays null, repeated rows are judged one by one, and further
    columns of ``pages`` are ignored.
    """
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda n: F.coalesce(F.regexp_extract(F.col(url_col), whole, n), F.lit(""))
    lowered = F.translate(F.coalesce(F.col(url_col), F.lit("")), UPPER, LOWER)
    urls = pages.select(
        F.col(id_col).alias("page_id"),
        F.translate(part(1), UPPER, LOWER).alias("host"),
        part(2).alias("path"),
        lowered.alias("url"),
        F.array_distinct(F.split(lowered, "[^a-z0-9]+")).alias("words"),
    )
    filed = rarest_words(urls, tuple(p.removeprefix("@@") for p in patterns))
    entries = [
        {"key": filed[p.removeprefix("@@")], "pattern": _expression(p.removeprefix("@@")), "blocks": not p.startswith("@@")} for p in patterns
    ]
    # The empty key holds rules without a whole word: every URL tries them.
    candidates = _fetch(F.array_union("words", F.array(F.lit(""))), _index(entries, "pattern: string, blocks: boolean"))
    ruled = urls.select("*", _domain_rule(F.col("host"), F.col("path"), domain_rules).alias("domain"), candidates.alias("candidates"))
    matches = lambda blocks: F.exists("candidates", lambda r: (r["blocks"] == F.lit(blocks)) & F.rlike(F.col("url"), r["pattern"]))
    found = F.when(matches(True) & ~matches(False), "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", F.col("domain.rule").alias("rule"), F.coalesce(F.col("domain.verdict"), found).alias("verdict"))
