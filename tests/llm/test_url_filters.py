"""URL verdicts against a plain loop over all rules. All URLs are made up for the test."""

from __future__ import annotations

import re

from settlekit.llm import url_filters as U

RULES = (
    U.DomainRule("allow", "com"),
    U.DomainRule("block", "example.com", "/en/"),
    U.DomainRule("allow", "www.example.com", "/en/"),
    U.DomainRule("block", "net", "/es/"),
)
URLS = [
    "https://www.Example.com/en/1?x=/es/", "http://m.example.com/en/2", "http://example.com/de/2#a", "http://badexample.com/en/1",
    "http://casino-win.org/a", "http://a.org/casinos/", "http://a.org/xcasino", "http://a.org/anti-spam", "http://a.org/spam.html",
    "https://x.net/es/casino", "https://x.net/en/casino", "https://x.net", "http://free-bets.org", "http://org/free/some/bets/", "mailto:ads@a.org",
    "no scheme", "", None, "a://b://c.com/en/", "file:///tmp/adult", "http://x.org\n/ads/" + "x." * 20000, "http://" + "a." * 3000 + "com/", "http://ÄDS.org/İ",
]


def _expected(url):
    text = url or ""
    host, path = "", ""
    if "://" in text:
        rest = text.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
    lower = lambda s: "".join(c.lower() if "A" <= c <= "Z" else c for c in s)
    host = lower(host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        best = max(fits, key=lambda r: len(r.host + r.path))
        return host, path, best.host + best.path, best.verdict
    found = lambda marked: any(_match(p.removeprefix("@@"), lower(text)) for p in U.BLOCKED_PATTERNS if p.startswith("@@") == marked)
    return host, path, None, "block" if found(False) and not found(True) else "allow"


def _match(pattern, text):
    return re.search("".join({"^": "(?:^|[^a-z0-9]|$)", "*": ".*"}.get(c, re.escape(c)) for c in pattern), text, re.S)


def test_verdicts_equal_those_of_trying_every_rule(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(0, URLS[0], "y")], "page_id long, url string, host string")
    got = U.judge_urls(pages, RULES).collect()
    assert len(got) == len(URLS) + 1
    for row in got:
        assert tuple(row)[1:] == _expected(URLS[row["page_id"]]), URLS[row["page_id"]]
    assert U.judge_urls(pages.limit(0), RULES).count() == 0
    assert {r["verdict"] for r in U.judge_urls(pages, (), ()).collect()} == {"allow"}


def test_rules_are_filed_under_their_rarest_word(spark):
    urls = spark.createDataFrame([(["free", "a"],), (["free", "bets"],), (["free"],)], "words array<string>")
    assert U.rarest_words(urls, ("^free^bets^", "free^", "^ad*^x^", "b*")) == {"^free^bets^": "bets", "free^": "", "^ad*^x^": "x", "b*": ""}


def test_plan_has_no_shuffle_and_no_python(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    plan = U.judge_urls(pages, RULES)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow|JsonToStructs|from_json", plan)
