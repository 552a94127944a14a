"""URL filter: host and path, rules, and the language models against a plain calculation."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from mercato.llm.url_language_model import ORDER, Rule, _held_out, _scores, host_of, judge_urls, matching_rule, path_of

RULES = [Rule("net", "/", False), Rule("example.net", "/en/", True), Rule("example.com", "/de/", False), Rule("org", "/fr/", True)]
URLS = [
    None, "", "no scheme/a", "http://", "HTTP://Example.NET/en/1", "http://example.net/de/1", "https://a.example.net/en/x?q=/fr/",
    "https://notexample.com/de/", "https://example.com/de/", "https://x.example.com/de", "http://h.org/fr/#a/b", "http://h.org?x=/fr/",
    "http://h.org#/fr/", "a://b://c/d", "http://user@ÄÖ.Example.net/en/?", "http://h.org/a\nb/c", "http://net/", "://net/x",
]


def _parts(url):
    at = (url or "").find("://")
    if at < 0:
        return "", ""
    host = re.split("[/?#]", url[at + 3:], maxsplit=1)[0]
    path = re.split("[?#]", url[at + 3 + len(host):], maxsplit=1)[0]
    return "".join(c.lower() if c.isascii() else c for c in host), path


def test_host_path_and_longest_rule(spark):
    df = spark.createDataFrame([(u,) for u in URLS], "url string")
    df = df.withColumns({"host": host_of(df.url), "path": path_of(df.url)})
    rows = df.withColumn("rule", matching_rule(df.host, df.path, RULES)["rule"]).collect()
    for row in rows:
        host, path = _parts(row.url)
        assert (row.host, row.path) == (host, path)
        fitting = [r.host + r.path for r in RULES
                   if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        assert row.rule == max(fitting, key=len, default=None)


def _chances(urls, kind):
    """Log chance of a character after its context, by counting all contexts of all texts."""
    seen = defaultdict(Counter)
    for text, counts in urls.items():
        padded = "^" * ORDER + text + "$"
        for i in range(ORDER, len(padded)):
            for n in range(ORDER + 1):
                seen[padded[i - n:i]][padded[i]] += counts[kind]

    def chance(context, character):
        found = 1 / 256
        for n in range(ORDER + 1):
            after = seen[context[len(context) - n:]]
            total, kinds = sum(after.values()), sum(v > 0 for v in after.values())
            if total:
                found = (after[character] + kinds * found) / (total + kinds)
        return math.log(found)

    return chance


def test_scores_equal_a_plain_calculation(spark):
    texts = [f"{a}.example/{b}" for a in ("shop", "news", "win-casino", "casino") for b in ("", "a", "aa", "öä")]
    urls = {t: ((0, 3) if "casino" in t else (i % 3 + 1, 0)) for i, t in enumerate(texts)}
    df = spark.createDataFrame([(t, *n) for t, n in urls.items()], "text string, good long, bad long")
    rows = {r.text: r for r in _scores(df).collect()}
    assert set(rows) == set(urls)
    out = {r.text for r in df.filter(_held_out()).collect()}
    learned = {t: (0, 0) if t in out else n for t, n in urls.items()}
    good, bad = _chances(learned, 0), _chances(learned, 1)
    for text in texts:
        padded = "^" * ORDER + text + "$"
        steps = [bad(padded[i - ORDER:i], padded[i]) - good(padded[i - ORDER:i], padded[i]) for i in range(ORDER, len(padded))]
        assert abs(rows[text].score - sum(steps) / len(steps)) < 1e-6


def test_models_tell_urls_that_they_did_not_learn_from(spark):
    # Made-up hosts: a fifth of them is held out, so that only the pattern gives those away.
    slug = lambda i: "".join("abcdefghij"[int(d)] for d in str(i))
    good = [f"http://news.example.org/article/{slug(i)}" for i in range(600)]
    bad = [f"http://zz-win-{slug(i)}xq.casino.example.com/qq/{slug(i)}" for i in range(300)]
    pages = spark.createDataFrame([(u,) for u in good + bad], "url string")
    judged = judge_urls(pages, RULES, unwanted=("casino",)).withColumn("text", F.substring("url", 8, 1000))
    held_out = judged.filter(_held_out()).collect()
    assert len(held_out) > 100 and all(r.rule is None for r in held_out)
    assert all(r.verdict == ("block" if "casino" in r.url else "allow") for r in held_out)


def test_odd_rows(spark):
    rows = [(1, u, "made up") for u in URLS] + [(None, None, None)] * 2
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, score string"), RULES).collect()
    assert len(found) == len(rows)
    assert {r.verdict for r in found} <= {"allow", "block"}
    assert all(r.verdict == "allow" and r.rule is None and r.host == "" for r in found if r.url is None)
    for row in found:
        if row.rule:
            assert row.verdict == ("allow" if row.rule in ("example.net/en/", "org/fr/") else "block")
    empty = spark.createDataFrame([], "page_id long, url string, verdict string")
    assert judge_urls(empty, RULES).collect() == []
