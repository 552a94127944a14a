"""URL filter: rules first, then the ratio of two character language models.

One variable-order Markov model is learned from accepted URLs and one from
rejected ones.  A URL that no rule covers is blocked if its characters, on
average, are so much likelier under the model of rejected URLs that hardly any
accepted URL would be blocked with it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.calibration import cutoff
from mercato.llm.frames import bound, given, stored

ORDER = 5  # characters of context at most
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words in host names that mark a URL as an example of what to reject.
UNWANTED_WORDS = ("adult", "ads", "bets", "betting", "casino", "escort", "gambling", "jackpot", "lottery",
                  "pills", "poker", "porn", "sex", "spam", "viagra", "warez", "xxx")


class Rule(NamedTuple):
    """Blocks or allows a host, its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    allow: bool


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path; empty without one and for NULL."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path, without query and fragment; empty without ``://`` and for NULL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as (rule, allow); NULL if none does."""
    found = F.lit(None).cast("struct<rule: string, allow: boolean>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url",
               unwanted: tuple[str, ...] = UNWANTED_WORDS, max_loss: float = 0.01) -> DataFrame:
    """``pages`` with host, path, rule, score and verdict (allow or block).

    The models learn from all URLs of ``pages``: rejected are those that a rule
    blocks or, without a rule, whose host has an ``unwanted`` word; all others count as
    accepted.  A fifth of the URLs is held out to set the cutoff, which blocks at
    most ``max_loss`` of the accepted ones.  ``score`` is the mean log ratio per
    character.  A NULL or empty URL has score 0 and, like all URLs while
    either kind is missing, is allowed unless a rule blocks it.  Columns of ``pages`` with the
    results' names are replaced.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    # Numbers in URLs are ids, so that all digits count as one character.
    text = F.regexp_replace(F.regexp_replace(F.lower(url), r"(?s)^.*?://", ""), "[0-9]", "0")
    judged = (pages.select(given(pages, "host", "path", "rule", "score", "verdict"), F.col(url_col).alias("url"))
              .select("given", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), text.alias("text"))
              .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)))
    word = r"(^|[^a-z])(" + "|".join(unwanted) + r")([^a-z]|$)"
    bad = F.coalesce(~F.col("fit.allow"), F.col("host").rlike(word) if unwanted else F.lit(False))
    urls = stored(judged.groupBy("text").agg(F.count_if(~bad).alias("good"), F.count_if(bad).alias("bad")), "urls")
    scores = stored(_scores(urls), "url-scores")
    limit = cutoff(scores.filter(_held_out()), F.col("score"), F.col("bad") > F.col("good"), max_loss)
    blocked = F.coalesce(~F.col("fit.allow"), F.col("score") >= limit)
    return (judged.join(scores.select("text", "score"), "text")
            .select("given.*", "host", "path", F.col("fit.rule").alias("rule"), "score",
                    F.when(blocked, "block").otherwise("allow").alias("verdict")))


def _held_out() -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(5)) == 0


def _scores(urls: DataFrame) -> DataFrame:
    """``urls`` (text, good, bad) with the mean log ratio of each text's characters.

    A character's chance depends on up to ``ORDER`` characters before it, so it is
    worked out once for each distinct window of ``ORDER`` + 1 characters.
    """
    wide = ORDER + 1
    padded = F.split(F.concat(F.lit("^" * ORDER), F.col("text"), F.lit("$")), "")
    windows = bound(padded, lambda chars: F.transform(
        F.sequence(F.lit(1), F.size(chars) - ORDER), lambda i: F.array_join(F.slice(chars, i, wide), "")))
    places = urls.select("text", F.explode(windows).alias("window"), *[
        F.when(_held_out(), 0).otherwise(F.col(c)).alias(c) for c in ("good", "bad")])
    seen = stored(places.groupBy("window").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")), "url-windows")
    # All ends of a window, from the last character alone to the whole.
    ends = seen.select("window", "good", "bad", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(wide)), lambda n: F.substr("window", -n, n))).alias("gram"))
    grams = ends.groupBy("gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    grams = grams.withColumn("context", F.expr("left(gram, length(gram) - 1)"))
    contexts = grams.groupBy("context").agg(*[f(c).alias(f"{c}_{n}") for c in ("good", "bad") for n, f in (
        ("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))])
    steps = F.sort_array(F.collect_list(F.struct(F.length("gram").alias("n"), "good", "good_all", "good_kinds", "bad", "bad_all", "bad_kinds")))
    ratios = (ends.select("window", "gram").join(grams.join(contexts, "context"), "gram")
              .groupBy("window").agg(steps.alias("steps"))  # one step for each length
              .select("window", (_log_chance("bad") - _log_chance("good")).alias("ratio")))
    means = places.select("text", "window").join(ratios, "window").groupBy("text").agg(F.round(F.avg("ratio"), 9).alias("score"))
    return urls.join(means, "text")


def _log_chance(kind: str) -> Column:
    """Log chance of a window's last character, from short contexts to long ones.

    Each context passes on to the shorter one before it the more, the more
    different characters followed it (Witten-Bell smoothing).
    """
    def longer(chance: Column, step: Column) -> Column:
        seen, kinds = step[f"{kind}_all"], step[f"{kind}_kinds"]
        return F.when(seen > 0, (step[kind] + kinds * chance) / (seen + kinds)).otherwise(chance)

    return F.log(F.aggregate("steps", F.lit(1 / 256), longer))
