"""Secrets in text, found with Spark's own functions.

Passwords in assignments, cloud access keys and long hex strings are reported wherever
they stand.  Weaker candidates - account names, key-like strings, service addresses -
are common in clean text, so each is reported only if a complementary part of a
credential stands near it: who, with what, and where.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.frames import given, stored


class Kind(NamedTuple):
    """What to look for: spans whose ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    part: str  # of a credential: identifier, secret or endpoint
    weak: bool = False
    group: int = 0
    least: int = 1


#: In the order in which spans with the same start are listed.
KINDS = [
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "secret", group=2, least=8),
    Kind("access", r"AKIA[A-Z0-9]{12,}", "identifier"),
    Kind("hex", r"[0-9a-f]{32,}", "secret"),
    Kind("account", r"""\b(?i:user_?name|user|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@=-]+""", "identifier", weak=True),
    # Upper and lower case and a digit among 20 characters or more.
    Kind("keylike", r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{20})(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]+", "secret", weak=True),
    Kind("endpoint", r"""\b(?i:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+|\b(?i:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:_-]+""", "endpoint", weak=True),
]
BASE_KINDS = [k.name for k in KINDS if not k.weak]
SCOPE = 200  # characters between the parts of one credential at most


def _matches(text: Column, number: int, kind: Kind) -> Column:
    """(kind, n, gap, size, shown) of each match: ``gap`` characters lie between it and the one before.

    The text between matches and the matches themselves add up to each one's place.
    """
    lengths = [F.transform(part, F.length) for part in (
        F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)))]
    zipped = F.arrays_zip(*[part.alias(name) for part, name in zip(lengths, ("gap", "size", "shown"))])
    found = F.transform(zipped, lambda m, n: F.struct(
        F.lit(number).alias("kind"), n.alias("n"), m["gap"].alias("gap"), m["size"].alias("size"), m["shown"].alias("shown")))
    return F.when(text.rlike(kind.pattern), F.filter(found, lambda m: m["size"].isNotNull()))


def find_credentials(docs: DataFrame, text_col: str = "text", scope: int = SCOPE, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``secrets``: (kind, start, end) in characters, end exclusive, by start.

    Strong kinds are reported wherever they match.  A weak candidate is reported if it lies
    within ``scope`` characters of a complementary part: a secret for identifiers and
    endpoints, either of these for a secret; and if no strong span covers it already.
    NULL, empty and clean texts have no secrets.  A column ``secrets`` of ``docs``
    is replaced; without ``keep_text`` the text column is left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    matches = F.filter(F.flatten(F.array(*[
        F.coalesce(_matches(text, i, k), F.array().cast("array<struct<kind: int, n: int, gap: int, size: int, shown: int>>"))
        for i, k in enumerate(KINDS)])), lambda m: m.isNotNull())
    rows = stored(docs.select(given(docs, "secrets", *([] if keep_text else [text_col])), F.monotonically_increasing_id().alias("row"), matches.alias("matches")), "secrets")

    so_far = F.sum(F.col("m.gap").cast("long") + F.col("m.size")).over(Window.partitionBy("row", "m.kind").orderBy("m.n"))
    least, part, weak = (F.array(*[F.lit(getattr(k, f)) for k in KINDS])[F.col("kind")] for f in ("least", "part", "weak"))
    found = (rows.filter(F.size("matches") > 0).select("row", F.explode("matches").alias("m"))
             .select("row", "m.kind", "m.shown", so_far.alias("end"), (so_far - F.col("m.size")).alias("start"))
             .filter(F.col("shown") >= least).select("row", "kind", "start", "end", part.alias("part"), weak.alias("weak")))

    # Interval join: spans are filed under the stretches of text that they touch and looked up from those in reach.
    stretch = lambda at: F.floor(at / scope)
    filed = found.select("row", F.explode(F.sequence(stretch(F.col("start")), stretch(F.col("end")))).alias("stretch"),
                         F.struct("start", "end", "part", "weak").alias("other"))
    reach = found.filter("weak").withColumn("stretch", F.explode(F.sequence(
        stretch(F.greatest(F.col("start") - scope, F.lit(0))), stretch(F.col("end") + scope))))
    apart = F.greatest(F.col("other.start") - F.col("end"), F.col("start") - F.col("other.end"))
    complement = (F.col("part") == "secret") != (F.col("other.part") == "secret")
    linked = (reach.join(filed, ["row", "stretch"])
              .filter(((apart >= 0) & (apart <= scope) & complement) | ((apart < 0) & ~F.col("other.weak")))
              .groupBy("row", "kind", "start", "end").agg(F.min(apart).alias("apart")).filter("apart >= 0")
              .select("row", "kind", "start", "end"))

    name = F.array(*[F.lit(k.name) for k in KINDS])
    spans = (found.filter(~F.col("weak")).select("row", "kind", "start", "end").unionAll(linked)
             .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")))
    secrets = F.transform(F.coalesce("spans", F.array().cast("array<struct<start: long, kind: int, end: long>>")),
                          lambda s: F.struct(name[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.drop("matches").join(spans, "row", "left").select("given.*", secrets.alias("secrets"))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with each span of ``secrets`` replaced by ``mark``; overlapping spans by one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def cut(state: Column, span: Column) -> Column:
        clean = F.substr(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        done = F.when(span["start"] < state["at"], state["done"]).otherwise(F.concat(state["done"], clean, F.lit(mark)))
        return F.struct(done.alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    whole = F.aggregate(secrets, start, cut, lambda s: F.concat(s["done"], F.substr(text, (s["at"] + 1).cast("int"))))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)
