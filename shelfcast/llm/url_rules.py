"""URL filtering with pattern rules that are fetched by their rarest literal token.

Every rule lists the literal tokens its pattern needs.  The rule is filed under the one
that is rarest in the URLs at hand; a URL's tokens fetch the few rules filed under them,
and only those rules run their regular expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.tables import read_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_INDEX_TYPE = "map<string,array<struct<pattern:string,rule:string,verdict:string>>>"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is matched against host + path; ``name`` is null for general patterns."""

    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    name: str | None = None


def site_rule(name: str, verdict: str) -> UrlRule:
    """Rule for ``host/path``: the host with all subdomains, below that path."""
    return UrlRule("^(?:[^/]*\\.)?" + re.escape(name),
                   tuple(t for t in re.split(r"[^A-Za-z0-9]+", name) if t), verdict, name)


SITE_RULES = (site_rule("net/", "block"), site_rule("example.net/en/", "allow"),
              site_rule("example.com/de/", "block"), site_rule("org/fr/", "allow"))

#: Hosts and paths of link farms, pill shops, gambling and adult sites.
SPAM_RULES = tuple(
    UrlRule(rf"(?:^|[^A-Za-z0-9]){a}[-._]{b}(?:[^A-Za-z0-9]|$)", (a, b), "block")
    for a, b in (("spam", "farm"), ("link", "farm"), ("cheap", "pills"), ("online", "casino"),
                 ("free", "casino"), ("adult", "videos"), ("payday", "loans"), ("click", "bait")))


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.split(address, "[^A-Za-z0-9]+"))


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = SITE_RULES + SPAM_RULES) -> DataFrame:
    """Add ``host, path, rule, verdict`` to every page.

    The longest fitting named rule decides; without one, any fitting pattern blocks and
    everything else is allowed.  Null URLs and URLs without ``://`` have an empty host and
    path and are allowed.  ``rules`` is a hand-kept list, small enough for every task.
    """
    spark = pages.sparkSession
    wanted = sorted({t for r in rules for t in r.tokens})
    address = F.concat(url_host(F.col("url")), url_path(F.col("url")))
    counted = (pages.select(F.explode(F.array_intersect(
        _tokens(address), F.array(*map(F.lit, wanted)).cast("array<string>"))).alias("token"))
        .groupBy("token").count().collect())
    seen = {r["token"]: r["count"] for r in counted}
    index: dict[str, list[UrlRule]] = {}
    for r in rules:
        index.setdefault(min(r.tokens, key=lambda t: (seen.get(t, 0), t)), []).append(r)
    entries = [x for token, filed in sorted(index.items()) for x in (
        F.lit(token), F.array(*[F.struct(F.lit(r.pattern).alias("pattern"), F.lit(r.name).alias("rule"),
                                         F.lit(r.verdict).alias("verdict")) for r in filed]))]
    filed = F.create_map(*entries).cast(_INDEX_TYPE)
    fetched = F.flatten(F.filter(F.transform(_tokens(F.col("_address")), lambda t: filed[t]),
                                 lambda found: found.isNotNull()))
    fitting = F.filter(fetched, lambda r: F.rlike("_address", r["pattern"]))
    named = F.array_max(F.transform(F.filter("_fitting", lambda r: r["rule"].isNotNull()), lambda r: F.struct(
        F.length(r["rule"]).alias("size"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    return (pages.drop("host", "path", "rule", "verdict")
            .withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
            .withColumn("_address", F.concat("host", "path"))
            .withColumn("_fitting", fitting).withColumn("_named", named)
            .withColumn("rule", F.col("_named.rule"))
            .withColumn("verdict", F.coalesce("_named.verdict", F.when(F.size("_fitting") > 0, "block")
                                              .otherwise("allow")))
            .drop("_address", "_fitting", "_named"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every row of ``pages``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
