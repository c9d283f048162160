"""Judging URLs by pattern rules without running every pattern on every URL.

A rule is a regular expression over ``host + path`` plus the literal tokens
(runs of ASCII letters and digits) that any match must contain.  Each rule is
filed under the one of its tokens that the table's URLs contain least often.
A URL's own tokens then fetch its candidate rules, and only those run their
expression.  Rules without a whole literal token are candidates for every URL.

Site rules come first: the longest one that fits decides.  If none fits, the
longest fitting word rule blocks the URL, and otherwise it is allowed.  Host
and path are read literally: a null URL or one without ``://`` has an empty
host and path, so no site rule fits it and it is allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citystream.llm.corpus import read_table

ALLOW, BLOCK = "allow", "block"

_TOKEN = re.compile("[a-z0-9]+")
_PARTS = re.compile(r"(?s)^.*?://([^/?#]*)([^?#]*)")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_VERDICT = "host string, path string, rule string, pattern string, verdict string"


@dataclass(frozen=True)
class UrlRule:
    """One rule: what it is called, what it decides and what a match must look like."""

    name: str
    action: str
    expression: str
    tokens: tuple[str, ...]
    is_site: bool


def site_rule(action: str, site: str) -> UrlRule:
    """A rule for a host and all its subdomains, below a path: ``example.org/blog/``."""
    host, slash, path = site.partition("/")
    host = host.translate(_LOWER)
    # The last path token may go on in the URL, so it counts only when the rule itself ends it.
    ended = re.sub("[A-Za-z0-9]+$", "", slash + path).translate(_LOWER)
    return UrlRule(site, action, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}",
                   tuple(_TOKEN.findall(host) + _TOKEN.findall(ended)), True)


def word_rule(word: str) -> UrlRule:
    """A rule that blocks URLs with these words, in this order and next to each other, in host or path."""
    tokens = _TOKEN.findall(word.translate(_LOWER))
    inner = "[^A-Za-z0-9]".join(re.escape(t) for t in tokens)
    return UrlRule(word, BLOCK, rf"(?s:.*)(?<![A-Za-z0-9])(?i:{inner})(?![A-Za-z0-9])", tuple(tokens), False)


#: Sites whose treatment is decided beforehand.
SITE_RULES = (site_rule(BLOCK, "net/"), site_rule(ALLOW, "example.net/en/"),
              site_rule(BLOCK, "example.com/de/"), site_rule(ALLOW, "org/fr/"))
#: Words of gambling, adult, pharmacy, link-farm and advertising addresses.
WORD_RULES = tuple(word_rule(w) for w in (
    "casino", "poker", "free-bets", "sportsbook", "adult", "porn", "xxx", "escort", "viagra", "cheap-pills",
    "payday-loan", "spam-farm", "link-farm", "ads", "adserver", "doubleclick"))


def token_counts(urls: DataFrame, rules: Iterable[UrlRule]) -> dict[str, int]:
    """How many URLs contain each token of the rules; at most one row per rule token reaches the driver."""
    wanted = sorted({t for rule in rules for t in rule.tokens})
    if not wanted:
        return {}
    tokens = F.array_intersect(F.split(F.lower("url"), "[^a-z0-9]+"), F.array(*[F.lit(t) for t in wanted]))
    counted = urls.select(F.explode(tokens).alias("token")).groupBy("token").count().collect()
    return {row["token"]: row["count"] for row in counted}


def index_rules(rules: Iterable[UrlRule], counts: dict[str, int]) -> dict[str, list[UrlRule]]:
    """Rules by their rarest token; the key ``""`` holds rules that have none."""
    index: dict[str, list[UrlRule]] = {}
    for rule in rules:
        rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
        index.setdefault(rarest, []).append(rule)
    return index


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it has no ``://``."""
    parts = _PARTS.match(url or "")
    return (parts[1].translate(_LOWER), parts[2]) if parts else ("", "")


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = SITE_RULES + WORD_RULES) -> DataFrame:
    """``pages`` with the struct column ``judged``: host, path, site rule, word pattern and verdict."""
    index = index_rules(rules, token_counts(pages, rules))
    compiled = {rule: re.compile(rule.expression) for rule in rules}

    def judge(url: str | None) -> tuple:
        host, path = split_url(url)
        place = host + path
        tokens = {"", *_TOKEN.findall(place.translate(_LOWER))}
        fits = [rule for token in tokens for rule in index.get(token, ()) if compiled[rule].match(place)]
        best = max(fits, key=lambda rule: (rule.is_site, len(rule.name), rule.name), default=None)
        site, word = (best.name, None) if best and best.is_site else (None, best and best.name)
        return host, path, site, word, best.action if best else ALLOW

    @F.pandas_udf(_VERDICT)
    def judged(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(url) for url in urls], columns=["host", "path", "rule", "pattern", "verdict"],
                            dtype=object)

    return pages.withColumn("judged", judged(F.col("url")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every URL of the ``pages`` table: ``page_id, host, path, rule, verdict, pattern``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict",
                                    "judged.pattern")
