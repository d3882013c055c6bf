"""Judge URLs by pattern rules that are indexed by their rarest literal token.

A rule can only match a URL that holds all of the rule's literal tokens. So each rule is filed
under the one that the fewest URLs have. The tokens of a URL fetch its candidate rules, and only
their regular expressions run.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: An index of up to this many rules, some 20 MB, is sent to every executor; a longer one is shuffled.
BROADCAST_RULES = 100_000


@dataclass(frozen=True)
class UrlRule:
    """`pattern` is searched for in host and path; of the rules that match, the highest `rank` decides."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int
    by_host: bool


def _tokens(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.translate(str.maketrans(CAPITALS, SMALL)))


def host_rule(name: str, verdict: str) -> UrlRule:
    """For `host/path`: fits that host and its subdomains where the path starts like this. Longer ones win."""
    host, path = name.split("/", 1)
    tokens = _tokens(name)
    if re.search("[A-Za-z0-9]$", name):
        tokens = tokens[:-1]  # the URL's token may go on
    pattern = rf"\A(?:[^/]*\.)?{re.escape(host.lower())}/{re.escape(path)}"
    return UrlRule(name, verdict, pattern, tuple(tokens), 1000 + len(name), True)


def word_rule(word: str, verdict: str) -> UrlRule:
    """Fits hosts that have `word`, or several joined by dots or hyphens, between dots and hyphens. Longer ones win, and any host rule."""
    return UrlRule(word, verdict, rf"\A[^/]*(?<![a-z0-9]){re.escape(word)}(?![a-z0-9])", tuple(_tokens(word)), len(word), False)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased, and then up to `?`, `#` or the end."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://(.*)", 1), F.lit(""))
    return F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), CAPITALS, SMALL), F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def _rule_table(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """A row for each rule and token; a rule without one has the empty token."""
    # One literal for all rules; a column for each of their fields would take seconds to build.
    rows = F.from_json(
        F.lit(json.dumps([{**asdict(x), "tokens": x.tokens or ("",)} for x in rules])),
        "array<struct<name string, verdict string, pattern string, rank int, by_host boolean, tokens array<string>>>",
    )
    table = urls.sparkSession.range(1, numPartitions=1).select(F.inline(rows))
    return table.select("name", "verdict", "pattern", "rank", "by_host", F.explode("tokens").alias("token"))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], otherwise: str = "allow") -> DataFrame:
    """The deciding rule of every page's `url`.

    Returns one row per input row: page_id, url, host, path, rule (name of the deciding host rule, or
    null), word (name of the deciding word rule, or null) and verdict. URLs that no rule fits,
    also null ones and those without `://`, get `otherwise`. Of rules with equal rank the last
    by name decides. Only page_id and url are read.
    """
    host, path = host_and_path(F.col("url"))
    parted = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    if not rules:
        empty = F.lit(None).cast("string")
        return parted.select("*", empty.alias("rule"), empty.alias("word"), F.lit(otherwise).alias("verdict"))
    parted = parted.withColumn("place", F.concat("host", "path"))
    found = F.array_distinct(F.regexp_extract_all(F.translate("place", CAPITALS, SMALL), F.lit("([a-z0-9]+)"), 1))
    if not all(x.tokens for x in rules):
        found = F.array_append(found, "")
    tokens = parted.select("place").where("place != ''").distinct().select("place", F.explode(found).alias("token"))

    def sent(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if len(rules) <= BROADCAST_RULES else table

    table = _rule_table(pages, rules)
    seen = tokens.join(sent(table.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("n"))
    rarest = F.min_by(F.col("token"), F.struct(F.coalesce("n", F.lit(0)), "token")).alias("token")
    index = table.join(seen, "token", "left").groupBy("name", "verdict", "pattern", "rank", "by_host").agg(rarest)
    matched = tokens.join(sent(index), "token").where(F.expr("place rlike pattern"))
    best = matched.groupBy("place").agg(F.max(F.struct("rank", "name", "verdict", "by_host")).alias("best"))
    return parted.join(best, "place", "left").select(
        "page_id", "url", "host", "path", F.when(F.col("best.by_host"), F.col("best.name")).alias("rule"),
        F.when(~F.col("best.by_host"), F.col("best.name")).alias("word"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )
