"""Filtering pages by their URLs.

A short list of rules decides the hosts and paths that it names.  For all other
URLs, FP-growth mines combinations of URL tokens (host labels, path segments,
query keys) from URLs with a known verdict; combinations that are frequent enough
and nearly always blocked, under several listed rules, become rules.  An inverted index from tokens to rules
finds those that a URL holds in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.columns import table

#: (host, path, verdict): a rule fits its host and all subdomains if the URL's
#: path starts with the rule's; the longest fitting rule decides.
LISTED_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
BLOCKED = "verdict=block"
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.8
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The host, A-Z lower-cased; empty for NULL or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def listed_rule(host: Column, path: Column, rules: tuple = LISTED_RULES) -> Column:
    """(rule, verdict) of the longest listed rule that fits, else NULL."""
    longest_first = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    return F.coalesce(
        *[
            F.when(
                ((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)),
                F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict")),
            )
            for h, p, verdict in longest_first
        ]
    )


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL; numbers say nothing and are left out."""
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)

    def marked(kind: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.concat(F.lit(kind), v))

    tokens = F.concat(
        marked("host=", F.split(url_host(url), r"\.")),
        marked("path=", F.split(url_path(url), "/")),
        marked("query=", F.transform(F.split(query, "&"), lambda q: F.substring_index(q, "=", 1))),
    )
    return F.array_distinct(F.filter(tokens, lambda t: ~t.rlike("=[0-9]*$")))


def listed_tokens(rules: tuple = LISTED_RULES) -> list[str]:
    """The tokens that the listed rules themselves consist of."""
    hosts = {f"host={label}" for host, _, _ in rules for label in host.split(".")}
    return sorted(hosts | {f"path={part}" for _, path, _ in rules for part in path.split("/") if part})


def held_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, tokens) for each distinct ``url`` and each rule whose tokens it
    holds in full."""
    index = rules.select("tokens", F.explode("tokens").alias("token"))
    held = urls.select("url").distinct().select("url", F.explode(url_tokens(F.col("url"))).alias("token"))
    hits = held.join(index, "token").groupBy("url", "tokens").agg(F.count(F.lit(1)).alias("n"))
    return hits.where(F.col("n") == F.size("tokens")).select("url", "tokens")


def mined_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    rules: tuple = LISTED_RULES,
) -> DataFrame:
    """``labelled``: (url, rule, blocked), with the listed rule that gave the
    verdict.  Returns (tokens, confidence, support) of the token combinations in
    at least ``min_support`` of the labelled URLs, of which at least
    ``min_confidence`` are blocked.

    All URLs under one listed rule share its verdict, so whatever else they have
    in common, such as a top-level domain or a language, would look like its
    reason.  The listed rules' own tokens are therefore left out, and a combination
    counts only if at least two listed rules, and ``min_confidence`` of all those
    it occurs under, block it."""
    known = labelled.where(F.col("url").isNotNull() & F.col("blocked").isNotNull())
    tokens = F.array_except(url_tokens(F.col("url")), F.array(*map(F.lit, listed_tokens(rules))))
    baskets = known.select(
        F.when(F.col("blocked"), F.array_append(tokens, F.lit(BLOCKED))).otherwise(tokens).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    mined = model.associationRules.where(F.col("consequent")[0] == BLOCKED).select(
        F.col("antecedent").alias("tokens"), "confidence", "support"
    )
    seen = held_rules(known, mined).join(known.select("url", "rule", "blocked").distinct(), "url")
    verdicts = seen.select("tokens", "rule", F.col("blocked").cast("int").alias("blocked")).distinct()
    general = verdicts.groupBy("tokens").agg(F.sum("blocked").alias("blocking"), F.avg("blocked").alias("share"))
    return mined.join(general.where((F.col("blocking") > 1) & (F.col("share") >= min_confidence)), "tokens", "left_semi")


def blocked_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values of ``urls`` that hold all tokens of a rule."""
    return held_rules(urls, rules).select("url").distinct()


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, listed rule and verdict for every page.  URLs under a listed
    rule teach the miner; the mined rules judge the rest, and what none of them
    blocks is allowed, NULL and malformed URLs included."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    pages = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    pages = pages.withColumn("listed", listed_rule(F.col("host"), F.col("path")))
    labelled = pages.where(F.col("listed").isNotNull()).select(
        "url", F.col("listed")["rule"].alias("rule"), (F.col("listed")["verdict"] == "block").alias("blocked")
    )
    blocked = blocked_urls(pages.where(F.col("listed").isNull()), mined_rules(labelled))
    judged = pages.join(blocked.withColumn("mined", F.lit("block")), "url", "left")
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("listed")["rule"].alias("rule"),
        F.coalesce(F.col("listed")["verdict"], F.col("mined"), F.lit("allow")).alias("verdict"),
    )
