"""URL filters: given rules for hosts and paths, then rules learned from labelled pages.

Learned rules are combinations of URL tokens that occur almost only on unwanted
pages. FP-growth mines them; those with too few pages or too little confidence are
dropped. The rest are indexed under their rarest token, so a URL is compared only
with rules that share a rare token with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A rule needs this many labelled pages, and this share of them unwanted.
MIN_PAGES = 20
MIN_CONFIDENCE = 0.9

_UNWANTED = "unwanted"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z as a-z; empty for a null or other text."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty for a null or other text."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule like ``example.com/news/`` fits its host and all subdomains, where the
    path starts with the rule's path.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        same = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(same & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL: labels of its host, words of its path, names of its query fields; no numbers."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    found = F.concat(
        F.transform(F.split(url_host(url), r"\."), lambda t: F.concat(F.lit("host "), t)),
        F.transform(F.regexp_extract_all(F.lower(url_path(url)), F.lit(r"[^/._\d\s-]+"), F.lit(0)), lambda t: F.concat(F.lit("path "), t)),
        F.transform(F.regexp_extract_all(F.lower(query), F.lit(r"(?:^|&)([^=&]+)"), F.lit(1)), lambda t: F.concat(F.lit("query "), t)),
    )
    return F.array_distinct(F.coalesce(found, F.array().cast("array<string>")))


def learned_rules(labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations (``tokens``) that mark unwanted pages, each with its rarest ``token`` and ``confidence``.

    ``labelled`` has ``url`` and ``unwanted``; rows with a null in either are left
    out. Fewer than ``min_pages`` such rows give no rules.
    """
    known = labelled.filter(F.col("url").isNotNull() & F.col("unwanted").isNotNull())
    items = known.select(F.concat(url_tokens(F.col("url")), F.when(F.col("unwanted"), F.array(F.lit(_UNWANTED))).otherwise(F.array().cast("array<string>"))).alias("items"))
    total = items.count()
    if total < min_pages:
        return labelled.sparkSession.createDataFrame([], "tokens array<string>, token string, confidence double")
    model = FPGrowth(minSupport=min_pages / total, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.filter(F.col("consequent")[0] == _UNWANTED).select(F.col("antecedent").alias("tokens"), "confidence")
    pages = model.freqItemsets.filter(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    each = rules.withColumn("token", F.explode("tokens")).join(pages, "token")
    rarest = F.min(F.struct("freq", "token"))["token"].alias("token")
    return each.groupBy("tokens").agg(rarest, F.first("confidence").alias("confidence"))


def matched_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``url`` values that hold all tokens of a learned rule."""
    tokens = urls.select("url").distinct().select("url", url_tokens(F.col("url")).alias("has"))
    met = tokens.select("url", "has", F.explode("has").alias("token")).join(rules.select("tokens", "token"), "token")
    return met.filter(F.size(F.array_except("tokens", "has")) == 0).select("url").distinct()


def judge_urls(pages: DataFrame, labelled: DataFrame, block: Sequence[str], allow: Sequence[str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of each row of ``pages``.

    The longest rule of ``block`` and ``allow`` that fits decides. A URL that none
    fits is blocked if a rule learned from ``labelled`` matches it. Null, empty and
    other texts without ``://`` have an empty host and path and are allowed;
    repeated rows are judged alike.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*block, *allow]))
    open_urls = judged.filter(F.col("rule").isNull() & (F.col("host") != "")).select("url")
    learned = matched_urls(open_urls, learned_rules(labelled)).withColumn("learned", F.lit(True))
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(list(block))).otherwise(F.coalesce("learned", F.lit(False)))
    verdict = F.when(blocked, "block").otherwise("allow").alias("verdict")
    return judged.join(learned, "url", "left").select("page_id", "host", "path", "rule", verdict)
