"""URL filtering with explicit rules and with association rules mined from labelled URLs.

A URL becomes a set of tokens: the labels of its host, its path segments and
its query keys. FP-growth finds the token combinations that are frequent among
labelled URLs and lead to one verdict. Rules that a shorter rule already covers
as confidently are pruned. To judge a URL, the rules are looked up by token
through an inverted index; URLs with the same indexed tokens are judged once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.locate("://", url) if isinstance(url, str) else F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return host, path


def explicit_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``(verdict, host/path)`` rules that fits columns ``host`` and ``path``, as a struct, else null.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) & F.startswith(
            F.col("path"), F.lit(slash + path))
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: ``h:`` host labels, ``p:`` path segments, ``q:`` query keys."""
    host, path = host_and_path(url)
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    tagged = lambda tag, parts: F.transform(
        F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(tag), x))
    return F.array_distinct(F.concat(
        tagged("h:", F.split(host, r"\.")), tagged("p:", F.split(path, "/")),
        tagged("q:", F.transform(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1)))))


def mine_rules(
    labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.7, max_tokens: int = 3,
) -> DataFrame:
    """Rules ``(rule_id, tokens, verdict, confidence, support)`` from columns ``tokens`` and ``verdict``.

    Rows with a null verdict are left out. Tokens rarer than ``min_support``
    can't be in a rule and are dropped by FP-growth's first pass. A rule goes
    if a rule on some of its tokens has the same verdict and at least its
    confidence, so its number is bounded by the support, not by the input.
    """
    items = labelled.where("verdict is not null").select(
        F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = model.associationRules.where(
        F.startswith(F.element_at("consequent", 1), F.lit("verdict:")) & (F.size("antecedent") <= max_tokens)
    ).select(
        F.array_sort("antecedent").alias("tokens"),
        F.substr(F.element_at("consequent", 1), F.lit(len("verdict:") + 1)).alias("verdict"),
        "confidence", "support")
    found = rules.collect()
    best = {(frozenset(r["tokens"]), r["verdict"]): r["confidence"] for r in found}

    def covered(r) -> bool:
        tokens = r["tokens"]
        parts = [[t for i, t in enumerate(tokens) if mask >> i & 1] for mask in range(1, 2 ** len(tokens) - 1)]
        return any(best.get((frozenset(p), r["verdict"]), -1) >= r["confidence"] for p in parts)

    kept = sorted((r for r in found if not covered(r)), key=lambda r: (-r["confidence"], -r["support"], r["tokens"]))
    return labelled.sparkSession.createDataFrame(
        [(i, r["tokens"], r["verdict"], r["confidence"], r["support"]) for i, r in enumerate(kept)],
        "rule_id int, tokens array<string>, verdict string, confidence double, support double")


def match_rules(urls: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """Add ``mined_verdict`` and ``mined_rule`` (its tokens) to ``urls`` (needs ``tokens``).

    The most confident rule whose tokens the URL all has decides; where none
    has, the verdict is ``otherwise``.
    """
    index = rules.select("rule_id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    # Bounded by the support threshold of the rules.
    indexed = [r[0] for r in index.select("token").distinct().collect()]
    known = F.array_sort(F.array_intersect("tokens", F.array(*map(F.lit, indexed)).cast("array<string>")))
    urls = urls.withColumn("_known", known)
    hits = urls.select("_known").distinct().select(
        "_known", F.explode("_known").alias("token")).join(index, "token")
    matched = hits.groupBy("_known", "rule_id", "n").agg(F.count("*").alias("found")).where("found = n")
    decided = matched.groupBy("_known").agg(F.min("rule_id").alias("rule_id")).join(
        rules.select("rule_id", F.col("verdict").alias("_verdict"), F.col("tokens").alias("mined_rule")), "rule_id"
    ).drop("rule_id")
    return urls.join(decided, "_known", "left").withColumn(
        "mined_verdict", F.coalesce("_verdict", F.lit(otherwise))).drop("_known", "_verdict")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], **mining) -> DataFrame:
    """Judge every row of ``pages`` (needs ``page_id`` and ``url``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``: that of
    the longest explicit rule, else of the rules mined from the URLs that have
    one. Null and malformed URLs have no tokens and are allowed.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), url_tokens(F.col("url")).alias("tokens"))
    judged = parsed.select("*", explicit_rule(rules).alias("_explicit")).select(
        "page_id", "host", "path", "tokens", F.col("_explicit.rule").alias("rule"),
        F.col("_explicit.verdict").alias("verdict"))
    mined = mine_rules(judged, **mining)
    return match_rules(judged, mined).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "mined_verdict").alias("verdict"), "mined_rule")
