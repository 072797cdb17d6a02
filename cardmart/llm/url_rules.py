"""Judging page addresses by a rule list and by rules mined from it.

A list of hand-written rules allows or blocks hosts and paths. For addresses
that no rule fits, association rules are mined: the addresses that the list
does judge are labelled examples, FP-growth finds the combinations of address
tokens that go with one verdict, and those of enough support and confidence
become rules. Each address then looks its tokens up in an inverted index of
the mined rules, and the most confident rule that fits decides.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm.storage import read_table, stored

ALLOW, BLOCK = "allow", "block"

#: Host and path start -> verdict.
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest listed rule that fits: its host or a subdomain of it, and a path that starts with its path."""
    chain = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        of_host, slash, of_path = rule.partition("/")
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(slash + of_path)
        chain = F.when(fits, F.lit(rule)).otherwise(chain)
    return chain


def tokens(host: Column, path: Column) -> Column:
    """At most seven tokens of an address, which bounds the combinations that mining can find."""
    def named(name: str, value: Column) -> Column:
        return F.when(value != "", F.concat(F.lit(name + "="), value))

    found = F.array(
        named("top", F.substring_index(host, ".", -1)),
        named("domain", F.substring_index(host, ".", -2)),
        named("host", host),
        named("first", F.substring_index(host, ".", 1)),
        named("section", F.regexp_extract(path, r"^/([^/]+)/", 1)),
        named("ending", F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1)),
        named("depth", F.length(F.regexp_replace(path, "[^/]", "")).cast("string")),
    )
    return F.array_distinct(F.array_compact(found))


def mined_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> list[tuple[list[str], str, float]]:
    """Token combinations that go with a verdict, most confident first.

    ``labelled`` holds ``tokens`` and ``verdict``. A combination is dropped
    when a part of it is as confident. An address has at most 127 combinations
    of tokens, so at most 127 / ``min_support`` reach the driver.
    """
    if labelled.isEmpty():
        return []
    items = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict="), "verdict")).alias("items"))
    mined = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    wanted = mined.filter(F.col("consequent")[0].startswith("verdict=") & ~F.exists("antecedent", lambda x: x.startswith("verdict=")))
    found = [(sorted(r["antecedent"]), r["consequent"][0].partition("=")[2], r["confidence"]) for r in wanted.collect()]
    kept: dict[tuple[frozenset, str], float] = {}
    for combination, verdict, confidence in sorted(found, key=lambda r: (len(r[0]), r[0], r[1])):
        parts = [frozenset(combination) - {t} for t in combination]
        best = max((kept.get((p, verdict), 0.0) for p in parts), default=0.0)
        kept[frozenset(combination), verdict] = max(best, confidence)
        if confidence <= best:
            found.remove((combination, verdict, confidence))
    return sorted(found, key=lambda r: (-r[2], -len(r[0]), r[0]))


def mined_verdict(address_tokens: Column, rules: list[tuple[list[str], str, float]], otherwise: str = ALLOW) -> Column:
    """The verdict of the first mined rule whose tokens an address has all."""
    index: dict[str, list[int]] = defaultdict(list)
    uses = pd.Series([t for combination, _, _ in rules for t in combination], dtype=object).value_counts()
    for number, (combination, _, _) in enumerate(rules):
        index[min(combination, key=lambda t: (uses[t], t))].append(number)

    @F.pandas_udf("string")
    def judged(addresses: pd.Series) -> pd.Series:
        def verdict(own) -> str:
            own = set(own)
            fitting = (n for t in own for n in index.get(t, ()) if own.issuperset(rules[n][0]))
            return rules[best][1] if (best := min(fitting, default=-1)) >= 0 else otherwise

        return addresses.map(verdict)

    return judged(address_tokens)


def judged_urls(
    pages: DataFrame, rules: dict[str, str] = RULES, min_support: float = 0.01, min_confidence: float = 0.9
) -> DataFrame:
    """``page_id``, ``host``, ``path``, the listed ``rule`` that fits, if any, and the ``verdict``.

    Addresses that are null or have no ``://`` have no host and are allowed
    unless a mined rule says otherwise. Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = stored(parts.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "tokens", tokens(F.col("host"), F.col("path"))), "page-addresses")
    listed = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    mined = mined_rules(parts.filter("rule IS NOT NULL").select("tokens", listed.alias("verdict")), min_support, min_confidence)
    return parts.select("page_id", "host", "path", "rule", F.coalesce(listed, mined_verdict(F.col("tokens"), mined)).alias("verdict"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address."""
    return judged_urls(read_table(spark, folder, "pages").select("page_id", "url"))
