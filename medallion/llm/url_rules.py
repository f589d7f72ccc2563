"""Judging urls by given rules and by rules mined from labelled urls.

Given rules name a host, with its subdomains, and the start of a path. Urls that
none of them fits are judged by association rules: combinations of url parts that
go along with a label are found size by size, and a join from url parts to rules
tells which rules a url meets. All of it runs as built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion.sources.tables import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
Z = 1.96  # standard deviations on either side of a 95% interval


def host_of(url: Column) -> Column:
    """The host in lower case; empty where the url is null or has no ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty where the url is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of the given rules, such as ``example.org/en/``, that fits; null if none does."""

    def fits(rule: str) -> Column:
        rule_host, slash, rule_path = rule.partition("/")
        on_host = (host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))
        return on_host & F.startswith(path, F.lit(slash + rule_path))

    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in ordered), F.lit(None).cast("string"))


def url_parts(url: Column) -> Column:
    """The parts of a url that rules are made of, each once: host and parent domains, path words, names in the query.

    Numbers say nothing about other urls and are left out.
    """
    host = F.split(host_of(url), r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.size(host)), lambda i: F.concat(F.lit("host:"), F.array_join(F.slice(host, i, F.size(host)), "."))
    )
    words = F.regexp_extract_all(path_of(url), F.lit(r"[^/0-9._-]+"), F.lit(0))
    names = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    tagged = F.concat(
        domains,
        F.transform(words, lambda word: F.concat(F.lit("path:"), word)),
        F.transform(names, lambda name: F.concat(F.lit("query:"), name)),
    )
    return F.array_distinct(tagged)


def mine_block_rules(labelled: DataFrame, url: str = "url", blocked: str = "blocked", confidence: float = 0.5) -> DataFrame:
    """Combinations of url parts that go along with blocked urls: ``rule``, ``parts``, ``anchor``, ``confidence``.

    The share of blocked ones among the urls with these parts must be at least
    ``confidence`` beyond doubt: the lower end of its 95% interval counts, so a few
    urls prove nothing. A rule that a part of it implies with the same confidence or
    more is left out. ``anchor`` is the rarest part of a rule. Rows with a null label
    are left out; without labels there are no rules.

    All parts of all urls are combined, with one more part in each round. A combination
    grows no further where no larger one can be a rule of its own: if it is in too few
    blocked urls, if all urls that have it are blocked, or if it is in the same urls as
    a part of it. The time depends on how many combinations are left.
    """
    parts = url_parts(F.col(url)).alias("url_parts")
    urls = labelled.where(F.col(blocked).isNotNull()).groupBy(parts).agg(F.count("*").alias("seen"), F.count_if(blocked).alias("hits"))
    urls = stage(urls.withColumn("id", F.monotonically_increasing_id()), "labelled-urls")
    least_urls = math.ceil(Z**2 * confidence / (1 - confidence))  # if all of them are blocked
    totals = [F.sum("seen").alias("seen"), F.sum("hits").alias("hits")]

    share, doubt = F.col("hits") / F.col("seen"), Z**2 / F.col("seen")  # of Wilson's interval
    least = (share + doubt / 2 - F.sqrt(doubt * (share * (1 - share) + doubt / 4))) / (1 + doubt)
    is_rule = (least >= confidence) & (share > F.col("implied"))

    def judged(counted: DataFrame) -> DataFrame:
        """Tells rules from other combinations; ``implied`` is the highest confidence of a rule within each."""
        implied = F.when(is_rule, share).otherwise(F.col("implied")).alias("implied")
        return stage(counted.select("parts", "anchor", "seen", "hits", share.alias("confidence"), is_rule.alias("is_rule"), implied), "url-rules")

    held = urls.select("id", "seen", "hits", F.explode("url_parts").alias("part"))
    single = held.groupBy("part").agg(*totals).where(F.col("hits") >= least_urls)
    found = judged(single.select(F.array("part").alias("parts"), F.struct("seen", "part").alias("anchor"), "seen", "hits", F.lit(0.0).alias("implied")))
    rules, inside = found.where("is_rule"), held.select("id", "seen", "hits", F.array("part").alias("parts"))
    while not (growing := found.where("hits < seen")).isEmpty():
        # Two combinations in a url that differ in their last part only make a larger one.
        inside = inside.select("id", "seen", "hits", "parts").join(growing.select("parts", "anchor"), "parts")
        head = F.slice("parts", 1, F.size("parts") - 1).alias("head")
        inside = stage(inside.select("id", "seen", "hits", "anchor", head, F.element_at("parts", -1).alias("last")), "url-combinations")
        other = inside.select("id", "head", F.col("last").alias("next"), F.col("anchor").alias("next_anchor"))
        inside = inside.join(other, ["id", "head"]).where("last < next")
        inside = inside.select("id", "seen", "hits", F.concat("head", F.array("last", "next")).alias("parts"), F.least("anchor", "next_anchor").alias("anchor"))
        counted = inside.groupBy("parts").agg(*totals, F.min("anchor").alias("anchor")).where(F.col("hits") >= least_urls)
        smaller = F.explode(F.transform("parts", lambda part: F.array_remove("parts", part))).alias("smaller")
        within = growing.select(F.col("parts").alias("smaller"), F.col("seen").alias("seen_within"), "implied")
        checked = counted.select("*", smaller).join(within, "smaller").groupBy("parts", "anchor", "seen", "hits")
        checked = checked.agg(F.count("*").alias("n"), F.min("seen_within").alias("seen_within"), F.max("implied").alias("implied"))
        found = judged(checked.where((F.col("n") == F.size("parts")) & (F.col("seen") < F.col("seen_within"))))
        rules = rules.unionByName(found.where("is_rule"))
    return rules.select(F.xxhash64("parts").alias("rule"), "parts", F.col("anchor.part").alias("anchor"), "confidence")


def blocked_by_rules(urls: DataFrame, rules: DataFrame, url: str = "url", result: str = "rule_confidence") -> DataFrame:
    """Adds the highest confidence among the mined rules that each url meets; 0 if it meets none.

    Each distinct url is joined by its parts with the rules that have one of them as
    their anchor. The number of rules may grow with the number of hosts.
    """
    key = F.coalesce(F.col(url), F.lit(""))
    parts = url_parts(F.col("_url"))
    best = (
        urls.select(key.alias("_url"))
        .distinct()
        .select("_url", F.explode(parts).alias("anchor"))
        .join(rules.select("anchor", "parts", "confidence"), "anchor")
        .where(F.size(F.array_except("parts", parts)) == 0)
        .groupBy("_url")
        .agg(F.max("confidence").alias("_best"))
    )
    joined = urls.join(best, key == F.col("_url"), "left")
    return joined.withColumn(result, F.coalesce("_best", F.lit(0.0))).drop("_url", "_best")


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: Mapping[str, str], url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to each url.

    ``rules`` maps given rules to their verdict, which stands. Other urls are blocked
    if they meet a rule mined from ``labelled`` (``url``, ``blocked``), else allowed.
    """
    if clash := set(urls.columns) & {"host", "path", "rule", "verdict", "rule_confidence", "_url", "_best"}:
        raise ValueError(f"columns {sorted(clash)} exist already")
    judged = blocked_by_rules(urls, mine_block_rules(labelled), url)
    judged = judged.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    given = F.coalesce(*(F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()))
    mined = F.when(F.col("rule_confidence") > 0, F.lit("block")).otherwise(F.lit("allow"))
    return judged.withColumn("verdict", F.coalesce(given, mined))
