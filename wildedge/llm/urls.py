"""Filtering web pages by address, with reputations that spread over links.

Rules allow or block a host, its subdomains and what lies under a path there. Pages
that no rule covers are judged by their host. Hosts with pages that rules allow are
trusted, those with pages that rules block are not. Trust flows along links, as a good
host rarely links to bad ones; distrust flows against them, to hosts that link to bad
ones. Both are personalised PageRanks over the links between hosts.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildedge.storage import stored

ADDRESS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\bhref\s{0,9}=\s{0,9}["']?\s{0,9}(?:https?:)?//([^/?#"'\s>]+)"""
MOST_RULES = 1_000_000
ALLOW, BLOCK = "allow", "block"


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host(url: Column) -> Column:
    """What stands between the first "://" and the path, in lower case; empty if there is none."""
    return F.coalesce(_lower(F.regexp_extract(url, ADDRESS, 1)), F.lit(""))


def path(url: Column) -> Column:
    """What stands between the host and the query or fragment; empty if there is no host."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def linked_hosts(html: Column) -> Column:
    """Distinct hosts that the full addresses in a page's links name."""
    return F.coalesce(F.array_distinct(F.transform(F.regexp_extract_all(html, F.lit(LINK), 1), _lower)), F.array().cast("array<string>"))


class RuleBook:
    """Finds the longest rule for an address.

    Rules are texts such as ``example.com/en/``. One fits its host and all subdomains,
    for paths that start with its own. They are held in memory by every task, so there
    may be a million at most.
    """

    def __init__(self, rules: Mapping[str, str]):
        if len(rules) > MOST_RULES:
            raise ValueError(f"{len(rules)} rules are more than the {MOST_RULES} that fit in memory")
        self.verdicts = dict(rules)
        self.lengths: dict[str, set[int]] = {}
        for rule, verdict in rules.items():
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(f"rule {rule!r} says {verdict!r}, not {ALLOW} or {BLOCK}")
            name = rule.partition("/")[0]
            self.lengths.setdefault(name, set()).add(len(rule) - len(name))

    def find(self, name: str, where: str) -> str | None:
        """The longest rule for a host and path; of equally long ones, that with the longer host."""
        best, at = None, 0
        while True:
            own = name[at:]
            for length in self.lengths.get(own, ()):
                rule = own + where[:length]
                if length <= len(where) and rule in self.verdicts and (best is None or len(rule) > len(best)):
                    best = rule
            at = name.find(".", at) + 1
            if not at:
                return best


def matching_rule(name: Column, where: Column, rules: Mapping[str, str]) -> Column:
    """The rule for a host and path, and what it says; both null if there is none."""
    book = RuleBook(rules)

    @F.pandas_udf("rule string, verdict string")
    def find(names: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = list(map(book.find, names, paths))
        return pd.DataFrame({"rule": pd.Series(found, dtype="object"),
                             "verdict": pd.Series(list(map(book.verdicts.get, found)), dtype="object")})

    return find(name, where)


def spread(seeds: DataFrame, links: DataFrame, *, damping: float = 0.85, rounds: int = 20) -> DataFrame:
    """Trust and distrust of hosts: host, trust, distrust.

    ``seeds`` has host, trust and distrust to start with; ``links`` has distinct pairs of
    host and to. In each round a host passes ``damping`` of the trust that it just got on
    to the hosts it links to, in equal parts, and of the distrust to those that link to it.
    """
    ways = links.select(F.lit(True).alias("good"), "host", "to").unionAll(
        links.select(F.lit(False).alias("good"), F.col("to").alias("host"), F.col("host").alias("to")))
    parts = ways.groupBy("good", "host").agg((F.lit(damping) / F.count("*")).alias("part"))
    moved = stored(seeds.select("host", F.lit(True).alias("good"), F.col("trust").alias("mass")).unionAll(
        seeds.select("host", F.lit(False).alias("good"), F.col("distrust").alias("mass"))).where("mass > 0"), "reputation")
    total = moved
    if not links.isEmpty():
        ways = stored(ways.join(parts, ["good", "host"]), "ways")
        for _ in range(rounds):
            moved = stored(moved.join(ways, ["good", "host"]).groupBy(F.col("to").alias("host"), "good").agg(
                F.sum(F.col("mass") * F.col("part")).alias("mass")), "reputation")
            total = total.unionAll(moved)
    return total.groupBy("host").agg(F.sum(F.when(F.col("good"), F.col("mass")).otherwise(0.0)).alias("trust"),
                                     F.sum(F.when(F.col("good"), 0.0).otherwise(F.col("mass"))).alias("distrust"))


def judge_pages(pages: DataFrame, rules: Mapping[str, str], *, least: float = 0.5, damping: float = 0.85,
                rounds: int = 20) -> DataFrame:
    """Allow or block every page of ``pages`` (page_id, url, html) by its address.

    Returns page_id, host, path, rule (the longest that fits, else null) and verdict. A
    page without a rule is blocked if its host's distrust is above its trust by ``least``
    or more. A host starts with the share of its pages that rules allow as trust, and of
    those that they block as distrust; two more pages without a rule are counted, so that
    a page or two decide nothing. Hosts that neither have such pages nor links to or from
    those that do are allowed. A url that is null or holds no "://" has an empty host,
    which has no reputation. Links inside a host, and repeated links, add nothing.
    """
    url = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ruled = url.withColumn("r", matching_rule(F.col("host"), F.col("path"), rules)).select("page_id", "host", "path", "r.*")
    known = ruled.where("host <> ''")
    seeds = known.groupBy("host").agg(*((F.count_if(F.col("verdict") == says) / (F.count("*") + 2)).alias(name)
                                        for says, name in ((ALLOW, "trust"), (BLOCK, "distrust"))))
    links = stored(pages.select(host(F.col("url")).alias("host"), F.explode(linked_hosts(F.col("html"))).alias("to")).where(
        "host <> '' and host <> to").distinct(), "links")
    bad = spread(seeds, links, damping=damping, rounds=rounds).where(F.col("distrust") - F.col("trust") >= least).select("host")
    return ruled.join(bad.withColumn("bad", F.lit(True)), "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.when(F.col("bad"), BLOCK).otherwise(ALLOW)).alias("verdict"))
