"""Allow and block rules for web addresses, carried over to addresses that lead to one another.

Redirects and canonical links make addresses equivalent. A page that no rule fits is blocked if an
equivalent address is blocked by rule and none is allowed by rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frothguard.llm.components import connected_components
from frothguard.llm.storage import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
# Character references that addresses in attributes use, "&amp;" last so that nothing is decoded twice.
REFERENCES = ((r"&#0*47;|&#[xX]0*2[fF];|&sol;", "/"), (r"&#0*61;|&#[xX]0*3[dD];|&equals;", "="), (r"&#0*38;|&#[xX]0*26;|&amp;", "&"))


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def address_id(url: Column) -> Column:
    """One number for all spellings of an address: scheme, fragment and a final slash don't matter."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(host_of(url) != "", F.xxhash64(host_of(url), F.regexp_replace(rest, r"/$", "")))


def without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    steps = F.split(path, "/")
    last = F.element_at(steps, -1)
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    taken = F.aggregate(
        steps, F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", up(done)).when(step == ".", done).otherwise(F.concat(done, F.array(step))),
    )
    return F.when(path.rlike(r"(?:^|/)\.\.?(?:/|$)"), F.concat(F.array_join(taken, "/"), F.when(last.isin(".", ".."), "/").otherwise(""))).otherwise(path)


def resolved(link: Column, base: Column) -> Column:
    """A link's full address as seen from the page ``base``; null for an empty link and one that leads to no host."""
    site = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    own, rest = F.regexp_extract(link, r"(?s)^([^?#]*)", 1), F.regexp_extract(link, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.concat(F.lit("/"), F.regexp_replace(F.regexp_replace(path_of(base), r"[^/]*$", ""), "^/", ""))
    return (
        F.when(link.rlike(SCHEME + "//"), link)
        .when((link == "") | link.rlike(SCHEME), F.lit(None))
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(own == "", F.concat(site, path_of(base), rest))
        .when(link.startswith("/"), F.concat(site, without_dots(own), rest))
        .otherwise(F.concat(site, without_dots(F.concat(folder, own)), rest))
    )


def decoded(link: Column) -> Column:
    for pattern, sign in REFERENCES:
        link = F.regexp_replace(link, pattern, sign)
    return link


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target): the canonical link and the refresh redirect that pages declare."""
    found = F.array(*[resolved(decoded(F.regexp_extract(html, p, 1)), F.col(url)) for p in (CANONICAL, REFRESH)])
    return pages.select(F.col(url).alias("source"), F.explode(found).alias("target")).where("target IS NOT NULL")


def judge_urls(spark: SparkSession, pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block).

    ``links(source, target)`` holds redirects and canonical links between addresses. The longest
    fitting rule decides; without one, equivalent addresses do: an explicit allow among them outweighs
    any block, and pages that nothing speaks about are allowed. Null addresses and those without
    ``://`` have an empty host and path. Repeated rows are judged alike. ``rules`` is a short list that
    becomes part of the plan. Columns of the names that are added are replaced.
    """
    scratch = Scratch(spark, "url-filter")
    verdict = lambda c: fitting_rule(host_of(c), path_of(c), rules).verdict
    ends = scratch.keep(
        links.select(
            address_id(F.col("source")).alias("a"), address_id(F.col("target")).alias("b"),
            verdict(F.col("source")).alias("verdict_a"), verdict(F.col("target")).alias("verdict_b"),
        )
    )
    roots = connected_components(spark, ends.select("a", "b"), scratch)
    known = ends.select("a", "verdict_a").unionAll(ends.select("b", "verdict_b")).toDF("node", "own").where("own IS NOT NULL").distinct()
    # addresses that only pages mention carry no links, so they can't pass a decision on
    decided = known.join(roots, "node").groupBy("root").agg(F.bool_or(F.col("own") == "allow").alias("allowed"))
    blocked = roots.join(decided.where("NOT allowed"), "root").select("node", F.lit("block").alias("passed"))

    made = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c not in made]
    # the caller's columns travel as one, so none of their names can clash
    rows = pages.select(F.struct(*kept).alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), address_id(F.col(url)).alias("node"))
    rows = rows.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)).join(blocked, "node", "left")
    return rows.select(
        *[F.col("row").getField(c).alias(c) for c in kept], "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "passed", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the address of every page."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return judge_urls(spark, pages.select("page_id", "url"), page_links(pages)).drop("url")
