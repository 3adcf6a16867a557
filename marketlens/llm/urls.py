"""Block and allow rules for web pages, carried over to their aliases, with DataFrame functions only.

A rule names a host and the start of a path. It fits that host and its subdomains, and the longest fitting rule
decides. A page that no rule fits may be another address of one that a rule blocks: addresses are equivalent if they
differ only in scheme, fragment or tracking parameters, or if a page declares another as its canonical address or
redirects to it. Connected components over these links form groups of aliases. A group with a blocked address is
blocked, unless another of its addresses is explicitly allowed: an allow rule takes precedence. Rules count for every
address of a group, also for those that pages only link to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.common import read_table
from marketlens.llm.components import connected_components

# Verdict, host and start of the path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/"))
TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|ref)=[^&]*&?"
CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REDIRECT = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_of(url: Column) -> Column:
    """The host of a url with ASCII capitals lowered; empty for null or a url without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The path of a url, without query and fragment; empty for null or a url without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """What equivalent urls have in common: host, path and query without tracking parameters."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.concat(host_of(url), path_of(url), F.regexp_replace(F.regexp_replace(query, TRACKING, ""), r"[?&]$", ""))


def with_rule(pages: DataFrame, rules: Sequence[tuple[str, str, str]], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``ruled``, the verdict of the longest rule that fits."""
    found = pages.withColumn("host", host_of(F.col(url))).withColumn("path", path_of(F.col(url)))
    chosen, ruled = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + host) & F.col("path").startswith(path)
        chosen, ruled = F.when(fits, F.lit(host + path)).otherwise(chosen), F.when(fits, verdict).otherwise(ruled)
    return found.withColumn("rule", chosen).withColumn("ruled", ruled)


def _without_dots(path: Column) -> Column:
    """The path with ``.`` and ``..`` segments resolved."""
    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    folder = F.when(path.rlike(r"/\.\.?$"), F.concat(path, F.lit("/"))).otherwise(path)
    parts = F.aggregate(F.split(F.substr(folder, F.lit(2)), "/"), F.array().cast("array<string>"), step)
    return F.when(path.rlike(r"/\.\.?(?:/|$)"), F.concat(F.lit("/"), F.array_join(parts, "/"))).otherwise(path)


def _declared(html: Column, url: Column, pattern: str) -> Column:
    """The url that a page names, resolved against the page's own; null if there is none or it isn't a web address."""
    target = F.regexp_extract(html, pattern, 1)
    site, path = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1), path_of(url)
    named, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"(?s)^(.*/)", 1))
    full = F.when(named == "", path).when(named.startswith("/"), named).otherwise(F.concat(folder, named))
    return (F.when(target == "", None).when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.contains("://"), target))
            .when(site != "", F.concat(site, _without_dots(full), rest)))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, key: str = "page_id",
                url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) for every row of ``pages``.

    Null urls and urls without ``://`` have no host, fit no rule, have no aliases and are allowed.
    """
    links = F.array(_declared(F.col(html), F.col(url), CANONICAL), _declared(F.col(html), F.col(url), REDIRECT))
    found = with_rule(pages, rules, url).select(
        key, "host", "path", "rule", "ruled", F.when(F.col("host") != "", address(F.col(url))).alias("address"))
    edges = (pages.where(F.col(html).rlike(r"(?i)canonical|refresh") & (host_of(F.col(url)) != ""))
             .select(address(F.col(url)).alias("a"), F.explode(F.array_distinct(links)).alias("target"))
             .where(F.col("target").isNotNull()).select("a", address(F.col("target")).alias("b")))
    groups = connected_components(edges)
    linked = groups.select(F.explode(F.array("node", "component")).alias("address")).distinct()
    linked = with_rule(linked.withColumn("full", F.concat(F.lit("http://"), "address")), rules, "full")
    # One row for each address, so a site with very many pages is not gathered anywhere.
    known = found.where("address is not null").select("address", "ruled").union(linked.select("address", "ruled"))
    known = known.groupBy("address").agg(
        F.max(F.when(F.col("ruled") == "allow", 2).when(F.col("ruled") == "block", 1).otherwise(0)).alias("best"),
        F.max(F.col("ruled").isNull()).alias("open"))
    placed = known.join(groups, known["address"] == groups["node"], "left").select(
        "address", "best", "open", F.coalesce("component", "address").alias("group"))
    blocked = placed.groupBy("group").agg(F.max("best").alias("best")).where("best = 1").select("group")
    aliases = placed.where("open").join(blocked, "group", "left_semi").select(F.col("address").alias("alias"))
    judged = found.join(aliases, found["address"] == aliases["alias"], "left")
    carried = F.when(F.col("alias").isNotNull(), "block").otherwise("allow")
    return judged.select(key, "host", "path", "rule", F.coalesce("ruled", carried).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return judge_pages(read_table(spark, root, "pages"))
