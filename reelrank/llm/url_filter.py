"""URL verdicts by rules, with block decisions passed on to aliases.

Redirects and canonical links say that two addresses lead to one page. The
addresses they connect form components; a block decision for one address holds for all
of its component, except for those that a rule of their own allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import ascii_lower, saved

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_links(pages: DataFrame) -> DataFrame:
    """Address pairs ``source``-``target`` that ``pages`` declare to be one page.

    A page names its canonical address or the one it moves on to in its markup. An address
    without its query, fragment and closing slash is an alias as well, whatever the scheme.
    """
    plain = F.concat(F.lit("https://"), host_of("url"), F.regexp_replace(path_of("url"), "/+$", ""))
    targets = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1), plain)
    named = pages.where(host_of("url") != "").select(F.col("url").alias("source"), F.explode(targets).alias("target"))
    return named.where("target like '%://%'")


def own_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``host``, ``path``, and the ``rule`` and ``decision`` of the longest rule that fits, if any.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains, if the address's
    path starts with the rule's. Rules meet the distinct hosts first, so a host with a large
    share of the addresses is matched once. Of equally long rules, ``allow`` comes first.
    """
    parsed = urls.select("url", host_of("url").alias("host"), path_of("url").alias("path"))
    parts = "split(host, '[.]')"
    suffixes = F.expr(f"transform(sequence(1, size({parts})), i -> array_join(slice({parts}, i, size({parts})), '.'))")
    given = rules.select(
        F.col("host").alias("suffix"),
        F.struct(
            (F.length("host") + F.length("path")).alias("size"),
            (F.col("verdict") == "allow").alias("allows"),
            F.concat("host", "path").alias("rule"),
            F.col("path").alias("path"),
            F.col("verdict").alias("decision"),
        ).alias("given"),
    )
    hosts = parsed.select("host").distinct().withColumn("suffix", F.explode(suffixes))
    fitting = hosts.join(given, "suffix").groupBy("host").agg(F.collect_list("given").alias("given"))
    best = F.expr("array_max(filter(given, g -> startswith(path, g.path)))")
    return parsed.join(fitting, "host", "left").withColumn("best", best).select(
        "url", "host", "path", "best.rule", "best.decision"
    )


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``component`` for every page.

    ``redirects`` has ``source`` and ``target`` addresses, which need not be pages. The verdict is that of the
    longest rule that fits; without one it is ``block`` if an address that redirects or canonical
    links connect to the page is blocked, else ``allow``. A null or malformed url has an empty host and
    path and no aliases, and is allowed. Repeated pages are judged alike.
    """
    known = pages.select("page_id", "url", "html")
    links = saved(page_links(known).union(redirects.select("source", "target")).where("source <> target").distinct(), "aliases")
    components = saved(connected_components(links.toDF("a", "b")), "components").toDF("url", "component")
    blocked = own_rules(components.select("url"), rules).where("decision = 'block'").join(components, "url")
    spread = components.join(blocked.select("component").distinct().withColumn("inherits", F.lit(True)), "component", "left")
    own = own_rules(known.select("url").where("url is not null").distinct(), rules)
    judged = own.join(spread, "url", "left").withColumn(
        "verdict", F.coalesce("decision", F.when(F.col("inherits"), "block"), F.lit("allow"))
    )
    empty = F.lit("")
    return known.select("page_id", "url").join(judged, "url", "left").select(
        "page_id",
        F.coalesce("host", empty).alias("host"),
        F.coalesce("path", empty).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        "component",
    )
