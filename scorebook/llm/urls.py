"""Judge URLs by allow and block rules, and their aliases with them.

A redirect or a canonical link says that two URLs are one resource. Connected
components over these links gather all aliases of a resource. A URL that no
rule fits takes the decision that rules make about its aliases; an explicit
allow among them comes before any block.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.columns import carried, with_carried
from scorebook.llm.components import connected_components
from scorebook.plans.staging import stage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Fits URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty for null or a text without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty where the host would be."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def resource_of(url: Column) -> Column:
    """Host, path and query: what names a resource, whatever its scheme."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(F.contains(url, F.lit("://")), F.concat(host_of(url), path_of(url), query))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as (verdict, rule), or null.

    Between equally long rules the first of ``rules`` counts.
    """
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    fitted = [F.when(((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path)),
                     F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.host + rule.path).alias("rule")))
              for rule in longest_first]
    return F.coalesce(*fitted, F.lit(None).cast("struct<verdict:string,rule:string>"))


def alias_links(pages: DataFrame) -> DataFrame:
    """Links (left, right) between the resources that pages declare to be one:
    the page's own and the target of its canonical link or immediate refresh.

    ``pages`` needs ``url`` and ``html``. Null values and pages without such a
    link give none.
    """
    def value(tag: Column, name: str) -> Column:
        quoted = F.regexp_extract(tag, rf"""(?is)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", 1)
        return F.btrim(quoted, F.lit("\"'"))

    def declared(tag: Column) -> Column:
        canonical = F.rlike(value(tag, "rel"), F.lit(r"(?i)(^|\s)canonical(\s|$)"))
        refresh = F.regexp_extract(value(tag, "content"), r"""(?i)url\s*=\s*['"]?([^'"]+)""", 1)
        return (F.when(canonical, value(tag, "href"))
                .when(F.lower(value(tag, "http-equiv")) == "refresh", refresh))

    tags = F.regexp_extract_all("html", F.lit(r"""(?is)(<(?:link|meta)\s[^<>"']*+(?:(?:"[^"]*+"|'[^']*+')[^<>"']*+)*+>)"""), F.lit(1))
    tagged = pages.select("url", F.explode(F.transform(tags, declared)).alias("target"))
    target = F.replace(F.trim("target"), F.lit("&amp;"), F.lit("&"))
    # Without a scheme a target is relative to the page.
    host, folder = host_of(F.col("url")), F.regexp_replace(path_of(F.col("url")), r"[^/]*$", "")
    whole = (F.when(F.contains("target", F.lit("://")), F.col("target"))
             .when(F.startswith("target", F.lit("//")), F.concat(F.lit(":"), F.col("target")))
             .when(F.startswith("target", F.lit("/")), F.concat(F.lit("://"), host, F.col("target")))
             .otherwise(F.concat(F.lit("://"), host, F.when(folder == "", F.lit("/")).otherwise(folder), F.col("target"))))
    return (tagged.select("url", target.alias("target")).where("target <> ''")
            .select(resource_of(F.col("url")).alias("left"), resource_of(whole).alias("right")).where("left <> right"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Allow or block each URL of ``pages``.

    Adds ``host``, ``path``, ``rule`` (the longest that fits, or null) and
    ``verdict``: the rule's; without one, allow if a rule allows an alias,
    block if one blocks an alias, else allow. ``links`` (left, right) connects
    resources as ``alias_links`` does; rules count for aliases that are no
    pages, too. ``pages`` needs ``url``; other columns stay, and one that has
    the name of an added column is replaced. A null URL or one without ://
    has an empty host and path and is allowed, as no rule fits it. An empty
    table gives an empty result.
    """
    aliases = stage(connected_components(links), "aliases")
    address = F.concat(F.lit("://"), F.col("node"))
    ruled = aliases.select("component", fitting_rule(host_of(address), path_of(address), rules)["verdict"].alias("verdict"))
    blocked = (ruled.groupBy("component").agg(F.max(F.col("verdict") == "allow").alias("allowed"),
                                              F.max(F.col("verdict") == "block").alias("blocked"))
               .where("blocked and not allowed"))
    blocked = aliases.join(blocked, "component").select(F.col("node").alias("resource"), "blocked")

    url = F.col("url")
    judged = carried(pages, resource_of(url).alias("resource"), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("fitting", fitting_rule(F.col("host"), F.col("path"), rules)).join(blocked, "resource", "left")
    verdict = F.coalesce("fitting.verdict", F.when(F.col("blocked"), F.lit("block")), F.lit("allow"))
    return with_carried(judged, "host", "path", F.col("fitting.rule").alias("rule"), verdict.alias("verdict"))
