"""Allow and block rules for web addresses, carried over to the addresses that lead to the same page.

A rule names a host and the beginning of a path. It fits the host itself and all its
subdomains; of several rules that fit, the longest decides. Addresses that redirects
and canonical links connect are aliases of one page: an address that no rule fits is
blocked when a rule blocks one of its aliases, unless a rule allows another alias.
An address's own rule always comes before its aliases'.

An address is host and path; scheme, query and fragment don't count. Missing urls and
urls without ``://`` have an empty host and path, no rule fits them, and they have no
aliases. All work is joins and aggregations on addresses: an address that millions of
pages share is judged once, and a component of any size is followed by its edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.storage import materialise

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?\s*canonical\b[^>]*>"
REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?\s*refresh\b[^>]*>"
HREF = r"(?is)\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"
REFRESH_URL = r"(?is)\burl\s*=\s*[\"']?([^\"'>\s]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def page_key(host: Column, path: Column) -> Column:
    """16 bytes for an address; null where there is no host."""
    return F.when(host != "", F.unhex(F.md5(F.concat(host, F.lit("\n"), path))))


def resolve(link: Column, base: Column) -> Column:
    """The full url of a link on the page ``base``."""
    scheme, site = F.regexp_extract(base, r"(?s)^(.*?:)//", 1), F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_replace(path_of(base), r"[^/]*$", "")
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link).when(link.startswith("//"), F.concat(scheme, link))
            .when(link.startswith("/"), F.concat(site, link))
            .when(link.rlike(r"^[?#]") | (link == ""), F.concat(site, path_of(base), link))
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link)))


def declared_aliases(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``from_url`` and ``to_url`` of the canonical links and refresh redirects that pages declare."""
    html, url = F.regexp_replace(html_col, r"(?s)<!--.*?-->", ""), F.col(url_col)
    canonical, refresh = F.regexp_extract(html, CANONICAL_TAG, 0), F.regexp_extract(html, REFRESH_TAG, 0)
    href = F.concat(*(F.regexp_extract(canonical, HREF, k) for k in (1, 2, 3)))
    links = F.array(F.when(canonical.rlike(HREF), href), F.when(refresh != "", F.regexp_extract(refresh, REFRESH_URL, 1)))
    declared = F.col(html_col).rlike(r"(?i)\b(canonical|refresh)\b")
    return pages.filter(declared & url.isNotNull()).select(url.alias("from_url"), F.explode(links).alias("_link")).filter(
        "_link != ''").select("from_url", resolve(F.trim(F.replace("_link", F.lit("&amp;"), F.lit("&"))), F.col(
            "from_url")).alias("to_url"))


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``key``, ``rule`` and ``verdict`` of the longest rule that fits each address (``key``, ``host``, ``path``).

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). Every address is looked up once per ending of
    its host and per length that paths of that host's rules have, so a host may have any number of rules. Of equally
    long rules that with the longer host decides, and of one rule with both verdicts, allow.
    """
    rules = rules.filter("host is not null and path is not null and verdict in ('allow', 'block')").select(
        F.translate("host", UPPER, LOWER).alias("_host"), F.col("path").alias("_start"), "verdict").groupBy(
        "_host", "_start").agg(F.min("verdict").alias("verdict"))
    sizes = rules.groupBy("_host").agg(F.collect_set(F.length("_start")).alias("_sizes"))
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(
        F.slice(labels, k, F.size(labels)), "."))
    starts = addresses.select("key", "path", F.explode(endings).alias("_host")).join(sizes, "_host").select(
        "key", "path", "_host", F.explode("_sizes").alias("_size")).filter(F.length("path") >= F.col("_size")).select(
        "key", "_host", F.substring("path", F.lit(1), F.col("_size")).alias("_start"))
    rule = F.concat("_host", "_start")
    return starts.join(rules, ["_host", "_start"]).groupBy("key").agg(F.max(F.struct(
        F.length(rule).alias("size"), F.length("_host").alias("host"), rule.alias("rule"), "verdict")).alias("_best")).select(
        "key", "_best.rule", "_best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides (host and path; null: none) and ``verdict``.

    ``aliases`` has ``from_url`` and ``to_url``. Without a rule of its own, an address is blocked if an alias is and
    none is allowed by rule; all others are allowed.
    """
    address = lambda url: (page_key(host_of(url), path_of(url)).alias("key"), host_of(url).alias("host"),
                           path_of(url).alias("path"))
    ends = [F.col(c) for c in ("from_url", "to_url")]
    addresses = materialise(pages.select(*address(F.col(url_col))).unionByName(aliases.select(*address(ends[0]))).unionByName(
        aliases.select(*address(ends[1]))).filter("key is not null").distinct(), "addresses")
    ruled = materialise(fitting_rules(addresses, rules), "ruled-addresses")
    members = connected_components(aliases.select(*(page_key(host_of(url), path_of(url)).alias(c)
                                                    for url, c in zip(ends, "ab"))).filter("a != b"))
    blocked = members.join(ruled, F.col("node") == F.col("key")).groupBy("component").agg(
        F.min("verdict").alias("verdict")).filter("verdict = 'block'").select("component")
    by_alias = members.join(blocked, "component").select(F.col("node").alias("key"), F.lit(None).cast("string").alias(
        "rule"), F.lit("block").alias("verdict")).join(ruled, "key", "left_anti")
    decided = ruled.unionByName(by_alias).select(F.col("key").alias("_key"), F.col("rule").alias("_rule"),
                                                 F.col("verdict").alias("_verdict"))
    new = {"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col)), "rule": F.col("_rule"),
           "verdict": F.coalesce("_verdict", F.lit("allow"))}
    kept = [F.col(c) for c in pages.columns if c not in new]
    rows = pages.withColumn("_key", page_key(new["host"], new["path"])).join(decided, "_key", "left")
    return rows.select(*kept, *(column.alias(c) for c, column in new.items()))
