"""Allow and block rules for web pages, carried over to a page's other addresses.

A blocked page often stays reachable under another address that redirects to
it or names it as canonical. Addresses tied by such links form components; a
page that no rule fits is blocked when a rule blocks another address of its
component, unless a rule allows one, since an explicit allow has precedence.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwork.llm.components import connected_components
from stackwork.llm.workspace import Workspace

_CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """The url without its scheme and fragment; null where there is no host."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.when(url_host(url) != "", F.concat(url_host(url), url_path(url), query))


def _target(url: Column, html: Column) -> Column:
    """The absolute url that a page redirects to or calls canonical; null for none."""
    canonical = F.regexp_extract(F.regexp_extract(html, _CANONICAL, 0), r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, _REFRESH, 0), r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    link = F.when(refresh != "", refresh).otherwise(canonical)
    return F.when(F.instr(link, "://") > 0, link).when(
        link.startswith("//"), F.concat(F.lit("http:"), link)).when(
        link.startswith("/"), F.concat(F.lit("http://"), url_host(url), link))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a domain above ``host``, and the start of ``path``.

    ``rules`` is a hand-kept list of 'host/path' with 'allow' or 'block'; of
    equally long rules an allow comes first.
    """
    fit = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), rules[r] == "allow", r)):
        name, slash, start = rule.partition("/")
        here = F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + start)
        fit = F.when(here, F.lit(rule)).otherwise(fit)
    return fit


def _verdict(rule: Column, rules: dict[str, str]) -> Column:
    return F.when(rule.isin([r for r, v in rules.items() if v == "block"]), "block").when(rule.isNotNull(), "allow")


def judge_pages(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url, html).

    The verdict is that of the fitting rule; without one it comes from the
    page's component, and a page that nothing speaks against is allowed. Null
    or malformed urls have no host and are allowed; repeated rows are judged
    alike; an empty table gives an empty table.
    """
    work = Workspace(pages.sparkSession, "urls")
    url, target = pages["url"], _target(pages["url"], pages["html"])
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"),
                          _address(url).alias("address"), target.alias("target"))
    judged = work.save(judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)))
    links = judged.where("address is not null and target is not null").select(
        "address", _address(F.col("target")).alias("alias"),
        fitting_rule(url_host(F.col("target")), url_path(F.col("target")), rules).alias("alias_rule"), "rule")
    classes = work.save(connected_components(work, links.select(F.col("address").alias("a"), F.col("alias").alias("b"))))
    ruled = links.select("address", "rule").union(links.select("alias", "alias_rule")).where("rule is not null").distinct()
    votes = ruled.join(classes, ruled["address"] == classes["node"]).groupBy("component").agg(
        F.min(_verdict(F.col("rule"), rules)).alias("inherited"))  # 'allow' sorts before 'block'
    inherited = classes.join(votes, "component").select(F.col("node").alias("address"), "inherited")
    return judged.join(inherited, "address", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce(_verdict(F.col("rule"), rules), "inherited", F.lit("allow")).alias("verdict"))
