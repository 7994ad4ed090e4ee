"""Allow and block decisions for URLs, spread over redirects and canonical links.

Rules decide first: a rule is a host and the start of a path, fits its host and all
subdomains, and the longest rule that fits wins. A URL that no rule fits takes a block
from its aliases: URLs joined by redirects and canonical links, directly or through
others, form one group, and a group with a blocked member is blocked. An explicit allow
keeps its own URL open whatever its aliases are.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundwise.operators.graph import connected_components, materialise


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the path, query or fragment, with A-Z lower-cased; '' without `://`."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path from its first slash up to the query or fragment; '' where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _address(url: Column) -> Column:
    """One name for the forms of a URL that always lead to the same page: no scheme, fragment or tracking fields."""
    query = F.regexp_extract(url, r"(?s)\A[^?#]*\?([^#]*)", 1)
    fields = F.filter(F.split(query, "&"), lambda f: ~f.rlike(r"^(utm_[a-z]+|gclid|fbclid)=|^$"))
    path = F.regexp_replace(url_path(url), r"\A/\z", "")
    return F.concat(url_host(url), path, F.when(F.size(fields) > 0, F.concat(F.lit("?"), F.array_join(fields, "&"))).otherwise(""))


def _joined(page: str, link: str) -> str | None:
    try:
        return urljoin(page, link)
    except ValueError:  # not a URL, such as one with half a bracketed host
        return None


def _resolved(pages: pd.Series, links: pd.Series) -> pd.Series:
    """Links as whole URLs, relative ones seen from their page."""
    return pd.Series([_joined(p, t) if p and t else None for p, t in zip(pages, links)], dtype=object)


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Canonical links and redirects that pages declare: `source, target`, both URLs."""
    html = F.col(html_col)
    tags = F.when(html.rlike("(?i)canonical|refresh"), F.regexp_extract_all(html, F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0)))
    tag = pages.select(F.col(url_col).alias("source"), F.explode(tags).alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"), F.regexp_extract("tag", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1))
    refresh = F.when(F.col("tag").rlike(r"(?i)http-equiv\s*=\s*[\"']?refresh\b"), F.regexp_extract("tag", r"(?i)\burl\s*=\s*([^\"'\s>]+)", 1))
    target = F.coalesce(canonical, refresh)
    return tag.select("source", target.alias("target")).where("target <> ''").select(
        "source", F.pandas_udf(_resolved, "string")("source", "target").alias("target")
    ).where("target like '%://%'")


def filter_urls(
    pages: DataFrame, rules: list[tuple[str, str]], links: DataFrame, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Judge every URL of `pages`.

    `rules` are (verdict, host and path), like ("block", "example.com/en/"); `links` has two
    columns of URLs, a redirect or canonical link in each row. Returns one row per page:
    the id, `host`, `path`, `rule` (the one that decided, or null), `verdict` (allow or
    block) and `alias_block` (whether the block came from an alias). Without a fitting rule
    or a blocked alias the verdict is allow. Null URLs and URLs without `://` have an empty
    host and path, fit no rule and have no alias. Repeated rows stay; other columns are ignored.
    """
    rows = pages.select(F.col(id_col), F.col(url_col).alias("url"))
    rows = rows.select(id_col, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), _address(F.col("url")).alias("address"))
    judged = _by_rules(rows, rules)
    source, target = links.columns[:2]
    aliases = connected_components(links.select(_address(F.col(source)).alias("a"), _address(F.col(target)).alias("b")).where("a <> '' and b <> ''"))
    # A linked address can carry a block without being a page itself.
    as_url = F.concat(F.lit("x://"), F.col("node"))
    path = F.when(url_path(as_url) == "", "/").otherwise(url_path(as_url))  # addresses of home pages have no slash
    named = _by_rules(aliases.withColumns({"host": url_host(as_url), "path": path}), rules)
    blocked = named.where("rule_verdict = 'block'").select("component").distinct()
    blocked = materialise(aliases.join(blocked, "component").select(F.col("node").alias("address"), F.lit(True).alias("alias")))
    by_alias = F.col("rule").isNull() & F.col("alias").isNotNull()
    verdict = F.coalesce("rule_verdict", F.when(F.col("alias"), "block"), F.lit("allow"))
    return judged.join(blocked, "address", "left").select(
        id_col, "host", "path", "rule", verdict.alias("verdict"), by_alias.alias("alias_block")
    )


def _by_rules(rows: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Add `rule` and `rule_verdict` of the longest fitting rule; of equally long ones the first."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(reversed(rules), key=lambda r: len(r[1])):
        host, _, path = text.partition("/")
        fits = F.concat(F.lit("."), F.col("host")).endswith(f".{host}") & F.col("path").startswith(f"/{path}")
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rows.withColumns({"rule": rule, "rule_verdict": verdict})
