"""URL filtering with allowlist and blocklist rules, propagating blocks to every alias of a URL.

Redirects and canonical links mark two URLs as aliases for the same content. If a rule blocks one
URL, all URLs in the same connected component of the alias graph are blocked too. An allow rule
exempts only the URLs it matches directly, not the rest of their component.

The host is the text between the first `://` and the next `/`, `?` or `#`, ASCII-lowercased. The
path follows, up to `?` or `#`. A null URL, or one without `://`, has an empty host and path and is
allowed.
"""

from __future__ import annotations

import html
import re
import string
from collections.abc import Iterator, Sequence
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    substring_index,
    translate,
    when,
)

from leafleague.llm.tables import broadcast_if_small, read_corpus
from leafleague.operators.graph import connected_components
from leafleague.sources.scratch import stage
from leafleague.sources.tables import SourceLike, as_source

DEFAULT_ALLOWLIST = ("com/", "www.example.com/en/")
DEFAULT_BLOCKLIST = ("example.com/en/", "net/es/", "net/fr/")

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only to skip the tags inside them.
_TAG_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta|base)\s[^<>]*+>)"
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))"""
)
_REFRESH_PATTERN = re.compile(r"""(?is)[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""")


def build_rule_table(
    spark: SparkSession, allow: Sequence[str], block: Sequence[str]
) -> DataFrame:
    """A table of each `rule` and its `action`, from two lists such as `example.com/en/`."""
    actions = ["allow"] * len(allow) + ["block"] * len(block)
    schema = pa.schema({"rule": pa.string(), "action": pa.string()})
    return spark.createDataFrame(pa.table([[*allow, *block], actions], schema=schema))


def extract_declared_links(pages_df: DataFrame) -> DataFrame:
    """Return a (`url`, `target`) row for each canonical link and meta refresh tag in a page's `html`.

    Relative targets are resolved, and unparseable targets are dropped.
    """

    def resolve_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = [list(_resolve_targets(**page)) for page in batch.to_pylist()]
            targets_array = pa.array(targets, pa.list_(batch["url"].type))
            yield pa.record_batch({"url": batch["url"], "targets": targets_array})

    tags = array_remove(regexp_extract_all("html", lit(_TAG_PATTERN)), "")
    tags_df = pages_df.filter(col("url").contains("://")).select(
        "url", tags.alias("tags")
    )
    candidates_df = tags_df.filter(
        exists("tags", lambda tag: tag.rlike("(?i)canonical|refresh"))
    )
    resolved_df = candidates_df.mapInArrow(
        resolve_links, "url string, targets array<string>"
    )
    return resolved_df.selectExpr("url", "explode(targets) AS target")


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Classify each page by its `url`, returning `page_id`, `host`, `path`, `rule` and `verdict`.

    A rule matches its host and all subdomains if the rule's path is a prefix of the URL's path. The
    longest rule takes precedence, and ties go to allow rules. Each row of `links_df` declares `url`
    and `target` as aliases; neither has to appear in `pages_df`. For a page blocked through an
    alias, `blocked_alias` holds the URL that caused the block.
    """
    edges_df = links_df.select(
        _normalize_url("url").alias("a"), _normalize_url("target").alias("b")
    )
    components_df = stage(connected_components(edges_df))
    nodes_df = components_df.select("*", *_host_and_path("node"))
    parsed_df = pages_df.select(
        "page_id", *_host_and_path("url"), _normalize_url("url").alias("node")
    )
    host_paths_df = parsed_df.select("host", "path").union(
        nodes_df.select("host", "path")
    )
    # Force a sort-merge join: this grows with the page count, but compresses so well that Spark
    # would underestimate its size and broadcast it.
    matches_df = stage(_match_rules(host_paths_df, rules_df)).hint("merge")

    blocked_components_df = stage(
        nodes_df.join(matches_df.filter("action = 'block'"), ["host", "path"])
        .groupBy("component")
        .agg(F.min("node").alias("cause"))
    )
    blocked_nodes_df = stage(
        components_df.join(
            broadcast_if_small(blocked_components_df), "component"
        ).select("node", "cause")
    )
    # Repeated URLs in a crawl skew the join key. Spark only splits skewed keys in a standalone join.
    page_rules_df = stage(parsed_df.join(matches_df, ["host", "path"], "left"))
    return page_rules_df.join(blocked_nodes_df, "node", "left").selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(action, IF(cause IS NULL, 'allow', 'block')) AS verdict",
        "IF(action IS NULL, cause, NULL) AS blocked_alias",
    )


def filter_urls(
    spark: SparkSession,
    data: SourceLike,
    *,
    allow: Sequence[str] = DEFAULT_ALLOWLIST,
    block: Sequence[str] = DEFAULT_BLOCKLIST,
) -> DataFrame:
    """Classify each page's URL against the rules, also blocking aliases of blocked URLs.

    Aliases come from the pages' HTML tags and from the crawl's `redirects` table, if it exists.
    """
    pages_df = read_corpus(spark, data, "pages")
    links_df = extract_declared_links(pages_df)
    if as_source(data).has(spark, "redirects"):
        links_df = links_df.unionByName(read_corpus(spark, data, "redirects"))
    return classify_urls(pages_df, build_rule_table(spark, allow, block), links_df)


def _host_and_path(url: Column | str) -> tuple[Column, Column]:
    host, path = (
        coalesce(regexp_extract(url, _URL_PATTERN, group), lit("")) for group in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lowercase_host.alias("host"), path.alias("path")


def _normalize_url(url: str) -> Column:
    """Drop the scheme and fragment and lowercase the host, since none of these affect the content."""
    host, path = _host_and_path(url)
    path = when(path == "", "/").otherwise(path)
    return when(
        host != "", concat(lit("://"), host, path, regexp_extract(url, _URL_PATTERN, 3))
    )


def _match_rules(host_paths_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the best-matching `rule` and its `action` for each `host` and `path` with a match.

    Each path is truncated to every prefix length used by its domain's rules, and the prefixes are
    equi-joined to the rules. This avoids a cross product for hosts with many pages and many rules.
    """
    domain, prefix = _host_and_path(concat(lit("://"), "rule"))
    rules_df = rules_df.select(
        "rule", "action", domain.alias("domain"), prefix.alias("prefix")
    )
    rules_by_domain = rules_df.filter("domain != ''").groupBy("domain")
    prefix_lengths_df = stage(
        rules_by_domain.agg(collect_set(length("prefix")).alias("lengths"))
    )
    max_labels = (
        prefix_lengths_df.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    )
    host_suffixes = [
        substring_index("host", ".", -num_labels)
        for num_labels in range(1, max_labels + 1)
    ]
    best_rule_expr = (
        "max((length(rule) AS size, action = 'allow' AS allows, rule, action)) AS best"
    )
    return (
        host_paths_df.withColumn(
            "domain", explode(array_distinct(array(*host_suffixes)))
        )
        .join(prefix_lengths_df, "domain")
        .withColumn("prefix", expr("explode(transform(lengths, n -> left(path, n)))"))
        .join(rules_df, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(expr(best_rule_expr))
        .select("host", "path", "best.rule", "best.action")
    )


def _resolve_targets(url: str, tags: list[str]) -> Iterator[str]:
    base_urls, targets = [], []
    for tag in tags:
        attrs = {
            name.lower(): html.unescape("".join(value)).strip()
            for name, *value in _ATTRIBUTE_PATTERN.findall(tag)
        }
        if tag.lower().startswith("<base") and "href" in attrs:
            base_urls.append(attrs["href"])
        elif "canonical" in attrs.get("rel", "").lower().split() and attrs.get("href"):
            targets.append(attrs["href"])
        elif attrs.get("http-equiv", "").lower() == "refresh":
            if refresh_match := _REFRESH_PATTERN.match(attrs.get("content", "")):
                targets.append(refresh_match[1].strip())
    for target in targets:
        try:
            yield urljoin(urljoin(url, base_urls[0]) if base_urls else url, target)
        except ValueError:
            continue
