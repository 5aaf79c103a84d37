"""Test URL filter rules and their propagation to aliases. All URLs are fictional."""

from __future__ import annotations

import random

from leafleague.llm import filter_urls
from leafleague.llm.url_filter import (
    extract_declared_links,
    classify_urls,
    build_rule_table,
)
from tests.llm.corpus import save_corpus, with_clashing_columns
from tests.support import create_df, collect_sorted

LINKS_SCHEMA = "url string, target string"


def canonical_link_tag(target):
    return f'<link rel="canonical" href="{target}">'


def test_parses_and_classifies_example_urls(spark, tmp_path):
    cases = {
        "https://a.example.com/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "HTTP://WWW.Example.COM/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "x://É.net/fr/a://b": ("É.net", "/fr/a://b", "net/fr/", "block"),
        "http://net/es/": ("net", "/es/", "net/es/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        f"http://{'a.' * 50_000}net/es/": (
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        "a.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = filter_urls(spark, save_corpus(tmp_path, pages=enumerate(cases)))
    assert classified_df.columns == [
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "blocked_alias",
    ]
    assert collect_sorted(classified_df) == [
        (n, *case, None) for n, case in enumerate(cases.values())
    ]


def test_extracts_links_from_tags_and_ignores_comments_and_scripts(spark):
    html_snippets = [
        canonical_link_tag("../b?x=1&amp;y=2"),
        "<LINK HREF=//c.org/ REL='alternate Canonical'>",
        '<meta http-equiv="Refresh" content="0; URL=\'/d\'">',
        '<base href="http://e.org/f/">' + canonical_link_tag("g"),
        f"<!-- {canonical_link_tag('/no')} --><script>'{canonical_link_tag('/no')}'</script>",
        '<link rel="stylesheet" href="canonical.css"><meta http-equiv="refresh" content="30">',
        canonical_link_tag("http://[broken"),
        None,
    ]
    rows = [("http://a.org/x/y", html) for html in html_snippets]
    pages_df = create_df(spark, rows, "url string, html string")
    assert [
        target
        for (target,) in collect_sorted(extract_declared_links(pages_df), "target")
    ] == [
        "http://a.org/b?x=1&y=2",
        "http://a.org/d",
        "http://c.org/",
        "http://e.org/f/g",
    ]


def test_blocks_propagate_both_ways_and_allow_rule_exempts_only_matching_url(
    spark, tmp_path
):
    pages = [
        (1, "http://mirror.org/a", canonical_link_tag("https://SHORT.org#top")),
        (2, "http://shop.com/a", canonical_link_tag("http://mirror.org/a")),
        (3, "http://beyond.org/a", canonical_link_tag("http://shop.com/a")),
        (4, "http://mirror.org/a?other", None),
        (5, "http://x.net/fr/b", canonical_link_tag("http://origin.org/b")),
        (6, "http://origin.org/b", canonical_link_tag("http://origin.org/b")),
        (7, None, canonical_link_tag("http://x.net/fr/b")),
    ]
    redirects = [
        ("http://short.org/", "http://x.net/es/a"),
        (None, "http://x.net/es/a"),
        ("", ""),
    ]
    classified_df = filter_urls(
        spark, save_corpus(tmp_path, pages=pages, redirects=redirects)
    )
    assert collect_sorted(
        classified_df, "page_id", "rule", "verdict", "blocked_alias"
    ) == [
        (1, None, "block", "://x.net/es/a"),
        (2, "com/", "allow", None),
        (3, None, "block", "://x.net/es/a"),
        (4, None, "allow", None),
        (5, "net/fr/", "block", None),
        (6, None, "block", "://x.net/fr/b"),
        (7, None, "allow", None),
    ]


def test_handles_long_alias_chain_hub_node_and_duplicate_rows(spark, as_if_large):
    chain_links = [(f"http://c.org/{n}", f"http://c.org/{n + 1}") for n in range(200)]
    hub_links = [(f"http://h.org/{n}", "http://hub.org/") for n in range(200)]
    rows = [(n, url) for n, (url, _) in enumerate(chain_links + hub_links)] * 2
    pages_df = with_clashing_columns(
        create_df(spark, rows, "page_id bigint, url string")
    )
    rules_df = build_rule_table(
        spark, allow=["hub.org/"], block=["c.org/200", "c.org/200", "HUB.org/"]
    )
    classified_df = classify_urls(
        pages_df,
        rules_df,
        create_df(spark, chain_links + hub_links + chain_links, LINKS_SCHEMA),
    )
    assert collect_sorted(classified_df, "page_id", "verdict") == sorted(
        (n, "block" if n < 200 else "allow") for n, _ in rows
    )


def test_many_nested_rules_on_one_host_match_brute_force(spark):
    rng = random.Random(0)

    def random_host_and_path(length_limit):
        path = "".join(rng.choices("ab/😀", k=rng.randrange(1, length_limit)))
        return rng.choice(["org", "a.org", "a.org", "b.a.org", "ba.org"]), f"/{path}"

    rules = [
        (*random_host_and_path(6), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    url_parts = [random_host_and_path(9) for _ in range(600)]

    def find_longest_match(host, path):
        matches = [
            (len(domain + prefix), action == "allow", domain + prefix, action)
            for domain, prefix, action in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches, default=(None, "allow"))[-2:]

    urls = [(n, f"http://{host}{path}") for n, (host, path) in enumerate(url_parts)]
    classified_df = classify_urls(
        create_df(spark, urls, "page_id bigint, url string"),
        create_df(
            spark,
            [(d + p, action) for d, p, action in rules],
            "rule string, action string",
        ),
        create_df(spark, [], LINKS_SCHEMA),
    )
    expected = [(n, *find_longest_match(*parts)) for n, parts in enumerate(url_parts)]
    assert collect_sorted(classified_df, "page_id", "rule", "verdict") == expected


def test_filters_sample_data_and_empty_corpus(spark, sample_data, no_corpus):
    classified_df = filter_urls(spark, sample_data).join(
        spark.read.parquet(f"{sample_data}/pages.parquet"), "page_id", "right"
    )
    for page in classified_df.collect():
        is_blocked_english = (
            "example.com/en/" in page.url and "/www.example.com/" not in page.url
        )
        is_blocked = (
            is_blocked_english or ".net/es/" in page.url or ".net/fr/" in page.url
        )
        assert page.verdict == ("block" if is_blocked else "allow")
    assert filter_urls(spark, no_corpus).isEmpty()
