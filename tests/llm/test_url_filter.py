"""Test URL rule matching and verdict propagation to aliases. All URLs are fictitious."""

import re
from urllib.parse import urljoin, urlsplit

from pyspark.sql.functions import col, lit

from riskloom.llm import queries
from riskloom.llm.url_filter import apply_url_rules, create_url_rules
from riskloom.llm.urls import extract_alias_targets, resolve_href, parse_address
from riskloom.runtime import create_local_dataframe
from tests.llm.support import read_rows
from tests.support import assert_same_rows, collect_column

PAGES_SCHEMA = "page_id bigint, url string, html string"


def canonical_link_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def reference_url_filter(url, rules):
    """Return the expected (host, path, rule, verdict) for a page without aliases."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), verdict == "allow", domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "HTTP://A.Example.ORG/es/1?x#y",
        "x://example.org/ES/",
        "http://notexample.org/es/",
        "http://b.org",
        "http://c.org?q=/es/",
        "http://example.org:80/es/",
        "http://d.com#/de/",
        "http://É.com/de/\n",
        "http://e.net/go?to=http://x.com/de/",
        "http://com/de/",
        "http://example.org/en/10",
        "http://example.org/en/2",
        "http://a.tie.io/xy",
        "http://.com/de/x",
        "http://" + "sub." * 5000 + "com/de/" + "y" * 100_000,
    ]
    rules = [*queries.URL_RULES, ("block", "a.tie.io", "/"), ("allow", "tie.io", "/xy")]
    rows = [(page_id, url, None) for page_id, url in enumerate(urls)] + [
        (None, urls[4], "")
    ] * 2
    pages = create_local_dataframe(spark, rows, PAGES_SCHEMA).withColumns(
        {"host": lit(1), "node": lit(2)}
    )
    invalid_rules = [(None, "net", "/"), ("block", None, "/"), ("block", "", "")]
    verdicts_df = apply_url_rules(
        pages, create_url_rules(spark, rules * 2 + invalid_rules)
    ).drop("url", "alias_rule")
    assert_same_rows(
        verdicts_df,
        [(page_id, *reference_url_filter(url, rules)) for page_id, url, _ in rows],
    )


def test_block_verdict_propagates_unless_an_alias_is_explicitly_allowed(spark):
    cases = [
        ("http://bad.test/a", "", "block", None),
        (
            "http://mirror.test/1",
            canonical_link_html("https://BAD.test/a#top"),
            "block",
            "bad.test",
        ),
        (
            "http://mirror.test/x/2",
            '<META content="0; URL=../1" http-equiv=refresh>',
            "block",
            "bad.test",
        ),
        ("http://www.mirror.test/1/?utm_source=feed", None, "block", "bad.test"),
        ("http://mirror.test/1?page=2", None, "allow", None),
        (
            "http://mirror.test/3",
            canonical_link_html("//bad.test/never-crawled"),
            "block",
            "bad.test",
        ),
        ("http://short.test/0", None, "block", "bad.test"),
        (
            "http://quiet.test/",
            f"<!-- {canonical_link_html('http://bad.test/a')} -->",
            "allow",
            None,
        ),
        ("http://bad.test/b", canonical_link_html("http://good.test/b"), "block", None),
        ("http://good.test/b", None, "allow", None),
        (
            "http://mirror.test/b",
            canonical_link_html("http://bad.test/b"),
            "allow",
            "good.test/",
        ),
        (None, canonical_link_html("http://bad.test/a"), "allow", None),
        *[
            (
                f"http://farm.test/{n}",
                canonical_link_html("http://bad.test/a"),
                "block",
                "bad.test",
            )
            for n in range(300)
        ],
    ]
    redirect_chain = [f"http://short.test/{n}" for n in range(20)] + [
        "http://bad.test/end"
    ]
    verdicts_df = apply_url_rules(
        create_local_dataframe(
            spark,
            [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
            PAGES_SCHEMA,
        ),
        create_url_rules(
            spark, [("block", "Bad.test", None), ("allow", "good.test", "/")]
        ),
        create_local_dataframe(
            spark, zip(redirect_chain, redirect_chain[1:]), "url string, target string"
        ),
    )
    expected = [(page_id, *case[2:]) for page_id, case in enumerate(cases)]
    assert_same_rows(verdicts_df.select("page_id", "verdict", "alias_rule"), expected)


def test_resolve_href_matches_urljoin(spark):
    base_url = "http://site.test/a/b/c.html?q=1"
    hrefs = [
        "d",
        "./d/",
        "../d?x=../y",
        "../../../d",
        "/d/./e/..",
        "?z",
        "#top",
        "//other.test/p",
        "https://x.test",
    ]
    resolved = resolve_href(col("href"), parse_address(lit(base_url))).alias("address")
    actual = collect_column(
        create_local_dataframe(spark, zip(hrefs), "href string").select(resolved),
        "address",
    )
    expected_urls = [urlsplit(urljoin(base_url, href)) for href in hrefs]
    assert actual == [
        (url.netloc, url.path, url.query and f"?{url.query}") for url in expected_urls
    ]


def test_extracts_aliases_only_from_valid_canonical_and_refresh_tags(spark):
    html = (
        f"<link href='/one?a=1&amp;b=2' REL=canonical><link rel=stylesheet href=/no><script>{canonical_link_html('/no')}"
        "</script><meta name=x content='1; url=/no'><meta http-equiv='refresh' content='5'>"
    )
    assert spark.range(1).select(extract_alias_targets(lit(html))).first()[0] == [
        "/one?a=1&b=2"
    ]


def test_handles_empty_page_and_rule_tables(spark):
    pages = create_local_dataframe(
        spark, [(1, "http://a.test/")], "page_id bigint, url string"
    )
    assert collect_column(
        apply_url_rules(pages, create_url_rules(spark, [])), "verdict"
    ) == ["allow"]
    assert apply_url_rules(
        pages.limit(0), create_url_rules(spark, queries.URL_RULES)
    ).isEmpty()


def test_page_verdicts_query_matches_reference(spark, tables):
    pages = read_rows(tables, "pages")
    expected = [
        (row["page_id"], *reference_url_filter(row["url"], queries.URL_RULES), None)
        for row in pages
    ]
    assert_same_rows(queries.page_verdicts(spark, tables), expected)
