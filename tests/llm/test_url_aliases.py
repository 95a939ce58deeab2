"""Addresses that differ only in writing are one; the pages are made up for the test."""

from __future__ import annotations

from vitalflow.llm.url_rules import declared_aliases, judge_urls


def test_links_are_resolved_against_their_page(spark):
    def page(url, link):
        return (url, f'<link rel="canonical" href="{link}">')

    pages = spark.createDataFrame(
        [
            page("http://a.net", "x"),
            page("http://a.net/dir/b?c=1", "?c=2"),
            page("http://a.net/dir/b?c=1", "d"),
            page("http://a.net/dir/b?c=1", "#top"),
            page("http://a.net/dir/b", "//B.net"),
        ],
        "url string, html string",
    )
    assert {tuple(row) for row in declared_aliases(pages).collect()} == {
        ("a.net/", "http://a.net/x"),
        ("a.net/dir/b?c=1", "http://a.net/dir/b?c=2"),
        ("a.net/dir/b?c=1", "http://a.net/dir/d"),
        ("a.net/dir/b?c=1", "http://a.net/dir/b?c=1"),
        ("a.net/dir/b", "http://B.net"),
    }


def test_verdicts_reach_addresses_with_and_without_a_closing_slash(spark):
    pages = spark.createDataFrame(
        [(1, "http://hub.net"), (2, "https://HUB.net/#news"), (3, "http://other.net"), (3, "http://other.net"), (4, None)],
        "page_id long, url string",
    )
    aliases = spark.createDataFrame([("hub.net/", "http://bad.net/x")], "address string, alias string")
    rules = [("block", "bad.net", "/")]
    got = sorted((row["page_id"], row["verdict"]) for row in judge_urls(pages, aliases, rules).collect())
    assert got == [(1, "block"), (2, "block"), (3, "allow"), (3, "allow"), (4, "allow")]
    empty = judge_urls(pages.limit(0), aliases.limit(0), rules)
    assert empty.count() == 0
