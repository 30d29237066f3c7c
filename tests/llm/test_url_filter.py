"""Tests for URL filtering. All URLs and pages here are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, when

from classmill.llm.queries import URL_RULES, url_verdicts
from classmill.llm.url_filter import Rule, filter_urls, junk_label
from tests.builders import (
    create_df,
    get_max_partition_rows,
    read_stored_rows,
    collect_sorted_rows,
)
from tests.llm.corpus import ascii_lower, generate_text, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, bad boolean"


def parse_and_match_url(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    matching_rules = {
        rule.host + rule.path: rule.verdict
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    }
    longest_match = max(matching_rules, key=len, default=None)
    return host, path, longest_match, matching_rules.get(longest_match)


def collect_rule_matches(result):
    return collect_sorted_rows(
        result.select(
            "page_id",
            "host",
            "path",
            "rule",
            when(col("rule").isNotNull(), col("verdict")),
        )
    )


@pytest.fixture(scope="module")
def learnt(spark):
    """Return filter results, keyed by URL, for unlabelled pages on hosts whose labelled pages follow a pattern."""
    patterns = {
        "a.test/news/{}.html": False,
        "a.test/tag/word{}x": True,
        "a.test/user/name{}x/posts": False,
        "a.test/user/name{}x/friends": True,
        "b.test/tag/word{}x": False,
        "spam.test/{}": True,
        **{
            f"c.test/{language}/{section}/{{}}": section == "ad"
            for language in ("en", "it")
            for section in ("ad", "story")
        },
        **{f"d.test/{language}/story/{{}}": False for language in ("en", "it", "nl")},
    }
    labelled_rows = [
        (0, "http://" + pattern.format(n), is_bad)
        for pattern, is_bad in patterns.items()
        for n in range(20)
    ]
    unlabelled_urls = [pattern.format(777) for pattern in patterns] + [
        "spam.test/new/place",
        "unknown.test/",
        "once.test/1",
    ]
    rows = [
        *labelled_rows,
        (0, "http://once.test/2", True),
        *((1, f"http://{url}", None) for url in unlabelled_urls),
    ]
    return {
        row.host + row.path: row
        for row in filter_urls(create_df(spark, PAGES_SCHEMA, rows))
        .filter("page_id = 1")
        .collect()
    }


def test_classifies_unlabelled_pages_by_host_templates(learnt):
    assert {url for url, row in learnt.items() if row.verdict == "block"} == {
        "a.test/tag/word777x",
        "a.test/user/name777x/friends",
        "c.test/en/ad/777",
        "c.test/it/ad/777",
        "spam.test/777",
        "spam.test/new/place",
    }


def test_variable_segments_and_similar_branches_become_wildcards(learnt):
    expected = {
        "a.test/news/777.html": "/news/*.html",
        "a.test/user/name777x/friends": "/user/*/friends",
        "b.test/tag/word777x": "/tag/*",
        "c.test/it/ad/777": "/it/ad/*",
        "d.test/en/story/777": "/*/story/*",
        "d.test/nl/story/777": "/*/story/*",
    }
    assert {url: learnt[url].template for url in expected} == expected


def test_purity_is_smoothed_towards_host_and_global_priors(learnt):
    global_prior = 101 / 261
    host_prior = (20 + 5 * global_prior) / (60 + 5)
    assert learnt["unknown.test/"].purity == pytest.approx(global_prior)
    assert learnt["a.test/tag/word777x"].purity == pytest.approx(
        (20 + 5 * host_prior) / (20 + 5)
    )
    assert learnt["d.test/en/story/777"].purity == pytest.approx(
        5 * global_prior / (60 + 5)
    )


def test_rule_matches_on_standard_pages_agree_with_reference(spark, data_dir):
    pages = read_stored_rows(data_dir, "pages")
    assert collect_rule_matches(url_verdicts(spark, data_dir)) == sorted(
        (row["page_id"], *parse_and_match_url(row["url"])) for row in pages
    )


def test_hot_host_does_not_cause_partition_skew(spark, many_tasks):
    pages = spark.range(12_000).selectExpr(
        "id AS page_id", "concat('http://hot.test/p/', id) AS url", "true AS bad"
    )
    result = filter_urls(pages)
    assert collect_sorted_rows(result.groupBy("template", "verdict").count()) == [
        ("/p/*", "block", 12_000)
    ]
    assert get_max_partition_rows(result) <= 12_000 / 3


def test_junk_label_distinguishes_junk_from_prose(spark):
    bodies = [
        generate_text(60),
        generate_text(60).replace(" ", " | "),
        "buy " * 60,
        "<script>" + "a|" * 99 + "</script>short",
        None,
    ]
    pages = create_df(
        spark,
        "id int, html string",
        [(n, body and f"<p>{body}</p>") for n, body in enumerate(bodies)],
    )
    assert [
        row[1]
        for row in collect_sorted_rows(pages.select("id", junk_label(col("html"))))
    ] == [False, True, True, None, None]


def test_handles_edge_case_rows(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "HTTP://WWW.Example.NET/en/x?a=/de/",
        "http://example.net/EN/",
    ]
    urls += [
        "http://example.net",
        "x://net/",
        "x://planet/",
        "http://notexample.net/en/",
        "http://É.org/fr/\n#x",
    ]
    urls += [
        "http://example.com:80/de/",
        "http://a?b://example.com/de/",
        "x://example.com/de/" + "a/" * 20_000,
    ]
    rows = [*((page_id, url, None) for page_id, url in enumerate(urls)), (1, "", None)]
    result = filter_urls(
        with_clashing_columns(
            create_df(spark, PAGES_SCHEMA, [(None, "x://org/fr/", None), *rows])
        ),
        URL_RULES,
    )
    expected = sorted((page_id, *parse_and_match_url(url)) for page_id, url, _ in rows)
    assert collect_rule_matches(result) == [
        (None, "org", "/fr/", "org/fr/", "allow"),
        *expected,
    ]
    assert collect_sorted_rows(
        result.filter("rule IS NULL").select("verdict", "purity").distinct()
    ) == [("allow", 0.0)]
    assert filter_urls(create_df(spark, PAGES_SCHEMA, []), URL_RULES).isEmpty()


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="allow or block"):
        filter_urls(create_df(spark, PAGES_SCHEMA, []), [Rule("deny", "net", "/")])
