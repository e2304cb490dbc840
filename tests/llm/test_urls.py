"""Test URL verdicts against a reference implementation of the rules, and the Bloom filter's false positive rate."""

import re

from pyspark.sql.functions import col, lit

from reelrank.llm import queries
from reelrank.llm.bloom import apply_bloom_filter
from reelrank.llm.urls import canonicalise_url, apply_url_rules
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    to_multiset,
    read_corpus_table,
    with_conflicting_columns,
)

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "://net/",
        "http://NET/",
        "http://a.net",
        "http://a.net?x=/",
        "x://.net/",
    ),
    *(
        "http://subnet/",
        "http://badexample.net/en/",
        "http://A.Example.NET/en/x#y",
        "http://example.net/EN/",
    ),
    *(
        "http://example.net/en",
        "http://example.com/de/?to=http://a.org/fr/",
        "http://É.org/fr/\nx",
        "a?b://c.net/",
    ),
    *(
        "http://example.com:80/de/",
        "http://" + "a." * 20_000 + "net/" + "b/" * 20_000,
        *["http://hot.net/"] * 60,
    ),
]


def expected_rule_match(url: str | None, rules=queries.SITE_RULES) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (h + p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(
            matching_rules,
            key=lambda rule: (len(rule[0]), rule[1]),
            default=(None, "allow"),
        ),
    )


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_typical_and_edge_case_urls_match_reference(spark, site, any_limits):
    pages = [
        *(row[:2] for row in read_corpus_table(site, "pages")),
        *((None, url) for url in EDGE_CASE_URLS),
    ]
    actual_df = queries.url_verdicts(
        spark.createDataFrame(pages, "page_id long, url string"),
        make_urls_df(spark, []),
    )
    assert to_multiset(actual_df) == to_multiset(
        [(page_id, *expected_rule_match(url), False) for page_id, url in pages]
    )


def test_canonicalises_equivalent_urls(spark):
    equivalent_urls = [
        "https://a.example/x/y?p=1&q=2",
        "HTTP://me@WWW.A.example.:443//x//y/?q=2&utm_source=z&&p=1&ref=r#top",
    ]
    canonical_df = make_urls_df(
        spark, [*equivalent_urls, "http://a.example:8080/X?", "nowhere", None]
    ).select(canonicalise_url(col("url")))
    assert [row[0] for row in canonical_df.collect()] == [
        "a.example/x/y?p=1&q=2"
    ] * 2 + ["a.example:8080/X", None, None]


def test_exact_join_removes_false_positives_and_rules_override_blocklist(spark):
    rules = [
        ("ab.example", "/", "allow"),
        ("example", "/abc", "block"),
        ("ab.example", "/", "allow"),
    ]
    page_urls = [
        *(f"http://site.example/{i}" for i in range(2000)),
        "http://ab.example/abc",
        "x://ab.example/1",
    ]
    blocklist = [
        *(f"https://www.site.example/{i}/" for i in range(0, 2000, 2)),
        "x://ab.example/1",
        None,
        "",
    ]
    incomplete_rules = [(None, "/", "block"), ("example", None, None)]
    rules_df = spark.createDataFrame(
        [*rules, *incomplete_rules], "host string, path string, verdict string"
    )
    pages_df = with_conflicting_columns(make_urls_df(spark, page_urls)).withColumn(
        "verdict", lit(1)
    )
    verdicts_df = apply_url_rules(
        pages_df, rules_df, make_urls_df(spark, blocklist), bits_per_key=1
    )
    assert verdicts_df.columns == [
        "url",
        *CONFLICTING_COLUMNS,
        "host",
        "path",
        "rule",
        "listed",
        "verdict",
    ]
    actual = verdicts_df.collect()
    assert {row.url for row in actual if row.verdict == "block"} == set(page_urls[::2])
    assert {row.url for row in actual if row.listed} == {
        *page_urls[:2000:2],
        "x://ab.example/1",
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = {
        row.id
        for row in apply_bloom_filter(
            spark.range(100_000), spark.range(5000), "id"
        ).collect()
    }
    assert matched_ids >= set(range(5000)) and len(matched_ids) < 5000 + 300


def test_empty_input(spark):
    pages_df = spark.createDataFrame([], "page_id long, url string")
    assert (
        queries.url_verdicts(
            pages_df, make_urls_df(spark, ["http://a.example/"])
        ).count()
        == 0
    )
