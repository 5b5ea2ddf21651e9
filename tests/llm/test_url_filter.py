from pyspark.sql import functions as F

from tests.llm.support import (
    collect_sorted_by_id,
    get_physical_plan,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support import collect_rows
from vouchline.llm.bloom import BloomFilter
from vouchline.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from vouchline.llm.web import canonical_url
from vouchline.operators.dimensions import BROADCAST_LIMIT_SETTING
from vouchline.sources.literals import create_local_df
from vouchline.sources.schemas import LONG, STRING, schema

RULES = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
)


def pages(spark, urls):
    return create_local_df(spark, enumerate(urls), schema(page_id=LONG, url=STRING))


def make_urls_df(spark, start: int, stop: int):
    return spark.range(start, stop).selectExpr(
        "id AS page_id", "'https://example.org/' || id AS url"
    )


def test_url_variants_normalize_to_canonical_url(spark):
    cases = {
        "https://example.com": "example.com",
        "HTTP://someone@WWW.Example.COM.:443//a//B/#top": "example.com/a/B",
        "http://example.com/a/index.html?utm_source=feed&b=2&a=1&&ref=x": "example.com/a?a=1&b=2",
        "http://example.com:8080?referee=1#?x": "example.com:8080?referee=1",
        "http://awww.example.com/www./": "awww.example.com/www.",
        "example.com/no-scheme": None,
        "file:///no/host": None,
        "": None,
        None: None,
    }
    canonical_df = pages(spark, cases).withColumn("canonical", canonical_url("url"))
    assert collect_sorted_by_id(canonical_df, "canonical", "page_id") == list(
        cases.values()
    )


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/" + "p" * 500_000
    cases = {
        "https://a.Example.NET/en/listed": (
            "a.example.net",
            "/en/listed",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/x?y#z": ("example.net", "/EN/x", "net/", BLOCK),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "https://example.net?/en/": ("example.net", "", None, ALLOW),
        "https://planet/": ("planet", "/", None, ALLOW),
        "x://É.example.com/de/://y": (
            "É.example.com",
            "/de/://y",
            "example.com/de/",
            BLOCK,
        ),
        "https://example.com/de": ("example.com", "/de", None, ALLOW),
        "https://www.example.org/listed/?utm_medium=x": (
            "www.example.org",
            "/listed/",
            None,
            BLOCK,
        ),
        "https://example.org" + long_path: ("example.org", long_path, None, ALLOW),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist = [
        "http://example.org/listed",
        "http://example.org/listed#2",
        "http://a.example.net/en/listed",
        "",
        None,
    ]
    input_df = with_conflicting_columns(
        pages(spark, cases),
        "host",
        "rule",
        "verdict",
        "is_listed",
        "list_entry",
        "block_words",
    )
    classified_df = classify_urls(
        input_df.union(input_df), pages(spark, blocklist), RULES
    )
    expected = [
        (page_id, *row, "mine", "mine")
        for page_id, row in enumerate(cases.values())
        for _ in range(2)
    ]
    assert (
        collect_rows(
            classified_df,
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
            "list_entry",
            "block_words",
        )
        == expected
    )
    assert "ShuffledHashJoin" in get_physical_plan(classified_df)
    assert not uses_python_worker(classified_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members_df = make_urls_df(spark, 0, 20_000)
    non_members_df = make_urls_df(spark, 20_000, 120_000)
    bloom = BloomFilter.of(members_df, "url", 20_000)
    assert bloom.sure_misses(members_df, "url").count() == 0
    assert 0 < bloom.possible_hits(non_members_df, "url").count() < 300


def test_bloom_filter_size_is_capped_and_join_removes_false_positives(
    spark, configured
):
    configured({BROADCAST_LIMIT_SETTING: "1000"})
    blocklist_df = make_urls_df(spark, 0, 2_000)
    urls_df = make_urls_df(spark, 0, 5_000)
    bloom = BloomFilter.of(blocklist_df, "url", 2_000)
    assert bloom.blocks.count() == 6
    assert bloom.possible_hits(urls_df, "url").count() > 3_000
    blocked_df = classify_urls(urls_df, blocklist_df).where(F.col("verdict") == BLOCK)
    assert collect_rows(blocked_df, "page_id", "url") == collect_rows(blocklist_df)


def test_empty_tables(spark):
    single_page_df = pages(spark, ["https://example.org/"])
    assert collect_rows(classify_urls(pages(spark, []), single_page_df)) == []
    assert collect_rows(
        classify_urls(single_page_df, pages(spark, [])), "rule", "verdict"
    ) == [(None, ALLOW)]
