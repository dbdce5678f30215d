import pytest
from pyspark.sql.functions import col, count_if

from phenorisk.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    bloom_probe,
    canonical_url,
    classify_urls,
)
from tests.llm.corpus import PAGE_SCHEMA, create_test_df
from tests.tables import collect_column, collect_sorted_tuples

RULES = [
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
]


def pages(spark, urls):
    return create_test_df(spark, PAGE_SCHEMA, enumerate(urls))


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    long_path = "/" + "x" * 100_000
    expected = {
        "https://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, ALLOW),
        "http://É.net/es/": ("É.net", "/es/", "net/es/", BLOCK),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
        "https://www.bad.example/a/?utm_source=x": (
            "www.bad.example",
            "/a/",
            None,
            BLOCK,
        ),
        "https://bad.example/b": ("bad.example", "/b", None, ALLOW),
        f"http://bad.example{long_path}": ("bad.example", long_path, None, BLOCK),
        "bad.example/a": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist = [
        "http://bad.example/a",
        "http://notexample.com/en/",
        f"http://bad.example{long_path}",
        None,
        "",
    ] * 2
    classified_df = classify_urls(
        pages(spark, expected), pages(spark, blocklist), RULES
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            classified_df, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(expected.values())


def test_canonicalizes_urls(spark):
    urls = [
        "HTTP://me@WWW.A.example.:443//p//q/?b=2&gclid=1&a=1&#top",
        "ftp://a.example/p/q?a=1&b=2",
        "http:///p",
    ]
    canonical_df = pages(spark, urls).withColumn("url", canonical_url("url"))
    assert collect_column(canonical_df, "url", "page_id") == [
        "a.example/p/q?a=1&b=2"
    ] * 2 + [None]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).withColumn("key", col("id").cast("string"))
    hits_df = bloom_probe(keys_df, keys_df.filter("id < 2000"), "key").filter(
        "possible_hit"
    )
    true_positives, false_positives = hits_df.agg(
        count_if(col("id") < 2000), count_if(col("id") >= 2000)
    ).first()
    assert true_positives == 2000 and false_positives < 90


def test_join_removes_saturated_bloom_filter_false_positives_without_python_udf(
    spark, capsys
):
    urls = [f"http://site.example/{i}" for i in range(2000)]
    crawl_df = create_test_df(
        spark, PAGE_SCHEMA, [*enumerate(urls), (None, urls[0]), *[(0, urls[0])] * 1000]
    )
    classified_df = classify_urls(crawl_df, pages(spark, urls[::2]), max_blocks=1)
    expected = [
        (None, BLOCK),
        *[(0, BLOCK)] * 1000,
        *((n, ALLOW if n % 2 else BLOCK) for n in range(2000)),
    ]
    assert collect_sorted_tuples(classified_df, "page_id", "verdict") == expected
    classified_df.explain()
    query_plan = capsys.readouterr().out
    assert (
        "HashJoin" in query_plan
        and "Python" not in query_plan
        and "Arrow" not in query_plan
    )


def test_empty_inputs_and_invalid_rule(spark):
    single_page_df = pages(spark, ["http://a.example/"])
    empty_df = pages(spark, [])
    assert classify_urls(empty_df, single_page_df).collect() == []
    assert collect_sorted_tuples(
        classify_urls(single_page_df, empty_df), "verdict"
    ) == [(ALLOW,)]
    with pytest.raises(ValueError, match="must allow or block"):
        classify_urls(empty_df, empty_df, [UrlRule("deny", "com")])
