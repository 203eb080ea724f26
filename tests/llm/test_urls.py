from pyspark.sql.functions import col, concat, lit

from skylag.llm.bloom import BlockedBloomFilter
from skylag.llm.urls import UrlRule, canonical_url, classify_urls
from skylag.scratch import materialize
from skylag.session import overridden
from tests.compare import collect_sorted_rows
from tests.llm.made_up import NO_BROADCASTS, create_df

RULES = [
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]


def create_pages_df(spark, urls):
    return create_df(spark, enumerate(urls), "page_id bigint, url string")


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    expected = {
        "https://A.Example.NET/en/1?q#f": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "https://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.com/de/x://y": (
            "example.com",
            "/de/x://y",
            "example.com/de/",
            "block",
        ),
        "http://example.org/fr/bad": ("example.org", "/fr/bad", "org/fr/", "allow"),
        "http://www.example.org/bad/#top": ("www.example.org", "/bad/", None, "block"),
        "http://É.example\n/a\nb": ("É.example\n", "/a\nb", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://a/" + "b" * 200_000: ("a", "/" + "b" * 200_000, None, "allow"),
    }
    blocklist_df = create_pages_df(
        spark, ["https://example.org/bad", "http://example.org/fr/bad", None, "", ""]
    )
    classified_df = classify_urls(create_pages_df(spark, expected), blocklist_df, RULES)
    actual = collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTPS://guest@WWW.Example.com.:443/a/?b=2&utm_source=x&a=1#top": "example.com/a?a=1&b=2",
        "http://example.com:8080/A?ref=x&": "example.com:8080/A",
        "http://example.com/?reference=1": "example.com?reference=1",
        "file:///etc": None,
    }
    result_df = create_pages_df(spark, expected).select(
        "url", canonical_url(col("url"))
    )
    assert dict(collect_sorted_rows(result_df)) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).select(concat(lit("site/"), "id").alias("name"), "id")
    bloom = BlockedBloomFilter.of(materialize(keys_df.where("id < 10000")), "name")
    candidates_df, unmatched_df = bloom.split(keys_df, "name")
    assert candidates_df.where("id < 10000").count() == 10_000
    assert 49_850 < unmatched_df.count() == 60_000 - candidates_df.count() < 50_000


def test_exact_join_removes_bloom_filter_false_positives(spark):
    pages_df = create_pages_df(
        spark, [f"http://example.com/{page_id}" for page_id in range(3000)]
    )
    with overridden(spark, NO_BROADCASTS):
        classified_df = classify_urls(pages_df, pages_df.where("page_id < 1000"))
        assert collect_sorted_rows(classified_df, "page_id", "listed") == [
            (page_id, page_id < 1000) for page_id in range(3000)
        ]


def test_handles_duplicate_rows_tied_rules_and_empty_tables(spark):
    page_df = create_pages_df(spark, ["http://a.example/"])
    tied_rules = [UrlRule("allow", "example", "/"), UrlRule("block", "example", "/")]
    assert (
        collect_sorted_rows(
            classify_urls(page_df.union(page_df), page_df.limit(0), tied_rules),
            "verdict",
        )
        == [("block",)] * 2
    )
    assert classify_urls(page_df.limit(0), page_df).count() == 0


def test_plan_uses_broadcast_join_and_no_python_udfs(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    plan = (
        classify_urls(pages_df, pages_df, RULES)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "BroadcastHashJoin" in plan
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "html"))
