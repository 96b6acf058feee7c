"""Tests for URL classification, including a brute-force comparison. All URLs are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import array, size, spark_partition_id

from entrymart.definitions import definition
from entrymart.llm import queries
from entrymart.llm.bloom import BlockedBloomFilter
from entrymart.llm.url_filter import (
    ALLOW,
    BLOCK,
    drop_blocked,
    classify_urls,
    create_rule_table,
)
from tests.compare import assert_rows
from tests.llm.corpus import PAGE_SCHEMA, sql_rows, with_conflicting_columns
from tests.samples import LARGE_SCALE_OPTIONS, table


def _make_pages(spark, urls):
    return table(
        spark,
        PAGE_SCHEMA,
        ({"page_id": page_id, "url": url} for page_id, url in enumerate(urls)),
    )


def test_url_verdicts_matches_sql_definition(spark, data_root):
    folder = data_root / "sf0.1"
    assert_rows(
        queries.url_verdicts(spark, str(folder)),
        sql_rows(definition("url_verdicts"), folder),
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://A.WWW.Example.COM/en/x?y#z": (
            "a.www.example.com",
            "/en/x",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://example.com/en/": ("example.com", "/en/", "example.com/en/", BLOCK),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, ALLOW),
        "://É.net/fr/\n#/es/": ("É.net", "/fr/\n", "net/fr/", BLOCK),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, ALLOW),
        "a.net/es/": ("", "", None, ALLOW),
    }
    classified_df = classify_urls(
        _make_pages(spark, cases), create_rule_table(spark, queries.URL_RULES)
    ).drop("page_id")
    assert_rows(classified_df, [(url, *expected) for url, expected in cases.items()])


@pytest.mark.parametrize(
    ("filter_bytes", "options"), [(1 << 20, {}), (64, LARGE_SCALE_OPTIONS)]
)
def test_large_rule_set_matches_brute_force_even_with_saturated_bloom_filter(
    spark, configure, filter_bytes, options
):
    configure(options)
    rng = Random(4)

    def generate_url_parts():
        return (
            ".".join(rng.choices("abcdef", k=rng.randint(2, 4))),
            f"/{rng.randrange(300)}",
        )

    rules = {generate_url_parts(): rng.choice([ALLOW, BLOCK]) for _ in range(1500)}
    url_parts = [generate_url_parts() for _ in range(600)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                longest_match and "".join(longest_match),
                rules.get(longest_match, BLOCK),
            )
        )
    pages_df = _make_pages(spark, (f"http://{host}{path}" for host, path in url_parts))
    rules_df = create_rule_table(
        spark, ((verdict, *rule) for rule, verdict in rules.items())
    )
    assert_rows(
        classify_urls(pages_df, rules_df, BLOCK, filter_bytes).select(
            "page_id", "rule", "verdict"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("filter_bytes", "options"), [(1 << 20, {}), (64, LARGE_SCALE_OPTIONS)]
)
def test_blocklist_matches_normalized_urls_and_rules_take_precedence(
    spark, configure, filter_bytes, options
):
    configure(options)
    cases = {
        "http://a.org/bad": (None, BLOCK),
        "HTTPS://www.A.org:443/x/../b%61d/?utm_source=feed#top": (None, BLOCK),
        "http://a.org/find?b=2&a=1": (None, BLOCK),
        "http://a.org/find?a=1": (None, ALLOW),
        "http://a.org/bad/more": (None, ALLOW),
        "http://sub.a.org/bad": (None, ALLOW),
        "http://a.com/bad": ("com/", ALLOW),
        "http://a.net/es/": ("net/es/", BLOCK),
        "": (None, ALLOW),
        None: (None, ALLOW),
    }
    urls = [
        "a.org/bad",
        "http://a.org/bad/",
        "a.org/find?a=1&b=2",
        "a.com/bad",
        "",
        None,
    ]
    blocklist_df = with_conflicting_columns(
        _make_pages(spark, [*urls, *(f"a.org/{i}" for i in range(2000))])
    )
    pages_df = _make_pages(spark, cases)
    rules_df = create_rule_table(spark, queries.URL_RULES)
    classified_df = classify_urls(
        pages_df, rules_df, filter_bytes=filter_bytes, blocklist=blocklist_df
    )
    assert_rows(
        classified_df.select("url", "rule", "verdict"),
        [(url, *expected) for url, expected in cases.items()],
    )
    assert_rows(
        drop_blocked(pages_df, rules_df.limit(0), blocklist=blocklist_df),
        pages_df.filter("page_id NOT IN (0, 1, 2, 6)"),
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    pages_df = spark.range(0, 6400, 1, 16).selectExpr(
        "1L AS page_id", "IF(id < 0, '', 'http://a.net/es/') AS url"
    )
    classified_df = classify_urls(pages_df, create_rule_table(spark, queries.URL_RULES))
    rows_per_partition = [
        row["count"]
        for row in classified_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 6400 and max(rows_per_partition) <= 3200


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr(
        "string(id) AS key", "id < 20000 AS is_listed"
    )
    bloom = BlockedBloomFilter.build(keys_df.filter("is_listed").select("key"))
    hits_df = (
        keys_df.withColumn("hits", size(bloom.possible_hits(array("key"))))
        .groupBy("is_listed")
        .sum("hits")
    )
    hits = dict(hits_df.collect())
    assert hits[True] == 20_000 and hits[False] < 60


def test_handles_duplicate_null_empty_and_oversized_inputs(spark):
    blocked_row = (1, "http://a.net/es/", "html")
    long_url = "http://" + "a." * 50_000 + "net/es/" + "x" * 100_000
    rows = [
        blocked_row,
        blocked_row,
        (None, "http://a.net/es/", None),
        (2, None, None),
        (3, "", None),
        (4, long_url, None),
    ]
    pages_df = with_conflicting_columns(table(spark, PAGE_SCHEMA, rows))
    rules_df = create_rule_table(
        spark,
        [
            (ALLOW, "NET", "/es/"),
            (BLOCK, "net", "/es/"),
            (BLOCK, None, None),
            (None, "net", "/"),
        ],
    )
    expected = [
        (1, BLOCK),
        (1, BLOCK),
        (None, BLOCK),
        (2, ALLOW),
        (3, ALLOW),
        (4, BLOCK),
    ]
    assert_rows(
        classify_urls(pages_df, rules_df).select("page_id", "verdict"), expected
    )
    assert_rows(drop_blocked(pages_df, rules_df), pages_df.filter("page_id IN (2, 3)"))
    assert_rows(drop_blocked(pages_df, rules_df.limit(0)), pages_df)
    assert classify_urls(pages_df.limit(0), rules_df).isEmpty()
