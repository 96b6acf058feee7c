"""Tests that equivalent URLs share a canonical form and different pages remain distinct. All URLs are synthetic."""

from pyspark.sql.functions import col

from entrymart.llm.canonical_urls import canonical_url
from tests.compare import assert_rows
from tests.samples import table

CASES = {
    "http://example.org": "example.org/",
    " HTTPS://guest@WWW.Example.ORG.:443/#top\n": "example.org/",
    "//example.org:/?&utm_source=feed&GCLID=1": "example.org/",
    "example.org:8080/A": "example.org:8080/A",
    "http://example.org/a//b/./c/../d/": "example.org/a/b/d",
    "http://example.org/../%2e%2E/a": "example.org/a",
    "http://example.org/%61/é/%c3%a9": "example.org/a/%C3%A9/%C3%A9",
    "http://example.org/a%2fb/c+d/e f": "example.org/a%2Fb/c%2Bd/e%20f",
    "http://example.org/100%/%E9": "example.org/100%/%E9",
    "http://example.org/find?q=a+b&page=2&utm_medium=mail": "example.org/find?page=2&q=a%20b",
    "example.org?to=http://a.test/@me": "example.org/?to=http%3A%2F%2Fa.test%2F%40me",
    "http://example.org/?utmost=1&flag": "example.org/?flag&utmost=1",
    "http://[2001:DB8::1]:80/": "[2001:db8::1]/",
    "http://wwwx.example.org/": "wwwx.example.org/",
    "file:///etc": None,
    "": None,
    None: None,
}


def _canonicalize_urls(spark, urls):
    return table(spark, "url string", [(url,) for url in urls]).withColumn(
        "canonical", canonical_url(col("url"))
    )


def test_canonicalizes_urls(spark):
    assert_rows(_canonicalize_urls(spark, CASES), CASES.items())


def test_canonicalization_is_idempotent_including_long_urls(spark):
    urls = [*filter(None, CASES.values()), "example.org" + "/part" * 50_000]
    assert_rows(_canonicalize_urls(spark, urls), zip(urls, urls))
