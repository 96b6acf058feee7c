"""Classify URLs against arbitrarily large rule tables and blocklists.

A rule consists of a host and a path prefix, and also applies to subdomains. A blocklist entry matches
a single page by its canonical URL. All of a URL's lookup keys for both lists are first checked against
a blocked Bloom filter. Pages with no candidate match are classified without a shuffle. Only the
remaining pages go through an exact hash join with the lists, which removes the false positives.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    bool_and,
    call_function,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    left,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    translate,
    when,
)

from entrymart.llm.bloom import BlockedBloomFilter
from entrymart.llm.canonical_urls import canonical_url
from entrymart.llm.corpus import null_to_empty
from entrymart.operators.joins import fits_broadcast, join_lookup
from entrymart.storage.scratch import create_workspace

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a single-partition DataFrame from a short list of ``(verdict, host, path)`` tuples."""
    return spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    ).coalesce(1)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    filter_bytes: int = 64 << 20,
    *,
    blocklist: DataFrame | None = None,
) -> DataFrame:
    """Return one row per page with ``page_id``, ``url``, ``host``, ``path``, the matched ``rule`` and the ``verdict``.

    ``rules`` has columns ``verdict``, ``host`` and ``path``; rules missing a host or verdict are ignored.
    The longest matching rule takes precedence, with ties broken by the longer host. A rule listed with
    both verdicts blocks. If no rule matches, ``rule`` is null, and the page is blocked if its
    `canonical_url` equals that of a ``url`` in ``blocklist``; otherwise it gets the ``default`` verdict.
    Null and empty blocklist entries are ignored.

    The host follows the first ``://`` and has its ASCII letters lowercased; the query and fragment are
    excluded. A null URL, or one without ``://``, has an empty host and path. Duplicate rows and null ids
    are classified normally, extra columns are ignored, and empty input produces no rows.
    """
    entries = _rule_entries(rules)
    if blocklist is not None:
        entries = entries.unionByName(
            _blocklist_entries(blocklist), allowMissingColumns=True
        )
    lookup_df = create_workspace(pages.sparkSession, "url-lists").keep(entries)
    bloom = BlockedBloomFilter.build(lookup_df.select("form"), max_bytes=filter_bytes)

    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = pages.select(
        "page_id",
        "url",
        translate(host, _UPPER, _LOWER).alias("host"),
        path.alias("path"),
    )
    keys = (
        _rule_lookup_keys(lookup_df)
        if blocklist is None
        else array_append(_rule_lookup_keys(lookup_df), _page_lookup_key())
    )
    probed = parsed.withColumn("forms", keys).withColumn(
        "forms", bloom.possible_hits(col("forms"))
    )

    unmatched = probed.filter("size(forms) = 0").drop("forms")
    return (
        _verify_candidates(probed, lookup_df)
        .unionByName(unmatched, allowMissingColumns=True)
        .fillna(default, ["verdict"])
    )


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    blocklist: DataFrame | None = None,
) -> DataFrame:
    """Return the pages allowed by `classify_urls`, preserving all input columns."""
    url = null_to_empty("url").alias("url")
    classified = classify_urls(pages, rules, default, blocklist=blocklist)
    urls = classified.filter(col("verdict") == BLOCK).select(url).distinct()
    blocked = create_workspace(pages.sparkSession, "blocked-urls").keep(urls)
    keyed_pages = pages.select(url, struct(pages["*"]).alias("row"))
    return join_lookup(
        keyed_pages, blocked, ["url"], "left_anti", small=fits_broadcast(blocked)
    ).select("row.*")


def _verify_candidates(probed: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return pages with Bloom filter hits, adding the ``rule`` and ``verdict`` of the highest-priority exact match.

    Duplicate rows are collapsed and re-expanded per input partition, so no single task has to regenerate all copies.
    """
    page_columns = probed.drop("forms").columns
    hits = probed.withColumn("task", spark_partition_id()).select(
        "*", posexplode("forms").alias("place", "form")
    )
    matched = join_lookup(
        hits.drop("forms"), lookup_df, ["form"], "left", small=fits_broadcast(lookup_df)
    )
    # Blocklist entries have a null rule length, which sorts lowest, so any matching rule takes precedence.
    priority = when(
        col("verdict").isNotNull(),
        struct(F.length("rule"), "host_length", "rule", "verdict"),
    )
    row_count = count_if(col("place") == 0).alias("rows")
    best = matched.groupBy(*page_columns, "task").agg(
        F.max(priority).alias("best"), row_count
    )
    return best.withColumn("row", explode(sequence(lit(1), "rows"))).select(
        *page_columns, "best.rule", "best.verdict"
    )


def _rule_entries(rules: DataFrame) -> DataFrame:
    host = translate("host", _UPPER, _LOWER)
    path = null_to_empty("path")
    grouped_rules = rules.filter("host != '' AND verdict IS NOT NULL").groupBy(
        concat(host, path).alias("rule"),
        F.length(host).alias("host_length"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    verdict = when(bool_and(col("verdict") == ALLOW), ALLOW).otherwise(BLOCK)
    return grouped_rules.agg(verdict.alias("verdict")).withColumn("form", col("rule"))


def _blocklist_entries(blocklist: DataFrame) -> DataFrame:
    return (
        blocklist.select(_page_lookup_key().alias("form"), lit(BLOCK).alias("verdict"))
        .dropna()
        .distinct()
    )


def _page_lookup_key() -> Column:
    """Prefix the canonical ``url`` with ``#``, which no host contains, so it cannot collide with a rule key."""
    return concat(lit("#"), canonical_url(null_to_empty("url")))


def _rule_lookup_keys(lookup_df: DataFrame) -> Column:
    """Build keys from host suffixes and path prefixes, using only the label counts and path lengths found in rules."""
    rule_sizes = lookup_df.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()
    label_counts, path_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )
    host, dot = col("host"), lit(".")
    host_suffixes = transform(
        label_counts, lambda count: call_function("substring_index", host, dot, -count)
    )
    prefix_lengths = F.filter(path_lengths, lambda length: length <= F.length("path"))
    return flatten(
        transform(
            array_distinct(host_suffixes),
            lambda suffix: transform(
                prefix_lengths, lambda length: concat(suffix, left(col("path"), length))
            ),
        )
    )
