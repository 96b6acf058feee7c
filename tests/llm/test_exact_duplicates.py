"""Tests for Grace hash deduplication against reference implementations in plain Python and SQL."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from entrymart.definitions import definition
from entrymart.llm import exact_duplicates, queries
from entrymart.llm.exact_duplicates import (
    ExactDedupConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
    find_first_occurrences,
)
from tests.compare import assert_rows
from tests.llm.corpus import documents, edge_case_documents, prose, sql_rows
from tests.samples import LARGE_SCALE_OPTIONS

SKEWED_TEXTS = [
    "Copy" if number % 3 == 0 else f"{number % 700} text" for number in range(1500)
]
SKEWED_TEXTS += ["cOPY", "É", "é", None, ""]


def _expected_duplicates(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[(text or "").encode().lower()].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(content).hexdigest(),
        )
        for content, ids in groups.items()
        for doc_id in ids
    ]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    assert_rows(
        queries.exact_duplicates(spark, str(data_dir)),
        sql_rows(definition("exact_duplicates"), data_dir),
    )


@pytest.mark.parametrize("options", [{}, LARGE_SCALE_OPTIONS])
def test_repeated_bucket_overflow_preserves_duplicate_groups(spark, configure, options):
    configure(options)
    df = documents(spark, SKEWED_TEXTS)
    config = ExactDedupConfig(bucket_bytes=3000)
    expected = _expected_duplicates(SKEWED_TEXTS)
    assert_rows(find_exact_duplicates(df, config), expected)
    expected_deduplicated = [
        (doc_id, SKEWED_TEXTS[doc_id], None, None)
        for doc_id, _, _, is_kept, _ in expected
        if is_kept
    ]
    assert_rows(drop_exact_duplicates(df, config), expected_deduplicated)


def test_hash_tables_stay_small_with_skewed_input(spark):
    records_df = exact_duplicates._prepare_records(
        documents(spark, SKEWED_TEXTS), lit(False)
    )
    levels = exact_duplicates._partition_and_deduplicate(
        records_df, ExactDedupConfig(bucket_bytes=3000), keep_texts=False
    )
    max_slice_sizes = [
        level.groupBy("bucket", "slice").count().agg(F.max("count")).first()[0]
        for level in levels
    ]
    assert len(levels) > 2 and max(max_slice_sizes) < 40


def test_texts_exceeding_bucket_size_are_compared_in_full(spark):
    texts = [prose(1, 500) + suffix for suffix in "ab" * 10]
    assert_rows(
        find_exact_duplicates(
            documents(spark, texts), ExactDedupConfig(bucket_bytes=100)
        ),
        _expected_duplicates(texts),
    )


def test_allocates_enough_buckets_for_highly_compressible_distinct_texts(spark):
    texts = [f"{'a' * 20_000}{number}" for number in range(1500)]
    assert_rows(
        find_exact_duplicates(
            documents(spark, texts), ExactDedupConfig(bucket_bytes=500_000)
        ),
        _expected_duplicates(texts),
    )


def test_preserves_nested_and_datetime_columns_in_non_utc_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Chatham"})
    extra_columns = (
        "timestamp_seconds(1e9) AS fetched",
        "map('a', array(1.5BD)) AS scores",
        "date'2016-04-01' AS day",
    )
    df = documents(spark, ["a", "A"]).selectExpr("*", *extra_columns)
    assert_rows(drop_exact_duplicates(df), df.filter("doc_id = 1"))


def test_hash_table_handles_collisions():
    class CollidingBytes(bytes):
        def __hash__(self):
            return 15

    assert find_first_occurrences(
        [CollidingBytes(content) for content in (b"a", b"b", b"a", b"c", b"b")]
    ) == [0, 1, 0, 3, 1]


def test_matching_is_case_sensitive_when_fold_case_is_disabled(spark):
    result_df = find_exact_duplicates(
        documents(spark, ["a", "A", "a"]), ExactDedupConfig(fold_case=False)
    )
    assert_rows(result_df.select("doc_id", "keep_id"), [(0, 2), (1, 1), (2, 2)])


def test_handles_edge_cases_and_empty_input(spark):
    df = edge_case_documents(spark)
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (3, 4, None, -(2**63))]
    duplicate_rows = [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (5, 5, 2, True),
        (5, 5, 2, False),
    ]
    assert_rows(
        find_exact_duplicates(df).drop("text_sha256"), unique_rows + duplicate_rows
    )
    deduplicated_df = drop_exact_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_rows(deduplicated_df, df.filter("NOT doc_id <=> 1").distinct())
    assert (
        find_exact_duplicates(df.limit(0)).isEmpty()
        and drop_exact_duplicates(df.limit(0)).isEmpty()
    )
