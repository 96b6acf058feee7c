"""Tests for MinHash signatures against exact weighted Jaccard similarity, and clusters against all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from entrymart.llm import near_duplicates, queries
from entrymart.llm.arrays import lengths_to_offsets
from entrymart.llm.dart_minhash import dart_signatures
from entrymart.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from entrymart.llm.shingles import WeightedSets, build_shingle_sets
from entrymart.storage.scratch import ScratchFolder
from tests.compare import assert_rows
from tests.llm.corpus import documents, edge_case_documents, prose
from tests.samples import LARGE_SCALE_OPTIONS, FIXED_PARTITION_OPTIONS

SMALL_BLOCKS = NearDedupConfig(block_shingles=3000)


def _shingles(text):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def _similarity(left, right):
    overlap = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return overlap / (left.total() + right.total() - overlap)


def _brute_force_clusters(texts):
    shingles = {doc_id: _shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        if (
            right_id not in clusters[left_id]
            and _similarity(shingles[left_id], shingles[right_id]) >= 0.8
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


def _apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def _make_weighted_sets(*sets):
    keys, weights = zip(
        *(item for weighted_set in sets for item in sorted(weighted_set.items()))
    )
    return WeightedSets(
        np.array(keys, np.uint64),
        np.array(weights),
        lengths_to_offsets(np.array(list(map(len, sets)))),
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1.0}, {1: 4.0}),
        ({1: 0.3, 2: 20.0}, {1: 2.5, 2: 11.0, 3: 0.1}),
        (dict.fromkeys(range(9000), 1.0), dict.fromkeys(range(1000, 10_000), 1.0)),
        ({1: 1.0}, {2: 1.0}),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(one, other):
    first, second = dart_signatures(_make_weighted_sets(one, other), 4096)
    assert np.mean(first == second) == pytest.approx(
        _similarity(Counter(one), Counter(other)), abs=0.025
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [prose(i, i) for i in range(60)]
    batched = dart_signatures(build_shingle_sets(pa.array(texts), 5), 192)
    unbatched = [
        dart_signatures(build_shingle_sets(pa.array([text]), 5), 192)[0]
        for text in texts
    ]
    assert batched.all() and np.array_equal(batched, unbatched)


def test_query_matches_brute_force_clusters(spark, data_root):
    columns = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    expected = _brute_force_clusters(dict(zip(columns["doc_id"], columns["text"])))
    assert_rows(queries.near_duplicates(spark, str(data_root / "sf0.001")), expected)


@pytest.mark.parametrize(
    ("rules", "options"), [(NearDedupConfig(), {}), (SMALL_BLOCKS, LARGE_SCALE_OPTIONS)]
)
def test_matches_brute_force_on_large_clusters_chains_and_shared_passages(
    spark, configure, rules, options
):
    configure(options)
    rng = Random(1)
    original = prose("original", 200)
    passage = prose("passage", 120)
    variants = [
        _apply_random_edits(original, rng.randint(0, 7), rng) for _ in range(90)
    ]
    subvariants = [_apply_random_edits(text, 3, rng) for text in variants[:30]]
    chain = [prose("chain", 200)]
    while len(chain) < 25:
        chain.append(_apply_random_edits(chain[-1], 4, rng))
    overlapping = [f"{passage} {prose(seed, rng.randint(8, 60))}" for seed in range(80)]
    texts = [
        *variants,
        *subvariants,
        *chain,
        *overlapping,
        original.upper(),
        *(prose(seed, 50) for seed in range(100, 120)),
    ]
    rng.shuffle(texts)
    assert_rows(
        find_near_duplicates(documents(spark, texts), rules),
        _brute_force_clusters(dict(enumerate(texts))),
    )


def test_comparisons_scale_linearly_for_large_cluster_and_shared_passage(
    spark, monkeypatch
):
    rng = Random(2)
    original = prose("original", 200)
    passage = prose("passage", 150)
    texts = [original, *(_apply_random_edits(original, 2, rng) for _ in range(300))]
    texts += [f"{passage} {prose(seed, 50)}" for seed in range(300)]
    tile_sizes = []
    original_links = near_duplicates._DuplicateClassSearch._links

    def record_tile_sizes(search, tiles):
        tile_sizes.extend(
            row["count"]
            for row in tiles.groupBy("team", "block", "other_block").count().collect()
        )
        return original_links(search, tiles)

    monkeypatch.setattr(
        near_duplicates._DuplicateClassSearch, "_links", record_tile_sizes
    )
    assert (
        find_near_duplicates(documents(spark, texts), SMALL_BLOCKS)
        .filter("kept")
        .count()
        == 301
    )
    assert sum(tile_sizes) < 3 * len(texts) and max(tile_sizes) < 40


def test_large_clusters_do_not_skew_writes_when_broadcast_is_disabled(
    spark, configure, monkeypatch
):
    configure({**FIXED_PARTITION_OPTIONS, "spark.sql.files.minPartitionNum": "16"})
    copied = lit(prose("copied", 60))
    edited = concat_ws(" ", lit(prose("edited", 60)), "id")
    df = spark.range(0, 1200, 1, 16).select(
        "id", when(col("id") % 2 == 0, copied).otherwise(edited)
    )
    largest_file_fractions = []
    original_keep = ScratchFolder.keep

    def keep_and_record_skew(folder, table):
        stored_df = original_keep(folder, table)
        row_counts = [
            pq.read_metadata(file).num_rows for file in stored_df.inputFiles()
        ]
        if sum(row_counts) >= 600:
            largest_file_fractions.append(max(row_counts) / sum(row_counts))
        return stored_df

    monkeypatch.setattr(ScratchFolder, "keep", keep_and_record_skew)
    clusters_df = find_near_duplicates(df.toDF("doc_id", "text"), SMALL_BLOCKS)
    assert_rows(clusters_df.groupBy("class_id").count(), [(0, 600), (1, 600)])
    assert max(largest_file_fractions) < 0.4


def test_threshold_is_inclusive_and_shingles_are_weighted_by_count(spark):
    line = "one two three four five "
    texts = [
        "a b c d e f g h",
        "a b c d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
        line * 3,
        line * 30,
    ]
    clusters_df = find_near_duplicates(documents(spark, texts)).select(
        "doc_id", "class_id"
    )
    assert_rows(clusters_df, enumerate([0, 0, 2, 3, 4, 5]))


def test_handles_edge_case_rows(spark):
    df = edge_case_documents(spark)
    representatives = [
        (doc_id, doc_id, True) for doc_id in (1, 4, 5, 5, None, -(2**63))
    ]
    assert_rows(
        find_near_duplicates(df), [*representatives, (2, 1, False), (3, 1, False)]
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert_rows(deduplicated_df, df.filter("doc_id IS NULL OR doc_id NOT IN (2, 3)"))
    assert drop_near_duplicates(df.limit(0)).isEmpty()
