"""Tests for I-Match fingerprints against a reference lexicon computed in plain Python."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, lit, sort_array, xxhash64

from entrymart.llm.fingerprints import Lexicon, LexiconConfig, fingerprint_similarity
from tests.compare import assert_rows
from tests.llm.corpus import documents, edge_case_documents, prose
from tests.samples import LARGE_SCALE_OPTIONS, table

RULES = LexiconConfig(least_idf=1.5, most_idf=4.0)
TEXTS = [f"the {prose(seed, 400)}" for seed in range(120)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.build(documents(spark, TEXTS), RULES)


@pytest.fixture(scope="module")
def listed():
    doc_frequencies = Counter(word for text in TEXTS for word in set(text.split()))
    return {
        word
        for word, count in doc_frequencies.items()
        if 1.5 <= math.log(len(TEXTS) / count) <= 4.0
    }


def _similarity_scores(spark, lexicon, pairs):
    pairs_df = table(
        spark,
        "place int, a string, b string",
        ((index, *pair) for index, pair in enumerate(pairs)),
    )
    fingerprinted_df = lexicon.fingerprint(
        lexicon.fingerprint(pairs_df, "a", "a"), "b", "b"
    )
    return [
        row[1]
        for row in sorted(
            fingerprinted_df.select(
                "place", fingerprint_similarity(col("a"), col("b"))
            ).collect()
        )
    ]


def test_lexicon_contains_terms_within_idf_range(spark, lexicon, listed):
    assert_rows(
        lexicon.terms, table(spark, "word string", zip(listed)).select(xxhash64("word"))
    )


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark, lexicon, listed):
    doc_terms = sorted(listed.intersection(TEXTS[0].split()))
    reworded = f"unheard-of THE {', '.join(doc_terms * 2).upper()}!"
    missing_one_term = " ".join(doc_terms[1:])
    reworded_score, missing_term_score = _similarity_scores(
        spark, lexicon, [(TEXTS[0], reworded), (TEXTS[0], missing_one_term)]
    )
    assert reworded_score == 1 and 0.5 < missing_term_score < 1


def test_subset_membership_matches_configured_shares_and_is_independent_of_other_terms(
    spark, lexicon, listed
):
    def get_subset_hashes(texts):
        return [
            row.fingerprint.split("-")
            for row in sorted(lexicon.fingerprint(documents(spark, texts)).collect())
        ]

    terms = sorted(listed)
    is_member = np.array(get_subset_hashes(terms)) != ""
    assert is_member.mean(axis=0) == pytest.approx(RULES.subset_shares, abs=0.03)
    baseline, *leave_one_out = get_subset_hashes(
        " ".join(set(terms[:60]) - {term}) for term in [None, *terms[:60]]
    )
    assert np.array_equal(np.array(leave_one_out) != np.array(baseline), is_member[:60])


def test_similarity_decreases_with_edit_size(spark, lexicon):
    def mean_similarity(num_replaced):
        pairs = [
            (a, " ".join(a.split()[num_replaced:] + b.split()[:num_replaced]))
            for a, b in zip(TEXTS, TEXTS[60:])
        ]
        return sum(_similarity_scores(spark, lexicon, pairs)) / len(pairs)

    small_edit_score, half_edit_score, full_edit_score = map(
        mean_similarity, (8, 200, 401)
    )
    assert (
        small_edit_score > 0.4
        and small_edit_score > half_edit_score > 0.04
        and full_edit_score < 0.01
    )


@pytest.mark.parametrize(
    "copies", [8, 60, 1080], ids=["a sixteenth", "a third", "nine tenths"]
)
def test_heavily_duplicated_text_remains_similar_to_near_duplicates(spark, copies):
    words = prose("popular", 300).split()
    frequent_text = " ".join(words)
    # Build synthetic near-duplicates by replacing three words with three from another text.
    near_duplicates = [
        " ".join(words[:i] + TEXTS[i].split()[1:4] + words[i + 3 :])
        for i in range(0, 120, 3)
    ]
    skewed_lexicon = Lexicon.build(documents(spark, TEXTS + [frequent_text] * copies))
    scores = _similarity_scores(
        spark,
        skewed_lexicon,
        [(frequent_text, other) for other in near_duplicates + TEXTS],
    )
    near_duplicate_scores = scores[: len(near_duplicates)]
    unrelated_scores = scores[len(near_duplicates) :]
    assert min(near_duplicate_scores) > 0.3 and np.mean(near_duplicate_scores) > 0.55
    assert (
        max(unrelated_scores) < min(near_duplicate_scores)
        and np.mean(unrelated_scores) < 0.03
    )


def test_heavy_duplication_preserves_partial_overlap_similarity(spark):
    frequent_text = prose("popular", 400)
    lexicons = (
        Lexicon.build(documents(spark, TEXTS + [frequent_text] * copies))
        for copies in (1, 60)
    )
    overlapping_texts = [
        " ".join(frequent_text.split()[i : i + 200] + text.split()[:200])
        for i, text in enumerate(TEXTS)
    ]
    baseline_score, skewed_score = (
        np.mean(
            _similarity_scores(
                spark, lex, [(frequent_text, text) for text in overlapping_texts]
            )
        )
        for lex in lexicons
    )
    assert skewed_score > 0.9 * baseline_score > 0


def test_lexicon_too_large_to_broadcast_produces_same_fingerprints(
    spark, configure, lexicon
):
    df = documents(spark, [*TEXTS, *TEXTS[:5], None, "unheard"])
    expected = lexicon.fingerprint(df).collect()
    configure(LARGE_SCALE_OPTIONS)
    join_based_lexicon = Lexicon.build(documents(spark, TEXTS), RULES)
    assert lexicon.slots is not None and join_based_lexicon.slots is None
    assert_rows(join_based_lexicon.fingerprint(df), expected)


def test_fingerprint_plan_has_no_shuffle_python_udf_or_per_row_table_copy(
    spark, lexicon, capsys
):
    lexicon.fingerprint(spark.range(3).selectExpr("string(id) AS text")).explain()
    plan = capsys.readouterr().out
    assert not any(fragment in plan for fragment in ("Exchange", "Python", "AS slots"))


def test_handles_edge_cases_and_empty_input(spark):
    df = edge_case_documents(spark)
    result_df = Lexicon.build(df).fingerprint(df.withColumn("fingerprint", lit(0)))
    assert_rows(result_df.drop("fingerprint"), df)
    groups_df = result_df.groupBy("fingerprint").agg(sort_array(collect_list("doc_id")))
    assert sorted(ids for _, ids in groups_df.collect()) == [
        [],
        [-(2**63)],
        [1, 2, 3],
        [4],
        [5, 5],
    ]
    assert_rows(
        result_df.select(
            fingerprint_similarity(result_df.fingerprint, result_df.fingerprint)
        ).distinct(),
        [(1.0,)],
    )
    assert Lexicon.build(df.limit(0)).fingerprint(df.limit(0)).isEmpty()
