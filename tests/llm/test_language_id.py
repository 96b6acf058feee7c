"""Tests for Viterbi decoding against brute force, and language identification on unseen text in synthetic languages."""

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from entrymart.llm import queries
from entrymart.llm.arrays import lengths_to_offsets
from entrymart.llm.language_id import LanguageModel, filter_identified_documents
from entrymart.llm.viterbi import viterbi_decode
from entrymart.llm.words import split_words
from tests.compare import assert_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, edge_case_documents, prose
from tests.samples import table

SYLLABLES = {
    "soft": "la mi no re sa lu",
    "hard": "krz tsch pf ung la ck",
    "east": "да ро ми ка ло",
}


def _generate_text(language, num_words, seed="unseen"):
    return prose(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    labels = ["soft"] * 30 + ["hard"] * 20 + ["east"] * 10
    rows = [
        (doc_id, _generate_text(label, 80, doc_id), label, None)
        for doc_id, label in enumerate(labels)
    ]
    return LanguageModel.train(
        table(
            spark,
            DOCUMENT_SCHEMA,
            [*rows, (99, _generate_text("hard", 9000), None, None)],
        )
    )


def _identify(spark, model, texts, **options):
    return [
        row[1]
        for row in sorted(
            documents(spark, texts)
            .select("doc_id", model.identify(**options))
            .collect()
        )
    ]


@pytest.mark.parametrize("penalty", [0.0, 0.7, 50.0])
def test_viterbi_finds_highest_scoring_path(penalty):
    rng = np.random.default_rng(3)
    offsets = lengths_to_offsets(np.array([3, 0, 7, 1, 7, 5, 0]))
    scores = rng.normal(size=(3, 9))
    symbols = rng.integers(0, 9, offsets[-1])
    labels = viterbi_decode(scores, symbols, offsets, penalty)

    def score_path(path, sequence):
        return sum(
            scores[step] for step in zip(path, sequence)
        ) - penalty * np.count_nonzero(np.diff(path))

    for start, stop in pairwise(offsets):
        best_score = max(
            score_path(path, symbols[start:stop])
            for path in product(range(3), repeat=stop - start)
        )
        assert score_path(labels[start:stop], symbols[start:stop]) == pytest.approx(
            best_score
        )


def test_splits_words_at_script_boundaries():
    words, vocabulary = split_words(
        pa.array(["😀Abe\u0301да1ab", "", "\u0301 2", "नमस्ते AB"])
    )
    assert words.offsets.tolist() == [0, 3, 3, 3, 5] and words.starts.tolist() == [
        1,
        5,
        8,
        0,
        7,
    ]
    assert words.entries.tolist() == [
        0,
        1,
        2,
        3,
        2,
    ] and vocabulary.lengths.tolist() == [4, 2, 2, 6]


def test_spans_match_language_boundaries(spark, model):
    parts = {
        "soft": _generate_text("soft", 30),
        "hard": _generate_text("hard", 12),
        "east": _generate_text("east", 1),
    }
    text = f"😀 {'. '.join(parts.values()).upper()}!"
    (prediction,) = _identify(spark, model, [text])
    assert [
        (span.lang, text[span.start : span.end].lower()) for span in prediction.spans
    ] == list(parts.items())
    letter_counts = {
        language: len(part.replace(" ", "")) for language, part in parts.items()
    }
    assert prediction.lang == "soft" and prediction.score == pytest.approx(
        letter_counts["soft"] / sum(letter_counts.values())
    )


def test_switch_penalty_prevents_separate_span_for_loanword(spark, model):
    text = f"{_generate_text('soft', 10)} krztschpfung {_generate_text('soft', 10)}"
    assert len(_identify(spark, model, [text])[0].spans) == 1
    assert len(_identify(spark, model, [text], switch_penalty=1.0)[0].spans) == 3


def test_texts_without_letters_or_in_unknown_script_score_zero_and_are_dropped(
    spark, model
):
    texts = [None, "", "12 + 3 \u0301", "γειά σου", _generate_text("hard", 5)]
    expected = [*[("und", 0.0)] * 3, ("soft", 0.0), ("hard", 1.0)]
    assert [
        (prediction.lang, prediction.score)
        for prediction in _identify(spark, model, texts)
    ] == expected
    assert_rows(
        filter_identified_documents(documents(spark, texts), model).select("doc_id"),
        [(4,)],
    )


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    predictions_df = queries.document_languages(spark, str(data_root / "sf0.01"))
    rows = predictions_df.join(
        spark.read.parquet(str(data_root / "sf0.01/documents.parquet")), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) > 0.98


def test_handles_edge_case_rows(spark):
    df = edge_case_documents(spark)
    with_letters_df = df.filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 3)")
    assert_rows(
        filter_identified_documents(df, LanguageModel.train(df)), with_letters_df
    )
    empty_model = LanguageModel.train(df.limit(0))
    assert_rows(df.select(empty_model.identify()["lang"]).distinct(), [("und",)])
    assert_rows(filter_identified_documents(df, empty_model), df)
    no_letters_model = LanguageModel.train(df.filter("doc_id = 2"))
    assert _identify(spark, no_letters_model, ["word"])[0].lang == "xx"
    assert filter_identified_documents(df.limit(0), no_letters_model).isEmpty()
