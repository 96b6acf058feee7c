"""Language identification with support for mixed-language text.

A word's candidate languages are limited to those that use its script. Naive Bayes over character
n-grams scores the candidates, and Viterbi decoding labels the words, applying a penalty for each
language switch. Consecutive words with the same label form a span.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, desc, lit, struct

from entrymart.llm.arrays import lengths_to_offsets, parent_indices
from entrymart.llm.corpus import null_to_empty
from entrymart.llm.tasks import (
    Batches,
    byte_lengths,
    slice_batches,
    map_batches,
    split_by_budget,
)
from entrymart.llm.viterbi import viterbi_decode
from entrymart.llm.words import (
    MAX_NGRAM_LENGTH,
    NUM_SCRIPTS,
    Vocabulary,
    Words,
    split_words,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_BITS = 16
_NGRAM_BUCKETS = 1 << _NGRAM_BITS
_MIN_SCRIPT_SHARE = 0.05
_BACKGROUND_SHARE = 0.01
# Cap the log-likelihood penalty that a single word, such as a name or loanword, can impose on a language.
_WORD_SCORE_CAP = 6.0
_EXCLUDED_SCORE = -1e4
_COUNTED_BYTES_AT_ONCE = 2 << 20
_MOST_BYTES_AT_ONCE = 3 << 20
_SCORES_AT_ONCE = 32 << 20
_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: bigint, end: bigint, lang: string>>>"


class _LanguageProfiles(NamedTuple):
    """Each language's name, n-gram log-probabilities and scripts, with the most frequent language first."""

    names: pa.Array
    log_odds: np.ndarray
    uses_script: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model. Uses 256 KB per language regardless of corpus size."""

    languages: tuple[str, ...]
    profiles: Broadcast

    @classmethod
    def train(cls, labelled_df: DataFrame) -> Self:
        """Train on n-gram and script counts from the full ``text`` of every row with a non-null ``lang``."""
        training_df = labelled_df.select(
            col("lang").cast("string").alias("lang"),
            null_to_empty("text").alias("text"),
        ).dropna()
        language_counts = (
            training_df.groupBy("lang").count().orderBy(desc("count"), "lang")
        )
        names = [row.lang for row in language_counts.take(MAX_LANGUAGES + 1)]
        if len(names) > MAX_LANGUAGES:
            raise ValueError(
                f"The column lang has more than {MAX_LANGUAGES} different values"
            )

        partial_counts = map_batches(
            training_df,
            partial(_count_features, names=names),
            "feature bigint, uses double",
        )
        totals = (
            partial_counts.groupBy("feature").agg(F.sum("uses").alias("uses")).toArrow()
        )
        counts = np.zeros((len(names), _NGRAM_BUCKETS + NUM_SCRIPTS))
        counts.flat[totals["feature"].to_numpy()] = totals["uses"].to_numpy()
        ngram_freqs, script_freqs = (
            part / np.maximum(part.sum(1, keepdims=True), 1)
            for part in np.hsplit(counts, [_NGRAM_BUCKETS])
        )
        background = (ngram_freqs.sum(axis=0) + 1 / _NGRAM_BUCKETS) / (len(names) + 1)
        log_probs = np.log(
            ngram_freqs + _BACKGROUND_SHARE * background, dtype=np.float32
        )
        profiles = _LanguageProfiles(
            pa.array(names, pa.string()), log_probs, script_freqs >= _MIN_SCRIPT_SHARE
        )
        return cls(
            tuple(names), labelled_df.sparkSession.sparkContext.broadcast(profiles)
        )

    def identify(self, text: str = "text", switch_penalty: float = 8.0) -> Column:
        """Return a struct of ``lang`` (the language with the most letters), ``score`` (its share) and ``spans``.

        Each span has zero-based ``start`` and ``end`` code point offsets and a ``lang``. Text is never
        truncated. The result is ``und`` with score 0 and no spans if the text is null or has no letters, or
        if the model has no languages. Letters in an unknown script do not count towards any language.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED), lit(0.0), array()).cast(_RESULT_SCHEMA)
        profiles = self.profiles
        byte_budget = min(_MOST_BYTES_AT_ONCE, _SCORES_AT_ONCE // len(self.languages))

        @arrow_udf(_RESULT_SCHEMA)
        def identify_language(texts: pa.Array) -> pa.Array:
            slices = split_by_budget(byte_lengths(texts), byte_budget)
            return pa.concat_arrays(
                [
                    _identify_languages(
                        texts[start:stop], profiles.value, switch_penalty
                    )
                    for start, stop in slices
                ]
            )

        return identify_language(null_to_empty(text))


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows where a single known language accounts for at least ``min_score`` of the letters.

    All columns are preserved. Rows with null text or no letters are dropped, and duplicate rows are
    kept or dropped together. If the model has no languages, all rows are kept.
    """
    return (
        documents.filter(model.identify()["score"] >= min_score)
        if model.languages
        else documents
    )


def _count_features(batches: Batches, names: list[str]) -> Batches:
    counts = np.zeros((len(names), _NGRAM_BUCKETS + NUM_SCRIPTS))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            feature_counts = counts[names.index(language)]
            for chunk in slice_batches(
                [batch.filter(pc.equal(batch["lang"], language))],
                "text",
                _COUNTED_BYTES_AT_ONCE,
            ):
                words, vocabulary = split_words(chunk["text"])
                word_counts = np.bincount(words.entries).astype(float)
                feature_counts[_NGRAM_BUCKETS:] += np.bincount(
                    vocabulary.scripts, word_counts * vocabulary.lengths, NUM_SCRIPTS
                )
                for hashes, ngrams_per_word in vocabulary.ngrams(_NGRAM_BITS):
                    feature_counts[:_NGRAM_BUCKETS] += np.bincount(
                        hashes, np.repeat(word_counts, ngrams_per_word), _NGRAM_BUCKETS
                    )
    yield pa.record_batch(
        {"feature": np.flatnonzero(counts), "uses": counts[counts > 0]}
    )


def _score_words(vocabulary: Vocabulary, profiles: _LanguageProfiles) -> np.ndarray:
    """Return the log-likelihood per language and word, relative to the word's best-scoring language."""
    scores = np.zeros((len(profiles.names), len(vocabulary.lengths)), np.float32)
    for hashes, ngrams_per_word in vocabulary.ngrams(_NGRAM_BITS):
        word_indices = np.flatnonzero(ngrams_per_word)
        log_probs = profiles.log_odds.take(hashes, axis=1)
        scores[:, word_indices] += np.add.reduceat(
            log_probs, lengths_to_offsets(ngrams_per_word)[word_indices], axis=1
        )
    is_candidate = (profiles.uses_script | ~profiles.uses_script.any(axis=0))[
        :, vocabulary.scripts
    ]
    best_scores = scores.max(axis=0, where=is_candidate, initial=-np.inf)
    # Normalize because each letter was counted in n-grams of every length.
    return np.where(
        is_candidate,
        np.maximum((scores - best_scores) / MAX_NGRAM_LENGTH, -_WORD_SCORE_CAP),
        _EXCLUDED_SCORE,
    )


def _identify_languages(
    texts: pa.Array, profiles: _LanguageProfiles, switch_penalty: float
) -> pa.Array:
    words, vocabulary = split_words(texts)
    labels = viterbi_decode(
        _score_words(vocabulary, profiles), words.entries, words.offsets, switch_penalty
    )

    text_indices = parent_indices(np.diff(words.offsets))
    lengths = vocabulary.lengths.take(words.entries)
    is_known_script = profiles.uses_script.any(axis=0)[vocabulary.scripts].take(
        words.entries
    )
    num_languages = len(profiles.names)
    letter_counts = np.bincount(
        text_indices * num_languages + labels,
        lengths * is_known_script,
        len(texts) * num_languages,
    ).reshape(len(texts), -1)
    total_letters = np.bincount(text_indices, lengths, len(texts))

    main_language = profiles.names.take(
        pa.array(letter_counts.argmax(axis=1), mask=total_letters == 0)
    ).fill_null(UNDETERMINED)
    score = letter_counts.max(axis=1) / np.maximum(total_letters, 1)
    spans = _build_spans(words, lengths, labels, profiles.names)
    return pa.StructArray.from_arrays(
        [main_language, score, spans], ["lang", "score", "spans"]
    )


def _build_spans(
    words: Words, lengths: np.ndarray, labels: np.ndarray, names: pa.Array
) -> pa.Array:
    boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.offsets)
    first_words = boundaries[:-1]
    last_words = boundaries[1:] - 1
    fields = [
        words.starts[first_words],
        words.starts[last_words] + lengths[last_words],
        names.take(labels[first_words]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, words.offsets), spans)
