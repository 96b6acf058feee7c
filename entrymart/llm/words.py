"""Word segmentation and character n-gram hashing for any script. A word is a run of letters in a single script."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from entrymart.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)

# Inclusive code point ranges of each script's Unicode blocks. Letters outside these ranges map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": (
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
NO_SCRIPT = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
NUM_SCRIPTS = OTHER_SCRIPT + 1

MAX_NGRAM_LENGTH = 4
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


class Words(NamedTuple):
    """Word occurrences in a batch of texts, where text ``i`` contains words ``offsets[i]:offsets[i + 1]``.

    ``starts`` holds each word's code point offset within its text, and ``entries`` holds its vocabulary index.
    """

    offsets: np.ndarray
    starts: np.ndarray
    entries: np.ndarray


class Vocabulary(NamedTuple):
    """Distinct lowercased words, stored as concatenated code points with a length and script per word."""

    letters: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray

    def ngrams(self, hash_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram hashes and per-word n-gram counts for each n. Words are padded with boundary markers."""
        offsets = lengths_to_offsets(self.lengths + 2)
        padded = np.ones(offsets[-1], np.uint32)
        padded[concat_ranges(offsets[:-1] + 1, self.lengths)] = self.letters
        remaining_chars = np.repeat(offsets[1:], self.lengths + 2) - np.arange(
            len(padded)
        )
        hashes = np.zeros(len(padded), np.uint32)
        for n in range(1, MAX_NGRAM_LENGTH + 1):
            hashes = (hashes ^ hashes >> 15 ^ np.roll(padded, 1 - n)) * _GOLDEN_RATIO_32
            yield hashes[remaining_chars >= n] >> (32 - hash_bits), np.maximum(
                self.lengths + 3 - n, 0
            )


def split_words(texts: pa.Array) -> tuple[Words, Vocabulary]:
    """Split non-null texts into words and build a vocabulary. Combining marks extend a word but can't form one alone."""
    script_table, lowercase_table, is_letter = _character_tables()
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    text_starts = (
        lengths_to_offsets(np.array([len(text) + 1 for text in strings], np.int64)) + 1
    )

    scripts = script_table.take(code_points)
    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    is_word = is_letter.take(code_points.take(boundaries[:-1]))
    for run in np.flatnonzero(~is_word & (scripts.take(boundaries[:-1]) != NO_SCRIPT)):
        is_word[run] = is_letter[
            code_points[boundaries[run] : boundaries[run + 1]]
        ].any()
    runs = (
        to_binary(lowercase_table.take(code_points), boundaries)
        if len(boundaries)
        else pa.array([], pa.binary())
    )
    encoded_words = runs.filter(is_word).dictionary_encode()
    starts = boundaries[:-1][is_word]

    offsets = np.searchsorted(starts, text_starts)
    words = Words(
        offsets,
        starts - np.repeat(text_starts[:-1], np.diff(offsets)),
        encoded_words.indices.to_numpy(),
    )
    letters, vocab_offsets = from_binary(encoded_words.dictionary, "u4")
    return words, Vocabulary(
        letters, np.diff(vocab_offsets), script_table[letters[vocab_offsets[:-1]]]
    )


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the script, lowercase and is-letter lookup tables, indexed by code point."""
    code_points = range(sys.maxunicode + 1)
    categories = np.frombuffer(
        "".join(unicodedata.category(chr(cp))[0] for cp in code_points).encode(), "S1"
    )
    is_letter = categories == b"L"
    script_table = np.full(len(code_points), OTHER_SCRIPT, np.uint8)
    for script, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            script_table[first : last + 1] = script
    script_table[~is_letter & (categories != b"M")] = NO_SCRIPT
    lowercase_table = np.arange(len(code_points), dtype=np.uint32)
    lowercase_table[is_letter] = [
        ord(chr(cp).lower()[0]) for cp in np.flatnonzero(is_letter).tolist()
    ]
    return script_table, lowercase_table, is_letter
