"""Encode text with a ``tokenizers`` file, caching token ids so each distinct word is tokenized once per worker.

Most words in a corpus are repeats. Texts are split at boundaries the tokenizer would use anyway, and
each fragment's ids are looked up in a cache. If splitting changes the ids of a probe text, whole texts
are encoded instead. An uncached word that is unaffected by normalization and pre-tokenization is passed
directly to the tokenizer's model, since those preprocessing steps dominate the runtime.
"""

import os
import re
import string
import uuid
from array import array
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from entrymart.llm.arrays import from_binary, splitmix64, to_binary

TEXT_BATCH_BYTES = 4 << 20
CACHE_BYTES = 48 << 20

# The library is fastest on small batches of short texts, whose results fit in the CPU cache.
_TEXTS_PER_CALL = 16
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BEGINS_WORD = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), list(_UNICODE_SPACE_LEAD_BYTES)
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_FOLLOWS_WORD = np.isin(np.arange(256), list(b'\n!"#$%&)*,.'))
_HASH_BATCH_SIZE = 1 << 14
# Letter ranges that are stable across Unicode versions: Latin, Greek, Cyrillic, kana, Han and Hangul.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-ώА-яぁ-んァ-ヶ一-龥가-힣]*$"
# A byte-level model maps visible Latin-1 bytes to themselves and all other bytes to code points starting at 256.
_IS_VISIBLE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xA1:0xAD, 0xAE:0x100])
_BYTE_TO_UNICODE = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")
_PROBE_TEXT = 'It\'s 12,5 Über-words.\nNext  one, "ΟΔΟΣ" e\u0301 \u0301x\xa0 y \u3000z!!\n\n\tend) a&b c* 語 d.e \n f '


def tokenizer_file(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class DocumentEncoder:
    """A serializable encoder holding a broadcast tokenizer definition and the end-of-document token id."""

    definition: Broadcast = field(compare=False)
    end_id: int
    vocabulary_size: int
    identity: uuid.UUID = field(default_factory=uuid.uuid4)

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> Self:
        """Read the tokenizer file on the driver and broadcast it, so executors don't need a local copy."""
        definition = Path(path).read_text(encoding="utf-8")
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), end_id, max_token_id + 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each. Return the flat token ids and per-text offsets."""
        ids, offsets = _get_worker_tokenizer(self).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


@lru_cache(maxsize=1)
def _get_worker_tokenizer(encoder: DocumentEncoder) -> "RememberingTokenizer":
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs a task on every core
    return RememberingTokenizer(Tokenizer.from_str(encoder.definition.value))


class RememberingTokenizer:
    """A tokenizer with a size-bounded cache that returns the same ids as ``encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer: Tokenizer, remembered_bytes: int = CACHE_BYTES):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._remembered_bytes = remembered_bytes
        # Each hash slot stores a cache entry index. Entry 0, the empty fragment, marks a free slot.
        self._fragments = self._ids = pa.array([b""], pa.binary())
        self._slots = np.zeros(1 << (remembered_bytes // 16).bit_length(), np.int32)
        self._keeps_plain_words = _keeps_plain_words(tokenizer)
        probe = pa.array(
            [
                _PROBE_TEXT,
                *(
                    f"a {token.content} b"
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self.by_fragments = all(
            map(
                np.array_equal, self._encode_fragments(probe), self._encode_whole(probe)
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids and per-text offsets."""
        return (
            self._encode_fragments(texts)
            if self.by_fragments
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), array("q", [0])
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(strings), _TEXTS_PER_CALL):
            batch = strings[start : start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.extend(encoding.ids)
                offsets.append(len(ids))
        return np.array(ids, np.uint32), np.array(offsets, np.int64)

    def _encode_fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_bytes, text_offsets = from_binary(texts)
        split_points = _find_safe_split_points(text_bytes, text_offsets)
        entry_indices = self._entries(
            to_binary(text_bytes, split_points),
            _hash_fragments(text_bytes, split_points),
        )
        ids, fragment_offsets = from_binary(self._ids.take(entry_indices), "u4")
        return ids, fragment_offsets[np.searchsorted(split_points, text_offsets)]

    def _entries(self, fragments: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the cache entry index of each fragment, tokenizing and inserting any cache misses.

        A lookup probes at most two slots, regardless of the load factor. A fragment evicted by a hash
        collision is simply tokenized again.
        """
        while (
            len(self._fragments) > 1
            and self._fragments.nbytes + self._ids.nbytes > self._remembered_bytes
        ):
            num_retained = (
                len(self._fragments) * 3 // 4
            )  # Keep the oldest entries, as frequent words appear early
            self._fragments, self._ids = (
                self._fragments[:num_retained],
                self._ids[:num_retained],
            )
            self._slots[self._slots >= num_retained] = 0
        slots = hashes & (len(self._slots) - 1)
        entry_indices = self._slots[slots]
        misses = np.flatnonzero(self._differ(entry_indices, fragments))
        entry_indices[misses] = self._slots[slots[misses] ^ 1]
        misses = misses[self._differ(entry_indices[misses], fragments.take(misses))]

        new_fragments = fragments.take(misses).dictionary_encode()
        slots = slots[misses]
        entry_indices[misses] = new_indices = (
            len(self._fragments) + new_fragments.indices.to_numpy()
        )
        self._fragments, self._ids = (
            pa.concat_arrays([self._fragments, new_fragments.dictionary]),
            pa.concat_arrays(
                [self._ids, self._new_ids(new_fragments.dictionary.cast(pa.string()))]
            ),
        )
        self._slots[slots ^ (self._slots[slots] > 0)] = new_indices
        return entry_indices

    def _differ(self, entry_indices: np.ndarray, fragments: pa.Array) -> np.ndarray:
        # Compare lengths first, so a very long entry in a frequent word's slot isn't copied for every occurrence.
        same_length = (
            pc.binary_length(self._fragments).to_numpy()[entry_indices]
            == pc.binary_length(fragments).to_numpy()
        )
        return pc.not_equal(
            self._fragments.take(entry_indices * same_length), fragments
        ).to_numpy(zero_copy_only=False)

    def _new_ids(self, fragments: pa.Array) -> pa.Array:
        """Tokenize fragments and pack each fragment's ids into one binary value."""
        if not self._keeps_plain_words:
            return to_binary(*self._encode_whole(fragments))
        is_plain = pc.match_substring_regex(fragments, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_ids = to_binary(*self._encode_plain_words(fragments.filter(is_plain)))
        other_ids = to_binary(*self._encode_whole(fragments.filter(~is_plain)))
        input_order = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(input_order)

    def _encode_plain_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_bytes, word_offsets = from_binary(words)
        mapped_text = _BYTE_TO_UNICODE.take(word_bytes).tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids, offsets = array("I"), array("q", [0])
        for start, stop in pairwise(word_offsets.tolist()):
            ids.fromlist([token.id for token in tokenize(mapped_text[start:stop])])
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.array(offsets, np.int64)


def _keeps_plain_words(tokenizer: Tokenizer) -> bool:
    """Return whether a run of letters, with an optional leading space, reaches the model unsplit and unmodified."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and not pre_tokenizer.add_prefix_space
        and not any(re.match(_PLAIN_WORD, token.content) for token in added_tokens)
    )


def _hash_fragments(text_bytes: np.ndarray, split_points: np.ndarray) -> np.ndarray:
    """Compute a 32-bit hash of each fragment from its length and its first and last eight bytes."""
    padded = np.concatenate([text_bytes, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(text_bytes), "<u8", padded, strides=(1,))
    hashes = np.empty(len(split_points) - 1, np.uint32)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch_offsets = split_points[start : start + _HASH_BATCH_SIZE + 1]
        lengths = np.diff(batch_offsets)
        keys = windows[batch_offsets[:-1]] << np.maximum(64 - 8 * lengths, 0).view(
            np.uint64
        )
        long_indices = np.flatnonzero(lengths > 8)
        keys[long_indices] += splitmix64(windows[batch_offsets[long_indices + 1] - 8])
        hashes[start : start + _HASH_BATCH_SIZE] = splitmix64(
            keys + lengths.view(np.uint64)
        )
    return hashes


def _find_safe_split_points(
    text_bytes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return the byte offsets at which to split texts into fragments.

    Splits occur at text boundaries, spaces before a word, punctuation after a letter, and words after a single newline.
    """
    candidates = np.flatnonzero(text_bytes[1:-1] < ord("0")) + 1
    prev = text_bytes[candidates - 1]
    curr = text_bytes[candidates]
    precedes_word = _BEGINS_WORD.take(text_bytes[candidates + 1])
    is_split = np.zeros(len(text_bytes) + 1, bool)
    is_split[candidates] = (precedes_word & (curr == ord(" "))) | (
        _FOLLOWS_WORD.take(curr) & _IS_LETTER.take(prev)
    )
    is_split[
        candidates[precedes_word & (curr == ord("\n")) & (prev > 0x20) & (prev < 0x7F)]
        + 1
    ] = True
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
