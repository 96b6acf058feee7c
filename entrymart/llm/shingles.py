"""Build weighted sets of word shingles from texts and compute their exact similarity.

Texts are lowercased and split on whitespace. A shingle's weight is its occurrence count, and a text
shorter than the shingle size becomes a single shingle. Similarity is the weighted Jaccard index.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from entrymart.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)


class WeightedSets(NamedTuple):
    """Non-empty sets, where set ``i`` holds the sorted 64-bit ``keys[offsets[i]:offsets[i + 1]]`` and their weights."""

    keys: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.add.reduceat(self.weights, self.offsets[:-1])

    def units(self) -> np.ndarray:
        """Return a distinct key per unit of weight, reducing weighted overlap to plain set intersection."""
        return np.repeat(self.keys, self.weights) + concat_ranges(0, self.weights).view(
            np.uint64
        )


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> WeightedSets:
    """Build a weighted shingle set for each text. The array must be non-empty and contain no nulls."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    counts = words.value_lengths().to_numpy()
    encoded = words.flatten().dictionary_encode()
    # Zero-pad each text so that its shingles do not cross into the next one.
    text_offsets = lengths_to_offsets(counts + shingle_words)
    padded = np.zeros(text_offsets[-1], np.uint64)
    padded[concat_ranges(text_offsets[:-1], counts)] = _hash_words(
        encoded.dictionary
    ).take(encoded.indices.to_numpy())

    shingle_counts = np.maximum(counts - shingle_words + 1, 1)
    starts = concat_ranges(text_offsets[:-1], shingle_counts)
    offsets = lengths_to_offsets(shingle_counts)
    factors = splitmix64(np.arange(shingle_words, dtype=np.uint64)) | np.uint64(1)
    keys = splitmix64(
        sum(padded[pos:].take(starts) * factor for pos, factor in enumerate(factors))
    )
    for start, stop in pairwise(offsets):
        keys[start:stop].sort()

    is_run_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    return WeightedSets(
        keys[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def find_spanning_edges(
    sets: WeightedSets, labels: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of similar sets that form a spanning forest over the classes given by ``labels``."""
    totals, labels = sets.totals(), labels.copy()
    _, units, doc_counts = np.unique(
        sets.units(), return_inverse=True, return_counts=True
    )
    is_shared = doc_counts[units] > 1
    units = units[is_shared]
    shared_counts = np.add.reduceat(is_shared, lengths_to_offsets(totals)[:-1])
    starts = lengths_to_offsets(shared_counts)
    in_source = np.zeros(len(doc_counts), bool)

    def filter_similar(
        source: int, targets: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return targets[
            overlaps / (totals[source] + totals[targets] - overlaps) >= threshold
        ]

    candidates = np.flatnonzero(shared_counts / totals >= threshold)
    for next_pos, source in enumerate(candidates[:-1], 1):
        targets = candidates[next_pos:][labels[candidates[next_pos:]] != labels[source]]
        targets = filter_similar(
            source, targets, np.minimum(shared_counts[source], shared_counts[targets])
        )
        if not len(targets):
            continue
        source_units = units[starts[source] : starts[source + 1]]
        in_source[source_units] = True
        is_match = in_source.take(
            units.take(concat_ranges(starts[targets], shared_counts[targets]))
        )
        in_source[source_units] = False
        similar = filter_similar(
            source,
            targets,
            np.add.reduceat(is_match, lengths_to_offsets(shared_counts[targets])[:-1]),
        )
        merged_labels, first_indices = np.unique(labels[similar], return_index=True)
        labels[np.isin(labels, merged_labels)] = labels[source]
        yield from ((source, target) for target in similar[first_indices])


def _hash_words(words: pa.Array) -> np.ndarray:
    content, offsets = from_binary(words)
    prefix_sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(
        splitmix64((concat_ranges(0, np.diff(offsets)) << 8 | content).view(np.uint64)),
        out=prefix_sums[1:],
    )
    return splitmix64(np.diff(prefix_sums[offsets]))
