"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

from entrymart.llm.arrays import lengths_to_offsets, concat_ranges


def viterbi_decode(
    scores: np.ndarray, symbols: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels that maximize the sum of ``scores[label, symbol]`` minus ``penalty`` per label switch.

    Sequence ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``. All sequences are decoded together. They are
    packed in time-major order, longest first, so the active sequences are contiguous at every step.
    """
    lengths = np.diff(offsets)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    packed_indices = step_offsets.take(concat_ranges(0, lengths)) + np.repeat(
        length_ranks, lengths
    )
    packed_symbols = np.empty_like(symbols)
    packed_symbols[packed_indices] = symbols
    steps = list(
        zip(step_offsets.tolist(), step_offsets[1:].tolist(), batch_sizes[1:].tolist())
    )

    path_scores = scores.take(packed_symbols, axis=1)
    for prev_start, start, batch_size in steps:
        prev_scores = path_scores[:, prev_start : prev_start + batch_size]
        path_scores[:, start : start + batch_size] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -penalty
        )

    labels = path_scores.argmax(axis=0)
    can_keep_label = path_scores >= path_scores.max(axis=0) - penalty
    positions = np.arange(len(labels))
    for prev_start, start, batch_size in reversed(steps):
        current_labels = labels[start : start + batch_size]
        prev_slice = slice(prev_start, prev_start + batch_size)
        np.copyto(
            labels[prev_slice],
            current_labels,
            where=can_keep_label[current_labels, positions[prev_slice]],
        )
    return labels.take(packed_indices)
