"""Length-limited canonical Huffman coding, vectorized over batches of documents."""

from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

from entrymart.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges

# A code must fit in 32 bits along with up to 7 preceding bits in its first byte.
MAX_CODE_LENGTH = 25


class EncodedDocuments(NamedTuple):
    """``content[offsets[i]:offsets[i + 1]]`` holds the codes of document i, most significant bit first.

    ``checkpoints`` holds the bit offset of each block within its document.
    """

    content: np.ndarray
    offsets: np.ndarray
    checkpoints: np.ndarray


class HuffmanCode:
    """A canonical code defined by each id's code length (0 if unused). Codes are ordered by length, then id."""

    def __init__(self, lengths: np.ndarray, block_ids: int):
        self.lengths = lengths.astype(np.uint8)
        self.block_ids = block_ids
        self._width = int(lengths.max(initial=1))

    @classmethod
    def from_counts(cls, counts: np.ndarray, max_bits: int, block_ids: int) -> Self:
        """Build the optimal code for ``counts`` with lengths limited to ``max_bits``, using package-merge."""
        used_ids = np.flatnonzero(counts)
        if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
            raise ValueError(
                f"max_bits must allow {len(used_ids)} codes and be at most {MAX_CODE_LENGTH}"
            )
        used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
        weights, leaf_masks = np.empty(0, np.int64), []
        for _ in range(max_bits):
            items = np.concatenate([counts[used_ids], weights[:-1:2] + weights[1::2]])
            order = np.argsort(items, kind="stable")
            weights = items[order]
            leaf_masks.append(order < len(used_ids))

        lengths = np.zeros(len(counts), np.uint8)
        num_selected = max(1, 2 * len(used_ids) - 2)
        for is_leaf in reversed(leaf_masks):
            num_leaves = np.count_nonzero(is_leaf[:num_selected])
            lengths[used_ids[:num_leaves]] += 1
            num_selected = 2 * (num_selected - num_leaves)
        return cls(lengths, block_ids)

    def blocks_in(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of blocks (and checkpoints) in each document, given its number of ids."""
        return -(-sizes // self.block_ids)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedDocuments:
        """Encode one or more non-empty documents, starting each on a byte boundary."""
        sizes = np.diff(offsets)
        lengths = self.lengths.take(ids)
        bit_offsets = lengths_to_offsets(lengths)
        doc_start_bits = bit_offsets[offsets[:-1]]
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[offsets]) + 7) // 8)
        positions = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - doc_start_bits, sizes
        )

        # A code starts in one 32-bit word and may extend into the next.
        word_indices = positions >> 5
        group_starts = np.concatenate(
            [[0], np.flatnonzero(word_indices[1:] != word_indices[:-1]) + 1]
        )
        word_pairs = np.bitwise_or.reduceat(
            self._leading_bits.take(ids) >> (positions & 31).view(np.uint64),
            group_starts,
        )
        words = np.zeros(word_indices[-1] + 2, np.uint32)
        words[word_indices[group_starts]] = word_pairs >> np.uint64(32)
        words[word_indices[group_starts] + 1] |= word_pairs.astype(np.uint32)

        doc_indices, block_starts = self._blocks(sizes)
        checkpoints = (
            bit_offsets[offsets[doc_indices] + block_starts]
            - doc_start_bits[doc_indices]
        )
        return EncodedDocuments(
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
        )

    def decode(self, encoded: EncodedDocuments, sizes: np.ndarray) -> np.ndarray:
        """Decode documents of the given sizes to ids. Blocks are decoded in lockstep, each from its checkpoint."""
        doc_indices, block_starts = self._blocks(sizes)
        positions = 8 * encoded.offsets[doc_indices] + encoded.checkpoints
        padded = np.concatenate(
            [encoded.content, np.zeros(4 * self.block_ids + 4, np.uint8)]
        )
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        entries = np.empty((self.block_ids, len(positions)), np.uint32)
        for step_entries in entries:
            lookahead = windows[positions >> 3] << (positions.astype(np.uint32) & 7)
            self._table.take(
                lookahead >> (32 - self._width), out=step_entries, mode="wrap"
            )
            positions += step_entries & 31
        return (
            entries.T[
                np.arange(self.block_ids) < (sizes[doc_indices] - block_starts)[:, None]
            ]
            >> 5
        )

    def _blocks(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's document index and its start offset, in ids, within that document."""
        block_counts = self.blocks_in(sizes)
        return (
            parent_indices(block_counts),
            concat_ranges(0, block_counts) * self.block_ids,
        )

    def _in_code_order(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the used ids in canonical order and the number of decoding table entries each code spans."""
        ids = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        return ids, 1 << (self._width - self.lengths[ids].astype(np.int64))

    @cached_property
    def _leading_bits(self) -> np.ndarray:
        """Each id's code, left-aligned in a 64-bit integer."""
        ids, spans = self._in_code_order()
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = lengths_to_offsets(spans)[:-1]
        return codes << np.uint64(64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table from a bit string to the id whose code prefixes it, with the code length in the low 5 bits."""
        ids, spans = self._in_code_order()
        table = np.zeros(1 << self._width, np.uint32)
        table[: spans.sum()] = np.repeat(ids << 5 | self.lengths[ids], spans)
        return table
