"""A blocked Bloom filter over 64-bit hashes. A key sets one bit in each of the eight words of one cache line."""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    bit_or,
    transform,
    when,
    xxhash64,
    zip_with,
)

from entrymart.llm.arrays import lengths_to_offsets, splitmix64
from entrymart.llm.tasks import Batches, map_batches

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter whose blocks are broadcast once to every executor."""

    blocks: Broadcast

    @classmethod
    def build(
        cls, keys: DataFrame, bits_per_key: int = 16, max_bytes: int = 64 << 20
    ) -> Self:
        """Build from a DataFrame with one string column. Beyond ``max_bytes``, more keys only raise the false positive rate."""
        num_blocks = max(
            1,
            min(
                math.ceil(keys.count() * bits_per_key / 8 / _BLOCK_BYTES),
                max_bytes // _BLOCK_BYTES,
            ),
        )
        hashes = keys.select(xxhash64(*keys.columns).alias("hash"))
        masks_df = map_batches(
            hashes, partial(_set_bits, count=num_blocks), "word bigint, bits bigint"
        )
        words = masks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        blocks = np.zeros((num_blocks, _WORDS_PER_BLOCK), np.int64)
        blocks.flat[words["word"].to_numpy()] = words["bits"].to_numpy()
        return cls(keys.sparkSession.sparkContext.broadcast(blocks))

    def possible_hits(self, keys: Column) -> Column:
        """Return the elements of a string array that might be in the filter, with no false negatives."""
        blocks = self.blocks

        @arrow_udf("array<boolean>")
        def might_contain(hashes: pa.Array) -> pa.Array:
            block_indices, masks = _bit_positions(
                hashes.flatten().to_numpy(), len(blocks.value)
            )
            hits = (blocks.value[block_indices] & masks).all(axis=1)
            return pa.ListArray.from_arrays(
                lengths_to_offsets(hashes.value_lengths().to_numpy()), hits
            )

        # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each filter on its result.
        hits = might_contain.asNondeterministic()(
            transform(keys, lambda key: xxhash64(key))
        )
        return array_compact(
            zip_with(hits, keys, lambda is_hit, key: when(is_hit, key))
        )


def _bit_positions(hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block index and its bit mask for each word in that block."""
    shifted_hashes = splitmix64(hashes.view(np.uint64))[:, None] >> (
        6 * np.arange(_WORDS_PER_BLOCK, dtype=np.uint64)
    )
    return hashes % count, (np.uint64(1) << (shifted_hashes & np.uint64(63))).view(
        np.int64
    )


def _set_bits(batches: Batches, count: int) -> Batches:
    for batch in batches:
        block_indices, masks = _bit_positions(batch["hash"].to_numpy(), count)
        word_indices = block_indices[:, None] * _WORDS_PER_BLOCK + np.arange(
            _WORDS_PER_BLOCK
        )
        yield pa.record_batch({"word": word_indices.ravel(), "bits": masks.ravel()})
