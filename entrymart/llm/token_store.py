"""On-disk storage for token ids, compressed with a single Huffman code built from corpus-wide token counts.

A store is a directory with two entries:

* ``documents``: Parquet files that, in filename order, hold the documents sorted by id. Each row has
  ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens``, the encoded ``bits``
  and ``checkpoints`` (the bit offset of each token block). Blocks can be decoded independently.
* ``code.json``: the block size and each token id's code length. It is written last as the commit marker.

Parquet is only a container. It provides Spark's committed writes on any file system and lookups by id.
"""

import json
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode

from entrymart.llm.arrays import from_binary, lengths_to_offsets, to_binary
from entrymart.llm.corpus import (
    select_id_and_text,
    compute_range_bounds,
    range_partition_id,
    shuffle_partition_count,
)
from entrymart.llm.huffman import EncodedDocuments, HuffmanCode
from entrymart.llm.tasks import Batches, slice_batches, map_batches
from entrymart.llm.tokenization import TEXT_BATCH_BYTES, DocumentEncoder
from entrymart.storage.files import Location
from entrymart.storage.scratch import scratch

# Each task appends a summary row with only ``counts`` set, which avoids rescanning the token ids to count them.
_TOKENIZED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, ids binary, counts map<bigint, bigint>"
)
_ENCODED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, bits binary, checkpoints array<bigint>"
)
_DECODED_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_BATCH_BYTES = 512 << 10


class TokenStore:
    """Read and write a token store directory on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self._documents = Location(spark, uri) / "documents"
        self._code_file = Location(spark, uri) / "code.json"

    def write(
        self,
        documents: DataFrame,
        encoder: DocumentEncoder,
        max_bits: int = 20,
        block_ids: int = 128,
    ) -> None:
        """Tokenize each text once, without truncation, and store it. An existing store is never overwritten.

        A null or empty text is stored as just the end token. Null ids sort first. Rows with duplicate ids
        are all stored, ordered by ``bits``. Extra columns are ignored, and empty input produces
        an empty store.
        """
        if self._documents.exists():
            raise FileExistsError(f"{self._documents.uri} exists already")
        id_type = np.min_scalar_type(encoder.vocabulary_size - 1).newbyteorder("<")
        with scratch(self._spark, "token-ids") as folder:
            tokenize = partial(_tokenize, encoder=encoder, id_type=id_type)
            path = folder.path("tokenized")
            map_batches(
                select_id_and_text(documents), tokenize, _TOKENIZED_SCHEMA
            ).write.parquet(path, compression="zstd")
            staged = self._spark.read.schema(_TOKENIZED_SCHEMA).parquet(path)
            tokenized = staged.filter("n_tokens IS NOT NULL").drop("counts")

            code = HuffmanCode.from_counts(
                _count_token_ids(staged, encoder.vocabulary_size), max_bits, block_ids
            )
            encoded = map_batches(
                tokenized, partial(_encode, code=code, id_type=id_type), _ENCODED_SCHEMA
            )
            _range_partition_by_id(encoded, sizes=tokenized).write.parquet(
                self._documents.uri, compression="none"
            )
        self._code_file.write_text(
            json.dumps({"block_ids": block_ids, "lengths": code.lengths.tolist()})
        )

    def code(self) -> HuffmanCode:
        """Load the Huffman code used to encode the documents."""
        metadata = json.loads(self._code_file.read_text())
        return HuffmanCode(np.array(metadata["lengths"]), metadata["block_ids"])

    def read(self, where: Column | str = "true") -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and the decoded ``ids`` (little-endian uint32 values).

        Predicates on the first three columns are pushed down to the scan, so only matching documents are decoded.
        """
        encoded = self._spark.read.schema(f"{_ENCODED_SCHEMA}, start bigint").parquet(
            self._documents.uri
        )
        return map_batches(
            encoded.filter(where), partial(_decode, code=self.code()), _DECODED_SCHEMA
        )


def _count_token_ids(tokenized: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Count occurrences of each token id. Each task's output and the collected result have at most one row per id."""
    partial_counts = tokenized.select(explode("counts").alias("id", "uses"))
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return counts


def _range_partition_by_id(encoded: DataFrame, sizes: DataFrame) -> DataFrame:
    """Range-partition and sort by ``doc_id``, and add ``start``. Only one total per file is sent to a single task."""
    bounds = compute_range_bounds(sizes, "doc_id", shuffle_partition_count(sizes))
    file_id = range_partition_id("doc_id", bounds).alias("file")
    totals = sizes.groupBy(file_id).agg(F.sum("n_tokens").alias("size"))
    file_offsets = totals.select(
        "file",
        (F.sum("size").over(Window.orderBy("file")) - col("size")).alias("start"),
    )

    partitioned = (
        encoded.select("*", file_id)
        .join(broadcast(file_offsets), "file")
        .repartitionById(max(1, len(bounds)), "file")
    )
    window = (
        Window.partitionBy("file")
        .orderBy("doc_id", "bits")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = partitioned.withColumn(
        "start", col("start") + F.sum("n_tokens").over(window) - col("n_tokens")
    )
    return with_offsets.sortWithinPartitions("file", "doc_id", "bits").drop("file")


def _tokenize(batches: Batches, encoder: DocumentEncoder, id_type: np.dtype) -> Batches:
    token_counts = np.zeros(encoder.vocabulary_size, np.int64)
    counts_type = pa.map_(pa.int64(), pa.int64())
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "n_tokens": pa.int64(),
            "ids": pa.binary(),
            "counts": counts_type,
        }
    )
    for batch in slice_batches(batches, "text", TEXT_BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        token_counts += np.bincount(ids, minlength=len(token_counts))
        packed = to_binary(ids.astype(id_type), offsets)
        yield pa.record_batch(
            [
                batch["doc_id"],
                np.diff(offsets),
                packed,
                pa.nulls(len(batch), counts_type),
            ],
            schema,
        )
    if len(seen_ids := np.flatnonzero(token_counts)):
        counts_map = pa.MapArray.from_arrays(
            [0, len(seen_ids)], seen_ids, token_counts[seen_ids]
        )
        yield pa.record_batch([[None], [None], [None], counts_map], schema)


def _encode(batches: Batches, code: HuffmanCode, id_type: np.dtype) -> Batches:
    for batch in slice_batches(batches, "ids", _BATCH_BYTES):
        encoded = code.encode(*from_binary(batch["ids"], id_type))
        block_offsets = lengths_to_offsets(code.blocks_in(batch["n_tokens"].to_numpy()))
        with_bits = batch.drop_columns("ids").append_column(
            "bits", to_binary(encoded.content, encoded.offsets)
        )
        yield with_bits.append_column(
            "checkpoints", pa.ListArray.from_arrays(block_offsets, encoded.checkpoints)
        )


def _decode(batches: Batches, code: HuffmanCode) -> Batches:
    for batch in slice_batches(batches, "bits", _BATCH_BYTES, row_cost=code.block_ids):
        sizes = batch["n_tokens"].to_numpy()
        ids = code.decode(
            EncodedDocuments(
                *from_binary(batch["bits"]), batch["checkpoints"].flatten().to_numpy()
            ),
            sizes,
        )
        packed = to_binary(ids.astype("<u4", copy=False), lengths_to_offsets(sizes))
        yield batch.select(["doc_id", "start", "n_tokens"]).append_column("ids", packed)
