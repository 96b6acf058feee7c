"""Tests for Huffman code optimality against brute force, and for lossless token store round trips."""

import zlib
from itertools import accumulate, combinations_with_replacement
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from entrymart.llm import queries, token_store
from entrymart.llm.arrays import lengths_to_offsets
from entrymart.llm.huffman import EncodedDocuments, HuffmanCode
from entrymart.llm.token_store import TokenStore
from entrymart.llm.tokenization import DocumentEncoder, tokenizer_file
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edge_case_documents, prose

FILE = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder.load(spark, tokenizer_file(FILE), end_id=0)


def _expected_layout(rows):
    """Return the expected ``(doc_id, start, n_tokens, ids)`` rows for sorted ``(doc_id, text)`` pairs."""
    tokenizer = Tokenizer.from_file(tokenizer_file(FILE))
    id_arrays = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for _, text in rows
    ]
    starts = accumulate(map(len, id_arrays), initial=0)
    return [
        (doc_id, start, len(ids), ids.tobytes())
        for (doc_id, _), start, ids in zip(rows, starts, id_arrays)
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 300), min_size=1, max_size=8), st.integers(3, 6))
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = HuffmanCode.from_counts(np.array(counts), max_bits, 4).lengths.astype(int)
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    costs = [
        np.dot(lens, sorted(counts, reverse=True))
        for lens in candidates
        if sum(0.5**bits for bits in lens) <= 1
    ]
    assert (
        lengths.max() <= max_bits
        and sum(0.5**lengths) <= 1
        and lengths @ counts == min(costs)
    )


def test_codes_are_canonical():
    code = HuffmanCode.from_counts(np.array([1, 0, 8, 1, 3]), 20, 2)
    encoded = code.encode(np.array([2, 4, 0, 3, 2]), np.array([0, 4, 5]))
    assert code.lengths.tolist() == [3, 0, 1, 3, 2]
    assert encoded.content.tolist() == [
        0b0_10_110_11,
        0b1_0000000,
        0,
    ] and encoded.checkpoints.tolist() == [0, 3, 0]
    with pytest.raises(ValueError, match="must allow 5 codes"):
        HuffmanCode.from_counts(np.ones(5, int), 2, 2)


@pytest.mark.parametrize("max_bits", [6, 25])
def test_rare_ids_round_trip_and_blocks_decode_independently(max_bits):
    code = HuffmanCode.from_counts(1 << np.arange(40), max_bits, 16)
    sizes = np.array([1000, 1, 16, 17, 300])
    ids = np.random.default_rng(0).integers(0, 40, sizes.sum())
    encoded = code.encode(ids, lengths_to_offsets(sizes))
    assert code.lengths.max() == max_bits and np.array_equal(
        code.decode(encoded, sizes), ids
    )
    fifth_block = EncodedDocuments(
        encoded.content, encoded.offsets[:2], encoded.checkpoints[4:5]
    )
    assert np.array_equal(code.decode(fifth_block, np.array([16])), ids[64:80])


def test_query_round_trips_token_ids(spark, data_root):
    columns = pq.read_table(data_root / "sf0.001/documents.parquet").to_pydict()
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in _expected_layout(
            sorted(zip(columns["doc_id"], columns["text"]))
        )
    ]
    assert_rows(queries.stored_tokens(spark, str(data_root / "sf0.001")), expected)


def test_writes_documents_sorted_and_compressed(spark, encoder, tmp_path):
    texts = [prose(i, i) for i in range(300)]
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, texts).repartition(5), encoder)
    files = sorted((tmp_path / "documents").glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1 and [row["doc_id"] for row in rows] == list(range(300))
    assert sum(len(row["bits"]) for row in rows) < 1.25 * sum(
        row["n_tokens"] for row in rows
    )
    assert_rows(
        store.read("doc_id = 123"), _expected_layout(list(enumerate(texts)))[123:124]
    )
    with pytest.raises(FileExistsError):
        store.write(documents(spark, texts), encoder)


@pytest.mark.parametrize("rows", [0, 1, len(EDGE_CASE_ROWS)])
def test_handles_edge_case_rows(spark, encoder, tmp_path, rows):
    store = TokenStore(spark, str(tmp_path))
    store.write(edge_case_documents(spark).limit(rows), encoder)
    sorted_rows = sorted(
        (row[:2] for row in EDGE_CASE_ROWS[:rows]),
        key=lambda row: (row[0] is not None, row[0]),
    )
    assert_rows(store.read(), _expected_layout(sorted_rows))


def test_counts_tokens_across_partitions_without_extra_pass(
    spark, encoder, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        token_store,
        "map_batches",
        map_batches_spy := Mock(wraps=token_store.map_batches),
    )
    texts = [prose(i, i) for i in range(100)]
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, texts).repartition(5), encoder)
    ids = np.frombuffer(
        b"".join(row[-1] for row in _expected_layout(list(enumerate(texts)))), "<u4"
    )
    expected = HuffmanCode.from_counts(
        np.bincount(ids, minlength=encoder.vocabulary_size), 20, 128
    )
    assert (
        np.array_equal(store.code().lengths, expected.lengths)
        and map_batches_spy.call_count == 2
    )
