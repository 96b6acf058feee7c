"""Tests that packed sequences unpack to the original token IDs and satisfy their size class constraints."""

import zlib
from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from entrymart.llm import queries
from entrymart.llm.packing import PackingConfig, pack_sequences, explode_pieces
from entrymart.llm.tokenization import tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, documents, edge_case_documents, prose

TEXTS = [prose(seed, int(Random(seed).lognormvariate(4, 1.3))) for seed in range(600)]


@pytest.fixture(scope="module")
def encoder(spark):
    return queries.packing_encoder(spark)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def _check_contiguous_totals(pieces, group_col, position_col):
    groups = defaultdict(list)
    for piece in pieces:
        groups[piece[group_col]].append((piece[position_col], piece.length))
    for spans in groups.values():
        positions, lengths = zip(*sorted(spans))
        assert min(lengths) > 0 and list(positions) == list(
            accumulate(lengths[:-1], initial=0)
        )
    return {key: sum(length for _, length in spans) for key, spans in groups.items()}


def test_query_packs_every_token_once_with_low_padding(spark, data_root, ids_of):
    rows = pq.read_table(data_root / "sf0.001/documents.parquet").to_pylist()
    expected = {row["doc_id"]: ids_of(row["text"]) for row in rows}
    pieces = queries.packed_pieces(spark, str(data_root / "sf0.001")).collect()
    for piece in pieces:
        ids = expected[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(ids[piece.start :][: piece.length]),
            len(ids),
        )
    assert _check_contiguous_totals(pieces, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in expected.items()
    }
    sequence_lengths = list(
        _check_contiguous_totals(pieces, "sequence_id", "offset").values()
    )
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) > 0.98 * 2048


def test_size_class_k_has_k_pieces_with_at_most_one_underfilled_sequence_per_partition(
    spark, encoder, ids_of
):
    config = PackingConfig(capacity=512, pad_id=7)
    packed_df = pack_sequences(documents(spark, TEXTS).repartition(3), encoder, config)
    sequences = packed_df.collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert len({sequence.size_class for sequence in sequences}) > 10
    num_underfilled = 0
    for sequence in sequences:
        lengths = [piece.length for piece in sequence.pieces]
        if sequence.size_class < config.classes:
            assert [512 // length for length in lengths] == [
                sequence.size_class
            ] * sequence.size_class
        padding = np.frombuffer(sequence.ids, "<u4")[sum(lengths) :].tolist()
        assert padding == (
            [] if sum(lengths).bit_count() == 1 else [7] * (512 - sum(lengths))
        )
        num_underfilled += sum(lengths) < 0.95 * 512
    assert num_underfilled <= 3

    unpacked = defaultdict(bytes)
    for piece in sorted(
        explode_pieces(packed_df).collect(), key=lambda piece: piece.start
    ):
        unpacked[piece.doc_id] += piece.ids
    assert unpacked == {
        doc_id: ids_of(text).tobytes() for doc_id, text in enumerate(TEXTS)
    }


def test_unlimited_padding_splits_only_documents_over_capacity(spark, encoder):
    pieces_df = explode_pieces(
        pack_sequences(
            documents(spark, TEXTS), encoder, PackingConfig(capacity=512, max_padding=1)
        )
    )
    assert pieces_df.filter("length != least(512, doc_tokens - start)").isEmpty()


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="classes <= capacity"):
        PackingConfig(capacity=8)


def test_handles_edge_case_rows(spark, encoder, ids_of):
    expected = defaultdict(int)
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        expected[doc_id] += len(ids_of(text))
    pieces_df = explode_pieces(pack_sequences(edge_case_documents(spark), encoder))
    assert (
        dict(pieces_df.groupBy("doc_id").sum("length").collect()) == expected
        and expected[1] == 1
    )
    assert pack_sequences(edge_case_documents(spark).limit(0), encoder).isEmpty()
