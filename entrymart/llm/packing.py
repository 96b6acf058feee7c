"""Harmonic bin packing of tokenized documents into training sequences.

A piece with length in (capacity / (k + 1), capacity / k] belongs to size class k, and a sequence of that
class is closed once it holds k pieces. The last class takes all shorter pieces, as many as fit. Each
partition is packed independently with one open sequence per class, so no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from entrymart.llm.corpus import select_id_and_text
from entrymart.llm.tasks import Batches, slice_batches, map_batches
from entrymart.llm.tokenization import TEXT_BATCH_BYTES, DocumentEncoder

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, size_class int, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>"
)


@dataclass(frozen=True)
class PackingConfig:
    """``max_padding`` is the fraction of a sequence that may stay empty before documents are split to fill it.

    When it is 1, only documents longer than ``capacity`` are split.
    """

    capacity: int = 2048
    classes: int = 20
    max_padding: float = 0.05
    pad_id: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.classes <= self.capacity or not 0 <= self.max_padding <= 1:
            raise ValueError(
                "Packing needs 1 <= classes <= capacity and 0 <= max_padding <= 1"
            )


def pack_sequences(
    documents: DataFrame,
    encoder: DocumentEncoder,
    rules: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents into one row per sequence: ``sequence_id``, ``size_class``, token ``ids`` and source ``pieces``.

    ``ids`` holds little-endian uint32 values, padded to capacity unless the token count is a power
    of two. Sequence ids are unique but not consecutive. Every input token belongs to exactly one
    piece: a null or empty text yields only the end token, a long text spans multiple sequences, and
    duplicate rows and null ids are packed normally. Extra columns are ignored, and empty input
    returns no sequences.
    """
    return map_batches(
        select_id_and_text(documents),
        partial(_pack_partition, encoder=encoder, rules=rules),
        _SEQUENCE_SCHEMA,
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its ``ids``, ``start`` in the document and ``offset`` in the sequence."""
    pieces = sequences.select("sequence_id", "size_class", "ids", inline("pieces"))
    return pieces.withColumn(
        "ids", expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    )


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Self, Self]:
        """Split at ``length``. The head is copied so that an open sequence does not keep the whole batch in memory."""
        head = self._replace(ids=self.ids[:length].copy())
        return head, self._replace(start=self.start + length, ids=self.ids[length:])


_ClosedSequence = tuple[int, list[_Piece]]


class _SequencePacker:
    """Track a task's open sequence for each size class, yielding ``(size_class, pieces)`` as sequences close."""

    def __init__(self, rules: PackingConfig):
        self._rules = rules
        self._allowed_gap = rules.max_padding * rules.capacity
        self._counted: defaultdict[int, list[_Piece]] = defaultdict(list)
        self._mixed: list[_Piece] = []
        self._room = rules.capacity

    def add(self, remaining: _Piece) -> Iterator[_ClosedSequence]:
        while len(remaining.ids):
            piece, remaining = remaining.cut(self._next_length(len(remaining.ids)))
            size_class = self._rules.capacity // len(piece.ids)
            if size_class >= self._rules.classes:
                yield from self._add_to_last_class(piece)
                continue
            self._counted[size_class].append(piece)
            if len(self._counted[size_class]) == size_class:
                yield size_class, self._counted.pop(size_class)

    def close(self) -> Iterator[_ClosedSequence]:
        """Merge and flush the open sequences so that each task emits at most one underfilled sequence."""
        for size_class in sorted(self._counted):
            for piece in self._counted[size_class]:
                yield from self._add_to_last_class(piece)
        if self._mixed:
            yield self._rules.classes, self._mixed

    def _next_length(self, length: int) -> int:
        """Return ``length`` if pieces of that size pack efficiently, otherwise the maximum length of the next class."""
        size_class, padding = divmod(self._rules.capacity, length)
        fits = size_class >= self._rules.classes or (
            size_class > 0 and padding <= self._allowed_gap
        )
        return length if fits else self._rules.capacity // (size_class + 1)

    def _add_to_last_class(self, piece: _Piece) -> Iterator[_ClosedSequence]:
        if len(piece.ids) > self._room:
            if self._room > self._allowed_gap:
                head, piece = piece.cut(self._room)
                self._mixed.append(head)
            yield self._rules.classes, self._mixed
            self._mixed, self._room = [], self._rules.capacity
        self._mixed.append(piece)
        self._room -= len(piece.ids)


def _pack_partition(
    batches: Batches, encoder: DocumentEncoder, rules: PackingConfig
) -> Batches:
    next_id = TaskContext.get().partitionId() << 32
    for sequences in filter(None, _iter_closed_sequences(batches, encoder, rules)):
        yield pa.record_batch(
            {
                "sequence_id": np.arange(next_id, next_id + len(sequences)),
                "size_class": pa.array(
                    [size_class for size_class, _ in sequences], pa.int32()
                ),
                "ids": pa.array(
                    [_padded_ids(pieces, rules) for _, pieces in sequences], pa.binary()
                ),
                "pieces": pa.array(
                    [_piece_metadata(pieces) for _, pieces in sequences], _PIECES_TYPE
                ),
            }
        )
        next_id += len(sequences)


def _iter_closed_sequences(
    batches: Batches, encoder: DocumentEncoder, rules: PackingConfig
) -> Iterator[list[_ClosedSequence]]:
    packer = _SequencePacker(rules)
    for batch in slice_batches(batches, "text", TEXT_BATCH_BYTES):
        all_ids, offsets = encoder.encode(batch["text"])
        documents = zip(batch["doc_id"].to_pylist(), np.split(all_ids, offsets[1:-1]))
        yield [
            sequence
            for doc_id, ids in documents
            for sequence in packer.add(_Piece(doc_id, len(ids), 0, ids))
        ]
    yield list(packer.close())


def _padded_ids(pieces: list[_Piece], rules: PackingConfig) -> bytes:
    ids = np.concatenate([piece.ids for piece in pieces], dtype="<u4")
    padding = 0 if len(ids).bit_count() == 1 else rules.capacity - len(ids)
    return ids.tobytes() + rules.pad_id.to_bytes(4, "little") * padding


def _piece_metadata(pieces: list[_Piece]) -> list[tuple]:
    offsets = accumulate((len(piece.ids) for piece in pieces), initial=0)
    return [
        (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        for piece, offset in zip(pieces, offsets)
    ]
