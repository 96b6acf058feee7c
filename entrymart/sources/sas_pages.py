"""Split SAS7BDAT files into self-contained chunks and decode them with pandas.

A file consists of a header followed by fixed-size pages, and rows never span pages. The header, the first
page (column metadata) and any contiguous range of later pages therefore form a readable file. Only
little-endian files whose later pages contain only rows, uncompressed or RLE-compressed, are split. Any
other file is a single chunk. This module is serialized with the tasks and must not import the rest of the library.
"""

import io
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pandas.io.sas.sas7bdat import SAS7BDATReader

CHUNK_SCHEMA = "file_name string, content binary, skip bigint, rows bigint"

_BATCH_BYTES = 8 << 20
# SAS7BDAT format constants: page types, the RLE compression signature and the truncated subheader flag.
_PAGE_OF_ENTRIES, _PAGE_OF_ROWS = 0, 256
_RLE_SIGNATURE = b"SASYZCRL"
_TRUNCATED_SUBHEADER = 1


class _Layout(NamedTuple):
    header_bytes: int
    page_bytes: int
    page_head: struct.Struct
    pointer: struct.Struct


def cut_files(
    files: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``file_name, content`` into `CHUNK_SCHEMA` chunks: ``skip`` repeated first-page rows, then ``rows`` new."""
    for batch in files:
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            for chunk, skip, num_rows in _split_into_chunks(
                name, content.as_py(), piece_bytes
            ):
                yield pa.record_batch(
                    {
                        "file_name": [name],
                        "content": [chunk],
                        "skip": [skip],
                        "rows": [num_rows],
                    }
                )


def read_pieces(
    pieces: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode chunks into batches of a few megabytes, matching the ``schema`` columns case-insensitively."""
    for batch in pieces:
        for chunk in batch.to_pylist():
            reader = _open(chunk["file_name"], chunk["content"])
            source_names = {name.lower(): name for name in reader.column_names}
            if missing := [
                name for name in schema.names if name.lower() not in source_names
            ]:
                raise ValueError(
                    f"{chunk['file_name']} lacks the columns {', '.join(missing)}"
                )
            if chunk["skip"]:
                reader.read(chunk["skip"])
            batch_size = max(1, _BATCH_BYTES // reader.row_length)
            for offset in range(0, chunk["rows"], batch_size):
                pandas_df = reader.read(min(batch_size, chunk["rows"] - offset))
                columns = [
                    pa.array(pandas_df[source_names[name.lower()]], from_pandas=True)
                    for name in schema.names
                ]
                yield pa.record_batch(columns, schema.names).cast(schema)


def _open(name: str, content: bytes) -> SAS7BDATReader:
    try:
        reader = SAS7BDATReader(io.BytesIO(content), convert_dates=False)
    except ValueError as error:
        raise ValueError(f"{name} is no readable SAS7BDAT file: {error}") from error
    has_known_encoding = not reader.inferred_encoding.startswith("unknown")
    reader.encoding = (
        reader.inferred_encoding if has_known_encoding else reader.default_encoding
    )
    return reader


def _split_into_chunks(
    name: str, content: bytes, piece_bytes: int
) -> Iterator[tuple[bytes, int, int]]:
    reader = _open(name, content)
    layout = _parse_layout(content)
    prefix = content[: layout.header_bytes + layout.page_bytes]
    page_offsets = range(len(prefix), len(content), layout.page_bytes)
    row_counts = [None]
    if (
        len(content) > piece_bytes
        and reader.byte_order == "<"
        and reader.compression in (b"", _RLE_SIGNATURE)
    ):
        row_counts = [
            _count_page_rows(content, start, layout, bool(reader.compression))
            for start in page_offsets
        ]
    if (
        not row_counts
        or None in row_counts
        or len(_open(name, prefix).columns) != reader.column_count
    ):
        yield content, 0, reader.row_count
        return

    prefix_rows = reader.row_count - sum(row_counts)
    pages_per_chunk = max(1, piece_bytes // layout.page_bytes)
    yield prefix, 0, prefix_rows
    for start_page in range(0, len(row_counts), pages_per_chunk):
        page_data = content[
            page_offsets[start_page] : page_offsets[start_page]
            + pages_per_chunk * layout.page_bytes
        ]
        yield prefix + page_data, prefix_rows, sum(
            row_counts[start_page : start_page + pages_per_chunk]
        )


def _parse_layout(content: bytes) -> _Layout:
    is_64_bit = content[32:33] == b"3"
    has_padding = content[35:36] == b"3"
    sizes = struct.unpack_from("<II", content, 200 if has_padding else 196)
    struct_formats = ("<32xHHH2x", "<8xQB7x") if is_64_bit else ("<16xHHH2x", "<4xIB3x")
    return _Layout(*sizes, *map(struct.Struct, struct_formats))


def _count_page_rows(
    content: bytes, start: int, layout: _Layout, compressed: bool
) -> int | None:
    """Return the page's row count, or None if it is not the page type this file uses for rows."""
    page_type, block_count, subheader_count = layout.page_head.unpack_from(
        content, start
    )
    if page_type != (_PAGE_OF_ENTRIES if compressed else _PAGE_OF_ROWS):
        return None
    if not compressed:
        return block_count
    offset = start + layout.page_head.size
    pointers = layout.pointer.iter_unpack(
        content[offset : offset + subheader_count * layout.pointer.size]
    )
    return sum(
        length > 0 and compression_flag != _TRUNCATED_SUBHEADER
        for length, compression_flag in pointers
    )
