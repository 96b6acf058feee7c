"""Test the SAS7BDAT reader against whole-file pandas reads of the supplied extracts."""

import io

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from entrymart import schemas
from entrymart.plans.queries import sas_binary_ingest
from entrymart.plans.staging import stage_records
from entrymart.sources.sas7bdat import decode_sas7bdat, read_sas7bdat
from entrymart.sources.sas_pages import cut_files
from tests.compare import assert_rows
from tests.samples import table


@pytest.fixture(scope="module")
def files(data_root):
    files_table = pq.read_table(data_root / "sf0.01/i94_extract_files.parquet")
    return dict(
        zip(files_table["file_name"].to_pylist(), files_table["content"].to_pylist())
    )


@pytest.fixture(scope="module")
def expected(spark, files):
    frames = [
        pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding="utf-8")
        for content in files.values()
    ]
    combined_pdf = pd.concat(
        [frame for frame in frames if len(frame)], ignore_index=True
    )
    return schemas.conform(
        spark.createDataFrame(pa.Table.from_pandas(combined_pdf)), schemas.RECORDS
    )


def _split_into_chunks(content, piece_bytes):
    return list(
        cut_files(
            [pa.record_batch({"file_name": ["extract"], "content": [content]})],
            piece_bytes,
        )
    )


def test_splits_compressed_and_uncompressed_32_and_64_bit_files(files):
    splittable_files = (
        io.BytesIO(content)
        for content in files.values()
        if len(_split_into_chunks(content, 1)) > 2
    )
    readers = (
        pd.read_sas(file, format="sas7bdat", iterator=True) for file in splittable_files
    )
    format_variants = {(reader.U64, bool(reader.compression)) for reader in readers}
    assert format_variants == {
        (False, False),
        (False, True),
        (True, False),
        (True, True),
    }


@pytest.mark.parametrize("piece_bytes", [None, 1, 70_000])
def test_reads_each_row_once_regardless_of_chunk_size(
    spark, files, expected, tmp_path, piece_bytes
):
    (input_dir := tmp_path / "year 2016").mkdir()
    for name, content in files.items():
        (input_dir / name).write_bytes(content)
    assert_rows(
        read_sas7bdat(spark, str(tmp_path), schemas.RECORDS, piece_bytes), expected
    )


def test_file_with_unsupported_page_type_is_not_split(spark, files):
    content = max(files.values(), key=len)
    # Append a synthetic page of a type that holds no rows to a 64-bit file with 32 KB pages.
    extended_content = (
        content + bytes(32) + (1024).to_bytes(2, "little") + bytes(32768 - 34)
    )
    assert len(_split_into_chunks(extended_content, 1)) == 1
    original_df, extended_df = (
        table(spark, schemas.BINARY_FILES, [("extract", data)])
        for data in (content, extended_content)
    )
    assert_rows(
        decode_sas7bdat(extended_df, schemas.RECORDS, 1),
        decode_sas7bdat(original_df, schemas.RECORDS),
    )


def test_ingest_stages_records_from_all_files(spark, data_root, expected):
    staged_df = sas_binary_ingest(spark, str(data_root / "sf0.01"))
    assert (
        staged_df.schema == schemas.STAGED_RECORDS
        and staged_df.count() < expected.count()
    )
    assert_rows(staged_df, stage_records(expected))


def test_missing_files_missing_columns_and_invalid_content_raise_descriptive_errors(
    spark, files, tmp_path
):
    with pytest.raises(FileNotFoundError, match="No .sas7bdat files"):
        read_sas7bdat(spark, str(tmp_path), schemas.RECORDS)
    requested_schema = schemas.build_schema(CICID=schemas.BIGINT, absent=schemas.TEXT)
    with pytest.raises(Exception, match="lacks the columns absent"):
        decode_sas7bdat(
            table(spark, schemas.BINARY_FILES, files.items()), requested_schema
        ).collect()
    with pytest.raises(Exception, match="notes is no readable SAS7BDAT file"):
        decode_sas7bdat(
            table(spark, schemas.BINARY_FILES, [("notes", b"plain text")]),
            requested_schema,
        ).collect()
    assert decode_sas7bdat(
        table(spark, schemas.BINARY_FILES, []), requested_schema
    ).isEmpty()
