"""Read SAS7BDAT extracts into a DataFrame. Large files are split into page-aligned chunks and decoded in parallel."""

import math
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from entrymart import schemas
from entrymart.session import file_bytes, estimate_partition_count
from entrymart.sources import sas_pages

# Pickle by value so executors need only pandas and pyarrow installed, not this library.
cloudpickle.register_pickle_by_value(sas_pages)

_LEAST_PIECE_BYTES = 512 << 10
_MOST_PIECE_BYTES = 16 << 20
_CHUNKS_PER_TASK = 4


def read_sas7bdat(
    spark: SparkSession, path: str, schema: StructType, piece_bytes: int | None = None
) -> DataFrame:
    """Load the '.sas7bdat' files at or under ``path`` and decode them with `decode_sas7bdat`.

    Spark reads the files using the session's storage configuration and rejects any file larger than 2 GB.
    """
    files_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.sas7bdat", recursiveFileLookup=True
    )
    if not files_df.inputFiles():
        raise FileNotFoundError(f"No .sas7bdat files at {path}")
    return decode_sas7bdat(
        files_df.withColumnRenamed("path", "file_name"), schema, piece_bytes
    )


def decode_sas7bdat(
    files_df: DataFrame, schema: StructType, piece_bytes: int | None = None
) -> DataFrame:
    """Decode the ``schema`` columns from a DataFrame with each extract's ``file_name`` and full ``content``.

    Files may differ in extra columns, column order and widths. SAS pads strings with spaces and has no
    native null: trailing spaces are trimmed, and blank strings and missing numbers become null.
    """
    total_bytes = file_bytes(files_df)
    num_tasks = estimate_partition_count(files_df.sparkSession, total_bytes)
    auto_size = min(
        max(math.ceil(total_bytes / num_tasks / _CHUNKS_PER_TASK), _LEAST_PIECE_BYTES),
        _MOST_PIECE_BYTES,
    )
    split_files = partial(sas_pages.cut_files, piece_bytes=piece_bytes or auto_size)
    chunks_df = files_df.select(*schemas.BINARY_FILES.names).mapInArrow(
        split_files, sas_pages.CHUNK_SCHEMA
    )

    # SAS stores only strings and doubles.
    is_text = {field.name: field.dataType == schemas.TEXT for field in schema}
    sas_schema = schemas.build_schema(
        **{c: schemas.TEXT if text else schemas.DOUBLE for c, text in is_text.items()}
    )
    pa_schema = pa.schema(
        {c: pa.string() if text else pa.float64() for c, text in is_text.items()}
    )
    shuffled_df = chunks_df.repartition(num_tasks, "file_name", "content")
    return schemas.conform(
        shuffled_df.mapInArrow(
            partial(sas_pages.read_pieces, schema=pa_schema), sas_schema
        ),
        schema,
    )
