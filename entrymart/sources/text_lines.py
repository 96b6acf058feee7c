"""Read text files with line numbers, for jobs that depend on line order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

_SPLIT_COLUMNS = ["file_path", "file_block_start"]


def read_text_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read a file, directory or glob as ``file_name, line_no, line``, numbering from 1 in each file.

    Lines end at LF, CR or CRLF unless ``line_end`` is given.
    """
    return number_lines(with_split_metadata(spark.read.text(path, lineSep=line_end)))


def read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``line`` column in a single scan, skipping each file's first line regardless of its content."""
    indexed_df = _with_index_in_split(with_split_metadata(spark.read.text(path)))
    return indexed_df.filter("file_block_start > 0 OR place > 1").select("line")


def with_split_metadata(df: DataFrame) -> DataFrame:
    """Select each line of a batch or streaming text source with its file and input split metadata."""
    return df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "value AS line",
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Assign line numbers to the output of `with_split_metadata`, which must not have been shuffled.

    Lines are numbered within each input split and offset by the line counts of the preceding splits,
    so no single task has to hold a large file.
    """
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    lines_before = F.sum("count").over(cumulative_window) - col("count")
    offsets_df = (
        df.groupBy(*_SPLIT_COLUMNS)
        .count()
        .select(*_SPLIT_COLUMNS, lines_before.alias("lines_before"))
    )
    indexed_df = _with_index_in_split(df).join(offsets_df, _SPLIT_COLUMNS)
    return indexed_df.selectExpr("file_name", "lines_before + place AS line_no", "line")


def _with_index_in_split(df: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*_SPLIT_COLUMNS).orderBy("position")
    )
    return df.withColumn("position", monotonically_increasing_id()).withColumn(
        "place", row_number
    )
