"""Incremental updates to the airport dimension from delivered airport files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lag, lead, lit, row_number, struct

from entrymart import schemas
from entrymart.operators.latest import get_latest_per_key
from entrymart.plans.staging import clean_airports
from entrymart.sources.delimited import DELIVERY_ORDER, airport_format
from entrymart.storage.keyed import Buckets, KeyedTable

_STORED_SCHEMA = schemas.build_schema(
    schemas.AIRPORT_DIMENSION,
    outcome=schemas.TEXT,
    file_name=schemas.TEXT,
    line_no=schemas.BIGINT,
)


class AirportTable:
    """The stored airport dimension. Rows track their source file and line, so older data never overwrites newer data."""

    def __init__(self, spark: SparkSession, path: str, buckets: Buckets = Buckets()):
        self._table = KeyedTable(spark, path, _STORED_SCHEMA, ["ident"], buckets)

    def read(self) -> DataFrame:
        """Return the airports with the ``outcome`` of their last change: 'inserted', 'updated', or 'kept' if none."""
        return self._table.read().drop(*DELIVERY_ORDER)

    def is_empty(self) -> bool:
        """Return whether the table has no rows yet."""
        return self._table.is_empty()

    def overwrite(self, dimension: DataFrame) -> None:
        """Replace the table's contents with the given airport dimension."""
        null_source_columns = {
            name: lit(None).cast(_STORED_SCHEMA[name].dataType)
            for name in DELIVERY_ORDER
        }
        self._table.overwrite(
            dimension.withColumns({"outcome": lit("kept"), **null_source_columns})
        )

    def merge(self, lines: DataFrame, separator: str = ";") -> None:
        """Upsert the latest valid line per ``ident``, replacing all rows for that key. Nulls overwrite stored values."""
        latest_updates = get_latest_per_key(
            _updates(lines, separator), ["ident"], DELIVERY_ORDER
        )
        self._table.merge(
            latest_updates.withColumn("outcome", lit("inserted")), _newest
        )


def build_airport_history(lines: DataFrame, separator: str = ";") -> DataFrame:
    """Build the SCD Type 2 history that a merge discards, with one row per airport version in the delivered files.

    A ``version`` is valid from file ``valid_from`` (inclusive) to file ``valid_until`` (exclusive),
    which is null for the current version. An unchanged record does not create a new version.
    Only the last line per ``ident`` in each file is used, so a window has at most one row per file.
    """
    columns = schemas.AIRPORT_DIMENSION.names
    attributes = struct(*columns)
    window = Window.partitionBy("ident").orderBy("file_name")
    updates = get_latest_per_key(
        _updates(lines, separator), ["ident", "file_name"], ["line_no"]
    )
    changes = updates.withColumn(
        "repeated", attributes.eqNullSafe(lag(attributes).over(window))
    ).filter("NOT repeated")
    return changes.select(
        *columns,
        row_number().over(window).alias("version"),
        col("file_name").alias("valid_from"),
        lead("file_name").over(window).alias("valid_until"),
    )


def _updates(lines: DataFrame, separator: str) -> DataFrame:
    return clean_airports(airport_format(separator).sound_rows(lines)).filter(
        "ident IS NOT NULL"
    )


def _newest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    candidates = stored.withColumn("is_stored", lit(True)).unionByName(
        incoming.withColumn("is_stored", lit(False))
    )
    sort_key = struct(
        *DELIVERY_ORDER, "is_stored", "outcome", *schemas.AIRPORT_DIMENSION.names
    )
    latest = candidates.groupBy("ident").agg(
        F.max(sort_key).alias("winner"), bool_or("is_stored").alias("known")
    )
    outcome = expr("IF(known AND NOT is_stored, 'updated', outcome)")
    return latest.select("winner.*", "known").withColumn("outcome", outcome)
