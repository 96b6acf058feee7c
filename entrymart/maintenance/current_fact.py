"""A fact table holding only the latest filed version of each visit, maintained by upserting filings."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from entrymart import schemas
from entrymart.functions.dates import date_from_yyyymmdd
from entrymart.operators.latest import get_latest_with_ties
from entrymart.operators.unions import union_all
from entrymart.plans.dimensions import LOOKUPS, CodeDimensions
from entrymart.plans.fact import select_fact_columns, join_dimensions
from entrymart.plans.staging import clean_records
from entrymart.storage.keyed import Buckets, KeyedTable

_CODE_COLUMN_TYPES = {lookup.fact_column: schemas.TEXT for lookup in LOOKUPS}
_FILING_SCHEMA = schemas.build_schema(schemas.STAGED_RECORDS, filed_date=schemas.DATE)


def filed_date() -> Column:
    """Parse a record's filing date. Unparseable values become null, which sorts earliest."""
    return date_from_yyyymmdd(col("dtadfile"))


class CurrentFact:
    """The stored table of latest visit versions. Merges are idempotent and independent of batch order and boundaries.

    Rows retain all staged columns alongside their codes, so a duplicate in a later batch can be
    distinguished from a new version. A latest version that fails a lookup is stored with a null code and
    filtered out on read. It acts as a tombstone, so a late-arriving older version cannot restore the visit.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: Buckets = Buckets()):
        self._table = KeyedTable(
            spark,
            path,
            schemas.build_schema(_FILING_SCHEMA, **_CODE_COLUMN_TYPES),
            ["cicid"],
            buckets,
        )

    def read(self) -> DataFrame:
        """Return the fact rows for each visit's latest versions, with their ``filed_date``."""
        return select_fact_columns(
            self._table.read().dropna(subset=list(_CODE_COLUMN_TYPES)), "filed_date"
        )

    def merge(self, records: DataFrame, dims: CodeDimensions) -> None:
        """Upsert a batch of raw records, inserting new visits and replacing or removing refiled ones."""
        filings = clean_records(records.filter("cicid IS NOT NULL")).withColumn(
            "filed_date", filed_date()
        )
        if self._table.is_empty():
            self._table.overwrite(_latest_versions(filings, dims=dims))
        else:
            self._table.merge(filings, partial(_latest_versions, dims=dims))


def _latest_versions(*parts: DataFrame, dims: CodeDimensions) -> DataFrame:
    filings = union_all(df.select(*_FILING_SCHEMA.names) for df in parts)
    return join_dimensions(
        get_latest_with_ties(filings, "cicid", "filed_date").distinct(), dims, "left"
    )
