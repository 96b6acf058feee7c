"""Materialized tables that a stream updates after each micro-batch.

Counts are held in Spark's state store. Each micro-batch emits new totals for the updated keys
rather than increments, so merging a batch again after a restart is idempotent.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    lit,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from entrymart.functions.dates import date_from_day_count
from entrymart.operators.latest import get_latest_per_key
from entrymart.plans.dimensions import LOOKUPS, STATE, CodeDimensions
from entrymart.plans.fact import fails, is_rejected, with_match_counts
from entrymart.schemas import BIGINT, CITIES, DATE, TEXT, build_schema
from entrymart.sources.delimited import DELIVERY_ORDER, city_format
from entrymart.sources.text_lines import number_lines
from entrymart.storage.keyed import Buckets, KeyedTable
from entrymart.streaming.run import StreamRun
from entrymart.streaming.sightings import deduplicate_stream


class LiveTable(ABC):
    """A keyed table at ``path`` and the stream that maintains it."""

    schema: ClassVar[StructType]
    keys: ClassVar[tuple[str, ...]]
    # The columns required from the input stream.
    reads: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, path: str, buckets: Buckets = Buckets()):
        self._table = KeyedTable(spark, path, self.schema, self.keys, buckets)

    def start(self, stream_df: DataFrame, config: StreamRun) -> StreamingQuery:
        """Start or resume updating the table from a stream of raw rows."""
        return config.start_merging(self._updates(stream_df), self._merge)

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self._table.read()

    @abstractmethod
    def _updates(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream of new and updated rows."""

    def _merge(self, batch_df: DataFrame) -> None:
        self._table.merge(batch_df)


class PortDailyArrivals(LiveTable):
    """Distinct visit and raw record counts per raw port code and arrival date."""

    schema = build_schema(
        i94port=TEXT, arrival_date=DATE, visits=BIGINT, records=BIGINT
    )
    keys = ("i94port", "arrival_date")
    reads = ("cicid", "i94port", "arrdate")

    def _updates(self, stream_df: DataFrame) -> DataFrame:
        records_df = _with_arrival_date(stream_df).select("cicid", *self.keys).dropna()
        # Streams don't support distinct counts, so union the deduplicated visits with the records and count both.
        visits_df = deduplicate_stream(records_df, records_df.columns).withColumn(
            "is_sighting", lit(True)
        )
        return (
            records_df.withColumn("is_sighting", lit(False))
            .unionByName(visits_df)
            .groupBy(*self.keys)
            .agg(
                count_if("is_sighting").alias("visits"),
                count_if(~col("is_sighting")).alias("records"),
            )
        )


class OpenStays(LiveTable):
    """Visits with an arrival and no departure in any record received so far.

    Closed visits remain in the state store so that a late record without a departure can't reopen one.
    """

    schema = build_schema(cicid=BIGINT, arrival_date=DATE, records=BIGINT)
    keys = ("cicid",)
    reads = ("cicid", "arrdate", "depdate")

    def _updates(self, stream_df: DataFrame) -> DataFrame:
        return (
            _with_arrival_date(stream_df.filter("cicid IS NOT NULL"))
            .groupBy("cicid")
            .agg(
                F.min("arrival_date").alias("arrival_date"),
                count("*").alias("records"),
                bool_or(date_from_day_count(col("depdate")).isNotNull()).alias(
                    "closed"
                ),
            )
        )

    def _merge(self, batch_df: DataFrame) -> None:
        self._table.merge(batch_df, remove_if=expr("closed OR arrival_date IS NULL"))


class _StaticJoinTable(LiveTable, ABC):
    """A live table that joins the stream to static dimensions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dims: CodeDimensions,
        buckets: Buckets = Buckets(),
    ):
        super().__init__(spark, path, buckets)
        self._dims = dims


class DestinationWindows(_StaticJoinTable):
    """Arrival counts per known destination state over seven-day windows that slide by one day."""

    schema = build_schema(state_code=TEXT, window_start=DATE, arrivals=BIGINT)
    keys = ("state_code", "window_start")
    reads = ("cicid", "i94addr", "arrdate")

    def _updates(self, stream_df: DataFrame) -> DataFrame:
        records_df = (
            _with_arrival_date(stream_df)
            .selectExpr("cicid", "i94addr AS state_code", "arrival_date")
            .dropna()
        )
        matched_df = self._dims.join(
            records_df, self._dims[STATE], ["state_code"], "left_semi"
        )
        arrivals_df = deduplicate_stream(matched_df, matched_df.columns)
        # Unlike ``window`` on timestamps, date arithmetic is independent of the time zone.
        starts = explode(array(*(date_sub("arrival_date", days) for days in range(7))))
        return (
            arrivals_df.withColumn("window_start", starts)
            .groupBy(*self.keys)
            .agg(count("*").alias("arrivals"))
        )


class RejectMonitor(_StaticJoinTable):
    """Counts of raw records, failures per lookup and records failing any lookup, by unparsed filing date."""

    schema = build_schema(
        dtadfile=TEXT,
        records=BIGINT,
        **{f"bad_{lookup.name}": BIGINT for lookup in LOOKUPS},
        rejected=BIGINT,
    )
    keys = ("dtadfile",)
    reads = ("dtadfile", *(lookup.record_column for lookup in LOOKUPS))

    def _updates(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_match_counts(stream_df, self._dims)
            .groupBy("dtadfile")
            .agg(
                count("*").alias("records"),
                *(
                    count_if(fails(lookup)).alias(f"bad_{lookup.name}")
                    for lookup in LOOKUPS
                ),
                count_if(is_rejected()).alias("rejected"),
            )
        )


class NewestCityFigures(LiveTable):
    """The latest valid record per city, state and race from the delivered city files.

    The input stream contains numbered lines or comes from `read_text_stream`. The query is stateless:
    each stored row tracks its source file and line number, and only a newer row replaces it.
    """

    schema = build_schema(CITIES, file_name=TEXT, line_no=BIGINT)
    keys = ("city", "state_code", "race")
    reads = ("file_name", "line_no", "line")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: Buckets = Buckets(),
        separator: str = ";",
    ):
        super().__init__(spark, path, buckets)
        self._format = city_format(separator)

    def _updates(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def _merge(self, batch_df: DataFrame) -> None:
        lines_df = batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
        valid_df = self._format.sound_rows(lines_df).dropna(subset=self.keys)
        self._table.merge(
            self._newest(valid_df),
            lambda stored, incoming: self._newest(stored.unionByName(incoming)),
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, DELIVERY_ORDER)


def _with_arrival_date(df: DataFrame) -> DataFrame:
    return df.withColumn("arrival_date", date_from_day_count(col("arrdate")))
