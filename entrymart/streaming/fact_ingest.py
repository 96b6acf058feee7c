"""Exactly-once streaming ingestion into the partitioned fact table."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, pandas_udf, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from entrymart.operators.copies import FINGERPRINT_COLUMNS, with_fingerprint
from entrymart.plans.dimensions import CodeDimensions
from entrymart.plans.fact import accepted_records, build_fact, entry_period
from entrymart.plans.staging import clean_records
from entrymart.schemas import FACT_PARTITIONS
from entrymart.storage.partitioned import FactTable
from entrymart.streaming.run import StreamRun
from entrymart.streaming.sightings import deduplicate_stream

# Writers are hash-partitioned across tasks. Using several per core keeps the load balanced.
_WRITERS_PER_CORE = 3


class FactIngest:
    """A fact table that is fed by a stream, and by nothing else.

    The state holds a fingerprint of every accepted record, so a copy adds nothing however late it comes.
    Spark's file sink logs each batch's files, so a restart neither loses nor doubles rows.

    A stream with state has no adaptive execution to split a busy port. Instead each partition of the fact
    gets a share of the writers, after its share of the records that are being read, and at least one.
    """

    def __init__(self, table: FactTable, dims: CodeDimensions):
        self._table, self._dims = table, dims

    def start(self, raw_df: DataFrame, config: StreamRun) -> StreamingQuery:
        """Start or resume ingestion from a stream of raw records."""
        accepted_df = accepted_records(
            with_fingerprint(clean_records(raw_df)), self._dims
        )
        partition_share = _key_share_in_batch(
            xxhash64(*entry_period().values(), "i94port")
        )
        deduplicated_df = deduplicate_stream(
            accepted_df.withColumn("share", partition_share), FINGERPRINT_COLUMNS
        )

        num_writers = (
            _WRITERS_PER_CORE * self._table.spark.sparkContext.defaultParallelism
        )
        salt = pmod(xxhash64(*FINGERPRINT_COLUMNS), ceil(col("share") * num_writers))
        fact_df = build_fact(deduplicated_df, self._dims, "share", *FINGERPRINT_COLUMNS)
        salted_df = fact_df.repartition(*FACT_PARTITIONS, salt).select(
            *self._table.schema.names
        )
        writer = (
            salted_df.writeStream.format("parquet")
            .partitionBy(*FACT_PARTITIONS)
            .option("path", self._table.path)
        )
        return config.start(writer)

    def read(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        return self._table.read()


def _key_share_in_batch(key: Column) -> Column:
    """Return each key's relative frequency in its Arrow batch. Needs no shuffle, state or precomputed statistics."""

    @pandas_udf("double")
    def compute_key_share(keys: pd.Series) -> pd.Series:
        return keys.map(keys.value_counts(normalize=True))

    return compute_key_share.asNondeterministic()(key)
