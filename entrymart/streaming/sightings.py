"""Stream deduplication with state that never expires."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each combination of the non-null ``keys`` over the lifetime of the stream.

    Streaming ``dropDuplicates`` shuffles every row to its key's state partition, so a heavily duplicated
    record would overload one task. Duplicates are therefore dropped within each Arrow batch before the
    shuffle. Only the key columns are serialized to Python.
    """

    @pandas_udf("boolean")
    def is_first_in_batch(batch: pd.DataFrame) -> pd.Series:
        return ~batch.duplicated()

    prefiltered_df = stream_df.where(
        is_first_in_batch.asNondeterministic()(struct(*keys))
    )
    return prefiltered_df.dropDuplicates(list(keys))
