"""Rankings and shares for pre-aggregated tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from entrymart.storage.scratch import checkpoint_dataframe


def top_n_per_group(
    df: DataFrame, group_columns: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in column ``place``.

    Spark limits each group to ``n`` rows per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def share_of_group(count: str, *group_columns: str) -> Column:
    """Return each row's share of its group total. Meant for per-code counts, where the code list bounds group size."""
    return col(count) / F.sum(count).over(Window.partitionBy(*group_columns))


def with_total(df: DataFrame, count: str) -> DataFrame:
    """Add the grand total of ``count`` as ``total``, for tables that may be too large for an unpartitioned window.

    The input is checkpointed first so that Spark doesn't recompute it for the total.
    """
    checkpointed = checkpoint_dataframe(df)
    return checkpointed.withColumn("total", checkpointed.agg(F.sum(count)).scalar())
