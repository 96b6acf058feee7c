"""Select the latest rows per key without shuffling all rows of a skewed key to one task."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from entrymart.operators.joins import fits_broadcast, join_lookup
from entrymart.operators.per_key import apply_per_key
from entrymart.storage.scratch import checkpoint_dataframe


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the single row with the greatest ``order`` values for each key. Nulls sort lowest."""
    other_columns = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_columns)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*rows.columns)


def get_latest_with_ties(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Return the rows tied for each key's greatest ``order`` value (nulls sort lowest), plus all null-key rows."""
    by_lookup, by_window = (
        partial(func, key=key, order=order)
        for func in (_latest_by_lookup, _latest_by_window)
    )
    return apply_per_key(rows, key, by_lookup, when_gathered=by_window)


def _latest_by_window(rows: DataFrame, key: str, order: str) -> DataFrame:
    with_latest = rows.withColumn("_latest", F.max(order).over(Window.partitionBy(key)))
    return with_latest.filter(f"{key} IS NULL OR {order} <=> _latest").select(
        *rows.columns
    )


def _latest_by_lookup(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Select the latest rows via a lookup of only the keys whose ``order`` varies, without co-locating a key's rows."""
    order_differs = expr(
        f"min({order}) < max({order}) OR count({order}) NOT IN (0, count(*))"
    )
    key_stats = rows.groupBy(key).agg(
        F.max(order).alias("_latest"), order_differs.alias("_differs")
    )
    multi_version_keys = checkpoint_dataframe(
        key_stats.filter("_differs").drop("_differs")
    )
    with_latest = join_lookup(
        rows,
        multi_version_keys,
        [key],
        "left",
        small=fits_broadcast(multi_version_keys),
    )
    return with_latest.filter(f"_latest IS NULL OR {order} = _latest").select(
        *rows.columns
    )
