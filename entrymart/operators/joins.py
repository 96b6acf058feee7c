"""Skew-tolerant joins between a large DataFrame and a lookup table.

A lookup whose measured size is within the limit is broadcast. Otherwise a shuffle join is used, with
skewed and null keys salted across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from entrymart.functions.rows import any_of
from entrymart.storage.scratch import checkpoint_dataframe

BROADCAST_LIMIT_SETTING = "spark.entrymart.broadcastLimitBytes"
BROADCAST_LIMIT_BYTES = 32 << 20
ROWS_PER_SALT_SETTING = "spark.entrymart.rowsPerSalt"
ROWS_PER_SALT = 100_000

# A key outside the 10,000 most frequent accounts for under 0.01% of the rows.
MAX_SALTED_KEYS = 10_000
MAX_SALTS = 10_000
# Key frequencies in a stream aren't known in advance, so every key gets this many salts.
STREAM_SALTS = 16

_FIELD_BYTES = 16
# Size in 64-bit words, small enough to broadcast. The false positive rate is about 3% with 3 million keys.
_BLOOM_FILTER_WORDS = 1 << 19


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper bound on each row's in-memory size. Assumes there are no nested columns."""
    lengths = [
        f"nvl(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return expr(" + ".join([f"{_FIELD_BYTES * len(df.columns)}L", *lengths]))


def measure_table_bytes(df: DataFrame) -> int:
    """Return the sum of `estimate_row_bytes`, or 0 if empty. Runs a scan, as compressed file sizes are unreliable."""
    return df.select(F.sum(estimate_row_bytes(df))).first()[0] or 0


def fits_broadcast(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether ``df`` is within the broadcast limit. It is measured unless ``size_bytes`` is given."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT_BYTES))
    )
    return (measure_table_bytes(df) if size_bytes is None else size_bytes) <= limit


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    small: bool,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup`` on the shared columns ``keys``; ``how`` is inner, left, left_semi or left_anti.

    Set ``small`` if the lookup, or the table it was reduced from, passed `fits_broadcast`.
    Otherwise the join is salted. Skewed keys are detected in ``keys_from``, a cheaper DataFrame with
    the same keys as ``df``, or in ``df`` itself by default.
    """
    keys = list(keys)
    if small:
        return df.join(broadcast(lookup), keys, how)
    if df.isStreaming:
        num_salts = lit(STREAM_SALTS)
    else:
        skewed_keys = broadcast(
            checkpoint_dataframe(
                _find_skewed_keys(df if keys_from is None else keys_from, keys)
            )
        )
        df, lookup = (side.join(skewed_keys, keys, "left") for side in (df, lookup))
        num_salts = coalesce("_salts", lit(1))

    # Salting by partition id distributes even identical rows, and is stable across task retries.
    partition_id = spark_partition_id()
    has_null_key = any_of(map(isnull, keys))
    salted = df.withColumn(
        "_salt",
        when(has_null_key, partition_id).otherwise(pmod(partition_id, num_salts)),
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated_lookup.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, *, present: bool, small: bool
) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on the columns of ``keys``, or an anti join if ``present`` is false.

    If ``keys`` is too large to broadcast, only rows that pass a Bloom filter of the keys are shuffled and compared.
    """
    if small:
        return _join_on_keys(df, keys, present=present, small=True)
    candidates, unmatched = _split_by_bloom_filter(df, keys)
    filtered = _join_on_keys(candidates, keys, present=present, small=False)
    return filtered if present else filtered.unionByName(unmatched)


def _split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that might match a key and rows that definitely don't."""
    # Cast first, because equal numbers of different types have different hashes.
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys.columns)
    )
    bloom_columns = {
        "_word": pmod("_hash", lit(_BLOOM_FILTER_WORDS)),
        "_bits": expr(
            "shiftleft(1L, int((_hash >> 32) & 63)) | shiftleft(1L, int((_hash >> 40) & 63))"
        ),
    }
    hashed_rows, hashed_keys = (
        side.withColumn("_hash", key_hash).withColumns(bloom_columns)
        for side in (df, keys)
    )
    bloom = hashed_keys.groupBy("_word").agg(bit_or("_bits").alias("_set"))
    probed = hashed_rows.join(broadcast(bloom), "_word", "left")
    might_match = expr("(_set & _bits) <=> _bits")
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)


def _join_on_keys(
    df: DataFrame, keys: DataFrame, *, present: bool, small: bool
) -> DataFrame:
    join_key = struct(*keys.columns)
    lookup = keys.select(join_key.alias("_key"))
    if not small:
        lookup = lookup.distinct()
    how = "left_semi" if present else "left_anti"
    return join_lookup(
        df.withColumn("_key", join_key), lookup, ["_key"], how, small=small
    ).drop("_key")


def _find_skewed_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    rows_per_salt = int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(ROWS_PER_SALT))
    )
    num_salts = least(ceil(count("*") / rows_per_salt), lit(MAX_SALTS)).cast("int")
    skewed_keys = df.groupBy(*keys).agg(num_salts.alias("_salts")).filter("_salts > 1")
    return skewed_keys.orderBy(desc("_salts"), *keys).limit(MAX_SALTED_KEYS)
