"""Fingerprint-based deduplication of wide rows, without shuffling or buffering every column."""

from pyspark.sql import DataFrame

FINGERPRINT_COLUMNS = ["forward_hash", "backward_hash"]


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add `FINGERPRINT_COLUMNS`: two 64-bit hashes that match for rows that ``distinct`` treats as equal.

    Supports up to 63 columns. Among a trillion distinct rows, the chance of any 128-bit collision is about 1 in 10^15.
    Call this directly after the scan: after joins, the JVM takes far longer to compile the hash expressions.
    """
    # xxhash64 skips nulls, so include a bitmask of their positions.
    null_mask = " + ".join(
        f"IF(`{name}` IS NULL, {1 << position}L, 0L)"
        for position, name in enumerate(df.columns)
    )
    terms = [null_mask, *(f"`{name}`" for name in df.columns)]
    hashes = (
        f"xxhash64({', '.join(args)}) AS {name}"
        for name, args in zip(FINGERPRINT_COLUMNS, (terms, terms[::-1]))
    )
    return df.selectExpr("*", *hashes)


def deduplicate_by_fingerprint(fingerprinted: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` for one row per fingerprint.

    ``distinct`` over whole rows must shuffle every column to compare it. Here the fingerprint replaces
    the unselected columns. Since every remaining column is a grouping key, Spark uses hash rather than
    sort aggregation, and pushes later filters below the shuffle.
    """
    return (
        fingerprinted.select(*FINGERPRINT_COLUMNS, *columns)
        .distinct()
        .drop(*FINGERPRINT_COLUMNS)
    )
