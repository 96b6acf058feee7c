"""Table profiling: row counts, null counts, skew and string lengths."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, col, count, expr, get, lit, octet_length
from pyspark.sql.types import StructType

from entrymart.functions.rows import any_of
from entrymart.operators.unions import union_with_label
from entrymart.plans.star import TABLE_KEYS
from entrymart.schemas import TEXT

WAREHOUSE_TEXT_BYTES = 50


def column_profile(records: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value frequency and maximum string length.

    All columns are profiled in one scan. Values are unpivoted into one column per data type, so numbers
    are never cast to strings.
    """
    dtypes = sorted({"string", *(dtype for _, dtype in records.dtypes)})
    value_columns = [f"value_{position}" for position in range(len(dtypes))]
    stack_args = ", ".join(
        ", ".join(
            [
                str(position),
                *(
                    f"`{name}`" if dtype == col_type else f"CAST(NULL AS {dtype})"
                    for dtype in dtypes
                ),
            ]
        )
        for position, (name, col_type) in enumerate(records.dtypes)
    )
    values = records.selectExpr(
        f"stack({len(records.columns)}, {stack_args}) AS (position, {', '.join(value_columns)})"
    )
    is_null = " AND ".join(f"{column} IS NULL" for column in value_columns)
    all_columns = records.sparkSession.range(0, len(records.columns), 1, 1).selectExpr(
        "int(id) position", "0L count"
    )
    return (
        values.groupBy("position", *value_columns)
        .count()
        .unionByName(all_columns, allowMissingColumns=True)
        .groupBy(get(lit(records.columns), "position").alias("column_name"))
        .agg(
            expr(f"sum(IF({is_null}, count, 0)) AS null_rows"),
            expr(f"count_if(NOT ({is_null})) AS distinct_values"),
            expr(f"max(IF({is_null}, 0, count)) AS top_value_rows"),
            F.max(char_length(value_columns[dtypes.index("string")])).alias(
                "max_length"
            ),
        )
    )


def has_oversized_text(
    schema: StructType, max_bytes: int = WAREHOUSE_TEXT_BYTES
) -> Column:
    """Return a predicate for rows with a string longer than ``max_bytes``, as counted by `width_violations`."""
    return any_of(
        octet_length(field.name) > max_bytes
        for field in schema
        if field.dataType == TEXT
    )


def width_violations(
    tables: Mapping[str, DataFrame], max_bytes: int = WAREHOUSE_TEXT_BYTES
) -> DataFrame:
    """Report the count and maximum byte length of values exceeding ``max_bytes`` in UTF-8, per string column."""
    lengths = {}
    for name, df in tables.items():
        length_exprs = [
            f"octet_length(`{column}`) AS `{column}`"
            for column, dtype in df.dtypes
            if dtype == "string"
        ]
        if length_exprs:
            lengths[name] = df.selectExpr(*length_exprs).unpivot(
                [], None, "column_name", "bytes"
            )
    return (
        union_with_label("table_name", lengths)
        .filter(col("bytes") > max_bytes)
        .groupBy("table_name", "column_name")
        .agg(count("*").alias("too_long_rows"), F.max("bytes").alias("max_bytes"))
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, distinct keys and null values in each star schema table."""
    return union_with_label(
        "table_name",
        {name: _profile_table(df, TABLE_KEYS[name]) for name, df in tables.items()},
    )


def _profile_table(df: DataFrame, key: str) -> DataFrame:
    null_count = " + ".join(f"int(`{column}` IS NULL)" for column in df.columns)
    return df.selectExpr(
        "count(*) AS row_count",
        f"count(DISTINCT {key}) AS distinct_keys",
        f"nvl(sum({null_count}), 0) AS null_cells",
    )
