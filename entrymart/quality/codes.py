"""Data quality reports on lookup codes and dimension keys."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    upper,
)

from entrymart.functions.rows import stack_rows
from entrymart.functions.text import strip_space
from entrymart.operators.ranking import share_of_group
from entrymart.operators.unions import union_with_label
from entrymart.plans.dimensions import (
    LOOKUPS,
    PORT,
    STATE,
    CodeDimensions,
    DimensionLookup,
)
from entrymart.plans.fact import is_rejected, with_match_counts
from entrymart.plans.staging import clean_records, drop_empty_rows
from entrymart.plans.star import FACT_TABLE, TABLE_KEYS


def distinct_codes(records: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Count each lookup's distinct values in the staged records, the fact table and the dimension.

    Duplicates don't affect distinct counts, so one scan of the raw records is enough and the staging
    shuffle is skipped: a code is in the fact table if an accepted record has the corresponding value.
    """
    matched = with_match_counts(drop_empty_rows(clean_records(records)), dims)
    record_values = (
        matched.withColumn("accepted", ~is_rejected())
        .select("accepted", _explode_lookup_values())
        .groupBy("lookup", "value")
        .agg(bool_or("accepted").alias("accepted"))
    )
    dim_codes = {
        lookup.name: dims[lookup]
        .select(
            col(lookup.code_column).alias("code"), lookup.key(col(lookup.code_column))
        )
        .select("code", _lookup_value(lookup).alias("value"))
        for lookup in LOOKUPS
    }
    codes = (
        union_with_label("lookup", dim_codes)
        .groupBy("lookup", "value")
        .agg(count_distinct("code").alias("codes"))
    )
    all_lookups = records.sparkSession.range(1).select(
        explode(lit(list(dim_codes))).alias("lookup")
    )
    return (
        record_values.join(codes, ["lookup", "value"], "full")
        .unionByName(all_lookups, allowMissingColumns=True)
        .groupBy("lookup")
        .agg(
            count("accepted").alias("staged_values"),
            expr("nvl(sum(codes) FILTER (WHERE accepted), 0) AS fact_codes"),
            expr("nvl(sum(codes), 0) AS dimension_codes"),
        )
        .withColumn("within_dimension", expr("fact_codes <= dimension_codes"))
    )


def orphan_codes(rejected: DataFrame) -> DataFrame:
    """Count rejected records for each value that has no match in its dimension."""
    failed = rejected.select("reasons", _explode_lookup_values()).filter(
        "find_in_set(lookup, reasons) > 0"
    )
    return failed.groupBy("lookup", "value.number_value", "value.text_value").agg(
        count("*").alias("records")
    )


def code_repairs(rejected: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Find unmatched port and state values that match a dimension code once trimmed and upper-cased.

    ``records`` counts the rejected records with the value, and ``releasable`` counts those that
    would load into the fact table if all such values were repaired.
    """
    df, repair_columns = rejected, {}
    for lookup in (PORT, STATE):
        raw = col(lookup.record_column)
        repaired = f"{lookup.name}_repaired"
        known = f"{lookup.name}_known"
        codes = (
            dims[lookup]
            .select(col(lookup.code_column).alias(repaired), lit(True).alias(known))
            .distinct()
        )
        df = dims.join(
            df.withColumn(repaired, upper(strip_space(raw))), codes, [repaired], "left"
        )
        repair_columns[lookup.name] = {
            "filed_value": raw,
            "repaired_code": col(repaired),
            "known": col(known),
        }
    is_recoverable = expr(
        "port_known AND state_known AND reasons IN ('port', 'state', 'port,state')"
    )
    return (
        df.select(
            "reasons",
            is_recoverable.alias("releasable"),
            stack_rows("lookup", repair_columns),
        )
        .filter("known AND find_in_set(lookup, reasons) > 0")
        .groupBy("lookup", "filed_value", "repaired_code")
        .agg(count("*").alias("records"), count_if("releasable").alias("releasable"))
    )


def monthly_code_drift(fact: DataFrame) -> DataFrame:
    """Measure month-over-month drift in each lookup's code distribution.

    ``shifted_share`` is the total variation distance from the previous calendar month: 0 for identical
    distributions, 1 for no codes in common. A spike suggests a broken extract.
    A month is omitted if the previous month has no rows.
    """
    dated = fact.filter("entry_year IS NOT NULL AND entry_month BETWEEN 1 AND 12")
    codes = stack_rows(
        "lookup", {lookup.name: {"code": col(lookup.fact_column)} for lookup in LOOKUPS}
    )
    month_index = expr("12L * entry_year + entry_month - 1 AS month")
    counts = dated.select(month_index, codes).groupBy("lookup", "month", "code").count()
    # Emit each code's share twice: for its own month, and as the baseline for the next month.
    shares = counts.withColumn(
        "share", share_of_group("count", "lookup", "month")
    ).selectExpr(
        "lookup",
        "code",
        "stack(2, month, count, share, 0D, month + 1, 0L, 0D, share) AS (month, n, share, earlier)",
    )
    return (
        shares.groupBy("lookup", "month", "code")
        .agg(*(F.sum(name).alias(name) for name in ("n", "share", "earlier")))
        .groupBy("lookup", "month")
        .agg(
            F.sum("n").alias("n"),
            F.max("earlier").alias("earlier"),
            expr("sum(abs(share - earlier)) / 2 AS shift"),
        )
        .filter("n > 0 AND earlier > 0")
        .selectExpr(
            "lookup",
            "int(floor(month / 12)) AS entry_year",
            "int(pmod(month, 12) + 1) AS entry_month",
            "n AS arrivals",
            "shift AS shifted_share",
        )
    )


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate and null values in each dimension's documented key column."""
    keys = {
        name: tables[name].selectExpr(f"{TABLE_KEYS[name]} AS key_value")
        for name in tables
        if name != FACT_TABLE
    }
    return (
        union_with_label("table_name", keys)
        .groupBy("table_name", "key_value")
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1 OR key_value IS NULL")
    )


def _explode_lookup_values() -> Column:
    return stack_rows(
        "lookup", {lookup.name: {"value": _lookup_value(lookup)} for lookup in LOOKUPS}
    )


def _lookup_value(lookup: DimensionLookup) -> Column:
    """Wrap a record's lookup value in a struct so that numeric and string lookups share one type."""
    number, text = (
        (lookup.record_column, "NULL")
        if lookup.numeric
        else ("NULL", lookup.record_column)
    )
    return expr(
        f"struct(double({number}) AS number_value, string({text}) AS text_value)"
    )
