"""Conform the star schema to the warehouse's types, string width and primary keys so loads reject no rows."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    unix_date,
    when,
)
from pyspark.sql.types import StructField, StructType

from entrymart import schemas
from entrymart.functions.dates import date_from_mmddyyyy
from entrymart.functions.text import truncate_to_bytes
from entrymart.operators.ranking import top_n_per_group
from entrymart.operators.unions import union_with_label
from entrymart.plans.star import FACT_TABLE, TABLE_KEYS
from entrymart.quality.codes import duplicate_keys
from entrymart.quality.gate import QualityError
from entrymart.quality.profiles import (
    WAREHOUSE_TEXT_BYTES,
    has_oversized_text,
    width_violations,
)
from entrymart.session import run_concurrently
from entrymart.storage.partitioned import store
from entrymart.warehouse.store import TABLE_SCHEMAS, StarStore

ORIGINALS_TABLE = "changed_rows"

# Differences between the documented warehouse schema and the star schema.
_COLUMN_RENAMES = {"visa_type_code": "visa_category_code"}
_TYPE_OVERRIDES = {
    **dict.fromkeys(
        ("cicid", "entry_month", "admission_number", "elevation_ft"), schemas.TEXT
    ),
    **{
        field.name: schemas.INT
        for field in schemas.CITY_DIMENSION
        if field.dataType == schemas.BIGINT
    },
    "entry_date": schemas.DATE,
}


def warehouse_schema(table_name: str) -> StructType:
    """Return the documented warehouse schema for a table."""
    return StructType(
        [_to_warehouse_field(field) for field in TABLE_SCHEMAS[table_name]]
    )


@dataclass(frozen=True)
class ConformedStar:
    """The eight conformed tables and the audit table `ORIGINALS_TABLE`, stored as Parquet under ``root``."""

    spark: SparkSession
    root: str

    def write(self, star: StarStore) -> None:
        """Write a conformed copy of a stored star schema and validate it with `check`. The source is unchanged.

        Strings are truncated to the warehouse's width. Each dimension then keeps the first row in sort order per
        non-null key, while the fact table keeps all rows. Values that can't be cast to the warehouse type become null.
        """
        target = StarStore(self.spark, self.root)
        target.ensure_apart_from(map(star.path, TABLE_KEYS))
        outputs, originals = {}, {}
        for name, df in star.tables().items():
            valid_df, dropped = (
                (df, {})
                if name == FACT_TABLE
                else _deduplicate_by_key(df, TABLE_KEYS[name])
            )
            outputs[name] = valid_df.select(*map(_cast_to_warehouse_type, df.schema))
            audit_df = union_with_label(
                "reason",
                {"text_cut": valid_df.filter(has_oversized_text(df.schema)), **dropped},
            )
            originals[name] = audit_df.select(
                "reason", to_json(struct(*df.columns)).alias("original")
            )
        outputs[ORIGINALS_TABLE] = union_with_label("table_name", originals)
        run_concurrently(
            self.spark,
            [partial(store, df, target.path(name)) for name, df in outputs.items()],
        )
        self.check()

    def read(self, table_name: str) -> DataFrame:
        """Read a table using the schema stored in its files.

        The audit table contains the ``table_name``, the ``original`` row as JSON, and the ``reason``:
        'null_key' or 'repeated_key' for dropped rows, and 'text_cut' for rows kept with truncated strings.
        """
        return self.spark.read.parquet(
            StarStore(self.spark, self.root).path(table_name)
        )

    def check(self) -> None:
        """Raise a `QualityError` listing any type mismatches, oversized strings and null or duplicate dimension keys."""
        tables = {name: self.read(name) for name in TABLE_KEYS}
        errors = [
            f"{name}.{column} does not have the documented type"
            for name, df in tables.items()
            for column in sorted(
                {field.name for field in set(df.schema) ^ set(warehouse_schema(name))}
            )
        ]
        if not errors:
            oversized_df = width_violations(tables)
            bad_keys_df = duplicate_keys(tables).groupBy("table_name").count()
            errors += [
                f"{row.table_name}.{row.column_name} holds {row.max_bytes} bytes"
                for row in oversized_df.collect()
            ]
            errors += [
                f"{name} has {count} null or repeated keys"
                for name, count in bad_keys_df.collect()
            ]
        if errors:
            raise QualityError(
                f"The tables under {self.root} don't fit the warehouse: {'; '.join(sorted(errors))}"
            )

    def column_report(self) -> DataFrame:
        """Return row, null and distinct counts per stored column.

        Total bytes are included for columns that are strings in both the source and the conformed schema.
        """
        reports = {
            name: _profile_columns(self.read(name), schema)
            for name, schema in TABLE_SCHEMAS.items()
        }
        return union_with_label("table_name", reports)


def _to_warehouse_field(field: StructField) -> StructField:
    return StructField(
        _COLUMN_RENAMES.get(field.name, field.name),
        _TYPE_OVERRIDES.get(field.name, field.dataType),
    )


def _truncate_to_width(field: StructField) -> Column:
    value = col(field.name)
    return (
        truncate_to_bytes(value, WAREHOUSE_TEXT_BYTES)
        if field.dataType == schemas.TEXT
        else value
    )


def _cast_to_warehouse_type(field: StructField) -> Column:
    value = _truncate_to_width(field)
    target_field = _to_warehouse_field(field)
    if (field.dataType, target_field.dataType) == (schemas.TEXT, schemas.DATE):
        value = date_from_mmddyyyy(col(field.name))
    elif field.dataType == schemas.DOUBLE:
        value = when(value == 0, 0.0).otherwise(
            value
        )  # -0.0 equals 0.0 but casts to a different string
    return value.try_cast(target_field.dataType).alias(target_field.name)


def _deduplicate_by_key(
    df: DataFrame, key: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the retained rows, untruncated, and the dropped rows by reason. Comparisons use truncated values."""
    keyed_df = df.filter(isnotnull(key))
    order_by = [
        value.asc_nulls_last()
        for value in (*map(_truncate_to_width, df.schema), *map(col, df.columns))
    ]
    ranked_df = top_n_per_group(
        keyed_df.withColumn("_key", _truncate_to_width(df.schema[key])),
        ["_key"],
        order_by,
        1,
    )
    deduplicated_df = ranked_df.select(*df.columns)
    return deduplicated_df, {
        "null_key": df.filter(isnull(key)),
        "repeated_key": keyed_df.exceptAll(deduplicated_df),
    }


def _profile_columns(df: DataFrame, source_schema: StructType) -> DataFrame:
    """Compute per-column statistics.

    Each task reads a single column, so the aggregation hash table stays small and fast for low-cardinality columns.
    """
    column_names = lit(df.columns)
    values_df = union_with_label(
        "pos", {pos: df.select(_as_text(field)) for pos, field in enumerate(df.schema)}
    )
    zero_counts_df = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id) AS pos", "0L AS count"
    )
    counts_df = (
        values_df.groupBy("pos", "col")
        .count()
        .unionByName(zero_counts_df, allowMissingColumns=True)
    )
    is_text = lit(
        [
            old.dataType == new.dataType == schemas.TEXT
            for old, new in zip(source_schema, df.schema)
        ]
    )
    stats_df = counts_df.groupBy("pos").agg(
        F.sum("count").alias("row_count"),
        expr("sum(IF(col IS NULL, count, 0)) AS null_rows"),
        F.count("col").alias("distinct_values"),
        when(get(is_text, "pos"), expr("sum(nvl(octet_length(col), 0) * count)")).alias(
            "text_bytes"
        ),
    )
    return stats_df.select(
        get(column_names, "pos").alias("column_name"), *stats_df.columns[1:]
    )


def _as_text(field: StructField) -> Column:
    """Cast a column to string, preserving distinct values. Dates use epoch days to avoid formatting overhead."""
    value = unix_date(field.name) if field.dataType == schemas.DATE else col(field.name)
    return value.cast("string").alias("col")
