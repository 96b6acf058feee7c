"""Data quality checks that a star schema must pass before it is written."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from entrymart.functions.rows import stack_rows
from entrymart.operators.unions import union_with_label
from entrymart.plans.dimensions import LOOKUPS
from entrymart.plans.star import FACT_TABLE, TABLE_KEYS


class QualityError(Exception):
    """Raised when a star schema fails its data quality checks."""


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check that all eight tables, keyed by name, are non-empty and that every fact code exists in its dimension.

    Each check produces a row ``check_name, subject, observed, passed``. ``observed`` is the table's
    row count for 'non_empty' and the number of offending fact rows for 'valid_codes'.
    """
    counts = {
        name: tables[name].selectExpr("count(*) AS observed")
        for name in TABLE_KEYS
        if name != FACT_TABLE
    }
    dimension_checks = union_with_label("subject", counts).withColumn(
        "check_name", lit("non_empty")
    )
    passed = expr("IF(check_name = 'non_empty', observed > 0, observed = 0)")
    return (
        _run_fact_checks(tables)
        .unionByName(dimension_checks)
        .withColumn("passed", passed)
    )


def enforce_quality(tables: Mapping[str, DataFrame]) -> None:
    """Run `quality_report` and raise a `QualityError` listing all failed checks, if any."""
    failed = quality_report(tables).filter("NOT passed").collect()
    if failed:
        messages = (
            f"{check.check_name}({check.subject}) observed {check.observed}"
            for check in sorted(failed)
        )
        raise QualityError(f"Quality checks failed: {'; '.join(messages)}")


def _run_fact_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run all six fact table checks in one pass, aggregating by code before joining to the dimensions."""
    subjects = [lookup.fact_column for lookup in LOOKUPS]
    fact_codes = tables[FACT_TABLE].select(
        stack_rows("subject", {name: {"code": col(name)} for name in subjects})
    )
    dim_codes = {
        lookup.fact_column: tables[lookup.table].select(lookup.code_column).toDF("code")
        for lookup in LOOKUPS
    }
    valid_codes = (
        union_with_label("subject", dim_codes).distinct().withColumn("known", lit(True))
    )
    code_counts = (
        fact_codes.groupBy("subject", "code")
        .count()
        .join(valid_codes, ["subject", "code"], "left")
    )
    totals = code_counts.selectExpr(
        f"sum(count) FILTER (WHERE subject = '{subjects[0]}') AS {FACT_TABLE}",
        *(
            f"sum(count) FILTER (WHERE subject = '{name}' AND known IS NULL) AS {name}"
            for name in subjects
        ),
    )
    return totals.unpivot([], None, "subject", "observed").selectExpr(
        f"IF(subject = '{FACT_TABLE}', 'non_empty', 'valid_codes') AS check_name",
        "subject",
        "nvl(observed, 0) AS observed",
    )
