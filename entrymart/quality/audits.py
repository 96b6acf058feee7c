"""Audits of the load from raw immigration records to the fact table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, get, lit, when

from entrymart.functions.dates import date_from_mmddyyyy, date_from_yyyymmdd
from entrymart.functions.rows import has_any_value, concat_matching_names, stack_rows
from entrymart.operators.copies import (
    FINGERPRINT_COLUMNS,
    deduplicate_by_fingerprint,
    with_fingerprint,
)
from entrymart.operators.joins import fits_broadcast, join_lookup
from entrymart.plans.dimensions import CodeDimensions
from entrymart.plans.fact import entry_period, fact_rows, with_match_counts
from entrymart.plans.staging import clean_records, stage_records
from entrymart.sources.records import RecordSource
from entrymart.storage.scratch import checkpoint_dataframe


def control_totals_by_port(source: RecordSource) -> DataFrame:
    """Count staged records and those with a departure per port, as control totals for comparing two sources."""
    by_port = stage_records(source.records).groupBy(
        "i94port", lit(source.kind).alias("source")
    )
    return by_port.agg(
        count("*").alias("staged_rows"), count("depdate").alias("with_departure")
    )


def reconcile_load(records: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Reconcile monthly raw row counts with the rows removed in staging, rejected and accepted.

    Counting duplicates during deduplication yields all metrics from one scan and one shuffle of a few columns.
    """
    matched = with_match_counts(with_fingerprint(clean_records(records)), dims)
    outcome_columns = {
        **entry_period(),
        "staged": has_any_value(records.columns),
        "gives": fact_rows(),
    }
    monthly_counts = (
        matched.withColumns(outcome_columns)
        .groupBy(*FINGERPRINT_COLUMNS, *outcome_columns)
        .agg(count("*").alias("copies"))
        .groupBy("entry_year", "entry_month")
        .agg(
            F.sum("copies").alias("raw_rows"),
            count_if("staged").alias("staged_rows"),
            count_if(col("gives") > 0).alias("accepted_rows"),
            F.sum("gives").alias("fact_rows"),
        )
    )
    return monthly_counts.selectExpr(
        "entry_year",
        "entry_month",
        "raw_rows",
        "raw_rows - staged_rows AS removed_rows",
        "staged_rows",
        "staged_rows - accepted_rows AS rejected_rows",
        "accepted_rows",
        "fact_rows",
    )


def plausibility_rules() -> dict[str, Column]:
    """Return a predicate per rule: true if a fact row violates it, null if a required column is null."""
    allowed_until = col("entry_date")
    return {
        "departure_before_arrival": expr("departure_date < arrival_date"),
        "period_mismatch": when(
            expr("entry_year IS NOT NULL AND entry_month IS NOT NULL"),
            expr(
                "year(arrival_date) != entry_year OR month(arrival_date) != entry_month"
            ),
        ),
        "negative_age": expr("age < 0"),
        "age_mismatch": expr("bigint(entry_year) - birth_year - age NOT IN (0, 1)"),
        "entry_date_unreadable": when(
            allowed_until.isNotNull(),
            (allowed_until != "D/S") & date_from_mmddyyyy(allowed_until).isNull(),
        ),
    }


def audit_plausibility(fact: DataFrame) -> DataFrame:
    """Count the checked and failed fact rows for each rule in `plausibility_rules`."""
    rules = plausibility_rules()
    violation_flags = fact.select(
        *(is_violated.alias(name) for name, is_violated in rules.items())
    )
    totals = violation_flags.selectExpr(
        *(f"array(count({name}), count_if({name})) AS {name}" for name in rules)
    )
    counts = {
        name: {"checked_rows": get(name, 0), "failed_rows": get(name, 1)}
        for name in rules
    }
    return totals.select(stack_rows("rule_name", counts))


def version_conflicts(records: DataFrame) -> DataFrame:
    """Find visits with multiple staged versions and list the columns that differ.

    Only the small subset of visits with multiple raw records is staged. A column differs if its min
    and max differ, or if it is null in only some versions. These functions support partial aggregation
    within each task, so a visit's versions never need to be collected.
    """
    duplicate_ids = checkpoint_dataframe(
        records.groupBy("cicid").count().filter("count > 1").select("cicid")
    )
    candidates = join_lookup(
        records,
        duplicate_ids,
        ["cicid"],
        "left_semi",
        small=fits_broadcast(duplicate_ids),
    )
    conflict_flags = {
        name: expr(f"min({name}) != max({name}) OR count({name}) NOT IN (0, count(*))")
        for name in records.columns
        if name != "cicid"
    }
    return (
        stage_records(candidates)
        .groupBy("cicid")
        .agg(
            count("*").alias("versions"),
            concat_matching_names(conflict_flags).alias("changed_columns"),
        )
        .filter("versions > 1")
    )


def overlapping_stays(fact: DataFrame) -> DataFrame:
    """Find entries that overlap an earlier stay with the same admission number.

    An overlap suggests a shared number or an incorrect departure date. An entry is keyed by admission
    number and arrival date; a stay with no departure date never overlaps later entries. The window runs
    over entries, so each window partition has at most one row per calendar day.
    """
    entries = (
        fact.filter("admission_number > 0 AND arrival_date IS NOT NULL")
        .groupBy("admission_number", "arrival_date")
        .agg(F.max("departure_date").alias("departure_date"))
    )
    window = (
        Window.partitionBy("admission_number")
        .orderBy("arrival_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        entries.select(
            "admission_number",
            "arrival_date",
            F.max("departure_date").over(window).alias("present_until"),
        )
        .withColumn("days_early", datediff("present_until", "arrival_date"))
        .filter("days_early > 0")
    )


def filing_delays(records: DataFrame) -> DataFrame:
    """Count staged records by days between arrival and filing, with the cumulative share at each delay."""
    delay = datediff(date_from_yyyymmdd(col("dtadfile")), "arrdate")
    deduplicated = deduplicate_by_fingerprint(
        with_fingerprint(clean_records(records)), "dtadfile", "arrdate"
    )
    delay_counts = deduplicated.groupBy(delay.alias("delay_days")).agg(
        count("*").alias("records")
    )
    # An unpartitioned window is safe: distinct delays are bounded by the date range, not the record count.
    cumulative_window = Window.orderBy("delay_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return delay_counts.filter("delay_days IS NOT NULL").withColumn(
        "cumulative_share",
        F.sum("records").over(cumulative_window) / F.sum("records").over(total_window),
    )
