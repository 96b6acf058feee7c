"""Data quality reports, each computed from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from entrymart.analytics.counts import PERIOD_COLUMNS, STAY_DATE_COLUMNS
from entrymart.plans.dimensions import FACT_CODES
from entrymart.plans.fact import rejected_records
from entrymart.plans.star import StarSchema
from entrymart.quality import audits, codes, gate, places, profiles, quarantine
from entrymart.schemas import FACT
from entrymart.sources.inputs import ParquetFolderInputs
from entrymart.storage.scratch import create_workspace


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the thirteen star schema checks for non-empty tables and referential integrity."""
    star = StarSchema.from_folder(spark, data_dir)
    return gate.quality_report(star.tables(star.fact_of(*FACT_CODES)))


def quality_distinct_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct codes in the staged records, the fact table and each dimension."""
    star = StarSchema.from_folder(spark, data_dir)
    return codes.distinct_codes(star.inputs.records, star.dims)


def quality_orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected records for each value that has no match in its dimension."""
    star = StarSchema.from_folder(spark, data_dir)
    return codes.orphan_codes(rejected_records(star.inputs.records, star.dims))


def quality_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate dimension keys. Duplicates would fan out fact rows in a join."""
    return codes.duplicate_keys(StarSchema.from_folder(spark, data_dir).dimensions())


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records rejected from the fact table and return them with their failed lookups."""
    star = StarSchema.from_folder(spark, data_dir)
    path = create_workspace(spark, "quarantine").path(quarantine.REJECTS_TABLE)
    quarantined = quarantine.quarantine_records(star.inputs.records, star.dims, path)
    return quarantined.select(
        "cicid",
        "arrdate",
        "i94res",
        "i94port",
        "i94addr",
        "i94visa",
        "i94mode",
        "reasons",
    )


def file_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the malformed lines in the city and airport source files."""
    inputs = ParquetFolderInputs(spark, data_dir)
    path = create_workspace(spark, "quarantine").path("faulty_lines")
    return quarantine.quarantine_lines(
        inputs.city_file_lines, inputs.airport_file_lines, path
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts from the raw records through to the fact table."""
    star = StarSchema.from_folder(spark, data_dir)
    return audits.reconcile_load(star.inputs.records, star.dims)


def warehouse_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report star schema string columns with values that exceed the warehouse column width."""
    star = StarSchema.from_folder(spark, data_dir)
    offending_rows = star.fact_of(*FACT.names).filter(profiles.has_oversized_text(FACT))
    return profiles.width_violations(star.tables(offending_rows))


def immigration_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality, skew and string length of every column in the raw records."""
    return profiles.column_profile(ParquetFolderInputs(spark, data_dir).records)


def fact_plausibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows with inconsistent dates or ages."""
    fact = StarSchema.from_folder(spark, data_dir).fact_of(
        *PERIOD_COLUMNS, *STAY_DATE_COLUMNS, "age", "birth_year", "entry_date"
    )
    return audits.audit_plausibility(fact)


def record_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits that still have multiple versions after staging."""
    return audits.version_conflicts(ParquetFolderInputs(spark, data_dir).records)


def filing_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of filing delays, which determines the lookback window for a reload."""
    return audits.filing_delays(ParquetFolderInputs(spark, data_dir).records)


def orphan_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mistyped port and state codes that could be repaired, and count the recoverable records."""
    star = StarSchema.from_folder(spark, data_dir)
    return codes.code_repairs(
        rejected_records(star.inputs.records, star.dims), star.dims
    )


def monthly_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift for each code column in the fact table."""
    return codes.monthly_code_drift(
        StarSchema.from_folder(spark, data_dir).fact_of(*PERIOD_COLUMNS, *FACT_CODES)
    )


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries that overlap an earlier stay with the same admission number."""
    return audits.overlapping_stays(
        StarSchema.from_folder(spark, data_dir).fact_with_copies
    )


def port_city_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ports with no city demographics and report whether a spelling mismatch is the cause."""
    star = StarSchema.from_folder(spark, data_dir)
    return places.ports_without_city(star.inputs.cities, star.dims)


def airport_coordinate_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airports whose coordinates are unparseable, out of range or probably swapped."""
    return places.coordinate_faults(StarSchema.from_folder(spark, data_dir).airports)
