"""Build the immigration fact table and identify rejected records."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, lit, xxhash64

from entrymart import schemas
from entrymart.functions.numbers import whole_part
from entrymart.functions.rows import any_of, concat_matching_names
from entrymart.operators.copies import (
    FINGERPRINT_COLUMNS,
    deduplicate_by_fingerprint,
    with_fingerprint,
)
from entrymart.plans.dimensions import (
    COUNTRY,
    LOOKUPS,
    MODE,
    PORT,
    STATE,
    VISA,
    CodeDimensions,
    DimensionLookup,
)
from entrymart.plans.staging import clean_records, drop_empty_rows

# Maps each renamed fact column to its source column in staging.
_SOURCE_COLUMNS = {
    "arrival_date": "arrdate",
    "departure_date": "depdate",
    "occupation": "occup",
    "birth_year": "biryear",
    "entry_date": "dtaddto",
    "admission_number": "admnum",
    "flight_number": "fltno",
    "visa_type": "visatype",
}


def entry_period() -> dict[str, Column]:
    """Return expressions for the ``entry_year`` and ``entry_month`` partition columns of a raw or staged record."""
    return {
        "entry_year": whole_part(F.col("i94yr")),
        "entry_month": whole_part(F.col("i94mon")),
    }


def with_partition_columns(records: DataFrame) -> DataFrame:
    """Add the fact table's three partition columns to raw or staged records."""
    return records.withColumns({**entry_period(), "port_code": F.col("i94port")})


def build_fact(
    staged: DataFrame, dims: CodeDimensions, *extra_columns: str
) -> DataFrame:
    """Build the fact table from staged records that match all five dimensions, one row per combination of matches.

    Codes keep the format used in the dimensions. ``extra_columns`` are appended after the 19 fact columns.
    """
    return select_fact_columns(join_dimensions(staged, dims), *extra_columns)


def build_fact_projection(
    records: DataFrame, dims: CodeDimensions, *columns: str
) -> DataFrame:
    """Build only the given fact table ``columns`` from raw records, for use in reports.

    Rejected records, and rows that the report filters out, are dropped before the shuffle. For the
    remaining rows, only the columns that `deduplicate_by_fingerprint` needs are shuffled.
    """
    joined = join_dimensions(with_fingerprint(clean_records(records)), dims)
    # A record that matches several dimension rows produces fact rows that must not be treated as duplicates.
    row_id_columns = [lookup.row_column for lookup in LOOKUPS]
    rehashed = joined.withColumns(
        {name: xxhash64(name, *row_id_columns) for name in FINGERPRINT_COLUMNS}
    )
    return deduplicate_by_fingerprint(
        select_fact_columns(rehashed, *FINGERPRINT_COLUMNS), *columns
    )


def select_fact_columns(joined: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact columns and ``extra_columns`` from staged records enriched by `join_dimensions`."""
    df = joined.withColumns({**entry_period(), "age": whole_part(F.col("i94bir"))})
    return df.selectExpr(
        *(f"{_SOURCE_COLUMNS.get(col, col)} AS {col}" for col in schemas.FACT.names),
        *extra_columns,
    )


def join_dimensions(
    records: DataFrame, dims: CodeDimensions, how: str = "inner"
) -> DataFrame:
    """Join the records to the five dimensions, adding the fact table's code columns."""
    df = records
    for lookup in LOOKUPS:
        df = dims.join(
            df, dims.keyed_codes(lookup), [lookup.record_column], how, keys_from=records
        )
    return df


def accepted_records(records: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Return the records that pass all five lookups, without duplicating rows or adding code columns."""
    return join_dimensions(records, dims, "left_semi")


def with_match_counts(records: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Add a match count per lookup without dropping or duplicating records, for use with `fails` and `fact_rows`."""
    df = records
    for lookup in LOOKUPS:
        match_counts = (
            dims.keyed_codes(lookup)
            .groupBy(lookup.record_column)
            .agg(count("*").alias(_matches(lookup)))
        )
        df = dims.join(
            df, match_counts, [lookup.record_column], "left", keys_from=records
        )
    return df


def fails(lookup: DimensionLookup) -> Column:
    """Return whether the record's join key is null or has no match in the dimension."""
    return isnull(_matches(lookup))


def is_rejected() -> Column:
    """Return whether the record fails at least one lookup."""
    return any_of(map(fails, LOOKUPS))


def rejection_reasons() -> Column:
    """Return a ``reasons`` column listing the record's failed lookups, such as 'port,state'."""
    return concat_matching_names(
        {lookup.name: fails(lookup) for lookup in LOOKUPS}
    ).alias("reasons")


def fact_rows() -> Column:
    """Return the number of fact rows the record produces: 0 if rejected, more than 1 if a code has several names."""
    return coalesce(math.prod(F.col(_matches(lookup)) for lookup in LOOKUPS), lit(0))


def rejected_records(records: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Stage the raw records excluded from the fact table, listing the failed lookups in ``reasons``.

    The lookups run before deduplication, so the accepted records are never shuffled.
    """
    cleaned = drop_empty_rows(clean_records(records))
    rejected = with_match_counts(cleaned, dims).filter(is_rejected())
    return rejected.select(*records.columns, rejection_reasons()).distinct()


def widen_fact(fact: DataFrame, dims: CodeDimensions) -> DataFrame:
    """Denormalise the fact table with country, state, mode, visa category and port names, preserving its row count."""
    aliases_by_lookup = {
        COUNTRY: (),
        STATE: (),
        MODE: (),
        VISA: ("visa_category",),
        PORT: ("port_city", "port_state"),
    }
    denormalised = fact
    for lookup, aliases in aliases_by_lookup.items():
        denormalised = dims.with_names(denormalised, lookup, *aliases, keys_from=fact)
    return denormalised


def _matches(lookup: DimensionLookup) -> str:
    return f"{lookup.name}_matches"
