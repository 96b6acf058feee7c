"""The five dimensions built from the code list, and the lookups that join records to them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, regexp_replace, struct, when

from entrymart.functions.numbers import read_decimal
from entrymart.functions.text import get_split_part
from entrymart.operators.joins import fits_broadcast, join_lookup
from entrymart.operators.unions import union_all
from entrymart.sources import codelist
from entrymart.storage.scratch import checkpoint_dataframe

# The state code for "all other", and the pattern matching placeholder country names.
CATCH_ALL_STATE = "99"
PLACEHOLDER_COUNTRY = "(?s)^No Country.*|INVALID.*|Collapsed.*"

# The country code of the ports and states, as used in the airport file.
PORT_COUNTRY = "US"


@dataclass(frozen=True)
class DimensionLookup:
    """A mapping from a source record column, through a dimension, to a fact table column."""

    name: str
    label: str
    table: str
    columns: tuple[str, ...]
    record_column: str
    fact_column: str
    numeric: bool = False

    @property
    def code_column(self) -> str:
        return self.columns[0]

    @property
    def row_column(self) -> str:
        """The name of the column that identifies the matched dimension row when a code has several."""
        return f"{self.name}_row"

    def key(self, code: Column) -> Column:
        """Convert a code to the join key used in records, e.g. '007' to 7.0 for a numeric lookup."""
        return (read_decimal(code) if self.numeric else code).alias(self.record_column)


COUNTRY = DimensionLookup(
    name="country",
    label=codelist.COUNTRY,
    table="dim_country",
    columns=("country_code", "country_name"),
    record_column="i94res",
    fact_column="origin_country_code",
    numeric=True,
)
PORT = DimensionLookup(
    name="port",
    label=codelist.PORT,
    table="dim_port",
    columns=("port_code", "city_name", "state_code"),
    record_column="i94port",
    fact_column="port_code",
)
STATE = DimensionLookup(
    name="state",
    label=codelist.STATE,
    table="dim_state",
    columns=("state_code", "state_name"),
    record_column="i94addr",
    fact_column="us_state_code",
)
VISA = DimensionLookup(
    name="visa",
    label=codelist.VISA,
    table="dim_visa",
    columns=("visa_type_id", "visa_type"),
    record_column="i94visa",
    fact_column="visa_type_code",
    numeric=True,
)
MODE = DimensionLookup(
    name="mode",
    label=codelist.MODE,
    table="dim_travel_mode",
    columns=("mode_id", "mode_name"),
    record_column="i94mode",
    fact_column="travel_mode_code",
    numeric=True,
)
LOOKUPS = (COUNTRY, PORT, STATE, VISA, MODE)
FACT_CODES = tuple(lookup.fact_column for lookup in LOOKUPS)


def build_code_dimension(lines: DataFrame, lookup: DimensionLookup) -> DataFrame:
    """Build a single dimension directly from the lines of the code list."""
    return _select_dimension(
        _clean_code_entries(codelist.parse_code_list(lines, [lookup.label])), lookup
    )


@dataclass(frozen=True)
class CodeDimensions:
    """The five code dimensions keyed by table name, and whether their measured size allows broadcasting."""

    tables: Mapping[str, DataFrame]
    small: bool

    @classmethod
    def from_lines(cls, lines: DataFrame) -> Self:
        """Build all five dimensions from the lines of the code list, parsing it only once.

        No dimension is larger than the list, so measuring the list is enough. A list small enough to
        broadcast is also parsed without a shuffle.
        """
        small = fits_broadcast(lines)
        rows = checkpoint_dataframe(
            _clean_code_entries(
                codelist.parse_code_list(lines.coalesce(1) if small else lines)
            )
        )
        return cls(
            {lookup.table: _select_dimension(rows, lookup) for lookup in LOOKUPS}, small
        )

    @classmethod
    def from_tables(cls, tables: Mapping[str, DataFrame]) -> Self:
        """Wrap existing dimension tables, such as those read from storage."""
        dimensions = {lookup.table: tables[lookup.table] for lookup in LOOKUPS}
        text_dfs = (
            table.select(concat_ws("", *table.columns).alias("text"))
            for table in dimensions.values()
        )
        return cls(dimensions, fits_broadcast(union_all(text_dfs)))

    def __getitem__(self, lookup: DimensionLookup) -> DataFrame:
        """Return a dimension, coalesced to one partition if small so that aggregations need no shuffle."""
        table = self.tables[lookup.table]
        return table.coalesce(1) if self.small else table

    def keyed_codes(self, lookup: DimensionLookup) -> DataFrame:
        """Return the join key, fact table code and row hash of each dimension row with a non-null join key."""
        code = col(lookup.code_column)
        row_id = expr(f"xxhash64({', '.join(lookup.columns)}) AS {lookup.row_column}")
        keyed = self[lookup].select(
            lookup.key(code), code.alias(lookup.fact_column), row_id
        )
        return keyed.filter(f"{lookup.record_column} IS NOT NULL")

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to a projection or aggregate of one of these dimensions."""
        return join_lookup(
            df, lookup_df, keys, how, small=self.small, keys_from=keys_from
        )

    def with_names(
        self,
        df: DataFrame,
        lookup: DimensionLookup,
        *aliases: str,
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Add the dimension's name columns for the code in ``lookup.fact_column``, renamed to ``aliases`` if given.

        If a code has several dimension rows, the minimum is used so that the join doesn't duplicate rows.
        """
        code_column, *name_columns = lookup.columns
        aliases = aliases or name_columns
        deduplicated = (
            self[lookup]
            .groupBy(code_column)
            .agg(F.min(struct(*name_columns)).alias("names"))
        )
        lookup_df = deduplicated.select(code_column, "names.*").toDF(
            lookup.fact_column, *aliases
        )
        return self.join(df, lookup_df, [lookup.fact_column], "left", keys_from).select(
            *df.columns, *aliases
        )


def _clean_code_entries(entries: DataFrame) -> DataFrame:
    """Clean and deduplicate the entries of all lists, returning ``label, code, name`` and, for ports, ``state``."""
    label, value = col("label"), col("value")
    is_port = label == PORT.label
    name = (
        when(is_port, get_split_part(value, ",", 0))
        .when(label == COUNTRY.label, regexp_replace(value, PLACEHOLDER_COUNTRY, "NA"))
        .otherwise(value)
    )
    is_port_without_state = is_port & ~value.contains(",")
    is_catch_all_state = (label == STATE.label) & (col("code") == CATCH_ALL_STATE)
    return (
        entries.filter(~(is_port_without_state | is_catch_all_state))
        .select(
            label,
            "code",
            name.alias("name"),
            when(is_port, get_split_part(value, ",", 1)).alias("state"),
        )
        .distinct()
    )


def _select_dimension(entries: DataFrame, lookup: DimensionLookup) -> DataFrame:
    select_exprs = (
        f"{source} AS {target}"
        for source, target in zip(("code", "name", "state"), lookup.columns)
    )
    return entries.filter(f"label = '{lookup.label}'").selectExpr(*select_exprs)
