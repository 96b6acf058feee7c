"""Permissive reader for delimited files with a header and a declared schema. Malformed lines never fail a read.

Fields map to columns by position. Missing and empty fields are null, extra fields are ignored,
and an unparseable number nulls only that field.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from entrymart import schemas
from entrymart.functions.numbers import read_decimal, read_int
from entrymart.functions.rows import any_of
from entrymart.functions.text import is_full_match
from entrymart.sources.text_lines import read_data_lines

# File names sort in delivery order.
DELIVERY_ORDER = ("file_name", "line_no")

# A double-quoted field, with embedded quotes escaped by doubling.
_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'

_NUMBER_PARSERS = {schemas.INT: read_int, schemas.DOUBLE: read_decimal}


@dataclass(frozen=True)
class DelimitedFormat:
    """Schema and separator of a delimited source."""

    schema: StructType
    separator: str = ";"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file, directory or glob into typed rows in a single scan."""
        lines_df = read_data_lines(spark, path).filter("trim(line) != ''")
        return self._with_fields(lines_df, col("line")).select(
            *map(_cast_field, self.schema)
        )

    def parse(self, df: DataFrame) -> DataFrame:
        """Parse and validate numbered lines, skipping headers and blank lines.

        The result has ``file_name, line_no, line``, the schema columns, ``field_count``, and
        ``fault``: 'too_few_fields', 'too_many_fields', 'bad_number', or null for a valid line. The
        schema columns are null if the field count is wrong.
        """
        data_df = df.filter("line_no > 1 AND trim(line) != ''").withColumn(
            "field_count", self._field_count()
        )
        split_df = self._with_fields(
            data_df, when(col("field_count") == len(self.schema), col("line"))
        )
        return split_df.select(
            *schemas.FILE_LINES.names,
            *map(_cast_field, self.schema),
            "field_count",
            self._fault(),
        )

    def sound_rows(self, df: DataFrame) -> DataFrame:
        """Return valid lines as typed rows, with their ``file_name`` and ``line_no``."""
        return (
            self.parse(df)
            .filter("fault IS NULL")
            .select(*self.schema.names, *DELIVERY_ORDER)
        )

    def faulty_lines(self, df: DataFrame) -> DataFrame:
        """Return malformed lines unchanged, with ``field_count`` and ``fault``."""
        return (
            self.parse(df)
            .filter("fault IS NOT NULL")
            .select(*schemas.FILE_LINES.names, "field_count", "fault")
        )

    def _with_fields(self, df: DataFrame, line: Column) -> DataFrame:
        """Add the schema columns as strings. Extra trailing fields are never split."""
        regex = rf"(?s)({_QUOTED_FIELD_PATTERN}|.*?)\Q{self.separator}\E"
        prefix = regexp_extract(
            concat(line, lit(self.separator)),
            rf"\A(?>{regex}){{1,{len(self.schema)}}}",
            0,
        )
        fields = transform(regexp_extract_all(prefix, lit(regex)), _unquote)
        # Use explode to split each line once; with a plain projection, every filter would re-evaluate the split.
        split_df = df.withColumn("_fields", explode(array(fields)))
        return split_df.withColumns(
            {
                name: get("_fields", index)
                for index, name in enumerate(self.schema.names)
            }
        )

    def _field_count(self) -> Column:
        outside_quotes = regexp_replace("line", '"[^"]*"', "")
        separator_chars = length(outside_quotes) - length(
            replace(outside_quotes, lit(self.separator))
        )
        return (separator_chars / len(self.separator)).cast("int") + 1

    def _fault(self) -> Column:
        numeric_fields = [
            field for field in self.schema if field.dataType in _NUMBER_PARSERS
        ]
        cast_failures = [
            col(field.name).isNotNull() & _cast_field(field).isNull()
            for field in numeric_fields
        ]
        return (
            when(col("field_count") < len(self.schema), "too_few_fields")
            .when(col("field_count") > len(self.schema), "too_many_fields")
            .when(any_of([lit(False), *cast_failures]), "bad_number")
            .alias("fault")
        )


def _unquote(field: Column) -> Column:
    value = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(is_full_match(field, _QUOTED_FIELD_PATTERN), value)
        .otherwise(field)
    )


def _cast_field(field: StructField) -> Column:
    column = col(field.name)
    return (
        column
        if field.dataType == schemas.TEXT
        else _NUMBER_PARSERS[field.dataType](column).alias(field.name)
    )


def city_format(separator: str = ";") -> DelimitedFormat:
    """Return the format of the city files."""
    return DelimitedFormat(schemas.CITIES, separator)


def airport_format(separator: str = ";") -> DelimitedFormat:
    """Return the format of the airport files."""
    return DelimitedFormat(schemas.AIRPORTS, separator)
