"""Row-wise expressions over multiple columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, concat_ws, expr, inline, lit, struct, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def has_any_value(columns: Iterable[str]) -> Column:
    """Check whether at least one column is non-null. Unlike ``dropna``, this treats NaN as a value."""
    return expr(" OR ".join(f"`{name}` IS NOT NULL" for name in columns))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def stack_rows(label_column: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Unpivot into one row per entry of ``rows``, with its key in ``label_column`` followed by its columns."""
    return inline(
        array(
            *(
                struct(
                    lit(name).alias(label_column),
                    *(value.alias(column) for column, value in columns.items()),
                )
                for name, columns in rows.items()
            )
        )
    )
