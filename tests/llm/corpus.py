"""Small synthetic corpora for tests."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGE_SCHEMA = "page_id bigint, url string, html string"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = "row key size count copies bucket slice kept label terms slots digest kind serial host rule ids a.b".split()


def prose(
    seed: object,
    word_count: int,
    syllables: str = "ba ce di fo gu ha ke li mo nu pa re si to vu",
) -> str:
    """Generate deterministic text from random words of two to four syllables."""
    rng = Random(str(seed))
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(word_count)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        ({"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)),
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CONFLICTING_COLUMNS``, with that name as its literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


LONG_TEXT = prose("long", 60_000)
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "xx", "a"),
    (3, " \t\n", "xx", "a"),
    (4, LONG_TEXT, "xx", "a"),
    (5, prose("repeated", 40), "xx", "b"),
    (5, prose("repeated", 40), "xx", "b"),
    (None, prose("no id", 40), "xx", None),
    (-(2**63), "\x00 İ ß 😀 語", None, ""),
]


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls in every field, empty and long texts, a duplicate and conflicting column names."""
    return with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS))


def sql_rows(sql: str, folder: Path) -> list[tuple]:
    """Run a DuckDB query over the corpus tables in ``folder`` and return its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        return connection.sql(sql).fetchall()
