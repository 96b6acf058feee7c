"""Parser for the code list, a SAS format program that maps country, port, state, mode and visa codes to names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, get, lit, when

from entrymart.functions.text import unquote

MODE, VISA, STATE, PORT, COUNTRY = LABELS = (
    "I94MODE",
    "I94VISA",
    "I94ADDR",
    "I94PORT",
    "I94RES",
)

_FROM_LABEL = "IF(line_no = first_line, substr(line, instr(line, label)), line)"


def parse_code_list(lines_df: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Parse numbered lines into ``label, line_no, code, value`` entries.

    A label's section runs from its first occurrence, even in a comment, to the next ';' or the end of
    the file. Each line in the section with exactly one '=' is an entry. Entries are not deduplicated.
    """
    labelled_df = lines_df.select(
        "line_no", "line", explode(lit(list(labels))).alias("label")
    )
    bounds_df = broadcast(
        _section_bounds(labelled_df)
    )  # Safe to broadcast: at most one row per label
    split_df = (
        labelled_df.filter("contains(line, '=')")
        .join(bounds_df, "label")
        .filter("line_no BETWEEN first_line AND nvl(last_line, line_no)")
        .selectExpr(
            "label",
            "line_no",
            f"split(substring_index({_FROM_LABEL}, ';', 1), '=') AS sides",
        )
    )
    return split_df.filter("size(sides) = 2").select(
        "label",
        "line_no",
        unquote(get("sides", 0)).alias("code"),
        unquote(get("sides", 1)).alias("value"),
    )


def _section_bounds(labelled_df: DataFrame) -> DataFrame:
    """Return the first and last line number of each section, shuffling only candidate boundary lines."""
    has_label = expr("contains(line, label)")
    first_line = F.min(when(has_label, col("line_no"))).over(
        Window.partitionBy("label")
    )
    return (
        labelled_df.filter(has_label | col("line").contains(";"))
        .withColumn("first_line", first_line)
        .filter("line_no >= first_line")
        .groupBy("label", "first_line")
        .agg(
            expr(
                f"min(line_no) FILTER (WHERE contains({_FROM_LABEL}, ';')) AS last_line"
            )
        )
    )
