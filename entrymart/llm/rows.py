"""Number, repeat and aggregate rows without a single-task bottleneck, using only the DataFrame API."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, struct

from entrymart.llm.corpus import shuffle_partition_count
from entrymart.operators.joins import fits_broadcast, join_lookup
from entrymart.storage.scratch import ScratchFolder


def with_group_values(
    rows: DataFrame,
    group: Sequence[str],
    *values: Column,
    folder: ScratchFolder,
    having: str = "true",
) -> DataFrame:
    """Add the group aggregates ``values`` to each row, dropping groups that have a null key or fail ``having``.

    A window would send an entire group to one task. So would a plain join, because AQE can't split a skewed
    join whose other side is aggregated on the join key. The input is read up to three times.
    """
    aggregates = folder.keep(rows.groupBy(*group).agg(*values).filter(having))
    return join_lookup(rows, aggregates, group, small=fits_broadcast(aggregates))


def add_row_numbers(
    rows: DataFrame, order: Column, output_col: str, folder: ScratchFolder
) -> DataFrame:
    """Add a zero-based global row number as ``output_col``. ``order`` must have no ties.

    Each sorted partition is numbered independently, and only one count per partition is sent to a single task.
    The result reads from ``folder``.
    """
    select_exprs = (
        "struct(*) AS row",
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS serial",
    )
    ordered = folder.keep(rows.orderBy(order).selectExpr(*select_exprs))
    partitions = ordered.groupBy("part").agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    offsets = partitions.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - 1 - col("last")).alias("shift"),
    )
    return ordered.join(broadcast(offsets), "part").select(
        "row.*", expr("serial + shift").alias(output_col)
    )


def repeat_rows(rows: DataFrame, count_col: str, at_once: int = 100_000) -> DataFrame:
    """Repeat each row by its value in ``count_col`` and drop that column. The input is read twice.

    Rows with more than ``at_once`` repeats are first split into chunks and repartitioned across tasks.
    """
    packed = rows.select(
        struct(rows["*"]).dropFields(count_col).alias("row"),
        col(count_col).alias("times"),
    )
    remaining = expr(f"explode(sequence(times, 1, -{at_once})) AS rest")
    chunks = (
        packed.filter(f"times > {at_once}")
        .select("row", remaining)
        .repartition(shuffle_partition_count(rows), "row", "rest")
    )
    combined = packed.filter(f"times BETWEEN 1 AND {at_once}").union(
        chunks.selectExpr("row", f"least(rest, {at_once})")
    )
    return combined.selectExpr("row", "explode(sequence(1, times))").select("row.*")
