"""Iterative proportional fitting (raking) of a contingency table to known marginal totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from entrymart.storage.scratch import checkpoint_dataframe

_ITERATIONS_PER_CHECKPOINT = 3


def rake(
    cells: DataFrame, weight_column: str, targets: Mapping[str, str], sweeps: int
) -> DataFrame:
    """Scale the positive weights in ``weight_column`` to fit the marginal totals, running ``sweeps`` iterations.

    ``targets`` maps each margin column to the column that holds its group's target total. Each iteration
    fits the margins in that order, so the last one is matched exactly. Cells are combinations of
    codes, so group size is bounded by the cardinality of the other margins, regardless of data volume.
    """
    for iteration in range(sweeps):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            cells = checkpoint_dataframe(cells)
        for margin, target in targets.items():
            scale = col(target) / F.sum(weight_column).over(Window.partitionBy(margin))
            cells = cells.withColumn(weight_column, col(weight_column) * scale)
    return cells
