"""Connected components of a graph with bigint node ids, computed by iterative contraction.

In each iteration, every task finds the local components of its edges and assigns each a root.
A node in several local components links their roots, and those links form the next, smaller graph.
Roots are chosen by a hash that is reseeded per iteration, so a chain of any length and order shrinks
by a constant factor each time. Converged components are removed from the graph, and every iteration
is materialised in the shared scratch folder.
"""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entrymart.operators import edge_batches
from entrymart.operators.joins import fits_broadcast, join_lookup
from entrymart.session import balanced_partition_size
from entrymart.storage.scratch import ScratchFolder

# Pickle by value so that executors need numpy and pyarrow installed, but not this library.
cloudpickle.register_pickle_by_value(edge_batches)


def connected_components(
    edges: DataFrame,
    folder: ScratchFolder,
    edges_at_once: int = edge_batches.EDGE_BATCH_SIZE,
) -> DataFrame:
    """Return each ``node`` of the edges ``a, b`` with a ``label``, the representative node of its component.

    A task processes at most ``edges_at_once`` edges at a time. The result is backed by files in ``folder``.
    """
    label_history: list[DataFrame] = []
    while not label_history or not edges.isEmpty():
        with balanced_partition_size(edges):
            node_roots = folder.keep(
                _contract_edges(edges, len(label_history), edges_at_once)
            )
        label_history.append(node_roots.filter("root = label").select("node", "label"))
        edges = node_roots.filter("root != label").selectExpr("label AS a", "root AS b")

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        label_mapping = labels.selectExpr("node AS label", "label AS merged_label")
        joined = join_lookup(
            previous_labels,
            label_mapping,
            ["label"],
            "left",
            small=fits_broadcast(label_mapping),
        )
        labels = folder.keep(
            joined.selectExpr("node", "coalesce(merged_label, label) AS label")
        )
    return labels


def _contract_edges(edges: DataFrame, seed: int, edges_at_once: int) -> DataFrame:
    """Return the distinct ``node, root`` pairs, with each node's minimum root as ``label``.

    Rebalancing co-locates a node's edges but splits those of a high-degree node, and sorting makes task
    retries deterministic. The window processes a node once per local component, not once per edge.
    """
    # The hash of a single bigint is one-to-one, so ranks never tie.
    rank_exprs = (
        f"xxhash64({seed}, {endpoint}) AS {endpoint}_rank" for endpoint in "ab"
    )
    find_components = partial(edge_batches.find_pieces, edges_at_once=edges_at_once)
    ranked = (
        edges.hint("rebalance", "a")
        .sortWithinPartitions("a", "b")
        .selectExpr("a", "b", *rank_exprs)
    )
    node_roots = (
        ranked.mapInArrow(find_components, "node bigint, root bigint")
        .repartition("node")
        .distinct()
    )
    return node_roots.withColumn(
        "label", F.min("root").over(Window.partitionBy("node"))
    )
