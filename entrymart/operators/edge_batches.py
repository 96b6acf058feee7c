"""Local connected components within a single partition of edges.

This module is serialised with the tasks and must not import the rest of the library.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Processing uses up to 200 bytes per edge, with one Python worker per core.
EDGE_BATCH_SIZE = 250_000


def find_pieces(
    batches: Iterator[pa.RecordBatch], edges_at_once: int = EDGE_BATCH_SIZE
) -> Iterator[pa.RecordBatch]:
    """Map edges ``a, b, a_rank, b_rank`` to ``node, root``, where the root is the local component's lowest-rank node.

    Edges are processed in chunks of at most ``edges_at_once``, regardless of input batch size, so a node
    may be emitted with several roots.
    """
    buffer, edge_count = [], 0
    for batch in batches:
        while len(batch) >= (remaining_capacity := edges_at_once - edge_count):
            yield _find_local_components(
                pa.Table.from_batches([*buffer, batch[:remaining_capacity]])
            )
            batch = batch[remaining_capacity:]
            buffer = []
            edge_count = 0
        buffer.append(batch)
        edge_count += len(batch)
    if edge_count:
        yield _find_local_components(pa.Table.from_batches(buffer))


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    ranks = np.concatenate([edges["a_rank"], edges["b_rank"]])
    _, first_indices, endpoints = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes = np.concatenate([edges["a"], edges["b"]])[first_indices]
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
