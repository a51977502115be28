"""Executor-side steps of the graph operators. Each processes edges in blocks of bounded size."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNREACHED = 2**31 - 1


def local_roots(
    batches: Iterable[pa.RecordBatch], block_edges: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node connected to it within its block."""
    for block in _blocks(batches, block_edges):
        nodes, left, right = _index_nodes(block)
        parent = np.arange(len(nodes))
        while not np.array_equal(root_a := parent[left], root_b := parent[right]):
            np.minimum.at(
                parent, np.maximum(root_a, root_b), np.minimum(root_a, root_b)
            )
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
        yield pa.record_batch({"node": nodes, "root": nodes.take(parent)})


def local_distances(
    batches: Iterable[pa.RecordBatch], block_edges: int
) -> Iterator[pa.RecordBatch]:
    """Compute each node's minimum (distance, source) using only the edges in its block."""
    for block in _blocks(batches, block_edges):
        nodes, left, right = _index_nodes(block)
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        component, distance, source = (np.empty(len(nodes), np.int64) for _ in range(3))
        for side, endpoints in (("left", left), ("right", right)):
            component[endpoints] = block["component"].to_numpy()
            distance[endpoints] = block[f"{side}_distance"].to_numpy()
            source[endpoints] = block[f"{side}_source"].to_numpy()

        # Encode each node's (distance, source) as a single integer with the same sort order.
        sources, rank = np.unique(source, return_inverse=True)
        weights = np.tile(block["length"].to_numpy(), 2) * len(sources)
        best = _relax(distance * len(sources) + rank, src, dst, weights)
        distance, rank = np.divmod(best, len(sources))
        yield pa.record_batch(
            {
                "component": component,
                "node": nodes,
                "distance": distance,
                "source": sources[rank],
            }
        )


def _relax(
    best: np.ndarray, src: np.ndarray, dst: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Relax edges until ``best`` converges, revisiting only the nodes whose value changed."""
    src_order = np.argsort(src)
    dst, weights = dst[src_order], weights[src_order]
    degree = np.bincount(src, minlength=len(best))
    offsets = np.cumsum(degree)
    frontier = np.arange(len(best))
    while len(frontier):
        counts = degree[frontier]
        edges = np.repeat(offsets[frontier] - np.cumsum(counts), counts) + np.arange(
            counts.sum()
        )
        targets = dst[edges]
        candidates = np.repeat(best[frontier], counts) + weights[edges]
        improved = candidates < best[targets]
        np.minimum.at(best, targets[improved], candidates[improved])
        frontier = np.unique(targets[improved])
    return best


def _blocks(batches: Iterable[pa.RecordBatch], block_edges: int) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        while n_rows >= block_edges:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, block_edges)
            buffer = table.slice(block_edges).to_batches()
            n_rows = n_rows - block_edges
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _index_nodes(block: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the block's sorted distinct nodes, and each edge's endpoints as indices into them."""
    endpoints = pa.chunked_array(block["left"].chunks + block["right"].chunks)
    nodes = endpoints.unique().sort()
    left, right = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    return nodes, left, right
