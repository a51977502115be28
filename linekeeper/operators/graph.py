"""Connected components and nearest sources in an undirected graph of (left, right) edges.

Spark shuffles the edges into blocks of bounded size, tasks solve each block locally, and Spark
merges the results; this repeats until convergence. The result is independent of how the edges are
partitioned, so a high-degree node or a giant component can span many blocks.
"""

import logging
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from linekeeper.operators.graph_blocks import UNREACHED, local_distances, local_roots
from linekeeper.operators.joins import join_split, semi_join
from linekeeper.sources.scratch import materialise

log = logging.getLogger(__name__)

BLOCK_EDGES = 1_000_000

_PATH_COLUMNS = ["node", "distance", "source"]


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, the smallest connected node.

    Nodes are 64-bit integers. Each step merges every node into one of its block roots, chosen by
    hash. This shrinks even a long chain by a constant factor, so the step count is logarithmic.
    """
    mappings = []
    for step in count():
        roots = materialise(
            edges.hint("rebalance", "right").mapInArrow(
                partial(local_roots, block_edges=block_edges),
                "node bigint, root bigint",
            )
        )
        label = min_by("root", xxhash64("root", lit(step))).alias("component")
        mappings.append(materialise(roots.groupBy("node").agg(label)))
        edges = materialise(_contract_edges(roots, mappings[-1]))
        if edges.isEmpty():
            log.info("Found the components in %d steps", step + 1)
            break
    # Compose from the smallest graph first, so the full node list is joined only once.
    return reduce(_compose_merges, reversed(mappings))


def nearest_sources(
    edges: DataFrame, sources: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return ``node``, ``distance`` and nearest ``source`` for each node reachable from a source.

    ``edges`` must include ``component``. ``sources`` maps each start ``node`` to an integer
    ``source``; ties on distance go to the smallest. Edges are partitioned by component, so any
    component that fits in a block converges in one step, regardless of path length. In the others,
    each step also contracts a third of the nodes on chains, so the step count is logarithmic in
    the chain length and each step shuffles fewer edges.
    """
    edges = edges.select(
        "component", "left", "right", lit(1).cast("bigint").alias("length")
    )
    distances = sources.withColumn("distance", lit(0).cast("bigint"))
    levels = []
    for step in count(1):
        distances = materialise(_relax_blocks(edges, distances, block_edges))
        conflicts = distances.filter("disputed")
        if conflicts.isEmpty():
            log.info("Found the nearest sources in %d steps", step)
            break
        # Distances up to the step count are final, so edges between such nodes can be pruned.
        pending = _with_distances(semi_join(edges, conflicts, ["component"]), distances)
        pending = materialise(
            pending.filter(greatest("left_distance", "right_distance") > step)
        )
        bypassed = materialise(_select_chain_nodes(pending, step))
        edges = materialise(_bypass_nodes(pending.select(edges.columns), bypassed))
        levels.append((distances, bypassed))
    shortest_paths = reduce(
        _resolve_paths, reversed(levels), distances.select(_PATH_COLUMNS)
    )
    return shortest_paths.filter(col("distance") < UNREACHED)


def _contract_edges(roots: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the distinct edges that remain between components after applying ``mapping``."""
    left = mapping.select("node", col("component").alias("one"))
    right = mapping.select(col("node").alias("root"), col("component").alias("other"))
    root_edges = roots.filter(col("node") != col("root"))
    return (
        join_split(join_split(root_edges, left, ["node"]), right, ["root"])
        .filter(col("one") != col("other"))
        .select(
            greatest("one", "other").alias("left"), least("one", "other").alias("right")
        )
        .distinct()
    )


def _compose_merges(later: DataFrame, earlier: DataFrame) -> DataFrame:
    lookup = later.select(
        col("node").alias("component"), col("component").alias("final")
    )
    joined = join_split(earlier, lookup, ["component"], "left")
    return materialise(
        joined.select("node", coalesce("final", "component").alias("component"))
    )


def _relax_blocks(
    edges: DataFrame, distances: DataFrame, block_edges: int
) -> DataFrame:
    """Return each node's minimum (distance, source), flagged ``disputed`` if blocks disagree."""
    node_type = edges.schema["left"].dataType.simpleString()
    schema = f"component bigint, node {node_type}, distance bigint, source bigint"
    # The full sort keeps the blocks deterministic across task retries.
    candidates = (
        _with_distances(edges, distances)
        .hint("rebalance", "component")
        .sortWithinPartitions("component", "right", "left")
        .mapInArrow(partial(local_distances, block_edges=block_edges), schema)
    )
    path = struct("distance", "source")
    return (
        candidates.groupBy("component", "node")
        .agg(F.min(path).alias("best"), (F.min(path) != F.max(path)).alias("disputed"))
        .select("component", "node", "best.*", "disputed")
    )


def _select_chain_nodes(pending_edges: DataFrame, step: int) -> DataFrame:
    """Select an independent set of nodes with degree at most two whose distance is not final.

    A node is selected if its hash is less than those of its neighbours. ``one`` and ``other`` hold
    its incident edges.
    """
    endpoints = (
        struct(
            col(side).alias("node"),
            col(f"{side}_distance").alias("distance"),
            struct(col(other_side).alias("via"), "length").alias("way"),
        )
        for side, other_side in (("left", "right"), ("right", "left"))
    )
    node_hash, *neighbour_hashes = (
        xxhash64(c, lit(step)) for c in ("node", "one.via", "other.via")
    )
    return (
        pending_edges.select("component", inline(array(*endpoints)))
        .filter(col("distance") > step)
        .groupBy("component", "node")
        .agg(
            F.count("*").alias("degree"),
            F.min("way").alias("one"),
            F.max("way").alias("other"),
        )
        .filter((col("degree") <= 2) & (node_hash < least(*neighbour_hashes)))
    )


def _bypass_nodes(edges: DataFrame, bypassed: DataFrame) -> DataFrame:
    """Replace each bypassed node with a shortcut edge, preserving all other distances."""
    for side in ("left", "right"):
        edges = join_split(
            edges, bypassed.select(col("node").alias(side)), [side], "left_anti"
        )
    shortcut_length = col("one.length") + col("other.length")
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return (
        edges.union(
            bypassed.select("component", "one.via", "other.via", shortcut_length)
        )
        .filter(col("left") != col("right"))
        .groupBy("component", *endpoints)
        .agg(F.min("length").alias("length"))
    )


def _resolve_paths(later: DataFrame, level: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Compute the final (distance, source) of one step's nodes from the next step's results."""
    distances, bypassed = level
    paths = distances.select(_PATH_COLUMNS).union(later)
    incident_edges = bypassed.select("node", inline(array("one", "other")))
    candidates = join_split(
        incident_edges, paths.withColumnRenamed("node", "via"), ["via"]
    ).select("node", col("distance") + col("length"), "source")
    best = F.min(struct("distance", "source")).alias("best")
    return materialise(
        paths.union(candidates).groupBy("node").agg(best).select("node", "best.*")
    )


def _with_distances(edges: DataFrame, distances: DataFrame) -> DataFrame:
    for side in ("left", "right"):
        endpoint_distances = distances.select(
            col("node").alias(side),
            col("distance").alias(f"{side}_distance"),
            col("source").alias(f"{side}_source"),
        )
        edges = join_split(edges, endpoint_distances, [side], "left").fillna(
            {f"{side}_distance": UNREACHED, f"{side}_source": 0}
        )
    return edges
