"""Near-duplicate detection using SimHash and a grid-based range join on per-segment bit counts.

Each fingerprint is split into 32 two-bit segments, whose bit counts form a point in 32 dimensions.
Flipping a bit moves the point one step along one axis, so the Manhattan distance between two points
is a lower bound on the Hamming distance between their fingerprints. The range join partitions the
axes into groups. Points within distance d differ in at most d groups, so they share a cell in one
of the grids that omit d groups. Candidate pairs in the same cell and within range are then verified
by exact Hamming distance.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from linekeeper.llm.batches import map_arrow_slices
from linekeeper.llm.columns import passthrough_columns, index_range, null_to_empty
from linekeeper.operators.graph import connected_components
from linekeeper.operators.graph_blocks import local_roots
from linekeeper.operators.joins import join_split
from linekeeper.sources.scratch import materialise

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Oversized cells are split into blocks of about this many points. Each pair of blocks is a tile.
BLOCK_POINTS = 1024

_NUM_AXES = 32
_LOW_BITS_MASK = 0x5555_5555_5555_5555
# The probability that two random two-bit segments have the same bit count.
_AXIS_COLLISION_PROBABILITY = 3 / 8
_POINTS_PER_CELL = 64
_LINKS_PER_FOREST = 1_000_000


def compute_fingerprints(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute each row's 64-bit ``fingerprint``: the bits set in over half of its shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle
    is treated as one shingle. Null texts and texts with no words have a fingerprint of zero.
    """

    def hash_batch(texts: pa.Array) -> list:
        return [[_simhash(text, shingle_words) for text in texts.to_pylist()]]

    text = null_to_empty("text").cast("binary")
    return map_arrow_slices(documents, keep, [text], hash_batch, "fingerprint bigint")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are the connected components of fingerprints that differ by at most ``max_distance``
    bits. Texts with no words are duplicates of each other. Duplicate rows are preserved. Rows with
    null ids are grouped as usual, but ``component_id`` is null only if all ids in the group are
    null. Other columns are ignored.
    """
    fingerprints = materialise(compute_fingerprints(documents, shingle_words))
    min_ids = _min_per_component(fingerprints, col("doc_id"), max_distance)
    return join_split(fingerprints, min_ids, ["fingerprint"]).withColumnRenamed(
        "least", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all its columns, choosing the minimum id (nulls last)."""
    key = struct(
        col("doc_id").isNull().alias("is_unnamed"),
        "doc_id",
        xxhash64("text").alias("hash"),
    ).alias("key")
    fingerprints = compute_fingerprints(
        documents.select(key, "text"), shingle_words, ["key"]
    )
    min_keys = _min_per_component(materialise(fingerprints), col("key"), max_distance)
    # Match the key types exactly so that the join reuses the deduplication shuffle.
    key = key.cast(min_keys.schema["least"].dataType).alias("key")
    return (
        documents.select(
            key, struct(*passthrough_columns(documents.columns, [])).alias("row")
        )
        .dropDuplicates(["key"])
        .join(min_keys.select(col("least").alias("key")).distinct(), "key", "left_semi")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return edges (``left``, ``right``) spanning each near-duplicate group of distinct fingerprints.

    Each task reduces its edges to a spanning forest, so a dense group never emits all of its pairs.
    """
    if not 0 <= max_distance < _NUM_AXES:
        raise ValueError(f"The distance must be from 0 to {_NUM_AXES - 1}.")
    grid_masks = _build_grid_masks(fingerprints.count(), max_distance)
    point = _bit_counts(col("fingerprint"))
    # Hash collisions are harmless: colliding cells are just searched together.
    cells = fingerprints.select(
        "fingerprint", explode(lit(grid_masks)).alias("grid")
    ).select(
        "fingerprint", xxhash64("grid", point.bitwiseAND(col("grid"))).alias("cell")
    )
    n_blocks = ceil(F.count("*") / block_points).cast("int").alias("blocks")
    skewed_cells = materialise(cells.groupBy("cell").agg(n_blocks).filter("blocks > 1"))
    block_id = pmod(F.hash("fingerprint"), col("blocks"))
    tiles = (
        join_split(cells, skewed_cells, ["cell"], "left")
        .fillna({"blocks": 1})
        .withColumn("other", explode(index_range(col("blocks"))))
        .select(
            xxhash64(
                "cell", least(block_id, "other"), greatest(block_id, "other")
            ).alias("tile"),
            "fingerprint",
        )
    )
    return (
        tiles.repartition("tile")
        .withColumns({"point": point, "norm": bit_count("fingerprint")})
        .sortWithinPartitions("tile", "norm", "fingerprint")
        .mapInArrow(
            partial(_build_spanning_forests, reach=max_distance),
            "node bigint, root bigint",
        )
        .filter("node <> root")
        .toDF("left", "right")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(votes > len(hashes) // 2).tobytes(), signed=True)


def _min_per_component(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its component's minimum ``value`` as ``least``."""
    nodes = materialise(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("own"))
    )
    components = connected_components(
        materialise(link_fingerprints(nodes, max_distance))
    )
    linked_nodes = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    linked_nodes = materialise(linked_nodes)
    component_mins = linked_nodes.groupBy("component").agg(F.min("own").alias("shared"))
    nodes_with_min = join_split(linked_nodes.drop("own"), component_mins, ["component"])
    return nodes.join(nodes_with_min, "fingerprint", "left").select(
        "fingerprint", coalesce("shared", "own").alias("least")
    )


def _bit_counts(fingerprint: Column) -> Column:
    """Map a fingerprint to a point by replacing each two-bit segment with its count of set bits."""
    low = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseXOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _build_grid_masks(n_points: int, reach: int) -> np.ndarray:
    """Build an axis bitmask per grid. Larger inputs use more, finer grids to keep cells small."""
    n_groups = reach + 1
    while n_groups < _NUM_AXES:
        if (
            n_points
            * _AXIS_COLLISION_PROBABILITY ** (_NUM_AXES * (1 - reach / n_groups))
            <= _POINTS_PER_CELL
        ):
            break
        n_groups += 1
    group_masks = [
        sum(3 << 2 * axis for axis in range(group, _NUM_AXES, n_groups))
        for group in range(n_groups)
    ]
    grid_masks = [sum(subset) for subset in combinations(group_masks, n_groups - reach)]
    return np.array(grid_masks, np.uint64).view(np.int64)


def _build_spanning_forests(
    batches: Iterable[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    return local_roots(_find_links(batches, reach), _LINKS_PER_FOREST)


def _find_links(
    batches: Iterable[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield the fingerprint pairs in each tile that are within Hamming distance ``reach``.

    Tiles are scanned in order of L1 norm, so each search stops once the norms are out of range.
    """
    carryover = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack([carryover, [column.to_numpy() for column in batch.columns]])
        tile, fingerprint, point, norm = rows
        # With counts encoded in unary (2 as 0b11), Manhattan distance equals Hamming distance.
        unary = point | ((point >> 1) & _LOW_BITS_MASK)
        indices = np.arange(carryover.shape[1], len(tile))
        for lag in count(1):
            indices = indices[indices >= lag]
            same_tile = tile[indices] == tile[indices - lag]
            indices = indices[
                same_tile & (norm[indices] - norm[indices - lag] <= reach)
            ]
            if not len(indices):
                break
            matches = indices[_hamming_distances(unary, indices, lag) <= reach]
            matches = matches[_hamming_distances(fingerprint, matches, lag) <= reach]
            if len(matches):
                yield pa.record_batch(
                    {"left": fingerprint[matches], "right": fingerprint[matches - lag]}
                )
        carryover = rows[:, tile == tile[-1:]]


def _hamming_distances(values: np.ndarray, indices: np.ndarray, lag: int) -> np.ndarray:
    return np.bitwise_count((values[indices] ^ values[indices - lag]).view(np.uint64))
