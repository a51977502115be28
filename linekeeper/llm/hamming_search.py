"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

Each code is split into m segments and indexed by each of them. Two codes that differ in fewer than
m * (r + 1) bits differ in at most r bits in some segment, so probing all buckets within radius r of
a query's segments finds every code below that distance. The radius increases by one per iteration,
only for the segments a query still needs, and a query completes as soon as its kth verified
distance falls within the searched range.
(Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012.)

Skewed buckets are salted on both sides: items are split into blocks and queries into lanes, and
each (block, lane) pair gets its own join key. A query searches one block of its bucket first, then
progressively larger waves of blocks, so the distances found so far prune nearly all candidate pairs
during the join.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    asc_nulls_last,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    every,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from linekeeper.llm.columns import index_range
from linekeeper.operators.joins import join_split
from linekeeper.sources.scratch import materialise

WORD_BITS = 64
BLOCK_CODES = 256
# Shuffling a probe costs more than comparing a candidate, so aim for several codes per bucket.
_CODES_PER_BUCKET = 8
_WAVE_GROWTH = 32
_BUCKET_KEY = ["segment", "bucket"]


@dataclass(frozen=True)
class _Segment:
    """A contiguous bit range within one word of a code."""

    word: int
    shift: int
    width: int

    def of(self, code_col: str) -> Column:
        word = shiftrightunsigned(col(code_col)[self.word], self.shift)
        return word.bitwiseAND((1 << self.width) - 1)


@dataclass(frozen=True)
class _Index:
    """Items keyed by bucket, block and lane, with the block and lane counts of skewed buckets."""

    segments: list[_Segment]
    entries: DataFrame
    crowded: DataFrame
    most_blocks: int

    def waves(self, radius: int) -> list[range]:
        """Return the block ranges to search in order. Only radius 0 starts with no distance bound."""
        boundaries = [0, self.most_blocks if radius else 1]
        while boundaries[-1] < self.most_blocks:
            boundaries.append(min(boundaries[-1] * _WAVE_GROWTH, self.most_blocks))
        return [range(low, high) for low, high in pairwise(boundaries)]


def binary_quantise(vector: Column, bits: int) -> Column:
    """Quantise a vector to a binary code of 64-bit words, setting bit i if component i is positive.

    A null or empty vector produces a null code. Null, NaN and missing components produce a zero bit.
    """

    def encode_bit(value: Column, position: Column) -> Column:
        is_set = coalesce((value > 0) & ~isnan(value), lit(False))
        return call_function("shiftleft", is_set.cast("bigint"), position)

    def pack_word(start: int) -> Column:
        values = F.slice(vector, start + 1, min(WORD_BITS, bits - start))
        zero = lit(0).cast("bigint")
        return aggregate(
            transform(values, encode_bit), zero, lambda acc, x: acc.bitwiseOR(x)
        )

    return when(size(vector) > 0, array(*map(pack_word, range(0, bits, WORD_BITS))))


def find_nearest_neighbours(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bits: int = WORD_BITS,
    block_codes: int = BLOCK_CODES,
) -> DataFrame:
    """Return each query's k nearest items as ``query_id``, ``rank``, ``neighbour_id``, ``distance``.

    Both inputs need an ``id`` and a ``code`` of ``bits`` bits stored as an array of 64-bit words;
    other columns are ignored. Ties are broken by ascending id, and a query that is also an item
    matches itself. Inputs are deduplicated, and rows with a null id or a null or incomplete code
    are dropped. With fewer than k items, each query returns all of them; with no items, the result
    is empty. ``block_codes`` sets the block and lane size for skewed buckets and does not affect
    the result.
    """
    if min(k, bits, block_codes) < 1:
        raise ValueError("k, bits and block_codes must be positive.")
    queries = materialise(_filter_valid_codes(queries, bits))
    # Among items with the same code, only the k smallest ids can appear in a result.
    items = materialise(
        _top_k_per_group(_filter_valid_codes(items, bits), k, "code", col("id"))
    )
    n_items = items.count()
    segments = _plan_segments(bits, n_items)
    query_codes = queries.select("code").distinct()
    index = _build_index(items, query_codes, segments, block_codes)

    neighbour_type = (
        f"struct<distance: int, id: {items.schema['id'].dataType.simpleString()}>"
    )
    pending = query_codes.toDF("query").withColumn(
        "best", array().cast(f"array<{neighbour_type}>")
    )
    kth_distance = coalesce(get("best", min(k, n_items) - 1)["distance"], lit(bits))
    completed = []
    for radius in count():
        for block_range in index.waves(radius):
            candidates = _probe(
                pending.withColumn("bound", kth_distance), index, radius, block_range
            )
            pending = materialise(_merge(pending, candidates, k))
        is_complete = kth_distance < len(segments) * (radius + 1)
        completed.append(pending.filter(is_complete))
        pending = pending.filter(~is_complete)
        if not n_items or pending.isEmpty():
            break

    query_ids = queries.select(col("id").alias("query_id"), col("code").alias("query"))
    results = join_split(query_ids, reduce(DataFrame.unionByName, completed), ["query"])
    return results.select(
        "query_id", posexplode("best").alias("place", "neighbour")
    ).select(
        "query_id",
        (col("place") + 1).alias("rank"),
        col("neighbour.id").alias("neighbour_id"),
        "neighbour.distance",
    )


def _filter_valid_codes(df: DataFrame, bits: int) -> DataFrame:
    codes = df.select("id", array_compact("code").cast("array<bigint>").alias("code"))
    has_valid_length = size("code") == math.ceil(bits / WORD_BITS)
    # Filter on an aggregate so that predicate pushdown does not re-evaluate a computed code.
    deduplicated = codes.groupBy("id", "code").agg(
        every(has_valid_length).alias("is_whole")
    )
    return deduplicated.filter(col("is_whole") & col("id").isNotNull()).drop("is_whole")


def _top_k_per_group(
    df: DataFrame, k: int, group_col: str, *order: Column
) -> DataFrame:
    """Return the first k rows of each group. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= k).drop("place")


def _plan_segments(bits: int, n_codes: int) -> list[_Segment]:
    """Choose segment widths that spread ``n_codes`` codes over buckets of about the target size."""
    width = min(32, max(4, math.log2(1 + n_codes / _CODES_PER_BUCKET)))
    segments = []
    for word, start in enumerate(range(0, bits, WORD_BITS)):
        length = min(WORD_BITS, bits - start)
        n_segments = max(1, round(length / width))
        boundaries = [length * i // n_segments for i in range(n_segments + 1)]
        segments += [
            _Segment(word, low, high - low) for low, high in pairwise(boundaries)
        ]
    return segments


def _build_index(
    items: DataFrame, query_codes: DataFrame, segments: list[_Segment], block_codes: int
) -> _Index:
    """Index items by segment and bucket, salting buckets with many items or ``query_codes``."""

    def explode_buckets(df: DataFrame) -> DataFrame:
        buckets = posexplode(array(*(segment.of("code") for segment in segments)))
        return df.select("*", buckets.alias(*_BUCKET_KEY))

    def count_splits(condition: Column) -> Column:
        return greatest(ceil(count_if(condition) / block_codes), lit(1)).cast("int")

    bucketed = explode_buckets(items.unionByName(query_codes, allowMissingColumns=True))
    split_counts = bucketed.groupBy(_BUCKET_KEY).agg(
        count_splits(isnotnull("id")).alias("blocks"),
        count_splits(isnull("id")).alias("lanes"),
    )
    skewed = materialise(split_counts.filter("blocks > 1 OR lanes > 1"))
    entries = _with_bucket_splits(explode_buckets(items), skewed).select(
        "id",
        "code",
        *_BUCKET_KEY,
        pmod(F.hash("id", "code"), col("blocks")).alias("block"),
        explode(index_range(col("lanes"))).alias("lane"),
    )
    return _Index(
        segments, entries, skewed, skewed.agg(F.max("blocks")).first()[0] or 1
    )


def _with_bucket_splits(df: DataFrame, skewed: DataFrame) -> DataFrame:
    """Add the ``blocks`` and ``lanes`` counts for each row's bucket, defaulting to 1."""
    return join_split(df, skewed, _BUCKET_KEY, "left").fillna(1, ["blocks", "lanes"])


def _probe(
    pending: DataFrame, index: _Index, radius: int, block_range: range
) -> DataFrame:
    """Return items in ``block_range`` that first match at this radius, within a query's ``bound``."""
    segments = index.segments
    origins = [
        struct(s.of("query").alias("bucket"), lit(s.width).alias("bit"))
        for s in segments
    ]
    # The rank of the first probe to match an item is a lower bound on the item's distance.
    probe_rank = col("segment") + radius * len(segments)
    # The planner estimates only as many probes as queries. By default, it would generate them all
    # in one task and broadcast them.
    probes = (
        pending.repartition(pending.sparkSession.sparkContext.defaultParallelism)
        .select("query", "bound", posexplode(array(*origins)).alias("segment", "home"))
        .filter(probe_rank <= col("bound"))
        .select("query", "bound", "segment", "home.*")
    )
    for _ in range(radius):
        probes = probes.withColumn("bit", explode(index_range(col("bit"))))
        probes = probes.withColumn("bucket", expr("bucket ^ shiftleft(1L, bit)"))
    last_block = least("blocks", lit(block_range.stop)) - 1
    probes = (
        _with_bucket_splits(probes, index.crowded)
        .filter(last_block >= block_range.start)
        .withColumn("block", explode(sequence(lit(block_range.start), last_block)))
        .withColumn("lane", pmod(F.hash("query"), col("lanes")))
    )
    entries = index.entries.filter(
        col("block").between(block_range.start, block_range.stop - 1)
    )

    segment_distances = [
        bit_count(s.of("query").bitwiseXOR(s.of("code"))) for s in segments
    ]
    distance = reduce(operator.add, segment_distances)
    # Avoid duplicates by matching each item only on its first minimum-distance segment.
    match_ranks = [
        d * len(segment_distances) + i for i, d in enumerate(segment_distances)
    ]
    is_first_match = least(probe_rank, *match_ranks) == probe_rank
    return (
        join_split(probes.hint("merge"), entries, [*_BUCKET_KEY, "block", "lane"])
        .filter((distance <= col("bound")) & is_first_match)
        .select("query", struct(distance.alias("distance"), "id").alias("neighbour"))
    )


def _merge(pending: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Merge new candidates into each pending query's ``best`` list, keeping the k nearest."""
    current = pending.select("query", explode_outer("best").alias("neighbour"))
    top_k = _top_k_per_group(
        current.unionByName(candidates), k, "query", asc_nulls_last("neighbour")
    )
    return top_k.groupBy("query").agg(
        sort_array(collect_list("neighbour")).alias("best")
    )
