"""Mixes sources to target weights by Poisson resampling, using only DataFrame functions.

A source's repetition rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean. Counts use inverse transform sampling on a hash
of the document, so they are deterministic across task retries and clusters.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    element_at,
    exp,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from linekeeper.llm.columns import (
    passthrough_columns,
    index_range,
    let,
    null_to_empty,
    prefix_sums,
)
from linekeeper.operators.joins import join_split
from linekeeper.sources.scratch import materialise

# Maximum shuffled rows per document. Additional copies are generated after the shuffle, so the few
# tasks that read a small, heavily upsampled source do not have to write them all.
_SHUFFLE_BUCKETS = 1024
# Counts beyond this many standard deviations from the mean are too rare to sample with 53 bits.
_POISSON_TAIL_WIDTH = 10


def compute_repetition_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size`` in characters, target ``share`` and repetition ``rate`` per ``source``.

    The target size of the mix is ``epochs`` times the corpus size. Shares are proportional to
    ``weights``, with zero for unlisted sources, or by default to size raised to ``exponent``. Null
    is a valid source. A source with no text gets a zero share, and its weight is redistributed.
    """
    if epochs < 0 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("Weights and epochs cannot be negative.")
    sizes = documents.groupBy("source").agg(
        F.sum(length(null_to_empty("text"))).alias("size")
    )
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", lit(exponent)))
    else:
        names = pa.array(weights, pa.string())
        values = pa.array(weights.values(), pa.float64())
        weights_df = documents.sparkSession.createDataFrame(
            pa.table({"name": names, "weight": values})
        )
        sizes = sizes.join(weights_df, col("source").eqNullSafe(col("name")), "left")
    weight = when(col("size") > 0, col("weight"))
    sizes = materialise(sizes.select("source", "size", weight.alias("weight")))
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    share = coalesce(col("weight") / (total_weight or 1.0), lit(0.0))
    rate = share * (epochs * (total_size or 0)) / greatest("size", lit(1))
    return sizes.select("source", "size", share.alias("share"), rate.alias("rate"))


def resample_documents(
    documents: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Resample and shuffle documents, returning one row per zero-based ``copy``.

    The ``keep`` columns (all by default) are passed through. Copies are randomly partitioned and
    sorted by ``shuffle_key`` within each partition. A global sort on that key gives an order that
    is independent of partitioning. Sampling depends on ``doc_id`` and ``text``, including nulls,
    so duplicate rows get the same copy count. Sources missing from ``rates`` are dropped. Empty
    input produces empty output.
    """
    source = struct(col("source").cast("string").alias("name")).alias("source")
    cdf_tables = materialise(
        rates.select(source, _poisson_cdf_table(col("rate")).alias("poisson"))
    )
    hashed = documents.select(
        struct(
            *passthrough_columns(keep or documents.columns, ["copy", "shuffle_key"])
        ).alias("kept"),
        source.cast(cdf_tables.schema["source"].dataType),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    uniform = shiftrightunsigned("draw", 11) / float(1 << 53)
    cdf_prefix = F.filter(
        "poisson.cumulative", lambda probability: probability <= uniform
    )
    n_copies = (col("poisson.least") + size(cdf_prefix)).alias("copies")
    salted = (
        join_split(hashed, cdf_tables, ["source"])
        .select("kept", "draw", n_copies)
        .withColumn(
            "lane", explode(index_range(least("copies", lit(_SHUFFLE_BUCKETS))))
        )
    )
    return (
        salted.repartition("draw", "lane")
        .withColumn(
            "copy", explode(sequence("lane", col("copies") - 1, lit(_SHUFFLE_BUCKETS)))
        )
        .withColumn("shuffle_key", xxhash64("draw", "copy"))
        .sortWithinPartitions("shuffle_key")
        .select("kept.*", "copy", "shuffle_key")
    )


def _poisson_cdf_table(rate: Column) -> Column:
    """Build a truncated Poisson CDF: ``cumulative`` probabilities starting at count ``least``.

    Probabilities are computed from log ratios because exp(-rate) underflows for rates above 745.
    """
    half_width = _POISSON_TAIL_WIDTH * (sqrt(rate) + 1)
    min_count = greatest(floor(rate - half_width), lit(0))
    counts = sequence(min_count, when(rate > 0, ceil(rate + half_width)).otherwise(0))
    log_ratios = transform(
        counts, lambda n, i: when(i > 0, log(rate / n)).otherwise(0.0)
    )
    unnormalised_cdf = prefix_sums(
        transform(prefix_sums(log_ratios), lambda log_mass: exp(log_mass))
    )
    cdf = let(
        unnormalised_cdf,
        lambda sums: transform(sums, lambda x: x / element_at(sums, -1)),
    )
    return struct(min_count.alias("least"), cdf.alias("cumulative"))
