"""Tests for Poisson resampling: repetition rates, copy count distribution and shuffling."""

import math
from collections import Counter
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, xxhash64

from linekeeper.llm.mixing import compute_repetition_rates, resample_documents
from linekeeper.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_df,
    sorted_rows,
    read_sample_columns,
)

RATE_SCHEMA = pa.schema({"source": pa.string(), "rate": pa.float64()})


def poisson_quantile(rate: float, probability: float) -> int:
    pmf = (math.exp(n * math.log(rate) - rate - math.lgamma(n + 1)) for n in count())
    return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_rates_are_derived_from_weights_or_source_sizes(spark):
    rows = [
        (1, "x" * 900, "big"),
        (2, "x" * 100, None),
        (3, None, "empty"),
        (4, "", "empty"),
    ]
    docs = make_documents(spark, rows)

    def collect_rates(**kwargs) -> dict:
        return {
            row.source: row.rate
            for row in compute_repetition_rates(docs, **kwargs).collect()
        }

    assert collect_rates() == pytest.approx({"big": 750 / 900, None: 2.5, "empty": 0})
    weights = {None: 1, "empty": 5, "absent": 5}
    assert collect_rates(weights=weights, epochs=2) == pytest.approx(
        {"big": 0, None: 20, "empty": 0}
    )
    assert collect_rates(weights={}) == {"big": 0, None: 0, "empty": 0}


def test_copy_counts_match_poisson_inverse_cdf_across_rates(strained):
    rate_by_source = {"rare": 0.05, None: 1.0, "often": 7.5, "flood": 3000.0}
    rows = [(i, f"text {i}", ["rare", None, "often"][i % 3]) for i in range(300)]
    rows += [
        (300, "a", "flood"),
        (301, "b", "flood"),
        (302, "c", "never"),
        (303, "d", "unlisted"),
    ]
    docs = make_documents(strained, rows)
    rates = make_df(strained, [*rate_by_source.items(), ("never", 0.0)], RATE_SCHEMA)
    doc_hashes = docs.select(
        "doc_id", "source", xxhash64(lit(9), "doc_id", "text")
    ).collect()
    expected = [
        (doc_id, copy_index)
        for doc_id, source, doc_hash in doc_hashes
        if source in rate_by_source
        for copy_index in range(
            poisson_quantile(rate_by_source[source], doc_hash % 2**64 / 2**64)
        )
    ]

    resampled = resample_documents(docs, rates, seed=9, keep=["doc_id"]).select(
        "doc_id", "copy"
    )
    assert sorted_rows(resampled.collect()) == sorted_rows(expected)


def test_resampling_matches_weights_shuffles_rows_and_is_partition_independent(spark):
    docs = make_documents(
        spark, [(i, "text", "hot" if i < 5000 else "rare") for i in range(6000)]
    )
    rates = compute_repetition_rates(docs, {"hot": 1, "rare": 3})
    resampled = resample_documents(docs, rates, keep=["doc_id", "source"]).collect()
    repartitioned = resample_documents(
        docs.repartition(7), rates, keep=["doc_id", "source"]
    ).collect()

    source_counts = dict(Counter(row.source for row in resampled))
    assert source_counts == pytest.approx({"hot": 1500, "rare": 4500}, rel=0.08)
    assert (
        abs(np.corrcoef([row.doc_id for row in resampled], range(len(resampled)))[0, 1])
        < 0.05
    )
    assert sum(a.doc_id == b.doc_id for a, b in zip(resampled, resampled[1:])) < 20
    assert sorted(repartitioned) == sorted(resampled)


def test_resampling_preserves_columns_on_edge_cases_and_handles_empty_input(spark):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (1, "long " * 100_000)])
    resampled = resample_documents(docs, compute_repetition_rates(docs, epochs=20))
    passthrough_columns = [
        name for name in docs.columns if name not in ("copy", "shuffle_key")
    ]

    assert resampled.columns == [*passthrough_columns, "copy", "shuffle_key"]
    assert {row[:-2] for row in resampled.collect()} == set(
        docs.drop("copy", "shuffle_key").collect()
    )
    assert resample_documents(
        make_documents(spark, []), compute_repetition_rates(make_documents(spark, []))
    ).isEmpty()


def test_source_mix_approximately_preserves_corpus_size(spark, sample):
    input_chars = sum(
        len(text or "") for (text,) in read_sample_columns(sample, "documents", "text")
    )
    output_chars = source_mix(spark, str(sample)).agg(F.sum(length("text"))).first()[0]

    assert output_chars == pytest.approx(input_chars, rel=0.2)
