"""Tests comparing multi-index hashing with brute-force search."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from linekeeper.llm.hamming_search import find_nearest_neighbours, binary_quantise
from linekeeper.llm.queries import nearest_embeddings
from tests.llm.corpus import make_df, sorted_rows, read_sample_columns

CODE_SCHEMA = pa.schema({"id": pa.int64(), "code": pa.list_(pa.int64())})


def to_int64_words(code: int, n_words: int) -> list[int]:
    raw = code.to_bytes(8 * n_words, "little")
    return [
        int.from_bytes(raw[i : i + 8], "little", signed=True)
        for i in range(0, len(raw), 8)
    ]


def brute_force_search(
    items: dict[int, int], queries: dict[int, int], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        nearest = sorted(
            ((query ^ code).bit_count(), item_id) for item_id, code in items.items()
        )[:k]
        results += [
            (query_id, rank, item_id, distance)
            for rank, (distance, item_id) in enumerate(nearest, 1)
        ]
    return sorted_rows(results)


def test_full_recall_on_sample_embeddings(spark, sample):
    codes = {
        vec_id: sum(1 << i for i, value in enumerate(vector) if value and value > 0)
        for vec_id, vector in read_sample_columns(
            sample, "embeddings", "vec_id", "embedding"
        )
        if vector
    }
    queries = {vec_id: code for vec_id, code in codes.items() if vec_id % 20 == 0}

    actual = nearest_embeddings(spark, str(sample)).collect()
    assert sorted_rows(actual) == brute_force_search(codes, queries, 10)


def test_multi_word_codes_with_duplicates_ties_and_invalid_rows(strained):
    rng = random.Random(1)
    centres = [rng.getrandbits(80) for _ in range(6)]
    codes = {i: rng.choice(centres) ^ 1 << rng.randrange(80) for i in range(200)}
    codes |= {i: centres[0] for i in range(200, 300)}
    queries = {
        0: codes[0],
        250: centres[0],
        251: centres[0],
        999: centres[1] ^ (1 << 30) - 1,
    }
    invalid_rows = [
        (None, to_int64_words(0, 2)),
        (400, None),
        (401, [1]),
        (402, [1, None]),
        (403, []),
    ]

    def make_codes_df(codes_by_id: dict[int, int]):
        valid_rows = [(i, to_int64_words(code, 2)) for i, code in codes_by_id.items()]
        return make_df(strained, valid_rows * 2 + invalid_rows, CODE_SCHEMA)

    actual = find_nearest_neighbours(
        make_codes_df(codes), make_codes_df(queries), k=5, bits=80
    ).collect()
    assert sorted_rows(actual) == brute_force_search(codes, queries, 5)


def test_blockwise_search_of_skewed_bucket_matches_brute_force(strained):
    rng = random.Random(2)
    codes = {
        i: rng.getrandbits(10) << 10 if i % 4 else rng.getrandbits(20)
        for i in range(400)
    }
    queries = {i: code for i, code in codes.items() if i % 8 == 1}

    def make_codes_df(codes_by_id: dict[int, int]):
        return make_df(
            strained, [(i, [code]) for i, code in codes_by_id.items()], CODE_SCHEMA
        )

    actual = find_nearest_neighbours(
        make_codes_df(codes), make_codes_df(queries), k=4, bits=20, block_codes=5
    ).collect()
    assert sorted_rows(actual) == brute_force_search(codes, queries, 4)


def test_returns_all_items_at_any_distance_when_fewer_than_k(spark):
    items = make_df(spark, [(1, [0b0000]), (2, [0b0111])], CODE_SCHEMA)

    actual = find_nearest_neighbours(
        items, make_df(spark, [(7, [0])], CODE_SCHEMA), k=3, bits=3
    ).collect()
    assert sorted_rows(actual) == [(7, 1, 1, 0), (7, 2, 2, 3)]


@pytest.mark.parametrize("items, queries", [([], [(1, [5])]), ([(1, [5])], [])])
def test_empty_items_or_queries_return_no_rows(spark, items, queries):
    assert find_nearest_neighbours(
        make_df(spark, items, CODE_SCHEMA), make_df(spark, queries, CODE_SCHEMA)
    ).isEmpty()


def test_binary_quantise_handles_edge_case_vectors(spark):
    vectors = [None, [], [1.0, -1.0, None, float("nan"), 0.0, 2.0], [1.0] * 66]
    df = make_df(
        spark,
        [(vector,) for vector in vectors],
        pa.schema({"v": pa.list_(pa.float32())}),
    )

    codes = [row[0] for row in df.select(binary_quantise(col("v"), 65)).collect()]
    assert codes == [None, None, [0b100001, 0], [-1, 1]]
