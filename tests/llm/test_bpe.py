"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from linekeeper.llm import bpe
from linekeeper.llm.batches import from_bytes_and_offsets, text_bytes
from linekeeper.llm.pretokenise import build_char_class_table, find_piece_starts
from linekeeper.llm.queries import token_digests
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    digest,
    make_documents,
    make_df,
    sorted_rows,
    read_sample_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    alphabet = "''' \n\t  srtevlmdSé1²!😀\xa0\x1c\N{IDEOGRAPHIC SPACE}"
    return ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(count)]


def test_pretokenisation_matches_reference_regex():
    texts = generate_edge_case_texts(20_000)
    data, offsets = text_bytes(pa.array(texts))
    pieces = from_bytes_and_offsets(
        data,
        np.append(
            find_piece_starts(data, offsets, build_char_class_table()), len(data)
        ),
    )

    expected = [
        match.encode() for text in texts for match in regex.findall(PATTERN, text)
    ]
    assert pieces.to_pylist() == expected


def test_token_ids_offsets_and_round_trip_on_edge_cases(spark, ranks, library):
    characters = [
        chr(code_point)
        for code_point in range(0x32400)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *generate_edge_case_texts(300),
        "I'll say it's <|endoftext|>, they've said. 'TIS 1234567",
        "a" * 20_000 + " " * 20_000 + "=" * 20_000,
        # Checks character classes: whether 's is a separate piece depends on the preceding class.
        "'s".join(characters),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    encoded = bpe.encode(make_documents(spark, rows), ranks, keep=["text", "token_ids"])
    actual = bpe.decode(encoded, ranks, keep=encoded.columns).toArrow().to_pylist()

    assert sorted_rows([row["text"] for row in actual]) == sorted_rows(
        [text for _, text in rows]
    )
    for row in actual:
        text, ids, offsets = row["text"] or "", row["token_ids"], row["token_offsets"]
        assert ids == library.encode_ordinary(text)
        assert row["decoded"] == text.encode()
        tokens = [
            row["decoded"][start:end]
            for start, end in zip(offsets, [*offsets[1:], None])
        ]
        assert tokens == library.decode_tokens_bytes(ids)


def test_token_digests_match_tiktoken_on_sample(spark, sample, library):
    expected = []
    for doc_id, text in read_sample_columns(sample, "documents", "doc_id", "text"):
        ids = library.encode_ordinary(text or "")
        expected.append(
            (doc_id, len(ids), digest(" ".join(map(str, ids))), digest(text or ""))
        )

    assert sorted_rows(token_digests(spark, str(sample)).collect()) == sorted_rows(
        expected
    )


def test_decode_returns_null_for_invalid_token_ids(spark, ranks):
    id_lists = [
        None,
        [],
        [ranks[b"hi"]],
        [ranks[b"hi"], None],
        [-1],
        [10**6],
        [ranks[b"\xc3"]],
    ]
    schema = pa.schema({"doc_id": pa.int64(), "token_ids": pa.list_(pa.int32())})
    actual = sorted(
        bpe.decode(make_df(spark, list(enumerate(id_lists)), schema), ranks).collect()
    )

    assert [row.decoded for row in actual] == [
        b"",
        b"",
        b"hi",
        None,
        None,
        None,
        b"\xc3",
    ]


def test_offset_validation_accepts_slices_and_detects_missing_tokens(spark, ranks):
    one = ranks[b"one"]
    two = ranks[b" two"]
    three = ranks[b" three"]
    rows = [
        (0, [one, two, three], [0, 3, 7]),
        (1, [one, two], [0]),
        (2, [two, three], [3, 7]),
        (3, [one, three], [0, 7]),
        (4, [], None),
    ]
    int_list_type = pa.list_(pa.int32())
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "token_ids": int_list_type,
            "token_offsets": int_list_type,
        }
    )
    actual = sorted(
        bpe.decode(make_df(spark, rows, schema).coalesce(1), ranks).collect()
    )

    assert [row.decoded for row in actual] == [
        b"one two three",
        None,
        b" two three",
        None,
        b"",
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_empty_input(spark, ranks, rows):
    decoded = bpe.decode(bpe.encode(make_documents(spark, rows), ranks), ranks)
    assert sorted_rows(decoded.collect()) == [(doc_id, b"") for doc_id, _ in rows]


def test_encode_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(make_documents(spark, []), {b"a": 0})
