"""Byte-level BPE encoding and decoding with a given vocabulary. Neither needs a shuffle.

Each batch of texts is pre-tokenised into pieces in one vectorised step. Each distinct piece is
encoded once, and workers cache the results across tasks.
"""

import os
from base64 import b64decode
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linekeeper.llm.batches import from_bytes_and_offsets, map_arrow_slices, text_bytes
from linekeeper.llm.columns import valid_text
from linekeeper.llm.pretokenise import build_char_class_table, find_piece_starts

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Capped because the vocabulary is broadcast. Published vocabularies take a few megabytes.
MAX_VOCABULARY_BYTES = 64 << 20

_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_BYTES = 64
_ID_BYTES = 4


def read_ranks(path: str | os.PathLike | None = None) -> dict[bytes, int]:
    """Read a file of base64 tokens and ranks. Defaults to the 50k file in ``TOKENIZER_DIR``."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        .read_bytes()
        .splitlines()
    )
    return {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def encode(
    documents_df: DataFrame,
    ranks: Mapping[bytes, int],
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each text as ``token_ids``, with each token's starting byte in ``token_offsets``.

    Token i covers the text's UTF-8 bytes from offset i up to the next, so any token range can be
    mapped to, or decoded from, the text. Special tokens are treated as ordinary text. Null and
    empty texts have no tokens, duplicate rows are preserved, and empty input produces empty output.
    """
    length_by_id = np.array([len(token or b"") for token in _tokens_by_id(ranks)])
    # Workers reuse broadcast values across tasks, so the initially empty cache persists too.
    broadcast_state = documents_df.sparkSession.sparkContext.broadcast(
        (dict(ranks), build_char_class_table(), {})
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        token_ranks, char_classes, cache = broadcast_state.value
        data, text_offsets = text_bytes(texts)
        piece_starts = find_piece_starts(data, text_offsets, char_classes)
        pieces = from_bytes_and_offsets(
            data, np.append(piece_starts, len(data))
        ).dictionary_encode()
        encoded_pieces = _encode_pieces(
            pieces.dictionary.to_numpy(zero_copy_only=False), token_ranks, cache
        )
        packed_ids, piece_offsets = text_bytes(encoded_pieces.take(pieces.indices))
        ids = packed_ids.view(np.int32)
        row_offsets = (
            piece_offsets[np.searchsorted(piece_starts, text_offsets)] // _ID_BYTES
        )
        token_lengths = length_by_id.take(ids)
        token_offsets = (
            np.cumsum(token_lengths)
            - token_lengths
            - np.repeat(text_offsets[:-1], np.diff(row_offsets))
        )
        return [
            pa.ListArray.from_arrays(row_offsets, values)
            for values in (ids, token_offsets.astype(np.int32))
        ]

    result_ddl = "token_ids array<int>, token_offsets array<int>"
    return map_arrow_slices(
        documents_df, keep, [valid_text("text")], encode_batch, result_ddl
    )


def decode(
    encoded_df: DataFrame, ranks: Mapping[bytes, int], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``token_ids`` into the binary column ``decoded``.

    The output is binary because a token range may split a character. If ``token_offsets`` is
    present, each token's position relative to the first is validated against it, which detects a
    missing token or the wrong vocabulary. A null or empty list decodes to empty bytes. A list with
    a null, unknown or misaligned token decodes to null.
    """
    vocabulary = pa.array(_tokens_by_id(ranks), pa.large_binary())

    def decode_batch(
        id_lists: pa.Array, expected_offsets: pa.Array | None = None
    ) -> list[pa.Array]:
        ids, token_counts = _flatten(id_lists)
        tokens = vocabulary.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary)))
        )
        data, token_offsets = text_bytes(tokens)
        row_offsets = np.append(0, np.cumsum(token_counts))
        row_indices = np.repeat(np.arange(len(id_lists)), token_counts)
        is_valid = np.ones(len(id_lists), bool)
        is_valid[row_indices[np.asarray(tokens.is_null())]] = False
        if expected_offsets is not None:
            is_valid &= _flatten(expected_offsets)[1] == token_counts
            token_mask = is_valid[row_indices]
            offset_deltas = (
                _flatten(expected_offsets.filter(is_valid))[0]
                - token_offsets[:-1][token_mask]
            )
            row_indices = row_indices[token_mask]
            is_valid[
                row_indices[1:][
                    (np.diff(offset_deltas) != 0) & (np.diff(row_indices) == 0)
                ]
            ] = False
        return [
            pc.if_else(
                is_valid, from_bytes_and_offsets(data, token_offsets[row_offsets]), None
            )
        ]

    input_cols = ["token_ids", *({"token_offsets"} & set(encoded_df.columns))]
    return map_arrow_slices(
        encoded_df, keep, list(map(col, input_cols)), decode_batch, "decoded binary"
    )


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a piece by repeatedly merging the lowest-ranked adjacent pair, leftmost on ties.

    A heap of pairs over a linked list keeps this fast for a piece of any length.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Linked list indexed by token start: its end (0 once merged) and the previous token's start.
    ends = [*range(1, size + 1), 0]
    prev_starts = list(range(-1, size))
    pairs = (
        (get_rank(piece[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    heap = [pair for pair in pairs if pair[0] is not None]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _encode_pieces(
    pieces: np.ndarray, ranks: Mapping[bytes, int], cache: dict
) -> pa.Array:
    """Return the packed token IDs of each piece, using the cache where possible."""
    if len(cache) > _MAX_CACHED_PIECES:
        cache.clear()

    def encode_piece(piece: bytes) -> bytes:
        ids = merge_pairs(piece, ranks)
        packed_ids = pack(f"{len(ids)}i", *ids)
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            cache[piece] = packed_ids
        return packed_ids

    return pa.array(
        [cache.get(piece) or encode_piece(piece) for piece in pieces], pa.large_binary()
    )


def _flatten(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values, with nulls replaced by -1, and the length of each list."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return lists.flatten().fill_null(-1).to_numpy(), lengths.to_numpy()


def _tokens_by_id(ranks: Mapping[bytes, int]) -> list[bytes | None]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    vocab_size = max(ranks.values()) + 1
    if sum(map(len, ranks)) + vocab_size * _ID_BYTES > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"The vocabulary takes more than {MAX_VOCABULARY_BYTES} bytes."
        )
    token_by_rank = {rank: token for token, rank in ranks.items()}
    return [token_by_rank.get(rank) for rank in range(vocab_size)]
