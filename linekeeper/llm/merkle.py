"""Merkle tree document fingerprints: root hashes test equality and subtrees locate edits.

The root hashes a text's sections, each section its paragraphs, and each paragraph its sentences. A
paragraph is one line. Sections use content-defined chunking: they end at an empty line or after a
paragraph whose hash marks a boundary, so an insertion leaves all other sections unchanged.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from hashlib import blake2b
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linekeeper.llm.batches import map_arrow_slices
from linekeeper.llm.columns import valid_text

LEVELS = ("sections", "paragraphs", "sentences")

_NODES_SCHEMA = "struct<hashes: array<bigint>, ends: array<int>>"
_TREE_SCHEMA = f"struct<root: string, {', '.join(f'{level}: {_NODES_SCHEMA}' for level in LEVELS)}>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_DIFF_SCHEMA = f"struct<equal: boolean, likeness: double, removed: {_SPANS_SCHEMA}, added: {_SPANS_SCHEMA}>"

_PARAGRAPH_PATTERN = re.compile(r"(?s)(?=.)[^\n]*+[\r\n]*+")
_SENTENCE_PATTERN = re.compile(r"(?s)(?=.)[^.!?。]*+[.!?。]*+\s*+")
_PARAGRAPHS_PER_SECTION = 8
_DIGEST_BYTES = 32

_Span = tuple[int, int]
_Level = tuple[list[int], list[int]]


def build_merkle_trees(
    documents: DataFrame,
    text_cols: Mapping[str, str] | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Build a Merkle ``tree`` from each row's ``text``, or one per entry in ``text_cols``.

    ``text_cols`` maps output column names to input text columns. A tree contains its hex ``root``
    hash and, per level, the first 64 bits of each node's hash and its end offset in code points.
    Null text is treated as empty and has only a root. Duplicate rows are preserved, and empty
    input produces empty output.
    """
    text_cols = text_cols or {"tree": "text"}

    def build_batch(*columns: pa.Array) -> list:
        return [
            [_build_tree(text) for text in column.to_pylist()] for column in columns
        ]

    schema = ", ".join(f"{name} {_TREE_SCHEMA}" for name in text_cols)
    return map_arrow_slices(
        documents, keep, list(map(valid_text, text_cols.values())), build_batch, schema
    )


def compare_trees(
    df: DataFrame,
    pairs: Mapping[str, tuple[str, str]],
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Diff pairs of tree columns in each row, producing one output column per key in ``pairs``.

    A diff reports whether the texts are ``equal``, the spans ``removed`` from the first and
    ``added`` to the second, and ``likeness``, the fraction of both texts outside those spans.
    Only unmatched subtrees are traversed, so moved text does not count as an edit. Two empty texts
    have a ``likeness`` of 1, and a null tree produces a null diff.
    """
    tree_cols = list(dict.fromkeys(chain(*pairs.values())))

    def diff_batch(*columns: pa.Array) -> list:
        trees = dict(zip(tree_cols, map(_read_trees, columns), strict=True))
        return [
            list(map(_diff_trees, trees[old], trees[new]))
            for old, new in pairs.values()
        ]

    schema = ", ".join(f"{name} {_DIFF_SCHEMA}" for name in pairs)
    return map_arrow_slices(df, keep, list(map(col, tree_cols)), diff_batch, schema)


def _digest(depth: bytes, content: bytes) -> bytes:
    """Hash with a depth prefix for domain separation, so text cannot collide with a hash list."""
    return blake2b(depth + content, digest_size=_DIGEST_BYTES).digest()


def _build_tree(text: str) -> tuple:
    sections = ([], [])
    paragraphs = ([], [])
    sentences = ([], [])
    end = section_start = 0
    for paragraph in _PARAGRAPH_PATTERN.findall(text):
        sentence_texts = _SENTENCE_PATTERN.findall(paragraph)
        leaves = [_digest(b"3", sentence.encode()) for sentence in sentence_texts]
        _, *ends = accumulate(map(len, sentence_texts), initial=end)
        digest = _digest(b"2", b"".join(leaves))
        end = ends[-1]
        _extend_level(sentences, leaves, ends)
        _extend_level(paragraphs, [digest], [end])
        is_boundary = digest[-1] % _PARAGRAPHS_PER_SECTION == 0
        if is_boundary or end == len(text) or paragraph.count("\n") > 1:
            _extend_level(
                sections,
                [_digest(b"1", b"".join(paragraphs[0][section_start:]))],
                [end],
            )
            section_start = len(paragraphs[0])
    levels = (
        (np.frombuffer(b"".join(digests), "<i8")[:: _DIGEST_BYTES // 8].tolist(), ends)
        for digests, ends in (sections, paragraphs, sentences)
    )
    return _digest(b"0", b"".join(sections[0])).hex(), *levels


def _extend_level(
    level: tuple[list, list], digests: list[bytes], ends: list[int]
) -> None:
    level[0].extend(digests)
    level[1].extend(ends)


def _read_trees(trees: pa.StructArray) -> list[tuple]:
    def to_lists(column: pa.ListArray) -> list[list[int]]:
        values = column.flatten().to_numpy().tolist()
        offsets = column.offsets.to_numpy()
        return [
            values[start:end]
            for start, end in pairwise((offsets - offsets[0]).tolist())
        ]

    roots, *levels = trees.flatten()
    nodes = (zip(*map(to_lists, level.flatten()), strict=True) for level in levels)
    return list(zip(roots.to_pylist(), *nodes, strict=True))


def _diff_trees(old: tuple, new: tuple) -> tuple | None:
    (old_root, *old_levels), (new_root, *new_levels) = old, new
    if old_root is None or new_root is None:
        return None
    if old_root == new_root:
        return True, 1.0, [], []
    old_size, new_size = (
        max(levels[0][1], default=0) for levels in (old_levels, new_levels)
    )
    removed, added = [(0, old_size)], [(0, new_size)]
    for old_level, new_level in zip(old_levels, new_levels, strict=True):
        old_nodes = _nodes_within(old_level, removed)
        new_nodes = _nodes_within(new_level, added)
        removed, added = _unmatched_spans(old_nodes, new_nodes), _unmatched_spans(
            new_nodes, old_nodes
        )
    edited_size = sum(end - start for start, end in removed + added)
    return False, 1 - edited_size / (old_size + new_size), removed, added


def _nodes_within(level: _Level, spans: list[_Span]) -> list[tuple[int, int, int]]:
    """Return (hash, start, end) for each node within the given spans."""
    hashes, ends = level
    nodes = []
    for start, end in spans:
        first = bisect_right(ends, start)
        last = bisect_right(ends, end)
        nodes += zip(hashes[first:last], [start, *ends[first:last]], ends[first:last])
    return nodes


def _unmatched_spans(nodes: list[tuple], other_nodes: list[tuple]) -> list[_Span]:
    """Match nodes one-to-one with ``other_nodes`` by hash and return the merged spans of the rest."""
    hash_counts = Counter([node[0] for node in other_nodes])
    spans = []
    for digest, start, end in nodes:
        if hash_counts.get(digest):
            hash_counts[digest] -= 1
        elif spans and spans[-1][1] == start:
            spans[-1] = spans[-1][0], end
        else:
            spans.append((start, end))
    return spans
