"""Tests for Merkle tree fingerprints: root equality and change detection."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from linekeeper.llm.merkle import LEVELS, compare_trees, build_merkle_trees
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_df,
    read_sample_columns,
)

PAIR_SCHEMA = pa.schema({"doc_id": pa.int64(), "old": pa.string(), "new": pa.string()})
LONG_TEXT = "".join(f"Line {n} 😀 begins. Line {n} ends!\n" for n in range(2000))


def collect_changes(spark, pairs):
    pairs_df = make_df(spark, [(i, *pair) for i, pair in enumerate(pairs)], PAIR_SCHEMA)
    trees = build_merkle_trees(pairs_df, {"old": "old", "new": "new"})
    changes_df = compare_trees(trees, {"change": ("old", "new")})
    return [row.change for row in sorted(changes_df.collect())]


def test_roots_match_iff_texts_match_and_levels_cover_text(spark, sample):
    text_variants = [
        "a. b.",
        "a.  b.",
        "a.\nb.",
        "a.\n\nb.",
        "b. a.",
        "a. b.\n",
        "\n\na. b.",
        "x" * 10**6,
    ]
    rows = [
        *read_sample_columns(sample, "documents", "doc_id", "text"),
        *enumerate(text_variants),
        *EDGE_CASE_ROWS,
    ]
    actual = build_merkle_trees(
        make_documents(spark, rows), keep=["text", "tree"]
    ).collect()
    pairs = {(row.text or "", row.tree.root) for row in actual}

    assert len(actual) == len(rows)
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )
    for text, tree in actual:
        sections, paragraphs, sentences = ({0, *tree[level].ends} for level in LEVELS)
        assert {len(text or "")} <= sections <= paragraphs <= sentences
        assert all(len(tree[level].ends) == len(tree[level].hashes) for level in LEVELS)


def test_compare_trees_locates_each_edit(spark):
    edited = (
        LONG_TEXT.replace("Line 7 ends!", "Line 7 stops!")
        .replace("Line 900 😀 begins. ", "")
        .replace("Line 1500 ends!\n", "Line 1500 ends!\nA new paragraph.\n")
    )
    (change,) = collect_changes(spark, [(LONG_TEXT, edited)])
    removed = [LONG_TEXT[start:end] for start, end in change.removed]
    added = [edited[start:end] for start, end in change.added]

    assert removed == ["Line 7 ends!\n", "Line 900 😀 begins. "]
    assert added == ["Line 7 stops!\n", "A new paragraph.\n"]
    assert change.likeness == pytest.approx(
        1 - len("".join(removed + added)) / len(LONG_TEXT + edited)
    )


def test_insertion_preserves_other_section_hashes(spark):
    trees = build_merkle_trees(
        make_documents(spark, [(1, LONG_TEXT), (2, "A preface.\n" + LONG_TEXT)])
    ).collect()
    before, after = (set(row.tree.sections.hashes) for row in sorted(trees))

    assert len(before) > 100 and len(before - after) <= 1


def test_compare_trees_on_empty_unrelated_repeated_and_reordered_text(spark):
    pairs = [
        (None, ""),
        ("", "New."),
        ("One.", "Two."),
        ("Go. ", "Go. Go. "),
        ("a\nb\n", "b\na\n"),
    ]

    assert collect_changes(spark, pairs) == [
        (True, 1.0, [], []),
        (False, 0.0, [], [(0, 4)]),
        (False, 0.0, [(0, 4)], [(0, 4)]),
        (False, pytest.approx(2 / 3), [], [(4, 8)]),
        (False, 1.0, [], []),
    ]


def test_compare_trees_handles_null_tree_and_empty_input(spark):
    def run_comparison(rows):
        trees = build_merkle_trees(make_documents(spark, rows))
        with_null_tree = trees.withColumn("other", when(col("doc_id") > 1, col("tree")))
        return sorted(
            compare_trees(with_null_tree, {"change": ("tree", "other")}).collect()
        )

    assert run_comparison([(1, "a"), (2, "b")]) == [(1, None), (2, (True, 1.0, [], []))]
    assert run_comparison([]) == []
