"""Trigram inverted index and compilation of regular expressions into Boolean trigram queries.

A query specifies the trigrams that any matching text must contain, so documents that fail it can
be skipped. The index and queries are case-insensitive, and queries use only ASCII trigrams.
(Cox, "Regular Expression Matching with a Trigram Index", 2012.)
"""

import operator
import re
import warnings
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bit_or,
    call_function,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    shiftright,
    size,
    substring,
    when,
    xxhash64,
)

from linekeeper.llm.columns import null_to_empty

# Larger sets of literal expansions are split into several less selective conditions.
_MAX_EXPANSIONS = 16
_BLOCK_BYTES = 4096


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR of terms, each a trigram or a nested query."""

    needs_all: bool
    terms: tuple["TrigramQuery | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        term_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*term_sets)

    def holds(self, is_present: Mapping[str, Column]) -> Column:
        """Build the query's predicate from a Boolean presence column for each trigram."""
        predicates = (
            is_present[t] if isinstance(t, str) else t.holds(is_present)
            for t in self.terms
        )
        return reduce(operator.and_ if self.needs_all else operator.or_, predicates)


def build_trigram_query(pattern: str) -> TrigramQuery | None:
    """Compile a regex into a trigram query, or return None if no trigram is required.

    Also returns None for Java-specific regex syntax, such as nested character classes.
    """
    try:
        with warnings.catch_warnings(action="error"):
            nodes = syntax.parse(pattern)
    except (re.error, FutureWarning):
        return None
    differs_in_java = re.search(r"\\v|\\0|\[(?:\\.|[^\]\\])*\[", pattern)
    return (
        None
        if differs_in_java or nodes.state.flags & re.VERBOSE
        else _sequence_query(nodes)
    )


def build_trigram_postings(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build the inverted index, with one row per distinct ``trigram`` and ``doc_key``.

    Indexes all trigrams unless ``trigrams`` is given. Trigrams are sliced from the UTF-8 bytes
    because offset access is constant time on binary values but linear on strings.
    """
    lowercase_bytes = lower(null_to_empty("text")).cast("binary")
    chunks = documents.select(
        doc_key().alias("doc_key"), lowercase_bytes.alias("bytes")
    )
    for step in (_BLOCK_BYTES, 1):
        offsets = sequence(lit(1), greatest(length("bytes") - 2, lit(1)), lit(step))
        chunks = chunks.withColumn("start", explode(offsets)).select(
            "doc_key", substring("bytes", col("start"), step + 2).alias("bytes")
        )
    postings = chunks.select(col("bytes").cast("string").alias("trigram"), "doc_key")
    if trigrams is None:
        return postings.filter(octet_length("trigram") == 3).distinct()
    return postings.filter(col("trigram").isin(sorted(trigrams))).distinct()


def doc_key() -> Column:
    """Return the hashed document key used in postings. Collisions only add false positives."""
    return xxhash64("doc_id")


def find_candidates(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return each matching ``doc_key``, with the names of its matched queries in ``candidate_for``.

    Intersects all postings lists in a single aggregation, using a trigram bitmap per document.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    bit_index = array_position(lit(trigrams), col("trigram")).cast("int") - 1
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), col("place") % 64)
    bitmap_words = [
        bit_or(when(shiftright("place", 6) == word, bit_mask).otherwise(0)).alias(
            f"word_{word}"
        )
        for word in range((len(trigrams) + 63) // 64)
    ]
    query_postings = postings.filter(col("trigram").isin(trigrams)).withColumn(
        "place", bit_index
    )
    is_present = {
        t: expr(f"getbit(word_{i // 64}, {i % 64}) = 1") for i, t in enumerate(trigrams)
    }
    query_names = array(
        *(when(query.holds(is_present), name) for name, query in queries.items())
    )
    return (
        query_postings.groupBy("doc_key")
        .agg(*bitmap_words)
        .select("doc_key", array_compact(query_names).alias("candidate_for"))
        .filter(size("candidate_for") > 0)
    )


def _sequence_query(nodes: Iterable[tuple]) -> TrigramQuery | None:
    """Build an AND query for a sequence, with one term per run of nodes with few expansions."""
    terms, run_expansions = [], {""}
    for opcode, value in nodes:
        expansions = _expand_node(opcode, value)
        if extended := _concat_expansions([run_expansions, expansions]):
            run_expansions = extended
            continue
        terms.append(_expansions_query(run_expansions))
        run_expansions = expansions or {""}
        if not expansions:
            terms.append(_node_query(opcode, value))
    return _combine_queries(
        True, [term for term in [*terms, _expansions_query(run_expansions)] if term]
    )


def _node_query(opcode: int, value: tuple) -> TrigramQuery | None:
    if opcode is syntax.BRANCH:
        return _combine_queries(False, [_sequence_query(branch) for branch in value[1]])
    if opcode is syntax.SUBPATTERN or (_is_repeat(opcode) and value[0] > 0):
        return _sequence_query(value[-1])
    return None


def _expand_node(opcode: int, value: tuple) -> set[str] | None:
    """Return the lowercased strings a node matches, or None if unsupported or too numerous."""
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.IN:
        return _union_expansions([_expand_node(*member) for member in value])
    if opcode is syntax.BRANCH:
        return _union_expansions([_expand_sequence(branch) for branch in value[1]])
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if _is_repeat(opcode) and value[1] <= _MAX_EXPANSIONS:
        body = _expand_sequence(value[-1])
        return _union_expansions(
            [
                _concat_expansions([body] * count)
                for count in range(value[0], value[1] + 1)
            ]
        )
    return None


def _is_repeat(opcode: int) -> bool:
    return opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return _concat_expansions([_expand_node(*node) for node in nodes])


def _concat_expansions(parts: list[set[str] | None]) -> set[str] | None:
    expansions = {""}
    for part in parts:
        if not part or len(expansions) * len(part) > _MAX_EXPANSIONS:
            return None
        expansions = {prefix + suffix for prefix in expansions for suffix in part}
    return expansions


def _union_expansions(parts: list[set[str] | None]) -> set[str] | None:
    expansions = set().union(*parts) if all(parts) else None
    return expansions if expansions and len(expansions) <= _MAX_EXPANSIONS else None


def _expansions_query(expansions: set[str]) -> TrigramQuery | None:
    trigram_lists = (
        [text[i : i + 3] for i in range(len(text) - 2)] for text in sorted(expansions)
    )
    return _combine_queries(
        False, [_combine_queries(True, trigrams) for trigrams in trigram_lists]
    )


def _combine_queries(needs_all: bool, terms: list) -> TrigramQuery | None:
    """Combine terms with AND or OR. Return None (match all) if there are none or any is None."""
    return (
        TrigramQuery(needs_all, tuple(dict.fromkeys(terms)))
        if terms and all(terms)
        else None
    )
