"""Scan documents for credentials using only DataFrame functions.

A trigram index selects candidate (document, rule) pairs, and only those pairs are searched.
A rule with no required trigrams, such as a run of hex digits, is applied to every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    col,
    concat,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from linekeeper.llm.columns import passthrough_columns, let, null_to_empty, prefix_sums
from linekeeper.llm.trigrams import (
    find_candidates,
    doc_key,
    build_trigram_postings,
    build_trigram_query,
)
from linekeeper.operators.joins import join_split
from linekeeper.sources.scratch import materialise


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting one kind of secret.

    The pattern must not match an empty string. A match is reported only if capture group ``group``
    has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, access key ids and long runs of hex digits.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus the documented formats of other common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abp]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9+/_.~=-]{32,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    keep: Sequence[str] = ("doc_id",),
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``secrets`` as (kind, start, end) spans, sorted by start, then rule order.

    Each rule finds its leftmost non-overlapping matches and then drops those that are too short.
    Offsets are in code points and ends are exclusive. Null and empty texts have no secrets. There
    is exactly one output row per input row, including duplicate rows and null or duplicate ids.
    Pass precomputed ``postings`` for these documents to try new rules without reindexing.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and each a kind of its own.")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern))
    }
    keyed_df = documents.select(
        struct(*passthrough_columns(keep, ["secrets"])).alias("kept"),
        doc_key().alias("doc_key"),
        null_to_empty("text").alias("text"),
    )
    if queries:
        if postings is None:
            query_trigrams = set().union(
                *(query.trigrams() for query in queries.values())
            )
            postings = build_trigram_postings(documents, query_trigrams)
        # Materialise the candidates so their size is known. If small, the texts are not shuffled.
        keyed_df = join_split(
            keyed_df,
            materialise(find_candidates(postings, queries)),
            ["doc_key"],
            "left",
        )

    spans_per_rule = []
    for order, rule in enumerate(rules):
        has_match = col("text").rlike(rule.pattern)
        if rule.kind in queries:
            has_match = when(array_contains("candidate_for", rule.kind), has_match)
        spans_per_rule.append(
            when(has_match, _match_spans(col("text"), rule, order)).otherwise(array())
        )
    secrets = transform(
        sort_array(concat(*spans_per_rule)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return keyed_df.select("kept.*", secrets.alias("secrets"))


def _match_spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Return a rule's match spans, computing end offsets as prefix sums of gap and match lengths."""
    pattern = lit(rule.pattern)

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda value: length(value))

    def build_span(match: Column, end: Column) -> Column:
        span = struct(
            (end - match["whole"]).alias("start"),
            lit(order).alias("order"),
            lit(rule.kind).alias("kind"),
            end.alias("end"),
        )
        return when(match["checked"] >= rule.min_length, span)

    def build_spans(matches: Column) -> Column:
        ends = prefix_sums(
            transform(matches, lambda match: match["gap"] + match["whole"])
        )
        return array_compact(zip_with(matches, ends, build_span))

    match_lengths = arrays_zip(
        get_lengths(split(text, rule.pattern)).alias("gap"),
        get_lengths(regexp_extract_all(text, pattern, 0)).alias("whole"),
        get_lengths(regexp_extract_all(text, pattern, rule.group)).alias("checked"),
    )
    return let(match_lengths, build_spans)
