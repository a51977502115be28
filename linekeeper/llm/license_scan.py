"""License text detection by diagonal voting, using only DataFrame functions.

Word n-grams of length k are hashed and joined to the template n-grams on that hash. Each match
votes for a diagonal: its document offset minus its template offset. A verbatim copy puts all its
votes on one diagonal, while an inserted or deleted word shifts later votes to an adjacent one, so
nearby diagonals are merged into spans. Spans are then verified word by word.
Document text is scanned once and never shuffled; only the matches are.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    lag,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from linekeeper.llm.columns import ascii_lower, null_to_empty
from linekeeper.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Above this total word count, templates are not broadcast and the n-gram join needs a shuffle.
MOST_BROADCAST_WORDS = 500_000

_DOCUMENT_KEY = ["doc_id", "text_hash", "n_words"]


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    k: int = 3,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and verified ``licenses`` in text order.

    Each match has a zero-based ``first_word``, an exclusive ``end_word``, the ``template`` index,
    the ``label`` and the ``coverage`` of the template's words. Words are runs of digits, ASCII
    letters (case-insensitive) and non-ASCII characters. All overlapping matches are reported. Null
    and empty texts have no words. Rows are deduplicated by id and text, and null is a valid id.
    Empty input produces empty output, and other columns are ignored.
    """
    template_df = _build_template_table(documents.sparkSession, templates, k)
    ngram_index = _explode_ngrams(
        template_df, k, "template", "slack"
    ).withColumnRenamed("offset", "place")
    ngram_index = ngram_index.filter(col("gram")[k - 1].isNotNull())
    if (
        sum(len(_tokenise_template(template)) for template in templates)
        <= MOST_BROADCAST_WORDS
    ):
        template_df = broadcast(template_df)
        ngram_index = broadcast(ngram_index)
    tokenised = documents.select(
        "doc_id",
        xxhash64(null_to_empty("text")).alias("text_hash"),
        regexp_extract_all(
            ascii_lower(null_to_empty("text")), lit(WORD_PATTERN), 0
        ).alias("words"),
    ).withColumn("n_words", size("words").cast("bigint"))

    # Keep each document's first n-gram even if unmatched, so every document appears in the result.
    matches = _explode_ngrams(tokenised, k, *_DOCUMENT_KEY).join(
        ngram_index.drop("gram"), "hash", "left"
    )
    matches = matches.filter(
        col("template").isNotNull() | (coalesce("offset", lit(0)) == 0)
    )
    diagonal = (col("offset") - col("place")).alias("diagonal")
    diagonals = matches.groupBy(*_DOCUMENT_KEY, "template", "slack", diagonal).agg(
        collect_set(struct("offset", "place", "gram")).alias("votes")
    )
    spans = _merge_nearby_diagonals(diagonals).join(template_df, "template", "left")
    licenses = sort_array(collect_list(_verified_span(k))).alias("licenses")
    return spans.groupBy(*_DOCUMENT_KEY).agg(licenses).drop("text_hash")


def _tokenise_template(template: LicenseTemplate) -> list[str]:
    return re.findall(WORD_PATTERN, template.text.encode().lower().decode())


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    rows = []
    for index, template in enumerate(templates):
        words = _tokenise_template(template)
        if len(words) < k:
            raise ValueError(f"A template needs at least {k} words: {template.text!r}")
        rows.append(
            {
                "template": index,
                "label": template.label,
                "words": words,
                "min_coverage": float(template.min_coverage),
                "slack": int(len(words) * (1 - template.min_coverage)),
            }
        )
    if not rows:
        raise ValueError("Give at least one template.")
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _explode_ngrams(df: DataFrame, k: int, *keep: str) -> DataFrame:
    """Explode ``words`` into a null-padded k-gram per offset. Empty arrays yield one row of nulls."""
    shifted = (
        F.slice("words", i + 1, size("words")).alias(f"word_{i}") for i in range(k)
    )
    word_cols = [col(f"run.word_{i}") for i in range(k)]
    ngrams = posexplode_outer(arrays_zip(*shifted)).alias("offset", "run")
    return df.select(*keep, ngrams).select(
        *keep,
        "offset",
        xxhash64(*word_cols).alias("hash"),
        array(*word_cols).alias("gram"),
    )


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge the votes of a template's consecutive diagonals that are at most ``slack`` apart."""
    window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("template", "diagonal")
    is_within_slack = col("diagonal") - lag("diagonal").over(window) <= col("slack")
    return (
        diagonals.withColumn("opens", when(is_within_slack, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(window))
        .groupBy(*_DOCUMENT_KEY, "template", "span")
        .agg(flatten(collect_list("votes")).alias("votes"))
    )


def _verified_span(k: int) -> Column:
    """Return the span if its exact n-gram matches meet the template's ``min_coverage``, else null."""
    verified = F.filter(
        "votes", lambda vote: vote["gram"] == F.slice("words", vote["place"] + 1, k)
    )
    covered = transform(
        verified, lambda vote: sequence(vote["place"], vote["place"] + k - 1)
    )
    coverage = size(array_distinct(flatten(covered))) / size("words")
    span = struct(
        array_min(verified["offset"]).cast("bigint").alias("first_word"),
        (array_max(verified["offset"]) + k).cast("bigint").alias("end_word"),
        "template",
        "label",
        coverage.alias("coverage"),
    )
    return when(coverage >= col("min_coverage"), span)
