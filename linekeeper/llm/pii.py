"""PII detection and redaction using validated regex matches, plus a tagger for what they miss."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, pmod, xxhash64

from linekeeper.llm.batches import map_arrow_slices
from linekeeper.llm.columns import valid_text
from linekeeper.llm.pii_patterns import (
    HARD_NEGATIVES,
    PII_KINDS,
    AUGMENTATION_RULES,
    Span,
    validate_predicted_span,
    find_candidate_spans,
    sure_spans,
)
from linekeeper.llm.tagger import SPANS_SCHEMA, Tagger, train_tagger
from linekeeper.sources.scratch import materialise

MAX_TRAINING_DOCUMENTS = 20_000


def tagger_from_patterns(
    documents: DataFrame, sample_size: int = MAX_TRAINING_DOCUMENTS, seed: int = 0
) -> Tagger:
    """Train a tagger on unlabelled documents, using regex matches as weak labels.

    About ``sample_size`` documents are sampled by hash. The tagger generalises from the matches,
    so it also detects local phone numbers, obfuscated addresses and concatenated numbers.
    For manually labelled spans, call :func:`~linekeeper.llm.tagger.train_tagger` instead.
    """

    def label_batch(texts: pa.Array) -> list:
        return [[find_candidate_spans(text) for text in texts.to_pylist()]]

    hash_bucket = pmod(xxhash64(lit(seed), "text"), lit(max(documents.count(), 1)))
    sample = documents.filter(hash_bucket < sample_size)
    labelled = map_arrow_slices(
        sample, ["text"], [valid_text("text")], label_batch, f"spans {SPANS_SCHEMA}"
    )
    # Labelling and extracting excerpts in one task would double the Python workers per executor.
    labelled = materialise(labelled)
    return train_tagger(
        labelled,
        PII_KINDS,
        respellings=AUGMENTATION_RULES,
        decoys=HARD_NEGATIVES,
        seed=seed,
    )


def find_pii(
    documents: DataFrame, tagger: Tagger, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Detect PII per row: ``sure_spans`` has validated regex matches; ``spans`` adds predictions.

    A span has a kind, start and exclusive end in code points; lists are sorted by kind, then start.
    A predicted span is dropped if regex matches already cover it or it fails validation for its
    kind, such as a card number with an invalid checksum. Null and empty texts have no spans.
    Duplicate rows are preserved, and empty input produces empty output.
    """

    def detect_batch(texts: pa.Array) -> tuple:
        return _find(texts.to_pylist(), tagger)

    schema = f"sure_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}"
    return map_arrow_slices(documents, keep, [valid_text("text")], detect_batch, schema)


def redact(
    documents: DataFrame, tagger: Tagger, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the kind of the first span. Texts without spans, including
    nulls, are unchanged.
    """

    def redact_batch(column: pa.Array) -> list:
        texts = column.to_pylist()
        _, all_spans = _find([text or "" for text in texts], tagger)
        return [
            [
                text and _redact_spans(text, spans)
                for text, spans in zip(texts, all_spans, strict=True)
            ]
        ]

    return map_arrow_slices(
        documents, keep, [make_valid_utf8("text")], redact_batch, "text string"
    )


def _find(
    texts: list[str], tagger: Tagger
) -> tuple[list[list[Span]], list[list[Span]]]:
    kind_order = [*PII_KINDS, *tagger.kinds]
    regex_spans = [sure_spans(text) for text in texts]
    all_spans = []
    for text, matches, predictions in zip(
        texts, regex_spans, tagger.spans(texts), strict=True
    ):
        covered = np.zeros(len(text), bool)
        for _, start, end in matches:
            covered[start:end] = True
        validated = (
            span for pred in predictions for span in validate_predicted_span(text, pred)
        )
        added = [span for span in validated if not covered[span[1] : span[2]].all()]
        all_spans.append(
            sorted(matches + added, key=lambda span: (kind_order.index(span[0]), span))
        )
    return regex_spans, all_spans


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
