"""Span tagger trained on excerpts sampled with Spark and applied to full texts in sliding windows."""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, groupby, islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, pmod, xxhash64

from linekeeper.llm.batches import map_arrow_slices
from linekeeper.llm.columns import valid_text
from linekeeper.llm.lstm_crf import Network, fit, encode_symbols
from linekeeper.operators.joins import join_split
from linekeeper.sources.scratch import materialise

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
WINDOW_SIZE = 256
# Adjacent windows overlap by twice this many characters.
WINDOW_MARGIN = 24

_STRIDE = WINDOW_SIZE - 2 * WINDOW_MARGIN
_INFERENCE_BATCH_SIZE = 768
_TRAINING_WINDOW_SIZE = 96
_TRAINING_BATCH_SIZE = 48
_PADDING = "\n"
_HARD_NEGATIVE_PATTERN = re.compile(r"[0-9@+]")

# An excerpt as (kind, text) segments. The kind is empty for text outside any span.
_Excerpt = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class Tagger:
    """A trained network and the span kinds that its tags represent."""

    kinds: tuple[str, ...]
    network: Network

    def spans(self, texts: Sequence[str]) -> list[list[tuple[str, int, int]]]:
        """Predict (kind, start, end) spans for each text independently. Texts may be any length.

        Overlapping windows are decoded separately, and each character takes its tag from the
        window whose central region contains it. Spans are extracted from the full tag sequence, so
        they are not split at window boundaries. Each span gets the majority kind of its characters.
        """
        lengths = np.array([len(text) for text in texts], int)
        window_counts = lengths // _STRIDE + 1
        # Pad each text to a multiple of the stride, plus one stride to separate it from the next.
        padded = (
            (_PADDING * WINDOW_MARGIN + text).ljust((n_windows + 1) * _STRIDE, _PADDING)
            for text, n_windows in zip(texts, window_counts, strict=True)
        )
        windows = sliding_window_view(encode_symbols("".join(padded)), WINDOW_SIZE)[
            ::_STRIDE
        ]
        window_indices = np.arange(window_counts.sum()) + np.repeat(
            np.arange(len(texts)), window_counts
        )
        batches = np.array_split(
            window_indices, len(window_indices) // _INFERENCE_BATCH_SIZE + 1
        )
        decoded = (self.network.decode(windows[batch].T.copy()) for batch in batches)
        tags = np.concatenate(
            [batch_tags[WINDOW_MARGIN:-WINDOW_MARGIN].T for batch_tags in decoded]
        ).ravel()
        starts = (np.cumsum(window_counts) - window_counts) * _STRIDE
        return [
            self._read(tags[start : start + length])
            for start, length in zip(starts, lengths, strict=True)
        ]

    def _read(self, tags: np.ndarray) -> list[tuple[str, int, int]]:
        tagged_indices = np.flatnonzero(tags)
        is_span_start = (tags[tagged_indices] % 2 == 1) | (
            np.diff(tagged_indices, prepend=-2) > 1
        )
        return [
            (
                self.kinds[np.bincount((tags[run] - 1) // 2).argmax()],
                int(run[0]),
                int(run[-1]) + 1,
            )
            for run in np.split(tagged_indices, np.flatnonzero(is_span_start))[1:]
        ]


def train_tagger(
    labelled_df: DataFrame,
    kinds: Sequence[str],
    excerpts_per_kind: int = 500,
    steps: int = 400,
    respellings: Mapping[str, Sequence[tuple[str, str]]] | None = None,
    decoys: Sequence[str] = (),
    seed: int = 0,
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans`` (kind, start, end) of the given ``kinds``.

    Training uses at most ``excerpts_per_kind`` short excerpts from each stratum: one per span kind,
    one of hard negatives (unlabelled digits, ``@`` and ``+``), and one of arbitrary positions.
    Sampling is hash-based, so the result does not depend on partitioning. For data augmentation,
    regex substitutions from ``respellings`` are randomly applied to spans, and ``decoys`` are
    inserted between spans as negatives. Null texts and span lists are treated as empty, incomplete
    spans are ignored, and only the first of any overlapping spans is used. With no training spans,
    the tagger predicts none.
    """
    network = Network.untrained(len(kinds), np.random.default_rng(seed))
    strata = _sample_excerpts(labelled_df, kinds, excerpts_per_kind, seed)
    if strata.keys() & set(kinds):
        rng = random.Random(seed)
        pools = cycle(strata.values())
        batches = []
        for _ in range(steps):
            excerpts = [
                rng.choice(pool) for pool in islice(pools, _TRAINING_BATCH_SIZE)
            ]
            augmented = [
                _augment_excerpt(excerpt, respellings or {}, decoys, rng)
                for excerpt in excerpts
            ]
            examples = [
                _make_training_example(excerpt, kinds, rng) for excerpt in augmented
            ]
            batches.append(
                tuple(
                    np.stack(arrays, axis=1) for arrays in zip(*examples, strict=True)
                )
            )
        network = fit(network, batches, rate=0.02)
    return Tagger(tuple(kinds), network)


def _sample_excerpts(
    labelled_df: DataFrame, kinds: Sequence[str], sample_size: int, seed: int
) -> dict[str, list[_Excerpt]]:
    def extract_batch(texts: pa.Array, spans: pa.Array) -> list:
        rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
        return [
            [
                list(_extract_excerpts(text, text_spans or [], kinds))
                for text, text_spans in rows
            ]
        ]

    excerpt_schema = (
        "struct<stratum: string, pieces: array<struct<kind: string, text: string>>>"
    )
    inputs = [valid_text("text"), col("spans")]
    extracted_df = map_arrow_slices(
        labelled_df, [], inputs, extract_batch, f"excerpts array<{excerpt_schema}>"
    )
    excerpts = materialise(extracted_df.select(inline("excerpts")).distinct())
    # Hash modulo the stratum's row count, so about ``sample_size`` rows per stratum pass the filter.
    excerpts_with_counts = join_split(
        excerpts, materialise(excerpts.groupBy("stratum").count()), ["stratum"]
    )
    bucket = pmod(xxhash64(lit(seed), "pieces"), col("count"))
    sampled_rows = sorted(
        excerpts_with_counts.filter(bucket < sample_size)
        .select("stratum", bucket, "pieces")
        .collect()
    )
    return {
        stratum: [list(map(tuple, row.pieces)) for row in islice(rows, sample_size)]
        for stratum, rows in groupby(sampled_rows, lambda row: row.stratum)
    }


def _extract_excerpts(
    text: str, spans: list[dict], kinds: Sequence[str]
) -> Iterator[tuple[str, _Excerpt]]:
    """Yield (stratum, excerpt) for each span, one hard negative and one hash-selected position."""
    valid_spans = (
        s
        for s in spans
        if s and s["kind"] in kinds and None not in (s["start"], s["end"])
    )
    span_ids = np.zeros(len(text), np.int32)
    span_kinds = [""]
    centres = []
    for start, end, kind in sorted(
        (max(s["start"], 0), s["end"], s["kind"]) for s in valid_spans
    ):
        if start < min(end, len(text)) and not span_ids[start]:
            span_ids[start:end] = len(span_kinds)
            span_kinds.append(kind)
            centres.append((kind, (start + min(end, len(text))) // 2))

    text_hash = crc32(text.encode())
    hard_negatives = [
        match.start()
        for match in _HARD_NEGATIVE_PATTERN.finditer(text)
        if not span_ids[match.start()]
    ]
    for stratum, positions in (
        ("<lookalike>", hard_negatives),
        ("<anywhere>", range(len(text))),
    ):
        if positions:
            centres.append((stratum, positions[text_hash % len(positions)]))

    for stratum, centre in centres:
        low = max(centre - _TRAINING_WINDOW_SIZE, 0)
        high = min(centre + _TRAINING_WINDOW_SIZE, len(text))
        boundaries = [
            low,
            *(np.flatnonzero(np.diff(span_ids[low:high])) + low + 1),
            high,
        ]
        yield stratum, [
            (span_kinds[span_ids[a]], text[a:b])
            for a, b in zip(boundaries, boundaries[1:])
        ]


def _augment_excerpt(
    excerpt: _Excerpt, respellings: Mapping, decoys: Sequence[str], rng: random.Random
) -> _Excerpt:
    augmented = []
    for kind, text in excerpt:
        for pattern, replacement in respellings.get(kind, ()):
            if rng.random() < 0.25:
                text = re.sub(pattern, replacement, text)
        if not kind and augmented and rng.random() < 0.3:
            text = (
                rng.choice([",", ".", ";", ")", '"', _PADDING * WINDOW_MARGIN]) + text
            )
        elif not kind and decoys and rng.random() < 0.6:
            words = text.split(" ")
            for _ in range(len(words) // 6):
                words.insert(rng.randrange(1, len(words)), rng.choice(decoys))
            text = " ".join(words)
        augmented.append((kind, text))
    return augmented[1:] if len(augmented) > 2 and rng.random() < 0.1 else augmented


def _make_training_example(
    excerpt: _Excerpt, kinds: Sequence[str], rng: random.Random
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols and tags of a random window, which may extend into the padding."""
    padding = [("", _PADDING * _TRAINING_WINDOW_SIZE)]
    segments = [*padding, *excerpt, *padding]
    symbols = encode_symbols("".join(text for _, text in segments))
    tags, offset = np.zeros_like(symbols), 0
    for kind, text in segments:
        if kind and text:
            tags[offset : offset + len(text)] = 2 * kinds.index(kind) + 2
            tags[offset] -= 1
        offset += len(text)
    start = (len(symbols) - _TRAINING_WINDOW_SIZE) // 2 + rng.randint(-40, 40)
    return (
        symbols[start : start + _TRAINING_WINDOW_SIZE],
        tags[start : start + _TRAINING_WINDOW_SIZE],
    )
