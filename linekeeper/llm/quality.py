"""Document quality classifier using calibrated kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel with a fixed-size linear model (Rahimi and
Recht, 2007). The normal equations are sums over rows, so they are aggregated per partition and the
fit uses every labelled row. Isotonic regression on leave-one-out scores calibrates the raw scores
into probabilities.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    crc32,
    greatest,
    lit,
    stddev_pop,
)

from linekeeper.llm.batches import map_arrow_slices
from linekeeper.llm.columns import null_to_empty
from linekeeper.operators.joins import join_split, bitmap_prefilter
from linekeeper.sources.scratch import materialise

ACCEPTANCE_THRESHOLD = 0.3

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "stops_and_commas",
    "symbols",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "short_words",
    "repeated_lines",
    "unfinished_lines",
)

# Byte classes: uppercase letters, digits, full stops and commas, and other punctuation.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    set(string.punctuation) - set(".,"),
)
_BYTE_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHAR_CLASSES], float
)
_ROWS_PER_TASK = 50_000
_SCORE_BINS = 256
# With a million labels, a bitmap of this many words has a false positive rate of about 1 in 17.
_BITMAP_WORDS = 1 << 18


@dataclass(frozen=True)
class FourierFeatures:
    """Feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``n_features`` random features, using the data's RMS radius as the bandwidth."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(mean), n_features // 2)
        )
        return cls(mean, samples / (stddev[:, None] * math.sqrt(len(mean))))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Map each row of statistics to features, appending a constant 1 for the intercept."""
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and the breakpoints of the curve that calibrates scores into probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    corners: np.ndarray
    chances: np.ndarray

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row, or 0 for a text with no words."""
        probabilities = np.interp(
            self.features(statistics) @ self.weights, self.corners, self.chances
        )
        return np.where(
            statistics[:, STATISTICS.index("words")] > 0, probabilities.clip(0, 1), 0.0
        )


def is_held_out() -> Column:
    """Return a predicate selecting a deterministic 20% of ids as the evaluation holdout set."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def compute_document_statistics(
    documents: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute ``statistics`` over each row's full text. These are the model's only inputs."""

    def compute_batch(texts: pa.Array) -> list:
        return [list(_compute_batch_statistics(texts))]

    return map_arrow_slices(
        documents, keep, [_text_as_binary()], compute_batch, "statistics array<double>"
    )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Null ids and null labels are ignored, multiple labels for an id are averaged, and documents are
    not deduplicated. With no training data, every text that contains words scores 0.5.
    """
    mean_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label")).dropna()
    mean_labels = mean_labels.withColumn(
        "doc_id", col("doc_id").cast(documents.schema["doc_id"].dataType)
    )
    # Prefilter to skip most unlabelled texts, and join labels to statistics to avoid shuffling text.
    candidates = bitmap_prefilter(
        documents.select("doc_id", "text"), mean_labels, ["doc_id"], _BITMAP_WORDS
    )
    train_df = materialise(
        join_split(compute_document_statistics(candidates), mean_labels, ["doc_id"])
    )
    stat_columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    n_rows, mean, stddev = train_df.agg(
        count("*"),
        array(*(coalesce(avg(column), lit(0.0)) for column in stat_columns)),
        array(*(greatest(stddev_pop(column), lit(0.05)) for column in stat_columns)),
    ).first()
    features = FourierFeatures.draw(np.array(mean), np.array(stddev), n_features, seed)

    train_df = train_df.coalesce(n_rows // _ROWS_PER_TASK + 1)
    gram, moments = _normal_equations(train_df, features)
    weights, inverse = _solve(gram + l2_penalty * np.eye(len(gram)), moments)
    return QualityModel(
        features,
        weights,
        *fit_isotonic(_leave_one_out_bins(train_df, features, inverse, weights)),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute a ``score`` from 0 to 1 for each row. Null texts and texts with no words score 0."""

    def score_batch(texts: pa.Array) -> list:
        return [model.scores(_compute_batch_statistics(texts))]

    return map_arrow_slices(
        documents, keep, [_text_as_binary()], score_batch, "score double"
    )


def fit_isotonic(
    bins: Iterable[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve to (score, label sum, row count) bins by pooling adjacent violators."""
    pools = []
    for score, positives, n_rows in sorted(bins):
        min_score = score
        while pools and pools[-1][2] / pools[-1][3] >= positives / n_rows:
            min_score, _, pool_positives, pool_rows = pools.pop()
            positives, n_rows = positives + pool_positives, n_rows + pool_rows
        pools.append((min_score, score, positives, n_rows))
    curve = {
        bound: positives / n_rows
        for *bounds, positives, n_rows in pools
        for bound in bounds
    } or {0: 0.5}
    return np.array(list(curve)), np.array(list(curve.values()))


def _text_as_binary() -> Column:
    return null_to_empty("text").cast("binary")


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    return np.array([_compute_text_statistics(text) for text in texts.to_pylist()])


def _compute_text_statistics(text: bytes) -> np.ndarray:
    """Compute ``STATISTICS``: log-scaled sizes, and square-rooted ratios to spread small values."""
    words = text.lower().split()
    if not words:
        return np.zeros(len(STATISTICS))
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), int, len(words))
    byte_stats = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    word_stats = [
        len(word_counts),
        max(word_counts.values()) - 1,
        sum(map(operator.eq, words, words[1:])),
        np.count_nonzero(word_lengths <= 3),
    ]
    line_stats = [
        len(lines) - len(set(lines)),
        sum(line[-1] not in b'.!?"' for line in lines),
    ]
    sizes = [len(words), word_lengths.sum() / len(words), len(words) / len(lines)]
    ratios = map(
        np.divide,
        (byte_stats, word_stats, line_stats),
        (len(text), len(words), len(lines)),
    )
    return np.concatenate([np.log1p(sizes), *map(np.sqrt, ratios)])


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute X'X and X'y by summing per partition, then adding the partial sums element-wise."""
    n_weights = features(features.centre[None]).shape[1]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_weights, n_weights + 1))
        for batch in batches:
            design = features(_to_matrix(batch["statistics"]))
            total += design.T @ np.column_stack([design, batch["label"]])
        yield pa.record_batch({"cell": np.arange(total.size), "part": total.ravel()})

    partial_sums = train_df.select("statistics", "label").mapInArrow(
        aggregate_partition, "cell bigint, part double"
    )
    cell_sums = partial_sums.groupBy("cell").agg(F.sum("part").alias("sum")).toArrow()
    system = np.zeros((n_weights, n_weights + 1))
    system.flat[cell_sums["cell"].to_numpy()] = cell_sums["sum"].to_numpy()
    return system[:, :-1], system[:, -1]


def _solve(matrix: np.ndarray, rhs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve a positive definite system, returning the solution and the inverse matrix.

    Gauss-Jordan elimination takes milliseconds here, whereas LAPACK's threads can spin for minutes
    on a busy machine.
    """
    augmented = np.column_stack([matrix, rhs, np.eye(len(matrix))])
    for pivot in range(len(matrix)):
        pivot_row = augmented[pivot] / augmented[pivot, pivot]
        augmented -= np.outer(augmented[:, pivot], pivot_row)
        augmented[pivot] = pivot_row
    return augmented[:, len(matrix)], augmented[:, len(matrix) + 1 :]


def _leave_one_out_bins(
    train_df: DataFrame,
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> list[tuple[float, float, float]]:
    """Return (score, label sum, row count) for fixed-width bins of the leave-one-out scores."""

    def score_batch(statistics: pa.Array, labels: pa.Array) -> list:
        design = features(_to_matrix(statistics))
        leverage = ((design @ inverse) * design).sum(axis=1)
        loo_scores = (design @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        return [np.round(loo_scores.clip(-1, 2) * _SCORE_BINS) / _SCORE_BINS]

    inputs = [col("statistics"), col("label")]
    scored_df = map_arrow_slices(
        train_df, ["label"], inputs, score_batch, "score double"
    )
    return scored_df.groupBy("score").agg(F.sum("label"), count("*")).collect()
