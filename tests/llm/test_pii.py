"""Tests for PII detection: patterns, LSTM-CRF gradients and decoding, and held-out accuracy.

All addresses and numbers are synthetic.
"""

import random
import re
from itertools import product

import numpy as np
import pytest

from linekeeper.llm import pii, queries
from linekeeper.llm.lstm_crf import Network, viterbi
from linekeeper.llm.pii_patterns import PII_KINDS, find_candidate_spans, sure_spans
from linekeeper.llm.tagger import SPANS_SCHEMA, WINDOW_SIZE, train_tagger
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    digest,
    make_documents,
    sorted_rows,
    format_spans,
    read_sample_columns,
)

CARD = "4111111111111111"
MISTYPED_CARD = "4111111111111112"


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_luhn_valid(text: str) -> bool:
    weighted = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(text))))
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 16 <= len(digits(m)) <= 19 and is_luhn_valid(m),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def brute_force(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, samples):
    return pii.tagger_from_patterns(
        queries.read_table(spark, samples / "sf0.01", "documents")
    )


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    return Network(
        *(rng.normal(0, 0.5, weights.shape) for weights in Network.untrained(1, rng))
    )


def emission_scores(network: Network, symbols: np.ndarray) -> np.ndarray:
    return network.scores(symbols, (step.hidden for step in network.steps(symbols)))


def path_scores(scores: np.ndarray, transitions: np.ndarray) -> dict[tuple, float]:
    return {
        path: scores[range(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in product(range(len(transitions)), repeat=len(scores))
    }


def test_sure_spans_match_reference_detectors():
    rng = random.Random(1)
    fragments = [
        *"a@@...-_+  (1",
        "25",
        "256",
        "007",
        "a@b.c",
        "1.2.3",
        "+12 345",
        CARD,
        CARD[:8],
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(20_000)
    ]
    expected = list(map(brute_force, texts))

    assert {span[0] for spans in expected for span in spans} == set(PII_KINDS)
    assert list(map(sure_spans, texts)) == expected


def test_gradient_matches_finite_differences_of_brute_force_loss(network):
    rng = np.random.default_rng(2)
    symbols = rng.integers(97, 100, (4, 2))
    tags = rng.integers(0, 3, (4, 2))

    def compute_loss(model: Network) -> float:
        total = 0
        for scores, gold_tags in zip(
            emission_scores(model, symbols).transpose(2, 0, 1), tags.T
        ):
            for transitions in (model.transitions, 0 * model.transitions):
                paths = path_scores(scores, transitions)
                total += (
                    np.logaddexp.reduce(list(paths.values())) - paths[tuple(gold_tags)]
                )
        return total

    for name, gradient in network.gradient(symbols, tags)._asdict().items():
        perturbation = 1e-3 * rng.normal(size=gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + sign * perturbation})
            for sign in (1, -1)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=0.01
        )


def test_viterbi_and_decode_find_highest_scoring_path(network):
    symbols = np.random.default_rng(3).integers(32, 127, (5, 60))
    for transition_score in (0, 0.5, 1, 2, 4):
        network.transitions[0, 0] = transition_score
        scores = emission_scores(network, symbols)
        paths_per_window = (
            path_scores(window, network.transitions)
            for window in scores.transpose(2, 0, 1)
        )
        best_paths = [list(max(paths, key=paths.get)) for paths in paths_per_window]

        assert viterbi(scores, network.transitions).T.tolist() == best_paths
        assert network.decode(symbols).T.tolist() == best_paths


def test_tagger_precision_and_recall_on_held_out_documents(tagger, samples):
    train_rows = set(read_sample_columns(samples / "sf0.01", "documents", "text"))
    held_out_rows = [
        row
        for row in read_sample_columns(samples / "sf0.1", "documents", "text")
        if row not in train_rows
    ]
    texts = [text for (text,) in held_out_rows if find_candidate_spans(text)]
    expected = {
        (i, span) for i, text in enumerate(texts) for span in find_candidate_spans(text)
    }
    predicted = {
        (i, span) for i, spans in enumerate(tagger.spans(texts)) for span in spans
    }

    assert len(predicted & expected) >= 0.9 * max(len(expected), len(predicted))


def test_spans_are_not_split_at_window_boundaries(tagger):
    prefixes = [
        ("and so on " * WINDOW_SIZE)[:size] + " " for size in range(2 * WINDOW_SIZE)
    ]
    predicted = tagger.spans(
        [f"{prefix}{MISTYPED_CARD} and so on" for prefix in prefixes]
    )

    assert predicted == [
        [("card", len(prefix), len(prefix) + 16)] for prefix in prefixes
    ]


def test_redacts_pii_missed_by_patterns_and_preserves_other_text(spark, tagger):
    long_text = "a" * 300_000 + " @ " + "1." * 3 + " and so on" * 50_000
    redactions = {
        f"😀 Pay {CARD} or {MISTYPED_CARD} today": f"😀 Pay <CARD> or {MISTYPED_CARD} today",
        f"Both {MISTYPED_CARD} {CARD} in a row": f"Both {MISTYPED_CARD} <CARD> in a row",
        "Call +1 (555) 010-4477, or else (555) 010-4478 now": "Call <PHONE>, or else <PHONE> now",
        "Mail jo.12[at]mail1.example.com about 192.0.2.7.": "Mail <EMAIL> about <IP>.",
        "To x@192.0.2.7.example.org now": "To <EMAIL> now",
        f"{long_text} me@example.org": f"{long_text} <EMAIL>",
    }
    clean_rows = [
        *EDGE_CASE_ROWS,
        (8, "In 1999 about 25 of them left, at 10:45, for version 2.0."),
    ]
    docs = make_documents(spark, [*enumerate(redactions), *clean_rows])

    redacted = pii.redact(docs, tagger, keep=["doc_id", "text"]).collect()
    assert sorted_rows(redacted) == sorted_rows(
        [*enumerate(redactions.values()), *clean_rows]
    )
    for row in pii.find_pii(docs, tagger, keep=["doc_id", "spans"]).collect():
        assert set(row.sure_spans) <= set(row.spans)
        assert bool(row.spans) == (row.doc_id in range(len(redactions)))


def test_personal_data_report_matches_brute_force_on_sample(
    spark, sample, tagger, monkeypatch
):
    monkeypatch.setattr(pii, "tagger_from_patterns", lambda _: tagger)
    report = {
        row.doc_id: row for row in queries.personal_data_report(spark, sample).collect()
    }
    texts = dict(read_sample_columns(sample, "documents", "doc_id", "text"))

    assert report.keys() == texts.keys()
    for doc_id, text in texts.items():
        reference_spans = brute_force(text)
        counts = (
            sum(span[0] == kind for span in reference_spans) for kind in PII_KINDS
        )
        assert report[doc_id][1:6] == (*counts, digest(format_spans(reference_spans)))
        assert {format_spans([span]) for span in reference_spans} <= set(
            report[doc_id].spans.split(",")
        )
        assert re.search("[0-9@]", text or "") or not report[doc_id].spans


def test_tagger_learns_custom_entity_types_from_labelled_spans(spark):
    rows = [
        (f"{'so ' * n}Mr ABCD went", [("name", 3 * n + 3, 3 * n + 7)]) for n in range(8)
    ]
    rows += [
        (None, None),
        ("so", [None, ("name", None, 1), ("other", 0, 1), ("name", 5, 9)]),
    ]
    labelled_df = spark.createDataFrame(rows, f"text string, spans {SPANS_SCHEMA}")

    predicted = train_tagger(labelled_df, ["name"], steps=80).spans(
        ["so Mr DCBA went", "so so", ""]
    )
    assert predicted == [[("name", 6, 10)], [], []]


def test_tagger_trained_on_empty_corpus_predicts_no_spans(spark):
    untrained_tagger = pii.tagger_from_patterns(make_documents(spark, []))

    assert pii.find_pii(make_documents(spark, []), untrained_tagger).isEmpty()
    assert untrained_tagger.spans([f"so {CARD} on"]) == [[]]
