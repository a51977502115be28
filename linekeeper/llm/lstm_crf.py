"""A character-level bidirectional LSTM-CRF implemented in NumPy.

The model tags batches of equal-length windows; arrays have shape (position, ..., window). Tags use
the BIO scheme: 0 is outside any span, and entity type i uses 2i + 1 for a span's first character
and 2i + 2 for the rest. The network is kept small because it runs on every character in a corpus.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from linekeeper.llm.batches import code_points

HIDDEN_SIZE = 10
EMBEDDING_DIM = 5

# ASCII characters map to themselves, except digits, which map to "0". Non-ASCII shares one symbol.
_SYMBOLS = np.array([ord("0") if chr(i).isdigit() else i for i in range(129)], np.uint8)
_FORBIDDEN_SCORE = -30.0


def encode_symbols(text: str) -> np.ndarray:
    """Encode text as input symbol ids, one per code point."""
    return _SYMBOLS.take(code_points(text), mode="clip")


class Network(NamedTuple):
    """Model weights. The LSTM and output weights have one matrix per direction."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(cls, n_kinds: int, rng: np.random.Generator) -> "Network":
        """Initialise a network that predicts no spans.

        Letters of the same case share an initial embedding, as does most punctuation.
        """
        shapes = [
            "a" if c.islower() or not c.isascii() else "A" if c.isupper() else c
            for c in map(chr, range(len(_SYMBOLS)))
        ]
        shapes = [ord(shape if shape in "aA0 \n.,-+@()[]" else "#") for shape in shapes]
        embedding = rng.normal(0, 1, (EMBEDDING_DIM, len(_SYMBOLS))).take(
            shapes, axis=1
        )
        recurrent = rng.normal(
            0, 0.15, (2, 4 * HIDDEN_SIZE, HIDDEN_SIZE + EMBEDDING_DIM + 1)
        )
        recurrent[:, :HIDDEN_SIZE, -1] += 0.5
        tags = np.arange(2 * n_kinds + 1)
        # An inside tag can only follow a tag of the same entity type.
        is_inside = (tags > 0) & (tags % 2 == 0)
        kinds = (tags + 1) // 2
        transitions = np.where(
            is_inside & (kinds[:, None] != kinds), _FORBIDDEN_SCORE, -3.0 * (tags % 2)
        )
        transitions[0, 0] = 0.5
        weights = (
            embedding,
            recurrent,
            np.zeros((2, len(tags), HIDDEN_SIZE)),
            transitions,
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence for each window.

        Viterbi decoding is skipped when the result is provably all zeros, that is, when no tag
        outscores tag 0 at any position, even with the best incoming and outgoing transitions.
        """
        scores = self.scores(symbols, (step.hidden for step in self.steps(symbols)))
        gain = self.transitions - self.transitions[0, 0]
        margin = scores[:, 1:] - scores[:, :1]
        # The first position has no incoming transition.
        max_margin = np.maximum(
            margin[0], margin[1:].max(axis=0) + gain.max(axis=0)[1:, None]
        )
        candidates = np.flatnonzero((max_margin + gain[1:, :1].clip(0) > 0).any(axis=0))
        tags = np.zeros(symbols.shape, np.uint8)
        if len(candidates):
            tags[:, candidates] = viterbi(scores[:, :, candidates], self.transitions)
        return tags

    def scores(self, symbols: np.ndarray, hidden: Iterable[np.ndarray]) -> np.ndarray:
        """Compute emission scores per position and tag from the hidden states of both directions."""
        scores = np.zeros(
            (len(symbols), len(self.transitions), symbols.shape[1]), np.float32
        )
        for position, state in enumerate(hidden):
            forward, backward = self.output @ state
            scores[position] += forward
            scores[~position] += backward
        return scores

    def gradient(self, symbols: np.ndarray, tags: np.ndarray) -> "Network":
        """Compute the loss gradient (see :func:`_loss_gradient`) by backpropagation through time."""
        inputs, gates, cell, cell_tanh, hidden = map(
            np.array, zip(*self.steps(symbols), strict=True)
        )
        scores = self.scores(symbols, hidden)
        d_scores, d_transitions = _loss_gradient(scores, self.transitions, tags)
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(hidden.dtype)
        d_hidden = self.output.mT @ d_scores

        forget_gate, in_gate, out_gate, cell_gate = np.split(gates, 4, axis=2)
        prev_cell = np.concatenate([np.zeros_like(cell[:1]), cell[:-1]])
        dh_dc = out_gate * (1 - cell_tanh**2)
        d_gates = np.concatenate(
            [prev_cell, cell_gate, cell_tanh, in_gate * (1 - cell_gate**2)], axis=2
        )
        sigmoids = gates[:, :, : 3 * HIDDEN_SIZE]
        d_gates[:, :, : 3 * HIDDEN_SIZE] *= 2 * sigmoids * (1 - sigmoids)
        d_inputs = np.empty_like(inputs)
        d_hidden_next = 0
        d_cell = 0
        for step in reversed(range(len(symbols))):
            d_state = d_hidden[step] + d_hidden_next
            d_cell = d_cell + d_state * dh_dc[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
            d_inputs[step] = self.recurrent.mT @ d_gates[step]
            d_hidden_next = d_inputs[step, :, :HIDDEN_SIZE]
            d_cell = d_cell * forget_gate[step]

        d_embedded = (
            d_inputs[:, 0, HIDDEN_SIZE:-1] + d_inputs[::-1, 1, HIDDEN_SIZE:-1]
        ).swapaxes(0, 1)
        return Network(
            np.array(
                [
                    np.bincount(symbols.ravel(), d.ravel(), len(_SYMBOLS))
                    for d in d_embedded
                ]
            ),
            (d_gates @ inputs.mT).sum(axis=0),
            (d_scores @ hidden.mT).sum(axis=0),
            d_transitions * (self.transitions > _FORBIDDEN_SCORE),
        )

    def steps(self, symbols: np.ndarray) -> Iterator["_Step"]:
        """Yield LSTM activations for both directions. Step t processes positions t and -1 - t."""
        hidden = cell = np.zeros(
            (2, HIDDEN_SIZE, symbols.shape[1]), self.recurrent.dtype
        )
        for step_symbols in zip(symbols, symbols[::-1], strict=True):
            inputs = np.empty(
                (2, self.recurrent.shape[2], symbols.shape[1]), hidden.dtype
            )
            inputs[:, :HIDDEN_SIZE], inputs[:, -1] = hidden, 1
            for direction_inputs, ids in zip(inputs, step_symbols, strict=True):
                self.embedding.take(
                    ids, axis=1, out=direction_inputs[HIDDEN_SIZE:-1], mode="clip"
                )
            gates = self.recurrent @ inputs
            # A single tanh computes all four gates, since sigmoid(2x) = (1 + tanh x) / 2.
            sigmoids = np.tanh(gates, out=gates)[:, : 3 * HIDDEN_SIZE]
            sigmoids += 1
            sigmoids *= 0.5
            forget_gate, in_gate, out_gate, cell_gate = gates.reshape(
                2, 4, HIDDEN_SIZE, -1
            ).swapaxes(0, 1)
            cell = forget_gate * cell
            cell += in_gate * cell_gate
            cell_tanh = np.tanh(cell)
            hidden = out_gate * cell_tanh
            yield _Step(inputs, gates, cell, cell_tanh, hidden)


class _Step(NamedTuple):
    read: np.ndarray
    gates: np.ndarray
    cell: np.ndarray
    squashed: np.ndarray
    hidden: np.ndarray


def fit(
    network: Network, batches: list[tuple[np.ndarray, np.ndarray]], rate: float
) -> Network:
    """Return a copy trained with one Adam step per (symbols, tags) batch and learning rate decay."""
    network = Network(*(weights.copy() for weights in network))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (symbols, tags) in enumerate(batches, 1):
        grads = network.gradient(symbols, tags)
        grad_norm = np.sqrt(sum((grad**2).sum() for grad in grads))
        scale = 1 / max(grad_norm, symbols.shape[1])
        step_size = rate * min(1, 2 - 2 * (step - 1) / len(batches))
        step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (scale * grad - m)
            v += 0.01 * ((scale * grad) ** 2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)
    return network


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the tag sequence that maximises emission plus transition scores for each window."""
    path_scores = scores.copy()
    for position in range(1, len(path_scores)):
        path_scores[position] += (
            path_scores[position - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)
    tags = [path_scores[-1].argmax(axis=0)]
    for prev_scores in path_scores[-2::-1]:
        tags.append((prev_scores + transitions[:, tags[-1]]).argmax(axis=0))
    return np.array(tags[::-1])


def _loss_gradient(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute emission and transition gradients with the forward-backward algorithm.

    Each gradient is the expected count minus the observed count. The loss is the CRF negative
    log-likelihood plus a per-position cross-entropy on the emission scores. The second term makes
    predictions on text without spans confident enough to skip Viterbi decoding.
    """
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=float)
    exp_transitions = np.exp(transitions, dtype=float)
    alpha, beta = exp_scores.copy(), exp_scores.copy()
    for step in range(1, len(exp_scores)):
        alpha[step] *= exp_transitions.T @ alpha[step - 1]
        alpha[step] /= alpha[step].sum(axis=0)
        beta[~step] *= exp_transitions @ beta[-step]
        beta[~step] /= beta[~step].sum(axis=0)
    expected = np.concatenate([beta[:1], (exp_transitions.T @ alpha[:-1]) * beta[1:]])
    totals = expected.sum(axis=1, keepdims=True)
    expected_transitions = exp_transitions * (alpha[:-1] @ (beta / totals)[1:].mT).sum(
        axis=0
    )
    observed = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(float)
    observed_transitions = (observed[:-1] @ observed[1:].mT).sum(axis=0)
    softmax = exp_scores / exp_scores.sum(axis=1, keepdims=True)
    return (
        expected / totals + softmax - 2 * observed,
        expected_transitions - observed_transitions,
    )
