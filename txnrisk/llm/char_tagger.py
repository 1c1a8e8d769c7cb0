"""A character-level BiLSTM-CRF tagger implemented in NumPy.

The batch dimension is the last axis of every array, so each time step takes one matrix multiplication
and a few passes over contiguous memory, regardless of the number of windows in the batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from txnrisk.llm.arrays import lengths_to_offsets, is_run_start
from txnrisk.llm.crf import viterbi_decode, loss_gradients

# One embedding per ASCII character, plus one shared by all non-ASCII characters.
N_SYMBOLS = 129
# Texts are padded with newlines at both ends.
PADDING = ord("\n")
# Only a window's core is scored. The margins overlap adjacent windows to provide context.
WINDOW_CORE, WINDOW_MARGIN = 384, 24

_IMPOSSIBLE_SCORE = -1e4


def encode_symbols(text: str) -> np.ndarray:
    """Map each code point to a symbol id."""
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), N_SYMBOLS - 1
    ).astype(np.uint8)


class _LSTMStep(NamedTuple):
    """Inputs and activations of one LSTM step. The gate order is input, forget, output, candidate."""

    inputs: np.ndarray
    gates: np.ndarray
    old_cell: np.ndarray
    squashed_cell: np.ndarray
    output: np.ndarray


class CharTagger:
    """Tags each character with one of ``entity_types`` or none. Axis 0 of the LSTM weights is the direction."""

    def __init__(
        self,
        entity_types: Sequence[str],
        embedding_size: int = 6,
        hidden_size: int = 12,
        seed: int = 1,
    ):
        self.kinds = list(entity_types)
        n_tags = len(self.kinds) + 1
        rng = np.random.default_rng(seed)
        self.embedding = rng.normal(0, 0.3, (N_SYMBOLS, embedding_size)).astype(
            np.float32
        )
        self.lstm = rng.normal(
            0, 0.2, (2, 4 * hidden_size, embedding_size + hidden_size + 1)
        ).astype(np.float32)
        self.readout = rng.normal(0, 0.2, (2, n_tags, hidden_size)).astype(np.float32)
        self.transitions = 3 * (np.eye(n_tags, dtype=np.float32) - 1)

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.lstm, self.readout, self.transitions]

    def fit(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        steps: int,
        batch_size: int = 48,
        seed: int = 1,
    ) -> None:
        """Train with Adam on (step, example) arrays. Each batch is randomly cropped to 75% of the sequence length."""
        rng = np.random.default_rng(seed)
        crop_len = len(symbols) * 3 // 4
        moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in self.parameters()
        ]
        for step in range(1, steps + 1):
            start = rng.integers(len(symbols) - crop_len + 1)
            indices = rng.integers(symbols.shape[1], size=batch_size)
            grads = self.gradients(
                symbols[start : start + crop_len, indices],
                tags[start : start + crop_len, indices],
            )
            clip_scale = 1 / max(
                np.sqrt(sum((grad**2).sum() for grad in grads)), batch_size
            )
            learning_rate = (
                0.04
                * min(1, 2 * (1 - step / (steps + 1)))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for param, grad, (first_moment, second_moment) in zip(
                self.parameters(), grads, moments
            ):
                first_moment += 0.1 * (clip_scale * grad - first_moment)
                second_moment += 0.01 * ((clip_scale * grad) ** 2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Compute the CRF loss gradients with respect to ``parameters`` using backpropagation through time."""
        d_emissions, d_transitions = loss_gradients(
            self.emissions(symbols), self.transitions, tags
        )
        d_embedding, d_lstm, d_readout = map(np.zeros_like, self.parameters()[:3])
        embedding_size = self.embedding.shape[1]
        for direction, order in enumerate((slice(None), slice(None, None, -1))):
            steps = list(self._run(direction, symbols[order]))
            d_embedded = []
            d_hidden = 0
            d_cell = 0
            for step, d_scores in zip(reversed(steps), d_emissions[order][::-1]):
                input_gate, forget_gate, output_gate, candidate = step.gates
                d_readout[direction] += d_scores @ step.output.T
                d_hidden = d_hidden + self.readout[direction].T @ d_scores
                d_cell = d_cell + d_hidden * output_gate * (1 - step.squashed_cell**2)
                d_gates = np.empty_like(step.gates)
                d_gates[0], d_gates[1] = d_cell * candidate, d_cell * step.old_cell
                d_gates[2], d_gates[3] = (
                    d_hidden * step.squashed_cell,
                    d_cell * input_gate * (1 - candidate**2),
                )
                d_gates[:3] *= step.gates[:3] * (1 - step.gates[:3])
                d_gates = d_gates.reshape(-1, symbols.shape[1])
                d_lstm[direction] += d_gates @ step.inputs.T
                d_inputs = self.lstm[direction].T @ d_gates
                d_embedded.append(d_inputs[:embedding_size])
                d_hidden = d_inputs[embedding_size:-1]
                d_cell = d_cell * forget_gate
            for dim, grad in enumerate(np.stack(d_embedded[::-1], axis=1)):
                d_embedding[:, dim] += np.bincount(
                    symbols[order].ravel(), grad.ravel(), N_SYMBOLS
                )
        return [d_embedding, d_lstm, d_readout, d_transitions]

    def emissions(self, symbols: np.ndarray, margin: int = 0) -> np.ndarray:
        """Compute (step, tag, sequence) scores for (step, sequence) symbols, excluding ``margin`` steps at each end."""
        n_steps, n_sequences = symbols.shape
        scores = np.zeros(
            (n_steps - 2 * margin, len(self.transitions), n_sequences), self.lstm.dtype
        )
        for direction, order in enumerate((slice(None), slice(None, None, -1))):
            for position, step in enumerate(
                self._run(direction, symbols[order][: n_steps - margin]), -margin
            ):
                if position >= 0:
                    scores[order][position] += self.readout[direction] @ step.output
        return scores

    def find_spans(self, texts: Sequence[str]) -> list[list[tuple[str, int, int]]]:
        """Return the (entity type, start, end) spans of each text, with offsets in code points.

        Texts are split into overlapping windows. Each character is scored by the window with the most context
        around it, and ``viterbi_decode`` combines the per-window paths into the best path for the text.
        """
        windows = [_split_into_windows(encode_symbols(text)) for text in texts]
        window_offsets = lengths_to_offsets(
            [len(text_windows) for text_windows in windows]
        )
        emissions = self.emissions(
            np.ascontiguousarray(np.concatenate(windows).T), WINDOW_MARGIN
        )
        for text, last_window in zip(texts, window_offsets[1:] - 1):
            emissions[len(text) % WINDOW_CORE :, 1:, last_window] = _IMPOSSIBLE_SCORE
        is_continuation = ~np.isin(np.arange(window_offsets[-1]), window_offsets)
        tags = viterbi_decode(emissions, self.transitions, is_continuation).T.ravel()

        run_starts = np.flatnonzero(is_run_start(tags))
        text_starts = window_offsets * WINDOW_CORE
        spans: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        for run_idx in np.flatnonzero(tags[run_starts]):
            text_idx = np.searchsorted(text_starts, run_starts[run_idx], "right") - 1
            start, end = (
                run_starts[run_idx : run_idx + 2] - text_starts[text_idx]
            ).tolist()
            spans[text_idx].append(
                (self.kinds[tags[run_starts[run_idx]] - 1], start, end)
            )
        return spans

    def _run(self, direction: int, symbols: np.ndarray) -> Iterator[_LSTMStep]:
        hidden_size = self.readout.shape[2]
        n_sequences = symbols.shape[1]
        # sigmoid(x) = (tanh(x / 2) + 1) / 2, so a single tanh call computes all four gates.
        weights = self.lstm[direction].copy()
        weights[: 3 * hidden_size] /= 2
        hidden = cell = np.zeros((hidden_size, n_sequences), weights.dtype)
        bias_input = np.ones((1, n_sequences), weights.dtype)
        for step_symbols in symbols:
            inputs = np.concatenate(
                [self.embedding.take(step_symbols, axis=0).T, hidden, bias_input]
            )
            gates = (weights @ inputs).reshape(4, hidden_size, n_sequences)
            np.tanh(gates, out=gates)
            gates[:3] += 1
            gates[:3] *= 0.5
            prev_cell, cell = cell, gates[1] * cell
            cell += gates[0] * gates[3]
            tanh_cell = np.tanh(cell)
            hidden = gates[2] * tanh_cell
            yield _LSTMStep(inputs, gates, prev_cell, tanh_cell, hidden)


def _split_into_windows(symbols: np.ndarray) -> np.ndarray:
    """Split symbols into overlapping windows whose cores cover the text and at least one padding symbol."""
    padded = np.full(
        (len(symbols) // WINDOW_CORE + 1) * WINDOW_CORE + 2 * WINDOW_MARGIN,
        PADDING,
        np.uint8,
    )
    padded[WINDOW_MARGIN : WINDOW_MARGIN + len(symbols)] = symbols
    return np.lib.stride_tricks.sliding_window_view(
        padded, WINDOW_CORE + 2 * WINDOW_MARGIN
    )[::WINDOW_CORE]
