"""A linear-chain conditional random field, vectorized over a batch of sequences.

Emission scores have the shape (step, tag, sequence). ``transitions[i, j]`` scores tag ``j`` after tag
``i``. Tag 0 means "outside any span".
"""

from __future__ import annotations

import numpy as np


def loss_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients for ``tags`` (step, sequence): expected minus observed counts."""
    n_steps, n_tags, _ = emissions.shape
    exp_emissions = np.exp(
        (emissions - emissions.max(axis=1, keepdims=True)).astype(float)
    )
    exp_transitions = np.exp(transitions.astype(float))
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    for step in range(1, n_steps):
        forward[step] = _normalize(
            exp_emissions[step] * (exp_transitions.T @ forward[step - 1]), 0
        )
        backward[-step - 1] = _normalize(
            exp_transitions @ (exp_emissions[-step] * backward[-step]), 0
        )

    observed = (tags[:, None] == np.arange(n_tags)[:, None]).astype(float)
    weighted_backward = (exp_emissions * backward)[1:]
    weighted_backward /= (weighted_backward * (exp_transitions.T @ forward[:-1])).sum(
        axis=1, keepdims=True
    )
    expected_transitions = exp_transitions * np.tensordot(
        forward[:-1], weighted_backward, ([0, 2], [0, 2])
    )
    observed_transitions = np.tensordot(observed[:-1], observed[1:], ([0, 2], [0, 2]))
    return (_normalize(forward * backward, 1) - observed).astype(
        emissions.dtype
    ), expected_transitions - observed_transitions


def viterbi_decode(
    emissions: np.ndarray, transitions: np.ndarray, is_continuation: np.ndarray
) -> np.ndarray:
    """Return the Viterbi tags (step, window) for texts split into windows.

    ``is_continuation`` marks every window except the first of each text. All windows are first decoded in
    one batch, assuming tag 0 before and after each. A window is decoded again whenever its neighbour gives
    different boundary values, until all boundaries are consistent. The result is the best path through each
    full text, at about the cost of one pass.
    """
    n_windows = len(is_continuation)
    boundaries = np.flatnonzero(is_continuation)

    incoming_scores = np.repeat(transitions[0][:, None], n_windows, axis=1)
    scores = _viterbi_forward(emissions, transitions, incoming_scores)
    while True:
        prev_scores = scores[-1][:, boundaries - 1]
        boundary_scores = _viterbi_step(
            prev_scores - prev_scores.max(axis=0), transitions
        )
        stale_windows = boundaries[
            (boundary_scores != incoming_scores[:, boundaries]).any(axis=0)
        ]
        if not len(stale_windows):
            break
        incoming_scores[:, boundaries] = boundary_scores
        scores[:, :, stale_windows] = _viterbi_forward(
            emissions[:, :, stale_windows],
            transitions,
            incoming_scores[:, stale_windows],
        )

    next_tags = np.zeros(n_windows, np.int8)
    tags = _viterbi_backtrack(scores, transitions, next_tags)
    while len(
        stale_windows := boundaries[tags[0, boundaries] != next_tags[boundaries - 1]]
        - 1
    ):
        next_tags[stale_windows] = tags[0, stale_windows + 1]
        tags[:, stale_windows] = _viterbi_backtrack(
            scores[:, :, stale_windows], transitions, next_tags[stale_windows]
        )
    return tags


def _viterbi_step(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the best incoming score for each tag, given the previous step's scores."""
    return (scores[:, None] + transitions[:, :, None]).max(axis=0)


def _viterbi_forward(
    emissions: np.ndarray, transitions: np.ndarray, incoming_scores: np.ndarray
) -> np.ndarray:
    scores = np.empty(emissions.shape, emissions.dtype)
    for step, step_emissions in enumerate(emissions):
        incoming_scores = _viterbi_step(
            np.add(incoming_scores, step_emissions, out=scores[step]), transitions
        )
    return scores


def _viterbi_backtrack(
    scores: np.ndarray, transitions: np.ndarray, next_tags: np.ndarray
) -> np.ndarray:
    tags = np.zeros((len(scores), len(next_tags)), np.int8)
    for step in reversed(range(len(scores))):
        # The next tag and its best predecessor are almost always both 0; checking that is much cheaper than an argmax.
        to_outside_scores = scores[step] + transitions[:, :1]
        unresolved = np.flatnonzero(
            (next_tags != 0) | (to_outside_scores.max(axis=0) > to_outside_scores[0])
        )
        tags[step, unresolved] = (
            scores[step][:, unresolved] + transitions[:, next_tags[unresolved]]
        ).argmax(axis=0)
        next_tags = tags[step]
    return tags


def _normalize(values: np.ndarray, axis: int) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
