"""Exact forward-backward inference for a linear-chain model, batched over many sequences.

The sequences are concatenated into one chain using an extra *boundary* state, which has the last index and is the
only state allowed between sequences. Its row and column in the transition matrix hold the start and end weights.
"""

from __future__ import annotations

from math import isqrt

import numpy as np

_MIN_LOG_POTENTIAL = -60


class ChainPosterior:
    """Posterior distribution over label sequences, given ``scores`` (labels by positions) and log ``transitions``.

    Sequence ``n`` spans positions ``[offsets[n], offsets[n + 1])``.
    """

    def __init__(
        self, scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
    ):
        n_labels, n_positions = scores.shape
        self._places = np.arange(n_positions) + np.repeat(
            np.arange(1, len(offsets)), np.diff(offsets)
        )
        potentials = np.zeros((n_labels + 1, n_positions + len(offsets)))
        potentials[:-1, self._places] = np.exp(
            np.maximum(scores - scores.max(axis=0), _MIN_LOG_POTENTIAL)
        )
        potentials[-1, offsets + np.arange(len(offsets))] = 1
        self._potentials = potentials
        self._moves = np.exp(transitions - transitions.max())
        self._forward = _compute_forward_messages(potentials, self._moves) * potentials
        self._backward = _compute_forward_messages(potentials[:, ::-1], self._moves.T)[
            :, ::-1
        ]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        beliefs = (self._forward[:-1] * self._backward[:-1]).take(self._places, axis=1)
        return beliefs / beliefs.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of states, including the boundary state."""
        forward = self._forward[:, :-1]
        backward = (self._backward * self._potentials)[:, 1:]
        normalizers = (forward * (self._moves @ backward)).sum(axis=0)
        return (forward / normalizers) @ backward.T * self._moves


def _compute_forward_messages(
    potentials: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message at each position, up to a scale factor.

    The chain is split into chunks that are processed together with vectorized operations. The first pass computes
    each chunk's transfer matrix, these matrices give each chunk's incoming message, and a second pass computes the
    messages within the chunks. This takes about ``3 * sqrt(length)`` Python loop iterations, regardless of the
    individual sequence lengths.
    """
    n_states, length = potentials.shape
    n_steps = isqrt(length // 4) + 1
    n_chunks = -(-length // n_steps)
    padded = np.pad(
        potentials, ((0, 0), (0, n_steps * n_chunks - length)), constant_values=1
    )
    step_potentials = (
        padded.reshape(n_states, n_chunks, n_steps).transpose(2, 0, 1).copy()
    )
    transitions_t = np.ascontiguousarray(transitions.T)

    transfer_matrices = np.repeat(np.eye(n_states)[:, :, None], n_chunks, axis=2)
    for step_potential in step_potentials:
        transfer_matrices *= step_potential[:, None, :]
        transfer_matrices = (
            transitions_t @ transfer_matrices.reshape(n_states, -1)
        ).reshape(transfer_matrices.shape)
        transfer_matrices *= 1 / transfer_matrices.sum(axis=(0, 1))

    messages = np.ones_like(step_potentials)
    for chunk in range(1, n_chunks):
        incoming = transfer_matrices[:, :, chunk - 1] @ messages[0, :, chunk - 1]
        messages[0, :, chunk] = incoming / incoming.sum()
    for step in range(1, n_steps):
        propagated = transitions_t @ (messages[step - 1] * step_potentials[step - 1])
        messages[step] = propagated / propagated.sum(axis=0)
    return messages.transpose(1, 2, 0).reshape(n_states, -1)[:, :length]
