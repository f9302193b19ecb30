"""Batched inference for a linear-chain conditional random field (CRF).

Tokens are packed in time-major order: the first token of every sequence, then the second, and so
on, longest sequence first. Each time step is then a single numpy operation on a slice, with no
padding. Score matrices have one row per label and one column per token.
"""

import numpy as np

from loanmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)


class Trellis:
    """Packed, time-major layout of the sequences with the given offsets.

    Attributes:
        tokens: the original token index of each column.
    """

    def __init__(self, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = lengths_to_offsets(batch_sizes)
        starts = offsets[np.argsort(-lengths, kind="stable")]
        self.tokens = starts[concat_ranges(0, batch_sizes)] + offsets_to_parent_indices(
            step_offsets
        )
        self._moves = [
            (slice(prev, prev + size), slice(curr, curr + size))
            for prev, curr, size in zip(
                step_offsets.tolist(),
                step_offsets[1:].tolist(),
                batch_sizes[1:].tolist(),
            )
        ]

    def best_labels(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return each column's label on the Viterbi path of its sequence."""
        scores = emissions.copy()
        for prev, curr in self._moves:
            scores[:, curr] += (scores[:, None, prev] + transitions[:, :, None]).max(
                axis=0
            )
        labels = scores.argmax(axis=0)
        for prev, curr in reversed(self._moves):
            labels[prev] = (scores[:, prev] + transitions[:, labels[curr]]).argmax(
                axis=0
            )
        return labels

    def gradients(
        self, emissions: np.ndarray, transitions: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute log-likelihood gradients for emissions and transitions using forward-backward."""
        exp_emissions = np.exp(emissions - emissions.max(axis=0))
        exp_transitions = np.exp(transitions)
        forward = _normalize_columns(exp_emissions)
        for prev, curr in self._moves:
            forward[:, curr] = _normalize_columns(
                exp_emissions[:, curr] * (exp_transitions.T @ forward[:, prev])
            )

        backward = np.ones_like(forward)
        transition_grad = np.zeros_like(transitions)
        for prev, curr in reversed(self._moves):
            weighted_backward = _normalize_columns(
                exp_emissions[:, curr] * backward[:, curr]
            )
            backward[:, prev] = exp_transitions @ weighted_backward
            normalizers = (forward[:, prev] * backward[:, prev]).sum(axis=0)
            transition_grad -= exp_transitions * (
                (forward[:, prev] / normalizers) @ weighted_backward.T
            )
            np.add.at(transition_grad, (labels[prev], labels[curr]), 1)

        emission_grad = -_normalize_columns(forward * backward)
        emission_grad[labels, np.arange(len(labels))] += 1
        return emission_grad, transition_grad


def _normalize_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)
