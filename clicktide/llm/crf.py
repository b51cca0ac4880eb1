"""Batched forward-backward inference for linear-chain CRFs."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from clicktide.llm.batches import lengths_to_offsets, concat_ranges


def forward_backward(
    factors: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities per position and the expected transition counts.

    `factors` has one row per position of the concatenated sequences, whose sizes are given by
    `lengths`. Both `factors` and `transitions` are positive weights, not log weights.
    """
    # Reorder rows into time-major order so that each step is vectorized across all sequences.
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    seq_ids = longest_first[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
    order = lengths_to_offsets(lengths)[seq_ids] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    step_ranges = list(pairwise(lengths_to_offsets(batch_sizes).tolist()))
    factors, ones = factors[order], np.ones((len(transitions), 1), factors.dtype)

    # Forward pass: rescale the factors so that the probabilities at each position sum to 1.
    probs, prev_alpha = np.empty_like(factors), None
    for start, stop in step_ranges:
        prior = 1 if prev_alpha is None else prev_alpha[: stop - start] @ transitions
        step_factors = factors[start:stop]
        step_factors /= (step_factors * prior) @ ones
        prev_alpha = np.multiply(step_factors, prior, out=probs[start:stop])

    expected = np.zeros_like(transitions)
    next_factors = factors[:0]
    for start, stop in reversed(step_ranges):
        nonfinal_rows = slice(start, start + len(next_factors))
        expected += probs[nonfinal_rows].T @ next_factors
        beta = next_factors @ transitions.T
        probs[nonfinal_rows] *= beta
        factors[nonfinal_rows] *= beta
        next_factors = factors[start:stop]

    factors[order] = probs
    return factors, expected * transitions
