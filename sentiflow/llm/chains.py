"""Forward and backward recursions over many sequences at once.

Sequences lie one after the other in flat arrays.  Step t handles the t-th item of every sequence
that is long enough, so a batch takes as many numpy steps as its longest sequence has items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _steps(bounds: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[int, int]]]:
    """Starts of the sequences, longest first, and for each step how many of them it reaches."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    descending = lengths[order]
    reached = len(lengths) - np.searchsorted(descending[::-1], np.arange(descending[0] if len(lengths) else 0), "right")
    return bounds[:-1][order], enumerate(reached.tolist())


def forward(start: np.ndarray, moves: np.ndarray, fits: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities given the items so far, and the factor by which each item scaled them.

    ``fits[i, s]`` is how well item i fits state s.  A sequence's likelihood is the product of its factors.
    """
    states, factors = np.empty_like(fits), np.empty(len(fits), fits.dtype)
    firsts, steps = _steps(bounds)
    for step, reached in steps:
        at = firsts[:reached] + step
        now = (start if step == 0 else now[:reached] @ moves) * fits[at]
        factor = now.sum(axis=1)
        now = now / factor[:, None]
        states[at], factors[at] = now, factor
    return states, factors


def backward(moves: np.ndarray, fits: np.ndarray, bounds: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """How well the items after each one fit its states, scaled so that forward x backward sums to 1."""
    after = np.ones_like(fits)
    firsts, steps = _steps(bounds)
    for step, reached in reversed(list(steps)):
        if step == 0:
            break
        at = firsts[:reached] + step
        after[at - 1] = (after[at] * fits[at] / factors[at][:, None]) @ moves.T
    return after


def move_counts(states: np.ndarray, after: np.ndarray, moves: np.ndarray, fits: np.ndarray, bounds: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Expected number of moves from each state to each."""
    inner = np.ones(len(fits), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    to = np.flatnonzero(inner)
    return moves * (states[to - 1].T @ (after[to] * fits[to] / factors[to][:, None]))


def cut(bounds: np.ndarray, longest: int) -> np.ndarray:
    """Bounds of the same items with every sequence cut into pieces of at most ``longest``."""
    lengths = np.diff(bounds)
    pieces = -(-lengths // longest)
    number = np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.append(np.repeat(bounds[:-1], pieces) + number * longest, bounds[-1])
