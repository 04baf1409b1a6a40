"""Hidden Markov model over symbol sequences: training counts and exact likelihood.

All sequences of a call advance together, one position at a time, so the work
is done by array operations even though each position depends on the last.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

WINDOW = 256
_SMOOTHING = 0.05
_TRAINED_TOKENS = 1_000_000


@dataclass
class HiddenMarkov:
    """`start` by state, `steps` by state and next state, `emits` by symbol and state."""

    start: np.ndarray
    steps: np.ndarray
    emits: np.ndarray

    @classmethod
    def random(cls, states: int, frequencies: np.ndarray, seed: int = 0) -> HiddenMarkov:
        """States that stay for a while, each with a random slant on the symbol frequencies."""
        slant = np.random.default_rng(seed).uniform(0.5, 1.5, (len(frequencies), states))
        steps = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls.from_counts(np.ones(states), steps, (frequencies[:, None] + _SMOOTHING) * slant)

    @classmethod
    def from_counts(cls, start: np.ndarray, steps: np.ndarray, emits: np.ndarray) -> HiddenMarkov:
        start, steps, emits = start + _SMOOTHING, steps + _SMOOTHING, emits + _SMOOTHING
        return cls(start / start.sum(), steps / steps.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


class _Aligned:
    """Sequences sorted by length, so that those that reach a position come first."""

    def __init__(self, sequences: list[np.ndarray]):
        lengths = np.array([len(s) for s in sequences])
        self.order = np.argsort(-lengths, kind="stable")
        self.symbols = np.concatenate([sequences[i] for i in self.order]).astype(np.int64)
        lengths = lengths[self.order]
        self.begins = np.cumsum(lengths) - lengths
        longest = int(lengths[0])
        # How many sequences are longer than each position.
        self.active = len(lengths) - np.cumsum(np.bincount(lengths, minlength=longest + 1))[:longest]

    def at(self, position: int) -> np.ndarray:
        return self.symbols[self.begins[: self.active[position]] + position]


def log10_likelihood(model: HiddenMarkov, sequences: list[np.ndarray]) -> np.ndarray:
    """Exact log10 probability of each non-empty sequence, by the scaled forward recursion."""
    aligned = _Aligned(sequences)
    total, state = np.zeros(len(sequences)), None
    for t, n in enumerate(aligned.active):
        state = (model.start if state is None else state[:n] @ model.steps) * model.emits[aligned.at(t)]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(sequences))
    out[aligned.order] = total
    return out


def expected_counts(model: HiddenMarkov, sequences: Iterable[np.ndarray]) -> np.ndarray:
    """Baum-Welch counts of all sequences, in windows of at most WINDOW symbols.

    One flat array: starts, steps, then emissions. Arrays of different
    sequences, or tasks, add up.
    """
    total = np.zeros(model.start.size + model.steps.size + model.emits.size)
    held, size = [], 0
    for s in sequences:
        for at in range(0, len(s), WINDOW):
            held.append(s[at : at + WINDOW])
            size += len(held[-1])
            if size >= _TRAINED_TOKENS:
                total += _window_counts(model, held)
                held, size = [], 0
    return total + _window_counts(model, held) if held else total


def _window_counts(model: HiddenMarkov, windows: list[np.ndarray]) -> np.ndarray:
    aligned = _Aligned(windows)
    forward, scales, state = [], [], None
    for t, n in enumerate(aligned.active):
        state = (model.start if state is None else state[:n] @ model.steps) * model.emits[aligned.at(t)]
        scales.append(state.sum(axis=1, keepdims=True))
        state = state / scales[-1]
        forward.append(state)
    steps, backward = np.zeros_like(model.steps), np.ones_like(forward[-1])
    shares, symbols = [forward[-1]], [aligned.at(len(forward) - 1)]
    for t in range(len(forward) - 2, -1, -1):
        n = aligned.active[t + 1]
        ahead = model.emits[symbols[-1]] * backward / scales[t + 1]
        steps += forward[t][:n].T @ ahead
        backward = np.ones_like(forward[t])
        backward[:n] = ahead @ model.steps.T
        shares.append(forward[t] * backward)
        symbols.append(aligned.at(t))
    every, share = np.concatenate(symbols), np.concatenate(shares)
    emits = np.stack([np.bincount(every, w, len(model.emits)) for w in share.T], axis=1)
    return np.concatenate([shares[-1].sum(axis=0), (steps * model.steps).ravel(), emits.ravel()])


def from_flat_counts(model: HiddenMarkov, counts: np.ndarray) -> HiddenMarkov:
    """The next model, from counts added up over all sequences."""
    a, b = model.start.size, model.start.size + model.steps.size
    return HiddenMarkov.from_counts(counts[:a], counts[a:b].reshape(model.steps.shape), counts[b:].reshape(model.emits.shape))
