"""A backoff language model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from footfall.llm.key_index import KeyIndex
from footfall.llm.symbols import EMPTY, END, START, extended

_ROOT = -1
_LANE_SYMBOLS = 64


class BackoffAutomaton:
    """A weighted automaton that scores symbol sequences with a backoff n-gram model.

    Each n-gram below the highest order is a state, and each n-gram is an outgoing arc of its context's state.
    If a state has no arc for a symbol, its failure arc leads to its suffix state and adds the backoff weight.
    The root state represents the empty history and has an arc for every symbol.
    """

    def __init__(
        self, keys: np.ndarray, entries: np.ndarray, ngrams_by_order: list[np.ndarray]
    ):
        """Build the automaton for a batch of texts whose `ngram_keys` are `ngrams_by_order`.

        `keys` and `entries` hold all of the model's entries for those n-grams and for `START`.
        """
        self._order = len(ngrams_by_order)
        self._arcs = KeyIndex(keys)
        self._histories = np.append(keys, EMPTY)
        arcs_by_order = [self._arcs.find(ngrams) for ngrams in ngrams_by_order]
        orders = np.ones(len(keys), np.int8)
        self._failure_target = np.full(len(keys), _ROOT)
        self._failure_weight = entries["backoff"].astype(np.float64)
        for order, (suffix_arcs, ngram_arcs) in enumerate(pairwise(arcs_by_order), 2):
            indices = np.flatnonzero((ngram_arcs >= 0) & (ngram_arcs != suffix_arcs))
            self._failure_target[ngram_arcs[indices]], orders[ngram_arcs[indices]] = (
                suffix_arcs[indices],
                order,
            )
        self._arc_target = np.where(
            orders < self._order, np.arange(len(keys)), self._failure_target
        )
        end_arcs = np.concatenate(
            [arcs[ngrams_by_order[0] == END] for arcs in arcs_by_order]
        )
        self._arc_target[end_arcs[end_arcs >= 0]] = self._arcs.find(np.array([START]))
        self._arc_weight = entries["log_prob"].astype(np.float64)

    def log_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log probability of each symbol in a sequence of `END`-terminated texts.

        The sequence is split into lanes that advance in lockstep, so NumPy can vectorize thousands of transitions.
        A state depends only on the last few symbols, so a short overlap is enough to initialize each lane's state.
        """
        overlap = self._order - 1
        n_lanes = -(-len(symbols) // _LANE_SYMBOLS)
        padded = np.pad(
            symbols,
            (overlap, n_lanes * _LANE_SYMBOLS - len(symbols)),
            constant_values=END,
        )
        states = np.full(n_lanes, _ROOT)
        weights = [
            self._step(states, padded[pos::_LANE_SYMBOLS][:n_lanes])
            for pos in range(overlap + _LANE_SYMBOLS)
        ]
        return np.stack(weights[overlap:], axis=1).ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state in place by one symbol and return the transition weights."""
        arcs = self._arcs.find(extended(self._histories[states], symbols))
        unmatched = np.flatnonzero(arcs < 0)
        weights = self._arc_weight[arcs]
        unmatched_states, states[:] = states[unmatched], self._arc_target[arcs]
        if (unmatched_states == _ROOT).any():
            raise KeyError("The automaton has no arc for a symbol")
        if len(unmatched):
            backoff_states = self._failure_target[unmatched_states]
            weights[unmatched] = self._failure_weight[unmatched_states] + self._step(
                backoff_states, symbols[unmatched]
            )
            states[unmatched] = backoff_states
        return weights
