"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state represents a history with an observed continuation; state 0 is the empty history. An arc
consumes a word, is weighted by its log probability and leads to the longest history that is a
state. If a state has no arc for a word, its failure arc applies the backoff weight and drops the
oldest word.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd

_LANE_SIZE = 128


class NgramLevel(NamedTuple):
    """The n-grams of one order, as parallel arrays with one entry per n-gram.

    Attributes:
        word: The n-gram's last word.
        prefix: Index in the previous level of the n-gram without its last word.
        suffix: Index in the previous level of the n-gram without its first word.
        count: Its count in the training data.
        mass: The total count of its continuations; 0 at the highest order.
        followers: The number of its distinct continuations.
        discount: The smoothing discount subtracted from every count at this level.
    """

    word: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    count: np.ndarray
    mass: np.ndarray
    followers: np.ndarray
    discount: float


class NgramAutomaton:
    """A weighted automaton for an interpolated n-gram model with absolute discounting.

    Args:
        levels: The n-grams in increasing order, starting with unigrams. The first level lists
            every word that will be scored, including those unseen in training.
        total_count: The total count of all words in the model.
        vocab_size: The number of distinct words in the model. One extra share of probability is
            reserved for unknown words.
        bos_id: The beginning-of-sequence token, which has the highest word id. It pads the start
            of a text and leads to the start state.
    """

    def __init__(
        self,
        levels: Iterable[NgramLevel],
        total_count: int,
        vocab_size: int,
        bos_id: int,
    ) -> None:
        self._words = bos_id + 1
        labels, log_probs, targets = [], [], []
        failures = [np.zeros(1, np.int32)]
        log_backoffs = []
        total_count = np.array([total_count])
        followers = np.array([vocab_size])
        probability = 1 / (followers + 1)
        state = failures[0]
        bos_index = 0
        for level in levels:
            is_state = total_count > 0
            divisor = np.maximum(total_count, 1)
            backoff = np.where(is_state, level.discount * followers / divisor, 1)
            discounted_prob = (
                np.maximum(level.count - level.discount, 0) / divisor[level.prefix]
            )
            probability = (
                discounted_prob + backoff[level.prefix] * probability[level.suffix]
            )
            is_root = not labels
            is_arc = is_root | (level.count > 0) & is_state[level.prefix]
            log_backoffs.append(np.log10(backoff[is_root | is_state]))
            labels.append(self._label(state[level.prefix[is_arc]], level.word[is_arc]))
            log_probs.append(np.log10(probability[is_arc]))

            total_count = level.mass
            followers = level.followers
            state = state[level.suffix]
            new_indices = np.flatnonzero(total_count)
            new_state_ids = sum(map(len, failures)) + np.arange(len(new_indices))
            failures.append(state[new_indices])
            state[new_indices] = new_state_ids
            targets.append(state[is_arc])
            bos_matches = np.flatnonzero(
                (level.word == bos_id) & (level.prefix == bos_index)
            )
            if len(bos_matches):
                bos_index = bos_matches[0]
                start_state = state[bos_matches[0]]

        self._history = len(labels) - 1
        self._arcs = pd.Index(np.concatenate(labels))
        self._cost = np.concatenate(log_probs)
        self._target = np.concatenate(targets)
        self._failure = np.concatenate(failures)
        self._penalty = np.concatenate(log_backoffs)
        self._target[self._arcs.get_loc(bos_id)] = start_state

    def read(self, words: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each word in a single left-to-right pass.

        For vectorization, the words are split into lanes that advance in lockstep. Each lane first
        consumes the n - 1 preceding words, which fully determine its state.
        """
        starts = np.arange(0, len(words), _LANE_SIZE)
        states = np.zeros(len(starts), np.int32)
        log_probs = np.zeros((_LANE_SIZE, len(starts)))
        for step in range(-self._history, _LANE_SIZE):
            step_log_probs = self._advance(
                states, words.take(starts + step, mode="clip")
            )
            if step >= 0:
                log_probs[step] = step_log_probs
        return log_probs.T.ravel()[: len(words)]

    def _advance(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by its word, in place, and return the log10 probabilities."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(self._label(states[pending], words[pending]))
            matched, arcs, pending = (
                pending[arcs >= 0],
                arcs[arcs >= 0],
                pending[arcs < 0],
            )
            log_probs[matched] += self._cost[arcs]
            states[matched] = self._target[arcs]
            log_probs[pending] += self._penalty[states[pending]]
            states[pending] = self._failure[states[pending]]
        return log_probs

    def _label(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._words + words
