"""T-occurrence search in inverted lists (Li, Lu and Lu, ICDE 2008)."""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# Cost ratio of a probe to a merge step, taken from the paper.
_MU = 0.0085


class InvertedIndex:
    """An index from each token to a sorted posting list of the ids of the sets that contain it.

    Args:
        tokens: The concatenated tokens of all sets.
        sizes: The number of tokens in each set.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray) -> None:
        self._sets = len(sizes)
        self._bounds = np.concatenate([[0], sizes.cumsum()])
        _, self._lists, self._lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._starts = self._lengths.cumsum() - self._lengths
        # All posting lists share one sorted array. Each entry encodes a list id and a set id.
        self._entries = np.sort(
            self._lists * self._sets + np.repeat(np.arange(self._sets), sizes)
        )

    def sharing_with(self, query: int) -> np.ndarray:
        """Return the ids of sets that share a token with set ``query``, without deduplicating."""
        return self._postings(self._lists_of(query))

    def search(
        self, query: int, thresholds: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[int]:
        """Yield, in id order, the candidates whose overlap with the query meets their threshold.

        DivideSkip excludes the longest posting lists and merges the rest. Only candidates that can
        still reach their threshold are then looked up in the long lists, using binary search.
        """
        lists = self._lists_of(query)
        min_overlap = int(thresholds[is_candidate].min())
        lists = lists[self._lengths[lists] > 1]
        if len(lists) < min_overlap:
            return
        lists = lists[self._lengths[lists].argsort()]
        n_long = min(
            int(min_overlap / (_MU * math.log2(self._lengths[lists[-1]]) + 1)),
            min_overlap - 1,
        )
        short_lists = lists[: len(lists) - n_long]
        long_lists = np.sort(lists[len(lists) - n_long :])

        postings = self._postings(short_lists)
        ends = is_candidate[postings].cumsum()[self._lengths[short_lists].cumsum() - 1]
        merged = merge_skip(
            postings[is_candidate[postings]].tolist(),
            ends.tolist(),
            min_overlap - n_long,
        )
        for candidate, overlap in merged:
            if overlap + n_long >= thresholds[candidate]:
                probes = long_lists * self._sets + candidate
                entries = self._entries.take(
                    self._entries.searchsorted(probes), mode="clip"
                )
                if (
                    overlap + np.count_nonzero(entries == probes)
                    >= thresholds[candidate]
                ):
                    yield candidate

    def _lists_of(self, query: int) -> np.ndarray:
        return self._lists[self._bounds[query] : self._bounds[query + 1]]

    def _postings(self, lists: np.ndarray) -> np.ndarray:
        lengths = self._lengths[lists]
        offsets = np.repeat(self._starts[lists] - lengths.cumsum() + lengths, lengths)
        return self._entries[offsets + np.arange(len(offsets))] % self._sets


def merge_skip(
    postings: Sequence[int], ends: Sequence[int], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for values that occur in at least ``threshold`` sorted lists.

    The lists are concatenated in ``postings``. If the minimum value misses the threshold, no value
    below the heap's ``threshold``-th smallest can meet it, so the preceding lists skip ahead to
    that value.
    """
    heap = [
        (postings[pos], pos, end) for pos, end in zip([0, *ends], ends) if pos < end
    ]
    heapify(heap)
    while len(heap) >= threshold:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, pos, end in popped:
            if (pos := bisect_left(postings, target, pos, end)) < end:
                heappush(heap, (postings[pos], pos, end))
