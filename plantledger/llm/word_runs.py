"""Exact n-gram matching over hashed words."""

from collections.abc import Iterator

import numpy as np

from plantledger.llm.arrays import expand_row_indices, find_run_starts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 22


def _iter_ngram_hashes(
    hashes: np.ndarray, max_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n up to ``max_size`` with the 64-bit hash of the n-gram starting at each word."""
    padded = np.append(hashes.astype(np.uint64), np.zeros(max_size, np.uint64))
    keys = np.zeros(len(hashes), np.uint64)
    for offset in range(max_size):
        keys = (keys + padded[offset : offset + len(keys)]) * _HASH_MULTIPLIER
        yield offset + 1, keys


class NgramIndex:
    """Index of the n-grams in item excerpts, storing each n-gram's first position per item.

    Excerpt i starts at word ``start[i]`` of ``item[i]`` and uses n-grams of ``size[i]`` words.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        bounds: np.ndarray,
        item: np.ndarray,
        start: np.ndarray,
        size: np.ndarray,
    ):
        excerpt_idx, offset = expand_row_indices(
            np.maximum(np.diff(bounds) - size + 1, 0)
        )
        self._sizes = set(size.tolist())
        keys = np.zeros(len(excerpt_idx), np.uint64)
        for ngram_size, ngram_hashes in _iter_ngram_hashes(hashes, max(self._sizes)):
            mask = size[excerpt_idx] == ngram_size
            keys[mask] = ngram_hashes[bounds[excerpt_idx[mask]] + offset[mask]]
        positions = start[excerpt_idx] + offset
        order = np.lexsort((positions, item[excerpt_idx], keys))
        first = order[find_run_starts(keys[order], item[excerpt_idx[order]])]
        self._keys = keys[first]
        self._excerpt = excerpt_idx[first]
        self._place = positions[first]
        # This prefilter rejects nearly all corpus n-grams without a binary search.
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[self._keys >> (64 - _PREFILTER_BITS)] = True

    def find(
        self, hashes: np.ndarray, bounds: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as (text index, excerpt index, item's implied start word)."""
        for size, keys in _iter_ngram_hashes(hashes, max(self._sizes)):
            if size not in self._sizes:
                continue
            pos = np.flatnonzero(self._sieve[keys >> (64 - _PREFILTER_BITS)])
            text_idx = np.searchsorted(bounds, pos, "right") - 1
            low, high = (
                np.searchsorted(self._keys, keys[pos], side)
                for side in ("left", "right")
            )
            matches = np.flatnonzero(
                (low < high) & (pos + size <= bounds[text_idx + 1])
            )
            batch_starts = find_run_starts(
                np.cumsum(high[matches] - low[matches]) // batch_size
            )
            for batch in np.split(matches, batch_starts)[1:]:
                row, offset = expand_row_indices(high[batch] - low[batch])
                hit = batch[row]
                entry = low[hit] + offset
                yield text_idx[hit], self._excerpt[entry], pos[hit] - bounds[
                    text_idx[hit]
                ] - self._place[entry]


def find_shared_runs(
    item: np.ndarray, text: np.ndarray, size: int
) -> Iterator[np.ndarray]:
    """Yield the maximal runs of at least ``size`` words common to ``item`` and ``text``."""
    item_words = tuple(item.tolist())
    text_words = tuple(text.tolist())
    ngram_positions: dict[tuple[int, ...], list[int]] = {}
    for i in range(len(item_words) - size + 1):
        ngram_positions.setdefault(item_words[i : i + size], []).append(i)

    for j in range(len(text_words) - size + 1):
        for i in ngram_positions.get(text_words[j : j + size], ()):
            if not (j and i and text_words[j - 1] == item_words[i - 1]):
                max_length = min(len(item_words) - i, len(text_words) - j)
                mismatches = np.append(
                    item[i : i + max_length] != text[j : j + max_length], True
                )
                yield item[i : i + mismatches.argmax()]
