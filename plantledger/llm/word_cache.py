"""Tokenize batches of texts by encoding each distinct word once and caching its token ids."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantledger.llm.arrays import to_binary_array, to_byte_buffers
from plantledger.llm.words import as_single_words

_NUM_SLOTS = 1 << 22
_CAPACITY_BYTES = 64 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class _ByteStringPool:
    """An append-only pool of byte strings, with the empty string at index 0."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = bytearray(16)

    def size(self) -> int:
        return len(self._data) + len(self._bounds)

    def add(self, items: pa.Array) -> np.ndarray:
        """Append the items and return their indices."""
        data, bounds = to_byte_buffers(items)
        indices = len(self._bounds) // 8 - 1 + np.arange(len(items))
        self._bounds += (bounds[1:] + len(self._data)).tobytes()
        self._data += data.tobytes()
        return indices

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        count = len(self._bounds) // 8 - 1
        return pa.Array.from_buffers(pa.large_binary(), count, buffers).take(indices)


class WordCache:
    """Splits texts at boundaries that cannot affect tokenization and caches each word's token ids.

    Hashes only select a slot; words are compared byte by byte to detect collisions. The cache is
    cleared when it exceeds its capacity.

    Args:
        can_split: Given UTF-8 bytes, returns whether it is safe to split between each adjacent pair.
        encode_words: Maps words to their token ids, packed as the bytes of 32-bit integers.
    """

    def __init__(
        self,
        can_split: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[pa.Array], pa.Array],
    ):
        self._may_cut = can_split
        self._encode_words = encode_words
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text's ids."""
        data, bounds = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut(data)
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        ids, word_bounds = to_byte_buffers(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(np.int32),
            word_bounds[np.searchsorted(split_offsets, bounds)] // 4,
        )

    def _forget(self) -> None:
        self._slots, self._words, self._ids = (
            np.zeros(_NUM_SLOTS, np.int32),
            _ByteStringPool(),
            _ByteStringPool(),
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.size() + self._ids.size() > _CAPACITY_BYTES:
            self._forget()
        slots = as_single_words(words).hashes().view(np.int64) & (_NUM_SLOTS - 1)
        entries = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(entries), words)
        ).to_numpy()
        if len(misses):
            uncached_words = words.take(misses)
            self._ids.add(self._encode_words(uncached_words.view(pa.large_string())))
            entries[misses] = self._slots[slots[misses]] = self._words.add(
                uncached_words
            )
        return self._ids.take(entries)
