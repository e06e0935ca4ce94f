"""Vectorized word tokenization and hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from plantledger.llm.arrays import mix64, to_byte_buffers

SPACES = b" \t\n\v\f\r"

_NOT_SPACE = bytes(byte not in SPACES for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_IDEOGRAPH_OR_SYMBOL_PATTERN = r"(\p{Han})|[^\pL\pN\pM\x00-\x7f]"
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_PADDING = b" " * 8


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in ``data``. Text i contains words [bounds[i], bounds[i + 1])."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._read(self.starts, self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = mix64(mix64(self.heads()) + self.lengths.astype(np.uint64))
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending] ^ self._read(self.starts[pending] + offset, remaining)
            )
            pending = pending[remaining > 8]
        for word_idx, start, length in zip(
            pending, self.starts[pending], self.lengths[pending]
        ):
            hashes[word_idx] = xxh3_64_intdigest(self.data[start : start + length])
        return hashes


def _find_word_spans(texts: pa.Array, word_byte_table: bytes) -> WordSpans:
    data, bounds = to_byte_buffers(texts)
    padded = data.tobytes() + _PADDING
    in_word = np.frombuffer(padded.translate(word_byte_table), bool)
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1]])
    continues_word[bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
    return WordSpans(padded, starts, ends - starts, np.searchsorted(starts, bounds))


def as_single_words(words: pa.Array) -> WordSpans:
    """Treat each string as a single word, without normalization."""
    data, bounds = to_byte_buffers(words)
    return WordSpans(
        data.tobytes() + _PADDING, bounds[:-1], np.diff(bounds), np.arange(len(bounds))
    )


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return _find_word_spans(pc.ascii_lower(texts), _NOT_SPACE)


def tokenize_alphanumeric(texts: pa.Array) -> WordSpans:
    """Split into lowercase Unicode alphanumeric words. Each Han ideograph is a separate word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _IDEOGRAPH_OR_SYMBOL_PATTERN, r" \1 "
    )
    return _find_word_spans(normalized, _LETTER_OR_DIGIT)
