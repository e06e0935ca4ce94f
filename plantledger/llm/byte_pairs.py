"""Encode texts word by word with a byte-level tokenizer from the ``tokenizers`` library."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plantledger.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    strings,
    to_byte_buffers,
)
from plantledger.llm.word_cache import WordCache

_WORD_BATCH_SIZE = 512
_SPACES, _PUNCTUATION = b" \n", b".,;:!?"

# It is safe to split between two bytes if their left and right flags share a bit.
_BEFORE_SPACE, _BEFORE_PUNCTUATION = 1, 2
_LEFT_FLAGS = bytes(
    _BEFORE_SPACE * (byte > 0x20) | _BEFORE_PUNCTUATION * bytes([byte]).isalnum()
    for byte in range(256)
)
_RIGHT_FLAGS = bytes(
    _BEFORE_SPACE * (byte in _SPACES) | _BEFORE_PUNCTUATION * (byte in _PUNCTUATION)
    for byte in range(256)
)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where the byte-level pre-tokenizer splits in any context."""
    raw_bytes = data.tobytes()
    left_flags = np.frombuffer(raw_bytes.translate(_LEFT_FLAGS), np.uint8)
    right_flags = np.frombuffer(raw_bytes.translate(_RIGHT_FLAGS), np.uint8)
    is_boundary = (left_flags[:-1] & right_flags[1:]) != 0
    # Non-ASCII whitespace starts with one of these bytes, and whitespace runs must not be split.
    is_boundary[1:] &= data[:-2] != 0xC2
    is_boundary[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_boundary


class BytePairEncoder:
    """BPE encoder for standard byte-level tokenizer files. Other tokenizers raise ValueError."""

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        delimiters = set(_SPACES + _PUNCTUATION)
        if (
            any(config[step] for step in ("normalizer", "truncation", "padding"))
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                token["lstrip"]
                or token["rstrip"]
                or delimiters & set(token["content"].encode())
                for token in config["added_tokens"]
            )
        ):
            raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token IDs and each text's bounds, without adding special tokens."""
        return self._words.encode(texts)

    @cached_property
    def _words(self) -> WordCache:
        tokenizer = Tokenizer.from_str(self._definition)
        token_byte_lengths = np.zeros(tokenizer.get_vocab_size(), np.int64)
        for token, token_id in tokenizer.get_vocab().items():
            token_byte_lengths[token_id] = len(token)
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            token_byte_lengths[token_id] = len(token.content.encode())

        def encode_words(words: pa.Array) -> pa.Array:
            """Encode words, concatenating them where safe to amortize the per-call overhead."""
            data, bounds = to_byte_buffers(words)
            is_chunk_boundary = np.arange(len(bounds)) % _WORD_BATCH_SIZE == 0
            is_chunk_boundary[1:] |= np.append(~_find_word_boundaries(data), True)[
                bounds[1:] - 1
            ]
            token_ids = []
            for chunk in strings(data, bounds[is_chunk_boundary]).to_pylist():
                token_ids += tokenizer.encode_batch_fast(
                    [chunk], add_special_tokens=False
                )[0].ids
            token_ids = np.array(token_ids, np.int32)
            token_bounds = np.searchsorted(
                sizes_to_bounds(token_byte_lengths[token_ids]), bounds
            )
            return to_binary_array(token_ids.view(np.uint8), 4 * token_bounds)

        return WordCache(_find_word_boundaries, encode_words)
