"""A SentencePiece BPE model that encodes by backtracking instead of applying merges.

BPE yields the unique sequence of pieces in which every adjacent pair is compatible: re-encoding the
pair's characters gives the same two pieces (Berglund and van der Merwe, 2023). The encoder takes
the longest piece compatible with the previous one, backtracks when there is none, and memoizes
failed positions so they are never retried.
"""

from array import array
from codecs import register_error
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from plantledger.llm.arrays import to_byte_buffers
from plantledger.llm.word_cache import WordCache

_SPACE_MARK = "\u2581"
_PAIR_CACHE_SIZE = 1 << 17
_PROBE_TEXT = " The  ﬁrst probe: internationalization, ｗｉｄｅ 12345\t\U0001fae0\n unbelievably  "

# Control tokens decode to no text but terminate a byte sequence, so they are represented by a
# sentinel byte that never occurs in valid UTF-8.
_CONTROL_BYTE = 0xFF


def _replace_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return (
        "" if error.object[error.start] == _CONTROL_BYTE else "\ufffd"
    ), error.start + 1


register_error("replace_each_byte", _replace_byte)


def _apply_merges(scores: dict[str, float], text: str) -> list[str]:
    """Apply BPE merges to ``text``, highest score first, breaking ties from the left."""
    parts, get_score = list(text), scores.get
    pair_scores = [get_score(left + right, -inf) for left, right in pairwise(parts)]
    while pair_scores and (best_score := max(pair_scores)) > -inf:
        i = pair_scores.index(best_score)
        parts[i] += parts.pop(i + 1)
        del pair_scores[i]
        if i:
            pair_scores[i - 1] = get_score(parts[i - 1] + parts[i], -inf)
        if i < len(pair_scores):
            pair_scores[i] = get_score(parts[i] + parts[i + 1], -inf)
    return parts


def _are_compatible(scores: dict[str, float], left: str, right: str) -> bool:
    return _apply_merges(scores, left + right) == [left, right]


class _WordEncoder:
    """Encodes individual words using only the pieces reachable through BPE merges."""

    def __init__(
        self, ids: dict[str, int], scores: dict[str, float], byte_ids: list[int]
    ):
        self._ids, self._byte_ids = ids, byte_ids
        self._fit = lru_cache(_PAIR_CACHE_SIZE)(partial(_are_compatible, scores))
        self._automaton = ahocorasick.Automaton()
        self._shorter: dict[str, str] = {}
        for piece in sorted(ids, key=len):
            if _apply_merges(scores, piece) == [piece]:
                self._automaton.add_word(piece, piece)
                prefixes = (piece[:end] for end in range(len(piece) - 1, 0, -1))
                self._shorter[piece] = next(
                    (p for p in prefixes if p in self._shorter), ""
                )
        self._automaton.make_automaton()

    def split(self, word: str) -> list[str]:
        """Split a word into pieces. Each out-of-vocabulary character becomes its own piece."""
        longest_matches = [*word, ""]
        for last_index, piece in self._automaton.iter(word):
            longest_matches[last_index + 1 - len(piece)] = piece

        failed_bitset = bytearray(len(word) // 8 + 1)
        pieces, pos, piece = [], 0, longest_matches[0]
        while pos < len(word):
            if not piece:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)
            end = pos + len(piece)
            if (
                failed_bitset[end >> 3] >> (end & 7) & 1
                or pieces
                and not self._fit(pieces[-1], piece)
            ):
                piece = self._shorter.get(piece, "")
            else:
                pieces.append(piece)
                pos, piece = end, longest_matches[end]
        return pieces

    def encode(self, word: str) -> bytes:
        ids = array("i")
        for piece in self.split(word):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()


class PieceModel:
    """A SentencePiece vocabulary. Only the constructing process needs access to the model file.

    Raises ValueError unless the model is BPE with byte fallback and its only normalization is
    prepending a space.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self.begin_id = model.bos_id()
        self.end_id = model.eos_id()
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._is_control = np.array([*map(model.is_control, range(model.vocab_size()))])
        surfaces = []
        for token_id in range(model.vocab_size()):
            piece = model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            if model.is_control(token_id):
                surfaces.append(bytes([_CONTROL_BYTE]))
            elif (
                model.is_unknown(token_id) or token_id == self._byte_ids[_CONTROL_BYTE]
            ):
                surfaces.append(model.decode([token_id]).encode())
            elif model.is_byte(token_id):
                surfaces.append(bytes([self._byte_ids.index(token_id)]))
            else:
                surfaces.append(piece.encode())
                self._ids[piece], self._scores[piece] = token_id, model.get_score(
                    token_id
                )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._opens_with_space = np.zeros(len(surfaces), bool)
        self._opens_with_space[
            [i for piece, i in self._ids.items() if piece[0] == " "]
        ] = True

        is_vocab_complete = all(map(model.is_byte, self._byte_ids)) and all(
            character in self._ids for piece in self._ids for character in piece
        )
        if not is_vocab_complete or self.encode(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() != model.encode(_PROBE_TEXT):
            raise ValueError(
                f"{model_file} is not a plain merge model with byte fallback"
            )
        del self._words

    @cached_property
    def _words(self) -> WordCache:
        """A word cache that splits at byte pairs found in no piece, which no merge can span."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for left, right in {
            pair for piece in self._ids for pair in pairwise(piece.encode())
        }:
            is_boundary[left, right] = False
        encoder = _WordEncoder(self._ids, self._scores, self._byte_ids)
        return WordCache(
            lambda data: is_boundary.take(data[:-1].astype(np.uint16) << 8 | data[1:]),
            lambda words: pa.array(
                map(encoder.encode, words.to_numpy(zero_copy_only=False))
            ),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without BOS or EOS, and the offsets of each text."""
        normalized = [
            text and " " + text.replace(_SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        return self._words.encode(pa.array(normalized, pa.large_string()))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token ids to texts, stripping the leading space added during encoding."""
        data, byte_offsets = to_byte_buffers(pc.take(self._surfaces, ids))
        non_control_indices = np.flatnonzero(np.append(~self._is_control[ids], True))
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        starts = (
            byte_offsets[first_indices]
            + np.append(self._opens_with_space[ids], False)[first_indices]
        )
        spans = zip(starts.tolist(), byte_offsets[offsets[1:]].tolist())
        return [
            str(data[start:end], "utf-8", "replace_each_byte") for start, end in spans
        ]
