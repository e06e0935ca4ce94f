"""Latent semantic analysis of TF-IDF passage vectors using a distributed randomized SVD.

The matrix has one row per corpus or benchmark passage, and both datasets have equal total weight.
Columns are limited to benchmark terms, since other terms only increase a passage's norm and never
its similarity to a benchmark item. Terms are hashed, which bounds the size of everything collected
or broadcast: 2**18 frequencies and 2**15 rows of singular vectors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from plantledger.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    expand_row_indices,
    flatten_list_array,
    to_list_array,
    find_run_starts,
    to_byte_buffers,
)
from plantledger.llm.tasks import Columns, scan_slices
from plantledger.llm.words import tokenize_alphanumeric

PASSAGE_WORDS = 32
SLICE_BYTES = 1 << 19

_NUM_TERMS = 1 << 18
_NO_TERM = _NUM_TERMS
_MAX_COLUMNS = 1 << 15
_OVERSAMPLING = 16
_SUM_BLOCK_SIZE = 1 << 13
_DENSE_COLUMNS = 96
_ROW_BATCH_SIZE = 512


def hash_words(texts: pa.Array) -> pa.Array:
    """Encode each text as 32-bit word hashes, which are much cheaper to rescan than raw text."""
    words = tokenize_alphanumeric(texts)
    return to_binary_array(
        words.hashes().astype("<i4").view(np.uint8), 4 * words.bounds
    )


def read_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = to_byte_buffers(words)
    return data.view("<i4"), bounds // 4


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (_NUM_TERMS - 1)).astype(np.int32)


@dataclass(frozen=True)
class Passages:
    """Text windows. Each row of ``terms`` holds the sorted, padded terms from word offset ``start``."""

    text: np.ndarray
    start: np.ndarray
    terms: np.ndarray

    @classmethod
    def cut(
        cls, hashes: np.ndarray, bounds: np.ndarray, size: int, step: int
    ) -> "Passages":
        """Split texts into sliding windows of ``size`` words with stride ``step``, covering all words."""
        lengths = np.diff(bounds)
        text_idx, window_idx = expand_row_indices(
            -(-np.maximum(lengths - size, 0) // step) + (lengths > 0)
        )
        start = window_idx * step
        padded = np.append(hashes_to_terms(hashes), np.zeros(size, np.int32))
        terms = np.lib.stride_tricks.sliding_window_view(padded, size)[
            bounds[text_idx] + start
        ]
        terms[np.arange(size) >= (lengths[text_idx] - start)[:, None]] = _NO_TERM
        terms.sort(axis=1)
        return cls(text_idx, start, terms)


def _split_into_passages(texts: pa.RecordBatch) -> np.ndarray:
    """Split texts into non-overlapping passages and return their terms."""
    return Passages.cut(
        *read_hashes(texts["words"]), PASSAGE_WORDS, PASSAGE_WORDS
    ).terms


def _find_repeated_terms(terms: np.ndarray) -> np.ndarray:
    """Return the flat indices of terms that duplicate the previous term in their row."""
    is_duplicate = np.append(False, terms.ravel()[1:] == terms.ravel()[:-1])
    is_duplicate[:: terms.shape[1]] = False
    return np.flatnonzero(is_duplicate)


def _add_rows(
    sums: np.ndarray, matrix: np.ndarray, row_indices: np.ndarray, sizes: np.ndarray
) -> None:
    """Add each group of selected ``matrix`` rows to the corresponding row of ``sums``, in place."""
    starts = sizes_to_bounds(sizes)
    for size in np.flatnonzero(np.bincount(sizes)[1:]) + 1:
        groups = np.flatnonzero(sizes == size)
        group_rows = row_indices[starts[groups] + np.arange(size)[:, None]]
        step = _ROW_BATCH_SIZE // size + 1
        for offset in range(0, len(groups), step):
            batch = slice(offset, offset + step)
            sums[groups[batch]] += matrix.take(group_rows[:, batch], axis=0).sum(axis=0)


@dataclass(frozen=True)
class TermWeights:
    """Passage-level IDF weights per term and column, and each term's column index (-1 if none).

    ``of_unseen`` is the IDF of a term that occurs in no passage.
    """

    of_term: np.ndarray
    of_column: np.ndarray
    column: np.ndarray
    of_unseen: float

    @classmethod
    def from_counts(
        cls, corpus_counts: np.ndarray, benchmark_counts: np.ndarray
    ) -> "TermWeights":
        counts = corpus_counts + benchmark_counts
        idf = 1 + np.log((counts[_NO_TERM] + 1) / (counts + 1), dtype=np.float32)
        idf[_NO_TERM] = 0
        benchmark_terms = np.flatnonzero(benchmark_counts[:_NUM_TERMS])
        benchmark_terms = benchmark_terms[
            np.argsort(idf[benchmark_terms], kind="stable")
        ]
        # If there are more terms than columns, terms with similar frequencies share a column.
        column_ids = (
            np.arange(len(benchmark_terms))
            * _MAX_COLUMNS
            // max(len(benchmark_terms), _MAX_COLUMNS)
        )
        term_to_column = np.full(_NUM_TERMS + 1, -1, np.int16)
        term_to_column[benchmark_terms] = column_ids
        unseen_idf = 1 + np.log(counts[_NO_TERM] + 1)
        return cls(
            idf,
            idf[benchmark_terms[find_run_starts(column_ids)]],
            term_to_column,
            unseen_idf,
        )

    def are_telling(self, words: np.ndarray) -> bool:
        """Return whether the distinct words are jointly too rare to co-occur in a passage by chance."""
        return self.of_term[np.unique(hashes_to_terms(words))].sum() > self.of_unseen


class PassageMatrix:
    """A passage-term matrix, with the ``row_scale`` factors that L2-normalize its TF-IDF rows.

    Term frequency is binary, so a repeated word cannot dominate a passage.
    Columns for the most frequent terms hold most entries and are stored dense; the rest are sparse.
    """

    def __init__(self, terms: np.ndarray, weights: TermWeights):
        terms = terms.copy()
        terms.put(_find_repeated_terms(terms), _NO_TERM)
        self.row_scale = (weights.of_term.take(terms) ** 2).sum(
            axis=1, keepdims=True
        ) ** -0.5

        columns = weights.column.take(terms).ravel()
        self._width = min(_DENSE_COLUMNS, len(weights.of_column))
        dense_entries = np.flatnonzero((columns >= 0) & (columns < self._width))
        flat_indices = (
            dense_entries // terms.shape[1] * self._width + columns[dense_entries]
        )
        self._dense = np.zeros((len(terms), self._width), np.float32)
        np.add.at(self._dense.ravel(), flat_indices, np.float32(1))
        sparse_entries = np.flatnonzero(columns >= self._width)
        self._rows = sparse_entries // terms.shape[1]
        self._columns = columns[sparse_entries]

    def times(self, factor: np.ndarray) -> np.ndarray:
        product = self._dense @ factor[: self._width]
        _add_rows(product, factor, self._columns, np.bincount(self._rows))
        return product

    def add_transposed_times(self, factor: np.ndarray, total: np.ndarray) -> None:
        total[: self._width] += self._dense.T @ factor
        rows_by_column = self._rows[np.argsort(self._columns, kind="stable")]
        _add_rows(total, factor, rows_by_column, np.bincount(self._columns))


def _sum_over_texts(
    texts: DataFrame,
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum a fixed-shape array over all texts, merging per-task partial sums by block."""
    bounds = np.append(np.arange(0, prod(shape), _SUM_BLOCK_SIZE), prod(shape))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(batch, total)
        if total.any():
            yield bounds[:-1], to_list_array(total.ravel(), bounds)

    blocks = scan_slices(
        texts, sum_partition, "start long, sums array<double>", "words", SLICE_BYTES
    )
    block_sum = vector_to_array(Summarizer.sum(array_to_vector(blocks["sums"]))).alias(
        "sums"
    )
    table = blocks.groupBy("start").agg(block_sum).toArrow().sort_by("start")
    return (
        flatten_list_array(table["sums"])[0].reshape(shape)
        if len(table)
        else np.zeros(shape)
    )


def _count_passage_frequencies(texts: pa.RecordBatch, counts: np.ndarray) -> None:
    """Add each term's passage frequency to ``counts``. The last entry is the total passage count."""
    terms = _split_into_passages(texts)
    distinct_terms = np.delete(terms, _find_repeated_terms(terms))
    np.add.at(counts, distinct_terms[distinct_terms != _NO_TERM], 1.0)
    counts[_NO_TERM] += len(terms)


def _multiply_by_gram_matrix(
    texts: DataFrame, weights: TermWeights, dense: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ dense`` in one pass, where A is the TF-IDF matrix of all passages."""
    weighted = (dense * weights.of_column[:, None]).astype(np.float32, order="C")
    broadcast = texts.sparkSession.sparkContext.broadcast((weights, weighted))

    def accumulate(batch: pa.RecordBatch, total: np.ndarray) -> None:
        term_weights, factor = broadcast.value
        matrix = PassageMatrix(_split_into_passages(batch), term_weights)
        projected = matrix.times(factor)
        projected *= matrix.row_scale**2
        matrix.add_transposed_times(projected, total)

    return _sum_over_texts(texts, accumulate, dense.shape) * weights.of_column[:, None]


@dataclass(frozen=True)
class LatentSpace:
    """The leading right singular vectors (the columns of ``basis``) and their singular values."""

    weights: TermWeights
    basis: np.ndarray
    singular_values: np.ndarray

    def projection(self) -> np.ndarray:
        """Return the matrix that projects a passage's term counts into the latent space."""
        return self.basis * self.weights.of_column[:, None]


def fit_latent_space(
    corpus: DataFrame, benchmark: DataFrame, rank: int, power_iterations: int, seed: int
) -> LatentSpace:
    """Fit a truncated SVD to the passages in the hashed ``words`` column of both DataFrames.

    The benchmark must contain at least one passage.

    One pass counts terms, and another multiplies the Gram matrix by random directions. The Nystrom
    method of Halko, Martinsson and Tropp (2011) recovers singular vectors from that sketch.
    Each power iteration improves accuracy at the cost of one more pass.
    """
    datasets = [corpus.select("words"), benchmark.select("words")]
    counts = [
        _sum_over_texts(df, _count_passage_frequencies, (_NUM_TERMS + 1,))
        for df in datasets
    ]
    weights = TermWeights.from_counts(*counts)

    n_columns = len(weights.of_column)
    sketch = np.random.default_rng(seed).normal(
        size=(n_columns, min(rank + _OVERSAMPLING, n_columns))
    )
    for _ in range(power_iterations + 1):
        directions = np.linalg.qr(sketch).Q
        sketch = sum(
            _multiply_by_gram_matrix(df, weights, directions) / max(count[_NO_TERM], 1)
            for df, count in zip(datasets, counts)
        )
    eigenvalues, eigenvectors = np.linalg.eigh(directions.T @ sketch)
    is_significant = eigenvalues > eigenvalues[-1] * 1e-6
    gram_factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    basis, singular_values, _ = np.linalg.svd(gram_factor, full_matrices=False)
    return LatentSpace(
        weights, basis[:, :rank].astype(np.float32), singular_values[:rank]
    )
