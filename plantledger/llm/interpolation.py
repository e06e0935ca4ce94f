"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a weighted mean of a uniform estimate and the maximum-likelihood estimates
of each order. Weights are bucketed by the longest context seen in training and the log2 of its
frequency. They are fitted with expectation-maximization (EM) on the leave-one-out likelihood: each
training document is scored against the counts of all other training documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from plantledger.llm.arrays import factorize
from plantledger.llm.ngram_counts import Chunk, CountedTexts
from plantledger.llm.tasks import Columns, map_groups, store, sanitize_text

# Counts are below 2**64, so their logarithms fit in six bits.
_LEVELS = 64
_MAX_ORDER = 8
_EM_STEPS = 500
_EM_TOLERANCE = 1e-7


def _compute_ngram_estimates(
    counts: Sequence[np.ndarray], total_tokens: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Compute each position's bucket and estimates from the counts of the n-grams ending there.

    The context of an n-gram is the (n-1)-gram that ends one position earlier.
    """
    buckets = np.where(total_tokens > 0, _LEVELS, 0).astype(np.int16)
    estimates = [counts[0] / np.maximum(total_tokens, 1)]
    for order in range(2, len(counts) + 1):
        context_counts = np.roll(counts[order - 2], 1)
        buckets = np.where(
            context_counts > 0,
            order * _LEVELS + np.frexp(context_counts)[1] - 1,
            buckets,
        )
        estimates.append(counts[order - 1] / np.maximum(context_counts, 1))
    return buckets, estimates


def _count_held_out_tokens(
    chunk: Chunk, answers: pa.Table, train_tokens: int
) -> Columns:
    """Count training tokens and sum their leave-one-out estimates per cell.

    A cell groups tokens by bucket and by the binary exponent of each estimate.
    """
    other_doc_counts = [
        total - chunk.counts_in_own_text(ids) for total, ids in chunk.counts(answers)
    ]
    buckets, estimates = _compute_ngram_estimates(
        other_doc_counts, (train_tokens - chunk.n_tokens)[chunk.text_of]
    )
    is_train_token = chunk.trains[chunk.text_of]
    is_train_token[chunk.begins] = False

    cells = buckets.astype(np.int64)
    for estimate in estimates:
        cells = cells * _LEVELS + np.where(estimate > 0, 2 - np.frexp(estimate)[1], 0)
    cells, cell_indices = factorize(cells[is_train_token])
    sums = [
        np.bincount(cell_indices, estimate[is_train_token]) for estimate in estimates
    ]
    return cells // _LEVELS ** len(estimates), cells, np.bincount(cell_indices), *sums


def _fit_bucket_weights(cells: pa.Table, uniform: float) -> Columns:
    """Fit one bucket's weights with EM. A pseudocount of 1 keeps every weight above zero."""
    bucket = cells["bucket"][0].as_py()
    token_counts = cells["events"].to_numpy()
    means = [
        cells[f"sum_{n}"].to_numpy() / token_counts
        for n in range(1, bucket // _LEVELS + 1)
    ]
    estimates = np.array([np.full(len(token_counts), uniform), *means])
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(_EM_STEPS):
        expected_counts = (
            weights * (estimates @ (token_counts / (weights @ estimates))) + 1
        )
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return [bucket], [weights]


def _fit_interpolation_weights(texts: CountedTexts, order: int) -> np.ndarray:
    sum_columns = ["events", *(f"sum_{n}" for n in range(1, order + 1))]
    schema = ", ".join(
        ["bucket long", "cell long", *(f"{name} double" for name in sum_columns)]
    )
    cells = (
        texts.apply(
            partial(_count_held_out_tokens, train_tokens=texts.train_tokens), schema
        )
        .groupBy("bucket", "cell")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    fit_bucket = partial(_fit_bucket_weights, uniform=1 / (texts.vocabulary + 1))
    bucket_weights = map_groups(
        cells, ["bucket"], fit_bucket, "bucket long, weights array<double>"
    )
    weights_by_bucket = dict(store(bucket_weights).collect())

    # A bucket with no held-out tokens falls back to the next lower-frequency bucket, or equal weights.
    weight_table = np.zeros((order + 1, _LEVELS, order + 1))
    for highest_order in range(order + 1):
        weights = 1 / (highest_order + 1)
        for level in range(_LEVELS):
            weights = weights_by_bucket.get(highest_order * _LEVELS + level, weights)
            weight_table[highest_order, level, : highest_order + 1] = weights
    return weight_table


def _score(
    chunk: Chunk,
    answers: pa.Table,
    weights: np.ndarray,
    train_tokens: int,
    vocabulary: int,
) -> Columns:
    counts = [total for total, _ in chunk.counts(answers)]
    buckets, estimates = _compute_ngram_estimates(
        counts, np.broadcast_to(train_tokens, counts[0].shape)
    )
    weights_by_order = weights.reshape(-1, len(counts) + 1).T
    probabilities = sum(
        w[buckets] * p
        for w, p in zip(weights_by_order, [1 / (vocabulary + 1), *estimates])
    )

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        values[chunk.begins] = 0
        return np.add.reduceat(values, chunk.begins)

    return (
        chunk.doc_ids,
        ~chunk.trains,
        chunk.n_tokens,
        sum_per_document((counts[0] > 0).astype(np.int64)),
        np.full(len(chunk.begins), train_tokens),
        sum_per_document(np.log10((counts[0] + 1) / (train_tokens + vocabulary + 1))),
        sum_per_document(np.log10(probabilities)),
    )


@dataclass(frozen=True)
class InterpolatedModel:
    """A fitted interpolated n-gram model and the documents it scores.

    ``weights[n, k]`` holds the weights of the uniform estimate and of orders 1 to n, where n is the
    highest order whose context was seen, and that context's count is in [2**k, 2**(k + 1)).
    """

    texts: CountedTexts
    weights: np.ndarray

    def scores(self) -> DataFrame:
        """Return one row of scores per document.

        ``score`` is the log10 probability of the text and ``perplexity`` is its per-token perplexity.
        ``base_score`` is the log10 probability under an add-one smoothed unigram baseline.
        ``n_known`` is the number of the document's ``n_tokens`` tokens that occur in the training data.
        """
        score_chunk = partial(
            _score,
            weights=self.weights,
            train_tokens=self.texts.train_tokens,
            vocabulary=self.texts.vocabulary,
        )
        schema = (
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double"
        )
        perplexity = F.pow(10, -col("score") / col("n_tokens"))
        return self.texts.apply(score_chunk, schema).withColumn(
            "perplexity", perplexity
        )


def fit_interpolated_model(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    chunk_bytes: int = 6 << 20,
    fan_out: int = 8192,
) -> InterpolatedModel:
    """Fit the model on all documents where ``held_out`` is false or null.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end marker is appended, so a null or
    empty text has one token. Duplicate rows are each counted and scored. Null ids are passed through
    and other columns are ignored. If there is no training data, all scores are 0.

    Each task needs about 30 times ``chunk_bytes`` of memory and sends its counts to at most
    ``fan_out`` other tasks. With the defaults, counts take one hop for up to 50 GB of text and two
    for up to 400 TB. Neither setting affects the scores.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be between 1 and {_MAX_ORDER}")
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    is_train = (~coalesce(held_out, lit(False))).alias("trains")
    texts = CountedTexts(
        docs.select("doc_id", is_train, sanitize_text()), order, chunk_bytes, fan_out
    )
    return InterpolatedModel(texts, _fit_interpolation_weights(texts, order))
