"""Toxicity scoring with multiple-instance learning: train on document labels, score sentences.

A document is toxic if any sentence is, so its score is the noisy-OR of its sentence scores, with a
small leak term for toxicity that no sentence explains. A sentence's score is logistic in the
weights of its cues (word and prefix features) and 0 if it has none, so length alone never flags a
document. For cues that occur by chance in long non-toxic texts, the model also learns a length
discount. Other cues keep their full weight, so clear insults are still detected in long documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    floor,
    log,
    log2,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from plantledger.llm.arrays import (
    sizes_to_bounds,
    flatten_list_array,
    to_list_array,
    find_run_starts,
    strings,
    to_byte_buffers,
)
from plantledger.llm.tasks import Columns, map_slices, store, sanitize_text
from plantledger.llm.words import tokenize_alphanumeric
from plantledger.operators.joins import lookup
from plantledger.sources.scratch import scratch_scope

_PREFIX_BYTES = range(4, 9)
# Feature hashes reserve this many bits for the index of a text within its slice.
_TEXT_BITS = 20
_BIAS = -3.0
_FEW_SENTENCES = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting the model.

    Attributes:
        sample_bytes: Maximum bytes of labeled text to train on, sampled by text hash.
        max_cues: Maximum number of features to select.
        min_evidence: Minimum log-likelihood ratio associating a feature with toxic documents.
        penalty: L1 regularization strength, divided by each cue's evidence.
        steps: Number of gradient descent iterations.
    """

    sample_bytes: int = 128 << 20
    max_cues: int = 10_000
    min_evidence: float = 6.0
    penalty: float = 10.0
    steps: int = 300


class _Sentences:
    """A batch of texts split into sentences that together cover every input byte."""

    def __init__(self, texts: pa.Array):
        data, text_bounds = to_byte_buffers(texts)
        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        is_boundary = np.append(False, data == ord("\n"))
        is_boundary[2:] |= is_terminator[:-1] & (data[1:] == ord(" "))
        # Also split after the ideographic full stop (U+3002).
        is_boundary[3:] |= (
            (data[:-2] == 0xE3) & (data[1:-1] == 0x80) & (data[2:] == 0x82)
        )
        is_boundary[text_bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        self.strings = strings(data, split_offsets)
        self.bounds = np.searchsorted(split_offsets, text_bounds)
        self.text_of = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def log_lengths(self) -> np.ndarray:
        """Return log(sentence count / ``_FEW_SENTENCES``) for each text, clipped below at 0."""
        return np.log(np.maximum(np.diff(self.bounds) / _FEW_SENTENCES, 1))

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (sentence indices, feature hashes) for whole words, then for each prefix length."""
        words = tokenize_alphanumeric(self.strings)
        sentence_idx = np.repeat(np.arange(len(self.strings)), np.diff(words.bounds))
        yield sentence_idx, words.hashes().view(np.int64) >> _TEXT_BITS
        prefixes, lengths = words.heads(), words.lengths
        for size in _PREFIX_BYTES:
            word_idx = np.flatnonzero(lengths > size)
            sentence_idx = sentence_idx[word_idx]
            prefixes = prefixes[word_idx]
            lengths = lengths[word_idx]
            hashes = (prefixes & np.uint64(256**size - 1)) * np.uint64(
                0x9E3779B97F4A7C15
            )
            yield sentence_idx, (hashes.view(np.int64) >> _TEXT_BITS) ^ size

    def cues(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (sentence index, ``vocabulary`` index) pairs."""
        pairs = []
        for sentence_idx, features in self.features():
            cue_idx = (
                pc.index_in(features, pa.array(vocabulary)).fill_null(-1).to_numpy()
            )
            pairs.append(sentence_idx[cue_idx >= 0] << 32 | cue_idx[cue_idx >= 0])
        return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)


def _hazard(activation: np.ndarray) -> np.ndarray:
    """Return -log(1 - p) for sentence probability p. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, activation + _BIAS) - np.logaddexp(0, _BIAS)


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed features, their weights, and the baseline hazard (``leak``) of a document with none.

    Each cue's weight is divided by the relative document length raised to its ``dilutions`` entry.
    """

    cues: np.ndarray
    weights: np.ndarray
    dilutions: np.ndarray
    leak: float

    def score(self, texts: pa.Array, threshold: float) -> tuple[np.ndarray, pa.Array]:
        """Return the toxicity score and offending sentences of each text."""
        sentences = _Sentences(texts)
        sentence_idx, cue_idx = sentences.cues(self.cues)
        log_length = sentences.log_lengths()[sentences.text_of[sentence_idx]]
        scaled_weights = self.weights[cue_idx] * np.exp(
            -self.dilutions[cue_idx] * log_length
        )
        hazards = _hazard(
            np.bincount(sentence_idx, scaled_weights, len(sentences.text_of))
        )
        scores = -np.expm1(
            -self.leak - np.bincount(sentences.text_of, hazards, len(texts))
        )

        # If no single sentence of a toxic text reaches the threshold, flag its top-scoring ones.
        max_hazards = np.zeros(len(texts))
        np.maximum.at(max_hazards, sentences.text_of, hazards)
        cutoffs = np.where(
            scores >= threshold, np.minimum(-np.expm1(-max_hazards), threshold), np.inf
        )
        probs = -np.expm1(-hazards)
        flagged = np.flatnonzero((probs >= cutoffs[sentences.text_of]) & (probs > 0))
        offsets = sizes_to_bounds(pc.utf8_length(sentences.strings).to_numpy())
        text_starts = offsets[sentences.bounds[sentences.text_of[flagged]]]
        fields = [
            offsets[flagged] - text_starts,
            offsets[flagged + 1] - text_starts,
            probs[flagged],
        ]
        offending = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        return scores, to_list_array(
            offending, np.searchsorted(flagged, sentences.bounds)
        )


def _sample_labeled_texts(
    texts: DataFrame, labels: DataFrame, byte_budget: int
) -> DataFrame:
    """Sample distinct (text, toxic) rows up to ``byte_budget`` bytes of text, or all if they fit.

    Texts are hashed into about 4,000 buckets of exponentially increasing size, so whole buckets
    closely fill the budget at any table size. Only the selected texts are joined to the labels.
    """
    bucket = floor(64 * log2(shiftrightunsigned(xxhash64("text"), 1) + 1.0))
    texts = texts.withColumns({"slot": bucket, "size": octet_length("text") + 1})
    bucket_sizes = lookup(texts, labels, ["doc_id"], "semi").groupBy("slot").sum("size")
    selected_buckets = []
    for bucket_id, size in sorted(bucket_sizes.collect()):
        if size <= byte_budget:
            selected_buckets.append(str(bucket_id))
            byte_budget -= size
    sampled_texts = texts.filter(f"slot IN ({', '.join(selected_buckets) or 'NULL'})")
    return (
        lookup(sampled_texts, labels, ["doc_id"], "inner")
        .select("text", "toxic")
        .distinct()
    )


def _count_features(sample: pa.RecordBatch) -> Columns:
    sentences = _Sentences(sample["text"])
    pairs = [
        hashes << _TEXT_BITS | sentences.text_of[idx]
        for idx, hashes in sentences.features()
    ]
    pairs = np.sort(np.concatenate(pairs))
    features, text_idx = np.divmod(pairs[find_run_starts(pairs)], 1 << _TEXT_BITS)
    bounds = np.append(find_run_starts(features), len(features))
    toxic_cumsum = sizes_to_bounds(sample["toxic"].to_numpy()[text_idx])[bounds]
    return features[bounds[:-1]], np.diff(bounds), np.diff(toxic_cumsum)


def _select_features(
    sample: DataFrame, base_rate: float, config: TrainingConfig
) -> pa.Table:
    """Select features whose documents are toxic significantly more often than the base rate."""

    def log_likelihood_term(count: Column, rate: float) -> Column:
        return when(count > 0, count * log(count / (rate * col("texts")))).otherwise(0)

    n_toxic = col("toxic")
    n_clean = col("texts") - col("toxic")
    return (
        map_slices(sample, _count_features, "feature long, texts long, toxic long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(n_toxic * (1 - base_rate) > 2 * n_clean * base_rate)
        .withColumn(
            "evidence",
            log_likelihood_term(n_toxic, base_rate)
            + log_likelihood_term(n_clean, 1 - base_rate),
        )
        .filter(col("evidence") >= config.min_evidence)
        .orderBy(desc("evidence"), "feature")
        .limit(config.max_cues)
        .toArrow()
    )


def _to_feature_bags(sample: pa.RecordBatch, cues: np.ndarray) -> Columns:
    """Encode each text as a bag of cue indices, flagging the first cue of each sentence."""
    sentences = _Sentences(sample["text"])
    sentence_idx, cue_idx = sentences.cues(cues)
    bounds = np.searchsorted(sentence_idx, sentences.bounds)
    is_sentence_start = to_list_array(np.diff(sentence_idx, prepend=-1) > 0, bounds)
    return (
        sample["toxic"],
        sentences.log_lengths(),
        to_list_array(cue_idx, bounds),
        is_sentence_start,
    )


def _minimize_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    params: np.ndarray,
    lower_bounds: np.ndarray,
    n_steps: int,
) -> np.ndarray:
    """Minimize with Rprop, growing each step size while its gradient keeps the same sign."""
    step_sizes = params / 10
    prev_signs = np.zeros(len(params))
    for _ in range(n_steps):
        signs = np.sign(gradient_fn(params).round(9))
        agreement = signs * prev_signs
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 0.5
        )
        prev_signs = np.where(agreement < 0, 0, signs)
        params = np.maximum(params - prev_signs * step_sizes, lower_bounds)
    return params


def _maximize_likelihood(
    bags: pa.Table, cues: pa.Table, config: TrainingConfig
) -> ToxicityModel:
    cue_idx, bounds = flatten_list_array(bags["cues"])
    is_sentence_start = flatten_list_array(bags["begins"])[0].astype(bool)
    sentence_idx = np.cumsum(is_sentence_start) - 1
    bag_idx = np.repeat(np.arange(len(bags)), np.diff(bounds))[is_sentence_start]
    is_toxic = bags["toxic"].to_numpy()
    bag_counts = bags["count"].to_numpy()
    log_length = bags["log_length"].to_numpy()[bag_idx[sentence_idx]]
    penalties = config.penalty / cues["evidence"].to_numpy()

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        (weights, dilutions), leak = np.split(params[:-1], 2), params[-1]
        scale = np.exp(-dilutions[cue_idx] * log_length)
        activation = np.bincount(sentence_idx, weights[cue_idx] * scale, len(bag_idx))
        hazard = leak + np.bincount(bag_idx, _hazard(activation), len(bags))
        grad_hazard = bag_counts * np.where(
            is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1
        )
        grad_cue = (grad_hazard[bag_idx] / (1 + np.exp(-activation - _BIAS)))[
            sentence_idx
        ] * scale
        grad_weight = np.bincount(cue_idx, grad_cue, len(cues)) + penalties
        grad_dilution = penalties - weights * np.bincount(
            cue_idx, grad_cue * log_length, len(cues)
        )
        # Smooth the leak with pseudo-counts of 0.5 toxic documents and 1 non-toxic document.
        return np.hstack(
            [grad_weight, grad_dilution, grad_hazard.sum() + 1 - 0.5 / np.expm1(leak)]
        )

    initial_params = np.append(np.repeat([1, 0.1], len(cues)), 0.01)
    params = _minimize_rprop(
        compute_gradient,
        initial_params,
        np.append(np.zeros(2 * len(cues)), 1e-9),
        config.steps,
    )
    weights, dilutions = np.split(params[:-1], 2)
    pruned = (
        column[weights > 0]
        for column in (cues["feature"].to_numpy(), weights, dilutions)
    )
    return ToxicityModel(*pruned, leak=params[-1])


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents labeled 0 or 1 in ``labels`` (doc_id, toxic).

    Null and other label values are ignored, and conflicting labels resolve to toxic. Duplicate
    texts count once. Features are counted in Spark; only the sample's cues are collected to the
    driver to fit their weights. With no labels, every text scores 1/3.
    """
    toxic = col("toxic").cast("int")
    valid_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    with scratch_scope():
        texts = docs.select("doc_id", sanitize_text())
        sample = store(
            _sample_labeled_texts(texts, store(valid_labels), config.sample_bytes)
        )
        n_texts, n_toxic = sample.agg(F.count("*"), count_if(col("toxic") == 1)).first()
        cues = _select_features(sample, (n_toxic + 1) / (n_texts + 2), config)
        schema = "toxic int, log_length double, cues array<int>, begins array<boolean>"
        bags = map_slices(
            sample, partial(_to_feature_bags, cues=cues["feature"].to_numpy()), schema
        )
        return _maximize_likelihood(
            bags.groupBy(*bags.columns).count().toArrow(), cues, config
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the doc_id, ``score`` and ``offending`` sentences for each row.

    The score depends only on the text; null or empty text gets the baseline leak score. Documents
    that reach the threshold list their offending sentences as (start, end, score), in code points
    with the end exclusive. Ids may be null or duplicated, and other columns are ignored.
    """
    return map_slices(
        docs.select("doc_id", sanitize_text()),
        lambda batch: (batch["doc_id"], *model.score(batch["text"], threshold)),
        "doc_id long, score double, offending array<struct<start: long, end: long, score: double>>",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, with all columns and without a shuffle."""

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        scores, _ = model.score(batch["text"], threshold)
        return [batch["row"].filter(scores < threshold)]

    rows = docs.select(struct("*").alias("row"), sanitize_text())
    return map_slices(rows, filter_batch, rows.select("row").schema.toDDL()).select(
        "row.*"
    )
