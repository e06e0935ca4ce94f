from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from plantledger.llm.interpolation import fit_interpolated_model
from plantledger.llm.ngram_counts import shards_per_level
from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, spaced_words, table

BEGIN, END = 0, 1


def is_held_out(doc_id):
    return doc_id is not None and doc_id % 4 == 0


def extract_trigrams(text):
    tokens = [BEGIN, BEGIN, *spaced_words(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceNgramCounts:
    def __init__(self, texts):
        ngrams = [
            gram[n:]
            for text in texts
            for gram in extract_trigrams(text)
            for n in range(3)
        ]
        self.ngrams = Counter(ngrams)
        self.contexts = Counter(gram[:-1] for gram in ngrams)
        self.vocabulary = sum(len(gram) == 1 for gram in self.ngrams)

    def estimates(self, trigram, excluded):
        bucket = (0, 0)
        estimates = [1 / (self.vocabulary + 1)]
        for n in (1, 2, 3):
            gram = trigram[-n:]
            if context_count := self.contexts[gram[:-1]] - excluded.contexts[gram[:-1]]:
                bucket = n, context_count.bit_length() - 1 if n > 1 else 0
                estimates.append(
                    (self.ngrams[gram] - excluded.ngrams[gram]) / context_count
                )
        return bucket, estimates


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(1, vocabulary=400)
    phrases = [generator.text(4) for _ in range(60)]
    texts = [
        " ".join([*generator.random.sample(phrases, 6), generator.text(15)])
        for _ in range(200)
    ]
    return [*enumerate(texts), (501, generator.text(20_000)), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def counts(rows):
    return ReferenceNgramCounts(
        text for doc_id, text in rows if not is_held_out(doc_id)
    )


@pytest.fixture(scope="module", params=[1000, 4], ids=["one hop", "three hops"])
def model(request, scattered, rows):
    docs = table(scattered, rows)
    held_out = col("doc_id") % 4 == 0
    return fit_interpolated_model(
        docs, held_out, chunk_bytes=9000, fan_out=request.param
    )


def test_shard_tree_has_minimum_depth_for_fan_out():
    assert shards_per_level(1, 4) == [1]
    assert shards_per_level(4, 4) == [4]
    assert shards_per_level(20, 4) == [3, 9, 27]
    assert shards_per_level(16_000_000, 8192) == [4000, 16_000_000]


def test_scores_match_reference_implementation(rows, counts, model):
    total = counts.contexts[()]
    empty_counts = ReferenceNgramCounts([])
    expected = []
    for doc_id, text in rows:
        unigram_counts = [counts.ngrams[gram[2:]] for gram in extract_trigrams(text)]
        base_score = sum(
            log10((c + 1) / (total + counts.vocabulary + 1)) for c in unigram_counts
        )
        events = [
            counts.estimates(gram, empty_counts) for gram in extract_trigrams(text)
        ]
        score = sum(log10(model.weights[bucket][: len(p)] @ p) for bucket, p in events)
        n_in_vocab = sum(map(bool, unigram_counts))
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(events),
                n_in_vocab,
                total,
                base_score,
                score,
            )
        )

    def sort_key(row):
        return str(row[0]), row[2]

    result = model.scores().drop("perplexity").collect()
    for actual_row, expected_row in zip(
        sorted(result, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


def test_weights_match_reference_expectation_maximization(rows, counts, model):
    events = defaultdict(list)
    for text in (text for doc_id, text in rows if not is_held_out(doc_id)):
        doc_counts = ReferenceNgramCounts([text])
        for bucket, estimates in (
            counts.estimates(gram, doc_counts) for gram in extract_trigrams(text)
        ):
            events[bucket].append(estimates)
    assert len(events) > 8
    for bucket, estimates in events.items():
        estimates, weights = np.array(estimates), np.ones(len(estimates[0]))
        for _ in range(500):
            weighted_probs = estimates * weights
            weights = (weighted_probs / weighted_probs.sum(axis=1, keepdims=True)).sum(
                axis=0
            ) + 1
        assert model.weights[bucket][: len(weights)] == pytest.approx(
            weights / weights.sum(), abs=0.01
        )


def test_probabilities_sum_to_one_in_any_context(rows, counts, model):
    words = [gram[0] for gram in counts.ngrams if len(gram) == 1]
    empty_counts = ReferenceNgramCounts([])
    for context in [
        (BEGIN, BEGIN),
        extract_trigrams(rows[1][1])[3][:2],
        ("?", words[0]),
        ("?", "?"),
    ]:
        events = [
            counts.estimates((*context, word), empty_counts)
            for word in [*words, "unknown"]
        ]
        assert sum(model.weights[b][: len(p)] @ p for b, p in events) == pytest.approx(
            1
        )


def test_model_outperforms_unigram_baseline_on_held_out_texts(model):
    score, base_score = (
        model.scores()
        .filter("held_out")
        .agg(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert score > 0.8 * base_score


def test_empty_training_set_or_corpus(spark):
    untrained = fit_interpolated_model(table(spark, [(1, "a b")]), lit(True))
    assert [*map(tuple, untrained.scores().collect())] == [
        (1, True, 3, 0, 0, 0.0, 0.0, 1.0)
    ]
    assert fit_interpolated_model(table(spark, []), lit(False)).scores().collect() == []
