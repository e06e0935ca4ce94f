"""Tests for toxicity scoring. The offensive words are made-up placeholders."""

from math import exp, prod

import pytest

from plantledger.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, collect_multiset, table

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["Grobnak", "grobnaks", "zilfwit", "quorp"]


def generate_corpus(num_docs):
    """Return (doc_id, text, toxic_sentence) rows, with a toxic sentence in every fifth text."""
    generator, rows = TextGenerator(14), []
    for n in range(num_docs):
        toxic_sentence = f"{generator.text(4)[:-1]} {INSULTS[n % 4]}! " * (n % 5 == 0)
        rows.append(
            (
                n,
                f"{generator.text(n % 90 + 1)} {toxic_sentence}{generator.text(30)}",
                toxic_sentence,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(scattered):
    rows = generate_corpus(600)
    labels = [
        (n, int(bool(toxic_sentence) or n % 97 == 1)) for n, _, toxic_sentence in rows
    ]
    labels += [(0, 0), (2, None), (3, 7), (None, 1), (9001, 0), (77_777, 1)]
    docs = table(scattered, [*(row[:2] for row in rows), *EDGE_CASE_ROWS])
    return fit_toxicity_model(docs, scattered.createDataFrame(labels, LABEL_SCHEMA))


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    rows = generate_corpus(900)[600:]
    scored_rows = sorted(
        score_toxicity(table(spark, [row[:2] for row in rows]), model).collect()
    )
    for (_, text, toxic_sentence), row in zip(rows, scored_rows, strict=True):
        assert (row.score >= 0.5) == bool(toxic_sentence)
        assert "".join(text[s.start : s.end] for s in row.offending) == toxic_sentence


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    row = score_toxicity(
        table(spark, [(1, "É quorp.\nFine. Grobnakish!")]), model
    ).first()
    assert [(s.start, s.end) for s in row.offending] == [(0, 9), (15, 26)]
    prob_all_clean = prod(1 - sentence.score for sentence in row.offending)
    assert 1 - row.score == pytest.approx(exp(-model.leak) * prob_all_clean)


def test_document_length_causes_no_false_positives_or_negatives(spark, model):
    long_text = TextGenerator(14).text(100_000)
    clean_rows = [*EDGE_CASE_ROWS, (1, long_text)]
    docs = table(
        spark, [*clean_rows, (1, f"{long_text} Zilfwit."), *[(None, "quorp")] * 2]
    )
    assert collect_multiset(drop_toxic(docs, model), "*") == collect_multiset(
        table(spark, clean_rows), "*"
    )


def test_toxic_word_in_long_clean_texts_does_not_weaken_other_features(spark):
    generator = TextGenerator(15)
    doc_specs = [(30, "", 0)] * 12 + [(30, "Quorp.", 1), (30, "Zilfwit.", 1)] * 2
    doc_specs = [*doc_specs * 20, *[(1500, "Quorp.", 0)] * 10]
    rows = [
        (n, f"{generator.text(size)} {suffix}", toxic)
        for n, (size, suffix, toxic) in enumerate(doc_specs)
    ]
    labeled_df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    long_text = generator.text(50_000)
    texts = ["Quorp.", f"{long_text} Quorp.", "Zilfwit.", f"{long_text} Zilfwit."]
    scored_df = score_toxicity(
        table(spark, [*enumerate(texts)]), fit_toxicity_model(labeled_df, labeled_df)
    )
    assert [row.score >= 0.5 for row in sorted(scored_df.collect())] == [
        True,
        False,
        True,
        True,
    ]


def test_edge_case_scores_equal_leak_probability(spark, model):
    scores = [
        row.score
        for row in score_toxicity(table(spark, EDGE_CASE_ROWS), model).collect()
    ]
    assert scores == pytest.approx([1 - exp(-model.leak)] * len(EDGE_CASE_ROWS))


def test_training_sample_respects_byte_limit(spark):
    docs = table(spark, [(1, "quorp " * 9)])
    labels = spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    for limit, expected_score in [(1000, 0.6), (10, 1 / 3)]:
        model = fit_toxicity_model(docs, labels, TrainingConfig(sample_bytes=limit))
        assert score_toxicity(docs, model).first().score == pytest.approx(
            expected_score, abs=1e-4
        )


def test_empty_tables(spark):
    model = fit_toxicity_model(
        table(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert score_toxicity(table(spark, []), model).collect() == []
