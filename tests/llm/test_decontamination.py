from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plantledger.llm.decontamination import (
    LeakSearchConfig,
    weighted_lcs,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
)
from plantledger.llm.latent_space import fit_latent_space, hash_words, hashes_to_terms
from plantledger.llm.words import tokenize_alphanumeric
from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, collect_multiset, table

ITEM_SCHEMA = "item_id long, text string"


@given(*[st.lists(st.integers(1, 4), max_size=12)] * 2)
def test_weighted_lcs_matches_recursive_definition(item, text):
    @cache
    def lcs(i, j):
        if i == len(item) or j == len(text):
            return 0
        match_score = lcs(i + 1, j + 1) + item[i] * (item[i] == text[j])
        return max(lcs(i + 1, j), lcs(i, j + 1), match_score)

    assert weighted_lcs(np.array(item), np.array(item), np.array(text)) == lcs(0, 0)


def test_randomized_svd_approximates_exact_svd(spark):
    generator = TextGenerator(5, vocabulary=120)
    datasets = [[generator.text(30) for _ in range(count)] for count in (300, 20)]
    hashed = (zip(hash_words(pa.array(texts)).to_pylist()) for texts in datasets)
    corpus, benchmark = (spark.createDataFrame(rows, "words binary") for rows in hashed)
    space = fit_latent_space(corpus, benchmark, rank=10, power_iterations=3, seed=0)

    matrix = []
    for texts in datasets:
        for text in texts:
            terms = np.unique(
                hashes_to_terms(tokenize_alphanumeric(pa.array([text])).hashes())
            )
            weights = space.weights.of_term[terms]
            columns = space.weights.column[terms]
            row = np.bincount(
                columns[columns >= 0], weights[columns >= 0], len(space.basis)
            )
            matrix.append(row / np.linalg.norm(weights) / len(texts) ** 0.5)
    _, singular_values, right_vectors = np.linalg.svd(np.array(matrix))
    assert space.singular_values == pytest.approx(singular_values[:10], rel=0.01)
    assert abs(right_vectors[0] @ space.basis[:, 0]) == pytest.approx(1, abs=1e-3)


@pytest.fixture(scope="module")
def planted():
    """Return benchmark items and documents, where document n leaks item n for n < 8."""
    generator = TextGenerator(6)
    items = [
        generator.words(count) for count in [15, 40, 40, 40, 40, 300, 20, 9, *[30] * 80]
    ]
    leaks = [
        items[0],
        [f"{word.upper()},\n" for word in items[1]],
        [word if n % 4 else generator.words(1)[0] for n, word in enumerate(items[2])],
        [
            f"{word} {generator.words(1)[0]}" if n % 3 == 0 else word
            for n, word in enumerate(items[3])
        ],
        [*items[4][20:], *items[4][:20]],
        items[5],
        [*generator.words(30_000), *items[6]],
        items[7],
    ]
    texts = [
        " ".join([*generator.words(50 + 3 * n), *leak]) for n, leak in enumerate(leaks)
    ]
    texts += [
        " ".join([*generator.words(40), *item[:5], *generator.words(40)])
        for item in items[8:]
    ]
    texts += [generator.text(200) for _ in range(200)]
    return [(n, " ".join(item)) for n, item in enumerate(items)], [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(rank=40, block_passages=45)]
)
def test_finds_copied_and_reworded_items_without_false_positives(
    scattered, planted, search
):
    items, rows = planted
    items = [*items, items[0], (500, None), (501, ""), (502, "One")]
    leaks = find_leaks(
        table(scattered, rows), table(scattered, items, ITEM_SCHEMA), search=search
    )
    assert collect_multiset(leaks, "doc_id", "item_id") == {(n, n): 1 for n in range(8)}


def test_flags_partial_question_only_with_its_answer(spark):
    question = [f"term{n}" for n in range(20)]
    partial = " ".join(question[:11])
    docs = table(
        spark, [(1, f"{partial}? It is Forty-Two."), (2, f"{partial}? Nobody knows.")]
    )
    items = table(
        spark, [(7, " ".join(question), "forty two")], f"{ITEM_SCHEMA}, solution string"
    )
    assert collect_multiset(find_leaks(docs, items, answer="solution"), "doc_id") == {
        (1,): 1
    }


def test_finds_item_surrounded_by_repeated_word(spark):
    generator = TextGenerator(9)
    item = generator.words(15)
    reworded = [*item[:7], "other", *item[8:]]
    leaks = [
        ["ha"] * n + words + ["ha"] * 40
        for n in range(40, 56)
        for words in (item, reworded)
    ]
    texts = [*map(" ".join, leaks), *(generator.text(200) for _ in range(300))]
    items = table(spark, [(0, " ".join(item))], ITEM_SCHEMA)
    result = find_leaks(table(spark, list(enumerate(texts))), items)
    assert collect_multiset(result, "doc_id") == {(n,): 1 for n in range(len(leaks))}


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(block_passages=4)]
)
def test_flags_long_excerpt_regardless_of_item_coverage(spark, search):
    generator = TextGenerator(10)
    item = [*generator.words(150), *["ha"] * 20, *generator.words(130)]
    leaks = [item[:25], item[20:140], item[58:71], item[280:293]]
    non_leaks = [item[58:70], item[150:170]]
    texts = [
        f"{generator.text(50)} x {' '.join(excerpt)} x {generator.text(50)}"
        for excerpt in leaks + non_leaks
    ]
    texts += [generator.text(200) for _ in range(100)]
    items = table(spark, [(0, " ".join(item))], ITEM_SCHEMA)
    result = find_leaks(table(spark, list(enumerate(texts))), items, search=search)
    assert collect_multiset(result, "doc_id") == {(n,): 1 for n in range(len(leaks))}


def test_finds_verbatim_item_regardless_of_cosine_threshold(spark):
    generator = TextGenerator(11)
    items = [(count, generator.text(count)) for count in (8, 12, 13, 100)]
    docs = table(spark, [(n, f"{generator.text(70)} {item}") for n, item in items])
    result = find_leaks(
        docs,
        table(spark, items, ITEM_SCHEMA),
        search=LeakSearchConfig(min_cosine=np.inf),
    )
    assert collect_multiset(result, "doc_id", "item_id", "cosine") == {
        (n, n, None): 1 for n, _ in items
    }


@pytest.mark.parametrize("long_items", [0, 3])
def test_flags_short_verbatim_item_only_if_rare_or_answered(spark, long_items):
    generator = TextGenerator(12)
    items = [
        (0, "Who mapped Zorvath's quellic moons?", None),
        (1, "What is it?", "A blue snerk"),
    ]
    items += [(10 + n, generator.text(30), None) for n in range(long_items)]
    texts = [
        f"{generator.text(70)} WHO mapped Zorvath's, quellic moons",
        f"What is it? A blue snerk. {generator.text(70)}",
        "Who mapped the moons? Zorvath's quellic aunt.",
        "It is what? A blue snerk.",
        *(f"{generator.text(40)} What is it?" for _ in range(200)),
    ]
    benchmark = table(spark, items, f"{ITEM_SCHEMA}, solution string")
    result = find_leaks(
        table(spark, list(enumerate(texts))), benchmark, answer="solution"
    )
    assert collect_multiset(result, "doc_id", "item_id") == {(0, 0): 1, (1, 1): 1}


def test_rows_with_duplicate_or_null_ids_are_flagged_independently(spark):
    item = TextGenerator(7).text(20)
    docs = table(spark, [*EDGE_CASE_ROWS, (None, item), (9007, item), (9007, item)])
    leaks = find_leaks(docs, table(spark, [(4, item), (3, item)], ITEM_SCHEMA))
    report = build_contamination_report(docs, leaks)
    assert report.count() == len(EDGE_CASE_ROWS) + 3
    flagged = collect_multiset(
        report.filter("contaminated"), "doc_id", "n_items", "item_id"
    )
    assert flagged == {(None, 2, 3): 1, (9007, 2, 3): 2}
    assert collect_multiset(drop_contaminated(docs, leaks), "*") == collect_multiset(
        table(spark, EDGE_CASE_ROWS), "*"
    )


def test_empty_corpus_or_benchmark(spark):
    rows = [(1, TextGenerator(8).text(20))]
    assert find_leaks(table(spark, []), table(spark, rows, ITEM_SCHEMA)).collect() == []
    assert find_leaks(table(spark, rows), table(spark, [], ITEM_SCHEMA)).collect() == []
