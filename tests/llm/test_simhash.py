from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from plantledger.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    collect_multiset,
    spaced_words,
    table,
)


def fingerprint(text, width=3):
    words = spaced_words(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    shingles = [" ".join(words[start : start + width]) for start in starts]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    unvisited, results = {simhash for _, simhash in fingerprints}, Counter()
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                candidate
                for candidate in unvisited
                if (member ^ candidate).bit_count() <= 3
            }
            unvisited -= neighbors
            group.extend(neighbors)
        members = [
            (doc_id, simhash) for doc_id, simhash in fingerprints if simhash in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        results.update(
            (doc_id, f"{simhash:016x}", min_doc_id) for doc_id, simhash in members
        )
    return results


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(4)
    base_words = generator.words(300)
    mutated_words = generator.words(900)
    texts = []
    for _ in range(150):
        pos = generator.random.randrange(300)
        texts.append(
            " ".join([*base_words[:pos], *generator.words(1), *base_words[pos + 1 :]])
        )
        mutated_words[3 * pos] = generator.words(1)[0]
        texts += [" ".join(mutated_words), generator.text(20)]
    return [
        *enumerate(texts),
        (700, texts[2].upper()),
        (701, generator.text(30_000)),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_brute_force_for_any_shingle_width(spark, width):
    generator = TextGenerator(5)
    repeated_word_texts = ["echo " * count for count in (254, 255, 256, 257, 70_000)]
    texts = [
        *repeated_word_texts,
        "\v A\t\r\nb\fC\xa0d\x1ce ",
        *map(generator.text, range(9)),
    ]
    texts += [text for _, text in EDGE_CASE_ROWS]
    doc_rows = [(f"text-{n}", text) for n, text in enumerate(texts)]
    fingerprints = compute_fingerprints(
        table(spark, doc_rows, "doc_id string, text string"), width
    )
    result = {row.doc_id: row.fingerprint % 2**64 for row in fingerprints.collect()}
    assert result == {doc_id: fingerprint(text, width) for doc_id, text in doc_rows}


def test_null_and_blank_texts_have_zero_fingerprint(spark):
    fingerprints = compute_fingerprints(table(spark, [(1, None), (1, ""), (2, " \n")]))
    assert collect_multiset(fingerprints, "doc_id", "fingerprint", "copies") == {
        (1, 0, 2): 1,
        (2, 0, 1): 1,
    }


@pytest.mark.parametrize(
    ("session", "block_limit"), [("scattered", 1024), ("spark", 12)]
)
def test_groups_match_brute_force_even_when_blocks_are_split(
    request, rows, session, block_limit
):
    docs = table(request.getfixturevalue(session), rows)
    expected = brute_force(rows)
    assert Counter(group_id for *_, group_id in expected).most_common(1)[0][1] > 80
    assert (
        collect_multiset(find_near_duplicate_groups(docs, block_limit=block_limit), "*")
        == expected
    )


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs = table(
        spark,
        [*EDGE_CASE_ROWS, (3, "A row WITHOUT any id"), (None, "no id in this group")],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [9001, 9004, 9005, 9006, 9007, 9007, -5, 3, None]
    assert collect_multiset(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []
