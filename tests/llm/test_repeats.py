import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantledger.llm.anchors import split_into_segments
from plantledger.llm.arrays import sizes_to_bounds
from plantledger.llm.induced_sort import build_permuted_lcp, build_suffix_array
from plantledger.llm.repeats import remove_repeats
from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, table


def brute_force(rows, window):
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        c[pos : pos + window] for _, c in contents for pos in range(len(c) - window + 1)
    )
    results = Counter()
    for doc_id, content in contents:
        removal_mask = bytearray(len(content))
        for pos in range(len(content) - window + 1):
            if window_counts[content[pos : pos + window]] > 1:
                removal_mask[pos : pos + window] = b"\x01" * window
        spans = tuple(match.span() for match in re.finditer(b"\x01+", removal_mask))
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results[doc_id, len(content), sum(removal_mask), spans, retained_bytes] += 1
    return results


def remove_repeats_with_spark(spark, rows, **options):
    result = remove_repeats(table(spark, rows), **options).collect()
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 5))
def test_suffix_array_and_lcp_match_brute_force(symbols, n_copies):
    text = [*symbols * n_copies, 0]
    suffix_array = build_suffix_array(np.array(text))
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    predecessors, permuted_lcp = build_permuted_lcp(np.array(text), suffix_array)
    assert predecessors[suffix_array[1:]].tolist() == suffix_array[:-1].tolist()
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert permuted_lcp[suffix_array].tolist() == [0, *expected_lcp]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=5), st.integers(1, 6))
def test_each_window_is_in_one_segment_and_repeats_share_an_anchor(texts, gram_size):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    segments = list(
        zip(
            *split_into_segments(
                data, sizes_to_bounds([*map(len, texts)]), 6, gram_size
            )
        )
    )
    covered = [
        (text_index, pos)
        for text_index, start, n, *_ in segments
        for pos in range(start, start + n)
    ]
    assert covered == [
        (n, pos) for n, text in enumerate(texts) for pos in range(len(text) - 5)
    ]
    anchor_by_window = {}
    for text_index, start, count, anchor, may_repeat in segments:
        windows = [
            texts[text_index][pos : pos + 6] for pos in range(start, start + count)
        ]
        assert may_repeat or len(set(windows)) == count
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )


def test_finds_exact_byte_spans_of_repeats_across_shards(scattered):
    generator = TextGenerator(2)
    passage = generator.text(60)
    duplicate_text = generator.text(120)
    full_window = "0123456789".join(map(str, range(30)))[:200]
    short_repeat = "é" + "-=".join("abcdefgh") * 9
    texts = [
        *(f"{generator.text(40)} {passage} {generator.text(40)}" for _ in range(5)),
        *[duplicate_text] * 4,
        duplicate_text.replace(".", "!", 1),
        *(f"{a}{full_window}{b}" for a, b in ["<>", "()"]),
        *(f"{a}{short_repeat[:198]}{b}" for a, b in ["<>", "()"]),
        *(full_window[:100], full_window[100:]),
        "ab" * 101,
        "cd" * 100 + "c",
        generator.text(45) * 2,
        generator.text(20_000) + passage,
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *[(None, generator.text(50))] * 2,
        (0, generator.text(50)),
    ]
    assert remove_repeats_with_spark(scattered, rows, shard_bytes=3000) == brute_force(
        rows, 200
    )


def test_splits_skewed_anchor_without_missing_repeats(spark):
    generator = TextGenerator(3)
    shared_passages = generator.text(4), generator.text(12)
    rows = [
        (n, f"{generator.text(6)}{shared_passages[n % 2]}{generator.text(6)}")
        for n in range(150)
    ]
    assert remove_repeats_with_spark(
        spark, rows, window=50, shard_bytes=400
    ) == brute_force(rows, 50)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_empty_table_or_texts_shorter_than_window(spark, rows):
    assert remove_repeats_with_spark(spark, rows) == brute_force(rows, 200)
