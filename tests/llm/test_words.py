import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from plantledger.llm import words
from plantledger.llm.arrays import pack, unpack
from plantledger.llm.tasks import map_slices
from tests.llm.corpus import spaced_words


def decode_words(tokens):
    decoded = [
        tokens.data[offset : offset + n].decode()
        for offset, n in zip(tokens.starts, tokens.lengths)
    ]
    return [decoded[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])]


@given(st.lists(st.text("aB É\n\x0b\x1f ", max_size=30), min_size=1))
def test_tokenize_whitespace_respects_document_boundaries(texts):
    assert decode_words(words.tokenize_whitespace(pa.array(texts))) == [
        *map(spaced_words, texts)
    ]


@given(st.lists(st.text("aB É,_7—“\n", max_size=30), min_size=1))
def test_tokenize_alphanumeric_ignores_case_and_punctuation(texts):
    expected = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    assert decode_words(words.tokenize_alphanumeric(pa.array(texts))) == expected


def test_each_ideograph_is_a_separate_token():
    assert decode_words(words.tokenize_alphanumeric(pa.array(["a日本。b"]))) == [
        ["a", "日", "本", "b"]
    ]


def test_word_hashes_depend_on_every_byte_and_ignore_context():
    distinct_words = [
        "a" * pos + "b" + "a" * (n - pos) for n in range(50) for pos in range(n + 1)
    ]
    hashes = words.tokenize_whitespace(
        pa.array([" ".join(distinct_words), "\n".join(distinct_words)])
    ).hashes()
    first, second = hashes.reshape(2, -1)
    assert len(set(first)) == len(distinct_words) and (first == second).all()


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.uint64))).tolist() == values


def test_map_slices_respects_size_limit_and_preserves_all_rows(spark):
    texts = spark.range(1000, numPartitions=2).selectExpr("repeat('x', 968) AS text")
    sizes = map_slices(
        texts, lambda batch: [[len(batch)]], "size long", limit=30_000
    ).collect()
    assert sorted(row.size for row in sizes) == [20] * 2 + [30] * 32
