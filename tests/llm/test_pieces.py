from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from plantledger.llm import word_cache
from plantledger.llm.arrays import sizes_to_bounds
from plantledger.llm.piece_model import PieceModel
from plantledger.llm.pieces import decode_pieces, encode_pieces
from plantledger.llm.queries import PIECE_MODEL
from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, collect_multiset, table

MODEL_FILE = word_cache.resolve_tokenizer_path(PIECE_MODEL)
TEXTS = st.text() | st.text("aeinrst ") | st.text(" ▁\n\r;)-=*.é0a", max_size=80)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_FILE)


@pytest.fixture(scope="module")
def model():
    return PieceModel(MODEL_FILE)


def encode_to_lists(model, texts):
    ids, bounds = model.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])]


@settings(deadline=None, max_examples=400)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_backtracking_encoder_matches_sentencepiece(model, library, texts):
    assert encode_to_lists(model, texts) == library.encode(texts)


def test_merge_tie_breaking_matches_sentencepiece(model, library):
    patterns = [" ", "-", "a", "ab"]
    texts = [
        f"{pattern * n}{suffix}"
        for pattern in patterns
        for n in range(70)
        for suffix in "x "
    ]
    assert encode_to_lists(model, texts) == library.encode(texts)


def test_full_cache_does_not_affect_encoding(model, library, monkeypatch):
    monkeypatch.setattr(word_cache, "_CAPACITY_BYTES", 5000)
    generator = TextGenerator(9)
    for text in (generator.text(100) for _ in range(5)):
        assert encode_to_lists(model, [text]) == library.encode([text])


@settings(deadline=None, max_examples=400)
@given(
    rows=st.lists(
        st.lists(
            st.integers(0, 300)
            | st.integers(0, 31_999)
            | st.sampled_from([1, 2, 28_705])
        ),
        min_size=1,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, rows):
    ids = np.array([token_id for row in rows for token_id in row], np.int32)
    assert model.decode(ids, sizes_to_bounds([*map(len, rows)])) == [
        library.decode(row) for row in rows
    ]


def test_document_round_trip(spark, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, TextGenerator(10).text(50_000)),
        (2, "<s> <0x41> </s>"),
    ]
    encoded = [
        (n, library.encode(text or "", add_bos=True, add_eos=True)) for n, text in rows
    ]
    expected_texts = Counter((n, library.decode(ids)) for n, ids in encoded)
    result = encode_pieces(table(spark, rows), MODEL_FILE, round_trip=True)
    expected_packed = Counter(
        (n, len(ids), np.array(ids, "<u4").tobytes()) for n, ids in encoded
    )
    assert collect_multiset(result, "doc_id", "n_tokens", "ids") == expected_packed
    assert (
        collect_multiset(result, "doc_id", "decoded")
        == collect_multiset(decode_pieces(result, MODEL_FILE), "*")
        == expected_texts
    )


def test_empty_table_and_null_ids(spark):
    assert encode_pieces(table(spark, []), MODEL_FILE).collect() == []
    null_ids = spark.createDataFrame([(1, None)], "doc_id long, ids binary")
    assert collect_multiset(decode_pieces(null_ids, MODEL_FILE), "*") == {(1, ""): 1}
