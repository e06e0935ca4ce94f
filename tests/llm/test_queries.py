"""Compare query results on the sample tables with reference implementations."""

import html
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plantledger.llm import queries
from plantledger.llm.word_cache import resolve_tokenizer_path
from tests.llm import test_repeats, test_secret_scan, test_simhash
from tests.llm.corpus import collect_multiset, sample_folder, spaced_words


def read(table_name, *columns, scale="sf0.001"):
    arrow_table = pq.read_table(
        f"{sample_folder(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def load_documents(scale="sf0.001"):
    return read("documents", "doc_id", "text", scale=scale)


def digest(content):
    return sha256(content).hexdigest()


def test_language_model_scores(spark):
    docs = {
        n: (crc32(b"%d" % n) % 7 == 2, [*spaced_words(text), ""])
        for n, text in load_documents()
    }
    counts = Counter(
        token for held_out, tokens in docs.values() if not held_out for token in tokens
    )
    result = queries.language_model_scores(spark, sample_folder())
    assert collect_multiset(result, *result.columns[:5]) == Counter(
        (
            n,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        for n, (held_out, tokens) in docs.items()
    )


def test_repeated_passages(spark):
    expected = test_repeats.brute_force(load_documents(), 200)
    assert collect_multiset(
        queries.repeated_passages(spark, sample_folder()), "*"
    ) == Counter(
        (*id_and_sizes, len(spans), digest(retained_bytes))
        for *id_and_sizes, spans, retained_bytes in expected
    )


def test_near_duplicates(spark):
    result = queries.near_duplicates(spark, sample_folder("sf0.01"))
    assert collect_multiset(result, "*") == test_simhash.brute_force(
        load_documents("sf0.01")
    )


def test_benchmark_contamination(spark):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(text) for (text,) in read("benchmark", "text", scale="sf0.01")]
    texts = [(n, normalize(text)) for n, text in load_documents("sf0.01")]
    result = queries.benchmark_contamination(spark, sample_folder("sf0.01"))
    assert collect_multiset(result, "doc_id", "contaminated") == Counter(
        (n, any(item in text for item in items)) for n, text in texts
    )


def test_piece_round_trip(spark):
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = [
        (n, model.encode(text, add_bos=True, add_eos=True))
        for n, text in load_documents()
    ]
    assert collect_multiset(
        queries.piece_round_trip(spark, sample_folder()), "*"
    ) == Counter(
        (n, len(ids), digest(np.array(ids, "<u4")), digest(model.decode(ids).encode()))
        for n, ids in encoded
    )


def test_nearest_embeddings(spark):
    ids, vectors = map(
        np.array, zip(*read("embeddings", "vec_id", "embedding", scale="sf0.1"))
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {
        (ids[query_index], neighbor_id)
        for query_index in np.flatnonzero(ids % 50 == 0)
        for neighbor_id in ids[np.argsort(-vectors @ vectors[query_index])[1:6]]
    }
    result = collect_multiset(
        queries.nearest_embeddings(spark, sample_folder("sf0.1")), "query_id", "vec_id"
    )
    assert len(result) == len(expected) and len(expected & set(result)) >= 0.98 * len(
        expected
    )


def test_token_file_index(spark):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    offset, expected = 0, Counter()
    for doc_id, text in sorted(load_documents()):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected[doc_id, offset, len(ids), crc32(ids)] += 1
        offset += len(ids)
    assert (
        collect_multiset(queries.token_file_index(spark, sample_folder()), "*")
        == expected
    )


def test_page_main_text(spark):
    def extract_article(page):
        inner_html = re.search("<article>(.*?)(</article>|$)", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    result = queries.page_main_text(spark, sample_folder("sf0.01"))
    assert collect_multiset(result, "page_id", "text") == Counter(
        (n, extract_article(page))
        for n, page in read("pages", "page_id", "html", scale="sf0.01")
    )


def test_secret_spans(spark):
    expected = Counter()
    for doc_id, text in load_documents("sf0.01"):
        spans = test_secret_scan.baseline_spans(text)
        kind_counts, serialized = Counter(span[0] for span in spans), ",".join(
            "%s:%d:%d" % s for s in spans
        )
        counts = [kind_counts[kind] for kind in ("assign", "access", "hex")]
        expected[doc_id, *counts, digest(serialized.encode())] = 1
    result = queries.secret_spans(spark, sample_folder("sf0.01"))
    assert collect_multiset(result, *result.columns[:5]) == expected


def test_toxicity_scores_on_held_out_labels(spark):
    labels = dict(read("labels", "doc_id", "toxic", scale="sf0.1"))
    result = queries.toxicity_scores(spark, sample_folder("sf0.1")).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in result)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in result if row.held_out
    )
    assert confusion_matrix[1, 1] >= 10 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )
