from collections import Counter
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from plantledger.llm.byte_pairs import BytePairEncoder
from plantledger.llm.queries import BYTE_TOKENIZER
from plantledger.llm.token_files import (
    OrcLayout,
    read_token_files,
    compute_token_checksums,
    write_token_files,
)
from plantledger.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, collect_multiset, table

TOKENIZER_FILE = resolve_tokenizer_path(BYTE_TOKENIZER)
TEXT_FRAGMENTS = [*" \n\t  　\x85\x1c.,!'é7語", "s", "ll", "the", "<|endoftext|>"]
TEXTS = st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(TOKENIZER_FILE)


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        *map(library, texts)
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(resolve_tokenizer_path("word_bpe_49k.json"))


def test_token_files_contain_all_ids_in_order(scattered, library, tmp_path):
    generator = TextGenerator(11)
    rows = [
        *((n * 37 % 101, generator.text(n)) for n in range(101)),
        (200, generator.text(30_000)),
    ]
    rows += EDGE_CASE_ROWS
    write_token_files(table(scattered, rows), str(tmp_path), TOKENIZER_FILE)
    tokens_df = read_token_files(scattered, str(tmp_path))
    actual = tokens_df.orderBy("start").collect()

    assert len(list(tmp_path.glob("tokens/*.orc"))) > 1
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *sorted_doc_ids]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    expected = [(doc_id, *library(text), 0) for doc_id, text in rows]
    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(expected)
    checksums = Counter(
        (n, len(ids), crc32(np.array(ids, "<u4"))) for n, *ids in expected
    )
    assert (
        collect_multiset(
            compute_token_checksums(tokens_df), "doc_id", "n_tokens", "ids_crc32"
        )
        == checksums
    )


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory):
    """Return the path of a multi-stripe ORC file containing the even doc IDs below 40,000."""
    output_dir = tmp_path_factory.mktemp("striped")
    docs = spark.range(20_000).selectExpr("2 * id AS doc_id", "md5(string(id)) AS text")
    layout = OrcLayout(stripe_bytes=64 << 10, bloom_error=0.0001)
    write_token_files(docs, str(output_dir), TOKENIZER_FILE, layout=layout)
    return max(output_dir.glob("tokens/*.orc"), key=lambda path: path.stat().st_size)


def test_orc_stripes_are_read_by_multiple_tasks(spark, striped):
    orc_file = orc.ORCFile(striped)
    assert (
        orc_file.nstripes > 2
        and orc_file.file_version == "0.12"
        and orc_file.row_index_stride == 1000
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    partition_counts = (
        session.read.orc(str(striped)).groupBy(spark_partition_id()).count().collect()
    )
    assert (
        len(partition_counts) > 2
        and sum(count for _, count in partition_counts) == orc_file.nrows
    )


def test_row_indexes_and_bloom_filters_prune_row_groups(spark, striped):
    def count_matched_and_scanned(doc_id):
        df = spark.read.orc(str(striped)).filter(col("doc_id") == doc_id)
        num_matched = len(df.collect())
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return num_matched, scan.metrics().apply("numOutputRows").value()

    existing_id = orc.ORCFile(striped).read(["doc_id"])["doc_id"][1500].as_py()
    num_matched, num_scanned = count_matched_and_scanned(existing_id)
    assert num_matched == 1 and num_scanned <= 1000
    assert count_matched_and_scanned(existing_id + 1) == (0, 0)


def test_empty_table(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), TOKENIZER_FILE)
    assert (
        compute_token_checksums(read_token_files(spark, str(tmp_path))).collect() == []
    )
