"""Tests for the corpus pipeline. All documents, toxic terms and credentials are synthetic."""

import json
from zlib import crc32

import pytest
from pyspark.sql.functions import assert_true, col, isnull, lit

import corpus_pipeline
from plantledger.llm.pieces import decode_pieces
from plantledger.llm.queries import PIECE_MODEL
from plantledger.llm.word_cache import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, collect_multiset, table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, documents=(), labels=(), benchmark=()):
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in documents
    ]
    tables = {
        "documents": table(spark, rows, DOCUMENT_SCHEMA),
        "labels": spark.createDataFrame(list(labels), "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            list(benchmark), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    generator = TextGenerator(15)
    item = generator.text(30)
    clean_rows = [(n, generator.text(60)) for n in range(100)]
    toxic_rows = [(n, f"{generator.text(30)} Quorp!") for n in range(100, 120)]
    dirty_rows = [
        (200, clean_rows[0][1].replace(" ", "\n")),
        (201, f"{generator.text(30)} {item}"),
        (202, "Log in with password=q8Zr2LmX0vTb today"),
    ]
    labels = [(n, int(n >= 100)) for n in range(115)]
    documents = [*clean_rows, *toxic_rows, *dirty_rows, *EDGE_CASE_ROWS]
    data_dir = write_tables(spark, tmp_path, documents, labels, [(0, item)])

    texts = decode_pieces(
        corpus_pipeline.run(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    )
    edge_cases = [
        (doc_id, text.replace("▁", " "))
        for doc_id, text in EDGE_CASE_ROWS
        if text and text.strip()
    ]
    expected = [
        *clean_rows,
        *edge_cases,
        (9001, ""),
        (202, "Log in with password=[REDACTED] today"),
    ]
    assert collect_multiset(texts, "*") == dict.fromkeys(expected, 1)


def test_toxicity_filter_trains_on_all_folds(spark, tmp_path):
    generator = TextGenerator(16)
    clean_rows = [(n, generator.text(60)) for n in range(100)]
    fold_zero_ids = [n for n in range(100, 300) if crc32(str(n).encode()) % 5 == 0]
    toxic_rows = [(n, f"{generator.text(30)} Quorp!") for n in fold_zero_ids[:20]]
    labels = [(n, int(n >= 100)) for n, _ in [*clean_rows, *toxic_rows]]
    data_dir = write_tables(spark, tmp_path, [*clean_rows, *toxic_rows], labels)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    filtered = corpus_pipeline.remove_toxic(spark, docs, data_dir)
    assert collect_multiset(filtered, "doc_id", "text") == dict.fromkeys(clean_rows, 1)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_tables_pass_through(spark, tmp_path, name, stage):
    docs = table(spark, [], DOCUMENT_SCHEMA)
    result = stage(spark, docs, write_tables(spark, tmp_path))
    assert result.collect() == []
    assert result.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]


def test_restart_reruns_only_failed_stage(spark, tmp_path, monkeypatch, capsys):
    source = write_tables(spark, tmp_path / "source", [(n, "text") for n in range(10)])
    target, calls = tmp_path / "target", []

    def keep_even_ids(spark, docs, sf_dir):
        calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def keep_low_ids(spark, docs, sf_dir):
        calls.append("low")
        should_succeed = lit(calls.count("low") > 1) | (col("doc_id") != 4)
        return docs.filter("doc_id < 5").filter(
            isnull(assert_true(should_succeed, "disk lost"))
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", keep_even_ids), ("low", keep_low_ids)]
    )
    with pytest.raises(Exception, match="disk lost"):
        corpus_pipeline.publish(spark, source, str(target))
    assert [path.name for path in target.glob("*.parquet*")] == ["even.parquet"]

    for _ in range(2):
        corpus_pipeline.main(["--source", source, "--target", str(target)])
        assert json.loads(capsys.readouterr().out) == {"even": 5, "low": 3}
    assert calls == ["even", "low", "low"]

    with pytest.raises(ValueError, match="holds the results of"):
        corpus_pipeline.publish(spark, str(tmp_path / "another"), str(target))


def test_resume_requires_only_latest_checkpoint(spark, tmp_path):
    table(spark, [(1, "one"), (2, None)]).write.parquet(f"{tmp_path}/secrets.parquet")
    counts = corpus_pipeline.publish(spark, f"{tmp_path}/unread", str(tmp_path))
    assert counts == {"secrets": 2, "sentencepiece": 2}
