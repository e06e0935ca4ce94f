"""Pipeline that filters, redacts and tokenizes raw documents into training data.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the corpus tables, and
processes the full output of the previous stage. Filtering and redaction stages preserve their input
columns, regardless of name, and empty input produces empty output.
"""

import argparse
import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from plantledger.llm.decontamination import drop_contaminated, find_leaks
from plantledger.llm.pieces import encode_pieces
from plantledger.llm.queries import PIECE_MODEL, read_table, find_secrets_by_source
from plantledger.llm.secret_scan import redact_secrets
from plantledger.llm.simhash import drop_near_duplicates
from plantledger.llm.tasks import store
from plantledger.llm.toxicity import drop_toxic, fit_toxicity_model
from plantledger.llm.word_cache import resolve_tokenizer_path
from plantledger.session import build_session
from plantledger.sources.files import Location
from plantledger.sources.scratch import scratch_scope, tracked_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute n_chars for the redacted rows only."""
    return redact_secrets(
        docs, find_secrets_by_source(docs), derived={"n_chars": length}
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, n_tokens and packed token ids for each row. Null text is treated as empty."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written to shared storage as Parquet and read back. It is deleted once
    the next stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dirs = []
    for _, stage in STAGES:
        with tracked_scratch() as stage_dirs:
            docs = store(stage(spark, docs, sf_dir))
        for scratch_dir in previous_dirs:
            scratch_dir.remove()
        previous_dirs = stage_dirs
    return docs


def _bind_target_to_source(target: Location, source: Location) -> None:
    """Record and verify the target's source, so a restart never reuses another source's output."""
    marker_file = target / "source.txt"
    if not marker_file.exists():
        marker_file.create_text(source.qualified())
    if (recorded_source := marker_file.read_text()) != source.qualified():
        raise ValueError(f"{target.path} holds the results of {recorded_source}")


def _write_atomically(rows: DataFrame, result: Location) -> None:
    temp_dir = Location(rows.sparkSession, f"{result.path}.{uuid4().hex}.draft")
    try:
        rows.write.parquet(temp_dir.path)
        temp_dir.move_to(result)
    finally:
        temp_dir.remove()


def publish(spark: SparkSession, source: str, target: str) -> dict[str, int]:
    """Write each stage's output to ``<target>/<name>.parquet`` and return the row counts.

    Outputs are committed atomically and never overwritten. A rerun resumes after the last existing
    output, so only the failed stage is recomputed and earlier outputs can be deleted. Outputs of
    the stages before ``secrets`` are not redacted.
    """
    _bind_target_to_source(Location(spark, target), Location(spark, source))
    outputs = {name: Location(spark, f"{target}/{name}.parquet") for name, _ in STAGES}
    inputs = [(source, "documents"), *((target, name) for name in outputs)]
    resume_index = max(
        (n for n, output in enumerate(outputs.values(), 1) if output.exists()),
        default=0,
    )
    for (name, stage), table in zip(STAGES[resume_index:], inputs[resume_index:]):
        with scratch_scope():
            _write_atomically(
                stage(spark, read_table(spark, *table), source), outputs[name]
            )
    existing_outputs = [name for name, output in outputs.items() if output.exists()]
    return {name: read_table(spark, target, name).count() for name in existing_outputs}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--source", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--target", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args(argv)
    print(json.dumps(publish(build_session(), args.source, args.target)))


if __name__ == "__main__":
    main()
