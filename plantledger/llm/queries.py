"""Queries that run the corpus operators with production parameters, each taking (spark, source).

``source`` is a directory containing ``<table>.parquet`` for documents, labels, benchmark, pages and
embeddings. Where an operator returns text or token ids, the query reports their sizes and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from plantledger.llm.decontamination import build_contamination_report, find_leaks
from plantledger.llm.interpolation import fit_interpolated_model
from plantledger.llm.main_text import extract_main_text
from plantledger.llm.neighbors import build_bit_index
from plantledger.llm.pieces import encode_pieces
from plantledger.llm.repeats import remove_repeats
from plantledger.llm.secret_scan import (
    BASE_KINDS,
    find_secrets,
    collect_secrets_per_document,
)
from plantledger.llm.simhash import find_near_duplicate_groups
from plantledger.llm.token_files import (
    read_token_files,
    compute_token_checksums,
    write_token_files,
)
from plantledger.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from plantledger.llm.word_cache import resolve_tokenizer_path
from plantledger.sources.scratch import scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Check fold membership using a deterministic hash of doc_id. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _is_toxicity_test() -> Column:
    return _in_fold(5, 0)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out the labels of one fifth of the ids for testing."""
    return fit_toxicity_model(docs, labels.filter(~_is_toxicity_test()))


def find_secrets_by_source(docs: DataFrame) -> DataFrame:
    """Scan for secrets, treating each document as its own repository, owned by its source."""
    return find_secrets(docs, repository=col("doc_id"), owner=col("source"))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 6/7 of the corpus."""
    return fit_interpolated_model(
        read_table(spark, source, "documents"), _in_fold(7, 2)
    ).scores()


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each document after removing duplicate substrings of at least 200 bytes."""
    return remove_repeats(read_table(spark, source, "documents"), window=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its group of exact and near duplicates."""
    docs = read_table(spark, source, "documents")
    return find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document contains a benchmark item and, if so, which."""
    docs = read_table(spark, source, "documents")
    return build_contamination_report(
        docs, find_leaks(docs, read_table(spark, source, "benchmark"))
    )


def piece_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and decoded text."""
    docs = read_table(spark, source, "documents")
    return encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL, tokenizers), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbors of each vec_id divisible by 50."""
    vectors = read_table(spark, source, "embeddings")
    return build_bit_index(vectors).search(vectors.filter(col("vec_id") % 50 == 0), k=5)


def token_file_index(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's location and checksum."""
    output_dir = scratch_folder(spark).path
    docs = read_table(spark, source, "documents")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers), end_id=0
    )
    return compute_token_checksums(read_token_files(spark, output_dir))


def page_main_text(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    return extract_main_text(read_table(spark, source, "pages"))


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts by kind and ownership verdict."""

    def count_secrets(field: str, value: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret[field] == value)
        return size(matches).cast("long").alias(f"n_{value}")

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    docs = read_table(spark, source, "documents")
    base_secrets = F.filter("secrets", lambda secret: secret["kind"].isin(BASE_KINDS))
    return collect_secrets_per_document(docs, find_secrets_by_source(docs)).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in BASE_KINDS),
        sha2(format_spans(base_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("verdict", "live"),
        count_secrets("verdict", "example"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity and offending sentences, training on 4/5 of the labels."""
    docs = read_table(spark, source, "documents")
    return score_toxicity(
        docs, train_toxicity_model(docs, read_table(spark, source, "labels"))
    ).select(
        "doc_id",
        _is_toxicity_test().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )
