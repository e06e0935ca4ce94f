"""Store token ids in ORC files that support stripe-level scans and point lookups by document.

``<base_path>/tokens`` has one file per doc_id range, sorted ascending, with run-length encoded
integers. Every stripe has a row index with min/max doc_id statistics and a Bloom filter per row
group, so filters on doc_id skip most of the data. Stripes are independent, and Spark splits large
files at stripe boundaries. ``<base_path>/shards`` is written last and holds the global token offset
of each file.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from plantledger.llm.arrays import flatten_list_array, to_list_array
from plantledger.llm.byte_pairs import BytePairEncoder
from plantledger.llm.tasks import Columns, map_slices, scan_slices, sanitize_text
from plantledger.operators.layout import cluster_by_range

_TOKEN_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class OrcLayout:
    """ORC stripe size, row index stride, Bloom filter false positive rate and compression codec."""

    stripe_bytes: int = 16 << 20
    index_rows: int = 1_000
    bloom_error: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | float]:
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_rows,
            "orc.create.index": "true",
            "orc.row.index.stride": self.index_rows,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_error,
        }


def write_token_files(
    docs: DataFrame,
    base_path: str,
    tokenizer_path: str,
    end_id: int = 0,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids to a new directory in doc_id order.

    A null or empty text produces only ``end_id``. All rows are written, including duplicates. Null
    doc_ids sort first, and ties are broken by text hash. Other columns are ignored. Special token
    strings inside a text are encoded as the corresponding special tokens.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(BytePairEncoder(tokenizer_path))

    def encode_partition(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for batch in slices:
            ids, bounds = encoder.value.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            yield batch["doc_id"], offset + bounds[:-1], np.diff(bounds), to_list_array(
                ids, bounds
            )
            offset += len(ids)

    texts = docs.select("doc_id", sanitize_text()).withColumn("tie", xxhash64("text"))
    tokens = scan_slices(
        cluster_by_range(texts, ["doc_id", "tie"]).drop("tie"),
        encode_partition,
        _TOKEN_SCHEMA,
    )
    writer = tokens.withColumn("shard", spark_partition_id()).write.options(
        **layout.options()
    )
    writer.orc(f"{base_path}/tokens")

    # The unpartitioned window is safe: it sees one row per write task, regardless of corpus size.
    shard_sizes = (
        _read_tokens(spark, base_path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_offset.alias("tokens_before")).write.orc(
        f"{base_path}/shards"
    )


def _read_tokens(spark: SparkSession, base_path: str) -> DataFrame:
    return spark.read.schema(f"{_TOKEN_SCHEMA}, shard int").orc(f"{base_path}/tokens")


def read_token_files(spark: SparkSession, base_path: str) -> DataFrame:
    """Return doc_id, ``start`` (the document's global token offset), n_tokens and ids.

    Filters on doc_id are pushed down to the ORC indexes and Bloom filters.
    """
    shards = spark.read.schema("shard int, tokens_before long").orc(
        f"{base_path}/shards"
    )
    return (
        _read_tokens(spark, base_path)
        .join(broadcast(shards), "shard")
        .selectExpr("doc_id", "tokens_before + offset AS start", "n_tokens", "ids")
    )


def compute_token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""

    def checksum_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = flatten_list_array(batch["ids"])
        ids = ids.astype("<u4")
        checksums = [crc32(ids[start:end]) for start, end in pairwise(bounds.tolist())]
        return batch["doc_id"], batch["start"], batch["n_tokens"], checksums

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_slices(tokens, checksum_batch, schema, by="ids")
