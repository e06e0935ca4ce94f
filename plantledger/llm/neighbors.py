"""Cosine nearest-neighbor search using randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each unit vector's residual from the centroid is randomly rotated and quantized to its sign bits.
With three correction factors, those bits give an unbiased estimate of any inner product and an
error bound. Exact similarities are computed only for candidates that the bound cannot prune.

Both the queries and the index are distributed and partitioned into blocks. Each pair of blocks is
processed by one task, which returns a few candidates per query.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
)

from plantledger.llm.arrays import to_binary_array, flatten_list_array, to_byte_buffers
from plantledger.llm.tasks import Columns, map_cogroups, map_slices, store
from plantledger.operators.ranking import max_row_per_key, top_n_per_key

_VALUE_BATCH_SIZE = 1 << 20
_QUERY_BATCH_SIZE = 2048
_CODE_SCHEMA = "code binary, scale float, shift float, error float"
_TILE_KEYS = ["index_block", "query_block"]


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return vec_id and embedding for rows with an id and a finite, nonzero vector without nulls.

    Float embeddings stay single precision, halving storage and shuffle size. Other numeric types
    are cast to double.
    """
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(embedding, lambda value: F.abs(value) < float("inf"))
    return vectors.filter(
        isnotnull("vec_id") & is_finite & exists(embedding, lambda value: value != 0)
    ).select(col("vec_id").cast("long"), embedding.alias("embedding"))


def _to_scaled_matrix(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors, each scaled by a power of two so squaring cannot overflow, and their norms."""
    vectors = (
        flatten_list_array(rows["embedding"])[0]
        .reshape(len(rows), -1)
        .astype(float, copy=False)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _to_unit_vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    vectors, norms = _to_scaled_matrix(rows)
    return vectors / norms[:, None]


@dataclass(frozen=True)
class Quantizer:
    """Encodes unit vectors as binary codes of length ``bits`` and estimates similarities from them."""

    centroid: np.ndarray
    bits: int
    seed: int

    @cached_property
    def _rotation(self) -> np.ndarray:
        """The submatrix of a random rotation that acts on vectors zero-padded to ``bits`` dimensions."""
        gaussian = np.random.default_rng(self.seed).normal(
            size=(self.bits, len(self.centroid))
        )
        return np.linalg.qr(gaussian).Q.T.astype(np.float32)

    def _rotated(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors - self.centroid).astype(np.float32) @ self._rotation

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the packed sign bits and their scale, shift and error correction factors."""
        rotated = self._rotated(unit_vectors).astype(float)
        squared_norms = (rotated**2).sum(axis=1)
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        error = np.sqrt(
            np.maximum(self.bits * scale**2 - squared_norms, 0) / (self.bits - 1)
        )
        shift = (unit_vectors - self.centroid) @ self.centroid
        corrections = (factor.astype(np.float32) for factor in (scale, shift, error))
        return np.packbits(rotated > 0, axis=1), *corrections

    def estimate(
        self, unit_queries: np.ndarray, codes: np.ndarray, *corrections: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated cosine similarity and its standard error for each query-code pair."""
        scale, shift, error = corrections
        rotated = self._rotated(unit_queries)
        set_bit_sums = rotated @ np.unpackbits(codes, axis=1).T.astype(np.float32)
        signed_sums = 2 * set_bit_sums - rotated.sum(axis=1, keepdims=True)
        centroid_dots = (unit_queries @ self.centroid).astype(np.float32)[:, None]
        errors = np.linalg.norm(rotated, axis=1, keepdims=True) * error
        return signed_sums * scale + shift + centroid_dots, errors + np.float32(1e-6)


def _search_block(
    rows: pa.Table, queries: pa.Table, quantizer: Quantizer, k: int, confidence: float
) -> Columns:
    """Scan one index block and return each query's top k neighbors with their exact scores."""
    (vectors, norms), (query_vectors, query_norms) = _to_scaled_matrix(
        rows
    ), _to_scaled_matrix(queries)
    ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    codes = to_byte_buffers(rows["code"])[0].reshape(len(rows), -1)
    code_columns = [
        codes,
        *(rows[name].to_numpy() for name in ("scale", "shift", "error")),
    ]
    unit_queries = query_vectors / query_norms[:, None]
    top_scores = np.full((len(queries), k), -np.inf)
    top_ids = np.zeros((len(queries), k), np.int64)

    # Scan in ascending id order so that ties go to the smaller id.
    batches = np.array_split(
        np.argsort(ids), -(-len(rows) * len(queries) // _VALUE_BATCH_SIZE)
    )
    for batch in filter(len, batches):
        estimates, errors = quantizer.estimate(
            unit_queries, *(column[batch] for column in code_columns)
        )
        errors *= confidence
        is_not_self = query_ids[:, None] != ids[batch]
        lower_bounds = np.where(is_not_self, estimates - errors, -np.inf)
        threshold = np.partition(
            np.hstack([top_scores.astype(np.float32), lower_bounds]), -k
        )[:, [-k]]
        candidate_pairs = np.flatnonzero(
            is_not_self & (estimates + errors >= threshold)
        )

        exact_scores = np.full(estimates.shape, -np.inf)
        step = _VALUE_BATCH_SIZE // vectors.shape[1] + 1
        for offset in range(0, len(candidate_pairs), step):
            query_idx, row_idx = np.divmod(
                candidate_pairs[offset : offset + step], len(batch)
            )
            dot_products = (query_vectors[query_idx] * vectors[batch[row_idx]]).sum(
                axis=1
            )
            exact_scores[query_idx, row_idx] = dot_products / (
                query_norms[query_idx] * norms[batch[row_idx]]
            )

        improved = np.flatnonzero(exact_scores.max(axis=1) > top_scores[:, -1])
        merged_scores = np.hstack([top_scores[improved], exact_scores[improved]])
        merged_ids = np.hstack(
            [top_ids[improved], np.tile(ids[batch], (len(improved), 1))]
        )
        order = np.argsort(-merged_scores, kind="stable")[:, :k]
        top_scores[improved] = np.take_along_axis(merged_scores, order, axis=1)
        top_ids[improved] = np.take_along_axis(merged_ids, order, axis=1)

    is_found = top_scores > -np.inf
    return query_ids[np.nonzero(is_found)[0]], top_ids[is_found], top_scores[is_found]


def _search_tile(
    rows: pa.Table, queries: pa.Table, quantizer: Quantizer, k: int, confidence: float
) -> Columns:
    results = [
        _search_block(
            rows, queries.slice(offset, _QUERY_BATCH_SIZE), quantizer, k, confidence
        )
        for offset in range(0, len(queries), _QUERY_BATCH_SIZE)
    ]
    return [np.concatenate(column) for column in zip(*results)]


def _with_distribution_key(rows: DataFrame) -> DataFrame:
    """Add a hash key that distributes rows evenly, even with many duplicates, and materialize them."""
    return store(rows.withColumn("number", xxhash64(monotonically_increasing_id())))


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))


@dataclass(frozen=True)
class BitIndex:
    """A materialized table of all valid vectors and their binary codes."""

    rows: DataFrame
    quantizer: Quantizer

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        confidence: float = 2.5,
        block_values: int = 1 << 22,
    ) -> DataFrame:
        """Return each query's k nearest neighbors as (query_id, rank, vec_id, score).

        ``score`` is the exact cosine similarity, and ties go to the smaller id. Index rows with the
        query's own id are excluded; other duplicate rows each count as a candidate. Queries that
        fail ``filter_valid_vectors`` or have a different dimension return no rows. Queries sharing
        an id are deduplicated, keeping the greatest vector.

        Error bounds are ``confidence`` standard errors wide. A block holds up to about
        ``block_values`` vector components. The index is shuffled once per query block, so query
        blocks are as large as allowed and the index is split further to keep every core busy.
        """
        dimensions = len(self.quantizer.centroid)
        valid_queries = filter_valid_vectors(queries).filter(
            size("embedding") == dimensions
        )
        valid_queries = _with_distribution_key(
            max_row_per_key(valid_queries, ["vec_id"], ["embedding"])
        )
        n_query_blocks = valid_queries.count() * dimensions // block_values + 1
        n_index_blocks = max(
            self.rows.count() * dimensions // block_values + 1,
            valid_queries.sparkSession.sparkContext.defaultParallelism
            // n_query_blocks,
        )
        index_side = self.rows.withColumn("index_block", pmod("number", n_index_blocks))
        query_side = valid_queries.withColumn(
            "query_block", pmod("number", n_query_blocks)
        )
        candidates = map_cogroups(
            index_side.drop("number").withColumn(
                "query_block", _explode_block_ids(n_query_blocks)
            ),
            query_side.drop("number").withColumn(
                "index_block", _explode_block_ids(n_index_blocks)
            ),
            _TILE_KEYS,
            partial(_search_tile, quantizer=self.quantizer, k=k, confidence=confidence),
            "query_id long, vec_id long, score double",
        )
        nearest = top_n_per_key(
            candidates, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
        )
        return nearest.select("query_id", "rank", "vec_id", "score")


def _sum_components(vectors: pa.RecordBatch) -> Columns:
    sums = _to_unit_vectors(vectors).sum(axis=0)
    return np.arange(len(sums)), sums


def build_bit_index(vectors: DataFrame, min_bits: int = 512, seed: int = 0) -> BitIndex:
    """Index the vectors that pass ``filter_valid_vectors`` and have the most common dimension.

    Ties go to the larger dimension. A code has one bit per component and at least ``min_bits`` bits.
    Doubling the bits scales the error by about 0.7. Other columns are ignored, and empty input
    produces an index that returns no results.
    """
    valid_vectors = filter_valid_vectors(vectors)
    length_counts = valid_vectors.groupBy(size("embedding").alias("length")).count()
    dimensions, count = length_counts.orderBy(
        desc("count"), desc("length")
    ).first() or (0, 0)
    valid_vectors = valid_vectors.filter(size("embedding") == dimensions)
    partial_sums = map_slices(
        valid_vectors, _sum_components, "component long, total double", by="embedding"
    )
    totals = sorted(partial_sums.groupBy("component").sum("total").collect())
    centroid = np.array([total / count for _, total in totals])
    quantizer = Quantizer(centroid, -(-max(min_bits, dimensions) // 64) * 64, seed)

    def encode(rows: pa.RecordBatch) -> Columns:
        codes, *corrections = quantizer.encode(_to_unit_vectors(rows))
        packed = to_binary_array(
            codes.ravel(), np.arange(len(rows) + 1) * codes.shape[1]
        )
        return rows["vec_id"], rows["embedding"], packed, *corrections

    schema = f"{valid_vectors.schema.toDDL()}, {_CODE_SCHEMA}"
    return BitIndex(
        _with_distribution_key(
            map_slices(valid_vectors, encode, schema, by="embedding")
        ),
        quantizer,
    )
