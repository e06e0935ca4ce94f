"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Manku et al., 2007).

Fingerprints within Hamming distance k match on at least one of any k + 1 disjoint bit blocks, so
only those sharing a block are compared. Identical fingerprints are deduplicated first. Oversized
blocks are split recursively on their varying bits, which bounds block size without losing any pair.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    lower,
    lpad,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from plantledger.llm.arrays import (
    sizes_to_bounds,
    expand_row_indices,
    flatten_list_array,
)
from plantledger.llm.tasks import (
    Columns,
    map_slices,
    store,
    materialize_and_clean_up,
    sanitize_text,
)
from plantledger.llm.words import SPACES, tokenize_whitespace
from plantledger.operators.graph import find_connected_components
from plantledger.operators.joins import lookup

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_BLOCK_KEYS = ["mask", "block"]
_HASH_SEED = 42
_SLICE_BYTES = 1 << 19
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def _text_hash() -> Column:
    return xxhash64(sanitize_text()).alias("text_hash")


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the bounds of each text's shingles."""
    words = tokenize_whitespace(texts)
    word_bytes = np.frombuffer(words.data.translate(None, SPACES), np.uint8)
    normalized = np.insert(word_bytes, np.cumsum(words.lengths), ord(" ")).tobytes()
    offsets = sizes_to_bounds(words.lengths + 1)

    widths = np.minimum(np.diff(words.bounds), shingle_words)
    counts = np.where(widths > 0, np.diff(words.bounds) - widths + 1, 0)
    text_idx, position = expand_row_indices(counts)
    first_word = words.bounds[text_idx] + position
    spans = zip(
        memoryview(offsets[first_word]),
        memoryview(offsets[first_word + widths[text_idx]] - 1),
    )
    hashes = (
        xxh64_intdigest(normalized[start:end], _HASH_SEED) for start, end in spans
    )
    return np.fromiter(hashes, np.uint64, len(first_word)), sizes_to_bounds(counts)


def _majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return, for each text, the bits that are set in more than half of its hashes."""
    # Counts over at most 255 hashes fit in a byte, so one sum counts eight bit positions at once.
    chunk_bounds = np.union1d(bounds, np.arange(0, len(hashes), 255))
    sums = (
        np.add.reduceat(hashes >> n & _LOWEST_BIT_OF_EACH_BYTE, chunk_bounds[:-1])
        for n in range(8)
    )
    chunk_counts = np.stack([packed.view(np.uint8) for packed in sums], axis=1).reshape(
        -1, 64
    )
    prefix_sums = np.cumsum(
        np.insert(chunk_counts, 0, 0, axis=0), axis=0, dtype=np.int64
    )
    votes = np.diff(prefix_sums[np.searchsorted(chunk_bounds, bounds)], axis=0)
    return np.packbits(2 * votes > np.diff(bounds)[:, None], bitorder="little").view(
        np.int64
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return one (doc_id, text_hash, fingerprint, copies) row per distinct id and text.

    A bit is set if it is set in the XXH64 of more than half of the text's shingles. A text shorter
    than ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        bits = _majority_bits(*_hash_shingles(batch["text"], shingle_words))
        return *(batch[key] for key in _DOCUMENT_KEYS), bits

    texts = docs.select("doc_id", _text_hash(), sanitize_text())
    schema = f"doc_id {texts.dtypes[0][1]}, text_hash long, fingerprint long"
    fingerprints = map_slices(texts, fingerprint_batch, schema, limit=_SLICE_BYTES)
    return fingerprints.groupBy(*fingerprints.columns).agg(count("*").alias("copies"))


def _block_masks(blocks: int) -> Column:
    """Split the ``varying`` bits round-robin over ``blocks`` masks, each with all other bits set."""
    varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    return expr(
        f"transform(sequence(0, {blocks - 1}), block -> aggregate("
        f"filter({varying_bits}, (bit, n) -> n % {blocks} = block), "
        "~varying, (mask, bit) -> mask | shiftleft(1L, bit)))"
    )


def _assign_blocks(members: DataFrame, masks: Column) -> DataFrame:
    masked = members.select("fingerprint", explode(masks).alias("mask"))
    return masked.withColumn("block", col("fingerprint").bitwiseAND(col("mask")))


def _join_on_blocks(
    distinct_fingerprints: DataFrame, blocks: int, block_limit: int
) -> DataFrame:
    """Return lists of at most ``block_limit`` fingerprints; every near-duplicate pair shares one."""
    masks = [
        sum(1 << bit for bit in range(first_bit, 64, blocks))
        for first_bit in range(blocks)
    ]
    members = _assign_blocks(
        distinct_fingerprints, lit(np.array(masks, np.uint64).view(np.int64))
    )
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    candidate_blocks = []
    while True:
        oversized_blocks = store(
            members.groupBy(*_BLOCK_KEYS)
            .agg(count("*").alias("size"), varying_bits)
            .filter(col("size") > block_limit)
            .select(*_BLOCK_KEYS, _block_masks(blocks).alias("masks"))
        )
        candidate_blocks.append(
            lookup(members, oversized_blocks, _BLOCK_KEYS, "anti")
            .groupBy(*_BLOCK_KEYS)
            .agg(collect_list("fingerprint").alias("members"))
        )
        if oversized_blocks.isEmpty():
            return (
                reduce(DataFrame.union, candidate_blocks)
                .filter(size("members") > 1)
                .select("members")
            )
        reassigned = _assign_blocks(
            lookup(members, oversized_blocks, _BLOCK_KEYS, "inner"), col("masks")
        )
        members = store(reassigned.distinct())


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _verify_candidate_pairs(blocks: pa.RecordBatch, max_distance: int) -> Columns:
    """Check Hamming distances within each block; return minimal edges connecting each component."""
    members, bounds = flatten_list_array(blocks["members"])
    bits = members.view(np.uint64)
    block_ends = np.repeat(bounds[1:], np.diff(bounds))
    left = np.arange(len(members))
    roots = np.arange(len(members))
    for offset in range(1, np.diff(bounds).max()):
        left = left[left + offset < block_ends[left]]
        matched = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        roots = _union_components(roots, matched, matched + offset)
    is_non_root = members != members[roots]
    return members[is_non_root], members[roots[is_non_root]]


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, block_limit: int
) -> DataFrame:
    """Return ``compute_fingerprints`` rows with their group's canonical document in ``first``."""
    if shingle_words < 1 or max_distance < 0 or block_limit < 2**max_distance:
        raise ValueError(
            "need shingle_words >= 1 and block_limit >= 2 ** max_distance >= 1"
        )
    fingerprints = store(compute_fingerprints(docs, shingle_words))
    blocks = _join_on_blocks(
        fingerprints.select("fingerprint").distinct(), max_distance + 1, block_limit
    )
    verify = partial(_verify_candidate_pairs, max_distance=max_distance)
    edges = map_slices(
        blocks, verify, "one long, other long", by="members", limit=_SLICE_BYTES
    )
    members = lookup(
        fingerprints, find_connected_components(edges), {"node": "fingerprint"}
    ).withColumn("root", coalesce("root", "fingerprint"))
    canonical_doc = F.min(
        struct(isnull("doc_id").alias("lacks_id"), *_DOCUMENT_KEYS)
    ).alias("first")
    return lookup(members, members.groupBy("root").agg(canonical_doc), ["root"])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_limit: int = 1024,
) -> DataFrame:
    """Return each document's hex ``fingerprint`` and ``component_id``, its group's smallest id.

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. Null, empty and blank texts have fingerprint 0 and are linked as usual.
    Duplicate rows are preserved. Rows with null ids are also linked as usual; ``component_id`` is
    null only if every id in the group is null. ``block_limit`` caps the number of fingerprints
    compared per block and does not affect the result.
    """
    grouped = materialize_and_clean_up(
        lambda: _group_fingerprints(docs, shingle_words, max_distance, block_limit)
    )
    return lookup(
        docs.select("doc_id", _text_hash()), grouped, _DOCUMENT_KEYS, nulls_match=True
    ).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_limit: int = 1024,
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id (nulls last) is kept, with ties broken by the smallest text hash.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    is_canonical = "doc_id <=> first.doc_id AND text_hash = first.text_hash"
    canonical_keys = materialize_and_clean_up(
        lambda: _group_fingerprints(docs, shingle_words, max_distance, block_limit)
        .filter(is_canonical)
        .select(*_DOCUMENT_KEYS, "copies")
    )
    rows = docs.select("doc_id", _text_hash(), struct("*").alias("row"))
    semi_join = partial(lookup, rows, on=_DOCUMENT_KEYS, how="semi", nulls_match=True)
    deduplicated = semi_join(canonical_keys.filter("copies = 1"))
    duplicate_keys = canonical_keys.filter("copies > 1")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            semi_join(duplicate_keys).dropDuplicates(_DOCUMENT_KEYS)
        )
    return deduplicated.select("row.*")
