"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A suffix array over the whole corpus does not fit in one task, and arbitrary sharding misses
duplicates across shards. The data is therefore partitioned by content:

1. Split texts into overlapping segments so that equal windows have equal ``anchors``. A segment
   whose anchor occurs only once contains no duplicate, so its content is never shuffled.
2. Count and deduplicate identical segments, which handles large groups of exact duplicates.
3. Assign all segments with the same anchor to one shard and build its suffix array by induced
   sorting. A window is a duplicate if the longest common prefix (LCP) of its suffix and an
   adjacent suffix in the array is at least the window length.
4. If an anchor's segments exceed the shard size, process them recursively with longer anchors.
   The recursion ends at the latest when the anchor covers the whole window.
"""

from functools import partial, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from plantledger.functions.columns import all_of
from plantledger.llm.anchors import MAX_WINDOW, split_into_segments
from plantledger.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    to_list_array,
    to_byte_buffers,
)
from plantledger.llm.induced_sort import build_permuted_lcp, build_suffix_array
from plantledger.llm.tasks import (
    Columns,
    map_groups,
    map_slices,
    store,
    materialize_and_clean_up,
)

# Documents are keyed by id and text hash; segments by the two halves of their digest.
_TEXT = ["key_a", "key_b"]
_SEGMENT = ["digest_a", "digest_b"]
_SEPARATOR, _FIRST_BYTE = 1, 2
_SLACK_DIVISOR = 16


def _null_safe_shuffle_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that grow with the corpus and must not be broadcast.

    Null keys match. Null-safe equality also stops the join from sharing its partitioning with an
    aggregation on the same keys, which lets adaptive query execution split skewed partitions.
    """
    key_aliases = {key: f"other_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    renamed_right = right.withColumnsRenamed(key_aliases).hint("merge")
    return left.join(renamed_right, condition, how).drop(*key_aliases.values())


def _list_segments(texts: pa.RecordBatch, window: int, gram: int) -> Columns:
    row_indices, *columns = split_into_segments(
        *to_byte_buffers(texts["content"]), window, gram
    )
    return *(texts[key].take(row_indices) for key in _TEXT), *columns


def _find_candidate_segments(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Collect each text's segments whose anchor occurs more than once, omitting texts with none."""
    schema = (
        "key_a long, key_b long, start int, windows int, anchor long, recurs boolean"
    )
    segment_batch = partial(_list_segments, window=window, gram=gram)
    segments = store(
        map_slices(texts, segment_batch, schema, by="content", limit=1 << 19)
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(((count("*") > 1) | bool_or("recurs")).alias("is_shared"))
        .filter("is_shared")
    )
    return (
        _null_safe_shuffle_join(
            segments, store(repeated_anchors.select("anchor")), ["anchor"], "semi"
        )
        .groupBy(*_TEXT)
        .agg(collect_set(struct("start", "windows", "anchor")).alias("segments"))
    )


def _copy_segments(texts: pa.RecordBatch, window: int) -> Columns:
    data, offsets = to_byte_buffers(texts["content"])
    row_indices = pc.list_parent_indices(texts["segments"]).to_numpy()
    start, n_windows, anchor = (
        field.to_numpy() for field in texts["segments"].flatten().flatten()
    )
    byte_starts, data = offsets[row_indices] + start, data.tobytes()
    byte_ends = byte_starts + n_windows + window - 1
    contents = [
        data[begin:end] for begin, end in zip(byte_starts.tolist(), byte_ends.tolist())
    ]
    digests = b"".join(
        [blake2b(content, digest_size=16).digest() for content in contents]
    )
    digest_halves = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    return (
        *(texts[key].take(row_indices) for key in _TEXT),
        start,
        anchor,
        *digest_halves,
        contents,
    )


def _search_shard(shard: pa.Table, window: int) -> Columns:
    """Find the byte ranges of duplicate windows in a shard using its suffix array."""
    data, offsets = to_byte_buffers(shard["content"])
    text = np.insert(data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
    text[-1] = 0
    predecessors, lcp = build_permuted_lcp(text, build_suffix_array(text))

    offsets = offsets + np.arange(len(offsets))
    remaining_bytes = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(
        len(text)
    )
    is_duplicate = np.minimum(lcp, remaining_bytes) >= window
    is_duplicate[predecessors[is_duplicate]] = True
    starts, ends = np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    segment_indices = np.searchsorted(offsets, starts, "right") - 1
    keys = (shard[key].to_numpy()[segment_indices] for key in _TEXT)
    return (
        *keys,
        starts - offsets[segment_indices],
        ends - 1 + window - offsets[segment_indices],
    )


def _find_segment_repeats(
    segments: DataFrame, window: int, gram: int, shard_bytes: int
) -> DataFrame:
    """Return the duplicate byte ranges of each distinct segment, given all segment occurrences."""
    segment_counts = store(
        segments.groupBy(*_TEXT, "anchor", "content").agg(count("*").alias("copies"))
    )
    range_dfs = [
        segment_counts.filter("copies > 1").select(*_TEXT, lit(0), length("content"))
    ]

    # Skip anchors whose segments are all exact duplicates, since those are already fully covered.
    anchors = store(
        segment_counts.groupBy("anchor")
        .agg(F.sum(length("content")).alias("size"), F.min("copies").alias("fewest"))
        .filter("fewest = 1")
        .withColumn("is_crowded", (col("size") > shard_bytes) & lit(gram < window))
    )
    sizes = dict(anchors.groupBy("is_crowded").agg(F.sum("size")).collect())
    candidates = _null_safe_shuffle_join(segment_counts, anchors, ["anchor"])

    shard_id = pmod(xxhash64("anchor"), sizes.get(False, 0) // shard_bytes + 1).alias(
        "shard"
    )
    shards = candidates.filter("NOT is_crowded").select(shard_id, *_TEXT, "content")
    schema = "key_a long, key_b long, start int, end int"
    range_dfs.append(
        map_groups(shards, ["shard"], partial(_search_shard, window=window), schema)
    )
    if True in sizes:
        skewed_segments = (
            candidates.filter("is_crowded")
            .select(*_TEXT, "content")
            .repartition(*_TEXT)
        )
        next_gram = window - (window - gram) // _SLACK_DIVISOR
        range_dfs.append(
            _find_repeated_ranges(
                store(skewed_segments), window, next_gram, shard_bytes
            )
        )
    return reduce(DataFrame.union, range_dfs).toDF(*_SEGMENT, "first", "stop")


def _find_repeated_ranges(
    texts: DataFrame, window: int, gram: int, shard_bytes: int
) -> DataFrame:
    """Return ranges (key_a, key_b, start, end) that together cover all duplicate windows."""
    candidates = materialize_and_clean_up(
        lambda: _find_candidate_segments(texts, window, gram)
    )
    occurrences = store(
        map_slices(
            _null_safe_shuffle_join(texts, candidates, _TEXT),
            partial(_copy_segments, window=window),
            "key_a long, key_b long, at int, anchor long, digest_a long, digest_b long, "
            "content binary",
            by="content",
            limit=min((window - gram + 1) << 16, 2 << 20),
        )
    )
    segments = occurrences.select(*_SEGMENT, "anchor", "content").toDF(
        *_TEXT, "anchor", "content"
    )
    segment_ranges = materialize_and_clean_up(
        lambda: _find_segment_repeats(segments, window, gram, shard_bytes)
    )
    return _null_safe_shuffle_join(occurrences, segment_ranges, _SEGMENT).selectExpr(
        *_TEXT, "at + first AS start", "at + stop AS end"
    )


def _merge_ranges(texts: pa.RecordBatch) -> Columns:
    """Merge each text's overlapping or adjacent ranges. The ranges must be sorted."""
    row_indices = pc.list_parent_indices(texts["ranges"]).to_numpy()
    start, end = (
        (row_indices << 32) + field.to_numpy()
        for field in texts["ranges"].flatten().flatten()
    )
    group_starts = np.flatnonzero(
        start > np.append(-1, np.maximum.accumulate(end)[:-1])
    )
    endpoints = [
        start[group_starts] & 0xFFFFFFFF,
        np.maximum.reduceat(end, group_starts) & 0xFFFFFFFF,
    ]
    spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    offsets = np.searchsorted(row_indices[group_starts], np.arange(len(texts) + 1))
    return *(texts[key] for key in _TEXT), to_list_array(spans, offsets)


def _find_repeated_spans(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    ranges = (
        _find_repeated_ranges(texts, window, -(-window // 3), shard_bytes)
        .groupBy(*_TEXT)
        .agg(sort_array(collect_set(struct("start", "end"))).alias("ranges"))
    )
    schema = "key_a long, key_b long, spans array<struct<start: long, end: long>>"
    return map_slices(ranges, _merge_ranges, schema, by="ranges")


def _remove_spans(texts: pa.RecordBatch) -> Columns:
    data, offsets = to_byte_buffers(texts["content"])
    row_indices = pc.list_parent_indices(texts["spans"]).to_numpy()
    start, end = (
        offsets[row_indices] + field.to_numpy()
        for field in texts["spans"].flatten().flatten()
    )
    run_lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    n_bytes = np.diff(offsets)
    n_removed = np.bincount(row_indices, end - start, len(texts)).astype(np.int64)
    deduplicated = to_binary_array(retained_bytes, sizes_to_bounds(n_bytes - n_removed))
    return texts["key_a"], n_bytes, n_removed, texts["spans"], deduplicated


def remove_repeats(
    docs: DataFrame, window: int = 200, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every substring of at least ``window`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross a document boundary. Returns doc_id, n_bytes, n_removed, ``spans`` (the maximal
    removed ranges as byte offsets, end exclusive) and ``kept``, which is binary because a span may
    end inside a UTF-8 character.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Duplicate rows
    count as separate occurrences. doc_id may be null or duplicated; other columns are ignored.
    ``shard_bytes`` does not affect the result, but a task needs about 200 times that much memory.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must be between 1 and {MAX_WINDOW}")
    content = coalesce("text", lit("")).cast("binary")
    texts = docs.select("doc_id", xxhash64(content), content).toDF(*_TEXT, "content")
    spans = materialize_and_clean_up(
        lambda: _find_repeated_spans(texts, window, shard_bytes)
    )
    texts_with_spans = _null_safe_shuffle_join(texts, spans, _TEXT, "left")
    return map_slices(
        texts_with_spans.withColumn("spans", coalesce("spans", array())),
        _remove_spans,
        "doc_id long, n_bytes long, n_removed long, "
        "spans array<struct<start: long, end: long>>, kept binary",
        by="content",
    )
