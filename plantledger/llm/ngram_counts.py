"""Corpus-wide n-gram counts, joined back to every token position in every document.

Shuffling one row per token would move many times the size of the corpus. Instead, documents are
batched into chunks of a few megabytes. A chunk sends each shard of the hash space one compressed
request block with its distinct n-grams and local counts, and the shard responds with the global
totals. N-grams are identified by 64-bit hashes and are never pruned.

The numbers of chunks and shards both grow with the corpus. With an all-to-all exchange, blocks
would shrink to single n-grams, and the shard of a frequent word would receive a block from every
chunk. Blocks are therefore routed through an aggregation tree with bounded fan-out: a *relay*
merges the requests of several chunks for one coarse shard, forwards them to its sub-shards, and
returns their totals.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64

from plantledger.llm.arrays import (
    sizes_to_bounds,
    factorize,
    to_list_array,
    mix64,
    pack,
    find_run_starts,
    unpack,
)
from plantledger.llm.tasks import (
    Columns,
    map_cogroups,
    map_groups,
    map_slices,
    store,
    materialize_and_clean_up,
)
from plantledger.llm.words import tokenize_whitespace

_BEGIN = np.uint64(0x5EED0B)
_END = np.uint64(0x5EED0E)
_BYTES_PER_TOKEN = 6
_CHUNK_SCHEMA = (
    "doc_ids array<long>, trains array<boolean>, n_tokens array<long>, "
    "all_tokens long, train_tokens long, words binary, tokens binary"
)
_BLOCK_SCHEMA = "shard long, asker long, ngrams binary, counts binary"
# Summed over all responses, n_distinct is the number of distinct n-grams in the training data.
_RESPONSE_SCHEMA = "shard long, asker long, n_distinct long, totals binary"


def _totals(answers: pa.Table) -> np.ndarray:
    """Return the global counts of one requester's n-grams, ordered by hash."""
    return np.concatenate(
        [*map(unpack, answers.sort_by("shard")["totals"].to_pylist())]
    )


@dataclass(frozen=True)
class Chunk:
    """A batch of documents as one sequence of token hashes, with begin and end markers per document."""

    doc_ids: pa.Array
    trains: np.ndarray
    n_tokens: np.ndarray
    hashes: np.ndarray
    text_of: np.ndarray
    begins: np.ndarray

    @classmethod
    def read(cls, row: pa.RecordBatch | pa.Table) -> "Chunk":
        n_tokens = row["n_tokens"][0].values.to_numpy()
        return cls(
            doc_ids=row["doc_ids"][0].values,
            trains=row["trains"][0].values.to_numpy(zero_copy_only=False),
            n_tokens=n_tokens,
            hashes=unpack(row["words"][0].as_py())[unpack(row["tokens"][0].as_py())],
            text_of=np.repeat(np.arange(len(n_tokens), dtype=np.int32), n_tokens + 1),
            begins=sizes_to_bounds(n_tokens + 1)[:-1],
        )

    def ngrams(self) -> Iterator[np.ndarray]:
        """For n = 1, 2, ..., yield the hashed n-grams ending at each position, padded with begin markers."""
        keys = self.hashes
        while True:
            yield keys
            keys = mix64(np.roll(keys, 1)) + self.hashes
            keys[self.begins] = _BEGIN

    def counts(self, answers: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield the corpus count and chunk-local id of the n-gram at every position."""
        for order, keys in zip(
            range(1, pc.max(answers["n"]).as_py() + 1), self.ngrams()
        ):
            totals = _totals(answers.filter(pc.equal(answers["n"], order)))
            ngram_ids = np.unique(keys, return_inverse=True)[1]
            yield totals.astype(float)[ngram_ids], ngram_ids

    def counts_in_own_text(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return the within-document count of the n-gram at each position."""
        sorted_keys = np.sort(ngram_ids << 32 | np.arange(len(ngram_ids)))
        positions = sorted_keys & 0xFFFFFFFF
        run_lengths = np.diff(
            find_run_starts(sorted_keys >> 32, self.text_of[positions]),
            append=len(sorted_keys),
        )
        counts = np.empty(len(sorted_keys), np.int32)
        counts[positions] = np.repeat(run_lengths, run_lengths)
        return counts


def _build_chunk(texts: pa.RecordBatch) -> Columns:
    words = tokenize_whitespace(texts["text"])
    markers = np.tile([_BEGIN, _END], len(texts))
    distinct_hashes, token_ids = factorize(
        np.insert(words.hashes(), words.bounds.repeat(2)[1:-1], markers)
    )
    n_tokens = np.diff(words.bounds) + 1
    is_train = texts["trains"].to_numpy(zero_copy_only=False)
    row_bounds = np.array([0, len(texts)])
    return (
        *(
            to_list_array(column, row_bounds)
            for column in (texts["doc_id"], is_train, n_tokens)
        ),
        [n_tokens.sum()],
        [n_tokens[is_train].sum()],
        [pack(distinct_hashes)],
        [pack(token_ids)],
    )


def _partition_ngrams(
    requester_id: int, ngrams: np.ndarray, counts: np.ndarray, shards: int
) -> Columns:
    """Partition sorted n-grams into one block of delta-encoded hashes and their counts per shard."""
    shard_ids = ((ngrams >> 32) * np.uint64(shards) >> 32).astype(np.int64)
    starts = find_run_starts(shard_ids)
    return (
        shard_ids[starts],
        np.full(len(starts), requester_id),
        [
            pack(np.diff(part, prepend=np.uint64(0)))
            for part in np.split(ngrams, starts[1:])
        ],
        [pack(part) for part in np.split(counts, starts[1:])],
    )


def _build_count_requests(row: pa.RecordBatch, order: int, shards: int) -> Columns:
    chunk = Chunk.read(row)
    keys = next(islice(chunk.ngrams(), order - 1, None))
    distinct_keys, counts = np.unique(keys, return_counts=True)
    held_out_keys, held_out_counts = np.unique(
        keys[~chunk.trains[chunk.text_of]], return_counts=True
    )
    counts[np.searchsorted(distinct_keys, held_out_keys)] -= held_out_counts
    return _partition_ngrams(row["chunk"][0].as_py(), distinct_keys, counts, shards)


class _MergedRequests:
    """The request blocks of one relay or shard, merged into distinct ``ngrams`` and summed ``counts``."""

    def __init__(self, blocks: pa.Table):
        keys = [np.cumsum(unpack(block)) for block in blocks["ngrams"].to_pylist()]
        counts = np.concatenate([*map(unpack, blocks["counts"].to_pylist())])
        self.ngrams, self._numbers = np.unique(
            np.concatenate(keys), return_inverse=True
        )
        self.counts = np.bincount(self._numbers, counts)
        self._ends = np.cumsum([*map(len, keys)])
        self._senders = blocks["shard"].to_numpy(), blocks["asker"].to_numpy()

    def reply(self, totals: np.ndarray, n_distinct: int) -> Columns:
        responses = np.split(totals[self._numbers], self._ends[:-1])
        return (
            *self._senders,
            np.pad([n_distinct], (0, len(responses) - 1)),
            [*map(pack, responses)],
        )


def _build_count_responses(blocks: pa.Table) -> Columns:
    requests = _MergedRequests(blocks)
    return requests.reply(requests.counts, np.count_nonzero(requests.counts))


def _relay_requests(blocks: pa.Table, shards: int) -> Columns:
    requests = _MergedRequests(blocks)
    return _partition_ngrams(
        blocks["relay"][0].as_py(), requests.ngrams, requests.counts, shards
    )


def _relay_responses(blocks: pa.Table, answers: pa.Table) -> Columns:
    return _MergedRequests(blocks).reply(
        _totals(answers), pc.sum(answers["n_distinct"]).as_py()
    )


def shards_per_level(shards: int, fan_out: int) -> list[int]:
    """Return the level sizes of the shallowest tree with at least ``shards`` leaves within ``fan_out``."""
    height = next(n for n in count(1) if fan_out**n >= shards)
    branching_factor = next(n for n in count(1) if n**height >= shards)
    return [branching_factor**level for level in range(1, height + 1)]


def _resolve_count_requests(blocks: DataFrame, levels: list[int]) -> DataFrame:
    """Return the responses to request blocks that are partitioned into ``levels[0]`` shards."""
    if len(levels) == 1:
        return map_groups(blocks, ["shard"], _build_count_responses, _RESPONSE_SCHEMA)
    relays_per_shard = levels[-1] // levels[0]
    relay_id = col("shard") * relays_per_shard + pmod(
        xxhash64("asker"), relays_per_shard
    )
    requests = store(blocks.withColumn("relay", relay_id))
    forwarded = map_groups(
        requests, ["relay"], partial(_relay_requests, shards=levels[1]), _BLOCK_SCHEMA
    )
    responses = materialize_and_clean_up(
        lambda: _resolve_count_requests(forwarded, levels[1:])
    )
    responses_by_relay = responses.withColumnRenamed("asker", "relay")
    return map_cogroups(
        requests, responses_by_relay, ["relay"], _relay_responses, _RESPONSE_SCHEMA
    )


class CountedTexts:
    """Rows of (doc_id, trains, text), with n-gram counts up to ``order`` from the training rows.

    Each chunk, relay and shard holds the tokens of about ``chunk_bytes`` of text and sends at most
    ``fan_out`` blocks. Orders are counted sequentially, so only one order's shuffle files are on
    disk at a time.
    """

    def __init__(self, texts: DataFrame, order: int, chunk_bytes: int, fan_out: int):
        chunks = map_slices(texts, _build_chunk, _CHUNK_SCHEMA, limit=chunk_bytes)
        self._chunks = store(chunks.withColumn("chunk", monotonically_increasing_id()))
        token_totals = self._chunks.agg(
            F.sum("all_tokens"), F.sum("train_tokens")
        ).first()
        all_tokens, self.train_tokens = (total or 0 for total in token_totals)
        self._levels = shards_per_level(
            all_tokens * _BYTES_PER_TOKEN // chunk_bytes + 1, fan_out
        )

        responses = [
            materialize_and_clean_up(partial(self._count, n))
            for n in range(1, order + 1)
        ]
        n_unigrams_with_begin_marker = (
            responses[0].agg(F.sum("n_distinct")).first()[0] or 0
        )
        self.vocabulary = max(n_unigrams_with_begin_marker - 1, 0)
        self._answers = reduce(DataFrame.union, responses).select(
            "chunk", "n", "shard", "totals"
        )

    def apply(
        self, func: Callable[[Chunk, pa.Table], Columns], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each chunk and the count responses required by ``Chunk.counts``."""

        def process_chunk(row: pa.Table, answers: pa.Table) -> Columns:
            return func(Chunk.read(row), answers)

        return map_cogroups(
            self._chunks, self._answers, ["chunk"], process_chunk, schema
        )

    def _count(self, order: int) -> DataFrame:
        build_requests = partial(
            _build_count_requests, order=order, shards=self._levels[0]
        )
        blocks = map_slices(
            self._chunks, build_requests, _BLOCK_SCHEMA, by="tokens", limit=1
        )
        responses = _resolve_count_requests(blocks, self._levels)
        return responses.withColumnRenamed("asker", "chunk").withColumn("n", lit(order))
