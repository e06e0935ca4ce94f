"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

All corpus passages are compared with the benchmark passages in a ``latent_space``. For each similar
pair, the passage's context is verified against the full item: how much of the item appears in
order, and whether its answer is present. Words are weighted by rarity, so stop words do not count
as evidence. Case, punctuation and whitespace are ignored.

The same scan looks up exact word n-grams from the items, so a verbatim item or a long verbatim
excerpt is detected regardless of its cosine similarity or the fraction of the item it covers.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from plantledger.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    expand_row_indices,
    find_run_starts,
)
from plantledger.llm.latent_space import (
    PASSAGE_WORDS,
    SLICE_BYTES,
    LatentSpace,
    PassageMatrix,
    Passages,
    TermWeights,
    fit_latent_space,
    hash_words,
    read_hashes,
    hashes_to_terms,
)
from plantledger.llm.tasks import (
    Columns,
    map_slices,
    scan_slices,
    store,
    materialize_and_clean_up,
    sanitize_text,
)
from plantledger.llm.word_runs import NgramIndex, find_shared_runs
from plantledger.operators.joins import lookup

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_ITEM_PASSAGE_WORDS = 2 * PASSAGE_WORDS
_CLOSING_WORDS = 8
_WORD_BYTES = 4
_SCORE_BATCH_SIZE = 1 << 22
_NGRAM_BATCH_SIZE = 1 << 14
_LEAK_SCHEMA = "doc_id long, text_hash long, item_id long, cosine double, overlap double, answer double"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Configuration for benchmark leak detection.

    Attributes:
        rank: Number of dimensions in the latent space.
        power_iterations: Number of extra passes over the corpus to refine the latent space.
        min_cosine: Minimum cosine similarity to an item's passage, relative to the score of a
            verbatim copy, for a corpus passage to become a candidate.
        min_overlap: Minimum fraction of an item that must appear in order to count as a leak.
        min_overlap_with_answer: Overlap threshold used when the answer is also present.
        min_answer: Minimum fraction of the answer that must be present, in any order.
        min_words: Minimum item length for partial matching, below which a partial match could be
            due to chance. Shorter items must appear in full and verbatim, and their words,
            including the answer if present, must be sufficiently rare in combination.
        block_passages: Number of benchmark passages broadcast per scan.
        seed: Seed for the random projection.
        run_words: N-gram length for exact matching. A shared n-gram counts as a leak if its words
            are sufficiently rare in combination.
    """

    rank: int = 256
    power_iterations: int = 0
    min_cosine: float = 0.3
    min_overlap: float = 0.55
    min_overlap_with_answer: float = 0.35
    min_answer: float = 0.8
    min_words: int = 8
    block_passages: int = 20_000
    seed: int = 0
    run_words: int = 13


def _select_with_document_keys(docs_df: DataFrame, *extra_columns: Column) -> DataFrame:
    return docs_df.select("doc_id", xxhash64("text").alias("text_hash"), *extra_columns)


def _hash_documents(texts: pa.RecordBatch) -> Columns:
    return *(texts[key] for key in _DOCUMENT_KEYS), hash_words(texts["text"])


def _hash_items(items: pa.RecordBatch) -> Columns:
    return items["item_id"], hash_words(items["text"]), hash_words(items["answer"])


def _read_items(benchmark_df: DataFrame, answer: str | None) -> DataFrame:
    answer_text = sanitize_text(answer) if answer else lit("")
    distinct_df = benchmark_df.select(
        "item_id", sanitize_text(), answer_text.alias("answer")
    ).distinct()
    fallback_answer = substring(
        "words", -_CLOSING_WORDS * _WORD_BYTES, _CLOSING_WORDS * _WORD_BYTES
    )
    return (
        map_slices(
            distinct_df, _hash_items, "item_id long, words binary, answer binary"
        )
        .filter(length("words") > 0)
        .withColumn(
            "answer",
            when(length("answer") > 0, col("answer")).otherwise(fallback_answer),
        )
        .withColumn("item", monotonically_increasing_id())
    )


def _extract_excerpts(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    excerpt_idx, positions = expand_row_indices(ends - starts)
    hash_bytes = hashes[starts[excerpt_idx] + positions].view(np.uint8)
    return to_binary_array(hash_bytes, _WORD_BYTES * sizes_to_bounds(ends - starts))


def _split_items_into_passages(items: pa.RecordBatch, run_words: int) -> Columns:
    """Split items into passages, each with its terms and the words of n-grams starting in it."""
    hashes, bounds = read_hashes(items["words"])
    passages = Passages.cut(hashes, bounds, _ITEM_PASSAGE_WORDS, PASSAGE_WORDS)
    item_lengths = np.diff(bounds)[passages.text]
    starts = bounds[passages.text] + passages.start
    ends = np.minimum(
        starts + _ITEM_PASSAGE_WORDS + run_words - 1, bounds[passages.text + 1]
    )
    excerpts = _extract_excerpts(hashes, starts, ends)
    return (
        items["item"].take(passages.text),
        passages.start,
        item_lengths,
        list(passages.terms),
        excerpts,
    )


class _QueryBlock:
    """A block of benchmark passages, with embeddings scaled so that a verbatim copy scores 1."""

    def __init__(
        self, passages: list[Row], space: LatentSpace, search: LeakSearchConfig
    ):
        *columns, words = zip(*passages)
        self.item, self.start, self.item_words, terms = map(np.array, columns)
        excerpts = read_hashes(pa.array(words, pa.large_binary()))
        ngram_sizes = np.minimum(self.item_words, search.run_words)
        self._runs = NgramIndex(*excerpts, self.item, self.start, ngram_sizes)

        self._least = search.min_cosine
        self._compared = np.flatnonzero(self.item_words >= search.min_words)
        self._weights = space.weights
        projection = space.projection()
        term_matrix = PassageMatrix(terms, space.weights)
        embeddings = (term_matrix.times(projection) * term_matrix.row_scale)[
            self._compared
        ].T
        query_vectors = embeddings / np.maximum((embeddings**2).sum(axis=0), 1e-12)
        # Choose the cheaper of the two matrix multiplication orders.
        should_premultiply = len(self._compared) <= len(query_vectors)
        self._factors = (
            [projection @ query_vectors]
            if should_premultiply
            else [projection, query_vectors]
        )

    def search(self, texts: pa.RecordBatch) -> Iterator[Columns]:
        """Yield batches of candidate item matches with their surrounding context words."""
        hashes, bounds = read_hashes(texts["words"])
        for text_idx, query_idx, item_starts, scores in self._hits(hashes, bounds):
            # Deduplicate hits by text, item and start-offset bucket so each is verified once.
            item_keys = self.item[query_idx]
            buckets = item_starts // _ITEM_PASSAGE_WORDS
            order = np.lexsort((-scores, buckets, item_keys, text_idx))
            best_idx = order[
                find_run_starts(text_idx[order], item_keys[order], buckets[order])
            ]
            text_idx, item_lengths = (
                text_idx[best_idx],
                self.item_words[query_idx[best_idx]],
            )
            item_starts = bounds[text_idx] + buckets[best_idx] * _ITEM_PASSAGE_WORDS
            margins = _ITEM_PASSAGE_WORDS + item_lengths // 2
            starts = np.maximum(item_starts - margins, bounds[text_idx])
            ends = np.minimum(
                item_starts + PASSAGE_WORDS + item_lengths + margins,
                bounds[text_idx + 1],
            )
            doc_keys = (texts[key].take(text_idx) for key in _DOCUMENT_KEYS)
            cosines = np.ma.masked_invalid(scores[best_idx])
            yield *doc_keys, item_keys[best_idx], cosines, _extract_excerpts(
                hashes, starts, ends
            )

    def _hits(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[Columns]:
        """Yield hits as text index, query index, item start and cosine (NaN for n-gram hits)."""
        for text_idx, query_idx, item_starts in self._runs.find(
            hashes, bounds, _NGRAM_BATCH_SIZE
        ):
            yield text_idx, query_idx, item_starts, np.full(len(text_idx), np.nan)

        passages = Passages.cut(hashes, bounds, PASSAGE_WORDS, PASSAGE_WORDS // 2)
        batch_size = _SCORE_BATCH_SIZE // len(self.item) + 1
        for batch_start in range(0, len(passages.terms), batch_size):
            term_matrix = PassageMatrix(
                passages.terms[batch_start : batch_start + batch_size], self._weights
            )
            dot_products = reduce(
                np.matmul, self._factors[1:], term_matrix.times(self._factors[0])
            )
            hits = np.flatnonzero(dot_products >= self._least / term_matrix.row_scale)
            passage_idx, column_idx = np.divmod(hits, len(self._compared))
            cosines = (
                dot_products[passage_idx, column_idx]
                * term_matrix.row_scale[passage_idx, 0]
            )
            passage_idx = passage_idx + batch_start
            query_idx = self._compared[column_idx]
            yield passages.text[passage_idx], query_idx, passages.start[
                passage_idx
            ] - self.start[query_idx], cosines


def _find_candidates(texts: DataFrame, query_block: _QueryBlock) -> DataFrame:
    broadcast_queries = texts.sparkSession.sparkContext.broadcast(query_block)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from broadcast_queries.value.search(batch)

    schema = "doc_id long, text_hash long, item long, cosine double, around binary"
    return scan_slices(texts, search_batches, schema, "words", SLICE_BYTES // 2)


def weighted_lcs(
    item_words: np.ndarray, weights: np.ndarray, text_words: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of the item and the text."""
    positions_by_word: dict[int, list[int]] = {}
    for position, word in enumerate(text_words.tolist()):
        positions_by_word.setdefault(word, []).append(position)

    # Pareto frontier of subsequences by end position and total weight. Both lists are ascending.
    ends, totals = [-1], [0.0]
    for word, weight in zip(item_words.tolist(), weights.tolist()):
        for position in reversed(positions_by_word.get(word, ())):
            insert_idx = bisect_left(ends, position)
            total = totals[insert_idx - 1] + weight
            dominated_end = bisect_right(totals, total, insert_idx)
            if dominated_end == len(ends) or ends[dominated_end] > position:
                ends[insert_idx:dominated_end], totals[insert_idx:dominated_end] = [
                    position
                ], [total]
    return totals[-1]


def _verify_candidates(
    candidates: pa.RecordBatch, term_weights: TermWeights, search: LeakSearchConfig
) -> Columns:
    """Return the candidates confirmed as leaks, with their item overlap and answer coverage."""

    def split_hashes_by_row(column: str) -> list[np.ndarray]:
        hashes, bounds = read_hashes(candidates[column])
        return np.split(hashes, bounds[1:-1])

    def compute_coverage(words: np.ndarray, context_vocab: set[int]) -> float:
        weights = term_weights.of_term[hashes_to_terms(words)].tolist()
        return sum(
            w for w, word in zip(weights, words.tolist()) if word in context_vocab
        ) / sum(weights)

    leak_indices = []
    overlaps = []
    answer_coverages = []
    for row_idx, (context, item, answer) in enumerate(
        zip(*map(split_hashes_by_row, ("around", "words", "answer")))
    ):
        context_vocab = set(context.tolist())
        answer_coverage = compute_coverage(answer, context_vocab)
        has_answer = answer_coverage >= search.min_answer
        if len(item) < search.min_words:
            min_overlap, evidence = np.inf, (
                np.append(item, answer) if has_answer else item
            )
            exact_matches = (
                evidence for _ in find_shared_runs(item, context, len(item))
            )
        else:
            min_overlap = (
                search.min_overlap_with_answer if has_answer else search.min_overlap
            )
            exact_matches = find_shared_runs(item, context, search.run_words)
        has_rare_match = any(map(term_weights.are_telling, exact_matches))
        if has_rare_match or compute_coverage(item, context_vocab) >= min_overlap:
            weights = term_weights.of_term[hashes_to_terms(item)].astype(float)
            overlap = weighted_lcs(item, weights, context) / weights.sum()
            if has_rare_match or overlap >= min_overlap:
                leak_indices.append(row_idx)
                overlaps.append(overlap)
                answer_coverages.append(answer_coverage)
    leaks = candidates.select([*_DOCUMENT_KEYS, "item_id", "cosine"]).take(
        np.array(leak_indices, np.int64)
    )
    return *leaks.columns, overlaps, answer_coverages


def _search_leaks(
    texts: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    spark, items = texts.sparkSession, store(items)
    if items.isEmpty():
        return spark.createDataFrame([], _LEAK_SCHEMA)
    texts = store(
        map_slices(texts, _hash_documents, "doc_id long, text_hash long, words binary")
    )
    space = fit_latent_space(
        texts, items, search.rank, search.power_iterations, search.seed
    )
    broadcast_weights = spark.sparkContext.broadcast(space.weights)

    schema = "item long, start long, item_words long, terms array<int>, words binary"
    split_items = partial(_split_items_into_passages, run_words=search.run_words)
    passages_df = map_slices(
        items.select("item", "words"), split_items, schema, by="words"
    )
    passage_iter = passages_df.toLocalIterator()
    candidate_dfs = []
    while block := list(islice(passage_iter, search.block_passages)):
        candidate_dfs.append(_find_candidates(texts, _QueryBlock(block, space, search)))
    candidates_df = lookup(
        store(reduce(DataFrame.union, candidate_dfs)), items, ["item"]
    )

    return (
        map_slices(
            candidates_df,
            lambda batch: _verify_candidates(batch, broadcast_weights.value, search),
            _LEAK_SCHEMA,
            "around",
        )
        .groupBy(*_DOCUMENT_KEYS, "item_id")
        .agg(*(F.max(name).alias(name) for name in ("cosine", "overlap", "answer")))
    )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    answer: str | None = None,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return one row per distinct document and benchmark item that it contains.

    The columns are doc_id, text_hash, item_id, cosine, and the matched fractions ``overlap`` and
    ``answer``. The cosine is null if the item was found only by an exact n-gram match.

    The benchmark has item_id, text and an optional answer column named by ``answer``. Items without
    an answer fall back to their last eight words. Null and empty texts never match, duplicate rows
    count once, null IDs are preserved and other columns are ignored.
    """
    items_df = _read_items(benchmark_df, answer)
    return materialize_and_clean_up(
        lambda: _search_leaks(
            _select_with_document_keys(docs_df, sanitize_text()), items_df, search
        )
    )


def build_contamination_report(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Report each row's ``contaminated`` flag, leaked item count and highest-overlap item.

    Ties in overlap are broken by the lowest item ID.
    """
    best_match = F.min(
        struct((-col("overlap")).alias("rank"), "item_id", "overlap")
    ).alias("best")
    summary_df = leaks_df.groupBy(*_DOCUMENT_KEYS).agg(
        count("*").alias("n_items"), best_match
    )
    return lookup(
        _select_with_document_keys(docs_df),
        summary_df,
        _DOCUMENT_KEYS,
        nulls_match=True,
    ).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        zeroifnull("best.overlap").alias("overlap"),
    )


def drop_contaminated(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all input columns."""
    keyed_df = _select_with_document_keys(docs_df, struct("*").alias("row"))
    contaminated_keys_df = leaks_df.select(*_DOCUMENT_KEYS).distinct()
    return lookup(
        keyed_df, contaminated_keys_df, _DOCUMENT_KEYS, "anti", nulls_match=True
    ).select("row.*")
