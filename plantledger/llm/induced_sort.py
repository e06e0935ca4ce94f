"""Suffix array construction for a single shard using SA-IS (Nong, Zhang and Chan, 2009).

The input text is an integer array terminated by a unique 0 sentinel. A suffix is *S-type* if it
sorts before the next suffix and *L-type* otherwise. An *LMS* (leftmost S-type) suffix is an S-type
suffix that follows an L-type suffix.
"""

import numpy as np


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. In a run of equal symbols, the symbol after it sets the type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = text[run_ends] < text[run_ends + 1]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place LMS suffixes at their bucket tails, then induce the L-type and S-type order in two passes."""
    bucket_sizes = np.bincount(text)
    bucket_ends = np.cumsum(bucket_sizes)
    order = [0] * len(text)
    tails = bucket_ends.tolist()
    for lms_position, symbol in zip(
        lms_positions[::-1].tolist(), text[lms_positions[::-1]].tolist()
    ):
        tails[symbol] -= 1
        order[tails[symbol]] = lms_position

    # The symbol preceding each suffix, or 0 if this pass has nothing to induce. Empty slots hold 0.
    preceding_l_symbols = memoryview(np.roll(text * ~is_s_type, 1))
    heads = (bucket_ends - bucket_sizes).tolist()
    for suffix in order:
        if symbol := preceding_l_symbols[suffix]:
            slot = heads[symbol]
            heads[symbol] = slot + 1
            order[slot] = suffix - 1

    preceding_s_symbols = memoryview(np.roll(text * is_s_type, 1))
    tails = bucket_ends.tolist()
    for suffix in reversed(order):
        if symbol := preceding_s_symbols[suffix]:
            tails[symbol] = slot = tails[symbol] - 1
            order[slot] = suffix - 1
    return np.fromiter(order, np.int64, len(order))


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of distinct positions, capped at its limit."""
    lengths = np.zeros(len(left), np.int64)
    active_pairs, offset = np.flatnonzero(limits), 0
    while len(active_pairs):
        active_pairs = active_pairs[
            text[left[active_pairs] + offset] == text[right[active_pairs] + offset]
        ]
        offset += 1
        lengths[active_pairs] = offset
        active_pairs = active_pairs[limits[active_pairs] > offset]
    return lengths


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, in linear time."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # One induced sort orders the LMS substrings, regardless of the initial order of LMS positions.
    order = _induced_sort(text, is_s_type, lms_positions)
    lms_order = (np.cumsum(is_lms) - 1)[order[is_lms[order]]]
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
    differs = (
        _common_prefix_lengths(text, starts[1:], starts[:-1], limits) < lengths[1:]
    )
    if not differs.all():
        reduced_text = np.zeros(len(lms_positions), np.int32)
        reduced_text[lms_order[1:]] = np.cumsum(differs)
        starts = lms_positions[build_suffix_array(reduced_text)]
    return _induced_sort(text, is_s_type, starts)


def build_permuted_lcp(
    text: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in the suffix array and their LCP length, in text order.

    If both suffixes follow the same symbol, the longest common prefix (LCP) is one shorter than at
    the previous position (Karkkainen, Manzini and Puglisi, 2009), so only the remaining,
    irreducible pairs are compared.
    """
    positions = np.arange(len(text))
    previous = np.empty(len(text), np.int64)
    previous[order] = np.roll(order, 1)
    irreducible = np.flatnonzero(text[positions - 1] != text[previous - 1])
    match_ends = positions.copy()
    match_ends[irreducible] += _common_prefix_lengths(
        text, irreducible, previous[irreducible], len(text) - irreducible
    )
    return previous, np.maximum.accumulate(match_ends) - positions
