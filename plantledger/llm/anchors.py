"""Split texts into segments so that identical windows always fall in segments with the same anchor.

A window's anchor is the minimum hash of its substrings of ``gram`` bytes, as in winnowing
(Schleimer, Wilkerson and Aiken, 2003). It depends only on the window's content and rarely changes
between adjacent windows. A segment is a run of consecutive windows with the same anchor.
"""

from typing import NamedTuple

import numpy as np

from plantledger.llm.arrays import expand_row_indices, find_run_starts

# Blocks of this many windows fit in the CPU cache, and their positions fit in 16 bits.
MAX_WINDOW = _BLOCK = 1 << 15

_POSITION_MASK = np.uint64(0xFFFF)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Segments(NamedTuple):
    """Segment arrays. ``recurs`` flags a repeated anchor, indicating possible self-duplication."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a rolling aggregate from one element to ``width`` elements."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def _find_anchor_changes(
    data: np.ndarray, block_start: int, window: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the window start, new anchor position and hash for each anchor change in a block."""
    hashes = data[block_start : block_start + _BLOCK + window - 1].astype(np.uint64)
    for level, step in enumerate(_doubling_steps(gram)):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 2**level, 2**64))
            + hashes[step:]
        )
    hashes *= np.uint64(_HASH_MULTIPLIER)
    rolling_min = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window - gram + 1):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
    change_points = find_run_starts(rolling_min)
    anchor_positions = (rolling_min[change_points] & _POSITION_MASK).astype(np.int64)
    return (
        change_points + block_start,
        anchor_positions + block_start,
        hashes[anchor_positions].view(np.int64),
    )


def split_into_segments(
    data: np.ndarray, bounds: np.ndarray, window: int, gram: int
) -> Segments:
    """Assign every window of the texts to exactly one segment of at most ``window`` windows."""
    if np.diff(bounds).max(initial=0) < window:
        return Segments(*np.zeros((4, 0), np.int64), np.zeros(0, bool))
    blocks = [
        _find_anchor_changes(data, block_start, window, gram)
        for block_start in range(0, len(data) - window + 1, _BLOCK)
    ]
    change_points, anchor_positions, anchors = map(np.concatenate, zip(*blocks))

    window_stops = bounds[1:] - window + 1
    starts = np.sort(np.concatenate([change_points, bounds[bounds < len(data)]]))
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = starts < window_stops[text_idx]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    change_idx = np.searchsorted(change_points, starts, "right") - 1

    run_first = find_run_starts(text_idx, anchors[change_idx])
    run_last = np.append(run_first[1:], len(starts)) - 1
    run_stops = np.minimum(
        np.append(starts[run_first[1:]], len(data)), window_stops[text_idx[run_first]]
    )
    anchor_recurs = (
        anchor_positions[change_idx[run_first]]
        != anchor_positions[change_idx[run_last]]
    )

    run_idx, segment_idx = expand_row_indices(
        -((starts[run_first] - run_stops) // window)
    )
    first_idx = run_first[run_idx]
    segment_starts = starts[first_idx] + segment_idx * window
    window_counts = np.minimum(run_stops[run_idx] - segment_starts, window)
    relative_starts = segment_starts - bounds[text_idx[first_idx]]
    return Segments(
        text_idx[first_idx],
        relative_starts,
        window_counts,
        anchors[change_idx[first_idx]],
        anchor_recurs[run_idx],
    )
