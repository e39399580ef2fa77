"""Split texts into overlapping passages so identical windows can be co-located, and find the repeats among them.

A window is a fixed-length byte string. Its anchor (minimizer) is the minimum hash over its substrings of a shorter
length, so it depends only on the window's content. A passage is a run of consecutive windows with the same anchor.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from barrilake.llm import bwt
from barrilake.llm.arrays import (
    expand_group_sizes,
    to_flat_bytes,
    sizes_to_offsets,
    find_run_starts,
)

# Shards and blocks are sized to fit in a single core's CPU cache.
SHARD_BYTES = 2**14
_WINDOWS_PER_BLOCK = 2**15

_POSITION_MASK = 2**24 - 1


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    combined = (first + 1) * 0x9E3779B97F4A7C15
    combined ^= combined >> 29
    combined += second
    return combined


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor of each window whose anchor position differs from the previous window's."""
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    prev_position = -1
    for block_start in range(0, len(data) - window + 1, _WINDOWS_PER_BLOCK):
        block = data[
            block_start : block_start + _WINDOWS_PER_BLOCK + window - 1
        ].astype(np.uint64)
        hashes = _rolling_reduce(block, anchor_bytes, _combine_hashes).view(np.int64)
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes))
        positions = (
            _rolling_reduce(sort_keys, window - anchor_bytes + 1, np.minimum)
            & _POSITION_MASK
        )
        change_points = find_run_starts(positions)[
            int(block_start + positions[0] == prev_position) :
        ]
        starts.append(block_start + change_points)
        anchors.append(hashes[positions[change_points]])
        prev_position = block_start + positions[-1]
    return np.concatenate(starts), np.concatenate(anchors)


def split_passages(
    texts: pa.Array, window: int, anchor_bytes: int
) -> dict[str, np.ndarray]:
    """Return each passage's ``text`` index, ``start``, ``length`` and ``anchor``. Each window is in exactly one passage.

    ``recurs`` flags a run of windows in which the same anchor occurs at multiple positions, as in periodic text. Such
    runs can be long, so they are split into passages of ``window`` windows each.
    """
    data, offsets = to_flat_bytes(texts)
    change_points, anchors = _find_anchor_changes(data, window, anchor_bytes)
    # Windows were computed across text boundaries. Keep only those contained in a single text.
    starts = np.union1d(change_points, offsets[:-1])
    text_indices = np.searchsorted(offsets[:-1], starts, side="right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_indices + 1] - window + 1
    )
    starts, stops, text_indices = (
        column[starts < stops] for column in (starts, stops, text_indices)
    )
    anchors = anchors[np.searchsorted(change_points, starts, side="right") - 1]

    run_starts = find_run_starts(text_indices, anchors)
    n_positions = np.diff(run_starts, append=len(starts))
    n_windows = stops[run_starts + n_positions - 1] - starts[run_starts]
    run_idx, chunk_idx = expand_group_sizes(-(-n_windows // window))
    first_idx = run_starts[run_idx]
    return {
        "text": text_indices[first_idx],
        "start": starts[first_idx]
        - offsets[text_indices[first_idx]]
        + chunk_idx * window,
        "length": np.minimum(n_windows[run_idx] - chunk_idx * window, window)
        + window
        - 1,
        "anchor": anchors[first_idx],
        "recurs": n_positions[run_idx] > 1,
    }


def find_repeated_ranges(
    passages: pa.Array,
    n_copies: np.ndarray,
    window: int,
    shard_bytes: int = SHARD_BYTES,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, start and stop of each run of repeated windows in UTF-8 passages of ``n_copies`` each.

    Passages are sharded round-robin, and the shards' Burrows-Wheeler transforms are merged. Rows sharing a prefix of
    ``window`` symbols then form an interval, and any interval representing two or more occurrences is a repeat.
    """
    n_shards = min(-(-len(to_flat_bytes(passages)[0]) // shard_bytes), len(passages))
    shard_ids = np.arange(len(passages)) % n_shards
    passage_order = np.argsort(shard_ids, kind="stable")
    data, offsets = to_flat_bytes(passages.take(passage_order))
    # Byte 255 never occurs in UTF-8, so shifting by one frees symbol 0 for use as the passage terminator.
    symbols = np.insert(data + 1, offsets[1:], 0)
    offsets += np.arange(len(offsets))

    shard_offsets = offsets[sizes_to_offsets(np.bincount(shard_ids))]
    transforms, suffix_arrays = zip(
        *map(bwt.transform, np.split(symbols, shard_offsets[1:-1]))
    )
    interleave, lcp = bwt.merge(transforms, window)
    positions = np.concatenate(
        [starts + offset for starts, offset in zip(suffix_arrays, shard_offsets)]
    )[interleave]

    n_windows = np.maximum(np.diff(offsets) - window, 0)
    run_lengths = np.column_stack([n_windows, np.diff(offsets) - n_windows]).ravel()
    occurrences = np.repeat(
        np.column_stack(
            [n_copies[passage_order], np.zeros(len(passage_order))]
        ).ravel(),
        run_lengths,
    )
    interval_ids = np.cumsum(lcp < window)
    is_repeat = np.zeros(len(symbols) + 1, bool)
    is_repeat[positions + 1] = (np.bincount(interval_ids, occurrences[positions]) > 1)[
        interval_ids
    ]

    starts, stops = np.flatnonzero(is_repeat[1:] != is_repeat[:-1]).reshape(-1, 2).T
    passage_idx = np.searchsorted(offsets, starts, side="right") - 1
    return (
        passage_order[passage_idx],
        starts - offsets[passage_idx],
        stops - offsets[passage_idx] + window - 1,
    )
