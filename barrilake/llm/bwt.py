"""Burrows-Wheeler transform (BWT) of string collections, and BWT merging by interleave refinement.

A BWT has one row per suffix, in sorted order, and stores the symbol preceding that suffix. Symbols are bytes, and 0
terminates a string. Suffixes that are equal up to their terminators keep the order of their strings.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from barrilake.llm.arrays import sizes_to_offsets

# Number of leading symbols of a suffix that fit in one machine word (its packed prefix).
_PREFIX_SYMBOLS = 8
_POWERS_OF_256 = 256 ** np.arange(_PREFIX_SYMBOLS, dtype=np.uint64)


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and the suffix array of concatenated, 0-terminated strings.

    Suffixes are ranked by increasingly long prefixes. Each sort key packs as many ranks as fit alongside the suffix
    position, so smaller shards need fewer sorts.
    """
    positions = np.arange(len(symbols))
    is_terminator = symbols == 0
    position_bits = (len(symbols) - 1).bit_length()
    ranks = np.where(
        is_terminator, np.cumsum(is_terminator) - 1, symbols + is_terminator.sum()
    )
    prefix_len = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (63 - position_bits) // rank_bits
        if ranks_per_key < 2:
            raise ValueError("A shard must have fewer than 2^20 symbols.")
        keys = ranks.copy()
        for offset in range(prefix_len, ranks_per_key * prefix_len, prefix_len):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        keys = np.sort(keys << position_bits | positions)
        suffix_array = keys & (1 << position_bits) - 1
        keys >>= position_bits
        is_new_key = keys[1:] != keys[:-1]
        if is_new_key.all():
            return symbols[suffix_array - 1], suffix_array
        ranks[suffix_array], prefix_len = (
            sizes_to_offsets(is_new_key),
            prefix_len * ranks_per_key,
        )


def _build_prefixes_and_successors(
    bwts: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed prefix of each row of the concatenated shards, and the row of the suffix after that prefix.

    Both are derived from the BWTs alone by inverting the LF mapping: the i-th row that starts with a symbol continues
    at the row holding the i-th occurrence of that symbol.
    """
    offsets = sizes_to_offsets([len(shard) for shard in bwts])
    successors = np.concatenate(
        [
            np.argsort(shard, kind="stable") + offset
            for shard, offset in zip(bwts, offsets)
        ]
    )
    prefixes = np.concatenate(bwts)[successors].astype(np.uint64)
    terminator_rows = np.flatnonzero(prefixes == 0)
    successors[terminator_rows] = terminator_rows
    for n_bits in (8, 16, 32):
        prefixes = prefixes << n_bits | prefixes[successors]
        successors = successors[successors]
    return prefixes, successors


def _packed_lcp_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of packed prefixes, stopping at a terminator."""
    n_trailing_zeros = np.bitwise_count(~left & (left - 1)) >> 3
    return _PREFIX_SYMBOLS - np.maximum(
        np.searchsorted(_POWERS_OF_256, left ^ right, side="right"), n_trailing_zeros
    )


class _DoublingPass(NamedTuple):
    """State after one prefix-doubling pass.

    Two rows share their first ``depth`` symbols if and only if their ``blocks`` entries are equal. ``ahead`` maps each
    row to the row of the suffix ``depth`` symbols later.
    """

    depth: int
    blocks: np.ndarray
    ahead: np.ndarray


def _run_prefix_doubling(
    prefixes: np.ndarray, successors: np.ndarray, max_depth: int
) -> tuple[np.ndarray, list[_DoublingPass]]:
    # Each shard's rows are already sorted, so a stable sort only has to merge those runs.
    interleave = np.argsort(prefixes, kind="stable")
    keys = prefixes[interleave]
    is_tied = (keys[1:] == keys[:-1]) & (keys[1:].astype(np.uint8) != 0)
    positions = np.arange(len(prefixes))
    rows = interleave
    block_ids = np.empty_like(interleave)
    passes = []
    while True:
        # A block's ID is its start position in the interleave.
        ties = np.concatenate([[False], is_tied, [False]])
        block_ids[rows] = np.maximum.accumulate(positions * ~ties[:-1])
        passes.append(
            _DoublingPass(
                _PREFIX_SYMBOLS << len(passes),
                block_ids.astype(np.int32),
                successors.astype(np.int32),
            )
        )
        unresolved = np.flatnonzero(ties[:-1] | ties[1:])
        if passes[-1].depth >= max_depth or not len(unresolved):
            return interleave, passes
        positions = positions[unresolved]
        rows = rows[unresolved]
        keys = block_ids[rows] << 32 | block_ids[successors[rows]]
        order = np.argsort(keys, kind="stable")
        rows, keys = rows[order], keys[order]
        interleave[positions], is_tied, successors = (
            rows,
            keys[1:] == keys[:-1],
            successors[successors],
        )


def _compute_lcp_lengths(
    left: np.ndarray,
    right: np.ndarray,
    prefixes: np.ndarray,
    passes: list[_DoublingPass],
) -> np.ndarray:
    """Return the LCP length of each pair of rows.

    Advance each pair by the depth of every pass in which it is tied, deepest first, then compare packed prefixes.
    """
    lcp = _packed_lcp_lengths(prefixes[left], prefixes[right])
    full_matches = np.flatnonzero(lcp == _PREFIX_SYMBOLS)
    left = left[full_matches]
    right = right[full_matches]
    n_matched = np.zeros_like(full_matches)
    for depth, block_ids, successors in reversed(passes):
        tied = np.flatnonzero(block_ids[left] == block_ids[right])
        left[tied], right[tied] = successors[left[tied]], successors[right[tied]]
        n_matched[tied] += depth
    lcp[full_matches] = n_matched + _packed_lcp_lengths(prefixes[left], prefixes[right])
    return lcp


def merge(bwts: Sequence[np.ndarray], max_depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge per-shard BWTs, returning the interleave of their rows in the combined BWT and the LCP array.

    The interleave holds row indices into the concatenated shards and preserves the row order within each shard. It
    starts in concatenation order, and each pass sorts it by a longer prefix: rows that are still tied are ordered by
    their successor rows (Holt and McMillan, 2014). Rows in singleton blocks are not revisited, and LCP lengths are
    derived from the passes (Egidi and Manzini, 2017). Here each pass looks ahead by the full current depth instead of
    one symbol, so the depth doubles.

    Rows that share ``max_depth`` symbols may stay in shard order, and their LCP length is capped at ``max_depth``.
    """
    prefixes, successors = _build_prefixes_and_successors(bwts)
    interleave, passes = _run_prefix_doubling(prefixes, successors, max_depth)
    lcp = _compute_lcp_lengths(interleave[:-1], interleave[1:], prefixes, passes)
    return interleave, np.append(0, np.minimum(lcp, max_depth))
