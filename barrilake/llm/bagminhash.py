"""Word shingling and BagMinHash signatures (Ertl, 2018).

Each weight level of each element has a rate-1 Poisson process whose points are assigned to random slots. A signature
slot stores the earliest point across all levels covered by the bag's weights, so two bags match in a slot with
probability equal to their weighted Jaccard similarity. Levels are not enumerated: each element starts with one process
covering all levels, and only processes with an early point are split into lower and upper level ranges.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from barrilake.llm.arrays import (
    expand_group_sizes,
    sizes_to_offsets,
    find_run_starts,
    splitmix64,
    split_words,
)

# Weight levels are the integers up to this bound, so counts have no discretization error.
_MAX_WEIGHT = 2**31
# Increment between the seeds of successive draws: 2^64 divided by the golden ratio.
_SEED_INCREMENT = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ShingleBags:
    """Shingle hashes per text, including duplicates. The hashes of text i are sorted and start at ``offsets[i]``."""

    shingles: np.ndarray
    offsets: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.shingles[start:stop]
            for start, stop in itertools.pairwise(self.offsets.tolist())
        )

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and count of each distinct shingle in each text."""
        text_indices = np.repeat(
            np.arange(len(self.offsets) - 1), np.diff(self.offsets)
        )
        starts = find_run_starts(text_indices, self.shingles)
        return (
            text_indices[starts],
            self.shingles[starts],
            np.diff(starts, append=len(text_indices)),
        )

    def as_sets(self) -> list[np.ndarray]:
        """Convert each bag to a set by making repeated shingles distinct. Intersection sizes are preserved."""
        occurrence_indices = expand_group_sizes(self.weighted()[2])[1].astype(np.uint64)
        return list(
            ShingleBags(
                self.shingles + occurrence_indices * _SEED_INCREMENT, self.offsets
            )
        )


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> ShingleBags:
    """Hash the word shingles of each text. Texts under ``shingle_size`` words, even empty ones, yield one shingle."""
    words, text_indices = split_words(texts)
    words = words.dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that a short text's shingle does not include words from the next text.
    n_words = np.bincount(text_indices, minlength=len(texts))
    padded = np.zeros(len(text_indices) + shingle_size * (len(texts) + 1), np.uint64)
    padded[np.arange(len(text_indices)) + shingle_size * text_indices] = word_hashes[
        words.indices.to_numpy()
    ]
    rolling_hashes = padded
    for shift in range(1, shingle_size):
        rolling_hashes = rolling_hashes[:-1] * _SEED_INCREMENT + padded[shift:]
    bag_sizes = np.maximum(n_words - shingle_size + 1, 1)
    bag_indices, positions = expand_group_sizes(bag_sizes)
    bags = ShingleBags(
        splitmix64(
            rolling_hashes[
                sizes_to_offsets(n_words + shingle_size)[bag_indices] + positions
            ]
        ),
        sizes_to_offsets(bag_sizes),
    )
    for bag in bags:
        bag.sort()
    return bags


def _to_uniform(random_bits: np.ndarray) -> np.ndarray:
    return ((random_bits >> 24).view(np.int64) + 0.5) / 2**40


def _draw_poisson_points(
    seeds: np.ndarray, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw a rate-1 exponential waiting time and a slot for each seed."""
    random_bits = splitmix64(seeds)
    return (
        -np.log(_to_uniform(random_bits)),
        (random_bits & 0xFFFFFF).view(np.int64) * n_slots >> 24,
    )


def _find_active_levels(
    elements: np.ndarray, weights: np.ndarray, horizons: np.ndarray, n_slots: int
) -> list[np.ndarray]:
    """Find the levels, up to each element's weight, whose first point falls within the time horizon.

    Return the element index, seed, time and slot of each level.
    """
    element_index = np.arange(len(elements))
    low, high = np.zeros_like(element_index), np.full_like(element_index, _MAX_WEIGHT)
    wait, slot = _draw_poisson_points(elements + _SEED_INCREMENT, n_slots)
    time, active_levels = wait / _MAX_WEIGHT, []
    while len(element_index):
        seed = splitmix64(elements[element_index] ^ (low << 32 | high).view(np.uint64))
        is_single_level = high - low == 1
        active_levels.append(
            [column[is_single_level] for column in (element_index, seed, time, slot)]
        )
        to_split = np.flatnonzero(~is_single_level)
        element_index, seed, low, high, time, slot = (
            column[to_split] for column in (element_index, seed, low, high, time, slot)
        )

        # Most weights are small, so split off the lowest levels first. One child range inherits the point, with
        # probability proportional to its rate, and the other draws a new point starting from that time.
        split_level = np.minimum(np.maximum(2 * low, 1), (low + high) >> 1)
        is_lower = _to_uniform(seed) * (high - low) < split_level - low
        wait, new_slot = _draw_poisson_points(seed + _SEED_INCREMENT, n_slots)
        children = []
        for child_low, child_high, inherits_point in (low, split_level, is_lower), (
            split_level,
            high,
            ~is_lower,
        ):
            child_time = np.where(
                inherits_point, time, time + wait / (child_high - child_low)
            )
            active = np.flatnonzero(
                (child_time <= horizons[element_index])
                & (child_low < weights[element_index])
            )
            child = (
                element_index,
                child_low,
                child_high,
                child_time,
                np.where(inherits_point, slot, new_slot),
            )
            children.append([column[active] for column in child])
        element_index, low, high, time, slot = map(np.concatenate, zip(*children))
    return list(map(np.concatenate, zip(*active_levels)))


def compute_signatures(
    bag_indices: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute a signature of ``n_slots`` times per bag. ``bag_indices`` is zero-based, and no bag may be empty.

    Points are drawn up to a time horizon by which a bag has likely filled all its slots. Once it has, later points
    cannot change the signature. Bags with unfilled slots are retried with a doubled horizon.
    """
    horizons = n_slots * (math.log(n_slots) + 2) / np.bincount(bag_indices, weights)
    signatures = np.full((len(horizons), n_slots), np.inf)
    while len(bag_indices):
        element_index, seed, time, slot = _find_active_levels(
            elements, weights, horizons[bag_indices], n_slots
        )
        bag = bag_indices[element_index]
        np.minimum.at(signatures.ravel(), bag * n_slots + slot, time)
        n_drawn = 2
        while len(bag):
            draw_indices = np.arange(n_drawn, n_drawn * 3 // 2, dtype=np.uint64)
            waits, slots = _draw_poisson_points(
                seed + draw_indices[:, None] * _SEED_INCREMENT, n_slots
            )
            times = time + waits.cumsum(axis=0)
            np.minimum.at(
                signatures.ravel(), (bag * n_slots + slots).ravel(), times.ravel()
            )
            active = np.flatnonzero(times[-1] <= horizons[bag])
            bag = bag[active]
            seed = seed[active]
            time = times[-1, active]
            n_drawn = n_drawn + len(draw_indices)
        needs_retry = (signatures.max(axis=1) > horizons)[bag_indices]
        bag_indices = bag_indices[needs_retry]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        horizons = horizons * 2
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature into one 64-bit LSH key per band of consecutive slots."""
    # Casting to float32 drops the low-order bits of the logarithm, which can differ between CPUs.
    slots = (
        signatures.astype(np.float32)
        .view(np.uint32)
        .reshape(len(signatures), n_bands, -1)
    )
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(slots.shape[2]):
        keys = splitmix64(keys + slots[:, :, row])
    return keys.view(np.int64)
