"""Balanced bin packing using the Karmarkar-Karp largest differencing method."""

import heapq
from collections.abc import Sequence

# (item index, start offset within the item, segment length).
Segment = tuple[int, int, int]
# (total length, segments). A partition is a min-heap of its non-empty bins.
Bin = tuple[int, list[Segment]]


def _merge_partitions(bins: list[Bin], other_bins: list[Bin], n_bins: int) -> int:
    """Merge ``other_bins`` into ``bins`` in place, pairing heaviest with lightest. Return the largest merged load."""
    n_empty = min(n_bins - len(bins), len(other_bins))
    lightest_bins = [
        (0, []) if i < n_empty else heapq.heappop(bins) for i in range(len(other_bins))
    ]
    max_load = 0
    for (load, segments), (other_load, other_segments) in zip(
        lightest_bins, sorted(other_bins, reverse=True)
    ):
        segments += other_segments
        heapq.heappush(bins, (load + other_load, segments))
        max_load = max(max_load, load + other_load)
    return max_load


def partition_balanced(lengths: Sequence[int], n_bins: int) -> list[Bin]:
    """Partition items into at most ``n_bins`` bins of similar load, without splitting any item.

    Each item starts as its own partition with one non-empty bin. The two partitions with the largest difference
    between their heaviest and lightest bins are merged so that their imbalances cancel, until one partition remains.
    """
    partitions = [
        (-length, item, length, [(length, [(item, 0, length)])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_load, bins = heapq.heappop(partitions)
        _, _, other_max_load, other_bins = heapq.heappop(partitions)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        max_load = max(
            max_load, other_max_load, _merge_partitions(bins, other_bins, n_bins)
        )
        imbalance = max_load - (bins[0][0] if len(bins) == n_bins else 0)
        heapq.heappush(partitions, (-imbalance, partition_id, max_load, bins))
    return partitions[0][3] if partitions else []


def _split_overflow(bins: list[Bin], n_bins: int, capacity: int) -> list[Bin]:
    """Split off and redistribute any load above ``capacity``. Each pass fills at least one more bin exactly."""
    while True:
        overflow_bins = []
        for load, segments in bins:
            while load > capacity:
                item, start, length = segments.pop()
                excess = min(length, load - capacity)
                if excess < length:
                    segments.append((item, start, length - excess))
                overflow_bins.append(
                    (excess, [(item, start + length - excess, excess)])
                )
                load -= excess
        if not overflow_bins:
            return bins
        bins = sorted((min(load, capacity), segments) for load, segments in bins)
        for overflow_bin in sorted(overflow_bins, reverse=True):
            _merge_partitions(bins, [overflow_bin], n_bins)


def pack_bins(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Segment]]:
    """Pack items into balanced bins of at most ``capacity``, raising the bin count from its lower bound until all fit.

    Items are split only if keeping them whole would leave more than a ``max_padding`` fraction of total capacity unused.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    total_length = sum(lengths)
    n_bins = -(-total_length // capacity)
    while True:
        bins = partition_balanced(lengths, n_bins)
        n_extra_bins = -(-sum(max(load - capacity, 0) for load, _ in bins) // capacity)
        if (
            not n_extra_bins
            or total_length < (1 - max_padding) * (n_bins + n_extra_bins) * capacity
        ):
            return sorted(
                sorted(segments)
                for _, segments in _split_overflow(bins, n_bins, capacity)
            )
        n_bins += n_extra_bins
