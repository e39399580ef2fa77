"""Brute-force reference implementations that compute the expected output of the corpus operators."""

import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

import numpy as np


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_repeat_masks(
    texts: Sequence[str | None], window_size: int
) -> list[np.ndarray]:
    """Return one mask per text, marking bytes covered by a window that occurs more than once in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [
            hash(data[start : start + window_size])
            for start in range(len(data) - window_size + 1)
        ]
        for data in encoded
    ]
    counts = Counter(itertools.chain.from_iterable(window_hashes))
    masks = [np.zeros(len(data), bool) for data in encoded]
    for mask, text_hashes in zip(masks, window_hashes):
        for start, key in enumerate(text_hashes):
            if counts[key] > 1:
                mask[start : start + window_size] = True
    return masks


def mask_to_spans(mask: np.ndarray) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\1+", mask.tobytes())]


def remove_masked_bytes(text: str | None, mask: np.ndarray) -> bytes:
    return np.frombuffer((text or "").encode(), np.uint8)[~mask].tobytes()


def remove_repeated_lines(
    texts: Mapping[int, str | None], threshold: float = 0.8
) -> dict[int, str | None]:
    seen_by_size, cleaned = defaultdict(set), {}
    for doc_id, text in sorted(texts.items()):
        kept_lines = []
        for line in (text or "").split("\n"):
            words = frozenset(split_words(line))
            sizes = range(int(len(words) * threshold), int(len(words) / threshold) + 2)
            candidates = itertools.chain.from_iterable(
                seen_by_size[size] for size in sizes
            )
            overlaps = (
                (len(words & candidate), len(words) + len(candidate))
                for candidate in candidates
            )
            if not words or not any(
                shared / (total - shared) >= threshold for shared, total in overlaps
            ):
                kept_lines.append(line)
            seen_by_size[len(words)].add(words)
        cleaned[doc_id] = text and "\n".join(kept_lines)
    return cleaned


def count_shingles(text: str | None) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def weighted_jaccard_similarity(left: Counter, right: Counter) -> float:
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def find_duplicate_clusters(texts: Mapping[int, str | None]) -> dict[int, int]:
    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in {
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    }:
        if (
            left_id not in clusters[right_id]
            and weighted_jaccard_similarity(bags[left_id], bags[right_id]) >= 0.8
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def compute_quality_rule_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def compute_source_targets(
    word_counts: Mapping[str | None, int],
) -> dict[str | None, float]:
    """Return the target word count for each source.

    Weights cycle through 5, 2 and 1, the budget is 1.5 times the total word count, and each source is capped at
    two epochs.
    """
    weights = dict(
        zip(
            sorted(word_counts, key=lambda source: (source is None, source)),
            itertools.cycle((5, 2, 1)),
        )
    )
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(word_counts.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2.0 * word_counts[source]
            for source, target in targets.items()
            if target > 2 * word_counts[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def find_exact_neighbors(
    vectors: Mapping[int, Sequence[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    ids = [vec_id for vec_id in vectors if vec_id != query_id]
    scores = (np.array([vectors[vec_id] for vec_id in ids]) * vectors[query_id]).cumsum(
        axis=1
    )[:, -1]
    return sorted(zip(ids, scores.tolist()), key=lambda hit: (-hit[1], hit[0]))[:k]


def compute_padding_ratio(chunks: Sequence[Mapping], capacity: int) -> float:
    """Return the padding ratio, asserting that each sequence is contiguous from offset 0 and within capacity."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert (
            chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
            and chunk["length"] > 0
        )
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sequence_lengths.total() / (capacity * len(sequence_lengths))
