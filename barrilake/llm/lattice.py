"""Forward-backward algorithm over the lattice of all segmentations of a word into vocabulary tokens."""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from barrilake.llm.arrays import expand_group_sizes, to_flat_bytes

# Longer words are split into several. This bounds the loops and keeps every product within float64 range.
MAX_WORD_BYTES = 32
# Equal-length words are processed in vectorized batches. The batch size is this limit divided by the number of models.
_MAX_CELLS_PER_BATCH = 2**15


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level token trie. Node IDs index ``edges``, which packs each node's parent and byte; -1 means no node."""

    edges: pd.Index
    piece_at: np.ndarray
    n_pieces: int

    def arcs(self, word_bytes: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
        """Return the lattice arcs as ``(start, stop, token_ids)``, sorted by start.

        ``word_bytes`` has one column per word. ``token_ids`` holds each word's token for that span, or -1 if none.
        """
        nodes = np.zeros(word_bytes.shape, np.int64)
        lattice_arcs = []
        for length in range(1, len(word_bytes) + 1):
            is_active = nodes >= 0
            if not is_active.any():
                break
            nodes[is_active] = self.edges.get_indexer(
                nodes[is_active] << 8 | word_bytes[length - 1 :][is_active]
            )
            token_ids = self.piece_at[nodes]
            lattice_arcs += [
                (start, start + length, token_ids[start])
                for start in np.flatnonzero(token_ids.max(axis=1) >= 0)
            ]
            nodes = nodes[:-1]
        return sorted(lattice_arcs, key=lambda arc: arc[0])


def build_vocabulary(tokens: Sequence[bytes]) -> Vocabulary:
    """Build a trie from ``tokens``, which must include all 256 single bytes so that any word can be segmented."""
    if len({token for token in tokens if len(token) == 1}) < 256:
        raise ValueError("The vocabulary must hold all 256 bytes.")
    nodes, terminal_nodes = {-1: 0}, []
    for token in tokens:
        node = 0
        for byte in token:
            node = nodes.setdefault(node << 8 | byte, len(nodes))
        terminal_nodes.append(node)
    token_id_by_node = np.full(len(nodes) + 1, -1)
    token_id_by_node[terminal_nodes] = np.arange(len(tokens))
    return Vocabulary(pd.Index(list(nodes)), token_id_by_node, len(tokens))


def read_vocabulary(path: str) -> Vocabulary:
    """Load a vocabulary from a tiktoken rank file, which has a base64-encoded token and its rank on each line."""
    return build_vocabulary(
        [
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
        ]
    )


def _group_by_length(
    words: pa.Array, n_models: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length words as their indices and a byte matrix with one space-prefixed word per column."""
    data, offsets = to_flat_bytes(words)
    word_indices, chunk_indices = expand_group_sizes(
        -(-np.diff(offsets) // MAX_WORD_BYTES)
    )
    starts = offsets[word_indices] + chunk_indices * MAX_WORD_BYTES
    lengths = np.minimum(offsets[word_indices + 1] - starts, MAX_WORD_BYTES)
    for length in np.flatnonzero(np.bincount(lengths)):
        same_length = np.flatnonzero(lengths == length)
        for batch in np.array_split(
            same_length, -(-len(same_length) * n_models // _MAX_CELLS_PER_BATCH)
        ):
            word_bytes = data[starts[batch] + np.arange(-1, length)[:, None]]
            word_bytes[0] = ord(" ")
            yield word_indices[batch], word_bytes


def _sum_path_probabilities(
    arcs: Sequence[tuple], origin: int, shape: tuple[int, int], token_probs: np.ndarray
) -> np.ndarray:
    """Return the total probability of all paths from ``origin``, indexed by position, word and model.

    The last row of ``token_probs`` must be zero, so that missing tokens (ID -1) contribute nothing.
    """
    path_probs = np.zeros((shape[0] + 1, shape[1], token_probs.shape[1]))
    path_probs[origin] = 1
    for source, target, token_ids in arcs:
        path_probs[target] += path_probs[source] * token_probs.take(token_ids, axis=0)
    return path_probs


def compute_log_likelihoods(
    words: pa.Array, vocabulary: Vocabulary, token_probs: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood of each word under each model, marginalized over all segmentations.

    ``token_probs`` has shape ``(n_tokens, n_models)``.
    """
    token_probs = np.pad(token_probs, ((0, 1), (0, 0)))
    result = np.zeros((len(words), token_probs.shape[1]))
    for word_indices, word_bytes in _group_by_length(words, token_probs.shape[1]):
        np.add.at(
            result,
            word_indices,
            np.log(
                _sum_path_probabilities(
                    vocabulary.arcs(word_bytes), 0, word_bytes.shape, token_probs
                )[-1]
            ),
        )
    return result


def compute_expected_counts(
    words: pa.Array,
    word_counts: np.ndarray,
    vocabulary: Vocabulary,
    token_probs: np.ndarray,
) -> np.ndarray:
    """Return each token's expected count under one model's ``token_probs``, weighting words by ``word_counts``."""
    token_probs = np.append(token_probs, 0)[:, None]
    expected_counts = np.zeros(len(token_probs))
    for word_indices, word_bytes in _group_by_length(words, 1):
        arcs = vocabulary.arcs(word_bytes)
        reversed_arcs = [
            (stop, start, token_ids) for start, stop, token_ids in reversed(arcs)
        ]
        forward = _sum_path_probabilities(arcs, 0, word_bytes.shape, token_probs)[
            :, :, 0
        ]
        backward = _sum_path_probabilities(
            reversed_arcs, -1, word_bytes.shape, token_probs
        )[:, :, 0]
        forward *= word_counts[word_indices] / forward[-1]
        for start, stop, token_ids in arcs:
            np.add.at(
                expected_counts,
                token_ids,
                forward[start] * token_probs[token_ids, 0] * backward[stop],
            )
    return expected_counts[:-1]
