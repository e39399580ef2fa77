"""Per-text counts, and the quality model features derived from them.

Words are delimited by ASCII whitespace. Words and lines are compared exactly, not by hash.
"""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from barrilake.llm.arrays import (
    to_flat_bytes,
    sizes_to_offsets,
    split_words,
    make_text_udf,
)
from barrilake.llm.documents import WORD_PATTERN, sanitize_text

# Byte classes to count. A non-ASCII code point is counted once, by its leading UTF-8 byte.
_BYTE_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_exclamations": b"!?",
    "n_digits": string.digits.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_other_letters": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "n_uncounted": string.whitespace.encode() + bytes(range(0x80, 0xC0)),
}
_SHORT_WORD_BYTES = 3
_NGRAM_SIZE = 3

# Maps each ratio feature to its (numerator, denominator) counts.
_RATIO_FEATURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "plain_letter_share": ("n_other_letters", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "top_word_share": ("n_top_word_repeats", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = (*_RATIO_FEATURES, "log_words", "log_word_length", "log_line_length")


def _byte_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_flat_bytes(texts)
    sizes = np.diff(offsets)
    bin_indices = np.repeat(np.arange(len(texts)) << 8, sizes)
    bin_indices += data
    histogram = np.bincount(bin_indices, minlength=len(texts) << 8).reshape(-1, 256)
    counts = {
        name: histogram[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    return {"word_chars": sizes - counts.pop("n_uncounted"), **counts}


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, text_indices = split_words(texts)
    word_ids = words.dictionary_encode().indices.to_numpy()

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    # Assign an id to each distinct (text, word) pair, then extend these to n-gram ids one word at a time.
    ngram_ids, vocabulary = pd.factorize(text_indices * len(words) + word_ids)
    vocabulary_text_indices = vocabulary // max(len(words), 1)
    top_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_repeats, vocabulary_text_indices, np.bincount(ngram_ids) - 1)
    for offset in range(1, _NGRAM_SIZE):
        ngram_ids = pd.factorize(ngram_ids[:-1] * len(words) + word_ids[offset:])[0]
    ngram_starts = np.flatnonzero(
        text_indices[: len(ngram_ids)] == text_indices[_NGRAM_SIZE - 1 :]
    )
    repeated_starts = ngram_starts[
        np.bincount(ngram_ids[ngram_starts])[ngram_ids[ngram_starts]] > 1
    ]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_NGRAM_SIZE)] = True

    return {
        "n_words": count_per_text(text_indices),
        "n_short_words": count_per_text(
            text_indices[pc.binary_length(words).to_numpy() <= _SHORT_WORD_BYTES]
        ),
        "n_distinct_words": count_per_text(vocabulary_text_indices),
        "n_top_word_repeats": top_word_repeats,
        "n_repeat_words": count_per_text(text_indices[is_repeated]),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    non_blank_indices = np.flatnonzero(pc.match_substring_regex(lines, WORD_PATTERN))
    text_indices = pc.list_parent_indices(lines_per_text).to_numpy()[non_blank_indices]
    distinct_keys = pd.unique(
        text_indices * len(lines)
        + lines.dictionary_encode().indices.to_numpy()[non_blank_indices]
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(distinct_keys // len(lines), minlength=len(texts)),
    }


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the byte, word and line counts keyed by name, each as an array with one entry per text."""
    return {**_byte_counts(texts), **_word_counts(texts), **_line_counts(texts)}


def compute_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. A text with no words gets all zeros."""

    def ratio(numerator: str, denominator: str) -> np.ndarray:
        return counts[numerator] / np.maximum(counts[denominator], 1)

    lengths = (
        counts["n_words"],
        ratio("word_chars", "n_words"),
        ratio("n_words", "n_lines"),
    )
    return np.column_stack(
        [
            *(ratio(*operands) for operands in _RATIO_FEATURES.values()),
            *map(np.log1p, lengths),
        ]
    )


def _compute_feature_arrays(texts: pa.Array) -> pa.Array:
    offsets = sizes_to_offsets(np.full(len(texts), len(FEATURES)))
    return pa.ListArray.from_arrays(
        offsets, compute_features(compute_text_counts(texts)).ravel()
    )


def collect_sample_features(docs_df: DataFrame, doc_ids: np.ndarray) -> pd.DataFrame:
    """Collect ``FEATURES`` for the sampled ids, indexed by ``doc_id``.

    Unknown ids are skipped. Documents that share an id are deduplicated to one row.
    """
    ids_df = docs_df.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(np.unique(doc_ids), pa.int64())})
    )
    texts_df = docs_df.select("doc_id", "text").join(
        broadcast(ids_df), "doc_id", "left_semi"
    )
    features_df = texts_df.select(
        "doc_id",
        make_text_udf(_compute_feature_arrays, "array<double>")(sanitize_text()).alias(
            "features"
        ),
    )
    features_table = (
        features_df.groupBy("doc_id").agg(F.min("features").alias("features")).toArrow()
    )
    features = (
        pc.list_flatten(features_table["features"])
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return pd.DataFrame(
        features, features_table["doc_id"].to_numpy(), FEATURES
    ).sort_index()
