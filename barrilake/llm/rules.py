"""Text quality filters: two heuristic rules, followed by a gradient-boosted tree classifier on text statistics."""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barrilake.llm.arrays import make_text_udf
from barrilake.llm.boosting import BoostedTrees, fit_boosted_trees, sigmoid
from barrilake.llm.documents import wrap_rows, unwrap_rows, sanitize_text
from barrilake.llm.sampling import MAX_LABELS, sample_labels
from barrilake.llm.text_statistics import (
    FEATURES,
    compute_text_counts,
    compute_features,
    collect_sample_features,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Regardless of the labels, the score is non-increasing in features marked -1 and non-decreasing in those marked 1.
MONOTONE_CONSTRAINTS = {
    "symbol_share": -1,
    "exclamation_share": -1,
    "capital_share": -1,
    "top_word_share": -1,
    "repeat_word_share": -1,
    "dup_line_share": -1,
    "plain_letter_share": 1,
    "distinct_word_share": 1,
}

_OUTPUT_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    n_trees: int = 60,
    max_depth: int = 4,
    max_labels: int = MAX_LABELS,
) -> BoostedTrees:
    """Fit boosted trees on at most ``max_labels`` rows of ``labels_df`` (``doc_id``, ``quality``; 1 is good).

    Null labels and labels for unknown documents are dropped. Duplicate labels count as separate training examples.
    With no usable labels, the model accepts every text.
    """
    constraint_signs = np.zeros(len(FEATURES), int)
    constraint_signs[[FEATURES.index(name) for name in monotone_constraints]] = list(
        monotone_constraints.values()
    )
    sample_pdf = (
        sample_labels(labels_df, max_labels)
        .toArrow()
        .to_pandas()
        .sort_values(["doc_id", "quality"])
    )
    train_pdf = sample_pdf.join(
        collect_sample_features(docs_df, sample_pdf["doc_id"].to_numpy()),
        on="doc_id",
        how="inner",
    )
    return fit_boosted_trees(
        train_pdf[list(FEATURES)].to_numpy(),
        train_pdf["quality"].to_numpy(),
        constraint_signs,
        n_trees,
        max_depth,
    )


def _score_texts(forest: BoostedTrees, texts: pa.Array) -> pa.Array:
    counts = compute_text_counts(texts)
    scores = sigmoid(forest.log_odds(compute_features(counts)))
    return pa.StructArray.from_arrays(
        [*(counts[name] for name in _OUTPUT_COUNT_COLUMNS), scores],
        [*_OUTPUT_COUNT_COLUMNS, "score"],
    )


def apply_quality_rules(
    docs_df: DataFrame, forest: BoostedTrees, min_score: float = 0.5
) -> DataFrame:
    """Add text statistics, a quality score and filter flags to each document, in one pass without a shuffle.

    The statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once).
    ``base_failed`` flags texts that are too short or too repetitive. For the rest, ``kept`` is true if the model's
    ``score`` is at least ``min_score``.

    Each row is scored independently, on its full text. A null text is treated as empty, so it has zero counts and
    fails. Other columns pass through unchanged, unless an output column of the same name overwrites them.
    """
    score_udf = make_text_udf(
        partial(_score_texts, forest),
        "".join(f"{name} long, " for name in _OUTPUT_COUNT_COLUMNS) + "score double",
    )
    scored_df = (
        wrap_rows(docs_df)
        .withColumn("measures", score_udf(sanitize_text("row.text")))
        .select("row", "measures.*")
    )
    counts = {name: col(name) for name in _OUTPUT_COUNT_COLUMNS}
    base_failed = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    score = col("score")
    return unwrap_rows(
        scored_df,
        **counts,
        base_failed=base_failed,
        kept=~base_failed & (score >= min_score),
        score=score,
    )
