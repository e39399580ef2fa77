"""Tests for the two quality models and their shared text statistics."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barrilake.llm import rules
from barrilake.llm.boosting import fit_boosted_trees
from barrilake.llm.sampling import bounded_sample
from barrilake.llm.text_statistics import compute_text_counts
from barrilake.sources.tables import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)
from tests.support import rows

EDGE_CASE_LABELS = [
    (5, 1),
    (5, 1),
    (7, 1),
    (7, 0),
    (8, 0),
    (1, None),
    (None, 1),
    (404, 0),
]


def make_labels_df(spark, labels):
    return create_local_dataframe(spark, labels, "doc_id long, quality int")


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab  \n\t\v\x1c\xa0#é🏠", max_size=40), min_size=1, max_size=5))
def test_text_counts_match_brute_force(texts):
    counts = compute_text_counts(pa.array(["skipped", *texts])[1:])
    for row_index, text in enumerate(texts):
        expected = brute_force.compute_quality_rule_counts(text)
        assert {name: counts[name][row_index] for name in expected} == expected


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        spark.range(0, 5_000, 1, n_partitions).selectExpr("id", "id < 3 AS rare")
        for n_partitions in (1, 7)
    )
    sample = rows(bounded_sample(single_partition_df, ["id"], 20, per="rare"))
    assert len(sample) == 23 and sample == rows(
        bounded_sample(multi_partition_df, ["id"], 20, per="rare")
    )


def test_boosted_trees_learn_interaction_and_respect_monotonic_constraints_with_noisy_labels():
    rng = np.random.default_rng(0)
    train_features, test_features = rng.random((2, 2_000, 3))

    def compute_true_labels(features: np.ndarray) -> np.ndarray:
        return (features[:, 0] > features[:, 1]) & (abs(features[:, 2] - 0.5) > 0.1)

    model = fit_boosted_trees(
        train_features,
        compute_true_labels(train_features) ^ (rng.random(2_000) < 0.1),
        np.array([1, -1, 0]),
        60,
        4,
    )
    assert (
        (model.log_odds(test_features) > 0) == compute_true_labels(test_features)
    ).mean() > 0.93
    for delta in [0.02, 0, 0], [0, -0.02, 0]:
        assert (
            model.log_odds(test_features + delta) >= model.log_odds(test_features)
        ).all()


@pytest.mark.parametrize("labels", [EDGE_CASE_LABELS, []])
def test_quality_rules_handle_edge_case_rows(spark, labels):
    docs = make_edge_case_documents(spark)
    scored_rows = rules.apply_quality_rules(
        docs, rules.fit_quality_model(docs, make_labels_df(spark, labels))
    ).collect()
    assert (
        len(scored_rows) == len(EDGE_CASE_ROWS)
        and sum(row.kept for row in scored_rows) == 5
    )
    assert all(
        brute_force.compute_quality_rule_counts(row.text).items()
        <= row.asDict().items()
        for row in scored_rows
    )
    assert_columns_preserved(scored_rows, "score")
