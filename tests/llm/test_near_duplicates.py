import random

import numpy as np
import pyarrow as pa
import pytest

from barrilake.llm.bagminhash import build_shingle_bags, compute_signatures
from barrilake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)

WEIGHT_PAIRS = [
    ([1], [3]),
    ([1, 1, 0], [0, 1, 1]),
    ([1000, 5, 1], [700, 90, 0]),
    ([1] * 500, [1] * 400 + [2] * 100),
]


@pytest.mark.parametrize("weights", WEIGHT_PAIRS)
def test_signature_match_rate_approximates_weighted_jaccard(weights):
    weights = np.array(weights)
    bag_indices, element_indices = np.nonzero(weights)
    elements = np.random.default_rng(0).integers(
        2**64, size=weights.shape[1], dtype=np.uint64
    )
    left, right = compute_signatures(
        bag_indices,
        elements[element_indices],
        weights[bag_indices, element_indices],
        8_192,
    )
    assert (left == right).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", "one two", "a " * 900, generate_text(1, 300)]
    batch_signatures = compute_signatures(
        *build_shingle_bags(pa.array(texts), 5).weighted(), 64
    )
    for text, signature in zip(texts, batch_signatures):
        assert np.array_equal(
            compute_signatures(*build_shingle_bags(pa.array([text]), 5).weighted(), 64)[
                0
            ],
            signature,
        )


def test_clusters_match_connected_components_when_buckets_are_tiled(cluster):
    rng = random.Random(2)
    texts = [
        generate_text(1, 100),
        generate_text(2, 60),
        "a b c d e " * 10,
        "a b c d e " * 30,
    ]
    for _ in range(120):
        words = rng.choice(texts).split()
        for _ in range(rng.choice([0, 1, 2, 3])):
            words[rng.randrange(len(words))] = generate_text(rng.randrange(9_999), 1)
        texts.append(" ".join(words))
    texts_by_id = dict(zip(rng.sample(range(999), len(texts)), texts))
    actual = cluster_near_duplicates(
        documents(cluster, texts_by_id.items()), SimilarityConfig(nodes_per_side=4)
    ).collect()
    expected = brute_force.find_duplicate_clusters(texts_by_id)
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert all(
        row.class_size == list(expected.values()).count(row.class_id) for row in actual
    )


def test_handles_edge_case_rows(spark):
    near_duplicate = documents(spark, [(9, LONG_TEXT[:-2_000])])
    deduplicated = drop_near_duplicates(
        make_edge_case_documents(spark).unionByName(
            near_duplicate, allowMissingColumns=True
        )
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [0, 1, 5, 5, 7, 8]
    assert_columns_preserved(deduplicated)
