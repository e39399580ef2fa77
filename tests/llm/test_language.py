import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from barrilake.llm.language import filter_by_language, fit_language_model, with_language
from barrilake.llm.lattice import (
    compute_expected_counts,
    compute_log_likelihoods,
    build_vocabulary,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import rows

TOKENS = [
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"ba",
    b" abab",
    "é".encode(),
    b"st",
    b"ku",
]
VOCABULARY = build_vocabulary(TOKENS)


def enumerate_tokenizations(data: bytes) -> Iterator[list[int]]:
    if not data:
        yield []
    for token_id, token in enumerate(TOKENS):
        if data.startswith(token):
            yield from (
                [token_id, *rest]
                for rest in enumerate_tokenizations(data[len(token) :])
            )


def test_lattice_sums_over_all_tokenizations():
    words = ["a", "abab", "babé", "ababab"]
    counts = np.array([1, 2, 3, 4])
    token_probs = np.random.default_rng(0).random((len(TOKENS), 2))
    likelihoods = []
    expected_counts = np.zeros(len(TOKENS))
    for word, count in zip(words, counts):
        paths = [
            (path, token_probs[path].prod(axis=0))
            for path in enumerate_tokenizations(f" {word}".encode())
        ]
        likelihoods.append(sum(path_prob for _, path_prob in paths))
        for path, path_prob in paths:
            np.add.at(expected_counts, path, count * path_prob[0] / likelihoods[-1][0])
    assert np.allclose(
        compute_log_likelihoods(pa.array(words), VOCABULARY, token_probs),
        np.log(likelihoods),
    )
    assert np.allclose(
        compute_expected_counts(pa.array(words), counts, VOCABULARY, token_probs[:, 0]),
        expected_counts,
    )


def test_very_long_word_does_not_underflow():
    assert math.isfinite(
        compute_log_likelihoods(
            pa.array(["x" * 10**6]), VOCABULARY, np.full((len(TOKENS), 1), 1e-8)
        )[0, 0]
    )


def test_detection_uses_full_text_and_rejects_unknown_script(spark):
    alphabets = {"one": "aeioustnr", "two": "aeiukmlpz"}
    train_rows = [
        (seed, generate_text(seed, 50, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for seed in range(9)
    ]
    model = fit_language_model(
        documents(spark, train_rows), VOCABULARY, max_docs_per_language=5
    )
    mostly_lang_two = (
        generate_text(21, 3_000) + " " + generate_text(22, 9_000, alphabets["two"])
    )
    texts = [
        generate_text(20, 9).upper() + " ###",
        mostly_lang_two,
        "Привет, мир",
        "42",
    ]
    docs = documents(spark, enumerate(texts))
    predictions = rows(
        with_language(docs, model).select("doc_id", "lang_pred", "score")
    )
    assert [predictions[0][1], predictions[1][1], predictions[3][1:]] == [
        "one",
        "two",
        ("und", 0),
    ] and predictions[2][2] < 0.01
    assert rows(filter_by_language(docs, model).select("doc_id")) == [(0,), (1,)]
    assert rows(filter_by_language(docs, model, ["two"]).select("doc_id")) == [(1,)]


def test_language_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "abab", "y"), (2, "abab", "x")])
    prediction = with_language(docs, fit_language_model(docs, VOCABULARY)).first()
    assert (prediction.lang_pred, prediction.score) == (
        "x",
        pytest.approx(0.5, abs=0.01),
    )


@pytest.mark.parametrize(
    ("taught", "expected"), [("true", "en"), ("lang IS NULL", "und")]
)
def test_handles_edge_case_rows(spark, taught, expected):
    docs = make_edge_case_documents(spark)
    predictions = with_language(
        docs, fit_language_model(docs.filter(taught), VOCABULARY)
    ).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.lang_pred == (expected if (row.text or "").strip() else "und")
        for row in predictions
    )
    assert_columns_preserved(predictions, "score")
