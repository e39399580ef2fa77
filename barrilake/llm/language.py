"""Language identification using unigram models over a fixed subword vocabulary.

Each language assigns a probability to every token. A word's likelihood is the sum over all of its segmentations, and
a text's likelihood is the product over its words. Probabilities are fitted by distributed expectation maximization
(EM). Text is lowercased and split into words on non-letter ASCII characters, so numbers and markup are ignored.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from barrilake.llm.arrays import (
    to_flat_bytes,
    from_flat_bytes,
    iter_chunk_slices,
    split_words,
    make_text_udf,
)
from barrilake.llm.documents import wrap_rows, unwrap_rows, sanitize_text
from barrilake.llm.lattice import (
    Vocabulary,
    compute_expected_counts,
    compute_log_likelihoods,
)
from barrilake.llm.sampling import bounded_sample
from barrilake.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_DOCS_PER_LANGUAGE = 2_000
# Every task holds a copy of the model, which grows with the number of languages. Training fails above this limit.
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
# Fraction of each language's probability mass spread uniformly over all tokens, including unseen ones.
_SMOOTHING = 0.01
# Each distinct word in a chunk is scored once per model, so chunks are as large as memory allows.
_CHUNK_BYTES_TIMES_MODELS = 2**25


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models.

    ``chances`` holds token probabilities: one column per language, plus a final uniform column for unknown languages.
    """

    languages: list[str]
    vocabulary: Vocabulary
    chances: np.ndarray
    log_priors: np.ndarray


def _extract_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    data, offsets = to_flat_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    words, text_indices = split_words(
        from_flat_bytes(np.where(is_letter, data, ord(" ")), offsets, pa.string())
    )
    return words.dictionary_encode(), text_indices


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            words, text_indices = _extract_words(batch["text"][chunk])
            occurrences = pa.table(
                {
                    "lang": batch["lang"][chunk].take(text_indices),
                    "word": words.dictionary_decode(),
                }
            )
            counts = occurrences.group_by(
                ["lang", "word"], use_threads=False
            ).aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "n"}).to_batches()


def _count_expected_tokens(
    vocabulary: Vocabulary,
    chances: dict[str, np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            counts = compute_expected_counts(
                lang_batch["word"],
                lang_batch["n"].to_numpy(),
                vocabulary,
                chances[lang],
            )
            totals[lang] = totals.get(lang, 0) + counts
    for lang, counts in totals.items():
        token_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(token_ids)),
                "piece": token_ids,
                "uses": counts[token_ids],
            }
        )


def _run_em_step(
    word_counts: DataFrame, vocabulary: Vocabulary, chances: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Run one EM iteration. Only one expected count per language and token is collected to the driver."""
    expected_counts = word_counts.mapInArrow(
        partial(_count_expected_tokens, vocabulary, chances),
        "lang string, piece long, uses double",
    )
    totals = (
        expected_counts.groupBy("lang", "piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
        .to_pandas()
    )
    updated_probs = {
        lang: np.full(vocabulary.n_pieces, _SMOOTHING / vocabulary.n_pieces)
        for lang in chances
    }
    for lang, lang_totals in totals.sort_values("piece").groupby("lang"):
        # Round to float32 because the low-order digits depend on Spark's summation order.
        counts = lang_totals["uses"].to_numpy(np.float32).astype(float)
        updated_probs[lang][lang_totals["piece"]] += (
            (1 - _SMOOTHING) * counts / counts.sum()
        )
    return updated_probs


def fit_language_model(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_docs_per_language: int = MAX_DOCS_PER_LANGUAGE,
    n_steps: int = 3,
) -> LanguageModel:
    """Fit a unigram model for each non-null ``lang`` on the full text of at most ``max_docs_per_language`` documents.

    Priors are computed from all labelled documents. Null text is treated as empty, and rows are not deduplicated.
    """
    labelled_docs = docs.select("doc_id", "text", col("lang").cast("string")).where(
        isnotnull("lang")
    )
    doc_counts = dict(
        sorted(labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The documents are labelled with more than {MAX_LANGUAGES} languages."
        )

    # Initialize so that all segmentations of a word have equal weight.
    token_probs = dict.fromkeys(doc_counts, np.ones(vocabulary.n_pieces))
    with scratch_scope():
        sample = bounded_sample(
            labelled_docs, ["doc_id", "text"], max_docs_per_language, per="lang"
        )
        texts = sample.select("lang", sanitize_text().alias("text"))
        partial_counts = texts.mapInArrow(
            _count_words, "lang string, word string, n long"
        )
        word_counts = materialize(
            partial_counts.groupBy("lang", "word")
            .agg(F.sum("n").alias("n"))
            .sortWithinPartitions("lang")
        )
        for _ in range(n_steps):
            token_probs = _run_em_step(word_counts, vocabulary, token_probs)
    uniform_probs = np.full(vocabulary.n_pieces, 1 / vocabulary.n_pieces)
    log_priors = np.log([*doc_counts.values(), min(doc_counts.values(), default=1)])
    return LanguageModel(
        list(doc_counts),
        vocabulary,
        np.column_stack([*token_probs.values(), uniform_probs]),
        log_priors,
    )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    labels = pa.array([*model.languages, UNDETERMINED])
    predictions = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
    if model.languages and len(rows_with_letters):
        words, text_indices = _extract_words(texts)
        word_ids = words.indices.to_numpy()
        word_log_probs = compute_log_likelihoods(
            words.dictionary, model.vocabulary, model.chances
        )
        text_log_probs = np.column_stack(
            [
                np.bincount(text_indices, column.take(word_ids), len(texts))
                for column in word_log_probs.T
            ]
        )
        log_joint = text_log_probs[rows_with_letters] + model.log_priors
        predictions[rows_with_letters] = log_joint[:, :-1].argmax(axis=1)
        scores[rows_with_letters] = np.exp(
            log_joint[:, :-1].max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
        )
    return pa.StructArray.from_arrays(
        [labels.take(predictions), scores], ["lang_pred", "score"]
    )


def _score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    chunk_bytes = _CHUNK_BYTES_TIMES_MODELS // max(len(model.languages), 4)
    predict_udf = make_text_udf(
        partial(_predict_languages, model),
        "lang_pred string, score double",
        chunk_bytes,
    )
    return (
        wrap_rows(docs)
        .withColumn("found", predict_udf(sanitize_text("row.text")))
        .select("row", "found.*")
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language as ``lang_pred`` and its posterior probability as ``score``, without a shuffle.

    The score is near 0 when no trained language fits the text better than the uniform model. Ties go to the first
    language in code point order. Text that is null or has no letters is labelled ``und`` with score 0, as is all text
    if the model has no languages. Each row is scored independently on its full text. Other columns pass through, but
    existing ``lang_pred`` and ``score`` columns are replaced.
    """
    return unwrap_rows(
        _score_documents(docs, model), lang_pred=col("lang_pred"), score=col("score")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the unmodified rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model.
    """
    is_target_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return unwrap_rows(
        _score_documents(docs, model).where(
            is_target_language & (col("score") >= min_score)
        )
    )
