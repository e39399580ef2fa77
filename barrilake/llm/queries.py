"""Run each corpus operator with its production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) and ``embeddings`` (vec_id,
embedding). For an empty input table, every operator returns an empty result with its usual schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, size

from barrilake.llm import (
    language,
    lines,
    mixing,
    near_duplicates,
    neighbors,
    packing,
    pseudonyms,
    repeats,
    rules,
)
from barrilake.llm.documents import held_out, read_table
from barrilake.llm.lattice import read_vocabulary
from barrilake.llm.tokens import get_vocabulary_path, with_token_ids
from barrilake.sources.scratch import materialize

# Spark redacts config values from its logs when the key contains "secret".
SECRET_SETTING = "spark.barrilake.pseudonym.secret"
# For testing only: anyone can reverse pseudonyms generated with this key. Configure SECRET_SETTING for real data.
TRIAL_SECRET = "for trials only"

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    return language.fit_language_model(
        docs.filter(~held_out()),
        read_vocabulary(get_vocabulary_path(LANGUAGE_VOCABULARY)),
    )


def plan_training_mix(docs: DataFrame) -> mixing.MixPlan:
    return mixing.plan_mix(docs, SOURCE_WEIGHTS, budget=1.5, max_epochs=2)


def pack_training_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, returning each piece with its ``ids`` and their CRC32 checksum."""
    pieces = packing.pack_documents(
        with_token_ids(
            docs, get_vocabulary_path(TRAINING_TOKENIZER), END_OF_DOCUMENT_ID
        )
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, along with the replaced spans."""
    key = spark.conf.get(SECRET_SETTING, TRIAL_SECRET).encode()
    pseudonymized_df = pseudonyms.pseudonymize(
        read_table(spark, data_dir, "documents"), key, pseudonyms.ALL_PII_TYPES
    )
    return pseudonymized_df.select(
        "doc_id", "text", size("spans").cast("long").alias("n_replaced"), "spans"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each text is covered by repeated 400-byte substrings, and a hash of the remaining bytes."""
    cleaned_df = repeats.remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return cleaned_df.select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with near-duplicate lines removed, along with links to the earlier lines they match."""
    cleaned_df = lines.deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned_df.select(
        "doc_id", "text", size("links").cast("long").alias("n_links"), "links"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a weighted mix 1.5 times the size of the corpus."""
    return mixing.count_sampled_words(
        plan_training_mix(read_table(spark, data_dir, "documents"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language with a model trained on the documents outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = language.with_language(docs, train_language_model(docs))
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbors of every 20th embedding, searching across all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbors.search(
        neighbors.build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicates.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's count statistics and whether it passes the fixed and learned quality rules."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return rules.apply_quality_rules(
        docs.select("doc_id", "text"), rules.fit_quality_model(docs, labels)
    ).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each tokenized document piece within 4,096-token sequences."""
    return pack_training_documents(read_table(spark, data_dir, "documents")).drop("ids")
