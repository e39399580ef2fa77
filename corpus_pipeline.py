"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages
except the last preserve the input columns. Nulls, empty texts and duplicate rows are handled as documented by each
stage's operator, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from barrilake.llm.cli import add_path_arguments, write_result
from barrilake.llm.documents import WORD_PATTERN, read_table
from barrilake.llm.language import filter_by_language
from barrilake.llm.lines import deduplicate_lines
from barrilake.llm.mixing import apply_mix
from barrilake.llm.near_duplicates import drop_near_duplicates
from barrilake.llm.queries import (
    train_language_model,
    plan_training_mix,
    pack_training_documents,
)
from barrilake.llm.storage import stored_result


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the operator input columns and nest all non-text columns in a struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        "source",
        struct(docs.colRegex("`(?!text$).*`")).alias("others"),
    )


def _restore_document_columns(transformed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs``, using the transformed text and recomputing ``n_chars``."""
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return transformed_df.select(
        *(
            updated_columns.get(name, col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain a letter and are in one of the trained languages with probability above 0.5."""
    return filter_by_language(docs, train_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result."""
    deduplicated_df = deduplicate_lines(_pack_passthrough_columns(docs))
    return _restore_document_columns(
        deduplicated_df.filter((size("links") == 0) | col("text").rlike(WORD_PATTERN)),
        docs,
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents are repeated with their original ID."""
    return _restore_document_columns(
        apply_mix(_pack_passthrough_columns(docs), plan_training_mix(docs)), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, returning one row per chunk with its token IDs and position in a sequence."""
    return pack_training_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    run_stage = stored_result(lambda df, stage: stage(spark, df, sf_dir))
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs


if __name__ == "__main__":
    write_result(
        run,
        add_path_arguments(argparse.ArgumentParser(description=__doc__)).parse_args(),
    )
