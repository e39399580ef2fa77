"""Helpers for the document schema used by corpus operators: ``doc_id``, ``text``, and any pass-through columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    nullif,
    struct,
    xxhash64,
)

from barrilake.functions.columns import ColumnOrName, as_column, is_true

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Join key for attaching results to documents. It is never null and distinguishes different texts that share an ID.
DOC_KEY_COLUMNS = ["id_key", "text_key"]
_NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def held_out() -> Column:
    """Return a predicate for the holdout split: the 25% of document IDs excluded from model training."""
    return is_true(crc32(col("doc_id").cast("string")) % 4 == 2)


def key_columns() -> list[Column]:
    """Return the expressions for ``DOC_KEY_COLUMNS``. The key sorts by document ID, with nulls last."""
    id_key = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL))
    return [id_key.alias("id_key"), xxhash64("text").alias("text_key")]


def doc_id_from_key(id_key: ColumnOrName = "id_key") -> Column:
    return nullif(as_column(id_key), lit(_NULL_ID_SENTINEL))


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS`` and nest all input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def unwrap_rows(df: DataFrame, /, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_columns``, replacing existing columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns.update(
        {name: column.alias(name) for name, column in result_columns.items()}
    )
    return df.select(*columns.values())
