"""Small test corpora. All texts, including any personal data in them, are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barrilake.sources.scratch import materialize
from barrilake.sources.tables import create_local_dataframe

# Column names that collide with those the operators create, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id_key",
    "size",
    "node",
    "position",
    "_draw",
    "found",
    "others",
    "score",
    "spans",
    "links",
    "a.`b",
)


def generate_text(seed: int, n_words: int, alphabet: str = "aeioustnr") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows. Omitted trailing fields are null."""
    return materialize(
        create_local_dataframe(
            spark, rows, "doc_id long, text string, lang string, source string"
        ).coalesce(3)
    )


LONG_TEXT = "\n".join(generate_text(seed, 1_000) for seed in range(100, 200))
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \n\t", "en", "a"),
    (None, generate_text(4, 120), "en", None),
    *[(5, generate_text(5, 120), "en", "b")] * 2,
    (5, generate_text(6, 120), None, "b"),
    (7, LONG_TEXT, "en", "a"),
    (8, "é🏠" * 3_000, "en", "a"),
    (None, None, None, None),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with each of the ``CONFLICTING_COLUMNS`` set to its own name."""
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def assert_columns_preserved(rows: Sequence, *overwritten_columns: str) -> None:
    assert all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )
