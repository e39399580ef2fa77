"""Equi-joins that keep partitions balanced when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from barrilake.operators.sizing import can_broadcast, materialize_if_large

# Target rows per salt bucket. A key with more rows than this is considered hot and is salted.
ROWS_PER_SALT = 1_000
# Caps both the number of salted keys and the salt buckets per key. All other keys are joined unsalted.
MAX_SALT_BUCKETS = 10_000

_ONE_SIDED_JOINS = ("inner", "left", "left_semi", "left_anti")


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    source: DataFrame | None = None,
) -> DataFrame:
    """Compute ``fact_df.join(dim_df, keys, how)`` where the facts may be skewed and the dimension may be large.

    A small dimension is broadcast, which avoids shuffling the facts. A large one falls back to ``salted_join``,
    with ``source`` passed through.
    """
    dim_df = materialize_if_large(dim_df)
    if can_broadcast(dim_df):
        return fact_df.join(broadcast(dim_df), list(keys), how)
    return salted_join(fact_df, dim_df, keys, how, source)


def _find_hot_keys(df: DataFrame, key_hash: Column, rows_per_salt: int) -> DataFrame:
    """Return the hash and salt bucket count of the most frequent keys. Other keys are too rare to cause skew."""
    counts_df = (
        df.groupBy(key_hash.alias("_hot_key"))
        .count()
        .filter(col("count") > rows_per_salt)
    )
    n_salts = least(ceil(col("count") / rows_per_salt), lit(MAX_SALT_BUCKETS)).cast(
        "int"
    )
    return (
        counts_df.orderBy(desc("count"), "_hot_key")
        .limit(MAX_SALT_BUCKETS)
        .select("_hot_key", n_salts.alias("_n_salts"))
    )


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    source: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``fact_df``, including null, to spread it across tasks.

    Only dimension rows with hot keys are replicated. Detecting those keys takes an extra scan of the facts; if that
    is expensive, pass the upstream DataFrame as ``source`` to count keys there instead. The salt is derived from the
    input partition id, which separates even identical rows and, unlike a random salt, is stable across task retries.
    """
    if how not in _ONE_SIDED_JOINS:
        raise ValueError(
            f"A salted join must be one of {_ONE_SIDED_JOINS}, not {how!r}."
        )
    dim_types = dict(dim_df.dtypes)
    key_hash = xxhash64(*(col(key).try_cast(dim_types[key]) for key in keys))
    hot_keys_df = broadcast(
        _find_hot_keys(fact_df if source is None else source, key_hash, rows_per_salt)
    )
    n_salts = coalesce("_n_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(hot_keys_df, key_hash == col("_hot_key"), "left")
        return joined_df.withColumn("_salt", salt).drop("_hot_key", "_n_salts")

    salted_fact_df = with_salt(fact_df, spark_partition_id() % n_salts)
    replicated_dim_df = with_salt(dim_df, explode(sequence(lit(0), n_salts - 1)))
    # Force a sort-merge join; otherwise Spark would broadcast any input that is small on disk.
    return salted_fact_df.join(
        replicated_dim_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")
