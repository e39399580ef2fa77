"""Size-bounded samples for model training. Sampling is hash-based, so it is stable across partitionings and reruns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, pmod, xxhash64

from barrilake.operators.grouping import top_n_per_key
from barrilake.operators.joins import join_dimension

MAX_LABELS = 20_000

_N_HASH_BUCKETS = 2**53


def bounded_sample(
    df: DataFrame, id_columns: Sequence[str], max_rows: int, per: str | None = None
) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest hash of ``id_columns``, overall or per stratum.

    If given, ``per`` names a non-null column to stratify by. A rate-based prefilter keeps about twice ``max_rows``
    rows, so the final selection does not sort the whole input.
    """
    stratum = col(per) if per else lit(0)
    hashed_df = df.withColumns(
        {
            "_stratum": stratum,
            "_draw": pmod(xxhash64(*id_columns), _N_HASH_BUCKETS) / _N_HASH_BUCKETS,
        }
    )
    rates_df = hashed_df.groupBy("_stratum").agg(
        ((2 * max_rows + 50) / count("*")).alias("_rate")
    )
    candidates_df = join_dimension(hashed_df, rates_df, ["_stratum"], "inner").filter(
        col("_draw") < col("_rate")
    )
    return top_n_per_key(candidates_df, ["_stratum"], ["_draw"], max_rows).select(
        *df.columns
    )


def sample_labels(labels_df: DataFrame, max_labels: int = MAX_LABELS) -> DataFrame:
    """Sample at most ``max_labels`` rows that have a non-null ``doc_id`` and a ``quality`` of 0 or 1."""
    valid_df = labels_df.select(col("doc_id").cast("long"), col("quality").cast("int"))
    valid_df = valid_df.filter(isnotnull("doc_id") & col("quality").isin(0, 1))
    return bounded_sample(valid_df, valid_df.columns, max_labels)
