"""Pack tokenized documents into fixed-capacity training sequences.

Documents longer than a sequence are split into full-length pieces and a remainder. The pieces are shuffled by hash and
partitioned into groups with equal token counts, then each group is bin-packed into sequences using the differencing
method. Packing only uses piece lengths; the token ids are materialized once and joined to their placements at the end.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from barrilake.llm.differencing import pack_bins
from barrilake.llm.tokens import ID_TYPE
from barrilake.operators.ordering import compute_cumulative_distribution
from barrilake.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 4_096
# Differencing rarely needs this much padding to keep every piece intact. If it would, some pieces are split instead.
MAX_PADDING_RATIO = 0.03
SEQUENCES_PER_GROUP = 512

_PLACEMENT_COLUMNS = ("piece_no", "skipped", "length", "sequence_id", "offset")


def _slice_token_ids(start: Column, length: Column) -> Column:
    return substring(
        "ids",
        (ID_TYPE.itemsize * start + 1).cast("int"),
        (ID_TYPE.itemsize * length).cast("int"),
    )


def _split_documents(tokenized: DataFrame, capacity: int) -> DataFrame:
    counted_df = tokenized.select(
        "doc_id",
        "ids",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("doc_tokens"),
    )
    starts = explode(sequence(lit(0), col("doc_tokens") - 1, lit(capacity)))
    pieces = counted_df.filter(col("doc_tokens") > 0).withColumn("start", starts)
    length = least(col("doc_tokens") - col("start"), lit(capacity))
    pieces = pieces.withColumns(
        {"length": length, "ids": _slice_token_ids(col("start"), length)}
    )
    sort_columns = {
        "draw": xxhash64("doc_id", "start", "ids"),
        "piece_no": monotonically_increasing_id(),
    }
    # Token ids are small integers in wide fields, so zstd's entropy coding compresses far better than the default codec.
    return materialize(pieces.withColumns(sort_columns), compression="zstd")


def _pack_group(group: pa.Table, capacity: int, max_padding: float) -> pa.Table:
    group = group.sort_by("n_below")
    piece_numbers = group["piece_no"].to_pylist()
    bins = pack_bins(group["n_equal"].to_pylist(), capacity, max_padding)
    placements = []
    # A group never has more sequences than tokens, so numbering from its global token offset keeps ids unique.
    for sequence_id, segments in enumerate(bins, group["n_below"][0].as_py()):
        offset = 0
        for piece_idx, piece_offset, length in segments:
            placements.append(
                (piece_numbers[piece_idx], piece_offset, length, sequence_id, offset)
            )
            offset += length
    return pa.table(dict(zip(_PLACEMENT_COLUMNS, zip(*placements))))


def pack_documents(
    tokenized: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    max_padding: float = MAX_PADDING_RATIO,
    sequences_per_group: int = SEQUENCES_PER_GROUP,
) -> DataFrame:
    """Pack documents (``doc_id``, ``ids``) and return one row per piece. Every token belongs to exactly one piece.

    Each piece has ``doc_id``, ``start``, ``length``, ``ids``, its document's ``doc_tokens``, and its placement:
    ``sequence_id`` (unique but not consecutive) and ``offset`` within that sequence (contiguous from 0).

    Every row is packed, including duplicates and rows with a null id. Rows without token ids produce no pieces, and
    other columns are ignored. Ties are broken by hash, so the result does not depend on partitioning.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, max_padding)

    pieces = _split_documents(tokenized, capacity)
    shuffled_df = compute_cumulative_distribution(
        pieces, [], ["draw", "piece_no"], weight="length"
    )
    grouped = shuffled_df.withColumn(
        "group", expr(f"n_below div {sequences_per_group * capacity}")
    ).groupBy("group")
    schema = ", ".join(f"{name} long" for name in _PLACEMENT_COLUMNS)
    packed_df = pieces.drop("length").join(
        grouped.applyInArrow(pack_group, schema), "piece_no"
    )
    start = col("start") + col("skipped")
    ids = _slice_token_ids(col("skipped"), col("length"))
    return packed_df.select(
        "doc_id",
        start.alias("start"),
        "length",
        ids.alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, the ``offsets`` where attention must reset, and the ``ids``.

    The ids are padded to ``capacity`` unless the token count is already a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        ids,
        capacity * ID_TYPE.itemsize,
        lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    ids = when(bit_count("n_tokens") == 1, ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )
