"""An exact edit-distance join over multiple text fields that avoids a cross join.

Names are assigned to blocks so that any two within the edit threshold share a block, and are compared only within
a block.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one intact, so similar strings share a
segment (Li, Deng, Wang and Feng, "Pass-Join", 2011). Each name has few segments, but some are very frequent, such as
a common first word. Names that share a frequent segment are blocked on their deletion variants instead, which are
more numerous but shared only by similar strings (Bocek, Hunt and Stiller, "Fast similarity search in large
dictionaries", 2007).
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    explode,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    nullif,
    overlay,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from barrilake.functions.columns import sum_of
from barrilake.operators.joins import join_dimension
from barrilake.sources.scratch import materialize

# A segment block with more left-right candidate pairs than this is hot, and falls back to deletion variants.
PAIRS_PER_PIECE = 4096
# Target number of deletion variants per task when generating and joining them.
VARIANTS_PER_TASK = 1_000_000


def _with_edit_budgets(names_df: DataFrame, n_fields: int, max_edits: int) -> DataFrame:
    """Return one row per name and ``budget``, an allocation of edits to fields whose hash seeds the ``block`` key."""
    budgets = [
        list(budget)
        for budget in product(range(max_edits + 1), repeat=n_fields)
        if sum(budget) == max_edits
    ]
    return names_df.withColumn("budget", explode(lit(budgets))).withColumn(
        "block", xxhash64("budget")
    )


def _enumerate_alignments(n_edits: int) -> list[list[int]]:
    """List the ways a string can contain a segment of another, as [segment index, length difference, shift].

    At least one intact segment has no more edits than segments before it, and likewise after it.
    """
    deltas = range(-n_edits, n_edits + 1)
    return [
        [segment_index, length_diff, shift]
        for segment_index, length_diff, shift in product(
            range(n_edits + 1), deltas, deltas
        )
        if abs(shift) <= segment_index
        and abs(length_diff - shift) <= n_edits - segment_index
    ]


def _hash_segments(field: str, edit_budget: Column, max_edits: int) -> Column:
    """Hash the segments of a right-side string, or every substring of a left-side string that could match one."""
    alignments = F.filter(
        lit([_enumerate_alignments(n_edits) for n_edits in range(max_edits + 1)])[
            edit_budget
        ],
        lambda alignment: col("is_left") | ((alignment[1] == 0) & (alignment[2] == 0)),
    )

    def hash_segment(alignment: Column) -> Column:
        segment_index = alignment[0]
        length_diff = alignment[1]
        shift = alignment[2]
        right_length = length(field) - length_diff
        start, end = (
            (index * right_length / (edit_budget + 1)).cast("int")
            for index in (segment_index, segment_index + 1)
        )
        return xxhash64(
            right_length,
            segment_index,
            substring(field, start + shift + 1, end - start),
        )

    return array_distinct(transform(alignments, hash_segment))


def _build_segment_blocks(
    names_df: DataFrame, fields: Sequence[str], max_edits: int
) -> DataFrame:
    """Return one blocking key per name, edit budget and combination of one segment from each field."""
    blocks_df = _with_edit_budgets(names_df, len(fields), max_edits)
    for field_index, field in enumerate(fields):
        blocks_df = blocks_df.withColumn(
            "piece",
            explode(_hash_segments(field, col("budget")[field_index], max_edits)),
        )
        blocks_df = blocks_df.withColumn("block", xxhash64("block", "piece"))
    return blocks_df.select(*fields, "is_left", "block")


def _build_deletion_blocks(
    names_df: DataFrame, fields: Sequence[str], max_edits: int
) -> DataFrame:
    """Return one blocking key per ``name_id`` and deletion variant within each field's edit budget."""
    blocks_df = _with_edit_budgets(names_df, len(fields), max_edits)
    for field_index, field in enumerate(fields):
        blocks_df = blocks_df.withColumns({"rest": col(field), "cut": lit(0)})
        for n_deleted in range(max_edits):
            # Delete left to right. Deleting at the end is a no-op, and the only option once the budget is exhausted.
            min_position = when(
                col("budget")[field_index] > n_deleted, col("cut")
            ).otherwise(length("rest"))
            blocks_df = blocks_df.withColumn(
                "cut", explode(sequence(min_position, length("rest")))
            )
            blocks_df = blocks_df.withColumn(
                "rest", overlay("rest", lit(""), col("cut") + 1, 1)
            )
        blocks_df = blocks_df.withColumn("block", xxhash64("block", "rest"))
    return blocks_df.select("name_id", "block").distinct()


def _split_join_sides(
    names_df: DataFrame, key: str, fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    left_df = names_df.filter(col("is_left")).select(key, *fields)
    right_df = names_df.filter(~col("is_left")).select(
        key, *(col(field).alias(f"matched_{field}") for field in fields)
    )
    return left_df, right_df


def _shuffle_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Force a sort-merge join. Broadcasting is unsafe, as Spark cannot estimate the count or size of exploded rows."""
    return left_df.join(right_df.hint("merge"), key).drop(key)


def _find_deletion_pairs(
    names_df: DataFrame, fields: Sequence[str], max_edits: int
) -> DataFrame:
    """Return the left-right name pairs that share a deletion variant. Variant rows carry only the id of their name."""
    indexed_df = materialize(
        names_df.withColumn("name_id", monotonically_increasing_id())
    )
    n_positions = sum_of(length(field) + 1 for field in fields) + max_edits
    n_variants = indexed_df.agg(F.sum(F.pow(n_positions, max_edits))).first()[
        0
    ] / math.factorial(max_edits)
    n_partitions = max(
        names_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_variants / VARIANTS_PER_TASK),
    )

    def build_variants(is_left: bool) -> DataFrame:
        side_df = indexed_df.filter(col("is_left") == is_left).repartition(
            n_partitions, "name_id"
        )
        return _build_deletion_blocks(side_df, fields, max_edits).repartition(
            n_partitions, "block"
        )

    left_df, right_df = _split_join_sides(indexed_df, "name_id", fields)
    renames = {"name_id": "matched_id"}
    id_pairs_df = _shuffle_join(
        build_variants(is_left=True),
        build_variants(is_left=False).withColumnsRenamed(renames),
        "block",
    ).distinct()
    return _shuffle_join(
        _shuffle_join(id_pairs_df, left_df, "name_id"),
        right_df.withColumnsRenamed(renames),
        "matched_id",
    )


def edit_distance_join(
    left_df: DataFrame,
    right_df: DataFrame,
    fields: Sequence[str],
    max_edits: int,
    pairs_per_piece: int = PAIRS_PER_PIECE,
) -> DataFrame:
    """Return all left-right name pairs whose Levenshtein distance, summed over ``fields``, is at most ``max_edits``.

    Both inputs must be deduplicated and have no null fields. The result has the left name in ``fields``, the right
    name in ``matched_<field>``, and their ``edit_distance``.
    """
    # Even a short name explodes into many rows, so partitioning by input size would give too few tasks.
    n_partitions = left_df.sparkSession.sparkContext.defaultParallelism
    names_df = left_df.select(*fields, lit(True).alias("is_left")).union(
        right_df.select(*fields, lit(False))
    )
    blocks_df = materialize(
        _build_segment_blocks(names_df.repartition(n_partitions), fields, max_edits)
    )

    n_pairs = count_if("is_left").cast("double") * count_if(~col("is_left"))
    block_sizes_df = (
        blocks_df.groupBy("block")
        .agg(n_pairs.alias("n_pairs"))
        .filter(col("n_pairs") > 0)
    )
    shared_blocks_df = materialize(
        join_dimension(blocks_df, block_sizes_df, ["block"], "inner")
    )

    is_hot_block = col("n_pairs") > pairs_per_piece
    candidates_df = _shuffle_join(
        *_split_join_sides(shared_blocks_df.filter(~is_hot_block), "block", fields),
        "block",
    )
    if not shared_blocks_df.filter(is_hot_block).isEmpty():
        hot_block_names_df = (
            shared_blocks_df.filter(is_hot_block).select(*fields, "is_left").distinct()
        )
        candidates_df = candidates_df.unionByName(
            _find_deletion_pairs(hot_block_names_df, fields, max_edits)
        )

    # levenshtein() exits early and returns -1 when the distance exceeds the threshold.
    distance = sum_of(
        nullif(levenshtein(field, f"matched_{field}", max_edits), lit(-1))
        for field in fields
    )
    return (
        candidates_df.withColumn("edit_distance", distance)
        .filter(col("edit_distance") <= max_edits)
        .distinct()
    )
