"""Weighted source mixing, interleaved so that any contiguous range of the output approximates the target weights.

Each source's documents are reshuffled every epoch, concatenated up to the source's target word count, and split into
fixed-size blocks. The schedule maps slot k to the k-th point of the van der Corput sequence, which selects a source by
cumulative block count. A source's n-th slot holds its n-th block.

Source metadata stays in a DataFrame and cumulative sums are range-partitioned, so neither a large number of sources
nor one dominant source bottlenecks on a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    conv,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_count,
    reverse,
    sequence,
    shiftright,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from barrilake.llm.documents import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    wrap_rows,
    key_columns,
    unwrap_rows,
    sanitize_text,
)
from barrilake.operators.joins import join_dimension
from barrilake.operators.ordering import compute_cumulative_distribution
from barrilake.sources.scratch import materialize

BLOCK_WORDS = 2_048

_WORD_END_PATTERN = r"(?<=\S)(?=\s)"


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a mix. ``documents`` has one row per input row, with ``size``, ``source_size`` and ``target``.

    ``pieces`` has one row per document span within a block: ``row_no``, ``doc_id``, ``epoch``, and ``start`` and
    ``length`` in words. Sorting the pieces by ``slot`` and ``offset`` gives the output order. Slots may have gaps.
    """

    documents: DataFrame
    pieces: DataFrame


def _source_key(source_col: str) -> Column:
    """Build a null-safe join key for the source that sorts by code point, nulls last."""
    name = coalesce(col(source_col).cast("string"), lit(""))
    return struct(isnull(source_col).alias("is_null"), name.alias("name")).alias(
        "source_key"
    )


def _compute_source_weights(
    documents: DataFrame, weights: Sequence[float] | Mapping[str | None, float]
) -> DataFrame:
    sizes = documents.groupBy("source_key").agg(F.sum("size").alias("size"))
    indexed_sources = compute_cumulative_distribution(
        sizes, [], ["source_key"], source_size=F.sum("size")
    )
    if isinstance(weights, Mapping):
        weight_map = create_map(
            *(
                lit(part)
                for item in weights.items()
                if item[0] is not None
                for part in item
            )
        )
        weight = when(col("source_key.is_null"), weights.get(None)).otherwise(
            weight_map[col("source_key.name")]
        )
    else:
        weight = lit(list(weights))[col("n_below") % len(weights)]
    weight = greatest(weight.cast("double"), lit(0.0)).alias("weight")
    return materialize(
        indexed_sources.select(
            "source_key", col("n_below").alias("source_no"), "source_size", weight
        )
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its cap."""
    cap = max_epochs * col("source_size")
    weight = col("weight")
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * weight
        remaining_words = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        new_n_capped, new_words_per_weight = sources.agg(
            count_if(is_capped),
            try_divide(remaining_words, F.sum(when(~is_capped, weight))),
        ).first()
        if new_n_capped <= n_capped or new_words_per_weight is None:
            return sources.withColumn("target", least(cap, words_per_weight * weight))
        words_per_weight = new_words_per_weight
        n_capped = new_n_capped


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block`` of the given sources (``source_no``, ``n_blocks``).

    The first 2^b van der Corput points are the bit-reversed b-bit integers. They cover each unit of cumulative weight
    exactly once, so even a tiny source gets exactly its block count. Points past the last source are skipped.
    """
    active_sources = sources.filter(col("n_blocks") > 0)
    total_blocks = active_sources.agg(F.sum("n_blocks")).first()[0] or 0
    n_bits = max(total_blocks - 1, 1).bit_length()
    point = conv(reverse(lpad(F.bin("slot"), n_bits, "0")), 2, 10).cast("long")
    points = (
        sources.sparkSession.range(2**n_bits)
        .toDF("slot")
        .withColumn("point", point)
        .filter(point < total_blocks)
    )

    # Bin points and weight ranges into cells of 1,024 to turn the range join into an equi-join.
    range_start = col("n_below")
    range_end = col("n_below") + col("n_equal") - 1
    cells = explode(sequence(shiftright(range_start, 10), shiftright(range_end, 10)))
    ranges = compute_cumulative_distribution(
        active_sources, [], ["source_no"], weight="n_blocks"
    ).withColumn("cell", cells)
    joined = points.withColumn("cell", shiftright("point", 10)).join(ranges, "cell")
    slots = joined.filter(col("point").between(range_start, range_end)).select(
        "source_no", "slot"
    )
    return compute_cumulative_distribution(slots, ["source_no"], ["slot"]).select(
        "source_no", col("n_below").alias("block"), "slot"
    )


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    last_epoch = expr("(quota - 1) div source_size")
    samples = documents.filter((col("size") > 0) & (col("quota") > 0))
    samples = samples.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    samples = samples.withColumn("draw", xxhash64(lit(seed), "epoch", *DOC_KEY_COLUMNS))
    passthrough_aggs = {name: F.max(name) for name in ("doc_id", "quota")}
    with_offsets = compute_cumulative_distribution(
        samples,
        ["source_no"],
        ["epoch", "draw", "row_no"],
        weight="size",
        **passthrough_aggs,
    )

    doc_start = col("n_below")
    doc_end = least(col("n_below") + col("n_equal"), "quota")
    first_block, last_block = (
        call_function("div", offset, lit(block_words))
        for offset in (doc_start, doc_end - 1)
    )
    pieces = with_offsets.filter(doc_start < doc_end).withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    block_start = col("block") * block_words
    piece_start = greatest(doc_start, block_start)
    piece_end = least(doc_end, block_start + block_words)
    span_columns = {
        "offset": piece_start - block_start,
        "start": piece_start - doc_start,
        "length": piece_end - piece_start,
    }
    return pieces.withColumns(span_columns).select(
        "source_no", "block", "row_no", "doc_id", "epoch", *span_columns
    )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total word count, reading each ``source`` at most ``max_epochs`` times.

    ``weights`` is either a mapping keyed by source name or a sequence assigned round-robin to the sources in code point
    order. Missing and negative weights count as 0. Each source meets its target to the nearest word, so one of its
    documents may be truncated.

    Null is treated as a separate source and sorts last. Null and empty texts have size 0 and are never sampled. Every
    row counts as a document, including duplicates and rows with a null id. Other columns are ignored. The result is
    deterministic for a given seed.
    """
    size = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long").alias("size")
    row_no = monotonically_increasing_id().alias("row_no")
    doc_sizes = materialize(
        docs.select(row_no, "doc_id", *key_columns(), _source_key("source"), size)
    )
    sources = _allocate_budget(
        _compute_source_weights(doc_sizes, weights), budget, max_epochs
    )
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    documents = materialize(join_dimension(doc_sizes, sources, ["source_key"]))
    slots = schedule_blocks(
        sources.withColumn(
            "n_blocks", expr(f"(quota + {block_words - 1}) div {block_words}")
        )
    )
    return MixPlan(
        documents,
        _split_into_blocks(documents, block_words, seed).join(
            slots, ["source_no", "block"]
        ),
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Report each input row's ``doc_id``, ``size``, ``source_size``, source ``target`` and words sampled (``taken``)."""
    sampled_counts = plan.pieces.groupBy("row_no").agg(
        F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
    )
    report = plan.documents.join(sampled_counts, "row_no", "left").fillna(0, ["taken"])
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "first_slot"
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Emit each row of the plan's input once per time it is sampled, with ``text`` truncated to the sampled words.

    ``slot`` and ``offset`` give the row's start position in the mix and overwrite any columns with those names. Rows
    with the same id, text and source are interchangeable.
    """
    start_position = F.min(struct("slot", "offset")).alias("begin")
    samples = plan.pieces.groupBy("row_no", "epoch").agg(
        F.sum("length").alias("n_words"), start_position
    )
    join_keys = [*DOC_KEY_COLUMNS, "source_key"]
    samples = materialize(
        samples.join(plan.documents, "row_no").select(
            *join_keys, "n_words", "size", "begin"
        )
    )
    rows = (
        wrap_rows(docs).select("*", _source_key("row.source")).dropDuplicates(join_keys)
    )
    truncated_text = array_join(
        F.slice(split("row.text", _WORD_END_PATTERN), 1, col("n_words").cast("int")), ""
    )
    text = when(col("n_words") < col("size"), truncated_text).otherwise(col("row.text"))
    return unwrap_rows(
        rows.join(samples, join_keys),
        text=text,
        slot=col("begin.slot"),
        offset=col("begin.offset"),
    )
