"""Exact substring deduplication: remove every long substring that occurs more than once in the corpus.

A global suffix array would be too large and is not needed. Texts are split into passages so that identical windows
share an anchor. A passage with a unique anchor cannot contain a repeat, which filters out most passages before any text
is shuffled. Identical passages are deduplicated and shuffled once with a count. Passages are then partitioned by
anchor, and each task merges their Burrows-Wheeler transforms and finds repeats from the longest common prefixes.

A skewed anchor with too many distinct passages for one task, such as boilerplate quoted in many different documents,
is subdivided by splitting its passages again with longer anchors. The longest anchor is the window itself.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    get,
    isnotnull,
    lit,
    sort_array,
    struct,
    substring,
    when,
)

from barrilake.llm.arrays import to_flat_bytes, iter_chunk_slices, find_run_starts
from barrilake.llm.documents import (
    DOC_KEY_COLUMNS,
    wrap_rows,
    key_columns,
    unwrap_rows,
    sanitize_text,
)
from barrilake.llm.passages import SHARD_BYTES, split_passages, find_repeated_ranges
from barrilake.llm.storage import stored_result
from barrilake.operators.joins import join_dimension
from barrilake.sources.scratch import materialize

MIN_REPEAT_BYTES = 400
# A merge uses roughly 200 times the size of its passages in memory.
MAX_ANCHOR_BYTES = 2**20

_MERGE_CHUNK_BYTES = 4 * SHARD_BYTES
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_PASSAGE_SCHEMA = (
    "id_key long, text_key long, n_copies long, start long, length long, anchor long, recurs boolean, "
    "digest_high long, digest_low long"
)


def _split_passage_batches(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["data"]):
            texts = batch[chunk_slice]
            passages, (data, offsets) = split_passages(
                texts["data"], window, anchor_bytes
            ), to_flat_bytes(texts["data"])
            text_indices, buffer = passages.pop("text"), memoryview(data)
            extents = zip(
                (offsets[text_indices] + passages["start"]).tolist(),
                passages["length"].tolist(),
            )
            digests = b"".join(
                [
                    xxhash.xxh3_128_digest(buffer[start : start + length])
                    for start, length in extents
                ]
            )
            digest_columns = dict(
                zip(_DIGEST_COLUMNS, np.frombuffer(digests, np.int64).reshape(-1, 2).T)
            )
            yield pa.record_batch(
                {
                    **{
                        name: texts[name].take(text_indices)
                        for name in (*DOC_KEY_COLUMNS, "n_copies")
                    },
                    **passages,
                    **digest_columns,
                }
            )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted passages into chunks of about ``_MERGE_CHUNK_BYTES`` without splitting an anchor group."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        boundaries = find_run_starts(batch["anchor"].to_numpy())
        boundaries = boundaries[
            find_run_starts(
                to_flat_bytes(batch["data"])[1][boundaries] // _MERGE_CHUNK_BYTES
            )
        ].tolist()
        yield from (
            batch[start:stop] for start, stop in zip(boundaries, boundaries[1:])
        )
        pending = [batch[start:] for start in boundaries[-1:]]
    yield from pending


def _find_repeats_in_batches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for passages in _rebatch_by_anchor(batches):
        rows, starts, stops = find_repeated_ranges(
            passages["data"], passages["n_copies"].to_numpy(), window
        )
        yield pa.record_batch(
            {
                **{name: passages[name].take(rows) for name in DOC_KEY_COLUMNS},
                "start": starts,
                "stop": stops,
            }
        )


@stored_result
def _find_candidate_passages(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the locations of passages whose anchor occurs more than once."""
    passages = materialize(
        texts.mapInArrow(
            partial(_split_passage_batches, window, anchor_bytes), _PASSAGE_SCHEMA
        )
    )
    anchors = passages.groupBy("anchor").agg(
        ((F.sum("n_copies") > 1) | bool_or("recurs")).alias("is_shared")
    )
    return join_dimension(
        passages.drop("recurs"),
        anchors.filter("is_shared").select("anchor"),
        ["anchor"],
        "left_semi",
    )


def _deduplicate_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each distinct candidate passage as a standalone text, keyed by its digest."""
    distinct_df = candidates.groupBy("anchor", *_DIGEST_COLUMNS, "length").agg(
        F.sum("n_copies").alias("n_copies"),
        F.min(struct(*DOC_KEY_COLUMNS, "start")).alias("sample"),
    )
    joined_df = (
        texts.select(*DOC_KEY_COLUMNS, "data")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(distinct_df.select("*", "sample.*"), DOC_KEY_COLUMNS)
    )
    data = substring(
        "data", col("start").cast("int") + 1, col("length").cast("int")
    ).alias("data")
    keys = (
        col(digest_col).alias(key_col)
        for digest_col, key_col in zip(_DIGEST_COLUMNS, DOC_KEY_COLUMNS)
    )
    return materialize(joined_df.select(*keys, "n_copies", data, "anchor", "length"))


@stored_result
def _find_repeated_window_ranges(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], max_anchor_bytes: int
) -> DataFrame:
    """Return ``start`` and ``stop`` of repeated window runs in texts (``DOC_KEY_COLUMNS``, ``n_copies``, ``data``)."""
    candidates = _find_candidate_passages(
        texts.select(*DOC_KEY_COLUMNS, "n_copies", "data"), window, anchor_sizes[0]
    )
    passages = _deduplicate_passages(texts, candidates)
    bytes_per_anchor = passages.groupBy("anchor").agg(F.sum("length").alias("n_bytes"))
    skewed_anchors = materialize(
        bytes_per_anchor.filter(col("n_bytes") > max_anchor_bytes).select("anchor")
    )

    def find_repeats(df: DataFrame) -> DataFrame:
        partitioned_df = df.repartition("anchor").sortWithinPartitions("anchor")
        return partitioned_df.mapInArrow(
            partial(_find_repeats_in_batches, window),
            "id_key long, text_key long, start long, stop long",
        )

    if len(anchor_sizes) == 1 or skewed_anchors.isEmpty():
        passage_ranges = find_repeats(passages)
    else:
        unskewed_df, skewed_df = (
            join_dimension(passages, skewed_anchors, ["anchor"], how)
            for how in ("left_anti", "left_semi")
        )
        skewed_ranges = _find_repeated_window_ranges(
            materialize(skewed_df), window, anchor_sizes[1:], max_anchor_bytes
        )
        passage_ranges = find_repeats(unskewed_df).unionByName(skewed_ranges)

    joined_df = join_dimension(
        candidates,
        materialize(passage_ranges.toDF(*_DIGEST_COLUMNS, "first", "last")),
        _DIGEST_COLUMNS,
        "inner",
    )
    start = col("start")
    return joined_df.select(
        *DOC_KEY_COLUMNS,
        (start + col("first")).alias("start"),
        (start + col("last")).alias("stop")
    )


def _find_repeated_spans(
    docs: DataFrame, window: int, max_anchor_bytes: int
) -> DataFrame:
    """Return the maximal byte ``spans`` covered by repeats, for each document key that has any."""
    data = sanitize_text().cast("binary").alias("data")
    texts = docs.select(*key_columns(), lit(1).cast("long").alias("n_copies"), data)
    anchor_sizes = sorted({max(window // 4, 1), window - window // 12, window})
    ranges = _find_repeated_window_ranges(
        texts, window, anchor_sizes, max_anchor_bytes
    ).groupBy(*DOC_KEY_COLUMNS)
    ranges = ranges.agg(
        sort_array(collect_set(struct("start", "stop"))).alias("ranges")
    )
    # Ranges are never nested, so merging overlaps only requires comparing adjacent ranges.
    sorted_ranges = col("ranges")
    opening_ranges = F.filter(
        sorted_ranges,
        lambda x, i: x["start"] > coalesce(get(sorted_ranges, i - 1)["stop"], lit(-1)),
    )
    closing_ranges = F.filter(
        sorted_ranges,
        lambda x, i: coalesce(
            x["stop"] < get(sorted_ranges, i + 1)["start"], lit(True)
        ),
    )
    bounds_df = ranges.select(
        *DOC_KEY_COLUMNS,
        opening_ranges["start"].alias("start"),
        closing_ranges["stop"].alias("stop")
    )
    return bounds_df.select(
        *DOC_KEY_COLUMNS, arrays_zip("start", "stop").alias("spans")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept_bytes = [None] * len(texts)
    for row in np.flatnonzero(spans.is_valid()):
        data, removed_spans = texts[row].as_py(), spans[row].values
        kept_ranges = zip(
            [0, *removed_spans.field("stop").to_pylist()],
            [*removed_spans.field("start").to_pylist(), len(data)],
        )
        kept_bytes[row] = b"".join(data[start:stop] for start, stop in kept_ranges)
    decoded_texts = [
        data if data is None else data.decode(errors="ignore") for data in kept_bytes
    ]
    return pa.StructArray.from_arrays(
        [pa.array(kept_bytes, pa.binary()), pa.array(decoded_texts, pa.string())],
        ["bytes", "text"],
    )


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Remove every UTF-8 substring of at least ``min_bytes`` bytes that also occurs elsewhere, in any text.

    All occurrences are removed, including overlapping ones. ``spans`` lists the ``start`` and ``stop`` of each maximal
    removed range, and ``kept_bytes`` holds the remaining bytes. ``text`` is replaced by those bytes decoded, dropping
    any partial characters left at span boundaries.

    Null texts stay null and have no bytes. Long texts are searched in full. Duplicate rows count as repeats of each
    other, and ids may be null or non-unique. Other columns pass through unless overwritten by an output column.
    """
    joined_df = wrap_rows(docs).join(
        _find_repeated_spans(docs, min_bytes, max_anchor_bytes), DOC_KEY_COLUMNS, "left"
    )
    data = sanitize_text("row.text").cast("binary")
    remainder = arrow_udf(_remove_spans, "bytes binary, text string")(
        when(isnotnull("spans"), data), "spans"
    )
    return unwrap_rows(
        joined_df.withColumn("rest", remainder),
        text=coalesce("rest.text", "row.text"),
        spans=coalesce("spans", array()),
        kept_bytes=coalesce("rest.bytes", data),
    )
